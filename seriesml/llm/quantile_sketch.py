"""Mergeable quantile sketches as DataFrames: counts of non-negative values in logarithmic buckets.

As in DDSketch (Masson, Rim and Lee, 2019), quantile estimates have bounded relative error, and sketches merge by
summing their counts. Results are therefore independent of partitioning and task retries. Values below a billion
fall into fewer than 1,400 buckets, which bounds the number of rows per group.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Buckets are linear below this scale, so zero also has one. The error bound is RELATIVE_ERROR * (value + MIN_SCALE).
MIN_SCALE = 1e-3
_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def build_sketches(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Build one sketch per group, returning ``group_cols``, ``bucket`` and ``n``. Null values are ignored."""
    bucket = F.floor(F.log1p(F.col(value_col) / MIN_SCALE) / _BUCKET_WIDTH + 0.5)
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def merge(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, summing their bucket counts."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("n").alias("n"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``n_values`` and one quantile column per name in ``probabilities`` for each group.

    Each quantile is the smallest bucket value whose cumulative frequency reaches the given probability.
    """
    group_window = Window.partitionBy(*group_cols)
    ranked = sketches.withColumns(
        {
            "rank": F.sum("n").over(group_window.orderBy("bucket")),
            "total": F.sum("n").over(group_window),
        }
    )
    bucket_value = MIN_SCALE * F.expm1(F.col("bucket") * _BUCKET_WIDTH)
    quantiles = (
        F.min(F.when(F.col("rank") >= p * F.col("total"), bucket_value)).alias(name)
        for name, p in probabilities.items()
    )
    return ranked.groupBy(*group_cols).agg(F.sum("n").alias("n_values"), *quantiles)
