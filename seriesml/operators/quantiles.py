"""Exact quantiles and box-plot statistics for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead computes value counts
in one pass, as sensor readings have low cardinality. A high-cardinality group is split into ranges, and only the ranges
that contain a target rank are sorted. Derived features and timestamps are mostly distinct, so for whole columns a sketch
first brackets each quantile, and only the values inside a bracket are counted individually.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesml.functions.columns import any_of, literal_array, total
from seriesml.operators.blocks import AFTER, BEFORE, WITHIN, BlockedTable
from seriesml.operators.lookup import Lookup
from seriesml.operators.reshape import POSITION, VALUE, unpivot_columns
from seriesml.storage import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Whiskers extend up to 1.5 IQR; the tolerance prevents a value exactly on a fence from counting as an outlier.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
# The relative rank error of approximate quantiles is at most 1 / accuracy.
SKETCH_ACCURACY = 10_000
BRACKET_ACCURACY = 2_000


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Materialize the ``count`` of each value per group. Null gets a count of 0, so an all-null group keeps a row."""
    return materialize(
        df.groupBy(*keys, value_col).agg(F.count(value_col).alias("count"))
    )


def exact_quantiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count ``n`` and each ``name: p`` in ``quantiles`` per non-empty group of :func:`value_counts`.

    Quantiles are interpolated linearly at position ``p * (n - 1)`` of the sorted values.
    """
    blocks = BlockedTable.cut(
        counts_df.where(F.col(value_col).isNotNull()), keys, [value_col]
    )
    before, within, after, count = map(F.col, (BEFORE, WITHIN, AFTER, "count"))

    def overlaps_target_rank(start: Column, end: Column, n: Column) -> Column:
        return any_of((p * (n - 1)).between(start - 1, end) for p in quantiles.values())

    running_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    block_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = (
        blocks.with_extents(count)
        .where(
            within.isNull()
            | overlaps_target_rank(before, before + within, before + within + after)
        )
        .withColumns(
            {
                "_end": before + F.sum(count).over(running_window),
                "n": before + F.sum(count).over(block_window) + after,
            }
        )
    )
    start = F.col("_end") - count
    end = F.col("_end")
    n = F.col("n")

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when((start <= rank) & (rank < end), F.col(value_col).cast("double"))
        )

    def interpolate(position: Column) -> Column:
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return low + (high - low) * (position - F.floor(position))

    return (
        ranked_df.where(overlaps_target_rank(start, end, n))
        .groupBy(*keys, "n")
        .agg(*(interpolate(p * (n - 1)).alias(name) for name, p in quantiles.items()))
    )


def approximate_quantiles(
    value_col: Column | str, quantiles: Mapping[str, float] = QUARTILES
) -> list[Column]:
    """Build quantile aggregates from one mergeable sketch. Results are observed values, not interpolated."""
    sketch = F.percentile_approx(value_col, list(quantiles.values()), SKETCH_ACCURACY)
    return [sketch[i].alias(name) for i, name in enumerate(quantiles)]


def compute_bracketed_counts(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
    accuracy: int = BRACKET_ACCURACY,
) -> DataFrame:
    """Compute :func:`value_counts` per column ``POSITION``, clamping values outside all brackets to a bracket edge.

    Clamping preserves order, so the target quantiles are unchanged, and clamped values are combined before the shuffle.
    A bracket extends twice the sketch's rank error on either side, which covers the two interpolated ranks. Columns
    with too few values for that guarantee are counted without clamping.
    """
    long_df = unpivot_columns(df, columns)
    margin = 2 / accuracy
    ranks = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(quantiles.values())
        for offset in (-margin, margin)
    ]
    sketch_rows = (
        long_df.groupBy(POSITION)
        .agg(F.percentile_approx(VALUE, ranks, accuracy), F.count(VALUE))
        .collect()
    )
    edges = {
        position: bounds for position, bounds, n in sketch_rows if n >= 4 * accuracy
    }
    edge_cols = [
        literal_array(
            (edges[i][k] if i in edges else None for i in range(len(columns))), "double"
        )[F.col(POSITION)]
        for k in range(len(ranks))
    ]
    x = F.col(VALUE)
    clamped = F.when(x < edge_cols[0], edge_cols[0]).when(
        x > edge_cols[-1], edge_cols[-1]
    )
    for end, next_start in zip(edge_cols[1::2], edge_cols[2::2]):
        clamped = clamped.when((end < x) & (x < next_start), end)
    return value_counts(
        long_df.withColumn(VALUE, clamped.otherwise(x)), [POSITION], VALUE
    )


def compute_column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute :func:`exact_quantiles` over whole columns, keyed by ``POSITION``."""
    return exact_quantiles(
        compute_bracketed_counts(df, columns, quantiles), [POSITION], VALUE, quantiles
    )


def compute_box_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``n``, exact quartiles, whiskers (min and max within the fences) and the outlier count per group."""
    counts_df = value_counts(df, keys, value_col)
    return _with_whiskers(
        exact_quantiles(counts_df, keys, value_col), counts_df, keys, value_col
    )


def _with_whiskers(
    quartiles_df: DataFrame, counts_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    quartile_lookup = Lookup(materialize(quartiles_df), keys)
    x = F.col(value_col)
    q1 = F.col("q1")
    q3 = F.col("q3")
    fence_offset = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = x.between(
        q1 - fence_offset - FENCE_TOLERANCE, q3 + fence_offset + FENCE_TOLERANCE
    )
    return (
        quartile_lookup.join(counts_df)
        .groupBy(*keys)
        .agg(
            *(F.first(name).alias(name) for name in ("n", *QUARTILES)),
            F.min(F.when(is_inlier, x)).alias("whisker_low"),
            F.max(F.when(is_inlier, x)).alias("whisker_high"),
            total(F.when(~is_inlier, F.col("count"))).alias("n_outliers"),
        )
    )
