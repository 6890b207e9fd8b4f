"""Write evaluation reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.operators.curves import (
    compute_pr_curve,
    compute_roc_curve,
    compute_metrics,
    build_threshold_table,
)
from seriesml.operators.metrics import build_confusion_matrix
from seriesml.schema import DECISION_THRESHOLD
from seriesml.storage import materialize, replacing, write_tables

CONFUSION_HEADER = ("", "Predicted Negative", "Predicted Positive")


def _safe_folder_name(key: str) -> Column:
    """Build a portable folder name, with a hash suffix to keep it unique even on case-insensitive file systems."""
    sanitized = F.left(
        F.regexp_replace(F.col(key).cast("string"), r"[^\w.-]", "_"), F.lit(100)
    )
    return F.concat_ws("-", sanitized, F.lower(F.hex(F.xxhash64(key))))


def write_confusion_csv(counts: DataFrame, keys: Sequence[str], output: str) -> None:
    """Write one CSV file per row of confusion counts to ``output/confusion_matrix``, partitioned by ``keys``."""
    matrix = build_confusion_matrix(
        counts.withColumns({key: _safe_folder_name(key) for key in keys}), keys
    )
    partitioned = matrix.repartition(*keys) if keys else matrix.coalesce(1)
    formatted = partitioned.sortWithinPartitions(*keys, "actual").toDF(
        *keys, *CONFUSION_HEADER
    )
    with replacing(counts.sparkSession, f"{output}/confusion_matrix") as target:
        formatted.write.partitionBy(*keys).csv(target, header=True, emptyValue="")


def write_report(
    scores: DataFrame,
    output: str,
    keys: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Write ``metrics``, ``confusion_matrix``, ``pr_curve`` and ``roc_curve``, and return the stored metrics."""
    thresholds = materialize(build_threshold_table(scores, keys))
    builders = {
        "metrics": lambda: compute_metrics(thresholds, keys, threshold),
        "pr_curve": lambda: compute_pr_curve(thresholds, keys),
        "roc_curve": lambda: compute_roc_curve(thresholds, keys),
    }
    metrics = write_tables(scores.sparkSession, output, builders)["metrics"]
    write_confusion_csv(metrics, keys, output)
    return metrics
