"""Compute daily quality metrics for deployed models from a stream of labelled scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesml.functions.scores import class_scores, alias_scores
from seriesml.operators.metrics import compute_confusion_counts
from seriesml.storage import VersionedTable
from seriesml.streaming import batches

_KEYS = ["model_name", "day"]


def get_daily_table(spark: SparkSession, output: str) -> VersionedTable:
    return VersionedTable(spark, f"{output}/daily")


def start_daily_metrics(
    scores: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each model's daily confusion counts, precision, recall and F1 into :func:`get_daily_table`.

    Labels come from audits and may be arbitrarily late, so there is no watermark. The state is four counts per model
    and day, regardless of the number of scores.
    """
    table = get_daily_table(scores.sparkSession, output)

    def upsert(updates: DataFrame, batch_id: int) -> None:
        if table.is_published(batch_id):
            return
        if batch_id > 0:
            updates = updates.unionByName(
                table.read(batch_id - 1).join(updates, _KEYS, "left_anti")
            )
        table.write(updates, batch_id)

    dated_scores = scores.where(F.col("datetime").isNotNull()).withColumn(
        "day", F.col("datetime").cast("date")
    )
    daily_metrics = compute_confusion_counts(dated_scores, _KEYS).select(
        "*", *alias_scores(class_scores(1))
    )
    return batches.start(daily_metrics, upsert, output, every, mode="update")
