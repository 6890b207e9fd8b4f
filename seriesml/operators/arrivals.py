"""Analyze how arrival order affects features. ``arrivals`` are complete readings with an ``arrival_id``."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import seconds_between
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.features import FeatureSpec, add_features, add_online_features
from seriesml.operators.history import HISTORY_ORDER, tag_as_live, union_with_history


def compute_online_features(
    history: DataFrame, arrivals: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute features for each arrival, treating it as the latest row after the history and earlier arrivals."""
    readings_df = union_with_history(history, tag_as_live(arrivals), spec.series)
    readings_df = readings_df.select(
        "arrival_id", spec.series, *HISTORY_ORDER, *spec.signals
    )
    return add_online_features(
        readings_df, replace(spec, order=HISTORY_ORDER), "arrival_id"
    )


def late_arrivals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return arrivals with an earlier event time than their predecessor, the provider's latest reading so far."""
    blocked_table = BlockedTable.cut(
        union_with_history(history, tag_as_live(arrivals)), ["provider"], ["arrival_id"]
    )
    latest = F.col("latest")
    return (
        blocked_table.running_max("latest", F.struct(*HISTORY_ORDER, "value"))
        .where(F.col("is_new") & (F.col("datetime") < latest["datetime"]))
        .select(
            "arrival_id",
            "provider",
            "datetime",
            latest["source_id"].alias("predecessor_id"),
            seconds_between("datetime", latest["datetime"]).alias("late_seconds"),
            (F.col("value") - latest["value"]).alias("value_diff_1"),
        )
    )


def compute_online_and_batch_features(
    arrivals: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute each feature in arrival order as ``online_<name>`` and in event-time order as ``batch_<name>``."""
    spec = replace(spec, order=("datetime", "arrival_id"))

    def add_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.withColumnsRenamed({name: prefix + name for name in spec.names})

    readings_df = arrivals.select(spec.series, *spec.order, *spec.signals)
    batch_df = add_prefix(
        add_features(readings_df, spec).select("arrival_id", *spec.names), "batch_"
    )
    return add_prefix(
        add_online_features(readings_df, spec, "arrival_id"), "online_"
    ).join(batch_df, "arrival_id")
