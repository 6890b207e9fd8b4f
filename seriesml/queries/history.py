"""Queries over the lookback history used to compute features for new readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.operators.blocks import BlockedTable
from seriesml.operators.cleaning import filter_complete_readings
from seriesml.operators.history import (
    BACKLOG_ORDER,
    tag_as_live,
    union_with_history,
    get_latest_per_series,
    build_initial_history,
)
from seriesml.plans.history_store import HistoryStore
from seriesml.queries.inputs import read_arrivals, read_valid_archive, split_archive
from seriesml.schema import SHORT_HISTORY_LIMIT, SIGNALS
from seriesml.storage import materialize, new_output_path
from seriesml.streaming.feeds import split_into_increments


def _load_initial_history(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_archive(spark, data_dir)
    return build_initial_history(split.train, census=split.train_census)


def tail_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 80 readings for each provider."""
    latest_df = get_latest_per_series(
        read_valid_archive(spark, data_dir), SHORT_HISTORY_LIMIT
    )
    return latest_df.select(
        "row_id", "provider", "recency", "datetime", *SIGNALS, "process"
    )


def extract_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorer's initial history: each provider's latest 1000 training readings, without labels."""
    history_df = _load_initial_history(spark, data_dir)
    return history_df.select(
        F.col("source_id").alias("row_id"), "provider", "datetime", *SIGNALS
    )


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new readings to each provider's history and number the rows in batch scoring order."""
    history_df = materialize(_load_initial_history(spark, data_dir))
    combined_df = union_with_history(
        history_df,
        tag_as_live(filter_complete_readings(read_arrivals(spark, data_dir))),
    )
    numbered_df = BlockedTable.cut(combined_df, ["provider"], BACKLOG_ORDER).numbered(
        "seq"
    )
    return numbered_df.select(
        (~F.col("is_new")).alias("is_history"),
        "source_id",
        "provider",
        "seq",
        "datetime",
        *SIGNALS,
    )


def refresh_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge all incoming readings into the history store and return its contents."""
    store = HistoryStore(spark, new_output_path(spark, "history")).initialize(
        split_archive(spark, data_dir).train
    )
    for increment_df in split_into_increments(
        read_arrivals(spark, data_dir), "arrival_id", n=3
    ):
        store.merge(increment_df)
    return store.read()
