"""Maintain the recent readings of each series, used as lookback context for new readings.

A history table has the columns returned by :func:`get_history_columns`. ``source`` is ``archive`` or ``live``, and
``source_id`` is the reading's ``row_id`` or ``arrival_id`` respectively.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.operators.blocks import BlockedTable, TableProfile
from seriesml.operators.lookup import Lookup
from seriesml.schema import HISTORY_LIMIT, SERIES, SIGNALS, TIME_ORDER
from seriesml.storage import materialize

ARCHIVE, LIVE = "archive", "live"
# Rejection reason for an arrival received after a later one was already ingested.
OUT_OF_ORDER = "out of order"
# On equal timestamps, archived readings sort before live ones.
HISTORY_ORDER = ("datetime", "source", "source_id")
# Backlog readings sort after the history, regardless of their timestamps.
BACKLOG_ORDER = ("is_new", *HISTORY_ORDER)


def get_history_columns(series_col: str = SERIES) -> tuple[str, ...]:
    return "source", "source_id", series_col, "datetime", *SIGNALS


def get_latest_per_series(
    df: DataFrame,
    n: int,
    order_by: Sequence[str] = TIME_ORDER,
    series_col: str = SERIES,
    census: TableProfile | None = None,
) -> DataFrame:
    """Return the latest ``n`` readings per series, ranked by ``recency`` (1 is the latest)."""
    return BlockedTable.cut_by(
        census or TableProfile.take(df), df, [series_col], order_by
    ).last_rows(n, "recency")


def tag_as_archived(readings_df: DataFrame) -> DataFrame:
    return readings_df.withColumns(
        {"source": F.lit(ARCHIVE), "source_id": F.col("row_id")}
    )


def tag_as_live(arrivals_df: DataFrame, arrival_col: str = "arrival_id") -> DataFrame:
    return arrivals_df.withColumns(
        {"source": F.lit(LIVE), "source_id": F.col(arrival_col)}
    )


def build_initial_history(
    train_df: DataFrame,
    limit: int = HISTORY_LIMIT,
    series_col: str = SERIES,
    census: TableProfile | None = None,
) -> DataFrame:
    """Build a scorer's initial history from the latest ``limit`` training readings per series, without labels."""
    return tag_as_archived(
        get_latest_per_series(train_df, limit, TIME_ORDER, series_col, census)
    ).select(*get_history_columns(series_col))


def union_with_history(
    history: DataFrame, new_df: DataFrame, series_col: str = SERIES
) -> DataFrame:
    """Union the history with new readings, flagged by ``is_new``. Process the result in ``BACKLOG_ORDER``."""
    existing_df = history.select(
        *get_history_columns(series_col), F.lit(False).alias("is_new")
    )
    return new_df.withColumn("is_new", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )


def merge_arrivals(
    history: DataFrame,
    arrivals_df: DataFrame,
    limit: int = HISTORY_LIMIT,
    series_col: str = SERIES,
) -> DataFrame:
    """Merge complete arrivals into the history, keeping each series' last arrival (even if late) and latest readings.

    The result is the same whether arrivals are merged one by one, incrementally or all at once. Series without
    arrivals pass through unsorted.
    """
    last_ids = Lookup(
        materialize(
            arrivals_df.groupBy(series_col).agg(F.max("arrival_id").alias("last_id"))
        ),
        [series_col],
    )
    existing_df = last_ids.join(history, "left_semi").withColumn(
        "is_last", F.lit(False)
    )
    new_df = last_ids.join(tag_as_live(arrivals_df)).withColumn(
        "is_last", F.col("arrival_id") == F.col("last_id")
    )
    merged_df = get_latest_per_series(
        existing_df.unionByName(new_df.select(existing_df.columns)),
        limit,
        ("is_last", *HISTORY_ORDER),
        series_col,
    )
    return last_ids.join(history, "left_anti").unionByName(
        merged_df.select(history.columns)
    )
