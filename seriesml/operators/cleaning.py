"""Validate readings and normalize their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import count_true, finite_or_null, is_binary
from seriesml.operators.blocks import BlockedTable
from seriesml.schema import (
    SERIES,
    SIGNALS,
    PANDAS_INDEX_COLUMN,
    TIME_ORDER,
    require_columns,
)


def nullify_non_finite_signals(
    df: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Replace NaN and infinite values with null in the signal columns present in ``df``."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            signal: finite_or_null(signal)
            for signal in signals
            if signal in existing_columns
        }
    )


def _event_time() -> Column:
    return F.col("datetime").try_cast("timestamp_ntz")


def filter_valid_readings(readings: DataFrame, series: str = SERIES) -> DataFrame:
    """Return readings with a non-null series key and a valid timestamp, replacing non-finite signals with null."""
    require_columns(readings, ("datetime", series))
    parsed_df = readings.withColumn("datetime", _event_time())
    return nullify_non_finite_signals(
        parsed_df.where(F.col(series).isNotNull() & F.col("datetime").isNotNull())
    )


def get_rejected_readings(readings: DataFrame) -> DataFrame:
    """Return the raw readings that :func:`filter_valid_readings` drops, with a ``reason`` column."""
    is_provider_null = F.col("provider").isNull()
    reason = F.when(is_provider_null, "no provider").otherwise("no datetime")
    return readings.where(is_provider_null | _event_time().isNull()).withColumn(
        "reason", reason
    )


def normalize_readings(readings: DataFrame) -> DataFrame:
    """Return valid readings with a per-provider row number ``seq``, replacing labels other than 0 and 1 with null."""
    valid_df = filter_valid_readings(readings.drop(PANDAS_INDEX_COLUMN, "seq"))
    valid_df = valid_df.withColumn(
        "process", F.when(is_binary("process"), F.col("process").cast("int"))
    )
    return BlockedTable.cut(valid_df, ["provider"], TIME_ORDER).numbered("seq")


def _required_columns(series: str) -> tuple[str, ...]:
    return *SIGNALS, "datetime", series


def first_missing_field(series: str = SERIES) -> Column:
    """Return the name of the first required field that is null. NaN and infinite values count as present."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), name) for name in _required_columns(series))
    )


def filter_complete_readings(readings: DataFrame, series: str = SERIES) -> DataFrame:
    """Keep incoming readings that have all required fields, then replace non-finite signals with null."""
    require_columns(readings, _required_columns(series))
    return nullify_non_finite_signals(
        readings.where(first_missing_field(series).isNull())
    )


def filter_incomplete_readings(readings: DataFrame, series: str = SERIES) -> DataFrame:
    """Return incoming readings that are missing a required field, adding ``first_missing`` and ``n_missing``."""
    require_columns(readings, _required_columns(series))
    n_missing = count_true(F.col(name).isNull() for name in _required_columns(series))
    flagged_df = readings.withColumns(
        {"first_missing": first_missing_field(series), "n_missing": n_missing}
    )
    return flagged_df.where(F.col("first_missing").isNotNull())


def build_incomplete_quarantine_rows(
    readings: DataFrame, series: str = SERIES
) -> DataFrame:
    """Return incomplete readings with a ``reason`` column, for writing to a quarantine table."""
    reason = F.concat(F.lit("missing "), "first_missing").alias("reason")
    return filter_incomplete_readings(readings, series).select(
        *readings.columns, reason
    )
