"""Column names, schemas and default settings shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Default series key and label columns. Models and history tables may use other names.
SERIES, LABEL = "provider", "process"
SIGNALS = ("start_value", "value", "speed", "level", "frequency", "status")
# The continuous signals, from which rolling and difference features are derived.
MAIN_SIGNALS = ("value", "level", "frequency", "speed")
# Fields required to score a reading, in validation order.
REQUIRED_FIELDS = (*SIGNALS, "datetime", "provider")
# Timestamps are not unique, so the row id breaks ties.
TIME_ORDER = ("datetime", "row_id")
# The column that pandas leaves behind when a CSV with an unnamed index is loaded and re-exported.
PANDAS_INDEX_COLUMN = "Unnamed: 0"
# Numeric identifier and label columns, which must never be used as features.
NON_PREDICTOR_COLUMNS = (
    "row_id",
    "arrival_id",
    "request_id",
    "source_id",
    "seq",
    PANDAS_INDEX_COLUMN,
    "process",
)

TEST_FRACTION = 0.2
N_FOLDS = 5
# Readings retained per series. The default covers all typical windows; the short limit covers only recent readings.
HISTORY_LIMIT = 1000
SHORT_HISTORY_LIMIT = 80
DECISION_THRESHOLD = 0.5

READINGS_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        *(StructField(signal, DoubleType()) for signal in SIGNALS),
        StructField("process", IntegerType()),
        StructField("datetime", TimestampNTZType()),
        StructField("provider", LongType()),
    ]
)


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise a ``ValueError`` naming the first of ``columns`` that is missing from ``df``, if any."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"The input has no '{missing[0]}' column")


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
