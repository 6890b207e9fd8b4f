"""General-purpose column expressions. Timestamp arithmetic is independent of the session time zone."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_array(names: Iterable[str]) -> Column:
    """Combine the named columns into an array of doubles. One SQL string is far cheaper to build than many Columns."""
    elements_sql = ", ".join(f"double({quoted(name)})" for name in names)
    return F.expr(f"array({elements_sql})").cast("array<double>")


def literal_array(values: Iterable[object], element_type: str) -> Column:
    """Build a constant array from JSON. ``lit`` would make one JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def with_pushdown_barrier(*columns: Column) -> Column:
    """Wrap the columns in a generator to block predicate pushdown, which would evaluate them repeatedly."""
    return F.inline_outer(F.array(F.struct(*columns)))


def finite_or_null(column: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = as_column(column).cast("double")
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(number) < float("inf"), number)


def is_binary(column: Column | str) -> Column:
    return as_column(column).isin(0, 1)


def safe_divide(
    numerator: Column, denominator: Column, otherwise: float = 0.0
) -> Column:
    """Return the quotient, or ``otherwise`` if the denominator is zero or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(otherwise))


def total(column: Column | str) -> Column:
    """Sum the column, returning zero instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return sum(
        (F.when(condition, 1).otherwise(0) for condition in conditions), F.lit(0)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    seconds = (as_column(end) - as_column(start)).cast("decimal(18, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / MICROS_PER_SECOND


def to_epoch_micros(time: Column | str) -> Column:
    return micros_between(F.expr(_EPOCH), time)


def from_epoch_micros(micros: Column | str) -> Column:
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * as_column(micros)


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert through the session time zone."""
    return as_column(time).cast("date").cast("timestamp_ntz") + F.expr(
        "INTERVAL '1' HOUR"
    ) * F.hour(time)
