"""Sampling intervals of each series, and the window sizes inferred from them.

Gaps stay in integer microseconds until the last step, so that ties and rounding at halves are resolved exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import MICROS_PER_SECOND, as_column, micros_between
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.lookup import Lookup
from seriesml.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    exact_quantiles,
    value_counts,
)
from seriesml.schema import TIME_ORDER
from seriesml.storage import materialize

# Inferred window sizes are these multiples of the typical gap, each rounded to the nearest multiple of the step.
WINDOW_MULTIPLES = (1.0, 1.5, 2.0)
WINDOW_STEP = 10
GAP_STATISTICS = ("mean", "std", "min", "q1", "median", "q3", "max", "modal_gap")
# A gap longer than this multiple of the modal gap is an outage.
OUTAGE_FACTOR = 2
PREFIX = "_prefix"


def micros_to_seconds(micros: Column | str) -> Column:
    return as_column(micros) / MICROS_PER_SECOND


def gaps(
    readings: DataFrame, series: str = "provider", order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return each reading's keys, the previous reading's timestamp as ``gap_start`` and the ``gap`` in microseconds.

    The first column of ``order`` is the timestamp. Both added columns are null for the first reading of a series.
    """
    time_column = order[0]
    lagged = BlockedTable.cut(
        readings.select(series, *order), [series], order
    ).with_lags({"gap_start": (time_column, 1)})
    return lagged.withColumn("gap", micros_between("gap_start", time_column))


def _modal_gap_agg() -> Column:
    """Build an aggregate over gap counts that returns the most frequent gap, or the smallest of those tied.

    The built-in ``mode`` would gather all distinct gaps of a series in one task.
    """
    return F.min_by("gap", F.struct(-F.col("count"), "gap")).alias("modal_gap")


def _compute_modal_gaps(gaps_df: DataFrame, series: str) -> DataFrame:
    counts = gaps_df.groupBy(series, "gap").agg(F.count("gap").alias("count"))
    return counts.groupBy(series).agg(F.sum("count").alias("n"), _modal_gap_agg())


def _gap_stddev_agg() -> Column:
    """Aggregate gap counts to a sample standard deviation. Integer sums avoid precision loss on near-constant gaps."""
    gap, count = F.col("gap"), F.col("count")
    n = F.sum(count)
    gap_sum = F.sum(gap * count)
    sum_squares = F.sum(gap.cast("decimal(19, 0)") * gap * count)
    remainder = F.try_mod(gap_sum, n)
    integer_mean = F.try_divide((gap_sum - remainder).cast("decimal(19, 0)"), n).cast(
        "decimal(19, 0)"
    )
    centered_sum_squares = (sum_squares - integer_mean * (gap_sum + remainder)).cast(
        "double"
    )
    return F.sqrt(
        F.try_divide(centered_sum_squares - F.try_divide(remainder**2, n), n - 1)
    )


def compute_gap_profile(
    readings: DataFrame, series: str = "provider", order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return one row per series with its gap count ``n`` and the exact ``GAP_STATISTICS`` in seconds."""
    counts = value_counts(gaps(readings, series, order), [series], "gap")
    summary = counts.groupBy(series).agg(
        F.sum("count").alias("n"),
        F.try_divide(F.sum(F.col("gap") * F.col("count")), F.sum("count")).alias(
            "mean"
        ),
        _gap_stddev_agg().alias("std"),
        F.min("gap").alias("min"),
        F.max("gap").alias("max"),
        _modal_gap_agg(),
    )
    profile = summary.join(
        exact_quantiles(counts, [series], "gap").drop("n"), series, "left"
    )
    return profile.select(
        series, "n", *(micros_to_seconds(name).alias(name) for name in GAP_STATISTICS)
    )


def approximate_gap_profile(readings: DataFrame) -> DataFrame:
    """Cheaply profile the providers that have gaps, using approximate quartiles and 99th percentile, in seconds."""
    gap = micros_to_seconds("gap")
    return (
        gaps(readings)
        .where(F.col("gap").isNotNull())
        .groupBy("provider")
        .agg(
            F.count("*").alias("n"),
            F.avg(gap).alias("mean"),
            *approximate_quantiles(gap, {**QUARTILES, "p99": 0.99}),
            F.max(gap).alias("max"),
        )
    )


def normalize_window_sizes(sizes: Column | str) -> Column:
    """Deduplicate window sizes, drop those below 1 and sort ascending. A null array becomes empty."""
    sizes_or_empty = F.coalesce(as_column(sizes), F.array())
    return F.sort_array(
        F.array_distinct(F.filter(sizes_or_empty, lambda size: size >= 1))
    )


def window_sizes_for_gap(seconds: Column | str) -> Column:
    """Map a typical gap in seconds to window sizes in rows, rounding half to even: 60 and 61 give ``[60, 90, 120]``."""
    steps = (
        F.bround(as_column(seconds) * multiple / WINDOW_STEP)
        for multiple in WINDOW_MULTIPLES
    )
    return normalize_window_sizes(
        F.array(*(step.cast("long") * WINDOW_STEP for step in steps))
    )


def infer_window_plan(
    readings: DataFrame,
    series: str = "provider",
    order: Sequence[str] = TIME_ORDER,
    statistic: str = "modal_gap",
) -> DataFrame:
    """Return each series' ``n_rows`` and the ``windows`` inferred from a gap statistic (empty if it has no gaps)."""
    if statistic not in GAP_STATISTICS:
        raise ValueError(
            f"Unknown gap statistic '{statistic}'; choose from {', '.join(GAP_STATISTICS)}"
        )
    if statistic == "modal_gap":
        profile = _compute_modal_gaps(gaps(readings, series, order), series).withColumn(
            statistic, micros_to_seconds(statistic)
        )
    else:
        profile = compute_gap_profile(readings, series, order)
    return profile.select(
        series,
        (F.col("n") + 1).alias("n_rows"),
        window_sizes_for_gap(statistic).alias("windows"),
    )


def infer_prefix_window_plans(
    readings: DataFrame,
    prefixes: Sequence[Column],
    series: str = "provider",
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Compute the modal-gap :func:`infer_window_plan` for each prefix, indexed by ``PREFIX``, with a single sort.

    ``prefixes`` are predicates on the ``order`` columns that select increasingly long prefixes of all series.
    """
    gaps_df = gaps(readings.where(prefixes[-1]), series, order)
    counts_by_prefix = F.array(
        *(
            F.sum(F.when(prefix, F.col("gap").isNotNull().cast("long")))
            for prefix in prefixes
        )
    )
    return (
        gaps_df.groupBy(series, "gap")
        .agg(counts_by_prefix.alias("counts"))
        .select(series, "gap", F.posexplode("counts").alias(PREFIX, "count"))
        .where(F.col("count").isNotNull())
        .groupBy(PREFIX, series)
        .agg((F.sum("count") + 1).alias("n_rows"), _modal_gap_agg())
        .select(
            PREFIX,
            series,
            "n_rows",
            window_sizes_for_gap(micros_to_seconds("modal_gap")).alias("windows"),
        )
    )


def normalize_window_plan(plans: DataFrame, series: str = "provider") -> DataFrame:
    """Normalize a user-supplied table of ``windows`` per series, keeping only valid sizes."""
    return plans.select(series, normalize_window_sizes("windows").alias("windows"))


def detect_outages(readings: DataFrame) -> DataFrame:
    """Return the gaps longer than ``OUTAGE_FACTOR`` times their provider's most frequent positive gap."""
    positive_gaps = materialize(gaps(readings).where(F.col("gap") > 0))
    modal_gap_lookup = Lookup(
        materialize(_compute_modal_gaps(positive_gaps, "provider")), ["provider"]
    )
    return (
        modal_gap_lookup.join(positive_gaps)
        .where(F.col("gap") > OUTAGE_FACTOR * F.col("modal_gap"))
        .select(
            "row_id",
            "provider",
            "gap_start",
            F.col("datetime").alias("gap_end"),
            micros_to_seconds("gap").alias("gap_seconds"),
            micros_to_seconds("modal_gap").alias("usual_gap"),
            F.expr("gap div modal_gap - 1").alias("n_missed"),
        )
    )
