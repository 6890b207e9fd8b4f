"""Queries for sampling intervals and window sizes per series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.operators import sampling
from seriesml.operators.lookup import Lookup
from seriesml.queries.inputs import read_archive, read_valid_archive
from seriesml.sources.tables import read_table


def sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in seconds between each reading and the previous one in its series."""
    gaps_df = sampling.gaps(read_valid_archive(spark, data_dir))
    return gaps_df.select(
        "row_id",
        "provider",
        "datetime",
        sampling.micros_to_seconds("gap").alias("gap_seconds"),
    )


def sampling_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact sampling interval statistics per provider."""
    return sampling.compute_gap_profile(read_valid_archive(spark, data_dir))


def sampling_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sampling interval quantiles per provider, including the 99th percentile to reveal outages."""
    return sampling.approximate_gap_profile(read_valid_archive(spark, data_dir))


def sampling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps much longer than the provider's typical sampling interval."""
    return sampling.detect_outages(read_valid_archive(spark, data_dir))


def auto_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each provider's window sizes from its modal gap and, for comparison, from its median gap."""
    return sampling_profile(spark, data_dir).select(
        "provider",
        "modal_gap",
        sampling.window_sizes_for_gap("modal_gap").alias("windows"),
        F.col("median").alias("median_gap"),
        sampling.window_sizes_for_gap("median").alias("median_windows"),
    )


def window_plan_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reading to its provider's configured window sizes, which are null if there is no plan."""
    plan_lookup = Lookup(
        sampling.normalize_window_plan(read_table(spark, data_dir, "window_plans")),
        ["provider"],
    )
    joined_df = plan_lookup.join(
        read_archive(spark, data_dir).where(F.col("provider").isNotNull()), "left"
    )
    return joined_df.select(
        "row_id", "provider", F.col("windows").isNotNull().alias("has_plan"), "windows"
    )
