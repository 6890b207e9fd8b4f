"""Data profiling queries for the readings archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesml.operators import episodes, profiling
from seriesml.plans.exploration import explore
from seriesml.queries.inputs import read_archive
from seriesml.storage import new_output_path

PREVIEW_ROWS = 5


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profiling tables and return a summary per provider."""
    return explore(
        spark, read_archive(spark, data_dir), new_output_path(spark, "exploration")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first raw readings in file order."""
    return read_archive(spark, data_dir).orderBy("row_id").limit(PREVIEW_ROWS)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its counts of missing and non-missing values."""
    return profiling.profile_columns(read_archive(spark, data_dir).drop("row_id"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's count, mean, standard deviation, min, max and exact quartiles."""
    return profiling.describe(read_archive(spark, data_dir).drop("row_id"))


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate signal quartiles in a single pass, with a relative rank error of at most 0.0001."""
    return profiling.describe_approximately(read_archive(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations among the signals and the label."""
    return profiling.compute_correlation_matrix(read_archive(spark, data_dir))


def histogram_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 50-bin histograms of the main signals for active and inactive readings."""
    return profiling.compute_histograms(read_archive(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the main signals per provider and label."""
    return profiling.compute_box_stats_by_provider(read_archive(spark, data_dir))


def box_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the main signals per label, across all providers."""
    return profiling.compute_box_stats_by_class(read_archive(spark, data_dir))


def series_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full-resolution time series of the main signals per provider and label."""
    return profiling.build_traces(read_archive(spark, data_dir))


def series_traces_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the main signals to hourly min, mean and max for plotting."""
    return profiling.build_hourly_traces(read_archive(spark, data_dir))


def readings_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each provider's readings with missing values, duplicate timestamps or out-of-order timestamps."""
    return profiling.audit_data_quality(read_archive(spark, data_dir))


def process_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per run of consecutive readings in which a vessel's process was active."""
    return episodes.summarize_process_episodes(read_archive(spark, data_dir))
