"""Exploratory data analysis of an archive of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesml.operators import profiling
from seriesml.operators.cleaning import filter_valid_readings
from seriesml.operators.sampling import compute_gap_profile
from seriesml.schema import READINGS_SCHEMA
from seriesml.sources.tables import load_readings
from seriesml.storage import write_table, write_tables


def explore(spark: SparkSession, source: DataFrame | str, output: str) -> DataFrame:
    """Write the readings' profiling tables to ``output`` and return the saved per-provider overview."""
    readings = load_readings(spark, source)
    profiling_df = readings.select(*READINGS_SCHEMA.names).drop("row_id")
    tables = {
        "columns": lambda: profiling.profile_columns(profiling_df),
        "statistics": lambda: profiling.describe(profiling_df),
        "sampling": lambda: compute_gap_profile(filter_valid_readings(readings)),
        "classes": lambda: readings.groupBy("process").count(),
        "histograms": lambda: profiling.compute_histograms(readings),
        "boxes": lambda: profiling.compute_box_stats_by_provider(readings),
        "correlations": lambda: profiling.compute_correlation_matrix(readings),
    }
    gap_profile = write_tables(spark, output, tables)["sampling"]
    return write_table(
        profiling.summarize_providers(readings, gap_profile), f"{output}/overview"
    )
