"""Queries that validate and ingest raw input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesml.operators.cleaning import filter_incomplete_readings
from seriesml.plans.preparation import write_normalized
from seriesml.queries.inputs import read_archive, read_arrivals
from seriesml.schema import SIGNALS
from seriesml.sources.exports import check_exports, ingest_exports
from seriesml.sources.requests import write_validated_requests
from seriesml.sources.tables import read_table
from seriesml.storage import new_output_path


def check_export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CSV export for missing columns and lines with the wrong field count before ingestion."""
    return check_exports(read_table(spark, data_dir, "export_lines"))


def ingest_readings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into one typed table, quarantining invalid lines."""
    return ingest_exports(
        spark,
        read_table(spark, data_dir, "export_lines"),
        new_output_path(spark, "ingested"),
    )


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming readings that cannot be scored, each with its first missing required field."""
    return filter_incomplete_readings(read_arrivals(spark, data_dir)).select(
        "arrival_id", "first_missing", "n_missing"
    )


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each JSON request, writing valid and rejected requests separately."""
    return write_validated_requests(
        read_table(spark, data_dir, "score_requests"),
        new_output_path(spark, "validated"),
    )


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the archive, add per-series sequence numbers, then write and return the result."""
    normalized_df = write_normalized(
        read_archive(spark, data_dir), new_output_path(spark, "normalized")
    )
    return normalized_df.select(
        "row_id", "provider", "datetime", "seq", *SIGNALS, "process"
    )
