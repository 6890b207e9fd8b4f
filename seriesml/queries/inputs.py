"""Shared input readers for the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesml.operators.cleaning import filter_valid_readings
from seriesml.operators.splits import TimeSplit, split_by_time
from seriesml.schema import TEST_FRACTION
from seriesml.sources.tables import read_table


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw labelled readings."""
    return read_table(spark, data_dir, "readings")


def read_valid_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled readings with a non-null provider and timestamp."""
    return filter_valid_readings(read_archive(spark, data_dir))


def split_archive(
    spark: SparkSession, data_dir: str, test_fraction: float = TEST_FRACTION
) -> TimeSplit:
    return split_by_time(read_archive(spark, data_dir), test_fraction)


def read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unlabelled live readings as received by the scorer."""
    return read_table(spark, data_dir, "live_readings")
