"""Spark session settings that control partitioning and broadcasting in the library."""

from __future__ import annotations

from pyspark.sql import SparkSession

MIN_BLOCK_ROWS = "spark.seriesml.minBlockRows"
BROADCAST_BYTES = "spark.seriesml.broadcastBytes"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_min_block_rows(spark: SparkSession) -> int:
    """Return the minimum rows per series block. Sorting this many rows in one task is faster than splitting them."""
    return int(spark.conf.get(MIN_BLOCK_ROWS, "100000"))


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table or forest is broadcast in full."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))
