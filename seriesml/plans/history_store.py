"""The persisted history table used to warm-start scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seriesml.operators.cleaning import (
    filter_complete_readings,
    build_incomplete_quarantine_rows,
)
from seriesml.operators.history import (
    OUT_OF_ORDER,
    merge_arrivals,
    build_initial_history,
)
from seriesml.schema import HISTORY_LIMIT, SERIES
from seriesml.storage import Versions, write_table, write_tables


class HistoryStore:
    """A versioned store of the latest ``limit`` readings per series.

    Every merge publishes a new version containing the ``history``, the batch's ``quarantine`` and the
    ``progress`` table. All three are committed atomically, so a merge is safe to interrupt or retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        limit: int = HISTORY_LIMIT,
        series: str = SERIES,
    ):
        self.spark = spark
        self.limit = limit
        self.series = series
        self._versions = Versions(spark, base_path)

    @property
    def path(self) -> str:
        """The path of the current history table."""
        return f"{self._versions.latest_path()}/history"

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def quarantined(self) -> DataFrame:
        """Return the readings rejected by any merge, with the rejection ``reason``."""
        merge_versions = self._versions.published()[1:]
        if not merge_versions:
            raise ValueError("No arrivals have been merged yet")
        return self.spark.read.parquet(
            *(
                f"{self._versions.path(version)}/quarantine"
                for version in merge_versions
            )
        )

    def initialize(self, train: DataFrame) -> HistoryStore:
        """Seed the store with the latest training readings, unless it already exists."""
        if self._versions.latest() is None:
            with self._versions.next_version() as version_path:
                write_table(
                    build_initial_history(train, self.limit, self.series),
                    f"{version_path}/history",
                )
                write_table(
                    _fingerprint_arrivals(self.spark.range(0).toDF("arrival_id")),
                    f"{version_path}/progress",
                )
        return self

    def merge(self, arrivals: DataFrame) -> None:
        """Merge an incremental batch. Batches are expected in ``arrival_id`` order.

        Rows at or below the ID high-water mark are skipped if they exactly replay one earlier batch, or several
        consecutive ones. Otherwise they are quarantined as out of order. No row is silently lost.
        """
        progress = self.spark.read.parquet(f"{self._versions.latest_path()}/progress")
        is_stale = (
            F.col("arrival_id") <= F.lit(progress.agg(F.max("last_id")).first()[0])
        ).eqNullSafe(True)
        new_df, stale_df = arrivals.where(~is_stale), arrivals.where(is_stale)
        if _is_replay(_fingerprint_arrivals(stale_df).first(), progress):
            if new_df.isEmpty():
                return
            stale_df = stale_df.limit(0)
        out_of_order_df = stale_df.withColumn("reason", F.lit(OUT_OF_ORDER))
        tables = {
            "history": lambda: merge_arrivals(
                self.read(),
                filter_complete_readings(new_df, self.series),
                self.limit,
                self.series,
            ),
            "quarantine": lambda: build_incomplete_quarantine_rows(
                new_df, self.series
            ).unionByName(out_of_order_df),
            "progress": lambda: progress.union(_fingerprint_arrivals(new_df))
            .union(_fingerprint_arrivals(stale_df))
            .dropna()
            .coalesce(1),
        }
        with self._versions.next_version() as version_path:
            write_tables(self.spark, version_path, tables)


def _fingerprint_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return a single-row fingerprint of the arrivals: their ID range, row count and ID checksum."""
    return arrivals.agg(
        F.min("arrival_id").alias("first_id"),
        F.max("arrival_id").alias("last_id"),
        F.count("*").alias("n_rows"),
        F.bit_xor(F.xxhash64(F.col("arrival_id").cast("long"))).alias("checksum"),
    )


def _is_replay(fingerprint: Row, progress: DataFrame) -> bool:
    if fingerprint.n_rows == 0:
        return True
    batches_in_range = progress.where(
        (F.col("first_id") >= fingerprint.first_id)
        & (F.col("last_id") <= fingerprint.last_id)
    )
    checksum_matches = F.bool_or(F.col("checksum") == fingerprint.checksum) | (
        F.bit_xor("checksum") == fingerprint.checksum
    )
    return bool(batches_in_range.agg(checksum_matches).first()[0])
