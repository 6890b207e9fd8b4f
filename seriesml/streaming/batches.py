"""Run a stream through ``foreachBatch`` with exactly-once output.

After a failure, Spark replays the last micro-batch with the same id and rows. Each batch writes to its own folder,
which makes writes idempotent: the replay replaces the output of the failed attempt.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesml.storage import cached, scratch_scope, write_table


def start(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: str,
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its id, checkpointing to ``output/checkpoint``.

    If ``every`` is a trigger interval, such as ``"10 seconds"``, the query runs until it is stopped. Otherwise it
    processes all available data and terminates.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), scratch_scope(batch.sparkSession):
            # Force a full pass so that every partition commits its state, regardless of what the handler reads.
            batch.count()
            handler(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_folder(output)
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def checkpoint_folder(output: str) -> str:
    return f"{output}/checkpoint"


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def append_batch(df: DataFrame, table: str, batch_id: int) -> DataFrame:
    """Write a batch to its own partition of a Parquet table, and read that partition back."""
    return write_table(df, batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch")
