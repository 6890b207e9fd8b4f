"""Read stored tables as streaming sources."""

from __future__ import annotations

import math
import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from seriesml.functions.columns import literal_array
from seriesml.settings import get_shuffle_partitions
from seriesml.storage import exists, rename

# These limits keep each micro-batch small enough to cache, regardless of backlog size.
FILES_PER_BATCH = 10_000
_BACKFILL_ROWS_PER_PARTITION = 2_000_000


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    max_files: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet file or folder at ``path``, including any files added later.

    Files are read oldest first, at most ``max_files`` per micro-batch. Jobs that keep history sort the rows within
    each micro-batch themselves, and quarantine rows that arrive out of order in a later one.
    """
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # The file source needs a glob pattern to accept a single file or a folder that does not exist yet.
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.parquet(posixpath.join(folder, "{" + name + "}"))


def append_to_inbox(df: DataFrame, inbox: str) -> None:
    """Append rows to an inbox folder. If folder renames are atomic, a running job never sees a partial write."""
    delivery_id = uuid.uuid4().hex
    df.write.parquet(f"{inbox}/pending-{delivery_id}")
    rename(
        df.sparkSession,
        f"{inbox}/pending-{delivery_id}",
        f"{inbox}/delivery-{delivery_id}",
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows written to an inbox by :func:`append_to_inbox`."""
    return spark.readStream.schema(schema).parquet(f"{inbox}/delivery-*")


def _increment_number(df: DataFrame, arrival_col: str, n: int) -> Column:
    """Assign each row to one of ``n`` approximate quantile buckets of ``arrival_col``."""
    boundaries = df.agg(
        F.percentile_approx(arrival_col, [i / n for i in range(n)])
    ).first()[0] or [0]
    return F.size(
        F.filter(
            literal_array(boundaries[1:], "long"),
            lambda boundary: F.col(arrival_col) > boundary,
        )
    )


def split_into_increments(df: DataFrame, arrival_col: str, n: int) -> list[DataFrame]:
    """Split ``df`` into ``n`` consecutive ranges of ``arrival_col`` with roughly equal row counts."""
    increment = _increment_number(df, arrival_col, n)
    return [df.where(increment == i) for i in range(n)]


def backfill(
    df: DataFrame,
    arrival_col: str,
    inbox: str,
    start_job: Callable[[DataFrame], StreamingQuery],
) -> None:
    """Replay a stored table through a streaming job in ``arrival_col`` order, regardless of file order.

    A single pass stages the rows in the ``inbox`` folder as two or more increments of bounded size, which are published
    one at a time. For each increment, the job resumes from its checkpoint, processes the rows and stops.
    """
    spark = df.sparkSession
    delivery_id = uuid.uuid4().hex
    n = max(
        2,
        math.ceil(
            df.count() / (_BACKFILL_ROWS_PER_PARTITION * get_shuffle_partitions(spark))
        ),
    )
    staging = f"{inbox}/pending-{delivery_id}"
    df.withColumn("increment", _increment_number(df, arrival_col, n)).write.partitionBy(
        "increment"
    ).parquet(staging)
    staged_increments = [
        increment
        for increment in range(n)
        if exists(spark, f"{staging}/increment={increment}")
    ]
    for increment in staged_increments:
        rename(
            spark,
            f"{staging}/increment={increment}",
            f"{inbox}/delivery-{delivery_id}-{increment}",
        )
        start_job(read_inbox_stream(spark, inbox, df.schema)).awaitTermination()
    if not staged_increments:
        append_to_inbox(df, inbox)
        start_job(read_inbox_stream(spark, inbox, df.schema)).awaitTermination()
