"""Count tokens per document in flat, unindexed token files by scanning for separator tokens.

Files are split into byte blocks so that many tasks can read one large file in parallel. Each task finds the separators
in a block with a single vectorised comparison. Documents can span blocks, so a prefix scan over per-block summaries
gives each block the position of the previous separator and the number of documents that ended before it.

Consecutive separators delimit an empty document. Tokens after a file's last separator form a document with
``terminated`` set to false. Empty files and rows with a null path or size are skipped, and files are deduplicated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesml.llm.files import open_file
from seriesml.storage import materialize

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 16


def count_tokens(
    files: DataFrame,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each document's ``path``, per-file ``doc_index``, ``first_token``, ``n_tokens`` and ``terminated``.

    ``files`` lists the ``path`` and ``n_bytes`` of files containing only token ids of NumPy type ``dtype``. Positions
    are zero-based, and ``n_tokens`` excludes the separator. A file truncated mid-token is corrupt and fails the job.
    """
    blocks = materialize(_scan_blocks(files, separator, np.dtype(dtype), block_tokens))
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = blocks.select(
        "path",
        "block",
        F.zeroifnull(F.sum("n_ends").over(preceding_window)).alias("n_before"),
        F.coalesce(F.max("last_end").over(preceding_window), F.lit(-1)).alias(
            "end_before"
        ),
    )
    starts = F.transform(
        "ends", lambda _, i: F.coalesce(F.get("ends", i - 1), "end_before") + 1
    )
    bounds = F.posexplode(F.arrays_zip(starts.alias("starts"), "ends")).alias(
        "i", "bounds"
    )
    documents = blocks.join(block_offsets, ["path", "block"]).select(
        "path", "n_before", "file_tokens", bounds
    )
    start = F.col("bounds.starts")
    end = F.col("bounds.ends")
    return documents.select(
        "path",
        (F.col("n_before") + F.col("i")).alias("doc_index"),
        start.alias("first_token"),
        (end - start).alias("n_tokens"),
        (end < F.col("file_tokens")).alias("terminated"),
    )


def _scan_blocks(
    files: DataFrame, separator: int, dtype: np.dtype, block_tokens: int
) -> DataFrame:
    """Return the document end positions in each block, as token offsets from the start of the file."""
    block_bytes = block_tokens * dtype.itemsize
    valid_files = (
        files.select("path", F.col("n_bytes").cast("long"))
        .dropna()
        .where(F.col("n_bytes") > 0)
        .distinct()
    )
    blocks = valid_files.withColumn(
        "block",
        F.explode(F.sequence(F.lit(0), F.expr(f"(n_bytes - 1) div {block_bytes}"))),
    )
    n_blocks = blocks.count()
    n_tasks = max(
        1,
        min(n_blocks, files.sparkSession.sparkContext.defaultParallelism),
        n_blocks / _BLOCKS_PER_TASK,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, n_bytes, block in zip(*batch.to_pydict().values()):
                file_tokens, trailing_bytes = divmod(n_bytes, dtype.itemsize)
                if trailing_bytes:
                    raise ValueError(f"{path} ends inside a token id")
                with open_file(path) as file:
                    tokens = np.frombuffer(
                        file.read_at(block_bytes, block * block_bytes), dtype
                    )
                ends = np.flatnonzero(tokens == separator) + block * block_tokens
                if (
                    block * block_tokens + len(tokens) == file_tokens
                    and tokens[-1] != separator
                ):
                    ends = np.append(ends, file_tokens)
                summary = {
                    "n_ends": len(ends),
                    "last_end": ends.max(initial=-1),
                    "file_tokens": file_tokens,
                }
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, "block": block, **summary, "ends": ends}]
                )

    schema = "path string, block long, n_ends long, last_end long, file_tokens long, ends array<long>"
    return blocks.repartition(math.ceil(n_tasks)).mapInArrow(scan_partition, schema)
