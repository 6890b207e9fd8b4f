"""Merge the captures of many archives into one index, ordered by URL key and time, with each URL's history.

This is an external merge sort. The key space is partitioned into ranges of bounded size, each task sorts its captures
into runs, and each range merges its slices of all runs with a loser tree. Partitioning uses the full sort key, so a hot
URL with a third of all captures spans many ranges; one summary per range carries its history across the boundaries.

A null URL gets an empty key and a null timestamp sorts first. Ties are broken by archive and offset, and duplicate
rows each get their own position.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from seriesml.llm.urls import extract_host, extract_path, extract_query
from seriesml.operators.blocks import BLOCK, BlockedTable
from seriesml.settings import get_shuffle_partitions
from seriesml.storage import materialize

Item = TypeVar("Item")

MAX_RANGE_CAPTURES = 250_000
_SORT_COLUMNS = ("url_key", "time_key", "archive_key", "offset_key")


def url_key(url: Column | str) -> Column:
    """The sort-friendly form ``com,example)/path?query``, without scheme, ``www.``, default port and fragment."""
    host = F.regexp_replace(
        extract_host(url), r"^(?:[^@]*@)?(?:www\.)?|:(?:80|443)$", ""
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.lit(")"),
        path,
        extract_query(url),
    )
    return F.coalesce(F.when(extract_host(url) != "", key), url, F.lit(""))


def loser_tree_merge(runs: Sequence[Iterable[Item]]) -> Iterator[Item]:
    """Merge sorted runs. Each internal node stores the losing run, so an item needs one comparison per level."""
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def sorts_before(a: int, b: int) -> bool:
        return heads[b] is None or (heads[a] is not None and heads[a] < heads[b])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if sorts_before(a, b) else (b, a)
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def build_capture_index(
    captures: DataFrame, range_captures: int = MAX_RANGE_CAPTURES
) -> DataFrame:
    """Return the records from :func:`read_archives` without payloads, each with its position in the index.

    ``position`` is the global row number and ``capture_number`` the row number within the ``url_key``, both 1-based.
    ``is_changed`` is true if the URL has a previous capture and the payload differs from it.
    """
    metadata_columns = [
        "archive",
        "offset",
        "length",
        "record_type",
        "page_id",
        "url",
        "fetched_at",
    ]
    metadata_columns += ["payload_bytes", "payload_digest", "refers_to"]
    sort_keys = (
        url_key("url"),
        F.coalesce(F.unix_micros("fetched_at"), F.lit(-(1 << 63))),
        F.coalesce("archive", F.lit("")),
        F.zeroifnull("offset"),
    )
    entries = materialize(
        captures.select(
            *metadata_columns,
            *(key.alias(name) for name, key in zip(_SORT_COLUMNS, sort_keys)),
        )
    )
    merged = materialize(_sort_merge_ranges(entries, range_captures))
    continues_previous_range = F.col("url_key") == F.col("earlier.url_key")
    capture_number = F.col("number") + F.when(
        continues_previous_range, F.col("earlier.number")
    ).otherwise(0)
    previous_digest = F.when(F.col("number") > 1, F.col("previous_digest")).otherwise(
        F.col("earlier.payload_digest")
    )
    return merged.join(F.broadcast(_compute_range_offsets(merged)), BLOCK).select(
        (F.col("n_before") + F.col("rank")).alias("position"),
        "url_key",
        capture_number.alias("capture_number"),
        (
            (capture_number > 1) & ~previous_digest.eqNullSafe(F.col("payload_digest"))
        ).alias("is_changed"),
        *metadata_columns,
    )


def _sort_merge_ranges(entries: DataFrame, range_captures: int) -> DataFrame:
    """Range-partition and sort entries, adding ``rank``, per-URL ``number`` and ``previous_digest`` in each range."""
    n_entries = entries.count()
    n_partitions = max(
        get_shuffle_partitions(entries.sparkSession),
        math.ceil(n_entries / range_captures),
    )
    blocked_entries = BlockedTable.cut(
        entries,
        (),
        _SORT_COLUMNS,
        n_rows=n_entries,
        block_rows=max(1, n_entries // n_partitions),
    ).rows
    arrow_schema = to_arrow_schema(blocked_entries.schema)

    def slice_runs(runs: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs:
            blocks, starts, lengths = np.unique(
                run[BLOCK].to_numpy(), return_index=True, return_counts=True
            )
            slices = [
                run.slice(*span).serialize().to_pybytes()
                for span in zip(starts, lengths)
            ]
            yield pa.record_batch(
                {BLOCK: blocks, "slice": pa.array(slices, pa.binary())}
            )

    def merge_slices(slices: pa.Table) -> pa.Table:
        runs = [
            pa.ipc.read_record_batch(serialized.as_py(), arrow_schema)
            for serialized in slices["slice"]
        ]
        rows = pa.Table.from_batches(runs)
        keys = list(
            zip(*(rows[name].to_pylist() for name in _SORT_COLUMNS), range(len(rows)))
        )
        offsets = np.cumsum([0, *map(len, runs)])
        rows = rows.take(
            [
                key[-1]
                for key in loser_tree_merge(
                    [keys[a:b] for a, b in zip(offsets, offsets[1:])]
                )
            ]
        )
        urls = rows["url_key"].to_numpy()
        rank = np.arange(1, len(rows) + 1)
        url_start_rank = np.maximum.accumulate(
            rank * np.append(True, urls[1:] != urls[:-1])
        )
        previous_digest = pa.array(
            [None, *rows["payload_digest"].to_pylist()[:-1]], pa.string()
        )
        new_columns = {
            "rank": rank,
            "number": rank - url_start_rank + 1,
            "previous_digest": previous_digest,
        }
        return pa.table(dict(zip(rows.column_names, rows.columns)) | new_columns)

    runs = blocked_entries.sortWithinPartitions(BLOCK, *_SORT_COLUMNS).mapInArrow(
        slice_runs, f"{BLOCK} int, slice binary"
    )
    output_schema = StructType(
        [
            *blocked_entries.schema,
            *StructType.fromDDL("rank long, number long, previous_digest string"),
        ]
    )
    return (
        runs.repartition(n_partitions, BLOCK)
        .groupBy(BLOCK)
        .applyInArrow(merge_slices, output_schema.toNullable())
    )


def _compute_range_offsets(merged: DataFrame) -> DataFrame:
    """Return each range's row offset and the capture preceding it. ``BlockedTable`` bounds the number of ranges."""
    last_capture = F.max_by(
        F.struct("url_key", "number", "payload_digest"), "rank"
    ).alias("last")
    range_summaries = merged.groupBy(BLOCK).agg(F.count("*").alias("n"), last_capture)
    capture_number = F.sum("last.number").over(
        Window.partitionBy("last.url_key").orderBy(BLOCK)
    )
    numbered_summaries = range_summaries.withColumn("full_number", capture_number)
    range_window = Window.orderBy(BLOCK)
    return numbered_summaries.select(
        BLOCK,
        (F.sum("n").over(range_window) - F.col("n")).alias("n_before"),
        F.lag(F.col("last").withField("number", F.col("full_number")))
        .over(range_window)
        .alias("earlier"),
    )
