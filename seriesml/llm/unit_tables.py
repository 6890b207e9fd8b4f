"""Count tokens, such as words or byte n-grams, and sum vocabulary values over the tokens of each text.

The vocabulary grows with the corpus, so only its most frequent tokens are broadcast, up to ``max_broadcast_tokens``.
The remaining tokens are looked up with a join, which avoids skew because the hot keys have already been handled. The
texts themselves are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.llm.rows import broadcast_by_value
from seriesml.storage import materialize

MAX_BROADCAST_TOKENS = 1_000_000
_MAX_BROADCAST_TOKEN_BYTES = 32
_HASH_POWERS = np.full(_MAX_BROADCAST_TOKEN_BYTES, 1_099_511_628_211).cumprod()
# Bound task memory by limiting the text tokenized at once and the partial counts buffered for aggregation.
PIECE_BYTES, PIECE_TEXTS = 1 << 20, 1 << 15
_MAX_PENDING_COUNTS = 600_000


class TokenBatch(NamedTuple):
    """Dictionary-encoded tokens. Per occurrence, ``which`` indexes ``distinct`` and ``owners`` indexes the texts."""

    distinct: pa.Array
    which: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class Tokenizer:
    """Wraps a ``split`` function that tokenizes up to ``PIECE_TEXTS`` texts into one or more token batches."""

    split: Callable[[pa.Array], Iterator[TokenBatch]]
    sql_type: str
    arrow_type: pa.DataType

    def pieces(self, texts: pa.Array) -> Iterator[TokenBatch]:
        sizes = pc.binary_length(texts).to_numpy().clip(min=PIECE_BYTES // PIECE_TEXTS)
        for _, start, n_texts in zip(
            *np.unique(
                sizes.cumsum() // PIECE_BYTES, return_index=True, return_counts=True
            )
        ):
            for unique_tokens, token_idx, text_idx in self.split(
                texts.slice(start, n_texts)
            ):
                yield TokenBatch(unique_tokens, token_idx, start + text_idx)


@dataclass(frozen=True)
class VocabularyTable:
    """A materialized table with one row per corpus token (``unit``), its count ``n_all`` and the ``values`` columns."""

    units: Tokenizer
    rows: DataFrame
    values: Sequence[str]

    def head(self, max_tokens: int) -> pa.Table:
        """Return up to ``max_tokens`` of the most frequent short tokens, taking only whole log2 frequency buckets."""
        short_tokens = self.rows.where(
            F.octet_length(F.col("unit").cast("string")) <= _MAX_BROADCAST_TOKEN_BYTES
        )
        buckets = (
            short_tokens.groupBy(F.floor(F.log2("n_all")).alias("octave"))
            .count()
            .toArrow()
            .sort_by("octave")
        )
        top_buckets = buckets["octave"].to_numpy()[
            buckets["count"].to_numpy()[::-1].cumsum()[::-1] <= max_tokens
        ]
        frequent_tokens = short_tokens.where(
            F.floor(F.log2("n_all")) >= int(top_buckets.min(initial=64))
        )
        return frequent_tokens.select(
            "unit", *(F.col(name).cast("double") for name in self.values)
        ).toArrow()


class _TokenLookup:
    """A token-to-values lookup sorted by hash. Unlike a Python dict, it adds only 8 bytes of overhead per token.

    On a hash collision only the first token is found. The other falls back to the join, like any non-broadcast token.
    """

    def __init__(self, tokenizer: Tokenizer, table: pa.Table):
        batches = table.to_batches(PIECE_BYTES // _MAX_BROADCAST_TOKEN_BYTES)
        hashes = np.concatenate(
            [np.empty(0, np.int64), *(_hash_tokens(batch["unit"]) for batch in batches)]
        )
        table = table.take(order := hashes.argsort())
        self.units = tokenizer
        self.hashes = hashes[order]
        self.keys = table["unit"].combine_chunks()
        self.values = [column.to_numpy() for column in table.columns[1:]]

    def apply(self, texts: pa.Array) -> list[pa.Array]:
        """Return, per text, the sum of each value column over matched tokens and then the list of unmatched tokens."""
        sums = np.zeros((len(self.values), len(texts)))
        n_unmatched = np.zeros(len(texts), np.int64)
        unmatched_tokens = [pa.array([], self.units.arrow_type)]
        for unique_tokens, token_idx, text_idx in self.units.pieces(texts):
            # Search in ascending hash order for CPU cache locality.
            hashes, inverse_idx = np.unique(
                _hash_tokens(unique_tokens), return_inverse=True
            )
            positions = self.hashes.searchsorted(hashes)[inverse_idx]
            candidates = self.keys.take(
                pa.array(positions, mask=positions == len(self.keys))
            )
            is_matched = (
                pc.equal(candidates, unique_tokens)
                .fill_null(False)
                .to_numpy(zero_copy_only=False)
            )
            for total, values in zip(sums, self.values):
                token_values = np.zeros(len(unique_tokens))
                token_values[is_matched] = values[positions[is_matched]]
                total += np.bincount(text_idx, token_values.take(token_idx), len(texts))
            unmatched_idx = np.flatnonzero(~is_matched.take(token_idx))
            unmatched_idx = unmatched_idx[
                text_idx[unmatched_idx].argsort(kind="stable")
            ]
            n_unmatched += np.bincount(text_idx[unmatched_idx], minlength=len(texts))
            unmatched_tokens.append(unique_tokens.take(token_idx[unmatched_idx]))
        unmatched = pa.ListArray.from_arrays(
            np.append(0, n_unmatched.cumsum()), pa.concat_arrays(unmatched_tokens)
        )
        return [*map(pa.array, sums), unmatched]


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Return integer tokens as is, or a polynomial hash of each string token's bytes. Strings must be non-empty."""
    if pa.types.is_integer(tokens.type) or not len(tokens):
        return tokens.cast(pa.int64()).to_numpy()
    binary = tokens.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :][
        : len(tokens) + 1
    ]
    data = np.frombuffer(binary.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts = offsets[:-1] - offsets[0]
    byte_positions = np.arange(len(data)) - starts.repeat(np.diff(offsets))
    return np.add.reduceat(
        data * _HASH_POWERS.take(byte_positions, mode="clip"), starts
    )


def count_token_frequencies(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Count each token (``unit``) in ``text`` over all rows (``n_all``) and rows flagged ``trains`` (``n_train``)."""

    def merge_counts(counts: list[pa.Table]) -> pa.Table:
        by_token = pa.concat_tables(counts).group_by("unit", use_threads=False)
        return by_token.aggregate(
            [("n_train", "sum"), ("n_all", "sum")]
        ).rename_columns(["unit", "n_train", "n_all"])

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending: list[pa.Table] = []
        for batch in batches:
            is_train = batch["trains"].to_numpy(zero_copy_only=False)
            for unique_tokens, token_idx, text_idx in tokenizer.pieces(batch["text"]):
                n_train, n_all = (
                    np.bincount(idx, minlength=len(unique_tokens))
                    for idx in (token_idx[is_train[text_idx]], token_idx)
                )
                pending.append(
                    pa.table(
                        {"unit": unique_tokens, "n_train": n_train, "n_all": n_all}
                    )
                )
                if sum(map(len, pending)) > _MAX_PENDING_COUNTS:
                    pending = [merge_counts(pending)]
                if len(pending[0]) > _MAX_PENDING_COUNTS // 2:
                    yield from pending.pop(0).to_batches()
        if pending:
            yield from merge_counts(pending).to_batches()
        pa.default_memory_pool().release_unused()

    counts = texts.select("text", "trains").mapInArrow(
        count_partition_tokens, f"unit {tokenizer.sql_type}, n_train long, n_all long"
    )
    return counts.groupBy("unit").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def sum_token_values(
    texts: DataFrame,
    tables: Sequence[VocabularyTable],
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Replace the ``text`` column with each table's value columns, summed over the text's tokens."""
    lookups = broadcast_by_value(
        texts.sparkSession,
        [
            _TokenLookup(table.units, table.head(max_broadcast_tokens))
            for table in tables
        ],
    )
    passthrough = texts.drop("text")
    fields = passthrough.dtypes
    for i, table in enumerate(tables):
        fields += [
            *((name, "double") for name in table.values),
            (f"rest{i}", f"array<{table.units.sql_type}>"),
        ]

    def sum_broadcast_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                column
                for lookup in lookups.value
                for column in lookup.apply(batch["text"])
            ]
            yield pa.record_batch(
                [*batch.drop_columns("text").columns, *results],
                [name for name, _ in fields],
            )

    partial_sums = texts.mapInArrow(
        sum_broadcast_values, ", ".join(map(" ".join, fields))
    )
    partial_sums = joined_sums = materialize(
        partial_sums.withColumn("row_number", F.monotonically_increasing_id())
    )
    for i, table in enumerate(tables):
        tail_values = partial_sums.select(
            "row_number", F.explode(f"rest{i}").alias("unit")
        ).join(table.rows, "unit")
        tail_sums = tail_values.groupBy("row_number").agg(
            *(F.sum(name).alias(f"rest_{name}") for name in table.values)
        )
        joined_sums = joined_sums.join(tail_sums, "row_number", "left")
    totals = (
        (F.col(name) + F.zeroifnull(f"rest_{name}")).alias(name)
        for table in tables
        for name in table.values
    )
    return joined_sums.select(*passthrough.columns, *totals)
