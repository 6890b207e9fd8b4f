"""Find and remove benchmark contamination in training documents.

Each document is scanned word by word with a suffix automaton built from the benchmark items, which tracks the longest
word sequence shared with any item. The corpus is not shuffled. Words are runs of ASCII letters, digits and non-ASCII
characters, with A-Z lowercased, so matching ignores ASCII case, punctuation and whitespace.

Null document and item texts have no words and never match. Rows that share an ``item_id`` count as one item. Items
with a null id are matched but omitted from ``item_ids``. Duplicate documents each produce their own result.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import with_pushdown_barrier
from seriesml.llm.rows import (
    KEY,
    ROW,
    document_join_key,
    pack_with_key,
    make_arrow_udf,
    broadcast_by_value,
    unpack_rows,
    encode_utf8,
)
from seriesml.llm.suffix_automaton import ROOT, SuffixAutomaton
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.lookup import Lookup
from seriesml.storage import materialize

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)
_LEAK_MATCHES_SCHEMA = f"struct<n_words: long, longest_match: long, item_ids: array<string>, spans: {_SPANS_SCHEMA}>"


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it has at least ``span_words`` words or covers at least ``item_coverage`` of its item.

    A document is dropped if more than ``document_coverage`` of its words leaked. Each automaton indexes at most
    ``shard_bytes`` of items plus one item, and uses about 100 times that much memory per Python worker. Larger
    benchmarks are matched shard by shard, which gives the same result but requires more scans of the corpus.
    """

    span_words: int = 10
    item_coverage: float = 1.0
    document_coverage: float = 0.5
    shard_bytes: int = 4 << 20

    def window(self, n_item_words: int) -> int:
        return max(
            1, min(self.span_words, math.ceil(self.item_coverage * n_item_words))
        )


class LeakMatches(NamedTuple):
    n_words: int
    longest_match: int
    item_ids: list[str]
    spans: list[tuple[int, ...]]


class LeakFinder:
    """Suffix automaton over benchmark items, with states annotated by the window sizes and item ids they match."""

    def __init__(
        self, items: Iterable[tuple[str | None, bytes]], thresholds: LeakThresholds
    ):
        tokenized_items = [
            (item_id, words) for item_id, text in items if (words := _tokenize(text))
        ]
        self.limits = thresholds
        self.automaton = automaton = SuffixAutomaton(
            words for _, words in tokenized_items
        )
        self.shortest = min(
            (thresholds.window(len(words)) for _, words in tokenized_items), default=1
        )
        self.windows: dict[int, dict[int, set[str | None]]] = defaultdict(dict)
        for item_id, words in tokenized_items:
            size = thresholds.window(len(words))
            for state in automaton.window_states(words, size):
                self.windows[state].setdefault(size, set()).add(item_id)
        self.nearest_marked = [ROOT] * len(automaton.depth)
        for state in sorted(
            range(1, len(automaton.depth)), key=automaton.depth.__getitem__
        ):
            self.nearest_marked[state] = (
                state
                if state in self.windows
                else self.nearest_marked[automaton.link[state]]
            )

    def find(self, text: bytes, shard_matches: list[dict] | None = None) -> LeakMatches:
        """Find leaks in ``text`` and merge them with the matches from other shards."""
        matches = self._find(text)
        for other in shard_matches or ():
            matches = matches._replace(
                longest_match=max(matches.longest_match, other["longest_match"]),
                item_ids=sorted({*matches.item_ids, *other["item_ids"]}),
                spans=_merge_spans(
                    [*matches.spans, *(tuple(span.values()) for span in other["spans"])]
                ),
            )
        return matches

    def mend(
        self, text: bytes, shard_matches: list[dict] | None = None
    ) -> tuple[bool, str | None]:
        """Return whether to keep the document, and its text with leaks removed (``None`` if nothing was removed)."""
        matches = self.find(text, shard_matches)
        if not matches.spans:
            return True, None
        first_words, end_words, starts, ends = zip(*matches.spans)
        if (
            sum(end_words) - sum(first_words)
            > self.limits.document_coverage * matches.n_words
        ):
            return False, None
        decoded_text = text.decode(errors="replace")
        cleaned_text = "".join(
            decoded_text[start:end] for start, end in zip((0, *ends), (*starts, None))
        )
        return not self._find(cleaned_text.encode()).spans, cleaned_text

    def _find(self, text: bytes) -> LeakMatches:
        words = _tokenize(text)
        longest_match = 0
        matched_windows = set()
        hits = []
        for end, state, length in self.automaton.matches(words, self.shortest):
            current_windows = []
            while state := self.nearest_marked[state]:
                current_windows += [
                    (size, state) for size in self.windows[state] if size <= length
                ]
                state = self.automaton.link[state]
            if current_windows:
                matched_windows.update(current_windows)
                hits.append((end - max(current_windows)[0], end))
                longest_match = max(longest_match, length)
        if not hits:
            return LeakMatches(len(words), 0, [], [])
        offsets = [
            word.span() for word in _WORD.finditer(text.decode(errors="replace"))
        ]
        spans = _merge_spans(
            (first, end, offsets[first][0], offsets[end - 1][1]) for first, end in hits
        )
        item_ids = set().union(
            *(self.windows[state][size] for size, state in matched_windows)
        ) - {None}
        return LeakMatches(len(words), longest_match, sorted(item_ids), spans)


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``longest_match``, ``item_ids``, ``spans`` and ``n_hit`` for each document.

    ``items`` must have ``item_id`` and ``text`` columns. ``item_ids`` is a sorted array of strings. Spans are disjoint
    and sorted, with zero-based, end-exclusive word and code point offsets. ``n_hit`` is the number of words they cover.
    """
    first_shard, *other_shards = _shard_items(items, thresholds)
    finder = _broadcast_leak_finder(first_shard, thresholds)
    text = encode_utf8(f"{ROW}.text")
    find_udf = make_arrow_udf(
        lambda *row: finder.value.find(*row), _LEAK_MATCHES_SCHEMA
    )
    keyed_df = _join_shard_matches(
        pack_with_key(documents, document_join_key()), text, other_shards, thresholds
    )
    matches_df = keyed_df.select(
        f"{KEY}.doc_id", find_udf(text, "elsewhere").alias("found")
    ).select("doc_id", "found.*")
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return matches_df.withColumn("n_hit", n_hit)


def remove_leaks(
    documents: DataFrame,
    items: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
) -> DataFrame:
    """Remove leaked spans from each document's ``text``, preserving all other columns.

    A document is dropped if its leaks exceed ``document_coverage``, or if removing a span creates a new leak.
    """
    first_shard, *other_shards = _shard_items(items, thresholds)
    finder = _broadcast_leak_finder(first_shard, thresholds)
    text = encode_utf8(f"{ROW}.text")
    clean_udf = make_arrow_udf(
        lambda *row: finder.value.mend(*row), "struct<stays: boolean, text: string>"
    )
    keyed_df = _join_shard_matches(
        pack_with_key(documents, document_join_key()), text, other_shards, thresholds
    )
    cleaned_df = keyed_df.select(
        ROW, KEY, with_pushdown_barrier(clean_udf(text, "elsewhere").alias("mended"))
    ).where("mended.stays")
    leak_free_df = _join_shard_matches(
        cleaned_df, encode_utf8("mended.text"), other_shards, thresholds
    ).where(F.col("elsewhere").isNull())
    return unpack_rows(
        leak_free_df.withColumn(
            ROW, F.col(ROW).withField("text", F.coalesce("mended.text", f"{ROW}.text"))
        )
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _shard_items(items: DataFrame, thresholds: LeakThresholds) -> list[DataFrame]:
    """Deduplicate the items and shard them by cumulative byte size. Always return at least one shard."""
    distinct_df = items.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    ).distinct()
    size = F.length("text") + F.zeroifnull(F.length("item_id"))
    ordered = BlockedTable.cut(
        distinct_df.withColumn("place", F.xxhash64("item_id", "text")), (), ["place"]
    )
    shard = F.floor((F.col("end") - size) / thresholds.shard_bytes).alias("shard")
    sharded_df = materialize(
        ordered.running_sums({"end": size}).select("item_id", "text", shard)
    )
    shard_ids = sharded_df.agg(F.collect_set("shard")).first()[0] or [0]
    return [
        sharded_df.where(F.col("shard") == shard_id).drop("shard")
        for shard_id in sorted(shard_ids)
    ]


def _broadcast_leak_finder(shard: DataFrame, thresholds: LeakThresholds) -> Broadcast:
    return broadcast_by_value(
        shard.sparkSession,
        LeakFinder(zip(*shard.toArrow().to_pydict().values()), thresholds),
    )


def _join_shard_matches(
    keyed_df: DataFrame,
    text: Column,
    shards: Sequence[DataFrame],
    thresholds: LeakThresholds,
) -> DataFrame:
    """Left-join the matches from ``shards`` as the ``elsewhere`` column, which is null for rows without matches.

    Shards are processed sequentially so a worker holds at most one at a time. Only their matches are materialized.
    """

    def materialize_matches(shard: DataFrame) -> DataFrame:
        finder = _broadcast_leak_finder(shard, thresholds)
        find_udf = make_arrow_udf(
            lambda content: finder.value.find(content), _LEAK_MATCHES_SCHEMA
        )
        matches_df = materialize(
            keyed_df.select(KEY, find_udf(text).alias("found")).where(
                F.col("found.longest_match") > 0
            )
        )
        finder.destroy()
        return matches_df

    if not shards:
        return keyed_df.withColumn(
            "elsewhere", F.lit(None).cast(f"array<{_LEAK_MATCHES_SCHEMA}>")
        )
    matches_by_key = reduce(DataFrame.union, map(materialize_matches, shards)).groupBy(
        KEY
    )
    return Lookup(
        materialize(matches_by_key.agg(F.collect_set("found").alias("elsewhere"))),
        [KEY],
    ).join(keyed_df, "left")


def _merge_spans(spans: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Merge overlapping or adjacent spans."""
    merged = []
    for first_word, end_word, start, end in sorted(spans):
        if merged and first_word <= merged[-1][1]:
            first_word, prev_end_word, start, prev_end = merged.pop()
            end_word = max(end_word, prev_end_word)
            end = max(end, prev_end)
        merged.append((first_word, end_word, start, end))
    return merged
