import hashlib
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesml.llm.decontamination import (
    LeakFinder,
    LeakThresholds,
    find_leaks,
    remove_leaks,
)
from seriesml.llm.queries import benchmark_leaks
from seriesml.llm.suffix_automaton import SuffixAutomaton
from tests.llm.conftest import ITEM_SCHEMA
from tests.llm.support import to_row_multiset, documents, generate_text
from tests.support import table

text_strategy = st.text("abc", max_size=14)


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def build_ngram_index(items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(1, len(words) - ngram_size + 1)):
                ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    return ngram_index


def reference_contamination(text, ngram_index):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for ngram_size in set(map(len, ngram_index)):
        for start in range(len(words) - ngram_size + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + ngram_size])):
                matched_positions.update(range(start, start + ngram_size))
                item_ids |= matched_ids
    return len(words), matched_positions, sorted(map(str, item_ids - {None}))


@given(st.lists(text_strategy, max_size=4), text_strategy)
def test_automaton_finds_longest_match_at_each_position(sequences, text):
    match_lengths = {
        end: length for end, _, length in SuffixAutomaton(sequences).matches(text, 1)
    }
    for end in range(1, len(text) + 1):
        common_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in sequence for sequence in sequences)
        ]
        assert match_lengths.get(end, 0) == max(common_lengths, default=0)


@given(st.lists(text_strategy, max_size=5), text_strategy, st.integers(1, 5))
def test_finds_all_ngram_matches_for_long_and_short_items(item_texts, text, ngram_size):
    items = [(str(item_id), " ".join(item)) for item_id, item in enumerate(item_texts)]
    finder = LeakFinder(
        [(item_id, item.encode()) for item_id, item in items],
        LeakThresholds(span_words=ngram_size),
    )
    n_words, _, item_ids, spans = finder.find(" ".join(text).encode())
    matched_positions = {
        position for start, end, *_ in spans for position in range(start, end)
    }
    assert (n_words, matched_positions, item_ids) == reference_contamination(
        " ".join(text), build_ngram_index(items, ngram_size)
    )


def test_partial_match_meeting_item_coverage_counts_as_leak():
    finder = LeakFinder([("q", b"a b c d e f")], LeakThresholds(item_coverage=0.5))
    assert finder.find("é, C-d e! x b c".encode()) == (7, 3, ["q"], [(1, 4, 3, 8)])


def test_query_matches_brute_force_search(spark, corpus):
    ngram_index = build_ngram_index(corpus.benchmark, 10)
    expected = Counter()
    for doc_id, text, *_ in corpus.documents:
        n_words, matched_positions, item_ids = reference_contamination(
            text, ngram_index
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected[
            doc_id,
            n_words,
            len(matched_positions),
            len(item_ids),
            digest,
            bool(matched_positions),
        ] += 1
    assert sum(row[-1] for row in expected) > 10
    assert (
        to_row_multiset(benchmark_leaks(spark, corpus.folder).drop("longest_match"))
        == expected
    )


def test_sharding_benchmark_does_not_change_results(spark):
    passage = generate_text(1, 40).split()
    items_df = table(
        spark,
        [(n, " ".join(passage[8 * n : 8 * n + 14])) for n in range(3)],
        ITEM_SCHEMA,
    )
    docs_df = documents(
        spark,
        [
            (1, " ".join(passage)),
            (2, " ".join(passage[15:])),
            (None, None),
            (1, " ".join(passage)),
        ],
    )
    unsharded, sharded = (
        find_leaks(docs_df, items_df, LeakThresholds(shard_bytes=n))
        .toArrow()
        .to_pylist()
        for n in (10_000, 10)
    )
    assert sorted(unsharded, key=str) == sorted(sharded, key=str)
    assert {(row["doc_id"], row["n_hit"]) for row in unsharded} == {
        (1, 30),
        (2, 14),
        (None, 0),
    }


@pytest.mark.parametrize("shard_bytes", [10_000, 10])
def test_remove_leaks_strips_spans_and_leaves_no_contamination(spark, shard_bytes):
    first_item = generate_text(1, 12)
    second_item_words = generate_text(2, 12).split()
    filler = generate_text(3, 60)
    nested_leak_text = f"{filler} {' '.join(second_item_words[:6])} {first_item} {' '.join(second_item_words[6:])}"
    docs_df = documents(
        spark,
        enumerate(
            [
                f"é {first_item.upper()}. {filler}",
                f"{first_item} x",
                filler,
                None,
                nested_leak_text,
            ],
            1,
        ),
    )
    items_df = table(
        spark, [(1, first_item), (2, " ".join(second_item_words))], ITEM_SCHEMA
    )
    cleaned_df = remove_leaks(
        docs_df, items_df, LeakThresholds(shard_bytes=shard_bytes)
    )
    assert cleaned_df.columns == docs_df.columns
    assert to_row_multiset(cleaned_df, "doc_id", "text") == Counter(
        [(1, f"é . {filler}"), (3, filler), (4, None)]
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(benchmark_leaks(spark, empty_corpus.folder))
