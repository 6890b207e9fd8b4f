import math
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from seriesml.llm import context_tree
from seriesml.llm.lm_scoring import score_documents
from seriesml.llm.queries import language_model_scores
from tests.llm.support import to_row_multiset, documents


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode() + b"\xff"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:k], data[i - depth : i][::-1], int(bits[k])) for k in range(8)
        )


def weighted(events):
    """Compute the exact context-tree weighting (CTW) probability of (context, bit) events from the definition."""
    kt_estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (kt_estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else kt_estimate
    )


def reference_score(text, train_texts, depth):
    events = defaultdict(list)
    for prefix, context, bit in (
        bit_context
        for train_text in train_texts
        for bit_context in get_bit_contexts(train_text, depth)
    ):
        events[prefix].append((context, bit))
    ratios = (
        weighted([*events[bits], event]) / weighted(events[bits])
        for bits, *event in get_bit_contexts(text, depth)
    )
    return sum(map(math.log10, ratios))


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_score(text, counts):
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokenize(text))
    return (
        len(tokenize(text)),
        sum(token in counts for token in tokenize(text)),
        counts.total(),
        score,
    )


@pytest.mark.parametrize(("depth", "head_size"), [(0, 0), (3, 6)])
def test_scores_match_reference_across_depths_and_head_sizes(spark, depth, head_size):
    texts = [
        "abab abab Abac é",
        "",
        "ab abab\nabab " + "x" * 40,
        None,
        "abaz ü\x00 abab",
        "ab",
    ]
    docs_df = documents(spark, zip([0, 1, 2, 3, 4, None], texts))
    scores_by_id = {
        row.doc_id: row
        for row in score_documents(
            docs_df, F.col("doc_id") < 3, depth, head_size
        ).collect()
    }
    counts = Counter(token for text in texts[:3] for token in tokenize(text))
    for doc_id, text in zip([0, 1, 2, 3, 4, None], texts):
        assert scores_by_id[doc_id].held_out == (doc_id not in (0, 1, 2))
        expected = (
            *reference_unigram_score(text, counts),
            reference_score(text, texts[:3], depth),
        )
        assert scores_by_id[doc_id][2:7] == pytest.approx(expected, 1e-9)


def test_ngrams_are_independent_of_chunk_boundaries(monkeypatch):
    def collect_ngrams():
        chunks = context_tree.make_byte_ngram_tokenizer(4).split(
            pa.array(["skipped", "", "héllo wörld", "a", ""]).slice(1)
        )
        return sorted(
            pair
            for ngrams, ngram_indices, doc_indices in chunks
            for pair in zip(ngrams.take(ngram_indices).to_pylist(), doc_indices)
        )

    expected = collect_ngrams()
    monkeypatch.setattr(context_tree, "_BYTES_AT_ONCE", 3)
    assert collect_ngrams() == expected and Counter(
        doc_index for _, doc_index in expected
    ) == {0: 1, 1: 14, 2: 2, 3: 1}


def test_untrained_model_scores_eight_bits_per_byte(spark):
    row = score_documents(documents(spark, [(1, "é a")]), F.lit(False), depth=1).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.bits_per_byte == pytest.approx(8)


def test_query_matches_unigram_baseline_and_predicts_held_out_text(spark, corpus):
    def is_held_out(doc_id):
        return doc_id is None or zlib.crc32(str(doc_id).encode()) % 7 == 2

    counts = Counter(
        word
        for doc_id, text, *_ in corpus.documents
        if not is_held_out(doc_id)
        for word in tokenize(text)
    )
    expected = [
        (doc_id or 0, is_held_out(doc_id), *reference_unigram_score(text, counts))
        for doc_id, text, *_ in corpus.documents
    ]
    actual = language_model_scores(spark, corpus.folder).fillna(0).collect()
    np.testing.assert_allclose(
        sorted(row[:6] for row in actual), sorted(expected), rtol=1e-11
    )
    assert all(row.score < 0 for row in actual)
    assert np.median([row.bits_per_byte for row in actual if row.held_out]) < 3


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(language_model_scores(spark, empty_corpus.folder))
