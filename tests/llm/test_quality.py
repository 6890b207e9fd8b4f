import re
from collections import Counter

import numpy as np

from seriesml.llm import quantile_sketch
from seriesml.llm.quality import drop_low_quality, compute_text_counts
from seriesml.llm.queries import quality_verdicts
from tests.llm.support import to_row_multiset, documents, generate_text
from tests.support import table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 10 or 100 * n_repeat > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        base_failed,
    )


def test_query_matches_reference_counts_and_quality_labels(spark, corpus):
    actual = to_row_multiset(quality_verdicts(spark, corpus.folder))
    expected = Counter(
        (doc_id, *reference_counts(text or "")) for doc_id, text, *_ in corpus.documents
    )
    assert Counter(row[:7] for row in actual.elements()) == expected
    assert not any(base_failed and is_kept for *_, base_failed, is_kept, _ in actual)
    quality_labels = {doc_id: label for doc_id, label, _ in corpus.labels}
    keep_flags_by_label = {
        label: [
            row[7]
            for row in actual
            if quality_labels.get(row[0]) == label and not row[6]
        ]
        for label in (0, 1)
    }
    assert (
        np.mean(keep_flags_by_label[1]) > 0.98 and np.mean(keep_flags_by_label[0]) < 0.1
    )


def test_outlier_thresholds_are_per_group_and_small_groups_fall_back_to_language(spark):
    def generate_symbol_heavy_text(seed):
        return " ".join(f"{word}#" for word in generate_text(seed, 150).split())

    web_docs = [(n, generate_text(n, 150), "en", "web") for n in range(200)]
    code_docs = [
        (n, generate_symbol_heavy_text(n), "en", None) for n in range(200, 260)
    ]
    other_docs = [
        (300, generate_text(300, 150), "en", "rare"),
        (None, generate_text(301, 150), None, None),
        web_docs[0],
    ]
    outliers = [
        (400, generate_symbol_heavy_text(400), "en", "web"),
        (401, generate_symbol_heavy_text(401), "en", "rare"),
        (1, generate_symbol_heavy_text(1), "en", "web"),
    ]
    filtered_df = drop_low_quality(
        input_df := documents(
            spark,
            [*web_docs, *code_docs, *other_docs, *outliers, (402, None), (403, "")],
        )
    )
    assert filtered_df.columns == input_df.columns
    assert to_row_multiset(filtered_df, "doc_id", "text", "lang", "source") == Counter(
        [*web_docs, *code_docs, *other_docs]
    )


def test_merged_sketches_stay_within_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(500))
    input_df = table(
        spark,
        [(n % 7, "all", x) for n, x in enumerate([*values, None])],
        "a int, b string, x double",
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(input_df, ["a", "b"], "x"), ["b"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantile_sketch.estimate_quantiles(
        merged_df, ["b"], probabilities
    ).first()
    assert estimates.n_values == len(values)
    for name, probability in probabilities.items():
        exact = np.quantile(values, probability, method="inverted_cdf")
        assert abs(estimates[name] - exact) <= quantile_sketch.RELATIVE_ERROR * (
            exact + quantile_sketch.MIN_SCALE
        )


def test_text_is_tokenized_once_in_jvm(spark, corpus, capsys):
    compute_text_counts(
        spark.read.parquet(f"{corpus.folder}/documents.parquet")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count(r"\x0D]+, 0)") == 1 and not re.search(
        "Python|Arrow|Exchange", plan
    )


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(quality_verdicts(spark, empty_corpus.folder))
