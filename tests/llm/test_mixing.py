from collections import Counter

import numpy as np
import pytest

from seriesml.llm.domains import DomainClassifier
from seriesml.llm.mixing import (
    MixSettings,
    fit_sampling_rates,
    mix_documents,
    compute_sampling_rates,
)
from seriesml.llm.queries import DOMAIN_WEIGHTS, mixture_rates
from tests.llm.support import to_row_multiset, documents, generate_text
from tests.support import table

DOMAIN_SCHEMA = "doc_id long, domain string"


def memberships(spark, token_counts, posteriors):
    return table(
        spark, zip(token_counts, posteriors), "n_tokens long, posterior array<double>"
    ).coalesce(2)


def test_soft_memberships_reach_feasible_targets(spark):
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 1000, 400)
    posteriors = rng.dirichlet([0.6, 0.15, 0.1], 400)
    rates = fit_sampling_rates(
        memberships(spark, token_counts, posteriors),
        [1, 1, 1],
        MixSettings(total_tokens=90_000),
    )(posteriors)
    assert rates.min() == 0
    np.testing.assert_allclose((rates * token_counts) @ posteriors, 30_000, rtol=0.01)


def test_unreachable_target_is_capped_at_max_rate(spark):
    rate_curve = fit_sampling_rates(
        memberships(spark, [990, 10], np.eye(2)), [1, 1], MixSettings(max_rate=4)
    )
    np.testing.assert_allclose(rate_curve(np.eye(2)), [500 / 990, 4])


def test_rare_domain_is_upsampled_to_target(spark, recwarn):
    rate_curve = fit_sampling_rates(
        memberships(spark, [990, 10], np.eye(2)), [0.85, 0.15]
    )
    np.testing.assert_allclose(rate_curve(np.eye(2)), [850 / 990, 15])
    assert not [warning for warning in recwarn if "misses" in str(warning.message)]


def test_slow_fit_runs_until_convergence(monkeypatch):
    token_counts = np.array([99_990, 10])
    posteriors = np.array([[0.99, 0.01], [0, 1]])

    def compute_expected_tokens(_, rate_curve, n_domains):
        return (rate_curve(posteriors) * token_counts) @ posteriors

    # Compute totals locally; otherwise each of the hundreds of iterations would run a Spark job.
    monkeypatch.setattr("seriesml.llm.mixing._expected_tokens", compute_expected_tokens)
    np.testing.assert_allclose(
        compute_expected_tokens(None, fit_sampling_rates(None, [0.85, 0.15]), 2),
        [85_000, 15_000],
        atol=100,
    )


def test_missed_target_warns_with_token_totals(spark):
    with pytest.warns(UserWarning, match="domain 1 gets 120 tokens instead of 500"):
        fit_sampling_rates(
            memberships(spark, [990, 10], np.eye(2)), [1, 1], MixSettings(max_rate=12)
        )


def test_query_meets_targets_and_classifies_unlabelled_documents(spark, corpus):
    rates_pdf = mixture_rates(spark, corpus.folder).toPandas()
    posteriors = rates_pdf[[f"p_{domain}" for domain in DOMAIN_WEIGHTS]].to_numpy()
    assert len(rates_pdf) == len(corpus.documents) and (rates_pdf.rate >= 0).all()
    assert rates_pdf.n_tokens.sum() == sum(
        len((text or "").encode().split()) for _, text, *_ in corpus.documents
    )
    assert ((rates_pdf.n_copies - rates_pdf.rate).abs() < 1).all()
    assert rates_pdf.n_copies.sum() == pytest.approx(rates_pdf.rate.sum(), 0.05)
    np.testing.assert_allclose(posteriors.sum(axis=1), 1)
    domain_shares = (
        (rates_pdf.rate * rates_pdf.n_tokens).to_numpy()
        @ posteriors
        / rates_pdf.n_tokens.sum()
    )
    np.testing.assert_allclose(domain_shares, list(DOMAIN_WEIGHTS.values()), atol=0.02)

    predicted = dict(
        zip(rates_pdf.doc_id, np.array(list(DOMAIN_WEIGHTS))[posteriors.argmax(axis=1)])
    )
    labelled_ids = {doc_id for doc_id, *_ in corpus.labels}
    unlabelled_predictions = [
        (predicted[doc_id], lang)
        for doc_id, _, lang, _ in corpus.documents
        if doc_id not in labelled_ids
    ]
    assert (
        np.mean(
            [
                domain == lang
                for domain, lang in unlabelled_predictions
                if domain != "low_quality"
            ]
        )
        > 0.95
    )


def test_mixture_repeats_each_document_n_copies_times(spark):
    rows = [
        *((n, generate_text(n, 30)) for n in range(30)),
        *((n, f"{n} 123 " * 15) for n in range(30, 40)),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    labels_df = table(
        spark, [(n, "words" if n < 30 else "numbers") for n in range(40)], DOMAIN_SCHEMA
    )
    classifier = DomainClassifier.fit(docs_df, labels_df, max_examples=25)
    targets = {"words": 1, "numbers": 3, "absent": 9}
    copy_counts = to_row_multiset(
        compute_sampling_rates(docs_df, classifier, targets), "doc_id", "n_copies"
    )
    mixed_df = mix_documents(docs_df, classifier, targets)
    assert mixed_df.columns == [*docs_df.columns, "copy"]
    assert to_row_multiset(mixed_df, "doc_id", "copy") == Counter(
        (doc_id, copy + 1) for doc_id, n in copy_counts for copy in range(n)
    )
    assert sum(n for doc_id, n in copy_counts if (doc_id or 0) >= 30) == pytest.approx(
        30, abs=1
    )


@pytest.mark.parametrize("labels", [[], [(1, "only")]])
def test_keeps_each_row_once_with_fewer_than_two_domains(spark, labels):
    docs_df = documents(spark, [(1, "a b"), (2, None), (1, "a b")])
    mixed_df = mix_documents(
        docs_df,
        DomainClassifier.fit(docs_df, table(spark, labels, DOMAIN_SCHEMA)),
        {"only": 1},
    )
    assert to_row_multiset(mixed_df, "doc_id", "copy") == {(1, 1): 2, (2, 1): 1}


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(mixture_rates(spark, empty_corpus.folder))
