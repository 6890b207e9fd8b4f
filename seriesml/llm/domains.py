"""Train a classifier on labelled documents and predict each document's domain probabilities."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.llm.rows import KEY, document_join_key, make_arrow_udf, encode_utf8
from seriesml.storage import materialize

MAX_EXAMPLES = 10_000
_HASH_BITS = 9
N_FEATURES = (1 << _HASH_BITS) + 1
_FIBONACCI_MULTIPLIER = np.uint32(2_654_435_769)
_EXAMPLES_PER_PARTITION = 2_500


def text_features(text: bytes) -> np.ndarray:
    """Return the square roots of the hashed byte trigrams' relative frequencies, plus the log-scaled text length."""
    byte_values = np.frombuffer(b" " + text + b" ", np.uint8).astype(np.uint32)
    trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
    counts = np.bincount(
        trigrams * _FIBONACCI_MULTIPLIER >> 32 - _HASH_BITS, minlength=N_FEATURES
    )
    features = np.sqrt(counts / max(len(text), 1))
    features[-1] = math.log1p(len(text)) / 10
    return features


@dataclass(frozen=True)
class DomainClassifier:
    """A multinomial logistic regression on :func:`text_features`."""

    domains: tuple[str, ...]
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> DomainClassifier:
        """Train on the documents whose ``doc_id`` has a ``domain`` in ``labels``.

        Labels are deduplicated, those with a null id or domain are dropped, and at most ``max_examples`` are sampled by
        hash. With a single domain, every document is assigned to it. With no labels, the classifier has no domains.
        """
        valid_labels = (
            labels.select("doc_id", F.col("domain").cast("string")).dropna().distinct()
        )
        matched_labels = valid_labels.join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
        sampled_labels = materialize(
            matched_labels.orderBy(F.xxhash64("doc_id"), "domain").limit(max_examples)
        )
        domains = tuple(sorted(sampled_labels.agg(F.collect_set("domain")).first()[0]))
        if len(domains) < 2:
            return cls(
                domains, np.zeros((len(domains), N_FEATURES)), np.zeros(len(domains))
            )

        texts_df = documents.select("doc_id", encode_utf8("text").alias("text")).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        label = F.array_position(F.lit(list(domains)), F.col("domain")) - 1
        features = make_arrow_udf(text_features, "array<double>")("text")
        examples_df = texts_df.select(
            "doc_id", label.alias("label"), features.alias("features")
        )
        deduplicated_df = materialize(
            examples_df.groupBy("doc_id", "label").agg(
                F.min("features").alias("features")
            )
        )
        training_df = deduplicated_df.select(
            "label", array_to_vector("features").alias("features")
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=1e-5, standardization=False, maxIter=40
        )
        model = estimator.fit(
            training_df.coalesce(math.ceil(max_examples / _EXAMPLES_PER_PARTITION))
        )
        return cls(
            domains, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        )

    def posterior(self, text: bytes) -> np.ndarray:
        logits = self.weights @ text_features(text) + self.intercepts
        exp_logits = np.exp(logits - logits.max(initial=-np.inf))
        return exp_logits / exp_logits.sum()

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``KEY``, ``n_tokens`` (split on whitespace) and ``posterior`` over ``domains``."""
        classify_udf = make_arrow_udf(
            lambda text: (len(text.split()), self.posterior(text)),
            "struct<n_tokens: long, posterior: array<double>>",
        )
        classified_df = documents.select(
            document_join_key().alias(KEY),
            classify_udf(encode_utf8("text")).alias("described"),
        )
        return classified_df.select(KEY, "described.*")
