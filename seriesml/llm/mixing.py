"""Resample a corpus to match target domain weights, using soft domain memberships.

A document with ``n`` tokens, posterior ``p`` and sampling rate ``r`` contributes an expected ``r * n * p[d]`` tokens to
domain ``d``. Projected gradient descent finds the nonnegative rates that minimize the squared error between totals and
targets, weighted by the inverse of each domain's token count. After also scaling by document token counts, the
curvature is at most one, so a step size of one converges, and does so quickly when posteriors are nearly one-hot.

Each step updates a document's rate by the dot product of its posterior and one small vector. Rates can therefore be
recomputed from the list of steps instead of stored: each iteration is one scan of a narrow table that returns one total
per domain.

Null and blank texts have no tokens but still get a rate. Duplicate rows are each counted and share one random draw.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.llm.domains import DomainClassifier
from seriesml.llm.rows import KEY, ROW, document_join_key, pack_with_key, unpack_rows
from seriesml.operators.lookup import Lookup
from seriesml.storage import materialize

_RANDOM_BITS = 53


class MissedTargetWarning(UserWarning):
    """A domain's expected token count under the fitted rates misses its target."""


@dataclass(frozen=True)
class MixSettings:
    """Settings for corpus mixing. ``total_tokens`` is the token budget and defaults to the size of the corpus.

    A target is met if its error is within ``allowed_miss`` times the budget. Fitting converges when no domain's total
    changes by more than ``tolerance`` times the budget, and no domain still short of its target gains more than
    ``tolerance`` times its shortfall. ``max_rate`` and ``max_iterations`` are unbounded by default.
    """

    total_tokens: int | None = None
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_iterations: int | None = None
    seed: int = 42
    allowed_miss: float = 1e-3


@dataclass(frozen=True)
class SamplingRateModel:
    """Map posteriors to sampling rates by applying projected gradient steps to a shared initial rate."""

    max_rate: float
    start: float = 1.0
    steps: tuple[np.ndarray, ...] = ()

    def __call__(self, posteriors: np.ndarray) -> np.ndarray:
        rates = np.full(len(posteriors), min(self.start, self.max_rate))
        for step in self.steps:
            rates = np.clip(rates + posteriors @ step, 0, self.max_rate)
        return rates


def fit_sampling_rates(
    memberships: DataFrame,
    weights: Sequence[float],
    settings: MixSettings = MixSettings(),
    domains: Sequence[str] = (),
) -> SamplingRateModel:
    """Fit sampling rates to the target ``weights``, one per entry of ``posterior``.

    ``memberships`` must have ``posterior`` and ``n_tokens`` columns, and is scanned repeatedly. If all weights are
    zero, there are no targets and every document gets the same rate. Missed targets emit a
    :class:`MissedTargetWarning` that identifies them by their name in ``domains``, or by index if none are given.
    """
    available_tokens = _expected_tokens(
        memberships, SamplingRateModel(max_rate=1.0), len(weights)
    )
    if not available_tokens.any():
        return SamplingRateModel(settings.max_rate)
    budget = (
        available_tokens.sum()
        if settings.total_tokens is None
        else settings.total_tokens
    )
    model = SamplingRateModel(
        settings.max_rate, start=min(budget / available_tokens.sum(), settings.max_rate)
    )
    if not any(weights):
        return model
    targets, totals = (
        budget * np.array(weights) / sum(weights),
        model.start * available_tokens,
    )
    while settings.max_iterations is None or len(model.steps) < settings.max_iterations:
        step = np.divide(
            targets - totals,
            available_tokens,
            out=np.zeros(len(weights)),
            where=available_tokens > 0,
        )
        # Round so that the rates do not depend on the order in which partial sums are aggregated.
        model = SamplingRateModel(
            model.max_rate, round(model.start, 10), (*model.steps, step.round(10))
        )
        prev_totals, totals = totals, _expected_tokens(memberships, model, len(weights))
        deltas = totals - prev_totals
        shortfalls = targets - totals
        # A rare domain with uncertain posteriors nears its target slowly, so a small delta does not imply convergence.
        is_improving = (shortfalls > settings.allowed_miss * budget) & (
            deltas > settings.tolerance * shortfalls
        )
        if (
            np.abs(deltas).max() <= settings.tolerance * budget
            and not is_improving.any()
        ):
            break
    missed_targets = [
        f"domain {domain} gets {total:.0f} tokens instead of {target:.0f}"
        for domain, total, target in zip(
            domains or range(len(weights)), totals, targets
        )
        if abs(total - target) > settings.allowed_miss * budget
    ]
    if missed_targets:
        warnings.warn(
            f"The mixture misses its targets: {'; '.join(missed_targets)}",
            MissedTargetWarning,
            stacklevel=2,
        )
    return model


def compute_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return each document's ``KEY``, ``doc_id``, ``n_tokens``, ``posterior``, ``rate`` and ``n_copies``.

    ``targets`` maps domains to relative weights, and omitted domains have weight zero. The weight of a domain unknown
    to the classifier is redistributed to the others, with a warning. ``posterior`` is a map keyed by domain.
    ``n_copies`` is the rate, stochastically rounded using a hash of the document.
    """
    if min(targets.values(), default=0) < 0:
        raise ValueError("Target weights cannot be negative")
    if unknown_domains := [
        domain
        for domain, weight in targets.items()
        if weight and domain not in classifier.domains
    ]:
        warnings.warn(
            f"The classifier knows no domain {', '.join(unknown_domains)}",
            MissedTargetWarning,
            stacklevel=2,
        )
    memberships = materialize(classifier.memberships(documents))
    weights = [targets.get(domain, 0.0) for domain in classifier.domains]
    model = fit_sampling_rates(memberships, weights, settings, classifier.domains)
    n_domains = len(classifier.domains)

    @F.arrow_udf("double")
    def predict_rate(posteriors: pa.Array) -> pa.Array:
        return pa.array(model(_posteriors_to_matrix(posteriors, n_domains)))

    domains = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(KEY, F.lit(settings.seed)), 64 - _RANDOM_BITS
    ) / float(1 << _RANDOM_BITS)
    rates_df = memberships.withColumn("rate", predict_rate("posterior"))
    return rates_df.select(
        KEY,
        f"{KEY}.doc_id",
        "n_tokens",
        F.map_from_arrays(domains, "posterior").alias("posterior"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("n_copies"),
    )


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Repeat each document ``n_copies`` times, numbered from 1 in ``copy``. An existing ``copy`` column is replaced."""
    copy_counts = (
        compute_sampling_rates(documents, classifier, targets, settings)
        .groupBy(KEY)
        .agg(F.max("n_copies").alias("n_copies"))
    )
    count_lookup = Lookup(materialize(copy_counts.where(F.col("n_copies") != 1)), [KEY])
    n_copies = F.coalesce(F.col("n_copies").cast("int"), F.lit(1))
    sampled_df = count_lookup.join(
        pack_with_key(documents, document_join_key()), "left"
    ).where(n_copies > 0)
    exploded_df = sampled_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), n_copies))
    )
    return unpack_rows(
        exploded_df.withColumn(ROW, F.col(ROW).withField("copy", F.col("copy")))
    )


def _posteriors_to_matrix(posteriors: pa.Array, n_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), n_domains)


def _expected_tokens(
    memberships: DataFrame, model: SamplingRateModel, n_domains: int
) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_domains)
        for batch in batches:
            posteriors = _posteriors_to_matrix(batch["posterior"], n_domains)
            totals += (model(posteriors) * batch["n_tokens"].to_numpy()) @ posteriors
        yield pa.record_batch({"totals": pa.array([totals], pa.list_(pa.float64()))})

    partial_totals = memberships.select("n_tokens", "posterior").mapInArrow(
        sum_partition, "totals array<double>"
    )
    totals = (
        F.zeroifnull(F.sum(F.col("totals")[domain])) for domain in range(n_domains)
    )
    return np.array(partial_totals.agg(F.array(*totals)).first()[0], float)
