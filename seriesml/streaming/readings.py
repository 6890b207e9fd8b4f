"""Streaming jobs over typed readings ordered by ``arrival_id``.

Each job writes incomplete readings to ``output/quarantine`` so they never enter the history. Stateful jobs also
quarantine out-of-order readings, i.e. those delivered after a later arrival in the same series was accepted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesml.ml.classifier import ModelStore
from seriesml.ml.features import FeatureModel
from seriesml.ml.scaling import ImputingScalerModel
from seriesml.operators.arrivals import late_arrivals, compute_online_features
from seriesml.operators.cleaning import (
    filter_complete_readings,
    build_incomplete_quarantine_rows,
)
from seriesml.operators.features import FeatureSpec
from seriesml.operators.history import OUT_OF_ORDER, tag_as_live
from seriesml.schema import HISTORY_LIMIT, SERIES
from seriesml.streaming import batches
from seriesml.streaming.history import PriorHistory, HistoryPolicy, start_with_history
from seriesml.streaming.scoring import OnlineScorer


def start_history(
    arrivals: DataFrame,
    output: str,
    tables: Mapping[str, Callable[[DataFrame, DataFrame], DataFrame]] | None = None,
    limit: int = HISTORY_LIMIT,
    seed: str | None = None,
    every: str | None = None,
    series: str = SERIES,
    context: int | None = None,
) -> StreamingQuery:
    """Maintain per-series history and append ``transform(history, accepted)`` to ``output/name`` for each table.

    See :class:`HistoryPolicy` for ``limit``, ``seed`` and ``context``.
    """

    def process_batch(
        batch_df: DataFrame, prior_history: PriorHistory, batch_id: int
    ) -> None:
        annotated_df = prior_history.annotate(
            filter_complete_readings(batch_df, series), "arrival_id"
        )
        stale_df = annotated_df.where("is_stale").select(
            *batch_df.columns, F.lit(OUT_OF_ORDER).alias("reason")
        )
        batches.append_batch(
            build_incomplete_quarantine_rows(batch_df, series).union(stale_df),
            f"{output}/quarantine",
            batch_id,
        )
        accepted_df = annotated_df.where(~F.col("is_stale")).select(batch_df.columns)
        for name, transform in (tables or {}).items():
            batches.append_batch(
                transform(prior_history.rows(), accepted_df),
                f"{output}/{name}",
                batch_id,
            )

    policy = HistoryPolicy(limit, series, context, seed)
    return start_with_history(
        arrivals,
        tag_as_live(filter_complete_readings(arrivals, series)),
        process_batch,
        output,
        policy,
        every,
    )


def start_features(
    arrivals: DataFrame,
    output: str,
    spec: FeatureSpec = FeatureSpec(),
    limit: int = HISTORY_LIMIT,
    seed: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each reading's features to ``output/features`` on arrival. Written features are never updated."""
    FeatureModel(spec).require_history(limit)

    def compute_features(history_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
        return compute_online_features(history_df, accepted_df, spec).select(
            "arrival_id", spec.series, *spec.names
        )

    return start_history(
        arrivals,
        output,
        {"features": compute_features},
        limit,
        seed,
        every,
        spec.series,
        max(1, spec.reach),
    )


def start_reading_scorer(
    arrivals: DataFrame,
    models: ModelStore,
    model_name: str,
    history: str,
    output: str,
    limit: int = HISTORY_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Append each reading's score to ``output/scores``, using the series key the model was trained with.

    Readings whose series is missing from the model or the stored ``history`` table are quarantined.
    """
    scorer = OnlineScorer(models, model_name, history, limit)
    series = scorer.policy.series

    def process_batch(
        batch_df: DataFrame, prior_history: PriorHistory, batch_id: int
    ) -> None:
        scores_df, rejected_df = scorer.score(
            filter_complete_readings(batch_df, series), "arrival_id", prior_history
        )
        batches.append_batch(
            build_incomplete_quarantine_rows(batch_df, series).union(rejected_df),
            f"{output}/quarantine",
            batch_id,
        )
        batches.append_batch(scores_df, f"{output}/scores", batch_id)

    return start_with_history(
        arrivals,
        tag_as_live(filter_complete_readings(arrivals, series)),
        process_batch,
        output,
        scorer.policy,
        every,
    )


def start_late_report(
    arrivals: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append readings whose event time precedes that of an earlier arrival to ``output/late``."""
    # Only the reading with the latest event time is needed, and limit=2 always retains it alongside the last arrival.
    return start_history(
        arrivals, output, {"late": late_arrivals}, limit=2, every=every
    )


def start_scaling(
    arrivals: DataFrame, output: str, scaler_path: str, every: str | None = None
) -> StreamingQuery:
    """Impute and scale readings with a saved scaler into ``output/scaled``; ``n_outside`` counts out-of-range values."""
    scaler = ImputingScalerModel.load(scaler_path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.append_batch(
            build_incomplete_quarantine_rows(batch_df), f"{output}/quarantine", batch_id
        )
        scaled_df = scaler.transform(
            filter_complete_readings(batch_df).withColumn(
                "n_outside", scaler.n_outside()
            )
        )
        batches.append_batch(scaled_df, f"{output}/scaled", batch_id)

    return batches.start(arrivals, process_batch, output, every)
