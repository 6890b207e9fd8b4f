"""Score micro-batches with the current version of a stored model, treating each reading as the latest in its series."""

from __future__ import annotations

from dataclasses import replace
from functools import lru_cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.ml.classifier import ModelStore
from seriesml.operators.history import OUT_OF_ORDER, tag_as_live
from seriesml.schema import SIGNALS
from seriesml.streaming.history import PriorHistory, HistoryPolicy


class OnlineScorer:
    """Micro-batch scorer seeded from the ``history`` table. Loads and caches each model version as it becomes current."""

    def __init__(self, models: ModelStore, model_name: str, history: str, limit: int):
        self._current_version = partial(models.current_version, model_name)
        self._load = lru_cache(maxsize=1)(partial(models.load, model_name))
        model = self._load(self._current_version())
        model.features.require_history(limit)
        self.policy = HistoryPolicy(limit, model.series, seed=history, seeded_only=True)

    def score(
        self, readings: DataFrame, arrival_col: str, prior_history: PriorHistory
    ) -> tuple[DataFrame, DataFrame]:
        """Score complete ``readings``, returning the scores and the rejected readings with their ``reason``.

        A later model version may use longer windows, so the state provides full histories in packed form. Only the rows
        within each series' lookback are unpacked and shuffled.
        """
        version = self._current_version()
        series = self.policy.series
        limit = self.policy.limit
        model = self._load(version)
        known_history = replace(
            prior_history, held=model.features.known(prior_history.held)
        )
        reason = F.when(F.col("n_held").isNull(), f"unknown {series}").when(
            F.col("is_stale"), OUT_OF_ORDER
        )
        annotated_df = known_history.annotate(readings, arrival_col).withColumn(
            "reason", reason
        )
        rejected_df = annotated_df.where(F.col("reason").isNotNull()).select(
            *readings.columns, "reason"
        )

        lookback = model.features.reach
        accepted_df = model.features.known(annotated_df.where(F.col("reason").isNull()))
        n_left_packed = F.greatest(F.col("n_held") - lookback, F.lit(0)).alias(
            "n_left_packed"
        )
        accepted_df = accepted_df.select(
            arrival_col, series, "datetime", *SIGNALS, n_left_packed
        )
        n_history = F.least(
            F.col("n_history") + F.col("n_left_packed"), F.lit(limit)
        ).cast("int")
        scores_df = model.score_online(
            known_history.rows(lookback),
            tag_as_live(accepted_df, arrival_col),
            arrival_col,
            limit,
        ).select(
            arrival_col,
            series,
            n_history.alias("n_history"),
            "probability",
            F.lit(version).alias("model_version"),
        )
        return scores_df, rejected_df
