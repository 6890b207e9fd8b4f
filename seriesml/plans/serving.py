"""Train on a user-supplied table and compare the saved model's batch and streaming scores on new rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.ml.features import FeatureModel, FeatureStage
from seriesml.ml.forest import ForestSettings
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.cleaning import filter_complete_readings
from seriesml.operators.features import FeatureSpec
from seriesml.operators.splits import split_by_time
from seriesml.plans.evaluation import score_backlog
from seriesml.plans.history_store import HistoryStore
from seriesml.plans.training import fit_and_store, get_model_store
from seriesml.schema import SIGNALS, TEST_FRACTION, TIME_ORDER
from seriesml.storage import materialize
from seriesml.streaming.batches import read_batches
from seriesml.streaming.feeds import backfill
from seriesml.streaming.readings import start_reading_scorer


def train_and_serve(
    readings: DataFrame,
    model_name: str,
    output: str,
    *,
    id_column: str,
    series: str,
    label: str,
    windows: Sequence[int],
    history_limit: int,
    shown: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Train on the earlier complete readings, then score the latest ``test_fraction`` in batch and streaming mode.

    Labels are dropped before scoring, and both modes quarantine rows from unknown series. Writes the model to
    ``output/models``, the initial history to ``output/history``, the batch results to ``output/backlog`` and the
    streaming results to ``output/scorer``. Returns each scored row's ID, series key, label, ``n_history``, the
    features listed in ``shown``, ``batch_probability`` and ``stream_probability``.
    """
    spark = readings.sparkSession
    spec = FeatureSpec(sizes=windows, series=series)
    FeatureModel(spec).require_history(history_limit)
    complete_df = filter_complete_readings(readings, series).select(
        F.col(id_column).alias("row_id"), series, label, "datetime", *SIGNALS
    )
    split = split_by_time(complete_df, test_fraction, series)
    fit_and_store(
        split.train, model_name, output, settings, FeatureStage(windows, spec), label
    )
    history_store = HistoryStore(
        spark, f"{output}/history", history_limit, series
    ).initialize(split.train)

    test_df = materialize(
        BlockedTable.cut(split.test, (), TIME_ORDER).numbered("arrival_id")
    )
    # Non-finite signals were replaced with null above. Fill them with NaN so the scorers do not treat them as missing.
    arrivals_df = test_df.drop("row_id", label).fillna(float("nan"), list(SIGNALS))
    scorer_dir = f"{output}/scorer"
    batch_scores_df = score_backlog(
        arrivals_df, history_store.read(), model_name, output, history_limit, shown
    )
    scorer_kwargs = {
        "models": get_model_store(spark, output),
        "model_name": model_name,
        "history": history_store.path,
    }
    start_scorer = partial(
        start_reading_scorer, output=scorer_dir, limit=history_limit, **scorer_kwargs
    )
    backfill(arrivals_df, "arrival_id", f"{scorer_dir}/inbox", start_scorer)
    stream_scores_df = read_batches(spark, f"{scorer_dir}/scores")
    probability = F.col("probability")
    return (
        test_df.select("arrival_id", F.col("row_id").alias(id_column), series, label)
        .join(
            batch_scores_df.select(
                "arrival_id",
                "n_history",
                *shown,
                probability.alias("batch_probability"),
            ),
            "arrival_id",
        )
        .join(
            stream_scores_df.select(
                "arrival_id", probability.alias("stream_probability")
            ),
            "arrival_id",
        )
        .drop("arrival_id")
    )
