"""Streaming queries. Each runs a job over stored tables until all input is processed and returns the written output."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesml.ml.scaling import ImputingScaler
from seriesml.operators.history import HISTORY_ORDER
from seriesml.plans.evaluation import predict
from seriesml.plans.history_store import HistoryStore
from seriesml.plans.retraining import retrain_if_degraded
from seriesml.plans.training import get_model_store
from seriesml.queries.inputs import read_archive, read_arrivals, split_archive
from seriesml.queries.models import MODEL_NAME, deploy
from seriesml.schema import SHORT_HISTORY_LIMIT, SIGNALS
from seriesml.sources.tables import read_table, table_path
from seriesml.storage import new_output_path, write_table
from seriesml.streaming import monitoring, readings, requests
from seriesml.streaming.batches import read_batches
from seriesml.streaming.feeds import (
    backfill,
    append_to_inbox,
    read_inbox_stream,
    split_into_increments,
    stream_table,
)
from seriesml.streaming.history import read_history_state


def _run_on_arrivals(
    spark: SparkSession, data_dir: str, start: Callable[..., StreamingQuery]
) -> str:
    """Replay the live readings through a streaming job in arrival order, and return its output directory."""
    output = new_output_path(spark, "stream")
    backfill(
        read_arrivals(spark, data_dir),
        "arrival_id",
        f"{output}/inbox",
        partial(start, output=output),
    )
    return output


def read_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid JSON requests into typed readings."""
    output = new_output_path(spark, "stream")
    requests.start_intake(
        stream_table(spark, table_path(data_dir, "score_requests")), output
    ).awaitTermination()
    return read_batches(spark, f"{output}/readings")


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's features on arrival, starting from empty state."""
    return read_batches(
        spark, f"{_run_on_arrivals(spark, data_dir, readings.start_features)}/features"
    )


def stream_seed_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's features on arrival, seeding state from stored history so the first windows are full."""
    history = HistoryStore(spark, new_output_path(spark, "history")).initialize(
        split_archive(spark, data_dir).train
    )
    output = _run_on_arrivals(
        spark, data_dir, partial(readings.start_features, seed=history.path)
    )
    return read_batches(spark, f"{output}/features")


def stream_bounded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final history from the state store, capped at 80 readings per provider."""
    output = _run_on_arrivals(
        spark, data_dir, partial(readings.start_history, limit=SHORT_HISTORY_LIMIT)
    )
    seq = F.row_number().over(Window.partitionBy("provider").orderBy(*HISTORY_ORDER))
    state_df = read_history_state(spark, output)
    return state_df.select(
        F.col("source_id").alias("arrival_id"),
        "provider",
        seq.alias("seq"),
        "datetime",
        *SIGNALS,
    )


def stream_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-order readings and the temperature difference the scorer computed for each."""
    return read_batches(
        spark, f"{_run_on_arrivals(spark, data_dir, readings.start_late_report)}/late"
    )


def stream_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and scale live readings using saved training statistics, flagging values outside the training range."""
    output = new_output_path(spark, "stream")
    ImputingScaler(SIGNALS).fit(split_archive(spark, data_dir).train).save(
        f"{output}/scaler"
    )
    stream_df = stream_table(spark, table_path(data_dir, "live_readings"))
    readings.start_scaling(stream_df, output, f"{output}/scaler").awaitTermination()
    return read_batches(spark, f"{output}/scaled").select(
        "arrival_id", "provider", *SIGNALS, "n_outside"
    )


def _compute_daily_metrics(spark: SparkSession, scores_path: str) -> DataFrame:
    output = new_output_path(spark, "stream")
    monitoring.start_daily_metrics(
        stream_table(spark, scores_path), output
    ).awaitTermination()
    return monitoring.get_daily_table(spark, output).read()


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision, recall and F1 for each deployed model."""
    return _compute_daily_metrics(spark, table_path(data_dir, "score_log"))


def _make_scorer(
    spark: SparkSession, output: str, history: HistoryStore
) -> Callable[..., StreamingQuery]:
    model_store = get_model_store(spark, output)
    return partial(
        requests.start_scorer,
        models=model_store,
        model_name=MODEL_NAME,
        history=history.path,
        output=output,
    )


def stream_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online scorer and return the outcome of each JSON request."""
    output, history = deploy(spark, data_dir)
    requests_df = read_table(spark, data_dir, "score_requests")
    backfill(
        requests_df,
        "request_id",
        f"{output}/inbox",
        _make_scorer(spark, output, history),
    )
    return requests.read_request_outcomes(spark, output).drop("model_version")


def retrain_on_degradation(
    spark: SparkSession, data_dir: str, logged_as: str = MODEL_NAME
) -> DataFrame:
    """Check the deployed model while its scorer runs, and hot-swap a retrained version if it has degraded.

    The health check uses only this model's scores: its predictions on the labelled holdout readings and the
    ``score_log`` rows with model name ``logged_as``. The check runs between two batches of requests. The result has
    one row per model version that served requests, along with the health check results.
    """
    output, history = deploy(spark, data_dir)
    holdout_scores_df = predict(
        spark, read_archive(spark, data_dir), MODEL_NAME, output
    ).withColumn("model_name", F.lit(logged_as))
    audits_df = read_table(spark, data_dir, "score_log").select(
        "model_name", "datetime", "process", "probability"
    )
    write_table(
        audits_df.where(F.col("model_name") == logged_as).union(
            holdout_scores_df[audits_df.columns]
        ),
        f"{output}/audits",
    )
    daily_metrics_df = _compute_daily_metrics(spark, f"{output}/audits")

    requests_df = read_table(spark, data_dir, "score_requests")
    inbox = f"{output}/inbox"
    first_batch, second_batch = split_into_increments(requests_df, "request_id", n=2)
    scoring_query = _make_scorer(spark, output, history)(
        read_inbox_stream(spark, inbox, requests_df.schema), every="1 second"
    )
    try:
        append_to_inbox(first_batch, inbox)
        scoring_query.processAllAvailable()
        health_df = retrain_if_degraded(
            daily_metrics_df,
            read_archive(spark, data_dir),
            MODEL_NAME,
            output,
            logged_as,
            scorer=output,
        )
        append_to_inbox(second_batch, inbox)
        scoring_query.processAllAvailable()
    finally:
        scoring_query.stop()

    version_stats_df = (
        read_batches(spark, f"{output}/scores")
        .groupBy("model_version")
        .agg(
            F.count("*").alias("n_scored"),
            F.min("request_id").alias("first_request_id"),
            F.max("request_id").alias("last_request_id"),
            F.avg("probability").alias("mean_probability"),
        )
    )
    health_row = health_df.first() or dict.fromkeys(health_df.columns)
    return version_stats_df.withColumns(
        {
            field.name: F.lit(health_row[field.name]).cast(field.dataType)
            for field in health_df.schema
        }
    )
