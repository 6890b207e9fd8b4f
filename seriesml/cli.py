"""Run the end-to-end jobs from the command line. Commands with the same output directory share models and history."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from seriesml.ml.features import FeatureStage
from seriesml.ml.forest import ForestSettings
from seriesml.operators.features import FeatureSpec
from seriesml.operators.splits import split_by_time
from seriesml.plans import evaluation, exploration, preparation, retraining, training
from seriesml.plans.history_store import HistoryStore
from seriesml.schema import HISTORY_LIMIT, LABEL, SERIES
from seriesml.sources.exports import ingest_exports
from seriesml.sources.tables import load_readings
from seriesml.streaming import monitoring
from seriesml.streaming.feeds import stream_table
from seriesml.streaming.readings import start_reading_scorer
from seriesml.streaming.requests import start_scorer

Options = argparse.Namespace


def _create_history_store(spark: SparkSession, options: Options) -> HistoryStore:
    return HistoryStore(
        spark, f"{options.output}/history", options.history, options.series
    )


def _build_training_kwargs(options: Options) -> dict:
    stage = FeatureStage(options.windows or "auto", FeatureSpec(series=options.series))
    return {"stage": stage, "label": options.label}


def ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Load CSV exports into a typed table, and quarantine bad lines."""
    return ingest_exports(spark, options.input, options.output)


def explore(spark: SparkSession, options: Options) -> DataFrame:
    """Profile labelled readings and write the result tables."""
    return exploration.explore(spark, options.input, f"{options.output}/exploration")


def prepare(spark: SparkSession, options: Options) -> DataFrame:
    """Write the training and test feature tables."""
    return preparation.prepare_feature_tables(
        spark, options.input, f"{options.output}/features"
    )


def train(spark: SparkSession, options: Options) -> DataFrame:
    """Train and save a random forest."""
    settings = ForestSettings.from_names(options.forest)
    return training.train(
        spark,
        options.input,
        options.model,
        options.output,
        settings,
        **_build_training_kwargs(options),
    ).summary()


def tune(spark: SparkSession, options: Options) -> DataFrame:
    """Run the default grid search, or reuse its saved results, then refit and save the best model."""
    results, _ = training.tune_and_train(
        spark,
        options.input,
        options.model,
        options.output,
        **_build_training_kwargs(options),
    )
    return results.overall_winner()


def ensemble(spark: SparkSession, options: Options) -> DataFrame:
    """Train, save and evaluate an ensemble that averages the random forest, boosted trees and a linear model."""
    evaluation.train_and_evaluate_ensemble(
        spark, options.input, options.model, options.output
    )
    return spark.read.parquet(f"{options.output}/ensemble/metrics")


def evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate the saved model on the test split, without history."""
    return evaluation.evaluate(spark, options.input, options.model, options.output)


def backtest(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate the saved model on the test split, simulating online scoring."""
    evaluation.backtest(
        spark,
        options.input,
        options.model,
        options.output,
        history_limit=options.history,
    )
    return spark.read.parquet(f"{options.output}/backtest/metrics")


def study(spark: SparkSession, options: Options) -> DataFrame:
    """Train, save and evaluate a model with the best known hyperparameters, and rank its features."""
    return evaluation.study_model(
        spark, options.input, options.model, options.output
    ).orderBy("place")


def seed_history(spark: SparkSession, options: Options) -> None:
    """Initialize the scoring history with the latest training readings."""
    split = split_by_time(load_readings(spark, options.input), series=options.series)
    _create_history_store(spark, options).initialize(split.train)


def merge_history(spark: SparkSession, options: Options) -> None:
    """Merge a table of new readings into the stored history."""
    _create_history_store(spark, options).merge(spark.read.parquet(options.input))


def score(spark: SparkSession, options: Options) -> DataFrame:
    """Score a table of new readings, using the stored history for lookback."""
    new_readings = spark.read.parquet(options.input)
    return evaluation.score_backlog(
        new_readings,
        _create_history_store(spark, options).read(),
        options.model,
        options.output,
    )


def _run_streaming_query(
    spark: SparkSession,
    options: Options,
    start_query: Callable[..., StreamingQuery],
    stream: DataFrame,
) -> None:
    model_store = training.get_model_store(spark, options.output)
    history_path = _create_history_store(spark, options).path
    scorer_dir = f"{options.output}/scorer"
    start_query(
        stream,
        model_store,
        options.model,
        history_path,
        scorer_dir,
        options.history,
        options.every,
    ).awaitTermination()


def score_stream(spark: SparkSession, options: Options) -> None:
    """Score JSON requests streamed from a Parquet directory."""
    _run_streaming_query(
        spark,
        options,
        start_scorer,
        stream_table(spark, options.input, "request_id long, body string"),
    )


def score_readings(spark: SparkSession, options: Options) -> None:
    """Score typed readings streamed from a Parquet directory."""
    _run_streaming_query(
        spark, options, start_reading_scorer, stream_table(spark, options.input)
    )


def monitor(spark: SparkSession, options: Options) -> None:
    """Maintain daily model quality metrics for labelled scores streamed from a Parquet directory."""
    scores = stream_table(spark, options.input)
    monitoring.start_daily_metrics(
        scores, f"{options.output}/monitor", options.every
    ).awaitTermination()


def retrain(spark: SparkSession, options: Options) -> DataFrame:
    """Retrain the saved model on the given readings if monitoring shows that it has degraded."""
    daily_metrics = monitoring.get_daily_table(
        spark, f"{options.output}/monitor"
    ).read()
    readings = load_readings(spark, options.input)
    scorer_kwargs = {
        "scorer": f"{options.output}/scorer",
        "history_limit": options.history,
    }
    return retraining.retrain_if_degraded(
        daily_metrics,
        readings,
        options.model,
        options.output,
        options.logged_as,
        **scorer_kwargs,
    )


_STREAMING_COMMANDS = (score_stream, score_readings, monitor)
_COMMANDS: tuple[Callable[[SparkSession, Options], DataFrame | None], ...] = (
    *(ingest, explore, prepare, train, tune, ensemble, evaluate, backtest, study),
    *(seed_history, merge_history, score, *_STREAMING_COMMANDS, retrain),
)
_HISTORY_COMMANDS = (seed_history, merge_history, score, score_stream, score_readings)
# Command-specific options: flag -> (commands that accept it, add_argument kwargs).
_OPTIONS = {
    "--series": (
        (train, tune, *_HISTORY_COMMANDS),
        {"default": SERIES, "help": "column that names the series"},
    ),
    "--label": (
        (train, tune),
        {"default": LABEL, "help": "column that holds the label"},
    ),
    "--windows": (
        (train, tune),
        {"type": int, "nargs": "+", "help": "window sizes, instead of learning them"},
    ),
    "--forest": (
        (train,),
        {"type": json.loads, "default": {}, "help": "forest settings as a JSON object"},
    ),
    "--history": (
        (backtest, retrain, *_HISTORY_COMMANDS),
        {"type": int, "default": HISTORY_LIMIT, "help": "readings kept per series"},
    ),
    "--logged-as": (
        (retrain,),
        {"help": "the model's name among the monitored scores, if it differs"},
    ),
    "--every": (
        _STREAMING_COMMANDS,
        {"help": "keep running at this interval, such as '10 seconds'"},
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seriesml", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in _COMMANDS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="path of the input files")
        subparser.add_argument("output", help="folder for tables, reports and models")
        subparser.add_argument(
            "--model", default="forest", help="name of the model (default: %(default)s)"
        )
        for flag, (jobs, argument_kwargs) in _OPTIONS.items():
            if job in jobs:
                subparser.add_argument(flag, **argument_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(
        f"seriesml {options.job.__name__}"
    ).getOrCreate()
    result = options.job(spark, options)
    if result is not None:
        result.show(truncate=False)
