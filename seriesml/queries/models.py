"""Random forest training, tuning and inference queries. Each query trains its models in a new output directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.ml.ensemble import ENSEMBLE_MEMBERS
from seriesml.ml.search import STANDARD_GRID, Grid, SearchResults, score_out_of_fold
from seriesml.operators.search_results import DECIMALS, PARAMETERS
from seriesml.operators.splits import TimeSplit, split_by_time
from seriesml.plans import evaluation, retraining, serving, training
from seriesml.plans.history_store import HistoryStore
from seriesml.queries.inputs import read_archive, read_arrivals, split_archive
from seriesml.queries.searches import load_logged_searches
from seriesml.schema import READINGS_SCHEMA, SHORT_HISTORY_LIMIT
from seriesml.sources.tables import read_table
from seriesml.storage import new_output_path

MODEL_NAME = "forest"


def _with_trained_model(spark: SparkSession, split: TimeSplit) -> str:
    """Train and save the default model, and return its output directory."""
    output_dir = new_output_path(spark, "model")
    training.fit_and_store(split.train, MODEL_NAME, output_dir)
    return output_dir


def _train_and_evaluate(
    job: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    """Train the default model and run an evaluation job on it, reusing one train/test split for both."""
    split = split_archive(spark, data_dir)
    return job(spark, split, MODEL_NAME, _with_trained_model(spark, split))


def deploy(spark: SparkSession, data_dir: str) -> tuple[str, HistoryStore]:
    """Train and save the default model, and return its output directory and a history store for scoring new readings."""
    output_dir = new_output_path(spark, "deployment")
    train_df = split_archive(spark, data_dir).train
    training.fit_and_store(train_df, MODEL_NAME, output_dir)
    return output_dir, HistoryStore(spark, f"{output_dir}/history").initialize(train_df)


def forest_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the default class-balanced random forest, and return its summary."""
    return training.train(
        spark,
        read_archive(spark, data_dir),
        MODEL_NAME,
        new_output_path(spark, "model"),
    ).summary()


def tune_and_train(
    spark: SparkSession, data_dir: str, grid: Grid = STANDARD_GRID
) -> DataFrame:
    """Run a grid search (162 candidates by default), refit and save the best model, and return the ranked candidates."""
    results, _ = training.tune_and_train(
        spark,
        read_archive(spark, data_dir),
        MODEL_NAME,
        new_output_path(spark, "tuning"),
        grid,
    )
    is_best = (F.col("place") == 1).alias("is_best")
    return results.leaderboard().select(
        "candidate_id", *PARAMETERS, "mean_f1_pos", "std_f1_pos", "rank", is_best
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune ``max_depth`` for a 50-tree forest, refit and save the best model, and return per-trial metrics."""
    grid = {"max_depth": (4, 10), "n_estimators": (50,)}
    results, _ = training.tune_and_train(
        spark,
        read_archive(spark, data_dir),
        MODEL_NAME,
        new_output_path(spark, "tuning"),
        grid,
    )
    return _summarize_trials(results, "max_depth")


def forest_options_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-trial metrics for a baseline (50 trees, depth 10) and four variants that each change one hyperparameter."""
    overrides = {
        "criterion": "entropy",
        "max_features": "log2",
        "bootstrap": False,
        "max_samples": 0.5,
    }
    base_grid = {"max_depth": (10,), "n_estimators": (50,)}
    grids = [
        base_grid,
        *({**base_grid, name: (value,)} for name, value in overrides.items()),
    ]
    output_dir = new_output_path(spark, "tuning")
    results, _ = training.tune_and_train(
        spark,
        read_archive(spark, data_dir),
        MODEL_NAME,
        output_dir,
        grids,
        decimals=DECIMALS,
    )
    return _summarize_trials(results, *overrides, "n_features", "n_tried")


def _summarize_trials(results: SearchResults, *extra_columns: str) -> DataFrame:
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    return results.trials.join(results.leaderboard(), "candidate_id").select(
        "candidate_id",
        "fold",
        *extra_columns,
        "n_fit",
        (tn + fp + fn + tp).alias("n_scored"),
        (fn + tp).alias("n_positive"),
        "tp",
        "fp",
        "f1_pos",
        (F.col("place") == 1).alias("is_best"),
    )


def train_from_saved_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the best candidate across all logged searches, without running a new search."""
    results = load_logged_searches(spark, data_dir)
    output_dir = new_output_path(spark, "model")
    return training.train_from_search(
        spark, read_archive(spark, data_dir), results, MODEL_NAME, output_dir
    ).drop("n_folds")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate a model with the best known hyperparameters, and rank its features by importance."""
    return evaluation.study_model(
        spark,
        read_archive(spark, data_dir),
        MODEL_NAME,
        new_output_path(spark, "study"),
    )


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both class probabilities and the predicted class for each test reading."""
    scores_df = _train_and_evaluate(evaluation.predict, spark, data_dir)
    inactive_probability = (1 - F.col("probability")).alias("probability_inactive")
    return scores_df.select(
        "row_id",
        "provider",
        "process",
        "probability",
        inactive_probability,
        "predicted",
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved model on the test set, scoring without history."""
    return _train_and_evaluate(evaluation.evaluate, spark, data_dir)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate online scoring on the test set, write the evaluation report, and return the per-reading scores."""
    scores_df = _train_and_evaluate(evaluation.backtest, spark, data_dir)
    return scores_df.select(
        "row_id", "provider", "process", "n_history", "value_diff_1", "probability"
    )


def cold_warm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reading's cold-start score (without history) with its warm-start score."""
    return _train_and_evaluate(evaluation.compare_cold_and_warm, spark, data_dir)


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the live readings in one batch, using the stored history for feature lookback."""
    output_dir, history = deploy(spark, data_dir)
    scores_df = evaluation.score_backlog(
        read_arrivals(spark, data_dir), history.read(), MODEL_NAME, output_dir
    )
    return scores_df.select("arrival_id", "provider", "value_diff_1", "probability")


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold probabilities for the training set, fitting only on earlier readings to avoid leakage."""
    scores_df = score_out_of_fold(split_archive(spark, data_dir).train)
    return scores_df.select("row_id", "fold", "process", "probability")


def feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model performance with difference and rolling features against the raw signals alone."""
    metrics_df = evaluation.compare_feature_sets(split_archive(spark, data_dir))
    return metrics_df.select(
        "feature_set",
        "n_scored",
        "n_positive",
        "auroc",
        "ap",
        F.col("f1_binary").alias("f1"),
    )


def model_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test reading's random forest, boosted tree and linear model probabilities, and their mean."""
    output_dir = new_output_path(spark, "ensemble")
    scores_df = evaluation.train_and_evaluate_ensemble(
        spark, read_archive(spark, data_dir), "ensemble", output_dir
    )
    return scores_df.select(
        "row_id",
        "provider",
        "process",
        *(f"{name}_probability" for name in ENSEMBLE_MEMBERS),
        "probability",
    )


def train_and_serve_own_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the audited readings keyed by vessel name, and score the latest 20% in batch and streaming modes."""
    return serving.train_and_serve(
        read_table(spark, data_dir, "audited_readings"),
        MODEL_NAME,
        new_output_path(spark, "deployment"),
        id_column="audit_id",
        series="vessel",
        label="active",
        windows=(30, 60),
        history_limit=SHORT_HISTORY_LIMIT,
        shown=["value_rolling_mean_60"],
    )


def retrain_on_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the default model if it has degraded on the audited readings, and measure the improvement."""
    # Even and odd row IDs avoid collisions between the two sources and preserve the order within each.
    readings_df = (
        read_archive(spark, data_dir)
        .select(READINGS_SCHEMA.names)
        .withColumn("row_id", 2 * F.col("row_id"))
    )
    column_mapping = {"row_id": 2 * F.col("audit_id") + 1, "process": F.col("active")}
    audits_df = (
        read_table(spark, data_dir, "audited_readings")
        .withColumns(column_mapping)
        .select(readings_df.columns)
    )
    output_dir = _with_trained_model(spark, split_archive(spark, data_dir))
    return retraining.audit_and_retrain(
        readings_df, split_by_time(audits_df), MODEL_NAME, output_dir
    )
