"""Reports on logged hyperparameter searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesml.functions.scores import OUTCOMES
from seriesml.ml.search import SearchResults, SearchStore
from seriesml.operators.search_results import (
    PARAMETERS,
    SCORES,
    score_trials,
    summarize_candidates,
    unfinished_fits,
)
from seriesml.sources.tables import read_table
from seriesml.storage import new_output_path


def _read_search_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("search_candidates", "search_trials", "trial_predictions")
    ]


def load_logged_searches(spark: SparkSession, data_dir: str) -> SearchResults:
    candidates_df, trials_df, predictions_df = _read_search_logs(spark, data_dir)
    return SearchResults(candidates_df, score_trials(trials_df, predictions_df))


def cv_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted and positive-class precision, recall and F1 for each trial."""
    return load_logged_searches(spark, data_dir).trials.select(
        "trial_id", "candidate_id", "fold", *OUTCOMES, *SCORES
    )


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of each candidate's scores and timings across folds, with score ranks."""
    results = load_logged_searches(spark, data_dir)
    return summarize_candidates(results.candidates, results.trials)


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's candidates and their hyperparameters, ranked by descending positive-class F1."""
    leaderboard_df = load_logged_searches(spark, data_dir).leaderboard()
    mean_columns = (f"mean_{score}" for score in SCORES)
    return leaderboard_df.select(
        "candidate_id", "search_name", "place", *PARAMETERS, "n_folds", *mean_columns
    )


def cv_results_reuse(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each search's best candidate from the results cached in ``folder``, computing them only on a cache miss."""
    store = SearchStore(spark, folder or new_output_path(spark, "searches"))
    store.load_or_run(lambda: load_logged_searches(spark, data_dir))
    return store.table("winners")


def search_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fits still needed to complete interrupted or partially failed searches."""
    return unfinished_fits(*_read_search_logs(spark, data_dir))
