"""Tests for the built-in model training queries: output schemas, unique keys and consistency between metrics."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import urlparse

import numpy as np
import pytest
from pytest import approx

from seriesml.queries import models, streams
from seriesml.queries.inputs import split_archive
from seriesml.schema import SIGNALS
from tests.support import assert_same_table, column_values, collect_sorted_rows, run_sql
from tests.test_model_jobs import assert_min_average_precision

GRID = {
    "class_weight": (None,),
    "max_depth": (1, 4),
    "min_samples_split": (2, 3),
    "n_estimators": (2, 10),
}
SETTINGS_SCHEMA = "class_weight string, max_depth int, min_samples_leaf int, min_samples_split int, n_estimators int"
TRIAL_SCHEMA = "n_fit bigint, n_scored bigint, n_positive bigint, tp bigint, fp bigint, f1_pos double, is_best boolean"
READING_SCHEMA = "row_id bigint, provider bigint, process int"
METRICS = [
    f"{name}_{kind}"
    for kind in ("macro", "binary")
    for name in ("precision", "recall", "f1")
]
METRICS += ["mcc", "balanced_accuracy", "ap", "auroc", "recall_at_precision_50"]
COUNTS_SCHEMA = (
    "n_scored bigint, n_positive bigint, tn bigint, fp bigint, fn bigint, tp bigint"
)
REPORT_SCHEMA = ", ".join([COUNTS_SCHEMA, *(f"{name} double" for name in METRICS)])
# Maps each query to its output schema and the number of leading columns that form its unique key.
OUTPUT_SCHEMAS = {
    models.forest_options_search: (
        "candidate_id int, fold int, criterion string, max_features string, bootstrap boolean, max_samples double, "
        f"n_features int, n_tried int, {TRIAL_SCHEMA}",
        2,
    ),
    streams.retrain_on_degradation: (
        "model_version int, n_scored bigint, first_request_id bigint, last_request_id bigint, mean_probability double, "
        "model_name string, last_day date, recent_positives bigint, recent_precision double, recent_recall double, "
        "earlier_precision double, earlier_recall double, degraded boolean",
        1,
    ),
    models.retrain_on_audits: (f"model_version int, {REPORT_SCHEMA}", 1),
    models.model_ensemble: (
        f"{READING_SCHEMA}, forest_probability double, boosted_probability double, linear_probability double, "
        "probability double",
        1,
    ),
    models.train_and_serve_own_series: (
        "audit_id bigint, vessel string, active int, n_history int, value_rolling_mean_60 double, "
        "batch_probability double, stream_probability double",
        1,
    ),
    models.grid_search: (
        f"candidate_id int, fold int, max_depth int, {TRIAL_SCHEMA}",
        2,
    ),
    models.tune_and_train: (
        f"candidate_id int, {SETTINGS_SCHEMA}, mean_f1_pos double, std_f1_pos double, rank int, is_best boolean",
        1,
    ),
    models.out_of_fold_scores: (
        "row_id bigint, fold int, process int, probability double",
        1,
    ),
    models.feature_set_comparison: (
        "feature_set string, n_scored bigint, n_positive bigint, auroc double, ap double, f1 double",
        1,
    ),
    models.feature_importances: ("feature string, importance double, place int", 1),
    models.train_from_saved_search: (
        f"candidate_id bigint, {SETTINGS_SCHEMA}, mean_f1_pos double, n_train bigint, n_trees int, train_auroc double",
        0,
    ),
    models.forest_train: (
        "n_train bigint, n_positive bigint, n_features int, n_trees int, depth int, train_auroc double",
        0,
    ),
    models.predict_proba: (
        f"{READING_SCHEMA}, probability double, probability_inactive double, predicted int",
        1,
    ),
    models.holdout_evaluation: (REPORT_SCHEMA, 0),
    models.walk_forward_backtest: (
        f"{READING_SCHEMA}, n_history int, value_diff_1 double, probability double",
        1,
    ),
    models.cold_warm_comparison: (
        f"{READING_SCHEMA}, seq bigint, cold_probability double, warm_probability double",
        1,
    ),
    models.score_with_history: (
        "arrival_id bigint, provider bigint, value_diff_1 double, probability double",
        1,
    ),
    streams.stream_score: (
        "request_id bigint, outcome string, provider bigint, n_history int, probability double",
        1,
    ),
}


@pytest.fixture(scope="module")
def results(spark, medium_data, tmp_path_factory):
    """Run the queries concurrently. Those that need the default model each get a copy of a shared deployment."""
    deployment_path, history = models.deploy(spark, medium_data)

    def copy_deployment(*_):
        output_dir = str(tmp_path_factory.mktemp("deployment"))
        shutil.copytree(
            f"{urlparse(deployment_path).path}/models", f"{output_dir}/models"
        )
        return output_dir, history

    def run_query(query):
        result_df = (
            partial(query, grid=GRID) if query is models.tune_and_train else query
        )(spark, medium_data)
        return result_df.dtypes, result_df.toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(models, "deploy", copy_deployment)
        patch.setattr(streams, "deploy", copy_deployment)
        patch.setattr(models, "_with_trained_model", lambda *_: copy_deployment()[0])
        yield {query: pool.submit(run_query, query) for query in OUTPUT_SCHEMAS}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def rows(results):
    def get_rows(query, *sort_cols):
        return sorted(
            results[query].result()[1].to_pylist(),
            key=lambda row: [row[name] for name in sort_cols],
        )

    return get_rows


@pytest.fixture(scope="module")
def sides(spark, medium_data):
    split = split_archive(spark, medium_data)
    train_rows, test_rows = (
        collect_sorted_rows(df, "datetime", "row_id")
        for df in (split.train, split.test)
    )
    return train_rows, filter_known_providers(test_rows, train_rows)


def filter_known_providers(eval_rows, train_rows):
    known_providers = set(column_values(train_rows, "provider"))
    return [row for row in eval_rows if row["provider"] in known_providers]


def label_counts(readings):
    labels = column_values(readings, "process")
    return labels.count(0) + labels.count(1), labels.count(1)


def build_folds(train_rows):
    fold_size = len(train_rows) // 6
    starts = (len(train_rows) - (5 - fold) * fold_size for fold in range(5))
    return [
        (
            train_rows[:start],
            filter_known_providers(
                train_rows[start : start + fold_size], train_rows[:start]
            ),
        )
        for start in starts
    ]


@pytest.mark.parametrize("query", OUTPUT_SCHEMAS, ids=lambda query: query.__name__)
def test_output_has_expected_schema_and_unique_key(results, query):
    (expected_schema, n_key_cols), (dtypes, actual) = (
        OUTPUT_SCHEMAS[query],
        results[query].result(),
    )
    assert ", ".join(map(" ".join, dtypes)) == expected_schema
    assert (
        len({tuple(row.values())[:n_key_cols] for row in actual.to_pylist()})
        == len(actual)
        > 0
    )


def test_default_and_saved_hyperparameters_fit_training_data(rows, sides):
    (default,), (saved,) = rows(models.forest_train), rows(
        models.train_from_saved_search
    )
    assert (default["n_train"], default["n_positive"], default["n_trees"]) == (
        *label_counts(sides[0]),
        100,
    )
    assert (saved["n_train"], saved["n_trees"]) == (
        default["n_train"],
        saved["n_estimators"],
    )
    assert default["train_auroc"] >= 0.98 and saved["train_auroc"] >= 0.95
    importances = rows(models.feature_importances, "place")
    assert column_values(importances, "place") == list(
        range(1, default["n_features"] + 1)
    )
    assert sum(column_values(importances, "importance")) == approx(1) and {
        "value",
        "level",
    } <= set(column_values(importances[:10], "feature"))


def test_holdout_scores_are_consistent_across_queries(rows, sides):
    cold_scores = rows(models.predict_proba, "row_id")
    warm_scores = rows(models.walk_forward_backtest, "row_id")
    comparison = rows(models.cold_warm_comparison, "row_id")
    ensemble_scores = rows(models.model_ensemble, "row_id")
    assert column_values(cold_scores, "row_id") == sorted(
        column_values(sides[1], "row_id")
    )
    assert all(
        row["probability"] + row["probability_inactive"] == approx(1)
        for row in cold_scores
    )
    assert all(row["predicted"] == (row["probability"] > 0.5) for row in cold_scores)
    assert (
        column_values(comparison, "cold_probability")
        == column_values(cold_scores, "probability")
        == column_values(ensemble_scores, "forest_probability")
    )
    assert column_values(comparison, "warm_probability") == column_values(
        warm_scores, "probability"
    )
    (report,), feature_set_metrics = rows(models.holdout_evaluation), rows(
        models.feature_set_comparison, "feature_set"
    )
    assert report["tp"] == sum(
        row["process"] == 1 and row["probability"] >= 0.5 for row in cold_scores
    )
    assert {
        (row["n_scored"], row["n_positive"]) for row in (report, *feature_set_metrics)
    } == {label_counts(sides[1])}
    assert (feature_set_metrics[1]["feature_set"], feature_set_metrics[1]["auroc"]) == (
        "full",
        approx(report["auroc"]),
    )


def test_ensemble_averages_three_distinct_accurate_models(rows):
    scores = rows(models.model_ensemble)
    probability_cols = [
        f"{name}_probability" for name in ("forest", "boosted", "linear")
    ]
    assert column_values(scores, "probability") == approx(
        np.mean([column_values(scores, name) for name in probability_cols], axis=0)
    )
    assert len({tuple(column_values(scores, name)) for name in probability_cols}) == 3
    for name in (*probability_cols, "probability"):
        assert_min_average_precision(scores, name)


@pytest.mark.parametrize(
    "query",
    [models.grid_search, models.forest_options_search],
    ids=lambda query: query.__name__,
)
def test_search_reports_fold_counts_and_selects_highest_mean_f1(rows, sides, query):
    trials = rows(query, "candidate_id", "fold")
    fold_counts = [tuple(map(label_counts, fold)) for fold in build_folds(sides[0])]
    for trial in trials:
        (n_fit, _), validation_counts = fold_counts[trial["fold"]]
        assert (trial["n_fit"], trial["n_scored"], trial["n_positive"]) == (
            n_fit,
            *validation_counts,
        )
        assert trial["f1_pos"] == approx(
            2 * trial["tp"] / (trial["tp"] + trial["fp"] + trial["n_positive"])
        )
    f1_means = np.reshape(column_values(trials, "f1_pos"), (-1, 5)).mean(axis=1)
    assert {trial["candidate_id"] for trial in trials if trial["is_best"]} == {
        f1_means.argmax()
    } and f1_means.max() >= 0.5
    tp_fp_counts = np.reshape(
        [(trial["tp"], trial["fp"]) for trial in trials], (len(f1_means), -1)
    )
    assert len(np.unique(tp_fp_counts, axis=0)) == len(f1_means)


def test_options_search_varies_one_hyperparameter_at_a_time(rows):
    trials = rows(models.forest_options_search, "fold", "candidate_id")
    assert [tuple(trial.values())[2:6] for trial in trials[:5]] == [
        ("gini", "sqrt", True, None),
        ("entropy", "sqrt", True, None),
        ("gini", "log2", True, None),
        ("gini", "sqrt", False, None),
        ("gini", "sqrt", True, 0.5),
    ]
    assert all(
        trial["n_tried"] == int(getattr(np, trial["max_features"])(trial["n_features"]))
        for trial in trials
    )


def test_candidates_are_ranked_by_exact_mean_f1(rows):
    leaderboard = rows(models.tune_and_train, "candidate_id")
    f1_means = np.array(column_values(leaderboard, "mean_f1_pos"))
    assert (
        column_values(leaderboard, "rank")
        == [1 + np.sum(f1_means > mean) for mean in f1_means]
        and len(set(f1_means)) < len(f1_means) == 8
    )
    assert column_values(leaderboard, "is_best") == list(
        np.arange(8) == f1_means.argmax()
    )
    assert all(
        0 <= row["std_f1_pos"] ** 2 <= row["mean_f1_pos"] * (1 - row["mean_f1_pos"])
        for row in leaderboard
    )


def test_every_validation_row_has_an_out_of_fold_score(rows, sides):
    scores = rows(models.out_of_fold_scores)
    expected = {
        row["row_id"]: fold
        for fold, (_, validation_rows) in enumerate(build_folds(sides[0]))
        for row in validation_rows
    }
    assert {row["row_id"]: row["fold"] for row in scores} == expected
    assert_min_average_precision(scores)


def test_arrivals_and_valid_requests_are_scored(rows):
    assert all(0 <= row["probability"] <= 1 for row in rows(models.score_with_history))
    outcomes = rows(streams.stream_score)
    version_stats = rows(streams.retrain_on_degradation, "model_version")
    assert set(column_values(outcomes, "outcome")) == {
        "scored",
        "invalid",
        "unknown_provider",
    }
    assert all(
        (row["probability"] is not None) == (row["outcome"] == "scored")
        for row in outcomes
    )
    assert column_values(version_stats, "model_version") == (
        [1, 2] if version_stats[0]["degraded"] else [1]
    )
    assert sum(column_values(version_stats, "n_scored")) >= column_values(
        outcomes, "outcome"
    ).count("scored")


def test_retraining_recovers_from_concept_drift(rows):
    deployed, retrained = rows(models.retrain_on_audits, "model_version")
    assert deployed["n_scored"] == retrained["n_scored"]
    assert (
        deployed["ap"] < 0.6 <= retrained["ap"]
        and deployed["recall_binary"] < retrained["recall_binary"]
    )


def test_batch_and_stream_scores_match_for_string_series_key(
    results, rows, medium_data
):
    expected = run_sql(
        medium_data,
        f"""WITH usable AS (
            SELECT *, if(isfinite(value), value, NULL) AS x,
                   row_number() OVER (ORDER BY datetime DESC, audit_id DESC) <= count(*) OVER () // 5 AS is_new
            FROM audited_readings WHERE {" AND ".join(f"{c} IS NOT NULL" for c in (*SIGNALS, "datetime", "vessel"))})
        SELECT audit_id, vessel, active, least(row_number() OVER w - 1, 80)::INT AS n_history,
               if(count(x) OVER w = 60, avg(x) OVER w, NULL) AS value_rolling_mean_60
        FROM usable WINDOW w AS (PARTITION BY vessel ORDER BY datetime, audit_id ROWS 59 PRECEDING)
        QUALIFY is_new AND NOT bool_and(is_new) OVER (PARTITION BY vessel)""",
    )
    assert_same_table(
        results[models.train_and_serve_own_series]
        .result()[1]
        .select(expected.column_names),
        expected,
    )
    scores = rows(models.train_and_serve_own_series)
    assert column_values(scores, "batch_probability") == column_values(
        scores, "stream_probability"
    )
    assert_min_average_precision(
        [{**row, "process": row["active"]} for row in scores], "batch_probability"
    )
