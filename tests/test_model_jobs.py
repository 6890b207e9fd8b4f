"""End-to-end tests for training, evaluation and scoring, validated on held-out readings."""

import json
from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F
from pytest import approx

from seriesml.ml.classifier import TrainingSet
from seriesml.ml.features import FeatureStage
from seriesml.ml.forest import ForestClassifier, ForestSettings
from seriesml.ml.scaling import ImputingScaler
from seriesml.operators.cleaning import filter_complete_readings
from seriesml.operators.history import tag_as_archived
from seriesml.plans import training
from seriesml.plans.history_store import HistoryStore
from seriesml.queries.inputs import read_archive, split_archive
from seriesml.queries.searches import cv_results_reuse, load_logged_searches
from seriesml.schema import REQUIRED_FIELDS
from seriesml.sources.requests import validate_requests
from seriesml.sources.tables import read_table
from seriesml.streaming.feeds import backfill
from seriesml.streaming.requests import read_request_outcomes, start_scorer
from tests.brute_force import auroc, average_precision
from tests.support import column_values, collect_sorted_rows

SMALL_FOREST = ForestSettings(n_estimators=4, max_depth=4)


@pytest.fixture(scope="module")
def readings(spark, medium_data):
    return read_archive(spark, medium_data)


@pytest.fixture(scope="module")
def split(spark, medium_data):
    return split_archive(spark, medium_data)


@pytest.fixture(scope="module")
def sides(split):
    """Return time-ordered train and test rows, excluding test rows from providers not seen in training."""
    train_rows, test_rows = (
        collect_sorted_rows(df, "datetime", "row_id")
        for df in (split.train, split.test)
    )
    known_providers = set(column_values(train_rows, "provider"))
    return train_rows, [row for row in test_rows if row["provider"] in known_providers]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


@pytest.fixture(scope="module")
def trained(spark, readings, folder):
    return training.train(spark, readings, "forest", str(folder))


@pytest.fixture(scope="module")
def output(trained, folder):
    return str(folder)


@pytest.fixture(scope="module")
def history(spark, split, output):
    return HistoryStore(spark, f"{output}/history").initialize(split.train)


def assert_min_average_precision(rows, score_col="probability"):
    assert all(0 <= row[score_col] <= 1 for row in rows)
    assert auroc(rows, score_col) >= 0.9
    assert average_precision(rows, score_col) >= 0.6


def assert_separates_active_from_idle(scored_df):
    is_active = F.expr("value > 60 AND level > 30 AND speed > 0").eqNullSafe(True)
    mean_scores = dict(scored_df.groupBy(is_active).avg("probability").collect())
    assert mean_scores[True] > 0.5 and mean_scores[False] < 0.1


def test_default_forest_fits_training_data(trained, sides):
    summary = trained.summary().first()
    labels = column_values(sides[0], "process")
    assert (summary.n_train, summary.n_positive) == (
        labels.count(0) + labels.count(1),
        labels.count(1),
    )
    assert (
        summary.n_trees == 100
        and 0 < summary.depth <= 30
        and summary.train_auroc >= 0.98
    )
    assert not {"row_id", "datetime", "process"} & set(
        trained.model.scaler.kept_columns
    )


def run_scorer(spark, requests, history, output, scorer_dir):
    model_store = training.get_model_store(spark, output)
    scorer = partial(
        start_scorer,
        models=model_store,
        model_name="forest",
        history=history.path,
        output=str(scorer_dir),
    )
    backfill(requests, "request_id", str(scorer_dir / "inbox"), scorer)
    return read_request_outcomes(spark, str(scorer_dir))


def test_scorer_processes_each_request_exactly_once(
    spark, medium_data, history, output, tmp_path
):
    requests = read_table(spark, medium_data, "score_requests")
    outcomes_df = run_scorer(spark, requests, history, output, tmp_path)
    validated_df = validate_requests(requests)
    history_counts = dict(history.read().groupBy("provider").count().collect())
    for row, request in zip(
        collect_sorted_rows(outcomes_df, "request_id"),
        collect_sorted_rows(validated_df, "request_id"),
        strict=True,
    ):
        provider = request["provider"] if request["verdict"] == "ok" else None
        outcome = (
            "invalid"
            if provider is None
            else "scored" if provider in history_counts else "unknown_provider"
        )
        assert (row["outcome"], row["provider"], row["n_history"]) == (
            outcome,
            provider,
            history_counts.get(provider),
        )
        if provider in history_counts:
            history_counts[provider] = min(history_counts[provider] + 1, 1000)

    scored_df = outcomes_df.where("outcome = 'scored'").select(
        "request_id", "probability"
    )
    replies = [
        json.loads(line)
        for path in tmp_path.glob("replies/*/*.json")
        for line in path.read_text().splitlines()
    ]
    assert sorted(
        replies, key=lambda reply: reply["request_id"]
    ) == collect_sorted_rows(scored_df, "request_id")
    assert_separates_active_from_idle(scored_df.join(validated_df, "request_id"))


def test_streaming_scores_match_batch_for_time_ordered_requests(
    spark, split, trained, history, output, tmp_path
):
    test_df = filter_complete_readings(split.test)
    request_id_col = (
        F.expr("row_number() OVER (ORDER BY datetime, row_id)")
        .cast("long")
        .alias("request_id")
    )
    requests = test_df.select(
        request_id_col, F.to_json(F.struct(*REQUIRED_FIELDS)).alias("body")
    )
    streaming_scores = run_scorer(spark, requests, history, output, tmp_path).where(
        "outcome = 'scored'"
    )
    batch_scores = trained.model.score_backlog(
        history.read(), tag_as_archived(test_df)
    ).select("datetime", "row_id", "probability")
    expected = column_values(
        collect_sorted_rows(batch_scores, "datetime", "row_id"), "probability"
    )
    assert (
        column_values(
            collect_sorted_rows(streaming_scores, "request_id"), "probability"
        )
        == expected
    )


def test_saved_model_preserves_scores_and_supersedes_previous_version(
    spark, odd_data, tmp_path
):
    split = split_archive(spark, odd_data)
    model_store = training.get_model_store(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no model named 'forest'"):
        model_store.load("forest")
    with pytest.raises(ValueError, match="cannot name a model"):
        model_store.load("../forest")

    training_set = TrainingSet.derive(split.train)
    latest_model = training_set.fit(SMALL_FOREST)
    model_store.save("forest", training_set.fit(replace(SMALL_FOREST, n_estimators=1)))
    model_store.save("forest", latest_model)
    (tmp_path / "models" / "forest" / "v3").mkdir()
    assert model_store.current_version("forest") == 2
    expected = collect_sorted_rows(latest_model.score(split.test), "row_id")
    assert (
        collect_sorted_rows(model_store.load("forest").score(split.test), "row_id")
        == expected
    )

    stages = [
        FeatureStage(),
        ImputingScaler(output_col="features"),
        ForestClassifier(SMALL_FOREST),
    ]
    pipeline_scores = (
        Pipeline(stages=stages)
        .fit(split.train)
        .transform(latest_model.features.known(split.test))
    )
    assert column_values(
        collect_sorted_rows(pipeline_scores, "row_id"), "probability"
    ) == approx(column_values(expected, "probability"))


def test_stored_search_results_are_reused_without_reading_predictions(
    spark, small_data, tmp_path
):
    initial_results = collect_sorted_rows(
        cv_results_reuse(spark, small_data, str(tmp_path)), "search_name"
    )
    assert (
        collect_sorted_rows(
            cv_results_reuse(spark, str(tmp_path / "no tables"), str(tmp_path)),
            "search_name",
        )
        == initial_results
    )


def test_train_from_stored_search_results(spark, odd_data, tmp_path):
    results = load_logged_searches(spark, odd_data)
    readings = read_archive(spark, odd_data)
    (row,) = collect_sorted_rows(
        training.train_from_search(spark, readings, results, "forest", str(tmp_path))
    )
    assert (
        row["candidate_id"],
        row["mean_f1_pos"],
        row["max_depth"],
        row["n_trees"],
    ) == (4, 1, None, 5)
    assert row["train_auroc"] >= 0.95
    empty_results = replace(results, trials=results.trials.where("false"))
    assert training.train_from_search(
        spark, readings, empty_results, "forest", str(tmp_path)
    ).isEmpty()
