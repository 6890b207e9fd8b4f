"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest
from pytest import approx

from seriesml.operators.curves import approximate_ranking_metrics
from seriesml.operators.metrics import filter_valid_scores
from seriesml.operators.quantiles import QUARTILES
from seriesml.queries import evaluation, profiling, sampling, splits
from seriesml.queries.inputs import read_archive, read_valid_archive
from seriesml.sources.tables import read_table
from tests.brute_force import auroc, average_precision
from tests.support import column_values, collect_sorted_rows, table


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(estimate, values, probability):
    values = np.array(values)
    assert estimate in values
    assert np.sum(values < estimate) <= (probability + 0.001) * len(values) + 1
    assert np.sum(values <= estimate) >= (probability - 0.001) * len(values) - 1


def group_logs_by_model(spark, data_dir):
    rows = collect_sorted_rows(
        filter_valid_scores(read_table(spark, data_dir, "score_log"))
    )
    return {
        name: [row for row in rows if row["model_name"] == name]
        for name in set(column_values(rows, "model_name"))
    }


def test_signal_quartiles(spark, data_dir):
    readings = read_archive(spark, data_dir).toArrow()
    summary = collect_sorted_rows(profiling.describe_columns_approx(spark, data_dir))
    assert len(summary) == 6
    for row in summary:
        values = [
            value for value in readings[row["signal"]].to_numpy() if np.isfinite(value)
        ]
        assert (row["n"], row["min"], row["max"]) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for name, probability in QUARTILES.items():
            if values:
                assert_near_rank(row[name], values, probability)
            else:
                assert row[name] is None


def test_gap_quantiles(spark, data_dir):
    gaps = collect_sorted_rows(sampling.sampling_gaps(spark, data_dir).dropna())
    profile = collect_sorted_rows(sampling.sampling_profile_approx(spark, data_dir))
    assert sorted(column_values(profile, "provider")) == sorted(
        set(column_values(gaps, "provider"))
    )
    for row in profile:
        values = [
            gap["gap_seconds"] for gap in gaps if gap["provider"] == row["provider"]
        ]
        assert (row["n"], row["mean"], row["max"]) == approx(
            (len(values), np.mean(values), max(values)), rel=1e-12
        )
        for name, probability in {**QUARTILES, "p99": 0.99}.items():
            assert_near_rank(row[name], values, probability)


def test_time_split_cutoff(spark, data_dir):
    timestamps = column_values(
        collect_sorted_rows(read_valid_archive(spark, data_dir).select("datetime")),
        "datetime",
    )
    (row,) = collect_sorted_rows(splits.time_split_approx(spark, data_dir))
    assert_near_rank(row["cutoff"], timestamps, 0.8)
    n_train = sum(timestamp <= row["cutoff"] for timestamp in timestamps)
    assert (row["n_rows"], row["n_train"], row["n_test"]) == (
        len(timestamps),
        n_train,
        len(timestamps) - n_train,
    )


def test_ranking_metrics(spark, data_dir):
    scores_by_model = group_logs_by_model(spark, data_dir)
    for row in collect_sorted_rows(evaluation.ranking_metrics_approx(spark, data_dir)):
        scores = scores_by_model.pop(row["model_name"])
        assert (row["n_rows"], row["n_positive"]) == (
            len(scores),
            sum(column_values(scores, "process")),
        )
        assert row["auroc"] == approx(auroc(scores), abs=0.002)
        assert row["ap"] == approx(average_precision(scores), abs=0.005)
    assert not scores_by_model


def test_scores_concentrated_in_one_bin_are_ranked_exactly(spark):
    rng = np.random.default_rng(0)
    scores = [
        {
            "model": model,
            "process": int(label),
            "probability": 0.3 + width * (rng.random() + 0.5 * label),
        }
        for model, width in (("bunched", 1e-9), ("spread", 0.4))
        for label in rng.random(500) < 0.1
    ]
    scores_df = table(spark, scores, "model string, process int, probability double")
    estimates = collect_sorted_rows(
        approximate_ranking_metrics(scores_df, ["model"]), "model"
    )
    assert column_values(estimates, "auroc") == approx(
        [auroc(scores[:500]), auroc(scores[500:])], abs=0.002
    )
    assert estimates[0]["ap"] == approx(average_precision(scores[:500]))


def test_compact_curves_are_exact_at_retained_points_and_within_tolerance_elsewhere(
    spark, data_dir
):
    compact_points = collect_sorted_rows(
        evaluation.curves_compact(spark, data_dir), "threshold"
    )
    for model_name, scores in group_logs_by_model(spark, data_dir).items():
        model_points = [
            point for point in compact_points if point["model_name"] == model_name
        ]
        labels, probabilities = np.array(column_values(scores, "process")), np.array(
            column_values(scores, "probability")
        )
        if len(set(labels)) < 2:
            assert not model_points
            continue
        exact_curve = {
            t: (
                np.mean(probabilities[labels == 0] >= t),
                np.mean(probabilities[labels == 1] >= t),
                np.mean(labels[probabilities >= t]),
            )
            for t in set(probabilities)
        }
        assert len(model_points) <= 500
        assert (model_points[0]["threshold"], model_points[-1]["threshold"]) == (
            probabilities.min(),
            probabilities.max(),
        )
        for point in model_points:
            assert (point["fpr"], point["recall"], point["precision"]) == approx(
                exact_curve[point["threshold"]]
            )
        roc_points = np.array(
            [(point["fpr"], point["recall"]) for point in model_points]
        )
        assert all(
            np.abs(roc_points - point[:2]).max(axis=1).min() <= 0.005
            for point in exact_curve.values()
        )
