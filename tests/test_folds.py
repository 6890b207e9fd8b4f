"""Preparing cross-validation folds together gives the same results as preparing each fold independently."""

from dataclasses import replace

import numpy as np
import pytest
from pytest import approx

from seriesml.ml import pruning
from seriesml.ml.classifier import TrainingSet
from seriesml.ml.features import FeatureStage
from seriesml.ml.scaling import MOMENTS
from seriesml.operators import sampling
from seriesml.operators.features import FeatureSpec
from seriesml.operators.wide import WideRows
from seriesml.plans import training
from seriesml.storage import materialize
from tests.support import assert_same_table, settings

SPEC = FeatureSpec(roll=("value",), diff=("value",))
GRID = {"n_estimators": (3,), "max_depth": (2, 3)}


@pytest.fixture(scope="module")
def readings(spark):
    """Series 0 temporarily changes sampling interval, 1 has duplicate rows, 2 starts late and 3 has one reading."""
    variable_interval_times = np.cumsum([20] * 50 + [10] * 100 + [20] * 100).tolist()
    times = {
        0: variable_interval_times,
        1: range(0, 5000, 7),
        2: range(2600, 5000, 30),
        3: [100],
    }
    keys = sorted(
        (second, provider) for provider, seconds in times.items() for second in seconds
    )
    rows = [(row_id, *key) for row_id, key in enumerate(keys)]
    rows += [row for row in rows if row[2] == 1 and row[0] % 40 == 0]
    return materialize(
        spark.createDataFrame(
            rows, "row_id long, elapsed int, provider long"
        ).selectExpr(
            "row_id",
            "provider",
            "TIMESTAMP_NTZ '2020-01-01 00:00:00' + INTERVAL '1' SECOND * elapsed AS datetime",
            "if(row_id % 397 = 5, NULL, sin(row_id / 8) + row_id / 1000) AS value",
            "if(row_id % 50 = 0, NULL, int(sin(row_id / 8) + sin(row_id * 13) / 2 > 0.5)) AS process",
        )
    )


@pytest.fixture
def passes(monkeypatch):
    """Record each pass over the training data, labelled by whether it computes gaps or features."""
    calls = []
    original_gaps = sampling.gaps
    original_to_frame = WideRows.to_frame

    def spy_to_frame(rows):
        if MOMENTS.name in rows.schema.names:
            calls.append("features")
        return original_to_frame(rows)

    monkeypatch.setattr(
        sampling, "gaps", lambda *args: calls.append("gaps") or original_gaps(*args)
    )
    monkeypatch.setattr(WideRows, "to_frame", spy_to_frame)
    return calls


def test_grid_search_and_refit_compute_gaps_and_features_once(
    spark, readings, passes, tmp_path
):
    stage = FeatureStage(spec=SPEC)
    results, trained = training.tune_and_train(
        spark, readings, "forest", str(tmp_path), GRID, 2, stage
    )
    assert passes == ["gaps", "features"]
    reference_model = TrainingSet.derive(trained.training.readings, stage).fit(
        results.best_settings()
    )
    assert_same_table(
        trained.model.predict(readings).toArrow(),
        reference_model.predict(readings).toArrow(),
    )
