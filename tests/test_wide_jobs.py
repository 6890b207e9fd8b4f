"""Test that jobs compute features within tasks and match the results from a materialized feature table."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pytest import approx
from seriesml.ml.classifier import TrainingSet
from seriesml.ml.forest import ForestClassifier, ForestSettings
from seriesml.operators.splits import split_by_time
from seriesml.plans import preparation, retraining, training
from seriesml.schema import SIGNALS
from seriesml.storage import materialize
from tests.support import assert_same_table

SMALL_FOREST = ForestSettings(n_estimators=3, max_depth=3)


@pytest.fixture(scope="module")
def readings(spark):
    """Create two time series sampled every seven seconds, with nulls in every signal and in the label."""
    signal_exprs = (
        f"if(id % 97 = {i}, NULL, sin(id / {7 + i})) AS {name}"
        for i, name in enumerate(SIGNALS)
    )
    label_expr = (
        "if(id % 50 = 0, NULL, int(sin(id / 8) + sin(id * 13) / 2 > 0.5)) AS process"
    )
    time_expr = "TIMESTAMP_NTZ '2020-01-01 00:00:00' + INTERVAL '7' SECOND * (id div 2) AS datetime"
    df = spark.range(3000, numPartitions=2)
    return materialize(
        df.selectExpr(
            "id AS row_id", *signal_exprs, label_expr, time_expr, "id % 2 AS provider"
        )
    )


@pytest.fixture
def passes(readings, monkeypatch):
    """Record the output columns of each mapInArrow call."""
    output_schemas = []
    original_map_in_arrow = type(readings).mapInArrow

    def map_in_arrow_spy(*args):
        result_df = original_map_in_arrow(*args)
        output_schemas.append(result_df.columns)
        return result_df

    monkeypatch.setattr(type(readings), "mapInArrow", map_in_arrow_spy)
    return output_schemas


def filter_wide_schemas(schemas):
    return [
        columns
        for columns in schemas
        if any("_rolling_" in column for column in columns)
    ]


def test_single_pass_fit_matches_fit_on_materialized_features(readings, monkeypatch):
    written_paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: write(self, path) or written_paths.append(path),
    )
    capped_settings = ForestSettings(n_estimators=3, max_depth=3, max_training_rows=200)
    model = TrainingSet.derive(readings).fit(capped_settings)
    assert (
        max(readings.sparkSession.read.parquet(path).count() for path in written_paths)
        < 1500
    )

    features_df = materialize(model.features.transform(readings))
    features_pdf = features_df.toPandas()
    assert model.scaler.kept_columns == model.features.predictors(readings)
    for column, stats in model.scaler.statistics.items():
        x = features_pdf[column]
        assert stats == approx(
            (x.mean(), x.min(), x.max(), x.fillna(x.mean()).std(ddof=0)),
            rel=1e-12,
            abs=1e-12,
        )
    scaled_df = model.scaler.transform(features_df)
    expected_df = ForestClassifier(capped_settings).fit(scaled_df).transform(scaled_df)
    actual_df = model.predict(readings)
    assert_same_table(
        actual_df.toArrow(),
        expected_df.select(*readings.columns, "probability", "predicted").toArrow(),
    )


def test_summary_scores_all_rows_without_materializing_features(
    readings, passes, tmp_path
):
    settings = ForestSettings(n_estimators=3, max_depth=3, min_samples_split=10)
    summary = (
        training.fit_and_store(readings, "forest", str(tmp_path), settings)
        .summary()
        .first()
    )
    assert (summary.n_train, summary.n_trees) == (2940, 3) and summary.train_auroc > 0.8
    assert not filter_wide_schemas(passes)


def test_audit_retrains_and_compares_models_without_materializing_features(
    readings, passes, tmp_path
):
    train_df = readings.where("row_id < 1000")
    output_dir = str(tmp_path)
    audit_df = readings.where("row_id >= 1000").withColumn(
        "process", 1 - F.col("process")
    )
    training.fit_and_store(train_df, "forest", output_dir, SMALL_FOREST)
    metrics_df = retraining.audit_and_retrain(
        train_df, split_by_time(audit_df), "forest", output_dir
    )
    assert dict(metrics_df.select("model_version", "n_scored").collect()) == {
        1: 392,
        2: 392,
    }
    assert not filter_wide_schemas(passes)


def test_preparation_writes_exactly_two_feature_tables(
    spark, readings, monkeypatch, tmp_path
):
    written_paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: write(self, path) or written_paths.append(path),
    )
    summary_df = preparation.prepare_feature_tables(spark, readings, str(tmp_path))
    assert dict(summary_df.select("split", "n_rows").distinct().collect()) == {
        "train": 1800,
        "test": 1200,
    }
    assert (
        len(
            filter_wide_schemas(
                spark.read.parquet(path).columns for path in written_paths
            )
        )
        == 2
    )
