import math

import pytest
from pyspark.ml import PipelineModel
from pytest import approx

from seriesml.ml.scaling import ImputingScaler, ImputingScalerModel
from seriesml.operators.profiling import compute_correlation_matrix
from seriesml.operators.splits import split_by_time
from seriesml.plans.preparation import STUDY_TEST_FRACTION, prepare_feature_tables
from seriesml.queries.inputs import read_archive
from tests.support import column_values, collect_sorted_rows, table

SCHEMA = "row_id long, rising double, constant double, absent double, process int"


@pytest.fixture
def train(spark):
    return table(
        spark, [(0, 1, 7, None, 0), (1, 2, 7, math.nan, 0), (2, 3, 7, None, 1)], SCHEMA
    )


@pytest.fixture
def later(spark):
    return table(
        spark, [(3, 5, 9, 4, 0), (4, math.inf, None, None, 0), (5, 3, 7, 4, 1)], SCHEMA
    )


@pytest.mark.parametrize(
    ("method", "rising", "constant"),
    [
        ("minmax", [2, 0.5, 1], [2, 0, 0]),
        ("standard", [3.674235, 0, 1.224745], [2, 0, 0]),
        ("none", [5, 2, 3], [9, 7, 7]),
    ],
)
def test_imputes_and_scales_with_training_statistics_without_clipping(
    train, later, method, rising, constant
):
    rows = collect_sorted_rows(
        ImputingScaler(method=method).fit(train).transform(later), "row_id"
    )
    assert column_values(rows, "rising") == approx(rising)
    assert column_values(rows, "constant") == constant
    assert column_values(rows, "absent") == [None] * 3
    assert column_values(rows, "row_id") == [3, 4, 5]


def test_saved_scaler_excludes_ids_labels_and_empty_columns_from_features(
    train, later, tmp_path
):
    ImputingScaler(output_col="features").fit(train).save(str(tmp_path / "scaler"))
    scaler = ImputingScalerModel.load(str(tmp_path / "scaler"))
    assert scaler.kept_columns == ["rising", "constant"]
    assert column_values(
        collect_sorted_rows(scaler.transform(later), "row_id"), "features"
    ) == [[2, 2], [0.5, 0], [1, 0]]


def test_large_values_with_small_variance_are_not_treated_as_constant(spark):
    df = table(
        spark,
        [(1e15 + i % 5, i % 5) for i in range(1000)],
        "value double, level double",
    )
    assert set(
        column_values(
            collect_sorted_rows(ImputingScaler().fit(df).transform(df)), "value"
        )
    ) == {0, 0.25, 0.5, 0.75, 1}
    standardized = collect_sorted_rows(
        ImputingScaler(method="standard").fit(df).transform(df)
    )
    assert column_values(standardized, "value") == approx(
        column_values(standardized, "level")
    )
    assert column_values(
        collect_sorted_rows(compute_correlation_matrix(df, df.columns)), "r"
    ) == approx([1] * 4, abs=1e-12)


def test_rejects_unknown_scaling_method():
    with pytest.raises(ValueError, match="Unknown scaler"):
        ImputingScaler(method="robust")


def test_saved_pipeline_reproduces_prepared_test_table(spark, odd_data, tmp_path):
    readings_df = read_archive(spark, odd_data)
    prepare_feature_tables(spark, readings_df, str(tmp_path), scaling="standard")
    split = split_by_time(readings_df, STUDY_TEST_FRACTION)
    train_df, test_df, excluded_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("train", "test", "set_aside")
    )
    assert train_df.count() == split.n_train
    assert test_df.count() + excluded_df.count() == split.n_test
    assert 2**40 in column_values(collect_sorted_rows(excluded_df), "provider")

    pipeline_model = PipelineModel.load(str(tmp_path / "preprocessing"))
    feature_stage, scaler = pipeline_model.stages
    assert not {"row_id", "process", "datetime", "status"} & set(scaler.kept_columns)
    transformed_df = pipeline_model.transform(feature_stage.known(split.test)).select(
        "row_id", *scaler.kept_columns
    )
    assert collect_sorted_rows(transformed_df, "row_id") == collect_sorted_rows(
        test_df.select(transformed_df.columns), "row_id"
    )
