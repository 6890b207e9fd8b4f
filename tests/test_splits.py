from datetime import datetime

import pytest

from seriesml.operators.splits import build_expanding_folds, split_by_time
from seriesml.plans.preparation import (
    write_rolling_from_fitted_stage,
    write_rolling_from_plan,
    write_split,
)
from seriesml.queries.inputs import read_valid_archive, split_archive
from seriesml.sources.tables import read_table
from tests.support import column_values, collect_sorted_rows, table


def readings(spark, n_rows):
    """Build a DataFrame of readings whose timestamps increase with row_id, with four rows per timestamp."""
    rows = [(i, datetime(2023, 1, 1 + i // 4), i % 3) for i in reversed(range(n_rows))]
    return table(spark, rows, "row_id long, datetime timestamp_ntz, provider long")


def collect_row_ids(df):
    return column_values(collect_sorted_rows(df, "row_id"), "row_id")


def test_split_boundary_can_fall_between_tied_timestamps(spark, tmp_path):
    write_split(readings(spark, 10), str(tmp_path), 0.35)
    train_rows, test_rows = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / subset)), "seq")
        for subset in ("train", "test")
    )
    assert (
        column_values(train_rows, "row_id")
        == column_values(train_rows, "seq")
        == list(range(7))
    )
    assert (
        column_values(test_rows, "row_id")
        == column_values(test_rows, "seq")
        == [7, 8, 9]
    )


@pytest.mark.parametrize("fraction", [0, 0.05, 1, 1.5])
def test_rejects_fraction_that_leaves_train_or_test_set_empty(
    spark, tmp_path, fraction
):
    with pytest.raises(ValueError, match="fraction|empty"):
        write_split(readings(spark, 10), str(tmp_path), fraction)


def test_assigns_all_rows_to_train_when_too_few_for_test_set(spark):
    split = split_by_time(readings(spark, 4))
    assert (collect_row_ids(split.train), collect_row_ids(split.test)) == (
        [0, 1, 2, 3],
        [],
    )


def test_folds_have_equal_validation_sizes_and_expanding_training_windows(
    spark, short_blocks
):
    train_df = readings(spark, 20)
    for fold, start in zip(
        build_expanding_folds(train_df), (5, 8, 11, 14, 17), strict=True
    ):
        assert collect_row_ids(train_df.where(fold.in_fit)) == list(range(start))
        assert collect_row_ids(train_df.where(fold.in_validation)) == list(
            range(start, start + 3)
        )


def test_reports_providers_without_valid_window_plan(spark, odd_data, tmp_path):
    write_rolling_from_plan(
        read_valid_archive(spark, odd_data),
        read_table(spark, odd_data, "window_plans"),
        str(tmp_path),
    )
    assert column_values(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "unplanned")), "provider"
        ),
        "provider",
    ) == [-3, 4, 5, 2**40]


def test_holdout_rows_use_fitted_window_sizes_or_are_excluded(
    spark, odd_data, tmp_path
):
    split = split_archive(spark, odd_data)
    processed_ids_df = (
        write_rolling_from_fitted_stage(split, str(tmp_path))
        .select("row_id")
        .distinct()
    )
    excluded_df = spark.read.parquet(str(tmp_path / "set_aside"))
    assert sorted(
        collect_row_ids(processed_ids_df) + collect_row_ids(excluded_df)
    ) == collect_row_ids(split.test)
    assert 2**40 in column_values(collect_sorted_rows(excluded_df), "provider")
