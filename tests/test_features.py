import math
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pytest import approx

from seriesml.ml.features import FeatureModel, FeatureStage
from seriesml.operators.features import FeatureSpec, add_features, add_online_features
from seriesml.operators.sampling import window_sizes_for_gap
from tests.brute_force import compute_last_row_features, replay_arrivals
from tests.support import column_values, collect_sorted_rows, table

START = datetime(2023, 1, 1)
SCHEMA = (
    "row_id long, datetime timestamp_ntz, provider string, value double, level long"
)
SPEC = FeatureSpec(
    roll=["value", "level"], sizes=[2, 3], diff=["value", "level"], lags=[1, 2]
)


@pytest.fixture
def minutely(spark):
    values = [10, 12, 15, 13, 16, 20, 22, 25, 23, 26]
    levels = [1, 2, 3, 2, 4, 3, 4, 5, 4, 6]
    rows = [
        (i, START + timedelta(minutes=i), "AB"[i // 5], values[i], levels[i])
        for i in range(10)
    ]
    return table(spark, rows, SCHEMA)


def generate_out_of_order_rows(n=240):
    rng = random.Random(1)
    return [
        {
            "row_id": i,
            "datetime": START
            + timedelta(minutes=i // 2 - rng.choice((0, 0, 0, 3, 40, 1000))),
            "provider": rng.choice("AAAB") if i else "single",
            "value": (
                rng.choice((None, math.nan, math.inf))
                if rng.random() < 0.03
                else rng.random()
            ),
            "level": rng.randrange(3),
        }
        for i in range(n)
    ]


def generate_fixed_interval_rows(seconds_by_provider, n):
    return [
        (i * 10 + j, START + timedelta(seconds=i * interval), provider, i, j)
        for j, (provider, interval) in enumerate(seconds_by_provider.items())
        for i in range(n)
    ]


def test_rolling_and_diff_features_are_partitioned_by_series(minutely):
    rows = collect_sorted_rows(add_features(minutely, SPEC), "row_id")
    inv_sqrt3 = 3**-0.5
    assert column_values(rows, "value_rolling_mean_2") == [
        None,
        11,
        13.5,
        14,
        14.5,
        None,
        21,
        23.5,
        24,
        24.5,
    ]
    assert column_values(rows, "level_rolling_std_3") == approx(
        [None, None, 1, inv_sqrt3, 1, None, None, 1, inv_sqrt3, 1]
    )
    assert column_values(rows, "value_diff_1") == [None, 2, 3, -2, 3, None, 2, 3, -2, 3]
    assert column_values(rows, "level_diff_2") == [
        None,
        None,
        2,
        0,
        1,
        None,
        None,
        2,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("changes", "added"),
    [
        ({"roll": [], "diff": ["level"], "lags": [1]}, ["level_diff_1"]),
        (
            {"roll": ["value"], "sizes": [2, 2], "lags": []},
            [f"value_rolling_{name}_2" for name in SPEC.statistics],
        ),
        ({"sizes": [], "diff": []}, []),
    ],
)
def test_rolling_and_diff_features_are_optional(minutely, changes, added):
    rows = collect_sorted_rows(add_features(minutely, replace(SPEC, **changes)))
    assert len(rows) == 10
    assert list(rows[0]) == [*minutely.columns, *added]


def test_rejects_invalid_input(minutely):
    with pytest.raises(ValueError, match="'datetime'"):
        add_features(minutely.drop("datetime"), SPEC)
    with pytest.raises(ValueError, match="at least 1"):
        FeatureSpec(sizes=[0])
    with pytest.raises(ValueError, match="gap statistic"):
        FeatureStage(spec=SPEC, gap_statistic="typical").fit(minutely)


@pytest.mark.parametrize("limit", [None, 4, 30])
def test_features_match_reference_across_blocks_and_batches(spark, short_blocks, limit):
    spec = replace(SPEC, sizes=[1, 3, 20], lags=[1, 9])
    input_rows = generate_out_of_order_rows()
    feature_rows = collect_sorted_rows(
        add_features(table(spark, input_rows, SCHEMA), spec, limit),
        "datetime",
        "row_id",
    )
    sequences, _ = replay_arrivals(
        sorted(input_rows, key=lambda row: row["datetime"]), limit or len(input_rows)
    )
    for row, sequence in zip(feature_rows, sequences, strict=True):
        assert {name: row[name] for name in spec.names} == approx(
            compute_last_row_features(sequence, spec)
        )
        assert row.get("n_history", len(sequence) - 1) == len(sequence) - 1


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "timestamp"])
def test_online_features_match_sequential_replay(spark, short_blocks, time_type):
    spec = replace(SPEC, sizes=[1, 3, 20], lags=[1, 9])
    input_rows = [
        {**row, "arrival": row["row_id"] if row["row_id"] >= 30 else None}
        for row in generate_out_of_order_rows()
    ]
    arrivals_df = table(
        spark, input_rows, SCHEMA.replace("timestamp_ntz", time_type) + ", arrival long"
    )
    feature_rows = collect_sorted_rows(
        add_online_features(arrivals_df, spec, "arrival"), "arrival"
    )
    sequences, _ = replay_arrivals(
        input_rows[30:], len(input_rows), seed=input_rows[:30]
    )
    for row, sequence in zip(feature_rows, sequences, strict=True):
        assert {name: row[name] for name in spec.names} == approx(
            compute_last_row_features(sequence, spec)
        )


def test_late_row_is_ordered_last_online_and_by_event_time_in_batch(spark):
    rows = [
        (i, START + timedelta(minutes=minute), "A", 10 * minute, 0)
        for i, minute in enumerate((1, 3, 2, 4))
    ]
    df = table(spark, rows, SCHEMA)
    assert column_values(
        collect_sorted_rows(add_online_features(df, SPEC, "row_id"), "row_id"),
        "value_diff_1",
    ) == [None, 20, -10, 10]
    assert column_values(
        collect_sorted_rows(add_features(df, SPEC), "row_id"), "value_diff_1"
    ) == [None, 10, 10, 10]


def test_window_sizes_depend_on_sampling_interval(spark):
    expected = {
        60: [60, 90, 120],
        61: [60, 90, 120],
        30: [30, 40, 60],
        10: [10, 20],
        5: [10],
        2: [],
        0: [],
        None: [],
    }
    gaps_df = table(spark, [(gap,) for gap in expected], "gap double")
    assert (
        dict(gaps_df.select("gap", window_sizes_for_gap("gap")).collect()) == expected
    )


def test_window_sizes_are_fixed_at_fit_time_and_persisted(spark, tmp_path):
    train_df = table(
        spark, generate_fixed_interval_rows({"A": 10, "B": 5, "C": 3600}, 25), SCHEMA
    )
    FeatureStage(spec=SPEC).fit(train_df).save(str(tmp_path / "stage"))
    model = FeatureModel.load(str(tmp_path / "stage"))
    assert dict(model.plan.collect()) == {
        "A": [10, 20],
        "B": [10],
        "C": [3600, 5400, 7200],
    }
    assert model.spec.sizes == (10, 20)
    assert model.predictors(train_df) == ["value", "level", *model.spec.names]

    *_, row_a, row_b = collect_sorted_rows(
        model.transform(
            table(spark, generate_fixed_interval_rows({"A": 60, "B": 60}, 20), SCHEMA)
        ),
        "row_id",
    )
    assert (row_a["value_rolling_mean_10"], row_a["value_rolling_mean_20"]) == approx(
        (14.5, 9.5)
    )
    assert (row_b["value_rolling_mean_10"], row_b["value_rolling_mean_20"]) == approx(
        (14.5, None)
    )


def test_window_sizes_use_configured_gap_statistic(spark):
    times = [START + timedelta(seconds=s) for s in (0, 10, 20, 120)]
    df = table(spark, [(i, time, "A", 0, 0) for i, time in enumerate(times)], SCHEMA)
    assert FeatureStage(spec=SPEC, gap_statistic="mean").fit(
        df
    ).plan.first().windows == [40, 60, 80]


def test_applies_per_series_window_sizes_and_rejects_unknown_series(minutely):
    model = FeatureStage({"A": [2]}, SPEC).fit(minutely)
    assert (
        column_values(collect_sorted_rows(model.unknown(minutely)), "provider")
        == ["B"] * 5
    )
    known_rows = collect_sorted_rows(model.transform(model.known(minutely)), "row_id")
    assert column_values(known_rows, "value_rolling_max_2") == [None, 12, 15, 15, 16]
    with pytest.raises(
        SparkRuntimeException, match="No window sizes are known for series B"
    ):
        model.transform(minutely).collect()


def test_window_longer_than_series_is_null_without_affecting_other_windows(
    spark, short_blocks
):
    df = table(spark, generate_fixed_interval_rows({"A": 1}, 80), SCHEMA)
    rows = collect_sorted_rows(
        FeatureStage({"A": [80, 2**31]}, SPEC).fit(df).transform_by_size(df),
        "window_size",
        "row_id",
    )
    assert column_values(rows, "value_rolling_max") == [*[None] * 79, 79, *[None] * 80]


def test_shared_window_sizes_apply_to_all_series_in_wide_and_long_formats(minutely):
    model = FeatureStage([2, 3], SPEC).fit(minutely)
    wide_rows = collect_sorted_rows(model.transform(minutely), "row_id")
    long_rows = collect_sorted_rows(model.transform_by_size(minutely))
    assert len(model.spec.names) == len(long_rows) == 20
    assert model.unknown(minutely).isEmpty()
    for row in long_rows:
        assert (
            row["value_rolling_std"]
            == wide_rows[row["row_id"]][f"value_rolling_std_{row['window_size']}"]
        )


def test_fit_save_and_transform_support_hundreds_of_window_sizes(spark, tmp_path):
    df = table(spark, generate_fixed_interval_rows({"S2": 1, "S300": 1}, 300), SCHEMA)
    spec = FeatureSpec(roll=["value"], statistics=["min"], diff=[])
    FeatureStage({f"S{size}": [size] for size in range(1, 301)}, spec).fit(df).save(
        str(tmp_path / "stage")
    )
    model = FeatureModel.load(str(tmp_path / "stage"))
    *_, short_window_row, long_window_row = collect_sorted_rows(
        model.transform(df), "row_id"
    )
    assert model.spec.sizes == tuple(range(1, 301))
    assert (
        short_window_row["value_rolling_min_2"],
        short_window_row["value_rolling_min_300"],
    ) == (298, None)
    assert (
        long_window_row["value_rolling_min_2"],
        long_window_row["value_rolling_min_300"],
    ) == (None, 0)
