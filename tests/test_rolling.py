"""The NumPy routines that run inside tasks."""

import statistics

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seriesml.functions.rolling import (
    build_arrival_window_indices,
    compute_rolling_statistics,
)

readings = st.lists(st.floats(-1e6, 1e6) | st.just(np.nan), min_size=2, max_size=60)


@settings(deadline=None, database=None)
@given(readings, st.data())
def test_windows_equal_their_direct_statistics(values, data):
    size = data.draw(st.integers(2, len(values)))
    windows = np.lib.stride_tricks.sliding_window_view(values, size)
    results = compute_rolling_statistics(np.array([values]), size)
    np.testing.assert_allclose(results["mean"][0], windows.mean(axis=1), atol=1e-8)
    np.testing.assert_allclose(
        results["std"][0], windows.std(axis=1, ddof=1), atol=1e-8
    )
    np.testing.assert_array_equal(results["min"][0], windows.min(axis=1))
    np.testing.assert_array_equal(results["max"][0], windows.max(axis=1))


def test_a_stuck_sensor_has_no_deviation_whatever_came_before():
    results = compute_rolling_statistics(np.array([[1e12, -3e9, *[28.71] * 90]]), 90)
    assert results["std"][0, -1] == 0
    assert results["mean"][0, -1] == 28.71


def test_a_small_spread_on_a_large_level_keeps_its_digits():
    values = [1e6 + 0.01 * (i % 3) for i in range(120)]
    assert compute_rolling_statistics(np.array([values]), 120)["std"][
        0, 0
    ] == pytest.approx(statistics.stdev(values), rel=1e-7)


def test_results_do_not_depend_on_where_the_batch_starts():
    values = np.random.default_rng(0).normal(30, 5, (2, 500))
    whole = compute_rolling_statistics(values, 90)
    rest = compute_rolling_statistics(values[:, 137:], 90)
    for name in whole:
        np.testing.assert_array_equal(whole[name][:, 137:], rest[name])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 20), min_size=1, max_size=40), st.integers(0, 6))
def test_each_arrival_follows_the_latest_earlier_ones_on_the_tape(times, reach):
    tape, places = build_arrival_window_indices(np.argsort(times, kind="stable"), reach)
    for row, place in enumerate(places):
        seen = min(row, reach)
        expected = sorted(range(row), key=times.__getitem__)[row - seen :]
        assert tape[place - seen : place + 1].tolist() == [*expected, row]
