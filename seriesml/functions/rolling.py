"""Sliding-window aggregations over a single Arrow batch.

Spark re-aggregates a sliding frame for every row, which costs ``window_size`` steps per row and statistic. Here windows
are built by merging halves, in about ``log2(window_size)`` array operations. Each result depends only on the values in
its window, so it is bitwise identical however the series is partitioned into blocks, batches or micro-batches.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection

import numpy as np

STATISTICS = ("mean", "std", "min", "max")
# Relative tolerance for the means and standard deviations of windows with the same values in a different order.
ROUNDING_TOLERANCE = 1e-14
INEXACT_FEATURE_PATTERN = r"_rolling_(mean|std)_\d+$"

Summary = tuple[np.ndarray, ...]
Merge = Callable[[Summary, int, Summary, int], Summary]


def is_constant(column: str, min_value: float, max_value: float) -> bool:
    """Check if a column is constant given its min and max. Only rolling mean and std columns allow rounding error."""
    return math.isclose(
        min_value,
        max_value,
        rel_tol=ROUNDING_TOLERANCE if re.search(INEXACT_FEATURE_PATTERN, column) else 0,
    )


def _aggregate_windows(row_summary: Summary, window_size: int, merge: Merge) -> Summary:
    """Merge per-row partial aggregates into an aggregate for every window of ``window_size`` values."""

    def merge_adjacent(
        left: Summary, n_left: int, right: Summary, n_right: int
    ) -> Summary:
        left_aligned = tuple(part[:, :-n_right] for part in left)
        right_aligned = tuple(part[:, n_left:] for part in right)
        return merge(left_aligned, n_left, right_aligned, n_right)

    summary, current_size = row_summary, 1
    for bit in f"{window_size:b}"[1:]:
        summary = merge_adjacent(summary, current_size, summary, current_size)
        current_size = 2 * current_size
        if bit == "1":
            summary = merge_adjacent(summary, current_size, row_summary, 1)
            current_size = current_size + 1
    return summary


def _merge_moments(left: Summary, n_left: int, right: Summary, n_right: int) -> Summary:
    """Combine means and sums of squared deviations (Chan, Golub and LeVeque, 1979). Equal values give exactly 0."""
    delta = right[0] - left[0]
    right_weight = n_right / (n_left + n_right)
    return left[0] + delta * right_weight, left[1] + right[1] + delta * delta * (
        n_left * right_weight
    )


def _merge_min_max(
    left: Summary, _n_left: int, right: Summary, _n_right: int
) -> Summary:
    return np.minimum(left[0], right[0]), np.maximum(left[1], right[1])


def compute_rolling_statistics(
    values: np.ndarray, window_size: int, statistics: Collection[str] = STATISTICS
) -> dict[str, np.ndarray]:
    """Compute statistics for every full window of ``values`` (signals by rows), indexed by the window's first row.

    A NaN propagates to every window that contains it. ``std`` is the sample standard deviation.
    """
    results = {}
    with np.errstate(all="ignore"):
        if "mean" in statistics or "std" in statistics:
            mean, sum_sq_deviations = _aggregate_windows(
                (values, values - values), window_size, _merge_moments
            )
            results.update(
                mean=mean, std=np.sqrt(sum_sq_deviations / (window_size - 1))
            )
        if "min" in statistics or "max" in statistics:
            results["min"], results["max"] = _aggregate_windows(
                (values, values), window_size, _merge_min_max
            )
    return {name: results[name] for name in statistics}


def build_arrival_window_indices(
    time_order: np.ndarray, lookback: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build indices that put each row after the latest ``lookback`` rows that arrived before it, in event-time order.

    Rows are numbered by arrival, and ``time_order`` lists those numbers by event time. In-order rows are simply
    appended; after a late row, the lookback rows are repeated with the late row in sorted position. Returns the row
    index at each position of the resulting sequence, and the position of each row's own arrival.
    """
    rank = np.argsort(time_order)
    late_indices = np.flatnonzero(rank < np.maximum.accumulate(rank))
    segments, positions, offset = [], [], 0
    history = rank[:0]
    for run in np.split(rank, late_indices + 1):
        segment = np.concatenate([history, run])
        segments.append(segment)
        positions.append(np.arange(offset + len(history), offset + len(segment)))
        offset += len(segment)
        history = np.sort(segment[-lookback - 1 :])
        history = history[1:] if len(history) > lookback else history
    return time_order[np.concatenate(segments)], np.concatenate(positions)
