"""Brute-force reference implementations used to verify the distributed computations."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np

from seriesml.operators.features import FeatureSpec

_STATISTICS = {
    "mean": statistics.fmean,
    "std": statistics.stdev,
    "min": min,
    "max": max,
}


def compute_last_row_features(
    sequence: list[dict], spec: FeatureSpec, window_sizes=None
) -> dict:
    """Compute features for the last row of a sequence, limiting rolling features to ``window_sizes`` if given."""

    def get_last_values(signal, n):
        values = (
            [row[signal] for row in sequence[-n:]] if len(sequence) >= n else [None] * n
        )
        return [
            value if value is not None and math.isfinite(value) else None
            for value in values
        ]

    features = {}
    for name, (signal, size, statistic) in spec.rolling.items():
        values = get_last_values(signal, size)
        is_defined = (
            None not in values
            and (window_sizes is None or size in window_sizes)
            and (statistic, size) != ("std", 1)
        )
        features[name] = _STATISTICS[statistic](values) if is_defined else None
    for name, (signal, lag) in spec.differences.items():
        lagged, *_, current = get_last_values(signal, lag + 1)
        features[name] = None if None in (lagged, current) else current - lagged
    return features


def replay_arrivals(
    arrivals: list[dict], limit: int, seed: list[dict] = ()
) -> tuple[list[list[dict]], list[dict]]:
    """Replay arrivals in order and return the sequence used to score each one, along with the final history."""
    histories = defaultdict(list)
    for row in sorted(seed, key=lambda row: row["datetime"]):
        histories[row["provider"]].append(row)
    sequences = []
    for row in arrivals:
        sequences.append([*histories[row["provider"]], row])
        histories[row["provider"]] = sorted(
            sequences[-1][-limit:], key=lambda row: row["datetime"]
        )
    return sequences, [row for history in histories.values() for row in history]


def _split_scores_by_label(rows: list[dict], score_col: str) -> tuple[np.ndarray, ...]:
    return tuple(
        np.array([row[score_col] for row in rows if row["process"] == label])
        for label in (1, 0)
    )


def auroc(rows: list[dict], score_col: str = "probability") -> float | None:
    positives, negatives = _split_scores_by_label(rows, score_col)
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [np.mean(p > negatives) + np.mean(p == negatives) / 2 for p in positives]
        )
    )


def average_precision(rows: list[dict], score_col: str = "probability") -> float:
    positives, negatives = _split_scores_by_label(rows, score_col)
    precisions = [
        np.sum(positives >= p) / (np.sum(positives >= p) + np.sum(negatives >= p))
        for p in positives
    ]
    return float(np.mean(precisions)) if precisions else 0.0
