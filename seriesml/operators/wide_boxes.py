"""Exact box-plot statistics for many columns, without exploding every cell into a Spark row.

Three passes build quantile sketches, count the values near each quartile, and find the whiskers. In each, tasks
summarize sorted runs of bounded length and Spark merges the partial results. The sketch affects cost, never results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from seriesml.operators.quantiles import (
    BRACKET_ACCURACY,
    FENCE_TOLERANCE,
    QUARTILES,
    WHISKER_IQR_MULTIPLIER,
    exact_quantiles,
)
from seriesml.operators.reshape import POSITION, VALUE
from seriesml.operators.wide import Batches, WideRows
from seriesml.storage import materialize

_RUN_CELLS = 6_000_000
# The sketch samples the last of every _STRIDE consecutive values in a sorted run.
_STRIDE = 128

Bracket = tuple[float, float]


def compute_wide_box_stats(
    df: DataFrame | WideRows, columns: Sequence[str]
) -> DataFrame:
    """Return the statistics of :func:`compute_box_stats` for entire columns, keyed by ``POSITION``."""
    rows = WideRows.of(df, columns)
    counts = _compute_bracketed_counts(
        rows, columns, _estimate_quartile_brackets(rows, columns)
    )
    quartiles = materialize(exact_quantiles(counts, [POSITION], VALUE))
    fences = {
        position: (
            q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1) - FENCE_TOLERANCE,
            q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE,
        )
        for position, q1, q3 in quartiles.select(POSITION, "q1", "q3").collect()
    }

    def compute_whisker_stats(
        position: int, run: np.ndarray
    ) -> tuple[list, list, list]:
        low, high = fences[position]
        inliers = run[run.searchsorted(low) : run.searchsorted(high, "right")]
        return (
            inliers[:1].tolist() or [None],
            inliers[-1:].tolist() or [None],
            [len(run) - len(inliers)],
        )

    partial_whiskers = _summarize_sorted_runs(
        rows, columns, compute_whisker_stats, "low double, high double, outside long"
    )
    whiskers = partial_whiskers.groupBy(POSITION).agg(
        F.min("low").alias("whisker_low"),
        F.max("high").alias("whisker_high"),
        F.sum("outside").alias("n_outliers"),
    )
    return F.broadcast(quartiles).join(whiskers, POSITION)


def _estimate_quartile_brackets(
    rows: WideRows, columns: Sequence[str]
) -> dict[int, list[Bracket]]:
    """Return lower and upper bounds for each quartile, keyed by column position.

    A value's true rank is ``_STRIDE`` times its rank in the sample, plus less than one stride per run. The bounds allow
    for this and for twice the sketch's rank error. A bound that falls outside the sketch is infinite.
    """

    def downsample(_: int, run: np.ndarray) -> tuple[list, list]:
        return [run[_STRIDE - 1 :: _STRIDE].copy()], [len(run)]

    runs = _summarize_sorted_runs(
        rows, columns, downsample, "points array<double>, length long"
    )
    samples = runs.select(
        POSITION, "length", F.posexplode_outer("points").alias("place", VALUE)
    )
    length_once_per_run = F.when(F.zeroifnull("place") == 0, F.col("length"))
    probabilities = F.expr(
        f"array({', '.join(f'{step / BRACKET_ACCURACY}D' for step in range(BRACKET_ACCURACY + 1))})"
    )
    sketches = samples.groupBy(POSITION).agg(
        F.percentile_approx(VALUE, probabilities, BRACKET_ACCURACY),
        F.count(VALUE),
        F.sum(length_once_per_run),
        F.count(length_once_per_run),
    )

    def compute_bracket(
        probability: float,
        grid: list[float] | None,
        n_samples: int,
        n_values: int,
        n_runs: int,
    ) -> Bracket:
        if not n_samples:
            return -math.inf, math.inf
        rank = probability * (n_values - 1) / _STRIDE
        low = math.floor((rank - n_runs - 2) / n_samples * BRACKET_ACCURACY) - 2
        high = math.ceil((rank + 3) / n_samples * BRACKET_ACCURACY) + 2
        return grid[low] if low >= 0 else -math.inf, (
            grid[high] if high < len(grid) else math.inf
        )

    return {
        position: [compute_bracket(p, *sketch) for p in QUARTILES.values()]
        for position, *sketch in sketches.collect()
    }


def _compute_bracketed_counts(
    rows: WideRows, columns: Sequence[str], brackets: dict[int, list[Bracket]]
) -> DataFrame:
    """Materialize each value's ``count``, clamping values outside all brackets to a bound, which preserves order."""

    def clamp_and_count(
        position: int, run: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        starts, ends = zip(*brackets[position])
        run[: run.searchsorted(starts[0])] = starts[0]
        run[run.searchsorted(ends[-1]) :] = ends[-1]
        for end, next_start in zip(ends, starts[1:]):
            run[run.searchsorted(end) : run.searchsorted(next_start)] = end
        first_indices = np.flatnonzero(np.append(True, run[1:] != run[:-1]))
        return run[first_indices], np.diff(first_indices, append=len(run))

    partial_counts = _summarize_sorted_runs(
        rows, columns, clamp_and_count, f"{VALUE} double, n long"
    )
    return materialize(
        partial_counts.groupBy(POSITION, VALUE).agg(F.sum("n").alias("count"))
    )


def _summarize_sorted_runs(
    rows: WideRows,
    columns: Sequence[str],
    summarize_run: Callable[[int, np.ndarray], tuple],
    fields_ddl: str,
) -> DataFrame:
    """Apply ``summarize_run`` to each sorted run of non-null values, returning ``POSITION`` and the summary fields."""
    schema = StructType.fromDDL(f"{POSITION} int, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def summarize_partition(batches: Batches) -> Batches:
        for table in _buffer_batches(batch.select(list(columns)) for batch in batches):
            for position, column in enumerate(table.columns):
                if len(run := np.sort(np.asarray(column.drop_null(), float))):
                    summary = summarize_run(position, run)
                    yield pa.record_batch(
                        [np.full(len(summary[0]), position, np.int32), *summary],
                        schema=arrow_schema,
                    )

    return rows.then(summarize_partition, schema).to_frame()


def _buffer_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, n_cells = [], 0
    for batch in batches:
        buffer.append(batch)
        n_cells += batch.num_rows * batch.num_columns
        if n_cells >= _RUN_CELLS:
            yield pa.Table.from_batches(buffer)
            buffer, n_cells = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
