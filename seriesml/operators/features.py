"""Rolling and difference features per series.

Spark splits long series into blocks, shuffles the rows once and sorts them. Each task then streams its rows through
NumPy one Arrow batch at a time, holding at most one batch and one window in memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from seriesml.functions.rolling import (
    STATISTICS,
    build_arrival_window_indices,
    compute_rolling_statistics,
)
from seriesml.operators.blocks import BLOCK, CONTEXT, MAX_BLOCKS, BlockedTable
from seriesml.operators.cleaning import nullify_non_finite_signals
from seriesml.operators.wide import WideRows
from seriesml.schema import MAIN_SIGNALS, TIME_ORDER, require_columns
from seriesml.settings import get_shuffle_partitions

# An optional input column that lists the window sizes of the row's series.
WINDOWS = "windows"
N_HISTORY = "n_history"

_LOOKBACK = "_reach"
_MIN_PARTITION_ROWS = 10_000
# Caps rows times features per chunk, so more features mean fewer rows per chunk.
_MAX_CELLS = 4_000_000
# Limits for online features: rows buffered at once, and rows carried over between the blocks of a series.
_MAX_BUFFER_ROWS = 500_000
_MAX_CARRYOVER_ROWS = 2_000_000


@dataclass(frozen=True)
class FeatureSpec:
    """The features to derive, and the columns that group and order rows into series.

    For every signal in ``roll``, each of ``statistics`` is computed over trailing windows of ``sizes`` rows, including
    the current row; a result is null unless the window is full and has no nulls. Every signal in ``diff`` is
    differenced at each of ``lags``. The first column of ``order`` is the timestamp, and the others break ties.
    """

    roll: tuple[str, ...] = MAIN_SIGNALS
    sizes: tuple[int, ...] = (60, 90, 120)
    statistics: tuple[str, ...] = STATISTICS
    diff: tuple[str, ...] = MAIN_SIGNALS
    lags: tuple[int, ...] = (1, 2)
    series: str = "provider"
    order: tuple[str, ...] = TIME_ORDER

    def __post_init__(self) -> None:
        for field in fields(self):
            if field.name != "series":
                object.__setattr__(
                    self, field.name, tuple(dict.fromkeys(getattr(self, field.name)))
                )
        if min((*self.sizes, *self.lags), default=1) < 1:
            raise ValueError("Window sizes and lags must be at least 1")
        if not set(self.statistics) <= set(STATISTICS):
            raise ValueError(
                f"Rolling statistics must be among {', '.join(STATISTICS)}"
            )

    @property
    def signals(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys((*self.roll, *self.diff)))

    @property
    def rolling(self) -> dict[str, tuple[str, int, str]]:
        """Mapping of rolling feature name to (signal, window size, statistic)."""
        return {
            f"{signal}_rolling_{statistic}_{size}": (signal, size, statistic)
            for signal in self.roll
            for size in self.sizes
            for statistic in self.statistics
        }

    @property
    def rolling_of_any_size(self) -> dict[str, tuple[str, str]]:
        """Mapping of rolling feature name to (signal, statistic) in long format, where window size is a column."""
        return {
            f"{signal}_rolling_{name}": (signal, name)
            for signal in self.roll
            for name in self.statistics
        }

    @property
    def differences(self) -> dict[str, tuple[str, int]]:
        """Mapping of difference feature name to (signal, lag)."""
        return {
            f"{signal}_diff_{lag}": (signal, lag)
            for lag in self.lags
            for signal in self.diff
        }

    @property
    def names(self) -> list[str]:
        return [*self.rolling, *self.differences]

    @property
    def reach(self) -> int:
        """The lookback: the number of preceding rows that a row's features depend on."""
        lookbacks = (size - 1 for _, size, _ in self.rolling.values())
        return max(
            (*lookbacks, *(lag for _, lag in self.differences.values())), default=0
        )


def add_features(
    df: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    history_limit: int | None = None,
    only: Column | None = None,
) -> DataFrame:
    """Add the features in ``spec``, computed from each row and the preceding rows of its series.

    If ``df`` has a ``windows`` column, rolling features are null for sizes it does not list. ``history_limit`` caps
    the number of preceding rows available to each row, and adds that number as ``n_history``. Rows that fail the
    ``only`` predicate are used as context but not returned.
    """
    return derive_features(df, spec, history_limit, only).to_frame()


def derive_features(
    df: DataFrame,
    spec: FeatureSpec = FeatureSpec(),
    history_limit: int | None = None,
    only: Column | None = None,
) -> WideRows:
    """Like :func:`add_features`, but return ``WideRows`` so that downstream steps can run in the same tasks."""
    blocks = BlockedTable.cut(
        _validate_and_clean_signals(df, spec), [spec.series], spec.order
    )
    is_output = F.lit(True) if only is None else only.eqNullSafe(True)
    if spec.rolling or history_limit is not None:
        blocked_df = blocks.with_context(
            spec.reach if history_limit is None else history_limit
        )
        blocked_df = blocked_df.withColumn(CONTEXT, F.col(CONTEXT) | ~is_output)
        return _append_feature_columns(
            _partition_and_sort_by_block(blocks, blocked_df, *spec.order),
            spec,
            history_limit,
            by_arrival=False,
        )
    diff_exprs = {
        name: F.col(signal) - F.col(name)
        for name, (signal, _) in spec.differences.items()
    }
    diff_df = (
        blocks.with_lags(spec.differences).where(is_output).withColumns(diff_exprs)
    )
    return WideRows(diff_df, diff_df.schema)


def add_online_features(
    df: DataFrame, spec: FeatureSpec, arrival_col: str, history_limit: int | None = None
) -> DataFrame:
    """Add features as if rows were processed one at a time in ``arrival_col`` order.

    A row's window holds the earlier arrivals of its series, sorted by ``spec.order``, then the row itself, even if it
    is late. Rows with a null ``arrival_col`` are history and serve only as context. Otherwise like :func:`add_features`.
    """
    n_carryover = max(1, spec.reach if history_limit is None else history_limit)
    max_blocks = max(1, min(MAX_BLOCKS, _MAX_CARRYOVER_ROWS // n_carryover))
    blocks = BlockedTable.cut(
        _validate_and_clean_signals(df, spec), [spec.series], [arrival_col], max_blocks
    )
    blocked_df = blocks.rows.withColumn(CONTEXT, F.col(arrival_col).isNull())
    if blocks.is_long is not None:
        blocked_df = blocked_df.unionByName(
            _get_carryover_rows(blocks, spec, n_carryover).withColumn(
                CONTEXT, F.lit(True)
            )
        )
    context_then_arrivals = F.when(~F.col(CONTEXT), F.col(arrival_col))
    sorted_df = _partition_and_sort_by_block(
        blocks, blocked_df, context_then_arrivals, *spec.order
    )
    return _append_feature_columns(
        sorted_df, spec, history_limit, by_arrival=True
    ).to_frame()


def compute_rolling_by_size(
    df: DataFrame, spec: FeatureSpec = FeatureSpec()
) -> DataFrame:
    """Compute rolling statistics in long format: one row per input row and ``window_size`` in its ``windows`` column.

    The schema does not depend on the window sizes, so this format suits series with many different sizes.
    """
    require_columns(df, [WINDOWS])
    blocks = BlockedTable.cut(
        _validate_and_clean_signals(df, spec).where(F.size(WINDOWS) > 0),
        [spec.series],
        spec.order,
    )
    lookback = _max_cross_block_window_size(blocks) - 1
    passthrough_cols = df.drop(WINDOWS).columns
    features = spec.rolling_of_any_size

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, spec, history_limit=None, by_arrival=False):
            row_indices, sizes = chunk.listed_sizes()
            row_indices, sizes = (
                row_indices[chunk.is_own[row_indices]],
                sizes[chunk.is_own[row_indices]],
            )
            results = {
                key: np.full(len(row_indices), np.nan) for key in features.values()
            }
            for size in np.unique(
                sizes[sizes <= chunk.n_earlier[row_indices] + 1]
            ).tolist():
                output_indices = np.flatnonzero(sizes == size)
                for key, values in chunk.statistics(
                    size, row_indices[output_indices]
                ).items():
                    results[key][output_indices] = values
            passthrough_arrays = (
                chunk.batch.select(passthrough_cols).take(row_indices).columns
            )
            columns = [
                *passthrough_arrays,
                pa.array(sizes, pa.int64()),
                *map(_to_nullable_array, results.values()),
            ]
            yield pa.record_batch(
                columns, [*passthrough_cols, "window_size", *features]
            )

    new_fields = [
        StructField("window_size", LongType()),
        *(StructField(name, DoubleType()) for name in features),
    ]
    schema = StructType([*blocks.rows.select(passthrough_cols).schema, *new_fields])
    # Carry rows over between Arrow batches only for window sizes that their block is long enough to fill.
    block_window = blocks.window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocked_df = _partition_and_sort_by_block(
        blocks, blocks.with_context(lookback), *spec.order
    )
    blocked_df = blocked_df.withColumn(_LOOKBACK, F.count("*").over(block_window))
    blocked_df = blocked_df.withColumn(
        _LOOKBACK,
        F.zeroifnull(
            F.array_max(F.filter(WINDOWS, lambda size: size <= F.col(_LOOKBACK)))
        ),
    )
    return blocked_df.sortWithinPartitions(
        *blocks.series, BLOCK, *spec.order
    ).mapInArrow(compute_features, schema)


def _max_cross_block_window_size(blocks: BlockedTable) -> int:
    """Return the largest window size of any multi-block series, ignoring windows too long for the series to fill."""
    if blocks.is_long is None:
        return 1
    lengths_df = (
        blocks.rows.where(blocks.is_long).groupBy(*blocks.series, WINDOWS).count()
    )
    fillable_sizes = F.filter(WINDOWS, lambda size: size <= F.col("count"))
    return lengths_df.agg(F.max(F.array_max(fillable_sizes))).first()[0] or 1


def _validate_and_clean_signals(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    require_columns(df, (*spec.order, spec.series, *spec.signals))
    return nullify_non_finite_signals(df, spec.signals)


def _partition_and_sort_by_block(
    blocks: BlockedTable, df: DataFrame, *order_by: Column | str
) -> DataFrame:
    # Rows get much wider downstream, so size partitions by row count instead of letting Spark coalesce them by bytes.
    keys = (*blocks.series, BLOCK)
    n_partitions = min(
        get_shuffle_partitions(df.sparkSession),
        2 + blocks.n_rows // _MIN_PARTITION_ROWS,
    )
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys, *order_by)


def _argsort_by_keys(table: pa.Table | pa.RecordBatch, *keys: str) -> np.ndarray:
    return pc.sort_indices(
        table, [(key, "ascending") for key in keys], null_placement="at_start"
    ).to_numpy()


def _get_carryover_rows(
    blocks: BlockedTable, spec: FeatureSpec, n_carryover: int
) -> DataFrame:
    """Return, for each block of arrivals, copies of the latest ``n_carryover`` rows across all preceding blocks.

    Only each block's own latest ``n_carryover`` rows can qualify, which bounds the input to each series' task.
    """
    candidates_df = blocks.ends_of_long_blocks(spec.order, n_carryover)
    # Spark passes timezone-aware timestamps in the session time zone, but only accepts them back in UTC.
    output_schema = to_arrow_schema(candidates_df.schema)

    def carry_forward(block_tails: pa.Table) -> pa.Table:
        block_tails = block_tails.take(_argsort_by_keys(block_tails, *spec.order))
        block_ids = block_tails[BLOCK].to_numpy()
        block_order = np.argsort(block_ids, kind="stable")
        unique_ids, block_starts = np.unique(block_ids[block_order], return_index=True)
        carryover = [block_order[:0]]
        for block_indices in np.split(block_order, block_starts[1:])[:-1]:
            carryover.append(
                np.sort(np.concatenate([carryover[-1], block_indices]))[-n_carryover:]
            )
        target_ids = pa.array(
            np.repeat(unique_ids, [len(indices) for indices in carryover])
        )
        copies = block_tails.take(np.concatenate(carryover)).set_column(
            block_tails.column_names.index(BLOCK), BLOCK, target_ids
        )
        return copies.cast(output_schema)

    return candidates_df.groupBy(spec.series).applyInArrow(
        carry_forward, candidates_df.schema
    )


def _append_feature_columns(
    df: DataFrame, spec: FeatureSpec, history_limit: int | None, by_arrival: bool
) -> WideRows:
    """Append one column per feature to sorted blocks, and drop their context rows."""
    passthrough_schema = df.drop(BLOCK, CONTEXT, WINDOWS).schema
    schema = StructType(
        [*passthrough_schema, *(StructField(name, DoubleType()) for name in spec.names)]
    )
    if history_limit is not None:
        schema.add(N_HISTORY, IntegerType())

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, spec, history_limit, by_arrival):
            row_indices = np.flatnonzero(chunk.is_own)
            stats_by_size = {
                size: chunk.statistics(size, row_indices)
                for size in chunk.sizes_in_use()
            }
            nulls = pa.nulls(len(row_indices), pa.float64())
            columns = (
                chunk.batch.select(passthrough_schema.names).take(row_indices).columns
            )
            for signal, size, name in spec.rolling.values():
                columns.append(
                    _to_nullable_array(stats_by_size[size][signal, name])
                    if size in stats_by_size
                    else nulls
                )
            columns += [
                _to_nullable_array(chunk.difference(signal, lag, row_indices))
                for signal, lag in spec.differences.values()
            ]
            if history_limit is not None:
                columns.append(pa.array(chunk.n_earlier[row_indices], pa.int32()))
            yield pa.record_batch(columns, schema.names)

    return WideRows(df, schema, compute_features)


def _to_nullable_array(values: np.ndarray) -> pa.Array:
    """Convert to Arrow doubles with NaN as null. Packing the validity bitmap is much faster than per-value checks."""
    values = np.ascontiguousarray(values, np.float64)
    validity_bitmap = np.packbits(~np.isnan(values), bitorder="little")
    return pa.Array.from_buffers(
        pa.float64(), len(values), [pa.py_buffer(validity_bitmap), pa.py_buffer(values)]
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
    spec: FeatureSpec,
    history_limit: int | None,
    by_arrival: bool,
) -> Iterator[_Chunk]:
    """Split batches into chunks, prepending to each the context rows it needs from the previous chunk."""
    carryover = []
    chunk_size = max(1, _MAX_CELLS // (len(spec.names) + 1))
    if by_arrival:
        chunk_size = min(chunk_size, max(1, _MAX_BUFFER_ROWS // (spec.reach + 1)))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = _Chunk(
                pa.concat_batches([*carryover, batch.slice(start, chunk_size)]),
                spec,
                history_limit,
                by_arrival,
            )
            yield chunk
            carryover = [chunk.context_for_next()]


class _Chunk:
    """Consecutive rows of sorted blocks, with an index buffer (``tape``) that puts each row after its lookback rows."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        spec: FeatureSpec,
        history_limit: int | None,
        by_arrival: bool,
    ):
        self.batch = batch
        self.spec = spec
        self.history_limit = history_limit
        self.is_own = ~batch[CONTEXT].to_numpy(zero_copy_only=False)
        self.values = {
            signal: batch[signal].to_numpy(zero_copy_only=False)
            for signal in spec.signals
        }

        row_indices = np.arange(len(batch))
        series_ids = pc.dictionary_encode(
            batch[spec.series], null_encoding="encode"
        ).indices.to_numpy()
        is_block_start = (np.diff(series_ids, prepend=-1) != 0) | (
            np.diff(batch[BLOCK].to_numpy(), prepend=-1) != 0
        )
        self.n_earlier = (
            row_indices - np.maximum.accumulate(row_indices * is_block_start)
        ).clip(0, history_limit)

        if by_arrival:
            self.by_time = _argsort_by_keys(batch, spec.series, BLOCK, *spec.order)
            self.tape, self.place = build_arrival_window_indices(
                self.by_time, spec.reach
            )
        else:
            self.by_time = self.tape = self.place = row_indices

    def listed_sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """Explode the ``WINDOWS`` lists into parallel arrays of row indices and window sizes."""
        size_lists = self.batch[WINDOWS]
        return (
            pc.list_parent_indices(size_lists).to_numpy(),
            size_lists.flatten().to_numpy(),
        )

    def sizes_in_use(self) -> list[int]:
        if WINDOWS not in self.batch.column_names:
            return list(self.spec.sizes)
        return sorted(
            set(np.unique(self.listed_sizes()[1]).tolist()) & set(self.spec.sizes)
        )

    def uses(self, size: int) -> np.ndarray:
        """Return a boolean mask of the rows whose series uses this window size."""
        if WINDOWS not in self.batch.column_names:
            return np.ones(len(self.batch), bool)
        row_indices, sizes = self.listed_sizes()
        return np.bincount(row_indices[sizes == size], minlength=len(self.batch)) > 0

    def statistics(
        self, size: int, row_indices: np.ndarray
    ) -> dict[tuple[str, str], np.ndarray]:
        """Compute rolling statistics keyed by (signal, statistic); NaN where the window is unused or incomplete."""
        spec, uses_size = self.spec, self.uses(size)
        has_full_window = uses_size[row_indices] & (
            self.n_earlier[row_indices] >= size - 1
        )
        results = {
            (signal, name): np.full(len(row_indices), np.nan)
            for signal in spec.roll
            for name in spec.statistics
        }
        if results and has_full_window.any():
            buffer_mask = uses_size[self.tape]
            values = np.stack(
                [self.values[signal][self.tape[buffer_mask]] for signal in spec.roll]
            )
            window_starts = (
                np.cumsum(buffer_mask)[self.place[row_indices[has_full_window]]] - size
            )
            for name, stats_by_signal in compute_rolling_statistics(
                values, size, spec.statistics
            ).items():
                for signal, window_stats in zip(spec.roll, stats_by_signal):
                    results[signal, name][has_full_window] = window_stats[window_starts]
        return results

    def difference(self, signal: str, lag: int, row_indices: np.ndarray) -> np.ndarray:
        values = self.values[signal]
        lag_indices = self.tape[np.maximum(self.place[row_indices] - lag, 0)]
        return np.where(
            self.n_earlier[row_indices] >= lag,
            values[row_indices] - values[lag_indices],
            np.nan,
        )

    def context_for_next(self) -> pa.RecordBatch:
        """Return the last block's latest rows as context, since that block may continue in the next chunk."""
        lookback = (
            self.batch[_LOOKBACK][-1].as_py()
            if _LOOKBACK in self.batch.column_names
            else self.spec.reach
        )
        n_context = min(max(lookback, self.history_limit or 0), self.n_earlier[-1] + 1)
        latest_rows = self.batch.take(self.by_time[len(self.batch) - n_context :])
        column_index = latest_rows.column_names.index(CONTEXT)
        return latest_rows.set_column(
            column_index, latest_rows.field(column_index), pa.repeat(True, n_context)
        )
