"""Skew-resistant window operations on series of any length.

``Window.partitionBy(series)`` sends a whole series to one task. :class:`BlockedTable` first range-partitions long
series by their sort key, so that windows run per ``(series, block)``. State that a block needs from its neighbours,
such as a running total or a few preceding rows, is propagated separately. Block boundaries come from a sample, which
affects task balance but never the results. There are at most about ``MAX_BLOCKS`` boundaries at any data size, which
bounds everything this module collects or broadcasts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from seriesml.functions.columns import quoted
from seriesml.settings import get_min_block_rows, get_shuffle_partitions

BLOCK = "_block"
CONTEXT = "_context"
BEFORE = "_before"
WITHIN = "_within"
AFTER = "_after"
_MARGIN = "_margin"

MAX_BLOCKS = 32_768
_BLOCKS_PER_PARTITION = 16
_SAMPLES_PER_BLOCK = 32
_MARGIN_FRACTION = 1 / 16
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class TableProfile:
    """A table's row count, target block size and row sample. The sample is ``None`` if the table fits in one block."""

    n_rows: int
    block_rows: int
    sample: DataFrame | None

    @classmethod
    def take(
        cls,
        df: DataFrame,
        max_blocks: int = MAX_BLOCKS,
        n_rows: int | None = None,
        block_rows: int | None = None,
    ) -> TableProfile:
        n_rows = df.count() if n_rows is None else n_rows
        if block_rows is None:
            n_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
            block_rows = max(
                get_min_block_rows(df.sparkSession), math.ceil(n_rows / n_blocks)
            )
        block_rows = max(block_rows, math.ceil(n_rows / max_blocks))
        fraction = min(1.0, _SAMPLES_PER_BLOCK / block_rows)
        return cls(
            n_rows,
            block_rows,
            df.sample(fraction, seed=0) if n_rows > block_rows else None,
        )

    def kept(self, columns: Sequence[str]) -> TableProfile:
        """Return a profile with the given sample columns collected, so that reusing it does not rescan the table."""
        if self.sample is None:
            return self
        keys = self.sample.select(*columns)
        return replace(
            self,
            sample=keys.sparkSession.createDataFrame(
                keys.toArrow(), keys.schema
            ).coalesce(1),
        )

    def where(self, condition: Column, n_rows: int) -> TableProfile:
        """Return the profile of the ``n_rows`` rows that match ``condition``."""
        return TableProfile(
            n_rows,
            self.block_rows,
            self.sample.where(condition) if n_rows > self.block_rows else None,
        )


@dataclass(frozen=True)
class BlockedTable:
    """A table with a ``BLOCK`` ID column that increases with the sort order within each series.

    ``is_long`` matches the rows of series that were split, and ``in_margin`` matches those just before a block
    boundary. Both are ``None`` if no series was split.
    """

    rows: DataFrame
    series: tuple[str, ...]
    order: tuple[str, ...]
    n_rows: int
    is_long: Column | None = None
    in_margin: Column | None = None

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        series: Sequence[str],
        order: Sequence[str],
        max_blocks: int = MAX_BLOCKS,
        n_rows: int | None = None,
        block_rows: int | None = None,
    ) -> BlockedTable:
        """Split each series into blocks by ascending ``order``. With no series columns, the table is one series.

        ``df`` is scanned several times, mostly for its key columns only, so materialize it first if it is expensive
        to compute. Rows that tie in ``order`` stay in the same block. Pass ``n_rows`` if known, to save a scan.
        ``block_rows`` overrides the target block size derived from the session settings.
        """
        return cls.cut_by(
            TableProfile.take(df, max_blocks, n_rows, block_rows), df, series, order
        )

    @classmethod
    def cut_by(
        cls,
        profile: TableProfile,
        df: DataFrame,
        series: Sequence[str],
        order: Sequence[str],
    ) -> BlockedTable:
        """Split ``df`` into blocks like :meth:`cut`, using a precomputed profile."""
        n_rows = profile.n_rows
        series_hash = f"xxhash64({', '.join(['0', *map(quoted, series)])})"
        key = F.struct(
            F.expr(series_hash).alias("series"),
            *(F.col(c).alias(f"key{i}") for i, c in enumerate(order)),
        )
        sampled = (
            []
            if profile.sample is None
            else _sample_block_boundaries(profile.sample, key, profile.block_rows)
        )
        if not sampled:
            return cls(
                df.withColumn(BLOCK, F.lit(0)), tuple(series), tuple(order), n_rows
            )

        boundaries, margin_starts = zip(*sampled)
        long_series = dict.fromkeys(
            f"{json.loads(boundary)['series']}L" for boundary in boundaries
        )
        is_long = F.expr(f"{series_hash} IN ({', '.join(long_series)})")
        # Cast the key to the exact type of the parsed boundaries to avoid an implicit cast in every comparison.
        key_type = df.select(key).schema.toNullable()[0].dataType
        key = F.when(is_long, key.cast(key_type))
        blocked_df = _assign_block_ids(df, key, boundaries, key_type)
        in_margin = _is_at_or_after_boundary(key, margin_starts, key_type)
        return cls(blocked_df, tuple(series), tuple(order), n_rows, is_long, in_margin)

    @property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.series, BLOCK).orderBy(*self.order)

    def numbered(self, name: str) -> DataFrame:
        """Add a 1-based row number within each series."""
        return self.running_sums({name: F.lit(1)}).drop(f"{name}_total")

    def running_sums(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Add each expression's inclusive cumulative sum as ``name``, and its series total as ``name_total``."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums_df = self.rows.select(
            "*",
            *(
                F.sum(expr).over(running_window).alias(name)
                for name, expr in exprs.items()
            ),
            *(
                F.sum(expr).over(full_window).alias(f"{name}_total")
                for name, expr in exprs.items()
            ),
        )
        if self.is_long is not None:
            series_sums = {}
            for name in exprs:
                before = F.zeroifnull(name + BEFORE)
                after = F.zeroifnull(name + AFTER)
                series_sums[name] = before + F.col(name)
                series_sums[f"{name}_total"] = before + F.col(f"{name}_total") + after
            sums_df = (
                self._attach(sums_df, self._extents(exprs))
                .withColumns(series_sums)
                .select(sums_df.columns)
            )
        return sums_df.drop(BLOCK)

    def running_max(self, name: str, value: Column) -> DataFrame:
        """Add the cumulative maximum of ``value`` within each series, including the current row."""
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = self.rows.withColumn(name, F.max(value).over(running_window))
        if self.is_long is not None:
            preceding = self._along_blocks.rowsBetween(Window.unboundedPreceding, -1)
            maxima = self._per_block(F.max(value).alias(BEFORE)).withColumn(
                BEFORE, F.max(BEFORE).over(preceding)
            )
            df = self._attach(df, maxima).withColumn(name, F.greatest(name, BEFORE))
        return df.drop(BLOCK, BEFORE)

    def last_rows(self, n: int, name: str) -> DataFrame:
        """Return each series' last ``n`` rows, numbered in reverse from 1. Earlier blocks are never shuffled."""
        candidates = self.with_extents().where(F.col(AFTER) < n)
        return (
            self._block_ends(candidates, self.order, n, name)
            .withColumn(name, (F.col(AFTER) + F.col(name)).cast("int"))
            .where(F.col(name) <= n)
            .drop(BLOCK, BEFORE, WITHIN, AFTER)
        )

    def with_extents(self, weight: Column | None = None) -> DataFrame:
        """Add the series' row counts (or sums of ``weight``) ``BEFORE``, ``WITHIN`` and ``AFTER`` each block.

        The rows are not shuffled, so blocks can be pruned before they are sorted. ``WITHIN`` is null for a series
        that was not split.
        """
        if self.is_long is None:
            df = self.rows.withColumns(
                dict.fromkeys((BEFORE, WITHIN, AFTER), F.lit(None).cast("long"))
            )
        else:
            df = self._attach(
                self.rows, self._extents({"": F.lit(1) if weight is None else weight})
            )
        return df.fillna(0, [BEFORE, AFTER])

    def with_context(self, lookback: int) -> DataFrame:
        """Replicate at least the ``lookback`` preceding rows into each block, flagging the copies in ``CONTEXT``.

        Normally only the previous block's margin is copied. Where exact row counts show that the margin is too short,
        the rest of that block is copied too, along with earlier blocks if needed. The rows do not need to be sorted.
        """
        if self.is_long is None or lookback == 0:
            return self.rows.withColumn(CONTEXT, F.lit(False))
        df = self.rows.withColumn(_MARGIN, self.in_margin)
        keys = (*self.series, BLOCK, _MARGIN)
        segment_window = Window.partitionBy(*self.series).orderBy(BLOCK, _MARGIN)
        target_window = (
            Window.partitionBy(*self.series)
            .orderBy("_end")
            .rangeBetween(0, lookback - 1)
        )
        next_block = F.nullif(F.lead(BLOCK).over(segment_window), F.col(BLOCK))
        targets = (
            df.where(self.is_long)
            .groupBy(*keys)
            .agg(F.count("*").alias(WITHIN))
            .withColumns(
                {"_end": F.sum(WITHIN).over(segment_window), "_next": next_block}
            )
            .select(
                *keys, F.collect_list("_next").over(target_window).alias("_targets")
            )
        )
        destination_blocks = F.array_prepend(
            F.coalesce("_targets", F.array()), F.col(BLOCK)
        )
        return (
            self._attach(df, targets, _MARGIN)
            .select(
                "*", F.posexplode_outer(destination_blocks).alias("_copy", "_target")
            )
            .withColumns({BLOCK: F.col("_target"), CONTEXT: F.col("_copy") > 0})
            .drop(_MARGIN, "_targets", "_copy", "_target")
        )

    def with_lags(self, lags: Mapping[str, tuple[str, int]]) -> DataFrame:
        """For each ``name: (column, offset)``, add the column lagged by ``offset`` rows within its series."""
        lookback = max((offset for _, offset in lags.values()), default=0)
        window = self.window
        lagged = (
            F.lag(column, offset).over(window).alias(name)
            for name, (column, offset) in lags.items()
        )
        return (
            self.with_context(lookback)
            .select("*", *lagged)
            .where(~F.col(CONTEXT))
            .drop(BLOCK, CONTEXT)
        )

    def ends_of_long_blocks(self, order: Sequence[str], n: int) -> DataFrame:
        """Return the last ``n`` rows of each block by ``order``, only for series that were split."""
        return self._block_ends(
            self.rows.where(self.is_long), order, n, "_from_end"
        ).drop("_from_end")

    def _block_ends(
        self, df: DataFrame, order: Sequence[str], n: int, name: str
    ) -> DataFrame:
        desc_window = Window.partitionBy(*self.series, BLOCK).orderBy(
            *map(F.desc, order)
        )
        return df.withColumn(name, F.row_number().over(desc_window)).where(
            F.col(name) <= n
        )

    @property
    def _along_blocks(self) -> WindowSpec:
        """A window for tables with one row per block, whose size is bounded by ``MAX_BLOCKS``."""
        return Window.partitionBy(*self.series).orderBy(BLOCK)

    def _per_block(self, *aggregates: Column) -> DataFrame:
        return (
            self.rows.where(self.is_long).groupBy(*self.series, BLOCK).agg(*aggregates)
        )

    def _extents(self, exprs: Mapping[str, Column]) -> DataFrame:
        running_window = self._along_blocks.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._along_blocks.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = {}
        for name in exprs:
            block_sum = F.col(name + WITHIN)
            offsets[name + BEFORE] = F.sum(block_sum).over(running_window) - block_sum
            offsets[name + AFTER] = F.sum(block_sum).over(full_window) - F.sum(
                block_sum
            ).over(running_window)
        sums = (F.sum(expr).alias(name + WITHIN) for name, expr in exprs.items())
        return self._per_block(*sums).withColumns(offsets)

    def _attach(
        self, df: DataFrame, block_stats: DataFrame, *extra_keys: str
    ) -> DataFrame:
        # A struct key makes the join null-safe, so series with a null key still match.
        join_key = F.struct(*self.series, BLOCK, *extra_keys)
        lookup_df = block_stats.withColumn("_key", join_key).drop(
            *self.series, BLOCK, *extra_keys
        )
        return (
            df.withColumn("_key", join_key)
            .join(F.broadcast(lookup_df), "_key", "left")
            .drop("_key")
        )


def _sample_block_boundaries(
    sample_df: DataFrame, key: Column, block_rows: int
) -> list[tuple[str, str]]:
    """Return sorted ``(boundary, margin start)`` JSON key pairs, about ``block_rows`` rows apart in long series."""
    step = min(_SAMPLES_PER_BLOCK, block_rows)
    keys_df = sample_df.agg(F.sort_array(F.collect_list(key)).alias("keys"))

    def get_boundary(sample_key: Column, index: Column) -> Column:
        has_min_block_size = (
            sample_key["series"] == F.get("keys", index - math.ceil(step / 2))["series"]
        )
        margin_start = F.get("keys", index - math.ceil(step * _MARGIN_FRACTION))
        json_keys = F.array(
            F.to_json(sample_key, _JSON_TIMESTAMP_OPTIONS),
            F.to_json(margin_start, _JSON_TIMESTAMP_OPTIONS),
        )
        return F.when((index % step == 0) & has_min_block_size, json_keys)

    return keys_df.select(F.array_compact(F.transform("keys", get_boundary))).first()[0]


def _is_at_or_after_boundary(
    key: Column, keys_by_block: Sequence[str], key_type: DataType
) -> Column:
    boundaries = F.from_json(
        F.lit(f"[{','.join(keys_by_block)}]"),
        ArrayType(key_type),
        _JSON_TIMESTAMP_OPTIONS,
    )
    return (key >= F.get(boundaries, BLOCK)).eqNullSafe(True)


def _assign_block_ids(
    df: DataFrame, key: Column, boundaries: Sequence[str], key_type: DataType
) -> DataFrame:
    """Add ``BLOCK``, the number of ``boundaries`` less than or equal to ``key``.

    This is an unrolled binary search with one projection per step, each holding that step's possible pivots. Unlike a
    loop in a higher-order function, it supports code generation, which makes it about ten times faster.
    """
    blocked_df = df.withColumns({"_key": key, BLOCK: F.lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        pivots = boundaries[(1 << power) - 1 :: 2 << power]
        blocked_df = blocked_df.withColumn(
            BLOCK,
            2 * F.col(BLOCK)
            + _is_at_or_after_boundary(F.col("_key"), pivots, key_type).cast("int"),
        )
    # The explode stops the optimizer from inlining the projections, which would double the expression size per step.
    return blocked_df.withColumn(BLOCK, F.explode_outer(F.array(BLOCK))).drop("_key")
