"""Chronological train/test splits and expanding-window cross-validation folds.

The reading at each split boundary is looked up once. Each split is then a plain predicate on
``(datetime, row_id)``, which needs no shuffle and is pushed down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesml.functions.columns import (
    any_of,
    count_true,
    from_epoch_micros,
    literal_array,
    to_epoch_micros,
    total,
)
from seriesml.operators.blocks import BLOCK, BlockedTable, TableProfile
from seriesml.operators.cleaning import filter_valid_readings
from seriesml.operators.quantiles import SKETCH_ACCURACY
from seriesml.schema import N_FOLDS, SERIES, TEST_FRACTION, TIME_ORDER


class _BlockBounds(NamedTuple):
    """A block's ID, its row positions, and its first and last timestamps in microseconds."""

    block: int
    positions: range
    first: int
    last: int

    def overlaps(self, target: range) -> bool:
        return self.positions.start < target.stop and target.start < self.positions.stop


class Timeline:
    """Valid readings of all providers in global time order, indexed by zero-based position."""

    def __init__(self, readings: DataFrame, census: TableProfile | None = None):
        self._blocks = BlockedTable.cut_by(
            census or TableProfile.take(readings), readings, (), TIME_ORDER
        )
        self.length = self._blocks.n_rows

    def at(self, *ranges: range) -> DataFrame:
        """Return the readings in ``ranges``, with their position as ``seq``. Only blocks containing them are sorted."""
        df = self._blocks.rows
        offset = F.lit(0).cast("long")
        if self._blocks.is_long is not None:
            block_offsets = {
                bounds.block: bounds.positions.start for bounds in self._extents
            }
            offset = literal_array(
                map(block_offsets.get, range(max(block_offsets) + 1)), "long"
            )[F.col(BLOCK)]
            df = df.where(self._in_blocks_of(ranges))
        seq = F.col("seq")
        numbered = df.withColumn(
            "seq", offset + F.row_number().over(self._blocks.window) - 1
        )
        return numbered.where(
            any_of((target.start <= seq) & (seq < target.stop) for target in ranges)
        ).drop(BLOCK)

    def before(self, positions: Sequence[int]) -> list[Column]:
        """Return one predicate per position that selects the readings before it."""
        boundary_rows = self.at(
            *(range(position, position + 1) for position in positions)
        )
        keys = boundary_rows.select(
            "seq", to_epoch_micros("datetime"), "row_id"
        ).collect()
        predicates = {
            position: _precedes(micros, row_id) for position, micros, row_id in keys
        }
        return [predicates.get(position, F.lit(True)) for position in positions]

    @cached_property
    def _extents(self) -> list[_BlockBounds]:
        time_aggs = to_epoch_micros(F.min("datetime")), to_epoch_micros(
            F.max("datetime")
        )
        block_bounds, offset = [], 0
        for block, size, first, last in sorted(
            self._blocks.rows.groupBy(BLOCK).agg(F.count("*"), *time_aggs).collect()
        ):
            block_bounds.append(
                _BlockBounds(block, range(offset, offset + size), first, last)
            )
            offset += size
        return block_bounds

    def _in_blocks_of(self, ranges: Sequence[range]) -> Column:
        """Build a predicate for the blocks overlapping ``ranges``. The extra timestamp filter enables file skipping."""
        spans = [
            [bounds for bounds in self._extents if bounds.overlaps(target)]
            for target in ranges
        ]
        in_time_range = any_of(
            F.col("datetime").between(
                _timestamp_literal(span[0].first), _timestamp_literal(span[-1].last)
            )
            for span in spans
            if span
        )
        return in_time_range & any_of(
            F.col(BLOCK).between(span[0].block, span[-1].block)
            for span in spans
            if span
        )


def _timestamp_literal(micros: int) -> Column:
    return from_epoch_micros(F.lit(micros))


def _precedes(micros: int, row_id: int) -> Column:
    timestamp = F.col("datetime")
    cutoff = _timestamp_literal(micros)
    return (timestamp < cutoff) | ((timestamp == cutoff) & (F.col("row_id") < row_id))


@dataclass(frozen=True)
class TimeSplit:
    """Valid readings and the predicate that separates training rows from test rows.

    ``train_census`` lets downstream steps partition the training series into blocks without profiling them again.
    """

    readings: DataFrame
    in_train: Column
    n_train: int
    n_test: int
    train_census: TableProfile

    @property
    def train(self) -> DataFrame:
        return self.readings.where(self.in_train)

    @property
    def test(self) -> DataFrame:
        return self.readings.where(~self.in_train)

    @property
    def marked(self) -> DataFrame:
        """All readings, with a ``split`` column set to ``train`` or ``test``."""
        return self.readings.withColumn(
            "split", F.when(self.in_train, "train").otherwise("test")
        )


def compute_split_sizes(n_rows: int, test_fraction: float) -> tuple[int, int]:
    """Return the training and test row counts."""
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test fraction must lie strictly between 0 and 1, not {test_fraction}"
        )
    n_test = int(test_fraction * n_rows)
    return n_rows - n_test, n_test


def split_by_time(
    readings: DataFrame, test_fraction: float = TEST_FRACTION, series: str = SERIES
) -> TimeSplit:
    """Hold out exactly the latest ``floor(test_fraction * n)`` of the ``n`` readings with a series and a timestamp."""
    readings = filter_valid_readings(readings, series)
    profile = TableProfile.take(readings).kept([series, *TIME_ORDER])
    n_train, n_test = compute_split_sizes(profile.n_rows, test_fraction)
    in_train = Timeline(readings, profile).before([n_train])[0]
    return TimeSplit(
        readings, in_train, n_train, n_test, profile.where(in_train, n_train)
    )


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold that validates on one block of readings and trains on all earlier ones."""

    number: int
    in_fit: Column
    in_validation: Column


def build_expanding_folds(train: DataFrame, n_folds: int = N_FOLDS) -> list[Fold]:
    """Build folds that validate on the last ``n_folds`` blocks of ``n_rows // (n_folds + 1)`` rows, without lookahead."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation takes at least 2 folds, not {n_folds}")
    timeline = Timeline(train)
    fold_size = timeline.length // (n_folds + 1)
    prefixes = timeline.before(
        [timeline.length - (n_folds - i) * fold_size for i in range(n_folds + 1)]
    )
    return [
        Fold(i, prefixes[i], prefixes[i + 1] & ~prefixes[i]) for i in range(n_folds)
    ]


def first_training_fold(folds: Sequence[Fold]) -> Column:
    """Return the index of the first fold that trains on a row. Later folds do too; the previous one validates on it.

    Aggregating by this index and merging the partial results covers all folds in one pass.
    """
    return count_true(~fold.in_fit for fold in folds)


def describe_folds(train: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return row and positive counts and the first and last reading per fold and ``role`` (``fit`` or ``validate``)."""
    sort_key = F.struct(*TIME_ORDER)
    segments = train.groupBy(first_training_fold(folds).alias("segment")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("process") == 1).alias("n_positive"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    first, last = F.min("first"), F.max("last")
    return (
        segments.withColumn("fold", F.explode(F.lit([fold.number for fold in folds])))
        .where(F.col("fold") >= F.col("segment") - 1)
        .groupBy(
            "fold",
            F.when(F.col("fold") >= F.col("segment"), "fit")
            .otherwise("validate")
            .alias("role"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_positive").alias("n_positive"),
            first["row_id"].alias("first_row_id"),
            first["datetime"].alias("first_time"),
            last["row_id"].alias("last_row_id"),
            last["datetime"].alias("last_time"),
        )
    )


def summarize_split(split: TimeSplit) -> DataFrame:
    """Summarize each split's rows, providers and time range. ``n_unseen`` counts rows of providers not in training."""
    per_provider = split.marked.groupBy("provider", "split").agg(
        F.count("*").alias("n"),
        F.min("datetime").alias("first"),
        F.max("datetime").alias("last"),
    )
    seen_in_train = F.max(F.col("split") == "train").over(
        Window.partitionBy("provider")
    )
    return (
        per_provider.withColumn("seen", seen_in_train)
        .groupBy("split")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_providers"),
            F.min("first").alias("first_time"),
            F.max("last").alias("last_time"),
            total(F.when(~F.col("seen"), F.col("n"))).alias("n_unseen"),
        )
    )


def compute_class_distribution(split: TimeSplit) -> DataFrame:
    """Return the row count and share of each label in ``train``, ``test`` and ``all``."""
    counts = (
        split.marked.where(F.col("process").isNotNull())
        .groupBy("split", "process")
        .count()
        .withColumn("split", F.explode(F.array("split", F.lit("all"))))
        .groupBy("split", "process")
        .agg(F.sum("count").alias("n_rows"))
    )
    return counts.withColumn(
        "share", F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy("split"))
    )


def approximate_cutoff(
    readings: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return one row with an observed timestamp that holds out about ``test_fraction``, and the exact split sizes."""
    timestamps = filter_valid_readings(readings).select(
        to_epoch_micros("datetime").alias("micros")
    )
    estimate = timestamps.agg(
        F.percentile_approx("micros", 1 - test_fraction, SKETCH_ACCURACY)
    ).first()[0]
    # The quantile sketch stores doubles, so compare as doubles and take the cutoff from the matching rows.
    in_train = F.col("micros").cast("double") <= F.lit(estimate).cast("double")
    return timestamps.agg(
        F.count("*").alias("n_rows"),
        from_epoch_micros(F.max(F.when(in_train, F.col("micros")))).alias("cutoff"),
        F.count_if(in_train).alias("n_train"),
        F.count_if(~in_train).alias("n_test"),
    )
