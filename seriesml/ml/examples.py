"""Prepare labelled training examples with deterministic partitioning and ordering that depend only on the data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import is_binary
from seriesml.schema import LABEL
from seriesml.storage import cached

FEATURES, VECTOR = "features", "_vector"
MAX_TRAINING_ROWS = 250_000
# Each partition shuffles one histogram per active tree node, so training is fastest with a few large partitions.
_ROWS_PER_PARTITION = 125_000
# Weights rounded to multiples of this step sum exactly, so partition aggregation order cannot change a tree split.
_WEIGHT_STEP = 2.0**-20


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Return the row count for each binary label (0 or 1) present in ``df``."""
    return dict(df.where(is_binary(label)).groupBy(label).count().collect())


def balanced_weight(counts: Mapping[int, int], label: str = LABEL) -> Column:
    """Return sample weights that give each class the same total weight and sum to the row count."""
    n_rows = sum(counts.values())
    weights = [
        n_rows / (len(counts) * counts[value]) if value in counts else 0.0
        for value in (0, 1)
    ]
    return F.get(F.lit(weights), F.col(label).cast("int"))


@dataclass(frozen=True)
class TrainingExamples:
    """Cached ``rows`` with ``VECTOR``, ``label`` and class-balanced ``weight``, sampled from ``n_labelled`` rows."""

    rows: DataFrame
    n_labelled: int
    n_features: int
    label: str


@contextmanager
def examples(
    df: DataFrame,
    id_col: str = "row_id",
    label: str = LABEL,
    max_rows: int = MAX_TRAINING_ROWS,
) -> Iterator[TrainingExamples]:
    """Prepare and cache the rows of ``df`` with ``label`` 0 or 1 for repeated fits on their ``features`` array.

    Larger inputs are downsampled to the ``max_rows`` rows with the lowest id hashes before class weights are computed.
    """
    labelled = df.where(is_binary(label))
    counts = class_counts(df, label)
    if not counts:
        raise ValueError("There is no row with label 0 or 1 to learn from")
    n_labelled = sum(counts.values())
    if n_labelled > max_rows:
        labelled = _sample_by_hash(labelled, id_col, max_rows, n_labelled)
        counts = class_counts(labelled, label)
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    # MLlib's bootstrap sampling depends on row position, so a recomputed partition must have the same row order.
    rows = (
        labelled.repartition(
            max(2, math.ceil(sum(counts.values()) / _ROWS_PER_PARTITION)), id_col
        )
        .sortWithinPartitions(id_col)
        .select(
            array_to_vector(F.col(FEATURES)).alias(VECTOR),
            F.col(label).cast("double").alias("label", metadata=label_metadata),
            (
                F.rint(balanced_weight(counts, label) / _WEIGHT_STEP) * _WEIGHT_STEP
            ).alias("weight"),
        )
    )
    with cached(rows):
        yield TrainingExamples(rows, n_labelled, len(rows.first()[VECTOR]), label)


def is_sample_candidate(id_col: str, sample_size: int, n_rows: int) -> Column:
    """Return a filter for a slight superset of the ``sample_size`` rows :func:`examples` samples from ``n_rows``."""
    return _sampling_hash(id_col) <= 2.0**63 * (1.1 * sample_size + 1000) / max(
        n_rows, 1
    )


def _sampling_hash(id_col: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_col), 1)


def _sample_by_hash(
    df: DataFrame, id_col: str, sample_size: int, n_rows: int
) -> DataFrame:
    """Sample the rows with the lowest id hashes. A conservative prefilter keeps the sort from growing with ``df``."""
    candidates = df.where(is_sample_candidate(id_col, sample_size, n_rows)).select(
        _sampling_hash(id_col).alias("draw")
    )
    return df.where(
        _sampling_hash(id_col)
        <= candidates.orderBy("draw").limit(sample_size).agg(F.max("draw")).first()[0]
    )
