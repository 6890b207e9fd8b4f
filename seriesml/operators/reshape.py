"""Long-format helpers for applying the same aggregates to many columns.

A few aggregates grouped by column compile to far less code, and run faster, than hundreds of aggregates in one row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seriesml.functions.columns import double_array, literal_array

POSITION, VALUE = "_position", "_value"
MIN_RELATIVE_SPREAD = 1e-6


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_columns: str
) -> DataFrame:
    """Unpivot to one row per cell, with its index in ``columns`` as ``POSITION`` and its ``VALUE`` as a double."""
    # Packing the columns into an array first keeps the generator's input narrow, so codegen applies at any table width.
    packed = df.select(*id_columns, double_array(columns).alias("_values"))
    return packed.select(
        *id_columns, F.posexplode_outer("_values").alias(POSITION, VALUE)
    )


def with_column_names(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Replace ``POSITION`` with ``output_column``, which holds the corresponding column name."""
    names = literal_array(columns, "string")
    return df.withColumn(POSITION, names[F.col(POSITION)]).withColumnRenamed(
        POSITION, output_column
    )


def positions(spark: SparkSession, n_columns: int) -> DataFrame:
    """Return every ``POSITION`` below ``n_columns``. Join onto it so that columns without values still get a row."""
    return spark.range(n_columns, numPartitions=1).select(
        F.col("id").cast("int").alias(POSITION)
    )


def compute_moments(
    df: DataFrame, value_columns: Sequence[str], build_aggs: Callable[..., list[Column]]
) -> dict[int, Row]:
    """Aggregate each value column minus its ``<value>_origin`` by ``POSITION``, adding its raw ``_min`` and ``_max``.

    The origin is 0 by default. If any values are so large relative to their range that sums would lose precision,
    a second pass uses each minimum as the origin.
    """

    def aggregate_shifted(origins: list[Column]) -> dict[int, Row]:
        agg_exprs = build_aggs(
            *(F.col(name) - origin for name, origin in zip(value_columns, origins))
        )
        for name, origin in zip(value_columns, origins):
            stats = {"min": F.min(name), "max": F.max(name), "origin": origin}
            agg_exprs += [expr.alias(f"{name}_{stat}") for stat, expr in stats.items()]
        return {
            row[POSITION]: row for row in df.groupBy(POSITION).agg(*agg_exprs).collect()
        }

    moments = aggregate_shifted([F.lit(0.0)] * len(value_columns))
    bounds = [
        (row[f"{name}_min"] or 0, row[f"{name}_max"] or 0)
        for row in moments.values()
        for name in value_columns
    ]
    if not any(
        0 < high - low < MIN_RELATIVE_SPREAD * abs(high) for low, high in bounds
    ):
        return moments
    minima = (
        [
            moments[i][f"{name}_min"] if i in moments else 0
            for i in range(max(moments) + 1)
        ]
        for name in value_columns
    )
    return aggregate_shifted(
        [
            literal_array(column_minima, "double")[F.col(POSITION)]
            for column_minima in minima
        ]
    )
