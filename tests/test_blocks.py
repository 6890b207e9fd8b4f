"""Splitting series into blocks mitigates data skew without changing results."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seriesml.operators.blocks import BLOCK, CONTEXT, BlockedTable
from seriesml.operators.lookup import Lookup
from seriesml.operators.quantiles import (
    compute_bracketed_counts,
    exact_quantiles,
    value_counts,
)
from seriesml.operators.reshape import POSITION, VALUE
from seriesml.settings import MIN_BLOCK_ROWS
from tests.support import (
    LOW_THRESHOLDS_CONF,
    assert_same_table,
    collect_sorted_rows,
    settings,
    table,
)

ORDER = ["time", "id"]


def reference_window():
    return Window.partitionBy("series").orderBy(*ORDER)


@pytest.fixture
def skewed(spark, short_blocks):
    """Skewed data with a hot key, a null key and many short series, plus tied times, null times and null amounts."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id < 300 THEN 'hot' WHEN id >= 400 THEN string(id % 70) END AS series",
        "nullif(pmod(hash(id), 25), 0) AS time",
        "nullif(pmod(hash(id, 1), 9), 0) - 4 AS amount",
    )


@pytest.fixture
def blocks(skewed):
    blocks = BlockedTable.cut(skewed, ["series"], ORDER)
    assert blocks.is_long is not None
    return blocks


@pytest.fixture
def block_rows(spark):
    with settings(spark, {MIN_BLOCK_ROWS: "10000"}):
        yield 10_000


def assert_same_rows(actual, expected):
    assert_same_table(actual.toArrow(), expected.toArrow())


def test_row_numbers_match_window_function(skewed, blocks):
    assert_same_rows(
        blocks.numbered("n"),
        skewed.withColumn("n", F.row_number().over(reference_window()).cast("long")),
    )


def test_running_sums_match_window_function(skewed, blocks):
    amount = F.zeroifnull("amount")
    expected = {
        "s": F.sum(amount).over(reference_window()),
        "s_total": F.sum(amount).over(Window.partitionBy("series")),
    }
    assert_same_rows(blocks.running_sums({"s": amount}), skewed.withColumns(expected))


def test_running_max_matches_window_function(skewed, blocks):
    value = F.col("amount") * F.col("time")
    assert_same_rows(
        blocks.running_max("m", value),
        skewed.withColumn("m", F.max(value).over(reference_window())),
    )


def test_lags_span_multiple_blocks(skewed, blocks):
    lags = {"near": ("amount", 1), "far": ("id", 37)}
    expected = {
        name: F.lag(*lag).over(reference_window()) for name, lag in lags.items()
    }
    assert_same_rows(blocks.with_lags(lags), skewed.withColumns(expected))


def test_last_rows_match_window_function(skewed, blocks):
    row_number_desc = F.row_number().over(
        Window.partitionBy("series").orderBy(*map(F.desc, ORDER))
    )
    assert_same_rows(
        blocks.last_rows(23, "n"),
        skewed.withColumn("n", row_number_desc).where("n <= 23"),
    )


def test_exact_quantiles_match_spark_percentile(skewed):
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}
    df = skewed.where("series IS NOT NULL").withColumn(
        "x", F.col("id") * F.col("amount")
    )
    percentile_exprs = (
        F.percentile("x", q).alias(name) for name, q in quantiles.items()
    )
    expected = (
        df.groupBy("series")
        .agg(F.count("x").alias("n"), *percentile_exprs)
        .where("n > 0")
    )
    assert_same_rows(
        exact_quantiles(value_counts(df, ["series"], "x"), ["series"], "x", quantiles),
        expected,
    )


def test_hot_key_is_split_even_with_identical_timestamps(spark, block_rows):
    df = spark.range(600_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS series", "0 AS time"
    )
    block_sizes = (
        BlockedTable.cut(df, ["series"], ORDER).rows.groupBy("series", BLOCK).count()
    )
    assert block_sizes.agg(F.max("count")).first()[0] < 3 * block_rows
    assert block_sizes.where("series >= 0").count() == 1000


def test_context_replicates_small_fraction_of_rows(spark, block_rows):
    df = BlockedTable.cut(spark.range(600_000), [], ["id"]).with_context(20)
    assert 0 < df.where(CONTEXT).count() < 60_000


def test_block_count_is_bounded(spark, short_blocks):
    df = BlockedTable.cut(spark.range(100_000), [], ["id"], max_blocks=20).rows
    assert 10 <= df.select(BLOCK).distinct().count() <= 25


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_regular_join(spark, skewed, how):
    names_df = (
        skewed.where("id % 4 = 0")
        .select("series", F.upper("series").alias("name"))
        .distinct()
    )
    assert Lookup(names_df, ["series"]).fits_broadcast
    with settings(spark, LOW_THRESHOLDS_CONF):
        lookup = Lookup(names_df, ["series"])
        assert not lookup.fits_broadcast
        lookup_cols = ["name"] if how in ("inner", "left") else []
        expected = skewed.join(names_df, "series", how).select(
            *skewed.columns, *lookup_cols
        )
        assert_same_rows(lookup.join(skewed, how), expected)


@pytest.mark.parametrize("n_rows", [399, 400, 6001])
def test_bracketing_reduces_shuffle_size_and_keeps_quantiles_exact(spark, n_rows):
    rng = np.random.default_rng(n_rows)
    values = np.column_stack(
        [rng.normal(size=n_rows), rng.integers(0, 4, n_rows), np.arange(n_rows)]
    )
    df = table(spark, map(tuple, values), "a double, b double, c double")
    counts = compute_bracketed_counts(df, df.columns, accuracy=100)
    assert n_rows < 400 or counts.count() < 0.3 * n_rows
    quantile_rows = collect_sorted_rows(
        exact_quantiles(counts, [POSITION], VALUE), POSITION
    )
    quartiles = [
        [row[name] for row in quantile_rows] for name in ("q1", "median", "q3")
    ]
    np.testing.assert_allclose(
        quartiles, np.quantile(values, [0.25, 0.5, 0.75], axis=0)
    )
