"""Data profiling and summary tables for exploratory analysis of the readings."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import (
    any_of,
    double_array,
    finite_or_null,
    truncate_to_hour,
    is_binary,
    to_epoch_micros,
)
from seriesml.functions.rolling import is_constant
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.cleaning import (
    nullify_non_finite_signals,
    filter_valid_readings,
)
from seriesml.operators.lookup import Lookup
from seriesml.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    compute_box_stats,
    compute_column_quantiles,
)
from seriesml.operators.reshape import (
    POSITION,
    VALUE,
    compute_moments,
    positions,
    unpivot_columns,
    with_column_names,
)
from seriesml.operators.sampling import micros_to_seconds
from seriesml.operators.splits import Fold, TimeSplit, first_training_fold
from seriesml.operators.wide import WideRows
from seriesml.operators.wide_boxes import compute_wide_box_stats
from seriesml.schema import MAIN_SIGNALS, SIGNALS, TIME_ORDER
from seriesml.storage import materialize

HISTOGRAM_BINS = 50


def _aggregate_per_column(
    df: DataFrame, label: str, aggregates: dict[str, list[Column]]
) -> DataFrame:
    """Evaluate all aggregates in one pass and return one row per column, even if ``df`` is empty."""
    rows = (
        F.struct(F.lit(name).alias(label), *agg_exprs)
        for name, agg_exprs in aggregates.items()
    )
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and counts of present, null, NaN and infinite values. Infinities count as present."""

    def build_aggregates(name: str, data_type: str) -> list[Column]:
        is_float = data_type in ("float", "double")
        n_nan = F.count_if(F.isnan(name) if is_float else F.lit(False))
        return [
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("n_rows"),
            (F.count(name) - n_nan).alias("n_present"),
            (F.count("*") - F.count(name)).alias("n_null"),
            n_nan.alias("n_nan"),
            F.count_if(F.abs(name) == float("inf") if is_float else F.lit(False)).alias(
                "n_infinite"
            ),
        ]

    return _aggregate_per_column(
        df,
        "column_name",
        {name: build_aggregates(name, data_type) for name, data_type in df.dtypes},
    )


def describe(df: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact quartiles of each column's finite values.

    Timestamps are converted to epoch seconds, and their standard deviation is null.
    """
    names = df.columns
    time_cols = {name for name, data_type in df.dtypes if data_type == "timestamp_ntz"}
    numeric_df = df.withColumns(
        {
            c: (
                micros_to_seconds(to_epoch_micros(c))
                if c in time_cols
                else finite_or_null(c)
            )
            for c in names
        }
    )

    def build_aggregates(name: str) -> list[Column]:
        std = F.lit(None).cast("double") if name in time_cols else F.stddev_samp(name)
        min_max = F.min(name).alias("min"), F.max(name).alias("max")
        return [
            F.count(name).alias("n"),
            F.avg(name).alias("mean"),
            std.alias("std"),
            *min_max,
        ]

    quartiles_df = compute_column_quantiles(numeric_df, names).drop("n")
    return (
        _aggregate_per_column(
            numeric_df, "column_name", {name: build_aggregates(name) for name in names}
        )
        .join(
            with_column_names(quartiles_df, names, "column_name"), "column_name", "left"
        )
        .select("column_name", "n", "mean", "std", "min", *QUARTILES, "max")
    )


def describe_approximately(
    df: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Compute the exact count and range and approximate quartiles of each signal's finite values in a single pass."""

    def build_aggregates(name: str) -> list[Column]:
        quartiles = approximate_quantiles(name)
        return [
            F.count(name).alias("n"),
            F.min(name).alias("min"),
            *quartiles,
            F.max(name).alias("max"),
        ]

    return _aggregate_per_column(
        nullify_non_finite_signals(df, signals),
        "signal",
        {name: build_aggregates(name) for name in signals},
    )


def _compute_pearson(
    pairs_df: DataFrame, name_pairs: Sequence[tuple[str, str]], x_col: str, y_col: str
) -> DataFrame:
    """Count complete pairs and compute ``r`` per ``POSITION`` in ``name_pairs``; null if either side is constant."""

    def build_aggregates(a: Column, b: Column) -> list[Column]:
        r = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
        return [
            F.count("*").alias("n_pairs"),
            F.when(F.abs(r) > 1, F.signum(r)).otherwise(r).alias("r"),
        ]

    results = [
        {POSITION: position, "n_pairs": 0} for position in range(len(name_pairs))
    ]
    for position, row in compute_moments(
        pairs_df.dropna(subset=[x_col, y_col]), [x_col, y_col], build_aggregates
    ).items():
        constant_flags = (
            is_constant(name, row[f"{v}_min"], row[f"{v}_max"])
            for name, v in zip(name_pairs[position], (x_col, y_col))
        )
        results[position] |= {
            "n_pairs": row.n_pairs,
            "r": None if any(constant_flags) else row.r,
        }
    schema = pa.schema({POSITION: pa.int32(), "n_pairs": pa.int64(), "r": pa.float64()})
    return pairs_df.sparkSession.createDataFrame(pa.Table.from_pylist(results, schema))


def compute_correlation_matrix(
    df: DataFrame, columns: Sequence[str] = (*SIGNALS, "process")
) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered pair of columns, over the ``n_pairs`` rows where both are finite."""
    left_cols, right_cols = zip(*itertools.combinations_with_replacement(columns, 2))
    numeric_df = nullify_non_finite_signals(df, columns).withColumn(
        "_partners", double_array(right_cols)
    )
    pairs_df = unpivot_columns(numeric_df, left_cols, "_partners").withColumn(
        "_partner", F.col("_partners")[F.col(POSITION)]
    )
    a, b = (F.lit(list(names))[F.col(POSITION)] for names in (left_cols, right_cols))
    symmetric_pairs = F.array(
        *(
            F.struct(x.alias("column_a"), y.alias("column_b"))
            for x, y in ((a, b), (b, a))
        )
    )
    r = F.when(a == b, F.signum("r")).otherwise(F.col("r"))
    upper_triangle_df = _compute_pearson(
        pairs_df, list(zip(left_cols, right_cols)), VALUE, "_partner"
    )
    return upper_triangle_df.select(
        F.inline(F.array_distinct(symmetric_pairs)), "n_pairs", r.alias("r")
    )


def compute_label_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` between each feature and the label, over labelled rows where the feature is present."""
    pairs_df = unpivot_columns(df.where(is_binary("process")), features, "process")
    name_pairs = [(feature, "process") for feature in features]
    return with_column_names(
        _compute_pearson(pairs_df, name_pairs, VALUE, "process"), features, "feature"
    )


def _get_labelled_readings(readings_df: DataFrame) -> DataFrame:
    return nullify_non_finite_signals(readings_df.where(is_binary("process")))


def compute_histograms(
    readings_df: DataFrame,
    signals: Sequence[str] = MAIN_SIGNALS,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Count values per signal, label and non-empty bin. Both labels share equal-width bins over the signal's range."""
    labelled_df = _get_labelled_readings(readings_df)
    ranges = labelled_df.agg(
        F.array(*map(F.min, signals)), F.array(*map(F.max, signals))
    ).first()
    low, high = (
        F.lit(bounds).cast("array<double>")[F.col(POSITION)] for bounds in ranges
    )
    bin_index = F.zeroifnull(
        F.floor(F.try_divide(F.col(VALUE) - low, high - low) * bins)
    )
    counts_df = (
        unpivot_columns(labelled_df, signals, "process")
        .where(F.col(VALUE).isNotNull())
        .groupBy(
            POSITION,
            "process",
            F.least(bin_index, F.lit(bins - 1)).cast("int").alias("bin"),
        )
        .agg(F.count("*").alias("n"))
    )
    bin_low, bin_high = (
        low + (F.col("bin") + offset) * (high - low) / bins for offset in (0, 1)
    )
    histogram_df = counts_df.select(
        POSITION,
        "process",
        "bin",
        bin_low.alias("bin_low"),
        bin_high.alias("bin_high"),
        "n",
    )
    return with_column_names(histogram_df, signals, "signal")


def compute_column_box_stats(
    df: DataFrame | WideRows,
    columns: Sequence[str],
    name_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute box-plot statistics per column and group, with each column's name in ``name_col``."""
    if not by:
        return with_column_names(compute_wide_box_stats(df, columns), columns, name_col)
    wide_df = df.to_frame() if isinstance(df, WideRows) else df
    return with_column_names(
        compute_box_stats(
            unpivot_columns(wide_df, columns, *by), [POSITION, *by], VALUE
        ),
        columns,
        name_col,
    )


def compute_box_stats_by_class(readings_df: DataFrame) -> DataFrame:
    return compute_column_box_stats(
        _get_labelled_readings(readings_df), MAIN_SIGNALS, "signal", ["process"]
    )


def compute_box_stats_by_provider(readings_df: DataFrame) -> DataFrame:
    labelled_df = _get_labelled_readings(readings_df).where(
        F.col("provider").isNotNull()
    )
    return compute_column_box_stats(
        labelled_df, MAIN_SIGNALS, "signal", ["provider", "process"]
    )


def build_traces(readings_df: DataFrame) -> DataFrame:
    """Build line-plot traces of the main signals, one per provider and label, with ``point_no`` as the point order."""
    points_df = filter_valid_readings(readings_df).where(is_binary("process"))
    numbered_df = BlockedTable.cut(
        points_df, ["provider", "process"], TIME_ORDER
    ).numbered("point_no")
    return numbered_df.select(
        "provider", "process", "point_no", "row_id", "datetime", *MAIN_SIGNALS
    )


def build_hourly_traces(readings_df: DataFrame) -> DataFrame:
    """Downsample the traces to the min, mean and max of every hour that has readings."""
    agg_funcs = {"min": F.min, "mean": F.avg, "max": F.max}
    agg_exprs = (
        agg_funcs[name](signal).alias(f"{signal}_{name}")
        for signal in MAIN_SIGNALS
        for name in agg_funcs
    )
    return (
        filter_valid_readings(readings_df)
        .where(is_binary("process"))
        .groupBy(
            "provider", "process", truncate_to_hour("datetime").alias("hour_start")
        )
        .agg(F.count("*").alias("n_rows"), *agg_exprs)
    )


def summarize_providers(readings_df: DataFrame, gap_profile_df: DataFrame) -> DataFrame:
    """Summarize each provider's row counts by label, time range, modal gap and main signal means by label."""
    state_conditions = {
        "active": F.col("process") == 1,
        "inactive": F.col("process") == 0,
    }
    means = {
        f"{signal}_{state}": F.avg(F.when(condition, finite_or_null(signal)))
        for signal in MAIN_SIGNALS
        for state, condition in state_conditions.items()
    }
    return (
        readings_df.where(F.col("provider").isNotNull())
        .groupBy("provider")
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(f"n_{state}")
                for state, condition in state_conditions.items()
            ),
            F.min("datetime").alias("first_time"),
            F.max("datetime").alias("last_time"),
            *(mean.alias(name) for name, mean in means.items()),
        )
        .join(gap_profile_df.select("provider", "modal_gap"), "provider", "left")
        .select(
            "provider",
            "n_rows",
            "n_active",
            "n_inactive",
            "first_time",
            "last_time",
            "modal_gap",
            *means,
        )
    )


def audit_data_quality(readings_df: DataFrame) -> DataFrame:
    """Count, per provider, rows missing a timestamp, label or signal, duplicate timestamps and out-of-order rows."""
    has_invalid_signal = any_of(finite_or_null(signal).isNull() for signal in SIGNALS)
    flagged_df = readings_df.where(F.col("provider").isNotNull()).withColumn(
        "bad_signal", has_invalid_signal
    )
    return (
        BlockedTable.cut(flagged_df, ["provider"], ["row_id"])
        .running_max("latest_so_far", F.col("datetime"))
        .groupBy("provider")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count("datetime")).alias("n_no_time"),
            (F.count("*") - F.count_if(is_binary("process"))).alias("n_unlabelled"),
            F.count_if("bad_signal").alias("n_bad_signal"),
            (F.count("datetime") - F.count_distinct("datetime")).alias(
                "n_repeated_time"
            ),
            F.count_if(F.col("datetime") < F.col("latest_so_far")).alias("n_late"),
        )
    )


def compute_drift(split: TimeSplit, signals: Sequence[str] = MAIN_SIGNALS) -> DataFrame:
    """Compute test drift per provider and signal: mean ``shift`` in training standard deviations, and out-of-range counts."""
    keys = ["provider", POSITION]
    value = F.col(VALUE)
    train_df, test_df = (
        unpivot_columns(df, signals, "provider").where(value.isNotNull())
        for df in (split.train, split.test)
    )
    baseline_df = train_df.groupBy(*keys).agg(
        F.count("*").alias("n_train"),
        F.avg(value).alias("train_mean"),
        F.when(F.min(value) < F.max(value), F.stddev_pop(value))
        .otherwise(0.0)
        .alias("train_std"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    drift_df = (
        Lookup(materialize(baseline_df), keys)
        .join(test_df)
        .groupBy(*keys)
        .agg(
            F.first("n_train").alias("n_train"),
            F.count("*").alias("n_test"),
            F.first("train_mean").alias("train_mean"),
            F.avg(value).alias("test_mean"),
            F.first("train_std").alias("train_std"),
            F.try_divide(
                F.avg(value) - F.first("train_mean"), F.first("train_std")
            ).alias("shift"),
            F.count_if(value < F.col("low")).alias("n_below"),
            F.count_if(value > F.col("high")).alias("n_above"),
        )
    )
    return with_column_names(drift_df, signals, "signal")


def compute_fold_statistics(
    df: DataFrame, features: Sequence[str], folds: Sequence[Fold]
) -> DataFrame:
    """Compute the count, mean and range of every feature over each fold's training rows, in one pass over ``df``.

    Features depend only on past rows, so deriving them over all of ``df`` gives the same values as doing so per fold.
    """
    fold_numbers = F.explode(F.lit([fold.number for fold in folds]))
    segment_stats_df = (
        unpivot_columns(
            df.withColumn("segment", first_training_fold(folds)), features, "segment"
        )
        .groupBy("segment", POSITION)
        .agg(
            F.count(VALUE).alias("n"),
            F.sum(VALUE).alias("sum"),
            F.min(VALUE).alias("min"),
            F.max(VALUE).alias("max"),
        )
    )
    placeholders_df = positions(df.sparkSession, len(features)).withColumns(
        {"segment": F.lit(0), "n": F.lit(0)}
    )
    fold_stats_df = (
        segment_stats_df.unionByName(placeholders_df, allowMissingColumns=True)
        .withColumn("fold", fold_numbers)
        .where(F.col("fold") >= F.col("segment"))
        .groupBy("fold", POSITION)
        .agg(
            F.sum("n").alias("n_present"),
            F.try_divide(F.sum("sum"), F.sum("n")).alias("mean"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
        )
    )
    return with_column_names(fold_stats_df, features, "feature")
