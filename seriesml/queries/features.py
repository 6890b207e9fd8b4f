"""Queries that compute rolling-window and lag-difference features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.operators.arrivals import compute_online_and_batch_features
from seriesml.operators.cleaning import filter_complete_readings
from seriesml.operators.features import FeatureSpec, add_features
from seriesml.operators.profiling import compute_label_correlations
from seriesml.plans.preparation import (
    write_rolling_from_fitted_stage,
    write_rolling_from_plan,
)
from seriesml.queries.inputs import read_arrivals, read_valid_archive, split_archive
from seriesml.schema import SIGNALS
from seriesml.sources.tables import read_table, with_file_position
from seriesml.storage import new_output_path

# The 63 features for series sampled about once a minute.
STANDARD_FEATURES = (*SIGNALS, "provider", *FeatureSpec().names)


def all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid reading with its label and the 63 standard features."""
    return add_features(read_valid_archive(spark, data_dir)).select(
        "row_id", "datetime", "process", *STANDARD_FEATURES
    )


def _select_features(spec: FeatureSpec, readings: DataFrame) -> DataFrame:
    input_df = readings.select(spec.series, *spec.order, *spec.signals)
    return add_features(input_df, spec).select("row_id", "provider", *spec.names)


def rolling_mean_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing mean and standard deviation of the main signals over 60, 90 and 120 readings."""
    return _select_features(
        FeatureSpec(statistics=("mean", "std"), lags=()),
        read_valid_archive(spark, data_dir),
    )


def rolling_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing minimum and maximum of the main signals over 60, 90 and 120 readings."""
    return _select_features(
        FeatureSpec(statistics=("min", "max"), lags=()),
        read_valid_archive(spark, data_dir),
    )


def lag_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag-1 and lag-2 differences of the main signals."""
    return _select_features(FeatureSpec(sizes=()), read_valid_archive(spark, data_dir))


def rolling_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling statistics for each provider's manually configured window sizes."""
    window_plans_df = read_table(spark, data_dir, "window_plans")
    rolling_df = write_rolling_from_plan(
        read_valid_archive(spark, data_dir),
        window_plans_df,
        new_output_path(spark, "rolling"),
    )
    return rolling_df.select(
        "row_id",
        F.col("window_size").cast("int"),
        "provider",
        *FeatureSpec().rolling_of_any_size,
    )


def feature_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer and save window sizes from the training split, then compute rolling statistics on the test split."""
    rolling_df = write_rolling_from_fitted_stage(
        split_archive(spark, data_dir), new_output_path(spark, "feature-stage")
    )
    return rolling_df.select(
        "row_id", "window_size", "provider", *FeatureSpec().rolling_of_any_size
    )


def _build_event_features(
    spark: SparkSession, data_dir: str, series: str, sizes: Sequence[int]
) -> DataFrame:
    order_columns = ("ts", "event_id", "value", "stored_at")
    spec = FeatureSpec(
        roll=["value"], sizes=sizes, diff=["value"], series=series, order=order_columns
    )
    events_df = with_file_position(read_table(spark, data_dir, "events"), "stored_at")
    valid_df = events_df.where(
        F.col(series).isNotNull() & F.col("ts").isNotNull()
    ).select(series, *order_columns)
    return add_features(valid_df, spec).select(
        "event_id", series, "ts", "value", *spec.names
    )


def features_short_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and difference features on events per user (many short, irregular series)."""
    return _build_event_features(spark, data_dir, "user_id", sizes=(2, 3))


def features_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling and difference features per event type (a few very long series with a string key)."""
    return _build_event_features(spark, data_dir, "event_type", sizes=(60, 90, 120))


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each standard feature with the label on the training split, for initial feature screening."""
    return compute_label_correlations(
        add_features(split_archive(spark, data_dir).train), STANDARD_FEATURES
    )


def online_batch_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online and batch values of two temperature features, which differ around late-arriving readings."""
    spec = FeatureSpec(
        roll=["value"], sizes=[60], statistics=["mean"], diff=["value"], lags=[1]
    )
    aliases = {"value_diff_1": "diff_1", "value_rolling_mean_60": "mean_60"}
    feature_columns = (
        F.col(f"{mode}_{name}").alias(f"{mode}_{alias}")
        for name, alias in aliases.items()
        for mode in ("batch", "online")
    )
    return compute_online_and_batch_features(
        filter_complete_readings(read_arrivals(spark, data_dir)), spec
    ).select("arrival_id", "provider", *feature_columns)
