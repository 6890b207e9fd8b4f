"""Queries for the chronological train/test split and the cross-validation folds of the training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seriesml.operators.profiling import compute_drift
from seriesml.operators.splits import (
    approximate_cutoff,
    compute_class_distribution,
    describe_folds,
    build_expanding_folds,
    summarize_split,
)
from seriesml.plans.preparation import write_split
from seriesml.queries.inputs import read_archive, split_archive
from seriesml.storage import new_output_path


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training and test tables, and return each reading's chronological sequence number and split."""
    return write_split(
        read_archive(spark, data_dir), new_output_path(spark, "split")
    ).select("row_id", "seq", "split")


def time_split_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a cutoff timestamp that holds out roughly the latest 20% of readings, without sorting."""
    return approximate_cutoff(read_archive(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row count, time range and providers of each split."""
    return summarize_split(split_archive(spark, data_dir))


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution overall and per split."""
    return compute_class_distribution(split_archive(spark, data_dir))


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the boundaries and class counts of the five expanding-window folds."""
    train_df = split_archive(spark, data_dir).train
    return describe_folds(train_df, build_expanding_folds(train_df))


def split_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each provider's signal drift between the training and test periods."""
    return compute_drift(split_archive(spark, data_dir))
