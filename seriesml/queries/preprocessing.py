"""Imputation, scaling and class weighting queries, always fitted on the training set only."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.functions.columns import is_binary
from seriesml.ml.examples import balanced_weight, class_counts
from seriesml.ml.features import FeatureStage
from seriesml.ml.scaling import ImputingScaler
from seriesml.operators.features import FeatureSpec, add_features, derive_features
from seriesml.operators.profiling import (
    compute_column_box_stats,
    compute_fold_statistics,
)
from seriesml.operators.splits import build_expanding_folds
from seriesml.plans import preparation
from seriesml.queries.features import STANDARD_FEATURES
from seriesml.queries.inputs import read_archive, split_archive
from seriesml.schema import SIGNALS
from seriesml.storage import new_output_path


def _preprocess_signals(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    split = split_archive(spark, data_dir)
    scaler = ImputingScaler(SIGNALS, method).fit(split.train)
    n_imputed = F.size(F.array_remove(scaler.was_filled(), False))
    return scaler.transform(
        split.marked.select("row_id", "split", *SIGNALS, n_imputed.alias("n_filled"))
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing signal values in both splits with the training means."""
    return _preprocess_signals(spark, data_dir, "none")


def scale_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the signals in both splits and min-max scale them using the training range."""
    return _preprocess_signals(spark, data_dir, "minmax").drop("n_filled")


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the signals in both splits and standardize them using the training mean and standard deviation."""
    return _preprocess_signals(spark, data_dir, "standard").drop("n_filled")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance the two classes in the training set."""
    labelled_df = split_archive(spark, data_dir).train.where(is_binary("process"))
    return labelled_df.select(
        "row_id", "process", balanced_weight(class_counts(labelled_df)).alias("weight")
    )


def fold_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-fold mean, min and max for imputing and scaling the standard features."""
    train_df = split_archive(spark, data_dir).train
    return compute_fold_statistics(
        add_features(train_df), STANDARD_FEATURES, build_expanding_folds(train_df)
    )


def feature_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the imputed and scaled standard features in the training set."""
    features_df = derive_features(
        split_archive(spark, data_dir, preparation.STUDY_TEST_FRACTION).train
    )
    scaler = ImputingScaler(STANDARD_FEATURES).fit(features_df)
    return compute_column_box_stats(
        scaler.transform_wide(features_df), scaler.kept_columns, "feature"
    )


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard features for the test set, imputed and standardized using training statistics."""
    split = split_archive(spark, data_dir)
    pipeline_model = Pipeline(
        stages=[FeatureStage(FeatureSpec().sizes), ImputingScaler(method="standard")]
    ).fit(split.train)
    return pipeline_model.transform(split.test).select(
        "row_id", "process", *STANDARD_FEATURES
    )


def prepare_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write model-ready training and test tables, and return summary statistics for each feature."""
    return preparation.prepare_feature_tables(
        spark, read_archive(spark, data_dir), new_output_path(spark, "feature-tables")
    )
