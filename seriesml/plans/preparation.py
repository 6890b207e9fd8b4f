"""Jobs that turn the archive into tables for modelling."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    StructField,
    StructType,
)

from seriesml.ml.classifier import TrainingSet
from seriesml.ml.features import FeatureModel, FeatureStage
from seriesml.ml.scaling import ImputingScaler, ImputingScalerModel
from seriesml.operators.cleaning import (
    normalize_readings,
    filter_valid_readings,
    get_rejected_readings,
)
from seriesml.operators.features import WINDOWS, compute_rolling_by_size
from seriesml.operators.lookup import Lookup
from seriesml.operators.reshape import POSITION, with_column_names
from seriesml.operators.sampling import normalize_window_plan
from seriesml.operators.splits import (
    Timeline,
    TimeSplit,
    compute_split_sizes,
    split_by_time,
)
from seriesml.operators.wide import WideRows, as_list_array, as_matrix
from seriesml.schema import TEST_FRACTION
from seriesml.sources.tables import load_readings
from seriesml.storage import replacing, write_table, write_tables

# Feature analysis uses a larger holdout set than model training does.
STUDY_TEST_FRACTION = 0.4


def write_normalized(readings: DataFrame, output: str) -> DataFrame:
    """Write normalized readings to ``output/clean``, and those without provider or timestamp to ``output/quarantine``."""
    tables = {
        "clean": lambda: normalize_readings(readings),
        "quarantine": lambda: get_rejected_readings(readings),
    }
    return write_tables(readings.sparkSession, output, tables)["clean"]


def write_split(
    readings: DataFrame, output: str, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Write ``output/train`` and ``output/test`` with a global zero-based index ``seq``, and return their union."""
    timeline = Timeline(filter_valid_readings(readings))
    n_train, n_test = compute_split_sizes(timeline.length, test_fraction)
    if not n_train or not n_test:
        raise ValueError(
            f"The split leaves a side empty: {n_train} training and {n_test} test rows"
        )
    train = timeline.at(range(n_train))
    test = timeline.at(range(n_train, timeline.length))
    return _union_splits(
        write_tables(
            readings.sparkSession,
            output,
            {"train": lambda: train, "test": lambda: test},
        )
    )


def _union_splits(tables: dict[str, DataFrame]) -> DataFrame:
    train, test = (
        tables[split_name].withColumn("split", F.lit(split_name))
        for split_name in ("train", "test")
    )
    return train.unionByName(test)


def write_rolling_from_plan(
    readings: DataFrame, plans: DataFrame, output: str
) -> DataFrame:
    """Return rolling statistics per reading and window size. Providers with no valid size go to ``output/unplanned``."""
    plan_lookup = Lookup(
        normalize_window_plan(plans).where(F.size(WINDOWS) > 0), ["provider"]
    )
    provider_counts = readings.groupBy("provider").agg(F.count("*").alias("n_rows"))
    write_table(plan_lookup.join(provider_counts, "left_anti"), f"{output}/unplanned")
    return compute_rolling_by_size(plan_lookup.join(readings))


def write_rolling_from_fitted_stage(
    split: TimeSplit, output: str, stage: FeatureStage | None = None
) -> DataFrame:
    """Fit window sizes on the training rows, save them to ``output/stage``, and apply them to the test rows.

    Test rows of providers with no window sizes are written to ``output/set_aside``.
    """
    with replacing(split.train.sparkSession, f"{output}/stage") as target_path:
        (stage or FeatureStage()).fit(split.train).save(target_path)
    feature_model = FeatureModel.load(f"{output}/stage")
    known_df = feature_model.known(split.test)
    excluded_df = feature_model.unknown(split.test)
    if feature_model.plan is not None:
        excluded_df = excluded_df.unionByName(
            known_df.where(F.size(WINDOWS) == 0).drop(WINDOWS)
        )
    write_table(excluded_df, f"{output}/set_aside")
    return feature_model.transform_by_size(known_df)


def prepare_feature_tables(
    spark: SparkSession,
    source: DataFrame | str,
    output: str,
    test_fraction: float = STUDY_TEST_FRACTION,
    stage: FeatureStage | None = None,
    scaling: str = "minmax",
) -> DataFrame:
    """Write the model-ready tables ``output/train`` and ``output/test``, and return summary statistics per feature.

    Each row holds its imputed and scaled features, ``row_id``, ``datetime``, ``process``, the unscaled provider as
    ``series``, and a ``was_filled`` flag per feature. All stages are fitted on the training rows and saved as the
    pipeline model ``output/preprocessing``. Test rows of providers unseen in training go to ``output/set_aside``.
    """
    split = split_by_time(load_readings(spark, source), test_fraction)
    feature_model = TrainingSet.derive(split.train, stage).features
    train_features = feature_model.derive(feature_model.known(split.train))
    scaler = ImputingScaler(feature_model.predictors(split.train), scaling).fit(
        train_features
    )
    with replacing(spark, f"{output}/preprocessing") as target_path:
        PipelineModel([feature_model, scaler]).save(target_path)
    tables = {
        "train": lambda: _prepare_model_input(train_features, scaler),
        "test": lambda: _prepare_model_input(
            feature_model.derive(feature_model.known(split.test)), scaler
        ),
        "set_aside": lambda: feature_model.unknown(split.test),
    }
    return _summarize_features(write_tables(spark, output, tables), scaler.kept_columns)


def _prepare_model_input(
    feature_rows: WideRows, scaler: ImputingScalerModel
) -> DataFrame:
    feature_columns = scaler.kept_columns
    scale = scaler.on_matrix()
    passthrough = {
        "row_id": "row_id",
        "datetime": "datetime",
        "process": "process",
        "provider": "series",
    }
    schema = StructType(
        [
            *(
                StructField(alias, feature_rows.schema[name].dataType)
                for name, alias in passthrough.items()
            ),
            StructField("was_filled", ArrayType(BooleanType())),
            *(StructField(name, DoubleType()) for name in feature_columns),
        ]
    )

    def impute_and_scale(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = as_matrix(batch, feature_columns)
        columns = [
            *batch.select(list(passthrough)).columns,
            as_list_array(~np.isfinite(values)),
            *scale(values),
        ]
        return pa.record_batch(columns, schema.names)

    return feature_rows.map(impute_and_scale, schema).to_frame()


def _summarize_features(
    tables: dict[str, DataFrame], feature_columns: Sequence[str]
) -> DataFrame:
    def summarize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = as_matrix(batch, feature_columns)
        was_filled = batch["was_filled"].flatten().to_numpy(zero_copy_only=False)
        return pa.record_batch(
            {
                POSITION: np.arange(len(feature_columns), dtype=np.int32),
                "n": np.full(len(feature_columns), len(batch)),
                "filled": was_filled.reshape(len(batch), len(feature_columns)).sum(
                    axis=0
                ),
                "total": values.sum(axis=1),
                "low": np.fmin.reduce(values, axis=1),
                "high": values.max(axis=1),
            }
        )

    schema = (
        f"{POSITION} int, n long, filled long, total double, low double, high double"
    )
    splits = {
        name: tables[name].drop("row_id", "datetime", "process", "series")
        for name in ("train", "test")
    }
    partial_stats = {
        name: WideRows(df, df.schema).map(summarize_batch, schema).to_frame()
        for name, df in splits.items()
    }
    summary = (
        _union_splits(partial_stats)
        .groupBy("split", POSITION)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("filled").alias("n_filled"),
            (F.sum("total") / F.sum("n")).alias("mean"),
            F.min("low").alias("min"),
            F.max("high").alias("max"),
        )
    )
    return with_column_names(summary, feature_columns, "feature")
