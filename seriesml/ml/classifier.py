"""The end-to-end classifier: feature engineering, imputation, scaling and the forest, fitted and saved together."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from seriesml.functions.columns import is_binary
from seriesml.ml.ensemble import EnsembleModel
from seriesml.ml.examples import FEATURES, is_sample_candidate
from seriesml.ml.features import FeatureModel, FeatureStage
from seriesml.ml.forest import (
    ForestClassifier,
    ForestModel,
    ForestSettings,
    PrunedForestModel,
)
from seriesml.ml.scaling import (
    MOMENTS,
    ImputingScaler,
    ImputingScalerModel,
    batch_moments,
)
from seriesml.operators.history import BACKLOG_ORDER, HISTORY_ORDER, union_with_history
from seriesml.operators.lookup import Lookup
from seriesml.operators.wide import Batches, WideRows, as_list_array, as_matrix
from seriesml.schema import HISTORY_LIMIT, LABEL
from seriesml.storage import Versions, materialize

IS_SAMPLED = "_chosen"


@dataclass(frozen=True)
class Classifier:
    """A fitted classification pipeline.

    The scoring methods return readings from series seen in training, with their unscaled features, ``probability`` and
    ``predicted``. Use ``features.unknown`` to get the readings from unseen series.
    """

    features: FeatureModel
    scaler: ImputingScalerModel
    learner: ForestModel | PrunedForestModel | EnsembleModel

    @property
    def series(self) -> str:
        return self.features.spec.series

    @property
    def label(self) -> str:
        return self.learner.label

    def as_pipeline(self) -> PipelineModel:
        return PipelineModel([self.features, self.scaler, self.learner])

    def score_derived(self, feature_rows: DataFrame) -> DataFrame:
        """Score rows with precomputed features."""
        return self.learner.transform(self.scaler.transform(feature_rows)).drop(
            FEATURES
        )

    def score(self, readings: DataFrame) -> DataFrame:
        """Score without history, computing features from ``readings`` alone and imputing missing values."""
        return self.score_derived(
            self.features.transform(self.features.known(readings))
        )

    def predict(self, readings: DataFrame) -> DataFrame:
        """Like :meth:`score`, but omit the feature columns from the output, which is much cheaper."""
        feature_rows = self.features.derive(self.features.known(readings))
        passthrough_cols = [
            name
            for name in readings.columns
            if name in feature_rows.schema.names and name != FEATURES
        ]
        return self.learner.transform(
            self.scaler.transform_wide(feature_rows, passthrough_cols).to_frame()
        ).drop(FEATURES)

    def score_backlog(
        self, history: DataFrame, new_readings: DataFrame, limit: int | None = None
    ) -> DataFrame:
        """Score ``new_readings`` in time order after their series' history. Both inputs need the history columns.

        ``limit`` caps each reading's lookback as in online scoring, and ``n_history`` then counts the prior rows used.
        """
        if limit is not None:
            self.features.require_history(limit)
        affected_series = Lookup(
            materialize(new_readings.select(self.series).distinct()), [self.series]
        )
        rows = self.features.known(
            union_with_history(
                affected_series.join(history, "left_semi"), new_readings, self.series
            )
        )
        return self.score_derived(
            self.features.transform_backlog(rows, BACKLOG_ORDER, "is_new", limit)
        )

    def score_online(
        self,
        history: DataFrame,
        new_readings: DataFrame,
        arrival_col: str,
        limit: int = HISTORY_LIMIT,
    ) -> DataFrame:
        """Score ``new_readings`` in ``arrival_col`` order, each as the latest row before it is sorted into history."""
        rows = self.features.known(
            union_with_history(history, new_readings, self.series)
        )
        return self.score_derived(
            self.features.transform_online(rows, HISTORY_ORDER, arrival_col, limit)
        )

    def importances(self) -> DataFrame:
        return self.learner.importances(self.scaler.kept_columns)


@dataclass(frozen=True)
class ModelInput:
    """Fitted stages and scaled, presampled ``rows`` that yield the same training sample as all ``n_labelled`` rows."""

    features: FeatureModel
    scaler: ImputingScalerModel
    rows: DataFrame
    label: str
    n_labelled: int

    def fit(
        self,
        settings: ForestSettings,
        estimator_cls: type[ForestClassifier] = ForestClassifier,
    ) -> Classifier:
        learner = estimator_cls(settings, self.features.spec.order[-1], self.label).fit(
            self.rows
        )
        return Classifier(self.features, self.scaler, learner)


@dataclass(frozen=True)
class TrainingSet:
    """Training ``readings`` and the ``features`` model fitted on them, reusable across fits."""

    features: FeatureModel
    readings: DataFrame

    @classmethod
    def derive(
        cls, train_df: DataFrame, stage: FeatureStage | None = None
    ) -> TrainingSet:
        return cls((stage or FeatureStage()).fit(train_df), train_df)

    def fit_scaler(
        self, method: str = "minmax", predictors: Sequence[str] | None = None
    ) -> ImputingScalerModel:
        feature_rows = self.features.derive(self.features.known(self.readings))
        return ImputingScaler(
            predictors or self.features.predictors(feature_rows), method, FEATURES
        ).fit(feature_rows)

    def model_input(
        self, label: str, max_rows: int, scaler: ImputingScalerModel | None = None
    ) -> ModelInput:
        """Materialize the candidate training rows and, unless a scaler is given, fit one on all rows in that pass."""
        known_readings = self.features.known(self.readings)
        id_col = self.features.spec.order[-1]
        n_labelled = known_readings.where(is_binary(label)).count()
        is_sampled = (
            is_binary(label) & is_sample_candidate(id_col, max_rows, n_labelled)
        ).eqNullSafe(True)
        feature_rows = self.features.derive(
            known_readings.withColumn(IS_SAMPLED, is_sampled)
        )
        predictors = (
            scaler.columns if scaler else self.features.predictors(feature_rows)
        )
        moments_and_sample = materialize(
            compute_moments_and_sample(feature_rows, predictors, [id_col, label])
        )
        scaler = scaler or ImputingScaler(output_col=FEATURES).fit_moments(
            moments_and_sample, predictors
        )
        rows = moments_and_sample.where(is_binary(label)).select(
            id_col, label, scaled_features(scaler, predictors)
        )
        return ModelInput(self.features, scaler, rows, label, n_labelled)

    def fit(
        self,
        settings: ForestSettings = ForestSettings(),
        scaler: ImputingScalerModel | None = None,
        label: str = LABEL,
        estimator_cls: type[ForestClassifier] = ForestClassifier,
    ) -> Classifier:
        """Train on the labelled rows. Unlabelled rows still contribute to features and to scaler means and bounds."""
        return self.model_input(label, settings.max_training_rows, scaler).fit(
            settings, estimator_cls
        )


def compute_moments_and_sample(
    feature_rows: WideRows,
    predictors: Sequence[str],
    passthrough_cols: Sequence[str],
    constant_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one ``MOMENTS`` row per batch, plus ``passthrough_cols`` and unscaled ``FEATURES`` of ``IS_SAMPLED`` rows.

    Both row types include ``constant_cols``, which must not vary within a batch.
    """
    selected_cols = [*constant_cols, *passthrough_cols]
    selected_fields = (
        StructField(name, feature_rows.schema[name].dataType) for name in selected_cols
    )
    schema = StructType(
        [*selected_fields, StructField(FEATURES, ArrayType(DoubleType())), MOMENTS]
    )

    def summarize_and_sample(batches: Batches) -> Batches:
        for batch in batches:
            values = as_matrix(batch, predictors)
            is_sampled = batch[IS_SAMPLED].to_numpy(zero_copy_only=False)
            sample = [
                *batch.select(selected_cols).filter(is_sampled).columns,
                as_list_array(values[:, is_sampled]),
            ]
            nulls = (
                pa.nulls(1, column.type) for column in sample[len(constant_cols) :]
            )
            moments = batch_moments(values)
            yield pa.record_batch(
                [*(batch[name][:1] for name in constant_cols), *nulls, moments],
                schema.names,
            )
            if is_sampled.any():
                yield pa.record_batch(
                    [*sample, pa.nulls(is_sampled.sum(), moments.type)], schema.names
                )

    return feature_rows.then(summarize_and_sample, schema).to_frame()


def scaled_features(scaler: ImputingScalerModel, predictors: Sequence[str]) -> Column:
    """Apply ``scaler`` to a ``FEATURES`` array of unscaled ``predictors``, which must include the scaler's columns."""
    feature_indices = [predictors.index(name) for name in scaler.kept_columns]
    scale = scaler.on_matrix()

    @F.arrow_udf("array<double>")
    def scale_batch(values: pa.Array) -> pa.Array:
        return as_list_array(
            scale(
                values.flatten()
                .to_numpy()
                .reshape(-1, len(predictors))
                .T[feature_indices]
            )
        )

    return scale_batch(FEATURES).alias(FEATURES)


class ModelStore:
    """A folder of named, versioned models. Each save atomically publishes a new current version to all readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def save(self, name: str, classifier: Classifier) -> int:
        """Save ``classifier`` as a new version and return the version number."""
        versions = self._versions(name)
        version = versions.following()
        classifier.as_pipeline().write().session(self.spark).save(
            versions.path(version)
        )
        versions.publish(version)
        return version

    def current_version(self, name: str) -> int:
        version = self._versions(name).latest()
        if version is None:
            raise ValueError(f"There is no model named '{name}' in {self.folder}")
        return version

    def load(self, name: str, version: int | None = None) -> Classifier:
        path = self._versions(name).path(version or self.current_version(name))
        return Classifier(*PipelineModel.read().session(self.spark).load(path).stages)

    def _versions(self, name: str) -> Versions:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(
                f"'{name}' cannot name a model; use letters, digits, '_', '.' and '-'"
            )
        return Versions(self.spark, f"{self.folder}/{name}")
