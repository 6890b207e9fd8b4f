"""Retrain a deployed model when its audited quality degrades."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesml.functions.columns import total
from seriesml.ml.ensemble import EnsembleClassifier, EnsembleModel
from seriesml.ml.features import FeatureStage
from seriesml.ml.forest import ForestClassifier
from seriesml.operators.cleaning import filter_valid_readings
from seriesml.operators.curves import compute_metrics, build_threshold_table
from seriesml.operators.history import build_initial_history
from seriesml.operators.metrics import compute_confusion_counts
from seriesml.operators.splits import TimeSplit
from seriesml.plans.training import fit_and_store, get_model_store
from seriesml.schema import HISTORY_LIMIT, LABEL
from seriesml.storage import VersionedTable, materialize
from seriesml.streaming.history import extend_seed


@dataclass(frozen=True)
class QualityPolicy:
    """Thresholds for flagging a model as degraded.

    The last ``recent_days`` must contain at least ``min_positives`` positive readings, and precision or recall in that
    period must be below its minimum or more than ``max_drop`` below its value over all earlier days.
    """

    min_precision: float = 0.8
    min_recall: float = 0.8
    max_drop: float = 0.05
    recent_days: int = 90
    min_positives: int = 10


def assess_model_health(
    daily_counts: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Compute each model's recent and earlier precision and recall, and a ``degraded`` flag, from confusion counts."""
    last_day = F.max("day").over(Window.partitionBy("model_name"))
    periods = {
        "recent": F.col("age") < policy.recent_days,
        "earlier": F.col("age") >= policy.recent_days,
    }
    error_columns = {"precision": "fp", "recall": "fn"}

    def sum_counts(period: str, *count_columns: str) -> Column:
        return total(F.when(periods[period], sum(map(F.col, count_columns))))

    def is_below_threshold(metric: str, minimum: float) -> Column:
        return F.col(f"recent_{metric}") < F.greatest(
            F.lit(minimum), F.col(f"earlier_{metric}") - policy.max_drop
        )

    metrics = (
        F.try_divide(
            sum_counts(period, "tp"), sum_counts(period, "tp", error_column)
        ).alias(f"{period}_{metric}")
        for period in periods
        for metric, error_column in error_columns.items()
    )
    below_threshold = is_below_threshold(
        "precision", policy.min_precision
    ) | is_below_threshold("recall", policy.min_recall)
    return (
        daily_counts.withColumn("age", F.datediff(last_day, "day"))
        .groupBy("model_name")
        .agg(
            F.max("day").alias("last_day"),
            sum_counts("recent", "tp", "fn").alias("recent_positives"),
            *metrics,
        )
        .withColumn(
            "degraded",
            F.coalesce(
                (F.col("recent_positives") >= policy.min_positives) & below_threshold,
                F.lit(False),
            ),
        )
    )


def retrain_if_degraded(
    daily_counts: DataFrame,
    readings: DataFrame,
    model_name: str,
    output: str,
    logged_as: str | None = None,
    policy: QualityPolicy = QualityPolicy(),
    stage: FeatureStage | None = None,
    scorer: str | None = None,
    history_limit: int = HISTORY_LIMIT,
) -> DataFrame:
    """Check a stored model's health and, if it has degraded, retrain it on all ``readings`` with the same settings.

    The new version replaces the old one in ``output/models``, where a running scorer loads it at its next micro-batch.
    The health report is saved to ``output/retraining``, and later checks use only the days after it, so the old
    version's metrics never count against the new one. ``logged_as`` is the model's name in ``daily_counts``, if it
    differs. ``scorer`` is a scorer's output directory; its seed history is extended with the series that only the new
    version covers. Returns the health report that the decision was based on.
    """
    spark = daily_counts.sparkSession
    retraining_log = VersionedTable(spark, f"{output}/retraining/{model_name}")
    model_counts = daily_counts.where(F.col("model_name") == (logged_as or model_name))
    if retraining_log.latest() is not None:
        model_counts = model_counts.where(
            F.col("day") > retraining_log.read().first().last_day
        )
    health = assess_model_health(model_counts, policy)
    if not health.where("degraded").isEmpty():
        deployed_model = get_model_store(spark, output).load(model_name)
        feature_model = deployed_model.features
        readings = filter_valid_readings(readings, deployed_model.series)
        if scorer is not None:
            new_series_df = (
                readings
                if feature_model.plan is None
                else feature_model.unknown(readings)
            )
            extend_seed(
                build_initial_history(
                    new_series_df, history_limit, deployed_model.series
                ),
                scorer,
            )
        stage = stage or FeatureStage(
            feature_model.spec.sizes if feature_model.plan is None else "auto",
            feature_model.spec,
        )
        classifier_cls = (
            EnsembleClassifier
            if isinstance(deployed_model.learner, EnsembleModel)
            else ForestClassifier
        )
        fit_and_store(
            readings,
            model_name,
            output,
            deployed_model.learner.settings,
            stage,
            deployed_model.label,
            classifier_cls,
        )
        retraining_log.write(health, retraining_log.following())
    return health


def audit_and_retrain(
    readings: DataFrame,
    audit_split: TimeSplit,
    model_name: str,
    output: str,
    policy: QualityPolicy = QualityPolicy(),
) -> DataFrame:
    """Evaluate a stored model on newly labelled readings, and retrain it with them if it has degraded.

    ``audit_split.train`` is used for the health check and unioned with ``readings`` for retraining, so their IDs must
    not overlap. Returns metrics per ``model_version`` on ``audit_split.test``, for the series both versions cover.
    """
    model_store = get_model_store(readings.sparkSession, output)
    models_by_version = {
        (version := model_store.current_version(model_name)): model_store.load(
            model_name, version
        )
    }
    deployed_model = models_by_version[version]
    log_columns = {
        "model_name": F.lit(model_name),
        "day": F.col("datetime").cast("date"),
        LABEL: F.col(deployed_model.label),
    }
    daily_counts = materialize(
        compute_confusion_counts(
            deployed_model.predict(audit_split.train).withColumns(log_columns),
            ["model_name", "day"],
        )
    )
    retrain_if_degraded(
        daily_counts,
        readings.unionByName(audit_split.train),
        model_name,
        output,
        policy=policy,
    )
    if (version := model_store.current_version(model_name)) not in models_by_version:
        models_by_version[version] = model_store.load(model_name, version)
    holdout_df = deployed_model.features.known(audit_split.test).select(
        audit_split.test.columns
    )
    predictions = (
        model.predict(holdout_df).select(
            F.lit(version).alias("model_version"),
            log_columns[LABEL].alias(LABEL),
            "probability",
        )
        for version, model in models_by_version.items()
    )
    return compute_metrics(
        build_threshold_table(reduce(DataFrame.union, predictions), ["model_version"]),
        ["model_version"],
    )
