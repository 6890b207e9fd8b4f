"""Queries that evaluate deployed models from the audited score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.functions.scores import OUTCOMES, class_scores, alias_scores
from seriesml.operators import curves, metrics
from seriesml.operators.episodes import (
    summarize_detections,
    classify_errors,
    summarize_false_alarms,
    summarize_errors,
)
from seriesml.sources.reports import write_confusion_csv, write_report
from seriesml.sources.tables import read_table, with_file_position
from seriesml.storage import materialize, new_output_path, write_table

_MODEL_KEYS = ("model_name",)
_SCORE_LOG_ORDER = ("datetime", "sample_id", "process", "probability", "stored_at")


def _read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_log")


def _build_threshold_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.build_threshold_table(_read_score_log(spark, data_dir), _MODEL_KEYS)


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged probability to a predicted label and its outcome (TP, FP, TN or FN)."""
    outcomes_df = metrics.with_outcomes(_read_score_log(spark, data_dir))
    return outcomes_df.select(
        "sample_id", "model_name", "process", "probability", "predicted", "outcome"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's labelled 2 x 2 confusion matrix and write it as CSV."""
    output = new_output_path(spark, "confusion")
    counts_df = write_table(
        metrics.compute_confusion_counts(_read_score_log(spark, data_dir), _MODEL_KEYS),
        f"{output}/counts",
    )
    write_confusion_csv(counts_df, _MODEL_KEYS, output)
    return metrics.build_confusion_matrix(counts_df, _MODEL_KEYS)


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class and macro-averaged precision, recall and F1."""
    return metrics.compute_class_metrics(
        metrics.compute_confusion_counts(_read_score_log(spark, data_dir), _MODEL_KEYS),
        _MODEL_KEYS,
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each model's full report and return its eleven metrics for imbalanced classification."""
    return write_report(
        _read_score_log(spark, data_dir), new_output_path(spark, "report"), _MODEL_KEYS
    ).select(*_MODEL_KEYS, *curves.METRICS)


def metrics_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics per model and provider, to identify the vessels where a model performs poorly."""
    keys = (*_MODEL_KEYS, "provider")
    thresholds_df = curves.build_threshold_table(
        _read_score_log(spark, data_dir).where(F.col("provider").isNotNull()), keys
    )
    return curves.compute_metrics(thresholds_df, keys).select(
        *keys, *OUTCOMES, *alias_scores(class_scores(1)), "auroc"
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    return curves.compute_pr_curve(_build_threshold_table(spark, data_dir), _MODEL_KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant intermediate points."""
    return curves.compute_roc_curve(
        materialize(_build_threshold_table(spark, data_dir)), _MODEL_KEYS
    )


def curves_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the precision-recall and ROC curves to a few hundred exact points per model for plotting."""
    return curves.downsample_curves(
        _build_threshold_table(spark, data_dir), _MODEL_KEYS
    )


def recall_at_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's operating point with precision closest to 0.5."""
    return curves.get_point_at_precision(
        _build_threshold_table(spark, data_dir), _MODEL_KEYS
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision threshold that maximizes each model's positive-class F1."""
    return curves.get_best_f1_point(
        _build_threshold_table(spark, data_dir), _MODEL_KEYS
    )


def ranking_metrics_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's AUROC (within 0.002) and average precision (within 0.005) without sorting the log."""
    return curves.approximate_ranking_metrics(
        _read_score_log(spark, data_dir), _MODEL_KEYS
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare correct and incorrect predictions for each pair of models on the samples both scored."""
    return metrics.compare_models(_read_score_log(spark, data_dir))


def episode_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each model detected each episode (a run of positive labels), and the detection delay."""
    return summarize_detections(
        with_file_position(_read_score_log(spark, data_dir), "stored_at"),
        _SCORE_LOG_ORDER,
    )


def false_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and duration of each model's false alarms (predicted-positive runs that overlap no episode)."""
    return summarize_false_alarms(
        with_file_position(_read_score_log(spark, data_dir), "stored_at"),
        _SCORE_LOG_ORDER,
    )


def error_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write misclassified readings and their causes to ``output/errors``, and count the causes per series."""
    errors_df = classify_errors(
        with_file_position(_read_score_log(spark, data_dir), "stored_at"),
        _SCORE_LOG_ORDER,
    ).drop("stored_at")
    return summarize_errors(
        write_table(errors_df, f"{output or new_output_path(spark, 'review')}/errors")
    )
