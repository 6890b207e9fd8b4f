"""Classification metrics computed from the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp``.

Division by zero yields 0. Functions that compute several metrics return a dict keyed by metric name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesml.functions.columns import safe_divide

# The (actual, predicted) labels of each outcome.
OUTCOMES = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def _matches_outcome(outcome: str, label: Column, prediction: Column) -> Column:
    label_value, prediction_value = OUTCOMES[outcome]
    return (label == label_value) & (prediction == prediction_value)


def classify_outcome(label: Column, prediction: Column) -> Column:
    """Return each row's confusion matrix outcome, or null unless both label and prediction are 0 or 1."""
    return F.coalesce(
        *(F.when(_matches_outcome(name, label, prediction), name) for name in OUTCOMES)
    )


def confusion_counts(label: Column, prediction: Column) -> list[Column]:
    """Return aggregates for the four confusion counts. Rows whose label or prediction is not 0 or 1 are ignored."""
    return [
        F.count_if(_matches_outcome(name, label, prediction)).alias(name)
        for name in OUTCOMES
    ]


def _confusion_count_columns() -> list[Column]:
    # Cast to double, because products of counts overflow 64-bit integers at about 110,000 rows.
    return [F.col(name).cast("double") for name in OUTCOMES]


def class_scores(label: int) -> dict[str, Column]:
    """Return precision, recall and F1 for one class."""
    tn, fp, fn, tp = _confusion_count_columns()
    class_tp, class_fp, class_fn = (tp, fp, fn) if label == 1 else (tn, fn, fp)
    return {
        "precision": safe_divide(class_tp, class_tp + class_fp),
        "recall": safe_divide(class_tp, class_tp + class_fn),
        "f1": safe_divide(2 * class_tp, 2 * class_tp + class_fp + class_fn),
    }


def _average_class_scores(
    negative_weight: Column, positive_weight: Column
) -> dict[str, Column]:
    negative = class_scores(0)
    positive = class_scores(1)
    total_weight = negative_weight + positive_weight
    return {
        name: safe_divide(
            negative_weight * negative[name] + positive_weight * positive[name],
            total_weight,
        )
        for name in positive
    }


def macro_scores() -> dict[str, Column]:
    """Return metrics macro-averaged over the classes present in the labels or predictions."""
    tn, fp, fn, tp = _confusion_count_columns()
    return _average_class_scores(F.signum(tn + fp + fn), F.signum(tp + fp + fn))


def weighted_scores() -> dict[str, Column]:
    """Return metrics averaged over both classes, weighted by support."""
    tn, fp, fn, tp = _confusion_count_columns()
    return _average_class_scores(tn + fp, tp + fn)


def balanced_accuracy() -> Column:
    """Return the mean recall of the classes present in the labels."""
    tn, fp, fn, tp = _confusion_count_columns()
    return _average_class_scores(F.signum(tn + fp), F.signum(tp + fn))["recall"]


def mcc() -> Column:
    """Return the Matthews correlation coefficient between labels and predictions."""
    tn, fp, fn, tp = _confusion_count_columns()
    return safe_divide(
        tp * tn - fp * fn, F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    )


def alias_scores(scores: dict[str, Column], suffix: str = "") -> list[Column]:
    return [score.alias(name + suffix) for name, score in scores.items()]
