"""Classification metrics at a single decision threshold.

``scores_df`` holds the true label ``process`` and the ``probability`` of label 1. ``keys`` are the grouping columns;
if empty, the whole table is aggregated as one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import is_binary, total
from seriesml.functions.scores import (
    class_scores,
    confusion_counts,
    macro_scores,
    alias_scores,
    classify_outcome,
)
from seriesml.schema import DECISION_THRESHOLD


def _has_valid_probability() -> Column:
    return F.col("probability").between(0, 1)


def _predicted_label(threshold: float) -> Column:
    return (F.col("probability") >= threshold).cast("int")


def filter_valid_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scores_df.where(is_binary("process") & _has_valid_probability())


def with_outcomes(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Keep rows with a valid probability, and add ``predicted`` (1 at or above the threshold) and ``outcome``."""
    predicted = _predicted_label(threshold)
    outcome_cols = {
        "predicted": predicted,
        "outcome": classify_outcome(F.col("process"), predicted),
    }
    return scores_df.where(_has_valid_probability()).withColumns(outcome_cols)


def compute_confusion_counts(
    scores_df: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Also supports streaming DataFrames."""
    return (
        filter_valid_scores(scores_df)
        .groupBy(*keys)
        .agg(*confusion_counts(F.col("process"), _predicted_label(threshold)))
    )


def build_confusion_matrix(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reshape confusion counts into one row per actual label and one column per predicted label."""

    def build_row(actual_label: str, negative_col: str, positive_col: str) -> Column:
        cells = F.col(negative_col).alias("predicted_negative"), F.col(
            positive_col
        ).alias("predicted_positive")
        return F.struct(F.lit(actual_label).alias("actual"), *cells)

    rows = F.array(
        build_row("Actual Negative", "tn", "fp"),
        build_row("Actual Positive", "fn", "tp"),
    )
    return counts_df.select(*keys, F.inline(rows))


def compute_class_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute support, precision, recall and F1 for each ``scope``: positive, negative and macro."""
    positives = F.col("tp") + F.col("fn")
    negatives = F.col("tn") + F.col("fp")
    scopes = (
        ("positive", positives, class_scores(1)),
        ("negative", negatives, class_scores(0)),
        ("macro", positives + negatives, macro_scores()),
    )
    rows = (
        F.struct(F.lit(scope).alias("scope"), n.alias("support"), *alias_scores(scores))
        for scope, n, scores in scopes
    )
    return counts_df.select(*keys, F.inline(F.array(*rows)))


def compare_models(
    scores_df: DataFrame, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """For each pair of models, count the shared samples that both, only one or neither classified correctly.

    A model is correct on a sample only if all its rows for that sample are correct. Samples are first aggregated by
    correctness pattern, so model pairs are generated per distinct pattern rather than per sample.
    """
    correctness_df = (
        filter_valid_scores(scores_df)
        .groupBy("sample_id", "model_name")
        .agg(F.bool_and(_predicted_label(threshold) == F.col("process")).alias("right"))
    )
    pattern_counts_df = (
        correctness_df.groupBy("sample_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "right"))).alias(
                "pattern"
            )
        )
        .where(F.size("pattern") > 1)
        .groupBy("pattern")
        .count()
    )
    a, b = F.col("a.right"), F.col("b.right")
    conditions = {
        "both_right": a & b,
        "only_a_right": a & ~b,
        "only_b_right": ~a & b,
        "both_wrong": ~a & ~b,
    }
    return (
        pattern_counts_df.select("*", F.posexplode("pattern").alias("index", "a"))
        .withColumn(
            "b", F.explode(F.slice("pattern", F.col("index") + 2, F.size("pattern")))
        )
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum("count").alias("n_shared"),
            *(
                total(F.when(condition, F.col("count"))).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
