"""Classification metrics across decision thresholds: ROC and PR curves, their areas and operating points.

The exact metrics are computed from the output of :func:`build_threshold_table`. ``keys`` are the grouping columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesml.functions.columns import safe_divide, total
from seriesml.functions.scores import (
    OUTCOMES,
    balanced_accuracy,
    class_scores,
    macro_scores,
    mcc,
    alias_scores,
)
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.lookup import Lookup
from seriesml.operators.metrics import filter_valid_scores
from seriesml.schema import DECISION_THRESHOLD
from seriesml.storage import materialize

METRICS = (
    "precision_macro",
    "recall_macro",
    "f1_macro",
    "precision_binary",
    "recall_binary",
    "f1_binary",
    "mcc",
    "balanced_accuracy",
    "ap",
    "auroc",
    "recall_at_precision_50",
)


def _class_counts() -> list[Column]:
    return [
        F.count_if(F.col("process") == 1).alias("positives"),
        F.count_if(F.col("process") == 0).alias("negatives"),
    ]


def build_threshold_table(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct probability, used as the ``threshold`` at or above which 1 is predicted.

    ``positives`` and ``negatives`` count rows with exactly that probability, and ``tp`` and ``fp`` rows at or above it.
    ``n_positive`` and ``n_negative`` are group totals. ``point_no`` ranks ascending thresholds from 1 to ``n_points``.
    """
    counts = (
        filter_valid_scores(scores)
        .groupBy(*keys, F.col("probability").alias("threshold"))
        .agg(*_class_counts())
    )
    positives = F.col("positives")
    negatives = F.col("negatives")
    cumulative_counts = BlockedTable.cut(
        materialize(counts), keys, ["threshold"]
    ).running_sums({"point_no": F.lit(1), "ones": positives, "zeros": negatives})
    return cumulative_counts.select(
        *counts.columns,
        "point_no",
        F.col("point_no_total").alias("n_points"),
        (F.col("ones_total") - F.col("ones") + positives).alias("tp"),
        (F.col("zeros_total") - F.col("zeros") + negatives).alias("fp"),
        F.col("ones_total").alias("n_positive"),
        F.col("zeros_total").alias("n_negative"),
    )


def _precision() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def _recall() -> Column:
    return safe_divide(F.col("tp"), F.col("n_positive"), otherwise=1.0)


def _concordant_pairs() -> Column:
    """Count the pairs in which a positive at this threshold ranks above a negative. Ties count as half."""
    return F.col("positives") * (
        F.col("n_negative") - F.col("fp") + F.col("negatives") / 2
    )


def _mean_over_pairs(value: Column) -> Column:
    return F.try_divide(
        F.sum(value), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _mean_over_positives(value: Column) -> Column:
    return safe_divide(F.sum(F.col("positives") * value), F.sum("positives"))


def _confusion_counts_at(threshold: float) -> list[Column]:
    predicted = (F.col("threshold") >= threshold).cast("int")
    counts = (F.col("negatives"), F.col("positives"))
    return [
        total(F.when(predicted == pred, counts[label])).alias(name)
        for name, (label, pred) in OUTCOMES.items()
    ]


def _nearest_precision_point(target: float) -> Column:
    """Aggregate to the point whose precision is nearest ``target``, breaking ties by lowest threshold."""
    distance = F.abs(_precision() - target)
    return F.min(
        F.struct(
            distance,
            "threshold",
            _precision().alias("precision"),
            _recall().alias("recall"),
        )
    )


def compute_metrics(
    thresholds: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute confusion counts at ``threshold`` and all ``METRICS``. ``auroc`` is null for single-class groups."""
    totals = thresholds.groupBy(*keys).agg(
        *_confusion_counts_at(threshold),
        _mean_over_positives(_precision()).alias("ap"),
        _mean_over_pairs(_concordant_pairs()).alias("auroc"),
        _nearest_precision_point(0.5)["recall"].alias("recall_at_precision_50"),
    )
    return totals.select(
        *keys,
        (F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")).alias("n_scored"),
        (F.col("fn") + F.col("tp")).alias("n_positive"),
        "tn",
        "fp",
        "fn",
        "tp",
        *alias_scores(macro_scores(), "_macro"),
        *alias_scores(class_scores(1), "_binary"),
        mcc().alias("mcc"),
        balanced_accuracy().alias("balanced_accuracy"),
        "ap",
        "auroc",
        "recall_at_precision_50",
    )


def get_point_at_precision(
    thresholds: DataFrame, keys: Sequence[str], precision: float = 0.5
) -> DataFrame:
    """Return the threshold, precision and recall of the point nearest ``precision``, whether above or below it."""
    nearest = thresholds.groupBy(*keys).agg(
        _nearest_precision_point(precision).alias("point")
    )
    return nearest.select(*keys, "point.threshold", "point.precision", "point.recall")


def get_best_f1_point(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the lowest threshold that maximizes F1, with the F1 at the default threshold for comparison."""
    point = F.struct("threshold", "tp", "fp", "fn", "f1")
    f1 = class_scores(1)["f1"]
    return (
        thresholds.withColumn("fn", F.col("n_positive") - F.col("tp"))
        .withColumn("f1", f1)
        .groupBy(*keys)
        .agg(
            F.min_by(point, F.struct(-F.col("f1"), "threshold")).alias("best"),
            *_confusion_counts_at(DECISION_THRESHOLD),
        )
        .select(*keys, "best.*", f1.alias("f1_at_half"))
    )


def _add_endpoint(
    points: DataFrame,
    keys: Sequence[str],
    columns: dict,
    endpoint: dict,
    condition: Column,
) -> DataFrame:
    """Select ``columns``, and emit an extra row with the ``endpoint`` values for the row matching ``condition``."""

    def to_struct(values: dict) -> Column:
        return F.struct(*(F.lit(values[name]).alias(name) for name in columns))

    return points.select(
        *keys,
        F.inline(
            F.slice(
                F.array(to_struct(columns), to_struct(endpoint)),
                1,
                1 + condition.cast("int"),
            )
        ),
    )


def compute_pr_curve(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the PR curve by ascending threshold, ending at precision 1 and recall 0 with a null threshold."""
    point_no = F.col("point_no")
    columns = {
        "point_no": point_no,
        "threshold": F.col("threshold"),
        "precision": _precision(),
        "recall": _recall(),
    }
    endpoint = {
        "point_no": point_no + 1,
        "threshold": None,
        "precision": 1.0,
        "recall": 0.0,
    }
    return _add_endpoint(
        thresholds, keys, columns, endpoint, point_no == F.col("n_points")
    )


def compute_roc_curve(thresholds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC curve from the origin by descending threshold, dropping interior points between equal steps."""
    steps_df = thresholds.withColumn("step", F.struct("negatives", "positives"))
    is_max_threshold = F.col("point_no") == F.col("n_points")
    corners = (
        BlockedTable.cut(steps_df, keys, ["threshold"])
        .with_lags({"step_out": ("step", 1)})
        .where(is_max_threshold | ~F.col("step").eqNullSafe(F.col("step_out")))
        .select(*keys, "threshold", "fp", "tp", "n_negative", "n_positive")
    )
    numbered_df = BlockedTable.cut(materialize(corners), keys, ["fp", "tp"]).numbered(
        "point_no"
    )
    origin = {"point_no": 0, "threshold": None, "fp": 0, "tp": 0}
    columns = {name: F.col(name) for name in origin}
    points = _add_endpoint(
        numbered_df,
        [*keys, "n_negative", "n_positive"],
        columns,
        origin,
        F.col("point_no") == 1,
    )
    rates = F.try_divide("fp", "n_negative").alias("fpr"), F.try_divide(
        "tp", "n_positive"
    ).alias("tpr")
    return points.select(*keys, *origin, *rates)


def downsample_curves(
    thresholds: DataFrame, keys: Sequence[str], resolution: int = 240
) -> DataFrame:
    """Return at most ``2 * resolution + 1`` exact ROC and PR points for each group that has both classes.

    ROC space is divided into grid cells of side ``1 / resolution`` and the highest threshold in each is kept, so every
    dropped point is within that distance of a kept one in both rates. The lowest threshold is alone in the (1, 1) cell.
    """
    rates = (F.col("fp") / F.col("n_negative")).alias("fpr"), _recall().alias("recall")
    return (
        thresholds.where((F.col("n_positive") > 0) & (F.col("n_negative") > 0))
        .withColumn(
            "point", F.struct("threshold", *rates, _precision().alias("precision"))
        )
        .groupBy(
            *keys,
            F.floor(F.col("point.fpr") * resolution),
            F.floor(F.col("point.recall") * resolution),
        )
        .agg(F.max("point").alias("point"))
        .select(*keys, "point.*")
    )


def approximate_ranking_metrics(
    scores: DataFrame,
    keys: Sequence[str],
    auroc_error: float = 0.002,
    ap_error: float = 0.005,
    bins: int = 8192,
) -> DataFrame:
    """Estimate AUROC and average precision from a probability histogram, within the given absolute errors.

    Only the histogram is shuffled. The order within a bin is unknown, which gives each estimate a worst-case error.
    Groups whose scores are so concentrated that this error exceeds the tolerance fall back to exact computation.
    """
    scores = filter_valid_scores(scores)
    positives, negatives, tp, fp = map(F.col, ("positives", "negatives", "tp", "fp"))
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("bin"))
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram = (
        scores.groupBy(*keys, F.floor(F.col("probability") * bins).alias("bin"))
        .agg(
            *_class_counts(),
            (F.min("probability") < F.max("probability")).alias("mixed"),
        )
        .select(
            "*",
            F.sum(positives).over(desc_window).alias("tp"),
            F.sum(negatives).over(desc_window).alias("fp"),
            F.sum(negatives).over(full_window).alias("n_negative"),
        )
    )
    is_uncertain = F.col("mixed") & (positives > 0)
    lower_bound = F.when(
        is_uncertain, (tp - positives + 1) / (tp - positives + 1 + fp)
    ).otherwise(_precision())
    upper_bound = F.when(is_uncertain, F.try_divide(tp, tp + fp - negatives)).otherwise(
        _precision()
    )
    auroc_in_tolerance = (
        F.zeroifnull(
            _mean_over_pairs(F.when(is_uncertain, positives * (negatives / 2)))
        )
        < auroc_error
    )
    ap_in_tolerance = _mean_over_positives((upper_bound - lower_bound) / 2) < ap_error

    def build_aggregates(precision: Column) -> list[Column]:
        counts = F.sum(positives + negatives).alias("n_rows"), F.sum(positives).alias(
            "n_positive"
        )
        return [
            *counts,
            _mean_over_pairs(_concordant_pairs()).alias("auroc"),
            _mean_over_positives(precision).alias("ap"),
        ]

    estimates = materialize(
        histogram.groupBy(*keys).agg(
            *build_aggregates((lower_bound + upper_bound) / 2),
            (auroc_in_tolerance & ap_in_tolerance).alias("close"),
        )
    )
    approx_df = estimates.where("close").drop("close")
    fallback_groups = estimates.where(~F.col("close")).select(*keys)
    if fallback_groups.isEmpty():
        return approx_df
    thresholds = build_threshold_table(
        Lookup(fallback_groups, keys).join(scores, "left_semi") if keys else scores,
        keys,
    )
    return approx_df.unionByName(
        thresholds.groupBy(*keys).agg(*build_aggregates(_precision()))
    )
