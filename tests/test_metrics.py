from pyspark.sql import functions as F
from pytest import approx

from seriesml.operators.curves import (
    compute_roc_curve,
    compute_metrics,
    build_threshold_table,
)
from seriesml.sources.reports import write_report
from tests.support import column_values, collect_sorted_rows, table

SCHEMA = "process int, probability double"
EXAMPLE = [(0, 0.1), (1, 0.35), (0, 0.4), (0, 0.5), (1, 0.5), (1, 0.8)]
EXAMPLE_CSV = (
    ",Predicted Negative,Predicted Positive\nActual Negative,2,1\nActual Positive,1,2\n"
)


def metrics(scores, **options):
    return compute_metrics(build_threshold_table(scores, ()), (), **options).first()


def test_report_matches_known_values(spark, tmp_path):
    result = write_report(table(spark, EXAMPLE, SCHEMA), str(tmp_path)).first()
    assert (result.tn, result.fp, result.fn, result.tp) == (2, 1, 1, 2)
    assert (result.auroc, result.ap, result.recall_at_precision_50) == approx(
        (13 / 18, 34 / 45, 1)
    )
    assert [path.read_text() for path in tmp_path.glob("confusion_matrix/*.csv")] == [
        EXAMPLE_CSV
    ]
    points = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "pr_curve")), "point_no"
    )
    assert column_values(points, "threshold") == [0.1, 0.35, 0.4, 0.5, 0.8, None]
    assert column_values(points, "precision") == approx(
        [1 / 2, 3 / 5, 1 / 2, 2 / 3, 1, 1]
    )
    assert spark.read.parquet(str(tmp_path / "roc_curve")).count() == 6


def test_decision_threshold_is_configurable(spark):
    result = metrics(table(spark, EXAMPLE, SCHEMA), threshold=0.35)
    assert (result.tn, result.fp, result.fn, result.tp) == (1, 2, 0, 3)


def test_metrics_avoid_integer_overflow_on_large_counts(spark):
    confusion_counts = table(
        spark,
        [(0, 0.0, 16185), (0, 1.0, 149), (1, 0.0, 54), (1, 1.0, 999)],
        SCHEMA + ", n int",
    )
    result = metrics(
        confusion_counts.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), 50 * F.col("n")))
        )
    )
    scores = (
        result.precision_binary,
        result.recall_binary,
        result.f1_binary,
        result.mcc,
        result.balanced_accuracy,
    )
    assert scores == approx((0.8702, 0.9487, 0.9078, 0.9025, 0.9698), abs=1e-4)


def test_single_class_metrics_are_defined_except_auroc(spark):
    result = metrics(table(spark, [(0, 0.1), (0, 0.2)], SCHEMA))
    assert (result.auroc, result.ap, result.recall_at_precision_50) == (None, 0, 1)
    assert (
        result.f1_binary,
        result.f1_macro,
        result.balanced_accuracy,
        result.mcc,
    ) == (0, 1, 1, 0)


def test_roc_curve_drops_intermediate_points_between_equal_steps(spark):
    scores = table(
        spark,
        [(1, 0.9), (1, 0.8), (1, 0.7), (0, 0.6), (0, 0.5), (0, 0.4), (0, 0.4)],
        SCHEMA,
    )
    points = collect_sorted_rows(
        compute_roc_curve(build_threshold_table(scores, ()), ()), "point_no"
    )
    assert column_values(points, "threshold") == [None, 0.9, 0.7, 0.5, 0.4]


def test_report_writes_one_csv_per_model_and_overwrites_on_rerun(spark, tmp_path):
    for model_names in (["old"], ["forest", "Forest", "../a b/ü"]):
        scores = table(
            spark,
            [(*row, name) for row in EXAMPLE for name in model_names],
            SCHEMA + ", model_name string",
        )
        write_report(scores, str(tmp_path / "new" / "folder"), ["model_name"])
    files = list(tmp_path.glob("new/folder/confusion_matrix/*/*.csv"))
    assert [path.read_text() for path in files] == [EXAMPLE_CSV] * 3
    assert len({path.parent.name.lower() for path in files}) == 3
