"""Aggregate row labels into events. An episode is a maximal run of consecutive rows with label 1 in a series.

An alarm is a maximal run of rows with probability at or above the threshold. Time gaps do not split either kind of run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesml.functions.columns import is_binary, safe_divide, seconds_between, total
from seriesml.operators.blocks import BlockedTable
from seriesml.operators.cleaning import filter_valid_readings
from seriesml.operators.lookup import Lookup
from seriesml.operators.metrics import filter_valid_scores
from seriesml.schema import DECISION_THRESHOLD, TIME_ORDER
from seriesml.storage import materialize

_SCORE_SERIES_KEYS = ["model_name", "provider"]
# Causes, in order: the run has no true positive, or the error is before the first, after the last, or between two.
_FALSE_NEGATIVE_CAUSES = ("missed", "late_start", "early_end", "dropout")
_FALSE_POSITIVE_CAUSES = ("spurious", "early_start", "late_end", "bridge")


def aggregate_episodes(
    df: DataFrame, series: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per episode, with the given aggregates and a 1-based ``episode_no`` within its series.

    Unlabelled rows are skipped. Only a 0 ends an episode, so the running zero count identifies it (gaps and islands).
    """
    blocked_table = BlockedTable.cut(df.where(is_binary("process")), series, order)
    runs = (
        blocked_table.running_sums({"zeros": 1 - F.col("process")})
        .where(F.col("process") == 1)
        .groupBy(*series, "zeros")
        .agg(*aggregates)
    )
    numbered_df = BlockedTable.cut(materialize(runs), series, ["zeros"]).numbered(
        "episode_no"
    )
    return numbered_df.select(
        *series, "episode_no", *runs.drop(*series, "zeros").columns
    )


def summarize_process_episodes(readings: DataFrame) -> DataFrame:
    """Summarize each vessel's episodes: time range, mean temperature, peak level and whether a start was signalled."""
    return aggregate_episodes(
        filter_valid_readings(readings),
        ["provider"],
        TIME_ORDER,
        F.min("datetime").alias("start_time"),
        F.max("datetime").alias("end_time"),
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean_value"),
        F.max("level").alias("max_level"),
        (F.count_if(F.col("start_value") == 1) > 0).alias("has_start"),
    )


def summarize_detections(
    scores: DataFrame, order: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the true positive count and detection delay (seconds, null if missed) per model, provider and episode."""
    is_alarm = F.col("probability") >= threshold
    return aggregate_episodes(
        filter_valid_readings(filter_valid_scores(scores)),
        _SCORE_SERIES_KEYS,
        order,
        F.min("datetime").alias("start_time"),
        F.count("*").alias("n_rows"),
        F.count_if(is_alarm).alias("n_hits"),
        seconds_between(
            F.min("datetime"), F.min(F.when(is_alarm, F.col("datetime")))
        ).alias("delay_seconds"),
    )


def summarize_false_alarms(
    scores: DataFrame, order: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return alarm counts, false alarm durations and event precision per model and provider.

    A false alarm is one that overlaps no episode.
    """
    is_alarm = F.col("probability") >= threshold
    blocked_table = BlockedTable.cut(
        filter_valid_readings(filter_valid_scores(scores)), _SCORE_SERIES_KEYS, order
    )
    # All non-alarm rows of a series are grouped under a null run ID, so series without alarms stay in the result.
    runs = (
        blocked_table.running_sums({"quiet": (~is_alarm).cast("int")})
        .groupBy(*_SCORE_SERIES_KEYS, F.when(is_alarm, F.col("quiet")).alias("alarm"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max("process").alias("process"),
            seconds_between(F.min("datetime"), F.max("datetime")).alias("seconds"),
        )
    )
    is_false_alarm = F.col("alarm").isNotNull() & (F.col("process") == 0)
    false_alarm_seconds = F.when(is_false_alarm, F.col("seconds"))
    return runs.groupBy(*_SCORE_SERIES_KEYS).agg(
        F.count("alarm").alias("n_alarms"),
        F.count_if(is_false_alarm).alias("n_false_alarms"),
        total(F.when(is_false_alarm, F.col("n_rows"))).alias("n_false_rows"),
        total(false_alarm_seconds).alias("false_seconds"),
        F.max(false_alarm_seconds).alias("longest_false_seconds"),
        safe_divide(
            F.count("alarm") - F.count_if(is_false_alarm), F.count("alarm")
        ).alias("event_precision"),
    )


def classify_errors(
    scores: DataFrame, order: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the misclassified rows with their ``cause`` and the ID of their episode or alarm as ``run``."""
    is_active = F.col("process") == 1
    is_alarm = F.col("probability") >= threshold
    is_true_positive = is_active & is_alarm
    conditions = {"zeros": ~is_active, "quiet": ~is_alarm, "hits": is_true_positive}
    valid_scores = BlockedTable.cut(
        filter_valid_readings(filter_valid_scores(scores)), _SCORE_SERIES_KEYS, order
    )
    valid_scores = valid_scores.running_sums(
        {name: condition.cast("int") for name, condition in conditions.items()}
    )
    # A true positive belongs to both an episode and an alarm. Episodes get even run IDs, and alarms odd ones.
    run_ids = F.array_compact(
        F.array(
            F.when(is_active, 2 * F.col("zeros")),
            F.when(is_alarm, 2 * F.col("quiet") + 1),
        )
    )
    exploded_df = materialize(
        valid_scores.select(*scores.columns, "hits", F.explode(run_ids).alias("run"))
    )
    tp_index = F.when(is_true_positive, F.col("hits"))
    run_keys = [*_SCORE_SERIES_KEYS, "run"]
    tp_bounds = exploded_df.groupBy(*run_keys).agg(
        F.min(tp_index).alias("first_hit"), F.max(tp_index).alias("last_hit")
    )

    def classify_cause(no_tp: str, before: str, after: str, between: str) -> Column:
        cause = F.when(F.col("first_hit").isNull(), no_tp).when(
            F.col("hits") < F.col("first_hit"), before
        )
        return cause.when(F.col("hits") == F.col("last_hit"), after).otherwise(between)

    errors = Lookup(materialize(tp_bounds.dropna()), run_keys).join(
        exploded_df.where(~is_true_positive), "left"
    )
    causes = F.when(is_active, classify_cause(*_FALSE_NEGATIVE_CAUSES)).otherwise(
        classify_cause(*_FALSE_POSITIVE_CAUSES)
    )
    return errors.select(*scores.columns, causes.alias("cause"), "run")


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Return error and run counts, mean probability and share of the series' errors per model, provider and cause."""
    summary = errors.groupBy(*_SCORE_SERIES_KEYS, "cause").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("run").alias("n_runs"),
        F.avg("probability").alias("mean_probability"),
    )
    return summary.withColumn(
        "share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*_SCORE_SERIES_KEYS)),
    )
