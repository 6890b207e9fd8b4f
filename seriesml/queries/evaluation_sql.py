"""DuckDB reference SQL for the evaluation queries."""

from seriesml.queries.common_sql import (
    CONFUSION_COUNT_EXPRS,
    IS_VALID_PROBABILITY,
    SCORED_CTE,
    class_metrics_sql,
    render_each,
    safe_divide_sql,
)

PREDICTED_LABELS = f"""
SELECT sample_id, model_name, process, probability, (probability >= 0.5)::INT AS predicted,
       CASE process WHEN 1 THEN if(predicted = 1, 'tp', 'fn') WHEN 0 THEN if(predicted = 1, 'fp', 'tn') END AS outcome
FROM score_log WHERE {IS_VALID_PROBABILITY}"""

_MACRO_AVG_TEMPLATE = "({0}_neg + {0}_binary) / ((tn + fp + fn > 0)::INT + (tp + fp + fn > 0)::INT) AS {0}_macro"
_COUNTS_CTE = f"""{SCORED_CTE},
counts AS (SELECT model_name, {CONFUSION_COUNT_EXPRS} FROM scored GROUP BY model_name),
by_class AS (SELECT *, {class_metrics_sql(suffix="_binary")}, {class_metrics_sql("tn", "fn", "fp", "_neg")} FROM counts),
averaged AS (SELECT *, {render_each(_MACRO_AVG_TEMPLATE, ("precision", "recall", "f1"))} FROM by_class)"""

CONFUSION_MATRIX = f"""WITH {_COUNTS_CTE}
SELECT model_name, 'Actual Negative' AS actual, tn AS predicted_negative, fp AS predicted_positive FROM counts
UNION ALL SELECT model_name, 'Actual Positive', fn, tp FROM counts"""

SCORES_BY_CLASS = f"""WITH {_COUNTS_CTE}
SELECT model_name, 'positive' AS scope, tp + fn AS support, precision_binary AS "precision", recall_binary AS recall,
       f1_binary AS f1
FROM averaged
UNION ALL SELECT model_name, 'negative', tn + fp, precision_neg, recall_neg, f1_neg FROM averaged
UNION ALL SELECT model_name, 'macro', tn + fp + fn + tp, precision_macro, recall_macro, f1_macro FROM averaged"""

_CURVE_POINTS_CTE = f"""{_COUNTS_CTE},
steps AS (
    SELECT model_name, probability AS threshold, sum(process) AS positives, sum(1 - process) AS negatives
    FROM scored GROUP BY ALL),
sums AS (
    SELECT *, (sum(positives) OVER falling)::BIGINT AS tp, (sum(negatives) OVER falling)::BIGINT AS fp,
           (sum(positives) OVER whole)::BIGINT AS n_positive, sum(negatives) OVER whole AS n_negative
    FROM steps WINDOW whole AS (PARTITION BY model_name), falling AS (PARTITION BY model_name ORDER BY threshold DESC)),
points AS (SELECT *, tp / (tp + fp) AS "precision", {safe_divide_sql("tp", "n_positive", 1)} AS recall FROM sums),
nearest_half AS (
    SELECT model_name, threshold, "precision", recall FROM points
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY abs("precision" - 0.5), threshold) = 1)"""


def _auroc_sql(keys: str) -> str:
    """Build a subquery that computes AUROC per group from the rank sum of the positive samples."""
    return f"""(
    SELECT {keys}, (sum(mid_rank * process) - sum(process) * (sum(process) + 1) / 2)
                   / nullif(sum(process) * sum(1 - process), 0) AS auroc
    FROM (SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank FROM scored
          WINDOW w AS (PARTITION BY {keys} ORDER BY probability))
    GROUP BY ALL)"""


ALL_METRICS = f"""WITH {_CURVE_POINTS_CTE}
SELECT model_name, precision_macro, recall_macro, f1_macro, precision_binary, recall_binary, f1_binary,
       {safe_divide_sql("tp * tn - fp * fn", "sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc,
       (recall_neg + recall_binary) / ((tn + fp > 0)::INT + (tp + fn > 0)::INT) AS balanced_accuracy,
       ap, auroc, nearest_half.recall AS recall_at_precision_50
FROM averaged JOIN nearest_half USING (model_name) JOIN {_auroc_sql("model_name")} USING (model_name)
JOIN (SELECT model_name, {safe_divide_sql('sum(positives * "precision")', "sum(positives)")} AS ap FROM points GROUP BY ALL)
USING (model_name)"""

METRICS_BY_PROVIDER = f"""WITH {SCORED_CTE}
SELECT model_name, provider, tn, fp, fn, tp, {class_metrics_sql()}, auroc
FROM (SELECT model_name, provider, {CONFUSION_COUNT_EXPRS} FROM scored GROUP BY ALL)
JOIN {_auroc_sql("model_name, provider")} USING (model_name, provider)"""

PRECISION_RECALL_POINTS = f"""WITH {_CURVE_POINTS_CTE}
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold NULLS LAST) AS point_no, threshold,
       "precision", recall
FROM (SELECT model_name, threshold, "precision", recall FROM points
      UNION ALL SELECT model_name, NULL, 1, 0 FROM counts)"""

ROC_POINTS = f"""WITH {_CURVE_POINTS_CTE},
kept AS (
    SELECT model_name, threshold, fp, tp, n_negative, n_positive FROM points
    WINDOW w AS (PARTITION BY model_name ORDER BY threshold DESC)
    QUALIFY coalesce(2 * fp != lag(fp) OVER w + lead(fp) OVER w OR 2 * tp != lag(tp) OVER w + lead(tp) OVER w, true))
SELECT model_name, row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(n_negative, 0) AS fpr, tp / nullif(n_positive, 0) AS tpr
FROM (FROM kept UNION ALL SELECT model_name, NULL, 0, 0, tn + fp, tp + fn FROM counts)"""

POINT_AT_HALF_PRECISION = f"WITH {_CURVE_POINTS_CTE} FROM nearest_half"

BEST_F1_POINT = f"""WITH {_CURVE_POINTS_CTE}
SELECT model_name, threshold, tp, fp, n_positive - tp AS fn, 2 * tp / (tp + fp + n_positive) AS f1, f1_at_half
FROM points JOIN (SELECT model_name, f1_binary AS f1_at_half FROM averaged) USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1"""

MODEL_PAIRS = f"""WITH {SCORED_CTE},
verdicts AS (SELECT model_name, sample_id, bool_and(predicted = process) AS ok FROM scored GROUP BY ALL)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       count(*) FILTER (a.ok AND b.ok) AS both_right, count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right, count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
FROM verdicts a JOIN verdicts b ON a.sample_id = b.sample_id AND a.model_name < b.model_name GROUP BY ALL"""

EPISODE_DETECTIONS = f"""WITH {SCORED_CTE},
ordered AS (
    SELECT *, row_number() OVER (ORDER BY datetime, sample_id, process, probability) AS seq FROM scored
    WHERE provider IS NOT NULL AND datetime IS NOT NULL),
starts AS (
    SELECT *, process > lag(process, 1, 0) OVER (PARTITION BY model_name, provider ORDER BY seq) AS starts
    FROM ordered),
runs AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY model_name, provider ORDER BY seq) AS episode_no FROM starts)
SELECT model_name, provider, episode_no, min(datetime) AS start_time, count(*) AS n_rows,
       count(*) FILTER (predicted = 1) AS n_hits,
       (epoch_us(min(datetime) FILTER (predicted = 1)) - epoch_us(min(datetime))) / 1e6 AS delay_seconds
FROM runs WHERE process = 1 GROUP BY ALL"""

_RUNS_CTE = f"""{SCORED_CTE},
ordered AS (
    SELECT *, row_number() OVER (ORDER BY datetime, sample_id, process, probability) AS seq FROM scored
    WHERE provider IS NOT NULL AND datetime IS NOT NULL),
starts AS (
    SELECT *, process != lag(process, 1, 2) OVER w AS new_label, predicted != lag(predicted, 1, 2) OVER w AS new_verdict
    FROM ordered WINDOW w AS (PARTITION BY model_name, provider ORDER BY seq)),
runs AS (
    SELECT *, count(*) FILTER (new_label) OVER w AS episode, count(*) FILTER (new_verdict) OVER w AS alarm,
           if(process + predicted = 2, seq, NULL) AS hit
    FROM starts WINDOW w AS (PARTITION BY model_name, provider ORDER BY seq))"""

FALSE_ALARMS = f"""WITH {_RUNS_CTE},
alarms AS (
    SELECT model_name, provider, predicted = 1 AS is_alarm, is_alarm AND count(hit) = 0 AS is_false, count(*) AS n,
           (epoch_us(max(datetime)) - epoch_us(min(datetime))) / 1e6 AS seconds
    FROM runs GROUP BY model_name, provider, alarm, predicted)
SELECT model_name, provider, count(*) FILTER (is_alarm) AS n_alarms, count(*) FILTER (is_false) AS n_false_alarms,
       coalesce(sum(n) FILTER (is_false), 0)::BIGINT AS n_false_rows,
       coalesce(sum(seconds) FILTER (is_false), 0) AS false_seconds,
       max(seconds) FILTER (is_false) AS longest_false_seconds,
       if(n_alarms = 0, 0, (n_alarms - n_false_alarms) / n_alarms) AS event_precision
FROM alarms GROUP BY model_name, provider"""

ERROR_CAUSES = f"""WITH {_RUNS_CTE},
explained AS (
    SELECT *, if(process = 1, episode, alarm) AS run, CASE
        WHEN process = 1 AND count(hit) OVER e = 0 THEN 'missed'
        WHEN process = 1 AND seq < min(hit) OVER e THEN 'late_start'
        WHEN process = 1 AND seq > max(hit) OVER e THEN 'early_end'
        WHEN process = 1 THEN 'dropout'
        WHEN count(hit) OVER a = 0 THEN 'spurious'
        WHEN seq < min(hit) OVER a THEN 'early_start'
        WHEN seq > max(hit) OVER a THEN 'late_end'
        ELSE 'bridge' END AS cause
    FROM runs WINDOW e AS (PARTITION BY model_name, provider, episode), a AS (PARTITION BY model_name, provider, alarm))
SELECT model_name, provider, cause, count(*) AS n_rows, count(DISTINCT run) AS n_runs,
       avg(probability) AS mean_probability, count(*) / sum(count(*)) OVER (PARTITION BY model_name, provider) AS share
FROM explained WHERE process != predicted GROUP BY model_name, provider, cause"""
