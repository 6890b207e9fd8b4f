"""DuckDB SQL equivalents of the hyperparameter search reports."""

from seriesml.operators.search_results import PARAMETERS, SCORES, TIMES
from seriesml.queries.common_sql import (
    CONFUSION_COUNT_EXPRS,
    class_metrics_sql,
    render_each,
    safe_divide_sql,
)

_WEIGHTED_AVG_TEMPLATE = (
    safe_divide_sql("(tn + fp) * {0}_neg + (tp + fn) * {0}_pos", "tn + fp + fn + tp")
    + ' AS "{0}"'
)
_TRIALS_CTE = f"""counts AS (
    SELECT trial_id, candidate_id, fold, fit_seconds, score_seconds, {CONFUSION_COUNT_EXPRS}
    FROM search_trials LEFT JOIN trial_predictions USING (trial_id) GROUP BY ALL),
by_class AS (SELECT *, {class_metrics_sql(suffix="_pos")}, {class_metrics_sql("tn", "fn", "fp", "_neg")} FROM counts),
trials AS (SELECT *, {render_each(_WEIGHTED_AVG_TEMPLATE, ("precision", "recall", "f1"))} FROM by_class),
last_attempts AS (
    SELECT * FROM trials JOIN search_candidates USING (candidate_id)
    QUALIFY trial_id = max(trial_id) OVER (PARTITION BY candidate_id, fold))"""

TRIAL_SCORES = f"""WITH {_TRIALS_CTE}
SELECT trial_id, candidate_id, fold, tn, fp, fn, tp, {render_each('"{0}"', SCORES)} FROM trials"""

_MEASURE_TEMPLATE = """
SELECT candidate_id, '{0}' AS measure, search_name, if(isfinite("{0}"), "{0}", NULL) AS x FROM last_attempts"""
CANDIDATE_SUMMARY = f"""WITH {_TRIALS_CTE}
SELECT candidate_id, measure, search_name, count(x) AS n_folds, avg(x) AS mean, stddev_pop(x) AS std,
       CASE WHEN measure NOT IN {TIMES}
            THEN rank() OVER (PARTITION BY search_name, measure ORDER BY round(avg(x), 9) DESC)::INT END AS rank
FROM ({render_each(_MEASURE_TEMPLATE, (*SCORES, *TIMES), " UNION ALL ")}) GROUP BY candidate_id, measure, search_name"""

LEADERBOARD = f"""WITH {_TRIALS_CTE}
SELECT candidate_id, search_name,
       row_number() OVER (PARTITION BY search_name ORDER BY round(avg(f1_pos), 9) DESC, candidate_id)::INT AS place,
       {render_each("params.{0} AS {0}", PARAMETERS)}, count(*) AS n_folds, {render_each('avg("{0}") AS mean_{0}', SCORES)}
FROM last_attempts GROUP BY candidate_id, search_name, params"""

WINNERS = f"""
SELECT search_name, candidate_id, {", ".join(PARAMETERS)}, n_folds, mean_f1_pos FROM ({LEADERBOARD}) WHERE place = 1"""

UNFINISHED_FITS = """
WITH folds AS (SELECT DISTINCT search_name, fold FROM search_trials JOIN search_candidates USING (candidate_id))
SELECT candidate_id, fold, search_name, count(trial_id) AS n_attempts
FROM search_candidates JOIN folds USING (search_name) LEFT JOIN search_trials USING (candidate_id, fold)
GROUP BY candidate_id, fold, search_name
HAVING count(*) FILTER (trial_id IN (SELECT trial_id FROM trial_predictions WHERE predicted IN (0, 1))) = 0"""
