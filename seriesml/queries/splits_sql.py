"""DuckDB SQL equivalents of the train/test split queries."""

from seriesml.queries.common_sql import FOLDS_CTE, SPLIT_CTE, unpivot_sql
from seriesml.schema import MAIN_SIGNALS

SPLIT_SIDES = f"WITH {SPLIT_CTE} SELECT row_id, seq, split FROM marked"

SPLIT_SUMMARY = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS n_rows, count(DISTINCT provider) AS n_providers, min(datetime) AS first_time,
       max(datetime) AS last_time, count(*) FILTER (provider NOT IN (SELECT provider FROM train)) AS n_unseen
FROM marked GROUP BY split"""

CLASS_SHARES = f"""WITH {SPLIT_CTE}
SELECT split, process, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT split, process FROM marked UNION ALL SELECT 'all', process FROM marked)
WHERE process IS NOT NULL GROUP BY split, process"""

FOLD_BOUNDS = f"""WITH {SPLIT_CTE}, {FOLDS_CTE}
SELECT fold, CASE WHEN seq < n_fit THEN 'fit' ELSE 'validate' END AS role, count(*) AS n_rows,
       count(*) FILTER (process = 1) AS n_positive, arg_min(row_id, seq) AS first_row_id, min(datetime) AS first_time,
       arg_max(row_id, seq) AS last_row_id, max(datetime) AS last_time
FROM train JOIN folds ON seq < n_fit + n_validate GROUP BY ALL"""

SIGNAL_DRIFT = f"""WITH {SPLIT_CTE},
points AS (FROM {unpivot_sql("marked", MAIN_SIGNALS, "signal", "provider, split")} WHERE x IS NOT NULL),
baseline AS (
    SELECT provider, signal, count(*) AS n_train, avg(x) AS train_mean, stddev_pop(x) AS train_std, min(x) AS low,
           max(x) AS high
    FROM points WHERE split = 'train' GROUP BY ALL)
SELECT provider, signal, n_train, count(*) AS n_test, train_mean, avg(x) AS test_mean, train_std,
       CASE WHEN low < high THEN (avg(x) - train_mean) / train_std END AS shift,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM points JOIN baseline USING (provider, signal) WHERE split = 'test'
GROUP BY provider, signal, n_train, train_mean, train_std, low, high"""
