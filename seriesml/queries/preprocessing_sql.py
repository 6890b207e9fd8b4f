"""DuckDB SQL equivalents of the preprocessing queries."""

from seriesml.functions.rolling import INEXACT_FEATURE_PATTERN, ROUNDING_TOLERANCE
from seriesml.operators.features import FeatureSpec
from seriesml.queries.common_sql import (
    FOLDS_CTE,
    SPLIT_CTE,
    box_stats_sql,
    difference_columns_sql,
    render_each,
    unpivot_sql,
    rolling_columns_sql,
    time_split_cte,
)
from seriesml.queries.features import STANDARD_FEATURES
from seriesml.queries.features_sql import (
    INFERRED_PLANS_CTE,
    TRAINING_FEATURES_CTE,
    rolling_by_size_sql,
)
from seriesml.schema import SIGNALS

_OVER_TRAIN_ROWS = "FILTER (split = 'train') OVER ()"
_STANDARDIZE_TEMPLATE = f"""(filled_{{0}} - avg(filled_{{0}}) {_OVER_TRAIN_ROWS})
    / if(low_{{0}} = high_{{0}}, 1, stddev_pop(filled_{{0}}) {_OVER_TRAIN_ROWS}) AS {{0}}"""


def _impute_sql(table: str, columns: tuple[str, ...]) -> str:
    return f"""(
    SELECT *, {render_each(f"coalesce({{0}}, avg({{0}}) {_OVER_TRAIN_ROWS}) AS filled_{{0}}", columns)},
           {render_each(f"({{0}} IS NULL AND count({{0}}) {_OVER_TRAIN_ROWS} > 0)::INT", columns, " + ")} AS n_filled,
           {render_each(f"min({{0}}) {_OVER_TRAIN_ROWS} AS low_{{0}}, max({{0}}) {_OVER_TRAIN_ROWS} AS high_{{0}}", columns)}
    FROM {table})"""


def _preprocess_signals_sql(template: str, extra_columns_sql: str = "") -> str:
    return f"WITH {SPLIT_CTE} SELECT row_id, split, {render_each(template, SIGNALS)}{extra_columns_sql} FROM {_impute_sql('marked', SIGNALS)}"


FILLED_SIGNALS = _preprocess_signals_sql(
    "CASE WHEN low_{0} IS NOT NULL THEN filled_{0} END AS {0}", ", n_filled"
)
MINMAX_SCALED_SIGNALS = _preprocess_signals_sql(
    "(filled_{0} - low_{0}) / if(low_{0} = high_{0}, 1, high_{0} - low_{0}) AS {0}"
)
STANDARDIZED_SIGNALS = _preprocess_signals_sql(_STANDARDIZE_TEMPLATE)

STANDARDIZED_TEST_FEATURES = f"""WITH {SPLIT_CTE},
derived AS (
    SELECT *, {rolling_columns_sql()}, {difference_columns_sql()} FROM marked
    WINDOW w AS (PARTITION BY split, provider ORDER BY datetime, row_id))
SELECT row_id, process, {render_each(_STANDARDIZE_TEMPLATE, STANDARD_FEATURES)}
FROM {_impute_sql("derived", STANDARD_FEATURES)} QUALIFY split = 'test'"""

CLASS_WEIGHTS = f"""WITH {SPLIT_CTE}
SELECT row_id, process,
       count(*) OVER () / (count(DISTINCT process) OVER () * count(*) OVER (PARTITION BY process)) AS weight
FROM train WHERE process IN (0, 1)"""

STATISTICS_PER_FOLD = f"""WITH {SPLIT_CTE}, {FOLDS_CTE}, {TRAINING_FEATURES_CTE}
SELECT fold, feature, count(x) AS n_present, avg(x) AS mean, min(x) AS min, max(x) AS max
FROM cells JOIN folds ON seq < n_fit GROUP BY ALL"""

_SCALER_STATS_SQL = (
    "SELECT feature, avg(x) AS fill, min(x) AS low, max(x) AS high FROM cells"
)
_TOLERANCE_EXPR = (
    f"if(regexp_matches(feature, '{INEXACT_FEATURE_PATTERN}'), {ROUNDING_TOLERANCE}, 0)"
)
_SCALE_RANGE_EXPR = f"if(high - low <= {_TOLERANCE_EXPR} * abs(high), 1, high - low)"
_MINMAX_SCALE_EXPR = f"(coalesce(x, fill) - low) / {_SCALE_RANGE_EXPR}"

SCALED_FEATURE_BOXES = f"""WITH {time_split_cte(test_fifths=2)}, {TRAINING_FEATURES_CTE},
scaled AS MATERIALIZED (SELECT feature, {_MINMAX_SCALE_EXPR} AS x FROM cells JOIN ({_SCALER_STATS_SQL} GROUP BY ALL) USING (feature))
{box_stats_sql("scaled", "feature")}"""

PREPARED_FEATURE_SUMMARY = f"""WITH {time_split_cte(test_fifths=2)}, {INFERRED_PLANS_CTE},
known AS MATERIALIZED (
    SELECT *, {difference_columns_sql()} FROM marked SEMI JOIN train USING (provider)
    WINDOW w AS (PARTITION BY split, provider ORDER BY datetime, row_id)),
rolled AS MATERIALIZED ({rolling_by_size_sql("known", keep="split", series="split, provider")}),
cells AS MATERIALIZED (
    FROM (FROM {unpivot_sql("known", (*SIGNALS, "provider", *FeatureSpec().differences), "feature", "split")}
          UNION ALL SELECT name || '_' || window_size, x, split
          FROM {unpivot_sql("rolled", FeatureSpec().rolling_of_any_size, "name", "split, window_size")})
    WHERE x IS NOT NULL),
sizes AS (SELECT split, count(*) AS n_rows FROM known GROUP BY split),
fitted AS (SELECT *, unnest(['train', 'test']) AS split FROM ({_SCALER_STATS_SQL} WHERE split = 'train' GROUP BY ALL)),
totals AS (
    SELECT split, feature, n_rows, n_rows - count(x) AS n_filled, fill, low, {_SCALE_RANGE_EXPR} AS unit,
           coalesce(sum(x), 0) AS total, min(x) AS smallest, max(x) AS largest
    FROM fitted JOIN sizes USING (split) LEFT JOIN cells USING (split, feature)
    GROUP BY split, feature, n_rows, fill, low, high)
SELECT split, feature, n_rows, n_filled, ((total + n_filled * fill) / n_rows - low) / unit AS mean,
       (least(smallest, if(n_filled > 0, fill, NULL)) - low) / unit AS min,
       (greatest(largest, if(n_filled > 0, fill, NULL)) - low) / unit AS max
FROM totals"""
