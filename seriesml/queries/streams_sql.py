"""DuckDB SQL that reproduces the final output of the streaming queries."""

from seriesml.operators.features import FeatureSpec
from seriesml.queries.common_sql import (
    ACCEPTED_CTE,
    AGGREGATES,
    CONFUSION_COUNT_EXPRS,
    SCORED_CTE,
    SIGNAL_LIST,
    SPLIT_CTE,
    class_metrics_sql,
    render_each,
)
from seriesml.queries.history_sql import HISTORY_AND_ARRIVALS_CTE, LIVE_ROWS
from seriesml.schema import MAIN_SIGNALS, SIGNALS

_ROLLING_EXPRS = ", ".join(
    f"CASE WHEN list_count({signal}_list[:{size}]) = {size} "
    f"THEN list_aggregate({signal}_list[:{size}], '{AGGREGATES[statistic]}') END AS {name}"
    for name, (signal, size, statistic) in FeatureSpec().rolling.items()
)
_DIFFERENCE_EXPRS = ", ".join(
    f"{signal} - {signal}_list[{lag + 1}] AS {name}"
    for name, (signal, lag) in FeatureSpec().differences.items()
)
_ONLINE_FEATURES_BODY = f"""earlier AS (
    SELECT *, coalesce(max(struct_pack(datetime, source, source_id, {", ".join(MAIN_SIGNALS)}), 119) OVER (
        PARTITION BY provider ORDER BY source, source_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), []) AS latest
    FROM seen),
newest_first AS (
    SELECT *, {render_each("[{0}] || list_transform(latest, lambda r: r.{0}) AS {0}_list", MAIN_SIGNALS)}
    FROM earlier WHERE source = 'live')
SELECT source_id AS arrival_id, provider, {_ROLLING_EXPRS}, {_DIFFERENCE_EXPRS} FROM newest_first"""

ONLINE_FEATURES = f"WITH {ACCEPTED_CTE}, seen AS ({LIVE_ROWS}), {_ONLINE_FEATURES_BODY}"
SEEDED_ONLINE_FEATURES = f"WITH {HISTORY_AND_ARRIVALS_CTE}, {_ONLINE_FEATURES_BODY}"

FINAL_SHORT_HISTORY = f"""WITH {ACCEPTED_CTE},
held AS (
    FROM (SELECT *, arrival_id = max(arrival_id) OVER (PARTITION BY provider) AS is_last FROM accepted)
    QUALIFY row_number() OVER (PARTITION BY provider ORDER BY is_last DESC, datetime DESC, arrival_id DESC) <= 80)
SELECT arrival_id, provider, row_number() OVER (PARTITION BY provider ORDER BY datetime, arrival_id)::INT AS seq,
       datetime, {SIGNAL_LIST}
FROM held"""

LATE_ARRIVALS = f"""WITH {ACCEPTED_CTE}
SELECT arrival_id, provider, datetime, predecessor.arrival_id AS predecessor_id,
       (epoch_us(predecessor.datetime) - epoch_us(datetime)) / 1e6 AS late_seconds,
       value - predecessor.value AS value_diff_1
FROM (SELECT *, max(struct_pack(datetime, arrival_id, value)) OVER (
          PARTITION BY provider ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS predecessor
      FROM accepted)
WHERE datetime < predecessor.datetime"""

_MINMAX_SCALE_TEMPLATE = """(SELECT (coalesce(accepted.{0}, mean_{0}) - low_{0}) / if(low_{0} = high_{0}, 1, high_{0} - low_{0})
    FROM fitted) AS {0}"""
_OUT_OF_RANGE_TEMPLATE = "(SELECT coalesce(accepted.{0} NOT BETWEEN low_{0} AND high_{0}, false)::INT FROM fitted)"
SCALED_ARRIVALS = f"""WITH {SPLIT_CTE}, {ACCEPTED_CTE},
fitted AS (SELECT {render_each("avg({0}) AS mean_{0}, min({0}) AS low_{0}, max({0}) AS high_{0}", SIGNALS)} FROM train)
SELECT arrival_id, provider, {render_each(_MINMAX_SCALE_TEMPLATE, SIGNALS)}, {render_each(_OUT_OF_RANGE_TEMPLATE, SIGNALS, " + ")} AS n_outside FROM accepted"""

DAILY_METRICS = f"""WITH {SCORED_CTE}
SELECT *, {class_metrics_sql()}
FROM (SELECT model_name, datetime::DATE AS day, {CONFUSION_COUNT_EXPRS} FROM scored WHERE datetime IS NOT NULL GROUP BY ALL)"""
