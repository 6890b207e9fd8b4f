"""DuckDB SQL equivalents of the sampling queries."""

from seriesml.queries.common_sql import (
    VALID_READINGS_CTE,
    QUARTILE_EXPRS,
    gaps_cte,
    window_sizes_sql,
)

_GAPS_CTE = f"{VALID_READINGS_CTE}, {gaps_cte('placed')}"

GAPS = f"WITH {_GAPS_CTE} SELECT row_id, provider, datetime, gap / 1e6 AS gap_seconds FROM gaps"

GAP_PROFILE = f"""WITH {_GAPS_CTE}
SELECT provider, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, {QUARTILE_EXPRS}, max(x) AS max,
       modal_gap
FROM (SELECT provider, gap / 1e6 AS x FROM gaps) JOIN modes USING (provider) GROUP BY ALL"""

AUTOMATIC_WINDOWS = f"""
SELECT provider, modal_gap, {window_sizes_sql("modal_gap")} AS windows, median AS median_gap,
       {window_sizes_sql("median")} AS median_windows
FROM ({GAP_PROFILE})"""

OUTAGES = f"""WITH {_GAPS_CTE},
usual AS (
    SELECT provider, first(gap ORDER BY n DESC, gap) AS usual
    FROM (SELECT provider, gap, count(*) AS n FROM gaps WHERE gap > 0 GROUP BY ALL) GROUP BY provider)
SELECT row_id, provider, gap_start, datetime AS gap_end, gap / 1e6 AS gap_seconds, usual / 1e6 AS usual_gap,
       gap // usual - 1 AS n_missed
FROM gaps JOIN usual USING (provider) WHERE gap > 2 * usual"""

CONFIGURED_PLANS_CTE = """plans AS (
    SELECT provider, list_sort(list_distinct(list_filter(coalesce(windows, []), lambda k: k >= 1))) AS windows
    FROM window_plans)"""

PLANNED_WINDOWS = f"""WITH {CONFIGURED_PLANS_CTE}
SELECT row_id, readings.provider, plans.provider IS NOT NULL AS has_plan, windows
FROM readings LEFT JOIN plans ON readings.provider = plans.provider WHERE readings.provider IS NOT NULL"""
