"""DuckDB SQL equivalents of the profiling queries."""

from seriesml.queries.common_sql import (
    CLEAN_CTE,
    PEARSON_EXPR,
    VALID_READINGS_CTE,
    QUARTILE_EXPRS,
    SERIES_WINDOW,
    box_stats_sql,
    render_each,
    gaps_cte,
    unpivot_sql,
)
from seriesml.schema import MAIN_SIGNALS, SIGNALS

_MEANS_BY_LABEL_TEMPLATE = "avg({0}) FILTER (process = 1) AS {0}_active, avg({0}) FILTER (process = 0) AS {0}_inactive"
PROVIDER_OVERVIEW = f"""WITH {VALID_READINGS_CTE}, {gaps_cte("placed")}
SELECT provider, count(*) AS n_rows, count(*) FILTER (process = 1) AS n_active,
       count(*) FILTER (process = 0) AS n_inactive, min(datetime) AS first_time, max(datetime) AS last_time, modal_gap,
       {render_each(_MEANS_BY_LABEL_TEMPLATE, MAIN_SIGNALS)}
FROM clean LEFT JOIN modes USING (provider) WHERE provider IS NOT NULL GROUP BY ALL"""

FIRST_READINGS = "SELECT * FROM readings ORDER BY row_id LIMIT 5"

_COLUMNS = (*SIGNALS, "process", "datetime", "provider")
_COLUMN_VALUES_CTE = f"""numbers AS (SELECT * REPLACE (epoch_us(datetime) / 1e6 AS datetime) FROM readings),
cells AS (FROM {unpivot_sql("numbers", _COLUMNS, "column_name")})"""

COLUMN_PROFILE = f"""WITH {_COLUMN_VALUES_CTE}
SELECT column_name,
       CASE column_name WHEN 'process' THEN 'int' WHEN 'datetime' THEN 'timestamp_ntz' WHEN 'provider' THEN 'bigint'
            ELSE 'double' END AS data_type,
       count(*) AS n_rows, count(*) FILTER (NOT isnan(x)) AS n_present, count(*) - count(x) AS n_null,
       count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite
FROM cells GROUP BY column_name"""

COLUMN_STATISTICS = f"""WITH {_COLUMN_VALUES_CTE}
SELECT column_name, count(x) AS n, avg(x) AS mean, CASE WHEN column_name != 'datetime' THEN stddev_samp(x) END AS std,
       min(x) AS min, {QUARTILE_EXPRS}, max(x) AS max
FROM (SELECT column_name, CASE WHEN isfinite(x) THEN x END AS x FROM cells) GROUP BY column_name"""

CORRELATIONS = f"WITH {CLEAN_CTE} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS n_pairs, {PEARSON_EXPR} AS r
    FROM (SELECT {a} AS x, {b} AS y FROM clean) WHERE x IS NOT NULL AND y IS NOT NULL"""
    for a in (*SIGNALS, "process")
    for b in (*SIGNALS, "process")
)

_SIGNAL_VALUES_CTE = f"""{CLEAN_CTE},
points AS (FROM {unpivot_sql("clean", MAIN_SIGNALS, "signal", "provider, process")}
           WHERE x IS NOT NULL AND process IN (0, 1))"""

HISTOGRAMS = f"""WITH {_SIGNAL_VALUES_CTE},
ranged AS (SELECT *, min(x) OVER (PARTITION BY signal) AS lo, max(x) OVER (PARTITION BY signal) AS hi FROM points),
binned AS (
    SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(floor((x - lo) / (hi - lo) * 50), 49)::INT END AS bin FROM ranged)
SELECT signal, process, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
       count(*) AS n
FROM binned GROUP BY ALL"""

BOXES_BY_PROVIDER = (
    f"WITH {_SIGNAL_VALUES_CTE} {box_stats_sql('points', 'signal, provider, process')}"
)
BOXES_BY_CLASS = (
    f"WITH {_SIGNAL_VALUES_CTE} {box_stats_sql('points', 'signal, process')}"
)

TRACES = f"""WITH {VALID_READINGS_CTE}
SELECT provider, process, row_number() OVER (PARTITION BY provider, process ORDER BY datetime, row_id) AS point_no,
       row_id, datetime, {", ".join(MAIN_SIGNALS)}
FROM placed WHERE process IN (0, 1)"""

HOURLY_TRACES = f"""WITH {VALID_READINGS_CTE}
SELECT provider, process, date_trunc('hour', datetime) AS hour_start, count(*) AS n_rows,
       {render_each("min({0}) AS {0}_min, avg({0}) AS {0}_mean, max({0}) AS {0}_max", MAIN_SIGNALS)}
FROM placed WHERE process IN (0, 1) GROUP BY ALL"""

QUALITY_AUDIT = f"""WITH {CLEAN_CTE}
SELECT provider, count(*) AS n_rows, count(*) FILTER (datetime IS NULL) AS n_no_time,
       count(*) FILTER (process IS NULL OR process NOT IN (0, 1)) AS n_unlabelled,
       count(*) FILTER ({render_each("{0} IS NULL", SIGNALS, " OR ")}) AS n_bad_signal,
       count(datetime) - count(DISTINCT datetime) AS n_repeated_time, count(*) FILTER (datetime < latest) AS n_late
FROM (SELECT *, max(datetime) OVER (PARTITION BY provider ORDER BY row_id) AS latest FROM clean)
WHERE provider IS NOT NULL GROUP BY provider"""

PROCESS_EPISODES = f"""WITH {VALID_READINGS_CTE},
starts AS (
    SELECT *, process = 1 AND lag(process, 1, 0) OVER w = 0 AS starts FROM placed WHERE process IN (0, 1)
    {SERIES_WINDOW}),
runs AS (SELECT *, count(*) FILTER (starts) OVER w AS episode_no FROM starts {SERIES_WINDOW})
SELECT provider, episode_no, min(datetime) AS start_time, max(datetime) AS end_time, count(*) AS n_rows,
       avg(value) AS mean_value, max(level) AS max_level, count(*) FILTER (start_value = 1) > 0 AS has_start
FROM runs WHERE process = 1 GROUP BY ALL"""
