"""DuckDB reference SQL for the history queries."""

from seriesml.queries.common_sql import (
    ACCEPTED_CTE,
    HISTORY_CTE,
    VALID_READINGS_CTE,
    SIGNAL_LIST,
)

LATEST_READINGS = f"""WITH {VALID_READINGS_CTE}
SELECT row_id, provider, row_number() OVER (PARTITION BY provider ORDER BY datetime DESC, row_id DESC)::INT AS recency,
       datetime, {SIGNAL_LIST}, process
FROM placed QUALIFY recency <= 80"""

STARTING_HISTORY = (
    f"WITH {HISTORY_CTE} SELECT row_id, provider, datetime, {SIGNAL_LIST} FROM history"
)

LIVE_ROWS = f"SELECT 'live' AS source, arrival_id AS source_id, provider, datetime, {SIGNAL_LIST} FROM accepted"
HISTORY_AND_ARRIVALS_CTE = f"""{HISTORY_CTE}, {ACCEPTED_CTE},
seen AS ({LIVE_ROWS} UNION ALL SELECT 'archive', row_id, provider, datetime, {SIGNAL_LIST} FROM history)"""

BACKLOG_BEHIND_HISTORY = f"""WITH {HISTORY_AND_ARRIVALS_CTE}
SELECT source = 'archive' AS is_history, source_id, provider,
       row_number() OVER (PARTITION BY provider ORDER BY source, datetime, source_id) AS seq, datetime, {SIGNAL_LIST}
FROM seen"""

MERGED_HISTORY = f"""WITH {HISTORY_AND_ARRIVALS_CTE}
SELECT * EXCLUDE (is_last)
FROM (SELECT *, source = 'live' AND source_id = max(source_id) FILTER (source = 'live') OVER (PARTITION BY provider)
                AS is_last
      FROM seen)
QUALIFY row_number() OVER (PARTITION BY provider ORDER BY is_last DESC, datetime DESC, source DESC, source_id DESC)
        <= 1000"""
