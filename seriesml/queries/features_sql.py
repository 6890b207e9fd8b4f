"""DuckDB reference SQL for the feature queries."""

from seriesml.queries.common_sql import (
    ACCEPTED_CTE,
    AGGREGATES,
    PEARSON_EXPR,
    VALID_READINGS_CTE,
    SERIES_WINDOW,
    SIGNAL_LIST,
    SPLIT_CTE,
    difference_columns_sql,
    gaps_cte,
    unpivot_sql,
    rolling_columns_sql,
    window_sizes_sql,
    rolling_statistic_sql,
)
from seriesml.queries.features import STANDARD_FEATURES
from seriesml.queries.sampling_sql import CONFIGURED_PLANS_CTE
from seriesml.schema import MAIN_SIGNALS


def _per_reading_sql(columns: str) -> str:
    return f"WITH {VALID_READINGS_CTE} SELECT row_id, {columns} FROM placed {SERIES_WINDOW}"


ALL_FEATURES = _per_reading_sql(
    f"datetime, process, {SIGNAL_LIST}, provider, {rolling_columns_sql()}, {difference_columns_sql()}"
)
ROLLING_MEAN_STD = _per_reading_sql(
    f"provider, {rolling_columns_sql(statistics=('mean', 'std'))}"
)
ROLLING_MIN_MAX = _per_reading_sql(
    f"provider, {rolling_columns_sql(statistics=('min', 'max'))}"
)
DIFFERENCES = _per_reading_sql(f"provider, {difference_columns_sql()}")


def rolling_by_size_sql(
    table: str, keep: str = "row_id", series: str = "provider"
) -> str:
    """Build a query for rolling statistics over ``table``, using each provider's window sizes from ``plans``."""
    columns = ", ".join(
        f"{rolling_statistic_sql(signal, statistic, 'window_size')} AS {signal}_rolling_{statistic}"
        for signal in MAIN_SIGNALS
        for statistic in AGGREGATES
    )
    return f"""
SELECT {keep}, window_size, provider, {columns}
FROM {table} JOIN (SELECT provider, unnest(windows) AS window_size FROM plans) USING (provider)
WINDOW w AS (PARTITION BY {series}, window_size ORDER BY datetime, row_id)"""


INFERRED_PLANS_CTE = f"{gaps_cte('train')}, plans AS (SELECT provider, {window_sizes_sql('modal_gap')} AS windows FROM modes)"
ROLLING_BY_CONFIGURED_SIZE = (
    f"WITH {VALID_READINGS_CTE}, {CONFIGURED_PLANS_CTE} {rolling_by_size_sql('placed')}"
)
ROLLING_BY_LEARNT_SIZE = (
    f"WITH {SPLIT_CTE}, {INFERRED_PLANS_CTE} {rolling_by_size_sql('test')}"
)


def _event_features_sql(series: str, sizes: tuple[int, ...]) -> str:
    return f"""
SELECT event_id, {series}, ts, value, {rolling_columns_sql(["value"], sizes)}, {difference_columns_sql(["value"])}
FROM (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value), row_number() OVER () AS copy FROM events)
WHERE {series} IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY {series} ORDER BY ts, event_id, value NULLS FIRST, copy)"""


FEATURES_PER_USER = _event_features_sql("user_id", (2, 3))
FEATURES_PER_EVENT_TYPE = _event_features_sql("event_type", (60, 90, 120))

TRAINING_FEATURES_CTE = f"""derived AS MATERIALIZED (
    SELECT *, {rolling_columns_sql()}, {difference_columns_sql()} FROM train {SERIES_WINDOW}),
cells AS (FROM {unpivot_sql("derived", STANDARD_FEATURES, "feature", "seq, process")})"""

LABEL_CORRELATIONS = f"""WITH {SPLIT_CTE}, {TRAINING_FEATURES_CTE},
pairs AS (
    SELECT feature, CASE WHEN process IN (0, 1) THEN cells.x END AS x,
           CASE WHEN process IN (0, 1) AND cells.x IS NOT NULL THEN process END AS y
    FROM cells)
SELECT feature, count(x) AS n_pairs, {PEARSON_EXPR} AS r FROM pairs GROUP BY feature"""

ONLINE_AND_BATCH_FEATURES = f"""WITH {ACCEPTED_CTE},
sequences AS (
    SELECT *, [value] || list_transform(
        coalesce(max({{'t': datetime, 'id': arrival_id, 'x': value}}, 59) OVER earlier, []), lambda r: r.x) AS newest
    FROM accepted
    WINDOW earlier AS (PARTITION BY provider ORDER BY arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT arrival_id, provider, value - lag(value) OVER w AS batch_diff_1, value - newest[2] AS online_diff_1,
       {rolling_statistic_sql("value", "mean", 60)} AS batch_mean_60,
       CASE WHEN list_count(newest) = 60 THEN list_avg(newest) END AS online_mean_60
FROM sequences WINDOW w AS (PARTITION BY provider ORDER BY datetime, arrival_id)"""
