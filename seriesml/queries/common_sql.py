"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from seriesml.schema import MAIN_SIGNALS, REQUIRED_FIELDS, SIGNALS

AGGREGATES = {"mean": "avg", "std": "stddev_samp", "min": "min", "max": "max"}


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template with each name substituted for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in names)


SIGNAL_LIST = ", ".join(SIGNALS)
FINITE_SIGNAL_EXPRS = render_each(
    "CASE WHEN isfinite({0}) THEN {0} END AS {0}", SIGNALS
)

CLEAN_CTE = f"clean AS (SELECT * REPLACE ({FINITE_SIGNAL_EXPRS}) FROM readings)"
VALID_READINGS_CTE = f"{CLEAN_CTE}, placed AS (SELECT * FROM clean WHERE provider IS NOT NULL AND datetime IS NOT NULL)"
ACCEPTED_CTE = f"""accepted AS (
    SELECT * REPLACE ({FINITE_SIGNAL_EXPRS}) FROM live_readings WHERE {render_each("{0} IS NOT NULL", REQUIRED_FIELDS, " AND ")})"""
SERIES_WINDOW = "WINDOW w AS (PARTITION BY provider ORDER BY datetime, row_id)"


def time_split_cte(test_fifths: int) -> str:
    """Build the CTEs ``marked`` (valid readings with a zero-based ``seq`` and ``split``), ``train`` and ``test``."""
    return f"""{VALID_READINGS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY datetime, row_id) - 1 AS seq, count(*) OVER () AS n FROM placed),
marked AS (
    SELECT * EXCLUDE (n), CASE WHEN seq < n - {test_fifths} * n // 5 THEN 'train' ELSE 'test' END AS split
    FROM numbered),
train AS (SELECT * FROM marked WHERE split = 'train'),
test AS (SELECT * FROM marked WHERE split = 'test')"""


SPLIT_CTE = time_split_cte(test_fifths=1)
HISTORY_CTE = f"""{SPLIT_CTE},
history AS (
    SELECT * FROM train
    QUALIFY row_number() OVER (PARTITION BY provider ORDER BY datetime DESC, row_id DESC) <= 1000)"""
FOLDS_CTE = """folds AS (
    SELECT fold::INT AS fold, m - (5 - fold) * (m // 6) AS n_fit, m // 6 AS n_validate
    FROM (SELECT unnest(range(5)) AS fold, count(*) AS m FROM train))"""


def gaps_cte(table: str) -> str:
    """Build the per-provider CTEs ``gaps`` (microseconds between readings) and ``modes`` (modal gap in seconds)."""
    return f"""gaps AS (
    SELECT *, lag(datetime) OVER w AS gap_start, epoch_us(datetime) - epoch_us(lag(datetime) OVER w) AS gap
    FROM {table} {SERIES_WINDOW}),
modes AS (
    SELECT provider, first(gap ORDER BY n DESC, gap) / 1e6 AS modal_gap
    FROM (SELECT provider, gap, count(gap) AS n FROM gaps GROUP BY ALL) GROUP BY provider)"""


def window_sizes_sql(gap: str) -> str:
    sizes = render_each(
        f"10 * round_even({gap} * {{0}} / 10, 0)::BIGINT", ("1", "1.5", "2")
    )
    return f"list_sort(list_distinct(list_filter([{sizes}], lambda k: k > 0)))"


def unpivot_sql(
    table: str, columns: Sequence[str], name_column: str, id_columns: str = ""
) -> str:
    """Build a subquery that unpivots ``columns``, with their names in ``name_column`` and their values in ``x``."""
    selects = render_each(
        f"SELECT '{{0}}' AS {name_column}, {{0}}::DOUBLE AS x, {id_columns} FROM {table}",
        columns,
        " UNION ALL ",
    )
    return f"({selects})"


def rolling_statistic_sql(signal: str, statistic: str, size: int | str) -> str:
    """Build a rolling statistic over the last ``size`` rows of window ``w``.

    The result is null unless the frame contains ``size`` non-null values.
    """
    frame = f"OVER (w ROWS {size} - 1 PRECEDING)"
    expr = f"{AGGREGATES[statistic]}({signal}) {frame}"
    # Special-case constant windows: summation adds floating-point error to mean and std, which scaling would amplify.
    constant_window_exprs = {"mean": f"min({signal}) {frame}", "std": f"0 * {expr}"}
    if statistic in constant_window_exprs:
        expr = f"if(min({signal}) {frame} = max({signal}) {frame}, {constant_window_exprs[statistic]}, {expr})"
    return f"CASE WHEN count({signal}) {frame} = {size} THEN {expr} END"


def rolling_columns_sql(
    signals: Sequence[str] = MAIN_SIGNALS,
    sizes: Sequence[int] = (60, 90, 120),
    statistics: Iterable[str] = AGGREGATES,
) -> str:
    return ", ".join(
        f"{rolling_statistic_sql(signal, statistic, size)} AS {signal}_rolling_{statistic}_{size}"
        for signal in signals
        for size in sizes
        for statistic in statistics
    )


def difference_columns_sql(signals: Sequence[str] = MAIN_SIGNALS) -> str:
    return ", ".join(
        render_each(f"{{0}} - lag({{0}}, {lag}) OVER w AS {{0}}_diff_{lag}", signals)
        for lag in (1, 2)
    )


QUARTILE_EXPRS = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
PEARSON_EXPR = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def box_stats_sql(table: str, keys: str) -> str:
    """Build a query for the box-plot statistics of ``x``, grouped by ``keys``."""
    within_fences = (
        "x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9"
    )
    return f"""
SELECT {keys}, count(*) AS n, q1, median, q3, min(x) FILTER ({within_fences}) AS whisker_low,
       max(x) FILTER ({within_fences}) AS whisker_high, count(*) FILTER (NOT {within_fences}) AS n_outliers
FROM {table} JOIN (SELECT {keys}, {QUARTILE_EXPRS} FROM {table} GROUP BY ALL) USING ({keys})
WHERE x IS NOT NULL GROUP BY {keys}, q1, median, q3"""


def safe_divide_sql(numerator: str, denominator: str, default: int = 0) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), {default})"


def class_metrics_sql(
    tp: str = "tp", fp: str = "fp", fn: str = "fn", suffix: str = ""
) -> str:
    return (
        f'{safe_divide_sql(tp, f"{tp} + {fp}")} AS "precision{suffix}", '
        f"{safe_divide_sql(tp, f'{tp} + {fn}')} AS recall{suffix}, "
        f"{safe_divide_sql(f'2 * {tp}', f'2 * {tp} + {fp} + {fn}')} AS f1{suffix}"
    )


CONFUSION_COUNT_EXPRS = """
    count(*) FILTER (process = 0 AND predicted = 0) AS tn, count(*) FILTER (process = 0 AND predicted = 1) AS fp,
    count(*) FILTER (process = 1 AND predicted = 0) AS fn, count(*) FILTER (process = 1 AND predicted = 1) AS tp"""
# isfinite is needed because DuckDB optimizes away range checks implied by Parquet statistics, which ignore NaN.
IS_VALID_PROBABILITY = "isfinite(probability) AND probability BETWEEN 0 AND 1"
SCORED_CTE = f"""scored AS (
    SELECT *, (probability >= 0.5)::INT AS predicted FROM score_log
    WHERE process IN (0, 1) AND {IS_VALID_PROBABILITY})"""
