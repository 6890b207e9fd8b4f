"""DuckDB reference SQL for the ingestion queries."""

from seriesml.queries.common_sql import (
    VALID_READINGS_CTE,
    SERIES_WINDOW,
    SIGNAL_LIST,
    render_each,
)
from seriesml.schema import REQUIRED_FIELDS, SIGNALS

_PARSE_DECIMAL_TEMPLATE = r"""CASE WHEN regexp_full_match({0}_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
    AND isfinite(try_cast({0}_text AS DOUBLE)) THEN try_cast({0}_text AS DOUBLE) END AS {0}"""
_PARSE_INTEGER_TEMPLATE = r"CASE WHEN regexp_full_match({0}_text, '[+-]?\d+') THEN try_cast({0}_text AS BIGINT) END AS {0}"
_PARSE_TIMESTAMP_EXPR = r"""CASE WHEN regexp_full_match(datetime_text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
    THEN try_cast(datetime_text AS TIMESTAMP) END AS datetime"""
_TYPED_COLUMN_EXPRS = f"{render_each(_PARSE_DECIMAL_TEMPLATE, SIGNALS)}, {_PARSE_TIMESTAMP_EXPR}, {_PARSE_INTEGER_TEMPLATE.format('provider')}"

_EXPORTS_CTE = r"""split_lines AS (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY file_name) AS is_header,
           list_transform(string_split(coalesce(line_text, ''), ','),
                          lambda f: regexp_replace(f, '^[\s\v]+|[\s\v]+$', '', 'g')) AS fields
    FROM export_lines),
headers AS (SELECT file_name, fields[2:] AS names, len(fields)::INT AS n_columns FROM split_lines WHERE is_header),
lines AS (SELECT * FROM split_lines WHERE NOT is_header AND fields != [''])"""

EXPORT_CHECKS = f"""WITH {_EXPORTS_CTE}
SELECT file_name, n_columns, list_filter({list(REQUIRED_FIELDS)}, lambda f: NOT list_contains(names, f)) AS missing,
       list_contains(names, 'process') AS has_label, list_contains(names, 'Unnamed: 0') AS has_stray_index,
       count(line_id) AS n_lines, count(*) FILTER (len(fields) != n_columns) AS n_ragged
FROM headers LEFT JOIN lines USING (file_name) GROUP BY file_name, n_columns, names"""

_VALID_OR_NULL_TEMPLATE = "({0} IS NOT NULL OR coalesce(lower({0}_text), '') IN ('', 'nan', 'na', 'n/a', 'null'))"
INGESTED_READINGS = f"""WITH {_EXPORTS_CTE},
texts AS (
    SELECT file_name, fields[1] AS row_id_text,
           {render_each("fields[list_position(names, '{0}') + 1] AS {0}_text", (*REQUIRED_FIELDS, "process"))}
    FROM lines JOIN headers USING (file_name) WHERE len(fields) = n_columns),
typed AS (
    SELECT *, {_PARSE_INTEGER_TEMPLATE.format("row_id")}, {_TYPED_COLUMN_EXPRS}, CASE process_text WHEN '0' THEN 0 WHEN '1' THEN 1 END AS process
    FROM texts)
SELECT file_name, row_id, {SIGNAL_LIST}, process, datetime, provider FROM typed
WHERE row_id IS NOT NULL AND datetime IS NOT NULL AND provider IS NOT NULL
  AND {render_each(_VALID_OR_NULL_TEMPLATE, (*SIGNALS, "process"), " AND ")}"""

_FIRST_NULL_FIELD_EXPR = (
    "CASE " + render_each("WHEN {0} IS NULL THEN '{0}'", REQUIRED_FIELDS, " ") + " END"
)
INCOMPLETE_ARRIVALS = f"""
SELECT arrival_id, {_FIRST_NULL_FIELD_EXPR} AS first_missing, {render_each("({0} IS NULL)::INT", REQUIRED_FIELDS, " + ")} AS n_missing
FROM live_readings WHERE first_missing IS NOT NULL"""

# Reject unquoted NaN/Infinity and trailing commas explicitly: DuckDB parses them, but they are not valid JSON.
_REQUESTS_CTE = rf"""objects AS (
    SELECT request_id, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{')
        AND NOT regexp_matches(regexp_replace(body, '"(\\.|[^"\\])*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
        THEN body END AS object
    FROM score_requests),
texts AS (SELECT *, {render_each("(object ->> '{0}') AS {0}_given", REQUIRED_FIELDS)} FROM objects),
trimmed AS (
    SELECT *, datetime_given AS datetime_text, {render_each("trim({0}_given, ' ') AS {0}_text", (*SIGNALS, "provider"))}
    FROM texts),
typed AS (SELECT *, {_TYPED_COLUMN_EXPRS} FROM trimmed),
requests AS (
    SELECT *, CASE WHEN object IS NOT NULL THEN {_FIRST_NULL_FIELD_EXPR} END AS field,
           CASE WHEN object IS NULL THEN 'malformed'
                {render_each("WHEN {0}_given IS NULL THEN 'missing' WHEN {0} IS NULL THEN 'invalid'", REQUIRED_FIELDS, " ")}
                ELSE 'ok' END AS verdict
    FROM typed)"""

REQUEST_VERDICTS = (
    f"WITH {_REQUESTS_CTE} SELECT request_id, verdict, field FROM requests"
)
VALID_REQUESTS = f"""WITH {_REQUESTS_CTE}
SELECT request_id, {SIGNAL_LIST}, datetime, provider FROM requests WHERE verdict = 'ok'"""

NORMALIZED_READINGS = f"""WITH {VALID_READINGS_CTE}
SELECT row_id, provider, datetime, row_number() OVER w AS seq, {SIGNAL_LIST},
       CASE WHEN process IN (0, 1) THEN process END AS process
FROM placed {SERIES_WINDOW}"""
