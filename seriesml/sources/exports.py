"""Ingest CSV exports of labelled readings whose headers may differ between files.

Spark's CSV reader applies one column order to all files, so exports are read as text lines with ``file_name``,
``line_text`` and a ``line_id`` that increases within each file. Fields are never quoted, and the first one is the row
index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.functions.columns import with_pushdown_barrier
from seriesml.functions.parsing import (
    ASCII_WHITESPACE,
    is_null_string,
    parse_decimal,
    parse_integer,
    parse_label,
    parse_timestamp,
)
from seriesml.operators.lookup import Lookup
from seriesml.schema import READINGS_SCHEMA, REQUIRED_FIELDS, PANDAS_INDEX_COLUMN
from seriesml.storage import cached, materialize, write_table

_NON_NULLABLE_COLUMNS = ("row_id", "datetime", "provider")
_PARSERS = {
    "bigint": parse_integer,
    "double": parse_decimal,
    "int": parse_label,
    "timestamp_ntz": parse_timestamp,
}


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of the CSV files at ``path``, which may be a file, folder or glob pattern."""
    # Generated ids are ordered only within a file split, so the split offset comes first.
    # Materializing keeps the ids stable across actions.
    line_id = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("number")
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(path, lineSep="\n").select(
        line_id.alias("line_id"),
        "_metadata.file_path",
        file_name.alias("file_name"),
        F.col("value").alias("line_text"),
    )
    return materialize(lines)


def _file_keys(lines: DataFrame) -> list[str]:
    """Return the columns that identify a file. Names can repeat across folders, so include the path if available."""
    return [name for name in ("file_path", "file_name") if name in lines.columns]


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header line id, column count and the ``index`` of each known column (null if missing)."""
    fields = F.split(F.coalesce("header.line_text", F.lit("")), ",")
    known_columns = (*READINGS_SCHEMA.names[1:], PANDAS_INDEX_COLUMN)
    indexes = (
        F.nullifzero(F.array_position("names", name)).cast("int").alias(name)
        for name in known_columns
    )
    headers = (
        lines.groupBy(*_file_keys(lines))
        .agg(F.min(F.struct("line_id", "line_text")).alias("header"))
        .withColumn(
            "names", F.transform(F.slice(fields, 2, F.size(fields)), _trim_whitespace)
        )
        .select(
            *_file_keys(lines),
            F.col("header.line_id").alias("header_id"),
            (F.size("names") + 1).alias("n_columns"),
            F.struct(F.lit(0).alias("row_id"), *indexes).alias("index"),
        )
    )
    return materialize(headers)


def _split_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join non-blank data lines to their file's header metadata and split them into ``fields``."""
    non_blank_lines = lines.where(_trim_whitespace(F.col("line_text")) != "")
    return (
        Lookup(headers, _file_keys(lines))
        .join(non_blank_lines)
        .where(F.col("line_id") != F.col("header_id"))
        .select("*", with_pushdown_barrier(F.split("line_text", ",").alias("fields")))
    )


def _has_field_count_mismatch() -> Column:
    return F.size("fields") != F.col("n_columns")


def check_exports(lines: DataFrame) -> DataFrame:
    """Report each file's missing required columns and how many of its lines do not match the header's field count."""
    headers = _parse_headers(lines)
    keys = _file_keys(lines)
    index = F.col("index")
    line_counts = (
        _split_data_lines(lines, headers)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(_has_field_count_mismatch()).alias("n_ragged"),
        )
    )
    missing = F.array_compact(
        F.array(*(F.when(index[name].isNull(), name) for name in REQUIRED_FIELDS))
    )
    return headers.join(line_counts, keys, "left").select(
        "file_name",
        "n_columns",
        missing.alias("missing"),
        index["process"].isNotNull().alias("has_label"),
        index[PANDAS_INDEX_COLUMN].isNotNull().alias("has_stray_index"),
        F.zeroifnull("n_lines").alias("n_lines"),
        F.zeroifnull("n_ragged").alias("n_ragged"),
    )


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse each data line into ``READINGS_SCHEMA`` columns and add a rejection ``reason`` (null for valid lines)."""
    indexes = F.array(*(F.col("index")[name] for name in READINGS_SCHEMA.names))
    trimmed_fields = F.transform(
        indexes, lambda index: _trim_whitespace(F.get("fields", index))
    )
    raw_fields = F.transform(
        trimmed_fields, lambda field: F.when(~is_null_string(field), field)
    )
    raw_values = {
        name: F.col("texts")[i] for i, name in enumerate(READINGS_SCHEMA.names)
    }
    values = {
        field.name: _PARSERS[field.dataType.simpleString()](raw_values[field.name])
        for field in READINGS_SCHEMA
    }
    reason = F.when(F.col("is_ragged"), "wrong number of fields")
    for name in values:
        reason = reason.when(
            F.col(name).isNull() & raw_values[name].isNotNull(), f"invalid {name}"
        )
        if name in _NON_NULLABLE_COLUMNS:
            reason = reason.when(F.col(name).isNull(), f"missing {name}")
    source_columns = ("file_name", "line_id", "line_text")
    return (
        _split_data_lines(lines, _parse_headers(lines))
        .select(
            *source_columns,
            _has_field_count_mismatch().alias("is_ragged"),
            raw_fields.alias("texts"),
        )
        .select(
            "*",
            with_pushdown_barrier(
                *(value.alias(name) for name, value in values.items())
            ),
        )
        .select(*source_columns, *values, reason.alias("reason"))
    )


def ingest_exports(
    spark: SparkSession, source: DataFrame | str, output: str
) -> DataFrame:
    """Ingest exports from a path or a DataFrame of lines, and return the typed readings from the output table.

    Valid lines are written to ``output/readings`` and rejected lines to ``output/quarantine``. A rerun replaces both.
    """
    lines = (
        source if isinstance(source, DataFrame) else read_export_lines(spark, source)
    )
    is_valid = F.col("reason").isNull()
    with cached(
        parse_exports(lines).withColumn(
            "line_text", F.when(~is_valid, F.col("line_text"))
        )
    ) as parsed:
        write_table(
            parsed.where(~is_valid).drop(*READINGS_SCHEMA.names), f"{output}/quarantine"
        )
        return write_table(
            parsed.where(is_valid).select("file_name", *READINGS_SCHEMA.names),
            f"{output}/readings",
        )
