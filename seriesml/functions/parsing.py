"""Strict string parsers. Each returns null unless the input exactly matches the expected format.

Spark's casts alone are too lenient for validation: they accept ``1.5f``, ``inf``, bare dates and zoned timestamps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesml.functions.columns import finite_or_null, quoted

ASCII_WHITESPACE = " \t\n\r\f\v"
# Lowercase strings that represent a missing value in CSV files.
NULL_STRINGS = ("", "nan", "na", "n/a", "null")

_DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_INTEGER = r"\A[+-]?\d++\z"
_TIMESTAMP = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def is_null_string(text: Column) -> Column:
    return F.lower(text).isin(*NULL_STRINGS)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, with an optional exponent, as a double."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(_INTEGER), text.try_cast("long"))


def parse_label(text: Column) -> Column:
    return F.when(text == "0", 0).when(text == "1", 1)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` with no zone. Allows a ``T`` separator and up to six fractional digits."""
    return F.when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def parse_json_object(text: Column, fields: Sequence[str]) -> Column:
    """Parse top-level ``fields`` into a struct of strings, or null unless ``text`` is exactly one standard JSON object.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the text is parsed as the
    middle of a three-element array, between two sentinels holding its digest, which the text itself cannot contain.
    """
    digest = F.md5(text)
    sentinel = F.concat(F.lit('{"_guard": "'), digest, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"items": ['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )
    fields_ddl = ", ".join(f"{quoted(name)}: string" for name in (*fields, "_guard"))
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(document: Column) -> Column:
        items = document["items"]
        sentinels_match = (F.get(items, 0)["_guard"] == digest) & (
            F.get(items, 2)["_guard"] == digest
        )
        return F.when(document["corrupt"].isNull() & sentinels_match, F.get(items, 1))

    # Bind the document to a lambda variable so it is parsed once, however often it is referenced.
    return F.transform(F.array(parsed), extract_payload)[0]
