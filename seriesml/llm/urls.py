"""Extract URL components. Each function returns an empty string if the URL is null or has no ``://``."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from seriesml.llm.rows import text_or_empty

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the authority (everything between the first ``://`` and the path) with ASCII letters lowercased."""
    return F.translate(
        F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def extract_path(url: Column | str) -> Column:
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 2)


def extract_query(url: Column | str) -> Column:
    """Return the query string, including the leading ``?``."""
    return F.regexp_extract(text_or_empty(url), _URL_PARTS_PATTERN, 3)
