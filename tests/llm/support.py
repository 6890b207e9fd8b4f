"""Edge-case documents and helpers for building and comparing test DataFrames."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
PAGE_SCHEMA = "page_id long, url string, html string"
# Names chosen to collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "code",
    "count",
    "group",
    "found",
    "kept",
    "n_copies",
    "spans",
    "unit",
    "host",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate deterministic text from synthetic words of two to nine letters."""
    rng = random.Random(seed)
    word_ids = (rng.randrange(vocab_size) for _ in range(n_words))
    return " ".join(
        "".join(chr(97 + (n * 7919 + 1) // 3**i % 26) for i in range(2 + n % 8))
        for n in word_ids
    )


EDGE_CASE_DOCUMENTS = [
    (9001, None, "en", "web"),
    (9002, "", "en", None),
    (9003, " \t\r\n\x0b\x0c", None, "web"),
    (9004, "One", None, None),
    (9005, "Ünï CODE   İß 😀 x\x1cy\x85z\x00 end.\r\nend.\r\nend.", "de", "web"),
    (9006, generate_text(9006, 30_000), "en", "web"),
    (9007, generate_text(9007, 40), "en", "web"),
    (9007, generate_text(9007, 40), "en", "web"),
    (9007, generate_text(9008, 40), "en", "web"),
    (None, generate_text(9009, 40), "en", "web"),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with conflicting columns. Omitted language and source default to "en" and "web"."""
    return with_conflicting_columns(
        table(spark, [(*row, "en", "web")[:4] for row in rows], DOCUMENT_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def read_parquet_rows(data_dir: str, table_name: str, schema: str) -> list[tuple]:
    columns = [field.split()[0] for field in schema.split(", ")]
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns)
            .to_pydict()
            .values()
        )
    )


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    arrow_table = df.toArrow()
    return Counter(
        zip(
            *arrow_table.select(columns or arrow_table.column_names)
            .to_pydict()
            .values()
        )
    )
