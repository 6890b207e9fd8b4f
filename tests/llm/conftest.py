from dataclasses import dataclass

import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    PAGE_SCHEMA,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import table

ITEM_SCHEMA = "item_id long, text string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
_LARGE_PAGE = f"<p>{generate_text(1, 300)} é</p>"
_EDGE_CASE_PAGES = [
    (9001, None, None),
    (9002, "no scheme/es/", ""),
    (9003, "HTTP://Sub.EXAMPLE.org/es/Ünï?q=http://x.com/de/#f", _LARGE_PAGE),
    (9005, "https://example.org", _LARGE_PAGE),
    (9004, "https://notexample.org/es/1", _LARGE_PAGE),
    (9004, "https://notexample.org/es/1", _LARGE_PAGE),
    (9006, "://com/de/", "é" * 500),
    (9007, "https://x.com:8080/de/", "é" * 500),
    (9008, "https://telecom/de/", "x" * 999),
    (9009, "https://a.net/" + "a/" * 20_000, "x" * 999),
    (None, "https://a.net/new\r\nline", f"<p>{generate_text(2, 100_000)}</p>"),
]


@dataclass(frozen=True)
class Corpus:
    folder: str
    documents: list[tuple]
    pages: list[tuple]
    benchmark: list[tuple]
    labels: list[tuple]


def _write_corpus(spark, data_dir, **tables) -> Corpus:
    for name, schema in {
        "documents": DOCUMENT_SCHEMA,
        "pages": PAGE_SCHEMA,
        "benchmark": ITEM_SCHEMA,
        "labels": LABEL_SCHEMA,
    }.items():
        with_conflicting_columns(table(spark, tables[name], schema)).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return Corpus(str(data_dir), **tables)


@pytest.fixture(scope="session")
def corpus(spark, medium_data, tmp_path_factory):
    """Build a corpus from the medium dataset, adding edge-case rows and conflicting columns."""
    edge_case_items = [
        (900, None),
        (901, " ... "),
        (902, "ONE"),
        (None, generate_text(9009, 12)),
        (1000, "end, END"),
        (902, "ONE"),
    ]
    return _write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=read_parquet_rows(medium_data, "documents", DOCUMENT_SCHEMA)
        + EDGE_CASE_DOCUMENTS,
        pages=read_parquet_rows(medium_data, "pages", PAGE_SCHEMA) + _EDGE_CASE_PAGES,
        benchmark=read_parquet_rows(medium_data, "benchmark", ITEM_SCHEMA)
        + edge_case_items,
        labels=read_parquet_rows(medium_data, "labels", LABEL_SCHEMA)
        + [(9001, None, None), (None, 1, 0), *[(9007, 1, 0)] * 2],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return _write_corpus(
        spark,
        tmp_path_factory.mktemp("empty"),
        documents=[],
        pages=[],
        benchmark=[],
        labels=[],
    )
