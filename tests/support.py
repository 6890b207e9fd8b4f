"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from seriesml.settings import BROADCAST_BYTES, MIN_BLOCK_ROWS

# Force small inputs through the large-data code paths: series are split into blocks, and lookup tables exceed the
# broadcast threshold.
LOW_THRESHOLDS_CONF = {MIN_BLOCK_ROWS: "5", BROADCAST_BYTES: "1"}
SMALL_BLOCKS_CONF = {MIN_BLOCK_ROWS: "5"}


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def table(spark: SparkSession, rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows.

    Uses Arrow, which keeps NaN distinct from null and needs no Python worker to read the rows.
    """
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def column_values(rows: list[dict], column: str) -> list:
    return [row[column] for row in rows]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type).removeprefix("large_")


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort rows, rounding float sort keys so that floating-point noise does not affect the order."""
    non_float_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name]
        for name in non_float_columns
        if not pa.types.is_nested(table[name].type)
    }
    for name in table.column_names:
        if name not in non_float_columns:
            sort_keys[name] = np.around(table[name].to_numpy() * np.pi, 5)
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order.

    Floats are compared with relative and absolute tolerances of 1e-9. Null and NaN are treated as distinct.
    """
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_array_equal(
                actual_col.is_null(), expected_col.is_null(), err_msg=name
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
