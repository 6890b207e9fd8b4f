"""Shared helpers for corpus operators: null-safe text, row keys, and joins that avoid column name collisions."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from seriesml.functions.columns import as_column
from seriesml.operators.lookup import Lookup

ROW, KEY = "row", "key"


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(as_column(text).cast("string"), F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    return text_or_empty(text).cast("binary")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_join_key(*extra_cols: Column) -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    digest = F.xxhash64(text_or_empty("text"), *extra_cols)
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        document_id(),
        digest.alias("digest"),
    )


def pack_with_key(df: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``ROW`` struct to avoid column name collisions, and add a ``KEY`` column."""
    return df.select(F.struct("*").alias(ROW), key.alias(KEY))


def unpack_rows(df: DataFrame) -> DataFrame:
    return df.select(f"{ROW}.*")


def exclude_by_key(df: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on ``key`` against the ``KEY`` column of ``excluded_keys``, which is scanned more than once."""
    return unpack_rows(
        Lookup(excluded_keys.select(KEY).distinct(), [KEY]).join(
            pack_with_key(df, key), "left_anti"
        )
    )


def make_arrow_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Wrap the row-wise ``func`` as a UDF with the DDL ``return_type``. Values are transferred in Arrow batches."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*columns)],
            arrow_type,
        )

    return F.arrow_udf(apply, data_type)


class _PickledByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its class definition, so executors don't need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
