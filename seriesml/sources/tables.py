"""Read Parquet tables, and load readings from a DataFrame, Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seriesml.functions.parsing import is_null_string
from seriesml.schema import READINGS_SCHEMA, require_columns
from seriesml.storage import find_first_file, materialize


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def with_file_position(df: DataFrame, column_name: str) -> DataFrame:
    """Add each row's file path hash and row index to a Parquet scan, as a struct column.

    Used as the final sort key, it breaks ties so that even long runs of identical rows can be split into blocks.
    """
    position = F.struct(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return df.withColumn(column_name, position)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with a common header into ``READINGS_SCHEMA``, using the first column as the row id.

    Missing and non-finite values are preserved, as in a stored table. A failed cast, a wrong field count or a
    mismatched header fails the job; run such exports through :func:`ingest_exports` first.
    """
    index, *names = spark.read.csv(path, header=True).columns
    # Spark names an unnamed first column "_c0", but validates the schema against each file's literal header.
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (index.removeprefix("_c0"), *names)
        ]
    )
    raw_df = spark.read.csv(
        path, schema, header=True, enforceSchema=False, mode="FAILFAST"
    ).toDF("row_id", *names)
    require_columns(raw_df, READINGS_SCHEMA.names)

    def cast_field(field: StructField) -> Column:
        text = F.trim(field.name)
        cast_error = F.raise_error(
            F.format_string(f"'%s' is not a valid {field.name}", text)
        )
        return F.when(
            ~is_null_string(text), F.coalesce(text.try_cast(field.dataType), cast_error)
        ).alias(field.name)

    return raw_df.select(*map(cast_field, READINGS_SCHEMA))


def load_readings(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Load labelled readings from a DataFrame or a path to Parquet or CSV files. Row ids must be unique.

    ``*.csv`` files, including compressed ones, are materialized because jobs scan their input several times.
    """
    if isinstance(source, DataFrame):
        return source
    if "csv" in find_first_file(spark, source).lower().split(".")[1:]:
        return materialize(read_readings_csv(spark, source))
    return spark.read.parquet(source)
