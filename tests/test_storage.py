"""Check that reruns replace their output without deleting existing data."""

import pytest
from pyspark.sql import functions as F

from seriesml.storage import REPLACED_SUFFIX, write_table
from seriesml.streaming.batches import append_batch, read_batches
from tests.support import column_values, collect_sorted_rows


def collect_ids(df):
    return column_values(collect_sorted_rows(df, "id"), "id")


def test_overwrite_backs_up_existing_files(spark, tmp_path):
    path = tmp_path / "table"
    path.mkdir()
    (path / "notes.txt").write_text("kept")
    assert collect_ids(write_table(spark.range(2), str(path))) == [0, 1]
    assert [
        backup.read_text()
        for backup in tmp_path.glob(f"{REPLACED_SUFFIX}/*/table/notes.txt")
    ] == ["kept"]


def test_failed_overwrite_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(2), path)
    with pytest.raises(Exception, match="planned failure"):
        write_table(
            spark.range(1).select(
                F.raise_error("planned failure").cast("long").alias("id")
            ),
            path,
        )
    assert collect_ids(spark.read.parquet(path)) == [0, 1]


def test_query_can_overwrite_its_source_table(spark, tmp_path):
    path = str(tmp_path / "table")
    source_df = write_table(spark.range(3), path)
    assert collect_ids(write_table(source_df.where("id > 0"), path)) == [1, 2]


def test_append_batch_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch_id in (0, 1, 1):
        append_batch(spark.range(batch_id, batch_id + 1), path, batch_id)
    assert collect_ids(read_batches(spark, path)) == [0, 1]
