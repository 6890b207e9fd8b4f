"""Tests for CSV ingestion, JSON request validation and normalization. All malformed input is synthetic."""

import gzip
import json
import math
import random
import re
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from seriesml.operators.cleaning import filter_incomplete_readings, normalize_readings
from seriesml.plans.preparation import write_normalized
from seriesml.queries.inputs import read_archive, read_arrivals
from seriesml.schema import READINGS_SCHEMA, REQUIRED_FIELDS
from seriesml.sources.exports import ingest_exports
from seriesml.sources.requests import write_validated_requests, validate_requests
from seriesml.sources.tables import load_readings, read_table
from tests.odd_tables import HEADER, build_request_bodies, build_request_body
from tests.support import column_values, collect_sorted_rows, settings, table


def parse_field(name, value):
    if not isinstance(value, str) or not value.isascii():
        raise ValueError(value)
    if name == "datetime" and re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", value
    ):
        return datetime.fromisoformat(value)
    if (
        name == "provider"
        and re.fullmatch(r" *[+-]?\d+ *", value)
        and -(2**63) <= int(value) < 2**63
    ):
        return int(value)
    if (
        name not in ("datetime", "provider")
        and re.fullmatch(r" *[\d.eE+-]+ *", value)
        and math.isfinite(float(value))
    ):
        return float(value)
    raise ValueError(value)


def expected_result(body):
    try:
        request = json.loads(
            body or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        request = None
    if not isinstance(request, dict):
        return {"verdict": "malformed", "field": None}
    values = {}
    for name in REQUIRED_FIELDS:
        try:
            values[name] = parse_field(name, request.get(name))
        except ValueError:
            return {
                "verdict": "missing" if request.get(name) is None else "invalid",
                "field": name,
            }
    return {"verdict": "ok", "field": None, **values}


def generate_mutations(body, n):
    rng = random.Random(3)
    tokens = [
        *'{}[],:"\\ \t\n-+.eE0/',
        "",
        "null",
        "true",
        "NaN",
        "\\u0041",
        "\x00",
        "\ufeff",
        "é",
        '"value": 2,',
    ]
    for _ in range(n):
        text = body
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice((0, len(text), *rng.sample(range(len(text)), 3)))
            text = text[:pos] + rng.choice(tokens) + text[pos + rng.randint(0, 1) :]
        yield text


def test_request_validation_matches_stdlib_json_parser(spark):
    valid_body = build_request_body()
    duplicate_key_bodies = [
        valid_body[:-1] + suffix
        for suffix in (', "value": 2}', ', "value": null}', ', "\\u0076alue": "x"}')
    ]
    injection_bodies = [
        valid_body + suffix
        for suffix in (
            "]}",
            '], "items": [' + valid_body,
            '], "corrupt": null, "x": [1',
            ", 1",
        )
    ]
    edge_case_bodies = [
        build_request_body(corrupt="x", _guard="y", items=[]),
        *(valid_body.replace("1.5", n) for n in ("1e999", "1E-3")),
    ]
    fuzzed_bodies = generate_mutations(build_request_body(more=[{"a": "b"}]), 4000)
    bodies = [
        *build_request_bodies(),
        *duplicate_key_bodies,
        *injection_bodies,
        *edge_case_bodies,
        *fuzzed_bodies,
    ]
    requests = table(spark, enumerate(bodies), "request_id long, body string")
    for row, body in zip(
        collect_sorted_rows(validate_requests(requests), "request_id"),
        bodies,
        strict=True,
    ):
        expected = expected_result(body)
        assert {name: row[name] for name in expected} == expected, body


def test_each_request_is_written_to_exactly_one_table(spark, odd_data, tmp_path):
    requests = read_table(spark, odd_data, "score_requests")
    write_validated_requests(requests, str(tmp_path))
    valid, rejected = (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))
        for name in ("valid", "rejected")
    )
    assert sorted(column_values(valid + rejected, "request_id")) == list(
        range(requests.count())
    )
    assert all(
        row["body"] == build_request_bodies()[row["request_id"]] for row in rejected
    )


def test_directory_ingestion_uses_per_file_headers(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    output_dir = str(tmp_path / "output")
    exports_dir.mkdir()
    valid_lines = [f"{i},0,{i}.5,0,0,0,-1,0,2025-01-01 00:00:00,1" for i in range(300)]
    (exports_dir / "long.csv").write_text(
        "\n".join(
            [HEADER, *valid_lines, "", HEADER, valid_lines[7].replace("7.5", "hot")]
        )
    )
    reordered_csv = (
        b",provider,datetime,value\r\n0,2,2025-01-02T03:04:05,n/a\r\n1,2\r\n"
    )
    (exports_dir / "a b+c.csv.gz").write_bytes(gzip.compress(reordered_csv))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        ingest_exports(spark, str(exports_dir), output_dir)
        gzip_row, *csv_rows = collect_sorted_rows(
            ingest_exports(spark, str(exports_dir), output_dir), "file_name", "row_id"
        )

    assert column_values(csv_rows, "value") == [i + 0.5 for i in range(300)]
    expected_fields = {
        "file_name": "a b+c.csv.gz",
        "row_id": 0,
        "provider": 2,
        "datetime": datetime(2025, 1, 2, 3, 4, 5),
    }
    assert gzip_row == {**dict.fromkeys(READINGS_SCHEMA.names), **expected_fields}
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/quarantine"), "reason"
    )
    assert column_values(quarantined_rows, "reason") == [
        "invalid value",
        "missing row_id",
        "wrong number of fields",
    ]
    assert column_values(quarantined_rows, "line_text")[1:] == [HEADER, "1,2\r"]


def test_load_readings_returns_same_rows_for_csv_and_parquet(spark, tmp_path):
    lines = [
        HEADER + ",Unnamed: 0",
        "4,0,28.5,0,0,0,-1,1,2025-01-01 00:00:00,1,9",
        '"5",,inf,NaN,n/a,1e2, 1 ,,,2,9',
    ]
    (tmp_path / "readings.csv").write_text("\n".join(lines))
    csv_df = load_readings(spark, str(tmp_path / "readings.csv"))
    assert csv_df.schema == READINGS_SCHEMA
    assert [tuple(row.values()) for row in collect_sorted_rows(csv_df, "row_id")] == [
        (4, 0, 28.5, 0, 0, 0, -1, 1, datetime(2025, 1, 1), 1),
        (5, None, math.inf, None, None, 100, 1, None, None, 2),
    ]
    csv_df.write.parquet(str(tmp_path / "stored"))
    assert collect_sorted_rows(
        load_readings(spark, str(tmp_path / "stored")), "row_id"
    ) == collect_sorted_rows(csv_df, "row_id")


def test_load_readings_raises_on_missing_file_or_invalid_value(spark, tmp_path):
    with pytest.raises(ValueError, match="no data file"):
        load_readings(spark, str(tmp_path / "readings.csv"))
    (tmp_path / "readings.csv").write_text(
        f"{HEADER}\n4,0,hot,0,0,0,-1,1,2025-01-01 00:00:00,1"
    )
    with pytest.raises(SparkRuntimeException, match="'hot' is not a valid value"):
        load_readings(spark, str(tmp_path / "readings.csv"))


def test_normalization_keeps_or_quarantines_every_row_and_is_idempotent(
    spark, odd_data, tmp_path
):
    readings = read_archive(spark, odd_data)
    raw_df = readings.withColumns(
        {"Unnamed: 0": F.col("row_id"), "datetime": F.col("datetime").cast("string")}
    )
    clean_df = write_normalized(raw_df, str(tmp_path))
    assert (
        clean_df.count() + spark.read.parquet(str(tmp_path / "quarantine")).count()
        == readings.count()
    )
    assert (
        collect_sorted_rows(clean_df, "row_id")
        == collect_sorted_rows(normalize_readings(readings), "row_id")
        == collect_sorted_rows(normalize_readings(clean_df), "row_id")
    )


def test_missing_column_error_includes_column_name(spark, odd_data):
    with pytest.raises(ValueError, match="no 'datetime' column"):
        normalize_readings(read_archive(spark, odd_data).drop("datetime"))
    with pytest.raises(ValueError, match="no 'speed' column"):
        filter_incomplete_readings(
            read_arrivals(spark, odd_data).drop("speed", "provider")
        )
