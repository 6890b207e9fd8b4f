"""Validate JSON scoring requests. Each has a ``request_id`` that defines arrival order and a one-reading ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import with_pushdown_barrier
from seriesml.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_json_object,
    parse_timestamp,
)
from seriesml.operators.cleaning import first_missing_field
from seriesml.schema import REQUIRED_FIELDS, SIGNALS, require_columns
from seriesml.storage import cached, write_table


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into typed fields and add a ``verdict``. Supports batch and streaming DataFrames.

    The verdict is ``malformed`` unless the body is a single standard JSON object. Otherwise the first required
    ``field`` that fails validation sets it to ``missing`` (absent or null) or ``invalid``. If all fields pass, it is
    ``ok``. Numeric strings are accepted, including those padded with spaces.
    """
    require_columns(requests, ("request_id", "body"))
    raw = F.col("texts")
    values = [
        *(parse_decimal(F.trim(raw[signal])).alias(signal) for signal in SIGNALS),
        parse_timestamp(raw["datetime"]).alias("datetime"),
        parse_integer(F.trim(raw["provider"])).alias("provider"),
    ]
    verdict = F.when(raw.isNull(), "malformed")
    for name in REQUIRED_FIELDS:
        verdict = verdict.when(raw[name].isNull(), "missing").when(
            F.col(name).isNull(), "invalid"
        )
    parsed_body = parse_json_object(F.col("body"), REQUIRED_FIELDS).alias("texts")
    return (
        requests.select("request_id", "body", with_pushdown_barrier(parsed_body))
        .select("*", with_pushdown_barrier(*values))
        .withColumns(
            {
                "verdict": verdict.otherwise("ok"),
                "field": F.when(raw.isNotNull(), first_missing_field()),
            }
        )
        .drop("texts")
    )


def filter_valid_requests(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("verdict") == "ok").select(
        "request_id", *REQUIRED_FIELDS
    )


def filter_rejected_requests(validated: DataFrame) -> DataFrame:
    reason = F.concat_ws(" ", "verdict", "field").alias("reason")
    return validated.where(F.col("verdict") != "ok").select(
        "request_id", "body", "verdict", "field", reason
    )


def write_validated_requests(requests: DataFrame, output: str) -> DataFrame:
    """Write each request to ``output/valid`` or ``output/rejected``, and return the verdicts from those tables."""
    rejected_body = F.when(F.col("verdict") != "ok", F.col("body"))
    with cached(
        validate_requests(requests).withColumn("body", rejected_body)
    ) as validated:
        valid = write_table(filter_valid_requests(validated), f"{output}/valid")
        rejected = write_table(
            filter_rejected_requests(validated), f"{output}/rejected"
        )
    ok_verdicts = valid.select("request_id", F.lit("ok").alias("verdict"))
    return rejected.select("request_id", "verdict", "field").unionByName(
        ok_verdicts, allowMissingColumns=True
    )
