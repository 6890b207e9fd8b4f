"""Streaming jobs over JSON requests with columns ``request_id`` (arrival order) and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesml.ml.classifier import ModelStore
from seriesml.operators.history import tag_as_live
from seriesml.schema import HISTORY_LIMIT, REQUIRED_FIELDS
from seriesml.sources.requests import (
    filter_valid_requests,
    filter_rejected_requests,
    validate_requests,
)
from seriesml.storage import replacing
from seriesml.streaming import batches
from seriesml.streaming.history import PriorHistory, start_with_history
from seriesml.streaming.scoring import OnlineScorer


def start_intake(
    requests: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append valid requests to ``output/readings`` as typed rows, and invalid ones to ``output/quarantine``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batches.append_batch(
            filter_valid_requests(batch_df), f"{output}/readings", batch_id
        )
        batches.append_batch(
            filter_rejected_requests(batch_df), f"{output}/quarantine", batch_id
        )

    return batches.start(validate_requests(requests), process_batch, output, every)


def start_scorer(
    requests: DataFrame,
    models: ModelStore,
    model_name: str,
    history: str,
    output: str,
    limit: int = HISTORY_LIMIT,
    every: str | None = None,
) -> StreamingQuery:
    """Score each valid request as its provider's latest reading, seeding state from the stored ``history`` table.

    Scores are written to ``output/scores``, and as JSON lines to ``output/replies``. Requests go to ``output/quarantine``
    if they are invalid, out of order for their provider, or from a provider missing from the model or the history.
    Every micro-batch uses the current model version, so a newly saved version takes effect without a restart.
    """
    scorer = OnlineScorer(models, model_name, history, limit)

    def process_batch(
        batch_df: DataFrame, prior_history: PriorHistory, batch_id: int
    ) -> None:
        valid_df = batch_df.where(F.col("verdict") == "ok").select(
            "request_id", "body", *REQUIRED_FIELDS
        )
        scores_df, unscored_df = scorer.score(valid_df, "request_id", prior_history)
        unscored_df = unscored_df.select("request_id", "body", "provider", "reason")
        invalid_df = filter_rejected_requests(batch_df).select(
            "request_id", "body", F.lit(None).alias("provider"), "reason"
        )
        batches.append_batch(
            unscored_df.union(invalid_df), f"{output}/quarantine", batch_id
        )
        replies_df = batches.append_batch(
            scores_df, f"{output}/scores", batch_id
        ).select("request_id", "probability")
        with replacing(
            replies_df.sparkSession, batches.batch_folder(f"{output}/replies", batch_id)
        ) as target_path:
            replies_df.write.json(target_path)

    validated_df = validate_requests(requests)
    readings_df = tag_as_live(filter_valid_requests(validated_df), "request_id")
    return start_with_history(
        validated_df, readings_df, process_batch, output, scorer.policy, every
    )


def read_request_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return one row per processed request with its ``outcome``: scored, invalid, unknown_provider or out_of_order."""
    rejection_outcome = F.when(F.col("provider").isNull(), "invalid").otherwise(
        F.translate("reason", " ", "_")
    )
    quarantined_df = batches.read_batches(spark, f"{output}/quarantine").withColumn(
        "outcome", rejection_outcome
    )
    scored_df = batches.read_batches(spark, f"{output}/scores").withColumn(
        "outcome", F.lit("scored")
    )
    return quarantined_df.select("request_id", "outcome", "provider").unionByName(
        scored_df, allowMissingColumns=True
    )
