"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, mask PII and mix.

Each stage reads the full output of the previous one. Its result is materialized as Parquet in shared storage, so losing
an executor only reruns that executor's tasks. ``sf_dir`` holds the tables ``documents``, ``benchmark`` and ``labels``.
The first stage drops null and empty texts, the second drops duplicate rows, and all stages preserve extra columns.

Stages that send text to Python workers lower the session's Arrow batch size, unless it is already configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.llm.decontamination import remove_leaks
from seriesml.llm.mixing import mix_documents
from seriesml.llm.pii import mask_pii
from seriesml.llm.quality import drop_low_quality
from seriesml.llm.queries import DOMAIN_WEIGHTS, fit_domain_classifier
from seriesml.llm.simhash import drop_near_duplicates
from seriesml.sources.tables import read_table
from seriesml.storage import materialize

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH_BYTES = 4 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (including null texts) or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages, and drop documents that consist mostly of them. Null texts are kept."""
    _limit_arrow_batch_size(spark)
    return _recompute_n_chars(
        remove_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder naming its type. No rows are dropped, and null texts stay null."""
    _limit_arrow_batch_size(spark)
    return _recompute_n_chars(mask_pii(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the target domain weights. Without labels, each document is kept once."""
    _limit_arrow_batch_size(spark)
    return mix_documents(
        docs,
        fit_domain_classifier(docs, read_table(spark, sf_dir, "labels")),
        DOMAIN_WEIGHTS,
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", mask),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and return the training mixture: the input columns plus a ``copy`` number."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the batch size if unset: tasks hold several off-heap batch copies, and reused workers retain that memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, TEXT_BATCH_BYTES)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if present, after the text has been edited."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    )
