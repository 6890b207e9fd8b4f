"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.llm.capture_index import build_capture_index
from seriesml.llm.decontamination import find_leaks
from seriesml.llm.domains import DomainClassifier
from seriesml.llm.html_extraction import extract_main_text
from seriesml.llm.lm_scoring import score_documents
from seriesml.llm.mixing import compute_sampling_rates
from seriesml.llm.pii import detect_pii
from seriesml.llm.quality import BASE_COUNTS, evaluate_quality
from seriesml.llm.simhash import find_near_duplicate_groups
from seriesml.llm.url_filters import ALLOW, BLOCK, UrlRule, classify_urls
from seriesml.llm.urls import extract_path
from seriesml.llm.warc import read_archives, write_archives
from seriesml.operators.lookup import Lookup
from seriesml.sources.tables import read_table
from seriesml.storage import new_scratch_path

# Target fraction of the mixture's tokens for each domain.
DOMAIN_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15, "low_quality": 0.0}
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def fit_domain_classifier(documents: DataFrame, labels: DataFrame) -> DomainClassifier:
    """Fit a classifier on the default domains: a document's language if labelled good, ``low_quality`` if bad."""
    labelled = documents.select("doc_id", "lang").join(
        labels.select("doc_id", "quality").distinct(), "doc_id"
    )
    domain = F.when(F.col("quality") == 1, F.col("lang")).when(
        F.col("quality") == 0, "low_quality"
    )
    return DomainClassifier.fit(documents, labelled.withColumn("domain", domain))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    leaks = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and the smallest id in its component (Hamming distance <= 4)."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities, and the sampling rate and copy count to meet ``DOMAIN_WEIGHTS``."""
    documents = read_table(spark, data_dir, "documents")
    rates = compute_sampling_rates(
        documents,
        fit_domain_classifier(documents, read_table(spark, data_dir, "labels")),
        DOMAIN_WEIGHTS,
    )
    posteriors = (
        F.zeroifnull(F.col("posterior")[domain]).alias(f"p_{domain}")
        for domain in DOMAIN_WEIGHTS
    )
    return rates.select("doc_id", "n_tokens", *posteriors, "rate", "n_copies")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of its base email, IP, card and phone spans."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language/source outlier bounds."""
    results = evaluate_quality(read_table(spark, data_dir, "documents"))
    return results.select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models trained on 6/7 of the corpus, split by the CRC32 of ``doc_id``."""
    is_holdout = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(
        read_table(spark, data_dir, "documents"), is_training=~is_holdout
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC records, read them back and return their entries in the merged capture index."""
    archives = write_archives(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark)
    )
    index = build_capture_index(read_archives(archives, with_payloads=False))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "position", "capture_number")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to its path template.

    Labels are joined using the last number in the URL path as ``doc_id``. Toxic or low-quality documents count as bad.
    """
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    labels = Lookup(
        read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad), ["doc_id"]
    )
    path_numbers = F.regexp_extract_all(extract_path("url"), F.lit("[0-9]+"), 0)
    doc_id = F.try_element_at(path_numbers, F.lit(-1)).try_cast("long").alias("doc_id")
    pages = labels.join(
        read_table(spark, data_dir, "pages").select("page_id", "url", doc_id), "left"
    )
    return classify_urls(pages, F.col("is_bad"), URL_RULES)
