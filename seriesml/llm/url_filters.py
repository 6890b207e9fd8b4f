"""Classify URLs by explicit rules, falling back to a per-host trie of path templates. Runs entirely in the JVM.

Ids in paths are replaced with wildcards first, and URLs are counted by normalized path (``shape``). The trie is built
from these counts, one branching level at a time. Rare branches with many siblings also collapse into a wildcard, and
labelled branches whose bad-page rates do not differ significantly are merged along with their subtrees. A template is
blocked if its smoothed bad-page rate is high. URLs are only aggregated and looked up, so large hosts cause no skew.

A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null labels count as unlabelled, and
templates without labels are allowed. Duplicate rows are each counted and each get a verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.llm.urls import extract_host, extract_path
from seriesml.operators.lookup import Lookup
from seriesml.storage import materialize

ALLOW, BLOCK = "allow", "block"
WILDCARD, DEEPER = "*", "**"
# Match long hexadecimal ids and UUIDs first, then any run of digits.
_ID = "[0-9A-Fa-f-]{16,}|[0-9]+"
_COUNT_COLUMNS = ("n_urls", "n_labelled", "n_bad")
_N_BANDS = 4
_RARE, _UNKNOWN = -1, -2


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for learning URL templates.

    A branch with fewer than ``min_urls`` URLs is rare; ``min_variants`` or more rare siblings collapse into a wildcard.
    Branches with at least ``min_labels`` labels merge if within ``max_z`` standard errors of their pooled bad-page rate.
    Rates are smoothed with ``prior_labels`` pseudo-counts per class, and templates at or above ``reject_purity`` are
    blocked. Full paths are used unless ``max_depth`` is set, in which case deeper segments collapse into one wildcard.
    """

    min_urls: int = 3
    min_variants: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    prior_labels: float = 1.0
    reject_purity: float = 0.85
    max_depth: int | None = None

    def purity(self, n_bad: Column, n_labelled: Column) -> Column:
        return (n_bad + self.prior_labels) / (n_labelled + 2 * self.prior_labels)


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and its ``bad_purity``.

    ``is_bad`` labels a subset of the pages. The longest matching rule takes precedence, with ties broken by rule order.
    """
    url_parts = pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        is_bad.alias("is_bad"),
    )
    urls = materialize(
        url_parts.withColumn(
            "shape", _normalize_path_segments(F.col("path"), settings.max_depth)
        )
    )
    counts = (
        F.count("*").alias("n_urls"),
        F.count("is_bad").alias("n_labelled"),
        F.count_if("is_bad").alias("n_bad"),
    )
    templates = learn_templates(urls.groupBy("host", "shape").agg(*counts), settings)
    scored = (
        Lookup(templates, ["host", "shape"])
        .join(urls)
        .withColumn("fit", _match_longest_rule(rules))
    )
    is_rejected = (F.col("host") != "") & (
        F.col("bad_purity") >= settings.reject_purity
    )
    verdict = F.coalesce("fit.verdict", F.when(is_rejected, BLOCK).otherwise(ALLOW))
    return scored.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "template",
        "bad_purity",
    )


def learn_templates(
    paths: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Learn the ``template`` and ``bad_purity`` of each ``host`` and ``shape`` from its URL and label counts."""
    is_finished = F.size("rest") == 0
    finished_paths = []
    paths = paths.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        F.lit("").alias("template"),
        F.col("shape").alias("rest"),
    )
    while True:
        paths = materialize(paths)
        finished_paths.append(paths.where(is_finished))
        if (pending_paths := paths.where(~is_finished)).isEmpty():
            break
        paths = _extend_templates(
            materialize(_consume_common_prefix(pending_paths)), settings
        )
    paths = reduce(DataFrame.unionByName, finished_paths)
    purity = settings.purity(F.sum("n_bad"), F.sum("n_labelled"))
    leaves = paths.groupBy("host", "template").agg(purity.alias("bad_purity"))
    scored = Lookup(materialize(leaves), ["host", "template"]).join(paths)
    template = F.coalesce(F.nullif("template", F.lit("")), F.lit("/"))
    return materialize(
        scored.select("host", "shape", template.alias("template"), "bad_purity")
    )


def _normalize_path_segments(path: Column, max_depth: int | None) -> Column:
    segments = F.regexp_extract_all(
        F.regexp_replace(path, _ID, WILDCARD), F.lit("[^/]+"), 0
    )
    if max_depth is None:
        return segments
    truncated = F.array_append(F.slice(segments, 1, max_depth), DEEPER)
    return F.when(F.size(segments) > max_depth, truncated).otherwise(segments)


def _consume_common_prefix(paths: DataFrame) -> DataFrame:
    """Move each node's common prefix from ``rest`` to ``template``, so non-branching levels add no iterations.

    The prefix ends where the lexicographically smallest and largest paths under the template diverge.
    """
    node_keys = ["host", "template"]
    remaining = F.col("rest").cast("array<binary>")
    # 0xFF never occurs in UTF-8, so this sentinel sorts a path after all paths that extend it.
    min_path = F.min(F.array_append(remaining, F.lit(b"\xff")))
    is_shared = F.zip_with(
        min_path, F.max(remaining), lambda left, right: left.eqNullSafe(right)
    )
    prefixes = paths.groupBy(*node_keys).agg(
        (F.array_position(is_shared, False) - 1).cast("int").alias("n_shared")
    )
    joined = Lookup(materialize(prefixes.where(F.col("n_shared") > 0)), node_keys).join(
        paths, "left"
    )
    n_shared = F.zeroifnull("n_shared")
    extended = F.concat_ws("/", "template", F.slice("rest", 1, n_shared))
    return joined.withColumns(
        {"template": extended, "rest": _remaining_segments(n_shared)}
    ).drop("n_shared")


def _remaining_segments(n_segments: Column | int) -> Column:
    return F.slice("rest", n_segments + 1, F.size("rest"))


def _extend_templates(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Append the first segment of ``rest`` to each template as a literal, a wildcard or a merged branch name.

    To avoid pairwise comparisons, siblings are bucketed by bad-page rate and tested against the bucket's pooled rate.
    """
    branch_keys = ["host", "template", "segment"]
    bucket_keys = ["host", "template", "band"]
    n_bad = F.col("n_bad")
    n_labelled = F.col("n_labelled")
    band = F.col("band")
    paths = paths.withColumn("segment", F.get("rest", 0))
    branches = (
        paths.dropna(subset="segment")
        .groupBy(*branch_keys)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
    )
    band_expr = F.when(F.col("n_urls") < settings.min_urls, _RARE).when(
        n_labelled < settings.min_labels, _UNKNOWN
    )
    band_expr = band_expr.otherwise(
        F.floor(_N_BANDS * settings.purity(n_bad, n_labelled))
    )
    branches = materialize(
        branches.withColumn("band", band_expr).where(band != _UNKNOWN)
    )
    bucket_stats = branches.groupBy(*bucket_keys).agg(
        F.count("*").alias("n_siblings"),
        F.min("segment").alias("first"),
        settings.purity(F.sum(n_bad), F.sum(n_labelled)).alias("share"),
    )
    bad_rate = F.col("share")
    is_similar = F.abs(n_bad - n_labelled * bad_rate) <= settings.max_z * F.sqrt(
        n_labelled * bad_rate * (1 - bad_rate)
    )
    name = F.when(
        (band == _RARE) & (F.col("n_siblings") >= settings.min_variants), WILDCARD
    )
    name = name.when(
        (band != _RARE) & is_similar, F.concat(F.lit("{"), "first", F.lit(",...}"))
    )
    merge_candidates = Lookup(
        materialize(bucket_stats.where(F.col("n_siblings") > 1)), bucket_keys
    ).join(branches)
    renamed = Lookup(
        merge_candidates.select(*branch_keys, name.alias("name")).dropna(), branch_keys
    ).join(paths, "left")
    extended = F.concat_ws("/", "template", F.coalesce("name", "segment"))
    return renamed.select(
        "host",
        "shape",
        *_COUNT_COLUMNS,
        extended.alias("template"),
        _remaining_segments(1).alias("rest"),
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        return F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    return F.coalesce(
        *map(match_rule, longest_first),
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )
