"""Quality filters with adaptive thresholds per language and source. Everything here runs in the JVM.

Texts are scanned once into a narrow table of counts. Ratios of these counts are aggregated into quantile sketches per
language and source, the quartiles define outlier bounds (Tukey fences), and each document is joined to the bounds of
its group. Values typical of a group, such as a code source or a language with long words, are therefore not flagged.

A null text has no words and fails. A null language or source forms its own group. Duplicate rows are each counted and
get the same result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import safe_divide
from seriesml.llm import quantile_sketch
from seriesml.llm.rows import KEY, document_join_key, text_or_empty, exclude_by_key
from seriesml.operators.lookup import Lookup
from seriesml.storage import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 5
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_marks", "n_stutters")


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts. ``least_spread`` is the minimum IQR, so fences don't collapse in near-constant groups."""

    name: str
    count: str
    per: str
    least_spread: float
    has_lower_fence: bool = False

    @property
    def value(self) -> Column:
        return safe_divide(F.col(self.count), F.col(self.per))


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", least_spread=0.5, has_lower_fence=True
    ),
    QualitySignal("symbols", "n_symbols", "word_chars", least_spread=0.01),
    QualitySignal("capitals", "n_capitals", "word_chars", least_spread=0.04),
    QualitySignal("marks", "n_marks", "word_chars", least_spread=0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.15),
    QualitySignal("stutters", "n_stutters", "n_words", least_spread=0.04),
)


@dataclass(frozen=True)
class QualitySettings:
    """Thresholds for the base rules and outlier detection.

    Documents below ``min_words`` or above ``max_repeat_percent`` always fail and are excluded from the quartiles.
    Fences lie ``fence_width`` interquartile ranges outside the quartiles, and widen for texts shorter than
    ``steady_words``, whose ratios have higher variance. A group below ``min_group_size`` falls back to the quartiles of
    its language, then to those of the corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    fence_width: float = 3.0
    steady_words: int = 100
    min_group_size: int = 50


def compute_text_counts(documents: DataFrame) -> DataFrame:
    """Return each document's ``KEY``, ``lang``, ``source`` and ``COUNTS``.

    Words are split on ASCII whitespace. Blank lines are ignored, and a duplicate line equals an earlier one.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text. ``n_marks`` counts
    punctuation and symbols, and ``n_stutters`` counts words equal to the previous word.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    texts = documents.select(
        _document_key().alias(KEY),
        *_group_columns(),
        text_or_empty("text").alias("text"),
    )
    tokenized = texts.withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(_WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD)),
        }
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > _REPEAT_NGRAM_SIZE,
            _bind_once(_word_ngrams(words), _count_repeated_ngram_words),
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_marks": F.regexp_count(text, F.lit(r"[\p{P}\p{S}]")),
        "n_stutters": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
    }
    return tokenized.select(
        KEY,
        "lang",
        "source",
        *(counts[name].cast("long").alias(name) for name in COUNTS),
    )


def compute_group_quartiles(
    counts: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``quartiles``, a map from signal to ``q1`` and ``q3``, per ``group`` struct of ``lang`` and ``source``."""
    signals = F.create_map(
        *(
            part
            for signal in QUALITY_SIGNALS
            for part in (F.lit(signal.name), signal.value)
        )
    )
    signal_values = counts.where(~_fails_base_rules(settings)).select(
        F.struct("lang").alias("language"),
        "source",
        F.explode(signals).alias("signal", "value"),
    )
    sketches = materialize(
        quantile_sketch.build_sketches(
            signal_values, ["language", "source", "signal"], "value"
        )
    )

    def estimate_quartiles(
        output_col: str, group_cols: list[str], min_count: int
    ) -> DataFrame:
        quartiles = quantile_sketch.estimate_quantiles(
            quantile_sketch.merge(sketches, group_cols),
            group_cols,
            {"q1": 0.25, "q3": 0.75},
        )
        return quartiles.select(
            *group_cols,
            F.when(F.col("n_values") >= min_count, F.struct("q1", "q3")).alias(
                output_col
            ),
        )

    language_quartiles = materialize(
        estimate_quartiles(
            "of_language", ["language", "signal"], settings.min_group_size
        )
    )
    quartiles_by_level = (
        estimate_quartiles(
            "of_group", ["language", "source", "signal"], settings.min_group_size
        )
        .join(language_quartiles, ["language", "signal"])
        .join(F.broadcast(estimate_quartiles("of_corpus", ["signal"], 1)), "signal")
    )
    entries = F.collect_list(
        F.struct("signal", F.coalesce("of_group", "of_language", "of_corpus"))
    )
    group = F.struct("language.lang", "source").alias("group")
    return quartiles_by_level.groupBy(group).agg(
        F.map_from_entries(entries).alias("quartiles")
    )


def evaluate_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return ``KEY``, ``doc_id``, ``COUNTS``, ``base_failed``, ``outliers`` (signal names) and ``kept`` per document."""
    counts = materialize(compute_text_counts(documents))
    quartiles = Lookup(
        materialize(compute_group_quartiles(counts, settings)), ["group"]
    )
    short_text_factor = F.sqrt(
        F.greatest(
            F.lit(1.0), safe_divide(F.lit(settings.steady_words), F.col("n_words"))
        )
    )

    def flag_outlier(signal: QualitySignal) -> Column:
        q1, q3 = (F.col("quartiles")[signal.name][name] for name in ("q1", "q3"))
        margin = (
            settings.fence_width
            * short_text_factor
            * F.greatest(q3 - q1, F.lit(signal.least_spread))
        )
        too_low = F.lit(signal.has_lower_fence) & (signal.value < q1 - margin)
        return F.when((signal.value > q3 + margin) | too_low, signal.name)

    results = quartiles.join(
        counts.withColumn("group", F.struct("lang", "source")), "left"
    ).select(
        KEY,
        f"{KEY}.doc_id",
        *COUNTS,
        _fails_base_rules(settings).alias("base_failed"),
        F.array_compact(F.array(*map(flag_outlier, QUALITY_SIGNALS))).alias("outliers"),
    )
    return results.withColumn("kept", ~F.col("base_failed") & (F.size("outliers") == 0))


def drop_low_quality(
    documents: DataFrame, settings: QualitySettings = QualitySettings()
) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, preserving all columns."""
    return exclude_by_key(
        documents,
        _document_key(),
        evaluate_quality(documents, settings).where(~F.col("kept")),
    )


def _group_columns() -> list[Column]:
    return [F.col(name).cast("string").alias(name) for name in ("lang", "source")]


def _document_key() -> Column:
    return document_join_key(F.to_json(F.struct(*_group_columns())))


def _fails_base_rules(settings: QualitySettings) -> Column:
    n_words = F.col("n_words")
    return (n_words < settings.min_words) | (
        100 * F.col("n_repeat_words") > settings.max_repeat_percent * n_words
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _word_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_NGRAM_SIZE)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + i) for i in range(_REPEAT_NGRAM_SIZE))
        ),
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by repeated n-grams. The sort is skipped for texts without repeats."""
    sorted_ngrams = F.sort_array(
        F.transform(
            windows, lambda text, i: F.struct(text.alias("text"), i.alias("start"))
        )
    )

    def find_repeat_starts(ngrams: Column) -> Column:
        def has_adjacent_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(ngrams, has_adjacent_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                F.lit(_REPEAT_NGRAM_SIZE), start - F.get(starts, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        _bind_once(_bind_once(sorted_ngrams, find_repeat_starts), count_covered_words),
    ).otherwise(0)
