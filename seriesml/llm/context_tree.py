"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995), fitted with aggregations and joins.

A byte is modelled as eight binary decisions, each identified by its preceding bits. Every decision has its own tree,
whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node's weighted probability is the mean of its own
Krichevsky-Trofimov estimate and the product over its children. A bottom-up pass computes the posterior probability that
the context ends at each node; a top-down pass uses these to mix the estimates of all depths. A node has at most 256
children, which bounds the rows per group and per join key, however skewed the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.llm.unit_tables import PIECE_BYTES, PIECE_TEXTS, TokenBatch, Tokenizer
from seriesml.storage import materialize

# An n-gram and the index of its text must fit together in one integer.
MAX_DEPTH = 5
# UTF-8 never uses this byte. It pads the context before a text, and is predicted as the end-of-text marker.
BOUNDARY = b"\xff"
_BYTES_AT_ONCE = 2 * PIECE_BYTES
_NODE_KEY_COLUMNS = ["context", "decision"]


def make_byte_ngram_tokenizer(depth: int) -> Tokenizer:
    """Build a tokenizer that packs each byte or end marker and the ``depth`` bytes before it into a big-endian int."""
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must be from 0 to {MAX_DEPTH} bytes")
    return Tokenizer(partial(_tokenize_byte_ngrams, depth=depth), "long", pa.int64())


def compute_ngram_log_probabilities(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Return ``unit``, ``n_all`` and ``log10_p`` (of the last byte given its context) from materialized n-gram counts.

    The tree is fitted on ``n_train`` only. N-grams unseen in training still get a probability.
    """
    bit_position = F.col("place")
    decisions = ngram_counts.withColumn(
        "place", F.explode(F.lit(list(range(8))))
    ).select(
        "unit",
        "n_train",
        "n_all",
        F.shiftright("unit", 8).alias("context"),
        F.expr("shiftright(256 + int(unit & 255), place + 1)").alias("decision"),
        F.bit_get("unit", bit_position).alias("bit"),
    )
    ones = F.col("n_train") * F.col("bit")
    leaves = decisions.groupBy(*_NODE_KEY_COLUMNS).agg(
        F.sum(F.col("n_train") - ones).alias("zeros"), F.sum(ones).alias("ones")
    )
    leaf_probabilities = _compute_leaf_probabilities(
        _compute_node_weights(leaves, depth)
    )
    probability = F.when(F.col("bit") == 1, F.col("p_one")).otherwise(F.col("p_zero"))
    return (
        decisions.join(leaf_probabilities, _NODE_KEY_COLUMNS)
        .groupBy("unit", "n_all")
        .agg(F.sum(F.log10(probability)).alias("log10_p"))
    )


def _tokenize_byte_ngrams(texts: pa.Array, depth: int) -> Iterator[TokenBatch]:
    padded = pc.binary_join_element_wise(
        BOUNDARY * depth, texts.cast(pa.binary()), BOUNDARY, b""
    )
    offsets = np.append(0, pc.binary_length(padded).to_numpy().cumsum())
    data = np.frombuffer(padded.buffers()[2], np.uint8)
    for start in range(depth, offsets[-1], _BYTES_AT_ONCE):
        stop = min(start + _BYTES_AT_ONCE, offsets[-1])
        chunk = np.append(np.zeros(7 - depth, np.uint8), data[start - depth : stop])
        ngrams = (
            np.ndarray(stop - start, ">i8", chunk, strides=1)
            & (1 << 8 * (depth + 1)) - 1
        )
        padding = (offsets[:-1, None] + np.arange(depth)).ravel()
        valid_ngrams = np.delete(
            ngrams, padding[(padding >= start) & (padding < stop)] - start
        )
        ngrams_per_text = offsets[1:].clip(start, stop) - (offsets[:-1] + depth).clip(
            start, stop
        )
        occurrences = np.sort(
            valid_ngrams * PIECE_TEXTS + np.arange(len(texts)).repeat(ngrams_per_text)
        )
        sorted_ngrams = occurrences >> (PIECE_TEXTS - 1).bit_length()
        group_starts = np.flatnonzero(np.diff(sorted_ngrams, prepend=-1) != 0)
        ngram_indices = np.arange(len(group_starts)).repeat(
            np.diff(group_starts, append=len(sorted_ngrams))
        )
        yield TokenBatch(
            pa.array(sorted_ngrams[group_starts]),
            ngram_indices,
            occurrences & PIECE_TEXTS - 1,
        )


def _compute_node_weights(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """Return the tree levels, root first, with each node's counts, weighted log probability and stop probability."""
    log_kt = _log_kt_probability(F.col("zeros"), F.col("ones"))
    levels = [
        materialize(leaves).withColumns({"log_weighted": log_kt, "stop": F.lit(1.0)})
    ]
    for length in reversed(range(depth)):
        sums = (F.sum(name).alias(name) for name in ("zeros", "ones", "log_weighted"))
        nodes = (
            levels[0]
            .groupBy(_truncate_context(length).alias("context"), "decision")
            .agg(*sums)
            .withColumn("own", log_kt)
        )
        log_max = F.greatest("own", "log_weighted")
        log_sum = log_max + F.log(
            F.exp(F.col("own") - log_max) + F.exp(F.col("log_weighted") - log_max)
        )
        weight_columns = {
            "log_weighted": log_sum - math.log(2),
            "stop": 1 / (1 + F.exp(F.col("log_weighted") - F.col("own"))),
        }
        levels.insert(0, materialize(nodes.withColumns(weight_columns).drop("own")))
    return levels


def _compute_leaf_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the probabilities of bits 0 and 1 at each leaf. ``reach`` is the weight remaining for deeper nodes."""
    weight = F.col("reach") * F.col("stop") / (F.col("zeros") + F.col("ones") + 1)
    updated_columns = (
        (F.col("p_zero") + weight * (F.col("zeros") + 0.5)).alias("p_zero"),
        (F.col("p_one") + weight * (F.col("ones") + 0.5)).alias("p_one"),
        (F.col("reach") * (1 - F.col("stop"))).alias("reach"),
    )
    initial_columns = {"p_zero": F.lit(0.0), "p_one": F.lit(0.0), "reach": F.lit(1.0)}
    mixture = (
        levels[0]
        .withColumns(initial_columns)
        .select(*_NODE_KEY_COLUMNS, *updated_columns)
    )
    for length, level in enumerate(levels[1:]):
        children = level.withColumn("parent", _truncate_context(length))
        parents = mixture.withColumnRenamed("context", "parent")
        mixture = children.join(parents, ["parent", "decision"]).select(
            *_NODE_KEY_COLUMNS, *updated_columns
        )
    return mixture.drop("reach")


def _truncate_context(length: int) -> Column:
    """Return the last ``length`` bytes of the context."""
    return F.col("context").bitwiseAND((1 << 8 * length) - 1)


def _log_kt_probability(zeros: Column, ones: Column) -> Column:
    """Return the log Krichevsky-Trofimov probability of a single sequence with these bit counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 6``, accurate to eleven decimals for ``x >= 0.5``."""
    z = x + 6
    square = z * z
    series = (
        1 / 12
        - (1 / 360 - (1 / 1260 - (1 / 1680 - 1 / 1188 / square) / square) / square)
        / square
    ) / z
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(math.prod(x + i for i in range(6)))
    )
