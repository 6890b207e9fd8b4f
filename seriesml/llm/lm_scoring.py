"""Score documents with a byte-level context-tree model and a word unigram baseline with add-one smoothing.

Both models are trained on the full text of every training document and then frozen, so scores do not depend on
document order. Null text is treated as empty, so only its end-of-text token is scored. Rows with a null training flag
are held out. Duplicate rows each count in training and each produce their own result. Without training text, every
byte has probability 1/256.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.functions.columns import total
from seriesml.llm.context_tree import (
    make_byte_ngram_tokenizer,
    compute_ngram_log_probabilities,
)
from seriesml.llm.rows import document_id, text_or_empty
from seriesml.llm.unit_tables import (
    MAX_BROADCAST_TOKENS,
    TokenBatch,
    Tokenizer,
    VocabularyTable,
    count_token_frequencies,
    sum_token_values,
)
from seriesml.storage import materialize

CONTEXT_BYTES = 4


def score_documents(
    documents: DataFrame,
    is_training: Column,
    depth: int = CONTEXT_BYTES,
    max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
) -> DataFrame:
    """Score every document with models trained on the rows where ``is_training`` is true.

    ``score`` is the log10 probability of the text's UTF-8 bytes and end-of-text token, given contexts of up to
    ``depth`` bytes, and ``bits_per_byte`` is the corresponding code length. ``base_score`` is the log10 probability of
    its ``n_tokens`` tokens: words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token.
    ``n_known`` counts those seen in training, and ``train_tokens`` is the total number of training tokens.
    ``max_broadcast_tokens`` only controls how the work is split between a broadcast and a join.
    """
    ngram_tokenizer = make_byte_ngram_tokenizer(depth)
    training_flag = is_training.eqNullSafe(True)
    texts = documents.select(
        document_id(),
        training_flag.alias("trains"),
        text_or_empty("text").alias("text"),
    )
    word_counts = materialize(count_token_frequencies(texts, _WORD_TOKENIZER))
    n_end_tokens = texts.where("trains").count()
    n_words, vocab_size = word_counts.agg(
        total("n_train"), F.count_if(F.col("n_train") > 0)
    ).first()
    train_tokens = n_words + n_end_tokens
    smoothed_total = train_tokens + vocab_size + (n_end_tokens > 0) + 1
    word_values = {
        "n_words": F.lit(1),
        "n_known": (F.col("n_train") > 0).cast("int"),
        "base_score": F.log10((F.col("n_train") + 1) / smoothed_total),
    }
    ngram_counts = materialize(count_token_frequencies(texts, ngram_tokenizer))
    vocab_tables = [
        VocabularyTable(
            _WORD_TOKENIZER, word_counts.withColumns(word_values), list(word_values)
        ),
        VocabularyTable(
            ngram_tokenizer,
            materialize(compute_ngram_log_probabilities(ngram_counts, depth)),
            ["log10_p"],
        ),
    ]
    return sum_token_values(
        texts.withColumn("n_bytes", F.octet_length("text")),
        vocab_tables,
        max_broadcast_tokens,
    ).select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        (F.col("n_words").cast("long") + 1).alias("n_tokens"),
        (F.col("n_known").cast("long") + int(n_end_tokens > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base_score") + math.log10((n_end_tokens + 1) / smoothed_total)).alias(
            "base_score"
        ),
        F.col("log10_p").alias("score"),
        (-F.col("log10_p") * math.log2(10) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def _tokenize_words(texts: pa.Array) -> Iterator[TokenBatch]:
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten().cast(pa.string())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    yield TokenBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).to_numpy()[is_word],
    )


_WORD_TOKENIZER = Tokenizer(_tokenize_words, "string", pa.string())
