"""Near-duplicate detection using SimHash (Charikar, 2002).

Fingerprints are deduplicated before the similarity search, so exact duplicates add no search cost. A null or blank text
has fingerprint zero and is matched like any other. Identical rows are treated as duplicates. A null id is a group's
smallest only if the group has no non-null id.
"""

from __future__ import annotations

from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.llm.components import find_connected_components
from seriesml.llm.pigeonhole import N_BITS, find_spanning_edges
from seriesml.llm.rows import (
    KEY,
    document_join_key,
    pack_with_key,
    make_arrow_udf,
    unpack_rows,
    encode_utf8,
    exclude_by_key,
)
from seriesml.operators.lookup import Lookup
from seriesml.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash as a long: each bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle is treated as one shingle.
    """
    return make_arrow_udf(
        partial(_compute_simhash, shingle_words=shingle_words), "long"
    )(encode_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``KEY``, ``doc_id``, ``fingerprint``, ``component_id`` and ``leader``.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``. The document with the
    smallest id is the group's representative: ``component_id`` is its id and ``leader`` is its key.
    """
    fingerprints = materialize(
        documents.select(
            document_join_key().alias(KEY),
            simhash_fingerprint("text", shingle_words).alias("code"),
        )
    )
    codes = materialize(
        fingerprints.groupBy("code").agg(
            F.min(KEY).alias("first"), F.count("*").alias("n_documents")
        )
    )
    roots = find_connected_components(
        find_spanning_edges(codes.select("code"), max_distance)
    ).withColumnRenamed("node", "code")
    members = roots.unionByName(
        roots.select(F.col("root").alias("code"), "root").distinct()
    )
    duplicate_codes = codes.join(members, "code", "left").where(
        F.col("root").isNotNull() | (F.col("n_documents") > 1)
    )
    duplicate_codes = materialize(
        duplicate_codes.withColumn("root", F.coalesce("root", "code"))
    )
    # Materialize both sides of the next two joins so adaptive query execution can split a skewed group across tasks.
    leaders = materialize(
        duplicate_codes.groupBy("root").agg(F.min("first").alias("leader"))
    )
    with_leaders = fingerprints.join(
        materialize(duplicate_codes.join(leaders, "root").select("code", "leader")),
        "code",
        "left",
    )
    leader = F.coalesce("leader", KEY)
    return with_leaders.select(
        KEY,
        f"{KEY}.doc_id",
        F.col("code").alias("fingerprint"),
        leader["doc_id"].alias("component_id"),
        leader.alias("leader"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate documents, keeping one representative row (the ``leader``) per group with all its columns."""
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(
        KEY, (F.col(KEY) == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("leads") | (F.col("count") > 1))
    )
    unique_documents = exclude_by_key(documents, document_join_key(), duplicate_keys)
    duplicate_leader_keys = duplicate_keys.where("leads").select(KEY)
    if duplicate_leader_keys.isEmpty():
        return unique_documents
    duplicate_leader_rows = Lookup(duplicate_leader_keys, [KEY]).join(
        pack_with_key(documents, document_join_key()), "left_semi"
    )
    return unique_documents.union(
        unpack_rows(duplicate_leader_rows.dropDuplicates([KEY]))
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(shingle_size)))
    )
    bit_counts = np.zeros(N_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED)), _SHINGLES_PER_BATCH
    ):
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, N_BITS)
            .sum(0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - shingle_size + 1).tobytes(),
        signed=True,
    )
