"""Exact Hamming-distance self-join of 64-bit codes using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` partitions and give each a threshold of -1 or more. If the thresholds sum to
``max_distance - m + 1``, two codes within ``max_distance`` are within the threshold in at least one partition.
Thresholds are allocated per code by dynamic programming on estimated candidate counts, skipping partitions with many
neighbours and widening the search radius in the others. Correlated bits are grouped to confine skew to a few
partitions. Bit partitioning, estimates and salting affect only performance: no edge is ever missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesml.llm.components import build_star_forest
from seriesml.llm.rows import broadcast_by_value
from seriesml.operators.lookup import Lookup
from seriesml.storage import materialize

N_BITS = 64
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 64
# A skewed bucket is salted into tiles of about this many codes by this many probes.
TILE_CODES, TILE_PROBES = 256, 2048
_PROBE_SAMPLING = 64
_HISTOGRAM_BITS = 16
_KEY_BITS = 32
_PROBES_PER_BATCH = 1 << 20

BitPositions = Sequence[int]


@dataclass(frozen=True)
class BitPartition:
    """Bit positions in chunks of at most 16. ``rings[chunk][d, key]`` counts codes at distance ``d`` from the key."""

    pieces: list[BitPositions]
    rings: list[np.ndarray]

    @property
    def bits(self) -> BitPositions:
        return [bit for chunk in self.pieces for bit in chunk]

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Estimate the cost per threshold (rows, from -1) and code (columns), assuming independent chunks."""
        n_codes = self.rings[0][0].sum()
        n_radii = len(self.rings[0])
        distance_probs = np.eye(n_radii, 1).repeat(len(codes), axis=1)
        for chunk, histogram in zip(self.pieces, self.rings):
            chunk_probs = histogram[:, _extract_bit_keys(codes, chunk)] / n_codes
            distance_probs = np.array(
                [
                    (distance_probs[: d + 1] * chunk_probs[d::-1]).sum(axis=0)
                    for d in range(n_radii)
                ]
            )
        n_probes = np.array([[math.comb(len(self.bits), d)] for d in range(n_radii)])
        return np.vstack(
            [
                np.zeros(len(codes)),
                (n_codes * distance_probs + PROBE_COST * n_probes).cumsum(axis=0),
            ]
        )


def find_spanning_edges(
    codes: DataFrame, max_distance: int, n_partitions: int | None = None
) -> DataFrame:
    """Return edges (``node``, smaller ``peer``) with the same components as all pairs within ``max_distance``.

    ``codes`` must have a distinct long ``code`` per row and is scanned several times. By default a bit partition has
    about as many keys as there are codes. Verified pairs are reduced to a spanning forest within each batch, so a dense
    cluster of near-duplicates is never written out as pairs.
    """
    n_codes = codes.count()
    if n_codes < 2 or max_distance == 0:
        return codes.select(
            F.col("code").alias("node"), F.col("code").alias("peer")
        ).limit(0)
    n_partitions = max(
        2, n_partitions or min(max_distance, round(N_BITS / math.log2(n_codes)))
    )
    bit_groups = group_correlated_bits(
        compute_bit_correlations(codes, n_codes), n_partitions
    )
    partitions = broadcast_by_value(
        codes.sparkSession, _build_partition_histograms(codes, bit_groups, max_distance)
    )

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_probes(batch["code"].to_numpy(), partitions.value)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidate_codes = batch["members"].flatten().to_numpy()
            probe_codes = (
                batch["code"]
                .to_numpy()
                .repeat(batch["members"].value_lengths().to_numpy())
            )
            is_match = (candidate_codes < probe_codes) & (
                np.bitwise_count((probe_codes ^ candidate_codes).view(np.uint64))
                <= max_distance
            )
            yield pa.record_batch(
                list(
                    build_star_forest(probe_codes[is_match], candidate_codes[is_match])
                ),
                names=["node", "peer"],
            )

    index_entries = codes.select("code", _explode_buckets(bit_groups))
    sampled_probes = codes.sample(1 / _PROBE_SAMPLING, seed=0).mapInArrow(
        generate_probe_batches, "code long, bucket long"
    )
    skewed_buckets = Lookup(
        materialize(_find_skewed_buckets(index_entries, sampled_probes)), ["bucket"]
    )
    join_keys = ["bucket", "slice", "lane"]
    index = (
        _salt_skewed_buckets(index_entries, skewed_buckets, "slice", "lane")
        .groupBy(*join_keys)
        .agg(F.collect_list("code").alias("members"))
    )
    probes = _salt_skewed_buckets(
        codes.mapInArrow(generate_probe_batches, "code long, bucket long"),
        skewed_buckets,
        "lane",
        "slice",
    )
    # Force a sort-merge join: Spark sizes both sides from `codes` and would broadcast one with dozens of rows per code.
    candidates = probes.join(index.hint("merge"), join_keys)
    return candidates.select("code", "members").mapInArrow(
        verify_candidates, "node long, peer long"
    )


def compute_bit_correlations(codes: DataFrame, n_codes: int) -> np.ndarray:
    """Return the absolute correlation of each pair of bits over all codes, or 0 where a bit is constant."""

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cooccurrences = np.zeros((N_BITS, N_BITS))
        for batch in batches:
            bits = (batch["code"].to_numpy()[:, None] >> np.arange(N_BITS) & 1).astype(
                float
            )
            cooccurrences += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(cooccurrences.size), "n": cooccurrences.ravel()}
        )

    cell_counts = (
        codes.mapInArrow(count_cooccurrences, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    joint_probs = (
        cell_counts.toArrow().sort_by("cell")["n"].to_numpy().reshape(N_BITS, N_BITS)
        / n_codes
    )
    marginals = joint_probs.diagonal()
    stddev = np.sqrt(marginals * (1 - marginals))
    return np.abs(joint_probs - np.outer(marginals, marginals)) / np.maximum(
        np.outer(stddev, stddev), 1e-12
    )


def group_correlated_bits(
    correlations: np.ndarray, n_groups: int
) -> list[BitPositions]:
    """Greedily build evenly sized groups of correlated bits, seeding each with the most correlated unassigned pair."""
    affinity = correlations * (1 - np.eye(N_BITS))
    unassigned, groups = list(range(N_BITS)), []
    for remaining_groups in range(n_groups, 0, -1):
        size = math.ceil(len(unassigned) / remaining_groups)
        group = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(affinity[np.ix_(unassigned, group)].sum(axis=1).argmax())
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds as ``[partition, code]``, given ``costs[partition, threshold + 1, code]``.

    A threshold ``t`` uses ``t + 1`` units of a budget of ``max_distance + 1``. ``min_costs[u]`` is the minimum cost of
    allocating ``u`` units to the partitions processed so far.
    """
    n_partitions, n_budgets, n_codes = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[units::-1] + cost[: units + 1] for units in range(n_budgets)
        ]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    allocation = np.zeros((n_partitions, n_codes), int)
    allocation[0] = n_budgets - 1
    for partition in range(n_partitions - 1, 0, -1):
        allocation[partition] = backpointers[partition - 1][
            allocation[0], np.arange(n_codes)
        ]
        allocation[0] -= allocation[partition]
    return allocation - 1


def _extract_bit_keys(codes: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum((codes >> bit & 1) << offset for offset, bit in enumerate(bits))


def _explode_buckets(bit_groups: Sequence[BitPositions]) -> Column:
    """Explode to one row per bit group. ``bucket`` packs the group index (high bits) and the code's key (low bits)."""
    key_exprs = (
        " | ".join(
            f"(((code >> {bit}) & 1) << {offset})" for offset, bit in enumerate(bits)
        )
        for bits in bit_groups
    )
    return F.explode(
        F.array(
            *(
                F.expr(key_expr) + (group_id << _KEY_BITS)
                for group_id, key_expr in enumerate(key_exprs)
            )
        )
    ).alias("bucket")


def _build_partition_histograms(
    codes: DataFrame, bit_groups: Sequence[BitPositions], max_distance: int
) -> list[BitPartition]:
    """Count codes by key for each bit chunk. The histograms have a fixed size of at most 2 ** 18 counts."""
    chunks_by_group = [
        [
            chunk.tolist()
            for chunk in np.array_split(g, math.ceil(len(g) / _HISTOGRAM_BITS))
        ]
        for g in bit_groups
    ]
    all_chunks = [chunk for chunks in chunks_by_group for chunk in chunks]
    bucket_counts = (
        codes.select(_explode_buckets(all_chunks)).groupBy("bucket").count().toArrow()
    )
    chunk_ids, keys = np.divmod(bucket_counts["bucket"].to_numpy(), 1 << _KEY_BITS)

    def build_distance_histogram(chunk: BitPositions) -> np.ndarray:
        in_chunk = chunk_ids == all_chunks.index(chunk)
        all_keys = np.arange(1 << len(chunk))
        counts = np.zeros((max_distance + 1, len(all_keys)), np.float32)
        counts[0, keys[in_chunk]] = bucket_counts["count"].to_numpy()[in_chunk]
        for offset in range(len(chunk)):
            counts[1:] += counts[:-1, all_keys ^ (1 << offset)]
        return counts

    return [
        BitPartition(chunks, [build_distance_histogram(chunk) for chunk in chunks])
        for chunks in chunks_by_group
    ]


def _generate_probes(
    codes: np.ndarray, partitions: Sequence[BitPartition]
) -> Iterator[pa.RecordBatch]:
    """Yield batches that pair each code with every bucket within its threshold in each bit partition."""
    thresholds = allocate_thresholds(
        np.array([partition.costs(codes) for partition in partitions])
    )
    for partition_id, partition in enumerate(partitions):
        buckets = _extract_bit_keys(codes, partition.bits) + (partition_id << _KEY_BITS)
        bit_masks = [1 << offset for offset in range(len(partition.bits))]
        for radius in range(
            min(thresholds[partition_id].max(initial=-1), len(bit_masks)) + 1
        ):
            flip_masks = np.array(
                [sum(flipped_bits) for flipped_bits in combinations(bit_masks, radius)]
            )
            probe_rows = np.flatnonzero(thresholds[partition_id] >= radius)
            for batch_rows in np.array_split(
                probe_rows,
                math.ceil(len(probe_rows) * len(flip_masks) / _PROBES_PER_BATCH),
            ):
                probe_buckets = (buckets[batch_rows, None] ^ flip_masks).ravel()
                yield pa.record_batch(
                    {
                        "code": codes[batch_rows].repeat(len(flip_masks)),
                        "bucket": probe_buckets,
                    }
                )


def _find_skewed_buckets(
    index_entries: DataFrame, sampled_probes: DataFrame
) -> DataFrame:
    """Return buckets larger than one tile, with salt counts for their codes (``n_slices``) and probes (``n_lanes``)."""
    bucket_rows = index_entries.withColumn("is_probe", F.lit(False)).unionByName(
        sampled_probes.withColumn("is_probe", F.lit(True))
    )
    salt_counts = bucket_rows.groupBy("bucket").agg(
        F.ceil(F.count_if(~F.col("is_probe")) / TILE_CODES).alias("n_slices"),
        F.ceil(F.count_if("is_probe") * _PROBE_SAMPLING / TILE_PROBES).alias("n_lanes"),
    )
    return salt_counts.where(F.greatest("n_slices", "n_lanes") > 1)


def _salt_skewed_buckets(
    df: DataFrame, skewed_buckets: Lookup, salt_col: str, replica_col: str
) -> DataFrame:
    """Salt each bucket's rows by hash into ``salt_col``, and replicate them for every value of ``replica_col``."""
    n_salts, n_replicas = (
        F.greatest(F.col(f"n_{name}s").cast("int"), F.lit(1))
        for name in (salt_col, replica_col)
    )
    return skewed_buckets.join(df, "left").select(
        "code",
        "bucket",
        F.pmod(F.hash("code"), n_salts).alias(salt_col),
        F.explode(F.sequence(F.lit(0), n_replicas - 1)).alias(replica_col),
    )
