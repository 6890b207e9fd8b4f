import itertools
from collections import Counter

import numpy as np
import pytest
import xxhash

from seriesml.llm import pigeonhole
from seriesml.llm.components import find_connected_components, build_star_forest
from seriesml.llm.queries import near_duplicates
from seriesml.llm.simhash import drop_near_duplicates
from seriesml.storage import materialize
from tests.llm.support import to_row_multiset, documents, generate_text
from tests.support import settings, table


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reachable(adjacency):
    """Label each node with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = min_labels
    return labels


def within_hamming_distance(fingerprints, max_distance):
    return (
        np.bitwise_count(
            fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
        )
        <= max_distance
    )


def generate_clustered_fingerprints(n_fingerprints):
    """Generate fingerprints from random walks that flip one to six bits per step.

    About half of the walks start with the same high bits (roughly 40), which skews the bucket sizes.
    """
    rng, fingerprints = np.random.default_rng(0), [0]
    while len(fingerprints) < n_fingerprints:
        start = (
            int(rng.integers(1 << rng.choice([24, 62]))) * 4
            if rng.random() < 0.1
            else fingerprints[-1]
        )
        fingerprints.append(
            start
            ^ sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, 7), replace=False)
            )
        )
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("distance", "n_partitions"), [(4, None), (4, 3), (2, 2), (5, 7)]
)
def test_spanning_edges_match_brute_force_components(
    spark, monkeypatch, distance, n_partitions
):
    monkeypatch.setattr(pigeonhole, "TILE_CODES", 8)
    monkeypatch.setattr(pigeonhole, "TILE_PROBES", 32)
    fingerprints = generate_clustered_fingerprints(1500)
    edges_df = pigeonhole.find_spanning_edges(
        table(spark, zip(fingerprints), "code long").coalesce(2), distance, n_partitions
    )
    nodes, peers = (
        np.searchsorted(fingerprints, column) for column in edges_df.toArrow().columns
    )
    reference_adjacency = within_hamming_distance(fingerprints, distance)
    adjacency = np.eye(len(fingerprints), dtype=bool)
    adjacency[nodes, peers] = adjacency[peers, nodes] = True
    assert (peers < nodes).all() and len(nodes) > 300
    np.testing.assert_array_equal(reachable(adjacency), reachable(reference_adjacency))


def test_probe_index_join_is_not_broadcast_despite_small_size_estimate(spark, capsys):
    fingerprints_df = materialize(spark.range(3000).selectExpr("xxhash64(id) AS code"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        edges_df = pigeonhole.find_spanning_edges(fingerprints_df, 4)
        edges_df.collect()
    edges_df.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    tile_joins = [
        line for line in final_plan.splitlines() if "Join" in line and "lane#" in line
    ]
    assert len(tile_joins) == 1 and "SortMergeJoin" in tile_joins[0]


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).random((3, 6, 40)).cumsum(axis=1)
    costs[:, 0] = 0
    allocations = pigeonhole.allocate_thresholds(costs) + 1
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(6), repeat=3)
        if sum(allocation) == 5
    ]
    for i in range(40):
        assert tuple(allocations[:, i]) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )


def test_correlated_bits_share_a_partition(spark):
    rng = np.random.default_rng(2)
    bits = np.tile(rng.random((500, 4)) < 0.5, 16) ^ (rng.random((500, 64)) < 0.1)
    fingerprints_df = table(
        spark, zip((bits.astype(np.int64) << np.arange(64)).sum(axis=1)), "code long"
    )
    groups = pigeonhole.group_correlated_bits(
        pigeonhole.compute_bit_correlations(fingerprints_df, 500), 4
    )
    assert sorted(map(sorted, groups)) == [
        list(range(start, 64, 4)) for start in range(4)
    ]


def test_edge_batch_reduces_to_star_forest():
    nodes, roots = build_star_forest(
        np.array([9, 7, 5, 8, 8]), np.array([7, 5, -1, 2, 2])
    )
    assert dict(zip(nodes, roots)) == {5: -1, 7: -1, 9: -1, 8: 2}


def test_chain_and_star_components_are_rooted_at_min_node(spark):
    chain = np.random.default_rng(3).permutation(40).tolist()
    edges = [*zip(chain, chain[1:]), *((200, leaf) for leaf in range(100, 130))]
    components_df = find_connected_components(
        table(spark, [(max(edge), min(edge)) for edge in edges], "node long, peer long")
    )
    assert to_row_multiset(components_df) == Counter(
        [*((n, 0) for n in range(1, 40)), *((n, 100) for n in [*range(101, 130), 200])]
    )


def test_query_matches_all_pairs_comparison(spark, corpus):
    rows = sorted(corpus.documents, key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = np.array(
        [reference_fingerprint(text) for _, text, *_ in rows], np.uint64
    )
    roots = reachable(within_hamming_distance(fingerprints, 4))
    expected = Counter(
        (row[0], f"{fingerprint:016x}", rows[root][0])
        for row, fingerprint, root in zip(rows, fingerprints, roots)
    )
    assert to_row_multiset(near_duplicates(spark, corpus.folder)) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 50)
    assert (
        0
        < (
            reference_fingerprint(text) ^ reference_fingerprint(text + " a b")
        ).bit_count()
        <= 4
    )
    rows = [
        (5, text),
        (3, text + " a b"),
        (None, text),
        (7, other_text),
        (7, other_text),
        (9, None),
        (8, " "),
        (None, "x"),
    ]
    deduplicated_df = drop_near_duplicates(input_df := documents(spark, rows))
    assert deduplicated_df.columns == input_df.columns
    assert to_row_multiset(deduplicated_df, "doc_id") == Counter(
        [(3,), (7,), (8,), (None,)]
    )


def test_empty_table_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(near_duplicates(spark, empty_corpus.folder))
