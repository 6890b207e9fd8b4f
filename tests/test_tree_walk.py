import numpy as np
import pyarrow as pa

from seriesml.functions import trees
from seriesml.functions.trees import NODE_COLUMNS, PruningSettings


def test_each_tree_is_traversed_once_for_all_pruning_settings(monkeypatch):
    nodes = [
        (0, 0, 0.5, 1, 2, 10, 0.5, 1.0),
        (1, -1, 0.0, -1, -1, 4, 0.0, 0.0),
        (2, 1, 0.5, 3, 4, 6, 0.75, 1.0),
        (3, -1, 0.0, -1, -1, 3, 0.25, 0.0),
        (4, -1, 0.0, -1, -1, 3, 1.0, 0.0),
    ]
    node_rows = [
        dict(zip(NODE_COLUMNS, (tree_id, *node)))
        for tree_id in range(2)
        for node in nodes
    ]
    visited_roots, original_walk = [], trees._walk
    monkeypatch.setattr(
        trees,
        "_walk",
        lambda *args: visited_roots.append(args[-1]) or original_walk(*args),
    )
    pruning_settings = [
        PruningSettings(2, 2, 2),
        PruningSettings(1, 2, 2),
        PruningSettings(2, 1, 2),
        PruningSettings(1, 2, 7),
        PruningSettings(2, 2, 11),
    ]
    vote_fn = trees.make_vote_function(
        trees.build_tree_arrays(pa.Table.from_pylist(node_rows)), pruning_settings
    )
    votes = vote_fn(np.array([[0.0, 0.0], [1.0, 0.0], [1.0, 1.0]]))
    assert votes.tolist() == [
        [0, 0, 0, 0, 1],
        [0.5, 0.25, 1.5, 0.75, 1],
        [2, 1, 1.5, 0.75, 1],
    ]
    assert visited_roots == [0, 5]
