"""Traverse pruned decision trees for one Arrow batch of rows.

MLlib's own predictor always descends to a leaf. Stopping earlier implements ``min_samples_split``, which MLlib lacks,
and lets a hyperparameter search evaluate many smaller forests from a single fully grown one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NODE_COLUMNS = (
    "tree",
    "node",
    "feature",
    "threshold",
    "left",
    "right",
    "n_rows",
    "probability",
    "impurity_decrease",
)
BYTES_PER_NODE = 60


class PruningSettings(NamedTuple):
    """Use the first ``n_trees``, and treat nodes at ``max_depth`` or with fewer than ``min_rows`` as leaves."""

    n_trees: int
    max_depth: int
    min_rows: int


class TreeArrays(NamedTuple):
    """Unpruned trees as arrays with one entry per node (two for ``children``). ``rows_split`` is 0 for a leaf."""

    roots: np.ndarray
    tree: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    rows_split: np.ndarray
    probability: np.ndarray
    impurity_decrease: np.ndarray


def build_tree_arrays(nodes: pa.Table) -> TreeArrays:
    """Build tree arrays from a table of ``NODE_COLUMNS``, where each tree's node ids start from 0 at the root."""
    nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
    tree, node, feature, threshold, left, right, n_rows, *statistics = (
        nodes[name].to_numpy() for name in NODE_COLUMNS
    )
    root = np.arange(len(node)) - node
    children = np.column_stack([root + left, root + right])
    rows_split = np.where(left < 0, 0, n_rows)
    return TreeArrays(
        root[node == 0],
        tree,
        feature.astype(np.intp),
        threshold,
        children,
        rows_split,
        *statistics,
    )


def compute_split_levels(trees: TreeArrays, pruning: PruningSettings) -> np.ndarray:
    """Return the level (1 at the root) of each node that is still a split after pruning, and 0 for all others.

    As in MLlib, sibling leaves that predict the same class are merged.
    """
    levels = []
    nodes = trees.roots[trees.tree[trees.roots] < pruning.n_trees]
    while len(levels) < pruning.max_depth and len(
        nodes := nodes[trees.rows_split[nodes] >= pruning.min_rows]
    ):
        levels.append(nodes)
        nodes = trees.children[nodes].ravel()
    split_levels = np.zeros(len(trees.tree), np.int8)
    is_positive = trees.probability > 0.5
    for level, nodes in reversed(list(enumerate(levels, 1))):
        left, right = trees.children[nodes].T
        split_levels[nodes] = level * (
            (split_levels[left] + split_levels[right] > 0)
            | (is_positive[left] != is_positive[right])
        )
    return split_levels


def make_vote_function(
    trees: TreeArrays, prunings: Sequence[PruningSettings]
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that sums the trees' class 1 probabilities for each row and pruning setting.

    A row traverses each tree once, as deep as any setting allows. The node reached determines the result for the rest.
    """
    n_trees = max(pruning.n_trees for pruning in prunings)
    unique_prunings = list(
        dict.fromkeys(pruning._replace(n_trees=n_trees) for pruning in prunings)
    )
    unique_indices = [
        unique_prunings.index(pruning._replace(n_trees=n_trees)) for pruning in prunings
    ]
    is_split = np.column_stack(
        [compute_split_levels(trees, pruning) > 0 for pruning in unique_prunings]
    )
    split_by_any = is_split.any(axis=1)
    roots = trees.roots[trees.tree[trees.roots] < n_trees]
    n_trees_used = np.searchsorted(
        trees.tree[roots], [pruning.n_trees for pruning in prunings]
    )

    probability = trees.probability[:, None].repeat(len(unique_prunings), axis=1)
    nodes = roots
    while len(nodes := nodes[split_by_any[nodes]]):
        for children in trees.children[nodes].T:
            probability[children] = np.where(
                is_split[nodes], probability[children], probability[nodes]
            )
        nodes = trees.children[nodes].ravel()

    def sum_votes(rows: np.ndarray) -> np.ndarray:
        feature_values = np.ascontiguousarray(rows.T)
        running_sums = np.zeros((len(rows), len(unique_prunings)))
        totals = np.zeros((len(rows), len(prunings)))
        for n_traversed, root in enumerate(roots, 1):
            running_sums += probability.take(
                _walk(trees, split_by_any, feature_values, root), axis=0
            )
            for pruning_index in np.flatnonzero(n_trees_used == n_traversed):
                totals[:, pruning_index] = running_sums[
                    :, unique_indices[pruning_index]
                ]
        return totals

    return sum_votes


def _walk(
    trees: TreeArrays, is_split: np.ndarray, feature_values: np.ndarray, root: int
) -> np.ndarray:
    """Traverse one tree and return each row's terminal node."""
    n_rows = feature_values.shape[1]
    terminal_nodes = np.full(n_rows, root)
    rows, nodes = np.arange(n_rows), terminal_nodes
    while len(active_indices := np.flatnonzero(is_split[nodes])):
        rows = rows[active_indices]
        nodes = nodes[active_indices]
        goes_right = (
            feature_values.take(trees.feature[nodes] * n_rows + rows)
            > trees.threshold[nodes]
        )
        terminal_nodes[rows] = nodes = trees.children.take(2 * nodes + goes_right)
    return terminal_nodes
