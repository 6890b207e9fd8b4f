"""Prune a trained forest to fewer trees, a lower maximum depth or a larger minimum split size."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from seriesml.concurrency import run_concurrently
from seriesml.functions.columns import safe_divide
from seriesml.functions.trees import (
    BYTES_PER_NODE,
    NODE_COLUMNS,
    PruningSettings,
    TreeArrays,
    build_tree_arrays,
    compute_split_levels,
    make_vote_function,
)
from seriesml.ml.examples import FEATURES
from seriesml.operators.wide import Batches, WideRows, as_dataframe, as_list_array
from seriesml.settings import get_broadcast_bytes
from seriesml.storage import materialize, new_scratch_path


class PrunableForest:
    """A forest stored as a ``nodes`` DataFrame with one row per tree node."""

    def __init__(self, nodes: DataFrame, n_trees: int):
        self.nodes, self.n_trees = nodes, n_trees
        self._whole: Broadcast | None = None

    @classmethod
    def of(
        cls, spark: SparkSession, subforests: Sequence[RandomForestClassificationModel]
    ) -> PrunableForest:
        tree_offsets = list(
            accumulate((subforest.getNumTrees for subforest in subforests), initial=0)
        )
        node_dfs = run_concurrently(
            spark,
            lambda args: _extract_nodes(spark, *args),
            zip(subforests, tree_offsets),
        )
        return cls(reduce(DataFrame.union, node_dfs), tree_offsets[-1])

    def with_probabilities(
        self, rows: DataFrame | WideRows, prunings: Sequence[PruningSettings]
    ) -> DataFrame:
        """Add class 1 ``probabilities``, one per pruning. ``WideRows`` are scored in the task that computes them."""
        if isinstance(rows, WideRows) and self._n_parts() == 1:
            return _append_votes_in_batches(rows, next(self._parts()), prunings)
        df = as_dataframe(rows).withColumn("_votes", F.lit([0.0] * len(prunings)))
        previous_chunk = None
        for chunk in self._parts():
            if previous_chunk is not None:
                df = materialize(df)
                previous_chunk.unpersist()
            df = df.withColumn(
                "_votes", _make_votes_udf(chunk, prunings)(FEATURES, "_votes")
            )
            previous_chunk = chunk
        probabilities = (
            F.col("_votes")[i] / pruning.n_trees for i, pruning in enumerate(prunings)
        )
        return df.withColumn("probabilities", F.array(*probabilities)).drop("_votes")

    def depth(self, pruning: PruningSettings) -> int:
        return int(max(levels.max() for _, levels in self._pruned(pruning)))

    def n_nodes(self, prunings: Sequence[PruningSettings]) -> list[int]:
        counts = np.array([pruning.n_trees for pruning in prunings])
        for chunk in self._parts():
            counts += [
                2
                * np.count_nonzero(
                    compute_split_levels(TreeArrays(*chunk.value), pruning)
                )
                for pruning in prunings
            ]
        return counts.tolist()

    def impurity_shares(self, pruning: PruningSettings, n_features: int) -> np.ndarray:
        """Return each feature's impurity decrease, normalized per tree and summed over the trees."""
        importances = np.zeros(n_features)
        for trees, levels in self._pruned(pruning):
            tree_ids = trees.tree[levels > 0]
            decrease = trees.impurity_decrease[levels > 0]
            importances += np.bincount(
                trees.feature[levels > 0],
                decrease / np.bincount(tree_ids, decrease)[tree_ids],
                n_features,
            )
        return importances

    def _pruned(
        self, pruning: PruningSettings
    ) -> Iterator[tuple[TreeArrays, np.ndarray]]:
        for chunk in self._parts():
            trees = TreeArrays(*chunk.value)
            yield trees, compute_split_levels(trees, pruning)

    def _n_parts(self) -> int:
        size_bytes = self.nodes.count() * BYTES_PER_NODE
        return min(
            self.n_trees,
            math.ceil(size_bytes / get_broadcast_bytes(self.nodes.sparkSession)),
        )

    def _parts(self) -> Iterator[Broadcast]:
        """Yield the trees as broadcast variables, in chunks if the forest exceeds the broadcast size limit."""
        if self._whole is None:
            if (n_chunks := self._n_parts()) > 1:
                for tree_ids in np.array_split(range(self.n_trees), n_chunks):
                    yield _broadcast_trees(
                        self.nodes.where(F.col("tree").isin(tree_ids.tolist()))
                    )
                return
            self._whole = _broadcast_trees(self.nodes)
        yield self._whole


def _extract_nodes(
    spark: SparkSession, subforest: RandomForestClassificationModel, tree_offset: int
) -> DataFrame:
    # MLlib only exposes tree nodes to Python through the saved model.
    model_path = new_scratch_path(spark)
    subforest.save(model_path)
    node = F.col("nodeData")
    weight = node["impurityStats"][0] + node["impurityStats"][1]
    return spark.read.parquet(f"{model_path}/data").select(
        (F.col("treeID") + tree_offset).alias("tree"),
        node["id"].alias("node"),
        node["split"]["featureIndex"].alias("feature"),
        F.zeroifnull(F.get(node["split"]["leftCategoriesOrThreshold"], 0)).alias(
            "threshold"
        ),
        node["leftChild"].alias("left"),
        node["rightChild"].alias("right"),
        node["rawCount"].alias("n_rows"),
        safe_divide(node["impurityStats"][1], weight).alias("probability"),
        (node["gain"] * weight).alias("impurity_decrease"),
    )


def _broadcast_trees(nodes: DataFrame) -> Broadcast:
    # A plain tuple of arrays can be unpickled without this package.
    return nodes.sparkSession.sparkContext.broadcast(
        tuple(build_tree_arrays(nodes.select(*NODE_COLUMNS).toArrow()))
    )


def _append_votes_in_batches(
    rows: WideRows, trees: Broadcast, prunings: Sequence[PruningSettings]
) -> DataFrame:
    def score_batches(batches: Batches) -> Batches:
        vote_fn = make_vote_function(TreeArrays(*trees.value), prunings)
        n_trees = [pruning.n_trees for pruning in prunings]
        for batch in batches:
            probabilities = (
                vote_fn(batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1))
                / n_trees
            )
            yield batch.append_column("probabilities", as_list_array(probabilities.T))

    output_field = StructField("probabilities", ArrayType(DoubleType()))
    return rows.then(score_batches, StructType([*rows.schema, output_field])).to_frame()


def _make_votes_udf(trees: Broadcast, prunings: Sequence[PruningSettings]):
    @F.arrow_udf("array<double>")
    def add_votes(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        vote_fn = make_vote_function(TreeArrays(*trees.value), prunings)
        for features, previous_votes in batches:
            feature_matrix = features.flatten().to_numpy().reshape(len(features), -1)
            total_votes = (
                vote_fn(feature_matrix).ravel() + previous_votes.flatten().to_numpy()
            )
            yield pa.ListArray.from_arrays(
                np.arange(len(feature_matrix) + 1, dtype=np.int32) * len(prunings),
                total_votes,
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate the forest for every use of its result.
    return add_votes.asNondeterministic()
