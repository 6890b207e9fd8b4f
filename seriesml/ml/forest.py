"""Random forest classifier. MLlib trains the trees in fixed-size subforests and scores with them in the JVM."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.concurrency import run_concurrently
from seriesml.functions.columns import with_pushdown_barrier
from seriesml.functions.trees import PruningSettings
from seriesml.ml.examples import (
    FEATURES,
    MAX_TRAINING_ROWS,
    VECTOR,
    TrainingExamples,
    examples,
)
from seriesml.ml.persistence import StoredModel
from seriesml.ml.pruning import PrunableForest
from seriesml.schema import LABEL

SEED = 42
# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30
# Subforests of this size are trained concurrently. Seeds do not depend on the cluster or the number of subforests.
TREES_PER_FIT = 25
# MLlib adds the partition index to the seed, so subforest seeds must be far apart.
_SEED_SPACING = 1_000_003


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    ``class_weight`` is ``"balanced"`` or ``None``, and ``criterion`` is ``"gini"`` or ``"entropy"``. ``max_features``
    is the number of features considered per split: ``"sqrt"`` or ``"log2"`` of the total (rounded down), ``"all"``, or
    a count. With ``bootstrap``, each tree samples about as many rows as the training set has, scaled by
    ``max_samples`` if set, and leaf and split sizes count these samples. ``max_bins`` is the number of quantiles per
    feature that are candidate split points.

    Tree size grows with the number of training rows, and the trees are held in a single process during training.
    ``max_training_rows`` therefore caps those rows only: features, means, bounds, scores and metrics use all rows.
    """

    class_weight: str | None = "balanced"
    max_depth: int | None = None
    min_samples_leaf: int = 1
    min_samples_split: int = 2
    n_estimators: int = 100
    criterion: str = "gini"
    max_features: str | int = "sqrt"
    bootstrap: bool = True
    max_samples: float | None = None
    max_bins: int = 32
    min_weight_fraction_leaf: float = 0.0
    max_training_rows: int = MAX_TRAINING_ROWS

    def __post_init__(self) -> None:
        object.__setattr__(self, "max_features", str(self.max_features))
        invalid_names = [
            name
            for name, value in asdict(self).items()
            if not _is_valid_setting(name, value)
        ]
        if invalid_names:
            raise ValueError(
                f"Unusable forest setting {invalid_names[0]}={getattr(self, invalid_names[0])!r}"
            )
        if self.max_samples is not None and not self.bootstrap:
            raise ValueError("The forest setting max_samples needs bootstrap")

    @classmethod
    def from_names(cls, params: Mapping[str, object]) -> ForestSettings:
        unknown_names = sorted(params.keys() - asdict(cls()).keys())
        if unknown_names:
            raise ValueError(f"Unknown forest setting '{unknown_names[0]}'")
        return cls(**params)

    @classmethod
    def from_stored(cls, params: Mapping[str, object]) -> ForestSettings:
        """Build settings from a saved search. Null or invalid values use defaults (``None`` for ``class_weight``)."""
        valid_params = {
            name: value
            for name, value in params.items()
            if _is_valid_setting(name, value)
        }
        return cls.from_names({"class_weight": None, **valid_params})

    @property
    def pruning(self) -> PruningSettings:
        return PruningSettings(
            self.n_estimators,
            min(self.max_depth or MAX_TREE_DEPTH, MAX_TREE_DEPTH),
            self.min_samples_split,
        )

    @property
    def needs_pruning(self) -> bool:
        """Whether ``min_samples_split`` requires pruning. MLlib only guarantees twice the minimum leaf size."""
        return self.min_samples_split > 2 * self.min_samples_leaf

    def n_tried(self, n_features: int) -> int:
        subset_sizes = {
            "sqrt": math.isqrt(n_features),
            "log2": n_features.bit_length() - 1,
            "all": n_features,
        }
        return min(
            max(1, int(subset_sizes.get(self.max_features, self.max_features))),
            n_features,
        )


def _is_valid_setting(name: str, value: object) -> bool:
    match name, value:
        case "class_weight" | "max_depth" | "max_samples", None:
            return True
        case "class_weight", _:
            return value == "balanced"
        case "criterion", _:
            return value in ("gini", "entropy")
        case "bootstrap", _:
            return isinstance(value, bool)
        case "max_features", str():
            return value in ("sqrt", "log2", "all") or (
                value.isdecimal() and int(value) > 0
            )
        case "max_samples", int() | float():
            return 0 < value <= 1
        case "min_weight_fraction_leaf", int() | float():
            return 0 <= value < 0.5
    return isinstance(value, int) and value >= (
        2 if name in ("min_samples_split", "max_bins") else 1
    )


def fit_subforests(
    training_data: TrainingExamples,
    settings: ForestSettings,
    trees_per_fit: int = TREES_PER_FIT,
) -> list[RandomForestClassificationModel]:
    """Train the subforests concurrently, without pruning for ``min_samples_split``."""

    def fit_subforest(tree_offset: int) -> RandomForestClassificationModel:
        classifier = RandomForestClassifier(
            featuresCol=VECTOR,
            rawPredictionCol="_votes",
            probabilityCol="",
            predictionCol="",
            numTrees=min(trees_per_fit, settings.n_estimators - tree_offset),
            maxDepth=settings.pruning.max_depth,
            minInstancesPerNode=settings.min_samples_leaf,
            minWeightFractionPerNode=settings.min_weight_fraction_leaf,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(settings.n_tried(training_data.n_features)),
            impurity=settings.criterion,
            bootstrap=settings.bootstrap,
            subsamplingRate=settings.max_samples or 1.0,
            cacheNodeIds=True,
            seed=SEED + tree_offset * _SEED_SPACING,
        )
        if settings.class_weight == "balanced":
            classifier.setWeightCol("weight")
        return classifier.fit(training_data.rows)

    return run_concurrently(
        training_data.rows.sparkSession,
        fit_subforest,
        range(0, settings.n_estimators, trees_per_fit),
    )


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the ``probability`` of class 1 and the more probable class as ``predicted``. Ties resolve to 0."""
    scored_df = df.drop("probability").select(
        "*", with_pushdown_barrier(probability.alias("probability"))
    )
    return scored_df.withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


class ForestClassifier(Estimator):
    """Trains a forest to predict ``label`` from the ``features`` array. Rows not labelled 0 or 1 are skipped."""

    def __init__(
        self,
        settings: ForestSettings = ForestSettings(),
        id_col: str = "row_id",
        label: str = LABEL,
    ):
        super().__init__()
        self.settings = settings
        self.id_col = id_col
        self.label = label

    def _fit(self, dataset: DataFrame) -> StoredModel:
        with examples(
            dataset, self.id_col, self.label, self.settings.max_training_rows
        ) as training_data:
            return self._learn(training_data)

    def _learn(self, training_data: TrainingExamples) -> StoredModel:
        subforests = fit_subforests(training_data, self.settings)
        if self.settings.needs_pruning:
            return PrunedForestModel(
                self.settings,
                self.label,
                PrunableForest.of(training_data.rows.sparkSession, subforests),
            )
        return ForestModel(self.settings, self.label, subforests)


class ForestModel(StoredModel):
    """Fitted forest that scores with MLlib's native predictor. See :func:`with_prediction` for the output columns."""

    def __init__(
        self,
        settings: ForestSettings,
        label: str,
        groups: Sequence[RandomForestClassificationModel],
    ):
        super().__init__()
        self.settings = settings
        self.label = label
        self.groups = groups

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes_df = dataset.withColumns(
            {VECTOR: array_to_vector(F.col(FEATURES)), "_sum": F.lit(0.0)}
        )
        for subforest in self.groups:
            votes_df = subforest.transform(votes_df).withColumn(
                "_sum", F.col("_sum") + vector_to_array("_votes")[1]
            )
            votes_df = votes_df.drop("_votes")
        return with_prediction(
            votes_df.drop(VECTOR), F.col("_sum") / self.n_trees
        ).drop("_sum")

    @property
    def n_trees(self) -> int:
        return sum(subforest.getNumTrees for subforest in self.groups)

    @property
    def depth(self) -> int:
        """The depth of the deepest tree."""
        return max(tree.depth for subforest in self.groups for tree in subforest.trees)

    def importances(self, feature_names: Sequence[str]) -> DataFrame:
        """Return each ``feature``'s mean normalized impurity decrease, ranked in ``place`` (1 is the highest)."""
        return _rank_feature_importances(
            feature_names,
            sum(
                subforest.getNumTrees * subforest.featureImportances.toArray()
                for subforest in self.groups
            ),
        )

    def _state(self):
        subforests = {f"trees{i}": subforest for i, subforest in enumerate(self.groups)}
        return {"forest": asdict(self.settings), "label": self.label}, subforests

    @classmethod
    def _restore(cls, settings, parts):
        return cls(
            ForestSettings(**settings["forest"]),
            settings["label"],
            list(parts.values()),
        )


class PrunedForestModel(StoredModel):
    """Like :class:`ForestModel`, but pruned to a ``min_samples_split`` that MLlib cannot enforce."""

    def __init__(self, settings: ForestSettings, label: str, trees: PrunableForest):
        super().__init__()
        self.settings = settings
        self.label = label
        self.trees = trees
        self.n_trees = trees.n_trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.trees.with_probabilities(dataset, [self.settings.pruning])
        return with_prediction(scored_df, F.col("probabilities")[0]).drop(
            "probabilities"
        )

    @property
    def depth(self) -> int:
        return self.trees.depth(self.settings.pruning)

    def importances(self, feature_names: Sequence[str]) -> DataFrame:
        return _rank_feature_importances(
            feature_names,
            self.trees.impurity_shares(self.settings.pruning, len(feature_names)),
        )

    def _state(self):
        return {"forest": asdict(self.settings), "label": self.label}, {
            "nodes": self.trees.nodes
        }

    @classmethod
    def _restore(cls, settings, parts):
        forest_settings = ForestSettings(**settings["forest"])
        return cls(
            forest_settings,
            settings["label"],
            PrunableForest(parts["nodes"], forest_settings.n_estimators),
        )


def _rank_feature_importances(
    feature_names: Sequence[str], importances: np.ndarray
) -> DataFrame:
    table = pa.table(
        {
            "feature": list(feature_names),
            "importance": importances / (importances.sum() or 1),
        }
    )
    sorted_table = table.sort_by(
        [("importance", "descending"), ("feature", "ascending")]
    )
    ranks = pa.array(range(1, len(feature_names) + 1), pa.int32())
    return SparkSession.active().createDataFrame(
        sorted_table.append_column("place", ranks)
    )
