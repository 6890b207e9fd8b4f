"""A soft-voting ensemble of a random forest, gradient-boosted trees and logistic regression fitted on the same rows."""

from __future__ import annotations

import operator
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesml.concurrency import run_concurrently
from seriesml.ml.examples import FEATURES, VECTOR, TrainingExamples
from seriesml.ml.forest import SEED, ForestClassifier, with_prediction
from seriesml.ml.persistence import StoredModel

ENSEMBLE_MEMBERS = ("forest", "boosted", "linear")


class EnsembleClassifier(ForestClassifier):
    """Fits the ensemble. ``settings`` configures the forest, but ``max_training_rows`` applies to all three members."""

    def _learn(self, examples: TrainingExamples) -> EnsembleModel:
        gbt = GBTClassifier(
            featuresCol=VECTOR, maxIter=30, maxDepth=5, stepSize=0.2, seed=SEED
        )
        lr = LogisticRegression(featuresCol=VECTOR, maxIter=50, regParam=1e-3)
        tasks = (
            partial(super()._learn, examples),
            *(partial(estimator.fit, examples.rows) for estimator in (gbt, lr)),
        )
        return EnsembleModel(
            *run_concurrently(examples.rows.sparkSession, operator.call, tasks)
        )


class EnsembleModel(StoredModel):
    """Adds each member's score as ``<member>_probability``, their mean as ``probability``, and ``predicted``."""

    def __init__(self, forest: StoredModel, boosted: Model, linear: Model):
        super().__init__()
        self.forest = forest
        self.boosted = boosted
        self.linear = linear
        self.settings = forest.settings
        self.label = forest.label

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored = self.forest.transform(dataset).withColumnRenamed(
            "probability", "forest_probability"
        )
        scored = scored.withColumn(VECTOR, array_to_vector(F.col(FEATURES)))
        for name, member in (
            ("boosted_probability", self.boosted),
            ("linear_probability", self.linear),
        ):
            params = {
                member.probabilityCol: "_classes",
                member.rawPredictionCol: "",
                member.predictionCol: "",
            }
            scored = (
                member.transform(scored, params)
                .withColumn(name, vector_to_array("_classes")[1])
                .drop("_classes")
            )
        mean_probability = sum(
            F.col(f"{name}_probability") for name in ENSEMBLE_MEMBERS
        ) / len(ENSEMBLE_MEMBERS)
        return with_prediction(scored.drop(VECTOR), mean_probability)

    def _state(self):
        return {}, {name: getattr(self, name) for name in ENSEMBLE_MEMBERS}

    @classmethod
    def _restore(cls, settings, submodels):
        return cls(**submodels)
