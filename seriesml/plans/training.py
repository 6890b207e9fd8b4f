"""Jobs that fit a model on the training split and save it by name in ``output/models``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesml.ml.classifier import Classifier, ModelInput, ModelStore, TrainingSet
from seriesml.ml.features import FeatureStage
from seriesml.ml.forest import ForestClassifier, ForestSettings
from seriesml.ml.search import (
    STANDARD_GRID,
    Grid,
    SearchResults,
    SearchStore,
    search_grid,
)
from seriesml.operators.curves import compute_metrics, build_threshold_table
from seriesml.operators.splits import split_by_time
from seriesml.schema import LABEL, N_FOLDS, SERIES, TEST_FRACTION
from seriesml.sources.tables import load_readings
from seriesml.storage import materialize


def get_model_store(spark: SparkSession, output: str) -> ModelStore:
    """Return the model store under ``output``, which training jobs write to and all other jobs read from."""
    return ModelStore(spark, f"{output}/models")


@dataclass(frozen=True)
class TrainingResult:
    """A saved model and its training set."""

    load: Callable[[], Classifier]
    training: TrainingSet

    @cached_property
    def model(self) -> Classifier:
        """The model, loaded from the model store on first access."""
        return self.load()

    def summary(self) -> DataFrame:
        """Return one row with the labelled training row counts, the forest size and the AUROC on all those rows."""
        scores_df = self.model.predict(self.training.readings).withColumn(
            LABEL, F.col(self.model.label)
        )
        metrics_df = compute_metrics(build_threshold_table(scores_df, ()), ())
        return metrics_df.select(
            F.col("n_scored").alias("n_train"),
            "n_positive",
            F.lit(len(self.model.scaler.kept_columns)).alias("n_features"),
            F.lit(self.model.learner.n_trees).alias("n_trees"),
            F.lit(self.model.learner.depth).alias("depth"),
            F.col("auroc").alias("train_auroc"),
        )


def fit_and_store(
    readings: DataFrame,
    model_name: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
    stage: FeatureStage | None = None,
    label: str = LABEL,
    classifier_cls: type[ForestClassifier] = ForestClassifier,
    given: ModelInput | None = None,
) -> TrainingResult:
    """Fit a model on all the readings and save it.

    The readings must have a non-null series key and timestamp. Pass ``given`` to reuse a precomputed model input
    instead of deriving it from the readings.
    """
    given = given or TrainingSet.derive(readings, stage).model_input(
        label, settings.max_training_rows
    )
    model_store = get_model_store(readings.sparkSession, output)
    version = model_store.save(model_name, given.fit(settings, classifier_cls))
    return TrainingResult(
        partial(model_store.load, model_name, version),
        TrainingSet(given.features, readings),
    )


def _load_training_rows(
    spark: SparkSession,
    source: DataFrame | str,
    test_fraction: float,
    stage: FeatureStage | None,
) -> DataFrame:
    return split_by_time(
        load_readings(spark, source),
        test_fraction,
        stage.spec.series if stage else SERIES,
    ).train


def train(
    spark: SparkSession,
    source: DataFrame | str,
    model_name: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
    stage: FeatureStage | None = None,
    test_fraction: float = TEST_FRACTION,
    label: str = LABEL,
) -> TrainingResult:
    """Fit and save a single forest on the training split, with class balancing by default."""
    train_df = _load_training_rows(spark, source, test_fraction, stage)
    return fit_and_store(train_df, model_name, output, settings, stage, label)


def tune_and_train(
    spark: SparkSession,
    source: DataFrame | str,
    model_name: str,
    output: str,
    grid: Grid | Sequence[Grid] = STANDARD_GRID,
    n_folds: int = N_FOLDS,
    stage: FeatureStage | None = None,
    test_fraction: float = TEST_FRACTION,
    label: str = LABEL,
    decimals: int | None = None,
) -> tuple[SearchResults, TrainingResult]:
    """Run a grid search on the training split, then refit the best candidate on the whole split.

    Candidates are ranked by mean positive-class F1, rounded to ``decimals`` places if set. Results are saved to
    ``output/search``. If results already exist there, the search is skipped even if the grid or input has changed.
    """
    train_df = _load_training_rows(spark, source, test_fraction, stage)
    run_search = partial(
        search_grid, train_df, grid, n_folds, stage, label=label, for_refit=True
    )
    results = SearchStore(spark, f"{output}/search", decimals).load_or_run(run_search)
    best_settings = results.best_settings()
    return results, fit_and_store(
        train_df,
        model_name,
        output,
        best_settings,
        stage,
        label,
        given=results.refit_input,
    )


def train_from_search(
    spark: SparkSession,
    source: DataFrame | str,
    results: SearchResults,
    model_name: str,
    output: str,
) -> DataFrame:
    """Fit the best candidate from saved search results.

    Returns the candidate with its training summary, or an empty DataFrame if there are no trials.
    """
    best_df = materialize(results.overall_winner().drop("search_name"))
    best_row = best_df.first()
    summary_types = {"n_train": "long", "n_trees": "int", "train_auroc": "double"}
    summary = dict.fromkeys(summary_types)
    if best_row is not None:
        summary = (
            train(spark, source, model_name, output, results.settings_of(best_row))
            .summary()
            .first()
        )
    return best_df.withColumns(
        {
            name: F.lit(summary[name]).cast(data_type)
            for name, data_type in summary_types.items()
        }
    )
