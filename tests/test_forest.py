from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pytest import approx

from seriesml.ml.examples import VECTOR, examples
from seriesml.ml.forest import SEED, ForestClassifier, ForestSettings, PrunedForestModel
from seriesml.ml.pruning import PrunableForest
from seriesml.settings import BROADCAST_BYTES
from tests.support import column_values, collect_sorted_rows, settings, table

FEATURE_NAMES = ["signal", "weak", "noise", "constant"]
SETTINGS = ForestSettings(n_estimators=6, max_depth=7, min_samples_leaf=2)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = np.random.default_rng(0)
    rows = [
        (
            i,
            [*x, 1.0],
            None if i % 50 == 0 else int(x[0] + 0.3 * x[1] + rng.normal(0, 0.1) > 1),
        )
        for i, x in enumerate(rng.random((500, 3)))
    ]
    return table(spark, rows, "row_id long, features array<double>, process int")


@pytest.fixture(scope="module")
def forest(labelled):
    return ForestClassifier(SETTINGS).fit(labelled)


@pytest.fixture(scope="module")
def prunable(spark, forest):
    return PrunableForest.of(spark, forest.groups)


def count_nodes(model):
    return sum(group.totalNumNodes for group in model.groups)


def predict_probabilities(model, df):
    return column_values(
        collect_sorted_rows(model.transform(df), "row_id"), "probability"
    )


@pytest.mark.parametrize("walked", [False, True])
def test_scores_and_feature_importances_match_mllib(labelled, forest, prunable, walked):
    forest = PrunedForestModel(SETTINGS, "process", prunable) if walked else forest
    params = {
        "numTrees": 6,
        "maxDepth": 7,
        "minInstancesPerNode": 2,
        "featureSubsetStrategy": "2",
        "seed": SEED,
    }
    with examples(labelled) as training_data:
        mllib_model = RandomForestClassifier(
            featuresCol=VECTOR, weightCol="weight", **params
        ).fit(training_data.rows)
    scored_df = mllib_model.transform(
        labelled.withColumn(VECTOR, array_to_vector(F.col("features")))
    )
    expected = collect_sorted_rows(
        scored_df.select(
            "row_id", vector_to_array("probability")[1].alias("probability")
        ),
        "row_id",
    )
    assert predict_probabilities(forest, labelled) == approx(
        column_values(expected, "probability"), abs=1e-12
    )
    assert (forest.n_trees, forest.depth) == (
        6,
        max(tree.depth for tree in mllib_model.trees),
    )

    importances = collect_sorted_rows(forest.importances(FEATURE_NAMES), "place")
    assert column_values(importances, "feature") == FEATURE_NAMES
    assert column_values(importances, "importance") == approx(
        list(mllib_model.featureImportances.toArray())
    )


def test_forest_above_broadcast_threshold_scores_in_groups(
    spark, labelled, forest, prunable
):
    with settings(spark, {BROADCAST_BYTES: "5000"}):
        grouped_model = PrunedForestModel(
            SETTINGS, "process", PrunableForest(prunable.nodes, 6)
        )
        assert predict_probabilities(grouped_model, labelled) == approx(
            predict_probabilities(forest, labelled)
        )
        assert grouped_model.depth == forest.depth


def test_fit_is_independent_of_partitioning_and_row_order(labelled, forest):
    refit_model = ForestClassifier(SETTINGS).fit(
        labelled.repartition(5).sortWithinPartitions(F.desc("row_id"))
    )
    assert predict_probabilities(refit_model, labelled) == predict_probabilities(
        forest, labelled
    )


def test_fit_is_independent_of_cluster_size(spark, labelled, monkeypatch):
    def fit_and_predict(n_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_cores)
        with settings(spark, {"spark.sql.shuffle.partitions": str(n_cores)}):
            return predict_probabilities(
                ForestClassifier(replace(SETTINGS, n_estimators=60)).fit(labelled),
                labelled,
            )

    assert fit_and_predict(1) == fit_and_predict(64)


def test_pruned_candidate_matches_independent_fit(spark, labelled):
    large_settings = replace(SETTINGS, n_estimators=50)
    small_settings = replace(SETTINGS, n_estimators=25, max_depth=3)
    pruned_model = PrunedForestModel(
        small_settings,
        "process",
        PrunableForest.of(spark, ForestClassifier(large_settings).fit(labelled).groups),
    )
    assert predict_probabilities(pruned_model, labelled) == approx(
        predict_probabilities(ForestClassifier(small_settings).fit(labelled), labelled)
    )


def test_save_and_load_preserve_min_samples_split(labelled, forest, tmp_path):
    model = ForestClassifier(replace(SETTINGS, min_samples_split=200)).fit(labelled)
    model.save(str(tmp_path / "model"))
    loaded_model = PrunedForestModel.load(str(tmp_path / "model"))
    assert (
        predict_probabilities(loaded_model, labelled)
        == predict_probabilities(model, labelled)
        and loaded_model.depth < forest.depth
    )


def test_max_training_rows_limits_model_size_but_all_rows_are_scored(spark):
    def generate_noisy_data(n_rows):
        x = F.pmod(F.hash("id"), F.lit(1000)) / 1000
        label = (x + F.pmod(F.hash("id", F.lit(1)), F.lit(100)) / 200 > 1).cast("int")
        return (
            spark.range(n_rows)
            .select("id", F.array(x, F.sin("id")), label)
            .toDF("row_id", "features", "process")
        )

    capped_settings = ForestSettings(n_estimators=3, max_training_rows=500)
    baseline_model, downsampled_model = (
        ForestClassifier(capped_settings).fit(generate_noisy_data(n_rows))
        for n_rows in (500, 20_000)
    )
    assert count_nodes(downsampled_model) < 1.5 * count_nodes(baseline_model)
    assert (
        downsampled_model.transform(generate_noisy_data(20_000))
        .where("predicted = process")
        .count()
        > 16_000
    )
    with examples(generate_noisy_data(20_000), max_rows=500) as sample:
        assert (sample.rows.count(), sample.n_labelled) == (500, 20_000)
        assert dict(sample.rows.groupBy("label").sum("weight").collect()) == approx(
            {0: 250, 1: 250}
        )


def test_default_forest_scores_once_without_python_udfs(labelled, forest, capsys):
    forest.transform(labelled.repartition(2)).where("probability > 0.1").explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "parquet" not in plan
    assert plan.count("UDF(") == len(["to vector", "forest", "to array"])


@pytest.mark.parametrize(
    "change",
    [
        {"criterion": "entropy"},
        {"max_features": 4},
        {"bootstrap": False},
        {"max_samples": 0.5},
    ],
)
def test_hyperparameter_override_changes_predictions(labelled, forest, change):
    model = ForestClassifier(replace(SETTINGS, **change)).fit(labelled)
    assert predict_probabilities(model, labelled) != predict_probabilities(
        forest, labelled
    )


def test_min_weight_fraction_leaf_limits_tree_size(labelled):
    model = ForestClassifier(replace(SETTINGS, min_weight_fraction_leaf=0.2)).fit(
        labelled
    )
    assert (count_nodes(model) + 6) / 2 <= 6 * 5


def test_fit_accepts_single_class_but_raises_without_valid_labels(labelled):
    single_class_model = ForestClassifier(SETTINGS).fit(
        labelled.withColumn("process", F.lit(0))
    )
    assert set(predict_probabilities(single_class_model, labelled)) == {0}
    assert (
        column_values(
            collect_sorted_rows(single_class_model.importances(FEATURE_NAMES)),
            "importance",
        )
        == [0] * 4
    )
    with pytest.raises(ValueError, match="no row with label"):
        ForestClassifier(SETTINGS).fit(labelled.withColumn("process", F.lit(2)))


def test_rejects_invalid_settings_unless_loaded_from_stored_search():
    invalid_params = dict(
        class_weight="heavy",
        max_depth=0,
        min_samples_leaf=None,
        min_samples_split=1,
        n_estimators=-5,
    )
    assert ForestSettings.from_stored(invalid_params) == ForestSettings(
        class_weight=None
    )
    for name, value in invalid_params.items():
        with pytest.raises(ValueError, match=name):
            ForestSettings(**{name: value})
