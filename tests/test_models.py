"""Verify that models learn a synthetic signal from the training split only and that reports match their scores."""

import json
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from crawlrisk.ml import ensemble
from crawlrisk.ml.classifier import Classifier
from crawlrisk.ml.ensemble import Ensemble, MissingClassError, filter_train_split
from crawlrisk.ml.preparation import TrainingTable
from crawlrisk.operators import sampling
from crawlrisk.queries import features
from crawlrisk.queries.catalog_sql import MERGED_FEATURES
from tests.brute_force import area_under_curve
from tests.support import FAST_MODEL_SETTINGS, assert_same_rows, load, rows_of

MINIMAL_CONFIG = replace(
    FAST_MODEL_SETTINGS,
    forest_trees=3,
    forest_depth=3,
    boosted_trees=1,
    logistic_iterations=3,
)


@pytest.fixture(scope="module")
def planted(spark):
    """Build a synthetic training table whose label depends on `strong`, `weaker` and `kind`.

    `echo` is perfectly correlated with `strong`, and `ishttps` leaks the label.
    """

    def uniform_expr(salt):
        return f"pmod(xxhash64(id, {salt}), 1000) / 1000"

    df = spark.range(3000).selectExpr(
        "id AS row_id",
        f"{uniform_expr(1)} AS strong",
        "strong * 2 + 1 AS echo",
        f"{uniform_expr(2)} * 500 AS weaker",
        f"IF(id % 50 = 0, NULL, {uniform_expr(3)}) AS noise",
        "1 AS constant",
        f"IF({uniform_expr(4)} < 0.5, 'plain', IF(id % 2 = 0, 'risky', NULL)) AS kind",
        f"int(2 * strong + weaker / 500 + int(kind <=> 'risky') / 2 + {uniform_expr(5)} / 2 > 2.1) AS label",
        "label AS ishttps",
    )
    return TrainingTable(df, ["row_id"])


@pytest.fixture(scope="module")
def classifier(planted):
    return Classifier.fit(planted, FAST_MODEL_SETTINGS)


@pytest.fixture
def fitted_ids(monkeypatch):
    """Record the sorted `row_id` values passed to each fit."""
    ids_per_fit = []
    original_fit = Ensemble.fit_vectors

    def recording_fit(vectors_df, *args):
        ids_per_fit.append(
            sorted(row.row_id for row in vectors_df.select("row_id").collect())
        )
        return original_fit(vectors_df, *args)

    monkeypatch.setattr(Ensemble, "fit_vectors", recording_fit)
    return ids_per_fit


@pytest.fixture
def fitted_tasks(monkeypatch):
    """Record the task count of each fit, with the minimum rows per task reduced by a factor of 100."""
    task_counts = []
    original_fit = Ensemble.fit_vectors

    def recording_fit(vectors_df, *args):
        task_counts.append(vectors_df.rdd.getNumPartitions())
        return original_fit(vectors_df, *args)

    monkeypatch.setattr(
        ensemble, "_MIN_ROWS_PER_TASK", ensemble._MIN_ROWS_PER_TASK // 100
    )
    monkeypatch.setattr(Ensemble, "fit_vectors", recording_fit)
    return task_counts


def holdout_auc(rows, score_fn):
    holdout_rows = [row for row in rows if row["split"] == "holdout"]
    return area_under_curve(
        [row["label"] for row in holdout_rows], list(map(score_fn, holdout_rows))
    )


def test_feature_report(planted):
    report = {
        row.feature: (row.outcome, row.is_text)
        for row in planted.feature_report().collect()
    }
    assert report.pop("echo") == ("correlated", False)
    assert report.pop("ishttps") == ("suspect", False)
    assert report.pop("kind") == ("selected", True)
    assert set(report.values()) == {("selected", False)}


def test_feature_metadata_includes_names_and_statistics(planted):
    metadata = planted.assembled().schema["features"].metadata
    assert metadata["features"] == ["strong", "weaker", "noise", "constant", "kind"]
    assert json.loads(metadata["statistics"])["scaling"]["constant"] == [1, 1]


def test_each_model_outperforms_best_single_feature_on_holdout(planted, classifier):
    scored_rows = rows_of(
        classifier.score(planted.rows, planted.ids, keep=["split", "label", "strong"])
    )
    baseline_auc = holdout_auc(scored_rows, lambda row: row["strong"])
    for column in ("p_forest", "p_boost", "p_logistic", "score"):
        assert (
            holdout_auc(scored_rows, lambda row, column=column: row[column])
            > baseline_auc
            > 0.85
        )
    for row in scored_rows:
        assert (
            row["score"] == (row["p_forest"] + row["p_boost"] + row["p_logistic"]) / 3
        )
        assert row["prediction"] == (row["score"] > 0.5)


def test_loaded_classifier_reproduces_scores_on_subset(
    spark, planted, classifier, tmp_path
):
    classifier.save(spark, f"{tmp_path}/model")
    expected = rows_of(
        classifier.score(planted.rows, planted.ids).filter("row_id < 20")
    )
    subset_df = planted.rows.filter("row_id < 20").drop("label", "split", "echo")
    assert_same_rows(
        Classifier.load(spark, f"{tmp_path}/model").score(subset_df, planted.ids),
        expected,
        ["row_id"],
    )


def test_fit_is_independent_of_partitioning(planted, classifier):
    assembled_df = planted.assembled()
    refitted = Ensemble.fit(
        filter_train_split(assembled_df).repartition(5),
        planted.ids,
        FAST_MODEL_SETTINGS,
    )
    assert_same_rows(
        refitted.score(assembled_df),
        rows_of(classifier.ensemble.score(assembled_df)),
        ["row_id"],
    )


def test_forest_is_independent_of_core_count(planted, monkeypatch):
    monkeypatch.setattr(ensemble, "_MIN_ROWS_PER_TASK", 500)
    assembled_df, forests = planted.assembled(), []
    for n_cores in (1, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        forests.append(
            Ensemble.fit(
                filter_train_split(assembled_df),
                planted.ids,
                MINIMAL_CONFIG,
                ["forest"],
            )
        )
    assert_same_rows(
        forests[0].score(assembled_df),
        rows_of(forests[1].score(assembled_df)),
        ["row_id"],
    )


def test_class_weights_apply_to_forest_and_logistic_but_not_boosting(spark):
    # The feature is uninformative, so each model can only learn the class 1 prior: 0.1, or 0.5 with balanced weights.
    df = spark.range(2000).selectExpr(
        "id", "int(id % 10 = 0) AS label", "array(double(id DIV 1000)) AS features"
    )
    settings = replace(
        FAST_MODEL_SETTINGS,
        forest_depth=1,
        boosted_trees=8,
        boosted_depth=1,
        learning_rate=0.5,
    )
    scored_row = Ensemble.fit(df, ["id"], settings).score(df).first()
    assert (
        scored_row.p_forest,
        scored_row.p_logistic,
        scored_row.p_boost,
    ) == pytest.approx((0.5, 0.5, 0.1), abs=0.05)


def test_single_class_raises_missing_class_error(planted):
    with pytest.raises(MissingClassError, match="both classes"):
        Ensemble.fit(
            planted.assembled().filter("label = 1"), planted.ids, FAST_MODEL_SETTINGS
        )


def test_materialize_vectors_clusters_large_input_regardless_of_partitioning(spark):
    features_expr = "array(pmod(xxhash64(id, 1), 1000) / 1000, pmod(xxhash64(id, 2), 1000) / 1000) AS features"
    df = spark.range(100_000).selectExpr(
        "id", features_expr, "int(features[0] + features[1] > 1) AS label"
    )
    vectors_df, repartitioned_vectors_df = (
        ensemble.materialize_vectors(input_df, ["id"], 100_000)
        for input_df in (df, df.repartition(5))
    )
    assert vectors_df.columns == df.columns
    ids, labels = np.array(vectors_df.select("id", "label").collect()).T
    assert sorted(ids) == list(range(100_000))
    assert ids.tolist() == [
        row.id for row in repartitioned_vectors_df.select("id").collect()
    ]
    # In ID order, about half of all adjacent rows would fall on opposite sides of the decision boundary.
    assert np.mean(labels[1:] != labels[:-1]) < 0.1


@pytest.mark.parametrize("label", ["0", "NULL", "nullif(id % 3, 2)"])
def test_materialize_vectors_preserves_rows_with_null_or_duplicate_labels_and_ids(
    spark, monkeypatch, label
):
    monkeypatch.setattr(ensemble, "_MIN_ROWS_TO_GROUP", 1)
    columns = [
        "nullif(id DIV 2, 0) AS key",
        f"int({label}) AS label",
        "array(double(id)) AS features",
    ]
    vectors_df = ensemble.materialize_vectors(
        spark.range(40).selectExpr(*columns), ["key"], 40
    )
    assert sorted(row.features[0] for row in vectors_df.collect()) == list(range(40))


def test_max_concurrent_fits_is_bounded_by_memory(spark, monkeypatch):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    assert [
        ensemble.max_concurrent_fits(spark, n_rows)
        for n_rows in (0, 10**4, 2 * 10**6, 10**9)
    ] == [16, 16, 3, 1]


def test_forest_caches_node_ids_without_changing_trees(planted):
    vectors_df = sampling.balanced_weights(
        ensemble.materialize_vectors(
            filter_train_split(planted.assembled()), planted.ids, 1800
        )
    )
    forest = ensemble._build_estimators(FAST_MODEL_SETTINGS, 1800)["forest"]
    assert forest.getCacheNodeIds()
    cached_model = forest.fit(vectors_df)
    uncached_model = forest.fit(vectors_df, {forest.cacheNodeIds: False})
    assert cached_model.toDebugString == uncached_model.toDebugString
