"""Tests for the quality classifier: held-out accuracy, label leakage and individual components."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crawlrisk.llm import classifier, queries
from tests.llm.corpus import frame, write_tables
from tests.support import load, rows_of

EXAMPLES_SCHEMA = "statistics array<double>, label int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, given_folder):
    return dict(
        queries.quality_scores(spark, given_folder).select("doc_id", "score").collect()
    )


def test_held_out_accuracy_is_high_for_both_classes(given_folder, scores):
    held_out = [
        row for row in load(given_folder, "labels") if is_held_out(row["doc_id"])
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    (scores[row["doc_id"]] >= 0.5) == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )
    assert (
        np.mean([(scores[row["doc_id"]] - row["quality"]) ** 2 for row in held_out])
        < 0.02
    )


def test_scores_are_independent_of_held_out_labels_language_and_source(
    spark, given_folder, scores, tmp_path
):
    labels = [
        row | {"quality": row["quality"] ^ is_held_out(row["doc_id"])}
        for row in load(given_folder, "labels")
    ]
    docs = [
        doc | {"lang": None, "source": "other"}
        for doc in load(given_folder, "documents")
    ]
    rescored_df = queries.quality_scores(
        spark, write_tables(tmp_path, {"documents": docs, "labels": labels})
    )
    assert dict(rescored_df.select("doc_id", "score").collect()) == pytest.approx(
        scores, abs=1e-6
    )


def test_scores_every_edge_case_document(spark, awkward_corpus):
    rows = rows_of(queries.quality_scores(spark, awkward_corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(
        doc["doc_id"] for doc in load(awkward_corpus, "documents")
    )
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(row["doc_id"]),
            row["score"] >= 0.5,
        )


def test_kernel_ridge_matches_local_fit_and_learns_circular_boundary(spark):
    points = np.zeros((1500, len(classifier.STATISTICS)))
    points[:, :2] = np.random.default_rng(7).standard_normal((1500, 2))
    labels = (np.hypot(points[:, 0], points[:, 1]) > 1.2).astype(int)
    rows = list(zip(points.tolist(), labels.tolist(), strict=True))
    settings = classifier.RidgeSettings(bandwidth=1.0)
    model = classifier.fit_quality_model(
        frame(spark, rows[:1000], EXAMPLES_SCHEMA).repartition(5), settings
    )

    features = model.features(pa.array(points[:1000].tolist()))
    gram = features.T @ features + settings.penalty * np.eye(settings.n_features)
    assert model.weights == pytest.approx(
        np.linalg.solve(gram, features.T @ (labels[:1000] - model.prior)), abs=1e-8
    )
    test_df = frame(spark, rows[1000:], EXAMPLES_SCHEMA).withColumn(
        "score", model.probability(F.col("statistics"))
    )
    assert test_df.selectExpr("avg(int(int(score >= 0.5) = label))").first()[0] > 0.95


@pytest.mark.parametrize(("label", "expected"), [(None, 0.5), (0, 0.0), (1, 1.0)])
def test_score_is_constant_with_fewer_than_two_classes(spark, label, expected):
    texts_df = frame(
        spark,
        [(text, label) for text in (None, "", "some words")],
        "text string, label int",
    )
    examples_df = texts_df.withColumn(
        "statistics", classifier.compute_document_statistics(F.col("text"))
    )
    model = classifier.fit_quality_model(examples_df)
    assert [
        score
        for (score,) in examples_df.select(
            model.probability(F.col("statistics"))
        ).collect()
    ] == [expected] * 3


def test_isotonic_fit_pools_adjacent_violators():
    scores, probabilities = classifier.fit_isotonic_knots(
        [(0.0, 2, 0), (1.0, 1, 1), (2.0, 3, 1), (3.0, 4, 4)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0.0, 1.75, 3.0],
        [0.0, 0.5, 1.0],
    )
