"""Tests for approximate nearest neighbour search against brute-force search."""

import numpy as np
import pytest

from crawlrisk.llm import neighbours, queries
from crawlrisk.llm.kmeans_tree import KMeansTree
from tests.llm.corpus import frame
from tests.support import group_by_key, load, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def ranked_scores(vectors, query_id):
    scores = {
        vec_id: np.cumsum(vector * vectors[query_id])[-1]
        for vec_id, vector in vectors.items()
    }
    del scores[query_id]
    return dict(sorted(scores.items(), key=lambda item: (-item[1], item[0])))


def validate_and_compute_recall(result_df, vectors, query_ids, k):
    """Validate each query's ranks, scores and ordering, and return the mean recall@k."""
    rows_by_query = dict(
        group_by_key((row["query_id"], row) for row in rows_of(result_df))
    )
    recalls = []
    assert rows_by_query.keys() == set(query_ids)
    for query_id, rows in rows_by_query.items():
        scores, ids = ranked_scores(vectors, query_id), {row["vec_id"] for row in rows}
        expected = enumerate(
            ((vec_id, score) for vec_id, score in scores.items() if vec_id in ids), 1
        )
        assert sorted(
            (row["rank"], (row["vec_id"], row["score"])) for row in rows
        ) == list(expected)
        assert len(rows) == k
        recalls.append(len(ids & set(list(scores)[:k])) / k)
    return np.mean(recalls)


def test_query_has_exact_scores_and_high_recall(spark, corpus_folder):
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in load(corpus_folder, "embeddings")
    }
    vectors = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if np.isfinite(vector).all() and vector.any()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            queries.nearest_embeddings(spark, corpus_folder), vectors, query_ids, 20
        )
        >= 0.9
    )


def test_clustered_vectors_need_few_probes_with_small_sample_and_tiles(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((40, 32))[
        rng.integers(0, 40, 3000)
    ] + 0.2 * rng.standard_normal((3000, 32))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.astype(np.float32).astype(float)))
    vectors_df = frame(
        spark,
        [(vec_id, vector.tolist()) for vec_id, vector in vectors.items()],
        VECTORS_SCHEMA,
    )
    queries_df = vectors_df.filter("vec_id % 7 = 0")

    index = neighbours.build_index(
        vectors_df,
        neighbours.SearchSettings(sample_size=1500, leaf_size=8, tile_size=100),
    )
    n_probes = neighbours.calibrate_n_probes(index, queries_df, 10)
    assert index.leaf_sizes.sum() == 3000
    assert n_probes < index.tree.n_leaves / 8
    assert (
        validate_and_compute_recall(
            neighbours.search(index, queries_df, 10, n_probes),
            vectors,
            range(0, 3000, 7),
            10,
        )
        >= 0.9
    )


def test_handles_small_input_with_ragged_and_duplicate_vectors(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 9.0]),
        (4, []),
        (None, [5.0, 5.0]),
    ]
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (1, 4)"), k=5
    )
    assert sorted(map(tuple, result_df.collect())) == [(1, 1, 2, 3.0), (1, 2, 3, -1.0)]
    assert neighbours.nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 4"), k=5
    ).isEmpty()


@pytest.mark.parametrize("n_points", [1, 5, 500])
def test_traversal_visits_every_leaf_once(n_points):
    points = np.random.default_rng(2).standard_normal((n_points, 4))
    tree = KMeansTree(points, branching=3, leaf_size=4, seed=0)
    assert sorted(tree.best_bins(points[0])) == list(range(tree.n_leaves))
    assert set(np.bincount(tree.leaves_of(points))) <= {1, 2, 3, 4}
