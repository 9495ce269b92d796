"""Tests for the size, reproducibility and stability of samples and splits."""

import math
from collections import Counter

import numpy as np
import pytest

from crawlrisk.operators import sampling
from crawlrisk.queries.sampling import approx_stratified_split
from tests.support import load


def make_labeled_df(spark, n_negatives, n_positives):
    return spark.range(n_negatives + n_positives).selectExpr(
        "id", f"int(id >= {n_negatives}) AS label"
    )


def count_by_columns(df, *columns):
    return Counter(tuple(row) for row in df.select(*columns).collect())


@pytest.mark.parametrize(
    ("sizes", "sample_size", "quota"),
    [
        ({0: 5, 1: 3}, 4, {0: 3, 1: 1}),
        ({0: 142, 1: 58}, 100, {0: 72, 1: 28}),
        ({1: 50}, 10, {1: 10}),
        ({0: 2, 1: 2}, 10, {0: 2, 1: 2}),
        ({}, 10, {}),
    ],
)
def test_class_quota(sizes, sample_size, quota):
    assert sampling.class_quota(sizes, sample_size) == quota


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({0: 60, 1: 40}, {0: (36, 12, 12), 1: (24, 8, 8)}),
        ({0: 1, 1: 1}, {0: (0, 1, 0), 1: (0, 0, 1)}),
        ({1: 1}, {1: (0, 0, 1)}),
        (
            {0: 10**15 + 1, 1: 7},
            {0: (6 * 10**14, 2 * 10**14, 2 * 10**14 + 1), 1: (4, 2, 1)},
        ),
    ],
)
def test_compute_split_sizes(sizes, expected):
    assert sampling.compute_split_sizes(sizes) == expected


@pytest.mark.parametrize(
    ("n_ones", "expected"),
    [(3000, {(0,): 700, (1,): 300}), (1, {(0,): 1000}), (0, {(0,): 1000})],
)
def test_sample_has_exact_quotas(spark, n_ones, expected):
    assert (
        count_by_columns(
            sampling.draw_sample(make_labeled_df(spark, 7000, n_ones), ["id"], 1000),
            "label",
        )
        == expected
    )


def test_stratified_split_depends_on_seed_but_not_partitioning(spark):
    def collect_splits(n_partitions, seed):
        return count_by_columns(
            sampling.stratified_split(
                make_labeled_df(spark, 600, 400).repartition(n_partitions), ["id"], seed
            ),
            "*",
        )

    assert (
        collect_splits(1, seed=42)
        == collect_splits(7, seed=42)
        != collect_splits(7, seed=43)
    )


def test_class_smaller_than_fold_count_is_absent_from_last_folds(spark):
    fold_counts = count_by_columns(
        sampling.stratified_folds(make_labeled_df(spark, 12, 2), ["id"]),
        "label",
        "fold",
    )
    assert fold_counts == {
        (0, 1): 3,
        (0, 2): 3,
        (0, 3): 2,
        (0, 4): 2,
        (0, 5): 2,
        (1, 1): 1,
        (1, 2): 1,
    }


def test_shuffle_rows_is_permutation_uncorrelated_with_ids(spark):
    positions = [
        row.position
        for row in sampling.shuffle_rows(make_labeled_df(spark, 9000, 1000), ["id"])
        .sort("id")
        .collect()
    ]
    assert sorted(positions) == list(range(1, 10_001))
    assert abs(np.corrcoef(positions, range(10_000))[0, 1]) < 0.05


def test_union_samples_preserves_duplicates(spark):
    df = make_labeled_df(spark, 3, 2)
    positives_df = sampling.filter_class(df, 1)
    union_df = sampling.union_samples(
        sampling.filter_class(df, 0), positives_df, positives_df.select("label", "id")
    )
    assert count_by_columns(union_df, "label") == {(0,): 3, (1,): 4}


def test_balanced_weights(spark):
    assert count_by_columns(
        sampling.balanced_weights(make_labeled_df(spark, 3, 1)), "label", "weight"
    ) == {(0, 2 / 3): 3, (1, 2.0): 1}
    assert count_by_columns(
        sampling.balanced_weights(make_labeled_df(spark, 0, 3)), "weight"
    ) == {(1.0,): 3}


def test_stable_split_approximates_target_fractions(spark, folder):
    class_sizes = Counter(row["label"] for row in load(folder, "url_catalog"))
    split_counts = count_by_columns(
        approx_stratified_split(spark, folder), "label", "split"
    )
    assert sum(split_counts.values()) == class_sizes[0] + class_sizes[1]
    for label in (0, 1):
        for split, fraction in zip(sampling.SPLITS, (0.6, 0.2, 0.2), strict=True):
            assert abs(
                split_counts[label, split] - class_sizes[label] * fraction
            ) <= 5 * math.sqrt(class_sizes[label] * fraction * (1 - fraction))


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    before, after = (
        count_by_columns(
            sampling.stable_split(make_labeled_df(spark, 500, n), ["id"]), "*"
        )
        for n in (100, 900)
    )
    assert before <= after
