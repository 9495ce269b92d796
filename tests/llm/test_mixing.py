"""Tests that source mixes meet their targets, are subsets of larger mixes, and are independent of partitioning."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crawlrisk.llm import mixing, queries
from tests.llm import brute_force
from tests.llm.corpus import frame, split_words
from tests.support import group_by_key, load, rows_of

DOC_SIZES_SCHEMA = "doc_id bigint, source string, size bigint"


def test_each_source_is_within_half_a_document_of_target(spark, corpus_folder):
    docs = load(corpus_folder, "documents")
    sizes = {doc["doc_id"]: len(split_words(doc["text"])) for doc in docs}
    ids_by_source = dict(group_by_key((doc["source"], doc["doc_id"]) for doc in docs))
    source_sizes = {
        source: sum(map(sizes.get, ids)) for source, ids in ids_by_source.items()
    }
    targets = brute_force.mix_targets(source_sizes)

    rows = {
        row["doc_id"]: row for row in rows_of(queries.source_mix(spark, corpus_folder))
    }
    assert {doc_id: row["size"] for doc_id, row in rows.items()} == sizes
    for source, ids in ids_by_source.items():
        for row in map(rows.get, ids):
            assert (row["source_size"], row["target"]) == pytest.approx(
                (source_sizes[source], targets[source])
            )
            assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert (
            abs(sum(rows[doc_id]["taken"] for doc_id in ids) - targets[source])
            <= max(map(sizes.get, ids)) / 2 + 0.5
        )


def test_refined_thresholds_match_full_sort_and_mixes_are_nested(spark, monkeypatch):
    # Use coarse buckets to force several refinement passes, and disable broadcasting of the per-source tables.
    monkeypatch.setattr(mixing, "_BUCKET_BITS", 4)
    monkeypatch.setattr("crawlrisk.llm.frames.MAX_BROADCAST_BYTES", 0)
    rng = random.Random(4)
    docs_df = frame(
        spark,
        [(n, "aab"[n % 3], rng.randint(1, 50)) for n in range(3000)],
        DOC_SIZES_SCHEMA,
    )
    weights_df = frame(spark, [("a", 1.0), ("b", 1.0)], "source string, weight double")
    mixes = mixing.plan_mixes(
        docs_df.repartition(7),
        F.col("size"),
        weights_df,
        shares=[0.1, 0.9, 1.8],
        seed=5,
    )

    previous_counts = Counter()
    for mix in mixes:
        rows = (
            mix.with_copies(docs_df)
            .orderBy(F.expr("shiftrightunsigned(xxhash64(5, doc_id), 1)"))
            .collect()
        )
        for _, source_rows in group_by_key((row.source, row) for row in rows):
            remaining = round(source_rows[0].target)
            expected = Counter()
            for row in source_rows * 2:
                if 2 * remaining < row.size:
                    break
                remaining, expected[row.doc_id] = (
                    remaining - row.size,
                    expected[row.doc_id] + 1,
                )
            assert Counter({row.doc_id: row.copies for row in source_rows}) == expected
        sampled_counts = Counter(row.doc_id for row in mix.apply(docs_df).collect())
        assert sampled_counts == Counter({row.doc_id: row.copies for row in rows})
        assert previous_counts < sampled_counts
        previous_counts = sampled_counts


def test_budget_exceeding_available_data_selects_all_weighted_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", None),
        (2, "unweighted", 9),
        (3, "empty", 0),
        (4, None, 2),
    ]
    weights_df = frame(
        spark,
        [("a", 1.0), ("empty", 1.0), (None, 0.5), ("absent", 9.0)],
        "source string, weight double",
    )
    (mix,) = mixing.plan_mixes(
        frame(spark, rows, DOC_SIZES_SCHEMA),
        F.col("size"),
        weights_df,
        shares=[10],
        max_passes=3,
    )
    assert Counter(
        row.doc_id for row in mix.apply(frame(spark, rows, DOC_SIZES_SCHEMA)).collect()
    ) == {1: 6, None: 3, 4: 3}
