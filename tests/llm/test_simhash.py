"""Tests for SimHash fingerprints, the covering code, near-duplicate pairs and connected components against brute force."""

import itertools
import random

import numpy as np
import pytest

from crawlrisk.llm import queries, simhash
from crawlrisk.llm.components import connected_components
from crawlrisk.llm.covering import CoveringCode, generate_bit_patterns
from tests.llm import brute_force
from tests.llm.corpus import frame, random_text
from tests.support import assert_same_rows, load


def test_query_matches_brute_force(spark, corpus_folder):
    fingerprints, components = brute_force.simhash_components(
        load(corpus_folder, "documents")
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component,
        }
        for doc_id, component in components.items()
    ]
    assert_same_rows(queries.simhash_groups(spark, corpus_folder), expected, ["doc_id"])


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_anchors_are_unique_and_cover_all_fingerprints_within_distance(distance):
    code = CoveringCode(distance)
    flip_masks = generate_bit_patterns(64, range(distance + 1))
    fingerprints = np.append(
        np.random.default_rng(distance).integers(-(1 << 63), 1 << 63, 10), [0, -1]
    )
    row_indices, anchors = code.anchors(fingerprints)
    for i, fingerprint in enumerate(fingerprints):
        row_anchors = anchors[row_indices == i].tolist()
        assert len(row_anchors) == len(set(row_anchors))
        assert set(code.homes(fingerprint ^ flip_masks).tolist()) <= set(row_anchors)


@pytest.mark.parametrize(("distance", "max_residents"), [(2, 1000), (2, 3), (3, 3)])
def test_finds_all_near_duplicate_pairs_despite_skewed_anchors(
    spark, distance, max_residents
):
    rng = np.random.default_rng(5)
    flip_masks = np.bitwise_xor.reduce(
        rng.choice(generate_bit_patterns(64, [1])[::3], (600, 3)), axis=1
    )
    fingerprints = set(
        (
            rng.choice(rng.integers(-(1 << 63), 1 << 63, 3), 600)
            ^ flip_masks
            ^ rng.integers(0, 2, 600)
        ).tolist()
    )
    expected = {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance
    }
    pairs_df = simhash.find_near_duplicate_pairs(
        frame(spark, zip(fingerprints), "fingerprint bigint"), distance, max_residents
    )
    assert len(expected) > 1000
    assert {tuple(sorted(pair)) for pair in pairs_df.collect()} == expected


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(6).sample(range(-100, 100), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(frame(spark, edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in roots.items() if root != node
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(1, 50)
    other_text = random_text(2, 50)
    rows = [
        (5, text),
        (3, text.upper()),
        (7, other_text),
        (7, other_text),
        (9, other_text),
        (None, text),
        (10, None),
        (11, " "),
    ]
    deduplicated = simhash.drop_near_duplicates(
        frame(spark, rows, "doc_id int, text string")
    ).collect()
    assert sorted(map(tuple, deduplicated), key=str) == [
        (10, None),
        (3, text.upper()),
        (7, other_text),
        (None, text),
    ]
