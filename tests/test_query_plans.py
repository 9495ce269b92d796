"""Tests for performance-critical properties of the physical query plans."""

import re

import pytest

from crawlrisk.operators import crawl, joins, sampling
from crawlrisk.queries import features, metrics
from crawlrisk.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows

# Fragment of the regex that scans a full page for the tags used in feature extraction.
PAGE_SCAN_PATTERN = "a|embed|form|iframe"


def get_query_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return {
        column.partition("#")[0]
        for columns in exchange_inputs
        for column in columns.split(", ")
    }


@pytest.fixture
def large(spark, given_folder, without_broadcasts, monkeypatch):
    """Return the input tables with broadcast joins and small-input repartitioning disabled to simulate large data."""
    monkeypatch.setattr(crawl, "spread", lambda df: df)
    return Tables(spark, given_folder)


@pytest.mark.parametrize(
    "build",
    [
        lambda tables: crawl.extract_features(
            tables.read("page_snapshots"), tables.read("cert_snapshots")
        ),
        lambda tables: crawl.featurize_catalog(
            tables.read("url_catalog"), tables.crawl(), limit=crawl.PageLimit(9, 9)
        ),
        lambda tables: crawl.featurize_catalog(
            tables.read("url_catalog"), tables.crawl()
        ).filter("status = 'ok'"),
        lambda tables: crawl.featurize_selection(
            tables.read("url_catalog").filter("label = 1"), tables.crawl()
        ),
    ],
)
def test_html_is_parsed_once_in_jvm_and_never_shuffled(large, build):
    plan = get_query_plan(build(large))
    assert plan.count(PAGE_SCAN_PATTERN) == 1
    assert "page" in get_shuffled_columns(
        plan
    ) or "valueWithExtremumOrdering" in get_shuffled_columns(plan)
    assert "html" not in get_shuffled_columns(plan)
    assert not re.search(
        r"max_by\([^\n]*html#|EvalPython|MapInArrow|Cartesian|NestedLoop|SinglePartition",
        plan,
    )


@pytest.mark.parametrize("max_broadcast_keys", [0, 200])
def test_selection_above_broadcast_limit_does_not_shuffle_html(
    large, monkeypatch, max_broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_broadcast_keys)
    features_df = crawl.featurize_selection(
        large.read("url_catalog").filter("label = 1"), large.crawl()
    )
    assert "html" not in get_shuffled_columns(get_query_plan(features_df))
    assert not re.search(r"max_by\([^\n]*html#", get_query_plan(features_df))
    assert_same_rows(
        features_df,
        [row for row in brute_force.feature_table(large.folder) if row["label"] == 1],
        ["row_id"],
    )


def test_split_filter_is_pushed_down(spark, given_folder):
    plan = get_query_plan(metrics.classification_report(spark, given_folder))
    assert re.search(r"PushedFilters: .*In\(split, \[holdout,validation\]\)", plan)


def test_sampling_and_splitting_do_not_shuffle(large):
    catalog_df = large.read("url_catalog")
    assert not get_shuffled_columns(
        get_query_plan(sampling.draw_sample(catalog_df, ["row_id"], 100))
    )
    assert not get_shuffled_columns(
        get_query_plan(sampling.stratified_split(catalog_df, ["row_id"]))
    )


def test_assemble_features_uses_single_scan_without_shuffle(spark, given_folder):
    plan = get_query_plan(features.assemble_features(spark, given_folder))
    assert plan.count("ReadSchema") == 1
    assert not get_shuffled_columns(plan)
