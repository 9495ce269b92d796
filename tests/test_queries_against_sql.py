"""Compare queries that can be expressed in SQL against DuckDB reference results."""

import pytest

from crawlrisk.queries import (
    catalog,
    features,
    metrics,
    sampling,
    sampling_sql,
)
from tests.support import assert_same_rows, run_duckdb_query


def parametrize_queries(cases):
    return pytest.mark.parametrize(
        ("query", "statement", "key"), cases, ids=[case[0].__name__ for case in cases]
    )


def test_stratified_sample_when_catalog_exceeds_sample_size(spark, data_root):
    folder = str(data_root / "sf0.1")
    expected = run_duckdb_query(folder, sampling_sql.STRATIFIED_SAMPLE)
    assert len(expected) == 10_000
    assert_same_rows(sampling.stratified_sample(spark, folder), expected, ["row_id"])
