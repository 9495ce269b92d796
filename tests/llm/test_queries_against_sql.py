"""Tests that queries with a SQL equivalent return the same rows as DuckDB."""

import duckdb
import pytest

from crawlrisk.llm import queries, queries_sql
from tests.support import assert_same_rows

CASES = [
    (queries.repeated_word_windows, queries_sql.REPEATED_WORD_WINDOWS, "documents"),
    (queries.warc_round_trip, queries_sql.ARCHIVED_PAGES, "pages"),
]


@pytest.mark.parametrize(
    ("query", "statement", "table"), CASES, ids=[case[0].__name__ for case in CASES]
)
def test_query_matches_duckdb(spark, awkward_corpus, query, statement, table):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{awkward_corpus}/{table}.parquet'"
        )
        result = connection.sql(statement)
        key_columns = result.columns[:1]
        expected = [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
    assert_same_rows(query(spark, awkward_corpus), expected, key_columns)
