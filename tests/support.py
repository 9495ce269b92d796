"""Helpers for building small tables and comparing results."""

import math
from collections import defaultdict
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crawlrisk import schemas
from crawlrisk.ml.ensemble import ModelSettings
from crawlrisk.session import create_local_table

# Small models that train in a second or two, for tests of the surrounding logic.
FAST_MODEL_SETTINGS = ModelSettings(
    forest_trees=10,
    forest_depth=5,
    boosted_trees=3,
    boosted_depth=3,
    logistic_iterations=10,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<struct<attr:string,val:string>>": pa.list_(
        pa.struct([("attr", pa.string()), ("val", pa.string())])
    ),
}


def write_table(path, name, rows):
    """Write dict rows to a single Parquet file with the named table's schema. Missing columns are null."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[sql_type])
            for column, sql_type in schemas.TABLES[name].items()
        ]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


@cache
def load(folder, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows_of(frame):
    return frame.toArrow().to_pylist()


def select_fields(row, *names):
    return {name: row[name] for name in names}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups.items()


def evaluate_expression(spark, expression, values, sql_type="string"):
    """Evaluate a SQL expression with each value as column `x`, and return the results in input order."""
    df = create_local_table(
        spark, enumerate(values), f"n int, x {sql_type}"
    ).repartition(4)
    return [
        row["y"]
        for row in sorted(
            rows_of(df.selectExpr("n", f"{expression} AS y")), key=lambda row: row["n"]
        )
    ]


def run_duckdb_query(folder, statement):
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def same_value(left, right):
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(same_value, left, right))
    return left == right


def assert_same_rows(frame, expected, key_columns):
    """Assert that `frame` has the expected columns and rows, matched on `key_columns`, which must form a unique key."""

    def index_by_key(rows):
        def get_key(row):
            return tuple(
                row[name].timestamp() if isinstance(row[name], datetime) else row[name]
                for name in key_columns
            )

        rows_by_key = {get_key(row): row for row in rows}
        assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
        return rows_by_key

    actual = index_by_key(rows_of(frame))
    expected = index_by_key(expected)
    assert actual.keys() == expected.keys()
    for row_key, row in actual.items():
        expected_row = expected[row_key]
        assert list(row) == list(expected_row)
        mismatches = {
            name: (row[name], expected_row[name])
            for name in row
            if not same_value(row[name], expected_row[name])
        }
        assert not mismatches, f"row {row_key}: {mismatches}"
