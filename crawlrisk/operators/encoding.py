"""Label encoding for text columns of any cardinality.

MLlib's `StringIndexer` holds each vocabulary in a single process, which fails for high-cardinality columns such as
domains and titles. Here each vocabulary is a DataFrame, and encoding is a join.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import quoted
from crawlrisk.operators.cleaning import fill_unknown, replace_columns
from crawlrisk.operators.joins import lookup_join
from crawlrisk.operators.ranking import number_rows
from crawlrisk.session import (
    materialize,
    materialize_as_table,
    run_concurrently,
    create_local_table,
)

# Code assigned to out-of-vocabulary values.
UNSEEN_CODE = -1
# Vocabularies within both limits are collected and sorted on the driver, which saves several small jobs.
_MAX_COLLECTED_VALUES = 2_000
_MAX_COLLECTED_VALUE_BYTES = 512


def fit_vocabularies(df: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Build a vocabulary for each column that maps `value` to `code`, its zero-based rank in code point order.

    Nulls are treated as 'Unknown'.
    """
    if not columns:
        return {}
    unpivoted_df = fill_unknown(df, columns).selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (column_no, value)"
    )
    spark = df.sparkSession
    distinct_df = unpivoted_df.distinct()
    rows = _collect_if_small(distinct_df)
    if rows is not None:
        sorted_values = [
            sorted(value for column_no, value in rows if column_no == index)
            for index in range(len(columns))
        ]
        vocab_dfs = [
            create_local_table(spark, enumerate(values), "code bigint, value string")
            for values in sorted_values
        ]
    else:
        ranked_df = materialize(
            number_rows(distinct_df, ["column_no"], ["value"], "rank")
        )
        column_dfs = [
            ranked_df.filter(f"column_no = {n}").selectExpr("rank - 1 AS code", "value")
            for n in range(len(columns))
        ]
        vocab_dfs = run_concurrently(
            spark,
            [partial(materialize_as_table, column_df) for column_df in column_dfs],
        )
    return dict(zip(columns, vocab_dfs, strict=True))


def label_encode(
    df: DataFrame, vocabularies: Mapping[str, DataFrame], ids: Sequence[str]
) -> DataFrame:
    """Replace the values of each column in `vocabularies` with their integer codes."""
    encoded_df = filled_df = fill_unknown(df, vocabularies)
    for name, vocab_df in vocabularies.items():
        keyed_df = encoded_df.withColumn("_value", F.expr(quoted(name)))
        codes_df = vocab_df.selectExpr("value AS _value", "code AS _code")
        joined_df = lookup_join(
            keyed_df,
            codes_df,
            "_value",
            ids,
            traffic=filled_df.selectExpr(f"{quoted(name)} AS _value"),
        )
        encoded_df = replace_columns(
            joined_df, {name: f"coalesce(_code, {UNSEEN_CODE})"}
        ).drop("_value", "_code")
    return encoded_df


def _collect_if_small(values_df: DataFrame) -> list[tuple[int, str]] | None:
    """Collect all values, or return None if there are too many or any is too long. Driver memory use is bounded."""
    bounded_df = values_df.selectExpr(
        "column_no",
        f"IF(octet_length(value) <= {_MAX_COLLECTED_VALUE_BYTES}, value, NULL)",
    )
    rows = bounded_df.take(_MAX_COLLECTED_VALUES + 1)
    return (
        rows
        if len(rows) <= _MAX_COLLECTED_VALUES
        and all(value is not None for _, value in rows)
        else None
    )
