"""DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.functions.sql import quoted
from crawlrisk.session import materialize

# Schema of a document's removed spans: sorted, zero-based, half-open intervals that never overlap or touch.
SPANS_TYPE = "array<struct<start:int,stop:int>>"
# Maximum size, measured in advance, of a table that is broadcast in a join.
MAX_BROADCAST_BYTES = 16 << 20


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared directory and delete its upstream shuffle files to free disk space.

    Spark would otherwise keep those files until its next garbage collection, which may not run before the job ends.
    """
    materialized_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return materialized_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def hint_hash_join(df: DataFrame, n_bytes: int | None = None) -> DataFrame:
    """Hint a materialized table with few rows per key as a hash join's build side, to avoid sorting the other side.

    The table is broadcast only if `n_bytes` is given and at most `MAX_BROADCAST_BYTES`. Otherwise both sides read
    directly from a shuffle, which is the plan shape adaptive query execution needs to split skewed partitions.
    """
    should_broadcast = n_bytes is not None and n_bytes <= MAX_BROADCAST_BYTES
    return df.hint("broadcast" if should_broadcast else "shuffle_hash")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column with the same name."""
    tmp_col = unique_column_name(df, "fields")
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def join_on_doc_id(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join a materialized table with at most one row per `doc_id`. Unmatched documents get nulls."""
    new_cols = [name for name in results.columns if name != "doc_id"]
    base_df = docs.drop(*new_cols)
    return base_df.join(hint_hash_join(results), "doc_id", "left").selectExpr(
        *map(quoted, [*base_df.columns, *new_cols])
    )
