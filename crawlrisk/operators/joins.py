"""Skew-tolerant joins and per-key aggregations.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle, and only by input
size. Here one side is usually an aggregate, or the skew is in the output, so hot keys are counted and salted instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.functions.sql import quoted
from crawlrisk.session import is_small, materialize, create_local_table

# Maximum number of 8-byte words that `prefilter_by_keys` broadcasts, as either key hashes or Bloom filter words.
MAX_BROADCAST_KEYS = 2_000_000
# Above this many keys per word, the Bloom filter's false positive rate would let most rows through.
_MAX_KEYS_PER_WORD = 32
# Skip salting up to this much key data: even a single task would process it faster than the keys could be counted.
_MAX_UNSALTED_KEY_BYTES = 256 << 10
# Keys with at most this many rows are never worth salting.
_MIN_HOT_KEY_ROWS = 200
# Salt buckets are smaller than an average partition, since several buckets may hash to the same partition.
_SALT_BUCKETS_PER_PARTITION = 16

# One row per hot key, with the number of salt buckets for each side of the join.
_SALT_PLAN_SCHEMA = "_hot string, _left_slices int, _right_slices int"
_SALT_COLUMNS = (
    "_left_slices",
    "_right_slices",
    "_left_slices_salt",
    "_right_slices_salt",
)
_SALT_JOIN_CONDITION = "_left_slices_salt = _right_slices_salt"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each key, using partial aggregation before the shuffle."""
    value_cols = ", ".join(quoted(name) for name in rows.columns if name not in keys)
    latest_expr = F.expr(
        f"max_by(struct({value_cols}), struct({', '.join(map(quoted, order))})) AS _latest"
    )
    return rows.groupBy(*keys).agg(latest_expr).select(*keys, "_latest.*")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    ids: Sequence[str],
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table that has at most one row per string join key. Null keys never match.

    Small inputs use a plain join, which the planner may broadcast; otherwise this calls `shuffled_lookup_join`.
    """
    traffic = rows if traffic is None else traffic
    if _has_few_keys(traffic, key) or is_small(lookup_df):
        return rows.join(lookup_df, key, "left")
    return shuffled_lookup_join(rows, lookup_df, key, ids, traffic)


def shuffled_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    ids: Sequence[str],
    traffic: DataFrame,
) -> DataFrame:
    """Like `lookup_join`, but never broadcast the lookup table, and salt hot keys by a hash of `ids`.

    Hot keys are detected in `traffic`: either `rows` itself or, if that is expensive to compute, a DataFrame with a
    similar key distribution.
    """
    bucket_counts = (
        {} if _has_few_keys(traffic, key) else _compute_hot_key_buckets(traffic, key)
    )
    lookup_df = lookup_df.withColumnRenamed(key, "_matched")
    # Spread null keys across partitions using synthetic keys; the IS NOT NULL check keeps them from matching.
    condition = f"coalesce({quoted(key)}, string({_hash_expr(ids)})) = _matched AND {quoted(key)} IS NOT NULL"
    if bucket_counts:
        salt_plan = create_local_table(
            rows.sparkSession,
            [(hot_key, n, 1) for hot_key, n in bucket_counts.items()],
            _SALT_PLAN_SCHEMA,
        )
        rows = _add_salt(
            rows, key, salt_plan, split="_left_slices", copies="_right_slices", ids=ids
        )
        lookup_df = _add_salt(
            lookup_df,
            "_matched",
            salt_plan,
            split="_right_slices",
            copies="_left_slices",
            ids=["_matched"],
        )
        condition += f" AND {_SALT_JOIN_CONDITION}"
    return rows.join(lookup_df.hint("merge"), F.expr(condition), "left").drop(
        "_matched", *_SALT_COLUMNS
    )


def anti_join(
    rows: DataFrame, other: DataFrame, key: str, ids: Sequence[str]
) -> DataFrame:
    """Return the rows whose join key does not occur in `other`."""
    other_keys_df = other.select(key).distinct().withColumn("_known", F.lit(True))
    return (
        lookup_join(rows, other_keys_df, key, ids)
        .filter("_known IS NULL")
        .selectExpr(*map(quoted, rows.columns))
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ids: Sequence[str],
    right_ids: Sequence[str],
) -> DataFrame:
    """Left-join on a string key that may have duplicates on both sides. Null keys match each other.

    For a key with high fan-out, the side with more rows for that key is salted and the other side is replicated.
    Neither side is broadcast, since a wide table of flags is many times larger in memory than on disk.
    """
    condition = f"{quoted(key)} <=> _matched"
    keyed_right = right.withColumnRenamed(key, "_matched")
    bucket_counts = (
        []
        if _has_few_keys(left, key) and _has_few_keys(right, key)
        else _compute_skewed_join_buckets(left, right, key)
    )
    if not bucket_counts:
        return left.join(keyed_right.hint("merge"), F.expr(condition), "left").drop(
            "_matched"
        )
    salt_plan = create_local_table(left.sparkSession, bucket_counts, _SALT_PLAN_SCHEMA)
    left = _add_salt(
        left, key, salt_plan, split="_left_slices", copies="_right_slices", ids=left_ids
    )
    keyed_right = _add_salt(
        keyed_right,
        "_matched",
        salt_plan,
        split="_right_slices",
        copies="_left_slices",
        ids=right_ids,
    )
    joined_df = left.join(
        keyed_right.hint("merge"),
        F.expr(f"{condition} AND {_SALT_JOIN_CONDITION}"),
        "left",
    )
    # Drop replicated left rows that hit an empty salt bucket, since their key has matches in other buckets.
    return joined_df.filter("_right_slices = 1 OR _right_slices_salt IS NOT NULL").drop(
        "_matched", *_SALT_COLUMNS
    )


def prefilter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Drop rows that cannot match in a later join with `keys_df`, whose row count is `n_keys`.

    This is only an optimization, and never shuffles `table`. Hash collisions may cause false positives. If there are
    too many keys to broadcast their hashes, a Bloom filter of the same size is used instead; beyond its capacity,
    `table` is returned unfiltered.
    """
    if not _can_build_key_filter(n_keys):
        return table
    filter_df, might_contain = _build_key_filter(keys_df, key, n_keys)
    return table.join(F.broadcast(filter_df), might_contain, "left_semi")


def nullify_unmatched(
    table: DataFrame, column: str, keys_df: DataFrame, key: str, n_keys: int
) -> DataFrame:
    """Like `prefilter_by_keys`, but set `column` to null on unmatched rows instead of dropping them.

    The key filter is materialized before it is broadcast, so that streaming micro-batches do not re-read `keys_df`.
    """
    if not _can_build_key_filter(n_keys):
        return table
    filter_df, might_contain = _build_key_filter(keys_df, key, n_keys)
    joined_df = table.join(F.broadcast(materialize(filter_df)), might_contain, "left")
    return joined_df.withColumn(
        column, F.expr(f"nvl2(_word, {quoted(column)}, NULL)")
    ).drop(*filter_df.columns)


def _can_build_key_filter(n_keys: int) -> bool:
    return n_keys <= MAX_BROADCAST_KEYS * _MAX_KEYS_PER_WORD


def _build_key_filter(
    keys_df: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, Column]:
    """Return a hash set or Bloom filter of at most `MAX_BROADCAST_KEYS` rows, and its join condition.

    Each key in `keys_df` matches exactly one row of the filter.
    """
    key_hash = _hash_expr([key])
    if n_keys <= MAX_BROADCAST_KEYS:
        return keys_df.selectExpr(f"{key_hash} AS _word").distinct(), F.expr(
            f"{key_hash} = _word"
        )
    word_index = f"pmod({key_hash}, {MAX_BROADCAST_KEYS})"
    bitmask = f"(shiftleft(1L, int(shiftright({key_hash}, 58) & 63)) | shiftleft(1L, int(shiftright({key_hash}, 52) & 63)))"
    bloom_df = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return bloom_df, F.expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0")


def _add_salt(
    rows: DataFrame,
    key: str,
    salt_plan: DataFrame,
    split: str,
    copies: str,
    ids: Sequence[str],
) -> DataFrame:
    """Assign each row to one salt bucket of its key, or replicate it to all buckets if the other side is salted."""
    salts_expr = f"IF({copies} > 1, sequence(0, {copies} - 1), array(int(pmod({_hash_expr(ids)}, coalesce({split}, 1)))))"
    return rows.join(
        F.broadcast(salt_plan), F.expr(f"{quoted(key)} <=> _hot"), "left"
    ).selectExpr(
        *map(quoted, rows.columns),
        f"coalesce({copies}, 1) AS {copies}",
        f"explode({salts_expr}) AS {split}_salt",
    )


def _compute_hot_key_buckets(traffic: DataFrame, key: str) -> dict[str, int]:
    """Return the number of salt buckets for each key that needs more than one.

    Each hot key exceeds a fixed share of the rows, so the number of shuffle partitions bounds the collected result.
    """
    bucket_size = _rows_per_salt_bucket(traffic.sparkSession, traffic.count())
    hot_keys_df = (
        traffic.filter(f"{quoted(key)} IS NOT NULL")
        .groupBy(key)
        .count()
        .filter(F.col("count") > bucket_size)
    )
    return {
        hot_key: math.ceil(count / bucket_size)
        for hot_key, count in hot_keys_df.collect()
    }


def _compute_skewed_join_buckets(
    left: DataFrame, right: DataFrame, key: str
) -> list[tuple[str | None, int, int]]:
    """Like `_compute_hot_key_buckets`, but return bucket counts per side, based on each key's input or output rows."""
    keys_df = left.selectExpr(quoted(key), "1 AS is_left").union(
        right.selectExpr(quoted(key), "0")
    )
    counts_df = keys_df.groupBy(key).agg(
        F.expr("sum(is_left) AS n_left"), F.expr("sum(1 - is_left) AS n_right")
    )
    loads_df = counts_df.withColumn(
        "load", F.expr("double(greatest(n_left, 1)) * greatest(n_right, 1)")
    )
    candidates_df = materialize(loads_df.filter(F.col("load") > _MIN_HOT_KEY_ROWS))
    candidate_load = candidates_df.agg(F.sum("load")).collect()[0][0]
    if candidate_load is None:
        return []
    bucket_size = _rows_per_salt_bucket(
        left.sparkSession, keys_df.count() + candidate_load
    )
    bucket_counts = []
    for hot_key, n_left, n_right, load in candidates_df.filter(
        F.col("load") > bucket_size
    ).collect():
        n_buckets = math.ceil(load / bucket_size)
        bucket_counts.append(
            (hot_key, n_buckets, 1) if n_left >= n_right else (hot_key, 1, n_buckets)
        )
    return bucket_counts


def _has_few_keys(rows: DataFrame, key: str) -> bool:
    return is_small(rows.select(key), _MAX_UNSALTED_KEY_BYTES)


def _rows_per_salt_bucket(spark: SparkSession, n_rows: float) -> float:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_rows / (n_partitions * _SALT_BUCKETS_PER_PARTITION), _MIN_HOT_KEY_ROWS)


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, columns))})"
