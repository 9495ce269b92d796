"""Verify join and ranking correctness, and partition balance when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crawlrisk.operators import joins, ranking
from crawlrisk.session import materialize

N_PARTITIONS = 16


@pytest.fixture
def as_on_a_cluster(spark, without_broadcasts):
    """Disable AQE partition coalescing so that skew is measurable on small test data."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": N_PARTITIONS,
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def make_skewed_df(spark, n_rows, id_column, hot="'hot'"):
    return spark.range(n_rows).selectExpr(
        f"id AS {id_column}", f"IF(id % 3 = 0, {hot}, string(id % 2000)) AS key"
    )


def assert_equal_and_balanced(actual_df, expected_df):
    partitioned_df = materialize(
        actual_df.withColumn("partition", F.spark_partition_id())
    )
    partition_sizes = [
        row["count"] for row in partitioned_df.groupBy("partition").count().collect()
    ]
    assert sum(partition_sizes) == expected_df.count()
    assert partitioned_df.select(expected_df.columns).exceptAll(expected_df).isEmpty()
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


@pytest.mark.parametrize("hot", ["'hot'", "'unlisted'", "NULL"])
def test_lookup_join(spark, as_on_a_cluster, hot):
    df = make_skewed_df(spark, 30_000, "id", hot)
    lookup_df = spark.range(-2, 1500).selectExpr(
        "CASE id WHEN -1 THEN 'hot' WHEN -2 THEN NULL ELSE string(id) END AS key"
    )
    lookup_df = lookup_df.withColumn("value", F.xxhash64("key"))
    assert_equal_and_balanced(
        joins.lookup_join(df, lookup_df, "key", ["id"]),
        df.join(lookup_df, "key", "left"),
    )


@pytest.mark.parametrize(
    ("n_left", "n_right", "hot"),
    [(3, 30_000, "'hot'"), (30_000, 3, "NULL"), (900, 1200, "NULL")],
)
def test_many_to_many_join(spark, as_on_a_cluster, n_left, n_right, hot):
    left_df = make_skewed_df(spark, n_left, "left_id", hot)
    right_df = make_skewed_df(spark, n_right, "right_id", hot)
    expected_df = left_df.join(
        right_df.toDF("right_id", "other"), F.expr("key <=> other"), "left"
    ).drop("other")
    assert_equal_and_balanced(
        joins.many_to_many_join(left_df, right_df, "key", ["left_id"], ["right_id"]),
        expected_df,
    )


def test_empty_salt_buckets_add_no_unmatched_rows(spark, as_on_a_cluster):
    left_df = make_skewed_df(spark, 60, "left_id")
    right_df = make_skewed_df(spark, 63, "right_id").filter("key = 'hot'")
    joined_df = joins.many_to_many_join(
        left_df, right_df, "key", ["left_id"], ["right_id"]
    )
    assert joined_df.selectExpr(
        "count(right_id)", "count_if(right_id IS NULL)"
    ).collect()[0] == (20 * 21, 40)


def test_unmatched_hot_key_is_salted(spark, as_on_a_cluster):
    left_df = make_skewed_df(spark, 300, "left_id", hot="'other'")
    right_df = make_skewed_df(spark, 30_000, "right_id")
    joined_df = joins.many_to_many_join(
        left_df, right_df, "key", ["left_id"], ["right_id"]
    )
    assert (
        "_right_slices_salt"
        in joined_df._jdf.queryExecution().executedPlan().toString()
    )
    assert joined_df.count() == left_df.join(right_df, "key", "left").count()


def test_anti_join(spark, as_on_a_cluster):
    left_df = make_skewed_df(spark, 30_000, "id")
    right_df = make_skewed_df(spark, 900, "id", hot="NULL")
    assert_equal_and_balanced(
        joins.anti_join(left_df, right_df, "key", ["id"]),
        left_df.join(right_df, "key", "left_anti"),
    )


def test_prefilter_by_keys_respects_broadcast_limit(spark, monkeypatch):
    df, keys_df = make_skewed_df(spark, 300, "id"), spark.range(1, 3).selectExpr(
        "string(id) AS key"
    )
    assert sorted(
        row.id for row in joins.prefilter_by_keys(df, keys_df, "key", 2).collect()
    ) == [1, 2]

    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 20)
    df = spark.range(5000).selectExpr("id", "string(id) AS key")
    filtered_ids = {
        row.id
        for row in joins.prefilter_by_keys(
            df, df.filter("id < 100"), "key", 100
        ).collect()
    }
    assert filtered_ids >= set(range(100)) and len(filtered_ids) < 500
    assert joins.prefilter_by_keys(df, df, "key", 5000) is df


def test_digest_range_count_scales_with_shuffle_partitions(spark, as_on_a_cluster):
    digests_df = spark.range(50_000).selectExpr("md5(string(id)) AS digest")
    coarse_df = ranking.with_digest_range_ids(digests_df, "digest")
    spark.conf.set("spark.sql.shuffle.partitions", 2000)
    fine_df = ranking.with_digest_range_ids(digests_df, "digest")
    n_coarse_ranges, n_fine_ranges = (
        len(set(df.toArrow()[ranking.RANGE_COLUMN].to_pylist()))
        for df in (coarse_df, fine_df)
    )
    assert n_coarse_ranges >= 16 * N_PARTITIONS and n_fine_ranges >= 16 * 2000


def test_number_rows(spark, as_on_a_cluster):
    df = make_skewed_df(spark, 600_000, "id", hot="NULL").withColumn(
        "value", F.xxhash64("id")
    )
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    assert_equal_and_balanced(
        ranking.number_rows(df, ["key"], ["value"], "n"), expected_df
    )


def test_running_sums_carry_over_range_boundaries(spark, as_on_a_cluster):
    df = spark.range(5000).selectExpr("id", "id % 2 AS half", "id % 7 AS amount")
    ranged_df = materialize(ranking.with_range_ids(df, ["half"], ["id"]))
    assert ranged_df.select(ranking.RANGE_COLUMN).distinct().count() >= N_PARTITIONS
    actual_df = ranking.with_running_sums(
        ranged_df, ["half"], ["id"], {"so_far": "amount"}, following={"next": "amount"}
    )
    over_clause = "OVER (PARTITION BY half ORDER BY id)"
    window_exprs = [
        f"sum(amount) {over_clause}",
        "sum(amount) OVER (PARTITION BY half)",
        f"lead(amount) {over_clause}",
    ]
    assert sorted(actual_df.drop(ranking.RANGE_COLUMN).collect()) == sorted(
        df.selectExpr("*", *window_exprs).collect()
    )


def test_row_ids_are_independent_of_partitioning(spark):
    df = spark.range(500).selectExpr("id % 100 AS value")
    first, second = (
        sorted(ranking.with_row_ids(df.repartition(n), "id").collect()) for n in (1, 7)
    )
    assert first == second
    assert sorted(row.id for row in first) == list(range(1, 501))


def test_new_row_ids_start_after_max_existing_id(spark):
    df = spark.range(5).selectExpr("IF(id < 2, id * 10, NULL) AS row_id", "id AS value")
    assert sorted(
        row.row_id for row in ranking.with_row_ids(df, "row_id").collect()
    ) == [0, 10, 11, 12, 13]


@pytest.mark.parametrize(("max_keys", "most_kept"), [(100, 100), (20, 300), (0, 1000)])
def test_nullify_unmatched_preserves_all_rows_and_matched_values(
    spark, monkeypatch, max_keys, most_kept
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
    pages_df = spark.range(1000).selectExpr(
        "id", "nullif(string(id), '7') AS url", "'page' AS html"
    )
    nullified_df = joins.nullify_unmatched(
        pages_df, "html", pages_df.filter("id % 10 = 0"), "url", 100
    )
    rows = nullified_df.collect()
    assert nullified_df.dtypes == pages_df.dtypes
    assert sorted(row.id for row in rows) == list(range(1000))
    ids_with_html = {row.id for row in rows if row.html == "page"}
    assert set(range(0, 1000, 10)) <= ids_with_html and len(ids_with_html) <= most_kept
