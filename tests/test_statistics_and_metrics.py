"""Known-value and edge-case tests for data cleaning, feature statistics, and exact and approximate metrics."""

import math

import numpy as np
import pytest
from crawlrisk.operators import catalog, cleaning, encoding, metrics, statistics
from crawlrisk.queries import metrics as metric_queries
from crawlrisk.queries import metrics_sql
from crawlrisk.session import create_local_table
from tests.support import assert_same_rows, load, run_duckdb_query


def test_fill_zero_preserves_whitespace_and_ids(spark):
    rows = [(None, None, None), (1, "", math.nan), (2, " ", 0.5)]
    filled_df = cleaning.fill_zero(
        create_local_table(
            spark, rows, "row_id bigint, `odd.name` string, ratio double"
        )
    )
    assert filled_df.collect() == [(None, "0", 0.0), (1, "0", 0.0), (2, " ", 0.5)]


def test_imputed_means_are_unrounded_and_ignore_non_finite_values(spark):
    rows = [(1, math.inf, None), (2, 3.0, None), (None, math.nan, None)]
    df = create_local_table(spark, rows, "a int, b double, c int")
    imputed_df = cleaning.impute_mean(df, cleaning.compute_column_means(df, df.columns))
    assert imputed_df.collect() == [
        (1.0, 3.0, None),
        (2.0, 3.0, None),
        (1.5, 3.0, None),
    ]


def test_impute_mean_preserves_constant_column(spark):
    df = spark.range(1000).selectExpr("IF(id = 0, NULL, 0.1D) AS x")
    assert cleaning.impute_mean(
        df, cleaning.compute_column_means(df, ["x"])
    ).distinct().collect() == [(0.1,)]


def test_drop_leaky_features_is_case_insensitive_and_ignores_missing_columns(spark):
    df = create_local_table(
        spark,
        [],
        "URL string, NoOfJS int, Bank int, flag boolean, TLD string, label int",
    )
    features = cleaning.get_feature_columns(cleaning.drop_leaky_features(df))
    assert cleaning.split_columns_by_type(df, features) == (["TLD"], ["Bank", "flag"])


def test_label_encode_orders_by_code_point_and_handles_unseen_values(spark):
    df = create_local_table(
        spark,
        enumerate(["b", "Z", None, "0", "🔒", "ｚ", "new"]),
        "id int, word string",
    )
    vocabularies = encoding.fit_vocabularies(df.filter("id < 6"), ["word"])
    codes = [
        row.word
        for row in encoding.label_encode(df, vocabularies, ["id"]).sort("id").collect()
    ]
    assert codes == [3, 2, 1, 0, 5, 4, encoding.UNSEEN_CODE]


def test_enrich_with_catalog_fans_out_on_duplicate_keys_and_keeps_left_label(spark):
    features_df = create_local_table(
        spark, [(1, "a", 0), (2, "b", 0)], "record_id int, url string, label int"
    )
    catalog_df = create_local_table(
        spark,
        [(7, "a", 1, 1), (8, "a", 0, 1)],
        "row_id int, url string, bank int, label int",
    )
    enriched_df = catalog.enrich_with_catalog(
        features_df, catalog_df, ["bank", "label"]
    ).sort("record_id", "row_id")
    assert enriched_df.collect() == [
        (1, 7, "a", 0, 1),
        (1, 8, "a", 0, 0),
        (2, None, "b", 0, None),
    ]
    with pytest.raises(ValueError, match="the catalog lacks required columns: pay"):
        catalog.enrich_with_catalog(features_df, catalog_df, ["bank", "pay"])


def test_anova_f(spark):
    rows = [
        (0, 1.0, 0.1, 0.1),
        (0, 2.0, 0.1, 0.1),
        (1, 3.0, 0.1, 0.7),
        (1, 4.0, 0.1, 0.7),
    ]
    df = create_local_table(
        spark, rows, "label int, plain double, constant double, perfect double"
    )
    features = df.columns[1:]

    def compute_f_scores(subset_df):
        return list(
            statistics.anova_f(
                features,
                statistics.compute_grouped_moments(
                    subset_df, features, ["label"]
                ).values(),
            ).values()
        )

    assert compute_f_scores(df) == [pytest.approx(8), None, math.inf]
    assert (
        compute_f_scores(df.filter("label = 0"))
        == compute_f_scores(df.filter("plain IN (1, 4)"))
        == [None] * 3
    )


def test_ranking_sorts_nulls_last_and_breaks_ties_by_later_feature():
    scores = {
        "none": None,
        "twin_1": 0.1 + 0.2,
        "zero": 0.0,
        "perfect": math.inf,
        "twin_2": 0.3,
        "huge": 1e30,
    }
    assert statistics.rank_by_score(scores) == [
        "perfect",
        "huge",
        "twin_2",
        "twin_1",
        "zero",
        "none",
    ]
    assert statistics.select_k_best(scores, 3) == ["perfect", "twin_2", "huge"]


def test_prune_correlated_also_compares_against_dropped_features():
    correlations = {("a", "b"): 0.9, ("b", "c"): 0.9, ("a", "c"): 0.65, ("a", "e"): 0.8}
    assert statistics.prune_correlated(["a", "b", "c", "d", "e"], correlations) == [
        "a",
        "d",
        "e",
    ]
    assert statistics.prune_correlated(["a", "c"], correlations) == ["a", "c"]


def test_correlation_is_shift_and_scale_invariant(spark):
    df = spark.range(1000).selectExpr("sin(id) AS a", "sin(id) + cos(id * 3) AS b")
    df = df.selectExpr("*", "b * -1e-20 AS tiny", "b + 1e9 AS far")
    moments = statistics.compute_grouped_moments(
        df.selectExpr("*", "int(a > 0) AS part"), df.columns, ["part"]
    )
    correlations = statistics.correlation_matrix(df, df.columns, moments.values())
    expected = abs(np.corrcoef(np.array(df.select("a", "b").collect()).T)[0, 1])
    assert [
        correlations["a", column] for column in ("b", "tiny", "far")
    ] == pytest.approx([expected] * 3, rel=1e-6)


def test_statistics_avoid_overflow_and_underflow_when_squaring(spark):
    df = spark.range(1, 5).selectExpr(
        "int(id > 2) AS label", "id * 1e300 AS huge", "id * -1e-300 AS tiny"
    )
    features = ["huge", "tiny"]
    class_moments = statistics.compute_grouped_moments(df, features, ["label"]).values()
    assert statistics.anova_f(features, class_moments) == pytest.approx(
        {"huge": 8, "tiny": 8}
    )
    assert statistics.correlation_matrix(df, features, class_moments) == pytest.approx(
        {("huge", "tiny"): 1}
    )
    first_row = statistics.standardize(
        df, statistics.fit_scaling(features, class_moments)
    ).collect()[0]
    assert first_row == pytest.approx((0, -3 / math.sqrt(5), 3 / math.sqrt(5)))


def test_scaling_uses_population_stddev_of_training_rows(spark):
    df = create_local_table(
        spark,
        [(0, 1.0, 7.0), (0, 3.0, 7.0), (1, 5.0, 9.0)],
        "part int, x double, flat double",
    )
    moments = statistics.compute_grouped_moments(df, ["x", "flat"], ["part"])
    scaled_df = statistics.standardize(
        df, statistics.fit_scaling(["x", "flat"], [moments[0,]])
    )
    assert scaled_df.collect() == [(0, -1.0, 0.0), (0, 1.0, 0.0), (1, 3.0, 2.0)]


def test_metrics_match_known_values(spark):
    scored_df = create_local_table(
        spark, [(0, 0.1), (0, 0.6), (1, 0.6), (1, 0.9)], "label int, score double"
    )
    assert metrics.roc_auc(scored_df, []).collect() == [(2, 2, 0.875)]
    curve = metrics.roc_curve(scored_df, []).sort("point_no").collect()
    assert curve == [
        (0, math.inf, 0, 0),
        (1, 0.9, 0, 0.5),
        (2, 0.6, 0.5, 1),
        (3, 0.1, 1, 1),
    ]
    report = {
        row[0]: row[1:]
        for row in metrics.classification_report(
            metrics.predict_label(scored_df), []
        ).collect()
    }
    assert report["0"] == pytest.approx((1, 0.5, 2 / 3, 2))
    assert report["1"] == pytest.approx((2 / 3, 1, 0.8, 2))
    assert report["accuracy"] == (None, None, 0.75, 4)


def test_weighted_soft_vote_predicts_zero_on_tie(spark):
    df = create_local_table(spark, [(0.25, 1.0)], "a double, b double")
    predictions_df = metrics.predict_label(metrics.soft_vote(df, {"a": 2, "b": 1}))
    assert predictions_df.select("score", "prediction").collect() == [(0.5, 0)]


def test_roc_curve_and_auc_across_multiple_range_partitions(spark, given_folder):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        curve_df = metric_queries.roc_curve(spark, given_folder)
        auc_df = metric_queries.roc_auc(spark, given_folder)
        assert_same_rows(
            curve_df,
            run_duckdb_query(given_folder, metrics_sql.ROC_CURVE),
            ["run_id", "point_no"],
        )
        assert_same_rows(
            auc_df,
            run_duckdb_query(given_folder, metrics_sql.ROC_AUC),
            ["run_id", "split", "model"],
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def assert_aucs_close(approx_rows, exact_rows):
    assert len(approx_rows) == len(exact_rows)
    for (*group, auc), (*exact_group, exact_auc) in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert group == exact_group
        assert auc == pytest.approx(exact_auc, abs=0.005)
        assert auc is None or 0 <= auc <= 1


def test_approx_roc_auc(spark, folder):
    exact_rows = run_duckdb_query(
        folder,
        metrics_sql.AUC_TEMPLATE.format(
            groups="run_id, split", rows=metrics_sql.SOFT_VOTE
        ),
    )
    assert_aucs_close(
        metric_queries.approx_roc_auc(spark, folder).collect(),
        [tuple(row.values()) for row in exact_rows],
    )


def test_approx_roc_auc_on_skewed_and_tied_scores(spark):
    ids_df = spark.range(200_000, numPartitions=8)
    df = ids_df.selectExpr(
        "int(id % 5 = 0) AS label", "(rand(1) + label / 3) / 1.4 AS u"
    )
    distributions = "'even', u, 'coarse', round(u, 1), 'near 0', pow(u, 60), 'near 1', 1 - 1e-12 * (1 - u), 'flat', 0.5D"
    scored_df = df.selectExpr("label", f"stack(5, {distributions}) AS (shape, score)")
    approx_df = metrics.approx_roc_auc(scored_df, ["shape"])
    exact_df = metrics.roc_auc(scored_df, ["shape"])
    assert_aucs_close(approx_df.collect(), exact_df.collect())


def test_compute_column_means_handles_sum_overflow(spark):
    df = create_local_table(
        spark,
        [(1.7e308, 5e-324), (1.7e308, 1.5e-323), (0.0, None), (0.0, None)],
        "x double, y double",
    )
    assert cleaning.compute_column_means(df, ["x", "y"]) == {"x": 8.5e307, "y": 1e-323}
