"""Soft voting and binary classification metrics, computed per group of scored rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import literal, struct
from crawlrisk.operators.joins import lookup_join
from crawlrisk.operators.ranking import (
    RANGE_COLUMN,
    number_ranged_rows,
    over,
    with_running_sums,
    with_range_ids,
)
from crawlrisk.operators.sampling import filter_labelled
from crawlrisk.session import materialize, materialize_as_table

# Maps each ensemble member's class-1 probability column to its voting weight.
EQUAL_VOTE_WEIGHTS = {"p_forest": 1.0, "p_boost": 1.0, "p_logistic": 1.0}


def soft_vote(
    df: DataFrame, weights: Mapping[str, float] = EQUAL_VOTE_WEIGHTS
) -> DataFrame:
    """Add `score`, the weighted mean of the model probabilities, or null unless all of them are in [0, 1]."""
    all_valid = " AND ".join(f"{prob_col} BETWEEN 0 AND 1" for prob_col in weights)
    weighted_sum = " + ".join(
        f"{literal(float(weight))} * {prob_col}" for prob_col, weight in weights.items()
    )
    return df.withColumn(
        "score",
        F.expr(
            f"IF({all_valid}, ({weighted_sum}) / {literal(float(sum(weights.values())))}, NULL)"
        ),
    )


def predict_label(scored_df: DataFrame) -> DataFrame:
    """Add `prediction`, the more probable class. Ties resolve to class 0."""
    return scored_df.withColumn("prediction", F.expr("int(score > 0.5)"))


def confusion_counts(predictions_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the actual (`support_c`), predicted (`predicted_c`) and correct (`right_c`) rows per group and class c."""
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}_{label}")
        for label in (0, 1)
        for name, condition in (
            ("support", f"label = {label}"),
            ("predicted", f"prediction = {label}"),
            ("right", f"label = {label} AND prediction = {label}"),
        )
    ]
    return (
        filter_labelled(predictions_df)
        .filter("prediction IS NOT NULL")
        .groupBy(*group_cols)
        .agg(*count_exprs)
    )


def classification_report(
    predictions_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Report precision, recall, F1 and support per observed class, plus accuracy and macro and weighted averages.

    0 / 0 is treated as 0.
    """
    metrics = ("precision", "recall", "f1")
    n_rows = "(support_0 + support_1)"
    class_present = [f"support_{label} + predicted_{label} > 0" for label in (0, 1)]

    def build_report_row(
        name: str,
        values: Sequence[str],
        support: str = n_rows,
        include_if: str = "true",
    ) -> str:
        metric_exprs = dict(zip(metrics, values, strict=True))
        return struct(
            {
                "row_name": literal(name),
                **metric_exprs,
                "support": support,
                "_shown": include_if,
            }
        )

    per_class_df = confusion_counts(predictions_df, group_cols).selectExpr(
        "*",
        *(
            f"coalesce(try_divide(right_{c}, predicted_{c}), 0) AS precision_{c}"
            for c in (0, 1)
        ),
        *(
            f"coalesce(try_divide(right_{c}, support_{c}), 0) AS recall_{c}"
            for c in (0, 1)
        ),
    )
    f1_exprs = [
        f"try_divide(2 * precision_{c} * recall_{c}, precision_{c} + recall_{c})"
        for c in (0, 1)
    ]
    per_class_df = per_class_df.selectExpr(
        "*", *(f"coalesce({f1_exprs[c]}, 0) AS f1_{c}" for c in (0, 1))
    )
    report_rows = [
        *(
            build_report_row(
                str(c), [f"{m}_{c}" for m in metrics], f"support_{c}", class_present[c]
            )
            for c in (0, 1)
        ),
        build_report_row(
            "accuracy",
            [
                "double(NULL)",
                "double(NULL)",
                f"try_divide(right_0 + right_1, {n_rows})",
            ],
        ),
        build_report_row(
            "macro avg",
            [
                f"try_divide({m}_0 + {m}_1, int({class_present[0]}) + int({class_present[1]}))"
                for m in metrics
            ],
        ),
        build_report_row(
            "weighted avg",
            [
                f"try_divide({m}_0 * support_0 + {m}_1 * support_1, {n_rows})"
                for m in metrics
            ],
        ),
    ]
    return (
        per_class_df.selectExpr(*group_cols, f"inline(array({', '.join(report_rows)}))")
        .filter("_shown")
        .drop("_shown")
    )


def roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str = "score"
) -> DataFrame:
    """Return `n_class_1`, `n_class_0` and the exact ROC `auc` per group. The AUC is null if a class is absent.

    The AUC is the fraction of positive-negative pairs that are concordant, with ties counting as half. Pairs are
    never materialized: each range of distinct scores is aggregated separately, then the partial results are merged.
    """
    ranged_df = with_range_ids(
        _count_labels_by_score(scored_df, group_cols, score_col),
        group_cols,
        [score_col],
    )
    per_range_df = _aggregate_concordant_pairs(
        ranged_df.withColumn("_wins", F.expr("double(_pos) * _neg / 2")),
        [*group_cols, RANGE_COLUMN],
        score_col,
    )
    return _aggregate_concordant_pairs(
        per_range_df, group_cols, RANGE_COLUMN
    ).selectExpr(
        *group_cols,
        "_pos AS n_class_1",
        "_neg AS n_class_0",
        "try_divide(_wins, double(_pos) * _neg) AS auc",
    )


def approx_roc_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.005
) -> DataFrame:
    """Approximate `roc_auc` to within `max_error`, shuffling only one quantile sketch per task, group and class.

    Each class is summarized by evenly spaced quantiles. For any score distribution, this shifts the class's CDF by
    at most `max_error` / 4, and the sketch adds far less. The AUC error is bounded by the sum over both classes.
    """
    n_quantiles = int(2 / max_error) + 1
    quantile_levels = ", ".join(
        f"{(i + 0.5) / n_quantiles!r}D" for i in range(n_quantiles)
    )
    quantiles_df = (
        filter_labelled(scored_df)
        .filter("score IS NOT NULL")
        .groupBy(*group_cols, "label")
        .agg(
            F.expr("count(*) AS _n"),
            F.expr(
                f"percentile_approx(score, array({quantile_levels}), {20 * n_quantiles}) AS _points"
            ),
        )
        .selectExpr(
            *group_cols,
            "label",
            f"_n / {n_quantiles} AS _weight",
            "explode(_points) AS score",
        )
    )
    counts_df = _count_labels_by_score(
        quantiles_df, group_cols, "score", weight="_weight"
    )
    return _aggregate_concordant_pairs(
        counts_df.withColumn("_wins", F.expr("_pos * _neg / 2")), group_cols, "score"
    ).selectExpr(
        *group_cols,
        "bigint(round(_pos)) AS n_class_1",
        "bigint(round(_neg)) AS n_class_0",
        "try_divide(least(_wins, _pos * _neg), _pos * _neg) AS auc",
    )


def roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the exact ROC curve per group as `point_no`, `threshold`, `fpr` and `tpr`.

    Thresholds are the distinct scores in descending order, preceded by infinity. Intermediate points whose label
    counts equal those of the next point are dropped, since they do not change the curve's shape. The rate for an
    absent class is null.
    """
    counts_df = _count_labels_by_score(scored_df, group_cols, "score").withColumn(
        "_falling", -F.col("score")
    )
    cumulative_df = with_running_sums(
        materialize(with_range_ids(counts_df, group_cols, ["_falling"])),
        group_cols,
        ["_falling"],
        sums={"_true": "_pos", "_false": "_neg"},
        following={"_next_step": "struct(_pos, _neg)"},
    )
    vertices_df = cumulative_df.filter(
        "_true + _false = _pos + _neg OR NOT (_next_step <=> struct(_pos, _neg))"
    )

    def build_point(
        point_no: str, threshold: str, false_positives: str, true_positives: str
    ) -> str:
        rates = {
            "fpr": f"try_divide({false_positives}, _false_total)",
            "tpr": f"try_divide({true_positives}, _true_total)",
        }
        return struct({"point_no": point_no, "threshold": threshold, **rates})

    origin = build_point("0L", "double('inf')", "0", "0")
    current_point = build_point("_no", "score", "_false", "_true")
    return number_ranged_rows(
        materialize(vertices_df), group_cols, ["_falling"], "_no"
    ).selectExpr(
        *group_cols,
        f"inline(IF(_no = 1, array({origin}, {current_point}), array({current_point})))",
    )


def best_thresholds(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the `threshold` that maximizes `f1` for each group with class-1 rows. Ties resolve to the highest one.

    A row is predicted positive if its score is at least the threshold.
    """
    counts_df = _count_labels_by_score(scored_df, group_cols, "score").withColumn(
        "_falling", -F.col("score")
    )
    ranged_df = materialize(with_range_ids(counts_df, group_cols, ["_falling"]))
    cumulative_df = with_running_sums(
        ranged_df, group_cols, ["_falling"], {"_true": "_pos", "_false": "_neg"}
    ).filter("_true_total > 0")
    best_f1_expr = F.expr(
        "max(struct(2 * _true / (_true + _false + _true_total) AS f1, score AS threshold)) AS _best"
    )
    return (
        cumulative_df.groupBy(*group_cols)
        .agg(best_f1_expr)
        .select(*group_cols, "_best.threshold", "_best.f1")
    )


def tune_threshold(
    scored_df: DataFrame, group_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Select the best `threshold` per group by `validation_f1`, then evaluate it on the holdout split.

    The holdout metrics `tp`, `fp`, `fn`, `tn` and `holdout_f1` are null if the group has no threshold. `default_f1`
    is the holdout F1 when scores above 0.5 are predicted positive. An F1 of 0 / 0 is treated as 0.
    """
    filtered_df = filter_labelled(scored_df).filter(
        "score IS NOT NULL AND split IN ('validation', 'holdout')"
    )
    eval_df = materialize(
        filtered_df.selectExpr(
            *id_cols,
            group_col,
            f"string({group_col}) AS _key",
            "split",
            "label",
            "score",
        )
    )
    thresholds_df = materialize_as_table(
        best_thresholds(eval_df.filter("split = 'validation'"), ["_key"])
    )

    def count_holdout(condition: str) -> str:
        return f"count_if(split = 'holdout' AND {condition})"

    def build_f1_expr(predicted_positive: str) -> str:
        true_positives = count_holdout(f"label = 1 AND {predicted_positive}")
        return f"coalesce(try_divide(2 * {true_positives}, {count_holdout(predicted_positive)} + {count_holdout('label = 1')}), 0)"

    confusion_cells = {"tp": (1, ">="), "fp": (0, ">="), "fn": (1, "<"), "tn": (0, "<")}
    tuned_metrics = {
        name: count_holdout(f"label = {label} AND score {op} threshold")
        for name, (label, op) in confusion_cells.items()
    }
    tuned_metrics["holdout_f1"] = build_f1_expr("score >= threshold")
    metric_exprs = [
        F.expr(f"nvl2(threshold, {expr}, NULL) AS {name}")
        for name, expr in tuned_metrics.items()
    ]
    grouped = lookup_join(eval_df, thresholds_df, "_key", id_cols).groupBy(
        group_col, "threshold", F.col("f1").alias("validation_f1")
    )
    return grouped.agg(
        *metric_exprs, F.expr(f"{build_f1_expr('score > 0.5')} AS default_f1")
    )


def mean_fold_scores(fold_auc_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average per-fold `auc` by group, separately for the 'cv_train' and 'cv_test' splits. Nulls are ignored."""
    train_auc = "IF(split = 'cv_train', auc, NULL)"
    test_auc = "IF(split = 'cv_test', auc, NULL)"
    return fold_auc_df.groupBy(*group_cols).agg(
        F.expr(f"int(count({train_auc})) AS train_folds"),
        F.expr(f"int(count({test_auc})) AS cv_folds"),
        F.expr(f"avg({train_auc}) AS train_auc"),
        F.expr(f"avg({test_auc}) AS cv_auc"),
    )


def _count_labels_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], score_col: str, weight: str = "1"
) -> DataFrame:
    return (
        filter_labelled(scored_df)
        .filter(f"{score_col} IS NOT NULL")
        .groupBy(*group_cols, score_col)
        .agg(
            F.expr(f"sum(IF(label = 1, {weight}, 0)) AS _pos"),
            F.expr(f"sum(IF(label = 0, {weight}, 0)) AS _neg"),
        )
    )


def _aggregate_concordant_pairs(
    partials_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ordered partial aggregates, adding the pairs of each one's positives with all lower-ranked negatives."""
    negatives_below = f"sum(_neg) {over(group_cols, [order_col], running=True)} - _neg"
    return (
        partials_df.withColumn(
            "_wins", F.expr(f"_wins + double(_pos) * ({negatives_below})")
        )
        .groupBy(*group_cols)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in ("_pos", "_neg", "_wins")))
    )
