"""Soft voting and evaluation metrics over the probabilities logged by previous training runs."""

from pyspark.sql import DataFrame, SparkSession

from crawlrisk.operators import metrics
from crawlrisk.sources.tables import Tables

_EVAL_SPLIT_FILTER = "split IN ('validation', 'holdout')"


def soft_vote(spark: SparkSession, folder: str) -> DataFrame:
    """Average the three ensemble members' probabilities into one score and a predicted class."""
    return _read_deduplicated_scores(spark, folder).select(
        "score_id", "run_id", "split", "label", "score", "prediction"
    )


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute precision, recall, F1, support and accuracy for each run's validation and holdout predictions."""
    return metrics.classification_report(
        _read_deduplicated_scores(spark, folder).filter(_EVAL_SPLIT_FILTER),
        ["run_id", "split"],
    )


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's exact ROC curve on the holdout split."""
    return metrics.roc_curve(
        _read_deduplicated_scores(spark, folder).filter("split = 'holdout'"), ["run_id"]
    )


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of the ensemble and of each member, per run and split."""
    unpivot_expr = "stack(4, 'forest', p_forest, 'boost', p_boost, 'logistic', p_logistic, 'ensemble', score)"
    valid_scores = _read_deduplicated_scores(spark, folder).filter(
        f"{_EVAL_SPLIT_FILTER} AND score IS NOT NULL"
    )
    scores_by_model = valid_scores.selectExpr(
        "run_id", "split", "label", f"{unpivot_expr} AS (model, score)"
    )
    return metrics.roc_auc(scores_by_model, ["run_id", "split", "model"])


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC per run and split to within 0.005, without sorting the scores."""
    return metrics.approx_roc_auc(
        _read_deduplicated_scores(spark, folder), ["run_id", "split"]
    )


def mean_fold_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's learning curve from its logged cross-validation scores."""
    cv_scores = (
        _read_deduplicated_scores(spark, folder)
        .filter("split IN ('cv_train', 'cv_test')")
        .dropna(subset=["fold", "train_permille"])
    )
    fold_aucs = metrics.roc_auc(
        cv_scores, ["run_id", "train_permille", "fold", "split"]
    )
    return metrics.mean_fold_scores(fold_aucs, ["run_id", "train_permille"])


def tune_decision_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Find the threshold that maximizes each run's validation F1, and report its holdout confusion matrix and F1."""
    return metrics.tune_threshold(
        _read_deduplicated_scores(spark, folder), "run_id", ["score_id"]
    )


def _read_deduplicated_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the member scores, then add the ensemble score and prediction.

    Rows sharing a `score_id` are exact duplicates, so `distinct` is sufficient and still allows predicate pushdown.
    """
    return metrics.predict_label(
        metrics.soft_vote(Tables(spark, folder).read("member_scores").distinct())
    )
