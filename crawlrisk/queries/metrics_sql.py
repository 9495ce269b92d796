"""DuckDB reference queries for soft voting and evaluation metrics. Unlike the library, these use rank sums for AUC."""

from crawlrisk.queries.catalog_sql import is_nan

_ENSEMBLE_SCORES = f"""
SELECT DISTINCT ON (score_id) *,
       CASE WHEN p_forest BETWEEN 0 AND 1 AND p_boost BETWEEN 0 AND 1 AND p_logistic BETWEEN 0 AND 1
             AND NOT {is_nan("(p_forest + p_boost + p_logistic)")}
            THEN (p_forest + p_boost + p_logistic) / 3 END AS score
FROM member_scores
"""

# ROC AUC grouped by the `groups` columns. The `rows` subquery must provide `label` and `score`.
AUC_TEMPLATE = """
SELECT {groups}, count(*) FILTER (label = 1) AS n_class_1, count(*) FILTER (label = 0) AS n_class_0,
       (sum(mid_rank * label) - n_class_1 * (n_class_1 + 1) / 2) / nullif(n_class_1 * n_class_0, 0) AS auc
FROM (
    SELECT *, rank() OVER (PARTITION BY {groups} ORDER BY score)
              + (count(*) OVER (PARTITION BY {groups}, score) - 1) / 2 AS mid_rank
    FROM ({rows}) WHERE label IN (0, 1) AND score IS NOT NULL
)
GROUP BY {groups}
"""

SOFT_VOTE = f"SELECT score_id, run_id, split, label, score, (score > 0.5)::INTEGER AS prediction FROM ({_ENSEMBLE_SCORES})"

CLASSIFICATION_REPORT = f"""
WITH judged AS (
    SELECT *, unnest([0, 1]) AS class FROM ({SOFT_VOTE})
    WHERE split IN ('validation', 'holdout') AND label IN (0, 1) AND prediction IS NOT NULL
), classes AS (
    SELECT run_id, split, class, count(*) FILTER (label = class) AS support,
           count(*) FILTER (label = class AND prediction = class) AS n_right,
           coalesce(n_right / nullif(count(*) FILTER (prediction = class), 0), 0) AS p,
           coalesce(n_right / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM judged GROUP BY run_id, split, class HAVING bool_or(class IN (label, prediction))
)
SELECT run_id, split, class::VARCHAR AS row_name, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL
SELECT run_id, split, 'accuracy', NULL, NULL, sum(n_right) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY run_id, split
UNION ALL
SELECT run_id, split, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY run_id, split
"""

ROC_CURVE = f"""
WITH steps AS (
    SELECT run_id, score, sum(label) AS pos, sum(1 - label) AS neg FROM ({_ENSEMBLE_SCORES})
    WHERE split = 'holdout' AND label IN (0, 1) AND score IS NOT NULL GROUP BY run_id, score
), corners AS (
    SELECT run_id, score AS threshold,
           sum(neg) OVER falling / nullif(sum(neg) OVER (PARTITION BY run_id), 0) AS fpr,
           sum(pos) OVER falling / nullif(sum(pos) OVER (PARTITION BY run_id), 0) AS tpr
    FROM steps
    WINDOW falling AS (PARTITION BY run_id ORDER BY score DESC)
    QUALIFY row_number() OVER falling = 1
         OR lead(pos) OVER falling IS DISTINCT FROM pos OR lead(neg) OVER falling IS DISTINCT FROM neg
), points AS (
    SELECT * FROM corners
    UNION ALL
    SELECT run_id, 'inf'::DOUBLE, 0 * max(fpr), 0 * max(tpr) FROM corners GROUP BY run_id
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) - 1 AS point_no, threshold, fpr, tpr
FROM points
"""

ROC_AUC = AUC_TEMPLATE.format(
    groups="run_id, split, model",
    rows=f"""
    SELECT run_id, split, label, unnest(['forest', 'boost', 'logistic', 'ensemble']) AS model,
           unnest([p_forest, p_boost, p_logistic, votes.score]) AS score
    FROM ({_ENSEMBLE_SCORES}) votes WHERE split IN ('validation', 'holdout') AND votes.score IS NOT NULL
    """,
)

MEAN_FOLD_SCORES = f"""
SELECT run_id, train_permille,
       (count(auc) FILTER (split = 'cv_train'))::INTEGER AS train_folds,
       (count(auc) FILTER (split = 'cv_test'))::INTEGER AS cv_folds,
       avg(auc) FILTER (split = 'cv_train') AS train_auc,
       avg(auc) FILTER (split = 'cv_test') AS cv_auc
FROM ({AUC_TEMPLATE.format(groups="run_id, train_permille, fold, split", rows=_ENSEMBLE_SCORES)})
WHERE split IN ('cv_train', 'cv_test') AND fold IS NOT NULL AND train_permille IS NOT NULL
GROUP BY run_id, train_permille
"""

TUNED_THRESHOLDS = f"""
WITH held_back AS (
    SELECT * FROM ({_ENSEMBLE_SCORES}) WHERE split IN ('validation', 'holdout') AND label IN (0, 1) AND score IS NOT NULL
), candidates AS (
    SELECT run_id, score AS threshold, sum(label) OVER (PARTITION BY run_id) AS n_class_1,
           2 * sum(label) OVER flagged / (count(*) OVER flagged + sum(label) OVER (PARTITION BY run_id)) AS f1
    FROM held_back WHERE split = 'validation'
    WINDOW flagged AS (PARTITION BY run_id ORDER BY score DESC)
), chosen AS (
    SELECT * FROM candidates WHERE n_class_1 > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
), judged AS (
    SELECT *, (split = 'holdout')::INTEGER AS counts, (score >= threshold)::INTEGER AS tuned,
           (score > 0.5)::INTEGER AS plain
    FROM held_back LEFT JOIN chosen USING (run_id)
)
SELECT run_id, threshold, f1 AS validation_f1,
       sum(counts * tuned * label)::BIGINT AS tp, sum(counts * tuned * (1 - label))::BIGINT AS fp,
       sum(counts * (1 - tuned) * label)::BIGINT AS fn, sum(counts * (1 - tuned) * (1 - label))::BIGINT AS tn,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS holdout_f1,
       2 * sum(counts * plain * label) / greatest(sum(counts * (plain + label)), 1) AS default_f1
FROM judged GROUP BY run_id, threshold, f1
"""
