"""DuckDB reference queries for each preprocessing step, from raw feature columns to model input."""

from collections.abc import Sequence

from crawlrisk import schemas
from crawlrisk.operators.cleaning import LEAKY_FEATURES
from crawlrisk.queries.catalog_sql import ZERO_FILLED_DATASET, present
from crawlrisk.queries.sampling_sql import SPLIT_CATALOG, SPLIT_TEMPLATE

_FEATURE_TYPES = {**schemas.FEATURES, **schemas.CATALOG_FEATURES}
_SCRAPED_NUMERIC_FEATURES = [
    name for name, dtype in schemas.FEATURES.items() if dtype != "string"
]
_CATALOG_FEATURES = [
    name for name in schemas.CATALOG_FEATURES if name not in LEAKY_FEATURES
]


def _label_encode_expr(column: str) -> str:
    return f"dense_rank() OVER (ORDER BY coalesce({column}, 'Unknown')) - 1"


def _numeric_feature_expr(column: str) -> str:
    if _FEATURE_TYPES[column] == "string":
        return f"({_label_encode_expr(column)})::DOUBLE"
    finite_expr = (
        f"CASE WHEN isfinite({column}::DOUBLE) THEN ({present(column)})::DOUBLE END"
    )
    return f"coalesce({finite_expr}, avg({finite_expr}) OVER (), 0)"


def _build_preprocessing_ctes(split_query: str, features: Sequence[str]) -> str:
    """Build the preprocessing steps as CTEs over data unpivoted to one row per input row and feature."""
    return f"""
WITH matrix AS MATERIALIZED (
    SELECT id_text, row_id, split, label, {", ".join(f"{_numeric_feature_expr(name)} AS {name}" for name in features)}
    FROM ({split_query})
), listed AS (
    SELECT unnest({list(features)}) AS feature, unnest(range(1, {len(features) + 1}))::INTEGER AS position
), cells AS MATERIALIZED (
    SELECT * FROM (UNPIVOT matrix ON {", ".join(features)} INTO NAME feature VALUE x) JOIN listed USING (feature)
), measured_pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b,
           CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN least(abs(corr(a.x, b.x)), 1) END AS abs_corr
    FROM cells a JOIN cells b ON a.id_text = b.id_text AND a.position < b.position
    GROUP BY ALL
), pairs AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, abs_corr
    FROM listed a JOIN listed b ON a.position < b.position
    LEFT JOIN measured_pairs ON a.feature = feature_a AND b.feature = feature_b
), pruning AS (
    SELECT feature, position, max(abs_corr) AS max_corr, coalesce(max(abs_corr) > 0.8, false) AS dropped
    FROM listed LEFT JOIN pairs ON feature = feature_b
    GROUP BY ALL
), train AS (
    SELECT feature, count(*) AS n_all, avg(x) AS mean, min(x) = max(x) AS is_constant,
           CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM cells WHERE split = 'train' GROUP BY feature
), classes AS (
    SELECT feature, count(*) AS n, avg(x) AS class_mean,
           CASE WHEN min(x) = max(x) THEN 0 ELSE var_pop(x) * count(*) END AS squares
    FROM cells WHERE split = 'train' GROUP BY feature, label
), scores AS (
    SELECT feature,
           CASE WHEN is_constant OR count(n) < 2 OR n_all = count(n) THEN NULL
                WHEN sum(squares) = 0 THEN 'inf'::DOUBLE
                ELSE (sum(n * (class_mean - mean) ** 2) / (count(n) - 1)) / (sum(squares) / (n_all - count(n)))
           END AS f_score
    FROM listed LEFT JOIN train USING (feature) LEFT JOIN classes USING (feature)
    GROUP BY feature, is_constant, n_all
), ranked AS (
    SELECT *, row_number() OVER (ORDER BY f_score::FLOAT DESC NULLS LAST, position DESC)::INTEGER AS f_rank
    FROM scores JOIN pruning USING (feature) WHERE NOT dropped
), chosen AS (
    SELECT feature, f_score, f_rank, row_number() OVER (ORDER BY position)::INTEGER AS slot
    FROM ranked WHERE f_rank <= 20
), scaled AS (
    SELECT cells.*, (x - mean) / deviation AS z FROM cells LEFT JOIN train USING (feature)
)
"""


_CATALOG_CTES = _build_preprocessing_ctes(SPLIT_CATALOG, _CATALOG_FEATURES)
_LABELLED_DATASET = f"""
SELECT *, concat(record_id, ':', row_id) AS id_text FROM ({ZERO_FILLED_DATASET}) WHERE label IN (0, 1)
"""
_DATASET_CTES = _build_preprocessing_ctes(
    SPLIT_TEMPLATE.format(rows=_LABELLED_DATASET),
    [*schemas.FEATURES, *_CATALOG_FEATURES],
)

LABEL_CODES = f"""
SELECT row_id, {_label_encode_expr("domain")} AS domain_code, {_label_encode_expr("tld")} AS tld_code, {_label_encode_expr("title")} AS title_code
FROM url_catalog
"""

MEAN_FILLED_FEATURES = f"""
SELECT record_id, {", ".join(f"coalesce({name}::DOUBLE, avg({name}) OVER ()) AS {name}" for name in _SCRAPED_NUMERIC_FEATURES)}
FROM scraped_features
"""

FEATURE_MATRIX = f"{_CATALOG_CTES} SELECT * EXCLUDE (id_text, split) FROM matrix"

CORRELATION_MATRIX = f"{_CATALOG_CTES} SELECT * FROM pairs"

CORRELATED_FEATURES = f"{_CATALOG_CTES} SELECT * FROM pruning"

ANOVA_F = f"{_CATALOG_CTES} SELECT * FROM scores"

BEST_FEATURES = f"{_CATALOG_CTES} SELECT * FROM chosen"

STANDARDIZED_FEATURES = f"""{_CATALOG_CTES}
SELECT row_id, split, label, {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in _CATALOG_FEATURES)}
FROM scaled GROUP BY row_id, split, label
"""

ASSEMBLED_FEATURES = f"""{_CATALOG_CTES}
SELECT row_id, split, label, list(x ORDER BY slot) || list(z ORDER BY slot) AS features
FROM scaled JOIN chosen USING (feature) GROUP BY row_id, split, label
"""

MERGED_FEATURE_OUTCOMES = f"""{_DATASET_CTES}
SELECT feature, columns.position,
       CASE WHEN dropped IS NULL THEN 'suspect' WHEN dropped THEN 'correlated'
            WHEN f_rank <= 20 THEN 'selected' ELSE 'weak' END AS outcome,
       f_score
FROM (SELECT unnest({list(_FEATURE_TYPES)}) AS feature, unnest(range(1, {len(_FEATURE_TYPES) + 1}))::INTEGER AS position) AS columns
LEFT JOIN pruning USING (feature) LEFT JOIN (SELECT feature, f_score, f_rank FROM ranked) USING (feature)
"""
