"""DuckDB queries for the profiling reports on the crawl, the catalog and the merged table."""

from crawlrisk import schemas
from crawlrisk.operators.cleaning import LEAKY_FEATURES
from crawlrisk.queries.catalog_sql import MERGED_FEATURES, present
from crawlrisk.queries.crawl_sql import LATEST_USABLE_PAGES
from crawlrisk.queries.metrics_sql import AUC_TEMPLATE
from crawlrisk.queries.pages_sql import CERTIFICATE_FEATURES, URL_PARTS

_FEATURE_TYPES = {**schemas.FEATURES, **schemas.CATALOG_FEATURES}
_TEXT_FEATURES = [
    name for name, sql_type in _FEATURE_TYPES.items() if sql_type == "string"
]
_CATALOG_NUMERIC_FEATURES = [
    name for name in schemas.CATALOG_FEATURES if name not in _TEXT_FEATURES
]
_PRESENT_VALUES = ", ".join(
    f"length({present(name)})" if name in _TEXT_FEATURES else present(name)
    for name in _FEATURE_TYPES
)

ISSUER_CLASS_PROFILE = f"""
SELECT ssl_certificate_issuer, is_cert_verified, count(*) AS n_rows, count(DISTINCT host) AS n_hosts,
       sum(label)::BIGINT AS n_class_1, avg(label) AS class_1_share
FROM url_catalog
JOIN ({LATEST_USABLE_PAGES}) USING (url) JOIN ({CERTIFICATE_FEATURES}) USING (url) JOIN ({URL_PARTS}) USING (url)
WHERE label IN (0, 1)
GROUP BY ALL
"""

JOIN_KEY_AUDIT = """
WITH scraped AS (SELECT url, count(*) AS n_scraped, list(label) AS labels FROM scraped_features GROUP BY url),
listed AS (SELECT url, count(*) AS n, list(label) AS labels FROM url_catalog GROUP BY url)
SELECT s.url, n_scraped, coalesce(n, 0) AS n_catalog, n_scraped * coalesce(n, 1) AS n_merged,
       list_unique(list_concat(s.labels, c.labels)) > 1 AS label_conflict
FROM scraped s LEFT JOIN listed c ON s.url IS NOT DISTINCT FROM c.url
WHERE n_scraped > 1 OR n_catalog != 1 OR label_conflict
"""

MISSING_VALUE_PROFILE = f"""
SELECT feature, label, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       CASE WHEN feature NOT IN {_TEXT_FEATURES} THEN avg(x) END AS mean_present,
       CASE WHEN feature NOT IN {_TEXT_FEATURES} THEN avg(coalesce(x, 0)) END AS mean_filled
FROM (SELECT label, unnest({list(_FEATURE_TYPES)}) AS feature, unnest([{_PRESENT_VALUES}]) AS x FROM ({MERGED_FEATURES}))
GROUP BY feature, label
"""

_CATALOG_VALUES = f"""
SELECT label, unnest({_CATALOG_NUMERIC_FEATURES}) AS feature,
       unnest([{", ".join(map(present, _CATALOG_NUMERIC_FEATURES))}]) AS score
FROM url_catalog
"""

LEAKAGE_SCREEN = f"""
SELECT feature, coalesce(n_class_1 + n_class_0, 0) AS n_rows, auc, greatest(auc, 1 - auc) AS strength,
       feature IN {list(LEAKY_FEATURES)} AS suspect
FROM (SELECT unnest({_CATALOG_NUMERIC_FEATURES}) AS feature)
LEFT JOIN ({AUC_TEMPLATE.format(groups="feature", rows=_CATALOG_VALUES)}) USING (feature)
"""
