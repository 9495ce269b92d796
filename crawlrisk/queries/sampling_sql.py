"""DuckDB queries for samples, splits, folds and weights. They sort entire classes, which is fine on a single node."""

LABELLED_CATALOG = (
    "SELECT *, row_id::VARCHAR AS id_text FROM url_catalog WHERE label IN (0, 1)"
)

CLASS_QUOTA = f"""
WITH sizes AS (SELECT label, count(*) AS n_rows FROM ({LABELLED_CATALOG}) GROUP BY label),
shares AS (
    SELECT *, sum(n_rows) OVER () AS n_all, floor(sum(n_rows * label) OVER () / n_all * 10000) AS positives FROM sizes
)
SELECT label, n_rows,
       (CASE WHEN n_all <= 10000 THEN n_rows WHEN label = 1 THEN positives ELSE 10000 - positives END)::BIGINT AS quota
FROM shares
"""

STRATIFIED_SAMPLE = f"""
WITH drawn AS (
    SELECT row_id, url, label FROM url_catalog JOIN ({CLASS_QUOTA}) USING (label)
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY md5('42:sample:' || row_id), row_id) <= quota
)
SELECT *, row_number() OVER (ORDER BY md5('42:shuffle:' || row_id), row_id) AS position FROM drawn
"""

SHUFFLED_ROWS = """
SELECT row_id, url, label, row_number() OVER (ORDER BY md5('42:shuffle:' || row_id)) AS position FROM url_catalog
"""

# Adds `split` and `place` (the row's rank within its class) to any `rows` query with `label` and `id_text` columns.
SPLIT_TEMPLATE = """
WITH source AS ({rows}),
sizes AS (SELECT label, count(*) AS n, sum(count(*)) OVER () AS n_all FROM source GROUP BY label),
totals AS (SELECT *, n_all - ceil(n_all / 5)::HUGEINT AS m_all, m_all - ceil(m_all / 4)::HUGEINT AS t_all FROM sizes),
kept AS (
    SELECT *, m_all * n // n_all + (row_number() OVER (ORDER BY m_all * n % n_all DESC, label)
                                    <= m_all - sum(m_all * n // n_all) OVER ())::INTEGER AS m
    FROM totals
), trained AS (
    SELECT *, greatest(m_all, 1) AS whole,
           t_all * m // whole + (row_number() OVER (ORDER BY t_all * m % whole DESC, label)
                                 <= t_all - sum(t_all * m // whole) OVER ())::INTEGER AS t
    FROM kept
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:split:' || id_text)) AS place FROM source
)
SELECT placed.*, CASE WHEN place <= t THEN 'train' WHEN place <= m THEN 'validation' ELSE 'holdout' END AS split
FROM placed JOIN trained USING (label)
"""

SPLIT_CATALOG = SPLIT_TEMPLATE.format(rows=LABELLED_CATALOG)

STRATIFIED_SPLIT = f"SELECT row_id, split, label FROM ({SPLIT_CATALOG})"

STRATIFIED_FOLDS = f"""
SELECT row_id, label, (ntile(5) OVER (PARTITION BY label ORDER BY place))::INTEGER AS fold
FROM ({SPLIT_CATALOG}) WHERE split = 'train'
"""

BALANCED_WEIGHTS = f"""
SELECT row_id, label, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM ({LABELLED_CATALOG})
"""
