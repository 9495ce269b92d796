"""DuckDB reference queries for exporting the catalog and joining it with scraped features."""

from crawlrisk import schemas

_MERGED_SCHEMA = {
    "url": "string",
    "label": "int",
    **schemas.FEATURES,
    **schemas.CATALOG_FEATURES,
}


def is_nan(column: str) -> str:
    """Build a string-based NaN check. DuckDB evaluates numeric predicates from Parquet statistics, which omit NaN."""
    return f"contains({column}::VARCHAR, 'nan')"


def present(column: str) -> str:
    """Build a SQL expression that replaces NaN or an empty string with null."""
    is_missing = {"string": f"{column} = ''", "double": is_nan(column)}.get(
        _MERGED_SCHEMA[column], "false"
    )
    return f"CASE WHEN NOT ({is_missing}) THEN {column} END"


EXPORTED_CATALOG = f"""
SELECT row_id, {", ".join(f"{present(name)} AS {name}" for name in schemas.CATALOG_RECORD)} FROM url_catalog
"""

MERGED_FEATURES = """
SELECT s.record_id, c.row_id, s.* EXCLUDE (record_id), c.* EXCLUDE (row_id, url, label)
FROM scraped_features s LEFT JOIN url_catalog c ON s.url IS NOT DISTINCT FROM c.url
"""

ZERO_FILLED_DATASET = f"""
SELECT record_id, row_id, {", ".join(f"coalesce({present(name)}, '0') AS {name}" for name in _MERGED_SCHEMA)}
FROM ({MERGED_FEATURES})
"""
