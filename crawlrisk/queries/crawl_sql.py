"""DuckDB reference queries for joining the catalog with the stored crawl."""

LATEST_USABLE_PAGES = """
SELECT url, fetch_id, fetched_at, html
FROM page_snapshots
WHERE fetch_ok AND redirects <= 1 AND html IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

ATTACH_PAGES = f"""
SELECT row_id, url, fetch_id, fetched_at, html FROM url_catalog LEFT JOIN ({LATEST_USABLE_PAGES}) USING (url)
"""
