"""DuckDB reference queries for URL parsing and certificate features of crawled URLs."""

URL_PARTS = r"""
WITH cleaned AS (
    SELECT DISTINCT url, regexp_replace(regexp_replace(url, '^[\x00-\x20]+', ''), '[\t\r\n]', '', 'g') AS text
    FROM page_snapshots
), schemed AS (
    SELECT url,
           lower(regexp_extract(text, '^([A-Za-z][A-Za-z0-9+.-]*):', 1)) AS scheme,
           regexp_replace(text, '^[A-Za-z][A-Za-z0-9+.-]*:', '') AS remainder
    FROM cleaned
), located AS (
    SELECT url, scheme,
           regexp_extract(remainder, '^//([^/?#]*)', 1) AS netloc,
           regexp_replace(remainder, '^//[^/?#]*', '') AS rest
    FROM schemed
)
SELECT url, scheme, netloc, lower(split_part(netloc, ':', 1)) AS host, scheme || '://' || netloc AS origin, rest,
       contains(netloc, '[') != contains(netloc, ']') AS malformed
FROM located
"""

CERTIFICATE_FEATURES = f"""
WITH latest AS (
    SELECT * FROM cert_snapshots
    QUALIFY row_number() OVER (PARTITION BY host ORDER BY checked_at DESC, check_id DESC) = 1
), issued AS (
    SELECT url,
           CASE WHEN scheme != 'https' THEN 'Not HTTPS'
                WHEN handshake_ok IS NOT TRUE THEN 'Error'
                ELSE coalesce([entry.val FOR entry IN issuer IF entry.attr = 'organizationName'][-1], 'Unknown')
           END AS ssl_certificate_issuer
    FROM ({URL_PARTS}) LEFT JOIN latest USING (host)
)
SELECT *, (ssl_certificate_issuer IN ('Let''s Encrypt', 'DigiCert'))::INTEGER AS is_cert_verified FROM issued
"""
