"""Look up each URL's certificate issuer from stored TLS handshakes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions import urls
from crawlrisk.functions.sql import literals, quoted
from crawlrisk.operators.joins import latest_per_key, lookup_join

# Issuer organizations that set `is_cert_verified`, compared by exact string match.
TRUSTED_ISSUERS = ("Let's Encrypt", "DigiCert")


def get_issuers_by_host(cert_checks: DataFrame) -> DataFrame:
    """Return the last `issuer` organization name, or 'Unknown', for each host whose latest handshake succeeded."""
    org_expr = "try_element_at(filter(issuer, entry -> entry.attr = 'organizationName'), -1).val"
    issuers_df = cert_checks.selectExpr(
        "host",
        "checked_at",
        "check_id",
        f"IF(handshake_ok, coalesce({org_expr}, 'Unknown'), NULL) AS issuer",
    )
    latest_df = latest_per_key(issuers_df, ["host"], ["checked_at", "check_id"])
    return latest_df.filter("issuer IS NOT NULL").select("host", "issuer")


def with_tls_host(df: DataFrame) -> DataFrame:
    """Add the `host` of `url` for certificate lookup, ignoring the port; null unless the scheme is https."""
    return df.withColumn(
        "host",
        F.expr(
            f"IF({urls.extract_scheme('url')} = 'https', {urls.extract_host('url')}, NULL)"
        ),
    )


def attach_certificates(
    df: DataFrame,
    issuers: DataFrame,
    ids: Sequence[str],
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Add `ssl_certificate_issuer` and `is_cert_verified` for `url`, given the result of `get_issuers_by_host`.

    The issuer is 'Not HTTPS' for other schemes and 'Error' if there is no successful handshake. `traffic` is a
    cheaper-to-compute DataFrame with the same URLs, used to detect skewed hosts.
    """
    issuer_expr = "IF(host IS NULL, 'Not HTTPS', coalesce(issuer, 'Error'))"
    traffic = None if traffic is None else with_tls_host(traffic.select("url"))
    return lookup_join(with_tls_host(df), issuers, "host", ids, traffic).selectExpr(
        *map(quoted, df.columns),
        f"{issuer_expr} AS ssl_certificate_issuer",
        f"int({issuer_expr} IN ({literals(TRUSTED_ISSUERS)})) AS is_cert_verified",
    )
