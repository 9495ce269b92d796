"""Schemas of the input tables and the feature table.

A schema maps column names to Spark SQL types. Order matters: of two correlated features the earlier one is kept.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

# The 42 features derived from a URL, its page and its host's certificate, by group and in column order.
URL_FEATURES = {
    "num_subdomains": "bigint",
    "is_ip_address": "int",
    "has_at_symbol": "int",
    "has_hyphen_in_domain": "int",
    "num_digits_in_url": "bigint",
    "double_slash_redirect": "int",
    "https_in_url": "int",
    "uses_shortening_service": "int",
}
HTML_FEATURES = {
    "num_iframe_tags": "bigint",
    "num_embed_tags": "bigint",
    "num_object_tags": "bigint",
    "num_form_tags": "bigint",
    "num_anchor_tags": "bigint",
    "num_external_resources": "bigint",
    "external_forms": "bigint",
}
SCRIPT_FEATURES = {
    "has_eval": "int",
    "has_escape": "int",
    "has_obfuscation": "int",
    "has_unescape": "int",
    "has_exec": "int",
    "uses_document_cookie": "int",
    "uses_window_location": "int",
    "uses_settimeout": "int",
    "uses_setinterval": "int",
    "uses_prompt": "int",
    "uses_alert": "int",
    "uses_confirm": "int",
}
META_FEATURES = {
    "num_meta_tags": "bigint",
    "has_meta_refresh": "int",
    "has_meta_keywords": "int",
}
IMAGE_FEATURES = {
    "num_images": "bigint",
    "num_external_images": "bigint",
    "num_data_images": "bigint",
}
CERTIFICATE_FEATURES = {"ssl_certificate_issuer": "string", "is_cert_verified": "int"}
CONTENT_FEATURES = {
    "content_length": "bigint",
    "num_links": "bigint",
    "num_internal_links": "bigint",
    "has_login_form": "int",
    "has_meta_redirect": "int",
    "num_emails_in_page": "bigint",
}
TITLE_FEATURES = {"page_title_length": "bigint"}
FEATURES = {
    **URL_FEATURES,
    **HTML_FEATURES,
    **SCRIPT_FEATURES,
    **META_FEATURES,
    **IMAGE_FEATURES,
    **CERTIFICATE_FEATURES,
    **CONTENT_FEATURES,
    **TITLE_FEATURES,
}

# The 53 feature columns supplied by the catalog provider, with the provider's column order and spelling.
CATALOG_FEATURES = {
    "urllength": "bigint",
    "domain": "string",
    "domainlength": "bigint",
    "isdomainip": "int",
    "tld": "string",
    "urlsimilarityindex": "double",
    "charcontinuationrate": "double",
    "tldlegitimateprob": "double",
    "urlcharprob": "double",
    "tldlength": "bigint",
    "noofsubdomain": "bigint",
    "hasobfuscation": "int",
    "noofobfuscatedchar": "bigint",
    "obfuscationratio": "double",
    "nooflettersinurl": "bigint",
    "letterratioinurl": "double",
    "noofdegitsinurl": "bigint",
    "degitratioinurl": "double",
    "noofequalsinurl": "bigint",
    "noofqmarkinurl": "bigint",
    "noofampersandinurl": "bigint",
    "noofotherspecialcharsinurl": "bigint",
    "spacialcharratioinurl": "double",
    "ishttps": "int",
    "lineofcode": "bigint",
    "largestlinelength": "bigint",
    "hastitle": "int",
    "title": "string",
    "domaintitlematchscore": "double",
    "urltitlematchscore": "double",
    "hasfavicon": "int",
    "robots": "int",
    "isresponsive": "int",
    "noofurlredirect": "bigint",
    "noofselfredirect": "bigint",
    "hasdescription": "int",
    "noofpopup": "bigint",
    "noofiframe": "bigint",
    "hasexternalformsubmit": "int",
    "hassocialnet": "int",
    "hassubmitbutton": "int",
    "hashiddenfields": "int",
    "haspasswordfield": "int",
    "bank": "int",
    "pay": "int",
    "crypto": "int",
    "hascopyrightinfo": "int",
    "noofimage": "bigint",
    "noofcss": "bigint",
    "noofjs": "bigint",
    "noofselfref": "bigint",
    "noofemptyref": "bigint",
    "noofexternalref": "bigint",
}

# Schema of one record in an incoming catalog CSV file.
CATALOG_RECORD = {"url": "string", **CATALOG_FEATURES, "label": "int"}

TABLES: dict[str, Schema] = {
    "url_catalog": {"row_id": "bigint", **CATALOG_RECORD},
    "catalog_files": {
        "file_name": "string",
        "received_at": "timestamp",
        "content": "string",
    },
    "page_snapshots": {
        "fetch_id": "bigint",
        "url": "string",
        "site": "string",
        "fetched_at": "timestamp",
        "fetch_ok": "boolean",
        "redirects": "int",
        "html": "string",
    },
    "page_files": {"file_name": "string", "url": "string", "content": "binary"},
    "robots_snapshots": {
        "capture_id": "bigint",
        "origin": "string",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
    "cert_snapshots": {
        "check_id": "bigint",
        "host": "string",
        "checked_at": "timestamp",
        "handshake_ok": "boolean",
        "issuer": "array<struct<attr:string,val:string>>",
    },
    "scraped_features": {
        "record_id": "bigint",
        "url": "string",
        "label": "int",
        **FEATURES,
    },
    "member_scores": {
        "score_id": "bigint",
        "run_id": "bigint",
        "split": "string",
        "fold": "int",
        "train_permille": "int",
        "label": "int",
        "p_forest": "double",
        "p_boost": "double",
        "p_logistic": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def require_columns(
    df: DataFrame, required_columns: Iterable[str], description: str
) -> None:
    """Raise a `ValueError` naming the table and any missing required columns. Matching is case-insensitive."""
    actual_columns = {name.lower() for name in df.columns}
    missing = [name for name in required_columns if name.lower() not in actual_columns]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")
