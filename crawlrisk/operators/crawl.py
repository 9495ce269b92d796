"""Build feature rows from stored fetches: select each URL's latest usable page and record why any is missing.

HTML is by far the largest input. Wherever possible it is parsed into features in the task that reads it, so that
only the resulting narrow rows are deduplicated, compared by recency and joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk import schemas
from crawlrisk.functions.sql import quoted
from crawlrisk.operators.certificates import (
    attach_certificates,
    get_issuers_by_host,
    with_tls_host,
)
from crawlrisk.operators.joins import (
    latest_per_key,
    lookup_join,
    prefilter_by_keys,
    shuffled_lookup_join,
)
from crawlrisk.operators.pages import parse_pages
from crawlrisk.operators.robots import USER_AGENT, robots_gate, with_origin
from crawlrisk.session import spread

MAX_REDIRECTS = 1
# SQL predicate for fetches that returned a usable page.
USABLE_FETCH_CONDITION = (
    f"(fetch_ok AND redirects <= {MAX_REDIRECTS} AND html IS NOT NULL)"
)
# Sort columns that order fetches from oldest to newest.
FETCH_ORDER = ("fetched_at", "fetch_id")


@dataclass(frozen=True)
class CrawlTables:
    """The crawler's output tables: page fetches, robots.txt captures and TLS handshakes."""

    fetches: DataFrame
    robots: DataFrame
    certificates: DataFrame


@dataclass(frozen=True)
class PageLimit:
    """Size limits that bound the cost of parsing a page.

    Parse time is proportional to a page's character and tag counts. Limiting those instead of using a timeout keeps
    the result deterministic across machines and retries.
    """

    max_characters: int
    max_tags: int

    def exceeded_by(self, html: str) -> str:
        """Return a SQL predicate for pages that exceed either limit. Every '<' counts as a tag."""
        tag_count_expr = f"octet_length({html}) - octet_length(replace({html}, '<'))"
        return f"(length({html}) > {self.max_characters} OR {tag_count_expr} > {self.max_tags})"


def filter_usable_fetches(fetches: DataFrame) -> DataFrame:
    """Return the `url`, `fetch_id`, `fetched_at` and `html` of fetches with a usable page."""
    return fetches.filter(USABLE_FETCH_CONDITION).select(
        "url", "fetch_id", "fetched_at", "html"
    )


def get_latest_per_url(fetches: DataFrame) -> DataFrame:
    """Return the latest row for each URL by `fetched_at`, breaking ties by the highest `fetch_id`."""
    return latest_per_key(fetches, ["url"], FETCH_ORDER)


def attach_pages(rows: DataFrame, fetches: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Add the `fetch_id`, `fetched_at` and `html` of each URL's latest usable page, or nulls if it has none."""
    # Never broadcast pages: file size is a poor estimate of their decompressed size.
    return shuffled_lookup_join(
        rows,
        get_latest_per_url(filter_usable_fetches(fetches)),
        "url",
        ids,
        traffic=rows,
    )


def with_features(
    parsed_df: DataFrame,
    issuers: DataFrame,
    ids: Sequence[str],
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join certificates to the result of `parse_pages` and replace `page` with all 42 feature columns."""
    return expand_features(attach_certificates(parsed_df, issuers, ids, traffic))


def expand_features(rows: DataFrame) -> DataFrame:
    """Flatten the `page` struct and certificate columns into the 42 features, which are all null if `page` is."""
    feature_exprs = [
        (
            f"IF(page IS NULL, NULL, {name}) AS {name}"
            if name in schemas.CERTIFICATE_FEATURES
            else f"page.{name}"
        )
        for name in schemas.FEATURES
    ]
    other_cols = [
        quoted(name)
        for name in rows.columns
        if name != "page" and name not in schemas.CERTIFICATE_FEATURES
    ]
    return rows.selectExpr(*other_cols, *feature_exprs)


def select_fetches_with_html(fetches: DataFrame) -> DataFrame:
    """Return `fetch_id`, `url` and `html` for every fetch with HTML, successful or not, without deduplicating."""
    return fetches.filter("html IS NOT NULL").select("fetch_id", "url", "html")


def extract_features(fetches: DataFrame, cert_checks: DataFrame) -> DataFrame:
    """Return one row per fetch with HTML: `fetch_id`, `url`, `parse_error` and the 42 features."""
    parsed_df = parse_pages(spread(select_fetches_with_html(fetches))).distinct()
    return with_features(
        parsed_df, get_issuers_by_host(cert_checks), ["fetch_id"], traffic=fetches
    )


def parse_pages_with_status(
    pages: DataFrame, limit: PageLimit | None = None
) -> DataFrame:
    """Replace `html` with the parsed `page` struct and a `page_status`: 'ok', or the reason `page` is null."""
    flagged_df = pages.withColumn(
        "_too_large", F.expr(limit.exceeded_by("html") if limit else "false")
    )
    masked_df = flagged_df.withColumn("html", F.expr("IF(_too_large, NULL, html)"))
    status_expr = """CASE WHEN _too_large THEN 'too_large' WHEN parse_error THEN 'parse_error'
        WHEN NOT parse_error THEN 'ok' ELSE 'fetch_failed' END"""
    return parse_pages(masked_df).selectExpr(
        "* EXCEPT (_too_large, parse_error)", f"{status_expr} AS page_status"
    )


def parse_latest_pages(fetches: DataFrame, limit: PageLimit | None = None) -> DataFrame:
    """Return the `parse_pages_with_status` result for each URL's latest usable page.

    Parsing runs before deduplication because parsing outdated pages is cheaper than shuffling all the HTML.
    """
    return get_latest_per_url(
        parse_pages_with_status(spread(filter_usable_fetches(fetches)), limit)
    ).drop(*FETCH_ORDER)


def resolve_row_status(rows: DataFrame) -> DataFrame:
    """Combine `allowed` and `page_status` into one `status`, leaving `page` null unless the status is 'ok'.

    Failed rows are retained. Their status is, in order of precedence, 'robots_blocked', 'fetch_failed',
    'too_large' or 'parse_error'.
    """
    column_updates = {
        "status": F.expr(
            "IF(allowed, coalesce(page_status, 'fetch_failed'), 'robots_blocked')"
        )
    }
    if "page" in rows.columns:
        column_updates["page"] = F.expr("IF(allowed, page, NULL)")
    return rows.withColumns(column_updates).drop("allowed", "page_status")


def build_crawl_targets(
    catalog: DataFrame,
    robots: DataFrame,
    cert_checks: DataFrame,
    user_agent: str = USER_AGENT,
) -> DataFrame:
    """Return each catalog row's `row_id`, `url` and `label` with its robots.txt `allowed` flag and certificate."""
    urls_df = catalog.select("row_id", "url", "label")
    robots_checked_df = robots_gate(urls_df, robots, ["row_id"], user_agent).drop(
        "rule_no"
    )
    return attach_certificates(
        robots_checked_df, get_issuers_by_host(cert_checks), ["row_id"], traffic=urls_df
    )


def compute_crawl_status(
    catalog: DataFrame,
    fetches: DataFrame,
    robots: DataFrame,
    user_agent: str = USER_AGENT,
) -> DataFrame:
    """Return each catalog row's `row_id`, `url`, `label` and `status`, without computing features."""
    urls_df = catalog.select("row_id", "url", "label")
    page_status_df = get_latest_per_url(
        parse_pages_with_status(spread(filter_usable_fetches(fetches))).drop("page")
    ).drop(*FETCH_ORDER)
    robots_checked_df = robots_gate(urls_df, robots, ["row_id"], user_agent).drop(
        "rule_no"
    )
    return resolve_row_status(
        lookup_join(
            robots_checked_df, page_status_df, "url", ["row_id"], traffic=urls_df
        )
    )


def featurize_catalog(
    catalog: DataFrame,
    crawl: CrawlTables,
    user_agent: str = USER_AGENT,
    limit: PageLimit | None = None,
) -> DataFrame:
    """Return `row_id`, `url`, `label`, `status` and the 42 features for each row of a catalog covering the crawl."""
    targets = build_crawl_targets(catalog, crawl.robots, crawl.certificates, user_agent)
    return build_feature_table(
        targets, parse_latest_pages(crawl.fetches, limit), traffic=catalog
    )


def featurize_selection(
    catalog_subset: DataFrame,
    crawl: CrawlTables,
    user_agent: str = USER_AGENT,
    limit: PageLimit | None = None,
) -> DataFrame:
    """Like `featurize_catalog`, but for a subset of the catalog: other URLs are filtered out before parsing.

    `catalog_subset` is read several times, so it should be stored or materialized.
    """
    n_rows = catalog_subset.count()
    robots = prefilter_by_keys(
        crawl.robots, with_origin(catalog_subset), "origin", n_rows
    )
    cert_checks = prefilter_by_keys(
        crawl.certificates, with_tls_host(catalog_subset), "host", n_rows
    )
    fetches = prefilter_by_keys(crawl.fetches, catalog_subset, "url", n_rows)
    targets = build_crawl_targets(catalog_subset, robots, cert_checks, user_agent)
    return build_feature_table(
        targets, parse_latest_pages(fetches, limit), traffic=catalog_subset
    )


def build_feature_table(
    targets: DataFrame,
    parsed_df: DataFrame,
    traffic: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join the results of `build_crawl_targets` and `parse_pages_with_status` into a feature table.

    `parsed_df` must have at most one row per URL. Its `keep` columns are passed through to the output.
    """
    joined_df = resolve_row_status(
        lookup_join(targets, parsed_df, "url", ["row_id"], traffic)
    )
    columns = [
        "row_id",
        "url",
        "label",
        *keep,
        "status",
        "page",
        *schemas.CERTIFICATE_FEATURES,
    ]
    return expand_features(joined_df.select(*columns))
