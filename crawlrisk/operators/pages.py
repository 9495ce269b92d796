"""URL and page feature extraction. HTML is always parsed in the task that reads it and then dropped."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from crawlrisk import schemas
from crawlrisk.functions import markup, urls
from crawlrisk.functions.sql import alias_expressions, literal, matches, quoted, struct
from crawlrisk.functions.text import lower_case

# Maps each flag to the exact substring that sets it when found in a page's inline scripts.
SCRIPT_MARKERS = {
    "has_eval": "eval(",
    "has_escape": "escape(",
    "has_unescape": "unescape(",
    "has_exec": "exec(",
    "uses_document_cookie": "document.cookie",
    "uses_window_location": "window.location",
    "uses_settimeout": "setTimeout(",
    "uses_setinterval": "setInterval(",
    "uses_prompt": "prompt(",
    "uses_alert": "alert(",
    "uses_confirm": "confirm(",
}
# Maps each element count feature to the tag it counts.
COUNTED_TAGS = {
    "num_iframe_tags": "iframe",
    "num_embed_tags": "embed",
    "num_object_tags": "object",
    "num_form_tags": "form",
    "num_anchor_tags": "a",
    "num_meta_tags": "meta",
}
RESOURCE_TAGS = ("img", "script", "link")
FEATURE_TAGS = (
    "a",
    "embed",
    "form",
    "iframe",
    "img",
    "input",
    "link",
    "meta",
    "object",
    "script",
)
FEATURE_ATTRIBUTES = ("src", "href", "action", "type", "name", "http-equiv")
PAGE_FEATURES = [
    name for name in schemas.FEATURES if name not in schemas.CERTIFICATE_FEATURES
]


def url_parts(df: DataFrame) -> DataFrame:
    """Parse `url` into `scheme`, `netloc`, `host`, `origin` and `rest` columns, and add a `malformed` flag."""
    parsed_df = df.selectExpr(
        "*",
        f"{urls.extract_scheme('url')} AS scheme",
        f"{urls.extract_netloc('url')} AS netloc",
    )
    derived_exprs = {
        "host": urls.extract_host_from_netloc("netloc"),
        "origin": "concat(scheme, '://', netloc)",
        "rest": urls.extract_path_query_fragment("url"),
        "malformed": urls.is_malformed_netloc("netloc"),
    }
    return parsed_df.selectExpr("*", *alias_expressions(derived_exprs))


def url_features(df: DataFrame) -> DataFrame:
    """Add the eight features that depend only on `url`."""
    return _with_page_host(df).selectExpr(
        *map(quoted, df.columns),
        *alias_expressions(_build_feature_exprs(schemas.URL_FEATURES)),
    )


def extract_page_elements(pages_df: DataFrame) -> DataFrame:
    """Explode `html` into one row per start tag used by the features, numbered from 1, with its six attributes.

    Identical input rows are deduplicated.
    """
    start_tags = markup.extract_start_tags("html", [*FEATURE_TAGS, "title"])
    passthrough_cols = _non_html_columns(pages_df)
    # With a non-outer explode, Spark would infer a filter on the array size that parses each page a second time.
    return (
        pages_df.selectExpr(*passthrough_cols, f"{start_tags} AS _sources")
        .distinct()
        .selectExpr(
            *passthrough_cols, "posexplode_outer(_sources) AS (_index, _source)"
        )
        .filter("_index IS NOT NULL")
        .selectExpr(
            *passthrough_cols,
            "_index + 1 AS element_no",
            f"{markup.parse_element('_source', FEATURE_ATTRIBUTES)} AS _element",
        )
        .selectExpr(*passthrough_cols, "element_no", "_element.*")
    )


def extract_script_text(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with `n_scripts` and `script_text`, the space-joined bodies of its script elements."""
    script_bodies = markup.extract_script_bodies(
        markup.build_tag_outline("html", ["script"])
    )
    passthrough_cols = _non_html_columns(pages_df)
    return pages_df.selectExpr(
        *passthrough_cols, f"{script_bodies} AS _bodies"
    ).selectExpr(
        *passthrough_cols,
        "bigint(size(_bodies)) AS n_scripts",
        "array_join(_bodies, ' ') AS script_text",
    )


def extract_markup_features(
    pages_df: DataFrame,
    feature_names: Collection[str],
    tags: Collection[str] = FEATURE_TAGS,
) -> DataFrame:
    """Replace `html` with the named features. Limit `tags` to those the features need to make parsing cheaper."""
    return _with_intermediate_columns(pages_df, tags).selectExpr(
        *_non_html_columns(pages_df),
        *alias_expressions(_build_feature_exprs(feature_names)),
    )


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with `parse_error` and `page`, a struct of all non-certificate features.

    `parse_error` is true if the page URL, or a target URL whose host is needed by a feature, is malformed. `page` is
    null in that case. If `html` is null, both columns are null.
    """
    netlocs = "concat(array(_netloc), _link_netlocs, _form_netlocs, _resource_netlocs)"
    parse_error = f"IF(html IS NULL, NULL, exists({netlocs}, authority -> {urls.is_malformed_netloc('authority')}))"
    passthrough_cols = _non_html_columns(pages_df)
    return (
        _with_intermediate_columns(pages_df, FEATURE_TAGS)
        .selectExpr("*", f"{parse_error} AS parse_error")
        .selectExpr(
            *passthrough_cols,
            "parse_error",
            f"IF(NOT parse_error, {struct(_build_feature_exprs(PAGE_FEATURES))}, NULL) AS page",
        )
    )


def extract_external_targets(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with `host` and `targets`, the `kind` and `target_host` of each external form or resource."""
    external_target_exprs = [
        f"""transform(array_remove(array_remove({_extract_hosts(f"_{kind}_netlocs")}, _host), ''),
            target -> {struct({"kind": literal(kind), "target_host": "target"})})"""
        for kind in ("resource", "form")
    ]
    return _with_intermediate_columns(pages_df, ("form", *RESOURCE_TAGS)).selectExpr(
        *_non_html_columns(pages_df),
        "_host AS host",
        f"concat({', '.join(external_target_exprs)}) AS targets",
    )


def _with_page_host(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{urls.extract_netloc('url')} AS _netloc").selectExpr(
        "*", f"{urls.extract_host_from_netloc('_netloc')} AS _host"
    )


def _with_intermediate_columns(pages_df: DataFrame, tags: Collection[str]) -> DataFrame:
    """Add the intermediate columns shared by the features. Spark computes each once and prunes unused ones."""
    attribute_exprs = {
        "links": markup.extract_raw_attribute_values("_outline", ["a"], "href"),
        "actions": markup.extract_raw_attribute_values("_outline", ["form"], "action"),
        "images": markup.extract_raw_attribute_values("_outline", ["img"], "src"),
        "resource_srcs": markup.extract_raw_attribute_values(
            "_outline", RESOURCE_TAGS, "src", absent_as_empty=True
        ),
        "resource_hrefs": markup.extract_raw_attribute_values(
            "_outline", RESOURCE_TAGS, "href", absent_as_empty=True
        ),
        "input_types": markup.extract_raw_attribute_values(
            "_outline", ["input"], "type"
        ),
        "meta_names": markup.extract_raw_attribute_values("_outline", ["meta"], "name"),
        "meta_equivs": markup.extract_raw_attribute_values(
            "_outline", ["meta"], "http-equiv"
        ),
    }
    resource_urls = "zip_with(_values.resource_srcs, _values.resource_hrefs, (src, href) -> IF(src = '', href, src))"
    derived_exprs = {
        "_script": f"array_join({markup.extract_script_bodies('_outline')}, ' ')",
        "_link_netlocs": _extract_netlocs("_values.links"),
        "_form_netlocs": _extract_netlocs(
            "filter(_values.actions, target -> NOT startswith(target, '/'))"
        ),
        "_resource_netlocs": _extract_netlocs(_filter_by_prefix(resource_urls, "http")),
    }
    return (
        _with_page_host(pages_df)
        .selectExpr("*", f"{markup.build_tag_outline('html', tags)} AS _outline")
        .selectExpr(
            "*", f"{markup.decode_attribute_values(attribute_exprs)} AS _values"
        )
        .selectExpr("*", *alias_expressions(derived_exprs))
    )


def _build_feature_exprs(feature_names: Collection[str]) -> dict[str, str]:
    """Build a typed SQL expression for each named feature, using the columns from `_with_intermediate_columns`."""
    has_meta_refresh = _contains_ignore_case("_values.meta_equivs", "refresh")
    feature_exprs = {
        "num_subdomains": "length(_host) - length(replace(_host, '.'))",
        "is_ip_address": urls.is_ip_address("_host"),
        "has_at_symbol": "contains(url, '@')",
        "has_hyphen_in_domain": "contains(_host, '-')",
        "num_digits_in_url": urls.count_digits("url"),
        "double_slash_redirect": "locate('//', url, 8) > 0",
        "https_in_url": matches("_netloc", "(?i)https"),
        "uses_shortening_service": urls.uses_shortening_service("_host"),
        **{
            name: markup.count_tags("_outline", tag)
            for name, tag in COUNTED_TAGS.items()
        },
        "num_external_resources": _count_external("_resource_netlocs"),
        "external_forms": _count_external("_form_netlocs"),
        **{
            name: f"contains(_script, {literal(marker)})"
            for name, marker in SCRIPT_MARKERS.items()
        },
        "has_obfuscation": matches("_script", r"[A-Za-z]\p{Nd}{3}"),
        "has_meta_refresh": has_meta_refresh,
        "has_meta_keywords": _contains_ignore_case("_values.meta_names", "keywords"),
        "num_images": "size(_values.images)",
        "num_external_images": _count_external(
            _extract_netlocs(_filter_by_prefix("_values.images", "http"))
        ),
        "num_data_images": f"size({_filter_by_prefix('_values.images', 'data:')})",
        "content_length": "length(html)",
        "num_links": "size(_link_netlocs)",
        "num_internal_links": f"size(_link_netlocs) - {_count_external('_link_netlocs')}",
        "has_login_form": "array_contains(_values.input_types, 'password')",
        "has_meta_redirect": has_meta_refresh,
        "num_emails_in_page": markup.count_emails("html"),
        "page_title_length": f"length({markup.extract_title('html')})",
    }
    return {
        name: f"CAST({feature_exprs[name]} AS {schemas.FEATURES[name]})"
        for name in feature_names
    }


def _filter_by_prefix(target_urls: str, prefix: str) -> str:
    return f"filter({target_urls}, target -> startswith(target, {literal(prefix)}))"


def _extract_netlocs(target_urls: str) -> str:
    return f"transform({target_urls}, target -> {urls.extract_netloc('target')})"


def _extract_hosts(netlocs: str) -> str:
    return f"transform({netlocs}, authority -> {urls.extract_host_from_netloc('authority')})"


def _count_external(netlocs: str) -> str:
    return f"size(array_remove({_extract_hosts(netlocs)}, _host))"


def _contains_ignore_case(array_expr: str, word: str) -> str:
    """Build a SQL predicate that checks whether any array element, lowercased, equals `word`."""
    return f"exists({array_expr}, given -> {lower_case('given')} = {literal(word)})"


def _non_html_columns(pages_df: DataFrame) -> list[str]:
    return [quoted(name) for name in pages_df.columns if name != "html"]
