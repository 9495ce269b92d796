"""Join the supplier's catalog to scraped features and upsert catalog corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crawlrisk import schemas
from crawlrisk.functions.sql import quoted
from crawlrisk.operators.joins import (
    anti_join,
    latest_per_key,
    lookup_join,
    many_to_many_join,
    prefilter_by_keys,
)

# Sort columns that order delivered records from oldest to newest.
DELIVERY_ORDER = ("received_at", "file_name", "record_no")


def select_catalog_columns(
    catalog: DataFrame, columns: Sequence[str] = tuple(schemas.CATALOG_FEATURES)
) -> DataFrame:
    """Select the catalog's `row_id`, `url` and feature columns, raising an error if any is missing."""
    required_cols = ["row_id", "url", *columns]
    schemas.require_columns(catalog, required_cols, "the catalog")
    return catalog.selectExpr(*map(quoted, required_cols))


def resolve_duplicate_label(features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop the catalog's `label` if the feature table has its own, since that is the label the crawl used."""
    return catalog.drop("label") if "label" in features.columns else catalog


def enrich_with_catalog(
    features: DataFrame,
    catalog: DataFrame,
    columns: Sequence[str] = tuple(schemas.CATALOG_FEATURES),
) -> DataFrame:
    """Left-join catalog columns to a feature table by exact URL.

    The result has `record_id`, the catalog's `row_id`, the remaining feature columns and then the catalog columns.
    Duplicate URLs in the catalog fan out the matching feature rows, and the join is null-safe (null URLs match each
    other). Use `join_key_audit` to detect both cases beforehand.
    """
    schemas.require_columns(features, ["record_id", "url"], "the feature table")
    catalog_df = resolve_duplicate_label(
        features, select_catalog_columns(catalog, columns)
    )
    output_cols = dict.fromkeys(
        ["record_id", "row_id", *features.columns, *catalog_df.columns]
    )
    filtered_df = prefilter_by_keys(catalog_df, features, "url", features.count())
    return many_to_many_join(
        features, filtered_df, "url", ["record_id"], ["row_id"]
    ).selectExpr(*map(quoted, output_cols))


def upsert_catalog(catalog: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert the latest delivered record for each URL into the catalog, adding an `outcome` column.

    A record either overwrites all values on every row with its URL ('updated') or adds a row with a null `row_id`
    ('inserted'). All other rows are marked 'kept'.
    """
    columns = list(schemas.CATALOG_RECORD)
    changes_df = records.selectExpr(
        "url", *DELIVERY_ORDER, f"struct({', '.join(columns)}) AS change"
    )
    latest_changes_df = latest_per_key(changes_df, ["url"], DELIVERY_ORDER).select(
        "url", "change"
    )
    existing_df = lookup_join(catalog, latest_changes_df, "url", ["row_id"]).selectExpr(
        "row_id",
        *(f"IF(change IS NULL, {name}, change.{name}) AS {name}" for name in columns),
        "IF(change IS NULL, 'kept', 'updated') AS outcome",
    )
    inserts_df = anti_join(latest_changes_df, catalog, "url", ["url"])
    return existing_df.union(
        inserts_df.selectExpr(
            "bigint(NULL) AS row_id", "change.*", "'inserted' AS outcome"
        )
    )
