"""Stages two to four as standalone jobs that exchange data as CSV.

Each stage reads the previous stage's output location directly, and a rerun overwrites its own output.
"""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from crawlrisk.ml.ensemble import DEFAULT_SETTINGS, ModelSettings
from crawlrisk.operators.catalog import enrich_with_catalog
from crawlrisk.plans.dataset import export_csv, fill_empty_fields
from crawlrisk.plans.training import train_and_evaluate
from crawlrisk.session import WIDE_TABLE_SETTINGS, default_settings
from crawlrisk.sources.files import list_files
from crawlrisk.sources.outputs import Version
from crawlrisk.sources.tables import open_with_schema, open_table


def merge(spark: SparkSession, features: str, catalog: str, output: str) -> None:
    """Join the feature table with the catalog and write the result as CSV. Values such as 'NA' are read as null."""
    merged = enrich_with_catalog(
        open_with_schema(spark, features, "scraped_features"),
        open_with_schema(spark, catalog, "url_catalog"),
    )
    export_csv(merged, output)


def fill(spark: SparkSession, source: str, output: str) -> None:
    """Rewrite CSV files of any schema, filling empty fields with 0."""
    fill_empty_fields(list_files(spark, source), output)


def train(
    spark: SparkSession,
    source: str,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
    keep: Sequence[str] = (),
) -> Version:
    """Train and evaluate on CSV input, inferring the schema from all records."""
    with default_settings(spark, WIDE_TABLE_SETTINGS):
        return train_and_evaluate(
            open_table(spark, source), output, settings, keep=keep
        )
