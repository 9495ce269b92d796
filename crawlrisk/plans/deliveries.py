"""Ingest the CSV files delivered by the catalog supplier and upsert them into the stored catalog."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk import schemas
from crawlrisk.operators.catalog import upsert_catalog
from crawlrisk.operators.records import parse_typed_records
from crawlrisk.session import materialize, run_concurrently
from crawlrisk.sources.outputs import OutputFolder, StoredTable


def load_deliveries(
    chunks: DataFrame, output: str, require_url: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse the chunks of delivered files once, then write and return the `records` and `quarantine` tables.

    `records` holds the valid, typed records. `quarantine` holds the `problem` and raw `fields` of each invalid
    record. With `require_url`, records without a URL are quarantined with the problem 'no_url'.
    """
    spark = chunks.sparkSession
    parsed = parse_typed_records(chunks, schemas.CATALOG_RECORD)
    if require_url:
        parsed = parsed.withColumn(
            "problem", F.expr("coalesce(problem, IF(url IS NULL, 'no_url', NULL))")
        )
    validated = materialize(
        parsed.withColumn("fields", F.expr("IF(problem IS NULL, NULL, fields)"))
    )
    tables = {
        "records": validated.filter("problem IS NULL").drop("problem", "fields"),
        "quarantine": validated.filter("problem IS NOT NULL").select(
            "file_name", "record_no", "problem", "fields"
        ),
    }
    with OutputFolder(spark, output).new_version() as version:
        records, quarantine = run_concurrently(
            spark, [partial(version.write, *item) for item in tables.items()]
        )
    return records, quarantine


def merge_deliveries(chunks: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Upsert delivered records by URL into the catalog stored under `output`, and return the updated catalog.

    The stored catalog is initialized from `catalog`. `chunks` must include each file's `received_at` timestamp.
    The update is atomic: readers see either the previous catalog or the merged one.
    """
    target = StoredTable(catalog.sparkSession, f"{output}/catalog")
    existing, (updates, _) = run_concurrently(
        catalog.sparkSession,
        [
            lambda: (
                target.read()
                if target.current()
                else target.replace(catalog.selectExpr("*", "'kept' AS outcome"))
            ),
            lambda: load_deliveries(chunks, f"{output}/deliveries", require_url=True),
        ],
    )
    return target.replace(upsert_catalog(existing, updates))
