"""Queries on the supplier's catalog: CSV ingestion, export, and the join with scraped features."""

from pyspark.sql import DataFrame, SparkSession

from crawlrisk import schemas
from crawlrisk.operators import records
from crawlrisk.operators.catalog import enrich_with_catalog
from crawlrisk.plans import dataset, deliveries
from crawlrisk.session import new_work_folder, spread
from crawlrisk.sources.csv_files import read_chunks, as_single_chunks
from crawlrisk.sources.files import FileSet, write_files
from crawlrisk.sources.tables import Tables


def read_csv_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Read every record of the delivered files as numbered, untyped fields."""
    return records.parse_raw_records(
        read_chunks(_write_delivery_files(spark, folder))
    ).drop("received_at")


def read_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delivered records with the catalog schema, reporting the `problem` of each quarantined record."""
    chunks = read_chunks(_write_delivery_files(spark, folder))
    valid, quarantined = deliveries.load_deliveries(
        chunks, new_work_folder(spark, "records")
    )
    all_records = valid.unionByName(quarantined, allowMissingColumns=True)
    return all_records.selectExpr(
        "file_name", "record_no", "problem", *schemas.CATALOG_RECORD
    )


def infer_csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer column types per delivered file, exposing schema drift such as a numeric column becoming a string."""
    return records.infer_column_types(_read_delivery_chunks(spark, folder))


def fill_empty_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Run stage three on the delivered files: fill empty fields with 0 and read the rewritten records back."""
    filled = dataset.fill_empty_fields(
        _write_delivery_files(spark, folder), new_work_folder(spark, "filled")
    )
    return records.parse_raw_records(read_chunks(filled))


def merge_catalog_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered corrections and new URLs into the catalog and return the result."""
    catalog = Tables(spark, folder).read("url_catalog")
    return deliveries.merge_deliveries(
        _read_delivery_chunks(spark, folder), catalog, new_work_folder(spark, "catalog")
    )


def export_catalog_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the full catalog as CSV and read it back."""
    return dataset.export_csv(
        spread(Tables(spark, folder).read("url_catalog")),
        new_work_folder(spark, "export"),
    )


def merge_features_with_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run stage two: left join the scraped features with the catalog's 53 columns on URL."""
    tables = Tables(spark, folder)
    return enrich_with_catalog(
        tables.read("scraped_features"), tables.read("url_catalog")
    )


def prepare_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Run stages two and three: build the training input by joining the tables and filling missing values with 0."""
    tables = Tables(spark, folder)
    output = new_work_folder(spark, "dataset")
    return dataset.prepare_dataset(
        tables.read("scraped_features"), tables.read("url_catalog"), output
    )


def _read_delivery_chunks(spark: SparkSession, folder: str) -> DataFrame:
    return as_single_chunks(
        spread(Tables(spark, folder).read("catalog_files")).withColumnRenamed(
            "content", "text"
        )
    )


def _write_delivery_files(spark: SparkSession, folder: str) -> FileSet:
    return write_files(
        spread(Tables(spark, folder).read("catalog_files")),
        new_work_folder(spark, "deliveries"),
    )
