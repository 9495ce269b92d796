"""Stages two and three: join scraped features with the catalog, then fill missing values with zeros."""

from pyspark.sql import DataFrame

from crawlrisk.operators import records
from crawlrisk.operators.catalog import enrich_with_catalog
from crawlrisk.operators.cleaning import fill_zero
from crawlrisk.sources.csv_files import BLOCK_BYTES, read_chunks
from crawlrisk.sources.files import FileSet, write_files
from crawlrisk.sources.outputs import OutputFolder, StoredTable
from crawlrisk.sources.tables import write_csv


def prepare_dataset(features: DataFrame, catalog: DataFrame, output: str) -> DataFrame:
    """Write and return the training table, running both stages as one plan with no intermediate table."""
    return StoredTable(features.sparkSession, output).replace(
        fill_zero(enrich_with_catalog(features, catalog))
    )


def fill_empty_fields(
    files: FileSet, output: str, block_bytes: int = BLOCK_BYTES
) -> FileSet:
    """Run stage three on CSV files of any schema: rewrite each under the same name, filling empty fields with 0.

    Regardless of size, each file becomes a folder of ordered part files, one per block, each starting with the header.
    Any CSV reader can read the part files, and this library reads the folder back as a single file.
    """
    with OutputFolder(files.listing.sparkSession, output).new_version(
        format="csv"
    ) as version:
        return write_files(
            records.fill_empty_fields(read_chunks(files, block_bytes)), version.folder
        )


def export_csv(df: DataFrame, output: str) -> DataFrame:
    """Write a DataFrame as CSV files and return the rows read back from them."""
    with OutputFolder(df.sparkSession, output).new_version(format="csv") as version:
        return write_csv(df, version.folder)
