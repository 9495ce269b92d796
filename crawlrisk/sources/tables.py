"""Input table access and CSV import and export."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk import schemas
from crawlrisk.functions import csv_text
from crawlrisk.functions.sql import alias_expressions, matches, quoted
from crawlrisk.operators.cleaning import blank_to_null, replace_columns
from crawlrisk.operators.crawl import CrawlTables
from crawlrisk.operators.ranking import with_row_ids
from crawlrisk.operators.records import parse_raw_records
from crawlrisk.session import (
    WIDE_TABLE_SETTINGS,
    default_settings,
    materialize,
    materialize_as_table,
)
from crawlrisk.sources.csv_files import read_chunks
from crawlrisk.sources.files import list_files
from crawlrisk.sources.outputs import read_table_version, resolve_version

# Quotes are escaped by doubling. There is no other escape character, not even NUL, which Spark otherwise reserves.
# Leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable and is read by a single task, so cap the file size.
_MAX_RECORDS_PER_CSV_FILE = 1_000_000
# Matches the representations of infinity that CSV writers produce.
_INFINITY_PATTERN = r"(?i)^[+-]?+inf(?:inity)?+\z"


@dataclass(frozen=True)
class Tables:
    """Locates and reads the input tables declared in `schemas.TABLES`.

    Each table defaults to `<folder>/<name>.parquet`. `locations` can override this with any path `open_table` supports.
    """

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str:
        """Return the path of a table's file or folder."""
        return self.locations.get(name, f"{self.folder.rstrip('/')}/{name}.parquet")

    def read(self, name: str) -> DataFrame:
        """Read a table and conform it to its declared schema."""
        location = self.location(name)
        schema = schemas.TABLES[name]
        # Passing the declared schema to the Parquet reader would silently fill a missing column with nulls.
        df = (
            open_table(self.spark, location, schema)
            if name in self.locations
            else self.spark.read.parquet(location)
        )
        return conform_to_schema(df, schema, name)

    def crawl(self) -> CrawlTables:
        """Read the page, robots.txt and certificate snapshot tables."""
        return CrawlTables(
            self.read("page_snapshots"),
            self.read("robots_snapshots"),
            self.read("cert_snapshots"),
        )


def conform_to_schema(
    df: DataFrame, schema: schemas.Schema, description: str
) -> DataFrame:
    """Select, reorder and cast columns to match the schema. Raise an error if a column is missing."""
    if df.dtypes == list(schema.items()):
        return df
    schemas.require_columns(df, schema, description)
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def open_table(
    spark: SparkSession, location: str, declared_schema: schemas.Schema | None = None
) -> DataFrame:
    """Read a job output or one of its versions. Other paths are read as CSV if they end in 'csv', else as Parquet.

    CSV columns typed as string in `declared_schema` remain strings, even if all their values look numeric.
    """
    version = resolve_version(spark, location)
    if version is None:
        is_csv = location.rstrip("/").endswith("csv")
        return (
            read_csv(spark, location, declared_schema)
            if is_csv
            else spark.read.parquet(location)
        )
    if version.notes.get("format") == "csv":
        return read_csv(spark, version.folder, declared_schema)
    if "main_table" in version.notes:
        return version.read(version.notes["main_table"])
    if "schema" in version.notes:
        return read_table_version(version)
    raise ValueError(
        f"{location} is not a single table; name one of those in {version.folder}"
    )


def open_with_schema(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a table in any supported format and conform it to its `schemas.TABLES` schema, generating missing IDs."""
    schema = schemas.TABLES[table_name]
    return conform_to_schema(
        with_row_ids(open_table(spark, location, schema), next(iter(schema))),
        schema,
        location,
    )


def read_csv_raw(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as string columns. Large files are read in parallel.

    No data is dropped: duplicate column names get a suffix (`x`, `x.1`), and a record with more fields than the header
    raises an error.
    """
    parsed_df = parse_raw_records(read_chunks(list_files(spark, location)))
    records_df = materialize(parsed_df.select("file_name", "record_no", "fields"))
    headers = records_df.filter("record_no = 1").select("fields").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the CSV files at {location} must share one header")
    names = _deduplicate_column_names(headers[0].fields)
    if (
        bad_row := records_df.filter(F.size("fields") > len(names))
        .select("file_name", "record_no")
        .first()
    ):
        raise ValueError(
            f"record {bad_row.record_no} of {bad_row.file_name} at {location} has more fields than the header"
        )
    columns = {name: f"get(fields, {index})" for index, name in enumerate(names)}
    return records_df.filter("record_no > 1").selectExpr(*alias_expressions(columns))


def read_csv(
    spark: SparkSession, location: str, declared_schema: schemas.Schema | None = None
) -> DataFrame:
    """Read CSV with `read_csv_raw`, convert tokens such as 'NA' to null, and infer numeric column types.

    Spark's built-in schema inference supports only one null token and treats strings such as '1d' as numbers.
    """
    raw_df = read_csv_raw(spark, location)
    cleaned_df = replace_columns(
        raw_df,
        {name: csv_text.null_if_missing(quoted(name)) for name in raw_df.columns},
    )
    columns_to_infer = [
        name
        for name in raw_df.columns
        if (declared_schema or {}).get(name.lower()) != "string"
    ]
    with default_settings(spark, WIDE_TABLE_SETTINGS):
        schema = dict.fromkeys(raw_df.columns, "string") | _infer_types(
            cleaned_df, columns_to_infer
        )
        return materialize_as_table(conform_to_schema(cleaned_df, schema, location))


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Make column names unique, comparing them case-insensitively as Spark does."""
    header_names = [name.removeprefix("\ufeff") or "unnamed" for name in header]
    reserved = {name.lower() for name in header_names}
    unique_names = {}
    for name in header_names:
        if name.lower() in unique_names:
            name = next(
                f"{name}.{n}"
                for n in count(1)
                if f"{name}.{n}".lower() not in reserved | unique_names.keys()
            )
        unique_names[name.lower()] = name
    return list(unique_names.values())


def _infer_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    if not columns:
        return {}
    cells_df = df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (column_no, value)"
    )
    type_rank = f"""CASE WHEN value IS NULL OR {csv_text.is_number("value", "bigint")} THEN 0
        WHEN {csv_text.is_number("value", "double")} OR {matches("value", _INFINITY_PATTERN)} THEN 1 ELSE 2 END"""
    max_ranks = dict(
        cells_df.groupBy("column_no").agg(F.expr(f"max({type_rank})")).collect()
    )
    return {
        name: ("bigint", "double", "string")[max_ranks.get(index, 0)]
        for index, name in enumerate(columns)
    }


def write_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write UTF-8 CSV files, each with a header, to a new folder and return a DataFrame that reads them back.

    Null, NaN and empty strings are written as empty fields and read back as null. All other values round-trip exactly.
    """
    writer = blank_to_null(df).write.option(
        "maxRecordsPerFile", _MAX_RECORDS_PER_CSV_FILE
    )
    with default_settings(df.sparkSession, WIDE_TABLE_SETTINGS):
        writer.csv(folder, lineSep="\n", **_CSV_DIALECT)
    return df.sparkSession.read.csv(
        folder, schema=df.schema, multiLine=True, lineSep="\n", **_CSV_DIALECT
    )


def write_features(df: DataFrame, folder: str) -> DataFrame:
    """Write the feature table with `write_csv`, using the export schema: `url`, `label` and the 42 features."""
    return write_csv(
        conform_to_schema(
            df,
            {"url": "string", "label": "int", **schemas.FEATURES},
            "the feature table",
        ),
        folder,
    )
