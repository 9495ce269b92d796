"""Distributed listing, reading and writing of raw files, such as saved pages and incoming CSV files.

Reads are driven by a file listing DataFrame. Unlike Spark's `binaryFile` source, this keeps empty files, supports
byte-range reads, and passes extra columns, such as a page's URL, through without a join.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from crawlrisk.functions.sql import literal, matches, replace_matches
from crawlrisk.functions.text import decode_page
from crawlrisk.session import materialize, create_local_table
from crawlrisk.sources import storage
from crawlrisk.sources.outputs import resolve_version

# SQL aggregate for the cost of reading a listing's files, in bytes. Each file adds an open cost of 16 KB.
READ_COST_EXPR = "coalesce(sum(n_bytes + 16384), 0)"

# Non-data entries: hidden files, and the marker files and working directories of Spark and this library.
_IGNORED_NAME_PATTERN = (
    r"\.[^/]*|_SUCCESS|_temporary|_spark_metadata|_checkpoint|_COMMIT\.json[^/]*"
)
# Matches relative paths that cannot escape the base directory and are not ignored when listing.
_SAFE_PATH_PATTERN = (
    rf"^(?:(?!(?:{_IGNORED_NAME_PATTERN})(?:/|\z))[^/\x00]{{1,255}}+(?:/(?!\z)|\z))++\z"
)
_PART_FILE_PATTERN = r"(?:^|/)part-[0-9]{8}\.csv\z"
_LISTING_SCHEMA = "path string, is_folder boolean, n_bytes bigint, modified_ns bigint"

_TYPICAL_PAGE_BYTES = 32 << 10
_MAX_TASK_BYTES = 64 << 20
_MIN_TASK_BYTES = 256 << 10
_BATCH_BYTES = 8 << 20


@dataclass(frozen=True)
class FileSet:
    """Files in a directory. `listing` has the columns `file_name`, `path` (relative) and `n_bytes`, plus any extras.

    A CSV file may be stored as a subdirectory of part files. The parts share its `file_name`, are ordered by `path`
    and each start with the header.
    """

    folder: str
    listing: DataFrame


def list_files(spark: SparkSession, location: str) -> FileSet:
    """List a single file, a directory tree, or a job's current output, with the modification time as `received_at`.

    Hidden files and job markers are skipped. Subdirectories are listed breadth-first on the executors.
    """
    version = resolve_version(spark, location)
    folder = version.folder if version else location.rstrip("/")
    filesystem, root = storage.arrow_filesystem(spark, folder)
    base_name = posixpath.basename(root)
    if (info := filesystem.get_file_info(root)).is_file:
        folder = posixpath.dirname(folder) or "."
        entries_df = create_local_table(
            spark, [(base_name, False, info.size, info.mtime_ns)], _LISTING_SCHEMA
        )
    elif info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"there is nothing at {location}")
    else:
        entries_df = _list_recursive(spark, filesystem, root)
    listing_df = entries_df.filter("NOT is_folder").selectExpr(
        f"coalesce(nullif({replace_matches('path', _PART_FILE_PATTERN, '')}, ''), {literal(base_name)}) AS file_name",
        "path",
        "n_bytes",
        "timestamp_micros(modified_ns DIV 1000) AS received_at",
    )
    return FileSet(folder, listing_df)


def write_files(files_df: DataFrame, folder: str) -> FileSet:
    """Write each row's `content` to `file_name` in a new directory. Other columns pass through to the listing.

    If there is a `part_no` column, each name becomes a directory of CSV part files. Names may include
    subdirectories. Unsafe names, such as hidden files or path traversals, are replaced on disk by their SHA-256 hash.
    """
    filesystem, root = storage.arrow_filesystem(files_df.sparkSession, folder)
    filesystem.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                # A retried task rewrites the same file, so use a temp file and rename it to hide partial writes.
                temp_path = f"{root}/.pending-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_buffer())
                if "/" in path:
                    filesystem.create_dir(f"{root}/{posixpath.dirname(path)}")
                filesystem.move(temp_path, f"{root}/{path}")
            yield batch.drop_columns(["content"])

    part_suffix_expr = (
        "format_string('/part-%08d.csv', part_no)"
        if "part_no" in files_df.columns
        else "''"
    )
    output_df = files_df.selectExpr(
        "* EXCEPT (content)",
        f"concat({_safe_path_expr('file_name')}, {part_suffix_expr}) AS path",
        "bigint(octet_length(content)) AS n_bytes",
        "binary(content) AS content",
    ).drop("part_no")
    return FileSet(
        folder,
        materialize(
            output_df.mapInArrow(write_batches, output_df.drop("content").schema)
        ),
    )


def read_ranges(ranges_df: DataFrame, folder: str, read_cost: int) -> DataFrame:
    """Replace `path` and `start` with `content`, the `n_bytes` at that offset. `read_cost` is from `READ_COST_EXPR`."""
    filesystem, root = storage.arrow_filesystem(ranges_df.sparkSession, folder)

    def read_range(path: str, start: int, n_bytes: int) -> bytes:
        with filesystem.open_input_file(f"{root}/{path}") as file:
            return file.read_at(n_bytes, start)

    return _with_content(
        ranges_df, ["path", "start", "n_bytes"], read_range, read_cost
    ).drop("path", "start")


def read_html_files(files: FileSet) -> DataFrame:
    """Read each listed file into `html` as UTF-8, dropping invalid bytes and normalizing line endings to LF."""
    read_cost = files.listing.selectExpr(READ_COST_EXPR).collect()[0][0]
    return with_html(
        read_ranges(
            files.listing.withColumn("start", F.lit(0)), files.folder, read_cost
        )
    )


def read_pages_by_name(names_df: DataFrame, folder: str) -> DataFrame:
    """Add the `html` for each `file_name` without listing the directory. It is null if the file cannot be read."""
    filesystem, root = storage.arrow_filesystem(names_df.sparkSession, folder)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"there is no folder at {folder}")

    def read_file(path: str) -> bytes | None:
        try:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                return file.read()
        except OSError:
            return None

    paths_df = names_df.withColumn("_path", F.expr(_safe_path_expr("file_name")))
    return with_html(
        _with_content(
            paths_df, ["_path"], read_file, names_df.count() * _TYPICAL_PAGE_BYTES
        ).drop("_path")
    )


def with_html(files_df: DataFrame) -> DataFrame:
    """Replace the binary `content` of saved pages with the decoded `html`."""
    return files_df.selectExpr(
        "* EXCEPT (content)", f"{decode_page('content')} AS html"
    )


def _safe_path_expr(file_name: str) -> str:
    # File name length limits are in bytes, so decode as ISO-8859-1 to match one character per byte.
    is_safe = matches(f"decode(binary({file_name}), 'ISO-8859-1')", _SAFE_PATH_PATTERN)
    return f"IF({is_safe}, {file_name}, sha2({file_name}, 256))"


def _with_content(
    df: DataFrame,
    arg_columns: list[str],
    read_fn: Callable[..., bytes | None],
    read_cost: int,
) -> DataFrame:
    """Add `content` by calling `read_fn` on each row's `arg_columns`. `read_cost` (bytes) sets the partition count."""
    batch_bytes = _BATCH_BYTES

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, read_args in enumerate(batch.select(arg_columns).to_pylist(), 1):
                contents.append(read_fn(*read_args.values()))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= batch_bytes or end == batch.num_rows:
                    output_batch = batch.slice(end - len(contents), len(contents))
                    yield output_batch.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(read_cost / _MIN_TASK_BYTES),
    )
    n_partitions = max(math.ceil(read_cost / _MAX_TASK_BYTES), parallelism, 1)
    schema = StructType([*df.schema, StructField("content", BinaryType())])
    return df.repartition(n_partitions, *arg_columns).mapInArrow(read_batches, schema)


def _list_recursive(
    spark: SparkSession, filesystem: fs.FileSystem, root: str
) -> DataFrame:
    ignored_name_regex = re.compile(_IGNORED_NAME_PATTERN)
    schema = pa.schema(
        {
            "path": pa.string(),
            "is_folder": pa.bool_(),
            "n_bytes": pa.int64(),
            "modified_ns": pa.int64(),
        }
    )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (
            folder for batch in batches for folder in batch["path"].to_pylist()
        ):
            entries = [
                (
                    posixpath.join(folder, info.base_name),
                    info.type == fs.FileType.Directory,
                    info.size,
                    info.mtime_ns,
                )
                for info in filesystem.get_file_info(
                    fs.FileSelector(f"{root}/{folder}".rstrip("/"))
                )
                if not ignored_name_regex.fullmatch(info.base_name)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, pa.struct(schema)))

    level_dfs = []
    folders_df = create_local_table(spark, [("",)], "path string")
    n_folders = 1
    while n_folders:
        n_partitions = min(n_folders, spark.sparkContext.defaultParallelism)
        level_dfs.append(
            materialize(
                folders_df.repartition(n_partitions).mapInArrow(
                    list_folders, _LISTING_SCHEMA
                )
            )
        )
        folders_df = level_dfs[-1].filter("is_folder")
        n_folders = folders_df.count()
    return reduce(DataFrame.union, level_dfs)
