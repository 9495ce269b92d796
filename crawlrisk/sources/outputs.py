"""Versioned job outputs with atomic commits.

Overwriting a directory in place deletes the old result before the new one exists, and appending exposes partial
writes. Instead, each write goes to a new numbered subdirectory and becomes visible once its commit file exists:

    output/000001/_COMMIT.json, ...   superseded by the next version
    output/000002/_COMMIT.json, ...   the current version
    output/000003/...                 an uncommitted write, which readers ignore

Nothing is ever deleted; `obsolete_folders` lists what a retention job may remove. A single writer is assumed.
"""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crawlrisk.functions.sql import quoted
from crawlrisk.operators.joins import latest_per_key
from crawlrisk.session import is_small, write_parquet
from crawlrisk.sources import storage

_COMMIT_FILE = "_COMMIT.json"
# Maximum number of part directories in a stored table before it is compacted.
MAX_PARTS = 16


@dataclass(frozen=True)
class Version:
    """One version of an output: a directory that may hold several named tables, and its commit metadata (`notes`)."""

    spark: SparkSession
    folder: str
    notes: Mapping[str, Any]

    @property
    def number(self) -> int:
        """The version number, starting at 1."""
        return int(self.folder.rpartition("/")[2])

    def path(self, name: str) -> str:
        """Return the path of `name` inside the version directory."""
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a named Parquet table and read it back."""
        return write_parquet(df, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read a named Parquet table."""
        return self.spark.read.parquet(self.path(name))


class OutputFolder:
    """A job's versioned output directory, in which each new version supersedes the previous one."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._last_written: Version | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        if self._is_last_written_newest():
            return self._last_written
        versions = (
            _read_committed_version(self.spark, self._folder(number))
            for number in reversed(self._version_numbers())
        )
        return next(filter(None, versions), None)

    @contextmanager
    def new_version(self, **metadata: Any) -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block exits without an error."""
        used_numbers = (
            [self._last_written.number]
            if self._is_last_written_newest()
            else self._version_numbers()
        )
        version = Version(
            self.spark, self._folder(max(used_numbers, default=0) + 1), metadata
        )
        yield version
        storage.write_text(self.spark, version.path(_COMMIT_FILE), json.dumps(metadata))
        self._last_written = version

    def obsolete_folders(self) -> list[str]:
        """List the older superseded or uncommitted version directories that the current version does not reference."""
        current = self.current()
        if current is None:
            return []
        referenced = {number for number, _ in current.notes.get("parts", [])}
        return [
            self._folder(n)
            for n in self._version_numbers()
            if n < current.number and n not in referenced
        ]

    def _folder(self, number: int) -> str:
        return f"{self.location}/{number:06d}"

    def _version_numbers(self) -> list[int]:
        names = storage.list_child_names(self.spark, self.location)
        return sorted(int(name) for name in names if re.fullmatch("[0-9]{6,}", name))

    def _is_last_written_newest(self) -> bool:
        """Check that the cached version is the latest, so a long-running stream need not list versions every batch."""
        return self._last_written is not None and not storage.exists(
            self.spark, self._folder(self._last_written.number + 1)
        )


def resolve_version(spark: SparkSession, location: str) -> Version | None:
    """Resolve a version directory to that version, or an output directory to its current version; otherwise None."""
    if storage.is_file(spark, location):
        return None
    return (
        _read_committed_version(spark, location.rstrip("/"))
        or OutputFolder(spark, location).current()
    )


class StoredTable(OutputFolder):
    """A Parquet table with atomic overwrite and append.

    With `keys`, an append is an upsert: for each key, the row with the greatest `order` values is kept. Both
    settings are stored in the commit metadata, so a reader needs only the location.

    Each append adds a part directory. Above `MAX_PARTS`, the newest parts are compacted. An older part is included
    only once the newer parts' combined size reaches its own, so a small change never rewrites a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, location)
        self._upsert_rule = {"keys": list(keys), "order": list(order)}

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been committed at {self.location}")
        return read_table_version(version)

    def replace(self, df: DataFrame, **metadata: Any) -> DataFrame:
        """Overwrite the table with `df` and return the new contents. `df` may be derived from the table itself."""
        return read_table_version(self._write(df, [], metadata | self._upsert_rule))

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append `df`, or upsert it if the table has keys. In that case each key must be unique within `df`."""
        previous_metadata = (
            current.notes
            if (current := self.current())
            else {"parts": [], **self._upsert_rule}
        )
        metadata |= {name: previous_metadata[name] for name in self._upsert_rule}
        version = self._write(df, previous_metadata["parts"], metadata)
        if len(parts := version.notes["parts"]) > MAX_PARTS:
            sizes = [n_bytes for _, n_bytes in parts]
            compact_from = len(parts) - 2
            while compact_from and sizes[compact_from - 1] <= sum(sizes[compact_from:]):
                compact_from -= 1
            self._write(
                read_table_version(version, compact_from),
                parts[:compact_from],
                metadata,
            )

    def _write(
        self,
        df: DataFrame,
        existing_parts: list[list[int]],
        metadata: Mapping[str, Any],
    ) -> Version:
        with self.new_version(
            **metadata, parts=list(existing_parts), schema=df.schema.jsonValue()
        ) as version:
            df.write.parquet(version.folder)
            version.notes["parts"].append(
                [version.number, storage.total_bytes(self.spark, version.folder)]
            )
        return version


def read_table_version(version: Version, first_part: int = 0) -> DataFrame:
    """Read one version of a `StoredTable` from part index `first_part` onward, merging upserts on read."""
    location = version.folder.rpartition("/")[0]
    keys = version.notes["keys"]
    order = version.notes["order"]
    base_path, *delta_paths = (
        f"{location}/{number:06d}" for number, _ in version.notes["parts"][first_part:]
    )
    reader = version.spark.read.schema(StructType.fromJson(version.notes["schema"]))
    if not (keys and delta_paths):
        return reader.parquet(base_path, *delta_paths)

    base_df = reader.parquet(base_path)
    changes_df = reader.parquet(*delta_paths)
    columns = list(map(quoted, base_df.columns))
    join_key = F.struct(*keys)
    changed_keys_df = changes_df.select(join_key.alias("_changed"))
    if not is_small(changed_keys_df):
        return latest_per_key(base_df.union(changes_df), keys, order).selectExpr(
            *columns
        )
    # The changed keys are small enough for a broadcast join, so unmatched base rows are not shuffled.
    matched_df, unmatched_df = (
        base_df.join(changed_keys_df, join_key == F.col("_changed"), how)
        for how in ("semi", "anti")
    )
    return unmatched_df.union(
        latest_per_key(matched_df.union(changes_df), keys, order).selectExpr(*columns)
    )


def _read_committed_version(spark: SparkSession, folder: str) -> Version | None:
    commit_path = f"{folder}/{_COMMIT_FILE}"
    if not storage.exists(spark, commit_path):
        return None
    return Version(spark, folder, json.loads(storage.read_text(spark, commit_path)))
