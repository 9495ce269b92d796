"""Read and write web archives on the executors, as seekable Zstandard bundles of WARC records.

An archive is a folder with `bundles/*.warc.zst` and a Parquet `index`, which maps each record ID to its bundle, its
frame and its offset within that frame. A single record can therefore be fetched by decompressing one frame, and a
large bundle can be split across many tasks.

Spark commits the index, and only the bundles it references are part of the archive. A failed task attempt may leave
orphaned bundles behind, which the readers in this module ignore.
"""

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlrisk.llm.blocks import rebatch_by_size
from crawlrisk.llm.frames import hint_hash_join, checkpoint
from crawlrisk.llm.seekable import SeekableReader, SeekableWriter
from crawlrisk.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from crawlrisk.session import write_parquet
from crawlrisk.sources import storage

INDEX_SCHEMA = (
    "record_id string, page_id bigint, bundle string, frame int, offset int, length int"
)
# Maximum bytes of records to read per task.
_TASK_BYTES = 64 << 20


@dataclass(frozen=True)
class BundleSettings:
    """Rollover thresholds: `frame_bytes` of records per frame and `bundle_bytes` of compressed frames per bundle."""

    frame_bytes: int = 512 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    settings: BundleSettings = BundleSettings(),
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the index.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Identical payloads of at least `min_revisit_bytes`
    are deduplicated: the page with the lowest ID is written as a response and the rest as revisits of it. Rows with a
    null ID are always responses, and duplicate rows are each written under the same record ID. Whitespace and control
    characters in URLs are percent-encoded. `captured_at` sets the record timestamp and defaults to now.
    """
    filesystem, root = storage.arrow_filesystem(pages.sparkSession, f"{folder}/bundles")
    filesystem.create_dir(root)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    index_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = _build_frames(
            (page for block in rebatch_by_size(batches) for page in block.to_pylist()),
            date,
            settings,
        )
        for first_frame in frames:
            bundle = f"{uuid.uuid4().hex}.warc.zst"
            with filesystem.open_output_stream(
                f"{root}/{bundle}", compression=None
            ) as stream:
                writer = SeekableWriter(stream, settings.level)
                for content, entries in itertools.chain([first_frame], frames):
                    location = {"bundle": bundle, "frame": writer.write_frame(content)}
                    yield pa.RecordBatch.from_pylist(
                        [entry | location for entry in entries], index_schema
                    )
                    if writer.n_bytes >= settings.bundle_bytes:
                        break
                writer.finish()

    payloads = pages.selectExpr(
        "binary(coalesce(html, '')) AS payload", "bigint(page_id) AS page_id", "url"
    )
    with_originals = _with_revisit_originals(
        payloads.withColumn("digest", F.unhex(F.sha1("payload"))), min_revisit_bytes
    )
    return write_parquet(
        with_originals.mapInArrow(write_partition, INDEX_SCHEMA), f"{folder}/index"
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which holds the location of each record."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all records in the bundles into `warc_records.RECORD_SCHEMA`. Revisits have a null `payload`."""
    by_frame = read_index(spark, folder).groupBy("bundle", "frame")
    frames = checkpoint(by_frame.agg(F.sum("length").alias("n_bytes")))
    n_frames, n_bytes = frames.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_tasks = max(
        math.ceil(n_bytes / _TASK_BYTES),
        min(n_frames, spark.sparkContext.defaultParallelism),
        1,
    )
    full_frames = frames.selectExpr(
        "bundle", "frame", "CAST(NULL AS array<int>) AS offsets"
    )
    return _read_frames(
        full_frames.repartitionByRange(n_tasks, "bundle", "frame"), folder
    )


def fetch_records(folder: str, lookup_keys: DataFrame) -> DataFrame:
    """Fetch records by the single column of `lookup_keys` (`record_id` or `page_id`), reading only matching frames."""
    entries = read_index(lookup_keys.sparkSession, folder).join(
        lookup_keys, lookup_keys.columns, "semi"
    )
    return _read_frames(
        entries.groupBy("bundle", "frame").agg(
            F.collect_list("offset").alias("offsets")
        ),
        folder,
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild `page_id`, `url` and `html` from all of an archive's records, resolving revisits to their responses."""
    revisits = checkpoint(
        records.where("record_type = 'revisit'").selectExpr(
            "page_id", "url", "refers_to_record"
        )
    )
    responses = records.where("record_type = 'response'").withColumn(
        "html", F.col("payload").cast("string")
    )
    originals = responses.selectExpr("record_id AS refers_to_record", "html")
    referenced = originals.join(
        hint_hash_join(revisits.select("refers_to_record").distinct()),
        "refers_to_record",
        "semi",
    )
    resolved = revisits.join(
        checkpoint(referenced.distinct()).hint("merge"), "refers_to_record", "left"
    )
    return responses.select("page_id", "url", "html").union(
        resolved.select("page_id", "url", "html")
    )


def _with_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `original` page that each revisit refers to. Digests may be skewed, so only narrow rows are grouped."""
    eligible = pages.where(f"page_id IS NOT NULL AND length(payload) >= {min_bytes}")
    digests = checkpoint(eligible.select("page_id", "url", "digest"))
    groups = digests.groupBy("digest").agg(
        F.expr("min(struct(page_id, url)) AS original"), F.count("*").alias("n")
    )
    duplicates = digests.join(
        hint_hash_join(checkpoint(groups.where("n > 1"))), "digest"
    )
    revisits = checkpoint(
        duplicates.where("page_id > original.page_id")
        .select("page_id", "digest", "original")
        .distinct()
    )
    n_bytes = (
        revisits.selectExpr(
            "sum(128 + coalesce(octet_length(original.url), 0))"
        ).first()[0]
        or 0
    )
    return pages.join(
        hint_hash_join(revisits, n_bytes), ["page_id", "digest"], "left"
    ).select(*pages.columns, "original")


def _build_frames(
    pages: Iterable[dict], date: str, settings: BundleSettings
) -> Iterator[tuple[bytearray, list[dict]]]:
    """Yield the content and index entries of each frame. Records are never split across frames."""
    content, entries = bytearray(), []
    for page in pages:
        record_id, record = format_record(page, date)
        location = {"offset": len(content), "length": len(record)}
        entries.append({"record_id": record_id, "page_id": page["page_id"], **location})
        content += record
        if len(content) >= settings.frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _read_frames(frames: DataFrame, folder: str) -> DataFrame:
    """Read the records at `offsets` in each (`bundle`, `frame`), or the entire frame if `offsets` is null."""
    filesystem, root = storage.arrow_filesystem(
        frames.sparkSession, f"{folder}/bundles"
    )
    record_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = (request for batch in batches for request in batch.to_pylist())
        for bundle, bundle_requests in itertools.groupby(
            requests, lambda request: request["bundle"]
        ):
            with filesystem.open_input_file(f"{root}/{bundle}") as file:
                reader = SeekableReader(file)
                for request in bundle_requests:
                    records = _parse_frame_records(
                        reader.read_frame(request["frame"]), request["offsets"]
                    )
                    yield pa.RecordBatch.from_pylist(records, record_schema)

    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(
        read_partition, RECORD_SCHEMA
    )


def _parse_frame_records(content: bytes, offsets: list[int] | None) -> list[dict]:
    if offsets is not None:
        return [parse_record(content, offset)[0] for offset in offsets]
    records, offset = [], 0
    while offset < len(content):
        record, offset = parse_record(content, offset)
        records.append(record)
    return records
