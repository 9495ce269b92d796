"""Substring deduplication using Rabin-Karp hashes of all word windows. The first occurrence of a passage is kept.

Every window gets two hashes: a routing hash that assigns it to a bucket, and a fingerprint that identifies it within
that bucket. Windows are shuffled by bucket to find duplicate fingerprints, and the later occurrences are then
regrouped by document and merged into maximal spans. Windows are shuffled as arrays, one row per block and bucket, at
about 12 bytes per window.

Each block is deduplicated map-side and sends only its first occurrence of a window to the hash bucket, so a frequent
passage cannot cause skew. The bucket count scales with the corpus while the bucket size stays constant, which keeps
the collision probability per window below 1e-12 at any corpus size.

Above roughly half a terabyte, a block has too few windows to fill a row for every bucket. Buckets are then grouped
into regions and the shuffle takes two stages: windows first go to an intermediate bucket in their target's region,
which combines the windows of many blocks and forwards only the first occurrences. This keeps the arrays long without
changing the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.llm.blocks import to_struct_array, rebatch_by_size, text_batch_udf
from crawlrisk.llm.frames import (
    SPANS_TYPE,
    join_on_doc_id,
    checkpoint,
    get_shuffle_partitions,
    expand_struct,
)
from crawlrisk.llm.ragged import (
    Ragged,
    arrow_lengths,
    merge_windows,
    find_duplicate_positions,
    find_run_starts,
)
from crawlrisk.llm.rolling import RollingHash, splitmix64
from crawlrisk.llm.words import dictionary_encode_words, split_words, window_starts

# Bytes of input text per hashing block and per bucket.
_BLOCK_BYTES = 4 << 20
_BUCKET_BYTES = 8 << 20
# Above this, a block has under ten windows per bucket, and the per-row overhead outweighs an extra shuffle stage.
_MAX_DIRECT_BUCKETS = 1 << 16
# Use one task per bucket, capped at this multiple of the shuffle partition count.
_MAX_TASKS_PER_PARTITION = 4

# Null `hashes` marks windows already known to be duplicates. `targets` holds the final buckets in a two-stage shuffle.
_WINDOWS_SCHEMA = "bucket int, doc_ids array<bigint>, starts array<int>, hashes array<bigint>, targets array<int>"
_ITEM_TYPES = {
    "doc_ids": pa.int64(),
    "starts": pa.int32(),
    "hashes": pa.int64(),
    "targets": pa.int32(),
}


@dataclass(frozen=True)
class _BucketLayout:
    """Layout of `count` buckets, grouped into contiguous regions of `region_size` and processed by `n_tasks` tasks."""

    count: int
    region_size: int
    n_tasks: int

    @classmethod
    def for_corpus(cls, n_bytes: int, n_partitions: int) -> Self:
        min_buckets = max(math.ceil(n_bytes / _BUCKET_BYTES), n_partitions)
        region_size = (
            math.isqrt(min_buckets) if min_buckets > _MAX_DIRECT_BUCKETS else 1
        )
        count = math.ceil(min_buckets / region_size) * region_size
        return cls(
            count, region_size, min(count, _MAX_TASKS_PER_PARTITION * n_partitions)
        )

    @property
    def has_stopovers(self) -> bool:
        return self.region_size > 1

    def of_hashes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.count)).astype(np.int32)

    def of_documents(self, doc_ids: np.ndarray) -> np.ndarray:
        return self.of_hashes(splitmix64(doc_ids))

    def first_stops(self, targets: np.ndarray, sender: int) -> np.ndarray:
        """Return the sender's intermediate bucket in each target's region, or the target in a single-stage shuffle."""
        return targets - targets % self.region_size + sender % self.region_size

    def apply(
        self,
        windows: DataFrame,
        func: Callable[[pa.Table], pa.Table],
        schema: str = _WINDOWS_SCHEMA,
    ) -> DataFrame:
        """Apply `func` to each bucket. Buckets are assigned round-robin, as hashing would leave some tasks empty."""
        return (
            windows.repartitionById(self.n_tasks, "bucket")
            .groupBy("bucket")
            .applyInArrow(func, schema)
        )


def remove_repeated_windows(docs: DataFrame, width: int = 20) -> DataFrame:
    """Remove the words found by `find_repeated_word_spans` from each `text`, along with their trailing whitespace.

    Adds `spans`, `n_words` (before removal) and `n_removed`. All rows are returned, and null text stays null.
    """
    with_spans = join_on_doc_id(docs, find_repeated_word_spans(docs, width))
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    deduped = text_batch_udf(
        _remove_word_spans,
        "text binary, n_words bigint, n_removed bigint",
        F.col("text"),
        F.col("spans"),
    )
    text = F.when(F.col("text").isNotNull(), deduped["text"].cast("string"))
    return expand_struct(with_spans, deduped.withField("text", text))


def find_repeated_word_spans(docs: DataFrame, width: int = 20) -> DataFrame:
    """Return `doc_id` and `spans` (in word offsets) for each document with a duplicate window of `width` words.

    A window is a duplicate if the same words occur in a document with a lower ID, or earlier in the same document.
    Texts shorter than `width` words have no windows, and rows with a null ID are ignored. Rows that share an ID are
    treated as copies of one document: they do not count as duplicates of each other, and they get the same spans.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.filter("doc_id IS NOT NULL").select(
        F.col("text").cast("binary"), F.col("doc_id").cast("bigint")
    )
    n_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    layout = _BucketLayout.for_corpus(
        n_bytes, get_shuffle_partitions(docs.sparkSession)
    )
    duplicates = _find_duplicate_windows(
        _hash_and_bucket_windows(texts, width, layout), layout
    )
    return checkpoint(_merge_into_spans(duplicates, width, layout))


def _hash_and_bucket_windows(
    texts: DataFrame, width: int, layout: _BucketLayout
) -> DataFrame:
    """Return all windows, with each candidate first occurrence routed to its hash bucket."""

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = RollingHash(width)
        for block in map(_deduplicate_block, rebatch_by_size(batches, _BLOCK_BYTES)):
            doc_ids, starts, hashes, routing_hashes = _hash_block_windows(
                block, rolling_hash
            )
            is_dup = _flag_later_occurrences(doc_ids, starts, hashes)
            yield _pack_buckets(
                layout.of_documents(doc_ids[is_dup]),
                doc_ids=doc_ids[is_dup],
                starts=starts[is_dup],
            )
            targets = layout.of_hashes(routing_hashes[~is_dup])
            next_buckets = layout.first_stops(
                targets, sender=int(splitmix64(block["doc_id"].to_numpy()).sum())
            )
            routing_cols = {"targets": targets} if layout.has_stopovers else {}
            yield _pack_buckets(
                next_buckets,
                doc_ids=doc_ids[~is_dup],
                starts=starts[~is_dup],
                hashes=hashes[~is_dup],
                **routing_cols,
            )

    def combine_and_forward(bucket: pa.Table) -> pa.Table:
        duplicates, (doc_ids, starts, hashes, targets) = _split_bucket_duplicates(
            bucket, "targets"
        )
        local_batch = _pack_buckets(
            np.full(len(duplicates["starts"]), bucket["bucket"][0].as_py()),
            **duplicates,
        )
        return pa.Table.from_batches(
            [
                local_batch,
                _pack_buckets(targets, doc_ids=doc_ids, starts=starts, hashes=hashes),
            ]
        )

    # A window's routing depends on its block, so sort to ensure that a retried task builds the same blocks.
    windows = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        hash_blocks, _WINDOWS_SCHEMA
    )
    return (
        layout.apply(windows, combine_and_forward) if layout.has_stopovers else windows
    )


def _find_duplicate_windows(windows: DataFrame, layout: _BucketLayout) -> DataFrame:
    """Return every occurrence of a window after its first, bucketed by document."""

    def find_duplicates(bucket: pa.Table) -> pa.Table:
        duplicate_cols, _ = _split_bucket_duplicates(bucket)
        targets = layout.of_documents(duplicate_cols["doc_ids"])
        return pa.table(
            _pack_buckets(
                layout.first_stops(targets, sender=bucket["bucket"][0].as_py()),
                **duplicate_cols,
            )
        )

    def rebucket_by_document(bucket: pa.Table) -> pa.Table:
        doc_ids, starts = _unpack_bucket(bucket, "doc_ids", "starts")
        return pa.table(
            _pack_buckets(layout.of_documents(doc_ids), doc_ids=doc_ids, starts=starts)
        )

    duplicates = layout.apply(windows, find_duplicates)
    return (
        layout.apply(duplicates, rebucket_by_document)
        if layout.has_stopovers
        else duplicates
    )


def _merge_into_spans(
    duplicates: DataFrame, width: int, layout: _BucketLayout
) -> DataFrame:
    def merge_bucket(bucket: pa.Table) -> pa.Table:
        doc_ids, starts = _unpack_bucket(bucket, "doc_ids", "starts")
        order = np.lexsort((starts, doc_ids))
        doc_ids, starts, stops = merge_windows(doc_ids[order], starts[order], width)
        run_starts = find_run_starts(doc_ids)
        spans = pa.ListArray.from_arrays(
            np.append(run_starts, len(starts)),
            to_struct_array({"start": starts, "stop": stops}),
        )
        return pa.table({"doc_id": doc_ids[run_starts], "spans": spans})

    return layout.apply(duplicates, merge_bucket, f"doc_id bigint, spans {SPANS_TYPE}")


def _deduplicate_block(block: pa.RecordBatch) -> pa.RecordBatch:
    """Drop duplicate rows from a sorted block. Otherwise every copy would count as a first occurrence."""
    same_text, same_id = (pc.equal(column[1:], column[:-1]) for column in block.columns)
    is_dup = pc.and_(same_text, same_id).fill_null(False).to_numpy(zero_copy_only=False)
    return block.filter(np.append(True, ~is_dup)) if is_dup.any() else block


def _hash_block_windows(
    block: pa.RecordBatch, rolling_hash: RollingHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's document ID, starting word offset and two independent hashes (fingerprint and routing)."""
    (codes,), vocabulary = dictionary_encode_words([Ragged.from_arrow(block["text"])])
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocabulary.to_pylist())), "<u8"
    ).reshape(-1, 2)
    windows = window_starts(codes, rolling_hash.width)
    hashes, routing_hashes = (
        rolling_hash(word_hashes[codes.values])[windows.values]
        for word_hashes in digests.T
    )
    starts = windows.values - np.repeat(codes.offsets[:-1], windows.lengths)
    doc_ids = np.repeat(block["doc_id"].to_numpy(), windows.lengths)
    return doc_ids, starts.astype(np.int32), hashes.view(np.int64), routing_hashes


def _flag_later_occurrences(
    doc_ids: np.ndarray, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash also occurs at an earlier (document ID, start) position."""
    dup_indices = find_duplicate_positions(hashes)
    dup_indices = dup_indices[
        np.lexsort((starts[dup_indices], doc_ids[dup_indices], hashes[dup_indices]))
    ]
    run_starts = find_run_starts(hashes[dup_indices])
    first_indices = np.repeat(
        dup_indices[run_starts], np.diff(run_starts, append=len(dup_indices))
    )
    is_dup = np.zeros(len(hashes), bool)
    is_dup[dup_indices] = (doc_ids[dup_indices] != doc_ids[first_indices]) | (
        starts[dup_indices] != starts[first_indices]
    )
    return is_dup


def _split_bucket_duplicates(
    bucket: pa.Table, *extra_cols: str
) -> tuple[dict[str, np.ndarray], list[np.ndarray]]:
    """Split a bucket into duplicates (`doc_ids`, `starts`) and first occurrences (also `hashes` and `extra_cols`)."""
    columns = _unpack_bucket(
        bucket.filter(pc.is_valid(bucket["hashes"])),
        "doc_ids",
        "starts",
        "hashes",
        *extra_cols,
    )
    doc_ids, starts, hashes = columns[:3]
    is_dup = _flag_later_occurrences(doc_ids, starts, hashes)
    known_dup_ids, known_dup_starts = _unpack_bucket(
        bucket.filter(pc.is_null(bucket["hashes"])), "doc_ids", "starts"
    )
    duplicates = {
        "doc_ids": np.append(doc_ids[is_dup], known_dup_ids),
        "starts": np.append(starts[is_dup], known_dup_starts),
    }
    return duplicates, [column[~is_dup] for column in columns]


def _pack_buckets(bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack windows into one row per bucket. The sort is stable so that IDs and starts still compress well."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    run_starts = find_run_starts(bucket_ids)
    offsets = np.append(run_starts, len(order))
    null_cols = {
        name: pa.nulls(len(run_starts), pa.list_(item_type))
        for name, item_type in _ITEM_TYPES.items()
    }
    packed_cols = {
        name: Ragged(values[order], offsets).to_lists()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[run_starts]} | null_cols | packed_cols)


def _unpack_bucket(bucket: pa.Table, *names: str) -> list[np.ndarray]:
    return [pc.list_flatten(bucket[name]).to_numpy() for name in names]


def _remove_word_spans(texts: Ragged, spans: pa.Array) -> pa.Array:
    _, word_starts = split_words(texts)
    starts, stops = (field.to_numpy() for field in spans.flatten().flatten())
    span_lengths = Ragged.from_lengths(stops - starts, arrow_lengths(spans))
    row_indices = span_lengths.row_numbers()
    starts = np.minimum(starts, word_starts.lengths[row_indices])
    stops = np.minimum(stops, word_starts.lengths[row_indices])
    # For each text, the byte offsets of its words followed by its end offset.
    boundaries = np.insert(
        word_starts.values, word_starts.offsets[1:], texts.offsets[1:]
    )
    base_indices = word_starts.offsets[row_indices] + row_indices
    deduped = texts.without(
        boundaries[base_indices + starts], boundaries[base_indices + stops]
    )
    return to_struct_array(
        {
            "text": deduped.to_binary(),
            "n_words": word_starts.lengths,
            "n_removed": span_lengths.sums(stops - starts),
        }
    )
