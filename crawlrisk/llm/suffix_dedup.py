"""Exact substring deduplication: remove every long byte string repeated in the corpus, using sharded suffix arrays.

A suffix array over the whole corpus does not fit on one machine, and arrays over arbitrary shards miss duplicates
across shards. The data is therefore partitioned by content:

1. The anchor (minimizer) of a fixed-length window is the minimum hash of its shorter substrings, so equal windows have
   equal anchors. Texts are split into overlapping segments, each holding consecutive windows with the same anchor.
2. A window can only repeat if its anchor does. Segments with a repeated anchor are deduplicated, keeping a copy count,
   and hash-partitioned by anchor. All occurrences of a window are then in the same shard.
3. A suffix array is built for each shard with SA-IS. Adjacent suffixes with a long common prefix are occurrences of
   the same window, and their copy counts sum to its frequency in the corpus.
4. Shards report the windows that occur only once, and all other windows in their segments are removed. A unique
   window has a single location, so no result has to be joined back to the many copies of a segment.

Boilerplate can skew an anchor, giving it more distinct segments than fit in a shard. Those segments are reprocessed
with a much longer anchor, which separates most contexts. Any that are still skewed are anchored on the full window.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.llm.blocks import rebatch_by_size, text_batch_udf
from crawlrisk.llm.frames import (
    SPANS_TYPE,
    hint_hash_join,
    join_on_doc_id,
    checkpoint,
    unique_column_name,
)
from crawlrisk.llm.ragged import Ragged, arrow_lengths, merge_windows, find_run_starts
from crawlrisk.llm.rolling import RollingHash
from crawlrisk.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from crawlrisk.llm.words import is_utf8_start_byte, window_starts

# Maximum bytes one anchor adds to a shard, and twice the mean shard size. Sorting needs 100 times as much memory.
SHARD_BYTES = 1 << 20
# Number of windows whose anchors are computed in one batch. This also bounds the segment length.
_WINDOW_BATCH_SIZE = 1 << 15

# The starts and stops of `runs` are both sorted, so a span ends wherever the next start is past the current stop.
_MERGE_SPANS_SQL = f"""CAST(arrays_zip(
    filter(runs, (run, i) -> i = 0 OR run.start > runs[i - 1].stop).start,
    filter(runs, (run, i) -> i = size(runs) - 1 OR run.stop < runs[i + 1].start).stop) AS {SPANS_TYPE}) AS spans"""
# Columns that locate a segment. A `piece` is a text or a slice of one, identified by `doc_id` and byte `offset`.
_LOCATION_COLUMNS = ("piece", "start", "n_bytes")


def remove_repeated_bytes(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add the `spans` from `find_repeated_byte_spans` and a binary `kept_bytes` column with those spans removed."""
    with_spans = join_on_doc_id(
        docs, find_repeated_byte_spans(docs, length, shard_bytes)
    )
    with_spans = with_spans.withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPANS_TYPE))
    )
    return with_spans.withColumn(
        "kept_bytes",
        text_batch_udf(_remove_byte_spans, "binary", F.col("text"), F.col("spans")),
    )


def remove_repeated_text(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeated_byte_spans` from `text`, preserving all rows and columns.

    Characters only partly covered by a span are kept, so the text remains valid UTF-8. Null text stays null.
    """
    spans_col = unique_column_name(docs, "spans")
    with_spans = join_on_doc_id(
        docs,
        find_repeated_byte_spans(docs, length, shard_bytes).withColumnRenamed(
            "spans", spans_col
        ),
    )
    cleaned_text = text_batch_udf(
        _remove_character_spans, "binary", F.col("text"), F.col(spans_col)
    )
    return with_spans.withColumn(
        "text", F.when(F.col("text").isNotNull(), cleaned_text.cast("string"))
    ).drop(spans_col)


def find_repeated_byte_spans(
    docs: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id` and the maximal `spans`, as UTF-8 byte offsets, covered by repeated windows of `length` bytes.

    Every occurrence counts, including the first and overlapping ones. Windows never cross documents, and documents
    without a repeated window are omitted. Rows with a null id are ignored. Duplicate rows count as repeats of each
    other, and rows sharing an id get the same spans. The result does not depend on `shard_bytes`.
    """
    if length < 1:
        raise ValueError("a repeated string needs at least one byte")
    valid_docs = docs.filter("doc_id IS NOT NULL")
    pieces = valid_docs.selectExpr(
        "binary(text) AS data", "struct(doc_id, 0 AS offset) AS piece", "1L AS copies"
    )
    # Each longer anchor splits a segment into about sqrt(length) shorter ones.
    anchor_length, *fallback_anchor_lengths = sorted(
        {math.ceil(length / 4), length - math.isqrt(length - 1), length}
    )
    candidates, _ = _split_by_anchor_frequency(
        _split_into_segments(pieces, length, anchor_length)
    )
    unique_ranges = _find_unique_ranges(
        checkpoint(_deduplicate_segments(candidates)),
        pieces,
        length,
        fallback_anchor_lengths,
        shard_bytes,
    )
    return checkpoint(_compute_spans_excluding(candidates, unique_ranges, length))


def _compute_spans_excluding(
    segments: DataFrame, excluded_ranges: DataFrame, length: int
) -> DataFrame:
    """Return `doc_id` and the `spans` covered by the windows in `segments` that are not in `excluded_ranges`."""

    def to_byte_ranges(locations: DataFrame) -> DataFrame:
        starts = locations.selectExpr(
            "piece.doc_id", "piece.offset + start AS start", "n_bytes"
        )
        return starts.selectExpr("doc_id", "start", "start + n_bytes AS stop")

    # An excluded range ends one run at the window just before it and starts another at the window just after it.
    gaps = to_byte_ranges(excluded_ranges).selectExpr(
        "doc_id", f"stop - {length - 1}", f"start + {length - 1}"
    )
    intervals_sql = f"CAST(arrays_zip(sort_array(collect_list(start)), sort_array(collect_list(stop))) AS {SPANS_TYPE})"
    runs = F.expr(
        f"filter({intervals_sql}, run -> run.stop - run.start >= {length}) AS runs"
    )
    runs_by_doc = to_byte_ranges(segments).union(gaps).groupBy("doc_id").agg(runs)
    return runs_by_doc.filter("size(runs) > 0").selectExpr("doc_id", _MERGE_SPANS_SQL)


def _find_unique_ranges(
    distinct_segments: DataFrame,
    pieces: DataFrame,
    length: int,
    fallback_anchor_lengths: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Locate the ranges of the materialised `distinct_segments` whose windows all occur only once in the corpus."""
    anchor_sizes = checkpoint(
        distinct_segments.groupBy("anchor").agg(F.sum("n_bytes").alias("load"))
    )
    is_hot = (F.col("load") > shard_bytes) & F.lit(bool(fallback_anchor_lengths))
    n_bytes, n_hot_anchors = anchor_sizes.agg(
        F.sum(F.when(~is_hot, F.col("load"))), F.count_if(is_hot)
    ).first()
    n_shards = math.ceil(2 * (n_bytes or 1) / shard_bytes)

    segment_data = _segments_to_pieces(distinct_segments, pieces)
    if not n_hot_anchors:
        return checkpoint(_find_unique_runs_in_shards(segment_data, length, n_shards))

    segment_data = checkpoint(segment_data)
    hot_anchors = hint_hash_join(anchor_sizes.filter(is_hot), 16 * n_hot_anchors)
    unskewed = segment_data.join(hot_anchors, "anchor", "anti")
    skewed = segment_data.join(hot_anchors, "anchor", "semi").drop("anchor")
    # Near duplicates split into many short, mostly identical segments, so deduplicate them map-side.
    subsegments = _deduplicate_segments(
        _split_into_segments(skewed, length, fallback_anchor_lengths[0])
    )
    candidates, singletons = _split_by_anchor_frequency(subsegments)
    refined_ranges = _find_unique_ranges(
        candidates, skewed, length, fallback_anchor_lengths[1:], shard_bytes
    )
    return (
        checkpoint(_find_unique_runs_in_shards(unskewed, length, n_shards))
        .union(singletons.select(*_LOCATION_COLUMNS))
        .union(refined_ranges)
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Collapse identical segments into one row, summing their `copies` and keeping the first location."""
    deduplicated = segments.groupBy("anchor", "digest", "recurs").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct(*_LOCATION_COLUMNS)).alias("example"),
    )
    return deduplicated.select("anchor", "digest", "recurs", "copies", "example.*")


def _split_into_segments(
    pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Split all pieces into segments, each with its `anchor` and a 128-bit `digest` of its bytes.

    The `copies` column is the number of occurrences that each piece's `data` represents.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling_hash = RollingHash(anchor_length)
        for block in rebatch_by_size(batches):
            yield _segment_block(block, length, rolling_hash)

    piece_type = _get_piece_id_type(pieces)
    schema = f"piece {piece_type}, copies bigint, start int, n_bytes int, anchor bigint, recurs boolean, digest binary"
    return pieces.filter(F.length("data") >= length).mapInArrow(segment_batches, schema)


def _split_by_anchor_frequency(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split segments into those whose anchor occurs more than once and those whose anchor is unique."""
    segments = checkpoint(segments)
    anchors = segments.groupBy("anchor").agg(
        F.expr("sum(copies) > 1 OR any(recurs) AS is_shared")
    )
    repeated_anchors = checkpoint(anchors.filter("is_shared").select("anchor"))
    singletons = segments.join(hint_hash_join(repeated_anchors), "anchor", "anti")
    return (
        checkpoint(segments.join(hint_hash_join(repeated_anchors), "anchor", "semi")),
        singletons,
    )


def _segment_block(
    block: pa.RecordBatch, length: int, rolling_hash: RollingHash
) -> pa.RecordBatch:
    texts = Ragged.from_arrow(block["data"])
    # Windows that would cross into the next text are split into their own segments, which are then filtered out.
    boundaries = np.unique(
        np.concatenate([texts.offsets[:-1], texts.offsets[1:] - length + 1])
    )
    runs = []
    for offset in range(0, len(texts.values) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = texts.values[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
        starts, anchors, recurs = _find_anchor_runs(
            chunk, boundaries - offset, length, rolling_hash
        )
        runs.append((offset + starts, anchors, recurs))
    starts, anchors, recurs = map(np.concatenate, zip(*runs, strict=True))
    stops = np.append(starts[1:] + length - 1, len(texts.values))
    rows = texts.rows_at(starts)
    in_bounds = stops <= texts.offsets[rows + 1]
    starts = starts[in_bounds]
    stops = stops[in_bounds]
    rows = rows[in_bounds]

    columns = {
        "piece": block["piece"].take(rows),
        "copies": block["copies"].take(rows),
        "start": (starts - texts.offsets[rows]).astype(np.int32),
        "n_bytes": (stops - starts).astype(np.int32),
        "anchor": anchors[in_bounds],
        "recurs": recurs[in_bounds],
        "digest": _compute_digests(texts.slices(starts, stops)),
    }
    return pa.record_batch(columns)


def _find_anchor_runs(
    data: np.ndarray, boundaries: np.ndarray, length: int, rolling_hash: RollingHash
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows with the same anchor. Return each run's start, anchor and whether it recurs in the run."""
    hashes = rolling_hash(data).view(np.int64)
    hashes_per_window = length - rolling_hash.width + 1
    anchors, n_covered = hashes, 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step
    starts = np.union1d(
        find_run_starts(anchors),
        boundaries[(boundaries >= 0) & (boundaries < len(anchors))],
    )
    last_windows = np.append(starts[1:], len(anchors)) - 1

    # A run contains the substrings of its first window, plus one new substring for each subsequent window.
    first_window_matches = (
        hashes[starts[:, None] + np.arange(hashes_per_window)] == anchors[starts, None]
    )
    trailing_matches = np.flatnonzero(hashes[hashes_per_window - 1 :] == anchors)
    n_later_matches = np.searchsorted(
        trailing_matches, last_windows, side="right"
    ) - np.searchsorted(trailing_matches, starts, side="right")
    return (
        starts,
        anchors[starts],
        np.count_nonzero(first_window_matches, axis=1) + n_later_matches > 1,
    )


def _segments_to_pieces(distinct_segments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Extract each distinct segment's bytes from its source piece and return them as a new piece with its `anchor`."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_size(batches):
            texts = Ragged.from_arrow(block["data"])
            segments = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            rows = np.repeat(np.arange(len(texts)), arrow_lengths(block["wanted"]))
            starts = texts.offsets[rows] + segments["start"].to_numpy()
            data = texts.slices(
                starts,
                np.minimum(
                    starts + segments["n_bytes"].to_numpy(), texts.offsets[rows + 1]
                ),
            )
            columns = {
                "data": pa.array(data, pa.binary()),
                "piece": block["piece"].take(rows),
            }
            extracted = pa.record_batch(
                columns
                | {name: segments[name] for name in ("start", "copies", "anchor")}
            )
            # Different texts with the same id all match the join key, but only one contains the segment.
            yield extracted.filter(pc.equal(_compute_digests(data), segments["digest"]))

    segment_struct = F.struct("anchor", "digest", "copies", "start", "n_bytes")
    segments_by_piece = distinct_segments.groupBy("piece").agg(
        F.collect_list(segment_struct).alias("wanted")
    )
    sources = pieces.join(hint_hash_join(segments_by_piece), "piece").select(
        "data", "piece", "wanted"
    )
    schema = f"data binary, piece {_get_piece_id_type(pieces)}, start int, copies bigint, anchor bigint"
    piece_id_expr = "struct(piece.doc_id, piece.offset + start AS offset) AS piece"
    return sources.mapInArrow(extract_segments, schema).selectExpr(
        "data", piece_id_expr, "copies", "anchor"
    )


def _find_unique_runs_in_shards(
    pieces: DataFrame, length: int, n_shards: int
) -> DataFrame:
    """Locate the runs of windows that occur only once. `pieces` must contain every occurrence of its windows."""

    def find_unique_runs(shard: pa.Table) -> pa.Table:
        texts = Ragged.from_arrow(shard["data"])
        suffix_array = build_suffix_array(texts.values)
        group_id_by_position = np.empty(len(suffix_array), np.int64)
        group_id_by_position[suffix_array] = np.cumsum(
            compute_permuted_lcp(texts.values, suffix_array)[suffix_array] < length
        )

        windows = window_starts(texts, length)
        rows = windows.row_numbers()
        group_ids = group_id_by_position[windows.values]
        is_unique = (
            np.bincount(group_ids, shard["copies"].to_numpy()[rows])[group_ids] == 1
        )
        rows, starts, stops = merge_windows(
            rows[is_unique], windows.values[is_unique], width=1
        )
        starts, n_bytes = np.array(
            [starts - texts.offsets[rows], stops - starts + length - 1], np.int32
        )
        return pa.table(
            {"piece": shard["piece"].take(rows), "start": starts, "n_bytes": n_bytes}
        )

    shards = pieces.selectExpr(
        f"pmod(xxhash64(anchor), {n_shards}) AS shard", "piece", "copies", "data"
    )
    return shards.groupBy("shard").applyInArrow(
        find_unique_runs, f"piece {_get_piece_id_type(pieces)}, start int, n_bytes int"
    )


def _get_piece_id_type(pieces: DataFrame) -> str:
    return pieces.schema["piece"].dataType.simpleString()


def _compute_digests(segments: list[memoryview]) -> pa.Array:
    return pa.array(map(xxhash.xxh3_128_digest, segments), pa.binary())


def _remove_byte_spans(texts: Ragged, spans: pa.Array) -> pa.Array:
    return texts.without(*_spans_to_block_offsets(texts, spans)).to_binary()


def _remove_character_spans(texts: Ragged, spans: pa.Array) -> pa.Array:
    starts, stops = _spans_to_block_offsets(texts, spans)
    is_continuation_byte = ~np.append(is_utf8_start_byte(texts.values), True)
    for _ in range(3):
        starts += is_continuation_byte[starts]
        stops -= is_continuation_byte[stops]
    return texts.without(starts, np.maximum(starts, stops)).to_binary()


def _spans_to_block_offsets(texts: Ragged, spans: pa.Array) -> list[np.ndarray]:
    """Convert per-text spans to start and stop offsets within the block."""
    rows = np.repeat(np.arange(len(texts)), arrow_lengths(spans))
    bounds = spans.flatten().flatten()
    return [
        np.minimum(texts.offsets[rows] + bound.to_numpy(), texts.offsets[rows + 1])
        for bound in bounds
    ]
