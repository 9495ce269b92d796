"""SimHash near-duplicate detection, with candidate pairs from the anchor points algorithm (Afrati et al., 2012).

Documents are deduplicated to one node per distinct fingerprint. Each node probes the nearby anchors of a covering code
and is compared with the nodes whose home bucket is that anchor, which finds every pair within the distance threshold.
Matching nodes are then grouped into connected components.

A large cluster of near duplicates can skew one anchor's bucket. Nodes that probe such a hot anchor are joined again on
the finest covering code, in which every 64-bit value is an anchor, so the number of probes per anchor is bounded.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrisk.llm.blocks import text_batch_udf
from crawlrisk.llm.components import connected_components
from crawlrisk.llm.covering import CoveringCode, generate_bit_patterns
from crawlrisk.llm.frames import hint_hash_join, checkpoint
from crawlrisk.llm.ragged import Ragged, concat_ranges
from crawlrisk.llm.words import split_words
from crawlrisk.session import spread

_HASH_SEED = 42
# An anchor whose bucket holds more nodes than this is treated as a hot key.
MAX_BUCKET_SIZE = 256
# Number of nodes whose anchors are computed in one batch.
_NODE_BATCH_SIZE = 2048
# Row `b` holds the eight bits of byte `b`, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def compute_simhash(text: Column, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of a text as a signed integer.

    ASCII letters are lower-cased. Shingles are space-joined n-grams of `shingle_words` words; a shorter text is a
    single shingle. A bit is set if it is set in more than half of their XXH64 hashes. A text with no words gives 0.
    """
    return text_batch_udf(
        lambda texts: _majority_vote_bits(_hash_shingles(texts, shingle_words)),
        "bigint",
        text,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Rows with a null id are not matched
    and get a null component. Rows sharing an id are matched independently. `max_bucket_size` only affects performance.
    """
    fingerprints = checkpoint(
        docs.select(
            "doc_id", compute_simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
    )
    valid_df = fingerprints.filter("doc_id IS NOT NULL")
    nodes = checkpoint(
        valid_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        find_near_duplicate_pairs(
            nodes.select("fingerprint"), max_distance, max_bucket_size
        )
    )

    nodes_with_roots = checkpoint(
        nodes.join(
            hint_hash_join(roots.withColumnRenamed("node", "fingerprint")),
            "fingerprint",
            "left",
        )
    )
    members = nodes_with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = checkpoint(
        members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    components = members.join(hint_hash_join(component_ids), "root").select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(
        hint_hash_join(components), "fingerprint", "left"
    ).selectExpr(
        "doc_id", "fingerprint", "nvl2(doc_id, component_id, NULL) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by `find_near_duplicate_groups`.

    If several rows share that id, only one is kept. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    by_id = groups.filter("doc_id IS NOT NULL").groupBy("doc_id")
    id_flags = by_id.agg(
        F.expr("any(doc_id = component_id) AS stays"),
        F.expr("count(*) > 1 AS is_shared"),
    )
    duplicate_ids = checkpoint(id_flags.filter("is_shared OR NOT stays"))
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = packed.join(
        hint_hash_join(duplicate_ids, 16 * duplicate_ids.count()), "doc_id", "anti"
    )

    shared_ids = duplicate_ids.filter("stays")
    if not shared_ids.isEmpty():
        shared_id_rows = packed.join(hint_hash_join(shared_ids), "doc_id", "semi")
        deduplicated = deduplicated.union(
            shared_id_rows.groupBy("doc_id").agg(F.min_by("row", F.to_json("row")))
        )
    return deduplicated.select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all pairs `a`, `b` of `fingerprint` values within a Hamming distance of `max_distance`.

    The input must be materialised and distinct. A pair may appear more than once, and in either order.
    """
    code = CoveringCode(max_distance)

    def assign_home_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"a": batch.column(0), "anchor": code.homes(batch.column(0).to_numpy())}
            )

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NODE_BATCH_SIZE):
                values = batch.column(0).to_numpy()[start : start + _NODE_BATCH_SIZE]
                rows, anchors = code.anchors(values)
                # Both nodes of a pair can reach the other's home anchor, so only the one with the lower home probes.
                should_probe = anchors >= code.homes(values)[rows]
                yield pa.record_batch(
                    {"b": values[rows[should_probe]], "anchor": anchors[should_probe]}
                )

    build_df = checkpoint(
        fingerprints.mapInArrow(assign_home_anchors, "a bigint, anchor bigint")
    )
    probe_df = spread(fingerprints, 64 * fingerprints.count()).mapInArrow(
        generate_probes, "b bigint, anchor bigint"
    )
    hot_anchors = checkpoint(
        build_df.groupBy("anchor").count().filter(F.col("count") > max_bucket_size)
    )
    n_hot_anchors = hot_anchors.count()
    if not n_hot_anchors:
        return _join_within_distance(build_df, probe_df, max_distance)

    hot_anchors = hint_hash_join(hot_anchors, 16 * n_hot_anchors)
    unskewed_pairs = _join_within_distance(
        build_df.join(hot_anchors, "anchor", "anti"),
        probe_df.join(hot_anchors, "anchor", "anti"),
        max_distance,
    )
    skewed_nodes = checkpoint(
        probe_df.join(hot_anchors, "anchor", "semi").select("b").distinct()
    )
    # Meet in the middle: two matching fingerprints share a neighbour that each reaches with half of the distance.
    half_distance = max_distance // 2
    join_sides = _explode_hamming_neighbours(
        skewed_nodes.toDF("a"), half_distance
    ), _explode_hamming_neighbours(skewed_nodes, max_distance - half_distance)
    return unskewed_pairs.union(
        _join_within_distance(*join_sides, max_distance).filter("a < b")
    )


def _join_within_distance(
    build_df: DataFrame, probe_df: DataFrame, max_distance: int
) -> DataFrame:
    candidates = probe_df.join(hint_hash_join(build_df), "anchor")
    return candidates.filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_distance}").select(
        "a", "b"
    )


def _explode_hamming_neighbours(fingerprints: DataFrame, radius: int) -> DataFrame:
    (column,) = fingerprints.columns
    flip_masks = ", ".join(
        f"{pattern}L" for pattern in generate_bit_patterns(64, range(radius + 1))
    )
    return fingerprints.selectExpr(
        column, f"explode(array({flip_masks})) AS flips"
    ).selectExpr(column, f"{column} ^ flips AS anchor")


def _hash_shingles(texts: Ragged, shingle_words: int) -> Ragged:
    word_bytes, words = split_words(texts)
    # Concatenate all words in the block, each followed by one space, so that every shingle is a contiguous slice.
    joined = (
        np.insert(word_bytes.values, word_bytes.offsets[1:], ord(" ")).tobytes().lower()
    )
    word_offsets = word_bytes.offsets + np.arange(len(word_bytes.offsets))
    widths = np.minimum(words.lengths, shingle_words)
    counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], counts)
    byte_ranges = zip(
        word_offsets[first_words].data,
        (word_offsets[first_words + np.repeat(widths, counts)] - 1).data,
    )
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (hash_fn(joined[start:stop], _HASH_SEED) for start, stop in byte_ranges),
        "<u8",
        len(first_words),
    )
    return Ragged.from_lengths(hashes, counts)


def _majority_vote_bits(hashes: Ragged) -> pa.Array:
    """Return the bits set in more than half of each row's hashes. Votes are counted from per-byte histograms."""
    bin_offsets = hashes.row_numbers() * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.values.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(votes) > hashes.lengths[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
