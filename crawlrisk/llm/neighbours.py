"""Approximate nearest neighbour search by inner product, using a k-means tree calibrated to a target recall.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. A brute-force scan computes exact results
for a sample of queries, and the number of leaves probed per query is increased until the target recall is reached.
Each query is then routed to its leaves. Rows and queries are cogrouped in tiles of bounded size, regardless of skew.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.llm.blocks import to_struct_array, rebatch_by_size
from crawlrisk.llm.frames import checkpoint
from crawlrisk.llm.kmeans_tree import KMeansTree
from crawlrisk.llm.ragged import Ragged, find_run_starts
from crawlrisk.session import create_local_table, spread

# Number of queries scored against a tile's rows in one score matrix.
_QUERY_BATCH_SIZE = 256
_CANDIDATES_SCHEMA = (
    "query_id bigint, found array<struct<vec_id:bigint,score:double,leaf:int>>"
)


@dataclass(frozen=True)
class SearchSettings:
    """Tree parameters, target recall, and limits that bound per-process memory."""

    # Maximum number of vectors used to fit the tree. They are collected to the driver and bound the tree's size.
    sample_size: int = 65_536
    branching: int = 16
    leaf_size: int = 32
    # Target mean recall, and the maximum number of queries used to calibrate it.
    recall: float = 0.95
    calibration_queries: int = 256
    # Approximate limit on the number of rows, and on the number of queries, per tile.
    tile_size: int = 8192
    seed: int = 42


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and its checkpointed `rows`, with columns `vector`, `vec_id` and `leaf`."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray
    n_dimensions: int
    settings: SearchSettings


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return up to `k` approximate neighbours per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. The score is the double-precision inner product, ties are
    broken by the smaller ID, and a query never matches its own ID. Rows are ignored if the ID is null, or if the
    vector is null, all zeros, or has a null or non-finite component. Shorter vectors are zero-padded. Rows with
    duplicate IDs remain separate candidates, but queries are deduplicated by ID, keeping the greatest vector.
    """
    index = build_index(vectors, settings)
    if index is None:
        return create_local_table(
            vectors.sparkSession,
            [],
            "query_id bigint, rank int, vec_id bigint, score double",
        )
    queries = checkpoint(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("embedding"))
    )
    return search(index, queries, k, calibrate_n_probes(index, queries, k))


def build_index(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> VectorIndex | None:
    """Fit the tree and assign each valid vector to a leaf. Return None if there are no valid vectors."""
    valid_df = _filter_valid_vectors(vectors)
    n_rows, n_dimensions = valid_df.selectExpr("count(*)", "max(size(vector))").first()
    if not n_rows:
        return None
    sample = _to_matrix(
        _sample_by_hash(valid_df, n_rows, settings.sample_size, settings.seed)[
            "vector"
        ],
        n_dimensions,
    )
    tree = KMeansTree(sample, settings.branching, settings.leaf_size, settings.seed)

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield batch.append_column(
                "leaf",
                pa.array(tree.leaves_of(_to_matrix(batch["vector"], n_dimensions))),
            )

    rows = checkpoint(
        valid_df.mapInArrow(assign_leaves, valid_df.withColumn("leaf", F.lit(0)).schema)
    )
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    for leaf, size in rows.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = size
    return VectorIndex(tree, rows, leaf_sizes, n_dimensions, settings)


def calibrate_n_probes(index: VectorIndex, queries: DataFrame, k: int) -> int:
    """Return how many leaves to probe for recall on sampled queries to be one standard error above the target."""
    settings = index.settings
    n_dimensions = index.n_dimensions
    valid_df = _filter_valid_vectors(queries)
    sample = _sample_by_hash(
        valid_df, valid_df.count(), settings.calibration_queries, settings.seed + 1
    )
    query_ids = sample["vec_id"].to_numpy()
    query_vectors = _to_matrix(sample["vector"], n_dimensions)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            vectors = _to_matrix(batch["vector"], n_dimensions)
            yield _select_batch_top_k(
                query_ids, query_vectors, batch, vectors, query_vectors @ vectors.T, k
            )

    ground_truth = _merge_top_k(
        index.rows.mapInArrow(search_brute_force, _CANDIDATES_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    # For each sampled query, the 0-based position of each true neighbour's leaf in the probe order.
    leaf_ranks = [
        np.argsort(list(index.tree.best_bins(vector)))[true_leaves[query_id]]
        for query_id, vector in zip(query_ids.tolist(), query_vectors, strict=True)
        if query_id in true_leaves
    ]
    n_probes = 1
    while leaf_ranks and n_probes < index.tree.n_leaves:
        recalls = np.array([np.mean(ranks < n_probes) for ranks in leaf_ranks])
        if recalls.mean() - recalls.std() / math.sqrt(len(recalls)) >= settings.recall:
            break
        n_probes = math.ceil(1.05 * n_probes)
    return n_probes


def search(index: VectorIndex, queries: DataFrame, k: int, n_probes: int) -> DataFrame:
    """Return the top `k` rows from each query's first `n_probes` leaves, probing more if needed to find `k`."""
    spark = queries.sparkSession
    n_dimensions = index.n_dimensions
    tile_size = index.settings.tile_size
    # Group adjacent small leaves so a query is shuffled once per group, leaving enough tiles to use every core.
    rows_per_tile = min(
        tile_size,
        math.ceil(index.leaf_sizes.sum() / (2 * spark.sparkContext.defaultParallelism)),
    )
    leaf_to_group = (np.cumsum(index.leaf_sizes) - index.leaf_sizes) // rows_per_tile
    probes = checkpoint(
        _assign_probes(
            index, _filter_valid_vectors(queries), k, n_probes, leaf_to_group
        )
    )

    # Salt skewed groups: split their rows and queries into slices, and pair every row slice with every query slice.
    query_counts = Counter(dict(probes.groupBy("group").count().collect()))
    row_counts = np.bincount(leaf_to_group, index.leaf_sizes)
    slice_counts = [
        (
            leaf,
            group,
            max(round(row_counts[group] / rows_per_tile), 1),
            math.ceil(query_counts[group] / tile_size),
        )
        for leaf, group in enumerate(leaf_to_group.tolist())
        if query_counts[group]
    ]
    leaf_lookup = create_local_table(
        spark, slice_counts, "leaf int, group bigint, row_slices int, query_slices int"
    )
    salted_rows = index.rows.join(F.broadcast(leaf_lookup), "leaf").selectExpr(
        *index.rows.columns,
        "group",
        "int(pmod(xxhash64(vec_id), row_slices)) AS row_slice",
        "explode(sequence(0, query_slices - 1)) AS query_slice",
    )
    salted_probes = probes.join(
        F.broadcast(leaf_lookup.drop("group")), F.expr("leaves[0] = leaf")
    ).selectExpr(
        *probes.columns,
        "explode(sequence(0, row_slices - 1)) AS row_slice",
        "int(pmod(xxhash64(vec_id), query_slices)) AS query_slice",
    )

    def search_tile(tile_rows: pa.Table, tile_probes: pa.Table) -> pa.Table:
        return _search_tile(tile_rows, tile_probes, n_dimensions, k)

    keys = ["group", "row_slice", "query_slice"]
    hits = (
        salted_rows.groupBy(*keys)
        .cogroup(salted_probes.groupBy(*keys))
        .applyInArrow(search_tile, _CANDIDATES_SCHEMA)
    )
    return _merge_top_k(hits, k).select("query_id", "rank", "vec_id", "score")


def _assign_probes(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    leaf_to_group: np.ndarray,
) -> DataFrame:
    """Return one row per query and probed `group`, with the `leaves` to probe in that group."""
    tree = index.tree
    leaf_sizes = index.leaf_sizes.tolist()
    n_dimensions = index.n_dimensions

    def select_leaves(query: np.ndarray) -> list[int]:
        leaves, n_rows = [], 0
        for rank, leaf in enumerate(tree.best_bins(query), 1):
            if leaf_sizes[leaf]:
                leaves.append(leaf)
                n_rows += leaf_sizes[leaf]
            if rank >= n_probes and n_rows > k:
                break
        return sorted(leaves)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _QUERY_BATCH_SIZE * n_dimensions):
            leaves = Ragged.from_lists(
                [
                    select_leaves(query)
                    for query in _to_matrix(batch["vector"], n_dimensions)
                ]
            )
            groups = leaf_to_group[leaves.values]
            run_starts = np.union1d(find_run_starts(groups), leaves.offsets[:-1])
            probes = batch.take(leaves.rows_at(run_starts)).append_column(
                "group", pa.array(groups[run_starts])
            )
            yield probes.append_column(
                "leaves",
                Ragged(leaves.values, np.append(run_starts, len(groups))).to_lists(),
            )

    schema = queries.selectExpr(
        "*", "0L AS group", "CAST(NULL AS array<int>) AS leaves"
    ).schema
    # Size partitions by the total probe count, which drives the cost more than the input size does.
    return spread(queries, queries.count() * n_probes).mapInArrow(route_queries, schema)


def _search_tile(
    rows: pa.Table, probes: pa.Table, n_dimensions: int, k: int
) -> pa.Table:
    rows = rows.sort_by("leaf")
    vectors = _to_matrix(rows["vector"], n_dimensions)
    leaves = rows["leaf"].to_numpy()
    leaf_offsets = [*find_run_starts(leaves).tolist(), len(leaves)]
    results = []
    for offset in range(0, max(len(probes), 1), _QUERY_BATCH_SIZE):
        batch = probes.slice(offset, _QUERY_BATCH_SIZE)
        queries = _to_matrix(batch["vector"], n_dimensions)
        probed_leaves = Ragged.from_arrow(batch["leaves"])
        query_idx = probed_leaves.row_numbers()
        scores = np.full((len(queries), len(vectors)), -np.inf)
        for start, stop in zip(leaf_offsets, leaf_offsets[1:]):
            leaf_query_idx = query_idx[probed_leaves.values == leaves[start]]
            scores[leaf_query_idx, start:stop] = (
                queries[leaf_query_idx] @ vectors[start:stop].T
            )
        results.append(
            _select_batch_top_k(
                batch["vec_id"].to_numpy(), queries, rows, vectors, scores, k
            )
        )
    return pa.Table.from_batches(results)


def _select_batch_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    rows: pa.Table | pa.RecordBatch,
    vectors: np.ndarray,
    scores: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the top `k` rows for each query, among the rows scored for it.

    Rounding error in a matrix product varies by position, which would break ties between equal vectors arbitrarily.
    All rows within rounding tolerance of the top `k` are therefore rescored one component at a time.
    """
    vec_ids = rows["vec_id"].to_numpy()
    scores[query_ids[:, None] == vec_ids] = -np.inf
    kth_score = (
        np.partition(scores, -k, axis=1)[:, -k]
        if len(vectors) > k
        else np.full(len(queries), -np.inf)
    )
    tolerance = (
        4
        * vectors.shape[1]
        * np.finfo(float).eps
        * (abs(queries) @ abs(vectors).max(axis=0, initial=0))
    )
    query_idx, row_idx = np.nonzero(
        scores >= np.fmax(kth_score - tolerance, np.finfo(float).min)[:, None]
    )
    rescored = np.zeros(len(row_idx))
    for query_components, row_components in zip(
        queries.T.copy(), vectors.T.copy(), strict=True
    ):
        rescored += query_components[query_idx] * row_components[row_idx]

    counts = np.bincount(query_idx, minlength=len(queries))
    order = np.lexsort((vec_ids[row_idx], -rescored, query_idx))
    top_k = Ragged.from_ranges(order, np.cumsum(counts) - counts, np.minimum(counts, k))
    row_idx = row_idx[top_k.values]
    hits = to_struct_array(
        {
            "vec_id": vec_ids[row_idx],
            "score": rescored[top_k.values],
            "leaf": rows["leaf"].to_numpy()[row_idx],
        }
    )
    return pa.record_batch(
        {"query_id": query_ids, "found": pa.ListArray.from_arrays(top_k.offsets, hits)}
    )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.expr(
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    return (
        hits.selectExpr("query_id", "inline(found)")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND exists(embedding, x -> x != 0) AND {is_finite}"
    )
    return valid_df.selectExpr("embedding AS vector", "bigint(vec_id) AS vec_id")


def _sample_by_hash(df: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Collect the `size` rows with the smallest ID hashes, prefiltering on the hash to avoid sorting most rows."""
    unit_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "vec_id"), 11) / 2.0**53
    min_hash = df.agg(F.min(unit_hash)).first()[0] if n_rows > 2 * size else 1.0
    return (
        df.filter(unit_hash <= min_hash + 2 * size / max(n_rows, 1))
        .orderBy(unit_hash)
        .limit(size)
        .toArrow()
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Return a float64 matrix, zero-padded or truncated to `n_dimensions`. Truncated values would only multiply 0."""
    components = Ragged.from_arrow(vectors)
    if (components.lengths == n_dimensions).all():
        return components.values.reshape(-1, n_dimensions).astype(np.float64)
    lengths = np.minimum(components.lengths, n_dimensions)
    truncated = Ragged.from_ranges(components.values, components.offsets[:-1], lengths)
    matrix = np.zeros((len(components), n_dimensions))
    matrix[np.arange(n_dimensions) < lengths[:, None]] = truncated.values
    return matrix
