"""Deterministic samples, splits, folds and class weights.

Spark's `rand(seed)` depends on partitioning. Instead, rows are ordered pseudo-randomly by the MD5 digest of the
seed, a per-operation salt and the row's IDs, so results are stable under reordering, repartitioning and task
retries. The ID columns must form a unique key.

Exact proportions require only the few digests at the split boundaries. `DigestRankIndex` finds them in two passes
over a narrow projection. Assigning rows is then a simple projection, so the full table is never shuffled.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import let, literal, literals, quoted
from crawlrisk.operators.ranking import (
    RANGE_COLUMN,
    number_ranged_rows,
    over,
    with_digest_range_ids,
)

SEED = 42
SAMPLE_SIZE = 10_000
N_FOLDS = 5
SPLITS = ("train", "validation", "holdout")
# Number of digest prefix buckets in the histogram that `DigestRankIndex` collects for each group.
_N_HISTOGRAM_BUCKETS = 4096

ClassSizes = Mapping[int, int]


def filter_labelled(rows: DataFrame) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return rows.filter("label IN (0, 1)")


def filter_class(rows: DataFrame, label: int) -> DataFrame:
    """Return the rows with the given label."""
    return rows.filter(F.col("label") == label)


def count_by_class(rows: DataFrame) -> dict[int, int]:
    """Count the rows labelled 0 and 1, omitting absent classes."""
    return dict(filter_labelled(rows).groupBy("label").count().collect())


def order_key_expr(id_cols: Sequence[str], salt: str, seed: int = SEED) -> str:
    """Build the SQL for a salted sort key, e.g. md5('42:split:7'). Null IDs are treated as empty strings."""
    id_exprs = ", ".join(f"coalesce(string({quoted(name)}), '')" for name in id_cols)
    return f"md5(concat_ws(':', {literal(f'{seed}:{salt}')}, {id_exprs}))"


class DigestRankIndex:
    """Looks up the digest at any rank within a small number of integer-keyed groups, without sorting the table.

    Stores one count per group and digest prefix, so its size is independent of the row count.
    """

    def __init__(self, rows: DataFrame, group_col: str, key: str) -> None:
        self.key = key
        keys_df = rows.selectExpr(f"int({group_col}) AS _group", f"{key} AS _key")
        self._keys = with_digest_range_ids(keys_df, "_key", _N_HISTOGRAM_BUCKETS)
        counts: dict[int, dict[str, int]] = defaultdict(dict)
        histogram = self._keys.groupBy("_group", RANGE_COLUMN).count().toArrow()
        for group, prefix, count in sorted(
            zip(*histogram.to_pydict().values(), strict=True)
        ):
            counts[group][prefix] = count
        self._prefixes = {
            group: list(prefix_counts) for group, prefix_counts in counts.items()
        }
        self._rows_before = {
            group: [0, *accumulate(prefix_counts.values())]
            for group, prefix_counts in counts.items()
        }
        self.sizes = {
            group: offsets[-1] for group, offsets in self._rows_before.items()
        }

    def keys_at(self, ranks: Iterable[tuple[int, int]]) -> dict[tuple[int, int], str]:
        """Map each (group, n) to an inclusive upper bound that selects exactly n of the group's digests."""
        bounds, lookups = {}, {}
        for group, rank in ranks:
            if 0 < rank < self.sizes.get(group, 0):
                bucket = bisect_left(self._rows_before[group], rank) - 1
                lookups[
                    group,
                    self._prefixes[group][bucket],
                    rank - self._rows_before[group][bucket],
                ] = (group, rank)
            else:
                bounds[group, rank] = "" if rank <= 0 else "g"
        if lookups:
            boundary_keys_df = (
                self._keys.filter(
                    f"(_group, {RANGE_COLUMN}) IN ({', '.join(repr(lookup[:2]) for lookup in lookups)})"
                )
                .selectExpr(
                    "_group",
                    RANGE_COLUMN,
                    f"row_number() {over(['_group', RANGE_COLUMN], ['_key'])} AS _place",
                    "_key",
                )
                .filter(
                    f"(_group, {RANGE_COLUMN}, _place) IN ({', '.join(map(repr, lookups))})"
                )
            )
            bounds.update(
                {lookups[row[:3]]: row[3] for row in boundary_keys_df.collect()}
            )
        return bounds


def class_quota(
    class_sizes: ClassSizes, sample_size: int = SAMPLE_SIZE
) -> dict[int, int]:
    """Return the sample size per class: the proportional share rounded down for class 1, the remainder for class 0."""
    n_rows = sum(class_sizes.values())
    if n_rows <= sample_size:
        return dict(class_sizes)
    n_positives = int(class_sizes.get(1, 0) / n_rows * sample_size)
    return {
        label: n_positives if label == 1 else sample_size - n_positives
        for label in class_sizes
    }


def draw_sample(
    rows: DataFrame,
    id_cols: Sequence[str],
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Sample labelled rows without replacement, taking exactly the quota for each class."""
    rows = filter_labelled(rows)
    rank_index = DigestRankIndex(rows, "label", order_key_expr(id_cols, "sample", seed))
    quota = class_quota(rank_index.sizes, sample_size)
    if quota == rank_index.sizes:
        return rows
    upper_bounds = [
        literal(key)
        for _, key in sorted(
            rank_index.keys_at((c, quota.get(c, 0)) for c in (0, 1)).items()
        )
    ]
    return rows.filter(
        f"{rank_index.key} <= IF(label = 0, {upper_bounds[0]}, {upper_bounds[1]})"
    )


def union_samples(*samples: DataFrame) -> DataFrame:
    """Union samples by column name, keeping duplicates."""
    return reduce(lambda rows, other: rows.unionByName(other), samples)


def shuffle_rows(
    rows: DataFrame, id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add `position`, each row's 1-based index in a seeded permutation."""
    keyed_df = with_digest_range_ids(
        rows.withColumn("_key", F.expr(order_key_expr(id_cols, "shuffle", seed))),
        "_key",
    )
    return number_ranged_rows(keyed_df, [], ["_key"], "position").drop("_key")


def stratified_sample(
    rows: DataFrame,
    id_cols: Sequence[str],
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return a sample with exact class proportions and a `position` column that shuffles the classes together."""
    return shuffle_rows(draw_sample(rows, id_cols, sample_size, seed), id_cols, seed)


def compute_split_sizes(class_sizes: ClassSizes) -> dict[int, tuple[int, int, int]]:
    """Return the (train, validation, holdout) row counts for each class.

    Holdout takes 20% of all rows and validation takes 25% of the remainder, both rounded up.
    """
    train_val_sizes = _apportion(sum(class_sizes.values()) * 4 // 5, class_sizes)
    train_sizes = _apportion(sum(train_val_sizes.values()) * 3 // 4, train_val_sizes)
    return {
        label: (
            train_sizes[label],
            train_val_sizes[label] - train_sizes[label],
            size - train_val_sizes[label],
        )
        for label, size in class_sizes.items()
    }


def stratified_split(
    rows: DataFrame, id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with a `split` column: 60% train, 20% validation and 20% holdout per class."""
    rows = filter_labelled(rows)
    rank_index = DigestRankIndex(rows, "label", order_key_expr(id_cols, "split", seed))
    return _assign_by_rank(
        rows, rank_index, compute_split_sizes(rank_index.sizes), "split", SPLITS
    )


def stable_split(
    rows: DataFrame, id_cols: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Like `stratified_split`, but with approximate proportions, so a row keeps its split as the table grows."""
    hash_bucket = f"bigint(conv(substring({order_key_expr(id_cols, 'split', seed)}, 1, 12), 16, 10)) * 5 DIV {16**12}"
    split_expr = f"CASE {hash_bucket} WHEN 3 THEN 'validation' WHEN 4 THEN 'holdout' ELSE 'train' END"
    return filter_labelled(rows).withColumn("split", F.expr(split_expr))


def stratified_folds(
    rows: DataFrame, id_cols: Sequence[str], n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a 1-based `fold` by dividing each class into contiguous segments in split key order.

    If a class does not divide evenly, the first folds get one extra row each.
    """
    rows = filter_labelled(rows)
    rank_index = DigestRankIndex(rows, "label", order_key_expr(id_cols, "split", seed))
    fold_sizes = {
        label: [size // n_folds + (fold < size % n_folds) for fold in range(n_folds)]
        for label, size in rank_index.sizes.items()
    }
    return _assign_by_rank(rows, rank_index, fold_sizes, "fold", range(1, n_folds + 1))


def balanced_weights(
    rows: DataFrame, class_sizes: ClassSizes | None = None
) -> DataFrame:
    """Return the labelled rows with a `weight` column that balances the classes and sums to the row count."""
    class_sizes = count_by_class(rows) if class_sizes is None else class_sizes
    mean_class_size = sum(class_sizes.values()) / max(len(class_sizes), 1)
    weights = [literal(mean_class_size / class_sizes.get(label, 1)) for label in (0, 1)]
    return filter_labelled(rows).withColumn(
        "weight", F.expr(f"IF(label = 0, {weights[0]}, {weights[1]})")
    )


def _apportion(total: int, class_sizes: ClassSizes) -> dict[int, int]:
    """Allocate `total` proportionally using the largest remainder method. Ties resolve to the lower label."""
    denominator = max(sum(class_sizes.values()), 1)
    allocations = {
        label: total * size // denominator for label, size in class_sizes.items()
    }
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(total * class_sizes[label] % denominator), label),
    )
    for label in labels_by_remainder[: total - sum(allocations.values())]:
        allocations[label] += 1
    return allocations


def _assign_by_rank(
    rows: DataFrame,
    rank_index: DigestRankIndex,
    segment_sizes: Mapping[int, Sequence[int]],
    output_col: str,
    segment_names: Sequence[str | int],
) -> DataFrame:
    """Split each class, in key order, into segments of the given sizes, and add the segment name as `output_col`."""
    segment_ends = [
        (label, segment, end)
        for label, sizes in segment_sizes.items()
        for segment, end in enumerate(accumulate(sizes))
    ]
    bounds = rank_index.keys_at((label, end) for label, _, end in segment_ends)
    when_clauses = " ".join(
        f"WHEN label = {label} AND _key <= '{bounds[label, end]}' THEN {segment}"
        for label, segment, end in segment_ends
    )
    segment = (
        let("_key", rank_index.key, f"CASE {when_clauses} END")
        if when_clauses
        else "NULL"
    )
    return rows.withColumn(
        output_col, F.expr(f"get(array({literals(segment_names)}), {segment})")
    )
