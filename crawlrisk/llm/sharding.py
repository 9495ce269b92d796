"""Hilbert curve sharding, which lets a filter on any of several columns skip most files.

Each dimension is quantised by exact rank, so cells are about equally full regardless of the column's type or skew.
Rows are sorted by the Hilbert index of their cell and split into contiguous shards of equal weight. Consecutive cells
on the curve are adjacent, so each shard covers a compact range of every dimension. No Python code runs in tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlrisk.functions.sql import alias_expressions, quoted, struct
from crawlrisk.llm.frames import checkpoint, unique_column_name
from crawlrisk.operators.ranking import (
    number_rows,
    over,
    with_running_sums,
    with_range_ids,
)
from crawlrisk.session import write_parquet

# The sort key (`place`) is the curve index followed by bits of the key's hash, which spread out rows in skewed cells.
_SORT_KEY_BITS = 63
_MAX_INDEX_BITS = 40


@dataclass(frozen=True)
class HilbertOrder:
    """A Hilbert sort order over `dimensions`, each quantised to `2 ** bits` cells, with ties broken by the `key` hash.

    Dimensions may have any sortable scalar type. Nulls sort first.
    """

    dimensions: Sequence[str]
    bits: int = 8
    key: str = "doc_id"

    def __post_init__(self) -> None:
        if not 0 < self.bits * len(self.dimensions) <= _MAX_INDEX_BITS:
            raise ValueError(
                f"bits times dimensions must lie between 1 and {_MAX_INDEX_BITS}"
            )


def stored_size(text: Column) -> Column:
    """Return a document's size in bytes: its UTF-8 text plus 8 bytes for its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 8


def assign_shards(
    df: DataFrame, order: HilbertOrder, n_shards: int, weight: Column
) -> DataFrame:
    """Add each row's `curve_index`, `shard` and `slot` (position in the shard). Both are 0-based, in curve order.

    A row is assigned to the shard containing the midpoint of its weight, so no shard deviates from the mean by more
    than the heaviest row, and with equal weights row counts differ by at most one. Weights that are null or below 1
    count as 1. Duplicate rows each get their own slot. This sorts full rows; `write_shards` is cheaper for text data.
    """
    keyed = checkpoint(_pack_with_sort_keys(df, order, weight))
    assigned = _assign_shard_slots(
        _with_curve_position(keyed, order, _compute_cell_upper_bounds(keyed, order)),
        n_shards,
    )
    return _unpack_rows(assigned, df, "curve_index", "shard", "slot")


def write_shards(
    df: DataFrame,
    path: str,
    order: HilbertOrder,
    n_shards: int,
    weight: Column,
    files_per_shard: int = 1,
    with_index: bool = False,
) -> DataFrame:
    """Write rows in curve order to `<path>/data/shard=N` and return the manifest written to `<path>/manifest`.

    Shard boundaries match `assign_shards`. They are computed on a narrow projection, so full rows are shuffled only
    once, except for rows with the same key and cell that span a boundary. `with_index` also stores `curve_index`. The
    manifest holds each shard's `n_rows` and the `least` and `greatest` value of each dimension.
    """
    keyed = _pack_with_sort_keys(df, order, weight)
    keys_df = checkpoint(keyed.drop("row"))
    upper_bounds = _compute_cell_upper_bounds(keys_df, order)
    n_files = n_shards * files_per_shard
    assigned = _assign_files(
        _with_curve_position(keyed, order, upper_bounds),
        _assign_shard_slots(
            _with_curve_position(keys_df, order, upper_bounds), n_files
        ),
        n_files,
    )
    partitioned = assigned.withColumn(
        "shard", F.expr(f"int((file - 1) DIV {files_per_shard})")
    )
    partitioned = partitioned.repartitionById(
        n_files, F.col("file") - 1
    ).sortWithinPartitions("shard", "place")
    sharded = _unpack_rows(
        partitioned, df, *(["curve_index"] if with_index else []), "shard"
    )
    sharded.write.partitionBy("shard").parquet(f"{path}/data")

    written = df.sparkSession.read.schema(sharded.schema).parquet(f"{path}/data")
    shard_stats = written.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        F.expr(
            struct({name: f"min({quoted(name)})" for name in order.dimensions})
        ).alias("least"),
        F.expr(
            struct({name: f"max({quoted(name)})" for name in order.dimensions})
        ).alias("greatest"),
    )
    manifest = write_parquet(shard_stats, f"{path}/manifest")
    if manifest.isEmpty():
        # Readers need at least one file to infer the schema.
        sharded.drop("shard").limit(0).write.parquet(f"{path}/data/shard=0")
    return manifest


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple]
) -> DataFrame:
    """Read the rows within an inclusive range for each given dimension, pruning shards outside those ranges."""
    manifest, df = spark.read.parquet(f"{path}/manifest"), spark.read.parquet(
        f"{path}/data"
    )
    for name, (low, high) in ranges.items():
        manifest = manifest.filter(
            (F.col("least")[name] <= high) & (F.col("greatest")[name] >= low)
        )
        df = df.filter(F.col(quoted(name)).between(low, high))
    return df.filter(
        F.col("shard").isin([shard for (shard,) in manifest.select("shard").collect()])
    )


def with_slots(shards_df: DataFrame) -> DataFrame:
    """Add `slot`, each row's 0-based position across its shard's files. Expects complete shards from `read_shards`."""
    metadata = shards_df.metadataColumn("_metadata")
    metadata_cols = [metadata[name].alias(name) for name in ("file_name", "row_index")]
    with_metadata = shards_df.select(
        F.struct("*").alias("row"), "shard", *metadata_cols
    )
    # File names start with the task number and end with a per-task file counter. Both can exceed their zero padding.
    running_window = over(
        ["shard"],
        ["int(split(file_name, '-')[1])", "length(file_name)", "file_name"],
        running=True,
    )
    # One row per file.
    file_counts = with_metadata.groupBy("shard", "file_name").agg(
        F.count("*").alias("n")
    )
    file_offsets = F.broadcast(
        file_counts.selectExpr(
            "shard", "file_name", f"sum(n) {running_window} - n AS first"
        )
    )
    slotted = with_metadata.join(file_offsets, ["shard", "file_name"]).withColumn(
        "slot", F.expr("first + row_index")
    )
    return _unpack_rows(slotted, shards_df, "slot")


def with_hilbert_index(df: DataFrame, cell_cols: Sequence[str], bits: int) -> DataFrame:
    """Replace integer coordinates below `2 ** bits` with their `curve_index`, using Skilling's transform (2004)."""
    other_cols = [quoted(name) for name in df.drop(*cell_cols, "curve_index").columns]
    axes = [unique_column_name(df, f"axis_{i}") for i in range(len(cell_cols))]
    # The generator hides constant cells from the optimizer, which would otherwise inline each step below into the next.
    point = struct(
        {
            axis: f"bigint({quoted(cell_col)})"
            for axis, cell_col in zip(axes, cell_cols, strict=True)
        }
    )
    df = df.selectExpr(*other_cols, f"inline(array({point}))")

    # From coarse to fine, undo the reflection or axis swap with which the curve enters each sub-cube.
    first_axis = axes[0]
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = f"({axis} & {1 << level}) != 0"
            swap_mask = f"(({first_axis} ^ {axis}) & {low_mask})"
            step = {name: name for name in axes} | {
                axis: f"{axis} ^ IF({is_bit_set}, 0, {swap_mask})"
            }
            df = df.selectExpr(
                *other_cols,
                *alias_expressions(
                    step
                    | {
                        first_axis: f"{first_axis} ^ IF({is_bit_set}, {low_mask}, {swap_mask})"
                    }
                ),
            )

    # Interleaving the bits gives the Gray code of the index.
    bit_exprs = [
        f"(shiftright({axis}, {level}) & 1)"
        for level in range(bits)
        for axis in reversed(axes)
    ]
    gray_code = " | ".join(
        f"shiftleft({bit_expr}, {position})"
        for position, bit_expr in enumerate(bit_exprs)
    )
    df = df.selectExpr(*other_cols, f"{gray_code} AS curve_index")
    for power in range((len(bit_exprs) - 1).bit_length()):
        df = df.selectExpr(
            *other_cols,
            f"curve_index ^ shiftright(curve_index, {1 << power}) AS curve_index",
        )
    return df


def _pack_with_sort_keys(
    df: DataFrame, order: HilbertOrder, weight: Column
) -> DataFrame:
    value_cols = (
        F.col(quoted(name)).alias(f"value_{i}")
        for i, name in enumerate(order.dimensions)
    )
    weight = F.greatest(weight.cast("bigint"), F.lit(1)).alias("weight")
    return df.select(
        F.struct("*").alias("row"),
        F.xxhash64(quoted(order.key)).alias("tie"),
        weight,
        *value_cols,
    )


def _unpack_rows(keyed: DataFrame, source_df: DataFrame, *extra_cols: str) -> DataFrame:
    return keyed.selectExpr(
        *(f"row.{quoted(name)}" for name in source_df.drop(*extra_cols).columns),
        *extra_cols,
    )


def _compute_cell_upper_bounds(keyed: DataFrame, order: HilbertOrder) -> list[list]:
    """Return the inclusive upper bound of every cell in each dimension, using exact counts over all rows."""
    value_cols = [f"value_{i}" for i in range(len(order.dimensions))]
    n_cells = 1 << order.bits
    per_dimension = keyed.groupingSets(
        [[value_col] for value_col in value_cols], *value_cols
    )
    dimension_expr = " + ".join(
        f"{i} * (1 - grouping({value_col}))" for i, value_col in enumerate(value_cols)
    )
    counts = per_dimension.agg(
        F.expr(f"{dimension_expr} AS dimension"), F.count("*").alias("n")
    )
    ranked = with_running_sums(
        checkpoint(with_range_ids(counts, ["dimension"], value_cols)),
        ["dimension"],
        value_cols,
        {"upto": "n"},
    )
    # A value is the upper bound of every cell that ends within its rank range.
    range_exprs = {
        "start": f"(upto - n) * {n_cells} DIV upto_total",
        "stop": f"upto * {n_cells} DIV upto_total",
    }
    cell_ranges = ranked.selectExpr(
        "dimension", *value_cols, *alias_expressions(range_exprs)
    )
    upper_bounds = [[] for _ in value_cols]
    for row in sorted(
        cell_ranges.filter("start < stop").collect(), key=lambda row: row.start
    ):
        upper_bounds[row.dimension] += [row[value_cols[row.dimension]]] * (
            row.stop - row.start
        )
    return upper_bounds


def _with_curve_position(
    keyed: DataFrame, order: HilbertOrder, upper_bounds: list[list]
) -> DataFrame:
    """Replace the dimension values with `curve_index` and the sort key `place`."""
    cell_cols = [f"cell_{i}" for i in range(len(upper_bounds))]
    for i, cell_col in enumerate(cell_cols):
        value_col = f"value_{i}"
        non_null_bounds = [bound for bound in upper_bounds[i] if bound is not None]
        bounds_array = F.lit(non_null_bounds).cast(
            f"array<{keyed.schema[value_col].dataType.simpleString()}>"
        )
        bucketed = _with_search_sorted(
            keyed, value_col, bounds_array, len(non_null_bounds), cell_col
        )
        # Cells with a null upper bound come first.
        keyed = bucketed.withColumn(
            cell_col,
            F.expr(f"nvl2({value_col}, {cell_col} + {upper_bounds[i].count(None)}, 0)"),
        ).drop(value_col)
    hash_bits = _SORT_KEY_BITS - order.bits * len(cell_cols)
    sort_key = F.expr(
        f"shiftleft(curve_index, {hash_bits}) | shiftrightunsigned(tie, {64 - hash_bits})"
    )
    return (
        with_hilbert_index(keyed, cell_cols, order.bits)
        .withColumn("place", sort_key)
        .drop("tie")
    )


def _with_search_sorted(
    df: DataFrame, value_col: str, sorted_array: Column, length: int, output_col: str
) -> DataFrame:
    """Add the number of elements in a constant sorted array that are less than `value_col`, using binary search."""
    df = df.withColumn(output_col, F.lit(0))
    for power in reversed(range(length.bit_length())):
        candidate = F.col(output_col) + (1 << power)
        is_below = F.get(sorted_array, candidate - 1) < F.col(value_col)
        df = df.withColumn(
            output_col, F.when(is_below, candidate).otherwise(F.col(output_col))
        )
    return df


def _assign_shard_slots(df: DataFrame, n_shards: int) -> DataFrame:
    """Add `shard` and `slot`, using running sums computed per range partition of the sorted rows."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_cols = ["place", "weight"]
    cumulative = with_running_sums(
        checkpoint(with_range_ids(df, [], sort_cols)),
        [],
        sort_cols,
        {"upto": "weight", "position": "1"},
    )
    shard_expr = f"int(CAST(2 * upto - weight AS decimal(20)) * {n_shards} DIV (2 * upto_total)) AS shard"
    sharded = checkpoint(cumulative.selectExpr(*df.columns, "position", shard_expr))
    # One row per shard, so it is small enough to broadcast.
    shard_offsets = F.broadcast(
        sharded.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return sharded.join(shard_offsets, "shard").withColumn(
        "slot", F.expr("position - first")
    )


def _assign_files(df: DataFrame, assignments: DataFrame, n_files: int) -> DataFrame:
    """Add a 1-based `file` number to full rows, using the `assignments` computed on their narrow projection."""
    bound_aggs = [
        F.min("place").alias("start"),
        F.max("place").alias("place"),
        F.max("position").alias("position"),
    ]
    file_bounds = sorted(assignments.groupBy("shard").agg(*bound_aggs).collect())

    def assign_file_by(input_df: DataFrame, column: str) -> DataFrame:
        max_by_file = {file.shard: file[column] for file in file_bounds}
        boundaries = [-1]
        for file in range(n_files - 1):
            boundaries.append(max_by_file.get(file, boundaries[-1]))
        return _with_search_sorted(
            input_df,
            column,
            F.expr(f"array({', '.join(f'{bound}L' for bound in boundaries)})"),
            n_files,
            "file",
        )

    split_keys = {
        file.place
        for file, next_file in pairwise(file_bounds)
        if file.place == next_file.start
    }
    if not split_keys:
        return assign_file_by(df, "place")
    # When rows with the same sort key span a file boundary, only their positions distinguish them.
    is_split = F.col("place").isin(split_keys)
    key_offsets = F.broadcast(
        assignments.filter(is_split)
        .groupBy("place")
        .agg(F.min("position").alias("first"))
    )
    # The generator stops the optimizer from inlining every step of the Hilbert transform into the filters.
    flagged = df.withColumn("is_divided", F.explode(F.array(is_split)))
    tied_df = number_rows(
        flagged.filter("is_divided"), ["place"], ["weight"], "copy"
    ).join(key_offsets, "place")
    tied_df = assign_file_by(
        tied_df.withColumn("position", F.expr("first + copy - 1")), "position"
    )
    return assign_file_by(flagged.filter("NOT is_divided"), "place").unionByName(
        tied_df.drop("first", "copy", "position")
    )
