"""Exact ranks and running sums over groups that are too large for one task.

A standard window shuffles an entire group to one task, and a binary label yields only two groups. To avoid this
skew, each group is split into contiguous ranges of its sort order. Window functions run within each range, and a
small summary table with one row per range supplies the offsets from the preceding ranges.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import quoted
from crawlrisk.session import materialize

# Column holding each row's range ID, which is non-decreasing in the group's sort order.
RANGE_COLUMN = "_range"
# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets many ranges.
_ROWS_PER_RANGE = 1 << 14
_RANGES_PER_PARTITION = 16


def with_range_ids(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `RANGE_COLUMN` for an arbitrary sort order, using a distributed sort.

    Range boundaries are non-deterministic, so `materialize` the result before reading it more than once.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return sorted_df.withColumn(
        RANGE_COLUMN, F.expr(f"monotonically_increasing_id() DIV {_ROWS_PER_RANGE}")
    )


def with_digest_range_ids(
    df: DataFrame, digest_col: str, n_ranges: int | None = None
) -> DataFrame:
    """Add `RANGE_COLUMN` from a hex digest's prefix. Digests are uniformly distributed, so no data scan is needed.

    Uses at least `n_ranges` ranges. The default is enough to balance the load across all shuffle partitions.
    """
    n_ranges = n_ranges or _RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.withColumn(
        RANGE_COLUMN, F.substring(digest_col, 1, math.ceil(math.log2(n_ranges) / 4))
    )


def over(
    partition_cols: Sequence[str], order_cols: Sequence[str] = (), running: bool = False
) -> str:
    """Build a SQL OVER clause. If `running` is true, the window frame ends at the current row."""
    clauses = [
        f"PARTITION BY {', '.join(partition_cols)}" if partition_cols else "",
        f"ORDER BY {', '.join(order_cols)}" if order_cols else "",
    ]
    return f"OVER ({' '.join(clauses)} {'ROWS UNBOUNDED PRECEDING' if running else ''})"


def with_running_sums(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, str],
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and lead values per group, in ascending `order_cols` order. Requires `RANGE_COLUMN`.

    Each name and expression in `sums` adds `name`, the running sum including the current row, and `name_total`,
    the group total. Each entry in `following` adds `name`, the expression's value on the next row.
    """
    following = following or {}
    # Use a struct as the join key: unlike separate columns, equal structs match even if a group value is null.
    keyed_df = ranged_df.withColumn("_cell", F.struct(*group_cols, RANGE_COLUMN))
    summary_df = keyed_df.groupBy("_cell").agg(
        *(F.expr(f"sum({expr}) AS _sum_{name}") for name, expr in sums.items()),
        *(
            F.expr(f"min_by({expr}, struct({', '.join(order_cols)})) AS _first_{name}")
            for name, expr in following.items()
        ),
    )
    group_fields = [f"_cell.{name}" for name in group_cols]
    range_fields = [f"_cell.{RANGE_COLUMN}"]
    offsets_df = summary_df.selectExpr(
        "_cell",
        *(
            f"sum(_sum_{name}) {over(group_fields, range_fields, running=True)} - _sum_{name} AS _before_{name}"
            for name in sums
        ),
        *(f"sum(_sum_{name}) {over(group_fields)} AS {name}_total" for name in sums),
        *(
            f"lead(_first_{name}) {over(group_fields, range_fields)} AS _after_{name}"
            for name in following
        ),
    )
    running_window = over(["_cell"], order_cols, running=True)
    lead_window = over(["_cell"], order_cols)
    return keyed_df.join(offsets_df, "_cell", "left").selectExpr(
        *map(quoted, ranged_df.columns),
        *(
            f"_before_{name} + sum({expr}) {running_window} AS {name}"
            for name, expr in sums.items()
        ),
        *(f"{name}_total" for name in sums),
        *(
            f"coalesce(lead({expr}) {lead_window}, _after_{name}) AS {name}"
            for name, expr in following.items()
        ),
    )


def number_ranged_rows(
    ranged_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers per group, in ascending `order_cols` order, and drop `RANGE_COLUMN`."""
    return with_running_sums(ranged_df, group_cols, order_cols, {output_col: "1"}).drop(
        RANGE_COLUMN, f"{output_col}_total"
    )


def number_rows(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute `row_number` for groups of any size."""
    return number_ranged_rows(
        materialize(with_range_ids(df, group_cols, order_cols)),
        group_cols,
        order_cols,
        output_col,
    )


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Assign a new ID to every row without one. IDs depend on row content, not on input order."""
    if id_col not in df.columns:
        return _with_new_ids(df, id_col, after=0)
    max_id, n_missing = df.selectExpr(
        f"max({id_col})", f"count_if({id_col} IS NULL)"
    ).collect()[0]
    if not n_missing:
        return df
    new_ids_df = _with_new_ids(
        df.filter(f"{id_col} IS NULL").drop(id_col), id_col, after=max_id or 0
    )
    return df.filter(f"{id_col} IS NOT NULL").unionByName(new_ids_df)


def _with_new_ids(df: DataFrame, id_col: str, after: int) -> DataFrame:
    # Duplicate rows are interchangeable, so an arbitrary tiebreaker is safe.
    keyed_df = df.selectExpr(
        "*",
        "md5(to_json(struct(*))) AS _content",
        "monotonically_increasing_id() AS _copy",
    )
    ranked_df = number_rows(materialize(keyed_df), [], ["_content", "_copy"], id_col)
    return materialize(
        ranked_df.withColumn(id_col, F.col(id_col) + after).drop("_content", "_copy")
    )
