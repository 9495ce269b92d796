"""Mix data sources to target weights using hash-based threshold sampling.

Each source reaches its target size through full passes plus a final partial pass, which samples the documents whose
hash is below a threshold. The threshold is found from a histogram of sizes by source and hash bucket: only the bucket
where the budget runs out is subdivided, until it holds a single hash. This avoids sorting the documents, and the mix
is applied as a filter.

All budgets use the same hash, so each mix is a superset of every smaller mix with the same weights.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions.sql import literal, quoted
from crawlrisk.llm.frames import hint_hash_join, checkpoint
from crawlrisk.operators.ranking import number_rows, over

_HASH_BITS = 60
_BUCKET_BITS = 12
# Estimated broadcast size of one row of a per-source table, excluding the source name.
_ROW_BYTES = 128


@dataclass(frozen=True)
class DataMix:
    """A sampling plan. `sources` holds each `source` with its `source_size`, `target`, `passes` and `threshold`."""

    sources: DataFrame
    n_bytes: int
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add to each document its source's `source_size` and `target`, and its number of `copies` in the mix."""
        new_cols = ["source_size", "target", "copies"]
        return self._judged(docs).selectExpr(
            *(f"row.{quoted(c)}" for c in docs.drop(*new_cols).columns), *new_cols
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each document unchanged and repeated `copies` times."""
        return (
            self._judged(docs)
            .selectExpr("row", "explode(array_repeat(0, copies))")
            .select("row.*")
        )

    def _judged(self, docs: DataFrame) -> DataFrame:
        hashed_df = docs.select(
            F.struct("*").alias("row"), "source", _document_hash(self.seed)
        )
        copies = F.expr("coalesce(int(passes) + int(hash < threshold), 0)")
        return _join_on_source(
            hashed_df, hint_hash_join(self.sources, self.n_bytes), "left"
        ).withColumn("copies", copies)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weight_cycle`, in code point order with nulls last."""
    sources_df = docs.selectExpr("source", "source IS NULL AS is_null").distinct()
    weights_sql = (
        f"array({', '.join(literal(float(weight)) for weight in weight_cycle)})"
    )
    numbered_df = number_rows(sources_df, [], ["is_null", "source"], "position")
    return numbered_df.selectExpr(
        "source", f"{weights_sql}[(position - 1) % {len(weight_cycle)}] AS weight"
    )


def plan_mixes(
    docs: DataFrame,
    size: Column,
    weights: DataFrame,
    shares: Sequence[float],
    max_passes: int = 2,
    seed: int = 42,
) -> list[DataMix]:
    """Plan one mix per value in `shares`, each a budget given as a multiple of the total `size` (e.g. token count).

    `weights` has one row per `source` with its `weight`. The budget is allocated by weight, but each source is capped
    at `max_passes` passes and any shortfall is redistributed among the others. Each source's sampled size is within
    half a document of its rounded target.

    A null source is treated like any other. Sources without a positive weight or total size are excluded. A null size
    counts as 0. Rows with the same id, or a null id, have the same hash and are included or excluded together.
    """
    size = F.greatest(size.cast("bigint"), F.lit(0)).alias("size")
    sizes_df = checkpoint(docs.select("source", _document_hash(seed), size))
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted_df = _join_on_source(
        totals_df, hint_hash_join(weights.select("source", "weight")), "left"
    )
    sources_df = checkpoint(
        weighted_df.withColumn("weight", F.expr("greatest(double(weight), 0D)"))
    )
    n_bytes = (
        sources_df.selectExpr(
            f"sum(coalesce(octet_length(source), 0) + {_ROW_BYTES})"
        ).first()[0]
        or 0
    )

    targets_sql = ", ".join(
        _target_size_sql(sources_df, share, max_passes) for share in shares
    )
    budgets_df = sources_df.selectExpr(
        "source", "source_size", f"posexplode(array({targets_sql})) AS (mix, target)"
    ).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS passes",
        "bigint(round(target)) % greatest(source_size, 1) AS needed",
    )
    plans_df = _with_thresholds(
        sizes_df.filter("size > 0"), budgets_df, n_bytes * len(shares)
    )
    return [
        DataMix(plans_df.filter(F.col("mix") == mix).drop("mix"), n_bytes, seed)
        for mix in range(len(shares))
    ]


def _target_size_sql(sources_df: DataFrame, share: float, max_passes: int) -> str:
    """Build SQL for a source's target size, capping sources and redistributing the excess until convergence."""
    cap_sql = f"double(source_size) * {max_passes}"
    is_capped_sql = "false"
    prev_n_capped = -1
    while True:
        n_capped, remaining_budget, uncapped_weight = sources_df.selectExpr(
            f"count_if({is_capped_sql})",
            f"sum(source_size) * {literal(float(share))} - sum(IF({is_capped_sql}, {cap_sql}, 0))",
            f"sum(IF({is_capped_sql}, 0, weight))",
        ).first()
        if not uncapped_weight:
            return f"IF({is_capped_sql}, {cap_sql}, 0D)"
        allocation_sql = (
            f"{literal(remaining_budget)} * weight / {literal(uncapped_weight)}"
        )
        if n_capped <= prev_n_capped:
            return f"least({cap_sql}, {allocation_sql})"
        is_capped_sql = f"{allocation_sql} > {cap_sql}"
        prev_n_capped = n_capped


def _with_thresholds(
    sizes_df: DataFrame, budgets_df: DataFrame, n_bytes: int
) -> DataFrame:
    """Replace `needed`, the size of each budget's partial pass, with the hash `threshold` that best approximates it."""
    budget_cols = budgets_df.drop("needed").columns
    resolved_dfs = [
        budgets_df.filter("needed = 0").selectExpr(*budget_cols, "0L AS threshold")
    ]
    pending_df = budgets_df.filter("needed > 0").selectExpr(
        *budget_cols, "needed", "0L AS bucket"
    )
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        joined_df = _join_on_source(
            sizes_df, hint_hash_join(pending_df, n_bytes), "inner"
        )
        in_bucket_df = joined_df.filter(f"shiftright(hash, {shift}) = bucket")
        rebucketed_df = in_bucket_df.withColumn(
            "bucket", F.shiftright("hash", shift - _BUCKET_BITS)
        )
        histogram_df = rebucketed_df.groupBy(*budget_cols, "needed", "bucket").agg(
            F.sum("size").alias("size"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
        preceding_size_sql = (
            f"sum(size) {over(['source', 'mix'], ['bucket'], running=True)} - size"
        )
        remaining_df = histogram_df.withColumn(
            "needed", F.expr(f"needed - ({preceding_size_sql})")
        )
        cutoff_df = checkpoint(remaining_df.filter("needed >= 0 AND needed < size"))
        resolved_dfs.append(
            cutoff_df.filter("lowest = highest").selectExpr(
                *budget_cols, "lowest + int(2 * needed >= size)"
            )
        )
        pending_df = cutoff_df.filter("lowest < highest").select(
            *budget_cols, "needed", "bucket"
        )
        if not pending_df.count():
            break
    return reduce(DataFrame.union, resolved_dfs)


def _document_hash(seed: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id"), 64 - _HASH_BITS
    ).alias("hash")


def _join_on_source(rows: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    renamed_df = lookup_df.withColumnRenamed("source", "matched")
    return rows.join(renamed_df, F.expr("source <=> matched"), how).drop("matched")
