"""Read CSV files of any size as record-aligned chunks.

Whether a line break ends a record depends on all preceding quotes, so Spark reads multiline CSV in a single task.
This module splits a large file into blocks and scans each block once for every possible initial parser state.
Chaining the small per-block summaries gives exact record boundaries and counts, and the chunks between the
boundaries are then read in parallel. Only byte offsets are shuffled, never the text.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlrisk.functions import csv_text
from crawlrisk.session import materialize
from crawlrisk.sources.files import READ_COST_EXPR, FileSet, read_ranges

BLOCK_BYTES = 8 << 20


def read_chunks(files: FileSet, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per chunk with its `text`, its record offset (`records_before`) and its file's raw `header`.

    `part_no` is the 1-based chunk index within a file. The listing's `file_name` and extra columns are preserved.
    For a multi-part file, only the first header is kept and repeated headers are dropped.
    """
    needs_chunking = (
        f"n_bytes > {block_bytes} OR count(*) OVER (PARTITION BY file_name) > 1"
    )
    flagged_df = files.listing.withColumn("_in_pieces", F.expr(needs_chunking))
    read_cost_by_flag = dict(
        flagged_df.groupBy("_in_pieces").agg(F.expr(READ_COST_EXPR)).collect()
    )

    small_files_df = flagged_df.where("NOT _in_pieces").selectExpr(
        "* EXCEPT (_in_pieces)", "0L AS start"
    )
    chunks_df = as_single_chunks(
        _read_text(small_files_df, files.folder, read_cost_by_flag.get(False, 0))
    )
    if True not in read_cost_by_flag:
        return chunks_df
    large_files = FileSet(
        files.folder, flagged_df.where("_in_pieces").drop("_in_pieces")
    )
    return chunks_df.unionByName(
        _read_large_files(large_files, block_bytes, read_cost_by_flag[True])
    )


def as_single_chunks(files_df: DataFrame) -> DataFrame:
    """Add the chunk metadata columns to rows that each contain the full `text` of a file."""
    return files_df.selectExpr(
        "*",
        "1L AS part_no",
        "0L AS records_before",
        f"{csv_text.first_record('text')} AS header",
    )


def _read_text(ranges_df: DataFrame, folder: str, read_cost: int) -> DataFrame:
    return read_ranges(ranges_df, folder, read_cost).selectExpr(
        "* EXCEPT (content, n_bytes)", "string(content) AS text"
    )


def _read_large_files(files: FileSet, block_bytes: int, read_cost: int) -> DataFrame:
    ranges_df = materialize(
        _compute_record_aligned_ranges(files, block_bytes, read_cost)
    )
    first_chunks_df = _read_text(
        ranges_df.where("records_before = 0"), files.folder, read_cost
    )
    headers_df = first_chunks_df.groupBy("file_name").agg(
        F.expr(f"max({csv_text.first_record('text')}) AS header")
    )
    file_metadata_df = files.listing.drop("n_bytes").join(headers_df, "file_name")
    chunks_df = _read_text(
        ranges_df.join(file_metadata_df, ["file_name", "path"]), files.folder, read_cost
    )
    text_without_repeated_header = F.expr(
        f"IF(repeats_header, {csv_text.drop_first_record('text')}, text)"
    )
    return chunks_df.withColumn("text", text_without_repeated_header).drop(
        "repeats_header"
    )


def _compute_record_aligned_ranges(
    files: FileSet, block_bytes: int, read_cost: int
) -> DataFrame:
    """Compute byte ranges of about one block each that start and end on record boundaries."""
    offsets_expr = (
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {block_bytes})) AS start"
    )
    blocks_df = files.listing.selectExpr(
        "file_name", "path", "n_bytes AS size", offsets_expr
    ).selectExpr(
        "*",
        f"least({block_bytes}, size - start) AS n_bytes",
        "path AS stored_as",
        "start AS first_byte",
    )
    summaries_df = read_ranges(blocks_df, files.folder, read_cost).selectExpr(
        "* EXCEPT (content)", f"{csv_text.scan_block_states('content')} AS outcomes"
    )
    boundary_state = csv_text.BETWEEN_RECORDS

    def resolve_ranges(blocks_pdf: pd.DataFrame) -> pd.DataFrame:
        ranges, records_before = [], 0
        for path, part_blocks in blocks_pdf.sort_values("first_byte").groupby(
            "stored_as"
        ):
            state = boundary_state
            start = 0
            header_pending = records_before > 0
            for block in part_blocks.itertuples():
                outcome = block.outcomes[state]
                state = outcome["next"]
                n_records = outcome["n_records"]
                end = block.first_byte + outcome["n_bytes"]
                is_last = block.first_byte + block.n_bytes == block.size
                if is_last:
                    n_records = n_records + (state != boundary_state)
                    end = block.size
                if is_last or outcome["n_bytes"]:
                    repeats_header = header_pending and n_records > 0
                    chunk_range = (
                        block.file_name,
                        len(ranges) + 1,
                        path,
                        start,
                        end - start,
                    )
                    ranges.append((*chunk_range, records_before, repeats_header))
                    records_before = records_before + n_records - repeats_header
                    start = end
                    header_pending = header_pending and not repeats_header
        return pd.DataFrame(ranges)

    # Each group has only one small row per block: about 130,000 rows for a 1 TB file.
    range_ddl = (
        "file_name string, part_no bigint, path string, start bigint, n_bytes bigint"
    )
    schema = f"{range_ddl}, records_before bigint, repeats_header boolean"
    return summaries_df.groupBy("file_name").applyInPandas(resolve_ranges, schema)
