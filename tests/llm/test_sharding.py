"""Tests that Hilbert shards are balanced, follow curve order, and enable file skipping."""

import itertools
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlrisk.llm import queries
from crawlrisk.llm.sharding import (
    HilbertOrder,
    assign_shards,
    read_shards,
    with_hilbert_index,
    write_shards,
)
from tests.llm.corpus import make_documents, frame, random_text, write_tables
from tests.support import group_by_key, load, rows_of


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 3), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_adjacent_steps(spark, n_axes, bits):
    axes = list("wxyz"[:n_axes])
    cells_df = frame(
        spark,
        itertools.product(range(1 << bits), repeat=n_axes),
        ", ".join(f"{axis} int" for axis in axes),
    )
    path = (
        with_hilbert_index(cells_df.withColumn("cell", F.array(*axes)), axes, bits)
        .sort("curve_index")
        .collect()
    )
    assert [row.curve_index for row in path] == list(range(1 << bits * n_axes))
    for previous, current in itertools.pairwise(path):
        assert (
            sum(abs(a - b) for a, b in zip(previous.cell, current.cell, strict=True))
            == 1
        )


def test_shards_are_contiguous_curve_ranges_balanced_by_bytes(spark, corpus_folder):
    result_df = queries.hilbert_shards(spark, corpus_folder)
    rows = sorted(rows_of(result_df), key=lambda row: (row["shard"], row["slot"]))
    texts = {
        doc["doc_id"]: (doc["text"] or "").encode()
        for doc in load(corpus_folder, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(expected)
    assert {(row["law"], row["grown_shard"]) for row in rows} == {("bytes", None)}
    assert [row["curve_index"] for row in rows] == sorted(
        row["curve_index"] for row in rows
    )

    sizes = [row["size"] for row in rows]
    shards = dict(group_by_key((row["shard"], row) for row in rows))
    assert set(shards) <= set(range(24))
    for shard in range(24):
        shard_rows = shards.get(shard, [])
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 24) <= max(
            sizes
        )


def test_equal_weights_balance_row_counts_despite_skew_and_duplicates(spark):
    rows = [(n, "hot", 1.0, "x") for n in range(70)]
    rows += [(7, "b", float("nan"), "x")] * 20 + [(None, None, None, "x")] * 11
    df = frame(spark, rows, "doc_id bigint, `a.b` string, weight double, row string")
    assigned = rows_of(
        assign_shards(df, HilbertOrder(["a.b", "weight"], bits=3), 7, F.lit(None))
    )
    assert (
        sorted(Counter(row["shard"] for row in assigned).values())
        == [14] * 4 + [15] * 3
    )
    assert len({(row["shard"], row["slot"]) for row in assigned}) == len(rows)
    assert {row["row"] for row in assigned} == {"x"}


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    # One dimension is heavily skewed; rank-based quantisation compensates for this.
    df = spark.range(4096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id DIV 64) AS y", "string(id) AS text"
    )
    manifest = rows_of(
        write_shards(
            df, str(tmp_path), HilbertOrder(["x", "y"], bits=4), 16, F.lit(1), 2
        )
    )
    assert [shard["n_rows"] for shard in manifest] == [256] * 16
    assert len(list(tmp_path.glob("data/*/*.parquet"))) == 32
    assert sum(shard["least"]["x"] <= 10 for shard in manifest) == 4
    assert sum(shard["least"]["y"] <= 100 for shard in manifest) == 4

    for shard in manifest:
        if shard["least"]["x"] > 10:
            for file in tmp_path.glob(f"data/shard={shard['shard']}/*.parquet"):
                file.write_text("made unreadable for the test")
    result_df = read_shards(spark, str(tmp_path), {"x": (3, 10)})
    assert sorted(row.doc_id for row in result_df.collect()) == [
        n for n in range(4096) if 3 <= n % 64 <= 10
    ]


def test_reported_shards_and_slots_match_written_files(spark, tmp_path, monkeypatch):
    docs = make_documents([None, *(random_text(seed, 40) for seed in range(199))])
    # Duplicates of one row make up a third of the table, so they must be split across several shards.
    docs += [docs[1]] * 100
    shards_dir = tmp_path / "shards"
    monkeypatch.setattr(queries, "new_work_folder", lambda *_: str(shards_dir))
    monkeypatch.setattr(queries, "SHARD_FILE_BYTES", 1 << 10, raising=False)
    rows = rows_of(
        queries.hilbert_shards(spark, write_tables(tmp_path, {"documents": docs}))
    )

    written_rows = []
    for shard in range(24):
        files = sorted(shards_dir.glob(f"data/shard={shard}/*.parquet"))
        for slot, doc in enumerate(
            doc for file in files for doc in pq.ParquetFile(file).read().to_pylist()
        ):
            text = (doc["text"] or "").encode()
            written_rows.append(
                (
                    shard,
                    slot,
                    doc["doc_id"],
                    len(text) + 8,
                    zlib.crc32(text),
                    doc["curve_index"],
                )
            )
    columns = ["shard", "slot", "doc_id", "size", "text_crc32", "curve_index"]
    assert (
        sorted(tuple(row[column] for column in columns) for row in rows) == written_rows
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(
        doc["doc_id"] for doc in docs
    )
    assert [row[-1] for row in written_rows] == sorted(row[-1] for row in written_rows)
    assert len(list(shards_dir.glob("data/*/*.parquet"))) > 24

    manifest = pq.read_table(shards_dir / "manifest").to_pylist()
    assert {shard["shard"]: shard["n_rows"] for shard in manifest} == Counter(
        row["shard"] for row in rows
    )
    sizes = [row["size"] for row in rows]
    for shard in range(24):
        assert abs(
            sum(row["size"] for row in rows if row["shard"] == shard) - sum(sizes) / 24
        ) <= max(sizes)
