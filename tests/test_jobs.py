"""End-to-end tests for job outputs, reruns and the command-line interface."""

import csv
from pathlib import Path

import pytest

from crawlrisk import cli, schemas
from crawlrisk.operators import crawl
from crawlrisk.plans import deliveries, study
from crawlrisk.queries.features_sql import MERGED_FEATURE_OUTCOMES
from crawlrisk.session import create_local_table
from crawlrisk.sources.csv_files import read_chunks
from crawlrisk.sources.files import write_files
from crawlrisk.sources.outputs import OutputFolder, StoredTable
from crawlrisk.sources.tables import Tables, open_table
from tests import brute_force
from tests.support import (
    FAST_MODEL_SETTINGS,
    assert_same_rows,
    group_by_key,
    rows_of,
    run_duckdb_query,
    write_table,
)

FAST_TRAINING_OPTIONS = "--forest-trees 5 --forest-depth 4 --boosted-trees 2 --boosted-depth 2 --logistic-iterations 5"


def run(command_line):
    cli.main(command_line.split())


def current(spark, location):
    return OutputFolder(spark, str(location)).current()


def read_csv_output(folder):
    files = [
        brute_force.parse_csv_records(path.read_bytes().decode())
        for path in Path(folder).glob("*.csv")
    ]
    return {tuple(records[0]) for records in files}, [
        record for records in files for record in records[1:]
    ]


def best_single_feature_auc(version, dataset_df, split):
    """Return the highest ROC AUC achieved by any single selected numeric feature on the given split."""
    features = [
        row.feature
        for row in version.read("features")
        .filter("outcome = 'selected' AND NOT is_text")
        .collect()
    ]
    split_keys = {
        (row.record_id, row.row_id)
        for row in version.read("scores").collect()
        if row.split == split
    }
    rows = [
        row for row in dataset_df.collect() if (row.record_id, row.row_id) in split_keys
    ]
    aucs = [
        brute_force.area_under_curve(
            [row.label for row in rows], [row[f] for row in rows]
        )
        for f in features
    ]
    return max(max(aucs), 1 - min(aucs))


def test_rerun_replaces_sampled_feature_table(
    spark, awkward_folder, tmp_path, without_broadcasts
):
    run(f"features --tables {awkward_folder} --output {tmp_path} --sample-size 20")
    run(
        f"features --tables {awkward_folder} --output {tmp_path} --sample-size 100 --seed 1"
    )
    version = current(spark, tmp_path)
    sampled_ids = {row.row_id for row in version.read("features").collect()}
    expected = [
        row
        for row in brute_force.feature_table(awkward_folder)
        if row["row_id"] in sampled_ids
    ]
    assert len(expected) == 100
    assert_same_rows(version.read("features"), expected, ["row_id"])

    columns = ("url", "label", *schemas.FEATURES)
    headers, records = read_csv_output(version.path("features_csv"))
    assert headers == {columns}
    expected_records = [
        ["" if row[name] is None else str(row[name]) for name in columns]
        for row in expected
    ]
    assert sorted(records) == sorted(expected_records)


def test_page_limits(spark):
    pages = ["<a>" * 3, "<a>" * 4, "é" * 20, "x" * 21, None]
    df = create_local_table(spark, enumerate(pages), "n int, html string").selectExpr(
        "*", "'http://a.test' AS url"
    )
    results = (
        crawl.parse_pages_with_status(
            df, crawl.PageLimit(max_characters=20, max_tags=3)
        )
        .sort("n")
        .collect()
    )
    assert [row.page_status for row in results] == [
        "ok",
        "too_large",
        "ok",
        "too_large",
        "fetch_failed",
    ]
    assert [row.page is None for row in results] == [False, True, False, True, True]


def test_merge_deliveries_is_idempotent(spark, awkward_folder, tmp_path):
    tables = Tables(spark, awkward_folder)
    chunks = read_chunks(write_files(tables.read("catalog_files"), f"{tmp_path}/in"))
    catalog_df = tables.read("url_catalog")
    first_df, second_df = (
        deliveries.merge_deliveries(chunks, catalog_df, f"{tmp_path}/out")
        for _ in range(2)
    )
    assert_same_rows(
        second_df.drop("outcome"), rows_of(first_df.drop("outcome")), ["row_id", "url"]
    )
    assert second_df.filter("outcome = 'inserted'").isEmpty()

    quarantined = (
        current(spark, tmp_path / "out/deliveries").read("quarantine").collect()
    )
    rejected = [
        row
        for row in brute_force.load_delivered_records(awkward_folder)
        if row["url"] is None
    ]
    expected = [
        (row["file_name"], row["record_no"], row["problem"] or "no_url")
        for row in rejected
    ]
    assert sorted(row[:3] for row in quarantined) == sorted(expected)
    assert all(row.fields for row in quarantined)


def test_merge_then_train_writes_reports_consistent_with_scores(
    spark, given_folder, tmp_path
):
    input_args = f"--features {given_folder}/scraped_features.parquet --catalog {given_folder}/url_catalog.parquet"
    run(f"merge {input_args} --output {tmp_path}/dataset")
    run(
        f"train --input {tmp_path}/dataset --output {tmp_path}/trained --top-features {FAST_TRAINING_OPTIONS}"
    )
    version = current(spark, tmp_path / "trained")
    expected_outcomes = run_duckdb_query(given_folder, MERGED_FEATURE_OUTCOMES)
    assert_same_rows(
        version.read("features").drop("is_text"), expected_outcomes, ["feature"]
    )
    assert version.read("top_features").count() == 10

    report = {
        (row.split, row.row_name): row for row in version.read("report").collect()
    }
    assert len(report) == 10
    for split, rows in group_by_key(
        (row.split, row)
        for row in version.read("scores").filter("split != 'train'").collect()
    ):
        auc = brute_force.area_under_curve(
            [row.label for row in rows], [row.score for row in rows]
        )
        accuracy = sum(row.label == row.prediction for row in rows) / len(rows)
        assert report[split, "accuracy"][4:] == pytest.approx(
            (accuracy, len(rows), auc)
        )
        assert auc > best_single_feature_auc(
            version, StoredTable(spark, f"{tmp_path}/dataset").read(), split
        )
    curve = version.read("roc_curve").sort("point_no").collect()
    trapezoidal_auc = sum(
        (b.fpr - a.fpr) * (a.tpr + b.tpr) / 2
        for a, b in zip(curve, curve[1:], strict=False)
    )
    assert trapezoidal_auc == pytest.approx(report["holdout", "0"].roc_auc)


def test_each_command_accepts_previous_output_as_input(spark, data_root, tmp_path):
    tables_dir = data_root / "sf0.001"
    input_args = f"--features {tables_dir}/scraped_features.parquet --catalog {tables_dir}/url_catalog.parquet"
    run(f"merge {input_args} --output {tmp_path}/merged --keep-gaps")
    run(f"export-csv --input {tmp_path}/merged --output {tmp_path}/exported")
    run(f"fill --input {tmp_path}/exported --output {tmp_path}/filled")
    run(
        f"train --input {tmp_path}/filled --output {tmp_path}/trained {FAST_TRAINING_OPTIONS}"
    )
    scores_df = current(spark, tmp_path / "trained").read("scores")
    merged_df = open_table(spark, f"{tmp_path}/merged")
    expected = sorted(
        (row.record_id, row.row_id or 0, row.label or 0) for row in merged_df.collect()
    )
    assert (
        sorted(scores_df.select("record_id", "row_id", "label").collect()) == expected
    )


def test_training_accepts_any_csv_with_url_and_label(spark, tmp_path):
    rows = [
        ("a.test", n % 10 if n % 9 else "NA", "xy"[n % 3 == 0], n % 2, int(n % 10 > 4))
        for n in range(200)
    ]
    with (tmp_path / "table.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [("URL", "size (kB)", "a.b", "IsHTTPS", "label"), *rows]
        )
    run(
        f"train --input {tmp_path}/table.csv --output {tmp_path}/out {FAST_TRAINING_OPTIONS}"
    )
    version = current(spark, tmp_path / "out")
    outcomes = {
        row.feature: (row.is_text, row.outcome)
        for row in version.read("features").collect()
    }
    assert outcomes == {
        "size (kB)": (False, "selected"),
        "a.b": (True, "selected"),
        "IsHTTPS": (False, "suspect"),
    }
    summary = {
        row.split: (row.n_rows, row.roc_auc > 0.9)
        for row in version.read("summary").collect()
    }
    assert summary == {
        "train": (120, True),
        "validation": (40, True),
        "holdout": (40, True),
    }


def test_features_folder_handles_missing_pages_and_snapshots(spark, tmp_path):
    # The URLs and pages are synthetic test data.
    urls = [f"http://site{n}.test/" for n in range(6)]
    write_table(
        tmp_path / "url_catalog.parquet",
        "url_catalog",
        [{"row_id": n, "url": u} for n, u in enumerate(urls)],
    )
    for name in ("robots_snapshots", "cert_snapshots"):
        write_table(tmp_path / f"{name}.parquet", name, [])
    (tmp_path / "pages/day").mkdir(parents=True)
    for name, page in {
        "1": "<a>",
        "2": "<a><a>",
        "day/3": "",
        "unlisted": "<a>",
        "../outside": "<a>",
    }.items():
        (tmp_path / "pages" / name).write_text(page)
    manifest = [
        ("1", 0),
        ("2", 0),
        ("day/3", 1),
        ("absent", 2),
        ("day", 3),
        ("../outside", 4),
    ]
    (tmp_path / "list.csv").write_text(
        "file_name,url\n" + "".join(f"{name},{urls[n]}\n" for name, n in manifest)
    )

    input_args = (
        f"--tables {tmp_path} --input {tmp_path}/pages --file-list {tmp_path}/list.csv"
    )
    run(f"features-folder {input_args} --output {tmp_path}/features")
    df = (
        open_table(spark, f"{tmp_path}/features")
        .sort("row_id")
        .select("file_name", "status", "num_anchor_tags")
    )
    expected_failures = [
        (name, "fetch_failed", None) for name in ("absent", "day", "../outside", None)
    ]
    assert df.collect() == [("2", "ok", 2), ("day/3", "ok", 0), *expected_failures]
    run(
        f"merge --features {tmp_path}/features --catalog {tmp_path}/url_catalog.parquet --output {tmp_path}/merged"
    )
    assert open_table(spark, f"{tmp_path}/merged").count() == 6


def test_resumed_study_reruns_only_incomplete_stages(
    spark, given_folder, tmp_path, monkeypatch
):
    def run_job(sample_size=600):
        return study.run_study(
            Tables(spark, given_folder),
            str(tmp_path),
            sample_size,
            settings=FAST_MODEL_SETTINGS,
        )

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(
            study,
            "fill_zero",
            lambda df: df.selectExpr("*", "int(raise_error('simulated crash')) AS x"),
        )
        run_job()
    summary = run_job().read("summary").collect()
    versions = [
        current(spark, tmp_path / stage).number
        for stage in ("features", "merged", "filled", "evaluation")
    ]
    assert versions == [1, 1, 2, 1]

    filled_df = StoredTable(spark, f"{tmp_path}/filled").read()
    assert filled_df.select("record_id").distinct().count() == 600
    assert sum(row.n_rows for row in summary) == filled_df.count() > 600
    assert all(row.roc_auc > 0.85 for row in summary)
    assert run_job().number == 1
    with pytest.raises(ValueError, match="other parameters"):
        run_job(sample_size=500)


def test_query_result_can_be_stored_and_exported(spark, given_folder, tmp_path):
    run(f"query join_key_audit {given_folder} --store {tmp_path}/audit")
    run(f"export-csv --input {tmp_path}/audit --output {tmp_path}/export")
    headers, records = read_csv_output(current(spark, tmp_path / "export").folder)
    assert headers == {("url", "n_scraped", "n_catalog", "n_merged", "label_conflict")}
    assert len(records) == StoredTable(spark, f"{tmp_path}/audit").read().count() > 0
