"""Compare queries that parse HTML, robots.txt or CSV against pure-Python reference implementations."""

import numpy as np
import pytest

from crawlrisk import schemas
from crawlrisk.operators.crawl import PageLimit
from crawlrisk.queries import catalog, features
from tests import brute_force
from tests.support import assert_same_rows, load, select_fields, rows_of


def load_crawled_urls(folder):
    return {row["url"] for row in load(folder, "page_snapshots")}


@pytest.mark.parametrize(
    ("query", "for_empty"),
    [(catalog.read_csv_raw, ""), (catalog.fill_empty_fields, "0")],
)
def test_untyped_records(spark, folder, query, for_empty):
    expected = [
        {
            "file_name": file["file_name"],
            "record_no": record_no,
            "fields": [field or for_empty for field in fields],
        }
        for file in load(folder, "catalog_files")
        for record_no, fields in enumerate(
            brute_force.parse_csv_records(file["content"]), 1
        )
    ]
    assert_same_rows(query(spark, folder), expected, ["file_name", "record_no"])


def test_read_catalog_csv(spark, folder):
    expected = brute_force.load_delivered_records(folder)
    assert_same_rows(
        catalog.read_catalog_csv(spark, folder), expected, ["file_name", "record_no"]
    )


def test_infer_csv_column_types(spark, folder):
    def all_parse_as(data_type, values):
        try:
            return len(
                [brute_force.parse_number(value, data_type) for value in values]
            ) == len(values)
        except ValueError:
            return False

    expected = []
    for file in load(folder, "catalog_files"):
        header, *records = brute_force.parse_csv_records(file["content"]) or [[]]
        for index, name in enumerate(header):
            non_null_values = [
                record[index]
                for record in records
                if index < len(record) and record[index] not in brute_force.NULL_TOKENS
            ]
            if (
                non_null_values
                and len(non_null_values) == len(records)
                and all_parse_as("bigint", non_null_values)
            ):
                inferred_type = "integer"
            else:
                inferred_type = (
                    "float"
                    if records and all_parse_as("double", non_null_values)
                    else "text"
                )
            expected.append(
                {
                    "file_name": file["file_name"],
                    "position": index + 1,
                    "column_name": name,
                    "inferred_type": inferred_type,
                }
                | {
                    "n_present": len(non_null_values),
                    "n_missing": len(records) - len(non_null_values),
                }
            )
    assert_same_rows(
        catalog.infer_csv_column_types(spark, folder),
        expected,
        ["file_name", "position"],
    )


def test_merge_catalog_files(spark, folder):
    received_at_by_file = {
        file["file_name"]: file["received_at"] for file in load(folder, "catalog_files")
    }
    valid_rows = [
        row | {"at": received_at_by_file[row["file_name"]]}
        for row in brute_force.load_delivered_records(folder)
        if row["url"]
    ]
    upserts = brute_force.latest_per_key(
        valid_rows, "url", "at", "file_name", "record_no"
    )
    catalog_rows = load(folder, "url_catalog")

    def make_merged_row(row_id, values, outcome):
        return {
            "row_id": row_id,
            **select_fields(values, *schemas.CATALOG_RECORD),
            "outcome": outcome,
        }

    expected = [
        make_merged_row(
            row["row_id"],
            upserts.get(row["url"], row),
            "updated" if row["url"] in upserts else "kept",
        )
        for row in catalog_rows
    ]
    expected += [
        make_merged_row(None, upserts[url], "inserted")
        for url in upserts.keys() - {row["url"] for row in catalog_rows}
    ]
    assert {row["outcome"] for row in expected} == {"kept", "updated", "inserted"}
    assert_same_rows(
        catalog.merge_catalog_files(spark, folder), expected, ["row_id", "url"]
    )


def test_rank_page_features(spark, folder):
    valid_pages = [
        row for row in brute_force.feature_table(folder) if row["status"] == "ok"
    ]
    ranked_rows = sorted(
        rows_of(features.rank_page_features(spark, folder)),
        key=lambda row: row["f_rank"],
    )
    assert [row["f_rank"] for row in ranked_rows] == list(range(1, 42))
    for row in ranked_rows:
        negatives, positives = (
            np.array(
                [page[row["feature"]] for page in valid_pages if page["label"] == c]
            )
            for c in (0, 1)
        )
        assert (row["mean_class_0"], row["mean_class_1"]) == pytest.approx(
            (negatives.mean(), positives.mean())
        )
        pooled = np.concatenate([negatives, positives])
        ss_within = negatives.var() * len(negatives) + positives.var() * len(positives)
        expected = (
            (pooled.var() * len(pooled) - ss_within) / (ss_within / (len(pooled) - 2))
            if pooled.var()
            else None
        )
        assert row["f_score"] == pytest.approx(expected, abs=1e-7)
    scores = [
        -1 if row["f_score"] is None else round(row["f_score"], 8)
        for row in ranked_rows
    ]
    assert scores == sorted(scores, reverse=True)
    ranked_features = [row["feature"] for row in ranked_rows]
    assert ranked_features.index("has_meta_redirect") + 1 == ranked_features.index(
        "has_meta_refresh"
    )
