"""Test queries on small synthetic datasets against hand-computed expected results."""

from datetime import UTC, datetime

import pytest
from crawlrisk.queries import metrics
from tests.support import write_table

A = "https://a.test/"
B = "http://b.test/"
C = "https://c.test/"


def timestamp_at_hour(hour):
    return datetime(2025, 3, 1, hour, tzinfo=UTC)


def make_records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_prediction_records(run_id, split, fold, labelled_scores):
    return [
        {
            "run_id": run_id,
            "split": split,
            "fold": fold,
            "train_permille": fold and 100,
            "label": label,
        }
        | dict.fromkeys(("p_forest", "p_boost", "p_logistic"), score)
        for label, score in labelled_scores
    ]


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    predictions = [
        *make_prediction_records(1, "cv_test", 1, [(1, 0.75), (0, 0.25), (0, 0.75)]),
        *make_prediction_records(1, "cv_test", 2, [(1, 0.25), (0, 0.5)]),
        *make_prediction_records(1, "cv_train", 1, [(1, 0.5)]),
        *make_prediction_records(
            1, "validation", None, [(1, 1.0), (0, 0.75), (0, 0.5), (1, 0.25)]
        ),
        *make_prediction_records(1, "holdout", None, [(1, 1.0), (1, 0.75), (0, 0.5)]),
        *make_prediction_records(2, "validation", None, [(1, 0.25)]),
        *make_prediction_records(3, "holdout", None, [(1, 0.75), (0, 0.75)]),
    ]
    records_by_table = {
        "url_catalog": make_records(
            "row_id url label urllength",
            (1, A, 1, 10),
            (2, A, 0, None),
            (3, B, 1, 4),
            (4, C, 0, 1),
        ),
        "scraped_features": make_records(
            "record_id url label", (1, A, 1), (2, B, 1), (3, "unlisted", 1)
        ),
        "page_snapshots": make_records(
            "fetch_id url fetched_at fetch_ok redirects html",
            (9, A, timestamp_at_hour(1), True, 0, "older"),
            (2, A, timestamp_at_hour(2), True, 1, "newer"),
            (3, A, timestamp_at_hour(3), False, 0, "failed"),
            (4, B, timestamp_at_hour(1), True, 0, ""),
            (5, C, timestamp_at_hour(1), True, 2, "redirected too often"),
        ),
        "cert_snapshots": make_records(
            "check_id host checked_at handshake_ok issuer",
            (
                1,
                "a.test",
                timestamp_at_hour(1),
                True,
                [{"attr": "organizationName", "val": "DigiCert"}],
            ),
        ),
        "member_scores": [
            row | {"score_id": score_id} for score_id, row in enumerate(predictions)
        ],
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for table_name, rows in records_by_table.items():
        write_table(data_dir / f"{table_name}.parquet", table_name, rows)
    return str(data_dir)


def test_mean_fold_scores(spark, tables):
    # The test folds have ROC AUCs of 0.75 and 0. Training AUC is null because that split has only one class.
    assert metrics.mean_fold_scores(spark, tables).collect() == [
        (1, 100, 0, 2, None, 0.375)
    ]


def test_tune_decision_threshold(spark, tables):
    # In run 1, the thresholds 1.0 and 0.25 tie at an F1 of 2/3.
    assert sorted(metrics.tune_decision_threshold(spark, tables).collect()) == [
        (1, 1.0, 2 / 3, 1, 0, 1, 1, 2 / 3, 1.0),
        (2, 0.25, 1.0, 0, 0, 0, 0, 0.0, 0.0),
        (3, None, None, None, None, None, None, None, 2 / 3),
    ]
