"""Verify that optimized CSV scanning matches a character-by-character reference scan on all short inputs."""

from itertools import product

from crawlrisk.functions import csv_text
from crawlrisk.operators import records
from crawlrisk.session import create_local_table
from crawlrisk.sources.csv_files import as_single_chunks
from tests.support import evaluate_expression

# Synthetic inputs: every sequence of up to five CSV-significant characters. Most are malformed CSV.
CSV_TEXTS = [
    "".join(chars) for length in range(6) for chars in product('a,"\r\n', repeat=length)
]
BETWEEN_RECORDS, AT_FIELD_START, PLAIN, QUOTED = range(4)


def outcome(text, state):
    n_records = n_bytes = 0
    for position, char in enumerate(text, 1):
        if state == QUOTED:
            state = AT_FIELD_START if char == '"' else QUOTED
        elif char in "\r\n":
            n_records = n_records + (state != BETWEEN_RECORDS)
            n_bytes = position
            state = BETWEEN_RECORDS
        elif char == ",":
            state = AT_FIELD_START
        else:
            state = QUOTED if char == '"' and state != PLAIN else PLAIN
    return {"n_records": n_records, "n_bytes": n_bytes, "next": state}


def test_scan_block_states_matches_reference_for_every_initial_state(spark):
    actual = evaluate_expression(
        spark,
        csv_text.scan_block_states("x"),
        [text.encode() for text in CSV_TEXTS],
        "binary",
    )
    assert actual == [
        [outcome(text, state) for state in range(4)] for text in CSV_TEXTS
    ]


def test_fill_empty_fields_matches_per_field_fill(spark):
    chunks_df = as_single_chunks(
        create_local_table(
            spark,
            zip(CSV_TEXTS, CSV_TEXTS, strict=True),
            "file_name string, text string",
        )
    )
    record_expr = csv_text.format_record(
        f"transform({csv_text.fields('record')}, given -> IF(given = '', '0', given))"
    )
    expected_df = chunks_df.selectExpr(
        "text",
        f"array_join(transform({csv_text.split_records('text')}, record -> {record_expr}), '')",
    )
    assert dict(records.fill_empty_fields(chunks_df).drop("part_no").collect()) == dict(
        expected_df.collect()
    )
