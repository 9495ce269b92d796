"""Tests that WARC archives round-trip losslessly, are readable by a standard zstd decoder, and support random access."""

import base64
import hashlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
import zstandard

from crawlrisk.llm import queries, warc
from crawlrisk.llm.seekable import SeekableReader
from crawlrisk.llm.warc_records import parse_record
from tests.llm.corpus import frame, random_text
from tests.support import assert_same_rows, load, rows_of

PAGES = [
    (n, f"https://made-up.test/{n}", f"<p>{random_text(n % 3 and n, 200)}</p>\r\n\r\né")
    for n in range(120)
]
PAGES += [(None, None, PAGES[0][2]), PAGES[1], PAGES[3]]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    pages_df = frame(spark, PAGES, "page_id bigint, url string, html string").coalesce(
        2
    )
    settings = warc.BundleSettings(frame_bytes=4000, bundle_bytes=8000)
    warc.write_archive(
        pages_df,
        str(folder),
        captured_at=datetime(2025, 3, 1, tzinfo=UTC),
        settings=settings,
    )
    return folder


def test_query_matches_brute_force(spark, corpus_folder):
    first_id_by_payload, expected = {}, []
    for page in sorted(load(corpus_folder, "pages"), key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        expected.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": (
                    "revisit" if payload in first_id_by_payload else "response"
                ),
                "refers_to": first_id_by_payload.get(payload),
            }
        )
        first_id_by_payload.setdefault(payload, page["page_id"])
    assert_same_rows(
        queries.warc_round_trip(spark, corpus_folder), expected, ["page_id"]
    )


def test_restores_pages_and_ignores_orphaned_bundles(spark, archive):
    (archive / "bundles" / "lost.warc.zst").write_bytes(
        b"half a bundle, made up for the test"
    )
    restored_df = warc.restore_pages(warc.read_archive(spark, str(archive)))
    assert Counter(map(tuple, restored_df.collect())) == Counter(PAGES)


def test_bundles_are_standard_zstd_and_index_offsets_locate_records(spark, archive):
    index = sorted(
        rows_of(warc.read_index(spark, str(archive))),
        key=lambda entry: (entry["frame"], entry["offset"]),
    )
    bundles = {entry["bundle"] for entry in index}
    assert len(bundles) > 2 and index[-1]["frame"] > 1
    for bundle in bundles:
        content = (archive / "bundles" / bundle).read_bytes()
        reader = SeekableReader(pa.BufferReader(content))
        records = []
        for entry in (entry for entry in index if entry["bundle"] == bundle):
            records.append(
                reader.read_frame(entry["frame"])[entry["offset"] :][: entry["length"]]
            )
            assert records[-1].startswith(b"WARC/1.1\r\n")
            assert (
                f"WARC-Record-ID: {entry['record_id']}\r\nWARC-Date: 2025-03-01T00:00:00Z".encode()
                in records[-1]
            )
        assert zstandard.ZstdDecompressor().stream_reader(
            content, read_across_frames=True
        ).read() == b"".join(records)


def test_fetches_records_by_page_id_or_record_id(spark, archive):
    (revisit,) = warc.fetch_records(
        str(archive), frame(spark, [(6,), (999,)], "page_id bigint")
    ).collect()
    assert (revisit.record_type, revisit.refers_to, revisit.payload) == (
        "revisit",
        0,
        None,
    )
    record_ids_df = frame(spark, [(revisit.refers_to_record,)], "record_id string")
    (response,) = warc.fetch_records(str(archive), record_ids_df).collect()
    assert (response.page_id, response.url, response.payload.decode()) == PAGES[0]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    warc.write_archive(
        frame(spark, rows, "page_id int, url string, html string"),
        str(tmp_path),
        min_revisit_bytes=3,
    )
    records_df = warc.read_archive(spark, str(tmp_path))
    assert dict(records_df.select("page_id", "refers_to").collect()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_detects_truncated_bundle_and_corrupted_payload(spark, archive):
    entry = warc.read_index(spark, str(archive)).filter("page_id = 2").first()
    content = (archive / "bundles" / entry.bundle).read_bytes()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))
    # Deliberately corrupt the payload so the digest check fails.
    corrupted = (
        SeekableReader(pa.BufferReader(content))
        .read_frame(entry.frame)
        .replace(b"<p>", b"<q>")
    )
    with pytest.raises(ValueError, match="digest"):
        parse_record(corrupted, entry.offset)
