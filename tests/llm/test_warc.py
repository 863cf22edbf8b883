"""Test WARC round trips, revisit records and corruption handling. All test data is synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from safralake.llm.warc import read_records, read_warc, write_warc
from tests.llm.support import sort_rows, add_conflicting_columns
from tests.support import create_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
PAGES = [
    (1, "http://example.com/a", "<p>same</p>", "revisit", 9),
    (9, "http://example.com/b", "<p>same</p>", "response", None),
    (9, "http://example.com/b", "<p>same</p>", "revisit", 9),
    (None, None, "<p>same</p>", "revisit", 9),
    (2, None, None, "revisit", 3),
    (3, "http://example.com/é\r\nWARC-Type: forged", "", "response", None),
    (4, "", "WARC/1.1\r\nContent-Length: 1\r\n\r\n日本語\r\n\r\n", "response", None),
    (4, "", random.Random(0).randbytes(1_500_000).hex(), "response", None),
    (None, "http://example.com/c", "alone", "response", None),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(block: bytes, *extra_headers: str, length: int | None = None) -> bytes:
    header_lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        *extra_headers,
        f"content-length: {length or len(block)}",
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    )


def test_edge_case_pages_round_trip_with_one_response_per_payload(scattered, tmp_path):
    pages = add_conflicting_columns(create_df(scattered, PAGES_SCHEMA, PAGES))
    folder = tmp_path / "crawl 100%"
    files = write_warc(pages, str(folder), file_bytes=600).collect()
    assert sorted(row.file for row in files) == sorted(
        p.name for p in folder.glob("*.warc.gz")
    )
    records = read_warc(scattered, str(folder)).collect()
    expected = []
    for page_id, _, html, record_type, refers_to in PAGES:
        payload = (html or "").encode()
        stored_payload = payload if record_type == "response" else None
        expected.append(
            (
                page_id,
                record_type,
                refers_to,
                len(payload),
                digest(payload),
                stored_payload,
                None,
            )
        )
    columns = "page_id record_type refers_to payload_bytes payload_digest payload error".split()
    assert sort_rows(
        tuple(row[column] for column in columns) for row in records
    ) == sort_rows(expected)
    records_by_id = {row.headers["warc-record-id"]: row for row in records}
    assert len(records_by_id) == len(PAGES)
    for row in records:
        if row.record_type == "revisit":
            assert (
                digest(records_by_id[row.headers["warc-refers-to"]].payload)
                == row.payload_digest
            )
        content = (folder / row.path.rsplit("/", 1)[1]).read_bytes()
        assert gzip.decompress(content[row.offset :]).startswith(b"WARC/1.1\r\n")


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_warc(
        create_df(spark, PAGES_SCHEMA, PAGES[:6]), str(tmp_path), min_revisit_bytes=100
    )
    assert (
        collect_sorted_tuples(read_warc(spark, str(tmp_path)), "record_type")
        == [("response",)] * 6
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_warc(create_df(spark, PAGES_SCHEMA, []), str(tmp_path / "none")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "none")).collect() == []


# Deliberately corrupted gzip members, keyed by a substring of the expected error.
CORRUPT_RECORDS = {
    "does not frame": member(b"abc", length=2),
    "warc-block-digest": member(b"abc", f"WARC-Block-Digest: sha1:{digest(b'abd')}"),
    "warc-payload-digest": member(
        b"abc", f"WARC-Payload-Digest: sha1:{digest(b'abd')}"
    ),
    "incorrect data check": member(b"abc")[:-8] + bytes(8),
    "not a WARC record": gzip.compress(b"hello"),
    "incorrect header check": b"junk\x1f\x8b\x08junk" * 2000,
    "larger than": member(bytes(200_000)),
}


@pytest.mark.parametrize("error", CORRUPT_RECORDS)
def test_corrupt_record_does_not_affect_adjacent_records(error):
    valid_member = member(
        b"ok", f"WARC-Block-Digest:\r\n sha256:{hashlib.sha256(b'ok').hexdigest()}"
    )
    before, corrupt, after = read_records(
        io.BytesIO(valid_member + CORRUPT_RECORDS[error] + valid_member), 100_000
    )
    assert before["payload"] == after["payload"] == b"ok"
    assert error in corrupt["error"] and corrupt["offset"] == len(valid_member)


def test_truncated_file_reports_error():
    complete, truncated = read_records(
        io.BytesIO(member(b"ok") + member(b"lost")[:-5]), 1000
    )
    assert complete["payload"] == b"ok" and "ends inside" in truncated["error"]
