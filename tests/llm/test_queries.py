"""Test the token and archive queries against the tokenizers library and Python references."""

import base64
import hashlib
import struct
import zlib

import pytest

from safralake.llm import queries
from tests.llm.support import make_corpus_source, documents, library_ids, prose
from tests.support import create_df, collect_sorted_tuples

TEXTS = {1: None, 2: " a" * 512, 3: " a" * 513, 4: prose(4, 2000), 5: "é🙂"}
PAGES = {1: "<p>é</p>", 2: None, 3: "<p>é</p>", 4: ""}


def token_ids_crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    pages = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in PAGES.items()
    ]
    return make_corpus_source(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, list(TEXTS.items())),
        pages=create_df(spark, "page_id long, url string, html string", pages),
    )


def test_stored_token_ids(spark, source):
    expected, start = [], 0
    for doc_id, text in TEXTS.items():
        ids = library_ids(text) + [0]
        expected.append((doc_id, start, len(ids), token_ids_crc32(ids)))
        start += len(ids)
    stored_df = queries.stored_token_ids(spark, source)
    assert (
        collect_sorted_tuples(stored_df, "doc_id", "start", "n_tokens", "ids_crc32")
        == expected
    )


def test_over_limit_is_set_above_512_tokens(spark, source):
    budgets = collect_sorted_tuples(
        queries.token_budgets(spark, source), "doc_id", "n_tokens", "over_limit"
    )
    assert budgets[1:3] == [(2, 512, False), (3, 513, True)]
    assert [row[1] for row in budgets] == [
        len(library_ids(text)) for text in TEXTS.values()
    ]


def test_packed_pieces(spark, source):
    remaining_ids = {doc_id: library_ids(text) + [0] for doc_id, text in TEXTS.items()}
    pieces = collect_sorted_tuples(
        queries.packed_pieces(spark, source), "doc_id", "piece", "length", "ids_crc32"
    )
    for doc_id, _, length, checksum in pieces:
        assert length <= 2048 and checksum == token_ids_crc32(
            remaining_ids[doc_id][:length]
        )
        del remaining_ids[doc_id][:length]
    assert not any(remaining_ids.values())


def test_archived_pages(spark, source):
    expected = []
    for (page_id, html), refers_to in zip(PAGES.items(), [3, 4, None, None]):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected.append((page_id, len(payload), digest, record_type, refers_to, None))
    assert collect_sorted_tuples(queries.archived_pages(spark, source)) == expected
