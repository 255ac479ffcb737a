"""Tests for WARC format compliance and lossless round trips. All pages are synthetic."""

import hashlib
import struct
from base64 import b32encode
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from releasewake.llm.warc_format import read_records
from releasewake.llm.web_archives import (
    list_archive_records,
    read_warc,
    run_web_archive,
    write_warc,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, make_prose, add_conflicting_columns


@pytest.fixture(scope="module")
def archive(corpus, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "pages"
    warc_date = datetime(2024, 5, 6, tzinfo=timezone.utc)
    write_warc(
        corpus.pages, str(path), warc_date, training_bytes=400_000, file_bytes=64_000
    )
    return path


def make_index_row(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def test_round_trip_preserves_all_pages(spark, corpus, archive):
    assert_rows_equal(
        read_warc(spark, str(archive)).selectExpr("page_id", "url", "string(payload)"),
        corpus.pages.collect(),
    )


def test_files_embed_dictionary_and_records_decompress_independently(spark, archive):
    records = read_warc(spark, str(archive)).collect()
    assert len({row.file for row in records}) > 2
    bytes_without_dictionary = 0
    for row in records:
        data = (archive / Path(row.file).name).read_bytes()
        magic, size = struct.unpack_from("<II", data)
        assert magic == 0x184D2A5D
        decoder = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(data[8 : 8 + size])
        )
        record = decoder.decompress(
            data[row.offset :][: row.stored_bytes], allow_extra_data=False
        )
        assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        assert b"WARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        assert record.endswith(b"\r\n\r\n" + row.payload + b"\r\n\r\n")
        assert record in decoder.stream_reader(data, read_across_frames=True).read()
        bytes_without_dictionary += len(zstandard.compress(record))
    assert sum(row.stored_bytes for row in records) < 0.8 * bytes_without_dictionary


def test_truncated_or_corrupt_record_raises(archive):
    data = next(archive.glob("*.warc.zst")).read_bytes()
    offset, size, _ = next(read_records(memoryview(data)))
    bit_flipped = bytearray(data)
    bit_flipped[offset + size - 9] ^= 1
    for corrupted in (data[: offset + size - 9], bit_flipped):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_records(memoryview(corrupted)))


def test_write_fails_if_archive_exists(corpus, archive):
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(corpus.pages, str(archive))


def test_duplicate_payloads_become_revisits_of_max_page_id(
    spark, corpus_of, as_at_scale
):
    texts = [
        *EDGE_CASE_TEXTS[2:],
        "\r\n\r\nWARC/1.1\r\n",
        make_prose(0, 200_000),
        "a" * 500_000,
    ]
    pages = [
        (n, "http://x/ é\r\nWARC-Type: forged", text)
        for n, text in enumerate(texts, 100)
    ]
    duplicates = [
        (-1, "a", "copy"),
        (7, None, "copy"),
        (7, None, "copy"),
        (None, "b", "copy"),
    ]
    empty = [(1, "c", None), (2, "c", "")]
    assert_rows_equal(
        run_web_archive(
            spark,
            corpus_of(pages=pages + duplicates + 40 * duplicates[:1] + empty).folder,
        ),
        [make_index_row(page_id, html) for page_id, _, html in pages]
        + 41 * [make_index_row(-1, "copy", 7)]
        + 2 * [make_index_row(7, "copy")]
        + [
            make_index_row(None, "copy", 7),
            make_index_row(1, None, 2),
            make_index_row(2, ""),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(
    spark, corpus_of, tmp_path
):
    pages = corpus_of(
        pages=[(1, "u", "ab"), (2, "u", "ab"), (3, "u", "aé"), (4, "u", "aé")]
    ).pages
    write_warc(
        add_conflicting_columns(pages, "key", "payload"),
        f"{tmp_path}/out",
        min_revisit_bytes=3,
    )
    assert_rows_equal(
        list_archive_records(read_warc(spark, f"{tmp_path}/out")),
        [
            make_index_row(1, "ab"),
            make_index_row(2, "ab"),
            make_index_row(3, "aé", 4),
            make_index_row(4, "aé"),
        ],
    )


def test_empty_input_returns_no_records(spark, corpus_of):
    assert run_web_archive(spark, corpus_of().folder).isEmpty()
