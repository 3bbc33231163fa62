"""Tests for WARC reading and writing. All embedded records and corrupt archives are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest

from marginscope.llm import queries, sql
from marginscope.llm.warc_format import ArchiveRange, encode_record
from marginscope.llm.warc_pages import build_page_index, write_warc
from marginscope.llm.warc_reader import DAMAGED, list_archives, read_warc
from tests.llm.corpus import assert_matches_corpus_sql
from tests.support import assert_same_rows, rows_of, create_df


def record(record_type: str, block: bytes, compressed: bool) -> bytes:
    """Encode a WARC record. Compression uses gzip level 0 so the block's bytes appear verbatim in the file."""
    encoded = encode_record({"WARC-Type": record_type}, block, compress=False)
    return gzip.compress(encoded, 0, mtime=0) if compressed else encoded


def test_round_trip_matches_sql(spark, corpus):
    assert_matches_corpus_sql(
        queries.warc_round_trip(spark, corpus), corpus, sql.WARC_ROUND_TRIP
    )


@pytest.mark.parametrize("compressed", [False, True])
def test_ignores_records_embedded_in_payloads(spark, tmp_path, compressed):
    rng = random.Random(4)
    embedded = record("decoy", b"not a record", compressed)
    # Without its last four bytes, an uncompressed embedded record shares the enclosing record's terminator,
    # so its successor is a real record.
    blocks = [
        embedded * rng.randint(0, 30) + rng.choice([b"", embedded[:-4], embedded[:20]])
        for _ in range(25)
    ]
    (tmp_path / "nested.warc").write_bytes(
        b"".join(record("resource", block, compressed) for block in blocks)
    )
    records_df = read_warc(
        list_archives(spark, str(tmp_path)), split_bytes=700
    ).orderBy("offset")
    assert rows_of(records_df, "record_type", "payload") == [
        ("resource", block) for block in blocks
    ]


def test_reports_offset_of_corruption(spark, tmp_path):
    valid = record("resource", b"x" * 100, False)
    contents = {
        "cut": valid * 2 + valid[:-9],
        "empty": b"",
        "headless": b"?" + valid,
        "torn": valid + b"??" + valid,
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.warc").write_bytes(content)
    records_df = read_warc(
        list_archives(spark, str(tmp_path)), split_bytes=200
    ).orderBy("path", "offset")
    assert rows_of(records_df, "offset", "record_type") == [
        *[(0, "resource"), (len(valid), "resource"), (2 * len(valid), DAMAGED)],
        *[(0, DAMAGED)],
        *[(0, "resource"), (len(valid), DAMAGED)],
    ]


def test_write_deduplicates_payloads_and_preserves_existing_archives(spark, tmp_path):
    folder = tmp_path / "crawl 100%"
    html = "<p>again</p>" * 100
    url = "http://example.org/" + "a" * 20_000
    pages_df = create_df(
        spark,
        [(i, url, html) for i in range(30)],
        "page_id long, url string, html string",
    )
    write_warc(pages_df, str(folder), compress=False)
    assert sum(path.read_bytes().count(html.encode()) for path in folder.iterdir()) == 1

    write_warc(pages_df.filter("page_id = 0"), str(folder))
    [new_archive] = folder.glob("*.gz")
    assert gzip.decompress(new_archive.read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\n"
    )
    index = rows_of(
        build_page_index(read_warc(list_archives(spark, str(folder)))),
        "payload_bytes",
        "url",
        "refers_to",
    )
    assert (
        sorted(index, key=lambda row: row[2] or 0)
        == [(len(html), url, None)] * 2 + [(len(html), url, 29)] * 29
    )


def read_warc_sequentially(path: Path) -> list[tuple[dict[str, str], bytes]]:
    records = []
    with gzip.open(path) as file:
        while file.readline():
            headers = dict(
                line.decode()[:-2].split(": ", 1)
                for line in iter(file.readline, b"\r\n")
            )
            records.append(
                (
                    headers,
                    file.read(int(headers["Content-Length"]) + 4)[:-4].partition(
                        b"\r\n\r\n"
                    )[2],
                )
            )
    return records


def test_round_trip_with_string_ids_matches_sequential_read(
    spark, awkward_corpus, tmp_path, monkeypatch
):
    pages_df = queries.read_table(spark, awkward_corpus, "pages")
    pages_df.selectExpr(
        "concat('p-', page_id) AS page_id", "url", "html"
    ).write.parquet(str(tmp_path / "pages.parquet"))
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: tmp_path / "archives")
    actual = rows_of(queries.warc_round_trip(spark, str(tmp_path)))

    records = [
        record
        for path in (tmp_path / "archives").iterdir()
        for record in read_warc_sequentially(path)
    ]
    by_id = {
        headers["WARC-Record-ID"]: (headers, payload) for headers, payload in records
    }
    expected = []
    for headers, stored_payload in records:
        original_headers, payload = by_id.get(
            headers.get("WARC-Refers-To"), ({}, stored_payload)
        )
        metadata = len(payload), hashlib.sha1(payload).hexdigest(), headers["WARC-Type"]
        expected.append(
            (headers.get("X-Page-ID"), *metadata, original_headers.get("X-Page-ID"))
        )
    assert len(actual) == pages_df.count() and ("p-3", "p-9") in {
        (row[0], row[-1]) for row in actual
    }
    assert_same_rows(actual, expected)


def test_streams_single_member_gzip_and_skips_oversized_block(spark, tmp_path):
    blocks = [b"%d " % i * 3000 for i in range(100)]
    gzipped = gzip.compress(
        b"".join(record("resource", block, False) for block in [*blocks, b"x" * 50_000])
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzipped)
    (tmp_path / "worn.warc.gz").write_bytes(gzipped[:-4])
    actual = rows_of(
        read_warc(list_archives(spark, str(tmp_path)), max_block_bytes=10_000),
        "record_type",
        "payload",
    )
    assert_same_rows(
        actual,
        [("resource", block) for block in (*blocks, *blocks, None)] + [(DAMAGED, None)],
    )


def test_decompresses_gzip_member_with_bounded_memory():
    gzip_bomb = gzip.compress(
        record("resource", bytes(2**26), False)
        + record("resource", bytes(2**16), False) * 500,
        1,
    )
    archive = ArchiveRange(pa.BufferReader(gzip_bomb), 0, len(gzip_bomb))
    tracemalloc.start()
    successors = [warc_record.successor for warc_record in archive.records_at(0, 2**20)]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert successors == [None] * 500 + [len(gzip_bomb)] and peak_bytes < 2**23
