"""Tests for WARC round trips, assignment of records to splits, and false-positive record boundaries."""

import gzip
import hashlib
import random

import pytest

from mailtremor.llm.files import create_file
from mailtremor.llm.tables import SCHEMAS
from mailtremor.llm.warc import build_page_index, read_archives, write_archives
from tests.llm.corpus import (
    create_partitioned_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def member(payload: bytes, level: int = 6) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nX-Note: folded\r\n line\r\nContent-Length: {len(payload)}\r\n\r\n"
    return gzip.compress(header.encode() + payload + b"\r\n\r\n", level)


def read(spark, folder, split_bytes):
    return sorted(
        read_archives(spark, str(folder), split_bytes).collect(),
        key=lambda row: row.offset,
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    duplicate_html = generate_text(100, 1)
    pages = [
        (page_id, "http://example.com/a", html)
        for page_id, html in make_edge_case_rows()
    ]
    pages += [
        (7, None, duplicate_html),
        (3, "http://example.com/é b\r\nWARC-Type: x", duplicate_html),
        (9, "", duplicate_html),
    ]
    pages += [(9, "", duplicate_html), (None, None, duplicate_html)]
    pages += [
        (20, None, "é" * 50),
        (21, None, "é" * 50),
        (22, None, "y" * 99),
        (23, None, "y" * 99),
    ]
    folder = str(tmp_path / "with space")
    write_archives(
        with_conflicting_columns(create_partitioned_df(spark, SCHEMAS["pages"], pages)),
        folder,
    )
    records_df = read_archives(spark, folder, split_bytes=5_000)

    original_ids, expected = {7: 3, 9: 3, 21: 20}, []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                record_type,
                original_ids.get(page_id),
            )
        )
    index_rows = build_page_index(records_df).collect()
    assert sort_rows(row[:5] for row in index_rows) == sort_rows(expected)
    assert {row.url for row in index_rows if row.page_id in (3, 7)} == {
        "about:blank",
        "http://example.com/%C3%A9%20b%0D%0AWARC-Type:%20x",
    }
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*/*.warc.gz")
    )
    assert archive_bytes.count(duplicate_html.encode()) == 2


@pytest.mark.parametrize("split_bytes", [1, 2, 97, 10**6])
def test_each_record_is_read_by_exactly_one_split(spark, tmp_path, split_bytes):
    payloads = [generate_text(i * 3, i).encode() for i in range(12)]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(member, payloads)))
    rows = read(spark, tmp_path, split_bytes)
    assert [row.payload for row in rows] == payloads
    assert rows[0].headers["x-note"] == "folded line"


@pytest.mark.parametrize("split_bytes", [4_001, 70_000])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(
    spark, tmp_path, split_bytes
):
    rng = random.Random(1)
    nested_archive = b"".join(member(rng.randbytes(3_000)) for _ in range(60))
    payloads = [
        b"first",
        b"\x1f\x8b\x08" * 3_000,
        nested_archive,
        gzip.compress(b"no record") * 500,
        member(b"nested"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(member(payload, level=0) for payload in payloads)
    )
    assert [row.payload for row in read(spark, tmp_path, split_bytes)] == payloads


@pytest.mark.parametrize("split_bytes", [53, 10**6])
def test_corrupt_data_is_reported_without_losing_valid_records(
    spark, tmp_path, split_bytes
):
    # The archive is deliberately corrupt: leading garbage bytes, a bad checksum and a truncated final member.
    segments = [
        b"stray",
        member(b"one"),
        member(b"two")[:-8] + bytes(8),
        member(b"three"),
        member(b"four")[:-20],
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(segments))
    rows = read(spark, tmp_path, split_bytes)
    assert [row.record_type for row in rows] == [
        "damaged",
        "resource",
        "damaged",
        "resource",
        "damaged",
    ]
    assert [row.length for row in rows] == list(map(len, segments))


def test_gzip_member_without_exactly_one_record_is_marked_damaged(spark, tmp_path):
    record = gzip.decompress(member(b"payload"))
    # Deliberately malformed members: two records in one, a truncated block, and a non-numeric Content-Length.
    malformed = [record * 2, record[:-8], record.replace(b"Length: 7", b"Length: x")]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(gzip.compress(data) + member(b"sound") for data in malformed)
    )
    assert [row.record_type for row in read(spark, tmp_path, 100)] == [
        "damaged",
        "resource",
    ] * 3


def test_file_writes_are_atomic_and_idempotent(spark, tmp_path):
    path = f"file:{tmp_path}/a.warc.gz"
    with pytest.raises(OSError, match="lost"), create_file(path) as stream:
        stream.write(member(b"half")[:30])
        raise OSError("lost")
    assert read(spark, tmp_path, 100) == []
    for _ in range(2):
        with create_file(path) as stream:
            stream.write(member(b"whole"))
    assert [row.payload for row in read(spark, tmp_path, 100)] == [b"whole"]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_archives(create_partitioned_df(spark, SCHEMAS["pages"], []), str(tmp_path))
    assert build_page_index(read_archives(spark, str(tmp_path))).count() == 0


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(FileExistsError):
        write_archives(
            create_partitioned_df(spark, SCHEMAS["pages"], []), str(tmp_path)
        )
