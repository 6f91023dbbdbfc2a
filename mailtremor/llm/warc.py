"""Read and write WARC 1.1 web archives in which each record is a separate gzip member.

These files are splittable without an index. Each task scans its byte range for the gzip magic
number, accepts a candidate offset only if it decompresses to a WARC header, and reads every record
that starts inside its range, even if the record ends beyond it.
"""

import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from mailtremor.llm.batches import SLICE_BYTES, split_batches
from mailtremor.llm.files import create_file, create_folder, open_file
from mailtremor.operators.joins import broadcast_if_small, skew_join_summary
from mailtremor.sources import filesystem
from mailtremor.sources.scratch import materialize, materialize_and_measure

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 4 << 20

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 65_535
_MAX_HEADER_BYTES = 16 << 20
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 16 << 10
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder, one file per task.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest `page_id` gets a `response` record and the
    other pages get a `revisit` record that refers to it. Duplicate rows produce duplicate records,
    and a page with a null ID is always written as a response.

    The ID is stored in the `Page-ID` header. URL characters outside printable ASCII are
    percent-encoded, and a null URL becomes `about:blank`. A `_SUCCESS` marker is written on completion.
    """
    spark = pages.sparkSession
    folder = create_folder(spark, folder)
    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    pages = pages.withColumn("digest", sha2("payload", 256))
    records = pages.join(
        broadcast_if_small(_find_revisits(pages, min_revisit_bytes)),
        ["page_id", "digest"],
        "left",
    )
    date = f"{(fetched_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    output_files = records.mapInArrow(
        partial(_write_warc_file, folder=folder, date=date, level=level), "file string"
    )
    output_files.write.format("noop").mode("append").save()
    filesystem.write_small_file(spark, f"{folder}/_SUCCESS", "")


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all `*.warc.gz` files under `path` into a DataFrame with schema `RECORD_SCHEMA`.

    Keys in `headers` are lowercased. For HTTP messages, `payload` is the raw message body.
    Byte ranges outside any valid record are returned as rows of type `damaged`, so every byte of
    a file is covered by exactly one row. The result does not depend on `split_bytes`.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    splits, metrics = materialize_and_measure(
        files.where("length > 0").selectExpr(
            "path", f"explode(sequence(0, length - 1, {split_bytes})) AS start"
        ),
        count=count("*"),
    )
    num_tasks = max(
        min(metrics["count"], 2 * spark.sparkContext.defaultParallelism),
        metrics["count"] // 32,
        1,
    )
    read_fn = partial(_read_splits, split_bytes=split_bytes)
    return splits.repartitionByRange(num_tasks, "path", "start").mapInArrow(
        read_fn, from_arrow_schema(RECORD_SCHEMA)
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `url`.
    Size and SHA-256 digest are computed from the payload that was read. A revisit inherits both from
    its response, and `refers_to` is that response's `page_id`. All three are null if the response is
    missing from `records`.
    """
    index = materialize(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            "try_cast(headers['page-id'] AS LONG) AS page_id",
            "CAST(length(payload) AS LONG) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
            "record_type",
            "url",
            "coalesce(refers_to, record_id) AS response_id",
        )
    )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    ]
    response = when(
        col("record_type") == "response",
        struct("page_id", "payload_bytes", "payload_digest"),
    )
    summary = index.groupBy("response_id").agg(
        F.min(response).alias("response"), count("*").alias("count")
    )
    revisits = index.where("record_type = 'revisit'")
    revisits = skew_join_summary(
        revisits,
        summary.where("count > 1"),
        "response_id",
        spread_by="page_id",
        how="left",
    )
    revisits = revisits.select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        "response.page_id",
        "url",
    )
    responses = index.where("record_type = 'response'").withColumn(
        "refers_to", lit(None).cast("long")
    )
    return responses.select(columns).union(revisits)


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the `page_id`, `digest` and `original` page ID of each revisit, without shuffling payloads."""
    digests = materialize(
        pages.where(F.length("payload") >= min_bytes).select("page_id", "digest")
    )
    summary = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), count("*").alias("count")
    )
    duplicates = skew_join_summary(
        digests, summary.where("count > 1"), "digest", spread_by="page_id"
    )
    return (
        duplicates.where("page_id > original")
        .select("page_id", "digest", "original")
        .distinct()
    )


def _write_warc_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    if first_page := next(pages, None):
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
        with create_file(path) as stream:
            for page in chain([first_page], pages):
                stream.write(
                    zlib.compress(_format_record(**page, date=date), level, _GZIP_WBITS)
                )
        yield pa.record_batch({"file": [path]})


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
    date: str,
) -> bytes:
    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id}/{digest}').urn}>"

    is_revisit = original is not None
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_head.encode() + _BLANK_LINE + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _read_splits(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["path"]) as file:
            for record in _WarcReader(file).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(record.as_row(split["path"]))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


@dataclass(frozen=True)
class _WarcRecord:
    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    def as_row(self, file: str) -> dict[str, object]:
        http_head, payload = None, self.block
        if self.headers.get("content-type", "").lower().startswith("application/http"):
            head, _, payload = self.block.partition(_BLANK_LINE)
            http_head = head.decode("latin-1")
        return {
            "file": file,
            "offset": self.offset,
            "length": self.end - self.offset,
            "record_type": self.headers.get("warc-type", "damaged"),
            "record_id": self.headers.get("warc-record-id"),
            "refers_to": self.headers.get("warc-refers-to"),
            "url": self.headers.get("warc-target-uri"),
            "headers": self.headers,
            "http_head": http_head,
            "payload": payload,
        }


class _WarcReader:
    """Buffered WARC reader that can locate record boundaries from any byte offset."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_offset = b"", 0

    def records(self, start: int, end: int) -> Iterator[_WarcRecord]:
        """Yield the records of a split, stopping exactly where the next non-empty split starts reading."""
        end = min(end, self._size)
        offset = self._next_boundary(start, end) if start else 0
        stop = self._next_boundary(end, self._size) if offset < end else offset
        while offset < stop:
            record = self._decode(offset)
            if record is None:
                resync_offset = next(
                    (
                        pos
                        for pos in self._candidates(offset + 1, stop)
                        if self._decode(pos)
                    ),
                    stop,
                )
                record = _WarcRecord(offset, resync_offset, {}, b"")
            yield record
            offset = record.end

    def _next_boundary(self, start: int, end: int) -> int:
        return next(filter(self._is_boundary, self._candidates(start, end)), end)

    def _is_boundary(self, start: int) -> bool:
        """Check that a top-level record begins at `start`, as opposed to one nested in a payload.

        Deflate preserves payload bytes verbatim only within a single stored block. A run of records
        that is longer than a stored block, or that reaches EOF, therefore cannot be inside a payload.
        """
        offset = start
        while offset < self._size and offset - start <= _MAX_STORED_BLOCK_BYTES:
            if (record := self._decode(offset)) is None:
                return False
            offset = record.end
        return True

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _INFLATE_BYTES):
            window = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            match_pos = -1
            while (match_pos := window.find(_GZIP_MAGIC, match_pos + 1)) >= 0:
                yield offset + match_pos

    def _decode(self, start: int) -> _WarcRecord | None:
        """Decode the gzip member at `start`, or return None unless it has a valid checksum and exactly one record."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        headers, block = None, slice(0, _MAX_HEADER_BYTES)
        while not decompressor.eof:
            compressed = self._read(offset, _INFLATE_BYTES)
            offset += len(compressed)
            try:
                content += decompressor.decompress(compressed)
                if headers is None and (header_end := content.find(_BLANK_LINE)) >= 0:
                    headers, block_start = _parse_headers(
                        content[:header_end]
                    ), header_end + len(_BLANK_LINE)
                    block = slice(
                        block_start,
                        block_start + int(headers.get("content-length", "")),
                    )
            except (zlib.error, ValueError):
                return None
            # Exit early so that a member that is not a single record cannot exhaust memory.
            is_oversized = len(content) > block.stop + len(_BLANK_LINE)
            if (
                is_oversized
                or not compressed
                or not _WARC_MAGIC.startswith(content[: len(_WARC_MAGIC)])
            ):
                return None
        if headers is None or "warc-type" not in headers or len(content) < block.stop:
            return None
        return _WarcRecord(
            start,
            offset - len(decompressor.unused_data),
            headers,
            bytes(content[block]),
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._size - offset)
        pos = offset - self._buffer_offset
        if pos < 0 or pos + length > len(self._buffer):
            self._buffer, self._buffer_offset, pos = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
                0,
            )
        return self._buffer[pos : pos + length]


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    _, *lines = (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
