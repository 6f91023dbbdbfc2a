"""Read and write a tokenized corpus in a compact binary format.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte in
the `vbyte` encoding. All numbers are little-endian. The folder layout is:

    ranks.bin     The token id for each rank, as unsigned 32-bit integers.
    part-N.bin    Frames of documents, sorted by ascending `doc_id` when files are read in order of N.
    index/        A Parquet table of each `file`, its `n_tokens`, and the `offset` of its first token in
                  the corpus. It is written last, and files that it does not list are ignored.

A frame consists of a `_FRAME_HEADER`, the document ids (64 bits each), the token counts (32 bits each),
the control bytes, and the data bytes.
"""

import json
import re
import struct
import zlib
from array import array
from codecs import charmap_decode
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from mailtremor.llm import vbyte
from mailtremor.llm.batches import (
    from_byte_buffer,
    lengths_to_offsets,
    run_starts,
    split_batches,
    to_byte_buffer,
)
from mailtremor.llm.chunks import ChunkEncoder
from mailtremor.llm.files import create_file, create_folder, open_file
from mailtremor.llm.ordering import with_offsets
from mailtremor.sources import filesystem
from mailtremor.sources.scratch import Workspace, materialize

# Magic bytes, document count, count of null ids (stored first), data size in bytes, CRC-32 of the frame body.
_FRAME_HEADER = "<4sIIQI"
_MAGIC = b"TOK1"

# Byte-to-Unicode mapping of byte-level BPE: printable bytes map to themselves, the rest to code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer_file: str, *, end_id: int = 0
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids to a new folder in `doc_id` order.

    `tokenizer_file` is the local path of a `tokenizers` JSON file. No special tokens are added, and texts
    are neither truncated nor padded. A null text is treated as empty and yields only `end_id`. Null ids sort
    first, rows with the same id are ordered by text hash, and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    folder = create_folder(spark, folder)
    workspace = Workspace(spark)
    encoder = LibraryEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    id_limit = max(encoder.largest_id, end_id) + 1
    id_type = np.min_scalar_type(id_limit - 1)

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_docs = (
        documents.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenize = partial(
        _tokenize, encoder=encoder.broadcast(spark), end_id=end_id, id_type=id_type
    )
    tokens = materialize(
        sorted_docs.mapInArrow(tokenize, "doc_id long, ids binary").withColumn(
            "place", monotonically_increasing_id()
        )
    )

    ranked_ids = _rank_ids_by_frequency(tokens, id_limit, id_type)
    with create_file(f"{folder}/ranks.bin") as stream:
        stream.write(ranked_ids.astype("<u4"))
    write_parts = partial(
        _write_parts,
        folder=folder,
        ranks=np.argsort(ranked_ids).astype(np.uint32),
        id_type=id_type,
    )
    parts = materialize(tokens.mapInArrow(write_parts, "file string, n_tokens long"))
    with_offsets(parts, "n_tokens", "file").write.parquet(f"{folder}/index")
    workspace.keep_only()


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `ids`.

    `ids` is an array or, if `packed` is set, a binary value of little-endian unsigned 32-bit integers.
    The read fails if a file is corrupt or truncated.
    """
    folder = filesystem.to_absolute_path(spark, folder)
    index = spark.read.parquet(f"{folder}/index")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    files = index.repartitionByRange(max(1, index.count()), "file")
    return files.mapInArrow(partial(_read_parts, folder=folder, packed=packed), schema)


class LibraryEncoder(ChunkEncoder):
    """Encoder backed by the `tokenizers` library. Texts are split into chunks only for plain byte-level BPE."""

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self._definition = tokenizer_json
        self.largest_id = max(Tokenizer.from_str(tokenizer_json).get_vocab().values())
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self._byte_level = (
            config["normalizer"] is None
            and pre_tokenizer.items()
            >= {
                "type": "ByteLevel",
                "use_regex": True,
                "add_prefix_space": False,
            }.items()
            and not config["model"].get("dropout")
            and not any(
                token[option]
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            )
            and all(
                re.fullmatch(r"\S*[^\w\s]\S*", token["content"])
                for token in added_tokens
            )
        )
        # Lookup tables of safe split points, indexed by byte pair. The byte-level regex starts a new match where ASCII
        # letters end and at the last character of a whitespace run, which joins the next word only if it is a space.
        self._after_letters, self._last_blank = np.zeros((2, 256, 256), bool)
        if self._byte_level:
            self._after_letters[
                np.ix_(
                    list(ascii_letters.encode()),
                    list((punctuation + whitespace).encode()),
                )
            ] = True
            self._last_blank[list(whitespace.encode()), 0x21:] = True
            self._last_blank[
                :,
                [
                    char.encode()[0]
                    for char in map(chr, range(0x3001))
                    if char.isspace()
                ],
            ] = False
            # Added tokens are never split, and the preceding text is pre-tokenized as if it ended there.
            for token_bytes in (
                list(token["content"].encode()) for token in added_tokens
            ):
                self._after_letters[token_bytes[:-1], token_bytes[1:]] = (
                    self._last_blank[:, token_bytes[0]]
                ) = False

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def cuts(self, byte_pairs: np.ndarray) -> np.ndarray:
        split_mask = self._after_letters.take(byte_pairs)
        is_last_whitespace = self._last_blank.take(byte_pairs)
        split_mask[:-1] |= is_last_whitespace[1:]
        return split_mask | is_last_whitespace & (byte_pairs >> 8 != ord(" "))

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        encode = self._tokenizer.encode
        tokenize_word = self._tokenizer.model.tokenize
        packed = []
        for chunk in chunks:
            if self._byte_level and chunk.removeprefix(" ").isalpha():
                # Fast path: a plain word needs no pre-tokenization, which is most of the library's work.
                ids = [
                    token.id
                    for token in tokenize_word(
                        charmap_decode(chunk.encode(), "strict", _BYTE_SYMBOLS)[0]
                    )
                ]
            else:
                ids = encode(chunk, add_special_tokens=False).ids
            packed.append(array("i", ids).tobytes())
        return packed


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast,
    end_id: int,
    id_type: np.dtype,
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        ids, offsets = encoder.value.encode(batch["text"])
        terminated_ids = from_byte_buffer(
            np.insert(ids.astype(id_type), offsets[1:], end_id),
            offsets + np.arange(len(offsets)),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "ids": terminated_ids.cast(pa.binary()),
            }
        )


def _rank_ids_by_frequency(
    tokens: DataFrame, id_limit: int, id_type: np.dtype
) -> np.ndarray:
    """Return all token ids by descending frequency, breaking ties by id. Collects at most one row per id to the driver."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(id_limit, np.int64)
        for batch in split_batches(batches, "ids"):
            counts += np.bincount(
                to_byte_buffer(batch["ids"])[0].view(id_type), minlength=id_limit
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    token_counts = tokens.select("ids").mapInArrow(count_tokens, "id long, uses long")
    token_counts = token_counts.groupBy("id").agg(F.sum("uses").alias("uses")).toArrow()
    totals = np.zeros(id_limit, np.int64)
    totals[token_counts["id"].to_numpy()] = token_counts["uses"].to_numpy()
    return np.argsort(-totals, kind="stable")


def _write_parts(
    batches: Iterator[pa.RecordBatch], folder: str, ranks: np.ndarray, id_type: np.dtype
) -> Iterator[pa.RecordBatch]:
    for run_start, frames in groupby(
        _split_contiguous_runs(split_batches(batches, "ids")), itemgetter(0)
    ):
        file_name = f"part-{run_start:019d}.bin"
        n_tokens = 0
        with create_file(f"{folder}/{file_name}") as stream:
            for _, frame in frames:
                data, offsets = to_byte_buffer(frame["ids"])
                counts = np.diff(offsets) // id_type.itemsize
                stream.write(
                    _pack_frame(frame["doc_id"], counts, ranks.take(data.view(id_type)))
                )
                n_tokens += int(counts.sum())
        yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})


def _split_contiguous_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches at gaps in `place`, yielding each slice with the first `place` of its contiguous run."""
    run_start = expected_position = None
    for batch in batches:
        positions = batch["place"].to_numpy()
        starts = run_starts(positions - np.arange(len(positions)))
        for start, end in zip(starts, [*starts[1:], len(positions)]):
            run_start = (
                run_start
                if positions[start] == expected_position
                else int(positions[start])
            )
            expected_position = positions[end - 1] + 1
            yield run_start, batch[start:end]


def _pack_frame(doc_ids: pa.Array, counts: np.ndarray, ranks: np.ndarray) -> bytes:
    control, data = vbyte.encode(ranks)
    body = b"".join(
        [
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            counts.astype("<u4"),
            control,
            data,
        ]
    )
    return (
        struct.pack(
            _FRAME_HEADER,
            _MAGIC,
            len(doc_ids),
            doc_ids.null_count,
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _read_frames(path: str) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token counts and ranks of each frame."""
    with open_file(path) as file:
        while header := file.read(struct.calcsize(_FRAME_HEADER)):
            magic, n_docs, n_null_ids, n_data_bytes, checksum = struct.unpack(
                _FRAME_HEADER, header
            )
            if magic != _MAGIC:
                raise ValueError(f"{path} is damaged, or is no token file")
            doc_table = file.read(12 * n_docs)
            counts = np.frombuffer(doc_table, "<u4", n_docs, 8 * n_docs).astype(
                np.int64
            )
            n_control_bytes = vbyte.count_control_bytes(int(counts.sum()))
            encoded = np.frombuffer(file.read(n_control_bytes + n_data_bytes), np.uint8)
            if zlib.crc32(encoded, zlib.crc32(doc_table)) != checksum:
                raise ValueError(f"{path} is damaged")
            doc_ids = pa.array(
                np.frombuffer(doc_table, "<i8", n_docs),
                mask=np.arange(n_docs) < n_null_ids,
            )
            yield doc_ids, counts, vbyte.decode(
                encoded[:n_control_bytes], encoded[n_control_bytes:], counts.sum()
            )


def _read_parts(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    with open_file(f"{folder}/ranks.bin") as file:
        ranked_ids = np.frombuffer(file.read(), "<u4")
    for part in (part for batch in batches for part in batch.to_pylist()):
        path = f"{folder}/{part['file']}"
        start = part["offset"]
        for doc_ids, counts, ranks in _read_frames(path):
            ids = ranked_ids.take(ranks)
            offsets = lengths_to_offsets(counts)
            if packed:
                ids_column = from_byte_buffer(ids, offsets).cast(pa.binary())
            else:
                ids_column = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": counts,
                    "ids": ids_column,
                }
            )
            start += len(ids)
        if start != part["offset"] + part["n_tokens"]:
            raise ValueError(f"{path} is damaged: it has been cut short")
