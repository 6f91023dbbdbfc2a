"""Tests for token files, using the tokenizers library as a reference, and for their variable-byte encoding."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from mailtremor.llm import chunks, queries, recipe, vbyte
from mailtremor.llm.token_files import (
    LibraryEncoder,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)

FRAGMENTS = [
    *" \t\n\r'.,<|>sdtréX9\u00a0\u2003\u3000\x1c\x85日",
    "  ",
    "'ll",
    "<|endoftext|>",
    " word",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return recipe.get_tokenizer_path(recipe.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def library(vocabulary) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> LibraryEncoder:
    return LibraryEncoder(Path(vocabulary).read_text(encoding="utf-8"))


def encode_text(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(
        st.one_of(
            st.integers(0, 2**32 - 1),
            st.sampled_from([255, 256, 65_535, 65_536, 2**24 - 1, 2**24]),
        )
    )
)
def test_vbyte_round_trips(values):
    assert (
        vbyte.decode(*vbyte.encode(np.array(values, np.uint32)), len(values)).tolist()
        == values
    )


def test_vbyte_separates_control_bytes_from_data():
    control, data = vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 11]))
    assert (control.tolist(), data.tolist()) == (
        [0b11_10_01_00, 0],
        [*range(1, 12), 0, 0, 0],
    )


@settings(max_examples=1_000, deadline=None)
@example(["a\n\n", "0", "b\n\n<|endoftext|>", "c\n\nd \u00a0e"])
@given(
    st.lists(
        st.one_of(
            st.none(), st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)
        ),
        max_size=4,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        encode_text(library, t) for t in texts
    ]


def test_encoding_is_unchanged_when_cache_is_full(encoder, library, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 1_000)
    for text in (generate_text(200, seed) for seed in range(3)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_text(
            library, text
        )


@pytest.mark.parametrize("name", [recipe.BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_in_order(spark, tmp_path, name):
    rows = [*make_edge_case_rows(), (-5, "negative id"), (2**62, "large id")]
    tokenizer_path = recipe.get_tokenizer_path(name)
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_path, end_id=70_000
    )
    stored = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = sort_rows(
        (doc_id, [*encode_text(tokenizer, text), 70_000]) for doc_id, text in rows
    )
    assert sort_rows((row.doc_id, row.ids) for row in stored) == expected
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    token_counts = Counter(token for _, ids in expected for token in ids)
    tokens_by_frequency = sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        np.fromfile(tmp_path / "ranks.bin", "<u4")[: len(token_counts)].tolist()
        == tokens_by_frequency
    )


def test_stored_tokens_query_checksums_every_document(spark, small_tables, library):
    expected, start = [], 0
    for row in sorted(
        read_parquet_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array([*encode_text(library, row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sort_rows(queries.stored_tokens(spark, small_tables).collect()) == expected


def test_empty_input_returns_no_rows(spark, tmp_path, vocabulary):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_read_raises_on_corrupted_file(spark, tmp_path, vocabulary):
    write_token_files(
        documents(spark, [(1, generate_text(50, 1))]), str(tmp_path), vocabulary
    )
    (part_file,) = tmp_path.glob("part-*.bin")
    # Corrupt the file in two ways: overwrite the last byte, then truncate it to zero length.
    for corrupted_bytes in (part_file.read_bytes()[:-1] + b"\xfe", b""):
        part_file.write_bytes(corrupted_bytes)
        with pytest.raises(PythonException, match="damaged"):
            read_token_files(spark, str(tmp_path)).collect()
