"""Tests comparing the streaming Viterbi search with the sentencepiece library and a brute-force search."""

import random
from functools import cache
from itertools import chain, cycle, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from mailtremor.llm import queries, recipe
from mailtremor.llm.pieces import SentencePieceCodec, PieceModel, Viterbi
from tests.llm.corpus import (
    documents,
    create_partitioned_df,
    make_edge_case_rows,
    read_parquet_rows,
)

FRAGMENTS = [*" \n\t.-=*aeé①日▁", "   ", "the", "tion", "ing", "--", "<s>", "12"]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
    ),
    max_size=3,
)


@cache
def models(kind: str) -> tuple[PieceModel, SentencePieceProcessor]:
    """Load the recipe's BPE model as both a PieceModel and a reference SentencePieceProcessor.

    For "unigram", first convert it to a unigram model with synthetic scores and no byte fallback.
    """
    proto = ModelProto.FromString(
        Path(recipe.get_tokenizer_path(recipe.PIECE_MODEL_FILE)).read_bytes()
    )
    if kind == "unigram":
        proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
            TrainerSpec.UNIGRAM,
            False,
        )
        proto.normalizer_spec.remove_extra_whitespaces = True
        del proto.pieces[3:259]
        rng = random.Random(1)
        for piece in proto.pieces:
            piece.score = -rng.randrange(200, 800) / 64
    return PieceModel(proto.SerializeToString()), SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )


@pytest.mark.parametrize("kind", ["bpe", "unigram"])
@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_ids_and_decoded_texts_match_sentencepiece(kind, texts):
    model, reference = models(kind)
    ids = model.to_ids(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    if kind == "bpe":
        assert model.to_texts(ids).to_pylist() == [
            text.replace("▁", " ") for text in texts
        ]


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-9, -1)),
    st.text("abc", max_size=80),
)
def test_streaming_viterbi_finds_optimal_path(scores, text):
    @cache
    def best_score(suffix: str) -> int:
        prefixes = [
            suffix[:length]
            for length in range(1, len(suffix) + 1)
            if length == 1 or suffix[:length] in scores
        ]
        return max(
            (
                scores.get(prefix, -20) + best_score(suffix[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    path = list(Viterbi(scores, -20).pieces(text))
    assert "".join(path) == text
    assert sum(scores.get(piece, -20) for piece in path) == best_score(text)


def test_emits_pieces_incrementally_for_unbounded_word():
    model, reference = models("bpe")
    pieces = list(islice(model.viterbi.pieces(chain(" ", cycle("thinking"))), 20))
    assert [piece.replace(" ", "▁") for piece in pieces] == reference.encode(
        "thinking" * 100, out_type=str
    )[:20]


def test_emits_no_pieces_before_paths_converge():
    viterbi = Viterbi(
        {"a": -9, "b": -5, "ab": -1, "ba": -1, "ac": -1, "bc": -1, "c": -50}, -99
    )
    assert list(viterbi.pieces("ab" * 40 + "ac"))[0] == "ab"
    assert list(viterbi.pieces("ab" * 40 + "c"))[0] == "a"


def test_encodes_edge_case_rows_and_checks_round_trip(spark):
    rows = [*make_edge_case_rows(), (1, "a literal ▁ comes back as a space")]
    result = recipe.encode(documents(spark, rows), ["doc_id", "text"]).collect()
    assert len(result) == len(rows)
    for row in result:
        assert row.ids == models("bpe")[1].encode(row.text or "")
        assert (row.n_tokens, row.round_trip) == (len(row.ids), row.doc_id != 1)


def test_decodes_edge_case_ids(spark):
    reference = models("bpe")[1]
    codec = SentencePieceCodec(
        spark, recipe.get_tokenizer_path(recipe.PIECE_MODEL_FILE)
    )
    cases = [
        ([1, *reference.encode("Hi é"), 2], "Hi é"),
        ([], ""),
        (None, None),
        ([5, None], None),
        ([258], "\ufffd"),
    ]
    decoded = (
        create_partitioned_df(spark, "ids array<int>, wanted string", cases)
        .select(codec.decode("ids"), "wanted")
        .collect()
    )
    assert [actual for actual, _ in decoded] == [expected for _, expected in decoded]


def test_piece_ids_query_encodes_every_document(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(small_tables, "documents")
    }
    result = queries.piece_ids(spark, small_tables).collect()
    assert {row.doc_id: row.ids for row in result} == {
        doc_id: models("bpe")[1].encode(texts[doc_id]) for doc_id in texts
    }
    assert all(row.round_trip for row in result)


def test_empty_input_returns_no_rows(spark):
    assert recipe.encode(documents(spark, []), ["doc_id"]).count() == 0
