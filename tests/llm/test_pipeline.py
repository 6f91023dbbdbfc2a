"""Per-stage and end-to-end tests for the corpus pipeline. The injected email addresses are synthetic."""

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from mailtremor.llm import recipe
from mailtremor.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.fixture(scope="module")
def pieces() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=recipe.get_tokenizer_path(recipe.PIECE_MODEL_FILE)
    )


def test_each_stage_applies_its_transformation(spark, pieces):
    rows = [(i, generate_text(300, i), "en", f"source {i % 3}") for i in range(30)]
    rows += [
        (40, "12345 !!!", "en", "source 0"),
        (41, rows[5][1].upper(), None, "source 0"),
    ]
    rows += [(42, f"{generate_text(300, 42)} ann.lee@example.com", None, "source 0")]
    docs_df, results = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())
    language_tagged, deduplicated, pseudonymized, mixed, encoded = results

    assert {(row.doc_id, row.lang) for row in language_tagged} == {
        (doc_id, "en") for doc_id in [*range(30), 41, 42]
    }
    assert sorted(row.doc_id for row in deduplicated) == [*range(30), 42]
    (changed,) = set(pseudonymized) - set(deduplicated)
    assert (
        changed.doc_id == 42
        and "ann.lee" not in changed.text
        and len(pseudonymized) == len(deduplicated)
    )
    words_per_source = Counter(row.source for row in mixed for _ in row.text.split())
    assert words_per_source == {
        "source 0": 2 * 3_301,
        "source 1": 4_900,
        "source 2": 2_450,
    }
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter((row.doc_id, pieces.decode(row.ids)) for row in encoded) == Counter(
        row[:2] for row in mixed
    )


@pytest.mark.parametrize(
    ("number", "rows_left"), [(0, 11), (1, 12), (2, 15), (3, None), (4, 15)]
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, number, rows_left):
    _, stage = corpus_pipeline.STAGES[number]
    result = stage(
        spark,
        documents(spark, [(*row, "en") for row in make_edge_case_rows()]),
        "unused",
    )
    assert number == 4 or result.columns == COLUMNS
    row_count = len(result.collect())
    assert 12 < row_count <= 24 if rows_left is None else row_count == rows_left
    assert stage(spark, documents(spark, []), "unused").collect() == []


def test_end_to_end_run_encodes_each_text_at_most_twice(spark, small_tables):
    result = corpus_pipeline.run(spark, small_tables).collect()
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(small_tables, "documents")
    }
    assert max(Counter(texts[row.doc_id] for row in result).values()) == 2
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in result)
