"""Tests comparing repeated-passage removal with a brute-force index of all sliding windows."""

import random
import re
from collections import defaultdict

import pytest

from mailtremor.llm import queries
from mailtremor.llm.repeats import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_parquet_rows,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_remove_repeats(rows: list[tuple], window_size: int) -> list[tuple]:
    def iter_windows(doc_id, text):
        words = split_words(text) if doc_id is not None else []
        return enumerate(
            " ".join(words[pos : pos + window_size])
            for pos in range(len(words) - window_size + 1)
        )

    doc_ids_by_window, expected = defaultdict(set), []
    for doc_id, text in rows:
        for _, window in iter_windows(doc_id, text):
            doc_ids_by_window[window].add(doc_id)
    for doc_id, text in rows:
        repeated, removed = set(), set()
        for pos, window in iter_windows(doc_id, text):
            repeated.update(
                range(pos, pos + window_size)
                if len(doc_ids_by_window[window]) > 1
                else ()
            )
            removed.update(
                range(pos, pos + window_size)
                if min(doc_ids_by_window[window]) < doc_id
                else ()
            )
        remaining_words = [
            word for pos, word in enumerate(split_words(text)) if pos not in removed
        ]
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(repeated),
                len(removed),
                sorted(removed),
                remaining_words,
            )
        )
    return sort_rows(expected)


def normalize_result(result) -> list[tuple]:
    return sort_rows(
        (
            *row[:4],
            [pos for span in row.removed_spans for pos in range(*span)],
            split_words(row.text),
        )
        for row in result
    )


@pytest.mark.parametrize(
    ("size", "per_slice"), [(2, 512), (7, 512), (10, 3), (11, 512)]
)
def test_matches_brute_force_with_many_partial_matches(spark, size, per_slice):
    rng = random.Random(size)
    vocabulary = (
        "ab" if size > 8 else "abc" if size > 2 else [f"w{i}" for i in range(60)]
    )
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(50))))
        for doc_id in range(60)
    ]
    result = remove_repeated_passages(
        documents(spark, rows), size, suffixes_per_slice=per_slice
    ).collect()
    assert normalize_result(result) == brute_force_remove_repeats(rows, size)


def test_removes_50_word_repeats_but_keeps_49_word_repeats(spark):
    rows = make_edge_case_rows()
    for i in range(40):
        passage = generate_text(49 + i % 2, i % 8)
        rows.append(
            (i, f"{generate_text(i, 100 + i)} before{i}\n{passage}\n\nafter{i} ")
        )
    rows += [
        (50, generate_text(50, 1)),
        (51, "la " * 20_000),
        (52, "la " * 60),
        (None, "la " * 60),
    ]
    rows += [(53, f"{generate_text(80, 53)} " * 3)]
    result = remove_repeated_passages(documents(spark, rows)).collect()
    assert normalize_result(result) == brute_force_remove_repeats(rows, 50)

    texts = {row.doc_id: row.text for row in result}
    assert texts[9] == f"{generate_text(9, 109)} before9\nafter9 "
    assert texts[50] == texts[52] == ""
    assert all(
        (row.doc_id, row.text) in rows for row in result if not row.removed_words
    )


def test_deduplicated_passages_query_matches_brute_force(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_tables, "documents")
    ]
    assert normalize_result(
        queries.deduplicated_passages(spark, medium_tables).collect()
    ) == brute_force_remove_repeats(rows, 50)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
