"""Tests comparing the pruned top-k inner product search with brute-force scoring of all pairs."""

import numpy as np
import pytest

from mailtremor.llm import search
from mailtremor.llm.search import quantize, top_inner_products
from mailtremor.llm.tables import SCHEMAS
from tests.llm.corpus import create_partitioned_df, sort_rows, with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int, skip_own_id: bool = True
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        eligible = [row for row in candidates if row[0] != query_id or not skip_own_id]
        ranked = sorted(
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(hits)


def sample(kind: str) -> np.ndarray:
    rng = np.random.default_rng(1)
    if kind == "skewed":
        return (
            rng.normal(size=(1_500, 12))
            * 0.6 ** np.arange(12)
            * rng.lognormal(5, 1, (1_500, 1))
        )
    if kind == "tied":
        return rng.integers(-1, 2, (1_500, 3))
    return rng.integers(0, 3, (1_500, 8)) + 10**9


@pytest.mark.parametrize("kind", ["skewed", "tied", "beyond doubles"])
def test_matches_brute_force_across_multiple_bands_and_blocks(spark, kind):
    rows = list(enumerate(sample(kind).astype(int).tolist()))
    dim = len(rows[0][1])
    vectors_df = create_partitioned_df(spark, VECTOR_SCHEMA, rows)
    limits = {"band_components": 600 * dim, "query_block_components": 20 * dim}
    result = top_inner_products(
        vectors_df.filter("vec_id % 30 = 0"), vectors_df, 10, **limits
    )
    assert sort_rows(result.collect()) == brute_force_top_k(rows[::30], rows, 10)


@pytest.mark.parametrize("marks", [1_024, 7])
def test_low_norm_candidates_are_sent_only_to_blocks_that_need_them(
    spark, monkeypatch, marks
):
    candidates_sent = spark.sparkContext.accumulator(0)
    original_search = search._BandScan.search

    def search_spy(scan, block, band):
        candidates_sent.add(len(band))
        return original_search(scan, block, band)

    monkeypatch.setattr(search._BandScan, "search", search_spy)
    monkeypatch.setattr(search, "_LENGTH_MARKS", marks)
    rows = list(enumerate(sample("skewed").astype(int).tolist()))
    # A zero vector ties with every candidate, so these ten queries must scan all bands.
    query_rows = [*rows[:40], *((-i, [0] * 12) for i in range(1, 11))]
    limits = {"band_components": 100 * 12, "query_block_components": 10 * 12}
    result = top_inner_products(
        create_partitioned_df(spark, VECTOR_SCHEMA, query_rows),
        create_partitioned_df(spark, VECTOR_SCHEMA, rows),
        3,
        **limits,
    )
    assert sort_rows(result.collect()) == brute_force_top_k(query_rows, rows, 3)
    assert len(rows) < candidates_sent.value < 3 * len(rows)


@pytest.mark.parametrize(("k", "skip_own_id"), [(2, True), (20, False)])
def test_handles_edge_case_vectors(spark, k, skip_own_id):
    rows = [
        (1, [5, 5]),
        (2, [0, 0]),
        (3, []),
        (4, [-9, -9, 4]),
        (5, [1]),
        (-6, [5, 5]),
        (7, [-1, -1]),
    ]
    vectors_df = create_partitioned_df(
        spark,
        VECTOR_SCHEMA,
        [*rows, rows[0], (None, [9, 9]), (8, None), (9, [1, None])],
    )
    result = top_inner_products(
        vectors_df, vectors_df, k, skip_own_id=skip_own_id, band_components=9
    )
    assert sort_rows(result.collect()) == brute_force_top_k(
        rows, [*rows, rows[0]], k, skip_own_id
    )


def test_only_finite_embeddings_are_quantized(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [float("nan")]),
        (5, [float("-inf")]),
        (6, []),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            create_partitioned_df(spark, SCHEMAS["embeddings"], rows)
        ),
        1024,
    )
    assert sort_rows(vectors_df.collect()) == [(1, [512, -1]), (6, [])]


def test_empty_input_or_single_vector_returns_no_rows(spark):
    empty_df = create_partitioned_df(spark, VECTOR_SCHEMA, [])
    single_df = create_partitioned_df(spark, VECTOR_SCHEMA, [(1, [1])])
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_raises_when_scores_would_overflow(spark):
    overflow_df = create_partitioned_df(
        spark, VECTOR_SCHEMA, [(1, [2**32]), (2, [2**32])]
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(overflow_df, overflow_df)
