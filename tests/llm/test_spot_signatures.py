"""Tests checking spot signatures against a pure-Python reference, and their clusters against brute force."""

from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from mailtremor.llm import queries, spot_signatures
from mailtremor.llm.spot_signatures import (
    SpotSigs,
    symmetric_difference_lower_bound,
    fingerprint,
    jaccard,
    is_jaccard_match,
    cluster_by_signatures,
    parities,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    create_partitioned_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    read_parquet_rows,
)


def plain_signatures(text: str | None, scheme: SpotSigs = SpotSigs()) -> set[tuple]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())

    def build_chain(pos: int) -> list[str]:
        content_words = [
            word for word in words[pos : pos + 60] if word not in scheme.anchors
        ]
        return content_words[scheme.distance - 1 :: scheme.distance][: scheme.chain]

    anchored = {
        (word, *build_chain(pos))
        for pos, word in enumerate(words)
        if word in scheme.anchors
    }
    lookback_windows = [
        words[max(0, pos - scheme.reach) : pos + 1] for pos in range(len(words))
    ]
    starts = [
        pos
        for pos, window in enumerate(lookback_windows)
        if pos == 0 or scheme.anchors.isdisjoint(window)
    ]
    return anchored | {tuple(build_chain(pos)) for pos in starts} or {(text,)} - {
        ("",),
        (None,),
    }


def reference_jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left | right else 1.0


def brute_force_clusters(rows: list[tuple], threshold: float) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    signature_sets = [plain_signatures(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if reference_jaccard(signature_sets[a], signature_sets[b]) >= threshold
    ]
    return sort_rows(zip(ids, compute_component_ids(ids, edges)))


def test_signature_chains_skip_stopwords():
    text = "At a rally, the new mayor of the city spoke."
    assert plain_signatures(text) == {
        *[("rally", "new"), ("at", "rally", "new"), ("a", "rally", "new")],
        *[("the", "new", "mayor"), ("of", "city", "spoke"), ("the", "city", "spoke")],
    }


@pytest.mark.parametrize(
    "scheme", [SpotSigs(), SpotSigs(frozenset({"the", "is"}), chain=3, distance=2)]
)
def test_jaccard_similarity_matches_reference(spark, scheme):
    texts = [
        *EDGE_CASE_TEXTS,
        "no anchors here",
        "no anchors there",
        *(mutate_text(generate_text(200, 1), 3 * n, n) for n in range(5)),
    ]
    pairs_df = create_partitioned_df(
        spark, "a string, b string", [*combinations(texts, 2), *zip(texts, texts)]
    )
    signatures_df = pairs_df.withColumns(
        {"x": scheme.signatures("a"), "y": scheme.signatures("b")}
    )
    same_fingerprint = fingerprint("x") == fingerprint("y")
    result = signatures_df.select(
        "a",
        "b",
        F.size("x"),
        jaccard("x", "y"),
        is_jaccard_match("x", "y"),
        same_fingerprint,
    )
    for a, b, *actual in result.collect():
        x = plain_signatures(a, scheme)
        y = plain_signatures(b, scheme)
        assert actual == [
            len(x),
            reference_jaccard(x, y),
            reference_jaccard(x, y) >= 0.8,
            x == y,
        ]


def make_menu_text(
    n_words: int, anchor_pos: int | None = None, stem: str = "item"
) -> str:
    items = [f"{stem}{i}" for i in range(n_words)]
    return " | ".join(
        items
        if anchor_pos is None
        else [*items[:anchor_pos], "the", *items[anchor_pos:]]
    )


def test_anchorless_text_still_matches_after_inserting_one_anchor(spark):
    pairs_df = create_partitioned_df(
        spark,
        "a string, b string",
        [(make_menu_text(30), make_menu_text(30, pos)) for pos in range(31)],
    )
    signatures_df = pairs_df.select(
        SpotSigs().signatures("a").alias("x"), SpotSigs().signatures("b").alias("y")
    )
    assert [
        is_match
        for (is_match,) in signatures_df.select(is_jaccard_match("x", "y")).collect()
    ] == [True] * 31


def test_anchorless_span_contributes_signatures_at_any_position(spark):
    templates = [
        "the {}",
        "{} the",
        f"{generate_text(20, 1)} {{}} {generate_text(20, 2)}",
    ]
    shared_prefix_texts = (
        make_menu_text(90),
        f"{make_menu_text(60)} | {make_menu_text(30, stem='other')}",
    )
    pairs_df = create_partitioned_df(
        spark,
        "a string, b string",
        [tuple(map(template.format, shared_prefix_texts)) for template in templates],
    )
    signatures_df = pairs_df.select(
        SpotSigs().signatures("a").alias("x"), SpotSigs().signatures("b").alias("y")
    )
    for size, similarity in signatures_df.select(
        F.size("x"), jaccard("x", "y")
    ).collect():
        assert size > 80 and 0.4 < similarity < 0.65


def test_parity_lower_bound_holds_and_is_tight_for_small_differences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3_000, 2),
        *(mutate_text(generate_text(200, 1), n, n) for n in range(12)),
    ]
    pairs_df = create_partitioned_df(
        spark, "a string, b string", list(combinations(texts, 2))
    )
    signatures_df = pairs_df.select(
        SpotSigs().signatures("a").alias("x"), SpotSigs().signatures("b").alias("y")
    )
    bounds_df = signatures_df.withColumn(
        "bound", symmetric_difference_lower_bound(parities("x"), parities("y"))
    )
    results = [(bound, len(set(x) ^ set(y))) for x, y, bound in bounds_df.collect()]
    assert all(bound <= difference for bound, difference in results)
    bounds, differences = zip(*(pair for pair in results if pair[1] < 30))
    assert sum(bounds) > 0.85 * sum(differences) > 0


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_clusters_match_brute_force(spark, threshold):
    rows = [
        (i, mutate_text(generate_text(60 + i % 4 * 9, i % 5), i % 7, i))
        for i in range(200)
    ]
    rows += [
        (300 + i, f"{generate_text(50, 7)} {generate_text(i, i)}") for i in range(40)
    ] + make_edge_case_rows()
    assert sort_rows(
        cluster_by_signatures(documents(spark, rows), threshold).collect()
    ) == brute_force_clusters(rows, threshold)


def test_only_candidate_sets_are_indexed(spark, monkeypatch):
    indexed_sizes = []
    original_inverted_index = spot_signatures._inverted_index

    def inverted_index_spy(sets_df, threshold):
        indexed_sizes.extend(
            size for (size,) in sets_df.select(F.size("signatures")).collect()
        )
        return original_inverted_index(sets_df, threshold)

    monkeypatch.setattr(spot_signatures, "_inverted_index", inverted_index_spy)
    at_threshold = [make_menu_text(41), make_menu_text(49)]
    below_threshold = [
        make_menu_text(41, stem="other"),
        make_menu_text(50, stem="other"),
    ]
    assert reference_jaccard(*map(plain_signatures, at_threshold)) == 0.8
    assert reference_jaccard(*map(plain_signatures, below_threshold)) == 40 / 51
    with_footer = [
        f"{generate_text(100, seed)} {generate_text(50, 99)}" for seed in range(40)
    ]
    rows = list(
        enumerate([*at_threshold, *below_threshold, *with_footer, *with_footer[:10]])
    )
    assert sort_rows(
        cluster_by_signatures(documents(spark, rows)).collect()
    ) == brute_force_clusters(rows, 0.8)
    assert sorted(indexed_sizes) == [41, 41, 49, 50]


def test_spot_signature_query_clusters_every_document(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(small_tables, "documents")
    ]
    assert sort_rows(
        queries.spot_signature_classes(spark, small_tables).collect()
    ) == brute_force_clusters(rows, 0.8)


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_signatures(documents(spark, [])).count() == 0
