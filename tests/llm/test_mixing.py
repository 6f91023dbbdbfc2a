"""Tests for source mixing: targets, exact totals, and consistency between blocks and planned usage."""

import re
from collections import Counter

import numpy as np
import pytest

from mailtremor.llm import queries
from mailtremor.llm.mixing import mix_sources, permute, allocate_by_weight
from tests.llm.corpus import documents, sort_rows, make_edge_case_rows

SOURCES = ["hot", "hot", "hot", "Zebra", "émigré", None, "", "hot", "tiny"]
ROWS = [
    (
        doc_id,
        " ".join(f"{doc_id}/{pos}" for pos in range(doc_id * 7 % 45)),
        "en",
        SOURCES[doc_id % len(SOURCES)],
    )
    for doc_id in range(120)
]


def run_mix_sources(spark, rows=ROWS, **options):
    settings = {
        "total": 1.5,
        "max_epochs": 2,
        "block_words": 8,
        "shard_blocks": 10,
    } | options
    return mix_sources(documents(spark, rows), (5, 2, 1), **settings)


@pytest.fixture(scope="module")
def mix(spark):
    return run_mix_sources(spark)


def assert_targets_are_met(usage, max_epochs=2):
    for source in {row.source for row in usage}:
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 0.5
    assert all(0 <= row.taken <= max_epochs * row.size for row in usage)


def test_allocation_redistributes_excess_within_limits():
    weights = np.array([5.0, 2, 1, 1, 0])
    limits = np.array([10, 30, 99, 99, 99])
    assert allocate_by_weight(100, weights, limits).tolist() == [10, 30, 30, 30, 0]
    assert allocate_by_weight(100, np.array([1.0, 1]), np.array([10, 0])).tolist() == [
        10,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permutation_contains_every_index_once(size):
    assert sorted(permute(np.arange(size), size, [1])) == list(range(size))


def test_permutations_are_uncorrelated_across_keys_and_with_input_order():
    first, second = (permute(np.arange(5_000), 5_000, [key]) for key in (1, 2))
    assert (
        np.abs(
            np.corrcoef([first, second, np.arange(5_000)])[np.triu_indices(3, 1)]
        ).max()
        < 0.06
    )


def test_blocks_passages_and_usage_are_consistent(mix):
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    passages = mix.passages().collect()
    assert_targets_are_met(usage)
    block_word_counts = Counter(word for block in blocks for word in block.words)
    assert block_word_counts == Counter(
        word for row in passages for word in row.text.split()
    )
    assert max(block_word_counts.values()) == 2
    words_per_doc = Counter(
        int(word.split("/")[0]) for word in block_word_counts.elements()
    )
    assert words_per_doc == Counter({row.doc_id: row.taken for row in usage})
    assert all(
        ROWS[int(word.split("/")[0])][3] == block.source
        for block in blocks
        for word in block.words
    )
    assert (
        max(Counter(block.source for block in blocks if len(block.words) != 8).values())
        <= 2
    )
    assert mix.passages().columns == mix.documents.columns


def test_shards_are_balanced_with_varying_source_counts(mix):
    slots = mix.slots.collect()
    shard_sizes = Counter(row.shard for row in slots)
    contiguous_slots = {
        (shard, slot)
        for shard in range(len(shard_sizes))
        for slot in range(shard_sizes[shard])
    }
    assert {(row.shard, row.slot) for row in slots} == contiguous_slots
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 2
    largest_source = Counter(row.source_no for row in slots).most_common(1)[0][0]
    assert (
        len(
            set(
                Counter(
                    row.shard for row in slots if row.source_no == largest_source
                ).values()
            )
        )
        > 3
    )


def test_mix_depends_on_seed_but_not_row_order(spark, mix):
    assert sort_rows(run_mix_sources(spark, ROWS[::-1]).usage().collect()) == sort_rows(
        mix.usage().collect()
    )
    assert sort_rows(run_mix_sources(spark, seed=1).usage().collect()) != sort_rows(
        mix.usage().collect()
    )


def test_usage_includes_every_edge_case_row(spark):
    rows = [
        (doc_id, text, None, "blank" if not (text or "").strip() else None)
        for doc_id, text in make_edge_case_rows()
    ]
    mix = run_mix_sources(spark, rows, block_words=64, shard_blocks=500)
    usage = mix.usage().collect()
    expected_sizes = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, *_ in rows
    ]
    assert sort_rows(row[:2] for row in usage) == sort_rows(expected_sizes)
    assert_targets_are_met(usage)
    assert sum(
        len(row.text.encode().split()) for row in mix.passages().collect()
    ) == sum(row.taken for row in usage)


def test_named_weights_exclude_unlisted_sources(spark):
    passages = mix_sources(documents(spark, ROWS), {"tiny": 1, None: 1}).passages()
    assert sort_rows(row[:4] for row in passages.collect()) == [
        r for r in ROWS if r[3] in ("tiny", None) and r[1]
    ]


def test_mixed_sources_query_meets_targets(spark, small_tables):
    assert_targets_are_met(queries.mixed_sources(spark, small_tables).collect())


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = run_mix_sources(spark, rows)
    assert [tuple(row) for row in mix.usage().collect()] == [
        (1, 0, 0, 0.0, 0, None)
    ] * len(rows)
    assert mix.passages().count() == mix.blocks().count() == 0
