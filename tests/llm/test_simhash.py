"""Tests checking SimHash clusters against a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from mailtremor.llm import queries
from mailtremor.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    documents,
    mutate_text,
    create_partitioned_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    compute_component_ids,
    read_parquet_rows,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(
    ids: list, fingerprints: list[int], max_distance: int = 4
) -> list[tuple]:
    pairs = combinations(range(len(ids)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return sort_rows(zip(ids, fingerprints, compute_component_ids(ids, edges)))


def collect_unsigned_fingerprints(df) -> list[tuple]:
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in df.collect()
    )


@pytest.mark.parametrize(
    ("distance", "variants_per_bucket"),
    [(4, 2**22), (4, 20_000), (3, 2**22), (2, 3), (0, 99)],
)
def test_clusters_are_exact_regardless_of_bucket_splitting(
    spark, distance, variants_per_bucket
):
    rng, fingerprints = random.Random(distance), [
        0,
        2**64 - 1,
        2**63,
        0b1111,
        0b1111 << 60,
        0b11111 << 30,
    ]

    def flip_bits(value: int, n_bits: int, positions: range) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    for _ in range(3):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(12):
            fingerprints.append(
                flip_bits(
                    fingerprints[-1], rng.randint(distance, distance + 1), range(64)
                )
            )
    fingerprints += [
        flip_bits(fingerprints[-1], rng.randint(0, 5), range(20, 64)) for _ in range(80)
    ]
    signed_rows = [
        (doc_id, value - (value >> 63 << 64))
        for doc_id, value in enumerate(fingerprints)
    ]
    clusters_df = cluster_fingerprints(
        create_partitioned_df(spark, "doc_id long, fingerprint long", signed_rows),
        distance,
        variants_per_bucket,
    )
    assert collect_unsigned_fingerprints(clusters_df) == reference_clusters(
        list(range(len(fingerprints))), fingerprints, distance
    )


def test_edge_case_rows_match_reference_clusters(spark):
    rows = [
        *make_edge_case_rows(),
        *((i, mutate_text(generate_text(900, 1), i % 3, i)) for i in range(6)),
    ]
    expected = reference_clusters(
        [doc_id for doc_id, _ in rows], [reference_simhash(text) for _, text in rows]
    )
    assert (
        collect_unsigned_fingerprints(cluster_near_duplicates(documents(spark, rows)))
        == expected
    )


def test_simhash_query_clusters_every_document(spark, small_tables):
    rows = read_parquet_rows(small_tables, "documents")
    expected = reference_clusters(
        [row["doc_id"] for row in rows],
        [reference_simhash(row["text"]) for row in rows],
    )
    result = sort_rows(queries.simhash_classes(spark, small_tables).collect())
    assert result == [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third, fourth = (generate_text(300, seed) for seed in range(4))
    rows = [
        (5, first),
        (2, first.upper()),
        (None, first),
        (5, second),
        (5, second),
        (None, third),
        (None, third),
    ]
    input_df = documents(spark, [*rows, (7, fourth), (8, None), (9, "")])
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    expected = [(2, first.upper()), (5, second), (None, third), (7, fourth), (8, None)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
