"""SimHash near-duplicate detection using a meet-in-the-middle search over Hamming balls.

Two fingerprints differ in at most r bits if and only if flipping up to r/2 bits of each can make them
equal. Each fingerprint therefore emits all its variants within half the radius, and fingerprints with
colliding variants are linked. A fingerprint's variants that share their low bits are shuffled as one row,
keyed by those bits, and expanded by the receiving task. The bucket key widens as the corpus grows,
and widens further wherever a dense cluster of near duplicates causes bucket skew.
"""

from functools import partial
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    isnull,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from mailtremor.llm.batches import map_slices, concat_ranges
from mailtremor.llm.classes import with_connected_components
from mailtremor.operators.joins import broadcast_if_small, skew_join_summary
from mailtremor.sources.scratch import materialize, materialize_and_measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
VARIANTS_PER_BUCKET = 1 << 22

_FINGERPRINT_BITS = 64
_SEED = 42
_BITS_PER_SPLIT = 16
_ROWS_PER_TASK = 1 << 20
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column, as a long.

    Words are split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting duplicates. A text shorter than one
    shingle is treated as a single shingle. Null texts and texts without words hash to zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array(
            [_compute_fingerprint(text_bytes, shingle_words) for text_bytes in encoded],
            pa.int64(),
        )

    return map_slices(text, compute_fingerprints, "long")


def cluster_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Texts without words all
    have fingerprint zero, which is linked like any other. Duplicate rows are preserved. A row with a null
    id can still connect other rows; a component with only null ids has a null `component_id`.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest `doc_id` in each near-duplicate cluster, with all its columns.

    Null ids sort last. If rows in a cluster share an id, including exact duplicates, only one is kept.
    The join lookup holds only rows with a near duplicate, so when it is small it is broadcast to avoid shuffling text.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    clusters = cluster_near_duplicates(
        documents.select(row_key.alias("doc_id"), "text"),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    key_counts = clusters.groupBy(
        expr("doc_id AS identity"), expr("doc_id = component_id AS first")
    ).count()
    duplicate_keys = broadcast_if_small(
        key_counts.filter("NOT first OR count > 1").drop("count")
    )
    rows = documents.select(row_key.alias("identity"), struct("*").alias("row"))
    deduplicated = rows.join(duplicate_keys, "identity", "left_anti")
    tied_keys = duplicate_keys.filter("first")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            rows.join(tied_keys, "identity", "left_semi").dropDuplicates(["identity"])
        )
    return deduplicated.select("row.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    variants_per_bucket: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Add `component_id` to materialized rows of `doc_id` and `fingerprint`. Each distinct fingerprint is searched once."""
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "max_distance must be from 0 to 6; beyond that the balls are too large to list"
        )
    distinct_fingerprints, metrics = materialize_and_measure(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("count")
        ),
        size=F.count("*"),
    )
    flip_masks = _hamming_ball(_FINGERPRINT_BITS, (max_distance + 1) // 2)
    buckets = _bucket_variants(
        distinct_fingerprints.select("fingerprint"),
        metrics["size"],
        flip_masks,
        variants_per_bucket,
    )

    def find_edges(bucket: pa.Table) -> pa.Table:
        return _link_collisions(bucket, flip_masks, max_distance)

    edges = buckets.groupBy("bits", "bucket").applyInArrow(find_edges, "a long, b long")
    components = with_connected_components(distinct_fingerprints, "fingerprint", edges)
    joined = skew_join_summary(
        fingerprints, components, "fingerprint", spread_by="doc_id"
    )
    return joined.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hash_batch)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _hamming_ball(bits: int, radius: int) -> np.ndarray:
    """Return every mask with at most `radius` of the lowest `bits` bits set, in ascending order of popcount."""
    flips = (
        positions
        for count in range(radius + 1)
        for positions in combinations(range(bits), count)
    )
    return np.array(
        [sum(1 << bit for bit in positions) for positions in flips], np.uint64
    )


def _bucket_variants(
    fingerprints: DataFrame,
    num_fingerprints: int,
    flip_masks: np.ndarray,
    max_variants: int,
) -> DataFrame:
    """Bucket the variants. Each row represents all variants of a `fingerprint` whose lowest `bits` equal `bucket`.

    A bucket holds at most `max_variants` variants, unless they are all identical, in which case it holds at most one per mask.
    """
    radius = int(np.bitwise_count(flip_masks[-1]))
    # Uniform data fills buckets to 1/8 of the limit. `_link_collisions` needs enough bits to store a mask index.
    bits = min(
        _FINGERPRINT_BITS,
        max(
            len(flip_masks).bit_length(),
            (8 * num_fingerprints * len(flip_masks) // max_variants).bit_length(),
        ),
    )
    split_buckets = partial(_split_buckets, radius=radius)
    # Each small input row explodes into many, so size the partitions by output row count.
    num_partitions = (
        1 + num_fingerprints * len(_hamming_ball(bits, radius)) // _ROWS_PER_TASK
    )
    unsplit = fingerprints.repartition(num_partitions, "fingerprint").selectExpr(
        "fingerprint", "0L AS bucket", "0 AS flipped"
    )
    rows = split_buckets(unsplit, 0, bits)
    finalized = rows.limit(0)
    while bits < _FINGERPRINT_BITS:
        variant_counts = [
            sum(
                comb(_FINGERPRINT_BITS - bits, extra_flips)
                for extra_flips in range(radius - used_flips + 1)
            )
            for used_flips in range(radius + 1)
        ]
        bucket_sizes = rows.groupBy("bucket").agg(
            F.sum(lit(variant_counts)[col("flipped")]).alias("load")
        )
        skewed_buckets = broadcast_if_small(
            bucket_sizes.filter(col("load") > max_variants).select("bucket"),
            max_rows=4_000_000,
        )
        if skewed_buckets.isEmpty():
            break
        finalized = finalized.unionByName(
            rows.join(skewed_buckets, "bucket", "left_anti")
        )
        wider = min(_FINGERPRINT_BITS, bits + _BITS_PER_SPLIT)
        rows, bits = (
            split_buckets(
                materialize(rows.join(skewed_buckets, "bucket", "left_semi")),
                bits,
                wider,
            ),
            wider,
        )
    return finalized.unionByName(rows).select("bits", "bucket", "fingerprint")


def _split_buckets(rows: DataFrame, bits: int, wider: int, radius: int) -> DataFrame:
    """Split buckets by widening the key from the variants' lowest `bits` bits to their lowest `wider` bits."""
    added_key_bits = shiftrightunsigned(
        shiftleft("fingerprint", _FINGERPRINT_BITS - wider),
        _FINGERPRINT_BITS - wider + bits,
    )
    return (
        rows.select(
            "*",
            explode(
                expr(
                    f"array({', '.join(f'{mask}L' for mask in _hamming_ball(wider - bits, radius))})"
                )
            ),
        )
        .select(
            "fingerprint",
            col("bucket")
            .bitwiseOR(shiftleft(added_key_bits.bitwiseXOR(col("col")), bits))
            .alias("bucket"),
            (col("flipped") + bit_count("col")).alias("flipped"),
            lit(wider).cast("byte").alias("bits"),
        )
        .filter(col("flipped") <= radius)
    )


def _link_collisions(
    bucket: pa.Table, flip_masks: np.ndarray, max_distance: int
) -> pa.Table:
    """Return the edges of a spanning forest over the fingerprints that collide in a bucket."""
    key_mask = np.uint64((1 << bucket["bits"][0].as_py()) - 1)
    bucket_key = bucket["bucket"].to_numpy().view(np.uint64)[0]
    fingerprints = np.sort(bucket["fingerprint"].to_numpy().view(np.uint64))

    # All variants in the bucket have the same low bits, so reuse those bits to store the mask index.
    order = np.argsort(flip_masks & key_mask)
    mask_keys = flip_masks[order] & key_mask
    indexed_masks = flip_masks[order] & ~key_mask | order.astype(np.uint64)
    starts, ends = (
        np.searchsorted(mask_keys, fingerprints & key_mask ^ bucket_key, side)
        for side in ("left", "right")
    )
    variants = (
        np.repeat(fingerprints & ~key_mask, ends - starts)
        ^ indexed_masks[concat_ranges(starts, ends - starts)]
    )
    variants.sort()

    # Pair each colliding fingerprint with the one nearest to the shared variant, which sorts first.
    collision_idx = np.flatnonzero(variants[1:] ^ variants[:-1] <= key_mask) + 1
    pairs = variants[
        np.stack(
            [
                np.searchsorted(variants, variants[collision_idx] & ~key_mask),
                collision_idx,
            ]
        )
    ]
    pairs = (pairs & ~key_mask | bucket_key) ^ flip_masks[pairs & key_mask]
    pairs = pairs[:, np.bitwise_count(pairs[0] ^ pairs[1]) <= max_distance]

    # Emit each connected component as a binary tree to avoid both high-degree nodes and long paths.
    roots = _find_component_roots(
        len(fingerprints), np.searchsorted(fingerprints, pairs)
    )
    members = fingerprints[np.argsort(roots, kind="stable")].view(np.int64)
    roots = np.sort(roots)
    component_starts = np.searchsorted(roots, roots)
    children = np.flatnonzero(component_starts != np.arange(len(component_starts)))
    return pa.table(
        {
            "a": members[(component_starts[children] + children - 1) // 2],
            "b": members[children],
        }
    )


def _find_component_roots(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
        edges = roots[edges]
    return roots
