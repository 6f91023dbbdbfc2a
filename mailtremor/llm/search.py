"""Exact maximum inner product search (MIPS).

Candidates are scanned in descending order of norm, so a query terminates as soon as its norm times the
candidate's falls below its k-th best score. Until then, inner products are accumulated in the basis of
the candidates' singular vectors, where the leading coordinates contribute the most, and a pair is pruned
once its partial sum plus the product of the residual norms cannot reach that score (Li, Chan,
Yiu and Mamoulis, "FEXIPRO: fast and exact inner product retrieval in recommender systems", SIGMOD
2017). Both bounds follow from the Cauchy-Schwarz inequality. The remaining pairs are scored in integers.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    forall,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
)

from mailtremor.llm.batches import split_batches
from mailtremor.llm.ordering import with_offsets
from mailtremor.operators.joins import broadcast_if_small
from mailtremor.operators.ranking import get_top_n
from mailtremor.sources.scratch import materialize, materialize_and_measure

BAND_COMPONENTS = 1 << 20
QUERY_BLOCK_COMPONENTS = 1 << 20

_LENGTH_MARKS = 1_024
_TILE_QUERIES = 256
_TILE_CANDIDATES = 512
_PAIR_BATCH_SIZE = 4_096
_PRUNING_STEPS = 4
_SPARSE_SURVIVOR_FRACTION = 1 / 64
# Bounds are relaxed by this fraction of the product of the norms, so rounding errors never prune a valid pair.
_EPSILON = 1e-9
_NO_SCORE = np.iinfo(np.int64).min
_HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantized to an integer `vector`, using floor(scale * x).

    Embeddings that are null, or contain a null or non-finite component, are dropped.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    band_components: int = BAND_COMPONENTS,
    query_block_components: int = QUERY_BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the `rank`, `vec_id` and `score` of the top `k` candidates per `query_id`, or of all if there are fewer.

    Both inputs have `vec_id` and an integer `vector`; rows where either is null are ignored. Ties go to
    the smaller id, and vectors with fewer dimensions are zero-padded. Candidates are not deduplicated.
    Queries are deduplicated by id, keeping the smallest vector. Scores must fit in 64 bits.

    Candidates are partitioned into bands by norm and queries into blocks, each with a bounded number of
    components. The band with the largest norms is searched first, and its scores determine which other
    bands each query must scan. Queries that need a similar number of bands share a block, and each band
    is replicated only to the blocks that need it.
    """
    candidates, candidate_stats = _materialize_with_norms(candidates)
    queries, query_stats = _materialize_with_norms(
        queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    if query_stats["longest"] * candidate_stats["longest"] >= 2**63:
        raise ValueError(
            "The vectors are too long for their inner products to fit 64 bits"
        )
    width = max(query_stats["width"], candidate_stats["width"], 1)
    band_size = max(1, band_components // width)
    num_bands = ceil(candidate_stats["count"] / band_size)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        ceil(query_stats["count"] * width / query_block_components),
        min(parallelism, query_stats["count"] // 128),
        1,
    )

    banded_candidates = _assign_groups(candidates, "band", band_size, desc("length"))
    queries = queries.withColumn("block", pmod(F.hash("vec_id"), lit(num_blocks)))
    scan = _BandScan(_singular_vectors(candidates, width), k, skip_own_id)

    def search_bands(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        query_df = query_df.select("band", "block", "vec_id", "vector", "floor")
        candidate_df = candidate_df.selectExpr(
            "band", "explode(sequence(0, blocks - 1)) AS block", "vec_id", "vector"
        )
        return (
            query_df.groupBy("band", "block")
            .cogroup(candidate_df.groupBy("band", "block"))
            .applyInArrow(lambda block, band: scan.search(block, band), _HIT_SCHEMA)
        )

    first_band = banded_candidates.filter("band = 0").withColumn(
        "blocks", lit(num_blocks)
    )
    hits = search_bands(
        queries.withColumns({"band": lit(0), "floor": lit(_NO_SCORE)}), first_band
    )
    if num_bands > 1:
        hits = materialize(hits)
        kth_score = when(count("*") == k, F.min("score"))
        thresholds = hits.groupBy(col("query_id").alias("vec_id")).agg(
            kth_score.alias("floor")
        )
        pending_queries = materialize(
            queries.join(thresholds, "vec_id", "left")
            .withColumn("floor", coalesce("floor", lit(_NO_SCORE)))
            .withColumn(
                "last_band",
                _last_required_band(banded_candidates, num_bands, band_size),
            )
            .filter("last_band > 0")
        )
        pending_queries = _assign_groups(
            pending_queries,
            "block",
            max(1, ceil(query_stats["count"] / num_blocks)),
            desc("last_band"),
        )
        exploded_bands = explode(sequence(lit(1), "last_band"))
        block_bands = (
            pending_queries.groupBy("block")
            .agg(F.max("last_band").alias("last_band"))
            .withColumn("band", exploded_bands)
        )
        blocks_per_band = broadcast_if_small(
            block_bands.groupBy("band").agg((F.max("block") + 1).alias("blocks"))
        )
        hits = hits.union(
            search_bands(
                pending_queries.withColumn("band", exploded_bands),
                banded_candidates.join(blocks_per_band, "band"),
            )
        )
    top_hits = get_top_n(hits, k, [desc("score"), "vec_id"], ["query_id"])
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _assign_groups(
    vectors: DataFrame, name: str, size: int, order: Column
) -> DataFrame:
    """Split rows sorted by `order` into consecutive groups of `size`, storing the group index in column `name`."""
    numbered = with_offsets(vectors.withColumn("one", lit(1)), "one", order, "vec_id")
    return numbered.withColumn(name, expr(f"CAST(offset DIV {size} AS INT)"))


def _last_required_band(
    banded_candidates: DataFrame, num_bands: int, band_size: int
) -> Column:
    """Return the last band whose norms allow a query with norm `length` to reach its score threshold, `floor`.

    At most `_LENGTH_MARKS` norms are sampled, so the result may be an overestimate but never an underestimate.
    """
    stride = ceil(num_bands / _LENGTH_MARKS)
    sampled_norms = (
        banded_candidates.filter(col("offset") % (stride * band_size) == 0)
        .select("length")
        .toArrow()["length"]
        .to_numpy()
    )
    eligible_norms = F.filter(
        lit(sampled_norms),
        lambda norm: col("length") * norm * (1 + _EPSILON) >= col("floor"),
    )
    return least(F.size(eligible_norms) * stride, lit(num_bands)) - 1


def _materialize_with_norms(vectors: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    return materialize_and_measure(
        vectors.selectExpr(
            "CAST(vec_id AS LONG)",
            "CAST(vector AS ARRAY<LONG>)",
            "sqrt(aggregate(vector, 0D, (squares, x) -> squares + double(x) * x)) AS length",
        ).filter("vec_id IS NOT NULL AND length IS NOT NULL"),
        count=expr("count(*)"),
        width=expr("coalesce(max(size(vector)), 0)"),
        longest=expr("coalesce(max(length), 0)"),
    )


def _singular_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the right singular vectors of the row matrix, as columns in descending order of singular value."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in split_batches(batches, "vector"):
            matrix = _to_matrix(batch["vector"], width).astype(float)
            gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.take(flat_indices)}
        )

    gram_entries = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell long, product double"
    )
    gram_entries = (
        gram_entries.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    lower_triangle = np.zeros((width, width))
    lower_triangle.put(
        gram_entries["cell"].to_numpy(), gram_entries["product"].to_numpy()
    )
    return np.linalg.eigh(lower_triangle).eigenvectors[:, ::-1].copy()


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _Vectors:
    """Vectors in `exact` integer and `rotated` form. `remains` holds the residual norm from each coordinate onward."""

    ids: np.ndarray
    exact: np.ndarray
    rotated: np.ndarray
    remains: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, rotation: np.ndarray) -> "_Vectors":
        exact = _to_matrix(table["vector"].combine_chunks(), len(rotation))
        rotated = exact @ rotation
        squares = np.pad(rotated**2, ((0, 0), (0, 1)))
        return cls(
            table["vec_id"].to_numpy(),
            exact,
            rotated,
            np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]),
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.remains[:, 0]

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        return _Vectors(
            self.ids[rows], self.exact[rows], self.rotated[rows], self.remains[rows]
        )


@dataclass(frozen=True)
class _BandScan:
    """Top-k search of one query block against one candidate band."""

    rotation: np.ndarray
    k: int
    skip_own_id: bool

    def search(self, block: pa.Table, band: pa.Table) -> pa.Table:
        """Return each query's top `k` hits that score at least its `floor` threshold."""
        queries = _Vectors.of(block, self.rotation)
        candidates = _Vectors.of(band, self.rotation)
        candidates = candidates[np.argsort(-candidates.lengths)]
        thresholds = block["floor"].to_numpy().copy()
        hits = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(thresholds), _TILE_QUERIES):
            tile = slice(start, start + _TILE_QUERIES)
            hits.append(self._best(queries[tile], thresholds[tile], candidates))
        return pa.table(
            list(np.concatenate(hits, axis=1)), ["query_id", "vec_id", "score"]
        )

    def _best(
        self, queries: _Vectors, thresholds: np.ndarray, candidates: _Vectors
    ) -> np.ndarray:
        top_k = np.zeros((3, 0), np.int64)
        for start in range(0, len(candidates.ids), _TILE_CANDIDATES):
            tile = candidates[start : start + _TILE_CANDIDATES]
            active = np.flatnonzero(
                queries.lengths * tile.lengths[0] * (1 + _EPSILON) >= thresholds
            )
            if not len(active):
                break
            rows, columns = self._survivors(queries[active], thresholds[active], tile)
            hits = [top_k]
            for offset in range(0, len(rows), _PAIR_BATCH_SIZE):
                query_idx = active[rows[offset : offset + _PAIR_BATCH_SIZE]]
                candidate_idx = columns[offset : offset + _PAIR_BATCH_SIZE]
                scores = np.einsum(
                    "ij,ij->i", queries.exact[query_idx], tile.exact[candidate_idx]
                )
                hits.append(
                    np.stack([query_idx, tile.ids[candidate_idx], scores])[
                        :, scores >= thresholds[query_idx]
                    ]
                )
            top_k = np.concatenate(hits, axis=1)
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
            thresholds[top_k[0, ranks == self.k - 1]] = top_k[2, ranks == self.k - 1]
            top_k = top_k[:, ranks < self.k]
        top_k[0] = queries.ids[top_k[0]]
        return top_k

    def _survivors(
        self, queries: _Vectors, thresholds: np.ndarray, tile: _Vectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index pairs whose upper bound reaches the query's threshold. Pruning stops early once few remain."""
        relaxed_thresholds = (
            thresholds - _EPSILON * queries.lengths * tile.lengths[0]
        )[:, None]
        keep_mask = (queries.ids[:, None] != tile.ids) | (not self.skip_own_id)
        partial_scores = np.zeros(keep_mask.shape)
        boundaries = np.linspace(0, len(self.rotation), _PRUNING_STEPS + 1).astype(int)
        for start, end in zip(boundaries, boundaries[1:]):
            partial_scores += (
                queries.rotated[:, start:end] @ tile.rotated[:, start:end].T
            )
            keep_mask &= (
                partial_scores + np.outer(queries.remains[:, end], tile.remains[:, end])
                >= relaxed_thresholds
            )
            if (
                np.count_nonzero(keep_mask)
                <= _SPARSE_SURVIVOR_FRACTION * keep_mask.size
            ):
                break
        return np.nonzero(keep_mask)
