"""Block-level sampling of sources to match target mixture weights.

Each source's words are concatenated and packed into fixed-length blocks. Every output shard samples
its per-source slot counts from a multinomial distribution. A source's n-th slot is assigned the block
at position n in a pseudorandom permutation of the source's block numbers, with a new permutation for
each epoch. Slots are then matched to blocks by an equi-join on the block number. Planning uses only
word counts, and no step collects a source's rows into one task, so large sources do not cause skew.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
)

from mailtremor.llm.batches import Words, map_slices
from mailtremor.llm.ordering import with_offsets
from mailtremor.sources.scratch import materialize

BLOCK_WORDS = 1_024
SHARD_BLOCKS = 4_096
MAX_SOURCES = 100_000

_SLOT_COLUMNS = ["shard", "slot", "source_no", "epoch", "block", "length"]
_SHARDS_PER_ROUND = 16
_FEISTEL_ROUNDS = 4
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan whose methods return the mix as word counts, passages or packed blocks.

    Attributes:
        documents: The input documents.
        sources: One row per `source`, with its `source_no`, and its `source_size` and `target` in words.
        layout: Each input row's `key`, `source_no`, `size`, and word `offset` within its source.
        slots: One row per `shard` and `slot`, with the assigned `source_no`, `epoch`, `block` and `length`.
        block_words: The number of words in a full block.
    """

    documents: DataFrame
    sources: DataFrame
    layout: DataFrame
    slots: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return each row's `doc_id`, `size`, `source_size`, `target`, words `taken` over all epochs, and `source`."""
        usage_df = (
            self._segments()
            .groupBy("source_no", "offset", "size")
            .agg(expr("sum(last - first) AS taken"))
        )
        return (
            self.layout.join(usage_df, ["source_no", "offset", "size"], "left")
            .join(self.sources, "source_no")
            .selectExpr(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                "coalesce(taken, 0) AS taken",
                "source",
            )
        )

    def passages(self) -> DataFrame:
        """Return each input row once per epoch that samples it, with `text` trimmed to the sampled words.

        A fully sampled text is unchanged. Non-contiguous spans of a text are joined with a newline.
        """
        spans = sort_array(collect_list(struct("first", "last")))
        partial_spans = when(
            F.sum(col("last") - col("first")) < col("size"), spans
        ).alias("spans")
        spans_df = (
            self._segments()
            .groupBy("key", "offset", "size", "epoch")
            .agg(partial_spans)
        )
        trimmed = arrow_udf(_extract_word_spans, "string")(
            when(isnotnull("spans"), col("row.text")), "spans"
        )
        rows_df = self._with_rows(spans_df, struct("*")).select(
            "row", coalesce(trimmed, "row.text").alias("text")
        )
        return rows_df.select(
            col("row").withField("text", col("text")).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return one row per `shard` and `slot`, with its `source` and its array of `words`.

        Only the last block of each epoch of a source can be partial.
        """
        parts = collect_list(
            struct("shard", "slot", "source_no", "offset", "first", "last")
        ).alias("parts")
        texts_df = self._with_rows(
            self._segments().groupBy("key").agg(parts), col("text")
        )
        return (
            texts_df.select(
                "parts", regexp_extract_all("row", lit(_WORD_PATTERN), 0).alias("words")
            )
            .select("words", inline("parts"))
            .withColumn("words", expr("slice(words, first + 1, last - first)"))
            .groupBy("shard", "slot", "source_no")
            .agg(
                expr(
                    "flatten(sort_array(collect_list(struct(offset, words))).words) AS words"
                )
            )
            .join(self.sources, "source_no")
            .select("shard", "slot", "source", "words")
        )

    def _segments(self) -> DataFrame:
        """Return the half-open word range [`first`, `last`) that each slot takes from each row."""
        block_range_sql = f"sequence(offset DIV {self.block_words}, (offset + size - 1) DIV {self.block_words})"
        start = col("block") * self.block_words - col("offset")
        return (
            self.layout.filter("size > 0")
            .withColumn("block", explode(expr(block_range_sql)))
            # Force a sort-merge join: slots expand from a few rows, so Spark would underestimate and broadcast them.
            .join(self.slots.hint("merge"), ["source_no", "block"])
            .withColumns(
                {
                    "first": greatest(start, lit(0)),
                    "last": least(start + col("length"), "size"),
                }
            )
            .filter("first < last")
        )

    def _with_rows(self, wanted: DataFrame, content: Column) -> DataFrame:
        rows_df = self.documents.select(_row_key(), content.alias("row"))
        return wanted.join(rows_df.dropDuplicates(["key"]), "key")


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    *,
    total: float = 1.0,
    max_epochs: float = 1.0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> MixPlan:
    """Plan a mix of `total` times the word count of `documents`, which has `doc_id`, `text` and `source` columns.

    `weights` is either a mapping from source to weight (0 if absent) or a sequence that is cycled over
    the sources in code point order. Each source is capped at `max_epochs` times its word count, and the
    excess is redistributed by weight. Each source contributes exactly its target, rounded to a whole word.

    Null is a separate source and sorts last. A null or blank text has no words and is never sampled.
    Duplicate rows and rows with a duplicate or null id all count. For a given input and `seed`, the mix
    is deterministic regardless of partitioning. Weights are configuration held on the driver, so more
    than `max_sources` sources raise a ValueError.
    """
    spark = documents.sparkSession
    word_count = map_slices(
        "text", lambda texts: pa.array(Words.of(texts).counts), "long"
    )
    sized = materialize(
        documents.select(_row_key(), "source", word_count.alias("size"))
    )
    totals = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("size"))
        .limit(max_sources + 1)
        .toArrow()
        .sort_by("source")
    )
    if len(totals) > max_sources:
        raise ValueError(f"There are more than max_sources = {max_sources} sources")

    names = totals["source"].to_pylist()
    sizes = totals["size"].to_numpy()
    ratios = (
        (weights.get(name, 0) for name in names)
        if isinstance(weights, Mapping)
        else cycle(weights)
    )
    targets = allocate_by_weight(
        total * sizes.sum(),
        np.fromiter(islice(ratios, len(names)), float),
        max_epochs * sizes,
    )
    columns = {
        "source_no": np.arange(len(names)),
        "source_size": sizes,
        "earlier": np.cumsum(sizes) - sizes,
    }
    sources = broadcast(
        spark.createDataFrame(
            pa.table({"source": totals["source"], "target": targets, **columns})
        )
    )

    offsets_df = with_offsets(
        sized, "size", asc_nulls_last("source"), "key"
    ).withColumnRenamed("source", "own")
    layout = offsets_df.join(sources, expr("own <=> source"))
    layout = layout.selectExpr("key", "source_no", "size", "offset - earlier AS offset")

    schedule = _BlockSchedule(
        sizes, np.rint(targets).astype(np.int64), block_words, shard_blocks, seed
    )
    rounds_df = spark.range(0, schedule.rounds, 1, max(1, ceil(schedule.rounds / 16)))
    slots = rounds_df.mapInArrow(
        schedule.slots, ", ".join(f"{name} long" for name in _SLOT_COLUMNS)
    )
    return MixPlan(documents, sources.drop("earlier"), layout, slots, block_words)


def allocate_by_weight(
    amount: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Split `amount` in proportion to `weights`, capping each share at its limit and redistributing the excess."""
    shares = np.zeros(len(weights))
    active = weights > 0
    while active.any():
        shares[active] = (
            (amount - shares[~active].sum()) * weights[active] / weights[active].sum()
        )
        over_limit = shares > limits
        if not over_limit.any():
            break
        shares[over_limit], active[over_limit] = limits[over_limit], False
    return shares


def permute(indices: np.ndarray, size: int, key: Sequence[int]) -> np.ndarray:
    """Map `indices` through a pseudorandom permutation of `range(size)` without materializing the permutation.

    Uses a Feistel network over the next even power of two, with cycle walking for out-of-range values.
    """
    half_bits = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left, right = np.divmod(values[pending], np.uint64(1) << half_bits)
        for round_key in round_keys:
            mixed = (right + round_key) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = (
                right,
                left
                ^ (mixed ^ mixed >> 29) * np.uint64(0x94D049BB133111EB)
                >> 64 - half_bits,
            )
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


class _BlockSchedule:
    """Assigns blocks to slots, given each source's word count (`sizes`) and target word count (`wanted`).

    Shards are planned in independent rounds. Each round gets an equal share of every source's slots,
    so it can compute its own starting position in the source's permutation.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        wanted: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self._sizes = sizes
        self._wanted = wanted
        self._block_words = block_words
        self._seed = seed
        epochs, remainder = np.divmod(wanted, np.maximum(sizes, 1))
        self._blocks = -(-sizes // block_words)
        self._draws = epochs * self._blocks - (-remainder // block_words)
        num_shards = ceil(self._draws.sum() / shard_blocks)
        self.rounds = ceil(num_shards / _SHARDS_PER_ROUND)
        self._shards_per_round = ceil(num_shards / max(1, self.rounds))

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self._round, batch["id"].to_pylist())

    def _round(self, round_id: int) -> pa.RecordBatch:
        rng = np.random.default_rng([self._seed, round_id])
        # Stagger the sources so that those with few slots do not all land in the last round.
        stagger = np.arange(len(self._draws)) % self.rounds
        start, end = (
            (self._draws * boundary + stagger) // self.rounds
            for boundary in (round_id, round_id + 1)
        )
        counts = _sample_slot_counts(end - start, self._shards_per_round, rng)
        assigned = [
            self._fill(source, np.arange(start[source], end[source]))
            for source in np.flatnonzero(end > start)
        ]
        source, epoch, block, length = np.concatenate(
            [np.zeros((4, 0), np.int64), *assigned], axis=1
        )
        shard = np.repeat(
            np.tile(np.arange(len(counts)), counts.shape[1]), counts.T.ravel()
        )
        order = np.lexsort((rng.random(len(shard)), shard))
        slot = np.argsort(order) - np.searchsorted(shard[order], shard)
        columns = [round_id * len(counts) + shard, slot, source, epoch, block, length]
        return pa.record_batch(columns, _SLOT_COLUMNS)

    def _fill(self, source: int, draws: np.ndarray) -> np.ndarray:
        """Return the source, epoch, block and length of each draw. A partial block stays last in every epoch."""
        size = self._sizes[source]
        num_full_blocks = self._sizes[source] // self._block_words
        epochs, blocks = np.divmod(draws, self._blocks[source])
        remaining_words = (
            np.minimum(size, self._wanted[source] - epochs * size)
            - blocks * self._block_words
        )
        for epoch in np.unique(epochs):
            mask = (epochs == epoch) & (blocks < num_full_blocks)
            blocks[mask] = permute(
                blocks[mask], num_full_blocks, [self._seed, source, epoch]
            )
        return np.stack(
            [
                np.full(len(draws), source),
                epochs,
                blocks,
                np.minimum(remaining_words, self._block_words),
            ]
        )


def _sample_slot_counts(
    quotas: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample slot counts by shard and source. Each shard is a multinomial draw weighted by the remaining `quotas`.

    Slots that exceed a source's remaining quota are resampled, so the totals match the quotas exactly.
    """
    counts = np.zeros((num_shards, len(quotas)), np.int64)
    remaining = quotas.copy()
    for shard, shard_counts in enumerate(counts):
        shard_size = remaining.sum() // (num_shards - shard)
        while num_unfilled := shard_size - shard_counts.sum():
            sampled = np.minimum(
                rng.multinomial(num_unfilled, remaining / remaining.sum()), remaining
            )
            shard_counts += sampled
            remaining -= sampled
    return counts


def _row_key() -> Column:
    """Build the join key. The cast matches its materialized type; otherwise a join would reshuffle the texts."""
    key = struct("doc_id", xxhash64(isnull("source"), "source", "text"))
    return key.cast("struct<doc_id: long, content: long>").alias("key")


def _extract_word_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def extract(i: int, ranges: list[dict[str, int]]) -> bytes:
        words = Words.of(texts.slice(i, 1))
        mask = np.zeros(len(words.starts) + 2, bool)
        for span in ranges:
            mask[span["first"] + 1 : span["last"] + 1] = True
        bounds = np.flatnonzero(np.diff(mask)).reshape(-1, 2)
        return b"\n".join(
            words.data[words.starts[start] : words.ends[end - 1]]
            for start, end in bounds
        )

    return pa.array(
        [row and extract(i, row) for i, row in enumerate(spans.to_pylist())],
        pa.binary(),
    ).view(pa.string())
