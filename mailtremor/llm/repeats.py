"""Cross-document passage deduplication using a sparse suffix array.

For each window of `min_words` words, only the suffix at its minimiser is indexed. The minimiser is the
start of the window's n-gram with the smallest hash, where n is half the window size. It depends only on
the window's words, so all copies of a passage select the same suffixes, about one per `min_words` / 4 words.

Suffixes whose leading n-gram occurs in a single document are discarded. The rest are sorted by their
words, and each is compared with its neighbour, extending the match to the right and to the left.
Sorting by right context cannot make every match adjacent, and a very frequent n-gram is salted across
several slices. So the first suffix of each run of matching neighbours is also compared, by window hash,
with the first suffix of every other run. This finds every match without enumerating pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_list, expr, pmod, struct, xxhash64
from xxhash import xxh32_intdigest

from mailtremor.llm.batches import (
    Words,
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    split_batches,
    to_byte_buffer,
)
from mailtremor.operators.joins import skew_join_summary
from mailtremor.sources.scratch import Workspace, materialize

MIN_WORDS = 50
SUFFIXES_PER_SLICE = 512

_CONTEXT_BATCH_SIZE = 1 << 14
_HASH_BASE = 0x9E3779B97F4A7C15
_DOCUMENT_KEY = ["doc_id", "version"]
_SUFFIX_SCHEMA = (
    "doc_id long, version int, position int, first int, last int, head long"
)
_CONTEXT_SCHEMA = f"{_SUFFIX_SCHEMA}, count long, right binary, left binary"
_MATCH_SCHEMA = "doc_id long, version int, start int, end int, later boolean, window long, until long"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, repeated_words long, removed_words long,"
    " removed_spans array<struct<start: long, end: long>>, text string"
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    suffixes_per_slice: int = SUFFIXES_PER_SLICE,
) -> DataFrame:
    """Remove from each `text` the passages of at least `min_words` words that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared exactly. The result has each row's `doc_id`,
    `n_words`, `repeated_words` (words in passages shared with any other document), `removed_words`
    (those that were removed), `removed_spans` (half-open word index ranges from `start` to `end`)
    and the remaining `text`. A passage is removed together with its trailing whitespace.

    Passages that repeat only within one id are kept. Null and short texts are returned unchanged, as
    are rows with a null id, which are excluded from matching. Duplicate rows get identical results.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    workspace = Workspace(documents.sparkSession)
    windows = _Windows(min_words)
    # The version is a content hash that distinguishes texts with the same id.
    texts = documents.select(
        col("doc_id").cast("long"), F.hash("text").alias("version"), "text"
    )

    shared_suffixes = materialize(
        _find_shared_suffixes(texts.dropna(subset="doc_id"), windows)
    )
    workspace.keep_only(shared_suffixes)
    contexts = texts.join(shared_suffixes, _DOCUMENT_KEY).mapInArrow(
        windows.contexts, _CONTEXT_SCHEMA
    )
    salt = pmod(xxhash64("doc_id", "position"), ceil(col("count") / suffixes_per_slice))
    suffix_array = contexts.repartition("head", salt).sortWithinPartitions(
        "head", "right", "left"
    )
    matches = materialize(
        suffix_array.mapInArrow(windows.compare_neighbours, _MATCH_SCHEMA)
    )
    spans = materialize(_find_repeated_spans(matches))
    workspace.keep_only(spans)
    return (
        texts.join(spans, _DOCUMENT_KEY, "left")
        .select("doc_id", "text", "spans")
        .mapInArrow(_remove_spans, _RESULT_SCHEMA)
    )


def _find_shared_suffixes(texts: DataFrame, windows: "_Windows") -> DataFrame:
    """Collect each document's `suffixes` whose `head` hash is shared with another document, with its total `count`."""
    suffixes = materialize(texts.mapInArrow(windows.minimisers, _SUFFIX_SCHEMA))
    head_stats = suffixes.groupBy("head").agg(
        expr("count(*) AS count"), expr("min(doc_id) < max(doc_id) AS shared")
    )
    return (
        skew_join_summary(
            suffixes,
            head_stats.filter("shared").drop("shared"),
            "head",
            spread_by="doc_id",
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(
            collect_list(struct("position", "first", "last", "head", "count")).alias(
                "suffixes"
            )
        )
    )


def _find_repeated_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's repeated `spans`, which may overlap. `later` flags those also found under a smaller id."""
    unresolved = matches.filter("window IS NOT NULL")
    window_stats = unresolved.groupBy("window").agg(
        F.min("doc_id").alias("owner"),
        F.max("until").alias("latest"),
        F.count("*").alias("count"),
    )
    resolved = skew_join_summary(
        unresolved, window_stats.filter("owner < latest"), "window", spread_by="doc_id"
    )
    return (
        resolved.selectExpr(*_DOCUMENT_KEY, "start", "end", "doc_id > owner AS later")
        .union(
            matches.filter("window IS NULL").select(
                *_DOCUMENT_KEY, "start", "end", "later"
            )
        )
        .groupBy(_DOCUMENT_KEY)
        .agg(collect_list(struct("start", "end", "later")).alias("spans"))
    )


@dataclass(frozen=True)
class _Windows:
    """Executor-side operations on sliding windows of `size` words. Words are compared by their 32-bit hashes."""

    size: int

    @property
    def head(self) -> int:
        """The length of the n-grams from which a window's minimiser is selected."""
        return self.size // 2

    @property
    def reach(self) -> int:
        """The maximum offset of a minimiser from the start of its window."""
        return self.size - self.head

    def minimisers(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimiser suffixes. Each is selected by the windows starting `first` to `last` words before it."""
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            window_counts = np.maximum(words.counts - self.size + 1, 0)
            if not window_counts.any():
                continue
            ngram_hashes = _rolling_hashes(_hash_words(words), self.head)
            # Pack the position into the low 32 bits so that ties resolve to the leftmost n-gram.
            rolling_min = ngram_hashes >> 32 << 32 | np.arange(
                len(ngram_hashes), dtype=np.uint64
            )
            covered = 1
            while step := min(covered, self.reach + 1 - covered):
                rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
                covered = covered + step
            starts = concat_ranges(words.first[:-1], window_counts)
            window_minimisers = (rolling_min[starts] & 0xFFFFFFFF).astype(np.int64)
            runs = run_starts(window_minimisers)
            positions = window_minimisers[runs]
            doc_idx = np.searchsorted(words.first, positions, "right") - 1
            first = positions - starts[np.append(runs[1:], len(starts)) - 1]
            last = positions - starts[runs]
            offsets = {
                "position": positions - words.first[doc_idx],
                "first": first,
                "last": last,
            }
            yield _take_with_columns(
                batch,
                doc_idx,
                **{name: values.astype(np.int32) for name, values in offsets.items()},
                head=ngram_hashes[positions],
            )

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each suffix with the word hashes of its `right` context and its `left` context, the latter reversed."""
        for batch in split_batches(batches, "text"):
            words = Words.of(batch["text"])
            all_suffixes = pa.RecordBatch.from_struct_array(batch["suffixes"].flatten())
            all_doc_idx = np.repeat(
                np.arange(len(batch)), batch["suffixes"].value_lengths()
            )
            padded = np.pad(_hash_words(words), (self.reach, self.size))
            context_view = sliding_window_view(padded, self.reach + self.size)
            for start in range(0, len(all_doc_idx), _CONTEXT_BATCH_SIZE):
                suffixes, doc_idx = (
                    all_suffixes.slice(start, _CONTEXT_BATCH_SIZE),
                    all_doc_idx[start : start + _CONTEXT_BATCH_SIZE],
                )
                context = context_view[
                    words.first[doc_idx] + suffixes["position"].to_numpy()
                ]
                # Words outside the windows that selected the suffix are irrelevant. Zero them to reduce shuffle size.
                first, last = (
                    suffixes[name].to_numpy()[:, None] for name in ("first", "last")
                )
                right = np.where(
                    np.arange(self.size) < self.size - first,
                    context[:, self.reach :],
                    0,
                )
                left = np.where(
                    np.arange(self.reach) < last, context[:, self.reach - 1 :: -1], 0
                )
                suffix_columns = dict(zip(suffixes.column_names, suffixes.columns))
                yield _take_with_columns(
                    batch,
                    doc_idx,
                    **suffix_columns,
                    right=_matrix_to_binary(right),
                    left=_matrix_to_binary(left),
                )

    def compare_neighbours(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield confirmed repeated spans, and unresolved windows to be checked against other runs of suffixes.

        An unresolved row has its hash in `window` and the largest `doc_id` of its run in `until`.
        """
        for batch in batches:
            doc_id, first, last, count = (
                batch[name].to_numpy() for name in ("doc_id", "first", "last", "count")
            )
            right = _binary_to_matrix(batch["right"])
            left = _binary_to_matrix(batch["left"])
            right_lcp = _common_prefix_lengths(right)
            left_lcp = _common_prefix_lengths(left)
            window_hashes = _rolling_hashes(
                np.hstack([left[:, ::-1], right]), self.size
            )
            is_duplicate, is_original = np.zeros((2, len(batch), self.reach + 1), bool)
            for offset in range(self.reach + 1):
                selected = (first <= offset) & (offset <= last)
                matches_previous = (
                    selected
                    & np.roll(selected, 1)
                    & (left_lcp >= offset)
                    & (right_lcp >= self.size - offset)
                )
                starts = np.flatnonzero(~matches_previous)
                run_lengths = np.diff(starts, append=len(batch))
                min_id, max_id = (
                    np.repeat(ufunc.reduceat(doc_id, starts), run_lengths)
                    for ufunc in (np.minimum, np.maximum)
                )
                is_complete = np.repeat(run_lengths, run_lengths) == count
                is_duplicate[:, offset], is_original[:, offset] = (
                    doc_id > min_id,
                    (doc_id == min_id) & (max_id > min_id) & is_complete,
                )
                indices = np.flatnonzero(
                    selected & (doc_id == min_id) & ~is_original[:, offset]
                )
                yield self._spans(
                    batch,
                    indices,
                    offset,
                    offset,
                    False,
                    window_hashes[indices, self.reach - offset],
                    max_id[indices],
                )
            for mask, is_later in ((is_duplicate, True), (is_original, False)):
                indices = np.flatnonzero(mask.any(axis=1))
                min_offset = mask[indices].argmax(axis=1)
                max_offset = self.reach - mask[indices, ::-1].argmax(axis=1)
                yield self._spans(
                    batch,
                    indices,
                    min_offset,
                    max_offset,
                    is_later,
                    *[pa.nulls(len(indices), pa.int64())] * 2,
                )

    def _spans(
        self,
        suffixes: pa.RecordBatch,
        indices: np.ndarray,
        min_offset: np.ndarray | int,
        max_offset: np.ndarray | int,
        is_later: bool,
        window_hash: np.ndarray | pa.Array,
        max_id: np.ndarray | pa.Array,
    ) -> pa.RecordBatch:
        """Build spans covering the windows that start `min_offset` to `max_offset` words before the suffixes at `indices`."""
        position = suffixes["position"].to_numpy()[indices]
        start = (position - max_offset).astype(np.int32)
        end = (position - min_offset + self.size).astype(np.int32)
        return _take_with_columns(
            suffixes,
            indices,
            start=start,
            end=end,
            later=np.full(len(indices), is_later),
            window=window_hash,
            until=max_id,
        )


def _take_with_columns(
    batch: pa.RecordBatch, indices: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Take the document keys at `indices` and append `columns`, reinterpreting uint64 hashes as int64."""
    rows = batch.select(_DOCUMENT_KEY).take(indices)
    for name, values in columns.items():
        values = pa.array(values)
        rows = rows.append_column(
            name, values.view(pa.int64()) if values.type == pa.uint64() else values
        )
    return rows


def _hash_words(words: Words) -> np.ndarray:
    vocabulary, word_indices = words.distinct()
    return np.fromiter(map(xxh32_intdigest, vocabulary), np.uint32, len(vocabulary))[
        word_indices
    ]


def _rolling_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of every window of `length` codes along the last axis."""
    count = codes.shape[-1]
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    powers, inverses = (np.cumprod(np.full(count, base, np.uint64)) for base in bases)
    prefix_sums = np.cumulative_sum(codes * powers, axis=-1, include_initial=True)
    return (
        (prefix_sums[..., length:] - prefix_sums[..., :-length])
        * inverses[: count - length + 1]
        * np.uint64(_HASH_BASE)
    )


def _matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    return from_byte_buffer(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())


def _binary_to_matrix(values: pa.Array) -> np.ndarray:
    return to_byte_buffer(values)[0].view(np.uint32).reshape(len(values), -1)


def _common_prefix_lengths(words: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    return np.append(
        0, np.logical_and.accumulate(words[1:] == words[:-1], axis=1).sum(axis=1)
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        words, (data, offsets), spans = (
            Words.of(batch["text"]),
            to_byte_buffer(batch["text"]),
            batch["spans"].flatten(),
        )
        span_doc_idx = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().fill_null(0)
        )
        all_spans = np.stack([span_doc_idx, spans.field("start"), spans.field("end")])
        repeated = _merge_spans(all_spans)
        doc_idx, start, end = removed = _merge_spans(
            all_spans[:, spans.field("later").to_numpy(zero_copy_only=False)]
        )

        # Each removed byte range extends to the start of the next word, or to the end of its text.
        byte_starts = words.starts[words.first[doc_idx] + start]
        byte_ends = np.minimum(
            np.append(words.starts, len(data))[words.first[doc_idx] + end],
            offsets[doc_idx + 1],
        )
        removed_bytes = np.bincount(
            doc_idx, byte_ends - byte_starts, len(batch)
        ).astype(np.int64)
        cleaned_text = from_byte_buffer(
            np.delete(data, concat_ranges(byte_starts, byte_ends - byte_starts)),
            offsets - lengths_to_offsets(removed_bytes),
        )
        nullable_idx = pa.array(
            np.arange(len(batch)),
            mask=batch["text"].is_null().to_numpy(zero_copy_only=False),
        )

        span_word_counts = (
            np.bincount(merged[0], merged[2] - merged[1], len(batch)).astype(np.int64)
            for merged in (repeated, removed)
        )
        removed_spans = pa.ListArray.from_arrays(
            np.searchsorted(doc_idx, np.arange(len(batch) + 1)),
            pa.StructArray.from_arrays([start, end], ["start", "end"]),
        )
        yield pa.record_batch(
            [
                batch["doc_id"],
                words.counts,
                *span_word_counts,
                removed_spans,
                cleaned_text.take(nullable_idx).cast(pa.binary()).view(pa.string()),
            ],
            [
                "doc_id",
                "n_words",
                "repeated_words",
                "removed_words",
                "removed_spans",
                "text",
            ],
        )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans, given as three rows: document index, start and end."""
    starts, ends = (np.sort(spans[0] << 32 | endpoints) for endpoints in spans[1:])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return np.stack([starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF])
