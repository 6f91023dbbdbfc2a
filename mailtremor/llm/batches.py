"""NumPy helpers for processing a task's Arrow batches in slices of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2 << 20


def map_slices(
    values: Column | str,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    limit: int = SLICE_BYTES,
) -> Column:
    """Apply `function` to a string or array column, in slices of about `limit` bytes or elements."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in _iter_slices(batch, limit):
                yield function(batch[row_slice])

    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return arrow_udf(apply, result_type).asNondeterministic()(values)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that `column` holds about `limit` bytes per batch. A row is never split."""
    for batch in batches:
        for row_slice in _iter_slices(batch[column], limit):
            yield batch[row_slice]


def _iter_slices(values: pa.Array, limit: int) -> Iterator[slice]:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = run_starts(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // limit
    )
    return map(slice, starts, [*starts[1:], len(values)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return string or binary values as a flat byte buffer and its offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the elements of `data` between consecutive `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts, split on ASCII whitespace.

    Attributes:
        data: The concatenated UTF-8 bytes of all texts.
        starts: The start offset of each word in `data`.
        ends: The end offset of each word in `data`.
        first: The index of each text's first word, followed by the total word count.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, offsets = to_byte_buffer(texts)
        in_word = _is_word_byte(data)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Return the distinct words and each word's index into that list."""
        return dictionary_encode(
            from_byte_buffer(
                self.data[_is_word_byte(self.data)],
                lengths_to_offsets(self.ends - self.starts),
            )
        )


def dictionary_encode(values: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return the distinct binary values and each input value's index into that list."""
    encoded = values.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))
