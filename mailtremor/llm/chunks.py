"""Tokenisation with a per-worker cache of encoded chunks.

A tokenizer never merges text across certain boundaries, such as the start of a word. The chunks between
those boundaries repeat frequently, so each worker encodes a chunk once and caches its token ids.
"""

import pickle
from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

from mailtremor.llm.batches import dictionary_encode, from_byte_buffer, to_byte_buffer

MEMO_BYTES = 40 << 20

_BYTES_PER_ENTRY = 120


class ChunkEncoder(ABC):
    """Base class for tokenizers that cache up to `MEMO_BYTES` of chunks and their token ids."""

    def __init__(self) -> None:
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    @abstractmethod
    def cuts(self, byte_pairs: np.ndarray) -> np.ndarray:
        """Return a mask of the adjacent UTF-8 byte pairs where text can be split and encoded independently.

        Each pair is packed as `256 * first + second`, where `second` is 0 at the end of a text.
        """

    @abstractmethod
    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Return the token ids of each chunk, packed as 32-bit integers."""

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast the encoder so that each worker gets a copy whose cache persists across tasks."""
        return spark.sparkContext.broadcast(_PickleByValue(self))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it. Nulls are treated as empty."""
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[1:-1] |= self.cuts(
            data[:-1].astype(np.uint16) << 8 | data[1:] * ~is_boundary[1:-1]
        )
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks, chunk_indices = dictionary_encode(from_byte_buffer(data, chunk_offsets))
        ids, id_offsets = to_byte_buffer(
            pa.array(self._look_up(chunks), pa.large_binary()).take(chunk_indices)
        )
        return (
            ids.view(np.int32),
            id_offsets[np.searchsorted(chunk_offsets, offsets)] // 4,
        )

    def _look_up(self, chunks: list[bytes]) -> list[bytes]:
        chunk_ids = list(map(self._memo.get, chunks))
        cache_misses = [i for i, ids in enumerate(chunk_ids) if ids is None]
        for i, ids in zip(
            cache_misses,
            self.encode_chunks(
                [chunks[i].decode(errors="replace") for i in cache_misses]
            ),
        ):
            chunk_ids[i] = self._memo[chunks[i]] = ids
            self._memo_bytes += len(chunks[i]) + len(ids) + _BYTES_PER_ENTRY
        # Evict the newest entries first (LIFO), since frequent chunks tend to be cached early.
        if self._memo_bytes > MEMO_BYTES:
            while self._memo_bytes > MEMO_BYTES // 2:
                self._memo_bytes -= (
                    sum(map(len, self._memo.popitem())) + _BYTES_PER_ENTRY
                )
        return chunk_ids


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object. A broadcast would otherwise pickle its class by reference."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
