"""SentencePiece encoding with a streaming Viterbi search, and decoding back to text.

The search reads one character at a time and keeps only the paths that a piece can still extend, all
of which end within the maximum piece length of the current position. Once their backpointers converge
on one boundary, the pieces before it are final and are emitted.

For a unigram model, the best path has the highest total score. BPE scores are merge priorities, so
their sum is meaningless. Instead, one piece may follow another only if BPE-encoding their concatenation
yields the same two pieces. Exactly one path satisfies this constraint, and it is the BPE encoding
(Berglund and van der Merwe, "Formalizing BPE tokenization", 2023). For both model types, the ids
therefore match the sentencepiece library, which is used only to load the model and normalize text.
"""

from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, lru_cache
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as protos

from mailtremor.llm.batches import map_slices
from mailtremor.llm.chunks import ChunkEncoder

SPACE_MARKER = "▁"

_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 17
_SLICE_BYTES = 1 << 20


class SentencePieceCodec:
    """Column functions that encode and decode with a unigram or BPE model from a local SentencePiece file."""

    def __init__(self, spark: SparkSession, model_file: str) -> None:
        self._model = PieceModel(Path(model_file).read_bytes()).broadcast(spark)

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text yields an empty array."""
        model = self._model
        return map_slices(
            text, lambda texts: model.value.to_ids(texts), "array<int>", _SLICE_BYTES
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. The result is null if the array or any id is null.

        Control ids are dropped and invalid UTF-8 becomes U+FFFD. An out-of-range id raises an error.
        """
        model = self._model
        return map_slices(
            ids, lambda id_arrays: model.value.to_texts(id_arrays), "string"
        )

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of token `ids` and a `round_trip` flag for whether they decode to the text ("" for null).

        The round trip fails if normalization changes the text or the text contains a literal `SPACE_MARKER`.
        """
        model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = model.value.to_ids(texts)
            round_trip = pc.equal(model.value.to_texts(ids), texts.fill_null(""))
            return pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])

        return map_slices(
            text,
            encode_and_decode,
            "struct<ids: array<int>, round_trip: boolean>",
            _SLICE_BYTES,
        )


class Viterbi:
    """Finds the highest-scoring segmentation of a character stream into pieces.

    An out-of-vocabulary character becomes its own piece, scored with `unknown_score`. The optional
    `may_follow(left, right)` predicate says whether `right` may follow `left`, which is "" at the start.
    """

    def __init__(
        self,
        scores: dict[str, float],
        unknown_score: float,
        may_follow: Callable[[str, str], bool] | None = None,
    ) -> None:
        self._scores = scores
        self._unknown_score = unknown_score
        self._may_follow = may_follow
        self._longest = max(map(len, scores), default=1)
        # Maps each piece prefix to the pieces that are suffixes of it. Values are computed lazily.
        self._endings = dict.fromkeys(
            piece[:length] for piece in scores for length in range(1, len(piece) + 1)
        )

    def pieces(self, chars: Iterable[str]) -> Iterator[str]:
        """Yield the pieces of the best path, each shortly after it becomes final."""
        suffix_cache = self._endings
        may_follow = self._may_follow
        window = ""
        path_scores = deque([0.0], self._longest)
        # For each boundary since the last emitted piece, store the final piece of its best path.
        backpointers, next_check = [""], self._longest
        for char in chars:
            window += char
            while window not in suffix_cache and len(window) > 1:
                window = window[1:]
            best_score = -inf
            for piece, i, score in suffix_cache.get(window) or self._ending_pieces(
                window
            ):
                if path_scores[i] + score > best_score and (
                    may_follow is None or may_follow(backpointers[i], piece)
                ):
                    best_score = path_scores[i] + score
                    best_piece = piece
            path_scores.append(best_score)
            backpointers.append(best_piece)
            if len(backpointers) > next_check:
                boundary = _find_convergence_point(backpointers, len(window))
                yield from _backtrack(backpointers, boundary)
                del backpointers[:boundary]
                next_check = max(self._longest, 2 * len(backpointers))
        yield from _backtrack(backpointers, len(backpointers) - 1)

    def _ending_pieces(self, window: str) -> list[tuple[str, int, float]]:
        suffixes = (window[start:] for start in range(len(window)))
        pieces = [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]
        self._endings[window] = [
            (piece, -len(piece), self._scores.get(piece, self._unknown_score))
            for piece in pieces
        ]
        return self._endings[window]


def _find_convergence_point(backpointers: list[str], window_size: int) -> int:
    """Return the last boundary shared by the best paths to all boundaries in the window."""
    frontier = set(range(len(backpointers) - 1 - window_size, len(backpointers)))
    while len(frontier) > 1:
        rightmost = max(frontier)
        frontier.remove(rightmost)
        frontier.add(rightmost - len(backpointers[rightmost]))
    return frontier.pop()


def _backtrack(backpointers: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(backpointers[boundary])
        boundary -= len(backpointers[boundary])
    return path[::-1]


class _BpeMergeRules:
    """Checks whether two pieces can be adjacent in a BPE encoding. Merges apply by priority, leftmost first on ties."""

    def __init__(self, priorities: dict[str, float]) -> None:
        self._priorities = priorities
        self._history = lru_cache(None)(self._merge_alone)

    def may_follow(self, left: str, right: str) -> bool:
        """Replay the merges of both pieces together and check that no merge crosses the boundary between them."""
        left_steps = self._history(left)
        right_steps = self._history(right)
        if not left_steps or not right_steps:
            return bool(right_steps)
        left_idx = right_idx = 0
        while True:
            (_, left_tail, left_priority), (right_head, _, right_priority) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_priority = self._priorities.get(left_tail + right_head, -inf)
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if right_priority > left_priority:
                right_idx += 1
            elif left_priority > -inf:
                left_idx += 1
            else:
                return True

    def _merge_alone(self, piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge priority) per step, or [] if the piece never fully merges."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            priorities = [
                self._priorities.get(left + right, -inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_idx = priorities.index(max(priorities))
            if priorities[best_idx] == -inf:
                return []
            steps.append((symbols[0], symbols[-1], priorities[best_idx]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return [*steps, (piece, piece, -inf)]


class PieceModel(ChunkEncoder):
    """Applies a serialized SentencePiece model to Arrow arrays. Pieces store plain spaces instead of `SPACE_MARKER`."""

    def __init__(self, serialized: bytes) -> None:
        super().__init__()
        model = protos.ModelProto.FromString(serialized)
        types = protos.ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or trainer_spec.treat_whitespace_as_suffix
            or any(
                piece.type in (types.USER_DEFINED, types.UNUSED)
                for piece in model.pieces
            )
        ):
            raise ValueError(
                "Expected a unigram or BPE model with leading spaces and no user-defined or unused pieces"
            )
        self._serialized = serialized
        self._merges = trainer_spec.model_type == trainer_spec.BPE
        self._drops_first_space = (
            normalizer_spec.add_dummy_prefix or normalizer_spec.remove_extra_whitespaces
        )
        self._scores = {}
        self._packed_ids = {}
        self._packed_bytes = {}
        surfaces = []
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(SPACE_MARKER, " ")
            surface = b""
            if piece.type == types.NORMAL:
                self._scores[text], self._packed_ids[text], surface = (
                    piece.score,
                    _pack_int32(piece_id),
                    text.encode(),
                )
                self._apart[list(surface[:-1]), list(surface[1:])] = False
            elif piece.type == types.BYTE:
                surface = bytes([int(text.strip("<>"), 16)])
                self._packed_bytes[surface[0]] = _pack_int32(piece_id)
            elif piece.type == types.UNKNOWN:
                self._unknown_id = piece_id
                surface = trainer_spec.unk_surface.encode()
            surfaces.append(surface)
        self._surfaces = pa.array(surfaces, pa.binary())

    @cached_property
    def viterbi(self) -> Viterbi:
        if self._merges:
            may_follow = lru_cache(_PAIR_CACHE_SIZE)(
                _BpeMergeRules(self._scores).may_follow
            )
            return Viterbi(dict.fromkeys(self._scores, 0.0), 0.0, may_follow)
        return Viterbi(self._scores, min(self._scores.values()) - _UNKNOWN_PENALTY)

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        return SentencePieceProcessor(model_proto=self._serialized).normalize

    def cuts(self, byte_pairs: np.ndarray) -> np.ndarray:
        """Flag safe split points: all paths converge between two characters that are never adjacent in a piece."""
        return self._apart.take(byte_pairs)

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        segment = self.viterbi.pieces
        lookup_id = self._packed_ids.get
        return [
            b"".join(
                [lookup_id(piece) or self._spell(piece) for piece in segment(chunk)]
            )
            for chunk in chunks
        ]

    def to_ids(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = [
            self._normalize(text.decode(errors="replace")).replace(SPACE_MARKER, " ")
            for text in raw_texts
        ]
        ids, offsets = self.encode(pa.array(normalized, pa.large_string()))
        if not self._packed_bytes:
            # Without byte fallback, collapse consecutive unknown characters within a text into one unknown piece.
            is_unknown = ids == self._unknown_id
            repeat_indices = np.setdiff1d(
                np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
            )
            ids = np.delete(ids, repeat_indices)
            offsets = offsets - np.searchsorted(repeat_indices, offsets)
        return pa.ListArray.from_arrays(offsets, ids)

    def to_texts(self, ids: pa.Array) -> pa.Array:
        surfaces = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]),
            self._surfaces.take(ids.flatten()),
            mask=ids.is_null(),
        )
        dummy_prefix = " " if self._drops_first_space else ""
        texts = (
            raw and raw.decode(errors="replace")
            for raw in pc.binary_join(surfaces, b"").to_pylist()
        )
        return pa.array(
            [text and text.removeprefix(dummy_prefix) for text in texts], pa.string()
        )

    def _spell(self, char: str) -> bytes:
        if self._packed_bytes:
            return b"".join(self._packed_bytes[byte] for byte in char.encode())
        return _pack_int32(self._unknown_id)


def _pack_int32(value: int) -> bytes:
    return array("i", [value]).tobytes()
