"""SentencePiece vocabulary and the Viterbi forward step shared by encoding and token counting.

A segmentation path is scored by summing its piece scores. For a unigram model, the best path is
the model's encoding. BPE scores only define merge priority, so maximising their sum does not
reproduce the encoding. For BPE, transitions are therefore restricted to pairs of pieces that
merging would leave adjacent. The best path under that constraint exactly matches the model's
encoding (Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).
"""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from planlake.llm.workers import from_byte_buffer, to_byte_buffer

DEFAULT_MODEL = "piece_bpe_32k.model"
MAX_MODEL_BYTES = 64 * 1024 * 1024

# SentencePiece's space marker, and the unknown-character penalty relative to the lowest piece score.
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 200_000

_Piece = ModelProto.SentencePiece


def broadcast_model(spark: SparkSession, model_path: str | None) -> Broadcast:
    """Broadcast a model file to the executors. Defaults to ``DEFAULT_MODEL`` in ``TOKENIZER_DIR``."""
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("Pass the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    if path.stat().st_size > MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be a SentencePiece model")
    return spark.sparkContext.broadcast(path.read_bytes())


@dataclass(frozen=True)
class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    For text ``i``, ``codes[bounds[i]:bounds[i + 1]]`` gives the indices into ``distinct``.
    """

    distinct: list[str]
    codes: np.ndarray
    bounds: np.ndarray


class PieceModel:
    """A SentencePiece vocabulary in a trie mapping characters to ``(children, score, piece)``."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        spec = model.normalizer_spec
        self.adds_space = spec.add_dummy_prefix
        self.surfaces = [
            _decode_piece(piece, model.trainer_spec) for piece in model.pieces
        ]
        needs_normalizer = spec.precompiled_charsmap or spec.remove_extra_whitespaces
        self._normalizer = (
            SentencePieceProcessor(model_proto=content) if needs_normalizer else None
        )
        self._unknown_id = model.trainer_spec.unk_id
        self._byte_ids = {
            self.surfaces[piece_id][0]: piece_id
            for piece_id, piece in enumerate(model.pieces)
            if piece.type == _Piece.BYTE
        }
        self._ids = {
            self.surfaces[piece_id].decode(): (piece_id,)
            for piece_id, piece in enumerate(model.pieces)
            if piece.type in (_Piece.NORMAL, _Piece.USER_DEFINED)
        }
        self._scores = {
            piece: model.pieces[ids[0]].score for piece, ids in self._ids.items()
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY
        if model.trainer_spec.model_type == TrainerSpec.BPE:
            self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._stay_apart)
        else:
            self._may_follow = lambda _prev_piece, _piece: True
        self._trie: dict[str, tuple] = {}
        # Byte pairs that can occur within a piece or a UTF-8 character and must not be split.
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        for piece in self._ids:
            self._add(piece)

    def ids_of(self, piece: str) -> tuple[int, ...]:
        """Return a piece's token IDs, using byte fallback for unknown characters if supported."""
        if piece in self._ids:
            return self._ids[piece]
        if self._byte_ids:
            return tuple(self._byte_ids[byte] for byte in piece.encode())
        return (self._unknown_id,)

    def pre_tokenize(self, texts: pa.Array) -> PreTokens:
        """Apply the model's normalisation and split texts at positions that no piece can span.

        Every segmentation has a boundary at each split, so pre-tokens can be encoded independently.
        """
        data, offsets = to_byte_buffer(self._normalize(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pre_tokens = from_byte_buffer(data, boundaries).dictionary_encode()
        distinct = pre_tokens.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        return PreTokens(
            distinct.tolist(),
            pre_tokens.indices.to_numpy(),
            boundaries.searchsorted(offsets),
        )

    def advance(self, window: list, boundary: list | tuple, char: str) -> tuple:
        """Run one Viterbi forward step to find the best piece ending with ``char``.

        A boundary is the caller's state for the best path up to a position; its first two items
        are the path's score and last piece. ``boundary`` is the state just before ``char``.
        ``window`` pairs the trie node of each partial match with its starting boundary, so it is
        always shorter than the longest piece. Ties are broken in favour of the longer piece.

        Returns the next window, and the best path's score, last piece and previous boundary.
        """
        next_window = []
        best_score = -inf
        best_piece = ""
        best_start = None
        for node, start in window:
            if char in node:
                children, score, piece = node[char]
                if children:
                    next_window.append((children, start))
                if (score := score + start[0]) > best_score and self._may_follow(
                    start[1], piece
                ):
                    best_score = score
                    best_piece = piece
                    best_start = start
        children, score, _ = self._trie.get(char) or ({}, self._unknown_score, char)
        if children:
            next_window.append((children, boundary))
        score += boundary[0]
        if not best_piece or score > best_score and self._may_follow(boundary[1], char):
            return next_window, score, char, boundary
        return next_window, best_score, best_piece, best_start

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE-encoding the concatenation of two pieces yields the same two pieces."""
        symbols = list(prev_piece + piece)
        while scores := [self._scores.get(a + b, -inf) for a, b in pairwise(symbols)]:
            i = scores.index(max(scores))
            if scores[i] == -inf:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            normalized = map(self._normalizer.normalize, texts.to_pylist())
            return pa.array(
                [text.replace(SPACE_MARK, " ") for text in normalized], pa.string()
            )
        if self.adds_space:
            return pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return texts

    def _add(self, piece: str) -> None:
        node, last_char = self._trie, piece[-1]
        for depth, char in enumerate(piece[:-1]):
            node = node.setdefault(
                char, ({}, -inf if depth else self._unknown_score, "")
            )[0]
        node[last_char] = (
            node[last_char][0] if last_char in node else {},
            self._scores[piece],
            piece,
        )
        for pair in pairwise(piece.encode()):
            self._inseparable[pair] = True


@lru_cache(maxsize=2)
def load_model(content: bytes) -> PieceModel:
    """Parse a serialised model, caching the result in each Python worker."""
    return PieceModel(content)


def _decode_piece(piece: _Piece, trainer_spec: TrainerSpec) -> bytes:
    """Decode a piece to its surface form as bytes."""
    if piece.type == _Piece.BYTE:
        return bytes([int(piece.piece.strip("<>"), 16)])
    if piece.type == _Piece.UNKNOWN:
        return trainer_spec.unk_surface.encode()
    return (
        b""
        if piece.type == _Piece.CONTROL
        else piece.piece.replace(SPACE_MARK, " ").encode()
    )
