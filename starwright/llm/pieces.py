"""An array-backed SentencePiece vocabulary, with transition scores between adjacent pieces.

A unigram model scores each piece independently. A BPE model has no such scores, but a sequence of
pieces is a valid encoding if and only if every adjacent pair re-encodes to itself (Berglund and
van der Merwe, 2023). Both model types therefore reduce to a best-path search on the same lattice.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from starwright.llm.arrays import KeyIndex, mix64
from starwright.sources.folder import Folder

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
_PAIR_CACHE_SIZE = 1 << 21


@dataclass(frozen=True)
class Vocabulary:
    """The UTF-8 ``surfaces``, ``scores`` and BPE merge history of all pieces, indexed by id.

    Step ``n`` of a piece's history holds the score of its next merge, and the ``leftmost`` and
    ``rightmost`` pieces before that merge. ``merges`` is empty for a unigram model.
    """

    surfaces: list[bytes]
    scores: np.ndarray
    matchable: np.ndarray
    byte_ids: np.ndarray
    merges: np.ndarray
    merge_scores: np.ndarray
    next_scores: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray

    @classmethod
    def of(
        cls,
        pieces: list[str | None],
        scores: list[float],
        byte_ids: list[int],
        bpe: bool,
    ) -> Vocabulary:
        """Build a vocabulary from pieces in id order, with ``None`` for byte and control tokens."""
        ids = {piece: piece_id for piece_id, piece in enumerate(pieces) if piece}
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in ids):
            raise ValueError("pieces must not reach across words")
        surfaces = [(piece or "").replace(SPACE_MARK, " ").encode() for piece in pieces]
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])

        max_steps = max(map(len, ids))
        next_scores = np.full((len(pieces), max_steps), -np.inf)
        leftmost, rightmost = (
            np.tile(np.arange(len(pieces)), (max_steps, 1)).T.copy() for _ in "lr"
        )
        merges, unreachable = {}, set()
        for piece, piece_id in ids.items() if bpe else ():
            for split in range(1, len(piece)):
                if piece[:split] in ids and piece[split:] in ids:
                    merges[ids[piece[:split]] * len(pieces) + ids[piece[split:]]] = (
                        scores[piece_id]
                    )
            symbols = list(piece)
            for step in range(len(piece) - 1):
                pairs = [left + right for left, right in zip(symbols, symbols[1:])]
                pair_scores = [
                    scores[ids[pair]] if pair in ids else -np.inf for pair in pairs
                ]
                best = pair_scores.index(max(pair_scores))
                leftmost[piece_id, step], rightmost[piece_id, step] = (
                    ids[symbols[0]],
                    ids[symbols[-1]],
                )
                next_scores[piece_id, step] = pair_scores[best]
                if pairs[best] not in ids:
                    unreachable.add(piece_id)
                    break
                symbols[best : best + 2] = [pairs[best]]
        keys = mix64(np.array(list(merges), np.int64))
        order = np.argsort(keys)
        return cls(
            surfaces,
            np.array(scores),
            np.array(sorted(set(ids.values()) - unreachable)),
            np.array(byte_ids),
            keys[order],
            np.append(np.array(list(merges.values()))[order], -np.inf),
            next_scores,
            leftmost,
            rightmost,
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.array(list(map(len, self.surfaces)), np.int32)

    def gains(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return the transition score of each pair of pieces, or ``-inf`` if it is not allowed."""
        if not len(self.merges):
            return self.scores[next_ids]
        pairs = prev_ids.astype(np.int64) * len(self.scores) + next_ids
        cached = self._verdicts[_cache_slots(pairs)]
        misses = np.flatnonzero(cached >> 1 != pairs)
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            entries = new_pairs << 1 | self._would_merge(
                *np.divmod(new_pairs, len(self.scores))
            )
            self._verdicts[_cache_slots(new_pairs)], cached[misses] = (
                entries,
                entries[inverse],
            )
        return np.where(cached & 1, -np.inf, 0.0)

    @cached_property
    def _verdicts(self) -> np.ndarray:
        return np.full(_PAIR_CACHE_SIZE, -1)

    @cached_property
    def _merge_index(self) -> KeyIndex:
        return KeyIndex(self.merges)

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges to check if a merge across their boundary takes priority."""
        merged = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left, right = (side * self.next_scores.shape[1] for side in (left, right))
        while len(pending):
            boundary = self.rightmost.take(left) * len(
                self.scores
            ) + self.leftmost.take(right)
            boundary_score = self.merge_scores[self._merge_index.find(mix64(boundary))]
            left_score = self.next_scores.take(left)
            right_score = self.next_scores.take(right)
            # Ties are broken in favour of the leftmost merge.
            merged[pending] = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            active = ~merged[pending] & np.isfinite(np.maximum(left_score, right_score))
            left_first = left_score >= right_score
            left, right = (left + left_first)[active], (right + ~left_first)[active]
            pending = pending[active]
        return merged


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Vocabulary:
    """Load a lossless SentencePiece model, which has byte fallback and no input normalisation.

    ``path`` may be on any file system Spark can access. The default model is in ``TOKENIZER_DIR``.
    """
    path = (
        path or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_MODEL}"
    )
    folder, _, filename = path.rpartition("/")
    model = SentencePieceProcessor(
        model_proto=Folder(spark, folder or ".").read_bytes(filename)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not model.is_byte(byte_ids[0]) or model.normalize(" Ａ  ﬁ\n") != "▁▁Ａ▁▁ﬁ\n":
        raise ValueError(
            "the model must have byte fallback and must not normalise text"
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    ids = range(len(model))
    pieces = [
        None if any(check(i) for check in special_checks) else model.id_to_piece(i)
        for i in ids
    ]
    scores = [model.get_score(i) for i in ids]
    # BPE scores are integer ranks, whereas unigram scores are log-probabilities.
    return Vocabulary.of(
        pieces, scores, byte_ids, bpe=all(score.is_integer() for score in scores)
    )


def _cache_slots(pairs: np.ndarray) -> np.ndarray:
    return (mix64(pairs) & np.uint64(_PAIR_CACHE_SIZE - 1)).view(np.int64)
