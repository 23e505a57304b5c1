"""Verify that the text around a retrieved passage matches a benchmark item."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for flagging a span of text as a benchmark leak.

    Overlap is the fraction of an item's words that appear in order in the span. A span is flagged
    if it reaches ``overlap``, or ``overlap_with_answer`` when it also contains the answer, or if it
    quotes ``quotation`` consecutive words verbatim. Matches of fewer than ``min_words`` words count
    only if they reproduce the whole item exactly.
    """

    overlap: float = 0.7
    overlap_with_answer: float = 0.5
    quotation: int = 13
    min_words: int = 8


class BenchmarkItem:
    """A benchmark item, stored as a bitmask of positions for each distinct word."""

    def __init__(self, words: Sequence[Hashable], answer: Sequence[Hashable]):
        self.size, self.answer = len(words), list(answer)
        self._masks = dict.fromkeys(words, 0)
        for position, word in enumerate(words):
            self._masks[word] |= 1 << position

    def common_subsequence(self, words: Sequence[Hashable]) -> int:
        """Return the longest common subsequence (LCS) length.

        Uses the bit-parallel algorithm of Hyyrö (2004).
        """
        unmatched = full_mask = (1 << self.size) - 1
        for mask in filter(None, map(self._masks.get, words)):
            matches = unmatched & mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self.size - unmatched.bit_count()

    def is_quoted(self, words: Sequence[Hashable], length: int) -> bool:
        end_masks = [self._masks.get(word, 0) for word in words]
        for _ in range(length - 1):
            end_masks = [
                previous << 1 & current
                for previous, current in zip(end_masks, end_masks[1:])
            ]
        return any(end_masks)

    def is_answered(self, words: list[Hashable]) -> bool:
        length = len(self.answer)
        return length > 0 and any(
            words[i : i + length] == self.answer for i in range(len(words))
        )

    def leak_in(
        self, words: list[Hashable], thresholds: LeakThresholds
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if ``words`` leak this item, otherwise ``None``."""
        lcs_length = self.common_subsequence(words)
        if lcs_length < min(thresholds.min_words, self.size):
            return None
        overlap = lcs_length / self.size
        has_answer = self.is_answered(words)
        min_overlap = (
            thresholds.overlap_with_answer if has_answer else thresholds.overlap
        )
        is_fuzzy_match = lcs_length >= thresholds.min_words and overlap >= min_overlap
        quote_length = min(thresholds.quotation, self.size)
        if (
            is_fuzzy_match
            or lcs_length >= quote_length
            and self.is_quoted(words, quote_length)
        ):
            return overlap, has_answer
        return None
