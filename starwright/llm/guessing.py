"""Password entropy estimation in bits, based on zxcvbn (Wheeler, 2016).

An attacker tries words, dates, repeats and keyboard walks before brute force. Each span matching
one of these patterns has a cost, and dynamic programming finds the minimum-cost segmentation.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import log2
from typing import NamedTuple

SHORTEST_WORD, LONGEST_WORD = 3, 24
# US keyboard rows (unshifted and shifted) and leetspeak substitutions.
_KEYBOARD = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEYBOARD = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
_KEY_POSITIONS = {
    key: (row, column)
    for rows in (_KEYBOARD, _SHIFTED_KEYBOARD)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_NEIGHBOUR_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_YEAR = "(?:19|20)[0-9]{2}"
_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_DATE_BITS = {
    re.compile(f"(?=({'[-/._]?'.join(parts)}))"): log2(200 * 366 ** (len(parts) > 1))
    for year in (_YEAR, "[0-9]{2}")
    for parts in (
        (_YEAR,),
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
}
_REPEAT_PATTERN = re.compile(r"(.{1,32}?)\1+", re.DOTALL)
_CHARSET_SIZES = {"[a-z]": 26, "[A-Z]": 26, "[0-9]": 10, "[^a-zA-Z0-9]": 33}
# Per-segment penalty for guessing which pattern comes next.
_SEGMENT_PENALTY_BITS = 2.0


class Segment(NamedTuple):
    pattern: str
    start: int
    end: int
    bits: float


def estimate_entropy_bits(value: str, ranks: Mapping[str, int]) -> float:
    return sum(segment.bits for segment in find_min_cost_segments(value, ranks))


def find_min_cost_segments(value: str, ranks: Mapping[str, int]) -> list[Segment]:
    """Return the minimum-cost segmentation of ``value``.

    ``ranks`` maps words to their rank, most likely first. Runtime is linear in ``len(value)``.
    """
    bits_per_char = brute_force_bits(value)
    segments_by_end = defaultdict(list)
    for segment in find_pattern_segments(value, ranks):
        segments_by_end[segment.end].append(segment)

    min_cost = [0.0]
    backpointers = [None]
    brute_force_start = 0
    for end in range(1, len(value) + 1):
        if (
            min_cost[-1]
            < min_cost[brute_force_start]
            + (end - 1 - brute_force_start) * bits_per_char
        ):
            brute_force_start = end - 1
        brute_force = Segment(
            "brute_force",
            brute_force_start,
            end,
            (end - brute_force_start) * bits_per_char,
        )
        best = min(
            [*segments_by_end[end], brute_force],
            key=lambda seg: min_cost[seg.start] + seg.bits,
        )
        backpointers.append(best._replace(bits=best.bits + _SEGMENT_PENALTY_BITS))
        min_cost.append(min_cost[best.start] + backpointers[end].bits)

    segments, end = [], len(value)
    while end:
        segments.append(backpointers[end])
        end = backpointers[end].start
    return segments[::-1]


def brute_force_bits(value: str) -> float:
    """Return the brute-force bits per character, given the character classes in ``value``."""
    return log2(
        sum(
            size
            for charset, size in _CHARSET_SIZES.items()
            if re.search(charset, value)
        )
        or 1
    )


def find_pattern_segments(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    yield from _words(value, ranks)
    yield from _find_sequences(
        value, "keyboard_walk", _keyboard_step, len(_KEY_POSITIONS)
    )
    yield from _find_sequences(value, "sequence", _alphabet_step, 36)
    for pattern, bits in _DATE_BITS.items():
        yield from (
            Segment("date", *date.span(1), bits) for date in pattern.finditer(value)
        )
    for repeat in _REPEAT_PATTERN.finditer(value):
        n_repeats = len(repeat[0]) / len(repeat[1])
        yield Segment(
            "repeat",
            *repeat.span(),
            estimate_entropy_bits(repeat[1], ranks) + log2(n_repeats),
        )
    yield from (
        Segment("separator", *match.span(), 0.0)
        for match in re.finditer("[-_. ]", value)
    )


def _words(value: str, ranks: Mapping[str, int]) -> Iterator[Segment]:
    lowered = "".join(character.lower()[0] for character in value)
    for variant in dict.fromkeys((lowered, lowered.translate(_LEET_SUBSTITUTIONS))):
        for start in range(len(value)):
            for end in range(
                start + SHORTEST_WORD, min(start + LONGEST_WORD, len(value)) + 1
            ):
                if rank := ranks.get(variant[start:end]):
                    token = value[start:end]
                    case_bits = 1 if token.isupper() else sum(map(str.isupper, token))
                    leet_bits = sum(
                        map(str.__ne__, variant[start:end], lowered[start:end])
                    )
                    yield Segment(
                        "word", start, end, log2(rank) + case_bits + leet_bits
                    )


def _find_sequences(
    value: str, pattern: str, step_fn, n_starts: int
) -> Iterator[Segment]:
    """Yield runs of three or more characters adjacent under ``step_fn``. Turns cost extra bits."""
    start, turns, direction = 0, 0, None
    for i, step in enumerate(map(step_fn, value, value[1:]), 1):
        start, turns = (start, turns + (step != direction)) if step else (i, 0)
        direction = step
        if i - start >= 2:
            yield Segment(
                pattern, start, i + 1, log2(n_starts * (i - start)) + 2 * turns
            )


def _keyboard_step(one: str, other: str) -> tuple[int, int] | None:
    if one not in _KEY_POSITIONS or other not in _KEY_POSITIONS:
        return None
    step = (
        _KEY_POSITIONS[other][0] - _KEY_POSITIONS[one][0],
        _KEY_POSITIONS[other][1] - _KEY_POSITIONS[one][1],
    )
    return step if step in _NEIGHBOUR_OFFSETS else None


def _alphabet_step(one: str, other: str) -> int | None:
    step = ord(other) - ord(one)
    return step if abs(step) == 1 else None
