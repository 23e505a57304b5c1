"""All keys and passwords in these tests are fake."""

from __future__ import annotations

import re
from functools import cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starwright.llm import guessing, queries
from starwright.llm.guessing import find_min_cost_segments, estimate_entropy_bits

PASSWORD_RANKS = {"dragon": 5, "password": 1, "horse": 900}
PASSWORD_FRAGMENTS = [
    "dragon",
    "p4ssword",
    "1987",
    "24.12.1987",
    "asdf",
    "abab",
    "789",
    "-",
    "X",
    "é",
    "%",
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
PATTERNS = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)
EDGE_CASE_TEXTS = [
    "😀 API_KEY' : 'abcdefghijkl' token=abcdefghijk",
    "secret=token= abcdefghijklmnop",
    "token=AKIAAAAAAAAAAAAAAA AKIABBBBBBBBBBBBB apikey=0123456789abcdef 0123456789abcde",
    "toKen=abcdefghijklmnop passwd\t=abcdefghijklmnop",
]


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = (
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    )
    return (
        doc_id,
        *counts,
        sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
    )


def test_each_pattern_is_recognised():
    password = "Dr4gon24.12.1987zxcvfr§¶§¶§¶§¶Q%é"
    segments = find_min_cost_segments(password, PASSWORD_RANKS)
    actual = [
        (segment.pattern, password[segment.start : segment.end]) for segment in segments
    ]
    assert actual == [
        ("word", "Dr4gon"),
        ("date", "24.12.1987"),
        ("keyboard_walk", "zxcvfr"),
        ("repeat", "§¶§¶§¶§¶"),
        ("brute_force", "Q%é"),
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(PASSWORD_FRAGMENTS), max_size=5).map("".join))
def test_entropy_estimate_equals_min_segmentation_cost(password):
    segments = list(guessing.find_pattern_segments(password, PASSWORD_RANKS))
    bits_per_char = guessing.brute_force_bits(password)

    @cache
    def min_cost(start):
        steps = [
            (segment.end, segment.bits)
            for segment in segments
            if segment.start == start
        ]
        steps += [
            (end, (end - start) * bits_per_char)
            for end in range(start + 1, len(password) + 1)
        ]
        return min(
            (
                bits + guessing._SEGMENT_PENALTY_BITS + min_cost(end)
                for end, bits in steps
            ),
            default=0,
        )

    assert estimate_entropy_bits(password, PASSWORD_RANKS) == pytest.approx(min_cost(0))
