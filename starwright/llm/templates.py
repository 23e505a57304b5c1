"""Detect a site's template from the n-grams its pages share and the blocks those n-grams cover.

An *outline* summarizes a page without its text. It stores each block's role and size and, for each
token, a hash key for the n-gram starting there, or 0 if other pages cannot make it boilerplate.
The keys are prefixed with the key of the empty n-gram, whose count is the host's page count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starwright.llm.arrays import (
    mark_group_starts,
    mix64,
    lengths_to_offsets,
    segment_ids,
)
from starwright.llm.markup import ARTICLE, FURNITURE, MAIN, PLAIN
from starwright.llm.suffixes import build_suffix_array
from starwright.llm.texts import (
    binary_column,
    dense_ids,
    flatten_bytes,
    split_on_whitespace,
)

OUTLINE_SCHEMA = (
    "page long, substrings binary,"
    " blocks array<struct<role: int, linked: boolean, size: int, n_tags: long, n_words: long>>"
)
CLASSIFICATION_SCHEMA = (
    "page long, kept array<boolean>, n_repeated long, n_declared long"
)
# Acceptable error probability, equal to that of a hash collision between two n-grams.
_EPSILON = 2.0**-64


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for detecting boilerplate from n-grams of length ``tokens`` shared within a host.

    Before or after a page's main content, a match on one other page is enough. Within that content,
    a match must occur on a ``share`` of the pages, because articles get quoted. Blocks marked up as
    an article are compared only with other articles. They must meet both ``article_share`` and
    ``article_pages``, and the boilerplate must make up less than half of the article.
    """

    tokens: int = 6
    share: float = 0.4
    article_share: float = 0.8
    article_pages: int = 4

    def __post_init__(self):
        if (
            self.tokens < 1
            or self.article_pages < 2
            or not 0 <= self.article_share <= 1
        ):
            raise ValueError(
                "give at least 1 token and 2 article pages, and a share from 0 to 1"
            )

    def shows_article_template(self, n_pages: int) -> bool:
        """Return whether a sample of ``n_pages`` is large enough to detect article boilerplate.

        An n-gram on ``article_share`` of all pages must be almost certain to repeat in the sample.
        """
        return n_pages * (1 - self.article_share) ** (n_pages - 1) < _EPSILON


def build_outlines(
    pages: pa.Table, has_all_pages: bool, config: TemplateConfig
) -> pa.Table:
    """Build outlines for the distinct pages of one ``host``, or for a random sample of them.

    A suffix array over the concatenated tags and words groups identical n-grams. An n-gram found on
    only one page gets a key only if the host's remaining pages could still make it boilerplate.
    """
    ngram_size = config.tokens
    page_blocks = pages["blocks"].combine_chunks()
    blocks = page_blocks.flatten()
    block_offsets = lengths_to_offsets(page_blocks.value_lengths().to_numpy())
    tags, texts, roles, is_linked = blocks.flatten()
    interleaved_idx = np.arange(2 * len(blocks)).reshape(2, -1).T.ravel()
    tokens = split_on_whitespace(pa.concat_arrays([tags, texts]).take(interleaved_idx))
    lengths = np.diff(tokens.offsets)
    page_offsets = tokens.offsets[2 * block_offsets]
    in_article = np.repeat(np.repeat(roles.to_numpy() == ARTICLE, 2), lengths)
    hashes = tokens.hashes() + in_article

    suffixes, is_group_start = build_suffix_array(dense_ids(hashes)[0], ngram_size)
    ngram_ids, page_idx = (
        np.cumsum(is_group_start),
        segment_ids(np.diff(page_offsets))[suffixes],
    )
    within_page = suffixes + ngram_size <= page_offsets[page_idx + 1]
    suffixes, ngram_ids, page_idx = (
        array[within_page] for array in (suffixes, ngram_ids, page_idx)
    )
    is_candidate = (
        np.bincount(ngram_ids, mark_group_starts(ngram_ids, page_idx))[ngram_ids] > 1
    )
    if not has_all_pages:
        article_cumsum = lengths_to_offsets(in_article)
        ngram_in_article = (
            article_cumsum[suffixes + ngram_size] - article_cumsum[suffixes]
            == ngram_size
        )
        is_candidate |= ~(ngram_in_article & config.shows_article_template(len(pages)))

    starts = suffixes[is_candidate]
    host_key = mix64(pages["host"].to_numpy()[:1])
    ngram_hashes = host_key
    keys = np.zeros(len(hashes), np.uint64)
    for i in range(ngram_size):
        ngram_hashes = mix64(ngram_hashes + hashes[starts + i])
    keys[starts] = ngram_hashes
    keys = np.insert(keys, page_offsets[:-1], host_key)
    block_stats = pa.StructArray.from_arrays(
        [roles, is_linked, pc.utf8_length(texts), lengths[::2], lengths[1::2]],
        ["role", "linked", "size", "n_tags", "n_words"],
    )
    return pa.table(
        {
            "page": pages["page"],
            "substrings": binary_column(
                keys, lengths_to_offsets(np.diff(page_offsets) + 1)
            ),
            "blocks": pa.ListArray.from_arrays(block_offsets, block_stats),
        }
    )


def keys_in(outlines: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of all outlines and each outline's offset into them."""
    data, offsets = flatten_bytes(outlines["substrings"])
    return data.view(np.uint64), offsets // 8


def classify_blocks(
    outlines: pa.Table, page_counts: np.ndarray, config: TemplateConfig
) -> pa.Table:
    """Decide which blocks of each page are ``kept``, given how many pages contain each key."""
    host_key_idx = keys_in(outlines)[1][:-1]
    page_blocks = outlines["blocks"].combine_chunks()
    roles, is_linked, sizes, n_tags, n_words = map(
        np.array, page_blocks.flatten().flatten()
    )
    frequencies = _block_page_frequencies(
        np.delete(page_counts, host_key_idx), n_tags, n_words, config.tokens
    )
    block_offsets = lengths_to_offsets(page_blocks.value_lengths().to_numpy())

    is_repeated, excluded_by_markup = np.zeros((2, len(roles)), bool)
    for page, n_pages in zip(
        map(slice, block_offsets, block_offsets[1:]), page_counts[host_key_idx]
    ):
        page_roles = roles[page]
        is_article = roles[page] == ARTICLE
        if MAIN in page_roles:
            page_roles[page_roles == PLAIN] = FURNITURE
        is_repeated[page] = _flag_boilerplate(
            frequencies[page], sizes[page], page_roles, n_pages, config
        )
        excluded_by_markup[page] = (
            ~is_article
            if is_article.any()
            else (page_roles == FURNITURE) | is_linked[page]
        )
    return pa.table(
        {
            "page": outlines["page"],
            "kept": pa.ListArray.from_arrays(
                block_offsets, ~(is_repeated | excluded_by_markup)
            ),
            "n_repeated": np.diff(lengths_to_offsets(is_repeated)[block_offsets]),
            "n_declared": np.diff(
                lengths_to_offsets(excluded_by_markup & ~is_repeated)[block_offsets]
            ),
        }
    )


def _block_page_frequencies(
    page_counts: np.ndarray, n_tags: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Return, per block, the page frequency reached by the n-grams covering 80% of its words."""
    token_frequencies = np.maximum(page_counts, 1).astype(np.int64)
    for shift in range(1, ngram_size):
        np.maximum(
            token_frequencies[shift:],
            page_counts[:-shift],
            out=token_frequencies[shift:],
        )
    lengths = np.column_stack((n_tags, n_words)).ravel()
    sorted_frequencies = (
        np.sort(segment_ids(lengths) << 32 | token_frequencies) & 0xFFFFFFFF
    )
    return sorted_frequencies[lengths_to_offsets(lengths)[1::2] + n_words // 5]


def _flag_boilerplate(
    frequencies: np.ndarray,
    sizes: np.ndarray,
    roles: np.ndarray,
    n_pages: int,
    config: TemplateConfig,
) -> np.ndarray:
    """Flag the blocks of one page to drop because they also appear on other pages."""
    is_article = roles == ARTICLE
    if is_article.any():
        is_article_template = is_article & (
            frequencies >= max(config.article_pages, config.article_share * n_pages)
        )
        return ~is_article & (frequencies > 1) | is_article_template & (
            2 * sizes[is_article_template].sum() < sizes[is_article].sum()
        )
    is_repeated = frequencies >= max(2, config.share * n_pages)
    is_content = ~is_repeated & (roles != FURNITURE)
    if is_content.any():
        # Main content may have a few copies, so use the size-weighted median frequency as baseline.
        median_frequency = np.quantile(
            frequencies[is_content],
            0.5,
            weights=sizes[is_content],
            method="inverted_cdf",
        )
        content_idx = np.flatnonzero(is_content & (frequencies <= median_frequency))
        positions = np.arange(len(frequencies))
        is_repeated |= (frequencies > median_frequency) & (
            (positions < content_idx[0]) | (positions > content_idx[-1])
        )
    return is_repeated
