"""Parse HTML, including malformed markup, into blocks of visible text."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

_HIDDEN_TAG_PATTERN = "script|style|title|template|textarea|noscript|iframe|svg"
_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"<]*"|=\s*'[^'<]*'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{_HIDDEN_TAG_PATTERN})(?=[\s>]){_ATTRIBUTES_PATTERN}(?<!/)>.*?(?:</(?P=hidden)\s*>|\Z)"
    rf"|<(?P<slash>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES_PATTERN})>?|<[!?/][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
_INVISIBLE_PATTERN = re.compile(
    r"""\shidden(?=[\s=]|$)(?![^"=]*")|display\s*:\s*none"""
)

# Inline elements do not end a block, void elements have no content, and elements with an optional
# end tag implicitly close their previous sibling.
_INLINE_TAGS = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_OPTIONAL_END_TAGS = set("dd dt li option p td th tr".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter "
    "notice popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)
_LAYOUT_MODIFIERS = {"has", "no", "with", "without"}

PLAIN, MAIN, ARTICLE, ARTICLE_HEADER, FURNITURE = range(5)


class Block(NamedTuple):
    """A text block, with the tags since the previous block, its role and a link-only flag."""

    tags: str
    text: str
    role: int
    linked: bool


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in document order, with entities decoded and whitespace collapsed."""
    blocks = []
    tags = []
    text_parts = []
    link_flags = set()
    stack, open_counts = [("", PLAIN)], Counter()

    def flush_block() -> None:
        if text := _collapse_whitespace("".join(text_parts)):
            role = FURNITURE if stack[-1][1] == ARTICLE_HEADER else stack[-1][1]
            blocks.append(Block(" ".join(tags), text, role, link_flags == {True}))
            tags.clear()
        text_parts.clear()
        link_flags.clear()

    def close_element(tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            if stack[-1][1] != stack[-2][1]:
                flush_block()
            closed_tag = stack.pop()[0]
            open_counts[closed_tag] -= 1

    tokens = iter([*_MARKUP_PATTERN.split(html), None, None, None, None])
    for text, _, slash, tag, attributes in zip(*[tokens] * 5):
        if text:
            text_parts.append(_decode_entities(text))
            if any(map(str.isalnum, text_parts[-1])):
                link_flags.add(open_counts["a"] > 0)
        if not tag:
            continue
        tag = tag.lower()
        if text_parts and tag not in _INLINE_TAGS:
            flush_block()
        tags.append(f"<{slash}{tag}>")
        if open_counts[tag] and (
            slash or tag in _OPTIONAL_END_TAGS and stack[-1][0] == tag
        ):
            close_element(tag)
        if not slash and tag not in _VOID_TAGS:
            role = _infer_role(tag, attributes, stack[-1][1])
            if role != stack[-1][1]:
                flush_block()
            stack.append((tag, role))
            open_counts[tag] += 1
    flush_block()
    return blocks


def _collapse_whitespace(text: str) -> str:
    # Fast path: space is the only printable whitespace character, so most blocks need no split.
    return (
        text.strip()
        if text.isprintable() and "  " not in text
        else " ".join(text.split())
    )


def _decode_entities(text: str) -> str:
    # Truncate long numeric references: Python rejects integers with thousands of digits, and no
    # valid code point has more than seven.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _infer_role(tag: str, attributes: str, parent_role: int) -> int:
    if parent_role == FURNITURE:
        return FURNITURE
    if tag == "header" and parent_role == ARTICLE:
        return ARTICLE_HEADER
    keywords = set()
    if attributes and tag not in ("html", "body"):
        attributes = attributes.lower()
        for label in " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(attributes)).split():
            label_words = set(re.findall("[a-z]+", label))
            keywords |= set() if label_words & _LAYOUT_MODIFIERS else label_words
        if _INVISIBLE_PATTERN.search(attributes):
            return FURNITURE
    if (
        tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
        and tag not in _INLINE_TAGS
    ):
        return FURNITURE
    if tag == "article" or parent_role == ARTICLE_HEADER and tag in _HEADING_TAGS:
        return ARTICLE
    return (
        MAIN
        if parent_role == PLAIN and (tag == "main" or 'role="main"' in attributes)
        else parent_role
    )
