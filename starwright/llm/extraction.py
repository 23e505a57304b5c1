"""Extract the main text of web pages by removing boilerplate that repeats across a host.

A host's pages are tokenized into tags and words and concatenated. A suffix array finds repeated
substrings, and those that occur on many distinct pages form the site template. Blocks covered by
the template are dropped, leaving the unique content. Large hosts are split into groups of pages
with one suffix array each. Counts are summed across groups, so splitting does not affect results.

Repetition cannot detect user comments, rotating ads, or any boilerplate on a single-page host, so
blocks that the markup identifies as non-content are dropped too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from starwright.llm.arrays import mark_group_starts, mix64, segment_ids
from starwright.llm.blocks import (
    MESSAGE_SCHEMA,
    DocumentBlocks,
    unpack_responses,
    unpack_requests,
    build_requests,
    build_responses,
    store_blocks,
)
from starwright.llm.frames import isolate_columns, stored
from starwright.llm.markup import parse_blocks
from starwright.llm.templates import (
    OUTLINE_SCHEMA,
    CLASSIFICATION_SCHEMA,
    TemplateConfig,
    keys_in,
    build_outlines,
    classify_blocks,
)
from starwright.llm.texts import bounded_batches, dense_ids
from starwright.operators.lookup import lookup
from starwright.operators.skew import estimated_bytes, shuffle_partitions
from starwright.sources.scratch import Scratch

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCK = pa.struct(
    {"tags": "string", "text": "string", "role": "int32", "linked": "bool"}
)
_PARSED = "page long, blocks array<struct<tags: string, text: string, role: int, linked: boolean>>"
_SIGHTING = np.dtype([("key", "<u8"), ("pages", "<u4")])
_COUNT = np.dtype("<u4")
# Hosts with more HTML than this are hash-partitioned into groups.
_GROUP_BYTES = 1 << 20
# Input bytes to sample per shuffle partition to detect skew from heavily duplicated pages.
_PROFILED_BYTES = 1 << 16
_BLOCK_BYTES = 4 << 20
_KEY_BYTES_PER_BUCKET = 16 << 20


def extract_text(
    pages: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Blocks are joined with newlines. ``n_repeated`` counts blocks dropped as template, and
    ``n_declared`` counts those dropped only because of their markup. Null HTML yields empty text,
    and null or malformed URLs share one host. Pages with the same text are counted once, but each
    still gets an output row. Other columns are ignored, and empty input returns no rows.
    """
    spark = pages.sparkSession
    host = xxhash64(lower(regexp_extract("url", _HOST, 1)))
    pages = isolate_columns(pages, page_id="long", url="string", html="string").select(
        "page_id", "url", "html", host.alias("host")
    )
    with Scratch(spark) as temp_scratch:
        outlines = store_blocks(
            _outline_distinct_pages(pages, config, temp_scratch),
            _BLOCK_BYTES,
            temp_scratch,
            "substrings",
        )
        classifications = stored(_verdicts(outlines, config), scratch or Scratch(spark))

    # Re-parsing the pages is cheaper than materializing their text.
    texts = _parse_pages(pages).select(
        "page_id", "url", "page", col("blocks.text").alias("texts")
    )
    fraction = min(
        1.0,
        shuffle_partitions(spark) * _PROFILED_BYTES / max(estimated_bytes(pages), 1),
    )
    classified_df = lookup(
        texts,
        classifications,
        "page",
        profile=_parse_pages(pages.sample(fraction, seed=0)),
    )
    text = array_join(F.filter("texts", lambda _, i: col("kept")[i]), "\n")
    return classified_df.select(
        "page_id", "url", text.alias("text"), "n_repeated", "n_declared"
    )


def parse_pages(pages: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``html`` with parsed ``blocks`` and ``page``, a hash of the blocks and ``host``."""
    blocks = [parse_blocks(html or "") for html in pages["html"].to_pylist()]
    digests = np.array(
        [xxh3_64_intdigest(repr(page_blocks)) for page_blocks in blocks], np.uint64
    )
    page_hashes = (digests + mix64(pages["host"].to_numpy())).view(np.int64)
    parsed = pages.drop_columns("html").append_column("page", pa.array(page_hashes))
    return parsed.append_column("blocks", pa.array(blocks, pa.list_(_BLOCK)))


def _parse_pages(pages: DataFrame, once_per_task: bool = False) -> DataFrame:
    def parse_partition(batches):
        seen = set()
        for parsed in map(parse_pages, bounded_batches(batches, _GROUP_BYTES, "html")):
            if once_per_task:
                row_by_page = {
                    page: row for row, page in enumerate(parsed["page"].to_pylist())
                }
                parsed = parsed.take(
                    pa.array(
                        [row_by_page[page] for page in set(row_by_page) - seen], "int64"
                    )
                )
                seen.update(row_by_page)
            yield parsed

    return pages.mapInArrow(
        parse_partition, f"{pages.drop('html').schema.toDDL()}, {_PARSED}"
    )


def _outline_distinct_pages(
    pages: DataFrame, config: TemplateConfig, scratch: Scratch
) -> DataFrame:
    """Build an outline for each distinct page, with map-side deduplication before the shuffle."""
    n_groups = ceil(F.sum(octet_length("html")) / _GROUP_BYTES).alias("groups")
    large_hosts = stored(
        pages.groupBy("host").agg(n_groups).filter(col("groups") > 1), scratch
    )
    pages_with_counts = lookup(
        pages.select("host", "html"), large_hosts, "host"
    ).fillna({"groups": 1})
    group_key = xxhash64("host", pmod("page", "groups"))
    salted_df = _parse_pages(pages_with_counts, once_per_task=True).withColumn(
        "group", group_key
    )
    salted_df = salted_df.repartition(shuffle_partitions(pages.sparkSession), "group")

    def outline_partition(batches):
        for rows in _deduplicate_by_group(batches):
            yield from build_outlines(
                rows, rows["groups"][0].as_py() == 1, config
            ).to_batches()

    return salted_df.sortWithinPartitions("group", "page").mapInArrow(
        outline_partition, OUTLINE_SCHEMA
    )


def _deduplicate_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield the distinct pages of each group. Input must be sorted by ``group`` and ``page``."""

    def iter_group_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        last_page = None
        for batch in filter(len, batches):
            pages = batch["page"].to_numpy()
            batch, last_page = (
                batch.filter(mark_group_starts(pages) & (pages != last_page)),
                pages[-1],
            )
            groups = batch["group"].to_numpy()
            bounds = [*np.flatnonzero(mark_group_starts(groups)), len(groups)]
            yield from (
                (groups[start], batch[start:end])
                for start, end in zip(bounds, bounds[1:])
            )

    for _, group_slices in groupby(iter_group_slices(), itemgetter(0)):
        yield pa.Table.from_batches([batch for _, batch in group_slices])


def _verdicts(outlines: DocumentBlocks, config: TemplateConfig) -> DataFrame:
    """Count the pages containing each substring per host, then classify each page's blocks."""
    buckets = outlines.buckets(_KEY_BYTES_PER_BUCKET)

    def request_counts(block_id: int, pages: pa.Table) -> pa.Table:
        keys, bounds = keys_in(pages)
        order = _argsort_nonzero_keys(keys)
        starts = np.flatnonzero(mark_group_starts(keys[order]))
        on_new_page = mark_group_starts(
            keys[order], segment_ids(np.diff(bounds))[order]
        )
        entries = np.zeros(len(starts), _SIGHTING)
        entries["key"] = keys[order[starts]]
        entries["pages"] = np.add.reduceat(on_new_page, starts, dtype=np.int64)
        return build_requests(block_id, entries["key"], entries, buckets)

    def classify_pages(block_id: int, pages: pa.Table, responses: pa.Table) -> pa.Table:
        keys, _ = keys_in(pages)
        order = _argsort_nonzero_keys(keys)
        counts = np.zeros(len(keys), np.int64)
        counts[order] = unpack_responses(responses, _COUNT)[
            np.cumsum(mark_group_starts(keys[order])) - 1
        ]
        return classify_blocks(pages, counts, config)

    counts_df = (
        outlines.map(request_counts, MESSAGE_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_key_counts, MESSAGE_SCHEMA)
    )
    return outlines.meet(counts_df, classify_pages, CLASSIFICATION_SCHEMA)


def _argsort_nonzero_keys(keys: np.ndarray) -> np.ndarray:
    """Return the indices of the nonzero keys, stably sorted by key."""
    indices = np.flatnonzero(keys)
    return indices[np.argsort(keys[indices], kind="stable")]


def _sum_key_counts(messages: pa.Table) -> pa.Table:
    entries = unpack_requests(messages, _SIGHTING)
    key_ids, _ = dense_ids(entries["key"].copy())
    totals = np.bincount(key_ids, entries["pages"]).astype(_COUNT)
    return build_responses(messages, _SIGHTING, totals[key_ids])
