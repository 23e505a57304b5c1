"""Remove boilerplate lines shared by many documents, such as menus, licences and cookie notices.

Every distinct line in the corpus gets a slot in a sharded minimal perfect hash table that holds its
fingerprint and document frequency, in under nine bytes per line. Document blocks then probe this
index. It is never broadcast and lines are never joined; only packed hashes are shuffled to shards.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, when
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from starwright.llm.arrays import mark_group_starts
from starwright.llm.blocks import (
    MESSAGE_SCHEMA,
    unpack_responses,
    unpack_requests,
    build_requests,
    build_responses,
    store_blocks,
)
from starwright.llm.frames import stored, select_texts, prepare_documents
from starwright.llm.perfect_hash import SHARD_COLUMNS, CountShard
from starwright.sources.scratch import Scratch

_LINE = np.dtype([("high", "<u8"), ("low", "<u8"), ("documents", "<u4")])
_COUNT = np.dtype("<u4")
_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 32 << 20


def deduplicate_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, cleaned ``text``, original ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalised line with
    at least ``min_length`` code points that occurs in at least ``min_documents`` rows is removed
    from all of them. Duplicate rows and rows with a null id each count as a document. A null or
    empty text counts as one empty line and is unchanged. Other columns are ignored, and empty
    input returns no rows.
    """
    return _filter_common_lines(select_texts(docs), min_documents, min_length, scratch)


def drop_common_lines(
    docs: DataFrame,
    min_documents: int = 10,
    min_length: int = 1,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Clean ``text`` as ``deduplicate_lines`` does, preserving all rows and columns.

    Rows whose text becomes empty are kept. If present, ``n_chars`` is recomputed for changed texts.
    """
    rows = prepare_documents(docs)
    cleaned = _filter_common_lines(rows, min_documents, min_length, scratch)
    if "n_chars" in docs.columns:
        field = rows.schema[docs.columns.index("n_chars")]
        new_length = when(col("n_dropped") > 0, length("text")).try_cast(field.dataType)
        cleaned = cleaned.withColumn(field.name, coalesce(new_length, field.name))
    return cleaned.select(rows.columns).toDF(*docs.columns)


def _filter_common_lines(
    rows: DataFrame, min_documents: int, min_length: int, scratch: Scratch | None
) -> DataFrame:
    scratch = scratch or Scratch(rows.sparkSession)
    blocks = store_blocks(rows, _BLOCK_BYTES, scratch)
    n_shards = blocks.buckets(_TEXT_BYTES_PER_SHARD)

    def build_line_requests(block_id: int, docs: pa.Table) -> pa.Table:
        doc_freq = Counter(
            key for lines in _split_lines(docs) for key in set(_keys(lines, min_length))
        )
        keys = sorted(filter(None, doc_freq))
        entries = np.zeros(len(keys), _LINE)
        entries["high"], entries["low"] = (
            np.frombuffer(b"".join(keys), ">u8").reshape(-1, 2).T
        )
        entries["documents"] = [doc_freq[key] for key in keys]
        return build_requests(block_id, entries["high"], entries, n_shards)

    def clean_block(block_id: int, docs: pa.Table, responses: pa.Table) -> pa.Table:
        doc_lines = _split_lines(docs)
        keys = [_keys(lines, min_length) for lines in doc_lines]
        requested_keys = sorted(filter(None, set().union(*keys)))
        common_keys = {
            requested_keys[i]
            for i in np.flatnonzero(
                unpack_responses(responses, _COUNT) >= min_documents
            )
        }
        filtered = [
            [line for line, key in zip(lines, line_keys) if key not in common_keys]
            for lines, line_keys in zip(doc_lines, keys)
        ]
        texts = pa.array(
            list(map(b"\n".join, filtered)), mask=docs["text"].is_null().to_numpy()
        )
        n_lines, n_kept = (
            np.array(list(map(len, per_doc))) for per_doc in (doc_lines, filtered)
        )
        docs = docs.set_column(
            docs.column_names.index("text"), "text", texts.cast(pa.string())
        )
        return docs.append_column("n_lines", [n_lines]).append_column(
            "n_dropped", [n_lines - n_kept]
        )

    with Scratch(rows.sparkSession) as index_scratch:
        requests = stored(
            blocks.map(build_line_requests, MESSAGE_SCHEMA), index_scratch
        ).groupBy("bucket")
        index = stored(
            requests.applyInArrow(_build_shard, f"bucket long, {SHARD_COLUMNS}"),
            index_scratch,
        )
        probed = requests.cogroup(index.groupBy("bucket")).applyInArrow(
            _probe_shard, MESSAGE_SCHEMA
        )
        counts = stored(probed, scratch)
    schema = (
        StructType(list(rows.schema)).add("n_lines", "long").add("n_dropped", "long")
    )
    return blocks.meet(counts, clean_block, schema)


def _split_lines(docs: pa.Table) -> list[list[bytes]]:
    return [
        (text or b"").split(b"\n")
        for text in docs["text"].cast(pa.binary()).to_pylist()
    ]


def _keys(lines: list[bytes], min_length: int) -> list[bytes | None]:
    """Hash each normalised line, returning ``None`` for lines too short to be dropped."""
    normalized = (line.strip().lower() for line in lines)
    return [
        (
            xxh3_128_digest(line)
            if len(line.decode(errors="replace")) >= min_length
            else None
        )
        for line in normalized
    ]


def _build_shard(messages: pa.Table) -> pa.Table:
    entries = unpack_requests(messages, _LINE)
    entries = entries[np.lexsort((entries["low"], entries["high"]))]
    starts = np.flatnonzero(mark_group_starts(entries["high"], entries["low"]))
    counts = np.add.reduceat(entries["documents"], starts, dtype=np.int64)
    shard = CountShard.build(entries["high"][starts], entries["low"][starts], counts)
    return pa.Table.from_pylist(
        [{"bucket": messages["bucket"][0].as_py(), **shard.to_row()}]
    )


def _probe_shard(messages: pa.Table, index: pa.Table) -> pa.Table:
    entries = unpack_requests(messages, _LINE)
    shard = CountShard.from_row(index.to_pylist()[0])
    return build_responses(
        messages, _LINE, shard.probe(entries["high"], entries["low"])
    )
