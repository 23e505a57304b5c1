"""Benchmark decontamination: find documents that leak benchmark items, verbatim or paraphrased.

Documents and items are split into short overlapping passages, weighted by TF-IDF and embedded by
``latent``. Each corpus passage is compared with the item passages by cosine similarity. Items are
broadcast in bounded blocks, so the corpus is scanned but never shuffled. The embedding search can
miss leaks, so ``clues`` adds every other passage that could contain one. ``matching`` then
verifies the context of each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, octet_length, pmod, xxhash64

from starwright.llm.arrays import mark_group_starts
from starwright.llm.clues import NgramMatcher, ParaphraseMatcher, get_context_bounds
from starwright.llm.frames import (
    isolate_columns,
    stored,
    select_texts,
    prepare_documents,
)
from starwright.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    embed,
    compute_idf,
    extract_passage_terms,
    term_vectors,
    normalize_rows,
)
from starwright.llm.matching import LeakThresholds, BenchmarkItem
from starwright.llm.texts import bounded_batches, plain_words
from starwright.operators.lookup import lookup
from starwright.operators.skew import estimated_bytes
from starwright.sources.scratch import Scratch

_LEAKS = {
    "doc_id": "long",
    "digest": "long",
    "item_id": "long",
    "cosine": "double",
    "overlap": "double",
    "answered": "boolean",
}
_BATCH_BYTES = 1 << 20
_FITTED_BYTES_PER_TASK = 32 << 20
_DOCUMENT_STRIDE, _ITEM_STRIDE = 12, 6
_COSINES_AT_ONCE = 1 << 19
_CLOSING_WORDS = 3
# At low rank, one rare word can dominate a passage's embedding. A hit is only verified if the
# shared terms account for at least this fraction of the item passage's TF-IDF weight.
_COMMON_WEIGHT = 0.25


@dataclass(frozen=True)
class SearchConfig:
    """Candidate search settings: the minimum ``cosine`` similarity and the embedding ``rank``.

    Items are processed in blocks of about ``block_bytes``. The embedding is fitted on one block
    plus all documents, and every document is then searched. Passages below the cosine threshold
    fall back to word lookups, so these settings do not affect recall.
    """

    cosine: float = 0.7
    rank: int = 64
    block_bytes: int = 8 << 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    evidence: LeakThresholds = LeakThresholds(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return one row per (``doc_id``, ``item_id``) pair where the document leaks the item.

    ``overlap`` is the fraction of the item's words matched in order, ``answered`` is whether its
    answer is present, and ``cosine`` is the similarity score. The benchmark has ``item_id``,
    ``text`` and an optional ``answer``, which defaults to the item's last words.

    Matching ignores case and punctuation. Null and empty texts never match, duplicate rows in
    either input count once, null ids are passed through, and other columns are ignored. If either
    input is empty, so is the result.
    """
    leaks = _find_leaks(select_texts(docs), benchmark, search, evidence, scratch)
    return leaks.groupBy("doc_id", "item_id").agg(
        *(F.max(name).alias(name) for name in ("overlap", "answered", "cosine"))
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig = SearchConfig(),
    evidence: LeakThresholds = LeakThresholds(),
    scratch: Scratch | None = None,
) -> DataFrame:
    """Drop the rows whose text ``find_leaks`` flags, leaving all columns unchanged."""
    scratch = scratch or Scratch(docs.sparkSession)
    rows = prepare_documents(docs)
    leaks = _find_leaks(select_texts(docs), benchmark, search, evidence, scratch)
    leak_digests = stored(leaks.select("digest").distinct(), scratch)
    clean_df = lookup(_with_digest(rows), leak_digests, "digest", "anti")
    return clean_df.select(rows.columns).toDF(*docs.columns)


def _with_digest(rows: DataFrame) -> DataFrame:
    return rows.withColumn("digest", xxhash64("doc_id", "text"))


def _find_leaks(
    texts: DataFrame,
    benchmark: DataFrame,
    search: SearchConfig,
    evidence: LeakThresholds,
    scratch: Scratch | None,
) -> DataFrame:
    spark, texts = texts.sparkSession, _with_digest(texts)
    scratch = scratch or Scratch(spark)
    if "answer" not in benchmark.columns:
        benchmark = benchmark.withColumn("answer", lit(None))
    items = isolate_columns(benchmark, item_id="long", text="string", answer="string")
    items = stored(items.select("item_id", "text", "answer").distinct(), scratch)
    sizes = octet_length(concat_ws(" ", "text", "answer"))
    item_bytes = items.agg(F.sum(sizes)).first()[0] or 0
    n_blocks = item_bytes // search.block_bytes + 1

    # Fitting scans the corpus several times, so tokenize it once and materialize the result.
    corpus = stored(extract_passage_terms(texts), scratch)
    # Each task emits a full matrix, so its input should be much larger than that.
    n_tasks = estimated_bytes(corpus) // _FITTED_BYTES_PER_TASK
    corpus = corpus.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))
    idf, corpus_bytes = compute_idf(corpus)
    # Regardless of its size, the corpus gets half the weight of one item block in the fit.
    corpus = corpus.withColumn(
        "weight", lit(item_bytes / n_blocks / max(corpus_bytes, 1) / 2)
    )

    def find_block_leaks(block: DataFrame) -> DataFrame:
        training_df = corpus.unionByName(
            extract_passage_terms(block).withColumn("weight", lit(1.0))
        )
        vectors = term_vectors(training_df, idf, search.rank)
        index_broadcast = spark.sparkContext.broadcast((block.toArrow(), idf, vectors))

        def scan_partition(batches):
            index = ItemIndex(*index_broadcast.value, evidence)
            for batch in bounded_batches(batches, _BATCH_BYTES):
                if leaks := list(index.leaks(batch["text"], search.cosine)):
                    rows, item_indices, *metrics = map(np.array, zip(*leaks))
                    ids = [
                        *batch.select(["doc_id", "digest"]).take(rows),
                        index.ids.take(item_indices),
                    ]
                    yield pa.record_batch([*ids, *metrics], list(_LEAKS))

        return texts.mapInArrow(
            scan_partition, ", ".join(map(" ".join, _LEAKS.items()))
        )

    block_id = pmod(xxhash64(*items.columns), lit(n_blocks))
    return reduce(
        DataFrame.union,
        (find_block_leaks(items.filter(block_id == n)) for n in range(n_blocks)),
    )


class ItemIndex:
    """Search index over a block of items, with their passages as normalized latent vectors."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        vectors: np.ndarray,
        evidence: LeakThresholds,
    ):
        self.ids = items["item_id"].combine_chunks()
        self._term_vectors = vectors
        self._passages = Passages.of(items["text"], _ITEM_STRIDE)
        self._vectors = normalize_rows(embed(self._passages.terms, vectors))
        self._weights = idf[self._passages.terms] / idf[self._passages.terms].sum(
            axis=0
        )
        answers = plain_words(items["answer"])
        self._words = np.split(self._passages.words, self._passages.offsets[1:-1])
        self._answers = [
            answer.tolist() or words[-_CLOSING_WORDS:].tolist()
            for words, answer in zip(
                self._words, np.split(answers.hashes(), answers.offsets[1:-1])
            )
        ]
        lengths = np.diff(self._passages.offsets)
        self._reach = lengths + lengths // 4 + [len(answer) for answer in self._answers]
        self._evidence = evidence
        self._lookups = [
            NgramMatcher(self._passages, evidence.quotation),
            ParaphraseMatcher(self._passages, self._answers, idf, evidence),
        ]
        self._items: dict[int, BenchmarkItem] = {}
        # Scale up items shorter than a passage, since they can only match part of one.
        sizes = np.minimum(lengths, PASSAGE_WORDS)[self._passages.rows]
        self._vectors *= np.sqrt(PASSAGE_WORDS / sizes)[:, None]

    def candidates(
        self, passages: Passages, cosine: float
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of similar (passage, item) pairs with their cosine similarities."""
        batch_size = max(_COSINES_AT_ONCE // max(len(self._vectors), 1), 32)
        for offset in range(0, len(passages.rows), batch_size):
            terms = passages.terms[:, offset : offset + batch_size]
            cosines = normalize_rows(embed(terms, self._term_vectors)) @ self._vectors.T
            hits = np.flatnonzero(cosines >= cosine)
            passage_ids, columns = np.divmod(hits, max(len(self._vectors), 1))
            is_shared = (
                self._passages.terms[:, columns] == terms[:, None, passage_ids]
            ).any(axis=0)
            is_candidate = (self._weights[:, columns] * is_shared).sum(
                axis=0
            ) >= _COMMON_WEIGHT
            passage_ids = offset + passage_ids[is_candidate]
            items = self._passages.rows[columns[is_candidate]]
            starts = np.flatnonzero(mark_group_starts(passage_ids, items))
            max_cosines = np.minimum(
                np.maximum.reduceat(cosines.take(hits[is_candidate]), starts), 1
            )
            yield passage_ids[starts], items[starts], max_cosines

    def leaks(self, texts: pa.Array, cosine: float) -> Iterator[tuple]:
        """Yield (row, item index, cosine, overlap, answered) for each verified leak."""
        passages = Passages.of(texts, _DOCUMENT_STRIDE)
        confirmed = set()

        def verify_candidates(
            passage_ids: np.ndarray,
            items: np.ndarray,
            cosines: np.ndarray | None = None,
        ):
            columns = (
                passage_ids,
                items,
                *get_context_bounds(passages, passage_ids, self._reach[items]),
            )
            for i, (passage_id, item_idx, start, stop) in enumerate(
                np.transpose(columns).tolist()
            ):
                if (passage_id, item_idx) in confirmed:
                    continue
                words = passages.words[start:stop].tolist()
                if leak := self._item(item_idx).leak_in(words, self._evidence):
                    confirmed.add((passage_id, item_idx))
                    terms = passages.terms[:, [passage_id]]
                    similarity = (
                        self._cosine(terms, item_idx) if cosines is None else cosines[i]
                    )
                    yield passages.rows[passage_id], item_idx, float(similarity), *leak

        lexical_candidates = (
            matcher.near(passages, self._reach) for matcher in self._lookups
        )
        for candidates in chain(self.candidates(passages, cosine), *lexical_candidates):
            yield from verify_candidates(*candidates)

    def _cosine(self, terms: np.ndarray, number: int) -> float:
        item_vectors = self._vectors[
            slice(*np.searchsorted(self._passages.rows, [number, number + 1]))
        ]
        return min(
            (normalize_rows(embed(terms, self._term_vectors)) @ item_vectors.T).max(), 1
        )

    def _item(self, number: int) -> BenchmarkItem:
        if number not in self._items:
            self._items[number] = BenchmarkItem(
                self._words[number].tolist(), self._answers[number]
            )
        return self._items[number]
