"""Latent semantic analysis of short passages using a distributed randomised SVD.

Words are hashed into a fixed number of terms, so everything that is collected or broadcast here has
a fixed size. The SVD uses the subspace iteration of Halko, Martinsson and Tropp (2011): each task
multiplies its rows of the TF-IDF matrix by a thin basis, and only the sums of those products are
collected. Fitting uses every passage of every text, without sampling.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from starwright.llm.arrays import mark_group_starts, segment_ids, sliding_windows
from starwright.llm.frames import sum_arrays
from starwright.llm.texts import (
    binary_column,
    bounded_batches,
    flatten_bytes,
    plain_words,
)

N_TERMS = 1 << 15
PASSAGE_WORDS = 16
_BATCH_BYTES = 1 << 20
_OVERSAMPLING, _POWER_STEPS = 8, 2
# Small enough for the partial sums to stay in the CPU cache during accumulation.
_SUM_BATCH_SIZE = 1024
_SUM_FAN_IN = 4


@dataclass(frozen=True)
class Passages:
    """The hashed ``words`` of a batch of texts, with each passage's source row, start and terms.

    ``terms`` has one column per passage, padded with ``N_TERMS`` where a text is too short.
    """

    words: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, stride: int) -> Passages:
        tokens = plain_words(texts)
        word_hashes = tokens.hashes()
        positions = np.arange(PASSAGE_WORDS)[:, None]
        rows, starts, lengths = sliding_windows(tokens.offsets, PASSAGE_WORDS, stride)
        terms = words_to_terms(word_hashes).take(starts + positions, mode="clip")
        terms[positions >= lengths] = N_TERMS
        return cls(word_hashes, tokens.offsets, rows, starts, terms)


def words_to_terms(word_hashes: np.ndarray) -> np.ndarray:
    return (word_hashes & np.uint64(N_TERMS - 1)).view(np.int64)


def embed(terms: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Embed each passage as the sum of its term vectors."""
    embeddings = term_vectors.take(terms[0], axis=0)
    for term_ids in terms[1:]:
        embeddings += term_vectors.take(term_ids, axis=0)
    return embeddings


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / (np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None] + 1e-12)


def extract_passage_terms(texts: DataFrame) -> DataFrame:
    """Return one row per batch of texts, with its packed passage ``terms`` and its ``n_bytes``.

    This is all the input that fitting needs, and it takes two bytes per word.
    """

    def pack_terms(batches):
        for batch in bounded_batches(batches, _BATCH_BYTES):
            terms = _sorted_terms(batch["text"])[0].ravel()
            packed = binary_column(terms, np.array([0, len(terms)]))
            yield pa.record_batch(
                {"terms": packed, "n_bytes": [len(flatten_bytes(batch["text"])[0])]}
            )

    return texts.select("text").mapInArrow(pack_terms, "terms binary, n_bytes long")


def compute_idf(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Return each term's IDF over all passages, and the total text size in bytes.

    The IDF array ends with a 0 for the padding term. ``docs`` must have a ``text`` column or be
    the output of ``extract_passage_terms``.
    """

    def count_terms(batches):
        for batch in bounded_batches(batches, _BATCH_BYTES, "terms"):
            terms = _unpack_terms(batch)[0].astype("i4")
            counts = np.bincount(
                terms[np.diff(terms, prepend=-1) > 0], minlength=N_TERMS + 1
            )
            yield np.append(
                counts[:N_TERMS], [len(terms), batch["n_bytes"].to_numpy().sum()]
            )

    passages = extract_passage_terms(docs) if "text" in docs.columns else docs
    totals = sum_arrays(passages, count_terms, np.zeros(N_TERMS + 2, np.int64))
    counts, (n_passages, n_bytes) = totals[:N_TERMS], totals[N_TERMS:].tolist()
    idf = np.log1p((n_passages - counts + 0.5) / (counts + 0.5))
    return np.append(idf, 0).astype(np.float32), n_bytes


def term_vectors(texts: DataFrame, idf: np.ndarray, rank: int) -> np.ndarray:
    """Compute term embeddings in the space of the top ``rank`` singular vectors.

    Each component is divided by its singular value so the largest do not dominate cosine
    similarity. ``texts`` holds either ``text`` or the output of ``extract_passage_terms``, and is
    scanned once per power iteration. Its ``weight`` column weights each row's passages.
    """
    sc = texts.sparkSession.sparkContext
    product = np.random.default_rng(0).standard_normal(
        (len(idf), rank + _OVERSAMPLING), "f4"
    )
    for _ in range(_POWER_STEPS):
        basis = sc.broadcast((_thin_svd(product)[0] * idf[:, None], idf))
        product = sum_arrays(
            texts, partial(_gram_product, basis), np.zeros_like(product)
        )
        basis.destroy()
    # The product's singular values are the squares of those of the TF-IDF matrix. Regularise by
    # adding 1, the contribution of a single passage, to avoid amplifying weaker components.
    components, eigenvalues = _thin_svd(product)
    return np.ascontiguousarray(
        (components / np.sqrt(eigenvalues + 1))[:, :rank] * idf[:, None]
    )


def _gram_product(
    basis: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    """Compute ``A.T @ A @ basis`` for one partition ``A`` of the weighted TF-IDF matrix."""
    vectors, idf = basis.value
    total = np.zeros_like(vectors)
    for terms, weights in _weighted_passages(batches):
        if len(terms):
            projected = _gather_and_sum(vectors, terms)
            projected[:-1] *= (weights / _squared_norms(terms, idf)).astype("f4")[
                :, None
            ]
            _add_by_term(total, terms, projected)
    yield total * idf[:, None]


def _weighted_passages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for input_batch in batches:
        column = "text" if "text" in input_batch.column_names else "terms"
        for batch in bounded_batches([input_batch], _BATCH_BYTES, column):
            terms, rows = (
                _sorted_terms(batch["text"])
                if column == "text"
                else _unpack_terms(batch)
            )
            yield terms, batch["weight"].to_numpy()[rows]


def _sorted_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of sorted term ids per passage, and each passage's source row index."""
    passages = Passages.of(texts, PASSAGE_WORDS)
    return (
        np.sort(passages.terms.T.astype("i4", order="C")).astype(np.uint16),
        passages.rows,
    )


def _unpack_terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["terms"])
    terms = data.view(np.uint16).reshape(-1, PASSAGE_WORDS)
    return terms, segment_ids(np.diff(offsets) // (PASSAGE_WORDS * terms.itemsize))


def _gather_and_sum(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of ``indices``, and append a row of zeros."""
    sums = np.zeros((len(indices) + 1, vectors.shape[1]), vectors.dtype)
    for start in range(0, len(indices), _SUM_BATCH_SIZE):
        batch = indices[start : start + _SUM_BATCH_SIZE]
        sums[start : start + len(batch)] = embed(batch.T, vectors)
    return sums


def _add_by_term(total: np.ndarray, terms: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter-add each passage's vector into the ``total`` row of each of its terms.

    Each term's vectors are summed by tree reduction. The last vector is padding and must be zero.
    """
    order = np.argsort(terms.ravel(), kind="stable")
    terms = terms.ravel()[order]
    sources = order // PASSAGE_WORDS
    while len(terms):
        starts = np.flatnonzero(mark_group_starts(terms))
        counts = np.diff(starts, append=len(terms))
        n_sums = -(-counts // _SUM_FAN_IN)
        offsets = np.cumsum(n_sums) - n_sums
        indices = np.full(n_sums.sum() * _SUM_FAN_IN, len(vectors) - 1)
        indices[
            np.arange(len(terms)) + np.repeat(offsets * _SUM_FAN_IN - starts, counts)
        ] = sources
        vectors = _gather_and_sum(vectors, indices.reshape(-1, _SUM_FAN_IN))
        done = n_sums == 1
        total[terms[starts[done]]] += vectors[offsets[done]]
        sources = np.flatnonzero(np.repeat(~done, n_sums))
        terms = np.repeat(terms[starts], n_sums)[sources]


def _squared_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared TF-IDF norm of each passage. Its terms must be sorted.

    A term's nth occurrence adds 2n - 1 times its squared IDF.
    """
    norms = np.zeros(len(terms), "f4")
    multiplier = 0
    previous = -1
    for current in terms.T.astype("i4", order="C"):
        multiplier = np.where(current == previous, multiplier + 2, 1)
        previous = current
        norms += multiplier * idf[current] ** 2
    return norms


def _thin_svd(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the left singular vectors and the singular values, largest first.

    Beyond the numerical rank, the vectors are zero and the values are infinite.
    """
    matrix = matrix.astype(np.float64)
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(matrix.T @ matrix)
    )
    sigma = np.sqrt(np.where(eigenvalues > 1e-10 * eigenvalues[0], eigenvalues, np.inf))
    return (matrix @ (eigenvectors / sigma)).astype(np.float32), sigma.astype(
        np.float32
    )
