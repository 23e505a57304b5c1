"""The toxicity network's word and character inputs, and its training from document labels.

A label says that some window of a document is toxic, not which. Training therefore alternates
between finding each document's worst window and learning the label on that window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from starwright.llm.arrays import (
    KeyIndex,
    changes,
    mix,
    owners,
    ranges,
    sliding_windows,
)
from starwright.llm.recurrent import (
    Adam,
    Weights,
    initial_weights,
    run_network,
    sigmoid,
)
from starwright.llm.texts import (
    LOW_BYTES,
    bounded_batches,
    dense_ids,
    eight_bytes,
    plain_words,
)

WINDOW_WORDS, STRIDE = 24, 16
MAX_FEATURES = 1 << 18
_N_HIDDEN, _N_EMBEDDED = 16, 6
_STEM_BYTES, _GRAM_BYTES = range(4, 9), 5
_MIN_DOCUMENTS = 3
_SCORED_WINDOWS = 256
_TRAINED_WINDOWS = 64
_TRAINING_BATCH_BYTES = 1 << 20
_PASSES = 3
_STEPS_PER_PASS = 200
_RATE = 0.01
_EMBEDDING_RATE = 0.05
_DROPOUT, _INPUT_NOISE = 0.1, 0.15


@dataclass(frozen=True)
class Inputs:
    """A batch of texts as ``words`` numbered by spelling, and the hashed features of each spelling.

    A spelling has ``n_features`` of them: itself, then its stems and its character n-grams.
    """

    offsets: np.ndarray
    words: np.ndarray
    features: np.ndarray
    n_features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Inputs:
        split = plain_words(texts)
        hashes = split.hashes()
        words, examples = dense_ids(hashes)
        starts = split.starts[examples]
        lengths = split.lengths[examples]
        n_stems = np.clip(lengths - _STEM_BYTES[0] + 1, 1, len(_STEM_BYTES))
        n_features = 1 + n_stems + np.maximum(lengths - _GRAM_BYTES + 1, 0)
        spelling = owners(n_features)
        place = ranges(-1 - n_stems, n_features)
        is_stem = place < 0
        stem_bytes = np.minimum(
            _STEM_BYTES[0] + n_stems[spelling] + place, lengths[spelling]
        )
        grams = eight_bytes(split.data)[starts[spelling] + np.maximum(place, 0)]
        features = mix(
            mix(grams & LOW_BYTES[np.where(is_stem, stem_bytes, _GRAM_BYTES)]) + is_stem
        )
        features[np.cumsum(n_features) - n_features] = hashes[examples]
        return cls(split.offsets, words, features, n_features)

    @cached_property
    def first_features(self) -> np.ndarray:
        return np.cumsum(self.n_features) - self.n_features

    def windows(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The spelling at each step of each window; -1 past the end of a short one."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        return np.where(
            steps < lengths, self.words.take(starts + steps, mode="clip"), -1
        )

    def features_per_text(self) -> tuple[np.ndarray, np.ndarray]:
        """Every distinct pair of a text and a feature."""
        numbers, examples = dense_ids(self.features)
        counts = self.n_features[self.words]
        texts = np.repeat(owners(np.diff(self.offsets)), counts)
        pairs = np.sort(
            texts << 32 | numbers[ranges(self.first_features[self.words], counts)]
        )
        pairs = pairs[changes(pairs)]
        return pairs >> 32, self.features[examples[pairs & 0xFFFFFFFF]]


@dataclass(frozen=True)
class ToxicityModel:
    """Known ``features``, their ``embeddings`` and a last one of zeros, and the network."""

    features: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    @cached_property
    def index(self) -> KeyIndex:
        return KeyIndex(self.features)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability that the worst window of each text is toxic; 0 for one without words."""
        inputs = Inputs.of(texts)
        rows, starts, lengths = sliding_windows(inputs.offsets, WINDOW_WORDS, STRIDE)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, rows, self.logits(inputs, starts, lengths))
        return sigmoid(worst)

    def logits(
        self, inputs: Inputs, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        vectors = self.vectors(self.index.find(inputs.features), inputs.n_features)
        logits = np.empty(len(starts))
        for first in range(0, len(starts), _SCORED_WINDOWS):
            part = slice(first, first + _SCORED_WINDOWS)
            logits[part] = self.run(
                vectors, inputs.windows(starts[part], lengths[part])
            )[0]
        return logits

    def vectors(self, features: np.ndarray, n_features: np.ndarray) -> np.ndarray:
        """Per word, its own embedding beside the maximum over its features; then zeros to pad."""
        vectors = np.zeros((len(n_features) + 1, 2, _N_EMBEDDED), np.float32)
        firsts = np.cumsum(n_features) - n_features
        vectors[:-1, 0] = self.embeddings[features[firsts]]
        vectors[:-1, 1] = np.maximum.reduceat(
            self.embeddings.take(features, axis=0), firsts
        )
        return vectors.reshape(len(vectors), -1)

    def run(self, vectors: np.ndarray, windows: np.ndarray, training: bool = False):
        inputs = np.ascontiguousarray(vectors.take(windows, axis=0).mT)
        return run_network(self.weights, inputs, windows >= 0, training)


def train(texts: pa.Array, toxic: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit a model to texts that fit in memory. Without words it scores every text near 0."""
    rng = np.random.default_rng(seed)
    labelled = pa.record_batch({"text": texts, "toxic": toxic.astype(np.int8)})

    def batches() -> Iterator[tuple[Inputs, np.ndarray]]:
        # Made anew for each pass, because the inputs are several times the size of the texts.
        for batch in bounded_batches([labelled], _TRAINING_BATCH_BYTES):
            if len((inputs := Inputs.of(batch["text"])).words):
                yield inputs, batch["toxic"].to_numpy()

    features, evidence = _feature_evidence(batches())
    embeddings = rng.normal(0, 0.02, (len(features) + 1, _N_EMBEDDED)).astype(
        np.float32
    )
    embeddings[:-1, 0], embeddings[-1] = evidence, 0
    model = ToxicityModel(
        features, embeddings, initial_weights(2 * _N_EMBEDDED, _N_HIDDEN, rng)
    )
    model.weights["output_bias"] -= 3
    optimiser = Adam(model.weights)
    for done in range(_PASSES):
        examples = [
            each
            for batch in batches()
            for each in _worst_windows(model, *batch, done > 0)
        ]
        if not examples:
            break
        for chosen in rng.integers(
            len(examples), size=(_STEPS_PER_PASS, _TRAINED_WINDOWS)
        ):
            _learn(
                model,
                optimiser,
                [examples[at] for at in chosen],
                _RATE / (1 + done),
                rng,
            )
    return model


def _feature_evidence(
    batches: Iterable[tuple[Inputs, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent features, and the log-odds that each adds for toxicity, if beyond chance.

    Embeddings start from this, which shows the network the few words of a long text that matter.
    """
    features = np.zeros(0, np.uint64)
    counts = np.zeros((2, 0), np.int32)
    for inputs, labels in batches:
        rows, seen = inputs.features_per_text()
        distinct, numbers = np.unique(seen, return_inverse=True)
        places = np.searchsorted(features, distinct)
        new = places == np.searchsorted(features, distinct, side="right")
        features = np.insert(features, places[new], distinct[new])
        counts = np.insert(counts, places[new], 0, axis=1)
        found = [np.bincount(numbers, labels[rows]), np.bincount(numbers)]
        counts[:, np.searchsorted(features, distinct)] += np.array(found, np.int32)
    frequent = np.flatnonzero(counts[1] >= _MIN_DOCUMENTS)
    frequent = np.sort(
        frequent[np.argsort(-counts[1, frequent], kind="stable")[:MAX_FEATURES]]
    )
    n_toxic, n_texts = counts[:, frequent]
    usual = (n_toxic.sum() + 1) / (n_texts.sum() + 2)
    own = (n_toxic + usual) / (n_texts + 1)
    more = np.log(own / usual)
    fewer = np.log((1 - own) / (1 - usual))
    beyond_chance = (
        n_toxic * more + (n_texts - n_toxic) * fewer - np.log(len(frequent) + 1)
    )
    return (
        features[frequent],
        np.maximum(more - fewer, 0) * sigmoid(beyond_chance + 2) / 2,
    )


def _worst_windows(
    model: ToxicityModel, inputs: Inputs, labels: np.ndarray, trained: bool
):
    """Per text its label, and the features and feature counts of the words of its worst window."""
    rows, starts, lengths = sliding_windows(inputs.offsets, WINDOW_WORDS, STRIDE)
    known = model.index.find(inputs.features)
    if trained:
        badness = model.logits(inputs, starts, lengths)
    else:
        evidence = model.vectors(known, inputs.n_features)[:, ::_N_EMBEDDED].sum(axis=1)
        badness = evidence[inputs.windows(starts, lengths)].max(axis=0)
    for at in np.lexsort((-badness, rows))[changes(rows)]:
        words = inputs.words[starts[at] : starts[at] + lengths[at]]
        counts = inputs.n_features[words]
        yield labels[rows[at]], known[
            ranges(inputs.first_features[words], counts)
        ], counts


def _learn(
    model: ToxicityModel,
    optimiser: Adam,
    examples: list,
    rate: float,
    rng: np.random.Generator,
) -> None:
    labels, features, counts = zip(*examples)
    lengths = np.array(list(map(len, counts)))
    steps = np.arange(WINDOW_WORDS)[:, None]
    features = np.concatenate(features)
    counts = np.concatenate(counts)
    # Hiding some features prepares the network for spellings that it has not seen.
    features[rng.random(len(features)) < _DROPOUT] = len(model.features)
    windows = np.where(steps < lengths, np.cumsum(lengths) - lengths + steps, -1)
    vectors = model.vectors(features, counts)
    # Noise keeps it from learning mislabelled texts by heart.
    noise = _INPUT_NOISE * rng.standard_normal(vectors.shape, np.float32)
    logits, backward = model.run(vectors + noise, windows, training=True)
    gradients, by_input = backward(
        (sigmoid(logits) - np.array(labels, "f4")) / len(labels)
    )
    optimiser.step(gradients, rate)

    by_word = by_input.transpose(2, 0, 1)[windows.T >= 0]
    words = owners(counts)
    is_maximum = model.embeddings[features] == vectors[words, _N_EMBEDDED:]
    by_feature = by_word[words, _N_EMBEDDED:] * is_maximum
    by_feature[np.cumsum(counts) - counts] += by_word[:, :_N_EMBEDDED]
    np.subtract.at(model.embeddings, features, _EMBEDDING_RATE * by_feature)
    model.embeddings[-1] = 0
