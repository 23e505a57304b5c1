"""Score document quality with weak supervision: a label model combines the votes of heuristic rules.

Rules may abstain, and no single rule rejects a document. Expectation-maximisation estimates each
rule's accuracy on clean and junk documents from the votes alone, and Bayes' rule then combines a
document's votes into one probability. All per-document processing uses built-in Spark functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from starwright.llm.frames import stored, select_texts, prepare_documents
from starwright.sources.scratch import Scratch

CLEAN, ABSTAIN, JUNK = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Limits the vote histogram collected to the driver to 3 ** MAX_RULES rows.
MAX_RULES = 12

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Priors, and their weight as a pseudo-count of documents. They assume that most documents are
# clean, that clean documents rarely trigger a rule, and that junk triggers only some rules.
_PRIOR_CLEAN = 0.8
_PRIOR_ON_CLEAN = 0.98
_PRIOR_ON_JUNK = 0.5
_PRIOR_WEIGHT = 20


@dataclass(frozen=True)
class Rule:
    """A labelling function: two SQL predicates on quality signals. Abstains if neither holds."""

    name: str
    junk_if: str
    clean_if: str

    def vote(self) -> Column:
        label = when(expr(self.junk_if), JUNK).when(expr(self.clean_if), CLEAN)
        return coalesce(when(col("n_words") > 0, label), lit(ABSTAIN))


RULES = (
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    Rule("letters", "n_letters < 0.75 * word_chars", "n_letters >= 0.9 * word_chars"),
    Rule("capitals", "n_capitals > 0.4 * n_letters", "n_capitals <= 0.1 * n_letters"),
    Rule(
        "plain_words",
        "n_plain_words < 0.7 * n_words",
        "n_plain_words >= 0.85 * n_words",
    ),
    # Tolerate one repeated sentence, such as a matching header and footer, even in a short text.
    Rule(
        "repeated_lines",
        "n_dup_lines > 1 + 0.3 * n_lines",
        "n_dup_lines = 0 AND n_lines >= 3",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words > 30 + 0.3 * n_words",
        "n_repeat_words <= 0.1 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < 0.8 * pow(n_words, 0.8)",
        "n_distinct_words >= 0.6 * n_words",
    ),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of clean documents, and each rule's per-class accuracy when it votes."""

    clean_share: float
    on_clean: tuple[float, ...]
    on_junk: tuple[float, ...]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that a document with these votes is clean."""
        log_likelihood_ratio = sum(
            weights[vote] for weights, vote in zip(self._evidence(), votes)
        )
        return 1 / (1 + math.exp(-self._prior_odds() - log_likelihood_ratio))

    def probability_of(self, votes: Column) -> Column:
        """Return ``probability`` as a Spark expression over a column of vote arrays."""
        log_odds = lit(self._prior_odds())
        for i, weights in enumerate(self._evidence()):
            log_odds += lit([weights[JUNK], weights[ABSTAIN], weights[CLEAN]])[
                votes[i] - JUNK
            ]
        return 1 / (1 + exp(-log_odds))

    def _prior_odds(self) -> float:
        return math.log(self.clean_share / (1 - self.clean_share))

    def _evidence(self) -> list[dict[int, float]]:
        return [
            {
                CLEAN: math.log(clean / (1 - junk)),
                ABSTAIN: 0.0,
                JUNK: math.log((1 - clean) / junk),
            }
            for clean, junk in zip(self.on_clean, self.on_junk)
        ]


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, signals, ``votes``, ``quality``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with fewer than 50 words, including null and empty ones, and texts
    that are more than half repeated phrases. These are always rejected. Other rows are kept if
    ``quality``, the probability of being clean, is at least ``min_probability``. Duplicate rows and
    null ids are scored normally, other columns are ignored, and empty input returns no rows.
    """
    return _apply_quality_rules(
        _with_signals(select_texts(docs)).drop("text"), rules, min_probability, scratch
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    scratch: Scratch | None = None,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with all columns unchanged."""
    prepared = prepare_documents(docs)
    scored = _apply_quality_rules(
        _with_signals(prepared), rules, min_probability, scratch
    )
    return scored.filter("kept").select(prepared.columns).toDF(*docs.columns)


def fit_label_model(
    histogram: Mapping[tuple[int, ...], int], n_rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit a label model by expectation-maximisation, given document counts per vote pattern."""
    patterns = sorted(histogram)

    def estimate_accuracies(
        weights: Sequence[float], label: int, prior: float
    ) -> tuple[float, ...]:
        def estimate_accuracy(rule_index: int) -> float:
            rule_votes = [
                (votes[rule_index], weight) for votes, weight in zip(patterns, weights)
            ]
            correct = sum(weight for vote, weight in rule_votes if vote == label)
            return _smoothed_rate(
                correct,
                sum(weight for vote, weight in rule_votes if vote != ABSTAIN),
                prior,
            )

        return tuple(map(estimate_accuracy, range(n_rules)))

    model = LabelModel(
        _PRIOR_CLEAN, (_PRIOR_ON_CLEAN,) * n_rules, (_PRIOR_ON_JUNK,) * n_rules
    )
    posteriors = [model.probability(votes) for votes in patterns]
    for _ in range(max_steps):
        clean_counts = [histogram[votes] * p for votes, p in zip(patterns, posteriors)]
        junk_counts = [
            histogram[votes] * (1 - p) for votes, p in zip(patterns, posteriors)
        ]
        model = LabelModel(
            _smoothed_rate(sum(clean_counts), sum(histogram.values()), _PRIOR_CLEAN),
            estimate_accuracies(clean_counts, CLEAN, _PRIOR_ON_CLEAN),
            estimate_accuracies(junk_counts, JUNK, _PRIOR_ON_JUNK),
        )
        previous, posteriors = posteriors, [
            model.probability(votes) for votes in patterns
        ]
        if all(abs(old - new) < 1e-7 for old, new in zip(previous, posteriors)):
            break
    return model


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT)


def _apply_quality_rules(
    signals: DataFrame,
    rules: Sequence[Rule],
    min_probability: float,
    scratch: Scratch | None,
) -> DataFrame:
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give 1 to {MAX_RULES} rules")
    signals = stored(signals, scratch or Scratch(signals.sparkSession))
    with_votes = signals.withColumn("votes", array(*(rule.vote() for rule in rules)))
    histogram = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    quality = fit_label_model(histogram, len(rules)).probability_of(col("votes"))
    n_words = col("n_words")
    n_repeated = col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeated > MAX_REPEATED_PERCENT * n_words
    )
    scored = with_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn("kept", ~base_failed & (col("quality") >= min_probability))


def _with_signals(docs: DataFrame) -> DataFrame:
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")

    def count_matches(pattern: str) -> Column:
        return regexp_count("outline", lit(pattern))

    tokenized = docs.withColumns(
        {
            "words": regexp_extract_all(text, lit(_WORD_PATTERN), 0),
            "lines": F.filter(
                split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
            ),
            # Strip lowercase letters so the regexes below scan about a fifth of the text.
            "outline": regexp_replace(text, r"\p{Ll}+", ""),
        }
    )
    word_chars = length(concat_ws("", words))
    # A word is not plain if it contains a symbol or consecutive exclamation or question marks.
    n_noisy_words = count_matches(r"(?:[#*$%&|<>=_~^{}\\]|[!?]{2})[^\x20\x09-\x0D]*")
    signals = {
        "n_words": size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_distinct_words": size(array_distinct(words)),
        "n_plain_words": size(words) - n_noisy_words,
        "n_letters": word_chars - count_matches(r"[^\x20\x09-\x0D\p{L}\p{M}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
    }
    tokenized = tokenized.withColumn("hashed", _hashed_windows(words))
    return tokenized.withColumn(
        "windows", _candidate_repeat_windows(words, col("hashed"))
    ).select(
        *docs.columns,
        *(signal.cast("long").alias(name) for name, signal in signals.items()),
    )


def _hashed_windows(words: Column) -> Column:
    """Pack each word trigram's hash and position into a long, and return them sorted."""

    def pack_trigram(word: Column, i: Column) -> Column:
        return shiftleft(F.hash(word, words[i + 1], words[i + 2]).cast("long"), 32) + i

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, pack_trigram))


def _candidate_repeat_windows(words: Column, hashed: Column) -> Column:
    """Return the words and position of trigrams that share a hash, with duplicates adjacent."""

    def has_duplicate_hash(window: Column, i: Column) -> Column:
        current_hash, prev_hash, next_hash = (
            shiftright(packed, 32)
            for packed in (window, get(hashed, i - 1), get(hashed, i + 1))
        )
        return (current_hash == prev_hash) | (current_hash == next_hash)

    def unpack_trigram(window: Column) -> Column:
        position = window.bitwiseAND(2**32 - 1).cast("int")
        fields = (words[position + i].alias(f"word_{i}") for i in range(3))
        return struct(*fields, position.alias("position"))

    return sort_array(transform(F.filter(hashed, has_duplicate_hash), unpack_trigram))


def _count_repeated_words(windows: Column) -> Column:
    def positions_if_equal(left: Column, right: Column) -> Column:
        first_eq, second_eq, third_eq = (
            left[f"word_{i}"] == right[f"word_{i}"] for i in range(3)
        )
        positions = [
            window["position"] + i for window in (left, right) for i in range(3)
        ]
        return when(third_eq & second_eq & first_eq, array(*positions))

    next_windows = F.slice(windows, 2, size(windows))
    repeated_positions = array_compact(
        zip_with(windows, next_windows, positions_if_equal)
    )
    return size(array_distinct(flatten(repeated_positions)))
