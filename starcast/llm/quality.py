"""A weakly supervised document quality classifier (based on Ratner et al., NeurIPS 2016).

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation
estimates each function's accuracy from their agreement. The resulting probabilistic labels train a
linear model over hashed word and word-shape features, which generalises to documents on which the
labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.llm.arrays import to_list_array
from starcast.llm.characters import CharBuffer, CharClass, WordSpans, mix64
from starcast.llm.linear import (
    CumulativeLogit,
    SampleBounds,
    SparseRows,
    draw_sample,
    fit_cumulative_logit,
    sigmoid,
)
from starcast.llm.tasks import map_texts
from starcast.operators.batches import Columns
from starcast.sources.storage import materialize, release

# The most common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as by be this from are not
    der die das und den von zu mit ist des sich nicht im für auf ein eine
    le la les de et un une du est que qui dans pour sur par pas au avec
    el los las y en se del por con para es al lo no una
"""

# Prior on each labelling function's accuracy, equivalent to 14 correct votes out of 20.
PRIOR_ACCURACY = 0.7
PRIOR_VOTES = 20
L1_PENALTY = 0.2


@dataclass(frozen=True)
class QualitySignals:
    """Per-text statistics for the labelling functions. Shares are fractions of the word count."""

    n_words: np.ndarray
    mean_length: np.ndarray
    plain_share: np.ndarray
    symbol_share: np.ndarray
    letterless_share: np.ndarray
    shouted_share: np.ndarray
    echo_share: np.ndarray
    fresh_pair_share: np.ndarray
    fresh_stop_share: np.ndarray
    richness: np.ndarray


LabellingRule = Callable[[QualitySignals], np.ndarray]


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes -1 if ``bad``, else +1 if ``good``; abstains below ``min_words``."""

    name: str
    bad: LabellingRule
    good: LabellingRule | None = None
    min_words: int = 3

    def votes(self, signals: QualitySignals) -> np.ndarray:
        """Return one vote per text, with 0 for an abstention."""
        is_good = self.good(signals) if self.good else False
        return np.where(self.bad(signals), -1, is_good) * (
            signals.n_words >= self.min_words
        )


LABELLING_FUNCTIONS = (
    LabellingFunction("too_short", lambda s: s.n_words < 3, min_words=0),
    LabellingFunction(
        "word_length",
        lambda s: (s.mean_length < 2.5) | (s.mean_length > 12),
        min_words=10,
    ),
    LabellingFunction(
        "plain_words", lambda s: s.plain_share < 0.7, lambda s: s.plain_share > 0.9
    ),
    LabellingFunction("symbols", lambda s: s.symbol_share > 0.2),
    LabellingFunction("letterless_words", lambda s: s.letterless_share > 0.25),
    LabellingFunction("shouting", lambda s: s.shouted_share > 0.3),
    LabellingFunction("echoes", lambda s: s.echo_share > 0.25),
    LabellingFunction(
        "repeated_pairs", lambda s: s.fresh_pair_share < 0.5, min_words=10
    ),
    LabellingFunction("vocabulary", lambda s: s.richness < 0.75, min_words=20),
    LabellingFunction(
        "function_words",
        lambda s: s.fresh_stop_share < 0.06,
        lambda s: s.fresh_stop_share > 0.15,
        min_words=20,
    ),
    LabellingFunction(
        "running_prose",
        lambda s: s.plain_share * s.fresh_pair_share < 0.4,
        lambda s: s.plain_share * s.fresh_pair_share > 0.7,
    ),
)


@cache
def _stop_word_hashes() -> np.ndarray:
    return CharBuffer.of([STOP_WORDS]).words().hashes


def _mark_first_occurrences(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Mark the first occurrence of each hash in each text."""
    is_first = np.zeros(len(hashes), bool)
    is_first[
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    ] = True
    return is_first


@dataclass(frozen=True)
class _WordFeatures:
    """Per-word character class bitmasks and repetition flags.

    ``body`` and ``last`` are ``CharClass`` bitmasks of all but the last character and of the last
    character. ``is_echo`` marks a repeat of the previous word, and ``ends_fresh_pair`` marks a word
    that ends the first occurrence of a bigram in its text.
    """

    words: WordSpans
    body: np.ndarray
    last: np.ndarray
    is_echo: np.ndarray
    ends_fresh_pair: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> _WordFeatures:
        chars = CharBuffer.of(texts)
        words = chars.words()
        class_bits = np.uint8(1) << chars.kinds()
        last_mask = class_bits[words.stops - 1]
        class_bits[words.stops - 1] = 0
        body_mask = np.bitwise_or.reduceat(class_bits, words.starts) % (
            1 << CharClass.BLANK
        )
        prev_hashes = np.where(
            np.diff(words.owners, prepend=-1) == 0, np.roll(words.hashes, 1), 0
        )
        is_new_bigram = _mark_first_occurrences(
            words.owners, mix64(prev_hashes) + words.hashes
        )
        return cls(
            words, body_mask, last_mask, prev_hashes == words.hashes, is_new_bigram
        )


def _has_char_class(mask: np.ndarray, *char_classes: CharClass) -> np.ndarray:
    return mask & sum(1 << char_class for char_class in char_classes) > 0


def compute_quality_signals(texts: Sequence[str]) -> QualitySignals:
    """Compute quality signals for a batch of texts, splitting words on whitespace."""
    features = _WordFeatures.of(texts)
    words = features.words
    word_mask = features.body | features.last
    n_words = np.bincount(words.owners, minlength=len(texts))

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values, len(texts)) / np.maximum(n_words, 1)

    has_letters = _has_char_class(word_mask, CharClass.LOWER, CharClass.UPPER)
    has_symbols = _has_char_class(word_mask, CharClass.SYMBOL)
    is_all_caps = _has_char_class(features.body, CharClass.UPPER) & ~_has_char_class(
        word_mask, CharClass.LOWER
    )
    n_distinct = (
        mean_per_text(_mark_first_occurrences(words.owners, words.hashes)) * n_words
    )
    return QualitySignals(
        n_words=n_words,
        mean_length=mean_per_text(words.stops - words.starts),
        plain_share=mean_per_text(has_letters & ~has_symbols & ~is_all_caps),
        symbol_share=mean_per_text(has_symbols),
        letterless_share=mean_per_text(~has_letters),
        shouted_share=mean_per_text(is_all_caps),
        echo_share=mean_per_text(features.is_echo),
        fresh_pair_share=mean_per_text(features.ends_fresh_pair),
        fresh_stop_share=mean_per_text(
            features.ends_fresh_pair & np.isin(words.hashes, _stop_word_hashes())
        ),
        richness=np.log1p(n_distinct) / np.log1p(np.maximum(n_words, 1)),
    )


def words_and_shapes(texts: Sequence[str]) -> SparseRows:
    """Return the square roots of the relative frequencies of hashed words and word shapes.

    A word shape encodes a word's character classes and whether it repeats a word or bigram.
    """
    features = _WordFeatures.of(texts)
    text_indices = features.words.owners
    shapes = (
        features.body.astype(np.uint64) << 16 | features.last.astype(np.uint64) << 8
    )
    shapes |= (2 * features.is_echo + features.ends_fresh_pair).astype(np.uint64)
    hashes = np.concatenate((features.words.hashes, mix64(shapes)))
    counts = SparseRows.counting(len(texts), np.tile(text_indices, 2), hashes)
    frequencies = counts.values / np.bincount(text_indices)[counts.rows]
    return replace(counts, values=np.sqrt(frequencies, dtype=np.float32))


def apply_labelling_functions(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
) -> DataFrame:
    """Return ``doc_id`` and ``votes``: -1, 0 or +1 from each labelling function, in order."""

    def label_batch(texts: pa.Array) -> Columns:
        signals = compute_quality_signals(texts.to_pylist())
        votes = np.column_stack([lf.votes(signals) for lf in labelling_functions])
        return [
            to_list_array(votes.ravel(), np.full(len(texts), len(labelling_functions)))
        ]

    return map_texts(docs, label_batch, "votes array<tinyint>")


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[float, np.ndarray]:
    """Estimate the fraction of good documents and each labelling function's accuracy when it votes.

    ``votes`` has one row per distinct vote pattern, and ``counts`` holds each pattern's document
    count. Labelling functions are assumed to be conditionally independent (Dawid and Skene, 1979).
    """
    good_share = 0.5
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(1000):
        expected_good = counts * sigmoid(
            _log_odds(good_share) + votes @ _log_odds(accuracies)
        )
        expected_correct = expected_good @ (votes > 0) + (counts - expected_good) @ (
            votes < 0
        )
        prev_accuracies = accuracies
        accuracies = (expected_correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        good_share = (expected_good.sum() + 1) / (counts.sum() + 2)
        if np.abs(accuracies - prev_accuracies).max() < 1e-9:
            break
    return float(good_share), accuracies


@dataclass(frozen=True)
class QualityModel:
    """The estimated class prior and labelling function accuracies, and the trained scorer."""

    good_share: float
    accuracies: dict[str, float]
    scorer: CumulativeLogit


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    bounds: SampleBounds = SampleBounds(max_rows=12_000),
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on a sample within ``bounds``.

    Vote patterns are counted in Spark; there are at most ``3 ** len(labelling_functions)``.
    """
    votes_df = materialize(apply_labelling_functions(docs, labelling_functions))
    pattern_counts = sorted(votes_df.groupBy("votes").count().collect())
    good_share, accuracies = estimate_accuracies(
        np.array([row.votes for row in pattern_counts]).reshape(
            -1, len(labelling_functions)
        ),
        np.array([row["count"] for row in pattern_counts], float),
    )
    logit = F.lit(float(_log_odds(good_share)))
    for i, weight in enumerate(_log_odds(accuracies).tolist()):
        logit += F.col("votes")[i] * weight
    posteriors = votes_df.select("doc_id", (1 / (1 + F.exp(-logit))).alias("label"))
    sample = draw_sample(docs, posteriors, words_and_shapes, bounds)
    release(votes_df)
    targets = np.column_stack((1 - sample.labels, sample.labels))
    accuracy_by_name = {
        lf.name: float(accuracy)
        for lf, accuracy in zip(labelling_functions, accuracies)
    }
    return QualityModel(
        good_share, accuracy_by_name, fit_cumulative_logit(sample, targets, L1_PENALTY)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``quality_score`` in [0, 1], and ``keep`` (score of at least 0.5).

    Null, empty and whitespace-only texts score 0. Duplicate rows get identical scores.
    """
    broadcast_scorer = docs.sparkSession.sparkContext.broadcast(model.scorer)

    def score_batch(texts: pa.Array) -> Columns:
        features = words_and_shapes(texts.to_pylist())
        has_words = np.bincount(features.rows, minlength=len(texts)) > 0
        scores = broadcast_scorer.value.exceedance(features)[:, 0] * has_words
        return [scores, scores >= 0.5]

    return map_texts(docs, score_batch, "quality_score double, keep boolean")
