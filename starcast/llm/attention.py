"""A small causal self-attention language model, with its gradients, for use inside tasks.

A text is cut into blocks of ``stride`` positions. Each block is predicted in a window that also
holds the block before it, so windows overlap by half and every token is predicted exactly once. The
model has one attention layer with learned relative positions and a rectified hidden layer. Its
output is factored (Goodman, 2001): the network predicts a token's frequency class, and corpus
counts give the token's share of that class. The most frequent tokens are classes of their own.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from starcast.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# Windows per batch; the working arrays of a batch stay in the processor's cache.
BATCH_WINDOWS = 192
MIN_STEPS = 200

# Binary exponents are limited to this size, which keeps a softmax finite in single precision.
_MAX_EXPONENT = 43.0
_LOG2_E = math.log2(math.e)

# BLAS multiplies narrow matrices about twice as fast in slices of this many rows.
_SLICE_ROWS = 256

_PADDING_ROW = 0


@dataclass(frozen=True)
class Architecture:
    """The sizes of the model. The width has to be even."""

    stride: int = 16
    width: int = 16
    hidden: int = 32
    n_classes: int = 64
    n_embeddings: int = 2048

    def shapes(self) -> list[tuple[int, ...]]:
        """The shapes of the ``Weights``, in their order."""
        return [
            (self.n_embeddings, self.width),
            (self.width, self.width),
            (2 * self.stride,),
            (self.width, self.hidden),
            (self.width, self.hidden),
            (self.hidden, self.n_classes),
            (self.n_classes,),
        ]

    def unflatten(self, vector: np.ndarray) -> Weights:
        """View one vector of parameters as the model's matrices."""
        pieces = np.split(
            vector, np.cumsum([math.prod(shape) for shape in self.shapes()])
        )
        return Weights(
            *(piece.reshape(shape) for piece, shape in zip(pieces, self.shapes()))
        )


class Weights(NamedTuple):
    """With one head, the query and key projections are one matrix, and so are value and output."""

    embedding: np.ndarray
    query_key: np.ndarray
    distance_bias: np.ndarray
    value: np.ndarray
    residual: np.ndarray
    output: np.ndarray
    class_bias: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """For every token id: its embedding row, its class, and the log of its share of that class."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    class_masses: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray, architecture: Architecture) -> Lexicon:
        """Form classes of about equal mass. Rare tokens share an eighth of the embeddings."""
        order = np.argsort(-counts, kind="stable")
        ranks = np.argsort(order)
        n_shared = max(1, architecture.n_embeddings // 8)
        n_own = architecture.n_embeddings - n_shared - 1
        rows = 1 + np.where(ranks < n_own, ranks, n_own + ranks % n_shared)

        masses = (counts + 0.1) / (counts + 0.1).sum()
        cumulative = np.append(0, np.cumsum(masses[order]))
        ends = [0]
        for classes_left in range(architecture.n_classes, 1, -1):
            goal = cumulative[ends[-1]] + (1 - cumulative[ends[-1]]) / classes_left
            end = max(ends[-1] + 1, np.searchsorted(cumulative, goal, "right") - 1)
            ends.append(min(end, len(counts) - classes_left + 1))
        classes = np.searchsorted(ends, ranks, "right") - 1
        class_masses = np.bincount(classes, masses)
        return cls(rows, classes, np.log(masses / class_masses[classes]), class_masses)


@dataclass(frozen=True)
class Windows:
    """Texts as rows of ``stride`` positions. The last row of ``inputs`` is padding alone."""

    inputs: np.ndarray
    targets: np.ndarray
    is_token: np.ndarray
    previous: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, lengths: np.ndarray, lexicon: Lexicon, stride: int
    ) -> Windows:
        """Lay texts of at least one id out. A position's input is the token before its target."""
        n_blocks = -(-lengths // stride)
        firsts = lengths_to_offsets(n_blocks)
        n_tokens = np.append(np.full(firsts[-1], stride), 0)
        n_tokens[firsts[1:] - 1] -= -lengths % stride
        is_token = np.tri(stride + 1, stride, -1, bool).take(n_tokens, axis=0)
        inputs, targets = np.full((2, *is_token.shape), _PADDING_ROW, np.int32)
        targets[is_token] = ids
        inputs.ravel()[1:][is_token.ravel()[:-1]] = lexicon.rows.astype(np.int32).take(
            ids
        )
        inputs[firsts, 0] = _PADDING_ROW
        previous = np.arange(firsts[-1]) - 1
        previous[firsts[:-1]] = -1
        return cls(
            inputs, targets, is_token, previous, lengths_to_segment_ids(n_blocks)
        )

    def __len__(self) -> int:
        return len(self.owners)

    def context(self, blocks: np.ndarray) -> np.ndarray:
        """The inputs of the windows that end with the given blocks."""
        halves = np.column_stack((self.previous.take(blocks), blocks))
        return self.inputs.take(halves, axis=0).reshape(len(blocks), -1)


def _exp2_inplace(values: np.ndarray) -> np.ndarray:
    if max(values.max(), -values.min()) > _MAX_EXPONENT:
        np.clip(values, -_MAX_EXPONENT, _MAX_EXPONENT, out=values)
    return np.exp2(values, out=values)


def _split_row_blocks(tall: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """View a matrix as a stack of slices, which one call can multiply, and the rows left over."""
    end = len(tall) - len(tall) % _SLICE_ROWS
    return tall[:end].reshape(-1, _SLICE_ROWS, tall.shape[1]), tall[end:]


def _blocked_matmul(tall: np.ndarray, small: np.ndarray) -> np.ndarray:
    """``tall @ small``."""
    product = np.empty((len(tall), small.shape[1]), tall.dtype)
    small = np.ascontiguousarray(small)
    for rows, into in zip(_split_row_blocks(tall), _split_row_blocks(product)):
        np.matmul(rows, small, out=into)
    return product


def _blocked_transpose_matmul(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """``first.T @ second``."""
    stack, rest = (
        a.mT @ b for a, b in zip(_split_row_blocks(first), _split_row_blocks(second))
    )
    return stack.sum(0) + rest


def _scatter_add_rows(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Add each vector of even width to its row. As complex numbers, two values move at once."""
    pairs = values.view(np.result_type(values, 1j))
    sums = np.zeros((n_rows, pairs.shape[-1]), pairs.dtype)
    cells = np.arange(sums.size).reshape(sums.shape).take(rows, axis=0)
    np.add.at(sums.ravel(), cells.ravel(), pairs.ravel())
    return sums.view(values.dtype)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Much faster than ``sum`` where rows are short."""
    return (matrix @ np.ones(matrix.shape[1], matrix.dtype))[:, None]


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _update_moving_average(
    average: np.ndarray, latest: np.ndarray, share: float
) -> None:
    """Update a moving average in place, using ``latest`` up."""
    latest -= average
    latest *= share
    average += latest


def _flat_indices(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The flat place of one column in each row."""
    return np.arange(0, matrix.size, matrix.shape[1]) + columns


def _relative_positions(window: int) -> np.ndarray:
    """How far each predicted position lies after each position of its window."""
    return np.arange(window // 2, window)[:, None] - np.arange(window)


class _Predictor:
    """The forward pass for fixed weights: what depends on one token alone is looked up."""

    def __init__(self, weights: Weights) -> None:
        self.weights = weights
        distances = _relative_positions(len(weights.distance_bias))
        self.visibility = np.exp(weights.distance_bias)[distances] * (distances >= 0)
        self.queries = (weights.embedding @ weights.query_key) * _LOG2_E
        self.residuals = weights.embedding @ weights.residual
        self.output = weights.output * _LOG2_E
        self.priors = np.exp(weights.class_bias)

    def log_probabilities(self, context: np.ndarray, classes: np.ndarray) -> np.ndarray:
        current = context[:, context.shape[1] // 2 :].astype(np.intp)
        keys = self.weights.embedding.take(context, axis=0)
        queries = self.queries.take(current, axis=0)
        attention = _exp2_inplace(queries @ np.ascontiguousarray(keys.mT))
        attention *= self.visibility
        by_position = attention.reshape(len(classes), -1)
        by_position *= 1 / _row_sums(by_position)
        hidden = _blocked_matmul(
            (attention @ keys).reshape(len(classes), -1), self.weights.value
        )
        hidden += self.residuals.take(current.ravel(), axis=0)
        hidden *= hidden > 0
        odds = _exp2_inplace(_blocked_matmul(hidden, self.output))
        own = odds.take(_flat_indices(odds, classes)) * self.priors.take(classes)
        return np.log(own / (odds @ self.priors))


class ForwardPass:
    """Masked attention over a batch of windows, up to the class probabilities of each position."""

    def __init__(self, weights: Weights, context: np.ndarray) -> None:
        n_windows, window = context.shape
        self.weights, self.context = weights, context
        self.batched = (n_windows, window // 2, -1)
        self.distances = _relative_positions(window)
        visibility = np.exp(weights.distance_bias)[self.distances] * (
            self.distances >= 0
        )

        self.keys = weights.embedding.take(context, axis=0)
        self.keys_across = np.ascontiguousarray(self.keys.mT)
        self.current = self.keys[:, window // 2 :].reshape(-1, self.keys.shape[2])
        self.queries = _blocked_matmul(self.current, weights.query_key).reshape(
            self.batched
        )
        attention = _exp2_inplace((self.queries * _LOG2_E) @ self.keys_across)
        attention *= visibility
        self.attention = attention.reshape(-1, window)
        self.attention *= 1 / _row_sums(self.attention)
        self.mixed = (attention @ self.keys).reshape(self.current.shape)

        self.hidden = _blocked_matmul(self.mixed, weights.value)
        self.hidden += _blocked_matmul(self.current, weights.residual)
        self.is_active = (self.hidden > 0).astype(self.hidden.dtype)
        self.hidden *= self.is_active
        self.odds = _exp2_inplace(
            _blocked_matmul(self.hidden, weights.output * _LOG2_E)
        )
        self.priors = np.exp(weights.class_bias)
        self.totals = self.odds @ self.priors

    def log_probabilities(self, classes: np.ndarray) -> np.ndarray:
        """The log probability of one class for each position."""
        odds = self.odds[np.arange(len(classes)), classes]
        return np.log(odds * self.priors[classes] / self.totals)

    def gradient(self, classes: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Derive the negative log probability of the counted positions' classes by all weights."""
        weights, shape = self.weights, self.current.shape
        by_logit = self.odds * (counted / self.totals)[:, None]
        by_logit *= self.priors
        by_logit.ravel()[_flat_indices(by_logit, classes)] -= counted
        by_hidden = _blocked_matmul(by_logit, weights.output.T)
        by_hidden *= self.is_active

        by_mixed = _blocked_matmul(by_hidden, weights.value.T)
        by_score = (by_mixed.reshape(self.batched) @ self.keys_across).reshape(
            self.attention.shape
        )
        by_score -= _row_sums(by_mixed * self.mixed)
        by_score *= self.attention
        by_score = by_score.reshape(self.batched)
        by_place = _column_sums(by_score.reshape(len(by_score), -1))
        by_query = (by_score @ self.keys).reshape(shape)

        by_key = by_score.mT @ self.queries
        by_key += self.attention.reshape(self.batched).mT @ by_mixed.reshape(
            self.batched
        )
        by_current = _blocked_matmul(by_query, weights.query_key.T) + _blocked_matmul(
            by_hidden, weights.residual.T
        )
        by_key[:, self.batched[1] :] += by_current.reshape(self.batched)
        gradients = Weights(
            embedding=_scatter_add_rows(by_key, self.context, len(weights.embedding)),
            query_key=_blocked_transpose_matmul(self.current, by_query),
            distance_bias=np.bincount(np.maximum(self.distances.ravel(), 0), by_place),
            value=_blocked_transpose_matmul(self.mixed, by_hidden),
            residual=_blocked_transpose_matmul(self.current, by_hidden),
            output=_blocked_transpose_matmul(self.hidden, by_logit),
            class_bias=_column_sums(by_logit),
        )
        return np.concatenate(
            [part.ravel() for part in gradients], dtype=self.odds.dtype
        )


@dataclass(frozen=True)
class AttentionModel:
    """An architecture, a lexicon and all parameters as one vector."""

    architecture: Architecture
    lexicon: Lexicon
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, counts: np.ndarray, architecture: Architecture, seed: int
    ) -> AttentionModel:
        """Start from the unigram model of the given token counts."""
        lexicon = Lexicon.from_counts(counts, architecture)
        size = sum(map(math.prod, architecture.shapes()))
        parameters = np.random.default_rng(seed).normal(
            0, architecture.width**-0.5, size
        )
        weights = architecture.unflatten(parameters)
        weights.distance_bias[:] = -2 * np.log1p(
            np.abs(np.arange(2 * architecture.stride) - 1)
        )
        weights.output[:] = 0
        weights.class_bias[:] = np.log(lexicon.class_masses)
        return cls(architecture, lexicon, parameters.astype(np.float32))

    def token_log_probabilities(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """The natural log probability of every id, given the ids before it in its text."""
        windows = Windows.of(ids, lengths, self.lexicon, self.architecture.stride)
        predictor = _Predictor(self.architecture.unflatten(self.parameters))
        of_classes = []
        for start in range(0, len(windows), BATCH_WINDOWS):
            blocks = np.arange(start, min(start + BATCH_WINDOWS, len(windows)))
            classes = self.lexicon.classes.take(
                windows.targets.take(blocks, axis=0).ravel()
            )
            predicted = predictor.log_probabilities(windows.context(blocks), classes)
            of_classes.append(predicted[windows.is_token.take(blocks, axis=0).ravel()])
        return np.concatenate(of_classes) + self.lexicon.log_shares.take(ids)

    def learn(
        self, ids: np.ndarray, lengths: np.ndarray, rate: float, seed: int
    ) -> np.ndarray:
        """Return the parameters after Adam has seen every window of the texts once."""
        windows = Windows.of(ids, lengths, self.lexicon, self.architecture.stride)
        parameters = self.parameters.copy()
        weights = self.architecture.unflatten(parameters)
        momentum, scale = np.zeros((2, len(parameters)), parameters.dtype)
        n_steps = min(len(windows), max(MIN_STEPS, len(windows) // BATCH_WINDOWS))
        shuffled = np.random.default_rng(seed).permutation(len(windows))
        for step, blocks in enumerate(np.array_split(shuffled, n_steps), 1):
            classes = self.lexicon.classes.take(
                windows.targets.take(blocks, axis=0).ravel()
            )
            counted = (
                windows.is_token.take(blocks, axis=0).ravel().astype(parameters.dtype)
            )
            gradient = ForwardPass(weights, windows.context(blocks)).gradient(
                classes, counted
            )
            # Keeps the averages of unused weights from decaying into slow subnormal numbers.
            gradient += 1e-12
            _update_moving_average(scale, gradient * gradient, 0.01)
            _update_moving_average(momentum, gradient, 0.1)
            pace = rate * math.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            parameters -= pace * momentum / (np.sqrt(scale) + 1e-3)
        return parameters
