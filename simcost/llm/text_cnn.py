"""A small convolutional text classifier over hashed word embeddings, in numpy.

The architecture follows Kim (2014): convolutions of several widths over a text's embeddings,
followed by global max pooling and a logistic output layer. Max pooling lets a few words determine
the score regardless of text length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from simcost.llm.hashing import CACHE_VALUES
from simcost.llm.ragged import Ragged, distinct
from simcost.llm.words import hash_words

_WORD_BYTES = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters."""

    table_rows: int = 1 << 18
    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 400
    texts_per_step: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


def word_hashes(texts: pa.Array) -> Ragged:
    """Lowercase each text, split it into alphanumeric words and hash them."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
    )
    return hash_words(Ragged.from_binary(normalized), _WORD_BYTES)


@dataclass
class TextCnn:
    """A text CNN with `embeddings` indexed by word hash. `owners` stores the hash each row was
    trained for. Out-of-vocabulary words map to the last row, a zero vector also used as padding.
    """

    owners: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the positive-class probability for each text, without truncating it."""
        batches = self.rows(word_hashes(texts)).parts(CACHE_VALUES // 8)
        pooled = [
            np.empty((0, len(self.weights)), np.float32),
            *map(self._pool, batches),
        ]
        return self.output(np.concatenate(pooled))

    @property
    def _padding(self) -> int:
        return max(len(kernel) for kernel in self.filters)

    def rows(self, words: Ragged) -> Ragged:
        """Return each text's embedding indices, left-padded so that no window spans two texts."""
        padding_index = len(self.owners)
        indices = (words.values % np.uint64(padding_index)).astype(np.int32)
        indices[self.owners[indices] != words.values] = padding_index
        padded = np.insert(
            indices, np.repeat(words.starts, self._padding), padding_index
        )
        return Ragged.from_lengths(padded, words.lengths + self._padding)

    def padded(self, indices: np.ndarray) -> np.ndarray:
        return np.pad(indices, (0, self._padding), constant_values=len(self.owners))

    def responses(self, padded_indices: np.ndarray) -> np.ndarray:
        """Compute the feature maps, with one row per filter and one column per position."""
        inputs = self.embeddings.take(padded_indices, axis=0).T
        size = len(padded_indices) - self._padding
        return np.concatenate(
            [
                sum(
                    taps @ inputs[:, shift : shift + size]
                    for shift, taps in enumerate(kernel)
                )
                for kernel in self.filters
            ]
        )

    def activate(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled + self.filter_bias, 0)

    def output(self, pooled: np.ndarray) -> np.ndarray:
        logits = self.activate(pooled).astype(np.float64) @ self.weights + self.bias
        return 0.5 + 0.5 * np.tanh(logits / 2)

    def _pool(self, indices: Ragged) -> np.ndarray:
        """Max-pool each feature map per text, working in chunks to bound memory use."""
        padded = self.padded(indices.values)
        text_ids = indices.owners()
        pooled = np.full((len(indices), len(self.weights)), -np.inf, np.float32)
        for offset in range(0, len(text_ids), CACHE_VALUES):
            chunk_text_ids = distinct(text_ids[offset : offset + CACHE_VALUES])
            features = self.responses(
                padded[offset : offset + CACHE_VALUES + self._padding]
            )
            starts = np.maximum(indices.starts[chunk_text_ids] - offset, 0)
            pooled[chunk_text_ids] = np.maximum(
                pooled[chunk_text_ids], np.maximum.reduceat(features, starts, 1).T
            )
        return pooled


def train(
    words: Ragged, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> TextCnn:
    """Train a model on the output of `word_hashes` by backpropagating the log loss.

    Mini-batches are class-balanced. If either class is missing, training is skipped and the model
    predicts the smoothed positive rate for every text.
    """
    rng = np.random.default_rng(config.seed)
    model = _initialize_model(words, labels, config, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        model.weights[:] = 0
        model.bias[:] = np.log(
            (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
        )
        return model

    indices = model.rows(words)
    dense_params = [*model.filters, model.filter_bias, model.weights, model.bias]
    optimizer = _Adam(dense_params, config.learning_rate)
    for _ in range(config.steps):
        batch = np.concatenate(
            [rng.choice(c, config.texts_per_step // 2) for c in class_indices]
        )
        dense_grads, embedding_indices, embedding_grads = compute_gradients(
            model, indices.take(batch), labels[batch]
        )
        optimizer.step(dense_grads)
        np.subtract.at(
            model.embeddings, embedding_indices, config.embedding_rate * embedding_grads
        )
        model.embeddings[-1] = 0
    return model


def compute_gradients(
    model: TextCnn, indices: Ragged, labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return (dense gradients, embedding indices, embedding gradients) for the mean log loss.

    The dense gradients cover the filters, filter bias, weights and bias, in that order. For each
    filter, only the window selected by max pooling receives a gradient.
    """
    padded = model.padded(indices.values)
    features = model.responses(padded)
    spans = zip(indices.starts.tolist(), indices.ends.tolist())
    max_positions = np.array(
        [start + features[:, start:end].argmax(axis=1) for start, end in spans]
    )
    pooled = features[np.arange(len(features)), max_positions]
    activations = model.activate(pooled)
    logit_grads = (model.output(pooled) - labels) / len(labels)
    pooled_grads = logit_grads[:, None] * model.weights * (activations > 0)

    filter_grads = []
    embedding_indices = []
    embedding_grads = []
    n_kernels = len(model.filters)
    for kernel, positions, output_grads in zip(
        model.filters,
        np.hsplit(max_positions, n_kernels),
        np.hsplit(pooled_grads, n_kernels),
    ):
        window = padded[positions + np.arange(len(kernel))[:, None, None]]
        filter_grads.append(
            np.einsum("tf,stfd->sfd", output_grads, model.embeddings[window])
        )
        embedding_indices.append(window.ravel())
        embedding_grads.append(
            np.einsum("tf,sfd->stfd", output_grads, kernel).reshape(window.size, -1)
        )
    dense_grads = [
        *filter_grads,
        pooled_grads.sum(axis=0),
        logit_grads @ activations,
        logit_grads.sum(keepdims=True),
    ]
    return (
        dense_grads,
        np.concatenate(embedding_indices),
        np.concatenate(embedding_grads).astype(np.float32),
    )


def _initialize_model(
    words: Ragged, labels: np.ndarray, config: TrainingConfig, rng: np.random.Generator
) -> TextCnn:
    """Initialize a model with each word's Wilson score as its first embedding dimension.

    This reduces the number of labels needed: max pooling passes gradient to one window per filter
    and text, and random initialization would rarely select the relevant one. When words hash to
    the same row, the highest-scoring word is kept.
    """
    vocabulary, scores = _word_wilson_scores(words, labels)
    order = np.argsort(-scores, kind="stable")
    rows, first_indices = np.unique(
        vocabulary[order] % np.uint64(config.table_rows), return_index=True
    )
    row_hashes = np.zeros(config.table_rows, np.uint64)
    row_hashes[rows] = vocabulary[order[first_indices]]
    embeddings = np.zeros((config.table_rows + 1, config.dimensions), np.float32)
    embeddings[rows] = rng.normal(0, 0.01, (len(rows), config.dimensions))
    embeddings[rows, 0] = scores[order[first_indices]]

    n_filters = config.filters_per_width
    filters = [
        rng.normal(0, 0.1, (w, n_filters, config.dimensions)) for w in config.widths
    ]
    for kernel in filters:
        kernel[:, :, 0] += 1 / len(kernel)
    filter_bias = np.tile(-np.linspace(0.1, 0.7, n_filters), len(filters))
    weights = np.full(n_filters * len(filters), 1.0)
    filters = [kernel.astype(np.float32) for kernel in filters]
    return TextCnn(
        row_hashes, embeddings, filters, filter_bias, weights, np.array([-3.0])
    )


def _word_wilson_scores(
    words: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words found in at least two texts and their positive-class scores (0 to 1).

    The score measures how far the Wilson lower bound of a word's positive rate exceeds the overall
    positive rate.
    """
    word_sets = [np.zeros(0, np.uint64), *map(distinct, words)]
    vocabulary, doc_freq = np.unique(np.concatenate(word_sets), return_counts=True)
    vocabulary = vocabulary[doc_freq > 1]
    doc_freq = doc_freq[doc_freq > 1]
    positive_words = np.sort(
        np.concatenate([s for s, label in zip(word_sets, [1, *labels]) if label])
    )
    n_positive = np.searchsorted(positive_words, vocabulary, "right") - np.searchsorted(
        positive_words, vocabulary
    )
    lower_bound = (
        n_positive + 2 - 2 * np.sqrt(n_positive * (1 - n_positive / doc_freq) + 1)
    ) / (doc_freq + 4)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return vocabulary, np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with default betas and epsilon. Updates in place."""

    def __init__(self, parameters: list[np.ndarray], rate: float) -> None:
        self._state = [(p, np.zeros(p.shape), np.zeros(p.shape)) for p in parameters]
        self._rate = rate
        self._steps = 0

    def step(self, gradients: list[np.ndarray]) -> None:
        self._steps += 1
        step_size = (
            self._rate * np.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
