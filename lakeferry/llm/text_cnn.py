"""A convolutional text classifier in NumPy (based on Kim, 2014).

Each word vector concatenates rows from hashed embedding tables: two for the whole word, to tolerate a single hash
collision, and two for its prefixes, which its inflected forms share. Filters of several widths are convolved over
the vectors, followed by global max pooling and a logistic output layer.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.words import hash_words, rehash, split_terms

_STEM_LENGTHS = (4, 6)
_NUM_TABLES = 2 + len(_STEM_LENGTHS)
_NUM_BUCKETS = 1 << 18
_EMBEDDING_DIM = 4
_WORD_VECTOR_DIM = _NUM_TABLES * _EMBEDDING_DIM
_KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_NUM_FILTERS = len(_KERNEL_WIDTHS) * _FILTERS_PER_WIDTH
_MAX_KERNEL_WIDTH = max(_KERNEL_WIDTHS)
# All filters are stored at the maximum width; this mask zeroes the unused positions of narrower ones.
_KERNEL_MASK = (
    np.arange(_MAX_KERNEL_WIDTH)[:, None, None]
    < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)
).astype(np.float32)
_WORDS_PER_CHUNK = 1 << 15

_BATCH_SIZE = 32
_LEARNING_RATE = 0.03
_EMBEDDING_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_WORD_DROPOUT = 0.1
_WILSON_Z_SCORE = 3.0


class HashedTexts(Sequence):
    """A sequence of embedding index matrices, one per text, with a row per word and a column per table.

    Each chunk's distinct words are stored once, and a text's matrix is built lazily on access.
    """

    def __init__(self, chunks: Iterable[pa.Array]) -> None:
        self._texts = []
        for words in map(split_terms, chunks):
            embedding_indices = _embedding_rows(words.distinct)
            self._texts += [
                (embedding_indices, words.codes[start:end].copy())
                for start, end in pairwise(words.offsets.tolist())
            ]

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, index: int) -> np.ndarray:
        embedding_indices, codes = self._texts[index]
        return embedding_indices.take(codes, axis=0)


@dataclass
class TextCnn:
    """Model weights, about 17 MB regardless of corpus size. Input texts use the `HashedTexts` format."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probability(self, text: np.ndarray) -> float:
        """Return the probability of label 1 for a whole text. Long texts are processed in overlapping chunks."""
        pooled = np.zeros(_NUM_FILTERS, np.float32)
        for start in range(0, len(text), _WORDS_PER_CHUNK):
            feature_maps = self._responses(
                self._vectors(
                    text[start : start + _WORDS_PER_CHUNK + _MAX_KERNEL_WIDTH - 1]
                )
            )
            pooled = np.maximum(
                pooled,
                feature_maps[:, :_WORDS_PER_CHUNK].max(axis=1) + self.filter_bias,
            )
        return self._decide(pooled)

    def gradients(
        self, text: np.ndarray, label: float
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return the log loss gradients for `dense_weights`, the embedding row indices, and those rows' gradients."""
        vectors = self._vectors(text)
        feature_maps = (
            self._responses(vectors)
            if len(text)
            else np.full((_NUM_FILTERS, 1), -np.inf, np.float32)
        )
        max_positions = feature_maps.argmax(axis=1)
        pooled = np.maximum(
            feature_maps[np.arange(_NUM_FILTERS), max_positions] + self.filter_bias, 0
        )
        error = self._decide(pooled) - label
        pooled_grad = error * self.output * (pooled > 0)
        positions = np.minimum(
            max_positions + np.arange(_MAX_KERNEL_WIDTH)[:, None], len(text)
        )
        filter_grad = vectors[positions].transpose(0, 2, 1) * pooled_grad * _KERNEL_MASK
        vector_grad = (self.filters * pooled_grad).transpose(0, 2, 1)
        in_bounds = positions < len(text)
        dense_grads = [filter_grad, pooled_grad, error * pooled, np.float32([error])]
        return (
            dense_grads,
            text[positions[in_bounds]].ravel(),
            vector_grad[in_bounds].reshape(-1, _EMBEDDING_DIM),
        )

    def dense_weights(self) -> list[np.ndarray]:
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _vectors(self, text: np.ndarray) -> np.ndarray:
        """Look up the word vectors, zero-padded at the end so that a window starts at every word."""
        vectors = np.zeros(
            (len(text) + _MAX_KERNEL_WIDTH - 1, _WORD_VECTOR_DIM), np.float32
        )
        vectors[: len(text)] = self.embeddings.take(text, axis=0).reshape(
            len(text), _WORD_VECTOR_DIM
        )
        return vectors

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        num_windows = len(vectors) - _MAX_KERNEL_WIDTH + 1
        return sum(
            self.filters[offset].T @ vectors[offset : offset + num_windows].T
            for offset in range(_MAX_KERNEL_WIDTH)
        )

    def _decide(self, pooled: np.ndarray) -> float:
        return (
            float(1 + np.tanh(float(pooled @ self.output + self.output_bias[0]) / 2))
            / 2
        )


def fit(
    texts: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> TextCnn:
    """Train on texts with 0/1 labels, using Adam for the filters and output layer and SGD for the embeddings.

    If either class is missing, training is skipped and the model gives every text the same low probability.
    """
    rng = np.random.default_rng(seed)
    model = _init_model(rng)
    indices_by_label = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, indices_by_label)):
        model.output[:] = 0
        return model
    model.embeddings[:, 0] = _positive_label_association(texts, labels)
    moments = [
        (np.zeros_like(weights), np.zeros_like(weights))
        for weights in model.dense_weights()
    ]
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [
                rng.choice(indices_by_label[0], _BATCH_SIZE * 3 // 4),
                rng.choice(indices_by_label[1], _BATCH_SIZE // 4),
            ]
        )
        dropout_texts = [
            texts[index][rng.random(len(texts[index])) >= _WORD_DROPOUT]
            for index in batch
        ]
        dense_grads, embedding_indices, embedding_grads = zip(
            *map(model.gradients, dropout_texts, labels[batch].tolist())
        )
        lr_decay = 1 - (step - 1) / steps
        for weights, sample_grads, (first_moment, second_moment) in zip(
            model.dense_weights(), zip(*dense_grads), moments
        ):
            gradient = sum(sample_grads) / _BATCH_SIZE + _WEIGHT_DECAY * weights
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= (
                _LEARNING_RATE
                * lr_decay
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
        np.subtract.at(
            model.embeddings,
            np.concatenate(embedding_indices),
            _EMBEDDING_LEARNING_RATE
            * lr_decay
            / _BATCH_SIZE
            * np.vstack(embedding_grads),
        )
    return model


def _embedding_rows(words: pa.Array) -> np.ndarray:
    word_hashes = hash_words(words)
    hashes = [word_hashes, rehash(word_hashes)]
    for length in _STEM_LENGTHS:
        stems = pc.dictionary_encode(pc.utf8_slice_codeunits(words, 0, length))
        hashes.append(hash_words(stems.dictionary)[stems.indices.to_numpy()])
    return (np.stack(hashes, axis=1) % _NUM_BUCKETS).astype(np.int32) + np.arange(
        _NUM_TABLES, dtype=np.int32
    ) * _NUM_BUCKETS


def _init_model(rng: np.random.Generator) -> TextCnn:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    return TextCnn(
        embeddings=sample_normal(0.01, _NUM_TABLES * _NUM_BUCKETS, _EMBEDDING_DIM),
        filters=sample_normal(0.2, _MAX_KERNEL_WIDTH, _WORD_VECTOR_DIM, _NUM_FILTERS)
        * _KERNEL_MASK,
        filter_bias=np.zeros(_NUM_FILTERS, np.float32),
        output=np.abs(sample_normal(0.2, _NUM_FILTERS)),
        output_bias=np.float32([-2]),
    )


def _positive_label_association(
    texts: Sequence[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Score each embedding row's association with label 1, from 0 to 1, using the Wilson lower bound.

    Max pooling only propagates gradients to the words it selects. With this initialization, the few predictive words
    in a long text are selected from the start; with random weights alone, the network would overfit rare words first.
    """
    counts = np.zeros((2, _NUM_TABLES * _NUM_BUCKETS), np.float32)
    for text, label in zip(texts, labels):
        counts[label, text.ravel()] += 1
    base_rate = counts[1].sum() / (counts.sum() + 1)
    totals = np.maximum(counts.sum(axis=0), 1)
    z = _WILSON_Z_SCORE
    lower_bound = (
        counts[1] + z * z / 2 - z * np.sqrt(counts[0] * counts[1] / totals + z * z / 4)
    ) / (totals + z * z)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)
