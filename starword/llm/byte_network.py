"""NumPy training and inference for a small convolutional network that classifies byte windows.

The network embeds the bytes, convolves them with filters of several widths, applies global max
pooling, and computes class probabilities with a softmax layer (Kim, "Convolutional neural networks
for sentence classification", EMNLP 2014).
"""

from typing import NamedTuple, Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

WINDOW_BYTES = 68
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# With this window stride, every filter is applied at every text position exactly once.
STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
PAD_BYTE = ord(" ")

WINDOWS_PER_BATCH = 128
LEARNING_RATE = 0.02
# Fraction of training windows that are truncated to mimic the last window of a text.
TRUNCATION_RATE = 0.3
MIN_WINDOW_BYTES = 6


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one row of ``WINDOW_BYTES`` bytes per start offset, padded from its end offset on."""
    indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        indices < ends[:, None], data.take(indices, mode="clip"), np.uint8(PAD_BYTE)
    )


class ByteNetwork(NamedTuple):
    """Network weights. Narrower filters are right-padded with zeros to the maximum width."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, batch: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each window."""
        return self._classify(self._convolve(batch)[1].max(axis=0))[1]

    @classmethod
    def train(cls, examples: list[list[bytes]], steps: int, seed: int = 0) -> Self:
        """Train with Adam on random windows of each class's texts, sampling classes uniformly."""
        rng = np.random.default_rng(seed)
        texts = [text for class_texts in examples for text in class_texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_bounds = np.cumsum([0, *map(len, texts)])
        class_bounds = np.cumsum([0, *map(len, examples)])

        network, filter_mask = cls._random(len(examples), rng)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1):
            labels = rng.integers(len(examples), size=WINDOWS_PER_BATCH)
            text_indices = rng.integers(class_bounds[labels], class_bounds[labels + 1])
            text_starts = text_bounds[text_indices]
            text_ends = text_bounds[text_indices + 1]
            starts = rng.integers(
                text_starts, np.maximum(text_starts, text_ends - WINDOW_BYTES) + 1
            )
            lengths = rng.integers(
                MIN_WINDOW_BYTES, WINDOW_BYTES / TRUNCATION_RATE, WINDOWS_PER_BATCH
            )
            batch = extract_windows(
                data, starts, np.minimum(text_ends, starts + lengths)
            )

            gradients = network.gradients(batch, labels)
            gradients.filters[~filter_mask] = 0
            step_size = LEARNING_RATE * (1 - (step - 1) / steps) / (1 - 0.9**step)
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments
            ):
                m += 0.1 * (gradient - m)
                v += 0.01 * (gradient**2 - v)
                weights -= step_size * m / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return network

    def gradients(self, batch: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute mean cross-entropy gradients, backpropagating through each filter's argmax."""
        patches, feature_maps = self._convolve(batch)
        max_positions = feature_maps.argmax(axis=0)
        rows = np.arange(len(batch))
        features, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[rows, labels] -= 1
        grad_logits /= len(batch)
        grad_pooled = grad_logits @ self.output.T * (features > 0)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        byte_ids = batch[
            rows[:, None, None], max_positions[:, :, None] + np.arange(MAX_FILTER_WIDTH)
        ].ravel()
        return ByteNetwork(
            np.stack(
                [np.bincount(byte_ids, column, 256) for column in grad_patches.T],
                axis=1,
            ),
            np.einsum("wfp,wf->pf", patches[max_positions, rows[:, None]], grad_pooled),
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    @classmethod
    def _random(
        cls, num_classes: int, rng: np.random.Generator
    ) -> tuple[Self, np.ndarray]:
        """Return randomly initialized weights and a mask of the non-padding filter entries."""
        fan_ins = (
            np.repeat(FILTER_WIDTHS, max(FILTERS_PER_WIDTH, num_classes))
            * EMBEDDING_SIZE
        )
        filter_mask = np.arange(MAX_FILTER_WIDTH * EMBEDDING_SIZE)[:, None] < fan_ins
        weights = [
            rng.normal(size=(256, EMBEDDING_SIZE)) / 2,
            rng.normal(size=filter_mask.shape) * filter_mask / np.sqrt(fan_ins),
            np.zeros(len(fan_ins)),
            rng.normal(size=(len(fan_ins), num_classes)) / np.sqrt(len(fan_ins)),
            np.zeros(num_classes),
        ]
        return cls(*[param.astype(np.float32) for param in weights]), filter_mask

    def _convolve(self, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the embedded input patches and the feature maps, indexed by (position, window)."""
        embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
        views = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(views.swapaxes(0, 1))
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return patches, feature_maps.reshape(STRIDE, len(batch), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
