"""A small character-level CNN that classifies a value using its surrounding context."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyloom.llm.logistic import sigmoid

CHARACTERS_BEFORE = 28
CHARACTERS_AFTER = 8

_VALUE_CHARACTERS = 44
_WINDOW_SIZE = CHARACTERS_BEFORE + _VALUE_CHARACTERS + CHARACTERS_AFTER
# Each ASCII character has one id in the context and another in the value. Non-ASCII maps to "?".
_VOCAB_SIZE = 256
_VALUE_MARKER_TABLE = bytes(byte | 128 for byte in range(256))
_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 40
_HIDDEN = 24
_INFERENCE_BATCH_SIZE = 512
_TRAIN_BATCH_SIZE = 64
_LEARNING_RATE = 0.01


class Snippet(NamedTuple):
    """A candidate secret and the context on either side of it."""

    before: str
    value: str
    after: str

    def windows(self) -> list[bytes]:
        """Encode the snippet as fixed-size input windows that together cover the whole value."""
        before, value, after = (part.encode("ascii", "replace") for part in self)
        before = before[-CHARACTERS_BEFORE:].rjust(CHARACTERS_BEFORE, b"\0")
        value, after = value.translate(_VALUE_MARKER_TABLE), after[:CHARACTERS_AFTER]
        last_start = max(len(value) - _VALUE_CHARACTERS, 0)
        return [
            (before + value[start : start + _VALUE_CHARACTERS] + after).ljust(
                _WINDOW_SIZE, b"\0"
            )
            for start in (*range(0, last_start, _VALUE_CHARACTERS), last_start)
        ]


@dataclass(frozen=True)
class CharCnn:
    """A CNN with an embedding, one convolution, global max and mean pooling, and two dense layers."""

    layers: dict[str, np.ndarray]

    def logits(self, snippets: Sequence[Snippet]) -> np.ndarray:
        """Return one logit per snippet, taking the maximum if a value spans several windows."""
        windows, snippet_indices = _encode_windows(snippets)
        scores = np.full(len(snippets), -np.inf)
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            batch = slice(start, start + _INFERENCE_BATCH_SIZE)
            np.maximum.at(
                scores, snippet_indices[batch], self.forward(windows[batch])[-1]
            )
        return scores

    def forward(self, windows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Run a forward pass and return every layer's output, with the logits last."""
        layers = self.layers
        ngrams = np.lib.stride_tricks.sliding_window_view(windows, _KERNEL, axis=1)
        patches = (
            layers["embedding"].take(ngrams, axis=0).reshape(-1, _KERNEL * _EMBEDDING)
        )
        feature_maps = np.maximum(
            patches @ layers["filters"] + layers["filter_bias"], 0
        )
        feature_maps = feature_maps.reshape(len(windows), -1, _FILTERS)
        pooled = np.concatenate(
            [feature_maps.max(axis=1), feature_maps.mean(axis=1)], axis=1
        )
        hidden = np.maximum(pooled @ layers["hidden"] + layers["hidden_bias"], 0)
        return (
            patches,
            feature_maps,
            pooled,
            hidden,
            hidden @ layers["output"] + layers["output_bias"],
        )

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each layer."""
        layers = self.layers
        patches, feature_maps, pooled, hidden, logits = self.forward(windows)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_hidden = np.outer(grad_logits, layers["output"]) * (hidden > 0)
        grad_max, grad_mean = np.split(
            (grad_hidden @ layers["hidden"].T)[:, None], 2, axis=2
        )
        conv_len = feature_maps.shape[1]
        is_max = np.arange(conv_len)[:, None] == feature_maps.argmax(
            axis=1, keepdims=True
        )
        grad_maps = (
            (grad_max * is_max + grad_mean / conv_len) * (feature_maps > 0)
        ).reshape(-1, _FILTERS)

        grad_patches = (grad_maps @ layers["filters"].T).reshape(
            len(windows), conv_len, _KERNEL, -1
        )
        grad_chars = np.zeros((*windows.shape, _EMBEDDING), grad_patches.dtype)
        for offset in range(_KERNEL):
            grad_chars[:, offset : offset + conv_len] += grad_patches[:, :, offset]
        grads_by_dim = grad_chars.reshape(-1, _EMBEDDING).T
        grad_embedding = [
            np.bincount(windows.ravel(), grad, _VOCAB_SIZE) for grad in grads_by_dim
        ]
        return {
            "embedding": np.column_stack(grad_embedding),
            "filters": patches.T @ grad_maps,
            "filter_bias": grad_maps.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def trained(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
        lr_factor: float = 1.0,
    ) -> CharCnn:
        """Return a copy trained with Adam for ``steps`` steps on class-balanced batches.

        Each class is shuffled and fully traversed before any of its examples repeats. The learning
        rate decays linearly from ``lr_factor`` times the base rate towards zero.
        """
        layers = {name: layer.copy() for name, layer in self.layers.items()}
        model = CharCnn(layers)
        targets = labels.astype(np.float32)
        class_indices = [
            rng.permutation(np.flatnonzero(labels == label))
            for label in np.unique(labels)
        ]
        first_moments = dict.fromkeys(layers, 0.0)
        second_moments = dict.fromkeys(layers, 0.0)
        for step in range(1, steps + 1):
            positions = np.arange(
                (step - 1) * _TRAIN_BATCH_SIZE // 2, step * _TRAIN_BATCH_SIZE // 2
            )
            batch = np.concatenate(
                [indices[positions % len(indices)] for indices in class_indices]
            )
            bias_correction = (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            step_size = (
                lr_factor * _LEARNING_RATE * (1 - step / (steps + 1)) * bias_correction
            )
            for name, grad in model.gradients(windows[batch], targets[batch]).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * grad
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * grad**2
                layers[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def weights(self) -> np.ndarray:
        """Return the weights of all layers as one flat vector."""
        return np.concatenate([layer.ravel() for layer in self.layers.values()])

    def with_weights(self, weights: np.ndarray) -> CharCnn:
        """Return a model with the same architecture and the given flat weight vector."""
        ends = np.cumsum([layer.size for layer in self.layers.values()])
        parts = zip(self.layers, np.split(weights.astype(np.float32), ends[:-1]))
        return CharCnn(
            {name: part.reshape(self.layers[name].shape) for name, part in parts}
        )


def train_cnn(
    snippets: Sequence[Snippet], labels: np.ndarray, steps: int, seed: int = 0
) -> CharCnn:
    """Randomly initialise a model and, if there are snippets, train it for ``steps`` steps."""
    rng = np.random.default_rng(seed)
    windows, snippet_indices = _encode_windows(snippets)

    def init_weights(*shape: int, fan_in: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape).astype(np.float32)

    layers = {
        "embedding": init_weights(_VOCAB_SIZE, _EMBEDDING, fan_in=4),
        "filters": init_weights(
            _KERNEL * _EMBEDDING, _FILTERS, fan_in=_KERNEL * _EMBEDDING
        ),
        "filter_bias": np.zeros(_FILTERS, np.float32),
        "hidden": init_weights(2 * _FILTERS, _HIDDEN, fan_in=_FILTERS),
        "hidden_bias": np.zeros(_HIDDEN, np.float32),
        "output": init_weights(_HIDDEN, fan_in=_HIDDEN),
        "output_bias": np.zeros(1, np.float32),
    }
    return CharCnn(layers).trained(
        windows, labels[snippet_indices], steps if snippets else 0, rng
    )


def steps_per_epoch(labels: np.ndarray) -> int:
    """Return the number of training steps needed to see every window at least once."""
    return math.ceil(np.bincount(labels).max() / (_TRAIN_BATCH_SIZE // 2))


def stack_windows(windows: Sequence[bytes]) -> np.ndarray:
    """Stack windows into a 2-D array with one row per window."""
    return np.frombuffer(b"".join(windows), np.uint8).reshape(-1, _WINDOW_SIZE)


def _encode_windows(snippets: Sequence[Snippet]) -> tuple[np.ndarray, np.ndarray]:
    """Return the stacked windows of all snippets and the snippet index of each window."""
    rows, snippet_indices = [], []
    for index, snippet in enumerate(snippets):
        windows = snippet.windows()
        rows += windows
        snippet_indices += [index] * len(windows)
    return stack_windows(rows), np.array(snippet_indices, int)
