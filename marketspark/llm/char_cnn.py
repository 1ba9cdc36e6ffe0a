"""A small character-level CNN that classifies a string together with its context.

Each character embedding is added to a segment embedding (left context, value or right context).
A single convolutional layer is followed by max and mean pooling over each of the three segments.
A hidden layer then combines the features of the string with those of its context.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marketspark.llm.optimisation import Adam, sigmoid

CONTEXT_CHARS = 20
# Longer strings are split into several windows and scored by the maximum logit.
WINDOW_CHARS = 48

_EMBEDDING = 12
_KERNEL = 5
_FILTERS = 32
_HIDDEN = 24
_BATCH, _SCORING_BATCH = 64, 512
_PADDING, _NON_ASCII, _ALPHABET = 0, 127, 128
_SEGMENT_WIDTHS = (CONTEXT_CHARS, WINDOW_CHARS, CONTEXT_CHARS)
_SEGMENT_STARTS = (0, CONTEXT_CHARS, CONTEXT_CHARS + WINDOW_CHARS)
_SEGMENT_IDS = np.repeat(np.arange(3), _SEGMENT_WIDTHS)


class Excerpt(NamedTuple):
    """A string with its left and right context."""

    before: str
    value: str
    after: str


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN, with its weights keyed by layer name."""

    weights: dict[str, np.ndarray]

    def flat(self) -> np.ndarray:
        """Return all weights flattened into one vector."""
        return np.concatenate([layer.ravel() for layer in self.weights.values()])

    def with_flat(self, vector: np.ndarray) -> "CharCnn":
        """Return a network of the same shape with its weights loaded from a `flat` vector."""
        end_offsets = np.cumsum([layer.size for layer in self.weights.values()])
        layers = zip(
            self.weights.items(), np.split(vector.astype(np.float32), end_offsets)
        )
        return CharCnn({name: new.reshape(old.shape) for (name, old), new in layers})

    def logits(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        """Return the uncalibrated log-odds of class 1 for each excerpt."""
        windows, excerpt_indices = encode(excerpts)
        max_logits = np.full(len(excerpts), -np.inf)
        for start in range(0, len(windows), _SCORING_BATCH):
            batch = slice(start, start + _SCORING_BATCH)
            np.maximum.at(
                max_logits,
                excerpt_indices[batch],
                self._forward(windows[batch])["logits"],
            )
        return max_logits

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss for a batch of encoded windows."""
        weights = self.weights
        cache = self._forward(windows)
        d_logits = (sigmoid(cache["logits"]) - labels) / len(labels)
        d_hidden = np.outer(d_logits, weights["output"]) * (cache["hidden"] > 0)
        d_pooled = (d_hidden @ weights["hidden"].T).reshape(len(windows), 6, _FILTERS)

        is_max = cache["responses"] == cache["peaks"][:, _SEGMENT_IDS]
        tie_counts = np.add.reduceat(
            is_max, _SEGMENT_STARTS, axis=1, dtype=d_pooled.dtype
        )
        d_max = d_pooled[:, :3] / tie_counts
        d_mean = d_pooled[:, 3:] / CONTEXT_CHARS
        d_conv = d_max[:, _SEGMENT_IDS] * is_max + d_mean[:, _SEGMENT_IDS]
        d_conv = (d_conv * (cache["responses"] > 0)).reshape(-1, _FILTERS)

        d_patches = (d_conv @ weights["filters"].T).reshape(*windows.shape, _KERNEL, -1)
        d_padded = np.zeros_like(cache["padded"])
        for offset in range(_KERNEL):
            d_padded[:, offset : offset + len(_SEGMENT_IDS)] += d_patches[:, :, offset]
        d_embedded = d_padded[:, _KERNEL // 2 : -(_KERNEL // 2)]
        codes = windows.ravel()
        d_by_dim = d_embedded.reshape(-1, _EMBEDDING).T
        return {
            "chars": np.stack(
                [np.bincount(codes, d, _ALPHABET) for d in d_by_dim], axis=1
            ),
            "stretches": np.add.reduceat(d_embedded.sum(axis=0), _SEGMENT_STARTS),
            "filters": cache["patches"].T @ d_conv,
            "filter_bias": d_conv.sum(axis=0),
            "hidden": cache["pooled"].T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": cache["hidden"].T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        weights, cache = self.weights, {}
        embedded = weights["chars"][windows] + weights["stretches"][_SEGMENT_IDS]
        cache["padded"] = np.pad(
            embedded, ((0, 0), (_KERNEL // 2, _KERNEL // 2), (0, 0))
        )
        patches = sliding_window_view(
            cache["padded"], (_KERNEL, _EMBEDDING), axis=(1, 2)
        )
        cache["patches"] = patches.reshape(-1, _KERNEL * _EMBEDDING)
        conv = np.maximum(
            cache["patches"] @ weights["filters"] + weights["filter_bias"], 0
        )
        cache["responses"] = (
            conv.reshape(*windows.shape, -1) * (windows != _PADDING)[..., None]
        )
        segments = np.split(cache["responses"], _SEGMENT_STARTS[1:], axis=1)
        cache["peaks"] = np.stack([segment.max(axis=1) for segment in segments], axis=1)
        means = (
            np.stack([segment.sum(axis=1) for segment in segments], axis=1)
            / CONTEXT_CHARS
        )
        cache["pooled"] = np.concatenate([cache["peaks"], means], axis=1).reshape(
            len(windows), -1
        )
        cache["hidden"] = np.maximum(
            cache["pooled"] @ weights["hidden"] + weights["hidden_bias"], 0
        )
        return cache | {
            "logits": cache["hidden"] @ weights["output"] + weights["output_bias"]
        }


def encode(excerpts: Sequence[Excerpt]) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of character codes per window, and the excerpt index of each row."""
    rows, excerpt_indices, pad = [], [], chr(_PADDING)
    for index, (before, value, after) in enumerate(excerpts):
        left = before[-CONTEXT_CHARS:].rjust(CONTEXT_CHARS, pad)
        right = after[:CONTEXT_CHARS].ljust(CONTEXT_CHARS, pad)
        last_start = max(len(value) - WINDOW_CHARS, 0)
        for start in [*range(0, last_start, WINDOW_CHARS), last_start]:
            rows.append(
                left
                + value[start : start + WINDOW_CHARS].ljust(WINDOW_CHARS, pad)
                + right
            )
            excerpt_indices.append(index)
    codes = np.frombuffer("".join(rows).encode("utf-32-le"), "<u4").reshape(
        -1, len(_SEGMENT_IDS)
    )
    return np.minimum(codes, _NON_ASCII).astype(np.uint8), np.array(
        excerpt_indices, np.int64
    )


def train(
    excerpts: Sequence[Excerpt], labels: np.ndarray, steps: int, seed: int
) -> CharCnn:
    """Train a new network for `steps` mini-batches. With no excerpts, it keeps its random weights."""
    rng = np.random.default_rng(seed)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    weights = {
        "chars": rng.normal(0, 0.3, (_ALPHABET, _EMBEDDING)),
        "stretches": init_weights(3, _EMBEDDING),
        "filters": init_weights(_KERNEL * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": init_weights(6 * _FILTERS, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": init_weights(_HIDDEN),
        "output_bias": np.zeros(1),
    }
    # Initialise embeddings with character-class indicators, so the classes take little data to learn.
    for dim, is_in_class in enumerate(
        (str.isdigit, str.isupper, str.islower, str.isspace)
    ):
        weights["chars"][:, dim] = [
            2 * is_in_class(chr(code)) for code in range(_ALPHABET)
        ]

    network = CharCnn(
        {name: value.astype(np.float32) for name, value in weights.items()}
    )
    (windows, excerpt_indices), optimiser = encode(excerpts), Adam(network.weights)
    for lr in np.linspace(0.01, 0, steps if len(windows) else 0):
        batch = rng.integers(len(windows), size=_BATCH)
        optimiser.step(
            network.gradients(
                windows[batch], labels[excerpt_indices[batch]].astype(np.float32)
            ),
            lr,
        )
    return network


def fine_tune(
    base_network: CharCnn,
    windows: np.ndarray,
    labels: np.ndarray,
    lr_range: tuple[float, float],
    min_steps: int,
    seed: Sequence[int],
) -> CharCnn:
    """Fine-tune a copy of the network for whole epochs, with linear decay over `lr_range`."""
    network = base_network.with_flat(base_network.flat())
    rng = np.random.default_rng(seed)
    optimiser = Adam(network.weights)
    steps_per_epoch = math.ceil(len(windows) / _BATCH)
    epoch_orders = (
        rng.permutation(len(windows))
        for _ in range(math.ceil(min_steps / steps_per_epoch))
    )
    batches = [
        batch
        for order in epoch_orders
        for batch in np.array_split(order, steps_per_epoch)
    ]
    for batch, lr in zip(batches, np.linspace(*lr_range, len(batches), endpoint=False)):
        optimiser.step(
            network.gradients(windows[batch], labels[batch].astype(np.float32)), lr
        )
    return network
