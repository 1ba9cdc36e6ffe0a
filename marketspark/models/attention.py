"""A small transformer (Vaswani et al., 2017) with causal self-attention over daily time steps."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from marketspark.models.layers import Backward, Encoding, Shapes, Weights


@dataclass(frozen=True)
class Transformer:
    """Stacked masked self-attention and feed-forward layers with learned positional embeddings."""

    name: ClassVar[str] = "attention_network"

    width: int = 8
    heads: int = 2
    layers: int = 2

    def shapes(self, seq_len: int, features: int) -> Shapes:
        width = self.width
        per_layer = {
            "attend": (width + 1, 3 * width),
            "merge": (width + 1, width),
            "expand": (width + 1, 2 * width),
            "contract": (2 * width + 1, width),
        }
        layers = {
            f"{key}{n}": dims
            for n in range(self.layers)
            for key, dims in per_layer.items()
        }
        return {"embed": (features + 1, width), "positions": (seq_len, width)} | layers

    def biases(self) -> Mapping[str, np.ndarray]:
        return {}

    def encode(
        self, weights: Weights, inputs: np.ndarray, is_valid: np.ndarray
    ) -> Encoding:
        """Return the last step's hidden state and its final-layer attention averaged over heads."""
        states, backward, attention = self.states(weights, inputs, is_valid)

        def backward_from_last_step(grad: np.ndarray) -> None:
            grad_states = np.zeros_like(states)
            grad_states[:, -1] = grad
            backward(grad_states)

        return Encoding(
            states[:, -1], backward_from_last_step, attention[:, :, -1].mean(axis=1)
        )

    def states(
        self, weights: Weights, inputs: np.ndarray, is_valid: np.ndarray
    ) -> Encoding:
        """Return the final layer's hidden states and its attention (batch, head, query, key)."""
        seq_len = inputs.shape[1]
        # Causal and padding mask: a padded step attends to itself, and no other step attends to it.
        mask = np.tri(seq_len, dtype=bool) & is_valid[:, None, None] | np.eye(
            seq_len, dtype=bool
        )
        embedded, embed_backward = weights.dense("embed", inputs)
        states, residual_backwards = embedded + weights.values["positions"], []
        for layer in range(self.layers):
            attn_output, attn_backward, attention = self._attended(
                weights, layer, states, mask
            )
            states = states + attn_output
            ffn_output, ffn_backward = _feed_forward(weights, layer, states)
            states = states + ffn_output
            residual_backwards += [attn_backward, ffn_backward]

        def backward(grad: np.ndarray) -> None:
            for residual_backward in reversed(residual_backwards):
                grad = grad + residual_backward(grad)
            weights.slopes["positions"] += grad.sum(axis=0)
            embed_backward(grad)

        return Encoding(states, backward, attention)

    def _attended(
        self, weights: Weights, layer: int, states: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, Backward, np.ndarray]:
        def split_heads(merged: np.ndarray) -> np.ndarray:
            return merged.reshape(*states.shape[:2], self.heads, -1).swapaxes(1, 2)

        def merge_heads(heads: np.ndarray) -> np.ndarray:
            return heads.swapaxes(1, 2).reshape(states.shape)

        normalized, norm_backward = _rms_norm(states)
        qkv, qkv_backward = weights.dense(f"attend{layer}", normalized)
        queries, keys, values = map(split_heads, np.split(qkv, 3, axis=-1))
        scale = queries.shape[-1] ** -0.5
        scores = np.where(mask, queries @ keys.mT * scale, -np.inf)
        attention = np.exp(scores - scores.max(axis=-1, keepdims=True))
        attention /= attention.sum(axis=-1, keepdims=True)
        output, output_backward = weights.dense(
            f"merge{layer}", merge_heads(attention @ values)
        )

        def backward(grad: np.ndarray) -> np.ndarray:
            grad_heads = split_heads(output_backward(grad))
            weighted = attention * (grad_heads @ values.mT)
            grad_scores = (
                weighted - attention * weighted.sum(axis=-1, keepdims=True)
            ) * scale
            grads = (
                grad_scores @ keys,
                grad_scores.mT @ queries,
                attention.mT @ grad_heads,
            )
            return norm_backward(
                qkv_backward(np.concatenate([merge_heads(g) for g in grads], axis=-1))
            )

        return output, backward, attention


def _feed_forward(
    weights: Weights, layer: int, states: np.ndarray
) -> tuple[np.ndarray, Backward]:
    normalized, norm_backward = _rms_norm(states)
    hidden, hidden_backward = weights.squashed(f"expand{layer}", normalized)
    output, output_backward = weights.dense(f"contract{layer}", hidden)
    return output, lambda grad: norm_backward(hidden_backward(output_backward(grad)))


def _rms_norm(states: np.ndarray) -> tuple[np.ndarray, Backward]:
    """Scale each hidden state to a root mean square of 1."""
    rms = np.sqrt(np.mean(states**2, axis=-1, keepdims=True) + 1e-6)
    normalized = states / rms

    def backward(grad: np.ndarray) -> np.ndarray:
        return (
            grad - normalized * np.mean(grad * normalized, axis=-1, keepdims=True)
        ) / rms

    return normalized, backward
