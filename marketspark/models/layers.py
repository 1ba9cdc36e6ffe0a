"""Layers for building the small sequence networks.

Each layer returns its output and a backward function. The backward function accumulates the
layer's weight gradients in `Weights` and returns the gradient with respect to the layer's input.
"""

import math
from collections.abc import Callable, Mapping
from typing import NamedTuple, Protocol

import numpy as np

Backward = Callable[[np.ndarray], np.ndarray]
Shapes = Mapping[str, tuple[int, int]]


class Weights:
    """Named views into a flat `vector` of weights (`values`) and its `gradient` (`slopes`)."""

    def __init__(self, shapes: Shapes, vector: np.ndarray | None = None) -> None:
        ends = np.cumsum([math.prod(shape) for shape in shapes.values()])
        self.vector = np.zeros(ends[-1]) if vector is None else vector
        self.gradient = np.zeros(ends[-1])
        self.values, self.slopes = (
            {
                name: view.reshape(shapes[name])
                for name, view in zip(shapes, np.split(flat, ends))
            }
            for flat in (self.vector, self.gradient)
        )

    def dense(self, name: str, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Apply a fully connected layer along the last axis. The matrix's last row is the bias."""
        matrix = self.values[name]
        grad_matrix = self.slopes[name]
        rows = inputs.reshape(-1, inputs.shape[-1])

        def backward(grad: np.ndarray) -> np.ndarray:
            grad = grad.reshape(len(rows), -1)
            grad_matrix[:-1] += rows.T @ grad
            grad_matrix[-1] += grad.sum(axis=0)
            return (grad @ matrix[:-1].T).reshape(inputs.shape)

        return (rows @ matrix[:-1] + matrix[-1]).reshape(
            *inputs.shape[:-1], -1
        ), backward

    def squashed(self, name: str, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Apply `dense` followed by a tanh activation."""
        pre_activation, backward = self.dense(name, inputs)
        outputs = np.tanh(pre_activation)
        return outputs, lambda grad: backward(grad * (1 - outputs**2))

    def gate(self, name: str, inputs: np.ndarray) -> tuple[np.ndarray, Backward]:
        """Apply `dense` followed by a sigmoid activation."""
        pre_activation, backward = self.dense(name, inputs)
        outputs = (1 + np.tanh(pre_activation / 2)) / 2
        return outputs, lambda grad: backward(grad * outputs * (1 - outputs))


class Encoding(NamedTuple):
    """An encoder's output per sequence, its backward function and optional attention weights."""

    summary: np.ndarray
    backward: Callable[[np.ndarray], object]
    attention: np.ndarray | None = None


class Network(Protocol):
    """An encoder that maps a sequence to a vector of size `width`."""

    name: str
    width: int

    def shapes(self, seq_len: int, features: int) -> Shapes:
        """Return the shapes of the trainable weight matrices."""

    def biases(self) -> Mapping[str, np.ndarray]:
        """Return the initial values of the biases that are not zero-initialized."""

    def encode(
        self, weights: Weights, inputs: np.ndarray, is_valid: np.ndarray
    ) -> Encoding:
        """Encode `inputs` (batch, step, feature). `is_valid` masks short sequences' left padding."""
