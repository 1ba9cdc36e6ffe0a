"""Recurrent networks that process a stock's recent history one day at a time."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import ClassVar

import numpy as np

from marketspark.models.layers import Backward, Encoding, Shapes, Weights


@dataclass(frozen=True)
class SimpleRNN:
    """An ungated RNN whose hidden state is overwritten at every time step."""

    name: ClassVar[str] = "recurrent_network"
    matrices: ClassVar[tuple[str, ...]] = ("candidate",)

    width: int = 8

    def shapes(self, num_steps: int, features: int) -> Shapes:
        return dict.fromkeys(self.matrices, (features + self.width + 1, self.width))

    def biases(self) -> Mapping[str, np.ndarray]:
        return {}

    def encode(
        self, weights: Weights, inputs: np.ndarray, mask: np.ndarray
    ) -> Encoding:
        state = np.zeros((len(inputs), self.width))
        tape = []
        for step_input, step_mask in zip(inputs.swapaxes(0, 1), mask.T[..., None]):
            state, cell_backward = self.cell(weights, step_input, state)
            state = state * step_mask
            tape.append((cell_backward, step_mask))

        def backprop_through_time(grad: np.ndarray) -> None:
            for cell_backward, step_mask in reversed(tape):
                grad = cell_backward(grad * step_mask)

        return Encoding(state, backprop_through_time)

    def cell(
        self, weights: Weights, step_input: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        """Return the next hidden state and a function that backpropagates to the current one."""
        candidate, backward = weights.squashed(
            "candidate", np.hstack([state, step_input])
        )
        return candidate, lambda grad: backward(grad)[:, : self.width]


@dataclass(frozen=True)
class GRU(SimpleRNN):
    """A gated recurrent unit (Cho et al., 2014), which can retain its state over many steps."""

    name: ClassVar[str] = "gated_network"
    matrices: ClassVar[tuple[str, ...]] = ("update", "reset", "candidate")

    def biases(self) -> Mapping[str, np.ndarray]:
        # Initialize the update gate so the units' time constants range from 1 to about 50 steps.
        return {"update": np.linspace(2, -4, self.width)}

    def cell(
        self, weights: Weights, step_input: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, Backward]:
        gate_inputs = np.hstack([state, step_input])
        update, update_backward = weights.gate("update", gate_inputs)
        reset, reset_backward = weights.gate("reset", gate_inputs)
        candidate, candidate_backward = weights.squashed(
            "candidate", np.hstack([reset * state, step_input])
        )

        def backward(grad: np.ndarray) -> np.ndarray:
            reset_state_grad = candidate_backward(grad * update)[:, : self.width]
            gate_input_grad = update_backward(
                grad * (candidate - state)
            ) + reset_backward(reset_state_grad * state)
            return (
                grad * (1 - update)
                + reset_state_grad * reset
                + gate_input_grad[:, : self.width]
            )

        return state + update * (candidate - state), backward
