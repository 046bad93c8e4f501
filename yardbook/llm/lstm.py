"""A NumPy bidirectional LSTM that outputs one logit per element for a batch of sequences.

Sequences are concatenated into one matrix without padding, and their lengths are passed separately.
"""

from collections.abc import Iterator

import numpy as np

from yardbook.llm.descent import sigmoid


class BiLstmTagger:
    """A dense layer, forward and backward LSTMs, and a linear output layer over all three."""

    def __init__(
        self,
        input_size: int,
        embed_size: int,
        hidden_size: int,
        rng: np.random.Generator,
    ):
        def init_weights(
            rows: int, *columns: int, scale: float | None = None
        ) -> np.ndarray:
            return rng.normal(0, scale or rows**-0.5, (rows, *columns)).astype(
                np.float32
            )

        self._hidden = hidden_size
        self._embedding = init_weights(input_size, embed_size, scale=0.02)
        self._directions = [
            (
                init_weights(embed_size, 4 * hidden_size),
                init_weights(hidden_size, 4 * hidden_size),
                init_weights(4 * hidden_size),
            )
            for _ in range(2)
        ]
        self._read_out = init_weights(embed_size + 2 * hidden_size)

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable parameters, in the same order as ``gradients``."""
        return [
            self._embedding,
            *self._directions[0],
            *self._directions[1],
            self._read_out,
        ]

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Apply the dense layer to each element independently."""
        return np.tanh(features @ self._embedding)

    def logits(self, embedded: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per element, using its whole sequence as context."""
        states = [self._run(embedded, lengths, direction) for direction in (0, 1)]
        return np.hstack([embedded, *states]) @ self._read_out

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time."""
        embedded, tapes = self.embed(features), ([], [])
        states = [
            self._run(embedded, lengths, direction, tapes[direction])
            for direction in (0, 1)
        ]
        combined = np.hstack([embedded, *states])
        d_logits = (sigmoid(combined @ self._read_out) - labels) / len(labels)
        split_indices = [-2 * self._hidden, -self._hidden]
        d_embedded, *d_states = np.split(
            np.outer(d_logits, self._read_out), split_indices, axis=1
        )

        lstm_grads = []
        for (w_input, w_hidden, _), tape, d_state in zip(
            self._directions, tapes, d_states
        ):
            d_preact, prev_states = self._run_back(tape, w_hidden, d_state)
            lstm_grads += [
                embedded.T @ d_preact,
                prev_states.T @ d_preact,
                d_preact.sum(axis=0),
            ]
            d_embedded = d_embedded + d_preact @ w_input.T
        return [
            features.T @ (d_embedded * (1 - embedded**2)),
            *lstm_grads,
            combined.T @ d_logits,
        ]

    def _run(
        self,
        embedded: np.ndarray,
        lengths: np.ndarray,
        direction: int,
        tape: list | None = None,
    ) -> np.ndarray:
        w_input, w_hidden, bias = self._directions[direction]
        size = self._hidden
        states = np.zeros((len(embedded), size), embedded.dtype)
        state = cell = np.zeros((len(lengths), size), embedded.dtype)
        for rows in _steps(lengths, backwards=bool(direction)):
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preact = embedded[rows] @ w_input + prev_state @ w_hidden + bias
            gates = sigmoid(preact[:, : 3 * size])
            candidate = np.tanh(preact[:, 3 * size :])
            input_gate = gates[:, :size]
            forget_gate = gates[:, size:-size]
            output_gate = gates[:, -size:]
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            states[rows] = state = output_gate * tanh_cell
            if tape is not None:
                tape.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states

    def _run_back(
        self, tape: list, w_hidden: np.ndarray, d_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each element's gate pre-activation gradients and previous hidden state."""
        size = self._hidden
        d_preact = np.zeros((len(d_states), 4 * size), d_states.dtype)
        prev_states, d_next_state, d_next_cell = np.zeros(
            (3, *d_states.shape), d_states.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(tape):
            count = len(rows)
            input_gate = gates[:, :size]
            forget_gate = gates[:, size:-size]
            output_gate = gates[:, -size:]
            d_state = d_states[rows] + d_next_state[:count]
            d_cell = d_next_cell[:count] + d_state * output_gate * (1 - tanh_cell**2)
            d_gates = np.hstack(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell]
            )
            d_step = np.hstack(
                [
                    d_gates * gates * (1 - gates),
                    d_cell * input_gate * (1 - candidate**2),
                ]
            )
            d_preact[rows], prev_states[rows] = d_step, prev_state
            d_next_state[:count], d_next_cell[:count] = (
                d_step @ w_hidden.T,
                d_cell * forget_gate,
            )
        return d_preact, prev_states


def _steps(lengths: np.ndarray, backwards: bool) -> Iterator[np.ndarray]:
    """Yield row indices per time step, longest sequence first so active ones form a prefix."""
    ends = np.cumsum(lengths)
    start_rows = (ends - 1 if backwards else ends - lengths)[
        np.argsort(-lengths, kind="stable")
    ]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    for step, count in enumerate(active_counts.tolist()):
        yield start_rows[:count] + (-step if backwards else step)
