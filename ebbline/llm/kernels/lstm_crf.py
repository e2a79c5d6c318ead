"""A bidirectional LSTM with a linear-chain CRF layer (Lample et al., 2016), for batches of equal-length sequences.

Arrays have shape (time, ..., batch), so each time step is one matrix multiplication for the whole batch. Gates use
hard sigmoid and cells use hard tanh, which NumPy computes several times faster than the smooth activations.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

_FORBIDDEN = -1e4
_BATCH_SEQUENCES = 48
_MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True)
class Network:
    """BiLSTM-CRF model weights. The last symbol is padding, which resets the state and always has tag 0.

    Attributes:
        embedding: (embedding size, symbols).
        gates: (direction, 4 * hidden size, hidden size + embedding size + 1), for the input, forget and output
            gates and the candidate cell state.
        output: (direction, tags, hidden size).
        bias: (tags, 1).
        transitions: (previous tag, next tag).
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        symbol_groups: np.ndarray,
        allowed_transitions: np.ndarray,
        embedding_size: int,
        hidden_size: int,
        seed: int,
    ) -> Network:
        """Initialize a network that always predicts tag 0. Symbols in the same group get similar embeddings."""
        rng = np.random.default_rng(seed)
        num_tags = len(allowed_transitions)
        embedding = rng.normal(0, 1, (embedding_size, symbol_groups.max() + 1))[
            :, symbol_groups
        ]
        embedding += rng.normal(0, 0.05, embedding.shape)
        gates = rng.normal(
            0,
            0.3 * (hidden_size + embedding_size) ** -0.5,
            (2, 4, hidden_size, hidden_size + embedding_size + 1),
        )
        gates[:, 3] *= 3
        gates[..., -1] = np.array([0.5, 0.7, 0.6, 0.0])[:, None]
        output = rng.normal(0, 0.02, (2, num_tags, hidden_size))
        bias = 4.0 * (np.arange(num_tags) == 0)[:, None]
        weights = (
            embedding,
            gates.reshape(2, 4 * hidden_size, -1),
            output,
            bias,
            np.where(allowed_transitions, 0, _FORBIDDEN),
        )
        return cls(*[np.ascontiguousarray(weight, np.float32) for weight in weights])

    @property
    def weights(self) -> list[np.ndarray]:
        return [getattr(self, field.name) for field in fields(self)]

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores of shape (time, tag, batch). ``cache`` collects activations for backpropagation."""
        (seq_len, batch_size), hidden_size, dtype = (
            symbols.shape,
            self.output.shape[2],
            self.gates.dtype,
        )
        embedded = self.embedding.take(symbols, axis=1)
        padding_mask = symbols == self.embedding.shape[1] - 1
        inputs = np.zeros((2, self.gates.shape[2], batch_size), dtype)
        cell = np.zeros((2, hidden_size, batch_size), dtype)
        gates = np.empty((2, 4 * hidden_size, batch_size), dtype)
        scores = np.tile(self.bias, (seq_len, 1, batch_size))
        inputs[:, -1] = 1
        state = inputs[:, :hidden_size]
        sigmoid_gates = gates[:, : 3 * hidden_size]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        has_padding = (
            padding_mask.any(axis=1) | padding_mask.any(axis=1)[::-1]
        ).tolist()
        for step, reverse_step in zip(range(seq_len), reversed(range(seq_len))):
            inputs[0, hidden_size:-1], inputs[1, hidden_size:-1] = (
                embedded[:, step],
                embedded[:, reverse_step],
            )
            np.matmul(self.gates, inputs, out=gates)
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            candidate.clip(-1, 1, out=candidate)
            if has_padding[step]:
                sigmoid_gates *= (~padding_mask[[step, reverse_step], None]).astype(
                    dtype
                )
            if cache is not None:
                cache.append((inputs.copy(), gates.copy(), cell.copy()))
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=candidate)
            np.multiply(cell.clip(-1, 1, out=state), output_gate, out=state)
            forward, backward = self.output @ state
            scores[step] += forward
            scores[reverse_step] += backward
        np.copyto(scores[:, 1:], _FORBIDDEN, where=padding_mask[:, None])
        return scores

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tags for each sequence using Viterbi decoding."""
        best_scores = scores.copy()
        path_scores = np.empty((*self.transitions.shape, scores.shape[2]), scores.dtype)
        for step in range(1, len(best_scores)):
            best_scores[step] += np.add(
                best_scores[step - 1][:, None],
                self.transitions[:, :, None],
                out=path_scores,
            ).max(axis=0)
        tags = np.empty((len(best_scores), best_scores.shape[2]), np.int8)
        incoming_transitions = self.transitions.T.copy()
        tags[-1] = best_scores[-1].argmax(axis=0)
        for step in reversed(range(len(best_scores) - 1)):
            tags[step] = (
                best_scores[step].T + incoming_transitions.take(tags[step + 1], axis=0)
            ).argmax(axis=1)
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute the negative log-likelihood of the tags and its gradient with respect to each weight."""
        cache: list = []
        loss, d_scores, d_transitions = _crf_gradients(
            self.emissions(symbols, cache), self.transitions, tags
        )
        inputs, gates, prev_cell = map(np.array, zip(*cache))
        hidden_size = self.output.shape[2]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cell = prev_cell * forget_gate + input_gate * candidate
        cell_activation = cell.clip(-1, 1)
        d_direction_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_states = self.output.transpose(0, 2, 1) @ d_direction_scores

        # Local derivative of the cell or hidden state with respect to each gate; zero where the gate is saturated.
        d_gates = np.concatenate(
            [candidate, prev_cell, cell_activation, input_gate], axis=2
        )
        d_gates *= (gates < 1) & (
            gates > np.repeat([0, 0, 0, -1], hidden_size).astype(gates.dtype)[:, None]
        )
        d_gates_view = d_gates.reshape(len(gates), 2, 4, hidden_size, -1)
        d_state_d_cell = output_gate * (np.abs(cell) < 1)
        recurrent_weights = self.gates[:, :, :hidden_size].transpose(0, 2, 1).copy()
        d_state = np.zeros_like(cell[0])
        d_cell = np.zeros_like(cell[0])
        for step in reversed(range(len(gates))):
            d_state += d_states[step]
            d_cell += d_state * d_state_d_cell[step]
            d_gates_view[step] *= np.stack([d_cell, d_cell, d_state, d_cell], axis=1)
            d_state = recurrent_weights @ d_gates[step]
            d_cell *= forget_gate[step]

        d_inputs = self.gates[:, :, hidden_size:-1].transpose(0, 2, 1) @ d_gates
        d_embedded = (d_inputs[:, 0] + d_inputs[::-1, 1]).transpose(1, 0, 2)
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), self.embedding.shape[1])
            for row in d_embedded
        ]
        d_weights = (d_gates @ inputs.transpose(0, 1, 3, 2)).sum(axis=0)
        d_output = (
            d_direction_scores @ (cell_activation * output_gate).transpose(0, 1, 3, 2)
        ).sum(axis=0)
        return loss, [
            np.array(d_embedding),
            d_weights,
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]

    def trained(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        num_steps: int,
        learning_rate: float,
        seed: int,
    ) -> Network:
        """Return a copy trained for ``num_steps`` of Adam on random mini-batches, decaying the learning rate to 0."""
        network = Network(*[weight.copy() for weight in self.weights])
        rng = np.random.default_rng(seed)
        moments = [
            (np.zeros_like(weight), np.zeros_like(weight)) for weight in self.weights
        ]
        for step in range(1, num_steps + 1):
            batch_idx = rng.integers(symbols.shape[1], size=_BATCH_SEQUENCES)
            gradients = network.loss_and_gradients(
                symbols[:, batch_idx], tags[:, batch_idx]
            )[1]
            norm = np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            scale = 1 / max(_BATCH_SEQUENCES, norm / _MAX_GRADIENT_NORM)
            step_size = (
                learning_rate
                * min(1, 2 * (1 - step / num_steps))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for weight, gradient, (first_moment, second_moment) in zip(
                network.weights, gradients, moments
            ):
                first_moment += 0.1 * (scale * gradient - first_moment)
                second_moment += 0.01 * (np.square(scale * gradient) - second_moment)
                weight -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network


def _crf_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and gradients (expected minus observed tag and transition counts) using forward-backward."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_emissions = np.exp((scores - max_scores).astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_emissions.copy()
    backward = np.ones_like(exp_emissions)
    normalizers = np.empty(max_scores.shape)
    for step in range(len(scores)):
        if step:
            forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_emissions /= normalizers
    for step in reversed(range(1, len(scores))):
        backward[step - 1] = exp_transitions @ (exp_emissions[step] * backward[step])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        float
    )
    observed = (one_hot_tags[:-1] @ one_hot_tags[1:].transpose(0, 2, 1)).sum(axis=0)
    expected = exp_transitions * (
        forward[:-1] @ (exp_emissions * backward)[1:].transpose(0, 2, 1)
    ).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        + max_scores.sum()
        - (one_hot_tags * scores).sum()
        - (observed * transitions).sum()
    )
    return (
        loss,
        (forward * backward - one_hot_tags).astype(scores.dtype),
        expected - observed,
    )
