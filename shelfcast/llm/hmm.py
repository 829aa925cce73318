"""Forward-backward and Baum-Welch steps for an HMM over batched sequences (Rabiner, 1989)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shelfcast.llm.arrays import TimeMajorLayout, segment_sums

# Additive smoothing for the expected counts, so that no sequence has zero probability.
PSEUDO_COUNT = 0.1


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Initial, transition [state, next state] and emission [state, symbol] probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, n_states: int, frequencies: np.ndarray, seed: int
    ) -> HiddenMarkovModel:
        """Create a model with strong self-transitions and randomly perturbed emission frequencies."""
        noise = np.random.default_rng(seed).exponential(
            size=(n_states, len(frequencies))
        )
        transitions = 0.9 * np.eye(n_states) + 0.1 / n_states
        return cls(
            np.full(n_states, 1 / n_states),
            transitions,
            _normalise((frequencies + 1) * noise),
        )

    @property
    def size(self) -> int:
        """The number of parameters, which is also the length of the expected counts vector."""
        return self.start.size + self.moves.size + self.emissions.size

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        layout = TimeMajorLayout(lengths)
        _, scales = self._forward(layout.arrange(symbols), layout)
        return segment_sums(np.log10(scales)[layout.places], lengths)

    def expected_counts(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """E-step: return each parameter's expected count, as a vector summable across batches."""
        layout = TimeMajorLayout(lengths)
        symbols = layout.arrange(symbols).astype(np.intp)
        alpha, scales = self._forward(symbols, layout)
        scaled_emissions = self.emissions.take(symbols, axis=1)
        scaled_emissions /= scales
        beta = np.ones_like(alpha)
        transitions = np.zeros_like(self.moves)
        for prev, curr in layout.steps(backwards=True):
            weighted_beta = scaled_emissions[:, curr] * beta[:, curr]
            beta[:, prev] = self.moves @ weighted_beta
            transitions += alpha[:, prev] @ weighted_beta.T
        posterior = np.multiply(alpha, beta, out=beta)
        emissions = [
            np.bincount(symbols, weights, self.emissions.shape[1])
            for weights in posterior
        ]
        start = posterior[:, layout.first].sum(axis=1)
        return np.concatenate([start, (transitions * self.moves).ravel(), *emissions])

    def reestimated(self, counts: np.ndarray) -> HiddenMarkovModel:
        """M-step: return a new model estimated from `expected_counts` summed over all batches."""
        n_states = len(self.start)
        start, *tables = np.split(
            counts + PSEUDO_COUNT, [n_states, n_states + n_states**2]
        )
        transitions, emissions = (
            _normalise(table.reshape(n_states, -1)) for table in tables
        )
        return HiddenMarkovModel(_normalise(start), transitions, emissions)

    def _forward(
        self, symbols: np.ndarray, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return forward probabilities, normalised per step to avoid underflow, and their scales."""
        alpha = self.emissions.take(symbols, axis=1)
        scales = np.empty(len(symbols))
        transitions_t = self.moves.T.copy()

        def update_alpha(curr: slice, prior: np.ndarray) -> None:
            joint = alpha[:, curr]
            joint *= prior
            joint /= np.add.reduce(joint, out=scales[curr])

        update_alpha(layout.first, self.start[:, None])
        for prev, curr in layout.steps():
            update_alpha(curr, transitions_t @ alpha[:, prev])
        return alpha, scales


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
