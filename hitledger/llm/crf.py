"""A linear-chain conditional random field (Lafferty et al., 2001) over categorical features.

Sequences are concatenated in flat arrays. Training and decoding are vectorized across sequences, with
one numpy step per position, which avoids padding and per-sequence loops. A very long sequence is
split into chunks that are decoded together and combine into a highest-scoring path.
"""

import math
from dataclasses import dataclass

import numpy as np

from hitledger.llm.texts import lengths_to_offsets

_ITERATIONS = 60
_LEARNING_RATE = 0.5
_L2 = 0.05
_MARGIN_PER_TOKEN = 2.0
_LONG_SEQUENCE = 4096


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice]]]:
    """Return token indices in time-major order, with longer sequences first.

    For each step after the first, also return the slices of that order holding the previous and current tokens.
    """
    starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
    offsets = lengths_to_offsets(batch_sizes)
    positions = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    order = starts[np.arange(offsets[-1]) - offsets[positions]] + positions
    step_offsets = offsets.tolist()
    steps = zip(step_offsets, step_offsets[1:], step_offsets[2:])
    return order, [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for prev_start, start, end in steps
    ]


@dataclass(frozen=True)
class ChainCrf:
    """CRF weights `emissions[feature, tag]` and `transitions[from, to]`. A token has one feature per `features` row."""

    emissions: np.ndarray
    transitions: np.ndarray

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.emissions.take(row, axis=0)
        return scores

    def _cut_along_best_path(self, scores: np.ndarray) -> np.ndarray:
        """Return one sequence's split points. Mutates `scores` to constrain both sides of each to the best path."""
        chunk_size = math.isqrt(len(scores))
        transitions = self.transitions[:, :, None].astype(np.float64)
        # Best score of each chunk, indexed by [preceding tag, last tag, chunk].
        chunk_scores = np.ascontiguousarray(transitions + scores[::chunk_size].T)
        chunk_scores[..., 0] = scores[0]
        for offset in range(1, chunk_size):
            token_scores = scores[offset::chunk_size]
            active_scores = chunk_scores[..., : len(token_scores)]
            active_scores[:] = (active_scores[:, :, None] + transitions).max(
                axis=1
            ) + token_scores.T
        chunks = range(1, chunk_scores.shape[-1])
        for chunk in chunks:
            chunk_scores[..., chunk] += chunk_scores[..., chunk - 1].max(axis=0)[
                :, None
            ]
        tag = chunk_scores[..., -1].max(axis=0).argmax()
        for chunk in reversed(chunks):
            tag = chunk_scores[:, tag, chunk].argmax()
            scores[chunk * chunk_size - 1, np.arange(len(self.transitions)) != tag] = (
                -np.inf
            )
            scores[chunk * chunk_size] += self.transitions[tag]
        return np.arange(chunk_size, len(scores), chunk_size)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's tag on the highest-scoring path through its sequence, using the Viterbi algorithm."""
        scores = self._scores(features)
        offsets = lengths_to_offsets(lengths)
        split_points = [
            offsets[seq_index]
            + self._cut_along_best_path(
                scores[offsets[seq_index] : offsets[seq_index + 1]]
            )
            for seq_index in np.flatnonzero(lengths > _LONG_SEQUENCE)
        ]
        order, steps = _pack_sequences(
            np.diff(np.sort(np.concatenate([offsets, *split_points])))
        )
        best_scores = np.ascontiguousarray(scores.take(order, axis=0).T)
        transitions = self.transitions[:, :, None]
        for prev, curr in steps:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        tags = np.empty_like(path)
        tags[order] = path
        return tags

    def expectations(
        self,
        features: np.ndarray,
        lengths: np.ndarray,
        margin: np.ndarray | float = 0.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm.

        `margin` is added to the score of each tag at each token.
        """
        order, steps = _pack_sequences(lengths)
        scores = (self._scores(features).astype(np.float64) + margin)[order]
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        edge_potentials = np.exp(self.transitions, dtype=float)
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        expected_counts = np.zeros_like(edge_potentials)
        for prev, curr in steps:
            forward[curr] *= forward[prev] @ edge_potentials
            forward[curr] /= forward[curr].sum(axis=1, keepdims=True)
        for prev, curr in reversed(steps):
            message = potentials[curr] * backward[curr]
            message /= (forward[prev] @ edge_potentials * message).sum(
                axis=1, keepdims=True
            )
            expected_counts += forward[prev].T @ message * edge_potentials
            backward[prev] = message @ edge_potentials.T
        marginals = np.empty_like(forward)
        marginals[order] = forward * backward
        return marginals / marginals.sum(axis=1, keepdims=True), expected_counts

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        shape: tuple[int, int],
    ) -> "ChainCrf":
        """Maximize the L2-regularized likelihood of the tags with AdaGrad. `shape` is `(n_features, n_tags)`.

        A margin is added to incorrect tags' scores (softmax-margin; Gimpel and Smith, 2010). Correct tags must then
        score higher at every token, not just over a whole example, which keeps spans from overrunning on long lines.
        """
        n_features, n_tags = shape
        weights = np.zeros((n_features + n_tags, n_tags), np.float32)
        model = cls(weights[:n_features], weights[n_features:])
        squared_grad_sum = np.full(weights.shape, 1e-8)
        non_final = np.setdiff1d(np.arange(len(tags)), lengths_to_offsets(lengths) - 1)
        one_hot_tags = np.eye(n_tags)[tags]
        observed_counts = np.zeros((n_tags, n_tags))
        np.add.at(observed_counts, (tags[non_final], tags[non_final + 1]), 1)
        for _ in range(_ITERATIONS):
            marginals, expected_counts = model.expectations(
                features, lengths, _MARGIN_PER_TOKEN * (1 - one_hot_tags)
            )
            errors = np.ascontiguousarray((one_hot_tags - marginals).T)
            emission_grads = [
                sum(np.bincount(row, error, n_features) for row in features)
                for error in errors
            ]
            gradient = (
                np.vstack(
                    [np.transpose(emission_grads), observed_counts - expected_counts]
                )
                - _L2 * weights
            )
            squared_grad_sum += gradient**2
            weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        return model
