"""A linear-chain conditional random field that tags spans (Lafferty et al., ICML 2001)."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class ChainModel:
    """A linear-chain CRF with ``weights[feature, tag]`` and ``transitions[tag, next tag]``.

    Every sequence has an implicit ``OUTSIDE`` tag before its first token and after its last.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        num_features: int,
        epochs: int = 6,
        learning_rate: float = 0.3,
        l2: float = 0.05,
        seed: int = 0,
    ) -> Self:
        """Maximize the likelihood of ``tags[sequence, token]`` with mini-batch AdaGrad.

        ``features[template, sequence, token]`` is each template's active feature for that token.
        """
        parameters = np.zeros((num_features + len(TAGS), len(TAGS)))
        model = cls(parameters[:num_features], parameters[num_features:])
        squared_grad_sum = np.ones_like(parameters)
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            for batch in np.array_split(
                rng.permutation(len(tags)), len(tags) // 128 + 1
            ):
                gradient = np.concatenate(
                    model.gradient(features[:, batch], tags[batch])
                )
                gradient += l2 * len(batch) / len(tags) * parameters
                squared_grad_sum += gradient**2
                parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        return cls(model.weights.astype(np.float32), model.transitions.copy())

    def scores(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag, given one feature array per template."""
        return sum(self.weights.take(template, axis=0) for template in features)

    def gradient(
        self, features: np.ndarray, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients for the weights and transitions.

        Each is the expected counts, from the forward-backward algorithm, minus the observed counts.
        """
        scores = self.scores(features)
        exp_transitions = np.exp(self.transitions)
        observed = np.eye(len(TAGS))[
            np.pad(tags, [(0, 0), (1, 1)], constant_values=OUTSIDE)
        ]
        factors = observed.copy()
        factors[:, 1:-1] = np.exp(scores - scores.max(axis=2, keepdims=True))
        forward, backward = factors.copy(), factors.copy()
        for token in range(1, factors.shape[1]):
            forward[:, token] *= _normalise(forward[:, token - 1] @ exp_transitions, 1)
            backward[:, ~token] *= _normalise(
                backward[:, -token] @ exp_transitions.T, 1
            )
        pair_marginals = _normalise(
            forward[:, :-1, :, None] * exp_transitions * backward[:, 1:, None, :],
            (2, 3),
        )
        residuals = (
            pair_marginals - observed[:, :-1, :, None] * observed[:, 1:, None, :]
        )
        tag_residuals = residuals.sum(axis=2)[:, :-1].reshape(-1, len(TAGS)).T
        weight_gradients = [
            np.bincount(
                features.ravel(), np.tile(values, len(features)), len(self.weights)
            )
            for values in tag_residuals
        ]
        return np.stack(weight_gradients, axis=1), residuals.sum(axis=(0, 1))

    def decode(self, scores: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Viterbi-decode concatenated sequences whose first tokens are marked by ``is_start``.

        Where the margin of ``OUTSIDE`` exceeds the maximum gain from two transitions, every optimal
        path passes through it. The segments between such tokens are therefore independent and are
        decoded as one batch.
        """
        transitions = self.transitions
        gain = (transitions - transitions[:, [OUTSIDE]]).max(axis=0) + (
            transitions - transitions[OUTSIDE]
        ).max(axis=1)
        span_upper_bound = np.maximum(
            scores[:, BEGIN] + gain[BEGIN], scores[:, INSIDE] + gain[INSIDE]
        )
        candidates = np.flatnonzero(span_upper_bound >= scores[:, OUTSIDE])
        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | is_start[candidates]
        )
        tags = np.full(len(scores), OUTSIDE, np.int8)
        if len(candidates):
            tags[candidates] = _viterbi(scores[candidates], starts, transitions)
        return tags


def _normalise(values: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def _viterbi(
    scores: np.ndarray, starts: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run batched Viterbi decoding, sorting longest first so active sequences form a prefix."""
    lengths = np.diff(starts, append=len(scores))
    longest_first = np.argsort(-lengths)
    starts = starts[longest_first]
    lengths = lengths[longest_first]
    num_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
    path_scores = scores.astype(np.float64)
    backpointers = np.zeros(scores.shape, np.int8)
    path_scores[starts] += transitions[OUTSIDE]
    for step in range(1, lengths[0]):
        positions = starts[: num_active[step]] + step
        candidate_scores = path_scores[positions - 1][:, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        path_scores[positions] += candidate_scores.max(axis=1)
    tags = np.zeros(len(scores), np.int8)
    last_positions = starts + lengths - 1
    tags[last_positions] = (
        path_scores[last_positions] + transitions[:, OUTSIDE]
    ).argmax(axis=1)
    for step in range(lengths[0] - 1, 0, -1):
        positions = starts[: num_active[step]] + step
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
