"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With two tags, and every text starting and ending in the outside state, the transition scores reduce to one parameter,
``cohesion``. A tag sequence's score is the sum of the inside words' emission scores, plus ``cohesion`` for each
inside-to-inside transition.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from wardline.llm.words import WordSpans

FEATURE_BITS = 22
PREFIX_BYTES = 6

_ROW_LENGTH = 64
_MAX_SCORE = 40.0


def word_features(words: WordSpans) -> list[np.ndarray]:
    """Return hashed features for each word: the word itself, its prefix, the previous word and the next word."""
    hashes = words.hashes()
    prev_hashes = np.append(np.uint64(0), hashes)
    next_hashes = np.append(hashes, np.uint64(0))
    prev_hashes[words.bounds] = next_hashes[words.bounds] = 0
    features = (hashes, words.hashes(PREFIX_BYTES), prev_hashes[:-1], next_hashes[1:])
    # Each feature type uses different bits of the hash, so the same word gets a separate weight for each type.
    return [
        ((feature >> 14 * i) + i & (1 << FEATURE_BITS) - 1).view(np.int64)
        for i, feature in enumerate(features)
    ]


def _forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds that each word is inside, given the words up to it.

    ``transitions`` holds the inside-to-inside weights. Words are reshaped into rows that are processed in parallel.
    Each row starts from the previous row's final state in the last iteration, until those states converge.
    """
    odds_grid, transition_grid = (
        np.pad(arr, (0, -len(odds) % _ROW_LENGTH)).reshape(-1, _ROW_LENGTH).T.copy()
        for arr in (odds, transitions)
    )
    result = np.empty_like(odds_grid)
    initial_state = np.zeros(odds_grid.shape[1])
    while True:
        state = initial_state
        for step in range(_ROW_LENGTH):
            state = result[step] = (
                odds_grid[step] * (1 + transition_grid[step] * state) / (1 + state)
            )
        if np.allclose(state[:-1], initial_state[1:], rtol=1e-13, atol=0):
            return result.T.ravel()[: len(odds)]
        initial_state[1:] = state[:-1]


def forward_backward(
    emissions: np.ndarray, bounds: np.ndarray, cohesion: float
) -> tuple[np.ndarray, float, float]:
    """Return per-word inside marginals, the expected inside-to-inside transition count and the log partition function."""
    odds = np.exp(np.clip(emissions, -_MAX_SCORE, _MAX_SCORE), dtype=np.float64)
    transitions = np.full(
        len(odds) + 1, np.exp(np.clip(cohesion, -_MAX_SCORE, _MAX_SCORE))
    )
    transitions[bounds] = 1
    forward = _forward_odds(odds, transitions[:-1])
    posterior_odds = (
        forward * _forward_odds(odds[::-1], transitions[:0:-1])[::-1] / odds
    )
    marginals = posterior_odds / (1 + posterior_odds)
    prev_odds = np.append(0, forward) * transitions
    prev_odds[bounds] = 0
    return (
        marginals,
        float((marginals * (prev_odds / (1 + prev_odds))[:-1]).sum()),
        float(np.log1p(forward).sum()),
    )


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimize a convex ``objective`` that returns (value, gradient), using L-BFGS with backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    value, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        if -(gradient @ direction) <= 1e-7 * max(abs(value), 1):
            break
        while (trial := objective(params + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


@dataclass(frozen=True)
class SpanTagger:
    weights: np.ndarray
    bias: float
    cohesion: float

    @classmethod
    def fit(
        cls,
        words: WordSpans,
        is_inside: np.ndarray,
        l2_penalty: float = 0.5,
        max_iter: int = 60,
    ) -> SpanTagger:
        """Fit the tagger by maximizing the L2-regularized conditional log-likelihood of the tags."""
        feature_ids, features = np.unique(
            np.stack(word_features(words)), return_inverse=True
        )
        prev_inside = np.append(False, is_inside)
        prev_inside[words.bounds] = False
        observed_transitions = np.count_nonzero(is_inside & prev_inside[:-1])
        # Precondition so that frequent features take smaller steps, which makes convergence several times faster.
        counts = np.append(
            np.bincount(features.ravel(), minlength=len(feature_ids)),
            [len(words), is_inside.sum()],
        )
        scale = 1 / np.sqrt(l2_penalty + 0.01 * counts)

        def objective(scaled_params: np.ndarray) -> tuple[float, np.ndarray]:
            params = scaled_params * scale
            emissions = params.take(features).sum(axis=0) + params[-2]
            marginals, expected_transitions, log_partition = forward_backward(
                emissions, words.bounds, params[-1]
            )
            errors = marginals - is_inside
            weight_gradient = sum(
                np.bincount(feature, errors, len(feature_ids)) for feature in features
            )
            gradient = (
                np.append(
                    weight_gradient,
                    [errors.sum(), expected_transitions - observed_transitions],
                )
                + l2_penalty * params
            )
            loss = (
                log_partition
                - np.minimum(emissions[is_inside], _MAX_SCORE).sum()
                - params[-1] * observed_transitions
            )
            return loss + l2_penalty / 2 * params @ params, gradient * scale

        params = minimise_lbfgs(objective, np.zeros(len(scale)), max_iter) * scale
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[feature_ids] = params[:-2]
        return cls(weights, float(params[-2]), float(params[-1]))

    def marginals(self, words: WordSpans) -> np.ndarray:
        """Return each word's probability of being inside a span, given the full text it belongs to."""
        emissions = (
            sum(self.weights.take(feature) for feature in word_features(words))
            + self.bias
        )
        return forward_backward(emissions, words.bounds, self.cohesion)[0]
