"""A binary linear-chain conditional random field (labels 0 and 1), vectorized over many chains.

A label sequence scores ``features @ weights`` for each position labelled 1, plus ``transitions[a, b]`` for
each transition from ``a`` to ``b``. With two labels, each forward or backward message is a single log-odds value.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tagatlas.llm.arrays import parent_indices, run_start_mask

MAX_ITERATIONS = 80
TOLERANCE = 1e-5
# L-BFGS history size, and the Armijo sufficient-decrease constant for the line search.
HISTORY, SUFFICIENT_DESCENT = 20, 1e-4


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 at each position. Chain ``c`` spans ``offsets[c]:offsets[c + 1]``."""
        forward, backward = _forward_backward(
            features @ self.weights, self.transitions, offsets
        )
        return _sigmoid(forward + backward)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit a CRF by maximising the log-likelihood minus ``l2_penalty / 2`` times the squared parameter norm."""
    features = features.astype(np.float64)
    initial_params = np.zeros(features.shape[1] + 4)
    best_params = _minimise_lbfgs(
        lambda params: negative_log_likelihood(
            params, features, labels, offsets, l2_penalty
        ),
        initial_params,
    )
    return LinearChainCRF(best_params[:-4], best_params[-4:].reshape(2, 2))


def negative_log_likelihood(
    params: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized loss and its gradient. ``params`` is the weights followed by the four transitions."""
    emissions = features @ params[:-4]
    transitions = params[-4:].reshape(2, 2)
    forward, backward = _forward_backward(emissions, transitions, offsets)
    is_chain_start = run_start_mask(parent_indices(np.diff(offsets)))
    non_start_idx = np.flatnonzero(~is_chain_start)
    prev_log_odds = forward[non_start_idx - 1]
    next_log_odds = emissions[non_start_idx] + backward[non_start_idx]

    log_partition = np.logaddexp(
        transitions[0, 0], prev_log_odds + transitions[1, 0]
    ).sum()
    log_partition += np.logaddexp(0, forward[np.roll(is_chain_start, -1)]).sum()
    observed_counts = np.bincount(
        2 * labels[non_start_idx - 1] + labels[non_start_idx], minlength=4
    )
    loss = log_partition - emissions @ labels - observed_counts @ transitions.ravel()

    pair_scores = np.stack(
        [
            np.zeros(len(non_start_idx)),
            next_log_odds,
            prev_log_odds,
            prev_log_odds + next_log_odds,
        ]
    ) + transitions.reshape(4, 1)
    pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
    expected_counts = (pair_scores / pair_scores.sum(axis=0)).sum(axis=1)
    gradient = np.concatenate(
        [
            (_sigmoid(forward + backward) - labels) @ features,
            expected_counts - observed_counts,
        ]
    )
    return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log-odds of label 1. Only the forward term includes the position's emission."""
    lengths = np.diff(offsets)
    forward_messages = _propagate_messages(emissions, transitions, lengths)
    return (
        emissions + forward_messages,
        _propagate_messages(emissions[::-1], transitions.T, lengths[::-1])[::-1],
    )


def _propagate_messages(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute the message each position receives from its predecessors, vectorized across chains."""
    (trans_00, trans_01), (trans_10, trans_11) = transitions
    messages = np.zeros(len(emissions))
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    for step, n_chains in enumerate(
        np.searchsorted(-lengths[order], -np.arange(1, lengths.max(initial=0)))
    ):
        positions = starts[:n_chains] + step
        log_odds = emissions[positions] + messages[positions]
        messages[positions + 1] = np.logaddexp(
            trans_01, log_odds + trans_11
        ) - np.logaddexp(trans_00, log_odds + trans_10)
    return messages


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. ``objective`` must be strictly convex and return (loss, gradient)."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        else:
            step /= max(1.0, np.linalg.norm(step))
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        if -gradient @ step <= TOLERANCE * max(1.0, loss):
            break
        while (trial := objective(params + step))[0] > loss + SUFFICIENT_DESCENT * (
            gradient @ step
        ):
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
