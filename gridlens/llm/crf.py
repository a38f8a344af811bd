"""A linear-chain conditional random field (CRF) with two labels, good and bad, vectorised over many chains.

A labelling scores ``features @ weights`` for each good position, plus ``coupling`` for each adjacent pair with the
same label. Chains are concatenated in flat arrays and must be non-empty.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from gridlens.llm.arrays import lengths_to_offsets, segment_ids


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def forward_backward(
    emissions: np.ndarray, coupling: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's probability of being good, and of having the same label as the next in its chain.

    Messages are log odds. Each step advances the forward and backward passes of all chains that are long enough.
    """
    offsets = lengths_to_offsets(lengths)
    longest_first = np.argsort(-lengths)
    first_indices = offsets[:-1][longest_first]
    last_indices = offsets[1:][longest_first] - 1
    forward = emissions.copy()
    backward = emissions.copy()

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    for step, num_active in enumerate(
        len(lengths) - np.cumsum(np.bincount(lengths))[1:-1]
    ):
        forward_indices = first_indices[:num_active] + step
        backward_indices = last_indices[:num_active] - step
        forward[forward_indices + 1] += compute_message(forward[forward_indices])
        backward[backward_indices - 1] += compute_message(backward[backward_indices])
    next_backward = np.roll(backward, -1)
    p_agree = _sigmoid(
        coupling
        + np.logaddexp(forward + next_backward, 0)
        - np.logaddexp(forward, next_backward)
    )
    p_agree[last_indices] = 0
    return _sigmoid(forward + backward - emissions), p_agree


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise ``objective`` using limited-memory BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history = deque(maxlen=10)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        for halvings in range(20):
            step = direction / 2**halvings
            new_loss, new_grad = objective(params + step)
            if new_loss <= loss + 1e-4 * (grad @ step):
                break
        if loss - new_loss < 1e-4 * loss:
            break
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        params = params + step
        loss = new_loss
        grad = new_grad
    return params


@dataclass(frozen=True, eq=False)
class LinearChainCrf:
    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return forward_backward(features @ self.weights, self.coupling, lengths)[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        sizes: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        penalties: np.ndarray,
        max_iter: int = 60,
    ) -> LinearChainCrf:
        """Fit on one label per chain, predicted by the mean of the chain's marginals weighted by ``sizes``.

        Per-position labels are latent, so a bad chain may contain good positions. The gradient is a finite difference
        of the marginals, with the emissions perturbed by the loss gradient with respect to the marginals (Domke 2010).
        ``penalties`` are L2 coefficients for the standardised weights; the smallest also applies to the coupling.
        """
        chain_ids = segment_ids(lengths)
        position_weights = sizes / np.bincount(chain_ids, sizes)[chain_ids]
        stds = features.std(axis=0)
        scales = np.where(stds > 0, np.maximum(stds, 0.05), 0.25)
        scaled, penalties = features.astype(np.float64) / scales, np.append(
            penalties, penalties.min()
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            emissions = scaled @ params[:-1]
            coupling = params[-1]
            p_good, p_agree = forward_backward(emissions, coupling, lengths)
            scores = 1e-4 + (1 - 2e-4) * np.bincount(
                chain_ids, position_weights * p_good
            )
            loss = -labels @ np.log(scores) - (1 - labels) @ np.log1p(-scores)
            marginal_grad = (
                (1 - 2e-4)
                * position_weights
                * ((scores - labels) / (scores * (1 - scores)))[chain_ids]
            )
            epsilon = 1e-5 / max(np.abs(marginal_grad).max(), 1e-12)
            p_good_perturbed, p_agree_perturbed = forward_backward(
                emissions + epsilon * marginal_grad, coupling, lengths
            )
            grad = (
                np.append(
                    (p_good_perturbed - p_good) @ scaled,
                    (p_agree_perturbed - p_agree).sum(),
                )
                / epsilon
            )
            return (loss + penalties @ params**2 / 2) / len(labels), (
                grad + penalties * params
            ) / len(labels)

        params = _minimise_lbfgs(objective, np.zeros(features.shape[1] + 1), max_iter)
        return cls(params[:-1] / scales, float(params[-1]))
