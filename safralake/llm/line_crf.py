"""A linear-chain conditional random field that labels each line of a text good or bad.

The score of a label sequence is ``weights . features`` for every good line, plus ``coupling`` for
every pair of adjacent lines with the same label (Lafferty, McCallum and Pereira, 2001). With two
labels, each forward-backward message is a single log-odds value, and the algorithm is vectorised
across all chains in a batch.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MIN_VARIANCE = 0.01


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LineCrf:
    """A binary CRF. Chain ``c`` of a batch consists of the lines ``bounds[c]:bounds[c + 1]``."""

    weights: tuple[float, ...]
    coupling: float

    def marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given all lines in its chain."""
        unary, forward, backward = self._messages(features, bounds)
        return _sigmoid(forward + backward - unary)

    def loss(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient w.r.t. the weights and coupling."""
        unary, forward, backward = self._messages(features, bounds)
        has_next = ~np.isin(np.arange(1, len(unary) + 1), bounds)
        pair_starts = np.flatnonzero(has_next)
        n_agreeing = np.sum(labels[pair_starts] == labels[pair_starts + 1])
        log_partition = np.logaddexp(self.coupling * has_next, forward).sum()
        left = forward[pair_starts]
        right = backward[pair_starts + 1]
        agree_probs = _sigmoid(
            self.coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
        )
        weight_gradient = (_sigmoid(forward + backward - unary) - labels) @ features
        loss = log_partition - unary @ labels - self.coupling * n_agreeing
        return loss, np.append(weight_gradient, agree_probs.sum() - n_agreeing)

    def _messages(
        self, features: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        unary = features @ np.array(self.weights)
        backward = self._sweep(unary[::-1], bounds[-1] - bounds[::-1])[::-1]
        return unary, self._sweep(unary, bounds), backward

    def _sweep(self, unary: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run a forward pass, returning each line's log-odds given itself and preceding lines."""
        log_odds = unary.copy()
        line = bounds[:-1]
        end = bounds[1:]
        while (has_next := line + 1 < end).any():
            line, end = line[has_next] + 1, end[has_next]
            previous = log_odds[line - 1]
            log_odds[line] += np.logaddexp(0, previous + self.coupling)
            log_odds[line] -= np.logaddexp(self.coupling, previous)
        return log_odds


def fit_line_crf(
    features: np.ndarray,
    bounds: np.ndarray,
    labels: np.ndarray,
    prior: LineCrf,
    penalty: float,
) -> LineCrf:
    """Fit the maximum a posteriori (MAP) model under a Gaussian prior centred on ``prior``.

    ``penalty`` is the prior's precision for standardised features, so that small-scale features can
    have as much influence as large-scale ones.
    """
    prior_mean = np.append(prior.weights, prior.coupling)
    variances = features.var(axis=0) if len(features) else np.ones(len(prior.weights))
    precision = penalty * np.append(np.maximum(variances, _MIN_VARIANCE), 1)

    def build_model(parameters: np.ndarray) -> LineCrf:
        *weights, coupling = parameters.tolist()
        return LineCrf(tuple(weights), coupling)

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = build_model(parameters).loss(features, bounds, labels)
        deviation = parameters - prior_mean
        return loss + precision @ deviation**2 / 2, gradient + precision * deviation

    hessian = np.diag(precision)
    hessian[:-1, :-1] += features.T @ features / 4
    hessian[-1, -1] += len(labels) / 4
    return build_model(_minimise_bfgs(objective, prior_mean, np.linalg.inv(hessian)))


def _minimise_bfgs(
    objective: Callable, point: np.ndarray, inv_hessian: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function by backtracking BFGS from an inverse Hessian estimate."""
    value, gradient = objective(point)
    while gradient @ inv_hessian @ gradient > 1e-7 * (1 + abs(value)):
        step = -inv_hessian @ gradient
        while (trial := objective(point + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
        grad_delta = trial[1] - gradient
        projection = np.eye(len(point)) - np.outer(step, grad_delta) / (
            step @ grad_delta
        )
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
        point, (value, gradient) = point + step, trial
    return point
