"""Logistic regression with a penalty on the score differences of paired inputs.

The training sample is sparse and of bounded size. Weights are constrained to be non-negative, so
adding benign terms cannot offset a toxic one.
"""

from typing import NamedTuple

import numpy as np

_MAX_SWEEPS = 41
_TOLERANCE = 1e-3


class SparseEntries(NamedTuple):
    """A sparse matrix in COO format, with one column per term and no duplicate entries."""

    row: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def columns(self, n_terms: int) -> list[tuple[np.ndarray, np.ndarray]]:
        order = np.argsort(self.term, kind="stable")
        bounds = np.searchsorted(self.term[order], np.arange(1, n_terms))
        return list(
            zip(np.split(self.row[order], bounds), np.split(self.value[order], bounds))
        )


def fit_paired_logistic(
    examples: SparseEntries,
    positives: np.ndarray,
    negatives: np.ndarray,
    differences: SparseEntries,
    pair_weights: np.ndarray,
    ridge: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights w >= 0 and a bias by coordinate descent with damped Newton steps.

    ``positives`` and ``negatives`` are per-class sample weights for ``examples``. The objective is
    weighted log loss + (sum of pair_weight * (difference . w)^2 + sum of ridge * w^2) / 2.
    """
    n_terms = len(ridge)
    example_columns = examples.columns(n_terms)
    pair_columns = differences.columns(n_terms)
    weights = np.zeros(n_terms)
    score_diffs = np.zeros(len(pair_weights))
    totals = positives + negatives
    bias = float(np.log(positives.sum() / negatives.sum()))
    logits = np.full(len(totals), bias)

    def compute_loss_derivatives(
        rows: np.ndarray | slice, values: np.ndarray
    ) -> tuple[float, float]:
        probs = sigmoid(logits[rows])
        expected = totals[rows] * probs
        return (expected - positives[rows]) @ values, (
            expected * (1 - probs)
        ) @ values**2

    def update_weight(term: int) -> float:
        (rows, values), (pairs, feature_diffs) = (
            example_columns[term],
            pair_columns[term],
        )
        gradient, hessian = compute_loss_derivatives(rows, values)
        gradient += (
            pair_weights[pairs] @ (score_diffs[pairs] * feature_diffs)
            + ridge[term] * weights[term]
        )
        hessian += pair_weights[pairs] @ feature_diffs**2 + ridge[term]
        step = max(min(-gradient / hessian, 0.5), -0.5, -weights[term])
        weights[term] += step
        logits[rows] += step * values
        score_diffs[pairs] += step * feature_diffs
        return abs(step)

    for sweep in range(_MAX_SWEEPS):
        # Many weights stay at zero, so only revisit them on periodic full sweeps.
        is_full_sweep = sweep < 3 or sweep % 10 == 0
        max_update = max(
            map(
                update_weight,
                range(n_terms) if is_full_sweep else np.flatnonzero(weights),
            ),
            default=0,
        )
        gradient, hessian = compute_loss_derivatives(slice(None), np.ones(len(logits)))
        step = float(np.clip(-gradient / max(hessian, _TOLERANCE), -1, 1))
        bias += step
        logits += step
        if is_full_sweep and max(max_update, abs(step)) < _TOLERANCE:
            break
    return weights, bias


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
