"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorized across sequences."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fundnav.llm.arrays import lengths_to_offsets, owners, expand_ranges


class SequenceBatch(NamedTuple):
    """Sequence ``i`` is ``items[offsets[i]:offsets[i + 1]]``. Item ``holders[k]`` has the feature ``features[k]``.

    Features are stored per distinct item, so each item is scored once regardless of how often it occurs.
    """

    items: np.ndarray
    offsets: np.ndarray
    holders: np.ndarray
    features: np.ndarray


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the permutation that puts items in time-major order, and the offsets of each time step.

    Sequences are sorted longest first, so those active at each step are a prefix of those at the previous step.
    """
    lengths = np.diff(offsets)
    batch_sizes = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]
    step_offsets = lengths_to_offsets(batch_sizes)
    starts = offsets[np.argsort(-lengths, kind="stable")]
    return (
        starts[expand_ranges(np.zeros_like(batch_sizes), batch_sizes)]
        + owners(step_offsets),
        step_offsets.tolist(),
    )


class Crf(NamedTuple):
    """CRF parameters: emission ``weights[label, feature]`` and ``transitions[label, next label]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def forward_backward(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the marginal probabilities, shaped (labels, positions), and the expected transition counts."""
        scores = np.array(
            [np.bincount(batch.holders, row[batch.features]) for row in self.weights]
        )
        potentials = np.exp(scores - scores.max(axis=0)).T.copy()
        exp_transitions = np.exp(self.transitions)
        order, step_offsets = _time_major_order(batch.offsets)
        beliefs = potentials.take(batch.items[order], axis=0)
        ones = np.ones_like(exp_transitions)
        priors = np.ones_like(beliefs)
        for prev_start, (start, stop) in zip(
            [None, *step_offsets], pairwise(step_offsets)
        ):
            alpha = beliefs[start:stop]
            if start:
                alpha *= np.dot(
                    beliefs[prev_start : prev_start + stop - start],
                    exp_transitions,
                    out=priors[start:stop],
                )
            alpha /= alpha.dot(ones)
        expected = np.zeros_like(exp_transitions)
        for step in range(len(step_offsets) - 2, 0, -1):
            prev_start, start, stop = step_offsets[step - 1 : step + 2]
            previous = beliefs[prev_start : prev_start + stop - start]
            ratio = beliefs[start:stop] / priors[start:stop]
            expected += previous.T.dot(ratio)
            previous *= ratio.dot(exp_transitions.T)
        marginals = np.empty((len(exp_transitions), len(order)))
        marginals[:, order] = beliefs.T
        return marginals, expected * exp_transitions

    def gradient(self, batch: SequenceBatch, labels: np.ndarray) -> "Crf":
        """Return the gradient of the log-likelihood of the labels: observed minus expected counts."""
        marginals, expected = self.forward_backward(batch)
        residuals = (labels == np.arange(len(marginals))[:, None]) - marginals
        by_item = (
            np.bincount(batch.items, row, batch.holders.max() + 1) for row in residuals
        )
        by_feature = [
            np.bincount(batch.features, row[batch.holders], self.weights.shape[1])
            for row in by_item
        ]
        transition_starts = np.flatnonzero(np.diff(owners(batch.offsets)) == 0)
        observed = np.zeros_like(expected)
        np.add.at(
            observed, (labels[transition_starts], labels[transition_starts + 1]), 1
        )
        return Crf(np.array(by_feature), observed - expected)


def fit_crf(
    batch: SequenceBatch,
    labels: np.ndarray,
    shape: tuple[int, int],
    max_iter: int = 30,
    l2_penalty: float = 3.0,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood. ``shape`` is (label count, feature count).

    Uses resilient propagation (Rprop): each weight has its own step size, which grows while its gradient keeps its sign.
    """
    model = Crf(np.zeros(shape), np.zeros((shape[0], shape[0])))
    steps = [np.full_like(params, 0.05) for params in model]
    prev_signs = [np.zeros_like(params) for params in model]
    for _ in range(max_iter):
        for params, grad, step, prev_sign in zip(
            model, model.gradient(batch, labels), steps, prev_signs
        ):
            grad_sign = np.sign(grad - l2_penalty * params)
            sign_changed = grad_sign * prev_sign < 0
            step *= np.where(sign_changed, 0.5, np.where(prev_sign == 0, 1, 1.2))
            prev_sign[:] = np.where(sign_changed, 0, grad_sign)
            params += step * prev_sign
    return Crf(model.weights.astype(np.float32), model.transitions)
