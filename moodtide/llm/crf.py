"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, ICML 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from moodtide.llm import arrays
from moodtide.models import lbfgs

L2_PENALTY = 1.0
TOLERANCE = 0.01


class Chain(NamedTuple):
    """A training sequence: each position's feature names, whether it is ``tied`` to the previous one, and its label."""

    features: Sequence[Sequence[str]]
    tied: Sequence[bool]
    labels: Sequence[bool]


@dataclass(frozen=True)
class Crf:
    """A fitted CRF. ``weights`` score the True label; ``transitions[tied][previous][current]`` score adjacent labels."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], tied: Sequence[bool]
    ) -> list[bool]:
        """Return the most likely label sequence using the Viterbi algorithm. Equal scores resolve to False."""
        emissions = [
            sum([self.weights.get(name, 0.0) for name in names]) for names in features
        ]
        if not emissions:
            return []
        neg, pos, backpointers = 0.0, emissions[0], []
        for emission, is_tied in zip(emissions[1:], tied[1:]):
            (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions[
                is_tied
            ]
            backpointers.append(
                (
                    pos + pos_to_neg > neg + neg_to_neg,
                    pos + pos_to_pos > neg + neg_to_pos,
                )
            )
            neg, pos = (
                max(neg + neg_to_neg, pos + pos_to_neg),
                max(neg + neg_to_pos, pos + pos_to_pos) + emission,
            )
        labels = [pos > neg]
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit(chains: Sequence[Chain]) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood. All weights are zero if ``chains`` is empty."""
    if not chains:
        return Crf({}, np.zeros((2, 2, 2)).tolist())
    loss = ChainLoss(chains)
    n_weights = len(loss.names)
    curvatures = np.append(np.bincount(loss.columns), np.full(8, len(chains))) / 100
    search = lbfgs.search(
        np.zeros(n_weights + 8),
        np.full(n_weights + 8, L2_PENALTY),
        curvatures,
        TOLERANCE,
    )
    _, params = lbfgs.run_batched_searches(
        {0: search}, lambda points: {0: loss(points[0])}
    )[0]
    return Crf(
        dict(zip(loss.names, params[:n_weights].tolist())),
        params[n_weights:].reshape(2, 2, 2).tolist(),
    )


class ChainLoss:
    """Negative log-likelihood and its gradient. Parameters are the feature weights, then eight transition scores."""

    def __init__(self, chains: Sequence[Chain]):
        features = [names for chain in chains for names in chain.features]
        self.names = sorted({name for names in features for name in names})
        feature_index = {name: column for column, name in enumerate(self.names)}
        self.columns = np.array(
            [feature_index[name] for names in features for name in names]
        )
        self.rows = np.repeat(np.arange(len(features)), list(map(len, features)))
        self.tied = np.concatenate([chain.tied for chain in chains]).astype(int)
        self.labels = np.concatenate([chain.labels for chain in chains]).astype(int)

        lengths = np.array([len(chain.labels) for chain in chains])
        offsets = arrays.lengths_to_offsets(lengths)
        timesteps = arrays.concat_ranges(0, lengths)
        self.steps = [
            np.flatnonzero(timesteps == timestep)
            for timestep in range(1, lengths.max())
        ]
        self.later = np.flatnonzero(timesteps)
        self.lasts = offsets[1:] - 1
        self.chain_of = arrays.parent_indices(offsets)

    def __call__(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = np.zeros((len(self.labels), 2))
        emissions[:, 1] = np.bincount(self.rows, params[self.columns], len(self.labels))
        edge_scores = params[-8:].reshape(2, 2, 2)[self.tied] + emissions[:, None, :]

        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for idx in self.steps:
            forward[idx] = np.logaddexp.reduce(
                forward[idx - 1][:, :, None] + edge_scores[idx], axis=1
            )
        for idx in reversed(self.steps):
            backward[idx - 1] = np.logaddexp.reduce(
                edge_scores[idx] + backward[idx][:, None, :], axis=2
            )
        log_normalisers = np.logaddexp.reduce(forward[self.lasts], axis=1)
        backward -= log_normalisers[self.chain_of, None]

        idx = self.later
        transition_grad = np.zeros((2, 2, 2))
        observed = (self.tied[idx], self.labels[idx - 1], self.labels[idx])
        np.add.at(
            transition_grad,
            self.tied[idx],
            np.exp(
                forward[idx - 1][:, :, None]
                + edge_scores[idx]
                + backward[idx][:, None, :]
            ),
        )
        np.add.at(transition_grad, observed, -1)
        residuals = np.exp(forward[:, 1] + backward[:, 1]) - self.labels
        loss = (
            log_normalisers.sum()
            - emissions[:, 1] @ self.labels
            - params[-8:].reshape(2, 2, 2)[observed].sum()
        )
        return loss, np.append(
            np.bincount(self.columns, residuals[self.rows]), transition_grad
        )
