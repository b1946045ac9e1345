"""A generative model of weak voters: how likely is a label, given who votes for it?

Every voter fires or abstains on a document, and to abstain says nothing: a
lexicon of one language is silent on all others.  The model estimates how often
each voter fires on documents with and without the hidden label, and which
voters depend on each other even where the label is known: such pairs are
joined in a tree, and a voter's rates then also depend on its neighbour's vote.
So voters that repeat each other don't count twice.  Reviewed labels take part
as one more voter that is silent on most documents and may err.

Documents with equal votes are interchangeable, so the model is fitted on the
number of documents per vote pattern, a table of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

UNREVIEWED = -1

# So many documents must show a dependence before it counts for half.
DOUBT = 50


@dataclass(frozen=True)
class LabelModel:
    """Rates of every voter by label and its neighbour's vote, the neighbours, the share of the label, and the reviewers' error."""

    rates: np.ndarray
    neighbours: np.ndarray
    share: float
    error: float

    def posterior(self, votes: np.ndarray, reviewed: np.ndarray) -> np.ndarray:
        """The probability of the label per row of ``votes``; ``reviewed`` is 1, 0 or UNREVIEWED."""
        voter = np.arange(votes.shape[1])
        near = np.where(self.neighbours < 0, 0, votes[:, self.neighbours])
        log_odds = np.full(len(votes), np.log(self.share) - np.log1p(-self.share))
        for label, sign in ((1, 1), (0, -1)):
            rate = self.rates[label, voter, near]
            log_odds += sign * np.where(votes == 1, np.log(rate), 0).sum(axis=1)
        log_odds += np.select([reviewed == 1, reviewed == 0], [1, -1], 0) * (np.log1p(-self.error) - np.log(self.error))
        return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _joint(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Numbers [i, j, a, b] of the documents on which voter i votes a and voter j votes b, slightly smoothed."""
    sides = np.stack([1 - votes, votes]).astype(float)
    return np.einsum("n,ani,bnj->ijab", weights, sides, sides, optimize=True) + 0.25


def _tree(dependence: np.ndarray) -> np.ndarray:
    """Each voter's neighbour in the tree that joins the most dependent pairs; -1 for the first voter."""
    n = len(dependence)
    neighbours, strength = np.full(n, -1), dependence[0].copy()
    nearest, outside = np.zeros(n, int), np.arange(n) > 0
    while outside.any():
        new = int(np.where(outside, strength, -np.inf).argmax())
        neighbours[new], outside[new] = nearest[new], False
        closer = outside & (dependence[new] > strength)
        strength[closer], nearest[closer] = dependence[new][closer], new
    return neighbours


def fit(votes: np.ndarray, reviewed: np.ndarray, counts: np.ndarray, start: np.ndarray, rounds: int = 50) -> LabelModel:
    """The model of ``counts`` documents per row of ``votes``, by expectation maximisation from the beliefs ``start``.

    The share of the label is that of ``start`` and the reviews: documents on
    which all voters abstain tell nothing about it.
    """
    belief = np.where(reviewed == UNREVIEWED, start, np.clip(reviewed, 0.02, 0.98))
    share = float(np.clip((counts * belief).sum() / max(counts.sum(), 1), 1e-4, 1 - 1e-4))
    voter = np.arange(votes.shape[1])
    for _ in range(rounds):
        weights = (counts * (1 - belief), counts * belief)
        counted = [_joint(votes, w) for w in weights]
        joint = [c / c.sum(axis=(2, 3), keepdims=True) for c in counted]
        alone = [np.einsum("iiaa->ia", j) / np.einsum("iiaa->i", j)[:, None] for j in joint]
        apart = [s[:, None, :, None] * s[None, :, None, :] for s in alone]
        dependence = sum(p * (j * np.log(j / a)).sum(axis=(2, 3)) for p, j, a in zip((1 - share, share), joint, apart))
        neighbours = _tree(dependence)
        pairs = np.stack([c[neighbours, voter] for c in counted])  # [label, voter, neighbour's vote, own vote]
        usual = np.stack(alone)[..., 1:]
        rates = (pairs[..., 1] + DOUBT * usual) / (pairs.sum(axis=-1) + DOUBT)
        rates[:, neighbours < 0] = usual[:, neighbours < 0]
        wrong = (weights[0] * (reviewed == 1) + weights[1] * (reviewed == 0)).sum()
        error = float(np.clip((wrong + 1) / (counts[reviewed != UNREVIEWED].sum() + 20), 1e-3, 0.4))
        model = LabelModel(np.clip(rates, 1e-5, 1 - 1e-5), neighbours, share, error)
        belief = model.posterior(votes, reviewed)
    return model
