"""Generative label model: what many noisy voters together say about a document."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


#: Chance that a given label is 1 where the document isn't toxic and where it is.  Fixed, because voters that
#: know one language only would otherwise outvote the labels of the others.
GOLD = (0.005, 0.97)


@dataclass
class LabelModel:
    """Share of positive documents, and how often each voter speaks up in positive and in other documents.

    A voter that doesn't speak up abstains (it may know another language), so only the silence of all counts.

    ``weight`` is below 1 for voters that tend to speak together within a class: correlated voters would
    otherwise count as independent evidence.
    """

    prior: float
    positive: np.ndarray
    negative: np.ndarray
    weight: np.ndarray
    silence: np.ndarray  # chance that no voter speaks up, given the class 0 and 1

    def posterior(self, votes: np.ndarray, gold: np.ndarray) -> np.ndarray:
        """Chance that rows of 0/1 ``votes`` are positive; ``gold`` is a given label, or -1."""
        odds = np.log(self.prior / (1 - self.prior)) + votes @ (np.log(self.positive / self.negative) * self.weight)
        silent = ~votes.any(1)
        for fact, share in ((silent, self.silence), (~silent, 1 - self.silence), (gold == 1, np.array(GOLD)), (gold == 0, 1 - np.array(GOLD))):
            odds = odds + np.where(fact, np.log(share[1] / share[0]), 0.0)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(votes: np.ndarray, gold: np.ndarray, counts: np.ndarray, rounds: int = 50) -> LabelModel:
    """Expectation maximisation over distinct vote patterns and how many documents have each."""
    votes, n = votes.astype(float), counts.astype(float)
    chance = np.where(gold == 1, 0.95, np.where(gold == 0, 0.05, np.where(votes.any(1), 0.9, 0.1)))
    for _ in range(rounds):
        yes, no = n * chance, n * (1 - chance)
        model = LabelModel(
            float(np.clip(yes.sum() / max(n.sum(), 1), 0.001, 0.999)), (yes @ votes + 0.5) / (yes.sum() + 1), (no @ votes + 0.05) / (no.sum() + 1),
            _independence(votes, yes, no), np.array([(w[~votes.any(1)].sum() + 1) / (w.sum() + 2) for w in (no, yes)]))
        model.positive = np.maximum(model.positive, model.negative)  # a voter never speaks against
        new = model.posterior(votes > 0, gold)
        if np.abs(new - chance).max(initial=0) < 1e-6:
            break
        chance = new
    return model


def _independence(votes: np.ndarray, *classes: np.ndarray) -> np.ndarray:
    """Each voter's weight: one over one plus its positive correlations with the others within the classes."""
    excess = np.zeros((votes.shape[1],) * 2)
    total = sum(c.sum() for c in classes) or 1.0
    for n in classes:
        size = n.sum() + 1e-9
        mean = n @ votes / size
        cover = (votes * n[:, None]).T @ votes / size - np.outer(mean, mean)
        spread = np.sqrt(np.maximum(np.diag(cover), 1e-9))
        excess += size / total * np.maximum(cover / np.outer(spread, spread), 0)
    np.fill_diagonal(excess, 0)
    return 1 / (1 + excess.sum(1))


def fit_linear(features: list[np.ndarray], size: int, target: np.ndarray, penalty: float = 0.1, rounds: int = 40) -> np.ndarray:
    """Weights and intercept (last) of a ridge logistic regression with soft targets, by Newton steps.

    ``features`` lists, for each row, the positions that are 1.
    """
    table = np.zeros((len(features), size + 1), np.float32)
    table[:, -1] = 1
    for row, positions in zip(table, features):
        row[positions] = 1
    weights, ridge = np.zeros(size + 1), np.append(np.full(size, penalty), 1e-6)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (chance - target) + ridge * weights
        curve = (table * (chance * (1 - chance))[:, None]).T @ table + np.diag(ridge + 1e-6)
        step = np.linalg.solve(curve.astype(float), slope)
        weights = weights - step * min(1.0, 4 / np.abs(step).max(initial=1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights
