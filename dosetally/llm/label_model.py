"""A generative label model for weak supervision, in which noisy labelling functions (LFs) vote on a latent label.

Given the label, the LFs form a Chow-Liu tree in which each depends on one other (Chow and Liu, 1968). The tree
links the LFs with the highest conditional mutual information, so redundant LFs are not double-counted.
Expectation-maximisation jointly estimates the tree, the vote probabilities and the class prior.
"""

from dataclasses import dataclass

import numpy as np

from dosetally.llm.fitting import sigmoid

_SMOOTHING = 0.25


@dataclass(frozen=True)
class LabelModel:
    """A label model where ``joint[y, i, j, a, b]`` is P(LF ``i`` votes ``a``, LF ``j`` votes ``b`` | label ``y``).

    LF ``j`` depends on ``parents[j]``; a root is its own parent. ``prior`` is the positive class prior.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each row of 0/1 votes."""
        log_negative, log_positive = self._log_likelihoods(votes)
        return sigmoid(log_positive - log_negative)

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability that the label is positive when it votes 1."""
        vote_probs = self._marginals()[:, :, 1] * [[1 - self.prior], [self.prior]]
        return vote_probs[1] / vote_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the conditional mutual information of each pair of LFs given the label, in nats."""
        marginals = self._marginals()
        pmi = np.log(
            self.joint
            / (marginals[:, :, None, :, None] * marginals[:, None, :, None, :])
        )
        return np.einsum("y,yijab->ij", [1 - self.prior, self.prior], self.joint * pmi)

    def _marginals(self) -> np.ndarray:
        return np.einsum("yiiab->yia", self.joint)

    def _log_likelihoods(self, votes: np.ndarray) -> np.ndarray:
        votes = votes.astype(int)
        lf_ids = np.arange(len(self.parents))
        marginals = self._marginals()
        parent_votes = votes[:, self.parents]
        cond_probs = (
            self.joint[:, self.parents, lf_ids, parent_votes, votes]
            / marginals[:, self.parents, parent_votes]
        )
        probs = np.where(
            self.parents == lf_ids, marginals[:, lf_ids, votes], cond_probs
        )
        return np.log(probs).sum(axis=2) + np.log([[1 - self.prior], [self.prior]])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to distinct rows of ``votes`` that occur ``counts`` times.

    ``labels`` holds each row's label, or NaN if unlabelled. Labels are optional, but they anchor the positive
    class. Unlabelled rows start with a soft label that increases with their number of positive votes.
    """
    unlabelled = np.isnan(labels)
    posterior = np.where(unlabelled, sigmoid(2.0 * votes.sum(axis=1) - 4), labels)
    best_model = None
    best_score = -np.inf
    while True:
        model = _m_step(votes, counts, posterior)
        log_probs = model._log_likelihoods(votes)
        score = counts @ np.where(
            unlabelled,
            np.logaddexp(*log_probs),
            np.where(labels == 1, *log_probs[::-1]),
        )
        score -= _bic_penalty(counts) * np.sum(
            model.parents != np.arange(votes.shape[1])
        )
        if score - best_score <= 1e-8 * counts.sum():
            return best_model
        posterior = np.where(unlabelled, model.posterior(votes), labels)
        best_model = model
        best_score = score


def _m_step(votes: np.ndarray, counts: np.ndarray, posterior: np.ndarray) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([votes == 0, votes != 0], axis=2)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    pair_counts = np.array(
        [
            (one_hot.T * counts * class_prob) @ one_hot
            for class_prob in (1 - posterior, posterior)
        ]
    )
    pair_counts = (
        pair_counts.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)
        + _SMOOTHING
    )
    prior = (counts @ posterior + 1) / (counts.sum() + 2)
    independent_model = LabelModel(
        prior,
        pair_counts / pair_counts.sum(axis=(3, 4), keepdims=True),
        np.arange(num_lfs),
    )
    gains = independent_model.correlations() - _bic_penalty(counts) / (counts.sum() + 2)
    return LabelModel(prior, independent_model.joint, _maximum_spanning_forest(gains))


def _bic_penalty(counts: np.ndarray) -> float:
    """Return the Bayesian information criterion log-likelihood penalty for one dependency (two parameters)."""
    return np.log(counts.sum() + 2)


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of positive edges, using Prim's algorithm."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.argmax(np.where(unvisited, best_gains, -1))
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
