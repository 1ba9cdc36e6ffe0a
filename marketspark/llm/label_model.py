"""A generative label model that combines noisy, correlated votes into probabilistic labels.

Each voter (labelling function) fires with its own probability given a text's true class. It may
also depend on one other voter, so that correlated votes are not double-counted. Candidate
dependencies come from the maximum spanning forest of conditional mutual information (Chow and Liu,
1968), and each is kept only if its likelihood gain exceeds its complexity penalty. Parameters are
fitted by expectation-maximisation (EM). Labelled texts constrain the fit but are optional.
"""

from dataclasses import dataclass

import numpy as np

from marketspark.llm.optimisation import sigmoid

MAX_EM_STEPS = 200
_TOLERANCE = 1e-4
_PSEUDO_COUNT = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A label model fitted to a set of voters.

    Attributes:
        prior: the prior probability of class 1.
        precisions: for each voter, the probability of class 1 given that it fires.
        parents: for each voter, the index of the voter it depends on, or its own index if none.
        firing: the probability that a voter fires, indexed by class, voter and parent vote.
    """

    prior: float
    precisions: np.ndarray
    parents: np.ndarray
    firing: np.ndarray

    def log_joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of class and boolean `votes`, shaped (classes, rows)."""
        firing_probs = self.firing[
            :, np.arange(votes.shape[1]), votes[:, self.parents].astype(int)
        ]
        log_likelihoods = np.log(np.where(votes, firing_probs, 1 - firing_probs)).sum(
            axis=2
        )
        return log_likelihoods + np.log([[1 - self.prior], [self.prior]])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of boolean `votes`."""
        log_joint_neg, log_joint_pos = self.log_joint(votes)
        return sigmoid(log_joint_pos - log_joint_neg)


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_posterior: np.ndarray,
) -> LabelModel:
    """Fit the model to the vote patterns in `votes`, each observed `counts` times.

    `labels` holds each pattern's known class, or NaN if unlabelled. `initial_posterior` is its
    starting probability of class 1, which also breaks the symmetry between the two classes.

    Known labels also inform unlabelled texts with the same vote pattern. Otherwise the unlabelled
    majority could pull the classes towards another latent factor in the votes, such as language.
    """
    _, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    neg_counts, pos_counts = (
        np.bincount(pattern_ids, counts * (labels == c))[pattern_ids] for c in (0, 1)
    )
    voters = np.arange(votes.shape[1])
    # Bayesian information criterion (BIC) penalty for the two parameters a dependency adds.
    bic_penalty = np.log(counts.sum() + 2)

    def compute_expected_counts(posterior: np.ndarray) -> np.ndarray:
        posterior = (pos_counts + posterior) / (neg_counts + pos_counts + 1)
        posterior = np.where(np.isnan(labels), posterior, labels)
        return counts * np.stack([1 - posterior, posterior])

    def run_em(parents: np.ndarray) -> LabelModel:
        posterior = initial_posterior
        for _ in range(MAX_EM_STEPS):
            model = _fit_max_likelihood(
                votes, compute_expected_counts(posterior), parents
            )
            prev_posterior = posterior
            posterior = model.posterior(votes)
            if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
                break
        return model

    def score_model(model: LabelModel) -> tuple[int, float]:
        # Without labels, identifiability requires three independent groups of voters. With fewer, a
        # latent class cannot be distinguished from correlation.
        n_groups = (votes.any(axis=0) & (model.parents == voters)).sum()
        contradicts_label = labels == np.array([[1], [0]])
        log_likelihoods = np.logaddexp(
            *np.where(contradicts_label, -np.inf, model.log_joint(votes))
        )
        penalised_score = (
            counts @ log_likelihoods - bic_penalty * (model.parents != voters).sum()
        )
        return (
            3 if contradicts_label.any(axis=1).all() else min(n_groups, 3)
        ), penalised_score

    best_model = run_em(
        _build_dependency_forest(
            votes, compute_expected_counts(initial_posterior), bic_penalty
        )
    )
    for voter in np.flatnonzero(best_model.parents != voters):
        best_model = max(
            run_em(np.where(voters == voter, voter, best_model.parents)),
            best_model,
            key=score_model,
        )
    return best_model


def _fit_max_likelihood(
    votes: np.ndarray, class_counts: np.ndarray, parents: np.ndarray
) -> LabelModel:
    """Estimate the model parameters from each pattern's expected `class_counts` (the M-step)."""
    totals = class_counts.sum(axis=1, keepdims=True)
    fire_counts = class_counts @ votes
    marginal_rates = (fire_counts.sum(axis=0) + 0.5) / (totals.sum() + 1)
    class_rates = (fire_counts + _PSEUDO_COUNT * marginal_rates) / (
        totals + _PSEUDO_COUNT
    )

    def estimate_firing_probs(parent_fires: bool) -> np.ndarray:
        mask = (votes[:, parents] == parent_fires) | (
            parents == np.arange(len(parents))
        )
        return (class_counts @ (votes & mask) + _PSEUDO_COUNT * class_rates) / (
            class_counts @ mask + _PSEUDO_COUNT
        )

    prior = float((totals[1, 0] + 0.5) / (totals.sum() + 1))
    precisions = (fire_counts[1] + prior) / (fire_counts.sum(axis=0) + 1)
    return LabelModel(
        prior,
        precisions,
        parents,
        np.dstack([estimate_firing_probs(False), estimate_firing_probs(True)]),
    )


def _build_dependency_forest(
    votes: np.ndarray, class_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest of edges with gain above `penalty`."""
    n_voters = votes.shape[1]
    eps = np.finfo(float).eps
    one_hot = np.dstack([~votes, votes]).reshape(len(votes), 2 * n_voters).astype(float)
    # Co-occurrence counts indexed by (class, voter i, vote of i, voter j, vote of j).
    joint = np.stack(
        [one_hot.T * weights @ one_hot for weights in class_counts]
    ).reshape(2, n_voters, 2, n_voters, 2)
    row_sums = joint.sum(axis=4, keepdims=True)
    col_sums = joint.sum(axis=2, keepdims=True)
    independent = row_sums * col_sums / (row_sums.sum(axis=2, keepdims=True) + eps)
    gain = (joint * np.log((joint + eps) / (independent + eps))).sum(
        axis=(0, 2, 4)
    ) - penalty

    parents = np.arange(n_voters)
    best_gain = np.zeros(n_voters)
    is_unvisited = np.ones(n_voters, bool)
    while is_unvisited.any():
        voter = np.where(is_unvisited, best_gain, -1).argmax()
        is_unvisited[voter] = False
        is_improved = is_unvisited & (gain[voter] > best_gain)
        parents[is_improved], best_gain[is_improved] = voter, gain[voter, is_improved]
    return parents
