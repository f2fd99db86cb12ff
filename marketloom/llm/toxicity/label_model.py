"""A generative label model that estimates the accuracies of labeling functions (LFs) and the dependencies among them.

Given the latent class, each LF depends on at most one other, so the dependencies form a forest (Chow and Liu, 1968).
Expectation-maximisation jointly estimates the forest and the vote probabilities.
"""

from dataclasses import dataclass

import numpy as np

from marketloom.llm.arrays import sigmoid

EM_ITERATIONS = 100
# A dependency must gain this much log-likelihood and explain this fraction of the entropy of one of its LFs.
LEAST_GAIN, LEAST_SHARE = 5.0, 0.1
# Prior firing rates of an LF on texts outside and inside its target class, and the prior's pseudo-count.
PRIOR_RATES, PRIOR_TEXTS = (0.005, 0.3), 2.0
TOXIC_CLASS_PRIOR = 0.05


@dataclass(frozen=True)
class LabelModel:
    """``rates[c, v, p]`` is the probability that LF v fires on class c, given that its parent fired (p = 1) or not.

    An LF with no parent has -1 in ``parents``. ``accuracies`` holds the probability that each LF's vote is correct, and
    ``correlations`` holds the within-class correlations between LFs.
    """

    toxic_share: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        fired: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        predicts_toxic: np.ndarray,
    ) -> "LabelModel":
        """Fit the model to distinct vote patterns, each seen on ``counts`` texts with label 0, 1 or NaN (unlabeled).

        Labels are optional. If both classes are present, the total weight of unlabeled texts is capped at that of the
        labeled texts, so the latent classes cannot drift toward another feature that the LFs share.
        """
        is_labeled = ~np.isnan(labels)
        if {0, 1} <= set(labels[is_labeled]) and counts[~is_labeled].sum() > counts[
            is_labeled
        ].sum():
            counts = np.where(
                is_labeled,
                counts,
                counts * counts[is_labeled].sum() / counts[~is_labeled].sum(),
            )
        model = cls._maximised(fired[:0], np.zeros((2, 0)), predicts_toxic)
        toxic_probs = np.where(
            is_labeled,
            labels,
            sigmoid(3 * (fired @ np.where(predicts_toxic, 1, -1)) - 3),
        )
        for _ in range(EM_ITERATIONS if len(fired) else 0):
            model = cls._maximised(
                fired, np.stack([1 - toxic_probs, toxic_probs]) * counts, predicts_toxic
            )
            prev_probs = toxic_probs
            toxic_probs = np.where(is_labeled, labels, model.posteriors(fired))
            if np.abs(toxic_probs - prev_probs).max() < 1e-6:
                break
        return model

    def posteriors(self, fired: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the toxic class for each vote pattern."""
        parent_fired = np.where(
            self.parents >= 0, fired[:, self.parents], False
        ).astype(int)
        rates = self.rates[:, np.arange(len(self.parents)), parent_fired]
        clean_loglik, toxic_loglik = np.log(np.where(fired, rates, 1 - rates)).sum(2)
        return sigmoid(
            toxic_loglik
            - clean_loglik
            + np.log(self.toxic_share / (1 - self.toxic_share))
        )

    @classmethod
    def _maximised(
        cls, fired: np.ndarray, weights: np.ndarray, predicts_toxic: np.ndarray
    ) -> "LabelModel":
        """Run the M-step, where ``weights[c]`` is the expected number of class c texts for each vote pattern."""
        class_counts = weights.sum(1, keepdims=True)
        votes = weights @ fired
        cooccurrences = np.stack(
            [(fired.T * class_weights) @ fired for class_weights in weights]
        )
        prior_rates = np.take(
            PRIOR_RATES, np.stack([~predicts_toxic, predicts_toxic]).astype(int)
        )
        marginals = (votes + PRIOR_TEXTS * prior_rates) / (class_counts + PRIOR_TEXTS)

        scatter = (
            cooccurrences
            - votes[:, :, None] * (votes / np.maximum(class_counts, 1e-9))[:, None, :]
        ).sum(0)
        deviations = np.sqrt(np.diag(scatter) + 1)
        correlations = scatter / np.outer(deviations, deviations)
        parents = _maximum_spanning_forest(
            _conditional_mutual_information(class_counts, votes, cooccurrences)
        )

        parent_votes = np.where(parents >= 0, votes[:, parents], 0)
        joint_votes = np.where(
            parents >= 0, cooccurrences[:, np.arange(len(parents)), parents], 0
        )
        cases = [
            (votes - joint_votes, class_counts - parent_votes),
            (joint_votes, parent_votes),
        ]
        rates = np.stack(
            [
                (hits + PRIOR_TEXTS * marginals) / (trials + PRIOR_TEXTS)
                for hits, trials in cases
            ],
            axis=2,
        )
        toxic_share = (class_counts[1, 0] + PRIOR_TEXTS * TOXIC_CLASS_PRIOR) / (
            class_counts.sum() + PRIOR_TEXTS
        )
        toxic_given_vote = (
            toxic_share
            * marginals[1]
            / (toxic_share * marginals[1] + (1 - toxic_share) * marginals[0])
        )
        accuracies = np.where(predicts_toxic, toxic_given_vote, 1 - toxic_given_vote)
        return cls(
            float(toxic_share),
            parents,
            rates.clip(1e-9, 1 - 1e-9),
            accuracies,
            correlations,
        )


def _conditional_mutual_information(
    class_counts: np.ndarray, votes: np.ndarray, cooccurrences: np.ndarray
) -> np.ndarray:
    """Return each LF pair's class-conditional mutual information, summed over texts, or 0 if below the threshold."""

    def xlogx(counts: np.ndarray) -> np.ndarray:
        return counts * np.log(np.maximum(counts, 1e-300))

    total = class_counts[:, :, None]
    left = votes[:, :, None]
    right = votes[:, None, :]
    cells = (
        cooccurrences,
        left - cooccurrences,
        right - cooccurrences,
        total - left - right + cooccurrences,
    )
    joint_entropy = (xlogx(total) - sum(map(xlogx, cells))).sum(0)
    entropy = np.diag(joint_entropy)
    gains = np.add.outer(entropy, entropy) - joint_entropy
    return gains * (
        gains
        >= np.maximum(LEAST_GAIN, LEAST_SHARE * np.minimum.outer(entropy, entropy))
    )


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return the parent array of a maximum spanning forest over positive-weight edges, using Prim's algorithm."""
    n_nodes = len(weights)
    parents = np.full(n_nodes, -1)
    best_weights = np.zeros(n_nodes)
    unvisited = np.ones(n_nodes, bool)
    for _ in range(n_nodes):
        node = np.where(unvisited, best_weights, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (weights[node] > best_weights)
        parents[improved], best_weights[improved] = node, weights[node, improved]
    return parents
