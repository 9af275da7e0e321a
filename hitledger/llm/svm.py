"""One-versus-one linear support vector machines, trained by dual coordinate descent (Hsieh et al., 2008)."""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_COST = 4.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05


def _fit_binary_svm(
    features: np.ndarray, row_indices: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised hinge loss on the selected rows, which must have unit norm."""
    rng = np.random.default_rng(0)
    weights = np.zeros(features.shape[1], np.float32)
    duals = np.zeros(len(row_indices))
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for index in rng.permutation(len(row_indices)).tolist():
            row = features[row_indices[index]]
            sign = signs[index]
            step = (
                min(max(duals[index] + 1 - sign * (row @ weights), 0), _COST)
                - duals[index]
            )
            if step:
                duals[index] += step
                weights += np.float32(step * sign) * row
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights


@dataclass(frozen=True)
class PairwiseSvms:
    """One binary SVM per pair of `classes`, in `itertools.combinations` order."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, row_indices: np.ndarray, labels: np.ndarray
    ) -> "PairwiseSvms":
        """Train on the unit-norm feature rows at `row_indices`, given one label per selected row."""
        classes = np.unique(labels)
        weights = []
        for positive, negative in combinations(classes, 2):
            in_pair = (labels == positive) | (labels == negative)
            weights.append(
                _fit_binary_svm(
                    features,
                    row_indices[in_pair],
                    np.where(labels[in_pair] == positive, 1.0, -1.0),
                )
            )
        return cls(
            classes, np.array(weights, np.float32).reshape(-1, features.shape[1])
        )

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its minimum margin for each row.

        Ties are broken by the larger margin, then by class order. With a single class, the margin is infinite.
        """
        margins = np.full((len(features), len(self.classes), len(self.classes)), np.inf)
        positive, negative = np.triu_indices(len(self.classes), 1)
        margins[:, positive, negative] = np.einsum("rf,pf->rp", features, self.weights)
        margins[:, negative, positive] = -margins[:, positive, negative]
        votes = (margins > 0).sum(axis=2)
        min_margins = margins.min(axis=2)
        candidate_margins = np.where(
            votes == votes.max(axis=1, keepdims=True), min_margins, -np.inf
        )
        return self.classes[candidate_margins.argmax(axis=1)], candidate_margins.max(
            axis=1
        )
