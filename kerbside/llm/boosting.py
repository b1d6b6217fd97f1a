"""Gradient-boosted decision trees with calibrated probabilities, small enough to serialize in a task closure.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the bits of the leaf
index. Inference takes only a few array operations and runs in the same pass over the texts as candidate generation.
"""

from dataclasses import dataclass

import numpy as np

from kerbside.llm.text_classifier import fit_logistic, sigmoid
from kerbside.session import register_pickle_by_value

register_pickle_by_value(__name__)

_NUM_BINS = 32
_L2_REGULARIZATION = 1.0


def _find_best_split(
    bins: np.ndarray,
    leaves: np.ndarray,
    depth: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple:
    """Return the feature and bin of the split that maximizes the second-order gain summed over all leaves."""
    shape = (2**depth, bins.shape[1], _NUM_BINS)
    histogram_indices = (
        (leaves[:, None] * shape[1] + np.arange(shape[1])) * _NUM_BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(histogram_indices, np.repeat(weights, shape[1]), np.prod(shape))
        .reshape(shape)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gains = cum_residual**2 / (cum_hessian + _L2_REGULARIZATION) + (
        cum_residual[..., -1:] - cum_residual
    ) ** 2 / (cum_hessian[..., -1:] - cum_hessian + _L2_REGULARIZATION)
    return np.unravel_index(gains.sum(axis=0).argmax(), shape[1:])


@dataclass(frozen=True)
class Forest:
    """Tree ensemble storing a split feature and threshold per tree level, and a log-odds contribution per leaf."""

    features: np.ndarray
    limits: np.ndarray
    values: np.ndarray

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 4,
        learning_rate: float = 0.4,
    ) -> "Forest":
        bin_edges = np.quantile(
            samples, np.arange(1, _NUM_BINS + 1) / _NUM_BINS, axis=0, method="lower"
        ).T
        for edges, column in zip(bin_edges, samples.T):
            if len(unique_values := np.unique(column)) <= _NUM_BINS:
                edges[:] = np.pad(
                    unique_values, (0, _NUM_BINS - len(unique_values)), "edge"
                )
        bins = np.column_stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        forest = cls(
            np.zeros((num_trees, depth), int),
            np.zeros((num_trees, depth)),
            np.zeros((num_trees, 2**depth)),
        )
        margins = np.zeros(len(samples))
        for tree in range(num_trees):
            probs, leaves = sigmoid(margins), np.zeros(len(samples), int)
            residuals, hessians = labels - probs, probs * (1 - probs)
            for level in range(depth):
                feature, split_bin = _find_best_split(
                    bins, leaves, level, residuals, hessians
                )
                forest.features[tree, level], forest.limits[tree, level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                leaves += (bins[:, feature] > split_bin) << level
            residual_sums, hessian_sums = (
                np.bincount(leaves, weights, 2**depth)
                for weights in (residuals, hessians)
            )
            forest.values[tree] = (
                learning_rate * residual_sums / (hessian_sums + _L2_REGULARIZATION)
            )
            margins += forest.values[tree, leaves]
        return forest

    def margins(self, samples: np.ndarray) -> np.ndarray:
        leaves = np.packbits(
            samples[:, self.features] > self.limits, axis=2, bitorder="little"
        )[..., 0]
        return self.values[np.arange(len(self.values)), leaves].sum(axis=1)


@dataclass(frozen=True)
class CalibratedForest:
    """A forest with Platt scaling to convert margins to probabilities, and a decision threshold."""

    forest: Forest
    scaling: np.ndarray
    threshold: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        holdout_mask: np.ndarray,
        precision: float,
    ) -> "CalibratedForest":
        """Train on the samples outside ``holdout_mask`` and calibrate on the holdout set.

        Selects the lowest threshold of at least 0.5 that reaches the target ``precision`` on the holdout set. If none
        does, the model never predicts the positive class.
        """
        forest = Forest.fit(samples[~holdout_mask], labels[~holdout_mask])
        margins, labels = forest.margins(samples[holdout_mask]), labels[holdout_mask]
        scaling = fit_logistic(
            np.column_stack([np.ones_like(margins), margins]), labels, ridge=1.0
        )
        probs = sigmoid(scaling[0] + scaling[1] * margins)
        thresholds = (
            t for t in np.unique([0.5, *probs[probs > 0.5]]) if (probs >= t).any()
        )
        return cls(
            forest,
            scaling,
            next(
                (t for t in thresholds if labels[probs >= t].mean() >= precision),
                np.inf,
            ),
        )

    def chances(self, samples: np.ndarray) -> np.ndarray:
        return sigmoid(self.scaling[0] + self.scaling[1] * self.forest.margins(samples))
