"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from dataclasses import dataclass

import numpy as np

_BINS = 64


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of full binary trees stored as arrays.

    Node n routes values above its threshold to child 2n + 2 and all others to child 2n + 1.
    """

    base: float
    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 3,
        learning_rate: float = 0.2,
        l2_reg: float = 2.0,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting on log loss, with histogram-based split finding."""
        bin_edges = np.array([_compute_bin_thresholds(column) for column in features.T])
        bins = np.column_stack(list(map(np.searchsorted, bin_edges, features.T)))
        n_internal = 2**depth - 1
        row_indices = np.arange(len(labels))
        model = cls(
            float(np.log((labels.sum() + 0.5) / ((~labels).sum() + 0.5))),
            np.zeros((n_trees, n_internal), np.int64),
            np.zeros((n_trees, n_internal)),
            np.zeros((n_trees, n_internal + 1)),
        )
        margins = np.full(len(labels), model.base)
        for tree in range(n_trees):
            probs = 0.5 + 0.5 * np.tanh(margins / 2)
            residuals, hessians = labels - probs, probs * (1 - probs)
            node = np.zeros(len(labels), np.int64)
            for width in 2 ** np.arange(depth):
                column, split_bin = _find_best_splits(
                    bins, node, width, residuals, hessians, l2_reg
                )
                model.columns[tree, width - 1 : 2 * width - 1] = column
                model.thresholds[tree, width - 1 : 2 * width - 1] = bin_edges[
                    column, split_bin
                ]
                node = 2 * node + (bins[row_indices, column[node]] > split_bin[node])
            residual_sum, hessian_sum = (
                np.bincount(node, x, n_internal + 1) for x in (residuals, hessians)
            )
            model.leaves[tree] = learning_rate * residual_sum / (hessian_sum + l2_reg)
            margins += model.leaves[tree, node]
        return model

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of the positive class for each row."""
        n_trees, n_internal = self.columns.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(features, self.columns[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return self.base + self.leaves[tree, node - n_internal].sum(axis=1)


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear mapping from margins to calibrated probabilities."""

    margins: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Isotonic":
        """Fit using pool adjacent violators (PAVA). With empty input, every margin maps to 0."""
        distinct, inverse, counts = np.unique(
            margins, return_inverse=True, return_counts=True
        )
        blocks: list[tuple[float, float, float, int]] = []
        for high, positives, count in zip(
            distinct, np.bincount(inverse, labels), counts
        ):
            low = high
            while blocks and blocks[-1][2] * count >= positives * blocks[-1][3]:
                low, _, prev_positives, prev_count = blocks.pop()
                positives = positives + prev_positives
                count = count + prev_count
            blocks.append((low, high, positives, count))
        table = np.array(blocks or [(0.0, 0.0, 0.0, 1)])
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return `_BINS` ascending thresholds between distinct values, always ending in infinity."""
    distinct = np.unique(column)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _BINS:
        midpoints = midpoints[np.linspace(0, len(midpoints) - 1, _BINS - 1).astype(int)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column and last left bin of the highest-gain split for each node in a level."""
    n_features = bins.shape[1]
    flat_indices = (
        (node[:, None] * n_features + np.arange(n_features)) * _BINS + bins
    ).ravel()
    cum_residual, cum_hessian = (
        np.bincount(
            flat_indices, np.repeat(values, n_features), n_nodes * n_features * _BINS
        )
        .reshape(n_nodes, n_features, _BINS)
        .cumsum(axis=2)
        for values in (residuals, hessians)
    )
    gain = cum_residual**2 / (cum_hessian + l2_reg)
    gain += (cum_residual[..., -1:] - cum_residual) ** 2 / (
        cum_hessian[..., -1:] - cum_hessian + l2_reg
    )
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)
