"""A tree-structured conditional random field (CRF) with binary labels. Inference is exact and batched across trees."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

TRAINING_STEPS = 150
LEARNING_RATE = 0.3
# The variance of the Gaussian prior around the initial parameters.
PRIOR_VARIANCE = 0.1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Forest:
    """Per-node arrays: parent index (ignored for roots), depth, kind of edge to the parent, and features."""

    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray
    features: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, excluding the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"), np.cumsum(np.bincount(self.depths))
        )[1:-1]


@dataclass(frozen=True)
class TreeCRF:
    """Log-potentials: unary `features @ weights` for label 1, and pairwise `pairs[edge kind, parent label, label]`."""

    weights: np.ndarray
    pairs: np.ndarray

    def _messages(self, forest: Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run sum-product in log-odds. Return per node: subtree evidence, parent belief without it, and own belief."""
        inside = forest.features @ self.weights
        upward = np.zeros_like(inside)
        outside = np.zeros_like(inside)
        for nodes in reversed(forest.levels):
            pairwise = self.pairs[forest.edge_kinds[nodes]]
            given_parent = np.logaddexp(
                pairwise[:, :, 0], pairwise[:, :, 1] + inside[nodes, None]
            )
            upward[nodes] = given_parent[:, 1] - given_parent[:, 0]
            np.add.at(inside, forest.parents[nodes], upward[nodes])
        belief = inside.copy()
        for nodes in forest.levels:
            pairwise = self.pairs[forest.edge_kinds[nodes]]
            outside[nodes] = belief[forest.parents[nodes]] - upward[nodes]
            given_child = np.logaddexp(
                pairwise[:, 0, :], pairwise[:, 1, :] + outside[nodes, None]
            )
            belief[nodes] += given_child[:, 1] - given_child[:, 0]
        return inside, outside, belief

    def marginals(self, forest: Forest) -> np.ndarray:
        """Return the marginal probability that each node's label is 1."""
        return _sigmoid(self._messages(forest)[2])

    def gradient(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for `weights`, followed by `pairs`."""
        inside, outside, belief = self._messages(forest)
        children = np.flatnonzero(forest.depths > 0)
        edge_kinds = forest.edge_kinds[children]
        joint = self.pairs[edge_kinds]
        joint[:, 1, :] += outside[children, None]
        joint[:, :, 1] += inside[children, None]
        joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
        residuals = -joint / joint.sum(axis=(1, 2), keepdims=True)
        residuals[
            np.arange(len(children)), labels[forest.parents[children]], labels[children]
        ] += 1
        pairwise_gradients = [
            residuals[edge_kinds == kind].sum(axis=0) for kind in range(len(self.pairs))
        ]
        return np.append(
            (labels - _sigmoid(belief)) @ forest.features, pairwise_gradients
        )

    def trained(self, forest: Forest, labels: np.ndarray) -> Self:
        """Return the MAP model for binary labels, fitted with AdaGrad using this model as the prior mean."""
        prior_mean = np.append(self.weights, self.pairs)
        parameters = prior_mean
        squared_gradient_sum = np.ones_like(prior_mean)
        model = self
        for _ in range(TRAINING_STEPS):
            gradient = (
                model.gradient(forest, labels)
                - (parameters - prior_mean) / PRIOR_VARIANCE
            )
            squared_gradient_sum += gradient**2
            parameters = parameters + LEARNING_RATE * gradient / np.sqrt(
                squared_gradient_sum
            )
            weights, pairs = np.split(parameters, [len(self.weights)])
            model = type(self)(weights, pairs.reshape(self.pairs.shape))
        return model
