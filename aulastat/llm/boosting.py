"""Gradient-boosted decision trees that Spark evaluates as a native column expression.

The trees are oblivious: all nodes at a level share the same split, so the split outcomes form the
bits of the leaf index.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from aulastat.llm.arrays import sigmoid

DEPTH = 5


@dataclass(frozen=True)
class Tree:
    """An oblivious tree. Leaf index bit d is set if feature `features[d]` exceeds `cuts[d]`."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of the feature matrix."""
        return self.leaves[
            (samples[:, self.features] > self.cuts) @ (1 << np.arange(DEPTH))
        ]

    def literal(self) -> str:
        """Serialize the tree as a SQL struct literal."""
        arrays = (
            f"array({', '.join(map(repr, field.tolist()))})"
            for field in vars(self).values()
        )
        return f"struct({', '.join(arrays)})"


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, num_trees: int, learning_rate: float = 0.3
) -> list[Tree]:
    """Fit `num_trees` boosted trees on logistic loss, with second-order gains and leaf values."""
    splits = [
        (feature, cut)
        for feature, values in enumerate(samples.T)
        for cut in np.unique(values)
    ]
    features, cuts = map(np.array, zip(*splits))
    split_masks = (samples[:, features] > cuts).astype(np.float32)
    trees, margins = [], np.zeros(len(samples))
    for _ in range(num_trees):
        probs = sigmoid(margins)
        grad_stats = np.float32([labels - probs, probs * (1 - probs)])
        leaf_indices, best_splits = np.zeros(len(samples), int), []
        for level in range(DEPTH):
            leaf_stats = grad_stats[:, None] * (
                leaf_indices == np.arange(1 << level)[:, None]
            )
            right_stats = leaf_stats @ split_masks
            left_stats = leaf_stats.sum(axis=2, keepdims=True) - right_stats
            gain = sum(
                neg_grad**2 / (hess + 1) for neg_grad, hess in (right_stats, left_stats)
            )
            best_splits.append(gain.sum(axis=0).argmax())
            leaf_indices += split_masks[:, best_splits[-1]].astype(int) << level
        neg_grad, hess = (
            np.bincount(leaf_indices, stat, 1 << DEPTH) for stat in grad_stats
        )
        leaf_values = np.round(learning_rate * neg_grad / (hess + 1), 4)
        trees.append(Tree(features[best_splits], cuts[best_splits], leaf_values))
        margins += leaf_values[leaf_indices]
    return trees


def boosted_margin(trees: list[Tree], features: Column) -> Column:
    """Sum the tree predictions for a `features` array column, which is read once per split."""

    def add_prediction(acc: Column, tree: Column) -> Column:
        split_bits = (
            features[tree.features[level]] > tree.cuts[level] for level in range(DEPTH)
        )
        leaf_index = sum(
            bit.cast("int") * 2**level for level, bit in enumerate(split_bits)
        )
        return acc + tree.leaves[leaf_index]

    schema = "array<struct<features array<int>, cuts array<int>, leaves array<double>>>"
    ensemble = F.expr(f"array({', '.join(tree.literal() for tree in trees)})").cast(
        schema
    )
    return F.aggregate(ensemble, F.lit(0.0), add_prediction)
