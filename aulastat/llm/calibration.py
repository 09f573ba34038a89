"""Probability calibration for raw classifier scores."""

import numpy as np

from aulastat.llm.arrays import sigmoid


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit Platt scaling with Newton's method and return the weights and intercept.

    Labels are smoothed according to class size, so the fit stays finite when the classes are
    separable. Features that would get a negative weight are excluded, so a higher score never
    lowers the probability. If either class is missing, the model predicts a probability of 0.5.
    """
    num_pos = labels.sum()
    if num_pos in (0, len(labels)):
        return np.zeros(features.shape[1]), 0.0
    targets = np.where(
        labels, (num_pos + 1) / (num_pos + 2), 1 / (len(labels) - num_pos + 2)
    )
    design_matrix = np.column_stack([features, np.ones(len(labels))])
    l2_penalty = np.diag([0.1] * features.shape[1] + [1e-3])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(60):
        probs = sigmoid(design_matrix @ weights)
        hessian = (design_matrix.T * (probs * (1 - probs))) @ design_matrix + l2_penalty
        step = np.linalg.solve(
            hessian, design_matrix.T @ (targets - probs) - l2_penalty @ weights
        )
        weights += step / max(1.0, np.abs(step).max())
    if (weights[:-1] < 0).any():
        return fit_logistic(features * (weights[:-1] > 0), labels)
    return weights[:-1], float(weights[-1])
