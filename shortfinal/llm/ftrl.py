"""Sparse multinomial logistic regression with probability calibration.

Training uses follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013). The L1 term leaves most weights at exactly zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.05, 20, 121)


class Example(NamedTuple):
    """A sparse training example: distinct feature indices, their values and a class label."""

    features: np.ndarray
    values: np.ndarray
    label: int


@dataclass(frozen=True)
class FtrlParams:
    """FTRL hyperparameters. Each weight's learning rate is ``alpha / (beta + L2 norm of past gradients)``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.05
    epochs: int = 1


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_weights(
    examples: Sequence[Example], n_classes: int, params: FtrlParams = FtrlParams()
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the sorted indices and class weights of features with a nonzero weight."""
    feature_ids = np.unique(np.concatenate([example.features for example in examples]))
    z, grad_sq_sum = np.zeros((2, len(feature_ids), n_classes))

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -params.l1, params.l1) - z
        return soft_thresholded / ((params.beta + grad_norm) / params.alpha + params.l2)

    rng = np.random.default_rng(0)
    for _ in range(params.epochs):
        for example_idx in rng.permutation(len(examples)):
            features, values, label = examples[example_idx]
            rows = np.searchsorted(feature_ids, features)
            active_z = z.take(rows, axis=0)
            active_sq_sum = grad_sq_sum.take(rows, axis=0)
            grad_norm = np.sqrt(active_sq_sum)
            weights = compute_weights(active_z, grad_norm)
            error = softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            active_sq_sum += gradient**2
            sigma = (np.sqrt(active_sq_sum) - grad_norm) / params.alpha
            z[rows], grad_sq_sum[rows] = (
                active_z + gradient - sigma * weights,
                active_sq_sum,
            )
    weights = compute_weights(z, np.sqrt(grad_sq_sum))
    is_nonzero = weights.any(axis=1)
    return feature_ids[is_nonzero], weights[is_nonzero]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples.

    Labels are smoothed with one pseudo-count to prevent overconfidence on a small, perfectly
    classified sample. With no examples, the temperature is 1.0 (no scaling).
    """
    n_examples, n_classes = logits.shape
    if not n_examples:
        return 1.0
    targets = (n_examples * np.eye(n_classes)[labels] + 1 / n_classes) / (
        n_examples + 1
    )
    losses = [
        -(targets * np.log(softmax(logits / t) + 1e-300)).sum() for t in TEMPERATURES
    ]
    return float(TEMPERATURES[np.argmin(losses)])
