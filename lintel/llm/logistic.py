"""Logistic regression for fitting the classifiers on bounded, in-memory samples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

ADAGRAD_STEPS = 200
NEWTON_STEPS = 30


@dataclass(frozen=True)
class SparseModel:
    """A linear model over named binary features, with per-class weights and biases."""

    weights: dict[str, list[float]]
    bias: list[float]

    def logits(self, examples: Sequence[Sequence[str]]) -> np.ndarray:
        active_weights = (
            [self.weights[name] for name in features if name in self.weights]
            for features in examples
        )
        return np.array(
            [np.sum([self.bias, *weights], axis=0) for weights in active_weights]
        )

    def scaled(self, factor: float) -> SparseModel:
        weights = {
            name: [factor * weight for weight in row]
            for name, row in self.weights.items()
        }
        return SparseModel(weights, [factor * bias for bias in self.bias])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_sparse(
    examples: Sequence[Sequence[str]], targets: np.ndarray, penalty: float
) -> SparseModel:
    """Fit a softmax regression on lists of feature names; ``targets`` holds each example's per-class weights."""
    feature_names = sorted({name for example in examples for name in example})
    feature_index = {name: column for column, name in enumerate(feature_names)}
    bias_column = len(feature_names)
    active_columns = [
        [bias_column, *map(feature_index.get, example)] for example in examples
    ]
    rows = np.repeat(
        np.arange(len(active_columns)), [len(columns) for columns in active_columns]
    )
    columns = np.array(
        [column for columns in active_columns for column in columns], dtype=np.intp
    )

    def scatter_add(
        values: np.ndarray,
        source_indices: np.ndarray,
        target_indices: np.ndarray,
        size: int,
    ) -> np.ndarray:
        return np.stack(
            [
                np.bincount(target_indices, class_values[source_indices], size)
                for class_values in values.T
            ],
            axis=1,
        )

    weights, squared_gradient_sum = np.zeros(
        (2, len(feature_names) + 1, targets.shape[1])
    )
    for _ in range(ADAGRAD_STEPS):
        errors = (
            softmax(scatter_add(weights, columns, rows, len(active_columns)))
            * targets.sum(axis=1, keepdims=True)
            - targets
        )
        gradient = scatter_add(errors, rows, columns, len(weights)) + penalty * weights
        squared_gradient_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_gradient_sum + 1)
    return SparseModel(
        dict(zip(feature_names, weights[:-1].tolist(), strict=True)),
        weights[-1].tolist(),
    )


def fit_sigmoid(
    scores: np.ndarray, labels: np.ndarray, penalty: float = 0.1
) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to the log odds of the labels (Platt scaling)."""
    design_matrix = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T @ (
            design_matrix * (probabilities * (1 - probabilities))[:, None]
        ) + penalty * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design_matrix.T @ (probabilities - labels) + penalty * coefficients
        )
    return float(coefficients[0]), float(coefficients[1])
