"""Brute-force reference implementations of the library's distributed computations."""

import numpy as np


def auc(scores, labels):
    """Return the ROC AUC: the fraction of correctly ranked (positive, negative) pairs, with ties counting as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def fit_penalised_logistic(design, labels, weights, penalties):
    """Minimise the L2-penalised weighted log loss by Newton's method; return the coefficients and the objective."""
    coefficients = np.zeros(design.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * (weights * p * (1 - p))) @ design + np.diag(penalties)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (weights * (p - labels)) + penalties * coefficients
        )

    def objective(beta):
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ beta))
            + penalties @ beta**2 / 2
        )

    return coefficients, objective


class BalancedLogistic:
    """The standardised, class-balanced logistic regression baseline, fitted on a pandas feature matrix."""

    def __init__(self, matrix, features):
        self.features = list(features)
        values = matrix[self.features].to_numpy(float)
        labels = matrix["is_dropout"].to_numpy()
        self.centers = values.mean(axis=0)
        self.scales = np.where(np.ptp(values, axis=0) > 0, values.std(axis=0), 1)
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        penalties = np.append(np.ones(len(self.features)), 0)
        self.coefficients, self.objective = fit_penalised_logistic(
            self._design(matrix), labels, weights, penalties
        )

    def _design(self, matrix):
        standardised = (
            matrix[self.features].to_numpy(float) - self.centers
        ) / self.scales
        return np.column_stack([standardised, np.ones(len(matrix))])

    def probabilities(self, matrix):
        return 1 / (1 + np.exp(-self._design(matrix) @ self.coefficients))
