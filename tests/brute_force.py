"""Brute-force, single-machine reference implementations of computations SQL can't express."""

import numpy as np
import pandas as pd

from ebbwatch.domain import CATEGORICAL_COLUMNS

INTEGER_FEATURES = ["n_products", "n_renewals", "has_gas"]


class DenseTable:
    """Dense customer feature matrix with one-hot encoded categoricals, indexed by sorted id."""

    def __init__(self, features: pd.DataFrame):
        features = features.set_index("id").sort_index()
        self.known = features.churn.notna()
        self.churn = features.churn[self.known].astype(int)
        numeric = features.drop(columns=["churn", *CATEGORICAL_COLUMNS]).astype(float)
        indicators = {
            f"{name}_{level}": (features[name] == level).astype(float)
            for name in CATEGORICAL_COLUMNS
            for level in sorted(features[name][self.known].dropna().unique())[1:]
        }
        self.numeric = list(numeric)
        self.indicators = list(indicators)
        self.raw = pd.concat([numeric, pd.DataFrame(indicators)], axis=1)
        self.filled = self.raw.fillna(self.raw[self.known].median())
        train = self.filled[self.known]
        self.varying = train.min() < train.max()
        centre = train.mean().where(self.varying, train.min())
        self.scaled = (self.filled - centre) / train.std(ddof=0).where(
            self.varying, 1.0
        )

    @property
    def churners(self) -> pd.DataFrame:
        return self.filled.loc[self.churn.index[self.churn == 1]]


def nearest(
    queries: pd.DataFrame, reference: pd.DataFrame, k: int, skip_self: bool = False
) -> list:
    """Return (id, rank, neighbour id, distance) tuples from an exhaustive k-NN search."""
    rows, points = [], np.ascontiguousarray(reference)
    for query_id, point in zip(queries.index, queries.to_numpy()):
        diffs = points - point
        sq_distances = np.einsum("ij,ij->i", diffs, diffs)
        is_candidate = sq_distances <= np.sort(sq_distances)[: k + 1][-1] * (1 + 1e-9)
        # Re-sum each candidate's terms in ascending order so that rounding doesn't break ties.
        sq_distances = np.sort(np.square(diffs[is_candidate]), axis=1).cumsum(axis=1)[
            :, -1
        ]
        pairs = sorted(zip(sq_distances, reference.index[is_candidate]))
        neighbours = [pair for pair in pairs if not (skip_self and pair[1] == query_id)]
        for rank, (sq_distance, neighbour_id) in enumerate(neighbours[:k], start=1):
            rows.append((query_id, rank, neighbour_id, float(np.sqrt(sq_distance))))
    return rows


def sigmoid(z):
    return np.exp(-np.logaddexp(0, -z))


def fit_logistic(x, targets, penalty: float = 1.0) -> np.ndarray:
    """Minimise summed, L2-penalised log loss by Newton's method; return weights, then intercept."""
    design = np.column_stack([x, np.ones(len(x))])
    ridge = np.append(np.full(design.shape[1] - 1, penalty), 0.0)
    weights = np.zeros(design.shape[1])
    for step in range(60):
        p = sigmoid(design @ weights)
        gradient = design.T @ (p - np.asarray(targets)) + ridge * weights
        hessian = design.T * (p * (1 - p)) @ design + np.diag(ridge)
        weights -= np.linalg.solve(hessian, gradient) * (0.5 if step < 20 else 1.0)
    return weights


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    concordance = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((concordance.mean() + 1) / 2)


def variance_inflation_factors(x: pd.DataFrame) -> dict[str, float]:
    """Compute each column's VIF from a least-squares fit on the others, without an intercept."""
    x = x / np.linalg.norm(x, axis=0)
    factors = {}
    for name in x:
        predictors = x.drop(columns=name).to_numpy()
        rss = np.square(
            x[name] - predictors @ np.linalg.lstsq(predictors, x[name])[0]
        ).sum()
        factors[name] = float(1 / rss) if rss > 1e-9 else np.inf
    return factors
