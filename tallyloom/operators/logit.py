"""Weighted logistic regression on indicator terms, from aggregated cells.

When every term is a 0/1 indicator, the weighted log-likelihood depends on
the data only through, for each distinct combination of indicators (a
cell), the total weight and the total weight of positive outcomes.  Spark
computes those cell totals in one aggregation over the whole table; the
number of cells is bounded by the design (2^k at most, whatever the row
count), and Newton's method runs on that small table on the driver.

The maximum likelihood estimate exists and is unique when the cells do not
separate the outcomes; when Newton's method does not converge to finite
coefficients the data are treated as separable and no estimate is returned.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.estimators import WEIGHT_DECIMAL


def cell_totals(df: DataFrame, terms: Sequence[tuple[str, Column]], outcome: Column,
                weight: Column) -> DataFrame:
    """Per distinct indicator combination: total weight and weight of positive outcomes."""
    w = weight.cast(WEIGHT_DECIMAL)
    return (df.groupBy(*[t.cast("int").alias(name) for name, t in terms])
            .agg(F.sum(w).cast("double").alias("_w"),
                 F.sum(F.when(outcome, w).otherwise(F.lit(0).cast(WEIGHT_DECIMAL))).cast("double").alias("_wy")))


def newton_fit(x: np.ndarray, w: np.ndarray, wy: np.ndarray, max_iter: int = 200,
               tol: float = 1e-9) -> np.ndarray | None:
    """Maximise sum(wy * eta - w * log(1 + exp(eta))) over beta, eta = x @ beta.

    A step that lowers the likelihood is halved until it doesn't, so every finite
    estimate is reached.  With separable data the steps never shrink, and with a
    singular design there is no unique estimate: both return None.
    """
    x, w, wy = x[w > 0], w[w > 0], wy[w > 0]
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    w, wy = w / w.sum(), wy / w.sum()

    def likelihood(beta: np.ndarray) -> float:
        eta = x @ beta
        return float(np.sum(wy * eta - w * np.logaddexp(0, eta)))

    k = x.shape[1]
    beta = np.zeros(k)
    for _ in range(max_iter):
        eta = x @ beta
        p = np.exp(-np.logaddexp(0, -eta))
        grad = x.T @ (wy - w * p)
        hess = (x * (w * p * (1 - p))[:, None]).T @ x
        try:
            step = np.linalg.solve(hess, grad)
        except np.linalg.LinAlgError:
            return None
        if not np.all(np.isfinite(step)):
            return None
        # Near the optimum of an ill-conditioned design the step is rounding noise that gains nothing.
        if np.max(np.abs(step)) < tol * max(1.0, np.max(np.abs(beta))) or (np.max(np.abs(step)) < 1e-4 and abs(grad @ step) < 1e-18):
            return beta + step
        # A long step from a flat spot can end on another flat spot far beyond the optimum.
        now, size = likelihood(beta), min(1.0, 2.0 / np.max(np.abs(step)))
        while likelihood(beta + size * step) < now - 1e-13 and size > 1e-10:
            size /= 2
        beta = beta + size * step
    return None


def fit_logit(df: DataFrame, terms: Sequence[tuple[str, Column]], outcome: Column,
              weight: Column) -> dict[str, float | None]:
    """Coefficients (intercept first) of the weighted logistic model; all None if separable."""
    names = [name for name, _ in terms]
    cells = cell_totals(df, terms, outcome, weight).collect()
    if not cells:
        return {"intercept": None, **{n: None for n in names}}
    x = np.array([[1.0] + [float(r[n]) for n in names] for r in cells])
    w = np.array([r["_w"] for r in cells])
    wy = np.array([r["_wy"] for r in cells])
    beta = newton_fit(x, w, wy)
    labels = ["intercept", *names]
    if beta is None:
        return {n: None for n in labels}
    return {n: float(b) for n, b in zip(labels, beta)}


def linear_predictor(terms: Sequence[tuple[str, Column]], coefficients: dict[str, float]) -> Column:
    """intercept + sum(coefficient * indicator) as a Column, evaluated on the executors."""
    eta = F.lit(coefficients["intercept"])
    for name, t in terms:
        eta = eta + F.lit(coefficients[name]) * t.cast("double")
    return eta
