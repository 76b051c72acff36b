"""Raking: weights that make a sample agree with known totals in several classifications at once.

Rows that agree in all classifications share one factor, so the factors follow from the totals of
these cells.  Spark sums the cells; their number is bounded by the classifications, not by the
rows, and the factors are found on that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def raking_factors(classes: np.ndarray, weights: np.ndarray, totals: np.ndarray, tolerance: float = 1e-12,
                   most_rounds: int = 20_000) -> np.ndarray | None:
    """A factor for each cell, a product of one positive factor for each of its classes.

    ``classes`` has a row for each cell and a column for each classification, with classes numbered
    from 0.  ``weights`` are the cells' sample weights and ``totals`` their known ones.  Each class's
    weights then add up to its known total.  None if no such factors exist.
    """
    factors = np.ones(len(weights))
    known = [np.bincount(own, totals) for own in classes.T]
    sampled = weights > 0
    for _ in range(most_rounds):
        error = 0.0
        for own, total in zip(classes.T, known, strict=True):
            ratio = np.divide(total, np.bincount(own, weights * factors), out=np.ones(len(total)), where=total > 0)
            error = max(error, np.abs(ratio - 1).max())
            factors = factors * ratio[own]
        if not np.isfinite(factors).all():
            return None
        if error < tolerance:
            # Factors that run towards 0 mean that only a cell's absence would fit.
            return factors if factors[sampled].min() > 1e-9 * factors[sampled].max() else None
    return None


def numbered(columns: Sequence[Sequence]) -> np.ndarray:
    """Classes of any values, numbered from 0 in each column."""
    return np.column_stack([np.unique(np.array([repr(v) for v in c]), return_inverse=True)[1] for c in columns])
