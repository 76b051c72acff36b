"""Weighted estimators returned as aggregate ``Column`` expressions.

The central rule of survey estimation: a rate is a ratio of summed person
weights, never of row counts.  Every estimator here is an aggregate
expression, so several of them share one ``agg`` and one scan; Spark runs a
partial aggregation on each partition and shuffles only the partial totals.

Weights are summed as ``decimal(38,14)``: totals are exact for weights of up
to 14 decimals and do not depend on how rows are partitioned (a double sum
can change in its last bits with the partitioning); the result is returned
as ``double``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

WEIGHT_DECIMAL = DecimalType(38, 14)


def _weight(w: str | Column) -> Column:
    return (F.col(w) if isinstance(w, str) else w).cast(WEIGHT_DECIMAL)


def weight_total(w: str | Column, predicate: Column | None = None) -> Column:
    """Sum of the weight over rows meeting ``predicate`` (``SUM ... FILTER``).

    NULL when no row with a non-null weight matches; a NULL weight adds nothing.
    """
    x = _weight(w)
    if predicate is not None:
        x = F.when(predicate, x)
    return F.sum(x).cast("double")


def indicator_weight(w: str | Column, predicate: Column) -> Column:
    """Sum of weight times a 0/1 flag: 0, not NULL, when nothing matches."""
    x = F.when(predicate, _weight(w)).otherwise(_weight(F.lit(0)))
    return F.coalesce(F.sum(x), F.lit(0).cast(WEIGHT_DECIMAL)).cast("double")


def percent(numerator: Column, denominator: Column, digits: int = 1) -> Column:
    """round(100 * num / den, digits); NULL for a NULL or zero denominator.

    Multiplies by 100 before dividing; rounding is half away from zero.
    """
    return F.round(F.try_divide(F.lit(100.0) * numerator, denominator), digits)


def weighted_rate(num_pred: Column, den_pred: Column | None, w: str | Column, digits: int = 1) -> Column:
    """Percentage from two independently filtered weight totals."""
    return percent(weight_total(w, num_pred), weight_total(w, den_pred), digits)


def weighted_share(pred: Column, w: str | Column, digits: int = 1) -> Column:
    """Percentage of the group's whole weight that meets ``pred``."""
    return weighted_rate(pred, None, w, digits)


def weighted_mean(x: str | Column, w: str | Column, digits: int | None = 0) -> Column:
    """sum(x * w) / sum(w) over rows where both are non-null; NULL for a zero total."""
    xc = F.col(x) if isinstance(x, str) else x
    # More decimals than for totals, as a product of decimals keeps fewer than its factors.
    wd = (F.col(w) if isinstance(w, str) else w).cast(DecimalType(38, 20))
    num = F.sum(xc.cast(DecimalType(11, 0)) * wd).cast("double")
    den = F.sum(F.when(xc.isNotNull(), wd)).cast("double")
    out = F.try_divide(num, den)
    return out if digits is None else F.round(out, digits)


def exact_median(x: str | Column, predicate: Column | None = None, digits: int | None = 0) -> Column:
    """Unweighted exact median; the mean of the two middle values for an even count.

    Spark's percentile aggregate keeps a count per distinct value and merges
    those maps after a partial aggregation, so its memory follows the number
    of distinct values of a group, not the number of rows.
    """
    xc = F.col(x) if isinstance(x, str) else x
    if predicate is not None:
        xc = F.when(predicate, xc)
    out = F.median(xc)
    return out if digits is None else F.round(out, digits)


def rounded_difference(a: Column, b: Column, digits: int = 1) -> Column:
    """round(a - b, digits); NULL if either side is NULL."""
    return F.round(a - b, digits)
