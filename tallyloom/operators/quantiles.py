"""Exact quantiles that never gather a group's values into one task.

Spark's ``percentile`` keeps a map of every distinct value of a group and
merges those maps in a single task per group: right for whole-dollar wages,
wrong for near-unique values such as person ids or wage growth over millions
of linked pairs.  :func:`exact_quantiles` instead

1. reduces the input to distinct values with their counts (or weights);
   a value held by a third of all rows becomes one row with a large count;
2. range-partitions those values and stores them, which pins the
   partition boundaries (range partitioning samples, and a recomputation
   could draw different boundaries);
3. totals each partition per group (a table of at most partitions + groups
   rows), turns the totals into offsets with a window over that small table;
4. takes a running total inside each partition, adds the partition offset,
   and keeps the values whose rank interval holds a requested rank.  For linear
   quantiles only the partitions that hold such a rank are sorted.

Every task handles one range partition, so the work and memory per task are
bounded by the partition size whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyloom.functions.estimators import WEIGHT_DECIMAL
from tallyloom.llm.storage import stored


def _ranked(counted: DataFrame, groups: list[str], value: str, partitions: int | None,
            holds: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Values per group with their measure ``m``, cumulative measure and the group's total.

    ``holds`` tells whether ranks from a start to an end are wanted; partitions without any are left out.
    """
    n_parts = partitions or int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(counted.repartitionByRange(n_parts, *groups, value).withColumn("_pid", F.spark_partition_id()), "quantiles")
    group = Window.partitionBy(*groups)
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(*groups, "_pid").agg(F.sum("m").alias("pm"))
             .withColumn("offset", F.coalesce(F.sum("pm").over(before), F.lit(0)))
             .withColumn("total", F.sum("pm").over(group)))
    if holds is not None:
        parts = parts.where(holds(F.col("offset"), F.col("offset") + F.col("pm")))
        wanted = [r["_pid"] for r in parts.select("_pid").distinct().collect()]
        placed = placed.where(F.col("_pid").isin(wanted))
    running = Window.partitionBy("_pid", *groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # A group whose key is NULL is a group like any other, so keys are compared null-safely.
    same = [F.col(f"v.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("_pid", *groups)]
    return (placed.withColumn("run", F.sum("m").over(running)).alias("v").join(parts.alias("p"), same)
            .select("v.*", "p.total", (F.col("p.offset") + F.col("v.run")).alias("cum")))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, qs: list[float],
                    method: str = "linear", weight: str | None = None,
                    partitions: int | None = None, count: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group; one output row per (group, q).

    ``method="linear"``: unweighted, interpolating between the order
    statistics around position q * (n - 1) counted from 0 (the median of an
    even count is the mean of the two middle values).

    ``method="weighted"``: the smallest value v whose cumulative ``weight``
    (rows with value <= v) reaches q times the group's total weight.  Weights
    are summed as decimals, so the comparison is exact.

    ``count`` names a column that tells how many equal values a row of a linear
    quantile stands for; such rows are not grouped by value again.

    NULL values are ignored.  The output columns are the groups, ``q`` and
    ``value`` (double for linear, the input type for weighted).
    """
    base = df.where(F.col(value).isNotNull())
    q_arr = F.array(*[F.lit(q) for q in qs])
    if method == "linear":
        counted = (base.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("m")) if count is None
                   else base.select(*groups, value, F.col(count).alias("m")))
        total = F.col("total")

        def ranks(q: Column) -> tuple[Column, Column, Column]:
            """The 0-based position, and the ranks on both sides of it."""
            pos = q * (total - 1)
            return pos, F.floor(pos), F.least(F.floor(pos) + 1, total - 1)

        def holds(start: Column, end: Column) -> Column:
            """Whether the 0-based ranks [start, end) hold one that a quantile needs."""
            return reduce(lambda a, b: a | b, [(r >= start) & (r < end) for q in qs for r in ranks(F.lit(q))[1:]])

        cum = _ranked(counted, groups, value, partitions, holds)
        start, end = F.col("cum") - F.col("m"), F.col("cum")
        with_q = cum.where(holds(start, end)).withColumn("q", F.explode(q_arr))
        pos, lo, hi = ranks(F.col("q"))
        hit_lo = (lo >= start) & (lo < end)
        hit_hi = (hi >= start) & (hi < end)
        picked = (with_q.where(hit_lo | hit_hi)
                  .groupBy(*groups, "q")
                  .agg(F.max(F.when(hit_lo, F.col(value))).cast("double").alias("v_lo"),
                       F.max(F.when(hit_hi, F.col(value))).cast("double").alias("v_hi"),
                       F.first(pos - lo).alias("frac")))
        return picked.select(*groups, "q",
                             (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo")))
                             .alias("value"))
    if method == "weighted":
        if weight is None:
            raise ValueError("weighted quantiles need a weight column")
        base = base.where(F.col(weight).isNotNull() & (F.col(weight) > 0))
        counted = base.groupBy(*groups, value).agg(F.sum(F.col(weight).cast(WEIGHT_DECIMAL)).alias("m"))
        cum = _ranked(counted, groups, value, partitions)
        with_q = cum.withColumn("q", F.explode(q_arr))
        target = F.col("q").cast(DecimalType(6, 5)) * F.col("total")
        hit = (F.col("cum") - F.col("m") < target) & (F.col("cum") >= target)
        return (with_q.where(hit)
                .groupBy(*groups, "q")
                .agg(F.min(value).alias("value")))
    raise ValueError(f"unknown method {method!r}")
