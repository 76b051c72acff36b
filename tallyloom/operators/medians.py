"""Exact medians of whole amounts, with no task that holds all values of a group.

Rows are first counted by value.  Totals of value ranges then tell which range holds each median,
and only that range's values are ranked.  Several cohorts share the counts, and so the scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values share a range if they agree above this many bits: at most 16,384 values a range, and
# 6,104 ranges for wages below 100 million.
RANGE_BITS = 14


def medians(rows: DataFrame, groups: Sequence[str], value: str, cohorts: Mapping[str, Column | None]) -> DataFrame:
    """The groups and, for each named cohort, the median of its whole-number ``value``.

    ``None`` as a cohort stands for all rows.  The median of an even count is the mean of the two
    middle values.  Null values don't count; every group that has others gives a row, with a null
    median for a cohort without any.
    """
    predicates = {"_all": None, **cohorts}  # all rows have a median, so no group gets lost
    names = list(predicates)
    counts = (rows.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_value"))
              .agg(*[F.count_if(F.lit(True) if p is None else p).alias(name) for name, p in predicates.items()])
              .withColumn("_range", F.shiftright("_value", RANGE_BITS)))
    ranges = counts.groupBy(*groups, "_range").agg(*[F.sum(name).alias(name) for name in names])
    group = Window.partitionBy(*groups)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def middles(name: str) -> list[Column]:
        """Ranks within this range of the middle values that it holds."""
        total, end = F.sum(name).over(group), F.sum(name).over(upto)
        ranks = [F.floor((total - 1) / 2), F.floor(total / 2)]
        return [F.when((total > 0) & (rank < end) & (rank >= end - F.col(name)),
                       F.struct(F.lit(name).alias("cohort"), F.lit(i).alias("half"), (rank - end + F.col(name)).alias("rank")))
                for i, rank in enumerate(ranks)]

    held = ranges.withColumn("_m", F.array_compact(F.array(*[m for name in names for m in middles(name)])))
    wanted = held.select(*groups, "_range", F.explode("_m").alias("_m"))
    # Compared null-safely, the range adds no filter of its own, so both sides share one scan and its counts.
    same = [F.col(f"c.{g}").eqNullSafe(F.col(f"w.{g}")) for g in (*groups, "_range")]
    inside = counts.alias("c").join(wanted.alias("w"), same).select(
        "c.*", "_m.*", F.coalesce(*[F.when(F.col("_m.cohort") == name, F.col(f"c.{name}")) for name in names]).alias("_n"))
    running = Window.partitionBy(*groups, "cohort", "half").orderBy("_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = inside.withColumn("_end", F.sum("_n").over(running)).where("rank < _end AND rank >= _end - _n")
    return middle.groupBy(*groups).agg(*[F.avg(F.when(F.col("cohort") == name, F.col("_value"))).alias(name) for name in cohorts])


def with_medians(result: DataFrame, rows: DataFrame, groups: Sequence[str], value: str, cohorts: Mapping[str, Column | None]) -> DataFrame:
    """``result``, a row for each group, with a column for each cohort's median."""
    found = medians(rows, groups, value, cohorts).withColumnsRenamed({g: f"_{g}" for g in groups})
    return result.join(found, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups], "left").drop(*[f"_{g}" for g in groups])
