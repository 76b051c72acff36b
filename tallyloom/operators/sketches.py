"""Quantile and distinct-count sketches that are merged in several steps.

Every input task makes a sketch for each group.  With thousands of tasks, one task would have to
merge thousands of sketches for each group.  So MERGERS tasks first merge a share each, and the
last step has only their results to merge.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MERGERS = 64
# Ranks are off by about 0.1% of the rows, in 100 kB a sketch at most.
SIZE = 4000
# Distinct counts are off by about 1%.
LOG_REGISTERS = 14


def merged(df: DataFrame, groups: Sequence[str], first: Mapping[str, Column], then: Mapping[str, Column]) -> DataFrame:
    """Aggregate by group in two steps; ``then`` combines the columns that ``first`` gives each merging task."""
    share = (F.spark_partition_id() % MERGERS).alias("_share")
    parts = df.groupBy(*groups, share).agg(*[c.alias(name) for name, c in first.items()])
    return parts.groupBy(*groups).agg(*[c.alias(name) for name, c in then.items()])


def approximate_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float]) -> DataFrame:
    """The groups and ``quantiles``, values of the whole-number column that stand near these shares of its ranks."""
    found = merged(df.where(F.col(value).isNotNull()), groups, {"_part": F.kll_sketch_agg_bigint(value, SIZE)},
                   {"_all": F.kll_merge_agg_bigint("_part")})
    return found.select(*groups, F.array(*[F.kll_sketch_get_quantile_bigint("_all", F.lit(q)) for q in qs]).alias("quantiles"))
