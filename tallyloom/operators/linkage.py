"""Linking persons across consecutive surveys.

A person id links rows of different survey years.  A pair is an id with
exactly one person in year y and exactly one in year y + 1 (rows that share
the person key are copies and count once); an id seen in three consecutive years
gives two pairs.

The whole operator runs on one hash exchange on the id: deduplication of
rows, the per-(id, year) row count and the ``lead`` to the next year are all
keyed by a superset of the id, so Spark reuses that partitioning.  Rows of
one id are few (one per survey), and the unlinkable id 0, which holds a
large share of the table, is removed before the exchange.  No pairs are
formed beyond the one next row of each id.  The exchange has more partitions
for a larger table, so the memory of a task stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.sources.tables import partitions_for


def consecutive_pairs(persons: DataFrame, id_col: str, columns: list[str],
                      year: str = "YEAR", spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Before-and-after pairs of ``columns`` for ids linked across consecutive years.

    Output: the id, ``year`` (= y), then ``<c>_1`` and ``<c>_2`` for each column.
    """
    linked = persons.where(F.col(id_col).isNotNull() & (F.col(id_col) != 0))
    needed = dict.fromkeys([id_col, year, *spec.person_key, *columns])
    rows = linked.select(*needed).repartition(partitions_for(persons), id_col).dropDuplicates(list(dict.fromkeys([id_col, *spec.person_key])))
    per_year = Window.partitionBy(id_col, year)
    single = (rows.withColumn("_n", F.count(F.lit(1)).over(per_year))
              .where(F.col("_n") == 1))
    per_id = Window.partitionBy(id_col).orderBy(year)
    nxt = [F.lead(c).over(per_id).alias(f"{c}_2") for c in columns]
    paired = single.select(id_col, year, *[F.col(c).alias(f"{c}_1") for c in columns],
                           F.lead(year).over(per_id).alias("_next_year"), *nxt)
    out = [id_col, year]
    for c in columns:
        out += [f"{c}_1", f"{c}_2"]
    return paired.where(F.col("_next_year") == F.col(year) + 1).select(*out)

