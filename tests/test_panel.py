import pytest
from pyspark.sql import functions as F

from tallyloom.operators import linkage
from tallyloom.plans import panel as PN
from tallyloom.sources import tables
from tallyloom.sources.tables import read_persons
from tests.conftest import tables_dir
from tests.oracle import assert_same

CASES = [
    (PN.linked_person_pairs, PN.LINKED_PERSON_PAIRS_SQL, False),
    (PN.employment_transitions, PN.EMPLOYMENT_TRANSITIONS_SQL, True),
    (PN.wage_growth_linked, PN.WAGE_GROWTH_LINKED_SQL, True),
    (PN.inconsistent_links, PN.INCONSISTENT_LINKS_SQL, False),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data, fn, sql, ordered):
    d = tables_dir(data)
    assert_same(fn(read_persons(spark, d)), sql, d, ordered=ordered)


def test_transitions_sum_to_pairs(spark):
    persons = read_persons(spark, tables_dir("odd"))
    pairs = PN.linked_person_pairs(persons).count()
    total = PN.employment_transitions(persons).groupBy().sum("persons").first()[0]
    assert total == pairs


def _one_pair_each(spark, n):
    """``n`` persons in two consecutive surveys, the later row a year older and of another sex."""
    code = lambda name, value: F.lit(value).cast("long").alias(name)
    ids = spark.range(1, n + 1).crossJoin(spark.range(2))
    later = F.col("later")
    return ids.toDF("person", "later").select(
        (2023 + later).alias("YEAR"), code("MONTH", 3), F.col("person").alias("SERIAL"), code("PERNUM", 1), F.col("person").alias("CPSIDP"),
        F.col("person").alias("CPSIDV"), (25 + later).alias("AGE"), (1 + later).alias("SEX"), code("EMPSTAT", 10), code("INCWAGE", 1000),
        F.lit(2.0).alias("ASECWT"), code("EDUC", 111), (1 + later).alias("OCC"))


@pytest.mark.parametrize("pairs", [PN.inconsistent_links, PN.linked_person_pairs])
def test_larger_tables_are_linked_in_more_partitions(spark, monkeypatch, pairs):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    got = pairs(_one_pair_each(spark, 1000))
    assert got.rdd.getNumPartitions() == 40 and got.count() == 1000


def test_job_moves_of_larger_tables_are_counted_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 50)
    sizes = []
    monkeypatch.setattr(linkage, "partitions_for", lambda rows: sizes.append(tables.partitions_for(rows)) or sizes[-1])
    occupations = spark.createDataFrame([(1, 73), (2, 111)], "OCC long, entry_educ long")
    got = PN.degree_job_moves(_one_pair_each(spark, 1000), occupations).collect()
    assert sizes == [40] and list(map(tuple, got)) == [(2023, "degree_job", 1000, 2000.0, 100.0)]
