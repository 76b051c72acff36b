import pytest
from pyspark.sql import functions as F
from tallyloom.plans import wages as WG
from tallyloom.sources.tables import read_persons, read_table
from tests.conftest import tables_dir
from tests.oracle import assert_same, duckdb_result

CASES = [
    (WG.occupation_wage_medians, WG.OCCUPATION_WAGE_MEDIANS_SQL, False),
    (WG.weighted_wage_deciles, WG.WEIGHTED_WAGE_DECILES_SQL, True),
    (WG.weighted_median_wages, WG.WEIGHTED_MEDIAN_WAGES_SQL, True),
    (WG.wage_histogram, WG.WAGE_HISTOGRAM_SQL, True),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data, fn, sql, ordered):
    d = tables_dir(data)
    assert_same(fn(read_persons(spark, d)), sql, d, ordered=ordered)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_top_occupations_matches_duckdb(spark, data):
    d = tables_dir(data)
    got = WG.top_occupations_young_grads(read_persons(spark, d), read_table(spark, d, "codebook_vars"))
    assert_same(got, WG.TOP_OCCUPATIONS_YOUNG_GRADS_SQL, d, ordered=True)


def test_weighted_deciles_unchanged_by_doubling_weights(spark):
    persons = read_persons(spark, tables_dir("odd"))
    doubled = persons.withColumn("ASECWT", F.col("ASECWT") * 2)
    a = WG.weighted_wage_deciles(persons).collect()
    b = WG.weighted_wage_deciles(doubled).collect()
    assert a == b


def test_approx_deciles_within_rank_bounds(spark):
    d = tables_dir("sf0.01")
    got = WG.wage_quantiles_approx(read_persons(spark, d)).collect()
    vals = duckdb_result("""SELECT YEAR, LIST(INCWAGE ORDER BY INCWAGE) AS v FROM persons
        WHERE AGE >= 22 AND EMPSTAT IN (10, 12) AND INCWAGE > 0 AND INCWAGE NOT IN (99999998, 99999999)
        GROUP BY YEAR""", d)
    by_year = {int(y): list(v) for y, v in zip(vals.YEAR, vals.v)}
    import math
    assert len(got) == 9 * len(by_year)
    for r in got:
        v = by_year[r.YEAR]
        n = len(v)
        lo = max(1, math.floor((r.q - 0.01) * n))
        hi = min(n, math.ceil((r.q + 0.01) * n))
        assert r.wage in v[lo - 1:hi]
