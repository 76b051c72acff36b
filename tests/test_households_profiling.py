import pytest

from tallyloom.functions.spec import PERSON_COLUMNS
from tallyloom.plans import profiling as PR
from tallyloom.sources.tables import read_persons
from tests.conftest import tables_dir
from tests.oracle import assert_same, duckdb_result


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_summarize_exact_matches_duckdb(spark, data):
    d = tables_dir(data)
    persons = read_persons(spark, d)
    assert_same(PR.summarize_columns_exact(persons),
                PR.summarize_columns_exact_sql(persons.columns), d, ordered=True)


def test_describe_columns(spark):
    persons = read_persons(spark, tables_dir("sf0.01"))
    rows = PR.describe_columns(persons).collect()
    assert [r.column_name for r in rows] == list(PERSON_COLUMNS)
    assert [r.position for r in rows] == list(range(1, 20))
    types = {r.column_name: r.data_type for r in rows}
    assert types["ASECWT"] == "double" and types["YEAR"] == "bigint"


def test_summarize_approx_within_bounds(spark):
    d = tables_dir("odd")
    persons = read_persons(spark, d)
    got = {r.column_name: r for r in PR.summarize_columns(persons).collect()}
    exact = duckdb_result(PR.summarize_columns_exact_sql(persons.columns), d).set_index("column_name")
    for c in persons.columns:
        e = exact.loc[c]
        g = got[c]
        assert g["count"] == e["count"]
        assert abs(g.approx_unique - e.distinct_count) <= 0.05 * e.distinct_count + 1
        assert g["min"] == e["min"] and g["max"] == e["max"]
        assert g.avg == pytest.approx(e["avg"], rel=1e-9) and g.std == pytest.approx(e["std"], rel=1e-6, abs=1e-9)
        assert g.null_percentage == pytest.approx(100 * e.null_count / e["count"])
        values = duckdb_result(f"SELECT {c} AS v FROM persons WHERE {c} IS NOT NULL ORDER BY 1", d).v.astype(float).values
        for q, found in ((0.25, g.q25), (0.5, g.q50), (0.75, g.q75)):
            low, high = (values[min(max(int(x * len(values)), 0), len(values) - 1)] for x in (q - 0.01, q + 0.01))
            assert low <= found <= high


def test_columns_without_values_have_no_statistics(spark):
    rows = spark.createDataFrame([(None, 3)], "ASECWT double, YEAR long")
    for profile, nulls in ((PR.summarize_columns, 100.0), (PR.summarize_columns_exact, 1)):
        empty, year = profile(rows).collect()
        assert (empty.column_name, *empty[1:9]) == ("ASECWT", *[None] * 8) and tuple(empty[9:]) == (1, nulls)
        assert (year.column_name, year.min, year.q50, year.avg, year.std) == ("YEAR", 3.0, 3.0, 3.0, None)
        gone = profile(rows.limit(0)).collect()
        assert [r.column_name for r in gone] == ["ASECWT", "YEAR"] and all(r["count"] == 0 and r.q50 is None for r in gone)


def test_exact_profile_of_repeated_null_and_large_values(spark):
    rows = [(2**60, 0.5), (2**60 + 1, None), (2**60 + 1, -0.0), (None, 0.0), (None, None), (2**60 + 1, 0.5)]
    found = PR.summarize_columns_exact(spark.createDataFrame(rows, "CPSIDP long, ASECWT double"))
    ids, weights = found.select("distinct_count", "q25", "q50", "q75", "count", "null_count").collect()
    assert tuple(ids) == (2, *[float(2**60)] * 3, 6, 2) and tuple(weights) == (2, 0.0, 0.25, 0.5, 6, 2)


def test_exact_profile_moves_no_statistics_with_each_distinct_value(spark):
    plan = PR.summarize_columns_exact(read_persons(spark, tables_dir("odd")))._jdf.queryExecution().toString()
    assert "partial_stddev_samp" in plan and "merge_stddev_samp" not in plan


def test_preview_rows(spark):
    persons = read_persons(spark, tables_dir("odd"))
    rows = PR.preview_rows(persons).collect()
    assert len(rows) == 5 and rows[0].__fields__ == ["YEAR", "AGE", "EMPSTAT", "EDUC"]


def test_approx_distinct_persons_within_5pct(spark):
    d = tables_dir("sf0.01")
    got = {r.YEAR: r.approx_persons for r in PR.approx_distinct_persons(read_persons(spark, d)).collect()}
    want = duckdb_result("SELECT YEAR, COUNT(DISTINCT CPSIDP) n FROM persons WHERE CPSIDP <> 0 GROUP BY 1", d)
    for y, n in zip(want.YEAR, want.n):
        assert abs(got[y] - n) <= 0.05 * n
