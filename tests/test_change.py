import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.plans import change, models, reports
from tallyloom.sources.tables import read_persons
from tests.conftest import tables_dir
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("factor", [1.0, 1000.0])
def test_linearized_errors_match_duckdb_at_any_scale_of_weights(spark, data, factor):
    persons = read_persons(spark, tables_dir(data)).withColumn("ASECWT", F.col("ASECWT") * factor)
    got = models.unemployment_linearized_errors(persons).collect()
    _, want = duckdb_rows(models.UNEMPLOYMENT_LINEARIZED_ERRORS_SQL, tables_dir(data))
    assert [r.YEAR for r in got] == [y for y, _, _ in want] and len(got) > 0
    for row, (_, rate, error) in zip(got, want):
        assert row.young_unemp_pct == rate
        assert row.standard_error == (None if error is None else pytest.approx(error, rel=1e-9))


def test_linearized_and_bootstrap_errors_agree(spark):
    persons = read_persons(spark, tables_dir("sf0.01"))
    one_pass = {r.YEAR: r.standard_error for r in models.unemployment_linearized_errors(persons).collect()}
    for row in models.bootstrap_standard_errors(persons).collect():
        assert row.se_points == pytest.approx(one_pass[row.YEAR], rel=0.3)


def test_effects_add_up_to_the_change_in_the_rate(spark):
    persons = read_persons(spark, tables_dir("sf0.01"))
    found = change.young_unemployment_decomposition(persons)
    total = found.agg(F.sum(F.col("mix_effect") + F.col("rate_effect"))).first()[0]
    _, rates = duckdb_rows("""
        SELECT 100 * SUM(ASECWT) FILTER (WHERE EMPSTAT IN (20, 21, 22)) / SUM(ASECWT) FROM persons
        WHERE AGE BETWEEN 22 AND 27 AND LABFORCE = 2 AND ASECWT > 0 AND YEAR IN (2019, 2024) GROUP BY YEAR ORDER BY YEAR
    """, tables_dir("sf0.01"))
    assert total == pytest.approx(rates[1][0] - rates[0][0], abs=1e-9)
    shares = found.agg(F.sum("share_2019"), F.sum("share_2024")).first()
    assert list(shares) == pytest.approx([1, 1])
    assert change.young_unemployment_decomposition(persons.where("YEAR = 2019")).isEmpty()


def test_revisions_tell_added_removed_and_changed_answers(spark):
    persons = read_persons(spark, tables_dir("sf0.01"))
    same = reports.answer_revisions(persons, persons)
    assert [r.status for r in same.select("status").distinct().collect()] == ["same"]
    # Made up for the test: one year goes, another appears, and in a third nobody is unemployed.
    revised = (persons.where("YEAR <> 2019")
               .withColumn("EMPSTAT", F.when((F.col("YEAR") == 2021) & F.col("EMPSTAT").isin(20, 21, 22), 10).otherwise(F.col("EMPSTAT")))
               .withColumn("YEAR", F.when(F.col("YEAR") == 2020, 2030).otherwise(F.col("YEAR"))))
    found = {(r.question, r.YEAR, r.metric): r for r in reports.answer_revisions(persons, revised).where("segment IS NULL").collect()}
    status = {year: found["Q1", year, "young_unemp_pct"].status for year in (2019, 2020, 2021, 2022, 2030)}
    assert status == {2019: "removed", 2020: "removed", 2021: "changed", 2022: "same", 2030: "added"}
    assert found["Q1", 2021, "young_unemp_pct"].new_value is None


def test_merging_an_extract_again_revises_nothing(spark):
    merged = jobs.upsert_sample(spark, tables_dir("odd"))
    assert reports.answer_revisions(merged, merged).where("status <> 'same'").isEmpty()
    found = jobs.answer_revisions(spark, tables_dir("odd"))
    assert found.count() == found.select("question", "YEAR", "segment", "metric").distinct().count() > 0
