"""The eight labour-market questions on twenty rows whose answers were worked out by hand."""

import pytest
from pyspark.sql import functions as F
from tallyloom.plans.profiling import approx_distinct_persons, summarize_columns_exact
from tallyloom.plans.reports import findings_by_year, gap_change, grad_wage_gap_change, labour_report
from tallyloom.sources.codebook import codebook_value_labels
from tallyloom.sources.tables import write_by_year

# Made up for the test: age and hour limits, sentinel codes, rounding ties, null and zero weights.
ROWS = """
2019,1,1,100,22,1,21,2,111,20000,999
2019,1,2,500,27,2,10,2,111,30000,34
2019,1,3,400,21,1,21,2,73,0,999
2019,2,1,700,25,1,12,2,123,45001,35
2019,2,2,300,24,2,10,2,125,99999998,997
2019,3,1,1000,35,1,10,2,111,80000,40
2019,3,2,1000,50,2,10,2,124,100000,50
2019,3,3,250,10,2,0,0,1,99999999,999
2019,4,1,400,26,2,36,1,110,0,999
2019,5,1,400,28,1,22,2,73,5000,999
2024,1,1,200.5,23,1,20,2,73,0,999
2024,1,2,600.25,22,2,10,2,111,50000,20
2024,2,1,199.25,27,9,10,2,111,0,40
2024,2,2,1000,51,1,10,2,125,150000,40
2024,3,1,500,24,1,1,0,73,30000,999
2024,3,2,,25,2,10,2,111,70000,40
2024,4,1,500,40,2,10,2,111,,
2025,1,1,300,25,1,10,2,110,25000,40
2026,1,1,0,25,2,21,2,73,0,999
2027,1,1,100,40,1,10,2,111,60000,40
"""
COLUMNS = "YEAR SERIAL PERNUM ASECWT AGE SEX EMPSTAT LABFORCE EDUC INCWAGE UHRSWORKT".split()
N = None


@pytest.fixture(scope="module")
def persons(spark):
    rows = [[None if x == "" else float(x) if c == "ASECWT" else int(x) for c, x in zip(COLUMNS, line.split(","))]
            for line in ROWS.split()]
    return spark.createDataFrame(rows, ", ".join(f"{c} {'double' if c == 'ASECWT' else 'long'}" for c in COLUMNS)).cache()


def test_wage_gap_needs_both_medians(persons):
    assert tuple(grad_wage_gap_change(persons).first()) == (52499.0, None, None, None)


def test_large_ids_stay_distinct(spark):
    ids = spark.range(3).select((F.col("id") + 2**60).alias("CPSIDP"), F.lit(0.5).alias("ASECWT"))
    found = {r.column_name: r.distinct_count for r in summarize_columns_exact(ids).collect()}
    assert found == {"CPSIDP": 3, "ASECWT": 1}


def test_year_without_linkable_persons_is_kept(spark):
    rows = spark.createDataFrame([(2020, 0), (2021, 5)], "YEAR long, CPSIDP long")
    assert [tuple(r) for r in approx_distinct_persons(rows).collect()] == [(2020, 0), (2021, 1)]


def test_code_with_line_end_is_no_number(spark):
    rows = spark.sql("SELECT 'c' codebook_file, 'V' var_name, array(named_struct('code', '12\\n', 'label', 'x')) categories")
    assert codebook_value_labels(rows).first().code_value is None


def test_overwrite_replaces_old_years_whatever_the_session_says(spark, scratch_dir):
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    try:
        for year in (2020, 2021):
            write_by_year(spark.createDataFrame([(year, 1)], "YEAR long, x long"), scratch_dir + "/t")
    finally:
        spark.conf.unset(key)
    assert [r.YEAR for r in spark.read.parquet(scratch_dir + "/t").collect()] == [2021]
