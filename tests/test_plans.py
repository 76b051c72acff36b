"""The physical plans are the ones wanted: pruned scans, pushed filters, one scan, no Python."""

import re

import pytest
from pyspark.sql import functions as F

from tallyloom import jobs
from tallyloom.sources.tables import read_persons
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(df) -> int:
    """Scans that run; counts used twice are made once."""
    df.collect()
    return _plan(df).split("== Initial Plan ==")[0].count("FileScan parquet")


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


NO_PYTHON = ["young_unemployment", "labour_report", "household_summary", "employment_transitions",
             "decode_records", "raw_line_quality", "bootstrap_standard_errors", "weighted_wage_deciles",
             "unemployment_risk_scores", "summarize_columns"]


@pytest.mark.parametrize("name", NO_PYTHON)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, tables_dir("sf0.01")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in plan


def test_linkage_drops_the_unlinkable_id_before_its_exchange(spark):
    from tallyloom.operators.linkage import consecutive_pairs
    df = consecutive_pairs(read_persons(spark, tables_dir("sf0.01")), "CPSIDV", ["AGE"])
    plan = _plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*Not\(EqualTo\(CPSIDV,0\)\)", plan)
    assert len(re.findall(r"Exchange hashpartitioning\(CPSIDV", plan)) == 1


def test_reports_share_scans(spark):
    from tallyloom.plans import reports as R
    p = read_persons(spark, tables_dir("sf0.01"))
    # Rates come from one scan, median wages from another, and answers by sex from a third.
    assert _scans(R.gap_change(p)) == 1
    assert _scans(R.findings_by_year(p)) == 2
    assert _scans(R.labour_report(p)) == 3
