"""Moves between jobs, and weights of persons linked across surveys."""

import collections

import numpy as np
import pytest

from tallyloom import jobs
from tallyloom.operators.raking import raking_factors
from tallyloom.plans import models, panel
from tallyloom.sources.tables import read_persons
from tests.conftest import tables_dir
from tests.oracle import assert_same, duckdb_rows


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_degree_job_moves_match_duckdb(spark, data):
    assert_same(jobs.degree_job_moves(spark, tables_dir(data)), panel.DEGREE_JOB_MOVES_SQL, tables_dir(data), ordered=True)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_gap_change_matches_duckdb(spark, data):
    row = models.gap_change_significance(read_persons(spark, tables_dir(data))).first()
    _, [want] = duckdb_rows(models.GAP_CHANGE_SIGNIFICANCE_SQL, tables_dir(data))
    assert list(row[:4]) == [None if v is None else pytest.approx(v, rel=1e-9) for v in want]
    if row.standard_error is not None:
        assert row.low == pytest.approx(row.change_points - 1.96 * row.standard_error)
        assert row.verdict == ("widened" if row.low > 0 else "narrowed" if row.high < 0 else "unclear")


def test_gap_change_of_one_year_is_open(spark):
    one = read_persons(spark, tables_dir("sf0.01")).where("YEAR = 2019")
    row = models.gap_change_significance(one).first()
    assert row.gap_2019 is not None and row[1:] == (None,) * 6
    assert tuple(models.gap_change_significance(one.limit(0)).first()) == (None,) * 7


def test_factors_reach_every_total():
    rng = np.random.default_rng(1)
    classes = np.array([(a, b, c) for a in range(4) for b in range(3) for c in range(2)])
    weights = rng.uniform(0, 5, len(classes)) * (rng.random(len(classes)) < 0.9)
    totals = rng.uniform(1, 9, len(classes))
    factors = raking_factors(classes, weights, totals)
    for own in classes.T:
        assert np.bincount(own, weights * factors) == pytest.approx(np.bincount(own, totals))
    # Made up so that only a weight of 0 in the first cell would fit.
    assert raking_factors(np.array([(0, 0), (0, 1), (1, 0)]), np.ones(3), np.array([0.0, 1.0, 1.0])) is None


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_linked_persons_stand_for_their_survey(spark, data):
    found = jobs.linked_weights(spark, tables_dir(data)).collect()
    _, people = duckdb_rows("""SELECT CPSIDV, YEAR, ASECWT, AGE, SEX, COALESCE(EDUC >= 111, false), EMPSTAT
        FROM (SELECT DISTINCT * FROM persons) WHERE ASECWT > 0""", tables_dir(data))
    band = lambda age: None if age is None else sum(age >= edge for edge in (22, 28, 35, 51))
    status = lambda e: "e" if e in (10, 12) else "u" if e in (20, 21, 22) else "n" if e is not None and 30 <= e <= 36 else "o"
    own = {(r.CPSIDV, r.YEAR): r.link_weight for r in found}
    assert len(own) == len(found) > 0
    by_year = collections.defaultdict(list)
    for cpsidv, year, weight, age, sex, degree, employed in people:
        by_year[year].append(((band(age), sex, degree, status(employed)), weight, own.get((cpsidv, year), 0) if cpsidv else 0))
    for year in {r.YEAR for r in found}:
        if any(w is None for (_, y), w in own.items() if y == year):
            assert all(w is None for (_, y), w in own.items() if y == year)
            continue
        rows = by_year[year]
        for k in range(4):
            seen = [{c[j] for c, _, w in rows if w} for j in range(4)]
            total, linked = collections.Counter(), collections.Counter()
            for c, weight, w in rows:
                if all(c[j] in seen[j] for j in range(4)):
                    total[c[k]] += weight
                    linked[c[k]] += w
            assert dict(linked) == {c: pytest.approx(t, rel=1e-9) for c, t in total.items()}
