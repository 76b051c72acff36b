import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.logit import newton_fit
from tallyloom.plans import models as M
from tallyloom.sources.tables import read_persons
from tests.conftest import tables_dir
from tests.oracle import duckdb_result


def test_solver_reaches_every_finite_estimate():
    rng = np.random.default_rng(5)
    for _ in range(300):  # every cell holds both outcomes, so a finite estimate exists
        x = np.column_stack([np.ones(8), *((np.arange(8) >> k) & 1 for k in range(3))]).astype(float)
        w = 10.0 ** rng.uniform(-2, 3, 8)
        wy = w * rng.choice([1e-5, 0.01, 0.5, 0.999, 1 - 1e-5], 8)
        beta = newton_fit(x, w, wy)
        assert beta is not None
        gradient = x.T @ (wy - w / (1 + np.exp(-x @ beta)))
        assert np.abs(gradient).max() <= 1e-6 * w.sum()


def _row_level_fit(d):
    """Brute force: Newton's method on every row of the sample, no cell aggregation."""
    df = duckdb_result("""SELECT YEAR, AGE, EDUC, SEX, EMPSTAT, ASECWT FROM persons
        WHERE AGE >= 22 AND LABFORCE = 2 AND ASECWT IS NOT NULL AND ASECWT > 0
          AND SEX IN (1, 2) AND EDUC IS NOT NULL""", d)
    years = sorted(df.YEAR.unique())
    cols = [np.ones(len(df)), df.AGE.between(22, 27).astype(float).values,
            (df.EDUC >= 111).astype(float).values, (df.SEX == 2).astype(float).values]
    cols += [(df.YEAR == y).astype(float).values for y in years[1:]]
    x = np.column_stack(cols)
    w = df.ASECWT.values.astype(float)
    y = df.EMPSTAT.isin([20, 21, 22]).astype(float).values
    return ["intercept", "young", "grad", "female"] + [f"year_{y}" for y in years[1:]], newton_fit(x, w, w * y)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_logit_matches_row_level_fit(spark, data):
    d = tables_dir(data)
    got = {r.term: r.coefficient for r in M.unemployment_logit(read_persons(spark, d)).collect()}
    names, beta = _row_level_fit(d)
    assert list(got) == names
    for n, b in zip(names, beta):
        assert abs(got[n] - b) < 1e-6


def test_risk_scores_cover_the_sample(spark):
    d = tables_dir("odd")
    persons = read_persons(spark, d)
    scores = M.unemployment_risk_scores(persons)
    assert scores.count() == M.logit_sample(persons).count()
    lo, hi = scores.agg(F.min("score"), F.max("score")).first()
    assert 0 < lo <= hi < 1


def test_separable_data_give_null_coefficients(spark):
    # Made-up rows: every young person is unemployed and nobody else is, so youth separates the outcome.
    rows = [(2019, 1, 1, 24, 1, 21, 2, 111, 1.0), (2019, 2, 1, 40, 2, 10, 2, 111, 1.0),
            (2020, 3, 1, 25, 2, 22, 2, 70, 2.0), (2020, 4, 1, 50, 1, 12, 2, 70, 1.0)]
    df = spark.createDataFrame(rows, "YEAR long, SERIAL long, PERNUM long, AGE long, SEX long, "
                                     "EMPSTAT long, LABFORCE long, EDUC long, ASECWT double")
    got = M.unemployment_logit(df).collect()
    assert got and all(r.coefficient is None for r in got)
