"""Panel analyses over persons linked across consecutive surveys.

All build on :func:`tallyloom.operators.linkage.consecutive_pairs`; what
follows the pairing is an aggregation per year (and status), so only small
partial results cross the network after the one exchange on the id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.estimators import percent, weight_total
from tallyloom.functions.predicates import labour_status
from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.operators.linkage import consecutive_pairs
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.raking import numbered, raking_factors
from tallyloom.sources.ingest import dedupe_persons

PAIR_COLUMNS = ["AGE", "SEX", "EMPSTAT", "INCWAGE", "ASECWT"]

_PAIRS_CTE = """
WITH d AS (SELECT DISTINCT * FROM persons WHERE {id} <> 0),
s AS (SELECT * FROM d QUALIFY COUNT(*) OVER (PARTITION BY {id}, YEAR) = 1),
pairs AS (
  SELECT a.{id}, a.YEAR, a.AGE AS AGE_1, b.AGE AS AGE_2, a.SEX AS SEX_1, b.SEX AS SEX_2,
    a.EMPSTAT AS EMPSTAT_1, b.EMPSTAT AS EMPSTAT_2, a.INCWAGE AS INCWAGE_1, b.INCWAGE AS INCWAGE_2,
    a.ASECWT AS ASECWT_1, b.ASECWT AS ASECWT_2, a.CPSIDV AS CPSIDV_1, b.CPSIDV AS CPSIDV_2
  FROM s a JOIN s b ON a.{id} = b.{id} AND b.YEAR = a.YEAR + 1)
"""


def linked_person_pairs(persons: DataFrame) -> DataFrame:
    """Before-and-after rows of validated persons (CPSIDV) in consecutive surveys."""
    return consecutive_pairs(persons, "CPSIDV", PAIR_COLUMNS)


LINKED_PERSON_PAIRS_SQL = _PAIRS_CTE.format(id="CPSIDV") + """
SELECT CPSIDV, YEAR, AGE_1, AGE_2, SEX_1, SEX_2, EMPSTAT_1, EMPSTAT_2, INCWAGE_1, INCWAGE_2,
  ASECWT_1, ASECWT_2
FROM pairs
"""


def employment_transitions(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Flows between employment, unemployment and inactivity of linked persons, counted and weighted."""
    pairs = linked_person_pairs(persons)
    return (pairs.groupBy("YEAR", labour_status("EMPSTAT_1", spec).alias("from_status"),
                          labour_status("EMPSTAT_2", spec).alias("to_status"))
            .agg(F.count(F.lit(1)).alias("persons"), weight_total("ASECWT_1").alias("weighted"))
            .orderBy("YEAR", "from_status", "to_status"))


EMPLOYMENT_TRANSITIONS_SQL = _PAIRS_CTE.format(id="CPSIDV") + """,
st AS (
  SELECT YEAR, ASECWT_1,
    CASE WHEN EMPSTAT_1 IN (10, 12) THEN 'employed' WHEN EMPSTAT_1 IN (20, 21, 22) THEN 'unemployed'
         WHEN EMPSTAT_1 BETWEEN 30 AND 36 THEN 'not_in_lf' ELSE 'other' END AS from_status,
    CASE WHEN EMPSTAT_2 IN (10, 12) THEN 'employed' WHEN EMPSTAT_2 IN (20, 21, 22) THEN 'unemployed'
         WHEN EMPSTAT_2 BETWEEN 30 AND 36 THEN 'not_in_lf' ELSE 'other' END AS to_status
  FROM pairs)
SELECT YEAR, from_status, to_status, COUNT(*) AS persons,
  CAST(SUM(CAST(ASECWT_1 AS DECIMAL(18,4))) AS DOUBLE) AS weighted
FROM st GROUP BY ALL ORDER BY YEAR, from_status, to_status
"""


def wage_growth_linked(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Median wage growth (percent) of linked persons employed with a valid wage both years.

    Growth is a continuous value with as many distinct values as pairs, so
    the median uses the distributed exact-quantile operator instead of a
    per-year value map.
    """
    pairs = linked_person_pairs(persons)

    def ok(n: int) -> Column:
        return (F.col(f"EMPSTAT_{n}").isin(list(spec.employed_codes))
                & (F.col(f"INCWAGE_{n}") > 0)
                & ~F.col(f"INCWAGE_{n}").isin(list(spec.wage_sentinels)))

    kept = (pairs.where(ok(1) & ok(2))
            .select("YEAR", (F.lit(100.0) * (F.col("INCWAGE_2") - F.col("INCWAGE_1"))
                             / F.col("INCWAGE_1")).alias("growth")))
    counts = kept.groupBy("YEAR").agg(F.count(F.lit(1)).alias("pairs"))
    med = exact_quantiles(kept, ["YEAR"], "growth", [0.5], method="linear")
    return (counts.join(med, "YEAR")
            .select("YEAR", "pairs", F.round("value", 1).alias("median_growth_pct"))
            .orderBy("YEAR"))


WAGE_GROWTH_LINKED_SQL = _PAIRS_CTE.format(id="CPSIDV") + """
SELECT YEAR, COUNT(*) AS pairs,
  ROUND(MEDIAN(100.0 * (INCWAGE_2 - INCWAGE_1) / INCWAGE_1), 1) AS median_growth_pct
FROM pairs
WHERE EMPSTAT_1 IN (10, 12) AND EMPSTAT_2 IN (10, 12)
  AND INCWAGE_1 > 0 AND INCWAGE_1 NOT IN (99999998, 99999999)
  AND INCWAGE_2 > 0 AND INCWAGE_2 NOT IN (99999998, 99999999)
GROUP BY YEAR ORDER BY YEAR
"""


def inconsistent_links(persons: DataFrame) -> DataFrame:
    """Person-id links whose rows disagree on sex or show an implausible age change."""
    pairs = consecutive_pairs(persons, "CPSIDP", ["AGE", "SEX", "CPSIDV"])
    age_step = F.col("AGE_2") - F.col("AGE_1")
    bad = (~F.col("SEX_1").eqNullSafe(F.col("SEX_2"))
           | F.coalesce(~age_step.isin(0, 1, 2), F.lit(True)))
    validated = F.coalesce((F.col("CPSIDV_1") != 0) & (F.col("CPSIDV_2") != 0), F.lit(False))
    return (pairs.where(bad)
            .select("CPSIDP", "YEAR", "AGE_1", "AGE_2", "SEX_1", "SEX_2", validated.alias("validated")))


INCONSISTENT_LINKS_SQL = _PAIRS_CTE.format(id="CPSIDP") + """
SELECT CPSIDP, YEAR, AGE_1, AGE_2, SEX_1, SEX_2,
  COALESCE(CPSIDV_1 <> 0 AND CPSIDV_2 <> 0, false) AS validated
FROM pairs
WHERE SEX_1 IS DISTINCT FROM SEX_2 OR COALESCE(AGE_2 - AGE_1 NOT IN (0, 1, 2), true)
"""


def degree_job_moves(persons: DataFrame, occupations: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Where young graduates in jobs that ask for no degree stand in the next survey, counted and weighted.

    ``occupations`` has ``OCC, entry_educ``, one row for each code.
    """
    pairs = consecutive_pairs(persons, "CPSIDV", ["AGE", "EDUC", "EMPSTAT", "OCC", "ASECWT"], spec=spec)
    young = pairs.where(F.col("AGE_1").between(*spec.young) & (F.col("EDUC_1") >= spec.grad_min) & F.col("EMPSTAT_1").isin(list(spec.employed_codes)))
    for i in (1, 2):
        asks = occupations.select(F.col("OCC").alias(f"OCC_{i}"), F.col("entry_educ").alias(f"asks_{i}"))
        young = young.join(F.broadcast(asks), f"OCC_{i}", "left")
    later = labour_status("EMPSTAT_2", spec)
    job = (F.when(F.col("asks_2") >= spec.grad_min, "degree_job").when(F.col("asks_2") < spec.grad_min, "no_degree_job").otherwise("unknown_job"))
    outcome = F.when(later == "employed", job).when(later == "unemployed", "unemployed").otherwise("other")
    return (young.where(F.col("asks_1") < spec.grad_min).groupBy("YEAR", outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("persons"), weight_total("ASECWT_1").alias("weighted"))
            .withColumn("share_pct", percent(F.col("weighted"), F.sum("weighted").over(Window.partitionBy("YEAR"))))
            .orderBy("YEAR", "outcome"))


DEGREE_JOB_MOVES_SQL = """
WITH d AS (SELECT DISTINCT * FROM persons WHERE CPSIDV <> 0),
s AS (SELECT * FROM d QUALIFY COUNT(*) OVER (PARTITION BY CPSIDV, YEAR) = 1),
m AS (
  SELECT a.YEAR, CAST(a.ASECWT AS DECIMAL(18,4)) AS w,
    CASE WHEN b.EMPSTAT IN (10, 12) THEN CASE WHEN p.entry_educ >= 111 THEN 'degree_job' WHEN p.entry_educ < 111 THEN 'no_degree_job'
                                              ELSE 'unknown_job' END
         WHEN b.EMPSTAT BETWEEN 20 AND 22 THEN 'unemployed' ELSE 'other' END AS outcome
  FROM s a JOIN s b ON a.CPSIDV = b.CPSIDV AND b.YEAR = a.YEAR + 1
  JOIN occupations o ON o.OCC = a.OCC AND o.entry_educ < 111 LEFT JOIN occupations p ON p.OCC = b.OCC
  WHERE a.AGE BETWEEN 22 AND 27 AND a.EDUC >= 111 AND a.EMPSTAT IN (10, 12)),
g AS (SELECT YEAR, outcome, COUNT(*) AS persons, CAST(SUM(w) AS DOUBLE) AS weighted FROM m GROUP BY ALL)
SELECT *, ROUND(100.0 * weighted / NULLIF(SUM(weighted) OVER (PARTITION BY YEAR), 0), 1) AS share_pct
FROM g ORDER BY YEAR, outcome
"""


def linked_weights(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Persons linked into the next survey, with weights that make them stand for their whole survey again.

    People who move away drop out of the panel, so the linked ones are no fair sample.  Their
    weights are raked by age, sex, degree and employment status to the totals of all persons of
    their survey.  Classes without any linked person are left out of the totals.  Where no such
    weights exist, a year's are null.
    """
    weight = F.col(spec.weight)

    def classes(side: str = "") -> list[Column]:
        """Age from 22, 28, 35 and 51, sex, degree and status; an unknown age or sex is a class of its own."""
        age = F.col(f"AGE{side}")
        band = sum(((age >= edge).cast("int") for edge in (28, 35, 51)), (age >= 22).cast("int"))
        return [F.coalesce(band, F.lit(-1)).alias("_age"), F.coalesce(f"SEX{side}", F.lit(-1)).alias("_sex"),
                F.coalesce(F.col(f"EDUC{side}") >= spec.grad_min, F.lit(False)).alias("_degree"), labour_status(f"EMPSTAT{side}", spec).alias("_status")]

    names = ["_age", "_sex", "_degree", "_status"]
    pairs = consecutive_pairs(persons, "CPSIDV", ["AGE", "SEX", "EDUC", "EMPSTAT", "ASECWT"], spec=spec)
    linked = pairs.where("ASECWT_1 > 0").select("CPSIDV", "YEAR", F.col("ASECWT_1").alias("ASECWT"), *classes("_1"))
    base = (dedupe_persons(persons.where(weight > 0), spec)
            .select("YEAR", F.lit(None).cast("double").alias("own"), weight.alias("all"), *classes()))
    cells = (base.unionByName(linked.select("YEAR", F.col("ASECWT").alias("own"), F.lit(None).cast("double").alias("all"), *names))
             .groupBy("YEAR", *names).agg(F.coalesce(weight_total("own"), F.lit(0.0)).alias("own"), F.coalesce(weight_total("all"), F.lit(0.0)).alias("all")))
    by_year: dict[int, list] = {}
    for row in cells.collect():  # some hundred cells a year
        by_year.setdefault(row["YEAR"], []).append(row)
    rows = []
    for year, found in by_year.items():
        seen = [{r[c] for r in found if r["own"] > 0} for c in names]
        kept = [r for r in found if all(r[c] in own for c, own in zip(names, seen))]
        if kept:
            factors = raking_factors(numbered([[r[c] for r in kept] for c in names]), np.array([r["own"] for r in kept]), np.array([r["all"] for r in kept]))
            rows += [(year, *[r[c] for c in names], None if factors is None else float(factors[i])) for i, r in enumerate(kept)]
    table = persons.sparkSession.createDataFrame(rows, "YEAR long, _age int, _sex long, _degree boolean, _status string, _factor double")
    return linked.join(F.broadcast(table), ["YEAR", *names], "left").select("CPSIDV", "YEAR", "ASECWT", (F.col("ASECWT") * F.col("_factor")).alias("link_weight"))
