"""Statistical models of unemployment: a weighted logit, risk scores and bootstrap errors."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tallyloom.functions import predicates as P
from tallyloom.functions.estimators import WEIGHT_DECIMAL, percent
from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.operators.logit import fit_logit, linear_predictor
from tallyloom.plans.labour import young_unemployment


def logit_sample(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Labour-force members aged 22+, positive weight, sex 1 or 2, known education."""
    return persons.where(P.all_of(P.adult(spec), P.in_labour_force(spec), P.has_weight(spec),
                                  P.code_set("SEX", (1, 2)), F.col("EDUC").isNotNull()))


def logit_terms(years: list[int], spec: SurveySpec = DEFAULT_SPEC) -> list[tuple[str, Column]]:
    """Indicator terms: young, grad, female and one per survey year but the first."""
    terms = [("young", P.young(spec)), ("grad", P.graduate(spec)), ("female", F.col("SEX") == 2)]
    terms += [(f"year_{y}", F.col("YEAR") == y) for y in sorted(years)[1:]]
    return terms


def fitted_unemployment_model(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC):
    """The sample, its terms and the fitted coefficients (None for all when separable)."""
    sample = logit_sample(persons, spec)
    years = [int(r[0]) for r in sample.select("YEAR").distinct().collect()]
    terms = logit_terms(years, spec)
    coefs = fit_logit(sample, terms, P.unemployed(spec), F.col(spec.weight))
    return sample, terms, coefs


def unemployment_logit(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted logistic model of unemployment from youth, degree, sex and survey year.

    The person table is reduced by Spark to weighted cell totals (at most
    2^3 x years cells); Newton's method runs on those.
    """
    _, _, coefs = fitted_unemployment_model(persons, spec)
    schema = StructType([StructField("term", StringType()), StructField("coefficient", DoubleType())])
    return persons.sparkSession.createDataFrame(list(coefs.items()), schema)


def unemployment_risk_scores(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Each labour-force member's fitted probability of unemployment under the logit model.

    Scoring is a Column expression with the coefficients as literals, so it
    runs on the executors over every row of the sample.  Separable data give
    NULL scores.
    """
    sample, terms, coefs = fitted_unemployment_model(persons, spec)
    if coefs["intercept"] is None:
        score = F.lit(None).cast("double")
    else:
        score = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_predictor(terms, coefs)))
    return sample.select("YEAR", "SERIAL", "PERNUM", score.alias("score"))


def _poisson_one(u: Column, max_k: int = 18) -> Column:
    """Poisson(1) draw from a uniform u by inverting its cumulative distribution.

    Draws above ``max_k`` are rarer than the 53 bits of ``u`` can tell.
    """
    cdf, term, out = 0.0, math.exp(-1.0), None
    for k in range(max_k):
        cdf += term
        term /= (k + 1)
        out = F.when(u < cdf, F.lit(k)) if out is None else out.when(u < cdf, F.lit(k))
    return out.otherwise(F.lit(max_k))


def bootstrap_standard_errors(persons: DataFrame, replicates: int = 200, seed: int = 20240301,
                              level: float = 0.95, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Bootstrap standard error and percentile interval of the yearly young unemployment rate.

    A Poisson bootstrap that resamples households: each household gets, per
    replicate, a Poisson(1) multiplier derived from a hash of (year, serial,
    replicate, seed), so replicates are reproducible.  Persons are first
    summed to their household; households without anyone in the labour force
    change no replicate and drop out.  The per-(year, replicate) totals are
    combined map-side, so only years x replicates partial sums are shuffled.
    """
    weight = F.col(spec.weight)
    homes = (persons.where(P.young(spec)).groupBy("YEAR", "SERIAL")
             .agg(F.sum(F.when(P.unemployed(spec), weight)).alias("_out"), F.sum(F.when(P.in_labour_force(spec), weight)).alias("_all"))
             .where("_out IS NOT NULL OR _all IS NOT NULL"))
    rep = homes.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
    h = F.xxhash64("YEAR", "SERIAL", "rep", F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    times = _poisson_one(u)
    per_rep = (rep.groupBy("YEAR", "rep")
               .agg(F.sum(times * F.col("_out")).alias("U"), F.sum(times * F.col("_all")).alias("D"))
               .withColumn("rate", F.try_divide(F.lit(100.0) * F.col("U"), F.col("D"))))
    alpha = (1.0 - level) / 2.0
    spread = (per_rep.groupBy("YEAR")
              .agg(F.count("rate").alias("replicates"),
                   F.stddev_samp("rate").alias("se"),
                   F.percentile("rate", F.array(F.lit(alpha), F.lit(1.0 - alpha))).alias("ci")))
    point = young_unemployment(persons, spec)
    return (point.join(spread, "YEAR", "left")
            .select("YEAR", "young_unemp_pct", "replicates",
                    F.round("se", 3).alias("se_points"),
                    F.round(F.col("ci")[0], 2).alias("ci_low"),
                    F.round(F.col("ci")[1], 2).alias("ci_high"))
            .orderBy("YEAR"))



def unemployment_linearized_errors(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Standard error of the yearly young unemployment rate by Taylor linearisation, in percentage points.

    Households are the sampling units: each adds the square of what its members move the rate by.
    A year with fewer than two weighted households, or without a rate, has no error.
    """
    young, weight = P.young(spec), F.col(spec.weight).cast(WEIGHT_DECIMAL)
    homes = persons.groupBy(*spec.household_key).agg(
        F.sum(F.when(young & P.unemployed(spec), weight)).alias("_out"),
        F.sum(F.when(young & P.in_labour_force(spec), weight)).alias("_all"),
        F.count(spec.weight).alias("_weights"), F.count_if(young).alias("_young"))
    years = (homes.groupBy("YEAR")
             .agg(F.sum("_out").cast("double").alias("_U"), F.sum("_all").cast("double").alias("_D"),
                  F.count_if(F.col("_weights") > 0).alias("_n"), F.sum("_young").alias("_rows"))
             .where("_rows > 0"))
    rate = F.try_divide(F.lit(100.0) * F.col("_U"), F.col("_D"))
    part = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    moved = F.try_divide(F.lit(100.0) * part("_out") - rate * part("_all"), F.col("_D"))
    factor = F.try_divide(F.col("_n").cast("double"), F.col("_n") - 1)
    return (homes.join(F.broadcast(years), "YEAR")  # one row a year
            .groupBy("YEAR", "_U", "_D", "_n").agg(F.sum(moved * moved).alias("_squares"))
            .select("YEAR", percent(F.col("_U"), F.col("_D")).alias("young_unemp_pct"),
                    F.when(F.col("_n") >= 2, F.sqrt(factor * F.col("_squares"))).alias("standard_error"))
            .orderBy("YEAR"))


UNEMPLOYMENT_LINEARIZED_ERRORS_SQL = """
WITH p AS (
  SELECT YEAR, SERIAL, ASECWT, AGE BETWEEN 22 AND 27 AS young, COALESCE(ASECWT, 0) AS w,
    CASE WHEN EMPSTAT IN (20, 21, 22) THEN 1 ELSE 0 END AS u, CASE WHEN LABFORCE = 2 THEN 1 ELSE 0 END AS l
  FROM persons),
t AS (
  SELECT YEAR, SUM(w * l) AS d, 100 * SUM(w * u) / NULLIF(SUM(w * l), 0) AS r, COUNT(ASECWT) FILTER (WHERE u = 1) AS found
  FROM p WHERE young GROUP BY YEAR),
n AS (SELECT YEAR, COUNT(DISTINCT SERIAL) AS n FROM p WHERE ASECWT IS NOT NULL GROUP BY YEAR),
z AS (
  SELECT YEAR, SERIAL, SUM(w * (100 * u - r * l)) / ANY_VALUE(NULLIF(d, 0)) AS z
  FROM p JOIN t USING (YEAR) WHERE young GROUP BY YEAR, SERIAL)
SELECT YEAR, CASE WHEN ANY_VALUE(found) > 0 THEN ROUND(ANY_VALUE(r), 1) END AS young_unemp_pct,
  CASE WHEN ANY_VALUE(found) > 0 AND ANY_VALUE(n) > 1
       THEN SQRT(ANY_VALUE(n) / (ANY_VALUE(n) - 1) * SUM(z * z)) END AS standard_error
FROM z JOIN t USING (YEAR) LEFT JOIN n USING (YEAR) GROUP BY YEAR ORDER BY YEAR
"""


def gap_change_significance(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Whether the gap between young and adult unemployment changed by more than sampling error, in one row.

    Households are the sampling units, as in :func:`unemployment_linearized_errors`: each adds the
    square of what its members move the gap by.  The two surveys are taken as independent.  A year
    without a gap, or with fewer than two weighted households, leaves the verdict open (null).
    """
    first, last = spec.compared_years
    weight = F.col(spec.weight).cast(WEIGHT_DECIMAL)
    groups = {"young": P.young(spec), "all": P.adult(spec)}
    sums = {f"{name}_{part}": F.sum(F.when(who & status, weight))
            for name, who in groups.items() for part, status in (("out", P.unemployed(spec)), ("in", P.in_labour_force(spec)))}
    homes = (persons.where(F.col("YEAR").isin(first, last)).groupBy(*spec.household_key)
             .agg(*[c.alias(name) for name, c in sums.items()], F.count(spec.weight).alias("weights")))
    years = homes.groupBy("YEAR").agg(*[F.sum(name).cast("double").alias(f"year_{name}") for name in sums],
                                      F.count_if(F.col("weights") > 0).alias("n"))
    rate = {name: F.try_divide(F.lit(100.0) * F.col(f"year_{name}_out"), F.col(f"year_{name}_in")) for name in groups}
    own = lambda c: F.coalesce(F.col(c).cast("double"), F.lit(0.0))
    moved = {name: F.try_divide(F.lit(100.0) * own(f"{name}_out") - rate[name] * own(f"{name}_in"), F.col(f"year_{name}_in")) for name in groups}
    move = moved["young"] - moved["all"]
    errors = (homes.join(F.broadcast(years), "YEAR").groupBy("YEAR", "n", (rate["young"] - rate["all"]).alias("gap"))  # two years
              .agg(F.sum(move * move).alias("squares"))
              .withColumn("variance", F.when(F.col("n") >= 2, F.col("squares") * F.try_divide(F.col("n").cast("double"), F.col("n") - 1))))
    at = lambda value, year: F.max(F.when(F.col("YEAR") == year, F.col(value)))
    one = errors.agg(at("gap", first).alias("a"), at("gap", last).alias("b"), at("variance", first).alias("va"), at("variance", last).alias("vb"))
    one = one.select(F.col("a").alias(f"gap_{first}"), F.col("b").alias(f"gap_{last}"), (F.col("b") - F.col("a")).alias("change_points"),
                     F.sqrt(F.col("va") + F.col("vb")).alias("standard_error"))
    side = 1.96 * F.col("standard_error")
    return (one.withColumn("low", F.col("change_points") - side).withColumn("high", F.col("change_points") + side)
            .withColumn("verdict", F.when(F.col("low") > 0, "widened").when(F.col("high") < 0, "narrowed").when(F.col("low").isNotNull(), "unclear")))


GAP_CHANGE_SIGNIFICANCE_SQL = """
WITH p AS (
  SELECT YEAR, SERIAL, AGE BETWEEN 22 AND 27 AS young, COALESCE(ASECWT, 0) AS w, ASECWT,
    CASE WHEN EMPSTAT IN (20, 21, 22) THEN 1 ELSE 0 END AS u, CASE WHEN LABFORCE = 2 THEN 1 ELSE 0 END AS l
  FROM persons WHERE AGE >= 22 AND YEAR IN (2019, 2024)),
t AS (
  SELECT YEAR, SUM(w * l) AS da, 100 * SUM(w * u) / NULLIF(SUM(w * l), 0) AS ra,
    SUM(w * l) FILTER (WHERE young) AS dy, 100 * SUM(w * u) FILTER (WHERE young) / NULLIF(SUM(w * l) FILTER (WHERE young), 0) AS ry,
    COUNT(ASECWT) FILTER (WHERE young AND u = 1) > 0 AS found
  FROM p GROUP BY YEAR),
n AS (SELECT YEAR, COUNT(DISTINCT SERIAL) AS n FROM persons WHERE ASECWT IS NOT NULL GROUP BY YEAR),
z AS (
  SELECT YEAR, SERIAL, COALESCE(SUM(w * (100 * u - ry * l)) FILTER (WHERE young), 0) / ANY_VALUE(NULLIF(dy, 0))
    - SUM(w * (100 * u - ra * l)) / ANY_VALUE(NULLIF(da, 0)) AS z
  FROM p JOIN t USING (YEAR) GROUP BY YEAR, SERIAL),
v AS (
  SELECT YEAR, CASE WHEN ANY_VALUE(found) THEN ANY_VALUE(ry - ra) END AS gap,
    CASE WHEN ANY_VALUE(found) AND ANY_VALUE(n) > 1 THEN ANY_VALUE(n) / (ANY_VALUE(n) - 1) * SUM(z * z) END AS variance
  FROM z JOIN t USING (YEAR) LEFT JOIN n USING (YEAR) GROUP BY YEAR)
SELECT a.gap AS gap_2019, b.gap AS gap_2024, b.gap - a.gap AS change_points, SQRT(a.variance + b.variance) AS standard_error
FROM (SELECT 1) LEFT JOIN v a ON a.YEAR = 2019 LEFT JOIN v b ON b.YEAR = 2024
"""
