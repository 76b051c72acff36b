"""What lies behind the change between the two compared survey years.

Rows are reduced to one per occupation or per group of alike people in a single
aggregation; shares and effects are worked out on those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import predicates as P
from tallyloom.functions.estimators import percent, rounded_difference, weight_total
from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.plans.wages import occupation_labels


def young_share_by_occupation(persons: DataFrame, codebook_vars: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Young people's share of each occupation's workers in both compared years, and its change in points.

    Employed people aged 22 or over.  A year without weighted workers has no share.
    """
    years = spec.compared_years
    workers = persons.where(P.adult(spec) & P.employed(spec) & F.col("YEAR").isin(*years))

    def share(year: int) -> Column:
        now = F.col("YEAR") == year
        return percent(F.coalesce(weight_total(spec.weight, now & P.young(spec)), F.lit(0.0)), weight_total(spec.weight, now))

    first, last = (f"young_pct_{y}" for y in years)
    shares = workers.groupBy("OCC").agg(*[F.count_if(F.col("YEAR") == y).alias(f"rows_{y}") for y in years],
                                        *[share(y).alias(f"young_pct_{y}") for y in years])
    return (shares.join(F.broadcast(occupation_labels(codebook_vars)), "OCC", "left")
            .select("OCC", "label", *shares.columns[1:], rounded_difference(F.col(last), F.col(first)).alias("change_points")))


YOUNG_SHARE_BY_OCCUPATION_SQL = """
WITH w AS (
  SELECT OCC, YEAR, AGE <= 27 AS young, CAST(ASECWT AS DECIMAL(18,4)) AS w
  FROM persons WHERE AGE >= 22 AND EMPSTAT IN (10, 12) AND YEAR IN (2019, 2024)),
y AS (
  SELECT OCC, YEAR, COUNT(*) AS n,
    ROUND(100.0 * CAST(COALESCE(SUM(w) FILTER (WHERE young), 0) AS DOUBLE) / NULLIF(CAST(SUM(w) AS DOUBLE), 0), 1) AS pct
  FROM w GROUP BY OCC, YEAR),
lab AS (
  SELECT CAST(c.code AS BIGINT) AS OCC, MIN(c.label) AS label
  FROM (SELECT UNNEST(categories) AS c FROM codebook_vars
        WHERE var_name = 'OCC' AND codebook_file = (SELECT MAX(codebook_file) FROM codebook_vars))
  WHERE regexp_full_match(c.code, '[0-9]+') GROUP BY 1),
o AS (
  SELECT OCC, CAST(COALESCE(SUM(n) FILTER (WHERE YEAR = 2019), 0) AS BIGINT) AS rows_2019,
    CAST(COALESCE(SUM(n) FILTER (WHERE YEAR = 2024), 0) AS BIGINT) AS rows_2024,
    MAX(pct) FILTER (WHERE YEAR = 2019) AS young_pct_2019, MAX(pct) FILTER (WHERE YEAR = 2024) AS young_pct_2024
  FROM y GROUP BY OCC)
SELECT o.OCC, label, rows_2019, rows_2024, young_pct_2019, young_pct_2024,
  ROUND(young_pct_2024 - young_pct_2019, 1) AS change_points
FROM o LEFT JOIN lab ON o.OCC = lab.OCC
"""


def young_unemployment_decomposition(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The change in young unemployment, split by age, sex and education into a mix and a rate effect.

    A group's mix effect is its change in size at its average rate, its rate effect the change
    of its rate at its average size; together they add up to the whole change.  A group that one
    year lacks takes the other year's rate.  Without members in both years there are no rows.
    """
    years = spec.compared_years
    members = persons.where(P.all_of(P.young(spec), P.in_labour_force(spec), P.has_weight(spec), F.col("YEAR").isin(*years)))
    groups = members.groupBy("AGE", "SEX", "EDUC").agg(*[
        F.coalesce(weight_total(spec.weight, now & of), F.lit(0.0)).alias(f"_{name}_{y}")
        for y in years for now in [F.col("YEAR") == y] for name, of in (("all", F.lit(True)), ("out", P.unemployed(spec)))])
    everyone = Window.partitionBy()  # groups are few: ages, sexes and education codes
    for y in years:
        groups = groups.withColumn(f"_total_{y}", F.sum(f"_all_{y}").over(everyone))
    own = {y: F.try_divide(F.lit(100.0) * F.col(f"_out_{y}"), F.col(f"_all_{y}")) for y in years}
    first, last = years
    found = groups.where((F.col(f"_total_{first}") > 0) & (F.col(f"_total_{last}") > 0)).select(
        "AGE", "SEX", "EDUC", *[(F.col(f"_all_{y}") / F.col(f"_total_{y}")).alias(f"share_{y}") for y in years],
        F.coalesce(own[first], own[last]).alias(f"rate_{first}"), F.coalesce(own[last], own[first]).alias(f"rate_{last}"))

    def effect(changed: str, held: str) -> Column:
        return (F.col(f"{changed}_{last}") - F.col(f"{changed}_{first}")) * (F.col(f"{held}_{first}") + F.col(f"{held}_{last}")) / 2

    return found.select("*", effect("share", "rate").alias("mix_effect"), effect("rate", "share").alias("rate_effect"))
