"""Wage distributions: medians by occupation, weighted deciles, histograms and rankings.

Wages are whole dollars, so the number of distinct wage values is bounded
whatever the table size; the weighted quantiles still go through the
distributed exact-quantile operator so that no year's values meet in one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions import predicates as P
from tallyloom.functions.estimators import exact_median, percent, weight_total, weighted_mean, weighted_rate
from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.operators.medians import with_medians
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.sketches import approximate_quantiles
from tallyloom.sources.codebook import codebook_value_labels, newest_codebook

DECILES = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def employed_adult_wages(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Employed people aged 22 or over with a valid wage."""
    return persons.where(P.all_of(P.adult(spec), P.employed(spec), P.valid_wage(spec)))


def occupation_wage_medians(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Median wage, sample size and weight of employed adults per occupation and year."""
    return (employed_adult_wages(persons, spec)
            .groupBy("YEAR", "OCC")
            .agg(F.count(F.lit(1)).alias("rows"),
                 exact_median("INCWAGE").alias("median_wage"),
                 weight_total(spec.weight).alias("weighted"))
            .orderBy("YEAR", F.col("OCC").asc_nulls_last()))


OCCUPATION_WAGE_MEDIANS_SQL = """
SELECT YEAR, OCC, COUNT(*) AS rows, ROUND(MEDIAN(INCWAGE), 0) AS median_wage,
  CAST(SUM(CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE) AS weighted
FROM persons
WHERE AGE >= 22 AND EMPSTAT IN (10, 12) AND INCWAGE > 0 AND INCWAGE NOT IN (99999998, 99999999)
GROUP BY YEAR, OCC ORDER BY YEAR, OCC NULLS LAST
"""


def weighted_wage_deciles(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Exact weighted wage deciles of employed adults per year (rows with a positive weight)."""
    rows = employed_adult_wages(persons, spec).where(P.has_weight(spec))
    return (exact_quantiles(rows, ["YEAR"], "INCWAGE", DECILES, method="weighted", weight=spec.weight)
            .select("YEAR", "q", F.col("value").alias("wage"))
            .orderBy("YEAR", "q"))


_WEIGHTED_Q_SQL = """
WITH c AS (
  SELECT YEAR, INCWAGE, SUM(CAST(ASECWT AS DECIMAL(18,4))) AS m FROM persons
  WHERE {cohort} AND INCWAGE > 0 AND INCWAGE NOT IN (99999998, 99999999)
    AND ASECWT IS NOT NULL AND ASECWT > 0
  GROUP BY YEAR, INCWAGE),
cum AS (
  SELECT *, SUM(m) OVER (PARTITION BY YEAR ORDER BY INCWAGE) AS cum, SUM(m) OVER (PARTITION BY YEAR) AS total
  FROM c),
qs AS (SELECT UNNEST({qs}) AS q)
"""

WEIGHTED_WAGE_DECILES_SQL = _WEIGHTED_Q_SQL.format(
    cohort="AGE >= 22 AND EMPSTAT IN (10, 12)",
    qs="[0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]") + """
SELECT YEAR, CAST(q AS DOUBLE) AS q, MIN(INCWAGE) AS wage
FROM cum, qs WHERE cum >= CAST(q AS DECIMAL(6,5)) * total
GROUP BY YEAR, q ORDER BY YEAR, q
"""


def weighted_median_wages(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted median wage of employed young graduates per year, with the sample size."""
    cohort = P.all_of(P.young(spec), P.graduate(spec), P.employed(spec), P.valid_wage(spec),
                      P.has_weight(spec))
    rows = persons.where(cohort)
    med = exact_quantiles(rows, ["YEAR"], "INCWAGE", [0.5], method="weighted", weight=spec.weight)
    counts = rows.groupBy("YEAR").agg(F.count(F.lit(1)).alias("rows"))
    return (med.join(counts, "YEAR")
            .select("YEAR", F.col("value").alias("weighted_median_wage"), "rows")
            .orderBy("YEAR"))


WEIGHTED_MEDIAN_WAGES_SQL = _WEIGHTED_Q_SQL.format(
    cohort="AGE BETWEEN 22 AND 27 AND EDUC >= 111 AND EMPSTAT IN (10, 12)", qs="[0.5]") + """
, n AS (
  SELECT YEAR, COUNT(*) AS rows FROM persons
  WHERE AGE BETWEEN 22 AND 27 AND EDUC >= 111 AND EMPSTAT IN (10, 12)
    AND INCWAGE > 0 AND INCWAGE NOT IN (99999998, 99999999) AND ASECWT IS NOT NULL AND ASECWT > 0
  GROUP BY YEAR)
SELECT YEAR, MIN(INCWAGE) AS weighted_median_wage, ANY_VALUE(rows) AS rows
FROM cum JOIN n USING (YEAR), qs WHERE cum >= CAST(q AS DECIMAL(6,5)) * total
GROUP BY YEAR ORDER BY YEAR
"""


def wage_quantiles_approx(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Approximate wage deciles per year, from sketches of a size that doesn't grow with the table."""
    per_year = approximate_quantiles(employed_adult_wages(persons, spec), ["YEAR"], "INCWAGE", DECILES)
    return (per_year.select("YEAR", F.posexplode("quantiles").alias("i", "wage"))
            .select("YEAR", F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("i") + 1).alias("q"),
                    F.col("wage").cast("bigint").alias("wage"))
            .orderBy("YEAR", "q"))


def wage_histogram(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC, width: int = 10000,
                   top: int = 200000) -> DataFrame:
    """Employed adults' wages in fixed-width bins per year, counted and weighted; a top-coded last bin."""
    bin_start = F.least(F.floor(F.col("INCWAGE") / width) * width, F.lit(top)).cast("bigint")
    return (employed_adult_wages(persons, spec)
            .groupBy("YEAR", bin_start.alias("bin_start"))
            .agg(F.count(F.lit(1)).alias("rows"), weight_total(spec.weight).alias("weighted"))
            .orderBy("YEAR", "bin_start"))


WAGE_HISTOGRAM_SQL = """
SELECT YEAR, CAST(LEAST(FLOOR(INCWAGE / 10000) * 10000, 200000) AS BIGINT) AS bin_start,
  COUNT(*) AS rows, CAST(SUM(CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE) AS weighted
FROM persons
WHERE AGE >= 22 AND EMPSTAT IN (10, 12) AND INCWAGE > 0 AND INCWAGE NOT IN (99999998, 99999999)
GROUP BY ALL ORDER BY YEAR, bin_start
"""


def occupation_labels(codebook_vars: DataFrame) -> DataFrame:
    """OCC code value to label, from the newest codebook (one label per code)."""
    labels = codebook_value_labels(newest_codebook(codebook_vars))
    return (labels.where((F.col("var_name") == "OCC") & F.col("code_value").isNotNull())
            .groupBy(F.col("code_value").alias("OCC"))
            .agg(F.min("label").alias("label")))


def top_occupations_young_grads(persons: DataFrame, codebook_vars: DataFrame, n: int = 10,
                                spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The ``n`` occupations employing the most young graduates by weight each year.

    Ranking runs over the per-(year, occupation) totals, a table of at most
    years x occupation codes rows; the codebook labels are a small broadcast.
    """
    cohort = P.all_of(P.young(spec), P.graduate(spec), P.employed(spec))
    per_occ = (persons.where(cohort)
               .groupBy("YEAR", "OCC")
               .agg(F.coalesce(weight_total(spec.weight), F.lit(0.0)).alias("weighted")))
    ranking = Window.partitionBy("YEAR").orderBy(F.desc("weighted"), F.col("OCC").asc_nulls_last())
    ranked = (per_occ
              .withColumn("rank", F.row_number().over(ranking))
              .withColumn("share_pct", percent(F.col("weighted"),
                                               F.sum("weighted").over(Window.partitionBy("YEAR"))))
              .where(F.col("rank") <= n))
    return (ranked.join(F.broadcast(occupation_labels(codebook_vars)), "OCC", "left")
            .select("YEAR", F.col("rank").cast("int").alias("rank"), "OCC", "label", "weighted", "share_pct")
            .orderBy("YEAR", "rank"))


TOP_OCCUPATIONS_YOUNG_GRADS_SQL = """
WITH o AS (
  SELECT YEAR, OCC, COALESCE(CAST(SUM(CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE), 0) AS weighted
  FROM persons WHERE AGE BETWEEN 22 AND 27 AND EDUC >= 111 AND EMPSTAT IN (10, 12)
  GROUP BY YEAR, OCC),
r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY YEAR ORDER BY weighted DESC, OCC NULLS LAST) AS rk,
    ROUND(100.0 * weighted / NULLIF(SUM(weighted) OVER (PARTITION BY YEAR), 0), 1) AS share_pct
  FROM o),
lab AS (
  SELECT TRY_CAST(c.code AS BIGINT) AS OCC, MIN(c.label) AS label
  FROM (SELECT UNNEST(categories) AS c FROM codebook_vars
        WHERE var_name = 'OCC' AND codebook_file = (SELECT MAX(codebook_file) FROM codebook_vars))
  WHERE regexp_full_match(c.code, '[0-9]+') GROUP BY 1)
SELECT YEAR, CAST(rk AS INTEGER) AS rank, r.OCC, lab.label, weighted, share_pct
FROM r LEFT JOIN lab ON r.OCC = lab.OCC
WHERE rk <= 10 ORDER BY YEAR, rank
"""


def real_wages(persons: DataFrame, price_index: DataFrame, base_year: int = 2023, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Young graduates' median and weighted mean wage in dollars of ``base_year``, rounded once, at the end.

    ``price_index`` has ``year, price_level``.  Wages were earned in the year before the survey,
    so that year's prices deflate them; a year without prices gives null wages.
    """
    cohort = P.all_of(P.young(spec), P.graduate(spec), P.employed(spec), P.valid_wage(spec))
    rows = persons.where(cohort)
    means = rows.groupBy("YEAR").agg(weighted_mean("INCWAGE", spec.weight, digits=None).alias("mean"))
    wages = with_medians(means, rows, ["YEAR"], "INCWAGE", {"median": None}).withColumn("wage_year", F.col("YEAR") - 1)
    base = price_index.where(F.col("year") == base_year).select("price_level").scalar()
    factors = price_index.select(F.col("year").alias("wage_year"), F.try_divide(base, F.col("price_level")).alias("factor"))  # a row a year
    real = lambda wage: F.round(F.col("factor") * F.col(wage))
    return (wages.join(F.broadcast(factors), "wage_year", "left")
            .select("YEAR", "wage_year", real("median").alias("real_median_wage"), real("mean").alias("real_weighted_mean_wage"))
            .orderBy("YEAR"))


REAL_WAGES_SQL = """
WITH w AS (
  SELECT YEAR, YEAR - 1 AS wage_year, MEDIAN(INCWAGE) AS med,
    CAST(SUM(CAST(INCWAGE AS DECIMAL(20,0)) * CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE)
      / NULLIF(CAST(SUM(CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE), 0) AS mean
  FROM persons
  WHERE AGE BETWEEN 22 AND 27 AND EDUC >= 111 AND EMPSTAT IN (10, 12)
    AND INCWAGE > 0 AND INCWAGE NOT IN (99999998, 99999999)
  GROUP BY YEAR),
f AS (
  SELECT year AS wage_year, (SELECT price_level FROM price_index WHERE year = 2023) / NULLIF(price_level, 0) AS factor
  FROM price_index)
SELECT YEAR, wage_year, ROUND(factor * med, 0) AS real_median_wage, ROUND(factor * mean, 0) AS real_weighted_mean_wage
FROM w LEFT JOIN f USING (wage_year) ORDER BY YEAR
"""


def degree_mismatch_by_occupation(persons: DataFrame, occupations: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Weighted share of employed young graduates whose occupation asks for less than a degree, by year.

    ``occupations`` has ``OCC, entry_educ``.  Graduates in an occupation that it lacks, or whose
    entry education it doesn't know, are counted apart and take no part in the share.
    """
    graduates = persons.where(P.all_of(P.young(spec), P.graduate(spec), P.employed(spec)))
    # One row for each occupation code.
    rows = graduates.join(F.broadcast(occupations.select("OCC", "entry_educ")), "OCC", "left")
    known = F.col("entry_educ").isNotNull()
    return (rows.groupBy("YEAR")
            .agg(weighted_rate(F.col("entry_educ") < spec.grad_min, known, spec.weight).alias("mismatch_pct"),
                 F.count_if(known).alias("classified_rows"), F.count_if(~known).alias("unclassified_rows"))
            .orderBy("YEAR"))


DEGREE_MISMATCH_BY_OCCUPATION_SQL = """
WITH g AS (
  SELECT YEAR, entry_educ, CAST(ASECWT AS DECIMAL(18,4)) AS w
  FROM persons LEFT JOIN occupations USING (OCC)
  WHERE AGE BETWEEN 22 AND 27 AND EDUC >= 111 AND EMPSTAT IN (10, 12))
SELECT YEAR,
  ROUND(100.0 * CAST(SUM(w) FILTER (WHERE entry_educ < 111) AS DOUBLE)
        / NULLIF(CAST(SUM(w) FILTER (WHERE entry_educ IS NOT NULL) AS DOUBLE), 0), 1) AS mismatch_pct,
  COUNT(entry_educ) AS classified_rows, COUNT(*) - COUNT(entry_educ) AS unclassified_rows
FROM g GROUP BY YEAR ORDER BY YEAR
"""
