"""Reports that combine the labour-market answers.

The long report unpivots each answer and stacks them; the side-by-side
findings pivot a few headline metrics to one column per compared year.
Every input is a per-year result of a handful of rows, so the unions,
pivots and joins here are tiny.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import predicates as P
from tallyloom.functions.estimators import rounded_difference, weighted_mean, weighted_rate
from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.operators.medians import with_medians
from tallyloom.plans import labour as L

REPORT_COLUMNS = ["question", "YEAR", "segment", "metric", "value"]


def _long(df: DataFrame, question: str, segment: str | None = None) -> DataFrame:
    """One row per result column other than YEAR (and the segment column)."""
    measures = [c for c in df.columns if c not in ("YEAR", segment)]
    seg = F.col(segment) if segment else F.lit(None).cast("string")
    stacked = F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in measures]))
    return df.select(F.lit(question).alias("question"), "YEAR", seg.alias("segment"),
                     stacked.alias("m")).select("question", "YEAR", "segment", "m.metric", "m.value")


def per_year_answers(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every per-year labour answer: one aggregation over the whole table, and one for the median wages.

    Each question's cohort is applied inside its aggregates, and a count of
    its cohort rows (``n_young``, ``n_adult``, ``n_q3``, ``n_q4``, ``n_q6``)
    tells whether that question's own query would return the year.
    """
    young, adult = P.young(spec), P.adult(spec)
    unemp, in_lf, emp = P.unemployed(spec), P.in_labour_force(spec), P.employed(spec)
    grad_emp = P.graduate(spec) & emp
    q3 = young & grad_emp & P.valid_wage(spec)
    q4 = young & grad_emp & P.valid_hours(spec)
    q6 = grad_emp & P.valid_wage(spec)
    w = spec.weight
    young_rate = weighted_rate(unemp & young, in_lf & young, w)
    adult_rate = weighted_rate(unemp & adult, in_lf & adult, w)
    answers = persons.groupBy("YEAR").agg(
        F.count_if(young).alias("n_young"), F.count_if(adult).alias("n_adult"),
        F.count_if(q3).alias("n_q3"), F.count_if(q4).alias("n_q4"), F.count_if(q6).alias("n_q6"),
        young_rate.alias("young_unemp_pct"),
        adult_rate.alias("all_unemp_pct"),
        weighted_mean(F.when(q3, F.col("INCWAGE")), w).alias("weighted_mean_wage"),
        weighted_rate(q4 & P.part_time(spec), q4, w).alias("part_time_pct"),
        weighted_rate(young & emp, young, w).alias("emp_pop_pct"))
    # The cohort of the third question is the young half of the sixth's.
    medians = with_medians(answers, persons.where(q6), ["YEAR"], "INCWAGE", {"young": young, "established": P.established(spec)})
    return medians.select(*answers.columns, F.round("young").alias("median_wage"), F.round("young").alias("young_grad_wage"),
                          F.round("established").alias("estab_grad_wage"))


def labour_report(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """All eight labour-market answers as one long table: question, year, segment, metric, value.

    Three scans instead of eight: every per-year answer but the medians comes
    from one aggregation over the whole table, each question's cohort applied inside
    its aggregates rather than as a row filter, with a count of its cohort
    rows so that a year appears for a question exactly when its own query
    would return it.  Only the by-sex answer (Q7), keyed differently, has
    its own aggregation.  Values equal those of the single-question
    functions: the same estimators over the same rows.
    """
    per_year = per_year_answers(persons, spec)
    answers = [  # question, metric, column, cohort row count that makes the year present
        ("Q1", "young_unemp_pct", "young_unemp_pct", "n_young"),
        ("Q2", "all_unemp_pct", "all_unemp_pct", "n_adult"),
        ("Q3", "median_wage", "median_wage", "n_q3"),
        ("Q3", "weighted_mean_wage", "weighted_mean_wage", "n_q3"),
        ("Q4", "part_time_pct", "part_time_pct", "n_q4"),
        ("Q5", "emp_pop_pct", "emp_pop_pct", "n_young"),
        ("Q6", "young_grad_wage", "young_grad_wage", "n_q6"),
        ("Q6", "estab_grad_wage", "estab_grad_wage", "n_q6"),
        ("Q8", "young_pct", "young_unemp_pct", "n_adult"),
        ("Q8", "all_pct", "all_unemp_pct", "n_adult"),
    ]
    cells = [F.struct(F.lit(q).alias("question"), F.lit(m).alias("metric"),
                      F.col(c).cast("double").alias("value"), (F.col(n) > 0).alias("present"))
             for q, m, c, n in answers]
    gap = rounded_difference(F.col("young_unemp_pct"), F.col("all_unemp_pct"))
    cells.append(F.struct(F.lit("Q8").alias("question"), F.lit("gap_points").alias("metric"),
                          gap.cast("double").alias("value"), (F.col("n_adult") > 0).alias("present")))
    stacked = (per_year.select("YEAR", F.explode(F.array(*cells)).alias("c"))
               .where("c.present")
               .select(F.col("c.question").alias("question"), "YEAR",
                       F.lit(None).cast("string").alias("segment"),
                       F.col("c.metric").alias("metric"), F.col("c.value").alias("value")))
    by_sex = _long(L.young_unemployment_by_sex(persons, spec), "Q7", segment="sex")
    return stacked.unionByName(by_sex)


def findings_by_year(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Young rate, adult rate and young graduate median wage, the compared years side by side.

    Always three rows in the listed order; a year without a value gives NULL.
    The values come from :func:`per_year_answers`.
    """
    y0, y1 = spec.compared_years
    per_year = per_year_answers(persons.where(F.col("YEAR").isin(y0, y1)), spec)
    metrics = [("young_unemp_pct", "n_young"), ("all_unemp_pct", "n_adult"), ("median_wage", "n_q3")]

    def pick(metric: str, n: str, year: int):
        return F.max(F.when((F.col("YEAR") == year) & (F.col(n) > 0), F.col(metric).cast("double")))

    one = per_year.agg(*[pick(m, n, y).alias(f"{m}_{y}") for m, n in metrics for y in (y0, y1)])
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}_{y0}").alias(f"y{y0}"),
                              F.col(f"{m}_{y1}").alias(f"y{y1}")) for m, _ in metrics])
    return one.select(F.inline(rows))


def gap_change(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Whether the young-versus-adult unemployment gap widened between the compared years.

    One scan through :func:`per_year_answers`; the global aggregation over
    the per-year gaps always yields one row.
    """
    y0, y1 = spec.compared_years
    per_year = per_year_answers(persons.where(F.col("YEAR").isin(y0, y1)), spec)
    gap = rounded_difference(F.col("young_unemp_pct"), F.col("all_unemp_pct"))
    present = F.col("n_adult") > 0
    one = per_year.agg(F.max(F.when((F.col("YEAR") == y0) & present, gap)).alias(f"gap_{y0}"),
                       F.max(F.when((F.col("YEAR") == y1) & present, gap)).alias(f"gap_{y1}"))
    change = rounded_difference(F.col(f"gap_{y1}"), F.col(f"gap_{y0}"))
    return one.select(f"gap_{y0}", f"gap_{y1}", change.alias("change_points"),
                      (change > 0).alias("widened"))


def grad_wage_gap_change(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Gap between established and young graduates' median wages in both compared years, in one row.

    A year without one of the medians has no gap, and then there is no change either.
    """
    first, last = spec.compared_years
    wages = L.grad_wage_comparison(persons.where(F.col("YEAR").isin(first, last)), spec)
    gap = F.col("estab_grad_wage") - F.col("young_grad_wage")
    gaps = wages.agg(*[F.max(F.when(F.col("YEAR") == y, gap)).cast("double").alias(f"gap_{y}") for y in (first, last)])
    change = F.col(f"gap_{last}") - F.col(f"gap_{first}")
    return gaps.withColumn("change_dollars", change).withColumn("widened", F.col("change_dollars") > 0)


def published_answers(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """The labour report without rows that have no survey year, and without answers by sex that lack its label."""
    report = labour_report(persons.where(F.col("YEAR").isNotNull()), spec)
    return report.where("question <> 'Q7' OR segment IS NOT NULL")


def answer_revisions(persons: DataFrame, revised: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Published answers that a revised person table would add, remove, change or leave the same."""
    def answers(table: DataFrame, name: str) -> DataFrame:
        return published_answers(table, spec).select("question", "YEAR", "segment", "metric", F.struct("value").alias(name))

    key = REPORT_COLUMNS[:-1]
    both = answers(persons, "old").unionByName(answers(revised, "new"), allowMissingColumns=True)
    old, new = F.col("old.value"), F.col("new.value")
    status = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(old.eqNullSafe(new), "same").otherwise("changed"))
    return (both.groupBy(*key).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .select(*key, old.alias("old_value"), new.alias("new_value"), status.alias("status")))
