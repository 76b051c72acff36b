"""Row predicates and recodes that define survey cohorts.

Each helper returns a ``Column`` so predicates combine with ``&`` and stay
inside whole-stage codegen; filters built from them are pushed to the
Parquet scan when used in ``where``.  A NULL code meets no condition: every
predicate here evaluates to NULL (treated as false) on a NULL input.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec


def age_band(lo: int, hi: int, age: str = "AGE") -> Column:
    """Ages from ``lo`` to ``hi``, both included."""
    return F.col(age).between(lo, hi)


def at_least(column: str, value) -> Column:
    """One-sided threshold ``column >= value``."""
    return F.col(column) >= value


def code_range(column: str, lo: int, hi: int) -> Column:
    """Half-open code family ``lo <= column < hi``."""
    c = F.col(column)
    return (c >= lo) & (c < hi)


def code_set(column: str, codes: Iterable[int]) -> Column:
    """Membership in a list of integer codes."""
    return F.col(column).isin(list(codes))


def exclude_sentinels(column: str, codes: Iterable[int]) -> Column:
    """Not one of the in-band missing codes and not NULL."""
    c = F.col(column)
    return c.isNotNull() & ~c.isin(list(codes))


def code_equals(column: str, value) -> Column:
    return F.col(column) == value


def all_of(*predicates: Column) -> Column:
    """Conjunction of predicates defining a subpopulation."""
    out = predicates[0]
    for p in predicates[1:]:
        out = out & p
    return out


def label_codes(column: str, mapping: Mapping[int, str]) -> Column:
    """Simple CASE from code to label; unmapped codes give NULL."""
    c = F.col(column)
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, F.lit(label)) if out is None else out.when(c == code, F.lit(label))
    return out


def five_year_band(age: str = "AGE") -> Column:
    """Start of the five-year age band: 5 * floor(AGE / 5)."""
    return (F.floor(F.col(age) / 5) * 5).cast("bigint")


# Named cohorts built from a spec.

def young(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return age_band(*spec.young)


def adult(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return at_least("AGE", spec.adult_min)


def established(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return age_band(*spec.established)


def employed(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return code_set("EMPSTAT", spec.employed_codes)


def unemployed(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return code_set("EMPSTAT", spec.unemployed_codes)


def in_labour_force(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return code_equals("LABFORCE", spec.in_labour_force)


def graduate(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return at_least("EDUC", spec.grad_min)


def valid_wage(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return exclude_sentinels("INCWAGE", spec.wage_sentinels) & (F.col("INCWAGE") > 0)


def valid_hours(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return exclude_sentinels("UHRSWORKT", spec.hours_sentinels)


def part_time(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    return F.col("UHRSWORKT") < spec.part_time_below


def has_weight(spec: SurveySpec = DEFAULT_SPEC) -> Column:
    """A usable person weight: not NULL and above 0."""
    w = F.col(spec.weight)
    return w.isNotNull() & (w > 0)


def labour_status(status: str = "EMPSTAT", spec: SurveySpec = DEFAULT_SPEC) -> Column:
    """'employed', 'unemployed', 'not_in_lf' or 'other' (NULL, 0, 1 and the rest)."""
    return (F.when(code_set(status, spec.employed_codes), F.lit("employed"))
            .when(code_set(status, spec.unemployed_codes), F.lit("unemployed"))
            .when(F.col(status).between(*spec.not_in_lf_range), F.lit("not_in_lf"))
            .otherwise(F.lit("other")))
