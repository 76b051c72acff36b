"""Survey definitions shared by every analysis.

A :class:`SurveySpec` names the weight column and the code sets that define
cohorts (young, adult, employed, ...).  Every analysis takes one, so a team
can re-run the same questions with another age band or another weight
without touching the query code.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SurveySpec:
    """Column names, age bands and code sets of the labour-force survey."""

    weight: str = "ASECWT"
    household_weight: str = "ASECWTH"
    year: str = "YEAR"
    household_id: str = "CPSID"

    # Age bands, both ends included.
    young: tuple[int, int] = (22, 27)
    adult_min: int = 22
    established: tuple[int, int] = (35, 50)
    youth_rows: tuple[int, int] = (22, 25)

    # Employment status codes.
    employed_codes: tuple[int, ...] = (10, 12)
    unemployed_codes: tuple[int, ...] = (20, 21, 22)
    # Half-open family of unemployed codes used by the row listing: 20 <= EMPSTAT < 30.
    unemployed_family: tuple[int, int] = (20, 30)
    not_in_lf_range: tuple[int, int] = (30, 36)
    in_labour_force: int = 2

    # Education: bachelor's degree (111) or higher.
    grad_min: int = 111

    # Usual hours: below 35 is part time; 997 (hours vary) and 999 (NIU) are missing.
    part_time_below: int = 35
    hours_sentinels: tuple[int, ...] = (997, 999)

    # Wage income: 99999998 missing, 99999999 not in universe.
    wage_sentinels: tuple[int, ...] = (99999998, 99999999)

    # Sex codes and their labels.
    sex_labels: dict[int, str] = field(default_factory=lambda: {1: "male", 2: "female"})

    # The two survey years the headline findings compare.
    compared_years: tuple[int, int] = (2019, 2024)

    # Person key within one survey; repeated deliveries share it.
    person_key: tuple[str, ...] = ("YEAR", "MONTH", "SERIAL", "PERNUM")
    household_key: tuple[str, ...] = ("YEAR", "SERIAL")


DEFAULT_SPEC = SurveySpec()

# Columns kept by the row listings (household members, unemployed youth).
WORKING_COLUMNS = (
    "YEAR", "SERIAL", "CPSID", "AGE", "SEX", "EMPSTAT", "LABFORCE",
    "OCC", "IND", "EDUC", "INCWAGE",
)

# The decoded person table, in the column order of the newest codebook.
PERSON_COLUMNS = (
    "YEAR", "SERIAL", "MONTH", "CPSID", "ASECFLAG", "ASECWTH", "PERNUM",
    "CPSIDP", "CPSIDV", "ASECWT", "AGE", "SEX", "EMPSTAT", "LABFORCE",
    "OCC", "IND", "UHRSWORKT", "EDUC", "INCWAGE",
)


def person_schema():
    """Spark schema of the person table: every column bigint except the two weights."""
    from pyspark.sql.types import DoubleType, LongType, StructField, StructType
    return StructType([StructField(c, DoubleType() if c in ("ASECWT", "ASECWTH") else LongType())
                       for c in PERSON_COLUMNS])


def lines_schema():
    """Spark schema of landed extract lines."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType
    return StructType([StructField("file_name", StringType()), StructField("line_no", LongType()),
                       StructField("received_at", TimestampNTZType()), StructField("record", StringType())])
