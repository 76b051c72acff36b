"""Codebooks: the layout, labels and value labels of each extract's variables.

The codebook table holds one row per codebook file and variable (position,
width, implied decimals, label, description and a list of coded values).
It is small and does not grow with the data.  Analyses read it as a
DataFrame; only the decoder collects a layout (one row per variable) to
build its projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """Where one variable sits in a fixed-width record (1-based, inclusive)."""

    name: str
    start: int
    end: int
    decimals: int

    @property
    def width(self) -> int:
        return self.end - self.start + 1


@dataclass(frozen=True)
class Layout:
    """The record layout of one codebook."""

    codebook_file: str
    fields: tuple[Field, ...]

    @property
    def stem(self) -> str:
        return strip_suffix(self.codebook_file, ".xml")

    @property
    def record_length(self) -> int:
        return max(f.end for f in self.fields)

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def data_file_names(self) -> list[str]:
        """The delivered file names whose stem matches this codebook."""
        return [self.stem + ".dat.gz", self.stem]


def strip_suffix(name: str, suffix: str) -> str:
    return name[: -len(suffix)] if name.endswith(suffix) else name


def data_file_stem(file_name: F.Column) -> F.Column:
    """File name without a trailing '.dat.gz'."""
    return F.when(file_name.endswith(".dat.gz"),
                  F.expr("substring(file_name, 1, length(file_name) - 7)")).otherwise(file_name)


def codebook_stem(codebook_file: F.Column) -> F.Column:
    return F.when(codebook_file.endswith(".xml"),
                  F.expr("substring(codebook_file, 1, length(codebook_file) - 4)")).otherwise(codebook_file)


def newest_codebook(codebook_vars: DataFrame) -> DataFrame:
    """Rows of the codebook whose file name sorts last."""
    last = codebook_vars.agg(F.max("codebook_file").alias("codebook_file"))
    return codebook_vars.join(F.broadcast(last), "codebook_file", "left_semi")


def layouts(codebook_vars: DataFrame) -> list[Layout]:
    """Collect every codebook's layout, in codebook file order.

    The codebook table has one row per variable of each codebook, so this
    brings a few dozen small rows to the driver, never data.
    """
    rows = (codebook_vars.select("codebook_file", "var_name", "start_pos", "end_pos", "dcml")
            .distinct().collect())
    by_file: dict[str, list[Field]] = {}
    for r in rows:
        by_file.setdefault(r.codebook_file, []).append(
            Field(r.var_name, int(r.start_pos), int(r.end_pos), int(r.dcml)))
    return [Layout(f, tuple(sorted(v, key=lambda x: (x.start, x.name))))
            for f, v in sorted(by_file.items())]


def newest_layout(codebook_vars: DataFrame) -> Layout:
    """The layout of the codebook that sorts last; an error when there is none."""
    found = layouts(newest_codebook(codebook_vars))
    if not found:
        raise ValueError("no codebook found")
    return found[-1]


def codebook_variables(codebook_vars: DataFrame) -> DataFrame:
    """One row per codebook and variable, with its layout checked.

    ``layout_ok`` holds when the positions agree with the width and no other
    variable of the same codebook overlaps it.  Overlaps are found with
    windows ordered by start position (the running maximum of earlier end
    positions, and the next start), never by pairing variables.
    """
    per_book = Window.partitionBy("codebook_file")
    ordered = per_book.orderBy("start_pos", "end_pos", "var_name")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    prev_end = F.max("end_pos").over(earlier)
    next_start = F.lead("start_pos").over(ordered)
    no_overlap = (F.coalesce(prev_end < F.col("start_pos"), F.lit(True))
                  & F.coalesce(next_start > F.col("end_pos"), F.lit(True)))
    width_ok = (F.col("end_pos") - F.col("start_pos") + 1) == F.col("width")
    return codebook_vars.select(
        "codebook_file", "data_file", "var_name", "label", "description",
        "start_pos", "end_pos", "width", "dcml", "var_type",
        F.when(F.col("categories").isNull(), F.lit(0).cast("bigint"))
         .otherwise(F.size("categories").cast("bigint")).alias("n_codes"),
        F.max("end_pos").over(per_book).alias("record_length"),
        F.coalesce(width_ok & no_overlap, F.lit(False)).alias("layout_ok"))


CODEBOOK_VARIABLES_SQL = """
SELECT codebook_file, data_file, var_name, label, description, start_pos, end_pos, width, dcml, var_type,
  CAST(COALESCE(len(categories), 0) AS BIGINT) AS n_codes,
  MAX(end_pos) OVER (PARTITION BY codebook_file) AS record_length,
  COALESCE(end_pos - start_pos + 1 = width
    AND NOT EXISTS (SELECT 1 FROM codebook_vars o
                    WHERE o.codebook_file = c.codebook_file AND o.var_name <> c.var_name
                      AND o.start_pos <= c.end_pos AND o.end_pos >= c.start_pos), false) AS layout_ok
FROM codebook_vars c
"""


def codebook_value_labels(codebook_vars: DataFrame) -> DataFrame:
    """One row per coded value of each variable; codes keep their zero padding."""
    entries = codebook_vars.select("codebook_file", "var_name",
                                   F.explode("categories").alias("c"))
    code = F.col("c.code")
    return entries.select(
        "codebook_file", "var_name", code.alias("code"),
        F.when(code.rlike(r"\A[0-9]+\z"), F.expr("try_cast(c.code AS BIGINT)")).alias("code_value"),
        F.col("c.label").alias("label"))


CODEBOOK_VALUE_LABELS_SQL = """
SELECT codebook_file, var_name, c.code AS code,
  CASE WHEN regexp_full_match(c.code, '[0-9]+') THEN TRY_CAST(c.code AS BIGINT) END AS code_value,
  c.label AS label
FROM (SELECT codebook_file, var_name, UNNEST(categories) AS c FROM codebook_vars)
"""


def data_dictionary(persons: DataFrame, codebook_vars: DataFrame) -> DataFrame:
    """Label, description and value labels of each person-table column, from the newest codebook.

    The column positions come from the table's schema (a 19-row frame built
    on the driver from metadata), matched to the codebook by exact name.
    """
    spark = persons.sparkSession
    positions = spark.createDataFrame(
        [(c, i + 1) for i, c in enumerate(persons.columns)],
        StructType([StructField("var_name", StringType()), StructField("position", IntegerType())]))
    book = newest_codebook(codebook_vars)
    joined = book.join(F.broadcast(positions), book["var_name"] == positions["var_name"])
    return (joined.select(book["var_name"], "position", "label", "description",
                          F.explode_outer("categories").alias("c"))
            .select("var_name", "position", "label", "description",
                    F.col("c.code").alias("code"), F.col("c.label").alias("code_label"))
            .orderBy("position", "code"))


def codebook_layout_diff(codebook_vars: DataFrame) -> DataFrame:
    """Variables added, removed, moved or unchanged between the two newest codebooks.

    The two newest file names are ranked with a window over the distinct
    codebook names (a handful of rows), then the two layouts are joined on
    the variable name.
    """
    files = codebook_vars.select("codebook_file").distinct()
    ranked = files.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("codebook_file"))))
    two = codebook_vars.join(F.broadcast(ranked.where("rank <= 2")), "codebook_file")
    new = two.where("rank = 1").select("var_name", F.col("start_pos").alias("new_start"),
                                       F.col("width").alias("new_width"), F.col("dcml").alias("new_dcml"))
    old = two.where("rank = 2").select("var_name", F.col("start_pos").alias("old_start"),
                                       F.col("width").alias("old_width"), F.col("dcml").alias("old_dcml"))
    j = new.join(old, "var_name", "full_outer")
    status = (F.when(F.col("old_start").isNull(), F.lit("added"))
              .when(F.col("new_start").isNull(), F.lit("removed"))
              .when((F.col("old_start") != F.col("new_start")) | (F.col("old_width") != F.col("new_width"))
                    | (F.col("old_dcml") != F.col("new_dcml")), F.lit("moved"))
              .otherwise(F.lit("same")))
    return (j.select("var_name", status.alias("status"), "old_start", "old_width", "new_start", "new_width")
            .orderBy(F.coalesce(F.col("new_start"), F.col("old_start")), "var_name"))


CODEBOOK_LAYOUT_DIFF_SQL = """
WITH f AS (SELECT codebook_file, ROW_NUMBER() OVER (ORDER BY codebook_file DESC) AS rk
           FROM (SELECT DISTINCT codebook_file FROM codebook_vars)),
n AS (SELECT var_name, start_pos, width, dcml FROM codebook_vars JOIN f USING (codebook_file) WHERE rk = 1),
o AS (SELECT var_name, start_pos, width, dcml FROM codebook_vars JOIN f USING (codebook_file) WHERE rk = 2)
SELECT COALESCE(n.var_name, o.var_name) AS var_name,
  CASE WHEN o.var_name IS NULL THEN 'added' WHEN n.var_name IS NULL THEN 'removed'
       WHEN o.start_pos <> n.start_pos OR o.width <> n.width OR o.dcml <> n.dcml THEN 'moved'
       ELSE 'same' END AS status,
  o.start_pos AS old_start, o.width AS old_width, n.start_pos AS new_start, n.width AS new_width
FROM n FULL OUTER JOIN o ON n.var_name = o.var_name
"""
