"""Profiling and validation of the person table.

Column profiles are computed in a single aggregation over all columns (one
scan), then turned from one wide row into one row per column with
``inline``.  Exact distinct counts and exact quantiles are the expensive
part at scale; they are kept apart from the approximate profile, which uses
HyperLogLog and quantile sketches of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallyloom.functions.estimators import weight_total
from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.llm.storage import stored
from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.operators.sketches import LOG_REGISTERS, SIZE, merged
from tallyloom.sources.codebook import codebook_value_labels, newest_codebook
from tallyloom.sources.tables import partitions_for


def extract_summary(persons: DataFrame) -> DataFrame:
    """Row count, column count, column names and sorted survey years, in one row."""
    names = F.array(*[F.lit(c) for c in persons.columns])
    return persons.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(persons.columns)).cast("int").alias("column_count"),
        names.alias("column_names"),
        F.sort_array(F.collect_set("YEAR")).alias("years"))


EXTRACT_SUMMARY_SQL = """
SELECT COUNT(*) AS row_count, 19 AS column_count,
  ['YEAR','SERIAL','MONTH','CPSID','ASECFLAG','ASECWTH','PERNUM','CPSIDP','CPSIDV','ASECWT','AGE',
   'SEX','EMPSTAT','LABFORCE','OCC','IND','UHRSWORKT','EDUC','INCWAGE'] AS column_names,
  LIST_SORT(LIST(DISTINCT YEAR)) AS years
FROM persons
"""


def describe_columns(persons: DataFrame) -> DataFrame:
    """Name, 1-based position and Spark SQL type of every column.

    Built from the table's schema, which Spark reads from the Parquet footers
    without scanning rows.
    """
    spark = persons.sparkSession
    schema = StructType([StructField("column_name", StringType()),
                         StructField("position", IntegerType()),
                         StructField("data_type", StringType())])
    rows = [(f.name, i + 1, f.dataType.simpleString().lower())
            for i, f in enumerate(persons.schema.fields)]
    return spark.createDataFrame(rows, schema)


def _long_values(persons: DataFrame) -> DataFrame:
    """The table unpivoted to (column_name, value, whole).

    ``value`` is a double; ``whole`` keeps integers as they are, because ids above
    2**53 would merge as doubles.
    """
    whole = {c for c, kind in persons.dtypes if kind != "double"}
    return persons.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"),
                 (F.col(c) if c in whole else F.lit(None)).cast("bigint").alias("whole"))
        for c in persons.columns])))


def _distinct_key() -> Column:
    """What counts as one value: NULL for a NULL, else the integer and the double."""
    return F.when(F.col("value").isNotNull(), F.struct("whole", "value"))


def _a_row_per_column(stats: DataFrame, persons: DataFrame) -> DataFrame:
    """The statistics in table order; a column of an empty table has counts of 0 and no statistics."""
    names = describe_columns(persons).select(F.col("column_name").alias("_name"), "position")
    counts = [c for c in ("count", "null_count") if c in stats.columns]
    return (names.join(stats, F.col("_name") == F.col("column_name"), "left").withColumn("column_name", F.col("_name"))
            .fillna(0, counts).orderBy("position").select(*stats.columns))


def _spread(parts: str) -> Column:
    """Standard deviation from the count, mean and squared deviations of each part."""
    total = lambda value: F.aggregate(parts, F.lit(0.0), lambda sum_, p: sum_ + value(p))
    n = total(lambda p: p["n"])
    mean = total(lambda p: p["n"] * p["mean"]) / n
    squares = total(lambda p: p["squares"] + p["n"] * (p["mean"] - mean) * (p["mean"] - mean))
    return F.when(n > 1, F.sqrt(squares / (n - 1)))


def summarize_columns(persons: DataFrame) -> DataFrame:
    """Approximate profile of every column: range, nulls, mean, spread, distinct count, quartiles.

    The table is first unpivoted to (column_name, value), so each row feeds one set of sketches.
    Sketches have a bounded size whatever the table size and are merged in several steps.  A
    column without values has no statistics but its number of rows and nulls.
    """
    v = F.col("value")
    key = F.when(v.isNotNull(), F.xxhash64("whole", v))
    part = F.struct(F.count(v).cast("double").alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("squares"))
    first = {"min": F.min(v), "max": F.max(v), "distinct": F.hll_sketch_agg(key, LOG_REGISTERS), "part": part,
             "ranks": F.kll_sketch_agg_double(v, SIZE), "rows": F.count(F.lit(1)), "nulls": F.count_if(v.isNull())}
    then = {"min": F.min("min"), "max": F.max("max"), "distinct": F.hll_sketch_estimate(F.hll_union_agg("distinct")),
            "parts": F.collect_list(F.when(F.col("part.n") > 0, F.col("part"))),  # one for each merging task
            "ranks": F.kll_merge_agg_double("ranks"), "count": F.sum("rows"), "nulls": F.sum("nulls")}
    profile = merged(_long_values(persons), ["column_name"], first, then)
    some = F.col("count") > F.col("nulls")
    mean = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["mean"] * (p["n"] / (F.col("count") - F.col("nulls"))))
    quartile = lambda q: F.when(some, F.kll_sketch_get_quantile_double("ranks", F.lit(q)))
    out = profile.select("column_name", "min", "max", F.when(some, F.col("distinct")).alias("approx_unique"),
                         F.when(some, mean).alias("avg"), _spread("parts").alias("std"),
                         quartile(0.25).alias("q25"), quartile(0.5).alias("q50"), quartile(0.75).alias("q75"),
                         "count", F.try_divide(F.lit(100.0) * F.col("nulls"), F.col("count")).alias("null_percentage"))
    return _a_row_per_column(out, persons)


def summarize_columns_exact(persons: DataFrame) -> DataFrame:
    """Exact profile of every column, for comparison against another engine.

    The table is unpivoted to (column_name, value).  Range, mean and spread need only a few
    numbers for each column and task.  Each distinct value is counted once and stored with
    its count; distinct counts and quartiles both come from there, the quartiles by the
    bucketed exact-quantile operator rather than by one task holding a column's values.
    """
    long = _long_values(persons)
    stats = (long.groupBy("column_name")
             .agg(F.min("value").alias("min"), F.max("value").alias("max"),
                  F.avg("value").alias("avg"), F.stddev_samp("value").alias("std"),
                  F.count(F.lit(1)).alias("count"),
                  F.count_if(F.col("value").isNull()).alias("null_count")))
    # An integer gives its double back, so only one of the two moves with a value.
    whole = F.col("whole").cast("double")
    values = stored(long.groupBy("column_name", "whole", F.when(whole == F.col("value"), None).otherwise(F.col("value")).alias("value"))
                    .agg(F.count(F.lit(1)).alias("rows")), "column-values").withColumn("value", F.coalesce("value", whole))
    distinct = values.groupBy("column_name").agg(F.count(_distinct_key()).alias("distinct_count"))
    quart = (exact_quantiles(values, ["column_name"], "value", [0.25, 0.5, 0.75], method="linear",
                             partitions=partitions_for(values), count="rows")
             .groupBy("column_name")
             .pivot("q", [0.25, 0.5, 0.75])
             .agg(F.first("value")))
    quart = quart.toDF("column_name", "q25", "q50", "q75")
    joined = (stats.join(distinct, "column_name").join(quart, "column_name", "left")
              .select("column_name", "min", "max", "distinct_count", "avg", "std",
                      "q25", "q50", "q75", "count", "null_count"))
    return _a_row_per_column(joined.withColumn("distinct_count", F.when(F.col("min").isNotNull(), F.col("distinct_count"))), persons)


def summarize_columns_exact_sql(columns: list[str]) -> str:
    """DuckDB statement of the exact profile over the given columns."""
    parts = []
    for c in columns:
        v = f"CAST({c} AS DOUBLE)"
        parts.append(f"""SELECT '{c}' AS column_name, MIN({v}) AS min, MAX({v}) AS max,
  COUNT(DISTINCT {c}) AS distinct_count, AVG({v}) AS avg, STDDEV_SAMP({v}) AS std,
  QUANTILE_CONT({v}, 0.25) AS q25, QUANTILE_CONT({v}, 0.5) AS q50, QUANTILE_CONT({v}, 0.75) AS q75,
  COUNT(*) AS count, CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count
FROM persons""")
    return "\nUNION ALL\n".join(parts)


def key_uniqueness(persons: DataFrame, key: str = "CPSIDP") -> DataFrame:
    """Rows against distinct non-null key values, and whether they are equal."""
    return (persons.agg(F.count(F.lit(1)).alias("rows"),
                        F.count_distinct(key).alias("distinct_keys"))
            .withColumn("all_distinct", F.col("rows") == F.col("distinct_keys")))


KEY_UNIQUENESS_SQL = """
SELECT COUNT(*) AS rows, COUNT(DISTINCT CPSIDP) AS distinct_keys,
  COUNT(*) = COUNT(DISTINCT CPSIDP) AS all_distinct
FROM persons
"""


def repeated_person_keys(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Person keys held by more than one row, with the number of copies and whether they agree.

    Copies agree when they form a single distinct row (NULLs equal NULLs):
    the rows are hashed as a whole struct and the distinct count taken per
    key, so the comparison needs no self-join.
    """
    key = list(spec.person_key)
    return (persons.groupBy(*key)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct(F.struct(*persons.columns)).alias("_variants"))
            .where(F.col("copies") > 1)
            .select(*key, "copies", (F.col("_variants") == 1).alias("identical")))


REPEATED_PERSON_KEYS_SQL = """
SELECT YEAR, MONTH, SERIAL, PERNUM, COUNT(*) AS copies,
  COUNT(DISTINCT persons) = 1 AS identical
FROM persons
GROUP BY YEAR, MONTH, SERIAL, PERNUM
HAVING COUNT(*) > 1
"""


def preview_rows(persons: DataFrame, n: int = 5) -> DataFrame:
    """Year, age, employment status and education of any ``n`` rows."""
    return persons.select("YEAR", "AGE", "EMPSTAT", "EDUC").limit(n)


def group_counts(persons: DataFrame, by: tuple[str, ...] = ("YEAR",)) -> DataFrame:
    """Unweighted number of person rows per group."""
    return persons.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


GROUP_COUNTS_SQL = "SELECT YEAR, COUNT(*) AS rows FROM persons GROUP BY YEAR"


def approx_distinct_persons(persons: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct linkable persons per year (1% relative error)."""
    linkable = F.when(F.col("CPSIDP") != 0, F.col("CPSIDP"))
    return (persons.groupBy("YEAR")
            .agg(F.approx_count_distinct(linkable, rsd).alias("approx_persons"))
            .orderBy("YEAR"))


def sentinel_profile(persons: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Counts and weight of in-band missing codes and NULLs per year and measure.

    Each row is tagged with the checks it meets (an array of at most one
    entry per measure), exploded, and aggregated once.
    """
    checks = [("INCWAGE", list(spec.wage_sentinels)), ("UHRSWORKT", list(spec.hours_sentinels)),
              ("SEX", [9]), (spec.weight, [0])]
    tags = []
    for column, codes in checks:
        c = F.col(column)
        tags.append(F.when(c.isNull() | c.isin(codes),
                           F.struct(F.lit(column).alias("column_name"),
                                    c.cast("double").alias("code"))))
    tagged = persons.select("YEAR", F.col(spec.weight).alias("_w"),
                            F.explode(F.filter(F.array(*tags), lambda t: t.isNotNull())).alias("t"))
    return (tagged.groupBy("YEAR", F.col("t.column_name").alias("column_name"),
                           F.col("t.code").alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"), weight_total("_w").alias("weighted"))
            .orderBy("YEAR", "column_name", F.col("code").asc_nulls_first()))


SENTINEL_PROFILE_SQL = """
WITH t AS (
  SELECT YEAR, 'INCWAGE' AS column_name, CAST(INCWAGE AS DOUBLE) AS code, ASECWT FROM persons
    WHERE INCWAGE IS NULL OR INCWAGE IN (99999998, 99999999)
  UNION ALL SELECT YEAR, 'UHRSWORKT', CAST(UHRSWORKT AS DOUBLE), ASECWT FROM persons
    WHERE UHRSWORKT IS NULL OR UHRSWORKT IN (997, 999)
  UNION ALL SELECT YEAR, 'SEX', CAST(SEX AS DOUBLE), ASECWT FROM persons WHERE SEX IS NULL OR SEX = 9
  UNION ALL SELECT YEAR, 'ASECWT', ASECWT, ASECWT FROM persons WHERE ASECWT IS NULL OR ASECWT = 0)
SELECT YEAR, column_name, code, COUNT(*) AS rows,
  CAST(SUM(CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE) AS weighted
FROM t GROUP BY ALL ORDER BY YEAR, column_name, code NULLS FIRST
"""




CODED_COLUMNS = ("ASECFLAG", "MONTH", "SEX", "EMPSTAT", "LABFORCE", "OCC", "IND", "EDUC")


def code_usage(persons: DataFrame, codebook_vars: DataFrame, columns: tuple[str, ...] = CODED_COLUMNS,
               spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Every code that the newest codebook lists or the table holds, with its rows, weight and span of years.

    A code is ``used``, ``unused`` (listed only) or ``undocumented`` (held only).
    """
    held = (persons.select("YEAR", spec.weight, F.explode(F.array(*[
                F.struct(F.lit(c).alias("var_name"), F.col(c).cast("bigint").alias("code")) for c in columns])).alias("c"))
            .where("c.code IS NOT NULL").groupBy("c.var_name", "c.code")
            .agg(F.count(F.lit(1)).alias("_rows"), weight_total(spec.weight).alias("weighted"),
                 F.min("YEAR").alias("first_year"), F.max("YEAR").alias("last_year")))
    listed = (codebook_value_labels(newest_codebook(codebook_vars))
              .where(F.col("var_name").isin(*columns) & F.col("code_value").isNotNull())
              .groupBy("var_name", F.col("code_value").alias("code"))
              .agg(F.min("label").alias("label"), F.lit(True).alias("_listed")))
    status = (F.when(F.col("_rows").isNull(), "unused").when(F.col("_listed"), "used").otherwise("undocumented"))
    return held.join(listed, ["var_name", "code"], "full").select(
        "var_name", "code", "label", F.coalesce("_rows", F.lit(0)).cast("bigint").alias("rows"), "weighted", "first_year",
        "last_year", status.alias("status"))


CODE_USAGE_SQL = """
WITH held AS (
  SELECT var_name, code, COUNT(*) AS n, CAST(SUM(CAST(ASECWT AS DECIMAL(18,4))) AS DOUBLE) AS weighted,
    MIN(y) AS first_year, MAX(y) AS last_year
  FROM (UNPIVOT (SELECT YEAR AS y, ASECWT, ASECFLAG, MONTH, SEX, EMPSTAT, LABFORCE, OCC, IND, EDUC FROM persons)
        ON ASECFLAG, MONTH, SEX, EMPSTAT, LABFORCE, OCC, IND, EDUC INTO NAME var_name VALUE code)
  GROUP BY ALL),
listed AS (
  SELECT var_name, CAST(c.code AS BIGINT) AS code, MIN(c.label) AS label
  FROM (SELECT var_name, UNNEST(categories) AS c FROM codebook_vars
        WHERE codebook_file = (SELECT MAX(codebook_file) FROM codebook_vars))
  WHERE regexp_full_match(c.code, '[0-9]+')
    AND var_name IN ('ASECFLAG', 'MONTH', 'SEX', 'EMPSTAT', 'LABFORCE', 'OCC', 'IND', 'EDUC')
  GROUP BY ALL)
SELECT COALESCE(h.var_name, l.var_name) AS var_name, COALESCE(h.code, l.code) AS code, label, COALESCE(n, 0) AS rows,
  weighted, first_year, last_year,
  CASE WHEN h.code IS NULL THEN 'unused' WHEN l.code IS NULL THEN 'undocumented' ELSE 'used' END AS status
FROM held h FULL JOIN listed l ON h.var_name = l.var_name AND h.code = l.code
"""
