"""A published person table and its labour answers, which readers always find together.

Every version writes only the survey years that changed, and its own answers.  A log names, for
each version, the folder of every year's rows.  A version counts from the moment its log file is
there, and Spark moves that single file into place as the last step.  So a job that fails earlier
leaves readers with the version before, table and answers alike.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.plans.reports import published_answers
from tallyloom.sources import fixed_width as fw
from tallyloom.sources.ingest import decode_newest
from tallyloom.sources.tables import read_person_table, write_by_year

LOG = "version bigint, name string, year bigint, folder string, columns array<string>"


def _newest(spark: SparkSession, root: str) -> list:
    """The newest version's log rows, one for each survey year."""
    log = spark.read.schema(LOG).parquet(f"{root}/log")
    return log.where(F.col("version") == log.agg(F.max("version")).scalar()).collect()


def _persons(spark: SparkSession, log: list, spec: SurveySpec) -> DataFrame:
    """The rows of all years, each from its own folder."""
    years: dict[str, list] = {}
    for row in log:
        years.setdefault(row["folder"], []).append(row["year"])
    year = F.col(spec.year)
    parts = [read_person_table(spark, folder, spec, log[0]["columns"]).where(
        year.isin([y for y in own if y is not None]) | (F.lit(None in own) & year.isNull())) for folder, own in years.items()]
    return reduce(DataFrame.unionByName, parts)


def _publish(rows: DataFrame, root: str, earlier: list, spec: SurveySpec) -> None:
    """Publish ``rows`` in place of the earlier rows of their years."""
    spark = rows.sparkSession
    version = max((r["version"] for r in earlier), default=0) + 1
    name = f"{version}-{uuid.uuid4().hex[:12]}"
    folder = f"{root}/persons/{name}"
    write_by_year(rows, folder, spec)
    columns = earlier[0]["columns"] if earlier else rows.columns
    written = [r[0] for r in read_person_table(spark, folder, spec).select(spec.year).distinct().collect()]
    folders = {r["year"]: r["folder"] for r in earlier} | dict.fromkeys(written, folder)
    log = [{"version": version, "name": name, "year": y, "folder": f, "columns": columns} for y, f in folders.items()]
    published_answers(_persons(spark, log, spec), spec).write.parquet(f"{root}/answers/{name}")
    spark.createDataFrame([tuple(r.values()) for r in log], LOG).coalesce(1).write.mode("append").parquet(f"{root}/log")


def start(persons: DataFrame, root: str, spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Publish a person table and its answers in a new folder, as the first version."""
    _publish(persons, root, [], spec)


def publish_extract(lines: DataFrame, codebook_vars: DataFrame, root: str, spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Merge the newest extract into the published table and publish the answers with it.

    The extract replaces the survey years that it carries.  Malformed lines are kept under
    ``quarantine`` with their reason.  Without the person weight nothing is written.
    """
    spark = lines.sparkSession
    layout, decoded = decode_newest(lines, codebook_vars, spec)
    earlier = _newest(spark, root)
    fw.malformed(lines, layout).write.parquet(f"{root}/quarantine/{uuid.uuid4().hex[:12]}")
    _publish(decoded, root, earlier, spec)


def read_published(spark: SparkSession, root: str, spec: SurveySpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame]:
    """The published person table and the answers that belong to it."""
    log = _newest(spark, root)
    return _persons(spark, log, spec), spark.read.parquet(f"{root}/answers/{log[0]['name']}")
