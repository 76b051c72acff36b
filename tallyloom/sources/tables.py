"""Reading and writing the survey tables.

Tables are Parquet, one directory (or file) per table under a tables folder.
Reads are lazy: Catalyst prunes columns and pushes filters into the scan, so
an analysis that touches five columns reads five columns.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec


# Rows that one task groups or sorts at once, a few hundred MB of memory.
TASK_ROWS = 1 << 19


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table in place; fails if it is absent."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_source(tables_dir: str, name: str) -> str:
    """Where a stream finds one table, whether that is a file or a folder of files.

    A stream takes only a folder for a plain path, but either for a pattern.
    """
    return table_path(tables_dir, f"{{{name}}}")


def read_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "persons")


def partitions_for(rows: DataFrame) -> int:
    """Partitions that hold about TASK_ROWS rows each, so that a task's memory doesn't grow with the table.

    Counting a Parquet table reads only its footers.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // TASK_ROWS))


def read_person_table(spark: SparkSession, path: str, spec: SurveySpec = DEFAULT_SPEC,
                      columns: list[str] | None = None) -> DataFrame:
    """Read a person table written partitioned by year.

    Partition discovery moves the year column to the end and infers it as
    ``int``; this restores its ``bigint`` type and, when ``columns`` gives the
    intended order, its position.
    """
    df = spark.read.parquet(path).withColumn(spec.year, F.col(spec.year).cast("bigint"))
    if columns is not None:
        df = df.select(*columns)
    return df


def require_weight(columns: Iterable[str], spec: SurveySpec = DEFAULT_SPEC) -> None:
    """Fail if the person weight is not among the columns of a table to be written."""
    if spec.weight not in columns:
        raise ValueError(f"no weight column {spec.weight}, so nothing is written; columns are {', '.join(columns)}")


def write_by_year(df: DataFrame, path: str, spec: SurveySpec = DEFAULT_SPEC,
                  mode: str = "overwrite", only_delivered_years: bool = False) -> None:
    """Write a person table partitioned by survey year.

    Files get a set size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``): large years are
    split over tasks, small ones share a task.  In each file rows are clustered by household id,
    and a Bloom filter of the ids lets a search for one household skip most row groups.  An
    overwrite replaces the whole table, whatever the session's setting, or with
    ``only_delivered_years`` just the years among the rows.
    """
    cluster = [c for c in (spec.year, spec.household_id) if c in df.columns]
    (df.hint("rebalance", spec.year).sortWithinPartitions(*cluster)
       .write.mode(mode)
       .option("partitionOverwriteMode", "dynamic" if only_delivered_years else "static")
       .option(f"parquet.bloom.filter.enabled#{spec.household_id}", "true")
       .option("parquet.bloom.filter.adaptive.enabled", "true")
       .partitionBy(spec.year)
       .parquet(path))


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for job output and streaming checkpoints.

    Taken under the cluster's shared ``spark.checkpoint.dir`` when it is set.
    A local session that sets none gets a temporary folder, registered as the
    checkpoint directory; on a cluster the executors couldn't share it, so there
    an unset folder is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="tallyloom-")
        spark.sparkContext.setCheckpointDir(base)
    return os.path.join(base, f"{purpose}-{uuid.uuid4().hex[:12]}")
