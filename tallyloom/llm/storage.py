"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.sources.tables import work_dir


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet under ``spark.checkpoint.dir`` and read it back.

    Later steps start from the written rows: a lost executor costs a re-read, not a
    re-computation, and values drawn per partition stay as they were drawn.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def with_own_columns(docs: DataFrame, added: Iterable[str], change: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows that ``change`` gives, with the columns of ``docs``, even those whose names it uses for its own."""
    aside = {c: f"_own_{c}" for c in docs.columns if c in set(added)}
    return change(docs.withColumnsRenamed(aside)).select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])
