"""Delivered folders: XML codebooks beside gzipped fixed-width text, turned into the person table.

A delivery holds pairs of files with one stem, ``extract_00004.xml`` and ``extract_00004.dat.gz``.
Spark lists the folder, reads the codebooks with its XML source and the data with its text
source, so a folder may lie in any store that Spark can open.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.spec import DEFAULT_SPEC, SurveySpec
from tallyloom.sources.codebook import newest_layout, strip_suffix
from tallyloom.sources.ingest import IngestReport, write_extract
from tallyloom.sources.tables import TASK_ROWS, require_weight, work_dir

VARIABLE = """_name string, _dcml int, location struct<_StartPos: int, _EndPos: int, _width: int>, labl string, txt string,
varFormat struct<_type: string>, catgry array<struct<catValu: string, labl: string>>"""


def delivered_files(spark: SparkSession, folder: str, pattern: str = "*") -> dict[str, str]:
    """Name and path of the folder's files that match ``pattern``; only the listing is read."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    return {os.path.basename(row.path): row.path for row in files.collect()}


def _file_name() -> Column:
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def read_codebooks(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """XML codebooks as a codebook table: one row per file and variable.

    Texts and codes are kept as they stand, blank lines and zero padding included.  A variable
    without codes has null categories, so it gives no value labels.
    """
    def elements(tag: str, schema: str) -> DataFrame:
        # A schema of its own keeps codes as text; by inference '01' would become 1.
        return (spark.read.format("xml").schema(schema).options(rowTag=tag, mode="FAILFAST", ignoreSurroundingSpaces=False)
                .load(paths).withColumn("codebook_file", _file_name()))

    named = elements("fileTxt", "fileName string").groupBy("codebook_file").agg(F.min("fileName").alias("data_file"))
    codes = F.transform("catgry", lambda c: F.struct(c["catValu"].alias("code"), c["labl"].alias("label")))
    return (elements("var", VARIABLE).join(F.broadcast(named), "codebook_file", "left")
            .select("codebook_file", "data_file", F.col("_name").alias("var_name"), F.col("labl").alias("label"),
                    F.col("txt").alias("description"), F.col("location._StartPos").alias("start_pos"),
                    F.col("location._EndPos").alias("end_pos"), F.col("location._width").alias("width"),
                    F.coalesce("_dcml", F.lit(0)).alias("dcml"), F.col("varFormat._type").alias("var_type"),
                    codes.alias("categories")))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, record`` of one gzipped text file, whose lines end at line feeds only.

    A gzipped file can't be split: one task unpacks it, once, and writes its numbered lines to a
    table of several files that many tasks decode.  It holds no more than a part of a file.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.lit(os.path.basename(path)).alias("file_name"),
                        (F.monotonically_increasing_id() + 1).alias("line_no"), F.col("value").alias("record"))
    staged = work_dir(spark, "delivered-lines")
    lines.write.option("maxRecordsPerFile", TASK_ROWS).parquet(staged)
    return spark.read.schema(lines.schema).parquet(staged)


def ingest_delivery(spark: SparkSession, folder: str, table_path: str, quarantine_path: str, codebook_path: str,
                    spec: SurveySpec = DEFAULT_SPEC) -> IngestReport:
    """Decode the folder's newest extract and write it by survey year, replacing earlier output.

    The newest codebook is the one whose name sorts last; its data file has the same stem.  A
    missing file or a codebook without the person weight is an error before anything is written.
    Every line is one row, equal lines included.  Malformed lines go to ``quarantine_path`` with
    their reason, and the codebook's labels, descriptions and codes to ``codebook_path``.
    """
    codebooks = delivered_files(spark, folder, "*.xml")
    if not codebooks:
        raise ValueError(f"no codebook in {folder}")
    newest = max(codebooks)
    data_file = strip_suffix(newest, ".xml") + ".dat.gz"
    data = delivered_files(spark, folder, "*.dat.gz").get(data_file)
    if data is None:
        raise ValueError(f"no data file {data_file} in {folder}")
    codebook = read_codebooks(spark, codebooks[newest])
    layout = newest_layout(codebook)
    require_weight(layout.names, spec)
    codebook.write.mode("overwrite").parquet(codebook_path)
    return write_extract(read_lines(spark, data), layout, table_path, quarantine_path, spec, copies=False)
