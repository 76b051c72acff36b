"""Streams consume the input in several landings, with a stop and restart between them."""

import os

import pytest
from pyspark.sql import functions as F

from tallyloom import jobs


def _land(df, landing, parts, key):
    """Write the input as `parts` files, one landing folder each, split by a hash of `key`."""
    chunks = []
    for i in range(parts):
        path = os.path.join(landing, f"part{i}")
        df.where(F.pmod(F.xxhash64(*key), F.lit(parts)) == i).coalesce(1).write.parquet(path)
        chunks.append(path)
    return chunks


def _move_in(chunk, source_dir, i):
    for f in os.listdir(chunk):
        if f.endswith(".parquet"):
            os.rename(os.path.join(chunk, f), os.path.join(source_dir, f"landed-{i}-{f}"))


@pytest.fixture
def landing(scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "source"))
    return scratch_dir


# Codebook, lines and persons of these tables are made up for the tests.
def _made_up_lines(spark, folder):
    """Lines and their codebook, the lines as a folder of two files."""
    spark.createDataFrame(
        [("trial_1.xml", "YEAR", 1, 4, 0), ("trial_1.xml", "ASECWT", 5, 7, 1)],
        "codebook_file string, var_name string, start_pos int, end_pos int, dcml int").write.parquet(f"{folder}/codebook_vars.parquet")
    rows = [(1, "2023015"), (2, "2024020"), (2, "2024020"), (3, "2024x20"), (4, "2024   ")]
    lines = spark.createDataFrame(rows, "line_no long, record string")
    lines.select(F.lit("trial_1.dat.gz").alias("file_name"), "line_no", F.lit("2024-03-01").cast("timestamp_ntz").alias("received_at"),
                 "record").repartition(2, "record").write.parquet(f"{folder}/extract_lines.parquet")
    assert len([f for f in os.listdir(f"{folder}/extract_lines.parquet") if f.endswith(".parquet")]) == 2


def test_lines_of_a_table_of_several_files_are_ingested(spark, scratch_dir):
    _made_up_lines(spark, scratch_dir)
    got = jobs.stream_ingest_lines(spark, scratch_dir).collect()
    assert sorted(map(tuple, got), key=repr) == [(2023, 1.5), (2024, 2.0), (2024, None)]


def test_lines_of_a_table_of_several_files_are_counted(spark, scratch_dir):
    _made_up_lines(spark, scratch_dir)
    got = jobs.stream_line_quality(spark, scratch_dir).first()
    assert (got.lines, got.distinct_lines, got.repeated_lines, got.malformed_lines) == (5, 4, 1, 1)


def test_persons_of_a_table_of_several_files_are_rated(spark, scratch_dir):
    rows = spark.createDataFrame([(2024, 25, 10, 2, 3.0), (2024, 22, 21, 2, 1.0), (2024, 28, 21, 2, 9.0)],
                                 "YEAR long, AGE long, EMPSTAT long, LABFORCE long, ASECWT double")
    rows.repartition(2, "AGE").write.parquet(f"{scratch_dir}/persons.parquet")
    assert list(map(tuple, jobs.stream_young_unemployment(spark, scratch_dir).collect())) == [(2024, 25.0)]
