"""Ingestion of a delivered folder; its codebooks and records are made up for the tests."""

import gzip
import os

import pytest

from tallyloom.sources import codebook as C
from tallyloom.sources import delivery
from tallyloom.sources.delivery import ingest_delivery, read_codebooks
from tallyloom.sources.tables import read_person_table

CODEBOOK = """<?xml version="1.0" encoding="UTF-8"?>
<codeBook xmlns="ddi:codebook:2_5">
  <fileDscr><fileTxt><fileName>trial_2.dat</fileName></fileTxt></fileDscr>
  <dataDscr>
    <var ID="YEAR" name="YEAR" dcml="0"><location StartPos="1" EndPos="4" width="4"/><labl>Year</labl><txt>Survey year</txt></var>
    <var ID="{weight}" name="{weight}" dcml="1"><location StartPos="5" EndPos="7" width="3"/><labl>Weight</labl>
      <txt><![CDATA[ People <each> row

stands for. ]]></txt><varFormat type="numeric"/></var>
    <var ID="SEX" name="SEX" dcml="0"><location StartPos="8" EndPos="9" width="2"/><labl>Sex &amp; more</labl><txt/>
      <catgry><catValu>01</catValu><labl>Male</labl></catgry>
      <catgry><catValu>02</catValu><labl>Female</labl></catgry></var>
  </dataDscr>
</codeBook>
"""


def deliver(folder, name, text=None, weight="ASECWT"):
    with open(f"{folder}/{name}.xml", "w") as f:
        f.write(CODEBOOK.replace("{weight}", weight))
    if text is not None:
        with gzip.open(f"{folder}/{name}.dat.gz", "wb") as f:
            f.write(text.encode())


def ingest(spark, folder):
    out = f"{folder}/out"
    return ingest_delivery(spark, folder, f"{out}/persons", f"{out}/quarantine", f"{out}/codebook")


def test_newest_pair_is_decoded_and_bad_lines_are_kept_aside(spark, scratch_dir):
    deliver(scratch_dir, "trial_1", "201999901\n")
    lines = ["202400501", "202400501", "2024   02\r", "202301599  ", "2024\r0501", "20240050é", "2024005", "202400501x", "         "]
    deliver(scratch_dir, "trial_2", "\n".join(lines))
    report = ingest(spark, scratch_dir)
    assert (report.row_count, report.column_names, report.years) == (5, ["YEAR", "ASECWT", "SEX"], [2023, 2024])
    got = read_person_table(spark, report.table_path, columns=report.column_names).collect()
    assert sorted(map(tuple, got), key=repr) == [
        (2023, 1.5, 99), (2024, 0.5, 1), (2024, 0.5, 1), (2024, None, 2), (None, None, None)]
    bad = spark.read.parquet(report.quarantine_path).orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.record, r.reason) for r in bad] == [
        ("trial_2.dat.gz", 5, "2024\r0501", "bad_field"), ("trial_2.dat.gz", 6, "20240050é", "bad_field"),
        ("trial_2.dat.gz", 7, "2024005", "short"), ("trial_2.dat.gz", 8, "202400501x", "trailing")]
    labels = C.codebook_value_labels(spark.read.parquet(f"{scratch_dir}/out/codebook"))
    assert {(r.var_name, r.code, r.code_value, r.label) for r in labels.collect()} == {
        ("SEX", "01", 1, "Male"), ("SEX", "02", 2, "Female")}


def test_codebook_texts_stay_as_they_are(spark, scratch_dir):
    deliver(scratch_dir, "trial 2+a")
    rows = {r.var_name: r for r in C.codebook_variables(read_codebooks(spark, scratch_dir)).collect()}
    weight = rows["ASECWT"]
    assert weight.description == " People <each> row\n\nstands for. "
    assert (weight.codebook_file, weight.data_file, weight.dcml, weight.var_type, weight.n_codes) == ("trial 2+a.xml", "trial_2.dat", 1, "numeric", 0)
    assert rows["SEX"].label == "Sex & more" and rows["SEX"].n_codes == 2 and all(r.layout_ok for r in rows.values())


def test_nothing_is_written_without_a_codebook_its_data_or_the_weight(spark, scratch_dir):
    with pytest.raises(ValueError, match="no codebook"):
        ingest(spark, scratch_dir)
    deliver(scratch_dir, "trial_1", "202400501\n")
    deliver(scratch_dir, "trial_2")
    with pytest.raises(ValueError, match="trial_2.dat.gz"):
        ingest(spark, scratch_dir)
    deliver(scratch_dir, "trial_3", "202400501\n", weight="OTHER")
    with pytest.raises(ValueError, match="ASECWT"):
        ingest(spark, scratch_dir)
    assert not os.path.exists(f"{scratch_dir}/out")


def test_unpacked_lines_are_held_in_parts(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(delivery, "TASK_ROWS", 100)
    deliver(scratch_dir, "trial_1", "".join(f"2024{i:03}01\n" for i in range(950)))
    lines = delivery.read_lines(spark, f"{scratch_dir}/trial_1.dat.gz")
    assert len(lines.inputFiles()) == 10
    assert [(r.line_no, r.record) for r in lines.orderBy("line_no").collect()] == [(i + 1, f"2024{i:03}01") for i in range(950)]
