"""Lines shared by many documents, against a brute-force version."""

import collections
import re

import numpy as np
import pytest

from tallyloom.llm.line_dedup import drop_shared_lines, line_bitmaps

SPACE = "\x20\t\n\v\f\r"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACE))


def expected(rows, min_length, min_docs):
    held = collections.defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            held[key(line)].add(-(1 << 63) if doc is None else doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_length or len(held[key(x)]) < min_docs
                or max(held[key(x)]) == (-(1 << 63) if doc is None else doc)]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


@pytest.fixture(scope="module")
def rows():
    # Made up for the tests: one line in every document, others in few, with different ends and cases.
    rng = np.random.default_rng(5)
    lines = [f"Line number {i} of the shared pool é" for i in range(40)]
    texts = []
    for i in range(400):
        own = [lines[j] for j in rng.zipf(1.3, 6) % 40] + [f"own line of document {i}", "", " short "]
        own += ["\tthis line stands in every document\r" if i % 2 else "THIS line stands in every document"] * (1 + i % 3)
        texts.append((i, "\n".join(rng.permutation(own))))
    return [*texts, texts[7], (399, "this line stands in every document\nand another text"), (None, texts[3][1]), (400, None), (401, ""), (402, "\n\n"),
            (403, "é" * 30), (404, lines[1] * 5000)]


@pytest.mark.parametrize("partitions", [1, 23])
def test_equals_brute_force(spark, rows, partitions):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        got = drop_shared_lines(docs, min_length=30, min_docs=5).select("doc_id", "text", "n_lines", "n_dropped")
        assert sorted(map(tuple, got.collect()), key=repr) == expected(rows, 30, 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_own_columns_stay_and_empty_tables_work(spark):
    line = "a line that is long enough to be dropped everywhere"
    docs = spark.createDataFrame([(i, line, "mine", i) for i in range(6)], "doc_id long, text string, keep string, doc long")
    got = {r.doc_id: r for r in drop_shared_lines(docs).collect()}
    assert [got[i].text for i in range(6)] == [""] * 5 + [line]
    assert all(r.keep == "mine" and r.doc == i for i, r in got.items())
    assert drop_shared_lines(docs.limit(0)).count() == 0 and line_bitmaps(docs.limit(0)).count() == 0
