"""Periodic runs against a brute-force search, on made-up texts."""

import re

import numpy as np
import pytest

from tallyloom.llm.periodic_runs import collapse_runs, run_digest, runs, zones

SPACE = r"[\x20\x09-\x0d]+"


def slow_runs(words):
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q) and not any(s <= i and i + (j - i + q) <= s + l and q % p == 0 for (s, l), p in found.items()):
                found[i, j - i + q] = q
            i = j + 1
    return sorted((s, p, l) for (s, l), p in found.items())


def collapsed(words):
    gone = {i for s, p, l in slow_runs(words) for i in range(s + p, s + l)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("letters", [1, 2, 3, 9])
def test_runs_equal_brute_force(letters):
    rng = np.random.default_rng(letters)
    for _ in range(150):
        parts = [np.tile(rng.integers(0, letters, rng.integers(1, 8)), rng.integers(1, 8)) for _ in range(3)]
        words = np.concatenate([*parts, rng.integers(0, letters, rng.integers(0, 9))]).astype(np.uint64)
        want = slow_runs(words.tolist())
        assert [(s, p, l) for s, l, p in runs(words).tolist()] == want
        inside = zones(words, np.array([0, len(words)]))
        assert sorted((s + a, p, l) for a, b in inside for s, l, p in runs(words[a:b]).tolist()) == want


def test_texts_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    pool = ["a", "A", "b,", "ça", "long-word", "..."]
    texts = [None, "", "  \n", "one", "x " * 5, " x" * 6, "a b\t" * 4, "a b " * 3 + "a", "ho ho ho ho ho ho", "ho ho ho ho ho ho"]
    for _ in range(200):
        part = " ".join(rng.choice(pool, rng.integers(1, 9)))
        texts.append("\n ".join([" ".join(rng.choice(pool, 9)), *[part] * rng.integers(1, 9), " ".join(rng.choice(pool, 9))]))
    texts.append(" ".join(map(str, range(20_000))) + " same old words" * 40_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "period").selectExpr("period", "period AS doc_id", "text", "1 AS runs")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts) and all(r.period == i for i, r in got.items())
    for i, text in enumerate(texts[:-1]):
        words = [w for w in re.split(SPACE, text or "") if w]
        assert [(r.start, r.period, r.length) for r in got[i].runs] == slow_runs(words)
        assert got[i].collapsed == collapsed(words)
    assert [tuple(r) for r in got[len(texts) - 1].runs] == [(20_000, 120_000, 3)]
    assert got[len(texts) - 1].collapsed.endswith("19999 same old words")


def test_digest_names_the_longest_run(spark):
    docs = spark.createDataFrame([(1, "a a a a a a b c b c b c b c b c"), (2, None)], "doc_id long, text string")
    one, two = run_digest(docs).orderBy("doc_id").collect()
    assert one[:6] == (1, 2, 6, 10, 2, 5000) and two[:6] == (2, 0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert run_digest(docs.limit(0)).count() == 0
