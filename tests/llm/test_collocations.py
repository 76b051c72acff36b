"""Collocations against a plain count of all phrases, on made-up texts."""

import collections
import re

import numpy as np

from tallyloom.llm import collocations as module
from tallyloom.llm.collocations import collocations, frequent_phrases, scored_phrases


def expected(rows, support, most):
    counts, total = collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = [w for w in re.split(r"[\x20\x09]", piece) if w]
            total[lang] += len(words)
            for n in range(1, 5):
                for i in range(len(words) - n + 1):
                    counts[lang, tuple(words[i : i + n])] += 1
    out = collections.defaultdict(list)
    for (lang, p), a in counts.items():
        if len(p) < 2 or a < support:
            continue
        inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        if any(la == lang and f >= support and inside(q) and 100 * f >= 80 * a for (la, q), f in counts.items() if f >= support):
            continue
        score, k = min((2_000_000 * a // (counts[lang, p[:k]] + counts[lang, p[k:]]), k) for k in range(1, len(p)))
        out[lang].append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
            for lang in sorted(out) for rank, (score, a, p, left, right) in enumerate(sorted(out[lang])[:most], 1)]


def texts():
    rng = np.random.default_rng(11)
    pool = ["New", "york", "of the", "the", "a\tb", "été", "x", "rare", "in  order to", "!", ",", "\n"]
    chance = np.array([8, 8, 6, 9, 4, 5, 3, 1, 6, 2, 3, 2]) / 57
    made = [" ".join(rng.choice(pool, rng.integers(0, 60), p=chance)) for _ in range(150)]
    return [(("en", None, "und", "fr", "en")[i % 5], t) for i, t in enumerate(made)] + [("en", None), (None, ""), ("xx", "a b"), ("en", made[0]), ("en", "one last one last " * 40)]


def test_equals_a_plain_count(spark):
    rows = texts()
    docs = spark.createDataFrame(rows, "lang string, text string")
    for support, most in ((12, 1000), (5, 7)):
        got = [tuple(r) for r in collocations(docs, support, most).orderBy("lang", "rank").collect()]
        assert got == expected(rows, support, most)
        assert len(got) > 15
    assert collocations(docs.limit(0)).count() == 0 and collocations(docs, 10_000).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000
    frequent = spark.createDataFrame([("en", "", 10**18), ("en", "a", 2 * big), ("en", "b", big + 1), ("en", "a b", big)], "lang string, phrase string, n long")
    row = scored_phrases(frequent).first()
    assert (row.a, row.l, row.r, row.n, row.score) == (big, 2 * big, big + 1, 10**18, 2_000_000 * big // (3 * big + 1))


def test_phrases_are_not_spelled_by_every_task(spark, monkeypatch):
    steps, each_block = [], module._each_block
    monkeypatch.setattr(module, "_each_block", lambda *given: steps.append(each_block(*given)) or steps[-1])
    rows = [("en", f"one two three four number{i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(tasks := 16)
    found = {r.phrase: r.n for r in frequent_phrases(docs, 300).collect()}
    assert len(found) == 11 and set(found.values()) == {400, 2000}
    assert steps[-1].count() < tasks * len(found) / 2
