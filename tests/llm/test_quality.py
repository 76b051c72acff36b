"""The quality filter against a plain Kneser-Ney model, on made-up texts of two scripts."""

import collections
import math

import numpy as np
import pytest

from tallyloom.llm import quality

LATIN = "the of and stone river cloud market paper green seven window carry light under often".split()
CYRILLIC = "и в не на река камень облако рынок бумага зелёный семь окно свет часто".split()


def prose(words, seed, n=150):
    return " ".join(np.random.default_rng(seed).choice(words, n))


def plain_model(texts):
    """Probability of a character after two others, straight from the definition."""
    three = collections.Counter(t[i - 2 : i + 1] for text in texts for t in ["\0\0" + text] for i in range(2, len(t)))
    two = collections.Counter(g[1:] for g in three)
    one = collections.Counter(g[1:] for g in two)

    def discounts(counts):
        n = [0, *(sum(c == k for c in counts.values()) for k in (1, 2, 3, 4))]
        y = n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5
        rule = lambda k: k - (k + 1) * y * n[k + 1] / n[k] if n[k] and n[k + 1] else k / 2
        return [0, *(min(max(rule(k), 0.1), k - 0.1) for k in (1, 2, 3))]

    cuts = [discounts(c) for c in (one, two, three)]

    def p(history, c, order):
        counts, cut = (one, two, three)[order], cuts[order]
        after = {g[-1]: n for g, n in counts.items() if g[:-1] == history}
        below = p(history[1:], c, order - 1) if order else 1 / (len(one) + 1)
        if not after:
            return below
        total = sum(after.values())
        free = sum(cut[min(n, 3)] for n in after.values()) / total
        return (after.get(c, 0) - cut[min(after.get(c, 0), 3)]) / total + free * below

    return lambda history, c: p(history, c, 2)


def test_perplexity_equals_the_plain_model(spark):
    trained = [prose(LATIN, i, 30) for i in range(5)] + [prose(CYRILLIC, 9, 20), "a", ""]
    model = plain_model(trained)
    assert sum(model("th", c) for c in {*"".join(trained), "new"}) == pytest.approx(1)
    asked = [trained[0], prose(LATIN, 77, 40), "Река the 漢字 zzz 🙂", "x", "", None]
    found = quality.perplexity(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"),
                               quality.train(spark.createDataFrame([(t,) for t in [*trained, None]], "text string")))
    got = {r.doc_id: r.perplexity for r in found.collect()}
    for i, text in enumerate(asked):
        t = "\0\0" + (text or "")
        want = math.exp(-np.mean([math.log(model(t[k - 2 : k], t[k])) for k in range(2, len(t))])) if text else None
        assert got[i] == (None if want is None else pytest.approx(want, rel=1e-5))


def test_long_texts_are_taken_in_parts(monkeypatch):
    import pyarrow as pa
    texts = pa.array([prose(CYRILLIC, 1, 400), None, "ab", prose(LATIN, 2, 300)])
    whole = [np.concatenate(x) for x in zip(*[(found[event], row) for found, event, row in quality._pieces(texts)])]
    monkeypatch.setattr(quality, "PIECE", 7)
    monkeypatch.setattr(quality, "MARKED", 0)
    parts = [np.concatenate(x) for x in zip(*[(found[event], row) for found, event, row in quality._pieces(texts)])]
    assert all((a == b).all() for a, b in zip(whole, parts)) and len(whole[0]) == sum(len(t.as_py() or "") for t in texts)


def test_noise_goes_in_every_script(spark):
    rng = np.random.default_rng(6)
    rows = [(i, prose(LATIN, i), "en") for i in range(300)] + [(1000 + i, prose(CYRILLIC, i), "ru") for i in range(25)]
    noise = {2000 + i: "".join(rng.choice(list(letters), 700)) for i, letters in enumerate(["".join(LATIN) + "!# ", "".join(CYRILLIC) + "!# "] * 3)}
    rows += [(i, t, "en" if i % 2 == 0 else "ru") for i, t in noise.items()] + [(3000, None, "en"), (3001, "", "ru"), (3002, prose(LATIN, 3002), None)]
    labels = spark.createDataFrame([(i, 1, 0) for i in [*range(0, 300, 2), *range(1000, 1025, 2)]], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "doc_id AS keep")
    out = quality.quality(docs, labels)
    keep = {r.doc_id: r.keep for r in out.collect()}
    assert {i for i, kept in keep.items() if not kept} == {*noise, 3000, 3001} and len(keep) == len(rows)
    assert quality.quality(docs, labels.limit(0)).where("keep").count() == len(rows) - 2
    assert quality.quality(docs.limit(0), labels).count() == 0
