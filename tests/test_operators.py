"""Operators against brute-force versions on small rows built here, odd ones included."""

import math
import random

import pytest

from tallyloom.operators.quantiles import exact_quantiles
from tallyloom.sources.codebook import Field, Layout


def _linear(values, q):
    v = sorted(values)
    pos = q * (len(v) - 1)
    lo = math.floor(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def _weighted(pairs, q):
    total = sum(w for _, w in pairs)
    cum = 0
    for v, w in sorted(pairs):
        cum += w
        if cum >= q * total:
            return v


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_exact_quantiles_match_brute_force(spark, partitions):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b", "c"):
        n = {"a": 1, "b": 2, "c": 301}[g]
        for _ in range(n):
            # A third of group c holds one hot value; the rest are spread with ties.
            v = 5.0 if g == "c" and rng.random() < 0.34 else float(rng.randint(-50, 50))
            rows.append((g, v, rng.randint(1, 9) / 4))
    rows.append(("c", None, 1.0))
    df = spark.createDataFrame(rows, "g string, v double, w double")
    qs = [0.1, 0.25, 0.5, 0.9]
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, ["g"], "v", qs, partitions=partitions).collect()}
    wgot = {(r.g, r.q): r.value for r in
            exact_quantiles(df, ["g"], "v", qs, method="weighted", weight="w", partitions=partitions).collect()}
    for g in ("a", "b", "c"):
        vals = [v for gg, v, _ in rows if gg == g and v is not None]
        pairs = [(v, w) for gg, v, w in rows if gg == g and v is not None]
        for q in qs:
            assert got[(g, q)] == pytest.approx(_linear(vals, q))
            assert wgot[(g, q)] == _weighted(pairs, q)


def test_quantiles_of_counted_values(spark):
    rng = random.Random(3)
    rows = [(g, rng.choice([None, float(rng.randint(0, 40))]), rng.randint(1, 5)) for g in ("a", None) for _ in range(200)]  # values repeat
    df = spark.createDataFrame(rows, "g string, v double, n long")
    got = {(r.g, r.q): r.value for r in exact_quantiles(df, ["g"], "v", [0.0, 0.3, 1.0], partitions=9, count="n").collect()}
    want = {(g, q): pytest.approx(_linear([v for gg, v, n in rows for _ in range(n) if gg == g and v is not None], q))
            for g in ("a", None) for q in (0.0, 0.3, 1.0)}
    assert got == want


LAYOUT = Layout("extract_09999.xml", (Field("A", 1, 2, 0), Field("B", 3, 5, 2), Field("C", 6, 6, 0)))
