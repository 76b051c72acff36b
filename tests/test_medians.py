"""Medians found from counts by value range."""

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyloom.operators.medians import medians


def test_equal_a_plain_median(spark):
    rng = np.random.default_rng(4)
    rows = [(int(g) or None, None if v % 17 == 0 else int(v), int(a)) for g, v, a in zip(
        rng.integers(0, 4, 3000), np.concatenate([rng.integers(-90_000, 10**8, 1500), rng.integers(0, 50, 1500)]), rng.integers(0, 99, 3000))]
    rows += [(9, 5, 1), (10, None, 1)]
    df = spark.createDataFrame(rows, "g long, v long, a int")
    got = {r.g: (r.every, r.young, r.nobody) for r in medians(df, ["g"], "v", {"every": None, "young": F.col("a") < 3, "nobody": F.col("a") > 99}).collect()}
    own = lambda g, most: [v for h, v, a in rows if h == g and v is not None and a < most]
    assert got == {g: (statistics.median(own(g, 100)), statistics.median(own(g, 3)), None) for g in (None, 1, 2, 3, 9)}
