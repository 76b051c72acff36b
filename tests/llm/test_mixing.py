"""Mixing sources: targets, weights and own columns, on made-up documents."""

import numpy as np

from tallyloom.llm import mixing


def table(spark, sizes):
    """Documents with these numbers of words, by source."""
    rows = [(i, s, "w " * n) for i, (s, n) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def taken(out):
    found = {}
    for r in out.collect():
        words, _ = found.get(r.source, (0, 0))
        found[r.source] = words + r.size * r.copies, r.target
    return found


def test_small_sources_come_within_a_document_of_their_target(spark):
    rng = np.random.default_rng(2)
    sizes = {f"s{i}": rng.integers(0, 400, n).tolist() for i, n in enumerate((1, 2, 5, 20, 60, 300))} | {None: [7, 9], "empty": [0, 0]}
    docs = table(spark, sizes)
    for seed in range(3):
        found = taken(mixing.repetitions(docs, mixing.ranked_weights(docs), seed=seed))
        assert all(abs(words - target) <= max(sizes[s]) for s, (words, target) in found.items())
        assert len(found) == len(sizes)


def test_every_document_has_the_same_chance(spark):
    docs = table(spark, {"a": [10, 300, 10, 10, 70], "b": [100_000]})
    weights = spark.createDataFrame([("a", 1.0), ("b", 1000.0)], "source string, weight double")
    copies = np.array([[r.copies for r in mixing.repetitions(docs.where("source = 'a'"), weights, share=0.4, seed=s).orderBy("doc_id").collect()]
                       for s in range(40)])
    assert np.all(np.abs(copies.mean(axis=0) - 0.4) < 0.3) and set(copies.ravel()) == {0, 1}


def test_sources_without_weight_stay_out_when_others_are_full(spark):
    docs = table(spark, {"small": [10], "left out": [500, 500]})
    weights = spark.createDataFrame([("small", 1.0)], "source string, weight double")
    assert taken(mixing.repetitions(docs, weights)) == {"small": (20, 20.0), "left out": (0, 0.0)}


def test_mix_keeps_own_columns(spark):
    docs = table(spark, {"a": [5] * 20}).selectExpr("*", "doc_id AS size", "'mine' AS target", "1.5D AS copies", "doc_id AS source_size")
    out = mixing.mix_sources(docs, mixing.ranked_weights(docs))
    assert out.columns == docs.columns and out.count() == 30 and out.distinct().exceptAll(docs).isEmpty()
    assert mixing.mix_sources(docs.limit(0), mixing.ranked_weights(docs)).count() == 0
