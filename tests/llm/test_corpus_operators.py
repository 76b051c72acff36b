"""Corpus operators against brute force, reference libraries and hand-made odd rows."""

import collections
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyloom.llm import (
    decontamination,
    jaccard_join,
    katz,
    language,
    metric_join,
    mixing,
    quality,
    repeats,
    sharding,
    token_counts,
)

# Made up for the tests.
WORDS = "the of and stone river cloud market paper green seven window carry light under often".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 300)
    texts = [base, base, base + " end", " ".join(base.split()[:270] + ["x"] * 30), prose(2, 300), "A b", "a  B", "", None, " \n", "***", "é" * 900,
             prose(3, 30_000), None]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 3}", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, base, None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text):
    words = [w for w in re.split(r"[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingle_set(r.text) for r in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    first = {}
    for r, k in zip(rows, label):
        if r.doc_id is not None:
            first[k] = min(first.get(k, r.doc_id), r.doc_id)
    want = collections.Counter((r.doc_id, len(s), first.get(k)) for r, s, k in zip(rows, sets, label))
    found, _ = jaccard_join.near_duplicates(docs)
    assert collections.Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want


def test_one_document_of_each_component_stays(docs):
    kept = jaccard_join.keep_one(docs)
    assert kept.columns == docs.columns
    ids = collections.Counter(r.doc_id for r in kept.collect())
    assert ids[0] == 1 and not {1, 2, 6, None} & set(ids) and {7, 8, 9, 13} <= set(ids)


def test_mix_meets_targets_and_repeats_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("source"),
                                      F.repeat(F.lit("w "), (F.col("id") % 9).cast("int")).alias("text"))
    out = mixing.repetitions(docs, mixing.ranked_weights(docs))
    rows = out.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) < 0.05 * r.target and r.most <= 2 for r in rows)
    assert sum(r.target for r in rows) == pytest.approx(1.5 * out.agg(F.sum("size")).first()[0])
    assert sorted(out.select("doc_id", "copies").collect()) == sorted(mixing.repetitions(docs, mixing.ranked_weights(docs)).select("doc_id", "copies").collect())


def test_shards_are_even_gapless_and_complete(spark):
    rows = sharding.shard_rows(spark.range(1003).withColumn("shard", F.lit("old"))).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(r.id for r in rows) == list(range(1003))
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_whole_documents_are_sharded(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    given, shard_rows = [], sharding.shard_rows
    monkeypatch.setattr(sharding, "shard_rows", lambda table: given.append(table.columns) or shard_rows(table))
    found = sharding.document_shards(spark, str(tmp_path)).select("doc_id", "size", "text_crc32").collect()
    assert given == [docs.columns]
    want = [(r.doc_id, len((r.text or "").encode()) + 1, None if r.text is None else zlib.crc32(r.text.encode())) for r in docs.collect()]
    assert collections.Counter(map(tuple, found)) == collections.Counter(want)


def test_hypergeometric_draws_have_the_right_mean_and_spread():
    rng = np.random.default_rng(3)
    drawn = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert drawn.mean() == pytest.approx(6, abs=0.05) and drawn.var() == pytest.approx(20 * 0.3 * 0.7 * 80 / 99, rel=0.05)


def test_languages_of_held_out_texts(spark, docs):
    parts = {"en": "th er on an re he".split(), "fr": "ai eu ou an re le".split()}  # syllables, made up
    rng = np.random.default_rng(7)
    rows = [(i, " ".join("".join(rng.choice(parts[lang], 3)) for _ in range(40)), lang) for i in range(200) for lang in parts]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.predict(table.where("doc_id >= 150"), *language.train(table.where("doc_id < 150"))).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    odd = {r.doc_id: r.lang_pred for r in language.predict(docs, *language.train(table)).collect()}
    assert odd[7] == odd[8] == odd[10] == "und" != odd[4]


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["Hello  world's 123\n\n x", "a" * 500, "<|endoftext|> b<|endoftext|>", "é漢字🙂    end ", "", " ", "don't!!! ", prose(4, 500) * 300]
    table = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(table, path).collect()}
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [got[i] for i in range(len(texts))] == want and got[len(texts)] == 0


def test_repeated_bytes_equal_brute_force(spark):
    passage = prose(9, 120)
    texts = ["a" * 410, "ab" * 300, "x" * 399, None, "", prose(5, 90) + passage + prose(6, 50), passage[3:] + prose(7, 200), prose(8, 100)]
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[p : p + 400] for b in data for p in range(len(b) - 399))
    want = []
    for b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - 399):
            if seen[b[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        want.append((sum(gone), bytes(x for x, g in zip(b, gone) if not g)))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [(r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(table).orderBy("doc_id").collect()] == want


def test_linked_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 16))
    x = np.vstack([centres[i % 6] + rng.normal(size=16) * 0.06 for i in range(120)])
    rows = [(i, [float(v) for v in x[i % 110]], i % 2) for i in range(120)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [1.0, 2.0], 1), (205, [], 0)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in metric_join.linked_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    y = np.array([r[1] for r in rows], dtype=np.float32).astype(float)
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    link = (y @ y.T >= 0.98) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    label = np.arange(120)
    for _ in range(120):
        label = np.array([label[line].min() for line in link])
    assert [got[i] for i in range(120)] == list(zip((link.sum(axis=1) - 1).tolist(), label.tolist()))
    assert all(got[i] == (0, i) for i, *_ in odd)


def test_benchmark_items_are_found_and_clean_texts_left(spark):
    items = spark.createDataFrame([(1, "which old bridge crosses the silent northern river today", "the third stone one near town"), (2, None, None)],
                                  "item_id long, question string, answer string")
    full = "which old bridge crosses the silent northern river today the third stone one near town"
    texts = [prose(1, 400) + " " + full + " " + prose(2, 300), full.split(" the third")[0] + " " + prose(3, 50), prose(4, 500), None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.matches] for r in decontamination.benchmark_matches(table, items).collect()}
    assert found == {0: [1], 1: [], 2: [], 3: [], 4: []}


def test_benchmark_items_with_short_parts_are_found(spark):
    items = spark.createDataFrame([(1, "which old bridge crosses the silent northern river", "Stonegate"), (2, "largest moon of Saturn", "it is Titan")],
                                  "item_id long, question string, answer string")
    first, second = "which old bridge crosses the silent northern river", "largest moon of saturn"
    texts = [f"{prose(1, 400)} {first} stonegate {prose(2, 300)}", f"{prose(1, 400)} {first} {prose(3, 50)}", f"{prose(4, 90)} {second} it is titan {prose(5, 90)}",
             f"{prose(4, 90)} {second} titan it is {prose(5, 90)}", f"{first} stonegate"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.matches] for r in decontamination.benchmark_matches(table, items).collect()}
    assert found == {0: [1], 1: [], 2: [2], 3: [], 4: [1]}


def assert_katz_formula(spark, train, asked):
    single, pairs = collections.Counter(), collections.defaultdict(collections.Counter)
    for text in train:
        tokens = [*text.split(), None]
        single.update(tokens)
        for h, w in zip([None, *tokens], tokens):
            pairs[h][w] += 1
    total = sum(single.values()) + 0.5 * (len(single) + 1)
    low = {w: (single[w] + 0.5) / total for w in [*single, "new"]}
    assert sum(low.values()) == pytest.approx(1)

    def after(h):  # half a count is taken off each pair, as so few pairs don't allow for more
        seen = {w: (n - 0.5) / (single[h] + 1) for w, n in pairs[h].items()}
        weight = (1 - sum(seen.values())) / (1 - sum(low[w] for w in seen))
        return {w: seen.get(w, weight * low[w]) for w in low}

    assert all(sum(after(h).values()) == pytest.approx(1) for h in list(single)[:9])
    rows = [(i, t, i >= len(train), i < len(train)) for i, t in enumerate(train + asked)]
    found = katz.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, train boolean")).where("held_out or doc_id < 3").collect()
    assert len(found) == len(asked) + min(len(train), 3)
    for r in found:
        tokens = [*rows[r.doc_id][1].split(), None]
        assert r.score == pytest.approx(sum(np.log10(after(h)[w]) for h, w in zip([None, *tokens], tokens)))
        assert r.base_score == pytest.approx(sum(np.log10(low[w]) for w in tokens)) and r.n_tokens == len(tokens)
        assert r.n_known == sum(w in single for w in tokens) and r.train_tokens == sum(single.values())


def test_katz_scores_equal_the_formula(spark):
    assert_katz_formula(spark, ["a b a c", "a b b", "c a b"], ["a", "c new", "c c b", "", "new a new"])


def test_katz_learns_what_follows_the_rarest_words(spark, monkeypatch):
    monkeypatch.setattr(katz, "BUCKET", 1 << 17, raising=False)  # several partitions of the counts
    common = " ".join(f"w{i} w{i}" for i in range(70_000))
    assert_katz_formula(spark, ["odd pair", "pair odd", "a b", common], ["odd pair", "pair pair", "w69999 odd new"])


def test_katz_counts_a_common_pair_once_for_each_block():
    texts = ["odd pair"] * 5000
    batch = pa.record_batch({"text": texts, "ids": list(range(5000)), "held": [False] * 5000, "train": [True] * 5000, "row": list(range(5000))})
    (rows,) = katz.ask(batch, 7)
    pairs = [r for r in rows if r["kind"] == "pair"]
    assert sorted(np.concatenate([katz._unpacked(r["counts"], np.uint32) for r in pairs])) == [5000] * 3


def test_empty_table_gives_empty_results(spark, none):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [jaccard_join.keep_one(none), mixing.mix_sources(none, mixing.ranked_weights(none)), sharding.shard_rows(none), quality.quality(none, labels),
               language.predict(none, *language.train(none)), token_counts.token_counts(none, path), repeats.remove_repeats(none),
               katz.score_documents(none.select("doc_id", "text", F.lit(True).alias("held_out"), F.lit(True).alias("train")))]
    assert [r.count() for r in results] == [0] * len(results)


def test_odd_rows_keep_their_number(spark, docs):
    labels = spark.createDataFrame([(4, 1, 0), (None, None, None)], "doc_id long, quality int, toxic int")
    flagged = docs.select("doc_id", "text", F.lit(False).alias("held_out"), F.lit(True).alias("train"))
    for out in (quality.quality(docs, labels), sharding.shard_rows(docs), mixing.repetitions(docs, mixing.ranked_weights(docs)),
                repeats.remove_repeats(docs), katz.score_documents(flagged)):
        assert out.count() == docs.count()
