"""The corpus pipeline from end to end, on made-up documents with columns named like its own."""

import numpy as np
import pytest

import corpus_pipeline

WORDS = "the of and stone river cloud market paper green seven window carry light under often".split()


@pytest.mark.parametrize("count", [0, 120])
def test_stages_keep_the_documents_own_columns(spark, scratch_dir, count):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(WORDS, 80)), "en", f"s{i % 3}", f"mine {i}", i * 0.5, [i], i, -i) for i in range(count)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, keep string, threshold double, matches array<int>, size long, target int")
    item = rows[5][1] if rows else "none"
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(0, count, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    shards = corpus_pipeline.run(spark, scratch_dir)
    got = shards.select(*docs.columns)
    assert got.schema == docs.schema and got.distinct().exceptAll(docs).isEmpty()
    ids = {r.doc_id for r in got.collect()}
    assert 5 not in ids and len(ids) > count * 0.6 if count else not ids
