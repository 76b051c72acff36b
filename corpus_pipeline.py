"""Turns a folder of tables into shuffled shards of training text.

Five stages run one after the other, each on all that the one before it kept: low-quality
text goes, one document of each group of near-duplicates stays, documents that hold benchmark
items go, sources are mixed by weight, and the rest is shuffled into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.decontamination import benchmark_items, benchmark_matches
from tallyloom.llm.jaccard_join import keep_one
from tallyloom.llm.mixing import mix_sources, ranked_weights
from tallyloom.llm.quality import quality
from tallyloom.llm.sharding import shard_rows
from tallyloom.llm.storage import stored, with_own_columns
from tallyloom.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like the trusted ones of their language."""
    labels = read_table(spark, tables_dir, "labels")
    return with_own_columns(docs, ("perplexity", "threshold", "keep"), lambda rows: quality(rows, labels).where("keep"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = benchmark_items(spark, tables_dir)
    return with_own_columns(docs, ["matches"], lambda rows: benchmark_matches(rows, items).where(F.size("matches") == 0))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each source's documents as often as its weight asks for."""
    return mix_sources(docs, ranked_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in random order, with their shard and their place in it."""
    return shard_rows(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next starts."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
