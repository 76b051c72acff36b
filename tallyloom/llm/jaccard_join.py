"""Near-duplicate documents: a grouped prefix join on sets of word shingles.

A document's set holds its distinct runs of five words.  Sets are ordered by how common
their shingles are, rare ones first; two sets with a Jaccard similarity of 0.8 or more then
share a shingle among their first fifth.  Sets with the same size and the same prefix form
one group, and only groups are indexed.

Links are looked for in two steps, and both verify whole texts.  First each indexed shingle
compares its groups with one lead, the group that shares most with the others.  What that
connects needs no further comparison.  Then all pairs of members that share a shingle and
are still in different components are compared, which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.filters import filter_bits, passes
from tallyloom.llm.graph import components
from tallyloom.llm.storage import stored
from tallyloom.llm.textarrays import distinct_shingles, frees_memory, mix
from tallyloom.sources.tables import read_table

SHINGLE = 5
PERCENT = 80
# Shingles are counted by their first 16 bits; a common one lifts its whole bucket.
_TOP = np.uint64(48)
_LOW = np.uint64((1 << 48) - 1)


def _bucket_ranks(texts: DataFrame) -> np.ndarray:
    """Rank of each shingle bucket by the number of documents that use it, rarest first."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, dtype=np.int64)
        for batch in batches:
            tops = [(found >> _TOP).astype(np.uint16) for _, found in distinct_shingles(batch.column(0), SHINGLE)]
            total += np.bincount(np.concatenate(tops), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(1 << 16, dtype=np.int64)
    total[rows.column("bucket").to_numpy()] = rows.column("n").to_numpy()
    ranks = np.empty(1 << 16, dtype=np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(1 << 16, dtype=np.uint64)
    return ranks


def _signed(x: np.ndarray) -> np.ndarray:
    return np.asarray(x, dtype=np.uint64).view(np.int64)


def _prefixes(docs: DataFrame, ranks: np.ndarray) -> DataFrame:
    """``doc_id``, set size and signature, group signature and prefix of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    @frees_memory
    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = shared.value
        for batch in batches:
            sizes, sets, groups, lists, ends = [], [], [], [], [0]
            for _, found in distinct_shingles(batch.column("text"), SHINGLE):
                n = len(found)
                ordered = np.sort((ranks[(found >> _TOP).astype(np.int64)] << _TOP) | (found & _LOW))
                prefix = ordered[: n - (PERCENT * n + 99) // 100 + 1] if n else ordered
                sizes.append(n)
                sets.append(np.add.reduce(mix(found)))
                groups.append(np.add.reduce(mix(prefix)) + np.uint64(n))
                lists.append(prefix)
                ends.append(ends[-1] + len(prefix))
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(_signed(np.concatenate(lists or [[]]))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(_signed(sets)),
                                              pa.array(_signed(groups)), tokens], ["doc_id", "n", "set", "grp", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        prefixes, "doc_id long, n long, set long, grp long, prefix array<long>")


def _postings(prefixes: DataFrame) -> DataFrame:
    """``token, grp, n, pos`` of the shingles that several groups have in their prefix."""
    shared = (prefixes.select(F.explode("prefix").alias("token"), "grp").groupBy("token")
              .agg(F.min("grp").alias("lo"), F.max("grp").alias("hi")).where("lo < hi").select("token"))
    shared = stored(shared, "shared-shingles")
    bits = prefixes.sparkSession.sparkContext.broadcast(filter_bits(shared))

    @frees_memory
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prefix")
            tokens, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            row = np.repeat(np.arange(len(lengths)), lengths)
            pos = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            found = np.flatnonzero(passes(bits.value, tokens))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tokens[found]), *(batch.column(c).take(pa.array(row[found])) for c in ("grp", "n")),
                 pa.array(pos[found])], ["token", "grp", "n", "pos"])

    rows = prefixes.select("grp", "n", "prefix").mapInArrow(post, "token long, grp long, n long, pos long")
    return stored(rows.join(shared, "token", "left_semi").distinct(), "postings")


def _may_link(a: str, b: str) -> Column:
    """Whether two sets can link if a shingle at ``pos`` is the first that both hold."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    most = F.least(na - F.col(f"{a}.pos"), nb - F.col(f"{b}.pos"))
    return most * (100 + PERCENT) >= PERCENT * (na + nb)


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set, shingles`` of the sets in ``wanted``, each once."""
    bits = docs.sparkSession.sparkContext.broadcast(filter_bits(wanted))

    @frees_memory
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found in distinct_shingles(batch.column("text"), SHINGLE):
                name = _signed([np.add.reduce(mix(found))])
                if passes(bits.value, name)[0]:
                    yield pa.RecordBatch.from_arrays([pa.array(name), pa.array([_signed(found)])], ["set", "shingles"])

    rows = docs.select("text").mapInArrow(collect, "set long, shingles array<long>")
    return stored(rows.join(wanted, "set", "left_semi").dropDuplicates(["set"]), "shingle-sets")


def _prefix_filter(prefixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs that can still reach the similarity by what their prefixes share.

    The set whose prefix ends first in the common order has all its matches there, besides
    those among its remaining shingles.
    """
    wanted = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    bits = prefixes.sparkSession.sparkContext.broadcast(filter_bits(wanted))

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(bits.value, batch.column("set").to_numpy())))

    rows = prefixes.select("set", "n", "prefix")
    rows = stored(rows.mapInArrow(keep, rows.schema).dropDuplicates(["set"]), "pair-prefixes")
    both = (pairs.join(rows.select(F.col("set").alias("a"), F.col("n").alias("na"), F.col("prefix").alias("x")), "a")
            .join(rows.select(F.col("set").alias("b"), F.col("n").alias("nb"), F.col("prefix").alias("y")), "b"))
    # Keys are unsigned: flipping the sign bit restores their order.
    last = lambda c: F.element_at(c, -1).bitwiseXOR(F.lit(-(1 << 63)))
    rest = F.when(last("x") <= last("y"), F.col("na") - F.size("x")).otherwise(F.col("nb") - F.size("y"))
    most = F.size(F.array_intersect("x", "y")) + rest
    return both.where(most * (100 + PERCENT) >= PERCENT * (F.col("na") + F.col("nb"))).select("a", "b")


def _verified(docs: DataFrame, prefixes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets whose similarity is high enough, by their whole texts."""
    pairs = stored(_prefix_filter(prefixes, stored(pairs, "pairs")), "near-pairs")
    sets = _whole_sets(docs, pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct())
    both = (pairs.join(sets.select(F.col("set").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("set").alias("b"), F.col("shingles").alias("y")), "b"))
    same = F.size(F.array_intersect("x", "y"))
    return stored(both.where(same * 100 >= (F.size("x") + F.size("y") - same) * PERCENT).select("a", "b"), "verified")


def _set_links(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Links between different sets that connect every component of the whole link graph."""
    postings = _postings(prefixes)
    members = prefixes.where("n > 0").select("grp", "set", "n").distinct()
    groups = members.groupBy("grp").agg(F.min("set").alias("first"), F.max("set").alias("last"))
    members = stored(members.join(groups, "grp").join(
        postings.select(F.col("grp").alias("_g")).distinct(), F.col("grp") == F.col("_g"), "left")
        .where("_g IS NOT NULL OR first < last").drop("_g"), "members")

    weight = (postings.join(postings.groupBy("token").agg(F.count("*").alias("df")), "token")
              .groupBy("grp").agg(F.sum("df").alias("weight")))
    leads = (postings.join(weight, "grp").groupBy("token")
             .agg(F.max(F.struct("weight", "grp", "n", "pos")).alias("lead")).select("token", "lead.*").alias("l"))
    pairs = (postings.alias("p").join(leads, "token").where((F.col("p.grp") != F.col("l.grp")) & _may_link("p", "l"))
             .select(F.col("p.grp").alias("grp"), F.col("l.grp").alias("lead")).distinct())
    to_lead = (pairs.join(members.select("grp", "set"), "grp")
               .join(groups.select(F.col("grp").alias("lead"), "first"), "lead").select(F.col("set").alias("a"), F.col("first").alias("b")))
    in_group = members.where("set > first").select(F.col("set").alias("a"), F.col("first").alias("b"))
    links = _verified(docs, prefixes, to_lead.union(in_group).distinct())

    # What is still apart: every pair of members with a common shingle, or with a common prefix.
    labels = components(links)
    apart = (postings.select("token", "grp", "pos").join(members, "grp").select("token", "set", "n", "pos")
             .union(members.where("first < last").select("grp", "set", "n", F.lit(0).cast("long")))
             .join(labels, F.col("set") == F.col("id"), "left")
             .select("token", "set", "n", "pos", F.coalesce("component", "set").alias("component")))
    open_ = apart.groupBy("token").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    apart = stored(apart.join(open_.select("token"), "token", "left_semi"), "apart")
    rest = (apart.alias("p").join(apart.alias("q"), "token")
            .where((F.col("p.component") < F.col("q.component")) & _may_link("p", "q"))
            .select(F.col("p.set").alias("a"), F.col("q.set").alias("b")).distinct())
    return links.union(_verified(docs, prefixes, rest))


def near_duplicates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Components of documents that link directly or through others.

    Returns a row for each document, ``doc_id, n_shingles, set, component_id`` with the smallest
    id of the component, and a row for each set, ``set, component_id, keep, size``, with the set
    that holds this id and the component's number of documents.  A text with fewer than five words is one shingle; a null text and one
    without words have an empty set and stay alone.  Equal sets share a signature, so copies
    never form pairs.  Two different sets get the same 64-bit signature with odds of one in
    10**19.  A null id is never the smallest; a component of null ids has a null name.
    """
    rows = stored(_prefixes(docs, _bucket_ranks(docs.select("text"))), "prefixes")
    labels = components(_set_links(docs, rows))
    full = rows.where("n > 0")
    sets = (full.groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .join(labels, F.col("set") == F.col("id"), "left")
            .select("set", "doc_id", "copies", F.coalesce("component", "set").alias("component")))
    first = sets.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "set")).alias("keep"),
                                          F.sum("copies").alias("size")).select(
        "component", F.col("keep.doc_id").alias("component_id"), F.col("keep.set").alias("keep"), "size")
    named = stored(sets.select("set", "component").join(first, "component").drop("component"), "components")
    linked = full.select("doc_id", "n", "set").join(named.select("set", "component_id"), "set")
    alone = rows.where("n = 0").select("set", "doc_id", "n", F.col("doc_id").alias("component_id"))
    return (linked.unionByName(alone).select("doc_id", F.col("n").alias("n_shingles"), "set", "component_id"),
            named)


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Documents without words all stay.  Names that start with ``_`` are reserved.
    """
    _, sets = near_duplicates(docs)
    crowded = docs.sparkSession.sparkContext.broadcast(filter_bits(sets.where("size > 1").select("set")))

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(x) > 0, np.add.reduce(mix(x))) for _, x in distinct_shingles(batch.column("text"), SHINGLE)]
            names = _signed([name for _, name in found])
            shared = np.array([full for full, _ in found], dtype=bool) & passes(crowded.value, names)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names), pa.array(shared)],
                                             schema=pa.schema([*batch.schema, ("_set", pa.int64()), ("_shared", pa.bool_())]))

    # Only texts that may have company are moved; all others stay where they are.
    signed = docs.mapInArrow(sign, docs.select("*", F.lit(0).cast("long").alias("_set"), F.lit(True).alias("_shared")).schema)
    keep = sets.where("set = keep").select(F.col("set").alias("_keep"), F.col("component_id").alias("_id"))
    kept = (signed.where("_shared").join(keep, (F.col("_set") == F.col("_keep")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .dropDuplicates(["_set", "doc_id"]))
    return kept.union(signed.where("NOT _shared")).select(*docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    found, _ = near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id")
