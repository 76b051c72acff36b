"""Removing long passages that a corpus holds more than once, byte by byte.

Texts are cut into runs of neighbouring 400-byte strings that share an anchor, the smallest
hash of a shorter string inside them.  Equal strings have equal anchors, so only runs whose
anchor occurs twice can hold repeats.  A run that recurs as a whole is settled by one hash.
Where a run is unlike the others of its anchor, each of its strings is counted by its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.filters import sized_filter, passes
from tallyloom.llm.storage import stored
from tallyloom.llm.textarrays import frees_memory, mix, powers, prefix_sums, slices
from tallyloom.sources.tables import read_table

LENGTH = 400
ANCHOR = 320
# Values that a task gathers before it hands them on.
HELD = 1 << 17


def _sliding(x: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """Smallest or largest of each ``width`` neighbours, by running values within blocks."""
    n = len(x) - width + 1
    blocks = np.append(x, np.full(-len(x) % width, x[-1])).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n], ahead[width - 1 : width - 1 + n])


class Runs:
    """Runs of one text: anchor, first string, number of strings and hash of all their bytes."""

    def __init__(self, data: np.ndarray):
        self.sums, self.inverse = prefix_sums(data), powers(len(data) + 1, inverse=True)
        self.grams = self.hashes(np.arange(len(data) - ANCHOR + 1), ANCHOR)
        self.least = _sliding(self.grams, LENGTH - ANCHOR + 1, np.minimum)
        self.first = np.flatnonzero(np.append(True, self.least[1:] != self.least[:-1]))
        self.count = np.diff(np.append(self.first, len(self.least)))
        self.anchor = self.least[self.first]
        self.whole = self.hashes(self.first, self.count + (LENGTH - 1)) + self.count.astype(np.uint64)

    def hashes(self, at: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[at + length] - self.sums[at]) * self.inverse[at])

    def anchors(self) -> np.ndarray:
        """The hash at every place that is the smallest of some string."""
        width = LENGTH - ANCHOR + 1
        edge = np.zeros(width - 1, dtype=np.uint64)
        most = _sliding(np.concatenate([edge, self.least, edge]), width, np.maximum)
        return self.grams[self.grams == most]

    def strings(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, place and identity of every string of some runs; copies of a run share identities."""
        count = self.count[runs]
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        at = np.repeat(self.first[runs], count) + nth
        return self.hashes(at, LENGTH), at, mix(np.repeat(self.whole[runs], count) + nth.astype(np.uint64))


def _texts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    for row, data, bounds in slices(column):
        for i in range(len(bounds) - 1):
            yield row + i, data[bounds[i] : bounds[i + 1]]


def _key(data: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little", signed=True)


def _rows(docs: DataFrame, make, columns: str, texts: Broadcast | None = None) -> DataFrame:
    """Arrays that ``make`` gives for every text of at least LENGTH bytes, as rows of longs.

    ``texts`` is a filter of the keys of texts that can give any.
    """
    names = columns.split()

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for data in (d for batch in batches for _, d in _texts(batch.column(0)) if len(d) >= LENGTH):
            if texts is not None and not passes(texts.value, np.array([_key(data)]))[0]:
                continue
            found.append(make(data))
            held += len(found[-1][0])
            if held >= HELD:
                yield together(found)
                found, held = [], 0
        if found:
            yield together(found)

    def together(found: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.uint64, copy=False).view(np.int64))
                                           for x in zip(*found, strict=True)], names)

    return docs.select("text").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def _repeated_spans(docs: DataFrame) -> DataFrame:
    """``key, spans``: for each text, by its hash, the first and last places of repeated strings."""
    share = docs.sparkSession.sparkContext.broadcast
    signed = lambda x: x.view(np.int64)
    anchors = _rows(docs, lambda d: (Runs(d).anchors(),), "anchor").groupBy("anchor").agg(F.count("*").alias("n"))
    twice = share(sized_filter(stored(anchors.where("n > 1").select("anchor"), "anchors")))

    def shared_runs(data: np.ndarray):
        runs = Runs(data)
        own = np.flatnonzero(passes(twice.value, signed(runs.anchor)))
        return runs.anchor[own], runs.whole[own], runs.first[own], runs.count[own], np.full(len(own), _key(data)).view(np.uint64)

    runs = stored(_rows(docs, shared_runs, "anchor whole first count key"), "runs")
    concerned = share(sized_filter(stored(runs.select("key").distinct(), "texts")))
    kinds = stored(runs.groupBy("anchor", "whole").agg(F.count("*").alias("n"), F.min("key").alias("key")), "run-kinds")
    # Runs that differ from all others, and one copy of each run that they may share a string with.
    name = F.col("whole").bitwiseXOR(F.col("key")).alias("name")
    alone = kinds.where("n = 1")
    lonely = share(sized_filter(alone.select(name)))
    partners = share(sized_filter(stored(kinds.join(alone.select("anchor").distinct(), "anchor", "left_semi").select(name), "partners")))

    def chosen(runs: Runs, data: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return np.flatnonzero(passes(twice.value, signed(runs.anchor)) & passes(bits, signed(runs.whole) ^ _key(data)))

    def strings(data: np.ndarray):
        runs = Runs(data)
        text, _, own = runs.strings(chosen(runs, data, partners.value))
        return text, own

    repeated = stored(_rows(docs, strings, "string own", concerned).groupBy("string").agg(F.min("own").alias("lo"), F.max("own").alias("hi"))
                      .where("lo <> hi").select("string"), "repeated-strings")
    again = share(sized_filter(repeated))

    def places(data: np.ndarray):
        runs = Runs(data)
        text, at, _ = runs.strings(chosen(runs, data, lonely.value))
        found = np.flatnonzero(passes(again.value, signed(text)))
        return text[found], at[found], np.full(len(found), _key(data)).view(np.uint64)

    single = _rows(docs, places, "string at key", concerned).join(repeated, "string", "left_semi").select("key", "at", F.col("at").alias("to"))
    whole = (runs.join(kinds.where("n > 1").select("anchor", "whole"), ["anchor", "whole"], "left_semi")
             .select("key", F.col("first").alias("at"), (F.col("first") + F.col("count") - 1).alias("to")))
    spans = whole.union(single).distinct()
    return stored(spans.groupBy("key").agg(F.collect_list(F.struct("at", "to")).alias("spans")), "spans")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the remaining bytes.

    Every byte goes that a 400-byte string covers which also starts elsewhere, in the same text
    or in another; all copies go.  Shorter, empty and null texts stay whole.  Columns of ``docs``
    with one of the added names are replaced; names that start with ``_`` are reserved.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept")
    spans = _repeated_spans(docs)
    touched = docs.sparkSession.sparkContext.broadcast(sized_filter(spans.select("key")))

    @frees_memory
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([_key(data) for _, data in _texts(batch.column("text"))], dtype=np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys), pa.array(passes(touched.value, keys))],
                                             schema=pa.schema([*batch.schema, ("_key", pa.int64()), ("_touched", pa.bool_())]))

    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, counts, kept = [], [], [], []
            spans = batch.column("_spans")
            ends = np.cumsum(spans.value_lengths().fill_null(0).to_numpy())
            first, last = (spans.flatten().field(c).to_numpy() for c in ("at", "to"))
            for row, data in _texts(batch.column("text")):
                own = slice(ends[row - 1] if row else 0, ends[row])
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                np.add.at(edges, first[own], 1)
                np.add.at(edges, last[own] + LENGTH, -1)
                gone = np.cumsum(edges[:-1]) > 0
                sizes.append(len(data))
                removed.append(int(gone.sum()))
                counts.append(int((gone & ~np.append(False, gone[:-1])).sum()) if len(gone) else 0)
                kept.append(data[~gone].tobytes())
            batch = batch.drop_columns(["_spans"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()), pa.array(kept, pa.binary())],
                schema=pa.schema([*batch.schema, ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    zero = F.lit(0).cast("long")
    named = docs.mapInArrow(name, docs.select("*", zero.alias("_key"), F.lit(True).alias("_touched")).schema)
    # Texts without repeats stay where they are, whole; only the others meet their spans.
    moved = named.where("_touched").join(spans.withColumnRenamed("key", "_k"), F.col("_key") == F.col("_k"), "left").select(
        *docs.columns, F.col("spans").alias("_spans"))
    whole = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    still = named.where("NOT _touched").select(*docs.columns, F.octet_length(whole).cast("long").alias("n_bytes"), zero.alias("n_removed"),
                                               zero.alias("n_spans"), whole.alias("kept"))
    schema = docs.select("*", zero.alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.lit(b"").alias("kept")).schema
    return moved.mapInArrow(cut, schema).union(still)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from every document, and a checksum of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
