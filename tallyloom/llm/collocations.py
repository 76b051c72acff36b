"""Phrases whose words stand together more often than their parts suggest.

Documents fall into shards.  A phrase that is frequent in the whole corpus is frequent in at least
one shard, at a support lowered in proportion.  So each shard is mined completely: first its words,
then pairs of frequent words, then longer phrases whose pairs are all frequent.  The phrases found
in any shard are then counted in all documents, exactly.  Phrases travel as hashes; only frequent
ones are spelled out, each from one small group of texts that hold it, and scored in plain columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.filters import passes, sized_filter
from tallyloom.llm.storage import stored
from tallyloom.llm.textarrays import frees_memory, mix, slices, word_hashes
from tallyloom.sources.tables import read_table

LONGEST = 4
SHARDS = 3
# Groups of texts, dealt by content.
PLACES = 256
# Bytes of text whose phrases are counted together before they move.
BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.isin(np.arange(256), [0x20, 0x09])
_BREAK = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_SALTS = mix(np.arange(1, SHARDS + 1, dtype=np.uint64))


class Phrases:
    """Phrases of some texts, named by their first word's number; their keys depend on language and words."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, languages: np.ndarray, shards: np.ndarray, places: np.ndarray):
        inside = np.append(~(_BLANK | _BREAK)[data], False)
        cut = np.zeros(len(inside), dtype=bool)
        cut[bounds] = True
        before = np.append(False, inside[:-1])
        self.data = data
        self.begin = np.flatnonzero(inside & (~before | cut))
        self.end = np.flatnonzero(before & (~inside | cut))
        self.row = np.searchsorted(bounds, self.begin, side="right") - 1
        self.piece = np.append(0, np.cumsum(_BREAK[data]))[self.begin] + self.row
        self.words = word_hashes(data, self.begin, self.end)
        self.language, self.salt, self.place = languages[self.row], _SALTS[shards[self.row]], places[self.row]

    def starts(self, length: int, part: np.ndarray | None = None, part_length: int = 1) -> np.ndarray:
        """Phrases within one piece; ``part`` marks the phrases of ``part_length`` that may occur in them."""
        n = max(len(self.words) - length + 1, 0)
        own = self.piece[:n] == self.piece[length - 1 :][:n]
        for k in range(length - part_length + 1 if part is not None else 0):
            own &= part[k : k + n]
        return np.flatnonzero(own)

    def keys(self, at: np.ndarray, length: int) -> np.ndarray:
        """The empty phrase, of length 0, occurs at each word."""
        out = self.language[at]
        for k in range(length):
            out = mix(out * _BASE + self.words[at + k])
        return out

    def in_shard(self, at: np.ndarray, length: int) -> np.ndarray:
        """Keys that also depend on the shard."""
        return self.keys(at, length) ^ self.salt[at]

    def marked(self, at: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.words), dtype=bool)
        out[at] = True
        return out

    @cached_property
    def plain(self) -> tuple[np.ndarray, np.ndarray]:
        """The text in lower case with single spaces, and where each of its bytes went."""
        blank = _BLANK[self.data]
        kept = ~(blank & np.append(False, blank[:-1]))
        text = np.where(blank, 0x20, self.data + 32 * ((self.data >= 65) & (self.data <= 90))).astype(np.uint8)
        return text[kept], np.append(0, np.cumsum(kept))

    def spelled(self, at: np.ndarray, length: int) -> pa.Array:
        text, place = self.plain
        begin, end = (place[self.begin[at]], place[self.end[at + length - 1]]) if length else (at, at)
        sizes = np.append(0, np.cumsum(end - begin))
        text = text[np.repeat(begin - sizes[:-1], end - begin) + np.arange(sizes[-1])]
        return pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(text)])


def _passing(bits: Broadcast, keys: np.ndarray, salts: np.ndarray = np.zeros(1, np.uint64)) -> np.ndarray:
    found = np.zeros(len(keys), dtype=bool)
    for salt in salts:
        found |= passes(bits.value, (keys ^ salt).view(np.int64))
    return found


def _each_block(docs: DataFrame, start: Callable[[], Callable[[Phrases, pa.Array], pa.RecordBatch]], schema: str) -> DataFrame:
    """What each task makes of its blocks of text; ``start`` gives it the function for that."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            languages, shards, places = (batch.column(c).to_numpy() for c in ("language", "shard", "place"))
            for row, data, bounds in slices(batch.column("text"), BLOCK):
                rows = slice(row, row + len(bounds) - 1)
                yield make(Phrases(data, bounds, languages[rows].view(np.uint64), shards[rows], places[rows]), batch.column("lang")[rows])

    return docs.mapInArrow(run, schema)


def _counted(docs: DataFrame, choose: Callable[[Phrases], list[np.ndarray]], support: int, name: str) -> DataFrame:
    """``key, n`` of the chosen phrases that occur at least ``support`` times."""

    def count(phrases: Phrases, lang: pa.Array) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(choose(phrases)), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    counts = _each_block(docs, lambda: count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return stored(counts.where(F.col("n") >= support), name)


def frequent_phrases(docs: DataFrame, support: int) -> DataFrame:
    """``lang, phrase, n`` of all phrases of up to LONGEST words with ``n >= support`` occurrences in a language.

    The empty phrase counts a language's words.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")).select(
        "text", "lang", F.xxhash64("lang").alias("language"), F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("int").alias("shard"),
        F.pmod(F.xxhash64("text"), F.lit(PLACES)).alias("place"))
    share = docs.sparkSession.sparkContext.broadcast
    local = -(-support // SHARDS)  # below this in every shard, it is below the support in all of them together
    every = lambda p, n: p.starts(n)

    words = _counted(docs, lambda p: [p.in_shard(every(p, 1), 1)], local, "shard-words")
    good_words = share(sized_filter(words.select("key")))

    def pairs(p: Phrases) -> list[np.ndarray]:
        return [p.in_shard(p.starts(2, _passing(good_words, p.in_shard(every(p, 1), 1))), 2)]

    good_pairs = share(sized_filter(_counted(docs, pairs, local, "shard-pairs").select("key")))

    def longer(p: Phrases) -> list[np.ndarray]:
        at = every(p, 2)
        fit = p.marked(at[_passing(good_pairs, p.in_shard(at, 2))])
        return [p.in_shard(p.starts(n, fit, 2), n) for n in range(3, LONGEST + 1)]

    good_longer = share(sized_filter(_counted(docs, longer, local, "shard-phrases").select("key")))

    def candidates(p: Phrases, lang: pa.Array) -> pa.RecordBatch:
        """How often each candidate occurs, and the first place that holds it."""
        at, fit = every(p, 1), None
        keys, places = [p.keys(at, 0)], [p.place[at]]
        for n, good in enumerate([good_words, good_pairs, *[good_longer] * (LONGEST - 2)], 1):
            at = p.starts(n, fit, n - 1)
            found = p.keys(at, n)
            own = _passing(good, found, _SALTS)
            keys.append(found[own])
            places.append(p.place[at[own]])
            fit = p.marked(at[own])
        table = pa.table({"key": np.concatenate(keys).view(np.int64), "place": np.concatenate(places)})
        counted = table.group_by("key", use_threads=False).aggregate([([], "count_all"), ("place", "min")])
        return pa.RecordBatch.from_arrays([counted[c].combine_chunks() for c in ("key", "count_all", "place_min")], ["key", "n", "place"])

    counts = (_each_block(docs, lambda: candidates, "key long, n long, place long")
              .groupBy("key").agg(F.sum("n").alias("n"), F.min("place").alias("place")))
    counts = stored(counts.where(F.col("n") >= support), "phrase-counts")
    for used in (good_words, good_pairs, good_longer):  # what was counted is stored
        used.unpersist()
    frequent = share(sized_filter(counts.select("key")))
    # A phrase is spelled where its place says, not by every task that meets it.
    placed = share(sized_filter(counts.select(F.col("key").bitwiseXOR(F.col("place")))))

    def speller() -> Callable[[Phrases, pa.Array], pa.RecordBatch]:
        done = np.zeros(0, np.uint64)  # a task spells each phrase once

        def spell(p: Phrases, lang: pa.Array) -> pa.RecordBatch:
            nonlocal done
            found, fit, new = [], None, [done]
            for n in range(LONGEST + 1):
                at = p.starts(n, fit, n - 1) if n else every(p, 1)
                keys = p.keys(at, n)
                own = _passing(frequent, keys)
                at, keys = at[own], keys[own]
                fit = p.marked(at) if n else None
                here = _passing(placed, keys ^ p.place[at].view(np.uint64))
                keys, first = np.unique(keys[here], return_index=True)
                fresh = np.append(done, 0)[np.searchsorted(done, keys)] != keys
                keys, at = keys[fresh], at[here][first[fresh]]
                new.append(keys)
                found.append((pa.array(keys.view(np.int64)), lang.take(pa.array(p.row[at])), p.spelled(at, n)))
            done = np.sort(np.concatenate(new), kind="stable")
            return pa.RecordBatch.from_arrays([pa.concat_arrays(c) for c in zip(*found)], ["key", "lang", "phrase"])

        return spell

    texts = _each_block(docs, speller, "key long, lang string, phrase string").distinct()
    return texts.join(counts, "key").select("lang", "phrase", "n")


def scored_phrases(frequent: DataFrame, covered: float = 0.8) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of phrases of two words or more that no longer one stands for.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut where they predict it worst,
    ``n`` the language's words.  The score is 2,000,000 * a / (l + r), rounded down: a million if the
    parts never occur without each other.  A phrase goes if a longer one has ``covered`` of its
    occurrences.  All arithmetic is exact.
    """
    exact = lambda c: F.col(c).cast("decimal(20,0)")
    words = frequent.withColumn("words", F.split("phrase", " "))
    many = words.where("phrase <> '' AND size(words) > 1").withColumnRenamed("n", "a")
    joined = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    k, size = F.col("k"), F.size("words")
    cuts = many.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), k).alias("left"), joined(k + 1, size - k).alias("right"))
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    cuts = cuts.withColumn("score", F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 div (CAST(l AS DECIMAL(20,0)) + r)"))
    worst = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Every phrase of two words or more inside a longer one, with the longer one's count.
    spans = F.array(*[F.struct(F.lit(i).alias("from"), F.lit(n).alias("words")) for n in range(2, LONGEST) for i in range(1, LONGEST - n + 2)])
    inner = (many.withColumn("span", F.explode(spans)).where(F.col("span.words") < size)
             .where(F.col("span.from") + F.col("span.words") <= size + 1)
             .groupBy("lang", joined(F.col("span.from"), F.col("span.words")).alias("phrase")).agg(F.max("a").alias("longer")))
    total = frequent.where("phrase = ''").select("lang", "n")
    percent = round(100 * covered)
    kept = worst.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * exact("longer") < percent * exact("a")))
    return kept.join(F.broadcast(total), "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000) -> DataFrame:
    """Each language's ``most`` highest-scoring phrases: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are taken in lower case (A-Z) and split into pieces at punctuation and line ends, then
    into words.  A phrase has two to four words of one piece and occurs at least ``support`` times
    in its language; overlapping occurrences count.  See :func:`scored_phrases` for the score.
    Ties go to the more frequent phrase, then by the bytes of the phrase.

    Null texts are empty, and a null language is ``und``.  Repeated rows count as often as they
    occur; a corpus without frequent phrases gives no rows.
    """
    scored = scored_phrases(stored(frequent_phrases(docs, support), "frequent-phrases"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    # Each task first keeps its own best, so no language's phrases meet in one task.
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("text", "lang"))
