"""Quality filter: perplexity under a Kneser-Ney model of trusted text.

The model is an interpolated modified Kneser-Ney model over groups of three characters, of any
script.  Counts and probabilities stay in tables that are partitioned by group.  Documents are
dealt into blocks; each block asks once for the groups that occur in it, and a join with the model
answers.  So the requests grow with the number of blocks, not with the text, and no task needs the
whole model.

A group of up to three characters is one whole number: 21 bits hold any character, 0 stands for
none and 1 for the start of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyloom.llm.storage import stored
from tallyloom.llm.textarrays import frees_memory, release_memory
from tallyloom.sources.tables import read_table

# Trusted documents that the model is trained on, picked by a hash of their ids.
TRAINING_DOCS = 20_000
# Ids of trusted documents go to every task if there are up to so many (16 MB), and else meet the texts by id.
FEW_IDS = 2_000_000
# A language's threshold is this quantile of its trusted documents' perplexity, times a margin.
QUANTILE, MARGIN = 0.99, 1.1
# Bytes of text in a block, on average, and characters whose groups are looked up together.
BLOCK, PIECE = 1 << 22, 1 << 18
ORDER, BITS, START = 3, 21, 1
# Groups of an alphabet with up to this many possible ones are found by marking, others by sorting.
MARKED = 1 << 24
ONE, TWO = (1 << BITS) - 1, (1 << 2 * BITS) - 1


def _pieces(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Distinct groups of some texts, and for each character its group and its text's number."""
    symbols, rows, size = [], [], 0
    for row, text in enumerate(column):
        codes = np.frombuffer((text.as_py() or "").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        for at in range(0, len(codes), PIECE):  # a very long text is taken in parts that overlap by two characters
            before = codes[at - 2 : at] + 2 if at else np.full(2, START, np.uint32)
            part = codes[at : at + PIECE] + 2
            symbols += [before[-2:], part]
            rows.append((row, len(part)))
            size += len(part)
            if size >= PIECE:
                yield _groups(symbols, rows)
                symbols, rows, size = [], [], 0
    if rows:
        yield _groups(symbols, rows)


def _groups(symbols: list[np.ndarray], rows: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row, length = np.array(rows).T
    text = np.concatenate(symbols)
    last = np.arange(length.sum()) + 2 * np.repeat(np.arange(1, len(row) + 1), length)
    used = np.flatnonzero(np.bincount(text))
    number = np.zeros(used[-1] + 1, dtype=np.int64)
    number[used] = np.arange(len(used))
    text, n = number[text], len(used)
    code = (text[last - 2] * n + text[last - 1]) * n + text[last]
    if n**ORDER <= MARKED:
        place = np.zeros(n**ORDER, dtype=np.int32)
        place[code] = 1
        found = np.flatnonzero(place)
        place[found] = np.arange(len(found))
        event = place[code]
    else:
        found, event = np.unique(code, return_inverse=True)
    a, b, c = used[found // n // n], used[found // n % n], used[found % n]
    return (a << 2 * BITS) | (b << BITS) | c, event, np.repeat(row, length)


def _discounts(counts: DataFrame) -> list[float]:
    """Discounts of counts of 1, 2 and more, by the modified rule."""
    n = counts.agg(*[F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)]).first()
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    ruled = [k - (k + 1) * y * n[k] / n[k - 1] if n[k] and n[k - 1] else k * 0.5 for k in (1, 2, 3)]
    return [min(max(d, 0.1), k - 0.1) for k, d in enumerate(ruled, 1)]


def train(trusted: DataFrame) -> DataFrame:
    """``gram, p, g``: log probability of each group's last character after the others, and its log backoff weight.

    Lower orders count in how many different contexts a character follows, not how often.  The
    group 0 has the probability of a character that was never seen.  Takes a table of ``text``.
    """

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, event, _ in _pieces(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.bincount(event, minlength=len(found)))], ["gram", "n"])

    counts = [stored(trusted.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")), "groups")]
    for mask in (TWO, ONE):
        counts.append(counts[-1].groupBy(F.col("gram").bitwiseAND(F.lit(mask)).alias("gram")).agg(F.count("*").alias("n")))
    uniform = 1 / (counts[-1].count() + 1)
    lower, entries = None, []
    for grams, mask in zip(reversed(counts), (0, ONE, TWO)):
        n = F.col("n")
        one, two, more = _discounts(grams)
        cut = grams.withColumn("d", F.when(n == 1, one).when(n == 2, two).otherwise(more))
        history = F.shiftright("gram", BITS).alias("history")
        free = cut.groupBy(history).agg(F.sum("n").alias("total"), (F.sum("d") / F.sum("n")).alias("free"))
        own = cut.select("gram", history, (n - F.col("d")).alias("left"), F.col("gram").bitwiseAND(F.lit(mask)).alias("shorter")).join(free, "history")
        if lower is None:
            p = F.col("left") / F.col("total") + F.col("free") * uniform
            entries.append(free.select(F.lit(0).cast("long").alias("gram"), (F.col("free") * uniform).alias("p"), F.lit(None).cast("double").alias("g")))
        else:
            own = own.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("below")), "shorter")
            p = F.col("left") / F.col("total") + F.col("free") * F.col("below")
            entries.append(free.select(F.col("history").alias("gram"), F.lit(None).cast("double").alias("p"), F.col("free").alias("g")))
        lower = stored(own.select("gram", p.alias("p")), "probabilities")
        entries.append(lower.select("gram", "p", F.lit(None).cast("double").alias("g")))
    return stored(reduce(DataFrame.union, entries).groupBy("gram").agg(F.ln(F.max("p")).cast("float").alias("p"), F.ln(F.max("g")).cast("float").alias("g")), "quality-model")


def _scores(found: np.ndarray, gram: np.ndarray, p: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Log probability of each group, from the model's ascending entries."""

    def look(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(gram, keys), len(gram) - 1)
        known = gram[at] == keys
        return np.where(known, p[at], np.nan), np.where(known & ~np.isnan(g[at]), g[at], 0)

    out = look(np.zeros(1, np.int64))[0]
    for keys, history in ((found & ONE, None), (found & TWO, (found >> BITS) & ONE), (found, found >> BITS)):
        weight = 0 if history is None else look(history)[1]
        own = look(keys)[0]
        out = np.where(np.isnan(own), weight + out, own)
    return out


def perplexity(docs: DataFrame, model: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) and ``perplexity`` by character of the whole text; null for a null or empty text."""
    docs = docs.drop("perplexity")
    columns = docs.columns if columns is None else columns
    blocks = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    def asked(table: pa.Table) -> pa.Table:
        need = np.zeros(1, np.int64)
        for found, _, _ in _pieces(table.column("text")):
            need = np.unique(np.concatenate([need, found, found & TWO, found >> BITS, found & ONE, (found >> BITS) & ONE]))
        release_memory()
        return pa.table({"_block": np.full(len(need), table.column("_block")[0].as_py()), "gram": need})

    answers = dealt.groupBy("_block").applyInArrow(asked, "_block long, gram long").join(model, "gram")

    def score(table: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("gram")
        gram, p, g = (entries.column(c).to_numpy().astype(kind) for c, kind in (("gram", np.int64), ("p", float), ("g", float)))
        if not len(gram):  # no trusted text, so every text is as good as any
            gram, p, g = np.zeros(1, np.int64), np.zeros(1), np.zeros(1)
        total, length = np.zeros(len(table)), np.zeros(len(table))
        for found, event, row in _pieces(table.column("text")):
            total += np.bincount(row, _scores(found, gram, p, g)[event], len(table))
            length += np.bincount(row, minlength=len(table))
        release_memory()
        value = np.exp(-total / np.maximum(length, 1))
        return table.select(columns).append_column("perplexity", pa.array(value, pa.float64(), mask=length == 0))

    schema = StructType([*docs.select(*columns).schema, StructField("perplexity", DoubleType())])
    return dealt.groupBy("_block").cogroup(answers.groupBy("_block")).applyInArrow(score, schema)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled as good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select(F.col("doc_id").alias("_id")).distinct()


def quality(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``docs`` (all by default) with ``perplexity``, ``threshold`` and ``keep``.

    ``labels`` has ``doc_id, quality, toxic``.  All trusted documents of a language set its
    threshold; a language without any, or a null language, takes the highest threshold.  Null
    and empty texts are not kept.  Without trusted documents every text is kept.  Columns of
    ``docs`` with one of the added names are replaced; names that start with ``_`` are reserved.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    docs = docs.drop("perplexity", "threshold", "keep")
    trusted = trusted_ids(labels)
    sample = trusted.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_DOCS)  # at most 160 kB of ids
    model = train(docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("_id"), "left_semi"))
    near = F.broadcast(trusted) if trusted.count() <= FEW_IDS else trusted  # spares texts a shuffle by id
    known = docs.select("doc_id", "lang", "text").join(near, F.col("doc_id") == F.col("_id"), "left_semi")
    limits = stored(perplexity(known, model, ["lang"]).groupBy("lang")
                    .agg((F.percentile_approx("perplexity", QUANTILE, 1000) * MARGIN).alias("_limit"))
                    .withColumnRenamed("lang", "_lang"), "thresholds")
    highest = limits.agg(F.max("_limit")).first()[0]
    return (perplexity(docs, model, columns).join(F.broadcast(limits), F.col("lang") == F.col("_lang"), "left").drop("_lang")  # one row a language
            .withColumn("threshold", F.coalesce("_limit", F.lit(highest).cast("double"))).drop("_limit")
            .withColumn("keep", F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document and whether the quality filter keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    return quality(docs, read_table(spark, tables_dir, "labels"), ["doc_id", "lang"])
