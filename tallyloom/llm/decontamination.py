"""Finding benchmark items inside training documents.

The items form an inverted index with BM25 weights, each item's score given as a share of
the score that its own text gets.  Every passage of every document is a query.  Bounds
discard what can't reach the threshold: first a term's best weight anywhere, then its best
weight in each block of items.  What is left is scored exactly and verified by comparing
runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.textarrays import shingles, slices, words
from tallyloom.sources.tables import read_table

K1, B = 1.2, 0.75
SCORE, OVERLAP, SHINGLE = 0.5, 0.8, 5
ITEM_BLOCK = 4
# Items of one index; more items are taken in turns, each with a pass over the documents.
INDEX_ITEMS = 4096


class ItemIndex:
    """Postings of a bounded set of items, their weights' maxima by block, and their word runs."""

    def __init__(self, ids: list, questions: list[str | None], answers: list[str | None]):
        # Neighbours share their most common word, so blocks hold similar items and tight maxima.
        order = _by_common_word(questions)
        ids, questions, answers = ([x[i] for i in order] for x in (ids, questions, answers))
        both = pa.array([f"{q or ''} {a or ''}" for q, a in zip(questions, answers, strict=True)], pa.string())
        texts = [words(data, bounds) for _, data, bounds in slices(both, 1 << 62)][0]
        hashes, first = texts
        self.ids, self.longest = ids, int(np.diff(first).max(initial=1))
        item = np.repeat(np.arange(len(ids)), np.diff(first))
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(term * len(ids) + item, return_counts=True)
        self.term, self.item = pairs // len(ids), pairs % len(ids)
        df = np.bincount(self.term, minlength=len(self.terms))
        length = np.diff(first)
        norm = K1 * (1 - B + B * length / max(length.mean(), 1))
        weight = np.log(1 + (len(ids) - df + 0.5) / (df + 0.5))[self.term] * tf * (K1 + 1) / (tf + norm[self.item])
        self.weight = weight / np.bincount(self.item, weight, minlength=len(ids))[self.item]
        self.first = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        self.best = np.zeros((len(self.terms), -(-len(ids) // ITEM_BLOCK)))
        np.maximum.at(self.best, (self.term, self.item // ITEM_BLOCK), self.weight)
        self.top = self.best.max(axis=1, initial=0)
        self.questions, self.answers = _runs(questions), _runs(answers)

    def retrieve(self, terms: np.ndarray, blocks: np.ndarray, threshold: float) -> dict[int, float]:
        """Items of some blocks whose score for a passage's distinct terms reaches the threshold."""
        found = {}
        for block in blocks:
            at = np.concatenate([np.arange(*self.first[t : t + 2]) for t in terms[self.best[terms, block] > 0]])
            at = at[self.item[at] // ITEM_BLOCK == block]
            scores = np.bincount(self.item[at] - block * ITEM_BLOCK, self.weight[at])
            found |= {int(i + block * ITEM_BLOCK): float(scores[i]) for i in np.flatnonzero(scores >= threshold)}
        return found


def _by_common_word(texts: list[str | None]) -> np.ndarray:
    _, data, bounds = next(slices(pa.array(texts, pa.string()), 1 << 62))
    hashes, first = words(data, bounds)
    _, term, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return np.argsort([max(((count[t], t) for t in term[a:b]), default=(0, 0))[1]
                       for a, b in zip(first[:-1], first[1:], strict=True)], kind="stable")


def _runs(texts: list[str | None]) -> list[tuple[int, np.ndarray]]:
    """Length and hashes of each text's distinct runs; a text of fewer words is one run of all of them."""
    _, data, bounds = next(slices(pa.array(texts, pa.string()), 1 << 62))
    hashes, first = words(data, bounds)
    sizes = np.clip(np.diff(first), 1, SHINGLE).tolist()
    return [(size, np.unique(_runs_of(hashes[a:b], size))) for size, a, b in zip(sizes, first[:-1], first[1:], strict=True)]


def _runs_of(hashes: np.ndarray, size: int) -> np.ndarray:
    return shingles(hashes, np.array([0, len(hashes)]), size)[0]


def _find(index: ItemIndex, column: pa.Array, score: float, overlap: float) -> Iterator[tuple[int, int, float, float, float]]:
    """Row, item, score and overlaps of every verified match.

    Passages are twice as long as the longest item and start every such length, so a whole
    copy of an item always lies within one passage.
    """
    step = index.longest
    for row, data, bounds in slices(column):
        hashes, first = words(data, bounds)
        at = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
        known = np.flatnonzero(index.terms[at] == hashes)
        counts = np.maximum(-(-np.diff(first) // step), 1)  # passages of each row
        passage0 = np.append(0, np.cumsum(counts))
        doc = np.searchsorted(first, known, side="right") - 1
        stride = (known - first[doc]) // step
        own = passage0[doc] + stride
        before = np.flatnonzero(stride > 0)  # also in the passage that started one step earlier
        pairs = np.unique(np.concatenate([own, own[before] - 1]) * len(index.terms)
                          + np.concatenate([at[known], at[known][before]]))
        passage, term = pairs // len(index.terms), pairs % len(index.terms)
        most = np.bincount(passage, index.top[term], minlength=passage0[-1])
        ends = np.searchsorted(passage, np.arange(passage0[-1] + 1))
        best: dict[tuple[int, int], float] = {}
        left = np.flatnonzero(most >= score - 1e-9)
        for some in np.split(left, range(256, len(left), 256)):
            lengths = ends[some + 1] - ends[some]
            starts = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(ends[some] - starts, lengths)
            bound = np.add.reduceat(index.best[term[at]], starts) >= score - 1e-9 if len(some) else np.zeros((0, 1))
            for k in np.flatnonzero(bound.any(axis=1)):
                i = int(np.searchsorted(passage0, some[k], side="right")) - 1
                terms = term[ends[some[k]] : ends[some[k] + 1]]
                for item, value in index.retrieve(terms, np.flatnonzero(bound[k]), score).items():
                    best[i, item] = max(value, best.get((i, item), 0))
        runs: dict[tuple[int, int], np.ndarray] = {}

        def share(part: tuple[int, np.ndarray], i: int) -> float | None:
            size, own = part
            if (i, size) not in runs:
                runs[i, size] = _runs_of(hashes[first[i] : first[i + 1]], size)
            return float(np.isin(own, runs[i, size]).mean()) if len(own) else None

        for (i, item), value in sorted(best.items()):
            question, answer = share(index.questions[item], i), share(index.answers[item], i)
            if all(x is None or x >= overlap for x in (question, answer)):
                yield row + i, item, value, question, answer


MATCHES = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>"


def benchmark_matches(docs: DataFrame, items: DataFrame, score: float = SCORE, overlap: float = OVERLAP) -> DataFrame:
    """``docs`` with ``matches``, the benchmark items that each whole text holds.

    ``items`` has ``item_id, question, answer``; a part that is null or has no words isn't
    asked for, and an item without any words is never found.  A match needs ``overlap`` of
    the question's runs of five words and of the answer's; a part of fewer words must occur
    as a whole.  A null or empty text has no
    match.  A column of ``docs`` named ``matches`` is replaced.
    """
    docs = docs.drop("matches")
    items = items.where(F.concat_ws(" ", "question", "answer").rlike(r"[^\x20\x09-\x0D]"))
    turns = -(-2 * items.count() // INDEX_ITEMS)  # half full on average, as a hash deals the items out
    turn = F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(max(turns, 1)))
    out = docs.withColumn("matches", F.array().cast(MATCHES))
    for t in range(turns):
        rows = items.where(turn == t).select("item_id", "question", "answer").collect()
        if rows:
            out = _add_matches(out, ItemIndex(*map(list, zip(*rows, strict=True))), score, overlap)
    return out


def _add_matches(docs: DataFrame, index: ItemIndex, score: float, overlap: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("matches")
            lists = batch.column(at).to_pylist()
            for row, item, value, question, answer in _find(shared.value, batch.column("text"), score, overlap):
                lists[row].append({"item_id": shared.value.ids[item], "score": value,
                                   "question_overlap": question, "answer_overlap": answer})
            yield batch.set_column(at, batch.schema.field(at), pa.array(lists, batch.schema.field(at).type))

    return docs.mapInArrow(add, docs.schema)


def benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark's items; their texts hold no separate answer."""
    return read_table(spark, tables_dir, "benchmark").select("item_id", F.col("text").alias("question"), F.lit(None).cast("string").alias("answer"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A row for each document and benchmark item that it holds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_matches(docs, benchmark_items(spark, tables_dir)).select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.*")
