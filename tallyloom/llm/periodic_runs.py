"""Stretches of text that repeat themselves, such as stuck generators and copied table rows.

A run is a stretch of words with period ``q``: words ``q`` apart are equal.  Every run has a
Lyndon root, the smallest rotation of what it repeats.  Such roots reach from a suffix to the
next smaller one, in one of the two orders of the alphabet.  Common extensions to both sides,
from the suffix trees of the sequence and of its reversal, then give the whole run.

Most text has no runs.  A run of four periods repeats each group of four words within a period's
distance, so only zones with such groups in a row get trees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.llm.suffix_tree import Extensions
from tallyloom.llm.textarrays import frees_memory, mix, slices, span_hashes, word_spans

PERIODS, LEAST = 4, 6
GROUP = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _next_below(rank: list[int]) -> np.ndarray:
    """For each place, the next one of lower rank, or the sequence's length."""
    out, open_ = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while open_ and rank[open_[-1]] > r:
            out[open_.pop()] = i
        open_.append(i)
    return np.array(out, dtype=np.int64)


def runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and smallest period of every run of at least PERIODS periods and LEAST symbols, in order."""
    n = len(symbols)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    ahead = Extensions(symbols)
    rank = ahead.rank[:n]
    at = np.tile(np.arange(n), 2)
    after = np.concatenate([_next_below(rank.tolist()), _next_below((-rank).tolist())])
    at, after = at[after < n], after[after < n]
    right = ahead.common(at, after)
    del ahead
    back = Extensions(symbols[::-1])  # place i of the sequence is place n - 1 - i of its reversal
    left = back.common(n - at, n - after)
    start, period = at - left, after - at
    length = after + right - start
    found = np.column_stack([start, length, period])[length >= np.maximum(LEAST, PERIODS * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def zones(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of the words that hold all runs; ``first`` has each row's first word."""
    n = len(words)
    if n < LEAST:
        return []
    rows = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    groups = mix(rows + np.uint64(1))[: n - GROUP + 1]
    for k in range(GROUP):
        groups = mix(groups + words[k : n - GROUP + 1 + k])
    own = np.flatnonzero(rows[: n - GROUP + 1] == rows[GROUP - 1 :])
    order = own[np.argsort(groups[own], kind="stable")]
    again = groups[order[1:]] == groups[order[:-1]]
    at, gap = order[1:][again], np.diff(order)[again]
    gap = gap[np.argsort(at)]
    at = np.sort(at)
    found = []
    period = 1  # for periods from here to below its double
    while PERIODS * period <= np.diff(first).max():
        near = at[gap < 2 * period]
        cut = np.flatnonzero(np.append(True, np.diff(near) != 1)) if len(near) else near
        size = np.diff(np.append(cut, len(near)))
        enough = size >= max(LEAST, PERIODS * period) - period - GROUP + 1
        start = near[cut[enough]]
        found.append(np.column_stack([np.maximum(start - 2 * period + 1, first[np.searchsorted(first, start, side="right") - 1]),
                                      start + size[enough] + GROUP - 1]))
        period *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(map(tuple, np.concatenate(found).tolist())) if found else []:
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _joined(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by one space."""
    starts, ends = starts[keep], ends[keep]
    row = np.searchsorted(bounds, starts, side="right")
    more = np.append(row[1:] == row[:-1], False)[: len(row)]  # a word of the row follows, so a space does
    edges = np.zeros(len(data) + 2, dtype=np.int8)
    edges[starts] += 1
    np.add.at(edges, ends + more, -1)
    taken = np.cumsum(edges[: len(data)], dtype=np.int8) > 0
    text = data.copy()
    text[ends[more]] = 0x20
    sizes = np.append(0, np.cumsum(taken))[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(text[taken])])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text without the repetitions.

    Words are split at ASCII white space and compared as they stand.  ``runs`` lists stretches of
    at least four periods and six words that no neighbouring word extends: their first word, from
    0, their length and smallest period in words, by start and period.  ``collapsed`` lacks the
    words that stand in a run after its first period; the others are joined by one space.

    A null or empty text has no runs and collapses to an empty one.  Every row is judged by
    itself, repeated ones too; no rows, no result.  Columns of ``docs`` with one of the added names
    are replaced.  A run's trees take about 500 bytes for each word of its zone.
    """
    docs = docs.drop("runs", "collapsed")
    schema = StructType([*docs.schema, *StructType.fromDDL(f"runs {RUNS}, collapsed string")])

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column("text")):
                starts, ends = word_spans(data, bounds)
                first = np.searchsorted(starts, bounds)
                words = span_hashes(data, starts, ends)
                found = [np.zeros((0, 3), dtype=np.int64)]
                for a, b in zones(words, first):
                    found.append(runs(words[a:b]) + [a, 0, 0])
                start, length, period = np.concatenate(found).T
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, start + length, -1)
                text = _joined(data, bounds, starts, ends, np.cumsum(edges[:-1]) == 0)
                at = first[np.searchsorted(first, start, side="right") - 1]
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(start, first), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x) for x in (start - at, length, period)], ["start", "length", "period"]))
                part = batch.slice(row, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([*part.columns, lists, text.cast(pa.string())], [*part.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(run, schema)


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the longest one, and checksums of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return collapse_runs(docs).withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
        (-F.col("_best.period")).alias("period"), F.expr("_best.length * 1000 div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
