"""Dropping lines that many documents share, such as menus, footers and licence texts.

Hashes of lines are dealt out by range and sorted by document, largest id first.  So each task
streams over whole groups of equal lines and marks all but the first document's.  A group that
crosses the border between two tasks is settled afterwards, from at most two lines a task.
Only hashes and line numbers move.  The result is a compressed bitmap for each document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored
from tallyloom.llm.textarrays import frees_memory, line_hashes, slices
from tallyloom.sources.tables import read_table

NO_ID = -(1 << 63)
LINE_BITS = 31
ROW = "key long, doc long, place long"


def _doc() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def _hashed_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """``key, doc, place`` of each long enough line; the place holds the text's checksum and the line number."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, bounds in slices(batch.column(1)):
                keys, lengths, first = line_hashes(data, bounds)
                sums = [zlib.crc32(data[a:b]) for a, b in zip(bounds, bounds[1:])]
                counts = np.diff(first)
                number = np.arange(len(keys)) - np.repeat(first[:-1], counts)
                place = (np.repeat(np.array(sums, dtype=np.int64), counts) << LINE_BITS) | number
                long = lengths >= min_length
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[long].view(np.int64)), pa.array(np.repeat(ids[row : row + len(sums)], counts)[long]),
                    pa.array(place[long])], ["key", "doc", "place"])

    return docs.select(_doc(), "text").mapInArrow(run, ROW)


def _runs(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _streamed(min_docs: int):
    """Over lines sorted by key and falling document: those to drop, and ``open`` ones at the task's borders."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        border, held = None, [np.zeros(0, np.int64)] * 3

        def rows(columns: list[np.ndarray], is_open: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(np.full(len(columns[0]), is_open))], ["key", "doc", "place", "open"])

        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            if not len(new[0]):
                continue
            border = new[0][0] if border is None else border
            at_border = new[0] == border  # this key may have begun in the task before
            yield rows([c[at_border] for c in new], True)
            key, doc, place = columns = [np.concatenate([h, c[~at_border]]) for h, c in zip(held, new)]
            if not len(key):
                continue
            starts = _runs(key)
            docs = np.cumsum(starts | _runs(doc))
            first = np.flatnonzero(starts)
            sizes = np.diff(np.append(first, len(key)))
            nth = docs - np.repeat(docs[first], sizes)
            total = np.repeat(nth[first + sizes - 1] + 1, sizes)
            drop = (nth > 0) & (total >= min_docs) & (place >= 0)
            yield rows([c[drop] for c in columns], False)
            # The last key may go on.  Once it has enough documents, one line of each is proof of that.
            last = np.arange(len(key)) >= first[-1]
            proof = last & (starts | _runs(doc)) & (nth < min_docs)
            if total[-1] >= min_docs:
                held = [c[proof] for c in columns[:2]] + [np.full(proof.sum(), -1)]
            else:
                held = [c[last & ((nth > 0) | proof)] for c in columns]
        if len(held[0]):
            yield rows(held, True)

    return frees_memory(run)


def _dropped_lines(docs: DataFrame, min_length: int, min_docs: int) -> DataFrame:
    """``doc, place`` of the lines to drop."""
    order = [F.col("key"), F.col("doc").desc(), F.col("place")]
    lines = stored(_hashed_lines(docs, min_length), "line-hashes")
    marked = stored(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                    .mapInArrow(_streamed(min_docs), ROW + ", open boolean"), "shared-lines")
    border = marked.where("open")
    # At most two keys a task.
    keys = border.groupBy("key").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("largest")).where(F.col("docs") >= min_docs)
    crossing = border.join(F.broadcast(keys), "key").where("doc < largest AND place >= 0")
    return marked.where("NOT open").select("doc", "place").union(crossing.select("doc", "place"))


def line_bitmaps(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``doc_id, text_crc32, n_lines, n_dropped, keep`` for each document: which of its lines stay.

    Lines end at line feeds.  They are equal if they agree without white space at their ends and
    with A-Z in lower case.  A line of at least ``min_length`` characters that stands in at least
    ``min_docs`` documents stays only in the one with the largest id, there as often as it occurs.
    ``keep`` is a zlib-compressed bitmap, first line in the highest bit, or null if all lines stay.

    A null or empty text is one empty line.  A null id counts as the smallest one.  Rows of equal
    id are one document; if their texts differ, each text gets a row.  No documents, no rows.
    """
    dropped = _dropped_lines(docs, min_length, min_docs)
    per_text = dropped.groupBy("doc", F.shiftright("place", LINE_BITS).alias("text_crc32")).agg(
        F.collect_set(F.col("place").bitwiseAND(F.lit((1 << LINE_BITS) - 1))).alias("dropped"))
    lines = docs.select(_doc().alias("doc"), F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                        (F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1).cast("long").alias("n_lines")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places = batch.column("n_lines").to_pylist(), batch.column("dropped")
            keep = []
            for n, gone in zip(counts, places):
                bits = np.ones(n, dtype=bool)
                if gone.is_valid:
                    bits[gone.values.to_numpy()] = False
                keep.append(zlib.compress(np.packbits(bits).tobytes()) if gone.is_valid else None)
            n_dropped = places.value_lengths().fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], n_dropped, pa.array(keep, pa.binary())],
                                             ["doc", "text_crc32", "n_lines", "n_dropped", "keep"])

    found = lines.join(per_text, ["doc", "text_crc32"], "left").mapInArrow(
        run, "doc long, text_crc32 long, n_lines long, n_dropped long, keep binary")
    return found.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "text_crc32", "n_lines", "n_dropped", "keep")


def drop_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with the shared lines gone from ``text``, and ``n_lines`` and ``n_dropped``.

    Takes the options of :func:`line_bitmaps`.  Null texts become empty.  Columns of ``docs`` with
    one of the added names are replaced; names that start with ``_`` are reserved.
    """
    docs = docs.drop("n_lines", "n_dropped")
    bitmaps = stored(line_bitmaps(docs, **options), "line-bitmaps").select(
        _doc().alias("_doc"), F.col("text_crc32").alias("_crc"), "n_lines", "n_dropped", F.col("keep").alias("_keep"))
    texts = docs.withColumn("text", F.coalesce("text", F.lit("")))
    # Bitmaps are small, so tasks look them up by hash and texts need no sorting.
    rows = texts.join(bitmaps.hint("shuffle_hash"), (_doc() == F.col("_doc")) & (F.crc32(F.encode("text", "UTF-8")) == F.col("_crc")))

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for text, keep in zip(batch.column("text"), batch.column("_keep")):
                if keep.is_valid:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_buffer()), np.uint8))
                    text = "\n".join(line for line, bit in zip(text.as_py().split("\n"), bits) if bit)
                kept.append(text if isinstance(text, str) else text.as_py())
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(kept, batch.column("text").type)).drop_columns(["_keep"])

    out = [*docs.columns, "n_lines", "n_dropped"]
    cut = rows.where("_keep IS NOT NULL").select(*out, "_keep").mapInArrow(run, rows.select(*out).schema)
    return cut.union(rows.where("_keep IS NULL").select(*out))


def document_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses because many others hold them, and a checksum of the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))
