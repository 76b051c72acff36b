"""Near-duplicate embeddings: an exact range join in a metric space.

Vectors of one label are scaled to length 1, where a cosine of 0.98 is a distance of 0.2.
Every vector belongs to the cell of its nearest pivot.  By the triangle inequality, all
partners of a cell's vectors are at most twice the range farther from that pivot than from
their own, so those are copied into the cell and each cell finds its links alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.graph import components
from tallyloom.llm.storage import stored
from tallyloom.sources.tables import read_table

COSINE = 0.98
PIVOTS = 4
# Vectors on each side of one comparison; larger cells are compared block by block.
BLOCK = 4096
# Room for rounding in distances; the links themselves are decided by the cosine.
_SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as unit vectors in double precision; all have the same length."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _assign(vectors: DataFrame, cosine: float, pivots: int) -> DataFrame:
    """Each vector in its own cell and, as a guest, in those where it may have partners."""
    chosen = [r["vector"] for r in vectors.orderBy("id").limit(pivots).select("vector").collect()]
    reach = 2 * np.sqrt(2 - 2 * cosine) + _SLACK

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column("vector")])
            for dim in np.unique(lengths):
                rows = batch.take(pa.array(np.flatnonzero(lengths == dim)))
                near = [p for p in chosen if len(p) == dim]
                if near:
                    x, p = _matrix(rows.column("vector")), _matrix(pa.array(near))
                    far = np.sqrt(np.maximum(2 - 2 * x @ p.T, 0))
                else:  # no pivot has this dimension: one cell
                    far = np.zeros((len(rows), 1))
                row, cell = np.nonzero(far <= far.min(axis=1, keepdims=True) + reach)
                own = far.argmin(axis=1)[row] == cell
                yield pa.RecordBatch.from_arrays([*rows.take(pa.array(row)).columns, pa.array(cell, pa.int32()), pa.array(own)],
                                                 schema=pa.schema([*batch.schema, ("cell", pa.int32()), ("own", pa.bool_())]))

    return vectors.mapInArrow(assign, vectors.select("*", F.lit(0).alias("cell"), F.lit(True).alias("own")).schema)


def _compare(cosine: float):
    """Number of partners of each vector, and a root that connects all linked vectors of the block."""

    def compare(table: pa.Table) -> pa.Table:
        left = table.column("left").to_numpy()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x = _matrix(table.column("vector").combine_chunks())
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        linked = np.zeros((len(a), len(b)), dtype=bool)
        for i in range(0, len(a), 512):
            linked[i : i + 512] = x[a[i : i + 512]] @ x[b].T >= cosine
        links = linked @ copies[b] if len(b) else np.zeros(len(a), dtype=np.int64)
        # Only vectors with a partner besides themselves take part in the search for roots.
        rows = np.flatnonzero(linked.sum(axis=1) > (np.isin(ids[a], ids[b])))
        columns = np.flatnonzero(linked[rows].any(axis=0))
        linked = linked[np.ix_(rows, columns)]
        up, down, top = ids[a[rows]], ids[b[columns]], np.iinfo(np.int64).max
        while len(rows):
            new_up = np.minimum(up, np.array([np.where(line, down, top).min() for line in linked]))
            new_down = np.minimum(down, np.array([np.where(line, new_up, top).min() for line in linked.T]))
            if (new_up == up).all() and (new_down == down).all():
                break
            up, down = new_up, new_down
        return pa.table({"id": np.concatenate([ids[a], ids[a[rows]], ids[b[columns]]]),
                         "links": np.concatenate([links, np.zeros(len(rows) + len(columns), dtype=np.int64)]).astype(np.int64),
                         "root": np.concatenate([ids[a], up, down])})

    return compare


def linked_vectors(vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for a table of ``vec_id, embedding, label``.

    Vectors link when their labels are equal and not null and their cosine is at least
    ``cosine``.  Equal vectors are compared once, so a large group of copies costs one
    comparison.  Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and neither do vectors of different dimensions.
    """
    x = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.coalesce(F.size(x) > 0, F.lit(False))
              & ~F.coalesce(F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))), F.lit(True))
              & F.coalesce(F.exists(x, lambda v: v != 0), F.lit(False)))
    rows = vectors.select("vec_id", "embedding", "label", usable.alias("usable")).withColumn(
        "id", F.when(F.col("usable"), F.xxhash64("label", F.size(x), "embedding")))
    distinct = stored(rows.where("usable").groupBy("id", "label", F.col("embedding").alias("vector"))
                      .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")), "vectors")
    cells = stored(_assign(distinct.select("id", "label", "vector", "copies"), cosine, pivots)
                   .withColumn("dim", F.size("vector")), "cells")
    key = ["label", "dim", "cell"]
    blocks = cells.groupBy(*key).agg(F.ceil(F.count_if("own") / BLOCK).alias("lefts"), F.ceil(F.count("*") / BLOCK).alias("rights"))
    cells = cells.join(blocks.where("lefts > 0"), key)
    count = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    values = [*key, "id", "copies", "vector"]
    left = cells.where("own").select(*values, F.lit(True).alias("left"), F.pmod("id", "lefts").alias("i"), F.explode(count("rights")).alias("j"))
    right = cells.select(*values, F.lit(False).alias("left"), F.pmod("id", "rights").alias("j"), F.explode(count("lefts")).alias("i"))
    found = stored(left.unionByName(right).groupBy(*key, "i", "j").applyInArrow(_compare(cosine), "id long, links long, root long"), "vector-links")
    labels = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    named = (distinct.select("id", "first").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id")
             .join(labels.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
             .select("id", "first", "links", F.coalesce("component", "id").alias("component")))
    first = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(first, "component").select("id", "links", "component_id")
    out = rows.select("vec_id", "id").join(named, "id", "left").select(
        "vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and component of every embedding."""
    return linked_vectors(read_table(spark, tables_dir, "embeddings"))
