"""A uniform shuffle of a corpus into shards whose row counts differ by one at most.

Every input block learns how many of its rows go to each shard from a random matrix with
the distribution that a uniform permutation of all rows would give.  Rows are permuted
within their block, dealt out by the matrix and permuted again within their shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored
from tallyloom.sources.tables import read_table

# monotonically_increasing_id() keeps the row's place in its partition in the lower 33 bits.
PLACE_BITS = 33
# Rows of a shard that one window group sorts, on average.
ROWS_PER_CELL = 200_000
# The driver holds one row of the matrix for each block.
MAX_BLOCKS = 10_000


def hypergeometric(rng: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken without replacement, are among the ``good`` ones.

    The weights grow from the mode outwards by the ratio of neighbouring probabilities, so
    no factorial is needed and billions of rows are as exact as ten.
    """
    lo, hi = max(0, drawn - bad), min(good, drawn)
    if lo == hi:
        return lo
    total = good + bad
    mode = min(hi, max(lo, (drawn + 1) * (good + 1) // (total + 2)))
    spread = (drawn * (good / total) * (bad / total)) ** 0.5
    reach = int(12 * spread) + 40
    up = np.arange(mode, min(hi, mode + reach), dtype=float)
    down = np.arange(mode, max(lo, mode - reach), -1, dtype=float)
    rise = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    fall = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    weights = np.concatenate([fall[::-1], [1.0], rise])
    edges = np.cumsum(weights)
    return mode - len(fall) + int(np.searchsorted(edges, rng.random() * edges[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = []
    for n in rows:
        line, left, others = [], n, sum(room)
        for s in range(shards):
            others -= room[s]
            line.append(hypergeometric(rng, room[s], others, left))
            left -= line[-1]
        room = [r - x for r, x in zip(room, line, strict=True)]
        matrix.append(line)
    return matrix


def shard_rows(docs: DataFrame, shards: int = 8, seed: int = 29) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's gapless place in its shard.

    Contents don't matter: nulls, equal texts and repeated rows are rows like any other, so
    one large group of copies spreads evenly.  With fewer rows than shards the last shards
    stay empty; an empty table gives an empty result.  Columns of ``docs`` named ``shard`` or
    ``slot`` are replaced; names that start with ``_shard_`` are reserved.
    """
    keep = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    place = F.monotonically_increasing_id()
    # Written once: the drawn places must not change when a task runs again.
    blocks = stored(
        docs.select(*keep).coalesce(MAX_BLOCKS)
        .withColumn("_shard_u", F.xxhash64(F.lit(seed), place))
        .sortWithinPartitions("_shard_u").drop("_shard_u")
        .withColumn("_shard_row", place), "shard-blocks", "zstd")
    block = F.shiftright("_shard_row", PLACE_BITS)
    counts = {r["block"]: r["n"] for r in blocks.groupBy(block.alias("block")).agg(F.count("*").alias("n")).collect()}
    order = sorted(counts)
    matrix = communication_matrix([counts[b] for b in order], shards, seed)
    bounds = docs.sparkSession.createDataFrame(
        [(b, [int(x) for x in np.cumsum(line)]) for b, line in zip(order, matrix, strict=True)],
        "_shard_block long, _shard_ends array<long>")
    nth = F.col("_shard_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    # At most MAX_BLOCKS short lists; without the hint the whole texts would be shuffled for them.
    dealt = (blocks.join(F.broadcast(bounds), block == F.col("_shard_block"))
             .withColumn("shard", F.size(F.filter("_shard_ends", lambda end: end <= nth)).cast("int"))
             .drop("_shard_block", "_shard_ends"))
    # The second permutation orders a shard by a new hash; its leading part names the cell,
    # so that many tasks share a shard.
    cells = max(1, -(-sum(counts.values()) // (shards * ROWS_PER_CELL)))
    u = F.xxhash64(F.lit(seed + 1), F.col("_shard_row"))
    dealt = dealt.withColumn("_shard_u", u).withColumn("_shard_cell", F.pmod("_shard_u", F.lit(cells)))
    sizes = dealt.groupBy("shard", "_shard_cell").agg(F.count("*").alias("_n"))
    first = sizes.select(
        F.col("shard").alias("_s"), F.col("_shard_cell").alias("_c"),
        (F.sum("_n").over(Window.partitionBy("shard").orderBy("_shard_cell")) - F.col("_n")).alias("_first"))
    within = F.row_number().over(Window.partitionBy("shard", "_shard_cell").orderBy("_shard_u", "_shard_row"))
    return (dealt.withColumn("_shard_nth", within)
            .join(first, (F.col("shard") == F.col("_s")) & (F.col("_shard_cell") == F.col("_c")))
            .select(*keep, "shard", (F.col("_first") + F.col("_shard_nth") - 1).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document, with the size and a checksum of the text that was stored there."""
    sharded = stored(shard_rows(read_table(spark, tables_dir, "documents")), "shards", "zstd")
    return sharded.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                          F.crc32("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))
