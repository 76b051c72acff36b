"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored, with_own_columns
from tallyloom.sources.tables import read_table

ADDED = ("size", "source_size", "target", "copies")
# Tables of up to so many sources, a few MB, go to every task; larger ones are joined by source.
FEW_SOURCES = 100_000
# Draws have so many bits; two documents of one source rarely share a draw.
DRAW_BITS = 24
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of the whole text, split at ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to a table of ``source, source_size, weight`` (one row per source).

    The targets split ``share`` times all sizes by weight.  No target passes
    ``max_repeats`` times its source's size; what a source can't take is shared among
    the others by weight, again and again until none is above.  Each step is one
    aggregation to a single row: the level (words per unit of weight) rises until the
    set of full sources stays the same.
    """
    sizes = stored(sizes, "source-sizes")
    cap = F.col("source_size") * F.lit(float(max_repeats))
    level, full = 0.0, -1
    while True:
        is_full = cap <= F.col("weight") * F.lit(level)
        row = sizes.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(is_full, cap).otherwise(0.0)).alias("taken"),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count_if(is_full).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full = row["full"]
        level = max(level, (share * row["total"] - row["taken"]) / row["open"])
    full_target = F.when(F.col("weight") > 0, cap).otherwise(0.0)
    return sizes.withColumn("target", F.least(cap, F.col("weight") * F.lit(level)) if row["open"] else full_target)


def _cuts(sizes: DataFrame, targets: DataFrame, near: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``source, cut, chance``: documents drawn below the cut, and by chance those at it, fill the rest of the target.

    The cut is found by its high bits, then by its low ones, so a source gives at most 4,096 sums a step.
    """
    rest = F.col("target") % F.col("source_size")
    left = targets.where("source_size > 0").select(F.col("source").alias("_s"), rest.alias("rest"), F.lit(0).cast("long").alias("cut"))
    for bits in (DRAW_BITS // 2, 0):
        inside = F.shiftright("draw", bits + DRAW_BITS // 2) == F.col("cut") if not bits else F.lit(True)
        rows = sizes.join(near(left), F.col("source").eqNullSafe(F.col("_s")) & inside)
        sums = rows.groupBy("source", "rest", F.shiftright("draw", bits).alias("cut")).agg(F.sum("size").alias("words"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy("cut").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        left = (sums.withColumn("before", before).where("before <= rest AND rest < before + words")
                .select(F.col("source").alias("_s"), (F.col("rest") - F.col("before")).alias("rest"), "cut", "words"))
    return left.select("_s", "cut", (F.col("rest") / F.col("words")).alias("chance"))


def repetitions(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Documents with ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` has ``source, weight``; a source without a weight gets target 0.  Each
    document is taken floor(rate) times, with rate = target / source_size, plus once more
    with the remaining fraction as probability.  Its draw is a hash of its id and text, and a
    source takes its lowest draws until their words fill the fraction.  So even small sources
    come within a document of their target, and reruns agree.  Rows that repeat exactly share
    one decision.  A null source is a source of its own; an empty table gives an empty result.
    Columns of ``docs`` with one of the added names are replaced; names that start with ``_``
    are reserved.
    """
    docs = docs.drop(*ADDED).withColumn("size", word_count())
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    draw = F.shiftrightunsigned(drawn, 64 - DRAW_BITS)
    sizes = stored(docs.select("source", "size", draw.alias("draw")), "document-sizes")
    w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).join(w, F.col("source").eqNullSafe(F.col("_s")), "left")
    targets = stored(source_targets(totals.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")), share, max_repeats), "targets")
    near = F.broadcast if targets.count() <= FEW_SOURCES else lambda rows: rows  # spares large sources a shuffle
    plan = targets.join(_cuts(sizes, targets, near), F.col("source").eqNullSafe(F.col("_s")), "left").select(
        F.col("source").alias("_s"), "source_size", "target", "cut", "chance")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    second = drawn.bitwiseAND(F.lit((1 << 32) - 1)) * F.lit(2.0**-32)  # bits that the first draw doesn't use
    more = (F.col("_draw") < F.col("cut")) | ((F.col("_draw") == F.col("cut")) & (F.col("_second") < F.col("chance")))
    return (docs.withColumns({"_draw": draw, "_second": second}).join(near(plan), F.col("source").eqNullSafe(F.col("_s")))
            .withColumn("copies", (F.floor(rate) + F.when(more, 1).otherwise(0)).cast("int"))
            .drop("_s", "_draw", "_second", "cut", "chance"))


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """The mix itself: ``docs`` with its own columns, each document as often as it is taken."""

    def copies(rows: DataFrame) -> DataFrame:
        taken = repetitions(rows, weights, **options).where(F.col("copies") > 0)
        return taken.select("*", F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy"))

    return with_own_columns(docs, ADDED, copies)


def ranked_weights(docs: DataFrame, cycle: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Weights for sources without a recipe: the given values in turn, by code point, null last."""
    sources = docs.select("source").distinct()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    return sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in cycle]),
                                                     (rank % len(cycle) + 1).cast("int")))


def document_repetitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    out = repetitions(docs, ranked_weights(docs))
    return out.select("doc_id", "size", "source_size", "target",
                      (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
