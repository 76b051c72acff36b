"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every end of the links ``a, b``; a component's name is its smallest id.

    Each round gives a vertex the smallest label among its neighbours and then that label's
    own label, so long chains shrink as fast as stars.  Labels stay in tables.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("b"))
                    .select("id", F.least("id", "b").alias("component")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("id")).groupBy(F.col("a").alias("_a"))
                .agg(F.min("component").alias("_near")))
        step = labels.join(near, F.col("id") == F.col("_a")).select(
            "id", F.col("component").alias("old"), F.least("component", "_near").alias("new"))
        jump = labels.select(F.col("id").alias("_id"), F.col("component").alias("_component"))
        step = stored(step.join(jump, F.col("new") == F.col("_id"), "left").select(
            "id", "old", F.least("new", F.coalesce("_component", "new")).alias("component")), "labels")
        labels = step.drop("old")
        if step.where("old <> component").isEmpty():
            return labels
