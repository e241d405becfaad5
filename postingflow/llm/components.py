"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.tables import stored


def _point_to_minimum(links: DataFrame) -> DataFrame:
    """Hooks the larger neighbours of each node to its least neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (both.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())


def _flatten_below(links: DataFrame) -> DataFrame:
    """Hooks each node and its smaller neighbours to the least of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    siblings = (links.join(least, "high").where(F.col("low") != F.col("least"))
                .select(F.col("low").alias("high"), F.col("least").alias("low")))
    return siblings.union(least).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (its component's least node) for each linked node.

    ``links`` has two columns of one comparable type; direction, repeats and
    self links do not matter. Nodes without links to others are not returned.
    Chains shorten by more than half in each pass; every pass is stored, so
    plans stay small and a lost executor costs one pass at most.
    """
    a, b = (F.col(c) for c in links.columns)
    current = stored(links.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        found = current.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if found == state or found[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                current.select("low", "low").distinct())
        state = found
        current = stored(_flatten_below(_point_to_minimum(current)), "links")
