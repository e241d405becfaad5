"""Posting counts per key: whole input, per time window and running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.text import result_line

WINDOW_SECONDS = 5


def count_by(postings: DataFrame, key: str) -> DataFrame:
    """``key, n``: rows per exact key value (empty string included).

    A plain hash aggregate: the partial count before the shuffle absorbs a
    hot key, so no salting is needed.
    """
    return postings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def count_by_window(postings: DataFrame, key: str, time_col: str = "ts", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``window_start, key, n`` over epoch-aligned, half-open tumbling windows."""
    return (
        postings.groupBy(F.window(time_col, f"{seconds} seconds").alias("w"), key)
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), key, "n")
    )


def running_count(postings: DataFrame, key: str, order_cols: list[str], salt_buckets: int = 64) -> DataFrame:
    """``key, n, line``: for each posting, the postings of its key seen so far,
    itself included, so a key with c postings yields n = 1..c once each.

    Postings are taken in ``order_cols`` order within salt buckets (a hash
    of the ordering columns), which is a valid arrival order: a key holding
    a third of all rows is numbered by many tasks. Each bucket's offset is
    the size of the key's lower buckets, from a small per-(key, bucket)
    count table.
    """
    salted = postings.withColumn("_salt", F.pmod(F.xxhash64(*order_cols), F.lit(salt_buckets)))
    local = salted.withColumn(
        "_i", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*order_cols))
    )
    sizes = salted.groupBy(key, "_salt").agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.withColumn(
        "_off",
        F.coalesce(
            F.sum("_c").over(Window.partitionBy(key).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(key, "_salt", "_off")
    numbered = local.join(offsets, [key, "_salt"]).select(key, (F.col("_off") + F.col("_i")).alias("n"))
    return numbered.withColumn("line", result_line(F.col(key), F.col("n")))
