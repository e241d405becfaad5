"""Counts over postings by district, degree, employer and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.text import url_key, utc_day


def degree_share(postings: DataFrame, outer: str = "area", inner: str = "degree") -> DataFrame:
    """``outer, inner, n, share``: shares of ``inner`` values within ``outer``.

    The window runs over the small (outer, inner) count table, not the rows.
    """
    counts = postings.groupBy(outer, inner).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(outer)))


def daily_postings(postings: DataFrame, key: str = "area") -> DataFrame:
    """``day, key, messages, postings`` (distinct valid url keys)."""
    return postings.groupBy(utc_day(F.col("ts")).alias("day"), key).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(url_key(F.col("url"))).alias("postings"),
    )


def distinct_companies(postings: DataFrame, key: str = "area") -> DataFrame:
    return postings.groupBy(key).agg(
        F.count_distinct("company_name").alias("companies"), F.count(F.lit(1)).alias("postings")
    )


def approx_distinct_companies(postings: DataFrame, key: str = "area", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate: fixed memory per key, mergeable partials."""
    return postings.groupBy(key).agg(
        F.approx_count_distinct("company_name", rsd).alias("companies_est"), F.count(F.lit(1)).alias("postings")
    )


def top_companies(postings: DataFrame, k: int = 20) -> DataFrame:
    """``rank, company_name, postings, messages``: the ``k`` employers with the
    most distinct url keys (ties by name). The sort is a distributed top-k."""
    per = postings.groupBy("company_name").agg(
        F.count_distinct(url_key(F.col("url"))).alias("postings"), F.count(F.lit(1)).alias("messages")
    )
    top = per.orderBy(F.col("postings").desc(), F.col("company_name").asc()).limit(k)
    w = Window.orderBy(F.col("postings").desc(), F.col("company_name").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company_name", "postings", "messages")


def approx_daily_distinct_urls(postings: DataFrame, rsd: float = 0.005) -> DataFrame:
    return postings.groupBy(utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.approx_count_distinct(url_key(F.col("url")), rsd).alias("postings_est"),
    )


def stratified_sample(postings: DataFrame, key: str = "area", fraction: float = 0.01, seed: int = 7,
                      fractions: dict[str, float] | None = None) -> DataFrame:
    """Keeps each row independently with its stratum's probability.

    The draw is a hash of (seed, msg_id), so it does not depend on how rows
    are partitioned: the same seed gives the same sample on the same input.
    """
    u = (F.xxhash64(F.lit(seed), F.col("msg_id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))) / F.lit(float(1 << 63))
    p = F.lit(fraction)
    if fractions:
        p = F.coalesce(F.create_map(*[x for kv in fractions.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])[F.col(key)], p)
    return postings.filter(u < p).select("msg_id", key)
