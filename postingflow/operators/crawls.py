"""Posting identity across crawls: url keys, latest crawl, merges and changes.

A posting is identified by its url key (the url before its first '?',
trimmed). The latest crawl of a key is the one with the greatest
``(ts, kafka_partition, kafka_offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.text import has_url_key, url_key, utc_day

# Fields of the current-postings table that a crawl refreshes.
CURRENT_FIELDS = [
    "job_name",
    "company_name",
    "degree",
    "company_size",
    "area",
    "job_type",
    "salary",
    "exp",
    "post_time",
    "salary_min",
    "salary_max",
]
CURRENT_COLUMNS = ["url", *CURRENT_FIELDS, "first_seen", "last_seen"]

CRAWL_ORDER = ["ts", "kafka_partition", "kafka_offset"]


def with_url_key(rows: DataFrame) -> DataFrame:
    """Rows with a valid ``url_key``; shifted lines and headers drop out.

    A filter on the key itself would cut it out of the url several more times per row.
    """
    return rows.filter(has_url_key(F.col("url"))).withColumn("url_key", url_key(F.col("url")))


def latest_crawls(salaried: DataFrame) -> DataFrame:
    """One row per url_key: the latest crawl's fields, first_ts, last_ts, crawls.

    A single hash aggregate: ``max`` over a struct led by the crawl order
    picks the winner with partial aggregation, so a much-recrawled url costs
    no more than any other key.
    """
    keyed = with_url_key(salaried).withColumnRenamed("time", "post_time")
    payload = [c for c in CURRENT_FIELDS]
    winner = F.max(F.struct(*[F.col(c) for c in CRAWL_ORDER], *[F.col(c) for c in payload]))
    agg = keyed.groupBy("url_key").agg(
        winner.alias("_w"),
        F.min("ts").alias("first_ts"),
        F.count(F.lit(1)).alias("crawls"),
    )
    return agg.select(
        "url_key",
        *[F.col(f"_w.{c}").alias(c) for c in payload],
        F.col("_w.ts").alias("last_ts"),
        F.col("_w.kafka_partition").alias("last_partition"),
        F.col("_w.kafka_offset").alias("last_offset"),
        "first_ts",
        "crawls",
    )


def merge_current(current: DataFrame, latest: DataFrame) -> DataFrame:
    """The current-postings table after a merge with the latest crawls.

    Known urls whose latest crawl is strictly newer than ``last_seen`` take
    the crawl's fields and ``last_seen``; ``first_seen`` stays. Unknown urls
    are inserted with their first and last crawl times. Urls match exactly.
    Merging the result again with the same crawls changes nothing.
    """
    cur = current.select(*CURRENT_COLUMNS).withColumn("_known", F.lit(True))
    new = latest.select(
        F.col("url_key").alias("url"),
        *[F.col(c).alias(f"_n_{c}") for c in CURRENT_FIELDS],
        F.col("first_ts").alias("_n_first"),
        F.col("last_ts").alias("_n_last"),
    )
    j = cur.join(new, "url", "full_outer")
    take_new = F.col("_known").isNull() | (F.col("_n_last") > F.col("last_seen"))
    out = [F.col("url")]
    for c in CURRENT_FIELDS:
        out.append(F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    out.append(F.when(F.col("_known").isNull(), F.col("_n_first")).otherwise(F.col("first_seen")).alias("first_seen"))
    out.append(F.when(take_new, F.col("_n_last")).otherwise(F.col("last_seen")).alias("last_seen"))
    return j.select(*out)


def merge_current_incremental(base: DataFrame, latest: DataFrame) -> DataFrame:
    """One step of a continuous merge, keeping what later steps need.

    ``base`` carries ``_known`` (url came from the initial table), ``_lp``
    and ``_lo`` (partition and offset of the crawl the row holds, null while
    it holds the initial row). An initial row is replaced by a crawl with a
    strictly later ts, as in ``merge_current``; a crawl-held row by a crawl
    later in (ts, partition, offset) order. ``first_seen`` of urls new to
    the initial table is the least crawl time seen so far.
    """
    new = latest.select(
        F.col("url_key").alias("url"),
        *[F.col(c).alias(f"_n_{c}") for c in CURRENT_FIELDS],
        F.col("first_ts").alias("_n_first"),
        F.col("last_ts").alias("_n_last"),
        F.col("last_partition").alias("_n_lp"),
        F.col("last_offset").alias("_n_lo"),
    )
    j = base.join(new, "url", "full_outer")
    in_base = F.col("_known").isNotNull()
    holds_crawl = F.col("_lp").isNotNull()
    later = (F.col("_n_last") > F.col("last_seen")) | (
        (F.col("_n_last") == F.col("last_seen"))
        & (
            (F.col("_n_lp") > F.col("_lp"))
            | ((F.col("_n_lp") == F.col("_lp")) & (F.col("_n_lo") > F.col("_lo")))
        )
    )
    has_new = F.col("_n_last").isNotNull()
    take_new = has_new & (~in_base | F.when(holds_crawl, later).otherwise(F.col("_n_last") > F.col("last_seen")))
    out = [F.col("url")]
    for c in CURRENT_FIELDS:
        out.append(F.when(take_new, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    first = (
        F.when(~in_base, F.col("_n_first"))
        .when(F.col("_known"), F.col("first_seen"))
        .otherwise(F.least(F.col("first_seen"), F.col("_n_first")))
    )
    out += [
        first.alias("first_seen"),
        F.when(take_new, F.col("_n_last")).otherwise(F.col("last_seen")).alias("last_seen"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("_known"),
        F.when(take_new, F.col("_n_lp")).otherwise(F.col("_lp")).alias("_lp"),
        F.when(take_new, F.col("_n_lo")).otherwise(F.col("_lo")).alias("_lo"),
    ]
    return j.select(*out)


def salary_changes(rows: DataFrame) -> DataFrame:
    """``url_key, ts, old_salary, new_salary`` for each crawl whose salary text
    differs from the crawl just before it (crawl order).

    The previous crawl is found per (url_key, UTC day) block; the first crawl
    of a block looks back to the last crawl of the key's previous block
    through a small per-block table, so a url recrawled for months is spread
    over many tasks.
    """
    keyed = with_url_key(rows).select("url_key", *CRAWL_ORDER, "salary").withColumn("_day", utc_day(F.col("ts")))
    order = [F.col(c) for c in CRAWL_ORDER]
    local = keyed.withColumn(
        "_prev", F.lag("salary").over(Window.partitionBy("url_key", "_day").orderBy(*order))
    ).withColumn("_first", F.row_number().over(Window.partitionBy("url_key", "_day").orderBy(*order)) == 1)
    block_last = keyed.groupBy("url_key", "_day").agg(F.max(F.struct(*order, F.col("salary"))).alias("_last"))
    carried = block_last.select(
        "url_key",
        "_day",
        F.lag(F.col("_last.salary")).over(Window.partitionBy("url_key").orderBy("_day")).alias("_carry"),
    )
    joined = local.join(carried, ["url_key", "_day"])
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    return (
        joined.withColumn("old_salary", prev)
        .filter(F.col("old_salary").isNotNull() & (F.col("old_salary") != F.col("salary")))
        .select("url_key", "ts", "old_salary", F.col("salary").alias("new_salary"))
    )


def new_postings_per_day(rows: DataFrame, current: DataFrame) -> DataFrame:
    """``day, new_postings``: url keys unknown to ``current``, on the UTC day
    of their first crawl. The anti join shuffles both sides by url; repeated
    urls on the known side change nothing, so they are not removed first."""
    first = with_url_key(rows).groupBy("url_key").agg(F.min("ts").alias("first_ts"))
    known = current.select(F.col("url").alias("url_key"))
    fresh = first.join(known, "url_key", "left_anti")
    return fresh.groupBy(utc_day(F.col("first_ts")).alias("day")).agg(F.count(F.lit(1)).alias("new_postings"))


def repost_groups(rows: DataFrame) -> DataFrame:
    """``company_name, job_name, urls, messages`` for titles seen under two or
    more distinct url keys of the same employer."""
    return (
        with_url_key(rows)
        .groupBy("company_name", "job_name")
        .agg(F.count_distinct("url_key").alias("urls"), F.count(F.lit(1)).alias("messages"))
        .filter(F.col("urls") >= 2)
    )
