"""Reports on the job market over clean postings and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.text import utc_day
from postingflow.operators import keywords
from postingflow.operators.crawls import with_url_key

#: Fields whose change makes a new version of a posting.
VERSIONED_FIELDS = ["job_name", "company_name", "degree", "company_size", "area", "job_type", "salary", "exp"]
PAYMENTS_A_YEAR = 12


def open_postings_by_day(current: DataFrame) -> DataFrame:
    """``day, area, open_postings, appeared``: postings open from their first to their last day seen.

    Openings and closings are added up per day and area before they are carried forward, so a posting
    costs two rows however long it is open.
    """
    days = current.select("area", utc_day(F.col("first_seen")).alias("first"), utc_day(F.col("last_seen")).alias("last")).where("last >= first")
    changes = days.select("area", F.explode(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")))).alias("change"))
    daily = changes.groupBy("area", "change.day").agg(F.sum("change.opened").alias("appeared"), F.sum("change.closed").alias("closed"))
    by_day = Window.partitionBy("area").orderBy("day")
    held = daily.select("area", "day", "appeared", F.sum(F.col("appeared") - F.col("closed")).over(by_day).alias("open_postings"),
                        F.lead("day").over(by_day).alias("until")).where("open_postings > 0")
    spread = held.select("area", "day", "appeared", "open_postings", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("on"))
    return spread.select(F.col("on").alias("day"), "area", "open_postings",
                         F.when(F.col("on") == F.col("day"), F.col("appeared")).otherwise(F.lit(0)).alias("appeared"))


def pay_percentiles(clean: DataFrame) -> DataFrame:
    """``url_key, district, degree, exp, yearly_pay, peers, percentile`` of monthly paid postings.

    Peers are the other postings of the same district, degree and experience. Equal pay is counted
    before it is ranked, so a large group costs one row per distinct pay.
    """
    group = ["district", "degree", "exp"]
    paid = clean.where("pay_period = 'month'").select("url_key", *group, (
        (F.col("pay_min") + F.col("pay_max")) / 2 * F.coalesce("payments", F.lit(PAYMENTS_A_YEAR))).alias("yearly_pay"))
    equal = paid.groupBy(*group, "yearly_pay").agg(F.count(F.lit(1)).alias("_equal"))
    peers = Window.partitionBy(*group)
    ranked = equal.withColumns({
        "_lower": F.coalesce(F.sum("_equal").over(peers.orderBy("yearly_pay").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "peers": F.sum("_equal").over(peers) - 1})
    return paid.join(ranked, [*group, "yearly_pay"]).select(
        "url_key", *group, "yearly_pay", "peers",
        F.when(F.col("peers") > 0, (F.col("_lower") + (F.col("_equal") - 1) / 2) / F.col("peers")).alias("percentile"))


def district_report(clean: DataFrame, effective: DataFrame, top: int = 10) -> DataFrame:
    """``district, postings, companies, paid, avg_pay_min, avg_pay_max, top_degree, top_keywords``."""
    monthly = F.col("pay_period") == "month"
    totals = clean.groupBy("district").agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("company_name").alias("companies"), F.count_if(monthly).alias("paid"),
        F.avg(F.when(monthly, F.col("pay_min"))).alias("avg_pay_min"), F.avg(F.when(monthly, F.col("pay_max"))).alias("avg_pay_max"))
    degrees = clean.groupBy("district", "degree").count().groupBy("district").agg(
        F.min(F.struct(-F.col("count"), "degree"))["degree"].alias("top_degree"))
    tokens = keywords.with_tokens(clean, effective, text=F.col("title")).select(
        "district", F.explode(F.array_distinct("tokens")).alias("token"))
    leading = keywords.top_per_group(keywords.keyword_count(keywords.word_tokens(tokens), "district"), ["district"], top)
    listed = leading.groupBy("district").agg(F.sort_array(F.collect_list(F.struct("rank", "token")))["token"].alias("top_keywords"))
    return totals.join(degrees, "district").join(listed, "district", "left").withColumn(
        "top_keywords", F.coalesce("top_keywords", F.array().cast("array<string>")))


def _fold_repeats(crawls: DataFrame, keys: list[str]) -> DataFrame:
    """Each crawl whose fields differ from those just before it, in the order of ``at`` within ``keys``.

    The crawls that repeat it follow it directly; they are added to its ``crawls``. ``earlier`` counts those before it.
    """
    ordered = Window.partitionBy(*keys).orderBy("at")
    changed = crawls.withColumns({
        "previous": F.lag("fields").over(ordered),
        "earlier": F.sum("crawls").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("crawls"),
        "all": F.sum("crawls").over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    }).where(F.col("previous").isNull() | ~F.col("fields").eqNullSafe(F.col("previous")))
    until = F.coalesce(F.lead("earlier").over(ordered), F.col("all"))
    return changed.withColumn("crawls", until - F.col("earlier")).drop("previous", "all")


def posting_versions(postings: DataFrame, current: DataFrame) -> DataFrame:
    """One row per version of a posting: its fields, the time it held, and its crawls.

    ``current`` holds what was known before the feed; its rows count as crawls at their ``first_seen``.
    Repeats are folded within each url and UTC day first, then within the url. A url that is crawled all the
    time is so spread over many tasks, and only its changes and one crawl per day come together.
    Crawls without a url or a time are left out.
    """
    fields = F.struct(*VERSIONED_FIELDS).alias("fields")
    fed = with_url_key(postings).select("url_key", fields, F.struct(
        "ts", F.lit(1).alias("source"), "kafka_partition", "kafka_offset", "msg_id").alias("at"))
    known = current.where(F.col("url").isNotNull()).select(F.col("url").alias("url_key"), fields, F.struct(
        F.col("first_seen").alias("ts"), F.lit(0).alias("source"), F.lit(None).cast("int").alias("kafka_partition"),
        F.lit(None).cast("long").alias("kafka_offset"), F.lit(None).cast("long").alias("msg_id")).alias("at"))
    crawls = fed.union(known).where("at.ts IS NOT NULL").withColumns(
        {"day": utc_day(F.col("at.ts")), "crawls": F.lit(1).cast("long")})

    daily = _fold_repeats(crawls, ["url_key", "day"]).select(
        "url_key", "fields", F.struct("at.ts", "earlier").alias("at"), "crawls")
    by_time = Window.partitionBy("url_key").orderBy("at")
    return _fold_repeats(daily, ["url_key"]).select(
        "url_key", F.row_number().over(by_time).alias("version"), "fields.*", F.col("at.ts").alias("valid_from"),
        F.lead("at.ts").over(by_time).alias("valid_to"), "crawls")
