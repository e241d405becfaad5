"""Health of the crawl topic and its consumers: volume, lateness, producer
retries, bad messages, consumer lag, rewinds and resume points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.lines import (
    REASON_BAD_SALARY,
    REASON_INVALID_UTF8,
    REASON_SHORT,
    REASON_TOMBSTONE,
    decode_utf8,
    field_parts,
    is_full_line,
    is_valid_utf8,
)
from postingflow.functions.salary import with_salary_bounds
from postingflow.functions.text import utc_day, utc_hour

# Offsets per block when scanning a topic partition in offset order; one
# block is one task-sized piece of a partition that may hold a large share
# of the topic.
OFFSET_BLOCK = 1 << 20

REDELIVERY_SECONDS = 10


def hourly_volume(messages: DataFrame) -> DataFrame:
    """``topic, hour_start, messages, tombstones, value_bytes, partitions``."""
    return messages.groupBy("topic", utc_hour(F.col("ts")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
        F.count_distinct("kafka_partition").alias("partitions"),
    )


def late_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages whose ts is earlier than the greatest ts of a lower offset of
    the same topic partition, with that lateness in microseconds.

    The running maximum is computed per block of offsets, and each block
    starts from the maximum of all earlier blocks (a small per-block table),
    so one busy partition is scanned by many tasks.
    """
    m = messages.select("topic", "kafka_partition", "kafka_offset", "ts").withColumn(
        "_b", F.floor(F.col("kafka_offset") / block)
    )
    part = ["topic", "kafka_partition"]
    local = m.withColumn(
        "_local",
        F.max("ts").over(
            Window.partitionBy(*part, "_b").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    blocks = m.groupBy(*part, "_b").agg(F.max("ts").alias("_bmax"))
    carried = blocks.select(
        *part,
        "_b",
        F.max("_bmax").over(Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    prev = F.greatest(F.col("_local"), F.col("_carry"))
    return (
        local.join(carried, [*part, "_b"])
        .withColumn("_prev", prev)
        .filter(F.col("ts") < F.col("_prev"))
        .select(
            *part,
            "kafka_offset",
            "ts",
            (F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("ts"))).alias("lateness_us"),
        )
    )


def first_deliveries(messages: DataFrame, seconds: int = REDELIVERY_SECONDS, flag: str | None = None) -> DataFrame:
    """Messages that are not producer retries: no lower offset of the same
    topic partition carries byte-identical value with a ts at most
    ``seconds`` apart. Tombstones are left out.

    Copies are bucketed by ``seconds``-wide ts slices. Inside a slice every
    pair is close enough, so only the lowest offset of a slice can survive;
    that one candidate is then checked against the rows of the two
    neighbouring slices. Work stays linear even when one line (an empty or
    header line, say) repeats millions of times.

    With ``flag``, only rows where that boolean column is true are judged
    and returned; the other rows serve as history (earlier batches).
    """
    width = seconds * 1_000_000
    group = ["topic", "kafka_partition", "value"]
    judged = F.col(flag) if flag else F.lit(True)
    rows = messages.filter(F.col("value").isNotNull()).select(
        "msg_id", *group, "kafka_offset", "ts", F.floor(F.unix_micros("ts") / width).alias("_s"), judged.alias("_judged")
    )
    cand = rows.groupBy(*group, "_s").agg(F.min(F.struct("kafka_offset", "ts", "msg_id", "_judged")).alias("_c"))
    cand = cand.filter(F.col("_c._judged")).select(
        *group, "_s", F.col("_c.kafka_offset").alias("_co"), F.col("_c.ts").alias("_cts"), F.col("_c.msg_id").alias("msg_id")
    )
    near = rows.select(*group, F.col("_s").alias("_ns"), F.col("kafka_offset").alias("_no"), F.col("ts").alias("_nts"))
    shifted = near.withColumn("_s", F.explode(F.array(F.col("_ns") - 1, F.col("_ns") + 1)))
    dominated = (
        cand.join(shifted, [*group, "_s"])
        .filter(
            (F.col("_no") < F.col("_co"))
            & (F.abs(F.unix_micros("_nts") - F.unix_micros("_cts")) <= width)
        )
        .select("msg_id")
        .distinct()
    )
    kept = cand.join(dominated, "msg_id", "left_anti")
    return kept.select("msg_id", "topic", "kafka_partition", F.col("_co").alias("kafka_offset"))


def quarantine_reasons(messages: DataFrame, topic: str = "test") -> DataFrame:
    """``day, reason, n``: bad messages of ``topic`` per UTC day, each with
    the first reason that applies (tombstone, short, bad_salary,
    invalid_utf8)."""
    m = messages.filter(F.col("topic") == topic).select("ts", "value")
    m = m.withColumn("_parts", field_parts(decode_utf8(F.col("value"))))
    m = m.withColumns({"_full": is_full_line(F.col("_parts")), "salary": F.get("_parts", 6)})
    m = with_salary_bounds(m)
    reason: Column = (
        F.when(F.col("value").isNull(), F.lit(REASON_TOMBSTONE))
        .when(~F.col("_full"), F.lit(REASON_SHORT))
        .when(~F.col("readable"), F.lit(REASON_BAD_SALARY))
        .when(~is_valid_utf8(F.col("value")), F.lit(REASON_INVALID_UTF8))
    )
    return (
        m.select(utc_day(F.col("ts")).alias("day"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
        .groupBy("day", "reason")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per (group_id, topic, kafka_partition): greatest
    commit_ts, then greatest commit_id, rewinds included."""
    w = F.max(F.struct("commit_ts", "commit_id", "committed_offset"))
    return commits.groupBy("group_id", "topic", "kafka_partition").agg(w.alias("_l")).select(
        "group_id",
        "topic",
        "kafka_partition",
        F.col("_l.committed_offset").alias("committed"),
        F.col("_l.commit_ts").alias("last_commit_ts"),
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """``group_id, topic, kafka_partition, committed, last_commit_ts, log_end, lag``."""
    ends = messages.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("log_end"))
    lc = latest_commits(commits)
    j = lc.join(ends, ["topic", "kafka_partition"], "left").withColumn("log_end", F.coalesce("log_end", F.lit(0)).cast("bigint"))
    return j.select(
        "group_id", "topic", "kafka_partition", "committed", "last_commit_ts", "log_end",
        (F.col("log_end") - F.col("committed")).alias("lag"),
    )


def commit_rewinds(commits: DataFrame) -> DataFrame:
    """Commits whose offset is strictly below the group's previous commit on
    the same partition (commit_ts, then commit_id order)."""
    w = Window.partitionBy("group_id", "topic", "kafka_partition").orderBy("commit_ts", "commit_id")
    return (
        commits.withColumn("prev_offset", F.lag("committed_offset").over(w))
        .filter(F.col("committed_offset") < F.col("prev_offset"))
        .select("commit_id", "group_id", "topic", "kafka_partition", "commit_ts", "prev_offset", "committed_offset")
    )


def start_offsets(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """``kafka_partition, start_offset``: where ``group`` resumes on ``topic``."""
    lc = latest_commits(commits.filter((F.col("group_id") == group) & (F.col("topic") == topic)))
    return lc.select("kafka_partition", F.col("committed").alias("start_offset"))


def after_commit(messages: DataFrame, commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Messages of ``topic`` at or after ``group``'s committed offsets (from 0
    on partitions without a commit), tombstones included.

    The start table has one row per topic partition, so it is broadcast.
    """
    starts = F.broadcast(start_offsets(commits, group, topic))
    m = messages.filter(F.col("topic") == topic)
    j = m.join(starts, "kafka_partition", "left")
    return j.filter(F.col("kafka_offset") >= F.coalesce(F.col("start_offset"), F.lit(0))).drop("start_offset")
