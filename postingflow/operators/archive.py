"""Archiving a topic as text, with commits that say how far a consumer group got."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.lines import decode_utf8
from postingflow.operators.feed import start_offsets

COMMIT_COLUMNS = ["commit_id", "group_id", "topic", "kafka_partition", "committed_offset", "commit_ts"]


def archive_and_commit(messages: DataFrame, commits: DataFrame, group: str, topic: str, archive_root: str,
                       commits_path: str) -> DataFrame:
    """Writes what ``group`` has not yet archived of ``topic`` and commits its progress.

    Every value becomes a line of UTF-8 text below ``archive_root``; files of earlier runs
    stay. Only when all lines are written does a commit per partition join the table at ``commits_path``,
    which the next run reads among its ``commits``. A run's folder is named after the offsets it starts from, so
    a run that failed between the two steps is written over and no line stands twice.

    Returns ``group_id, topic, kafka_partition, start_offset, archived, committed_offset``.
    """
    published = messages.where(F.col("topic") == topic).select("kafka_partition", "kafka_offset", "value")
    # Fixed before the lines are read: what arrives from now on is left to the next run.
    spans = (
        published.groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("end"))
        .join(start_offsets(commits, group, topic), "kafka_partition", "left")
        .select("kafka_partition", F.coalesce("start_offset", F.lit(0)).alias("start_offset"), "end")
        .withColumn("committed_offset", F.greatest("start_offset", "end")).drop("end").checkpoint()
    )
    starts = sorted((r["kafka_partition"], r["start_offset"]) for r in spans.collect())
    run = hashlib.sha256(repr((group, topic, starts)).encode()).hexdigest()[:16]
    # One row per partition of the topic, whatever its number of messages.
    due = published.where("value is not null").join(F.broadcast(spans), "kafka_partition").where(
        "kafka_offset >= start_offset and kafka_offset < committed_offset")
    due.select(decode_utf8(F.col("value"))).write.mode("overwrite").text(f"{archive_root}/from={run}")

    latest = commits.agg(F.coalesce(F.max("commit_id"), F.lit(0)).alias("id"), F.max("commit_ts").alias("at")).first()
    now = F.greatest(F.current_timestamp(), F.lit(latest["at"]).cast("timestamp"))
    spans.select(
        (F.row_number().over(Window.orderBy("kafka_partition")) + F.lit(latest["id"])).alias("commit_id"),
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "kafka_partition", "committed_offset",
        now.alias("commit_ts")).write.mode("append").parquet(commits_path)
    archived = due.groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("archived"))
    return spans.join(archived, "kafka_partition", "left").select(
        F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "kafka_partition", "start_offset",
        F.coalesce("archived", F.lit(0)).alias("archived"), "committed_offset")
