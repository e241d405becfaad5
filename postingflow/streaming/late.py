"""Windows that are final once sent, with late postings kept in a side table.

A posting is late if it was created more than the allowed time before the newest
message at a lower offset of its topic partition. That depends on the topic alone,
not on how a run cuts it into batches, so a replay calls the same postings late.

A window is sent once every partition has moved past its end by the allowed time:
no posting can then still come in time for it. An idle partition holds windows open
until it gets a message; a tombstone is enough. A partition that the job was not told
of holds nothing open, and what it brings for a window already sent is late.

Between batches the job keeps the counts of open windows and one row per partition.
They lie in two folders that take turns, so a batch repeated after a failure finds what
the batch before it left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postingflow.functions.text import result_line
from postingflow.operators.counts import WINDOW_SECONDS
from postingflow.operators.feed import late_messages
from postingflow.operators.postings import POSTING_TOPIC, parse_postings
from postingflow.sources.topic import TopicTarget
from postingflow.streaming import jobs

ALLOWED_SECONDS = 10 * 60
_MICROS = 1_000_000
_POSITION = ["topic", "kafka_partition", "kafka_offset", "ts"]


def _closed_until(newest: DataFrame, partitions: list[int], allowed_us: int) -> int | None:
    """The time, in epoch microseconds, before which no posting can be in time any more."""
    seen = newest.where(F.col("kafka_partition").isin(partitions)).agg(
        F.count("ts").alias("partitions"), F.min(F.unix_micros("ts")).alias("slowest")).first()
    return seen["slowest"] - allowed_us if seen["partitions"] == len(partitions) > 0 else None


def _has_closed(until: int | None) -> Column:
    end = F.unix_micros("window_start") + F.lit(WINDOW_SECONDS * _MICROS)
    return F.lit(False) if until is None else end <= F.lit(until)


def judged_postings(messages: DataFrame, positions: DataFrame, allowed_us: int) -> DataFrame:
    """Postings of ``messages`` with ``window_start`` and ``lateness_us``, null where in time.

    ``positions`` holds those of all ``messages`` and of the newest message of each partition before these.
    """
    late = late_messages(positions).where(F.col("lateness_us") > allowed_us)
    return parse_postings(messages).rows.join(
        late.drop("topic").distinct(), ["kafka_partition", "kafka_offset", "ts"], "left",
    ).withColumn("window_start", F.window("ts", f"{WINDOW_SECONDS} seconds").start)


def final_window_counts(messages: DataFrame, partitions: list[int], key: str, results_path: str, late_path: str,
                        state_path: str, checkpoint: str, target: TopicTarget | None = None,
                        allowed_seconds: int = ALLOWED_SECONDS, available_now: bool = True) -> StreamingQuery:
    """Sends ``window_start, key, n, line`` once per window; late postings go to ``late_path``.

    ``partitions`` are those of the posting topic. Each must deliver its messages in offset order.
    """
    allowed_us = allowed_seconds * _MICROS

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        run = jobs.run_name(spark, checkpoint)
        before, after = (f"{state_path}/run={run}/turn={(batch_id + i) % 2}" for i in (1, 0))
        # Only positions are kept in memory: unpacked, the messages of one input split are far larger than the split.
        nothing = batch.select(*_POSITION).limit(0)
        known = spark.read.parquet(f"{before}/newest") if batch_id else nothing
        positions = known.unionByName(batch.select(*_POSITION)).persist()
        # This goes first: it reads all positions once, before several steps share them.
        newest = positions.groupBy("topic", "kafka_partition").agg(
            F.max_by("kafka_offset", "ts").alias("kafka_offset"), F.max("ts").alias("ts"))
        newest.write.mode("overwrite").parquet(f"{after}/newest")

        judged = judged_postings(batch, positions, allowed_us).withColumn(
            "late", F.col("lateness_us").isNotNull() | _has_closed(_closed_until(known, partitions, allowed_us)))
        # Postings in time are only counted, so their other fields are not kept.
        judged = judged.withColumns({
            c: F.when(F.col("late"), F.col(c)) for c in judged.columns if c not in ("window_start", key, "late")}).persist()
        late = judged.where("late").drop("late")
        if batch_id == 0 or not late.isEmpty():
            late.write.mode("overwrite").parquet(jobs.batch_dir(late_path, run, batch_id))

        closed = _has_closed(_closed_until(spark.read.parquet(f"{after}/newest"), partitions, allowed_us))
        counts = judged.where("NOT late").groupBy("window_start", key).agg(F.count("*").alias("n"))
        if batch_id:
            counts = counts.unionByName(spark.read.parquet(f"{before}/windows")).groupBy("window_start", key).agg(
                F.sum("n").alias("n"))
        counts.persist()
        counts.where(~closed).write.mode("overwrite").parquet(f"{after}/windows")
        final = counts.where(closed).withColumn("line", result_line(F.col(key), F.col("n")))
        if batch_id == 0 or not final.isEmpty():
            final.write.mode("overwrite").parquet(jobs.batch_dir(results_path, run, batch_id))
            if target is not None:
                target.publish(final.select(F.col("line").alias("value")), batch_id, run)
        for held in (counts, judged, positions):
            held.unpersist()

    return jobs.start_job(messages.where(F.col("topic") == POSTING_TOPIC), checkpoint, available_now, handle)


def windows_with_late(spark: SparkSession, key: str, results_path: str, late_path: str) -> DataFrame:
    """``window_start, key, n, late``: what the latest run sent, and what came too late for it.

    A window that only late postings fall into has an ``n`` of 0.
    """
    none = F.lit(0).cast("long")
    sent = jobs.read_batches(spark, results_path).select("window_start", key, "n", none.alias("late"))
    late = jobs.read_batches(spark, late_path).select("window_start", key, none.alias("n"), F.lit(1).cast("long").alias("late"))
    return sent.unionByName(late).groupBy("window_start", key).agg(F.sum("n").alias("n"), F.sum("late").alias("late"))
