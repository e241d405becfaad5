"""Streaming reports replayed over a stored topic.

Each function starts the job on the stored ``feed_messages`` table read as a
stream (from the earliest message, like a fresh subscription), lets it
process everything available, and returns what reached its sink. Sinks,
state and checkpoints live in a fresh folder below the shared folder unless
``root`` is given; passing the same ``root`` again resumes from the
checkpoint instead of starting over.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingflow.operators import feed
from postingflow.operators.crawls import CURRENT_COLUMNS
from postingflow.operators.lexicon import effective_lexicon
from postingflow.session import fresh_dir
from postingflow.sources.tables import CONSUMER_COMMITS, FEED_MESSAGES, LEXICON, POSTING_CURRENT, read_table
from postingflow.sources.topic import TopicTarget, landed_messages
from postingflow.sources.versioned import BucketedTable
from postingflow.streaming import arrival, jobs

POSTING_TOPIC = "test"
RESULT_TOPIC = "output"


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table read as a file stream. The file source needs a folder
    or a glob; the one-character class makes a glob matching just the file."""
    return landed_messages(spark, f"{data_dir.rstrip('/')}/{name}.parque[t]")


def land_parsed_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "landing")
    q = jobs.land_parsed_postings(
        table_stream(spark, data_dir, FEED_MESSAGES), f"{root}/postings", f"{root}/quarantine", f"{root}/checkpoint"
    )
    jobs.finish(q)
    return jobs.read_batches(spark, f"{root}/postings")


def _running_counts(spark: SparkSession, data_dir: str, key: str, root: str | None) -> DataFrame:
    root = root or fresh_dir(spark, f"running-{key}")
    target = TopicTarget(RESULT_TOPIC, folder=f"{root}/topic-{RESULT_TOPIC}")
    q = jobs.running_count_job(
        table_stream(spark, data_dir, FEED_MESSAGES), key, f"{root}/results", f"{root}/checkpoint", target
    )
    jobs.finish(q)
    return jobs.read_batches(spark, f"{root}/results").select(key, "n", "line")


def degree_running_count_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count per degree, one result line per posting, sent to topic output."""
    return _running_counts(spark, data_dir, "degree", root)


def area_running_count_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count per district (keyed by area, as the report is documented)."""
    return _running_counts(spark, data_dir, "area", root)


def result_archive_job(spark: SparkSession, data_dir: str, topic: str = POSTING_TOPIC, group: str = "archive-writer",
                       root: str | None = None) -> DataFrame:
    """Archives every message of ``topic`` from ``group``'s committed offsets."""
    root = root or fresh_dir(spark, "archive")
    starts = feed.start_offsets(read_table(spark, data_dir, CONSUMER_COMMITS), group, topic)
    messages = table_stream(spark, data_dir, FEED_MESSAGES).filter(F.col("topic") == topic)
    q = jobs.archive_job(messages, starts, f"{root}/archive", f"{root}/ledger", f"{root}/checkpoint")
    jobs.finish(q)
    return jobs.read_batches(spark, f"{root}/ledger").select("kafka_partition", "kafka_offset", "line")


def stream_upsert_current_postings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "current-postings")
    q = jobs.upsert_job(
        table_stream(spark, data_dir, FEED_MESSAGES),
        read_table(spark, data_dir, POSTING_CURRENT),
        f"{root}/table",
        f"{root}/checkpoint",
    )
    jobs.finish(q)
    table = BucketedTable(spark, f"{root}/table", "url")
    current = table.read() if table.exists() else read_table(spark, data_dir, POSTING_CURRENT)
    return current.select(*CURRENT_COLUMNS)


def stream_dedup_lines(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or fresh_dir(spark, "dedup")
    q = jobs.dedup_job(table_stream(spark, data_dir, FEED_MESSAGES), f"{root}/kept", f"{root}/state", f"{root}/checkpoint")
    jobs.finish(q)
    return jobs.read_batches(spark, f"{root}/kept").select("msg_id", "topic", "kafka_partition", "kafka_offset")


def stream_event_time_window_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live view: windows close 10 minutes of create time after their end, and
    messages later than that are dropped; windows still open when the run
    ends are not in the result yet."""
    root = root or fresh_dir(spark, "event-time-counts")
    q = jobs.event_time_window_counts(table_stream(spark, data_dir, FEED_MESSAGES), f"{root}/counts", f"{root}/checkpoint")
    jobs.finish(q, drops_late_rows=True)
    return spark.read.parquet(f"{root}/counts")


def source_topic_lines(spark: SparkSession, data_dir: str, topic: str = POSTING_TOPIC, root: str | None = None) -> DataFrame:
    """The topic read as a stream from the earliest offset, values decoded to
    text lines (tombstones skipped), landed in a Parquet table."""
    from postingflow.operators.postings import topic_lines

    root = root or fresh_dir(spark, "topic-lines")
    lines = topic_lines(table_stream(spark, data_dir, FEED_MESSAGES), topic)
    q = (
        lines.writeStream.format("parquet")
        .option("path", f"{root}/lines")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    jobs.finish(q)
    return spark.read.parquet(f"{root}/lines").select("msg_id", "kafka_partition", "kafka_offset", "line")


def sink_text_archive(spark: SparkSession, data_dir: str, topic: str = POSTING_TOPIC, group: str = "archive-writer",
                      root: str | None = None) -> DataFrame:
    """What the archive writer leaves on disk: the text archive's lines."""
    root = root or fresh_dir(spark, "text-archive")
    result_archive_job(spark, data_dir, topic, group, root=root)
    return spark.read.option("lineSep", "\n").text(f"{root}/archive").select("value")


def _arrival_report(spark: SparkSession, results: DataFrame, root: str | None) -> DataFrame:
    """Runs a live arrival-time report, its lines sent to topic output, until
    everything has arrived and the clock has closed and written every window."""
    root = root or fresh_dir(spark, "arrival-windows")
    target = TopicTarget(RESULT_TOPIC, folder=f"{root}/topic-{RESULT_TOPIC}")
    q = arrival.arrival_window_job(results, f"{root}/results", f"{root}/checkpoint", target)
    # The query itself never ends. A finished batch that took no input and left no
    # window in the state has written the last one.
    try:
        seen = False
        while (failure := q.exception()) is None:
            time.sleep(0.5)
            reports = q.recentProgress
            seen = seen or any(r["numInputRows"] for r in reports)
            if seen and not reports[-1]["numInputRows"] and not any(op["numRowsTotal"] for op in reports[-1]["stateOperators"]):
                break
    finally:
        # Batches may follow each other without a pause. Stopping can interrupt one, but it has nothing to write.
        q.stop()
    if failure is not None:
        raise failure
    return jobs.read_batches(spark, f"{root}/results").select(*results.columns)


def arrival_window_count_by_degree(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live postings per degree in 5-second windows of arrival time, each
    window emitted once by the clock."""
    messages = table_stream(spark, data_dir, FEED_MESSAGES)
    return _arrival_report(spark, arrival.arrival_counts(messages, "degree"), root).drop("line")


def salary_window_job_by_arrival(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live mean salary bounds per district in 5-second windows of arrival time; unusable lines are quarantined."""
    root = root or fresh_dir(spark, "arrival-salaries")
    messages = table_stream(spark, data_dir, FEED_MESSAGES)
    quarantine = jobs.quarantine_job(messages, f"{root}/quarantine", f"{root}/checkpoint-quarantine")
    report = _arrival_report(spark, arrival.arrival_salaries(messages), root)
    jobs.finish(quarantine)
    return report


def keyword_window_job_by_arrival(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Live keyword counts in 5-second windows of arrival time."""
    effective = effective_lexicon(read_table(spark, data_dir, LEXICON))
    return _arrival_report(
        spark, arrival.arrival_keywords(table_stream(spark, data_dir, FEED_MESSAGES), effective), root)
