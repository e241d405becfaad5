"""End to end: new files in a folder, one analysis on the topic, result lines
archived as text. Each stage is its own streaming query with its own
checkpoint, joined by landed-folder topics, as the deployed jobs are joined
by Kafka topics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postingflow.functions.lines import decode_utf8
from postingflow.functions.text import result_line
from postingflow.operators import counts, keywords, salary
from postingflow.operators.crawls import with_url_key
from postingflow.operators.postings import normalize_salary, parse_postings, split_postings
from postingflow.sources.topic import TopicTarget, landed_messages
from postingflow.streaming import jobs
from postingflow.streaming.files import publish_new_files

POSTING_TOPIC = "test"
RESULT_TOPIC = "output"


def files_to_report(
    spark: SparkSession,
    folder: str,
    analysis: Callable[[DataFrame], DataFrame],
    root: str,
    since=None,
    after_publish: Callable[[str], None] | None = None,
    lateness: str = jobs.DEFAULT_LATENESS,
) -> DataFrame:
    """Runs watcher -> windowed analysis -> archive writer once over what
    is available and returns the archived result lines.

    ``analysis`` is any windowed aggregate of ``streaming.jobs``: salary means,
    keyword counts, or counts per degree or district. ``after_publish`` is
    called with the posting topic's folder once the watcher has published,
    before the analysis reads it.
    """
    posting_topic = TopicTarget(POSTING_TOPIC, folder=f"{root}/topic-{POSTING_TOPIC}")
    result_topic = TopicTarget(RESULT_TOPIC, folder=f"{root}/topic-{RESULT_TOPIC}")
    jobs.finish(publish_new_files(spark, folder, posting_topic, f"{root}/checkpoint-watch", since=since))
    if after_publish is not None:
        after_publish(posting_topic.folder)
    messages = landed_messages(spark, posting_topic.folder)
    jobs.finish(
        jobs.windowed_result_job(
            messages, analysis, f"{root}/windows", f"{root}/checkpoint-windows", target=result_topic, lateness=lateness
        )
    )
    starts = spark.createDataFrame([], "kafka_partition int, start_offset long")
    jobs.finish(
        jobs.archive_job(
            landed_messages(spark, result_topic.folder), starts, f"{root}/archive", f"{root}/ledger", f"{root}/checkpoint-archive"
        )
    )
    return spark.read.option("lineSep", "\n").text(f"{root}/archive").select("value")


def folder_to_all_reports(spark: SparkSession, folder: str, effective: DataFrame, root: str, since=None) -> DataFrame:
    """New files to four archived text reports: salary, keywords, degrees and districts.

    The lines go to the posting topic, from which they are parsed once. Each report's
    result lines are sent to a topic of their own and archived in ``<root>/archive/<report>``. Lines and salaries
    that cannot be read are kept, with the reason, in ``<root>/quarantine``.

    Returns ``report, item, n, avg_min, avg_max, line``; each report covers all published lines.
    """
    topic = TopicTarget(POSTING_TOPIC, folder=f"{root}/topic-{POSTING_TOPIC}")
    jobs.finish(publish_new_files(spark, folder, topic, f"{root}/checkpoint-watch", since=since))
    parsed = parse_postings(topic.read(spark))
    parsed.rows.write.parquet(f"{root}/postings")
    postings = spark.read.parquet(f"{root}/postings")
    salaried = normalize_salary(postings)
    parsed.quarantine.unionByName(salaried.quarantine).write.parquet(f"{root}/quarantine")

    tokens = keywords.explode_tokens(keywords.with_tokens(postings, effective), [])
    counted = {"degree": counts.count_by(postings, "degree"), "area": counts.count_by(postings, "area"),
               "keyword": keywords.keyword_count(tokens)}
    means = salary.average_salary(salaried.rows)
    none = F.lit(None).cast("double")
    reports = means.select(F.lit("salary").alias("report"), F.col("area").alias("item"), F.lit(None).cast("long").alias("n"),
                           "avg_min", "avg_max", result_line(F.col("area"), F.col("avg_min"), F.col("avg_max")).alias("line"))
    for name, report in counted.items():
        item = F.col(report.columns[0])
        reports = reports.union(report.select(F.lit(name), item, "n", none, none, result_line(item, F.col("n"))))
    reports.write.parquet(f"{root}/reports")
    written = spark.read.parquet(f"{root}/reports")
    for name in ("salary", *counted):
        target = TopicTarget(f"{RESULT_TOPIC}-{name}", folder=f"{root}/topic-{RESULT_TOPIC}-{name}")
        sent = target.publish(written.where(F.col("report") == name).select(F.col("line").alias("value")), 0)
        sent.select(decode_utf8(F.col("value"))).write.text(f"{root}/archive/{name}")
    return written


def backfill_missed_files(lines: DataFrame, messages: DataFrame, target: TopicTarget, run: str) -> DataFrame:
    """Publishes the lines of files (``file_name, line_no, value``) whose posting never reached the topic.

    ``messages`` is what the topic holds. A line counts as missed if it is a posting with a valid url that no message
    has; it is published with its text unchanged, behind whatever other writers put
    there. Run again with the new messages, or under the same ``run`` name, it publishes nothing twice.

    Returns ``file_name, line_no, value, kafka_partition, kafka_offset``.
    """
    keyed = with_url_key(split_postings(lines.withColumn("line", F.col("value")), id_cols=["file_name", "line_no"]).rows)
    present = with_url_key(parse_postings(messages).rows).select("url_key").distinct()
    missed = keyed.join(present, "url_key", "left_anti").select("value", "file_name", "line_no").checkpoint()
    return target.publish(missed, 0, run).select(
        "file_name", "line_no", F.col("value").cast("string").alias("value"), "kafka_partition", "kafka_offset")
