"""The clock closes arrival windows on an idle topic (messages made up)."""

import signal
import tempfile
import time

import pytest

from postingflow.plans import streams
from postingflow.sources.topic import TopicTarget, landed_messages
from postingflow.streaming import arrival, jobs
from tests.helpers import line, messages

VALUES = [
    line(degree="本科", area="海淀", salary="1万-2万", job_name="Python", job_type="IT"),
    line(degree="本科", area="海淀", salary="2万-4万", job_name="Python", job_type="IT"),
    line(degree="硕士", area="朝阳", salary="面议", job_name="Java", job_type=" IT"),
]


def keyword_results(topic):
    words = topic.sparkSession.createDataFrame([("开发", 5, "n")], "word string, freq long, tag string")
    return arrival.arrival_keywords(topic, words)


@pytest.mark.parametrize("report, columns, expected", [
    (lambda topic: arrival.arrival_counts(topic, "degree"), ["degree", "n"], [("本科", 2), ("硕士", 1)]),
    (arrival.arrival_salaries, ["area", "avg_min", "avg_max"], [("朝阳", -1.0, -1.0), ("海淀", 15000.0, 30000.0)]),
    (keyword_results, ["token", "n"], [(" ", 1), ("IT", 1), ("Java", 1), ("PythonIT", 2)]),
])
def test_idle_topic_flushes_each_key_once(spark, report, columns, expected):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages(spark, VALUES).coalesce(1).write.parquet(f"{root}/topic")
    target = TopicTarget("output", folder=f"{root}/output")
    q = arrival.arrival_window_job(report(landed_messages(spark, f"{root}/topic")), f"{root}/out", f"{root}/ck", target)
    rows = []
    try:
        deadline = time.time() + 90
        while len(rows) < len(expected) and time.time() < deadline and q.exception() is None:
            time.sleep(2)
            if any(p["batchId"] > 0 for p in q.recentProgress):
                rows = jobs.read_batches(spark, f"{root}/out").collect()
        time.sleep(4)
        rows = jobs.read_batches(spark, f"{root}/out").collect()
    finally:
        q.stop()
    assert sorted(tuple(r[c] for c in columns) for r in rows) == expected
    assert len({r["window_start"] for r in rows}) == 1
    sent = [bytes(r["value"]).decode() for r in target.read(spark).collect()]
    assert sorted(sent) == sorted(r["line"] for r in rows)


@pytest.mark.parametrize("report, key, expected", [
    (streams.arrival_window_count_by_degree, "degree", [("本科", 2), ("硕士", 1)]),
    (streams.salary_window_job_by_arrival, "area", [("朝阳", 1), ("海淀", 2)]),
])
def test_report_ends_though_batches_never_pause(spark, monkeypatch, report, key, expected):
    def too_late(*_):
        raise TimeoutError("the report goes on after its last window")

    monkeypatch.setattr(jobs, "TRIGGER_INTERVAL", "0 seconds")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages(spark, VALUES).coalesce(1).write.parquet(f"{root}/feed_messages.parquet")
    before = signal.signal(signal.SIGALRM, too_late)
    signal.alarm(90)
    try:
        rows = report(spark, root).collect()
    finally:
        signal.alarm(0)
        signal.signal(signal.SIGALRM, before)
    assert sorted((r[key], r["n"]) for r in rows) == expected


def test_idle_batches_commit_no_more_state_parts_than_tasks_run_at_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages(spark, VALUES).coalesce(1).write.parquet(f"{root}/topic")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    many = str(3 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", many)
    try:
        results = arrival.arrival_counts(landed_messages(spark, f"{root}/topic"), "degree")
        q = arrival.arrival_window_job(results, f"{root}/out", f"{root}/ck")
        try:
            deadline = time.time() + 90
            while not q.recentProgress and time.time() < deadline and q.exception() is None:
                time.sleep(0.5)
            parts = q.recentProgress[0]["stateOperators"][0]["numShufflePartitions"]
        finally:
            q.stop()
        assert parts <= spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
