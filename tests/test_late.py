"""Final windows and the side table of late postings. All messages are made up for the test."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from postingflow.operators.postings import parse_postings
from postingflow.sources.topic import TopicTarget, landed_messages
from postingflow.streaming import jobs, late
from tests.helpers import BASE_TS, line, messages
from tests.test_streams import append, chunked_topic, scratch

FAR = 10**9


def start(stream, root, partitions):
    jobs.finish(late.final_window_counts(
        stream, partitions, "area", f"{root}/out", f"{root}/late", f"{root}/state", f"{root}/ck",
        TopicTarget("output", folder=f"{root}/output")))


def report(spark, root):
    rows = late.windows_with_late(spark, "area", f"{root}/out", f"{root}/late").collect()
    return {((r.window_start - BASE_TS).total_seconds(), r.area): (r.n, r.late) for r in rows}


def deliver(spark, root, values, seconds, first_offset, partition=0):
    batch = messages(spark, values, seconds=seconds, partition=partition)
    append(batch.withColumn("kafka_offset", F.col("kafka_offset") + first_offset), f"{root}/topic")


def test_exactly_the_allowed_lateness_is_in_time(spark):
    root = scratch()
    values = [line(area="a"), line(area="a"), line(area="a"), line(area="b"), None]
    deliver(spark, root, values, [600, 0, -0.001, 4.999, FAR], 0)
    start(landed_messages(spark, f"{root}/topic"), root, [0])
    assert report(spark, root) == {(600, "a"): (1, 0), (0, "a"): (1, 0), (-5, "a"): (0, 1), (0, "b"): (1, 0)}


def test_a_window_waits_for_every_partition_and_is_sent_once(spark):
    root = scratch()
    run = lambda: start(landed_messages(spark, f"{root}/topic"), root, [0, 1])
    deliver(spark, root, [line(area="a"), line(area="a")], [0, 5000], 0)
    run()
    assert report(spark, root) == {}
    deliver(spark, root, [line(area="a"), None], [1, 5000], 0, partition=1)
    run()
    assert report(spark, root) == {(0, "a"): (2, 0)}
    # A partition that the job does not know brings a posting for the window already sent.
    deliver(spark, root, [line(area="a")], [2], 0, partition=7)
    deliver(spark, root, [line(area="a"), None], [3, FAR], 2)
    deliver(spark, root, [None], [FAR], 2, partition=1)
    run()
    assert report(spark, root) == {(0, "a"): (2, 2), (5000, "a"): (1, 0)}
    sent = TopicTarget("output", folder=f"{root}/output").read(spark).collect()
    assert sorted(r.value.decode() for r in sent) == ["(a,1)", "(a,2)"]


def test_batches_do_not_change_what_is_late(spark, sf001):
    root = scratch()
    stored = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    ends = {r[0]: r[1] for r in stored.where("topic = 'test'").groupBy("kafka_partition").agg(F.max("kafka_offset")).collect()}
    stream = chunked_topic(spark, sf001, root, pieces=4)
    for partition, end in ends.items():
        deliver(spark, root, [None], [FAR], end + 1, partition)
    start(stream, root, list(ends))

    # One message after the other, in offset order.
    postings = {r.msg_id: r.area for r in parse_postings(stored).rows.select("msg_id", "area").collect()}
    newest, want = {}, Counter()
    for r in stored.where("topic = 'test'").orderBy("kafka_partition", "kafka_offset").select("msg_id", "kafka_partition", "ts").collect():
        seconds = (r.ts - BASE_TS).total_seconds()
        top = newest.get(r.kafka_partition, r.ts)
        if r.msg_id in postings:
            want[seconds // 5 * 5, postings[r.msg_id], r.ts < top - dt.timedelta(minutes=10)] += 1
        newest[r.kafka_partition] = max(top, r.ts)
    assert any(is_late for _, _, is_late in want)
    keys = {(at, area) for at, area, _ in want}
    assert report(spark, root) == {k: (want[*k, False], want[*k, True]) for k in keys}


def test_whole_messages_are_not_kept_in_memory(spark, monkeypatch):
    """An input split is small on disk, its unpacked messages are not."""
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *args: kept.append(self.columns) or persist(self, *args))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages(spark, [line(), line(), "short"]).coalesce(1).write.parquet(f"{root}/topic")  # made up for the test
    jobs.finish(late.final_window_counts(
        landed_messages(spark, f"{root}/topic"), [0], "area", f"{root}/results", f"{root}/late", f"{root}/state", f"{root}/checkpoint"))
    assert not [columns for columns in kept if "value" in columns]


def test_late_postings_are_kept_whole(spark):
    root = scratch()
    deliver(spark, root, [line(area="a"), line(area="b", job_name="late"), "short", line(area="c")], [601, 0, 602, 603], 0)
    start(landed_messages(spark, f"{root}/topic"), root, [0])
    kept = jobs.read_batches(spark, f"{root}/late").collect()
    assert [(r.msg_id, r.kafka_offset, r.area, r.job_name, r.url, r.lateness_us) for r in kept] == [
        (2, 1, "b", "late", "https://jobs.example.net/p/1.html", 601_000_000)]


def test_a_batch_is_read_for_its_positions_and_for_its_postings_only(spark, monkeypatch):
    frame, read, texts = type(spark.range(1)), [], []
    persist = frame.persist

    def watched(self, *args):
        leaves = self._jdf.queryExecution().withCachedData().collectLeaves()
        if "late" in self.columns:
            read.extend(name for i in range(leaves.size()) if (name := leaves.apply(i).nodeName()) != "InMemoryRelation")
            texts.extend(self.where("NOT late AND job_name IS NOT NULL").collect())
        return persist(self, *args)

    monkeypatch.setattr(frame, "persist", watched)
    root = scratch()
    deliver(spark, root, [line(), line(), "short"], [0, 1, 2], 0)
    start(landed_messages(spark, f"{root}/topic"), root, [0])
    assert len(read) == 1 and not texts
