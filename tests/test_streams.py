"""Streaming jobs: boundaries, restarts and independence from batch cuts.
All messages are made up for the test."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from postingflow.operators import crawls, feed
from postingflow.operators.postings import normalize_salary, parse_postings
from postingflow.sources.topic import landed_messages
from postingflow.sources.versioned import BucketedTable
from postingflow.streaming import jobs
from tests.helpers import BASE_TS, line, messages

FAR = (dt.datetime(2100, 1, 1) - BASE_TS).total_seconds()


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def append(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def run(query):
    query.awaitTermination(600)
    assert query.exception() is None


def test_window_boundaries(spark):
    root = scratch()
    secs = [0, 4.999, 5, 16, FAR]
    values = [line(degree="本科")] * 4 + [line(degree="marker")]
    append(messages(spark, values, seconds=secs), f"{root}/topic")
    run(jobs.windowed_result_job(landed_messages(spark, f"{root}/topic"), jobs.count_window_aggregate("degree"),
                                 f"{root}/out", f"{root}/ck", lateness="0 seconds"))
    got = {(r["window_start"], r["n"]) for r in jobs.read_batches(spark, f"{root}/out").collect()}

    def t(s):
        return BASE_TS + dt.timedelta(seconds=s)

    assert got == {(t(0), 2), (t(5), 1), (t(15), 1)}


def test_running_count_survives_restart(spark):
    root = scratch()
    topic = f"{root}/topic"
    append(messages(spark, [line(degree="a"), line(degree="a"), line(degree="b")]), topic)
    run(jobs.running_count_job(landed_messages(spark, topic), "degree", f"{root}/out", f"{root}/ck"))
    more = messages(spark, [line(degree="a")]).withColumn("msg_id", F.lit(4)).withColumn("kafka_offset", F.lit(3))
    append(more, topic)
    run(jobs.running_count_job(landed_messages(spark, topic), "degree", f"{root}/out", f"{root}/ck"))
    got = sorted((r["degree"], r["n"], r["line"]) for r in jobs.read_batches(spark, f"{root}/out").collect())
    assert got == [("a", 1, "(a,1)"), ("a", 2, "(a,2)"), ("a", 3, "(a,3)"), ("b", 1, "(b,1)")]


def chunked_topic(spark, data_dir, root, pieces=5, in_arrival_order=True):
    """The stored topic split into ``pieces`` files, read one file per
    micro-batch: by arrival time (each partition delivers in offset order;
    a message arrives when its partition's newest create time so far is
    reached), or by msg_id modulo ``pieces`` (an arbitrary order)."""
    from pyspark.sql import Window

    src = spark.read.parquet(f"{data_dir}/feed_messages.parquet")
    w = Window.partitionBy("topic", "kafka_partition").orderBy("kafka_offset").rowsBetween(Window.unboundedPreceding, 0)
    arrival = F.unix_micros(F.max("ts").over(w))
    lo, hi = src.agg(F.min(F.unix_micros("ts")), F.max(F.unix_micros("ts"))).first()
    tagged = src.withColumn("_piece", F.least(F.floor((arrival - lo) * pieces / (hi - lo + 1)), F.lit(pieces - 1)))
    for i in range(pieces):
        piece = (F.col("_piece") == i) if in_arrival_order else (F.pmod("msg_id", F.lit(pieces)) == i)
        append(tagged.filter(piece).drop("_piece"), f"{root}/topic")
    return landed_messages(spark, f"{root}/topic", max_files_per_trigger=1)


def test_stream_dedup_equals_batch_across_batches(spark, sf001):
    root = scratch()
    stream = chunked_topic(spark, sf001, root)
    run(jobs.dedup_job(stream, f"{root}/kept", f"{root}/state", f"{root}/ck"))
    got = {tuple(r) for r in jobs.read_batches(spark, f"{root}/kept").select("msg_id", "kafka_offset").collect()}
    want = {tuple(r) for r in feed.first_deliveries(spark.read.parquet(f"{sf001}/feed_messages.parquet")).select("msg_id", "kafka_offset").collect()}
    assert got == want


def test_stream_upsert_equals_batch_across_batches(spark, sf001):
    root = scratch()
    current = spark.read.parquet(f"{sf001}/posting_current.parquet")
    run(jobs.upsert_job(chunked_topic(spark, sf001, root, in_arrival_order=False), current, f"{root}/table", f"{root}/ck",
                        buckets=8))
    got = BucketedTable(spark, f"{root}/table", "url", 8).read().select(*crawls.CURRENT_COLUMNS)
    rows = normalize_salary(parse_postings(spark.read.parquet(f"{sf001}/feed_messages.parquet")).rows).rows
    want = crawls.merge_current(current, crawls.latest_crawls(rows))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_upsert_is_idempotent(spark, sf001):
    current = spark.read.parquet(f"{sf001}/posting_current.parquet")
    rows = normalize_salary(parse_postings(spark.read.parquet(f"{sf001}/feed_messages.parquet")).rows).rows
    latest = crawls.latest_crawls(rows)
    once = crawls.merge_current(current, latest).cache()
    twice = crawls.merge_current(once, latest)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_archive_restart_neither_skips_nor_repeats(spark):
    root = scratch()
    topic = f"{root}/topic"
    starts = spark.createDataFrame([(0, 1)], "kafka_partition int, start_offset long")
    append(messages(spark, ["a", "b", None]), topic)
    run(jobs.archive_job(landed_messages(spark, topic), starts, f"{root}/archive", f"{root}/ledger", f"{root}/ck"))
    append(messages(spark, ["c"]).withColumn("kafka_offset", F.lit(3)).withColumn("msg_id", F.lit(4)), topic)
    run(jobs.archive_job(landed_messages(spark, topic), starts, f"{root}/archive", f"{root}/ledger", f"{root}/ck"))
    lines = sorted(r["value"] for r in spark.read.text(f"{root}/archive").collect())
    assert lines == ["b", "c"]


def test_watcher_publishes_each_file_once(spark):
    import os

    from postingflow.sources.topic import TopicTarget
    from postingflow.streaming.files import publish_new_files

    root = scratch()
    folder = f"{root}/incoming"
    os.makedirs(folder)
    with open(f"{folder}/one.csv", "w", encoding="utf-8") as f:
        f.write("a\n\nb\n")
    target = TopicTarget("test", folder=f"{root}/topic")
    run(publish_new_files(spark, folder, target, f"{root}/ck", published_path=f"{root}/published"))
    with open(f"{folder}/two.csv", "w", encoding="utf-8") as f:
        f.write("c")
    run(publish_new_files(spark, folder, target, f"{root}/ck", published_path=f"{root}/published"))
    got = sorted((r["file_name"], r["line_no"], r["value"]) for r in jobs.read_batches(spark, f"{root}/published").collect())
    assert got == [("one.csv", 1, "a"), ("one.csv", 2, ""), ("one.csv", 3, "b"), ("two.csv", 1, "c")]
    values = sorted(r["value"].decode() for r in target.read(spark).collect())
    assert values == ["", "a", "b", "c"]


def test_window_counts_sum_to_whole_counts(spark, sf001):
    from postingflow.plans import batch

    whole = {r["area"]: r["n"] for r in batch.count_by_area(spark, sf001).collect()}
    summed = {}
    for r in batch.window_count_by_area(spark, sf001).collect():
        summed[r["area"]] = summed.get(r["area"], 0) + r["n"]
    assert summed == whole


def test_stream_windows_equal_batch_however_cut(spark, sf001):
    from postingflow.operators.counts import count_by_window

    root = scratch()
    stream = chunked_topic(spark, sf001, root, pieces=4)
    # an end marker: a posting line far in the future closes every real window
    append(messages(spark, [line(degree="marker")], seconds=[FAR]), f"{root}/topic")
    run(jobs.windowed_result_job(stream, jobs.count_window_aggregate("degree"), f"{root}/out", f"{root}/ck"))
    got = {tuple(r) for r in jobs.read_batches(spark, f"{root}/out").select("window_start", "degree", "n").collect()}
    rows = parse_postings(spark.read.parquet(f"{sf001}/feed_messages.parquet")).rows
    want = {tuple(r) for r in count_by_window(rows, "degree").collect()}
    assert got == want


def test_round_trip_folder_topic_archive(spark):
    import os

    from postingflow.sources.topic import TopicTarget
    from postingflow.streaming.files import publish_new_files

    root = scratch()
    folder = f"{root}/incoming"
    os.makedirs(folder)
    # made-up postings with Chinese text, an empty line and CRLF endings
    texts = {
        "a.csv": "Python开发工程师,北京示例科技有限公司,本科\n\n高级Python后端,示例公司,硕士\n",
        "b.csv": "数据分析实习生,示例数据,大专\r\n爬虫工程师（北京）,示例网络,学历不限",
    }
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    topic = TopicTarget("test", folder=f"{root}/topic")
    run(publish_new_files(spark, folder, topic, f"{root}/ck-watch"))
    starts = spark.createDataFrame([], "kafka_partition int, start_offset long")
    run(jobs.archive_job(landed_messages(spark, topic.folder), starts, f"{root}/archive", f"{root}/ledger", f"{root}/ck-archive"))
    archived = sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(f"{root}/archive").collect())
    want = sorted(line for text in texts.values() for line in text.replace("\r\n", "\n").rstrip("\n").split("\n"))
    assert archived == want


def test_event_time_counts_drop_messages_behind_the_watermark(spark):
    root = scratch()
    topic = f"{root}/topic"
    # batch 1: two postings at 0 s and one at 1 hour (moves the watermark to 50 min)
    append(messages(spark, [line(area="海淀"), line(area="海淀"), line(area="朝阳")], seconds=[0, 1, 3600]), topic)
    stream = landed_messages(spark, topic, max_files_per_trigger=1)
    run(jobs.event_time_window_counts(stream, f"{root}/out", f"{root}/ck"))
    # batch 2: a posting dated 2 s (late by an hour) and the end marker
    late = messages(spark, [line(area="海淀"), line(area="marker")], seconds=[2, FAR])
    append(late.withColumn("msg_id", F.col("msg_id") + 10).withColumn("kafka_offset", F.col("kafka_offset") + 10), topic)
    run(jobs.event_time_window_counts(landed_messages(spark, topic, max_files_per_trigger=1), f"{root}/out", f"{root}/ck"))
    got = sorted((r["window_start"], r["area"], r["n"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [
        (BASE_TS, "海淀", 2),
        (BASE_TS + dt.timedelta(seconds=3600), "朝阳", 1),
    ]


def test_second_archive_run_keeps_the_first_and_goes_on(spark):
    root = scratch()
    topic = f"{root}/topic"
    starts = spark.createDataFrame([], "kafka_partition int, start_offset long")
    append(messages(spark, ["a", "b"]), topic)
    run(jobs.archive_job(landed_messages(spark, topic), starts, f"{root}/archive", f"{root}/ledger", f"{root}/ck1"))
    append(messages(spark, ["c"]).withColumn("kafka_offset", F.lit(2)).withColumn("msg_id", F.lit(3)), topic)
    run(jobs.archive_job(landed_messages(spark, topic), starts, f"{root}/archive", f"{root}/ledger", f"{root}/ck2"))
    assert sorted(r["value"] for r in spark.read.text(f"{root}/archive").collect()) == ["a", "b", "c"]


def test_replay_into_a_used_folder_replaces_its_result(spark):
    root = scratch()
    append(messages(spark, [line(degree="a"), line(degree="a")]), f"{root}/topic")
    for attempt in ("first", "second"):
        run(jobs.running_count_job(landed_messages(spark, f"{root}/topic"), "degree", f"{root}/out", f"{root}/ck-{attempt}"))
        assert sorted(r["n"] for r in jobs.read_batches(spark, f"{root}/out").collect()) == [1, 2]


def test_crash_while_seeding_loses_no_url(spark, sf001):
    root = scratch()
    current = spark.read.parquet(f"{sf001}/posting_current.parquet")
    partial = current.select(*crawls.CURRENT_COLUMNS).withColumns(
        {"_known": F.lit(True), "_lp": F.lit(None).cast("int"), "_lo": F.lit(None).cast("long")})
    table = BucketedTable(spark, f"{root}/table", "url", 8)
    # As if the process had died after the first bucket was in place.
    table.write_buckets(partial.where(table.bucket_col() == 0), 0)
    append(messages(spark, [line()]), f"{root}/topic")
    run(jobs.upsert_job(landed_messages(spark, f"{root}/topic"), current, f"{root}/table", f"{root}/ck", buckets=8))
    kept = table.read().select("url").distinct()
    assert current.select("url").distinct().join(kept, "url", "left_anti").count() == 0


def test_first_batch_writes_the_initial_table_once(spark, sf001):
    """Repeated, as after a failure before its checkpoint was written, it changes nothing."""
    root = scratch()
    current = spark.read.parquet(f"{sf001}/posting_current.parquet")
    append(messages(spark, [line(), line(url="none"), "short", None]), f"{root}/topic")
    table = BucketedTable(spark, f"{root}/table", "url", 8)
    known = current.select(*crawls.CURRENT_COLUMNS)
    for attempt in ("first", "repeated"):
        run(jobs.upsert_job(landed_messages(spark, f"{root}/topic"), current, f"{root}/table", f"{root}/ck-{attempt}", buckets=8))
        assert {version for found in table._versions().values() for version, _ in found} == {1}
        kept = table.read().select(*crawls.CURRENT_COLUMNS)
        assert known.exceptAll(kept).count() == 0
        assert [r.url for r in kept.exceptAll(known).collect()] == ["https://jobs.example.net/p/1.html"]


def test_first_batch_without_postings_keeps_the_initial_table(spark, sf001):
    root = scratch()
    current = spark.read.parquet(f"{sf001}/posting_current.parquet")
    for known in (current.limit(0), current):
        place = f"{root}/{known.count()}"
        for value in ("short", line()):
            append(messages(spark, [value]), f"{place}/topic")
            run(jobs.upsert_job(landed_messages(spark, f"{place}/topic"), known, f"{place}/table", f"{place}/ck", buckets=8))
        assert BucketedTable(spark, f"{place}/table", "url", 8).read().count() == known.count() + 1


def test_old_files_are_published(spark):
    import os
    import time

    from postingflow.sources.topic import TopicTarget
    from postingflow.streaming.files import publish_new_files

    root = scratch()
    os.makedirs(f"{root}/incoming")
    target = TopicTarget("test", folder=f"{root}/topic")
    for name, days in (("new.csv", 0), ("old.csv", 10)):
        with open(f"{root}/incoming/{name}", "w", encoding="utf-8") as f:
            f.write(name)
        os.utime(f"{root}/incoming/{name}", (time.time() - days * 86400,) * 2)
        jobs.finish(publish_new_files(spark, f"{root}/incoming", target, f"{root}/ck"))
    assert sorted(r["value"].decode() for r in target.read(spark).collect()) == ["new.csv", "old.csv"]


def test_rows_later_than_allowed_raise(spark):
    import pytest

    root = scratch()
    append(messages(spark, [line(degree="a")], seconds=[8 * 3600]), f"{root}/topic")
    job = lambda: jobs.windowed_result_job(landed_messages(spark, f"{root}/topic"), jobs.count_window_aggregate("degree"),
                                           f"{root}/out", f"{root}/ck")
    jobs.finish(job())
    late = messages(spark, [line(degree="b")], seconds=[0]).withColumn("msg_id", F.lit(9)).withColumn("kafka_offset", F.lit(9))
    append(late, f"{root}/topic")
    with pytest.raises(jobs.LateRows):
        jobs.finish(job())


def test_published_offsets_are_distinct(spark):
    from postingflow.sources.topic import TopicTarget

    target = TopicTarget("output", folder=f"{scratch()}/topic")
    lines = spark.range(400).repartition(200).select(F.col("id").cast("string").alias("value"))
    for batch_id in (0, 1, 1, 1 << 23):
        target.publish(lines, batch_id)
    rows = target.read(spark)
    assert rows.count() == rows.select("msg_id").distinct().count() == 1200
    assert sorted(r.kafka_offset for r in rows.collect()) == list(range(1200))


def test_jobs_and_a_replay_share_a_topic(spark):
    from postingflow.sources.topic import TopicTarget

    root = scratch()
    for name in "ab":
        append(messages(spark, [line(degree=name)] * 3), f"{root}/topic-{name}")
    job = lambda name, checkpoint: jobs.running_count_job(
        landed_messages(spark, f"{root}/topic-{name}"), "degree", f"{root}/out-{name}", f"{root}/{checkpoint}",
        TopicTarget("output", folder=f"{root}/output"))
    together = [job("a", "one"), job("b", "two")]
    for query in [*together, job("a", "replay")]:
        jobs.finish(query)
    append(messages(spark, [line(degree="a")]).withColumn("kafka_offset", F.lit(3)), f"{root}/topic-a")
    jobs.finish(job("a", "one"))
    rows = TopicTarget("output", folder=f"{root}/output").read(spark).collect()
    assert sorted(r.value.decode() for r in rows) == ["(a,1)", "(a,1)", "(a,2)", "(a,2)", "(a,3)", "(a,3)", "(a,4)", "(b,1)", "(b,2)", "(b,3)"]
    assert len({(r.kafka_partition, r.kafka_offset) for r in rows}) == len({r.msg_id for r in rows}) == 10


def test_writers_never_share_a_partition(spark, monkeypatch):
    from postingflow.sources import topic

    monkeypatch.setattr(topic, "WRITER_PARTITIONS", 9)
    folder = scratch()
    claimed = {run: topic.claim_partition(spark, folder, run) for run in "abcdef"}
    assert len(set(claimed.values())) == 6
    assert {run: topic.claim_partition(spark, folder, run) for run in "fedcba"} == claimed


def test_a_run_without_new_messages_returns_no_rows(spark):
    root = scratch()
    starts = spark.createDataFrame([], "kafka_partition int, start_offset long")
    append(messages(spark, ["a", "b"]), f"{root}/topic")
    for checkpoint, rows in (("ck1", 2), ("ck2", 0)):
        jobs.finish(jobs.archive_job(landed_messages(spark, f"{root}/topic"), starts, f"{root}/archive", f"{root}/ledger", f"{root}/{checkpoint}"))
        assert jobs.read_batches(spark, f"{root}/ledger").count() == rows


def test_whole_messages_are_not_kept_in_memory(spark, monkeypatch):
    """An input split is small on disk, its unpacked messages are not."""
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda self, *args: kept.append(self.columns) or persist(self, *args))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    messages(spark, [line(), line(), "short"]).coalesce(1).write.parquet(f"{root}/topic")  # made up for the test
    jobs.finish(jobs.dedup_job(landed_messages(spark, f"{root}/topic"), f"{root}/kept", f"{root}/state", f"{root}/checkpoint"))
    assert jobs.read_batches(spark, f"{root}/kept").count() == 2
    assert not [columns for columns in kept if "value" in columns]
