"""Streaming jobs: landing, windowed reports, running counts, archive, merges.

Every job takes a streaming DataFrame of messages (Kafka or landed folder,
see ``postingflow.sources.topic``) and a checkpoint folder, and returns the
started ``StreamingQuery``. ``available_now=True`` processes what is there
and stops (a replay or a scheduled run); otherwise the job runs on a
processing-time trigger.

Exactly-once output: sinks written from ``foreachBatch`` overwrite a folder
named after the run (one checkpoint from its first start on) and the batch id,
so runs with another checkpoint leave earlier output alone. State kept in tables is versioned by batch
id. A batch replayed after a failure rewrites the same result instead of
adding a second copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postingflow.functions.lines import POSTING_FIELDS, decode_utf8
from postingflow.functions.text import result_line
from postingflow.operators import counts, crawls, feed, keywords, salary
from postingflow.operators.postings import normalize_salary, parse_postings
from postingflow.session import ship_package
from postingflow.sources.topic import TopicTarget, folder_names
from postingflow.sources.versioned import BucketedTable, VersionedTable

# How late a message may arrive, by create time, and still count in its
# window or find its earlier copy.
DEFAULT_LATENESS = "6 hours"
TRIGGER_INTERVAL = "1 second"
# How often a waiting caller reads a run's progress reports.
REPORT_SECONDS = 2
# Running numbers that one row of a batch stands for until they are written out.
NUMBERS_PER_ROW = 100_000

LANDED_POSTING_COLUMNS = ["msg_id", "kafka_partition", "kafka_offset", "ts", *POSTING_FIELDS]


def watermarked(messages: DataFrame, delay: str) -> DataFrame:
    """``messages`` with an event-time watermark on ``ts``.

    Only messages that survive the posting filters advance event time:
    Catalyst pushes those row filters below the watermark node, down into
    the scan. A heartbeat that must close windows on an idle topic has to
    be a well-formed posting line.
    """
    return messages.withWatermark("ts", delay)


def run_name(spark: SparkSession, checkpoint: str) -> str:
    """The run that a checkpoint belongs to: when it began, and its query id.

    Both come from the file that Spark writes once per checkpoint, so restarts
    keep the name and names sort by age.
    """
    row = spark.read.text(f"{checkpoint}/metadata").select(
        F.get_json_object("value", "$.id").alias("id"), F.unix_micros("_metadata.file_modification_time").alias("at")).first()
    return f"{row['at']:020d}-{row['id'][:8]}"


def batch_dir(root: str, run: str, batch_id: int) -> str:
    return f"{root}/run={run}/batch={batch_id:010d}"


class LateRows(RuntimeError):
    """A finite run dropped rows that came after their window had closed."""


def finish(query: StreamingQuery, drops_late_rows: bool = False) -> None:
    """Waits until a run over the available input has ended, however long it takes.

    Raises what ended the query early, and ``LateRows`` where rows behind the
    watermark were dropped by a job that promises complete windows.
    """
    late, counted = 0, -1
    ended = False
    while not ended:
        # Spark keeps the latest reports only, so they are added up as the run goes on.
        ended = query.awaitTermination(REPORT_SECONDS)
        for report in query.recentProgress:
            if report["batchId"] > counted:
                counted = report["batchId"]
                late += sum(op["numRowsDroppedByWatermark"] for op in report["stateOperators"])
    if late and not drops_late_rows:
        raise LateRows(f"{late} rows came later than the job allows; run it with a longer lateness")


def start_job(df: DataFrame, checkpoint: str, available_now: bool, handler=None, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    if handler is not None:
        w = w.foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """What the latest run of a ``foreachBatch`` sink wrote under ``root``, as one table.

    A run that had nothing to write gives no rows, not those of the run before it.
    """
    latest = max(name for name in folder_names(spark, root) if name.startswith("run="))
    return spark.read.parquet(f"{root}/{latest}").drop("batch")


# --- landing -------------------------------------------------------------------


def land_parsed_postings(messages: DataFrame, postings_path: str, quarantine_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Parses the posting topic once into a shared postings table (with
    partition, offset and ts of each message) and a quarantine of short
    lines, so that every analysis can read parsed postings."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parsed = parse_postings(batch)
        parsed.rows.select(*LANDED_POSTING_COLUMNS).write.mode("overwrite").parquet(batch_dir(postings_path, run_name(batch.sparkSession, checkpoint), batch_id))
        parsed.quarantine.write.mode("overwrite").parquet(batch_dir(quarantine_path, run_name(batch.sparkSession, checkpoint), batch_id))
        batch.unpersist()

    return start_job(messages, checkpoint, available_now, handle)


def quarantine_job(messages: DataFrame, quarantine_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Appends short lines and unreadable salaries of the topic, with reasons."""
    parsed = parse_postings(messages)
    bad = parsed.quarantine.unionByName(normalize_salary(parsed.rows).quarantine)
    w = bad.writeStream.format("parquet").option("path", quarantine_path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


# --- windowed reports ------------------------------------------------------------


def windowed_result_job(
    messages: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    results_path: str,
    checkpoint: str,
    target: TopicTarget | None = None,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Runs a tumbling-window aggregation in append mode.

    The watermark sits on the message stream itself, so every message,
    tombstones included, advances event time; a window is emitted once,
    final, when the watermark passes its end plus ``lateness``. ``finish``
    may post-process the closed windows of a batch (a per-window top-k, for
    instance). Each emitted row's ``line`` is published to ``target``.
    """
    return result_job(aggregate(watermarked(messages, lateness)), results_path, checkpoint, target, available_now, finish)


def result_job(results: DataFrame, results_path: str, checkpoint: str, target: TopicTarget | None = None,
               available_now: bool = True, finish: Callable[[DataFrame], DataFrame] | None = None,
               output_mode: str = "append") -> StreamingQuery:
    """Writes result rows to a table and their ``line`` to ``target``, batch by batch.

    A batch without results leaves no folder, except the first: it makes the
    table readable. Otherwise an idle live job would add a folder every second.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.persist()
        if batch_id == 0 or not out.isEmpty():
            out.write.mode("overwrite").parquet(batch_dir(results_path, run_name(batch.sparkSession, checkpoint), batch_id))
            if target is not None and "line" in out.columns:
                target.publish(out.select(F.col("line").alias("value")), batch_id, run_name(batch.sparkSession, checkpoint))
        out.unpersist()

    return start_job(results, checkpoint, available_now, handle, output_mode)


def salary_window_aggregate(messages: DataFrame) -> DataFrame:
    return salary.average_salary_by_window(normalize_salary(parse_postings(messages).rows).rows)


def count_window_aggregate(key: str) -> Callable[[DataFrame], DataFrame]:
    def aggregate(messages: DataFrame) -> DataFrame:
        c = counts.count_by_window(parse_postings(messages).rows, key)
        return c.withColumn("line", result_line(F.col(key), F.col("n")))

    return aggregate


def keyword_window_aggregate(effective: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Token occurrences per window; the dictionary is broadcast once at start."""

    def aggregate(messages: DataFrame) -> DataFrame:
        tokenized = keywords.with_tokens(parse_postings(messages).rows, effective)
        return keywords.window_keyword_count(keywords.explode_tokens(tokenized, ["ts"]))

    return aggregate


def word_window_aggregate(effective: DataFrame) -> Callable[[DataFrame], DataFrame]:
    def aggregate(messages: DataFrame) -> DataFrame:
        tokenized = keywords.with_tokens(parse_postings(messages).rows, effective)
        return keywords.window_keyword_count(keywords.word_tokens(keywords.explode_tokens(tokenized, ["ts"]))).drop("line")

    return aggregate


def top_words_of_closed_windows(k: int = 10) -> Callable[[DataFrame], DataFrame]:
    """Each closed window arrives whole in one batch, so ranking a batch ranks
    its windows completely."""

    def finish(batch: DataFrame) -> DataFrame:
        return keywords.top_per_group(batch, ["window_start"], k).select("window_start", "rank", "token", "n")

    return finish


def event_time_window_counts(messages: DataFrame, path: str, checkpoint: str, key: str = "area",
                             watermark: str = "10 minutes", available_now: bool = True) -> StreamingQuery:
    """Live postings per ``key`` per 5-second window of create time into a
    Parquet table (exactly-once file sink). Messages later than the
    watermark are dropped; that is the point of this view: bounded state."""
    rows = parse_postings(watermarked(messages, watermark)).rows
    agg = counts.count_by_window(rows, key)
    w = agg.writeStream.outputMode("append").format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()


# --- stateful jobs kept in versioned tables ----------------------------------------


def _state_before(table: VersionedTable, batch_id: int) -> DataFrame | None:
    """The state as it was before ``batch_id`` (version = batch id + 1)."""
    older = [v for v in table.versions() if v <= batch_id]
    return table.spark.read.parquet(table.path_of(older[-1])) if older else None


def _subtotals(key: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part.groupby(key, dropna=False, as_index=False, sort=False)["n"].sum()

    return add


def _next_numbers(key: str) -> Callable[..., Iterator[pd.DataFrame]]:
    def take(value: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        before = state.get[0] if state.exists else 0
        after = before + sum(int(part["n"].sum()) for part in parts)
        state.update((after,))
        starts = range(before + 1, after + 1, NUMBERS_PER_ROW)
        yield pd.DataFrame({key: [value[0]] * len(starts), "first": starts, "last": [min(s + NUMBERS_PER_ROW - 1, after) for s in starts]})

    return take


def running_count_job(messages: DataFrame, key: str, results_path: str, checkpoint: str,
                      target: TopicTarget | None = None, available_now: bool = True) -> StreamingQuery:
    """One result line per posting: the postings of its ``key`` so far.

    Spark's state store keeps one total per key, for good. Postings are added up in
    every task before they reach it, and what comes back are ranges of numbers, which many
    tasks write out: a key with most of the postings costs its state a few rows per batch.
    """
    ship_package(messages.sparkSession)
    ones = parse_postings(messages).rows.select(key, F.lit(1).cast("long").alias("n"))
    ranges = ones.mapInPandas(_subtotals(key), f"{key} string, n long").groupBy(key).applyInPandasWithState(
        _next_numbers(key), f"{key} string, first long, last long", "total long", "update", GroupStateTimeout.NoTimeout)

    def numbered(batch: DataFrame) -> DataFrame:
        spread = batch.repartition(key, "first")
        return spread.select(key, F.explode(F.sequence("first", "last")).alias("n")).withColumn(
            "line", result_line(F.col(key), F.col("n")))

    return result_job(ranges, results_path, checkpoint, target, available_now, numbered, output_mode="update")


def upsert_job(messages: DataFrame, initial: DataFrame, table_root: str, checkpoint: str,
               available_now: bool = True, buckets: int = 64) -> StreamingQuery:
    """Keeps the current-postings table merged with the topic, batch by batch.

    The table is hash-bucketed by url (``BucketedTable``): a batch reads and
    rewrites only the buckets its urls fall into, so its cost follows the
    batch, not the table. Rows carry the winning crawl's partition and
    offset and whether the url came from the initial table, so that the
    latest crawl wins by (ts, partition, offset) whatever order batches
    arrive in, and a url's first_seen only ever moves earlier. The first
    batch is merged with the initial table itself and writes every bucket;
    repeated after a failure, it starts from the initial table again.
    """
    state_cols = [*crawls.CURRENT_COLUMNS, "_known", "_lp", "_lo"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = BucketedTable(spark, table_root, "url", buckets)
        latest = crawls.latest_crawls(normalize_salary(parse_postings(batch).rows).rows).persist()
        if not (table.seeded() and table.paths(up_to=batch_id)):
            known = initial.select(*crawls.CURRENT_COLUMNS).withColumns(
                {"_known": F.lit(True), "_lp": F.lit(None).cast("int"), "_lo": F.lit(None).cast("long")}
            )
            table.write_buckets(crawls.merge_current_incremental(known, latest), batch_id + 1)
            table.mark_seeded()
        elif touched := {r[0] for r in latest.select(table.bucket_col("url_key").alias("_b")).distinct().collect()}:
            schema = spark.read.parquet(table.paths()[0]).schema
            base = table.read(up_to=batch_id, only=touched, schema=schema).select(*state_cols)
            table.write_buckets(crawls.merge_current_incremental(base, latest), batch_id + 1)
        latest.unpersist()

    return start_job(messages, checkpoint, available_now, handle)


def dedup_job(messages: DataFrame, kept_path: str, state_root: str, checkpoint: str,
              seconds: int = feed.REDELIVERY_SECONDS, lateness_seconds: int = 6 * 3600,
              available_now: bool = True) -> StreamingQuery:
    """Drops producer retries as a stream; the result does not depend on how
    messages are cut into batches as long as no copy is later than
    ``lateness_seconds``.

    State holds the recent messages of each topic partition (create time
    within the lateness horizon plus the retry gap of the partition's newest
    message); each batch is judged against them with the same slice
    algorithm as the batch report. The small per-partition table of newest
    times is broadcast: it has one row per topic partition.
    """
    horizon_us = (lateness_seconds + seconds) * 1_000_000
    cols = ["msg_id", "topic", "kafka_partition", "kafka_offset", "ts", "value"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = VersionedTable(spark, state_root)
        # Not kept in memory: unpacked, the messages of one input split are far larger than the split itself.
        fresh = batch.filter(F.col("value").isNotNull()).select(*cols).withColumn("_new", F.lit(True))
        before = _state_before(state, batch_id)
        history = before.withColumn("_new", F.lit(False)) if before is not None else None
        pool = fresh if history is None else history.unionByName(fresh)
        kept = feed.first_deliveries(pool, seconds, flag="_new")
        kept.write.mode("overwrite").parquet(batch_dir(kept_path, run_name(batch.sparkSession, checkpoint), batch_id))
        # Keep what a later message of the same partition may still match:
        # create times within the horizon of that partition's newest one.
        newest = pool.groupBy("topic", "kafka_partition").agg(F.max(F.unix_micros("ts")).alias("_newest"))
        retained = (
            pool.join(F.broadcast(newest), ["topic", "kafka_partition"])
            .filter(F.unix_micros("ts") >= F.col("_newest") - F.lit(horizon_us))
            .select(*cols)
        )
        state.publish(retained, version=batch_id + 1)

    return start_job(messages, checkpoint, available_now, handle)


# --- archive -------------------------------------------------------------------------


def _archived_before(spark: SparkSession, ledger_path: str, run: str, starts: DataFrame) -> DataFrame:
    """Start offsets moved past what runs other than ``run`` have archived."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger_path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return starts
    done = spark.read.schema("kafka_partition int, kafka_offset bigint, line string, run string, batch string").parquet(
        ledger_path).where(F.col("run") != run).groupBy("kafka_partition").agg((F.max("kafka_offset") + 1).alias("start_offset"))
    return starts.select("kafka_partition", "start_offset").union(done).groupBy("kafka_partition").agg(
        F.max("start_offset").alias("start_offset"))


def archive_job(messages: DataFrame, starts: DataFrame, archive_path: str, ledger_path: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Appends every message value of the topic at or after the start offsets
    to a UTF-8 text archive, one line each; files of earlier runs stay.

    ``starts`` (kafka_partition, start_offset) has one row per partition and
    is broadcast. A ledger table records partition and offset of every
    archived line. A run with a new checkpoint goes on after the last offset
    that earlier runs recorded there.
    """
    lines = messages.filter(F.col("value").isNotNull()).select(
        "kafka_partition", "kafka_offset", decode_utf8(F.col("value")).alias("line"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        run = run_name(batch.sparkSession, checkpoint)
        begin = _archived_before(batch.sparkSession, ledger_path, run, starts)
        kept = batch.join(F.broadcast(begin), "kafka_partition", "left").filter(
            F.col("kafka_offset") >= F.coalesce("start_offset", F.lit(0))).select(*batch.columns).persist()
        kept.select("line").write.mode("overwrite").text(batch_dir(archive_path, run, batch_id))
        kept.write.mode("overwrite").parquet(batch_dir(ledger_path, run, batch_id))
        kept.unpersist()

    return start_job(lines, checkpoint, available_now, handle)
