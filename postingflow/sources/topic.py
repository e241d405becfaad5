"""The crawl topic as a stream, and topics as sinks.

A topic is read either from Kafka or from a folder of landed messages (the
Parquet layout of the ``feed_messages`` table: msg_id, topic,
kafka_partition, kafka_offset, ts, msg_key, value). Both give the same
columns, so every job runs unchanged on either.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postingflow.session import write_file

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

#: A file counts as new whatever its age beside the newest one.
ANY_FILE_AGE = "36500d"

# Kafka offsets stay below 2^40 per partition; the landing id packs both.
_OFFSET_BITS = 40
#: Partitions of a topic folder, of which each writer takes one.
WRITER_PARTITIONS = 1 << 22
# ``monotonically_increasing_id`` keeps the task above this bit and its row below.
_TASK_SHIFT = 33


def kafka_messages(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A topic read from Kafka from ``starting_offsets`` (a keyword or the
    per-partition JSON form), in the landed-message columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        (F.col("partition").cast("long") * F.lit(1 << _OFFSET_BITS) + F.col("offset")).alias("msg_id"),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def landed_messages(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder (or glob) of landed messages read as a stream."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path).select(*MESSAGE_SCHEMA.fieldNames())


@dataclass
class TopicTarget:
    """Where result lines are published.

    ``servers`` set: a Kafka topic. Otherwise a folder of landed messages that
    any number of jobs may write to. Each run of a job is a writer with a
    partition of its own, so writers never share an offset or a file. A batch that
    is already there is not published again when a restart repeats it.
    """

    topic: str
    folder: str | None = None
    servers: str | None = None
    _writers: dict[str, tuple[int, int, int]] = field(default_factory=dict, repr=False)

    def publish(self, lines: DataFrame, batch_id: int, run: str = "single") -> DataFrame | None:
        """Publishes ``value`` (text) with a null key, one message per row.

        ``run`` names the writer. Returns the landed messages, with the other columns of
        ``lines`` beside them; nothing for Kafka.
        """
        if self.servers:
            out = lines.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            (
                out.write.format("kafka")
                .option("kafka.bootstrap.servers", self.servers)
                .option("topic", self.topic)
                .save()
            )
            return None
        spark = lines.sparkSession
        partition, last_batch, start = self._writers.get(run) or (claim_partition(spark, self.folder, run), -1, 0)
        writer = f"{self.folder}/partition={partition}"
        path = f"{writer}/batch={batch_id:010d}"
        if not _exists(spark, f"{path}/_SUCCESS"):
            if last_batch != batch_id - 1:
                start = _end_offset(spark, writer, batch_id)
            self._landed(lines, partition, start).write.mode("overwrite").parquet(path)
        landed = spark.read.parquet(path)
        end = landed.agg(F.max("kafka_offset")).first()[0]
        self._writers[run] = (partition, batch_id, start if end is None else end + 1)
        return landed

    def _landed(self, lines: DataFrame, partition: int, start: int) -> DataFrame:
        """Messages with gapless offsets from ``start``: each task's rows follow those of the tasks before it."""
        numbered = lines.withColumn("_id", F.monotonically_increasing_id()).withColumn(
            "_task", F.shiftright("_id", _TASK_SHIFT))
        before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
        starts = numbered.groupBy("_task").count().select(
            "_task", (F.coalesce(F.sum("count").over(before), F.lit(0)) + F.lit(start)).alias("_start"))
        offset = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << _TASK_SHIFT) - 1))
        return numbered.join(F.broadcast(starts), "_task").select(
            (F.lit(partition).cast("long") * F.lit(1 << _OFFSET_BITS) + offset).alias("msg_id"),
            F.lit(self.topic).alias("topic"),
            F.lit(partition).alias("kafka_partition"),
            offset.alias("kafka_offset"),
            F.current_timestamp().alias("ts"),
            F.lit(None).cast("binary").alias("msg_key"),
            F.col("value").cast("binary").alias("value"),
            *[c for c in lines.columns if c != "value"],
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything published to a landed-folder target, as a batch."""
        return spark.read.parquet(self.folder).drop("partition", "batch")


def _files(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def _exists(spark: SparkSession, path: str) -> bool:
    files, target = _files(spark, path)
    return files.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it does not exist."""
    files, target = _files(spark, path)
    return [status.getPath().getName() for status in files.listStatus(target)] if files.exists(target) else []


def claim_partition(spark: SparkSession, folder: str, run: str) -> int:
    """The partition that belongs to ``run`` alone among all writers of a topic folder.

    A writer leaves its name at a partition and then looks who else did: whoever comes second sees
    the first and tries another one. A restarted run finds its partition again.
    """
    for attempt in count():
        partition = zlib.crc32(f"{run}/{attempt}".encode()) % WRITER_PARTITIONS
        claims = f"{folder}/_writers/{partition}"
        names = folder_names(spark, claims)
        if f"{run}.owner" in names:
            return partition
        if not names:
            write_file(spark, f"{claims}/{run}", [])
            if folder_names(spark, claims) == [run]:
                write_file(spark, f"{claims}/{run}.owner", [])
                return partition


def _end_offset(spark: SparkSession, writer: str, batch_id: int) -> int:
    """The offset after a writer's last message before ``batch_id``; read once per start."""
    earlier = sorted(n for n in folder_names(spark, writer) if n.startswith("batch=") and int(n[6:]) < batch_id)
    for name in reversed(earlier):
        end = spark.read.parquet(f"{writer}/{name}").agg(F.max("kafka_offset")).first()[0]
        if end is not None:
            return end + 1
    return 0
