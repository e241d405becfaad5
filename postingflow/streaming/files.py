"""Watching a folder: publish each new file's lines as topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postingflow.sources.folder import number_lines
from postingflow.sources.topic import ANY_FILE_AGE, TopicTarget
from postingflow.streaming.jobs import TRIGGER_INTERVAL, batch_dir, run_name


def publish_new_files(
    spark: SparkSession,
    folder: str,
    target: TopicTarget,
    checkpoint: str,
    since=None,
    published_path: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """One keyless message per line of every file that appears in ``folder``.

    The file source remembers in its checkpoint which files it has read, so
    a restart publishes no file twice; files already present count too.
    Only files modified at or after ``since`` (a timestamp) are published.
    Subfolders and names starting with '.' or '_' are not read. Lines keep
    their text exactly; empty lines become empty messages.
    """
    stream = spark.readStream.option("lineSep", "\n").option("maxFileAge", ANY_FILE_AGE).text(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        "value",
    )
    if since is not None:
        stream = stream.filter(F.col("file_mtime") >= F.lit(since).cast("timestamp"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Inside a micro-batch the files are a plain scan again, so split
        # positions and read order are available for numbering.
        raw = batch.select(
            "file_path", "file_name", "file_size", "value",
            F.input_file_block_start().alias("_blk"),
            F.monotonically_increasing_id().alias("_id"),
        ).persist()
        lines = number_lines(raw).select(
            "file_name", "line_no", F.lit(target.topic).alias("topic"), F.lit(None).cast("binary").alias("msg_key"), "value"
        ).persist()
        target.publish(lines.select("value", "file_name", "line_no"), batch_id, run_name(spark, checkpoint))
        if published_path:
            lines.write.mode("overwrite").parquet(batch_dir(published_path, run_name(spark, checkpoint), batch_id))
        lines.unpersist()
        raw.unpersist()

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handle)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=TRIGGER_INTERVAL)
    return w.start()
