"""Global ranking without funnelling all rows through one task."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def competition_rank(df: DataFrame, score: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` = 1 + number of rows with a strictly greater ``score``.

    Rows are range-partitioned by score, descending (equal scores share a
    partition), and each partition ranks its own rows. A partition's offset
    is the row count of the partitions before it: like ``zipWithIndex``, one
    small job collects a count per partition (as many numbers as there are
    partitions, whatever the data size) and the offsets travel back as a
    literal map.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parted = df.repartitionByRange(n, F.col(score).desc()).withColumn("_pid", F.spark_partition_id()).persist()
    sizes = sorted((r["_pid"], r["_c"]) for r in parted.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c")).collect())
    offsets, running = {}, 0
    for pid, count in sizes:
        offsets[pid] = running
        running += count
    offset_map = F.create_map(*chain.from_iterable((F.lit(p), F.lit(o)) for p, o in offsets.items())) if offsets else None
    local = parted.withColumn("_r", F.rank().over(Window.partitionBy("_pid").orderBy(F.col(score).desc())))
    off = offset_map[F.col("_pid")] if offset_map is not None else F.lit(0)
    return local.withColumn("rank", (off + F.col("_r")).cast("int")).drop("_pid", "_r")
