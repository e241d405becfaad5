"""Deals documents into shards of near equal bytes by minimax contiguous partition.

Documents with equal texts form atomic groups, ordered by the hash of their text.
A binary search finds the smallest capacity with which a greedy pass over the groups
needs no more than the given number of shards. The cuts are then placed as evenly as
that capacity allows.

The driver sees the sizes of runs of neighbouring groups. It starts with 2^16 runs and
splits first those that hold much of the data, which sets very large groups apart, then
those that a cut of the best partition may fall into until they are single groups. So the
capacity is exact for any number of groups. A cut may lie as many runs off as there are
shards before it: the runs to split grow with the square of the number of shards, not
with the data.

Null texts count as empty and form one group. Repeated rows are placed row by
row. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate, groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from postingflow.llm.tables import stored

#: Leading bits of the hash that tell the first runs apart, and those added by each split.
RUN_BITS = 16
SPLIT_BITS = 8
#: A run of several groups with more than this part of all bytes is split before cuts are looked for.
LARGE_PART = 4096
#: Parts into which a shard is dealt to number its rows.
SLOT_PARTS = 1024


def _greedy_cuts(ends: list[int], capacity: int, shards: int) -> list[int] | None:
    """Where each shard ends when filled up to ``capacity``, or None if some cells are left."""
    cuts, at, filled = [], 0, 0
    for _ in range(shards):
        at = bisect_right(ends, filled + capacity, lo=at)
        filled = ends[at - 1] if at else 0
        cuts.append(at)
    return cuts if at == len(ends) else None


def _least_capacity(sizes: list[int], shards: int) -> int:
    """The smallest capacity with which ``shards`` runs of ``sizes`` hold them all."""
    ends = list(accumulate(sizes))
    low, high = max([0, *sizes]), ends[-1] if ends else 0
    while low < high:
        middle = (low + high) // 2
        if _greedy_cuts(ends, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """End positions of ``shards`` runs of ``sizes`` whose largest sum is as small as possible."""
    ends = list(accumulate(sizes))
    total = ends[-1] if ends else 0
    low = _least_capacity(sizes, shards)
    latest = _greedy_cuts(ends, low, shards)
    # The mirrored pass gives the earliest end of each shard that leaves room for the rest.
    mirrored = _greedy_cuts(list(accumulate(reversed(sizes))), low, shards)
    earliest = [len(ends) - m for m in reversed(mirrored[:-1])] + [len(ends)]
    cuts, at = [], 0
    for i in range(shards):
        filled = ends[at - 1] if at else 0
        target = filled + (total - filled) / (shards - i)
        near = bisect_right(ends, target)
        if near < len(ends) and ends[near] - target < target - (ends[near - 1] if near else 0):
            near += 1
        most = min(latest[i], bisect_right(ends, filled + low))
        at = max(at, earliest[i], min(near, most))
        cuts.append(at)
    return cuts


def _runs(rows: DataFrame, bits: int) -> list[Row]:
    """``first`` and ``last`` hash and ``size`` of the rows that share the leading ``bits`` of their hash."""
    return rows.groupBy(F.shiftright("hash", 64 - bits).alias("run")).agg(
        F.min("hash").alias("first"), F.max("hash").alias("last"), F.sum("size").alias("size"),
    ).select("first", "last", "size").collect()


def _several(run: Row) -> bool:
    return run["first"] != run["last"]


def _lower_bound(runs: list[Row], ends: list[int], shards: int, most: int) -> int:
    """The smallest capacity that would do if runs of several groups could be cut anywhere."""
    low, high = max([-(-ends[-1] // shards), *[r["size"] for r in runs if not _several(r)]]), most
    while low < high:
        middle, filled = (low + high) // 2, 0
        for _ in range(shards):
            filled += middle
            at = bisect_right(ends, filled)
            if at == len(ends):
                break
            if not _several(runs[at]):
                filled = ends[at] - runs[at]["size"]
        if filled >= ends[-1]:
            high = middle
        else:
            low = middle + 1
    return low


def _near_cuts(runs: list[Row], shards: int) -> list[int]:
    """Positions of runs of several groups into which a greedy pass with the best capacity may cut."""
    ends = list(accumulate(r["size"] for r in runs))
    if large := [i for i, r in enumerate(runs) if _several(r) and r["size"] * LARGE_PART > ends[-1]]:
        return large
    if not runs:
        return []
    most = _least_capacity([r["size"] for r in runs], shards)
    least = _lower_bound(runs, ends, shards, most)
    if least == most:
        return []
    # The bytes up to which the shards so far may reach, as spans that ascend. A large group stays whole, so
    # a cut lies before or behind it, never at the bytes between.
    near, spans = set(), [(0, 0)]
    for _ in range(1, shards):
        cut = []
        for low, high in spans:
            first = max(bisect_right(ends, low + least), cut[-1] + 1 if cut else 0)
            cut.extend(range(first, min(bisect_right(ends, high + most) + 1, len(runs))))
        near.update(cut)
        spans = [(ends[i] - runs[i]["size"], ends[i] if _several(runs[i]) else ends[i] - runs[i]["size"]) for i in cut]
    return sorted(i for i in near if _several(runs[i]))


def group_runs(rows: DataFrame, shards: int) -> list[Row]:
    """Runs of ``rows`` (``hash, size``) in order of their hash, single groups wherever a cut may fall."""
    bits = RUN_BITS
    runs = sorted(_runs(rows, bits))
    while split := _near_cuts(runs, shards):
        bits += SPLIT_BITS
        stretches = [[i for _, i in stretch] for _, stretch in groupby(enumerate(split), lambda p: p[1] - p[0])]
        # One flat list: a chain of conditions grows too deep for Spark.
        spans = F.array(*[F.struct(F.lit(runs[s[0]]["first"]).cast("long").alias("first"),
                                   F.lit(runs[s[-1]]["last"]).cast("long").alias("last")) for s in stretches])
        inside = F.exists(spans, lambda span: F.col("hash").between(span["first"], span["last"]))
        whole = set(range(len(runs))).difference(split)
        runs = sorted([runs[i] for i in whole] + _runs(rows.where(inside), bits))
    return runs


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus one. Slots number the rows of a
    shard from 0 without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hash")), "text-sizes")
    runs = group_runs(rows, shards)
    shard = F.lit(0)
    for cut in minimax_cuts([r["size"] for r in runs], shards)[:-1]:
        if cut < len(runs):
            shard += (F.col("hash") >= runs[cut]["first"]).cast("int")
    placed = rows.withColumn("shard", shard).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(SLOT_PARTS)).cast("int"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")
    return placed.withColumn("at", F.row_number().over(within) - 1).join(counts, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("earlier")).cast("long").alias("slot"))
