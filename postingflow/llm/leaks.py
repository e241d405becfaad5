"""Benchmark items that leaked into documents, by size-partitioned MinHash containment.

An item leaked into a document when at least ``THRESHOLD`` of its distinct
word shingles occur there, however long the document is. Items are partitioned
by size (doubling classes of their shingle counts). In a class of up to ``u``
shingles an item's sketch is ``u - ceil(THRESHOLD * u) + 1`` of its shingles, those with the
smallest hashes among the ones that fewest items share. A document that holds enough of the item misses fewer shingles than
that, so it holds a sketch hash: the search loses no leak. Each candidate is
then verified by exact shingle containment.

Documents are read once. Executors carry two bitmaps of fixed size, of sketch
hashes and of all item hashes. A document without a sketch hit ends there; of
the others only shingles that can belong to an item are sent on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.llm.tables import from_texts, numbered, stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
#: log2 of the bits in each bitmap: 4 MB, whatever the number of items.
BITMAP_POWER = 25
_WORD = re.compile(r"\w+")


def shingles(text: str | None, widths: list[int]) -> set[str]:
    """Distinct shingles of each width, over lower-cased words without punctuation."""
    tokens = _WORD.findall((text or "").lower())
    return {" ".join(s) for n in widths for s in zip(*(tokens[i:] for i in range(n)))}


def _slots(parts: list[str]) -> np.ndarray:
    hashes = np.fromiter((xxhash.xxh64_intdigest(p) for p in parts), np.uint64, len(parts))
    return (hashes >> np.uint64(64 - BITMAP_POWER)).astype(np.int64)


def item_shingles(benchmark: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``item_id, shingle, width, n_shingles, slot, in_sketch`` for every item.

    An item with fewer words than a shingle is one shingle of its own width.
    An item without words has no row: nothing can contain it. Repeated items count once.
    Shingles that few items hold come first into a sketch, then those with small
    hashes: a phrase that many items share would make each of them a candidate wherever it occurs.
    """
    def work(texts: list[str | None]) -> Iterator[tuple[list[int], list[pa.Array]]]:
        rows = []
        for i, text in enumerate(texts):
            width = min(shingle_words, len(_WORD.findall((text or "").lower())))
            found = sorted(shingles(text, [width])) if width else []
            largest = 1 << max(len(found) - 1, 0).bit_length()
            kept = largest - ceil(threshold * largest - 1e-9) + 1
            rows += [(i, s, width, len(found), kept, slot) for s, slot in zip(found, _slots(found).tolist())]
        index, *columns = zip(*rows) if rows else [()] * 6
        yield index, [pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()))]

    items = stored(from_texts(benchmark.select("item_id", "text").where("item_id is not null").distinct(), "item_id",
                              "shingle string, width int, n_shingles int, kept int, slot bigint", work), "shingles-of-items")
    holders = items.groupBy("shingle").agg(F.count("*").alias("holders"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("holders", F.xxhash64("shingle")))
    return items.join(holders, "shingle").withColumn("in_sketch", rank <= F.col("kept")).drop("holders", "kept")


def _bitmap(items: DataFrame) -> np.ndarray:
    """One bit per slot in use; at most 2 ** BITMAP_POWER / 64 longs reach the driver."""
    cells = items.groupBy(F.shiftright("slot", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_POWER - 6), dtype=np.int64)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return bitmap.view(np.uint64)


def leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD,
          shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, item_id, containment, short_item`` for each document and item it holds.

    ``short_item`` marks items with fewer words than a shingle: such a word or two may well stand in
    a text by chance. Null and empty texts hold nothing; repeated rows of an id count as one
    document holding all their shingles; an empty benchmark gives no rows.
    """
    spark = docs.sparkSession
    items = stored(item_shingles(benchmark, threshold, shingle_words), "item-shingles")
    widths = [r[0] for r in items.select("width").distinct().collect()]
    maps = spark.sparkContext.broadcast((_bitmap(items.where("in_sketch")), _bitmap(items)))

    def work(texts: list[str | None]) -> Iterator[tuple[list[int], list[pa.Array]]]:
        sketches, everything = maps.value
        inside = lambda bitmap, slots: (bitmap[slots >> 6] >> (slots & 63).astype(np.uint64)) & np.uint64(1) == 1
        index, hits = [], []
        for i, text in enumerate(texts):
            found = list(shingles(text, widths))
            slots = _slots(found)
            if inside(sketches, slots).any():
                hits += [found[at] for at in np.flatnonzero(inside(everything, slots))]
                index += [i] * (len(hits) - len(index))
        yield index, [pa.array(hits, pa.string())]

    # Null ids meet in a join as structs; as plain values they would not.
    hits = stored(from_texts(docs.where("text is not null"), "doc_id", "shingle string", work).select(
        F.struct("doc_id").alias("doc"), "shingle").distinct(), "shingle-hits")
    candidates = hits.join(items.where("in_sketch"), "shingle").select("doc", "item_id").distinct()
    return (
        candidates.join(items, "item_id").join(hits, ["doc", "shingle"])
        .groupBy("doc", "item_id", "n_shingles", "width").agg(F.count("*").alias("held"))
        .where(F.col("held") >= threshold * F.col("n_shingles") - 1e-9)
        .select("doc.doc_id", "item_id", (F.col("held") / F.col("n_shingles")).alias("containment"),
                (F.col("width") < shingle_words).alias("short_item"))
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD,
                  shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, judged row by row.

    Items with fewer words than a shingle cost no document its place.
    """
    rows = numbered(docs, "documents")
    texts = rows.select(F.col("row_id").alias("doc_id"), F.col("row.text").alias("text"))
    leaked = stored(leaks(texts, benchmark, threshold, shingle_words).where("not short_item").select(
        F.col("doc_id").alias("row_id")).distinct(), "leaked-rows")
    return rows.join(leaked, "row_id", "left_anti").select("row.*")
