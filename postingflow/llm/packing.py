"""Packs documents into fixed-length training sequences, shortest pack first.

Documents longer than a sequence are cut into whole sequences and a rest. Only
the histogram of piece lengths, at most one count per length, reaches the
driver. There the lengths are placed from longest to shortest, each into the
least filled packs that still have room, on counts of packing patterns rather
than single packs. Pieces then find their place by their rank among the pieces
of their length.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postingflow.llm.encoding import Encoder
from postingflow.llm.tables import from_texts, stored

SEQUENCE_TOKENS = 4096
#: Bytes of token ids sent on at a time.
_BATCH_BYTES = 8 << 20


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, limit: int = SEQUENCE_TOKENS,
                  with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``limit`` token ids: ``doc_id, start, length, ids_crc32, doc_tokens, task, place``.

    Null texts count as empty: their one piece is the end id. Repeated rows are cut like
    others; other columns are ignored. With ``with_ids`` each piece carries its ids, as little-endian unsigned
    32-bit integers. ``place`` numbers the pieces of one length within a ``task``.
    """
    def work(texts: list[str | None]) -> Iterator[tuple[list[int], list[pa.Array]]]:
        encoder, end = Encoder.of(tokenizer_path), np.array([end_id], "<u4").tobytes()
        task = TaskContext.get().taskAttemptId()
        rows, size = [], 0

        def batch() -> tuple[list[int], list[pa.Array]]:
            index, *columns = zip(*rows)
            return index, [pa.array(values, kind) for values, kind in zip(columns, kinds)]

        for i, encoded in enumerate(encoder.encode_all(texts)):
            ids = encoded + end
            for at in range(0, len(ids), 4 * limit):
                piece = ids[at:at + 4 * limit]
                length = len(piece) // 4
                rows.append((i, at // 4, length, zlib.crc32(piece), len(ids) // 4, task, places[length])
                            + ((piece,) if with_ids else ()))
                places[length] += 1
                size += len(piece)
            if size > _BATCH_BYTES:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    places: Counter[int] = Counter()  # Every task gets a copy of its own.
    kinds = [pa.int64()] * 6 + [pa.binary()] * with_ids
    return from_texts(docs, "doc_id", "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, task bigint, place bigint"
                      + ", ids binary" * with_ids, work)


def packing_patterns(histogram: dict[int, int], limit: int = SEQUENCE_TOKENS) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns ``([(length, repeats), ...], packs)`` that place every piece of the histogram.

    Lengths go from longest to shortest, always into the least filled packs.
    Packs that are filled alike are handled together, so the work depends on
    the number of lengths and not on the number of pieces.
    """
    filled: dict[int, list[tuple[tuple, int]]] = defaultdict(list)
    order: list[int] = []

    def put(tokens: int, pattern: tuple, packs: int) -> None:
        if packs:
            if not filled[tokens]:
                heapq.heappush(order, tokens)
            filled[tokens].append((pattern, packs))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left and order and order[0] + length <= limit:
            tokens = order[0]
            pattern, packs = filled[tokens].pop()
            if not filled[tokens]:
                heapq.heappop(order)
            used = min(left, packs)
            put(tokens, pattern, packs - used)
            same = pattern[-1][1] if pattern[-1][0] == length else 0
            longer = (pattern[:-1] if same else pattern) + ((length, same + 1),)
            put(tokens + length, longer, used)
            left -= used
        # No pack has room: new ones are filled with this length, one after the other.
        each = limit // length
        put(length * each, ((length, each),), left // each)
        rest = left % each
        put(length * rest, ((length, rest),), int(rest > 0))
    return [(list(pattern), packs) for group in filled.values() for pattern, packs in group]


def _places(patterns: list[tuple[list[tuple[int, int]], int]]) -> dict[str, np.ndarray]:
    """Sorted runs of places: ranks from ``rank`` on of a length go to successive sequences."""
    rows, taken, sequence = [], defaultdict(int), 0
    for pattern, packs in patterns:
        offset = 0
        for length, repeats in pattern:
            for _ in range(repeats):
                rows.append((length, taken[length], sequence, offset))
                taken[length] += packs
                offset += length
        sequence += packs
    runs = np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)
    return {"key": (runs[:, 0] << 48) + runs[:, 1], "sequence": runs[:, 2], "offset": runs[:, 3]}


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces of ``cut_documents``.

    Each sequence is filled from offset 0 without gaps and holds at most
    ``limit`` tokens. A piece's rank among those of its length is its place in the task that cut
    it, after the pieces of earlier tasks: only counts are added up, and the ids stay where
    they are. No pieces give no rows.
    """
    pieces = stored(pieces, "pieces")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(pieces.groupBy("length", "task").count().select(
        "length", "task", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(packing_patterns(histogram, limit)))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = places.value
        key = (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64)
        run = np.searchsorted(runs["key"], key, side="right") - 1
        return pd.DataFrame({"sequence_id": runs["sequence"][run] + key - runs["key"][run], "offset": runs["offset"][run]})

    ranked = pieces.join(counts.drop("count"), ["length", "task"])
    columns = [c for c in pieces.columns if c not in ("task", "place")]
    return ranked.select(*columns, placed("length", F.col("place") + F.col("earlier")).alias("placed")).select(*columns, "placed.*")
