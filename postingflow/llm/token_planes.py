"""Token files: ids in fixed-size blocks, shuffled into planes and compressed.

Documents are written in ascending order of their id. Their token ids form a
stream that is cut into blocks of ``BLOCK_IDS`` ids. Each block is transposed into
planes, one for each byte (or bit) of the 32-bit ids. Similar bytes
then lie together and compress well with zstandard; the upper planes of a small
vocabulary all but vanish.

A token file is a folder of Parquet files, so it can lie in any store that
Spark writes to. Each row is a block: its ``part`` and number, the compressed
``planes``, and a chunk index of the documents in it (id, first position in the
part, number of ids). Positions in the whole stream follow from the parts' sizes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postingflow.llm.encoding import Encoder
from postingflow.session import ship_package

BLOCK_IDS = 1 << 16
_BLOCK = ("part int, block bigint, n_ids bigint, planes array<binary>, "
          "doc_ids array<bigint>, starts array<bigint>, lengths array<bigint>")
_ARROW_BLOCK = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("n_ids", pa.int64()), ("planes", pa.list_(pa.binary())),
                          *[(name, pa.list_(pa.int64())) for name in ("doc_ids", "starts", "lengths")]])
_PIECE = "part int, at bigint, doc_id bigint, n_tokens bigint, block bigint, crc bigint, piece binary"
_ARROW_PIECE = pa.schema([("part", pa.int32()), *[(name, pa.int64()) for name in ("at", "doc_id", "n_tokens", "block", "crc")],
                          ("piece", pa.binary())])


def to_planes(ids: np.ndarray, unit: str = "byte") -> list[bytes]:
    """4 compressed byte planes or 32 bit planes of 32-bit ids; an all-zero plane is empty."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    planes = octets.T if unit == "byte" else np.packbits(
        np.unpackbits(octets, axis=1, bitorder="little").T, axis=1, bitorder="little")
    packer = zstandard.ZstdCompressor(level=3)
    return [packer.compress(np.ascontiguousarray(p).tobytes()) if p.any() else b"" for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids that ``to_planes`` was given."""
    per_plane = n_ids if len(planes) == 4 else (n_ids + 7) // 8
    unpacker = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpacker.decompress(p), np.uint8) if p else np.zeros(per_plane, np.uint8)
                     for p in planes])
    if len(planes) == 4:
        return np.ascontiguousarray(rows.T).view("<u4").ravel()
    bits = np.unpackbits(rows, axis=1, count=n_ids, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u4").ravel()


def write_token_file(docs: DataFrame, tokenizer_path: str, end_id: int, path: str, unit: str = "byte") -> None:
    """Encodes every text, adds ``end_id``, and writes the ids below ``path``.

    Null and empty texts are the end id alone. Rows without an id come first;
    repeated ids are written one after the other.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder.of(tokenizer_path), np.array([end_id], "<u4").tobytes()
        part, block, position = TaskContext.get().partitionId(), 0, 0
        waiting, index = bytearray(), []

        def row(n: int) -> pa.RecordBatch:
            ids = np.frombuffer(bytes(waiting[:4 * n]), "<u4")
            doc_ids, starts, lengths = map(list, zip(*index))
            return pa.RecordBatch.from_pylist([{
                "part": part, "block": block, "n_ids": n, "planes": to_planes(ids, unit),
                "doc_ids": doc_ids, "starts": starts, "lengths": lengths}], _ARROW_BLOCK)

        for frame in parts:
            for doc, encoded in zip(frame.column("doc_id").to_pylist(), encoder.encode_all(frame.column("text").to_pylist())):
                ids = encoded + end
                index.append((doc, position, len(ids) // 4))
                position += len(ids) // 4
                waiting += ids
                while len(waiting) >= 4 * BLOCK_IDS:
                    yield row(BLOCK_IDS)
                    del waiting[:4 * BLOCK_IDS]
                    block += 1
                    index = index[-1:] if waiting else []
        if waiting:
            yield row(len(waiting) // 4)

    ship_package(docs.sparkSession)
    tie = F.xxhash64("text")
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange(
        "doc_id", tie).sortWithinPartitions("doc_id", tie)
    ordered.mapInArrow(batches, _BLOCK).write.option("compression", "none").parquet(path)


def read_token_file(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids`` of each document.

    ``start`` counts the ids of all documents before it. ``ids`` are
    little-endian unsigned 32-bit integers. Only documents cut by the end of a
    block travel between tasks with their ids, unless ``with_ids`` is set.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in parts:
            for at in range(len(frame)):
                block = frame.slice(at, 1).to_pylist()[0]
                ids = from_planes(block["planes"], block["n_ids"]).tobytes()
                first, rows = block["block"] * BLOCK_IDS, []
                for doc, start, length in zip(block["doc_ids"], block["starts"], block["lengths"]):
                    piece = ids[4 * max(0, start - first):4 * max(0, start + length - first)]
                    whole = len(piece) == 4 * length
                    rows.append((block["part"], start, doc, length, block["block"],
                                 zlib.crc32(piece) if whole else None, piece if with_ids or not whole else None))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW_PIECE)], schema=_ARROW_PIECE)

    ship_package(spark)
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        F.col("part").alias("of_part"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    pieces = blocks.mapInArrow(batches, _PIECE)
    joined = F.aggregate(F.sort_array(F.collect_list(F.when(F.col("piece").isNotNull(), F.struct("block", "piece")))),
                         F.lit(b""), lambda all_, p: F.concat(all_, p["piece"]))
    docs = pieces.groupBy("part", "at", "doc_id", "n_tokens").agg(F.max("crc").alias("crc"), joined.alias("ids"))
    return docs.join(earlier, F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("at") + F.col("earlier")).alias("start"), "n_tokens",
        F.coalesce("crc", F.crc32("ids")).alias("ids_crc32"), *["ids"] * with_ids)
