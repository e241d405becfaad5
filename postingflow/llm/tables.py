"""Helpers shared by the corpus operators: stored intermediates, text in words."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postingflow.session import shared_dir, ship_package

#: Runs of the characters that separate words.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fresh_path(spark: SparkSession, name: str) -> str:
    """An unused path in the folder that all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage where a result is used more than once or in a loop; the
    written table survives lost executors.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def bound_once(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def crc_remainder(doc_id: Column, divisor: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``divisor``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``row_id`` and ``row`` (all columns of ``docs``), stored.

    The stored number tells rows apart where ids are null or repeated, and
    keeps working columns clear of whatever columns ``docs`` carries.
    """
    return stored(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("row")), name)


def from_texts(texts: DataFrame, key: str, columns: str,
               work: Callable[[list[str | None]], Iterable[tuple[Iterable[int], list[pa.Array]]]]) -> DataFrame:
    """Rows that a Python function makes of texts: the column ``key`` of a text, and ``columns`` (a DDL list).

    ``work`` gets the ``text`` of some rows and yields batches: for each new row the position
    of its text, and an array for each column. The keys pass by untouched, whatever their
    type, so large numbers beside nulls stay exact.
    """
    ship_package(texts.sparkSession)
    kind = texts.schema[key].dataType.simpleString()
    names = [key, *StructType.fromDDL(columns).names]

    def batches(parts: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for part in parts:
            for rows, arrays in work(part.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(rows, pa.int64())), *arrays], names)

    return texts.select(key, "text").mapInArrow(batches, f"`{key}` {kind}, {columns}")
