"""Messages to postings, with quarantine of unusable lines and salaries."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.functions.lines import (
    POSTING_FIELDS,
    REASON_BAD_SALARY,
    REASON_SHORT,
    decode_utf8,
    field_parts,
    is_full_line,
    posting_columns,
)
from postingflow.functions.salary import with_salary_bounds

POSTING_TOPIC = "test"

# Message columns carried along with each parsed posting.
MESSAGE_META = ["msg_id", "kafka_partition", "kafka_offset", "ts"]

QUARANTINE_COLUMNS = ["msg_id", "line", "reason"]


class Parsed(NamedTuple):
    """Usable rows and the quarantined rest of one parsing step."""

    rows: DataFrame
    quarantine: DataFrame


def topic_lines(messages: DataFrame, topic: str = POSTING_TOPIC) -> DataFrame:
    """Non-tombstone messages of ``topic`` with their value decoded as UTF-8.

    The topic filter reaches the Parquet scan as a pushed filter.
    """
    meta = [c for c in MESSAGE_META if c in messages.columns]
    return (
        messages.filter((F.col("topic") == topic) & F.col("value").isNotNull())
        .select(*meta, decode_utf8(F.col("value")).alias("line"))
    )


def split_postings(lines: DataFrame, keep: list[str] | None = None, id_cols: list[str] | None = None) -> Parsed:
    """Lines (a ``line`` column) to ten-field postings and a quarantine of
    lines with fewer than ten parts (reason ``short``).

    ``keep`` columns ride along with each posting; ``id_cols`` identify a
    quarantined line.
    """
    keep = keep if keep is not None else [c for c in lines.columns if c != "line"]
    id_cols = id_cols if id_cols is not None else ["msg_id"]
    parts = lines.withColumn("_parts", field_parts(F.col("line")))
    # A full line yields its posting through a generator (explode of a
    # zero-or-one element array). Catalyst cannot push filters on posting
    # fields (a salary check, say) below a generator, so the line is split
    # once, after any repartition, instead of being re-split inside every
    # pushed-down filter.
    posting = F.when(is_full_line(F.col("_parts")), F.array(F.struct(*posting_columns(F.col("_parts")))))
    rows = parts.select(*keep, F.explode(posting).alias("_p")).select(*keep, "_p.*")
    quarantine = parts.filter(~is_full_line(F.col("_parts"))).select(
        *id_cols, "line", F.lit(REASON_SHORT).alias("reason")
    )
    return Parsed(rows, quarantine)


def parse_postings(messages: DataFrame, topic: str = POSTING_TOPIC) -> Parsed:
    """Postings of one topic: msg_id, message meta and the ten text fields.

    Split at every comma, no quoting or trimming, trailing empty parts
    dropped; empty fields stay empty strings. Tombstones are skipped; lines
    with fewer than ten parts go to the quarantine. A bad line never fails
    the job.
    """
    return split_postings(topic_lines(messages, topic))


def normalize_salary(postings: DataFrame) -> Parsed:
    """Adds ``salary_min``, ``salary_max`` and ``rejected`` to postings.

    Rejected salaries (wrong shape) keep bounds of -1. A salary of the right
    shape whose numbers cannot be read sends the posting to the quarantine
    with reason ``bad_salary``.
    """
    s = with_salary_bounds(postings)
    base = list(postings.columns)
    # As for postings, a generator keeps later filters on the bounds from reading the salary again.
    bounds = F.when(F.col("readable"), F.array(F.struct("salary_min", "salary_max", (~F.col("shape_ok")).alias("rejected"))))
    rows = s.select(*base, F.explode(bounds).alias("_s")).select(*base, "_s.*")
    line = F.concat_ws(",", *[F.col(c) for c in POSTING_FIELDS])
    quarantine = s.filter(~F.col("readable")).select(
        "msg_id", line.alias("line"), F.lit(REASON_BAD_SALARY).alias("reason")
    )
    return Parsed(rows, quarantine)


def salaried_postings(messages: DataFrame, topic: str = POSTING_TOPIC) -> DataFrame:
    """Postings of ``topic`` whose salary rule did not quarantine them."""
    return normalize_salary(parse_postings(messages, topic).rows).rows
