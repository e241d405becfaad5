"""Splitting crawled lines into the ten positional posting fields.

A line is split at every comma with no quoting, escaping or trimming, and
trailing empty parts are dropped (the behaviour of Java's ``String.split``).
Fewer than ten remaining parts make the line unusable ("short"); parts after
the tenth are ignored. A header line is an ordinary posting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten positional fields of a crawled posting line, in order.
POSTING_FIELDS = [
    "job_name",
    "company_name",
    "degree",
    "company_size",
    "area",
    "job_type",
    "salary",
    "exp",
    "time",
    "url",
]

# The header line some crawl files start with.
HEADER_LINE = ",".join(POSTING_FIELDS)

REASON_SHORT = "short"
REASON_BAD_SALARY = "bad_salary"
REASON_TOMBSTONE = "tombstone"
REASON_INVALID_UTF8 = "invalid_utf8"


def split_dropping_trailing_empty(text: Column, sep: str) -> Column:
    """``text`` split at every ``sep`` with trailing empty parts removed.

    ``\\z`` anchors at the very end; ``$`` would also match before a final
    carriage return and wrongly strip separators in front of it.
    """
    sep_re = "\\" + sep if sep in ".-|+*?()[]{}^$\\" else sep
    return F.split(F.regexp_replace(text, f"{sep_re}+\\z", ""), sep_re)


def field_parts(line: Column) -> Column:
    return split_dropping_trailing_empty(line, ",")


def is_full_line(parts: Column) -> Column:
    return F.size(parts) >= len(POSTING_FIELDS)


def posting_columns(parts: Column) -> list[Column]:
    """The ten fields of an array of parts; only valid for full lines."""
    return [F.get(parts, i).alias(name) for i, name in enumerate(POSTING_FIELDS)]


def decode_utf8(value: Column) -> Column:
    """UTF-8 bytes to text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def split_file_lines_expr(content: Column) -> Column:
    """Lines of a whole-file text: split at LF or CRLF, leading BOM removed,
    the empty piece after a final line break dropped."""
    no_bom = F.regexp_replace(content, "^﻿", "")
    body = F.regexp_replace(no_bom, "\r?\n\\z", "")
    return F.when(no_bom == "", F.array().cast("array<string>")).otherwise(F.split(body, "\r?\n"))
