"""Text helpers: url keys, title folding, token classes and result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A "word" token holds at least one ASCII letter, ASCII digit or CJK ideograph
# (U+4E00..U+9FA5); runs of punctuation and spaces are tokens but not words.
WORD_CHAR_RE = "[A-Za-z0-9一-龥]"


def url_key(url: Column) -> Column:
    """The posting identity of a url: cut before its first '?', white space
    (carriage returns included) trimmed; null unless it is an http(s) url."""
    cut = F.regexp_replace(F.substring_index(url, "?", 1), r"^\s+|\s+$", "")
    return F.when(cut.startswith("http://") | cut.startswith("https://"), cut)


def has_url_key(url: Column) -> Column:
    """Whether ``url_key`` is not null, told from the start of the url alone."""
    return url.rlike(r"^\s*https?://")


def is_word_token(token: Column) -> Column:
    return token.rlike(WORD_CHAR_RE)


def result_line(*parts: Column) -> Column:
    """``(a,b,c)``: values joined by commas in parentheses, no escaping.

    Doubles are written the way Java prints them (shortest round-trip digits,
    '.0' for whole numbers, E notation from 1.0E7), which is Spark's cast.
    """
    return F.concat(F.lit("("), F.concat_ws(",", *[p.cast("string") for p in parts]), F.lit(")"))


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """``ts`` truncated to the start of its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3_600_000_000)


def window_start(ts: Column, seconds: int = 5) -> Column:
    """Start of the epoch-aligned, half-open tumbling window holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start
