"""The free text of a posting's time, resolved to a calendar date.

Crawled pages name a date in full (``2026-03-05``), without its year (``03月05日``,
``发布于03-05``) or relative to the day of the crawl (``刚刚``, ``昨天``, ``3天前``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words for a day near the crawl, and how many days it lies back.
DAYS_BACK = {"刚刚": 0, "昨天": 1}


def _date(year: Column, month: Column, day: Column) -> Column:
    """Null for dates that do not exist, such as 30 February."""
    return F.try_to_date(F.format_string("%04d-%s-%s", year, month, day), "yyyy-MM-dd")


def posting_date(time: Column, crawl_day: Column) -> Column:
    """The date that ``time`` names, seen from ``crawl_day``; null for any other text.

    A date without its year is the one nearest to the crawl day, and the earlier
    of two that are equally near. 29 February takes the nearest leap year among the year
    of the crawl and its neighbours. Surrounding white space is ignored.
    """
    text = F.regexp_replace(time, r"(?U)^\s+|\s+\z", "")
    full = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    ago = F.regexp_extract(text, r"^([0-9]{1,3})天前\z", 1)
    back = F.coalesce(*[F.when(text == word, days) for word, days in DAYS_BACK.items()], ago.try_cast("int"))
    pattern = r"^(?:发布于)?([0-9]{2})(?:月|-)([0-9]{2})日?\z"
    yearless = text.rlike(r"^(?:[0-9]{2}月[0-9]{2}日|发布于[0-9]{2}-[0-9]{2})\z")
    month, day = F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)
    candidates = F.array(*[_date(F.year(crawl_day) + shift, month, day) for shift in (-1, 0, 1)])
    near = F.array_min(F.transform(F.filter(candidates, lambda d: d.isNotNull()), lambda d: F.struct(
        F.abs(F.date_diff(d, crawl_day)).alias("distance"), d.alias("date"))))["date"]
    return F.coalesce(full, F.date_sub(crawl_day, back), F.when(yearless, near))
