"""Clean, typed postings: real pay, posting dates, size bands and districts.

The crawl leaves every field as text. These operators turn the texts into values that
analysts can compare, and keep one row per posting: its latest crawl.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.functions.dates import posting_date
from postingflow.functions.pay import pay_terms
from postingflow.functions.text import utc_day
from postingflow.operators.crawls import CRAWL_ORDER, with_url_key
from postingflow.operators.salary import salary_by
from postingflow.operators.titles import fold_title, fold_width
from postingflow.session import ship_package

#: Employer-size bands in order, as their folded labels write them; other labels are ``unknown``.
SIZE_BANDS = {"0-20": "0-20", "20-99": "20-99", "100-299": "100-299", "300-499": "300-499", "500-999": "500-999",
              "1000-9999": "1000-9999", "10000以上": "10000+"}
UNKNOWN_SIZE = "unknown"

_SPACE = r"(?U)\s+"
_OUTER_SPACE = r"(?U)^\s+|\s+\z"


def trimmed(text: Column) -> Column:
    return F.regexp_replace(text, _OUTER_SPACE, "")


def size_band(company_size: Column) -> Column:
    """The band of an employer-size label, whatever its width, spacing or 人 ("people")."""
    label = F.regexp_replace(fold_width(company_size), f"{_SPACE}|人", "")
    return F.coalesce(*[F.when(label == folded, band) for folded, band in SIZE_BANDS.items()], F.lit(UNKNOWN_SIZE))


def band_number(band: Column) -> Column:
    """1 for the smallest band, and so on; 0 for ``unknown``."""
    return F.coalesce(*[F.when(band == b, i) for i, b in enumerate(SIZE_BANDS.values(), 1)], F.lit(0)).cast("int")


def district(area: Column) -> Column:
    """A district's name without white space and without its last 区 ("district")."""
    return F.regexp_replace(F.regexp_replace(area, _SPACE, ""), r"区\z", "")


def salary_terms(postings: DataFrame) -> DataFrame:
    """``msg_id, salary`` and what the text says of the pay, for every posting."""
    return postings.select("msg_id", "salary", pay_terms(F.col("salary")).alias("terms")).select("msg_id", "salary", "terms.*")


def posting_dates(postings: DataFrame) -> DataFrame:
    """``msg_id, time, post_date, age_days``: when each posting was published, seen from its message."""
    crawl_day = utc_day(F.col("ts"))
    dated = postings.select("msg_id", "time", crawl_day.alias("day"), posting_date(F.col("time"), crawl_day).alias("post_date"))
    return dated.select("msg_id", "time", "post_date", F.date_diff("day", "post_date").alias("age_days"))


def salary_by_size_band(salaried: DataFrame) -> DataFrame:
    """``band_no, band, postings, accepted, avg_min, avg_max`` per employer-size band."""
    ship_package(salaried.sparkSession)
    labelled = salary_by(salaried.withColumn("band", size_band(F.col("company_size"))), "band")
    return labelled.select(band_number(F.col("band")).alias("band_no"), "band", "postings", "accepted", "avg_min", "avg_max")


def clean_postings(postings: DataFrame) -> DataFrame:
    """One typed row per posting, from its latest crawl whatever its salary text.

    The winner of each url is picked by a partial aggregate, so that
    texts are cleaned once per posting and not once per crawl.
    """
    ship_package(postings.sparkSession)
    fields = ["job_name", "company_name", "degree", "company_size", "area", "job_type", "salary", "exp", "time"]
    latest = with_url_key(postings).groupBy("url_key").agg(
        F.max(F.struct(*CRAWL_ORDER, "msg_id", *fields)).alias("last")).select("url_key", "last.*")
    terms = latest.withColumn("terms", pay_terms(F.col("salary")))
    return terms.select(
        "url_key", fold_title(F.col("job_name")).alias("title"),
        *[trimmed(F.col(c)).alias(c) for c in ("company_name", "degree", "job_type", "exp")],
        district(F.col("area")).alias("district"), size_band(F.col("company_size")).alias("size_band"), "terms.*",
        posting_date(F.col("time"), utc_day(F.col("ts"))).alias("post_date"), F.col("ts").alias("last_ts"))
