"""Salary reports over normalised postings.

Accepted rows are those with ``rejected`` false; their bounds never include
the -1 marker. ``average_salary`` keeps the marker in the means on purpose:
that is how the long-standing district salary report is defined, and
``valid_salary`` gives the unbiased means next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingflow.functions.salary import salary_pattern, with_salary_bounds
from postingflow.functions.text import result_line, utc_day
from postingflow.operators.counts import WINDOW_SECONDS

def _accepted() -> Column:
    return ~F.col("rejected")


def _accepted_mean(col: str) -> Column:
    return F.avg(F.when(_accepted(), F.col(col)))


def average_salary(rows: DataFrame, key: str = "area") -> DataFrame:
    """``key, avg_min, avg_max``: plain means, rejected rows counted as -1."""
    return rows.groupBy(key).agg(F.avg("salary_min").alias("avg_min"), F.avg("salary_max").alias("avg_max"))


def average_salary_by_window(rows: DataFrame, key: str = "area", time_col: str = "ts", seconds: int = WINDOW_SECONDS) -> DataFrame:
    """``window_start, key, avg_min, avg_max, line`` per tumbling window."""
    return (
        rows.groupBy(F.window(time_col, f"{seconds} seconds").alias("w"), key)
        .agg(F.avg("salary_min").alias("avg_min"), F.avg("salary_max").alias("avg_max"))
        .select(F.col("w.start").alias("window_start"), key, "avg_min", "avg_max")
        .withColumn("line", result_line(F.col(key), F.col("avg_min"), F.col("avg_max")))
    )


def valid_salary(rows: DataFrame, key: str = "area") -> DataFrame:
    """``key, postings, rejected, avg_min, avg_max`` with unbiased means."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("rejected")).alias("rejected"),
        _accepted_mean("salary_min").alias("avg_min"),
        _accepted_mean("salary_max").alias("avg_max"),
    )


def salary_by(rows: DataFrame, key: str) -> DataFrame:
    """``key, postings, accepted, avg_min, avg_max`` for any posting field."""
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(_accepted()).alias("accepted"),
        _accepted_mean("salary_min").alias("avg_min"),
        _accepted_mean("salary_max").alias("avg_max"),
    )


def reversed_ranges(rows: DataFrame, key: str = "area") -> DataFrame:
    """``key, accepted, reversed, equal``: bounds compared as parsed."""
    return (
        rows.filter(_accepted())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.count_if(F.col("salary_min") > F.col("salary_max")).alias("reversed"),
            F.count_if(F.col("salary_min") == F.col("salary_max")).alias("equal"),
        )
    )


def salary_rollup(rows: DataFrame, outer: str = "area", inner: str = "degree") -> DataFrame:
    """Accepted means per (outer, inner), per outer (level 1) and overall (level 0).

    ``grouping_id`` tells a subtotal from a group whose value is empty or
    null, so empty strings stay ordinary values.
    """
    agg = (
        rows.filter(_accepted())
        .rollup(outer, inner)
        .agg(
            F.grouping_id().alias("_gid"),
            F.count(F.lit(1)).alias("postings"),
            F.avg("salary_min").alias("avg_min"),
            F.avg("salary_max").alias("avg_max"),
        )
    )
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0).cast("int")
    return agg.select(level.alias("level"), outer, inner, "postings", "avg_min", "avg_max")


def nearest_rank_quantiles(values: DataFrame, key: str, cols: list[str], quantiles: dict[str, int]) -> DataFrame:
    """Exact nearest-rank quantiles of each of ``cols`` per ``key``, one pass.

    The q-quantile is the least value v with at least ceil(q * n) values
    <= v. The columns are unpivoted and rows counted per (key, column,
    value), so a key holding a third of all rows costs one row per distinct
    value; cumulative counts then run over those small groups. Output
    columns are ``n`` and ``<name>_<col>`` for each quantile name and column
    (``quantiles`` maps a name to q in percent).
    """
    stacked = values.select(
        key,
        F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_v")) for c in cols])).alias("_s"),
    ).select(key, "_s._col", "_s._v")
    counted = stacked.groupBy(key, "_col", "_v").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(key, "_col")
    cum = counted.withColumn(
        "_cum", F.sum("_c").over(w.orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_n", F.sum("_c").over(w))
    picks = [
        F.min(
            F.when((F.col("_col") == c) & (F.col("_cum") >= F.expr(f"(_n * {pct} + 99) div 100")), F.col("_v"))
        ).alias(f"{name}_{c}")
        for name, pct in quantiles.items()
        for c in cols
    ]
    return cum.groupBy(key).agg(F.max("_n").alias("n"), *picks)


def salary_quantiles(rows: DataFrame, key: str = "area") -> DataFrame:
    """``key, n, p50_min, p90_min, p50_max, p90_max`` over accepted rows, exact."""
    acc = rows.filter(_accepted()).select(key, F.col("salary_min").alias("min"), F.col("salary_max").alias("max"))
    q = nearest_rank_quantiles(acc, key, ["min", "max"], {"p50": 50, "p90": 90})
    return q.select(key, "n", "p50_min", "p90_min", "p50_max", "p90_max")


def salary_outliers(rows: DataFrame, key: str = "area", reach: float = 3.0) -> DataFrame:
    """Accepted postings with a bound further than ``reach`` interquartile ranges outside
    the quartiles of the same bound of their ``key``: ``msg_id, key, url, salary_min,
    salary_max, min_outlier, max_outlier``. Where both quartiles are equal, every other value is outside.
    """
    bounds = ["salary_min", "salary_max"]
    accepted = rows.filter(_accepted()).select("msg_id", key, "url", *bounds)
    quartiles = nearest_rank_quantiles(accepted, key, bounds, {"q1": 25, "q3": 75})

    def outside(bound: str) -> Column:
        low, high = F.col(f"q1_{bound}"), F.col(f"q3_{bound}")
        return (F.col(bound) < low - reach * (high - low)) | (F.col(bound) > high + reach * (high - low))

    judged = accepted.join(quartiles, key).withColumns({"min_outlier": outside("salary_min"), "max_outlier": outside("salary_max")})
    return judged.filter("min_outlier or max_outlier").select("msg_id", key, "url", *bounds, "min_outlier", "max_outlier")


def approx_salary_quantiles(rows: DataFrame, key: str = "area", accuracy: int = 10_000) -> DataFrame:
    """Like ``salary_quantiles`` but from mergeable sketches: rank error at
    most n / accuracy, with constant memory per key however large it is."""
    acc = rows.filter(_accepted())
    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = acc.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary_min", q, accuracy).alias("_lo"),
        F.percentile_approx("salary_max", q, accuracy).alias("_hi"),
    )
    return agg.select(
        key,
        "n",
        F.col("_lo")[0].alias("p50_min"),
        F.col("_lo")[1].alias("p90_min"),
        F.col("_hi")[0].alias("p50_max"),
        F.col("_hi")[1].alias("p90_max"),
    )


def salary_bands(rows: DataFrame, width: int = 5000) -> DataFrame:
    """``band_low, postings, avg_max`` per ``width``-yuan band of salary_min."""
    band = (F.floor(F.col("salary_min") / width) * width).cast("bigint")
    return (
        rows.filter(_accepted())
        .groupBy(band.alias("band_low"))
        .agg(F.count(F.lit(1)).alias("postings"), F.avg("salary_max").alias("avg_max"))
    )


def daily_salary(rows: DataFrame, key: str = "area", time_col: str = "ts") -> DataFrame:
    """``day, key, accepted, avg_min, avg_max`` per UTC day of message time."""
    return (
        rows.filter(_accepted())
        .groupBy(utc_day(F.col(time_col)).alias("day"), key)
        .agg(
            F.count(F.lit(1)).alias("accepted"),
            F.avg("salary_min").alias("avg_min"),
            F.avg("salary_max").alias("avg_max"),
        )
    )


def salary_format_profile(postings: DataFrame) -> DataFrame:
    """``pattern, postings, rejected`` per shape of salary text.

    A posting counts as rejected when the salary rule rejects it (wrong
    shape) or quarantines it (unreadable number).
    """
    s = with_salary_bounds(postings.select("salary"))
    return s.groupBy(salary_pattern(F.col("salary")).alias("pattern")).agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~(F.col("shape_ok") & F.col("readable"))).alias("rejected"),
    )
