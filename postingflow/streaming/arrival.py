"""Windows on arrival time, emitted by the clock: the live "timer" mode.

Each posting is stamped with its micro-batch's processing time and added to
the 5-second window of that time. A window's totals per key are held in
state and emitted once, when the wall clock passes the window's end, even
if no further message arrives (a processing-time timeout), then dropped.
This is the behaviour a live display of result lines needs: every line is
final, and an idle topic still flushes its last window.

Rows are added up before they are dealt by key, so that a key with most of
the postings sends a few subtotals per task to its state, not every posting.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from postingflow.functions.text import result_line
from postingflow.operators import keywords
from postingflow.operators.postings import normalize_salary, parse_postings
from postingflow.session import ship_package
from postingflow.sources.topic import TopicTarget
from postingflow.streaming import jobs

WINDOW_SECONDS = 5


def _subtotals(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        yield part.groupby(["start_us", "key"], dropna=False, as_index=False, sort=False).sum()


def _timer_totals(seconds: int, measures: list[str]):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        start_us, value = key
        if state.hasTimedOut:
            totals = dict(zip(measures, state.get))
            state.remove()
            yield pd.DataFrame({"start_us": [start_us], "key": [value]} | {m: [t] for m, t in totals.items()})
            return
        totals = list(state.get) if state.exists else [0] * len(measures)
        for part in batches:
            totals = [t + part[m].sum().item() for t, m in zip(totals, measures)]
        state.update(tuple(totals))
        end_ms = int(start_us) // 1000 + seconds * 1000
        state.setTimeoutDuration(max(end_ms - state.getCurrentProcessingTimeMs(), 1))

    return update


def arrival_window_totals(rows: DataFrame, key: str, seconds: int = WINDOW_SECONDS, **sums: Column) -> DataFrame:
    """``window_start, key, n`` and the total of each of ``sums`` (doubles) per
    arrival window. Each row is emitted once, after its window has closed on
    the wall clock (output mode append)."""
    ship_package(rows.sparkSession)
    measures = ["n", *sums]
    schema = ", ".join(["n long", *[f"{name} double" for name in sums]])
    # Windows are keyed by epoch microseconds, which no session time zone shifts.
    stamped = rows.select(
        F.unix_micros(F.window(F.current_timestamp(), f"{seconds} seconds").start).alias("start_us"),
        F.col(key).alias("key"),
        F.lit(1).cast("long").alias("n"),
        *[total.cast("double").alias(name) for name, total in sums.items()],
    )
    row = f"start_us long, key string, {schema}"
    totals = stamped.mapInPandas(_subtotals, row).groupBy("start_us", "key").applyInPandasWithState(
        _timer_totals(seconds, measures),
        outputStructType=row,
        stateStructType=schema,
        outputMode="append",
        timeoutConf=GroupStateTimeout.ProcessingTimeTimeout,
    )
    return totals.select(F.timestamp_micros("start_us").alias("window_start"), F.col("key").alias(key), *measures)


def arrival_counts(messages: DataFrame, key: str) -> DataFrame:
    """``window_start, key, n, line``: postings per ``key`` value."""
    counted = arrival_window_totals(parse_postings(messages).rows, key)
    return counted.withColumn("line", result_line(F.col(key), F.col("n")))


def arrival_salaries(messages: DataFrame, key: str = "area") -> DataFrame:
    """``window_start, key, n, avg_min, avg_max, line``: postings and mean salary bounds,
    rejected salaries counted as -1 as in the other windowed report."""
    totals = arrival_window_totals(
        normalize_salary(parse_postings(messages).rows).rows, key, low=F.col("salary_min"), high=F.col("salary_max"))
    means = totals.select(
        "window_start", key, "n", (F.col("low") / F.col("n")).alias("avg_min"), (F.col("high") / F.col("n")).alias("avg_max"))
    return means.withColumn("line", result_line(F.col(key), F.col("avg_min"), F.col("avg_max")))


def arrival_keywords(messages: DataFrame, effective: DataFrame) -> DataFrame:
    """``window_start, token, n, line``: occurrences per token."""
    tokenized = keywords.with_tokens(parse_postings(messages).rows, effective)
    counted = arrival_window_totals(keywords.explode_tokens(tokenized, []), "token")
    return counted.withColumn("line", result_line(F.col("token"), F.col("n")))


def arrival_window_job(results: DataFrame, path: str, checkpoint: str, target: TopicTarget | None = None) -> StreamingQuery:
    """Runs one of the reports above live: rows to a table, lines to ``target``.

    It runs on a processing-time trigger, which lets the clock close idle windows.
    The state is dealt out to as many tasks as run at once. It holds only the subtotals of
    open windows, and every batch, an idle one too, opens and commits each part of it.
    """
    conf, setting = results.sparkSession.conf, "spark.sql.shuffle.partitions"
    before = conf.get(setting)
    conf.set(setting, min(int(before), results.sparkSession.sparkContext.defaultParallelism))
    try:
        return jobs.result_job(results, path, checkpoint, target, available_now=False)
    finally:
        conf.set(setting, before)
