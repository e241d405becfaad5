"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from postingflow.sources.topic import MESSAGE_SCHEMA

BASE_TS = dt.datetime(2026, 3, 2, 0, 0, 0)


def messages(spark, values, topic="test", partition=0, seconds=None):
    """A messages table from raw line values (str, bytes or None).

    Offsets and msg_ids follow list order; ``seconds`` gives each message's
    create time as seconds after a fixed start.
    """
    rows = []
    for i, v in enumerate(values):
        b = v.encode("utf-8") if isinstance(v, str) else v
        s = seconds[i] if seconds is not None else i
        rows.append((i + 1, topic, partition, i, BASE_TS + dt.timedelta(seconds=s), None, b))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def line(**fields):
    """A ten-field posting line; unspecified fields get plain made-up values."""
    defaults = dict(
        job_name="Python开发", company_name="示例公司", degree="本科", company_size="20-99人", area="海淀",
        job_type="互联网", salary="1万-2万", exp="1-3年", time="2026-03-01", url="https://jobs.example.net/p/1.html",
    )
    defaults.update(fields)
    return ",".join(defaults[k] for k in defaults)
