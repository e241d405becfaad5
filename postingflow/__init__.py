"""postingflow: job-posting analytics on Spark.

Crawled job postings arrive as comma-separated lines on a topic or in a
watched folder. This package parses them into postings, normalises salary
ranges, segments titles into keywords and computes counts, means, rankings
and data-quality reports, in batch (DataFrame / SQL) and as Structured
Streaming jobs that write result lines back to a topic or a text archive.

Every public operator is a ``DataFrame -> DataFrame`` function; the
``plans`` package wires them to the stored tables, one function per report.
"""

__all__ = ["operators", "functions", "sources", "streaming", "plans"]
