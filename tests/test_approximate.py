"""Approximate and random reports against their stated error bounds."""

import math
import re
from collections import Counter, defaultdict
from pyspark.sql import functions as F
from postingflow.plans import batch
from postingflow.plans.sql import reference_sql
from tests.compare import duckdb_rows


def test_approx_distinct_companies_within_5_percent(spark, sf001):
    exact = {a: (c, p) for a, c, p in duckdb_rows(sf001, reference_sql("distinct_companies_by_area"), ["area", "companies", "postings"])}
    for r in batch.approx_distinct_companies_by_area(spark, sf001).collect():
        c, p = exact[r["area"]]
        assert r["postings"] == p
        slack = 1 if c < 20 else 0.05 * c
        assert abs(r["companies_est"] - c) <= slack


def test_approx_daily_distinct_urls_within_3_percent(spark, sf001):
    rows = duckdb_rows(sf001, reference_sql("daily_postings_by_area"), ["day", "messages", "postings"])
    msgs = Counter()
    for d, m, _ in rows:
        msgs[d] += m
    urls = duckdb_rows(
        sf001,
        "WITH " + reference_sql("land_parsed_postings").removeprefix("WITH ").split("\nSELECT")[0]
        + "\nSELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT url_key) AS n FROM url_keyed GROUP BY 1",
        ["day", "n"],
    )
    exact = dict(urls)
    for r in batch.approx_daily_distinct_urls(spark, sf001).collect():
        assert r["messages"] == msgs[r["day"]]
        assert abs(r["postings_est"] - exact[r["day"]]) <= 0.03 * exact[r["day"]]


def test_approx_quantile_ranks(spark, sf001):
    vals = defaultdict(lambda: ([], []))
    for a, lo, hi, rej in duckdb_rows(sf001, reference_sql("normalize_salary"), ["area", "salary_min", "salary_max", "rejected"]):
        if not rej:
            vals[a][0].append(lo)
            vals[a][1].append(hi)
    for r in batch.approx_salary_quantiles_by_area(spark, sf001).collect():
        lo, hi = vals[r["area"]]
        n = len(lo)
        assert r["n"] == n
        for q, v, xs in [(0.5, r["p50_min"], lo), (0.9, r["p90_min"], lo), (0.5, r["p50_max"], hi), (0.9, r["p90_max"], hi)]:
            # With ties a value covers a range of ranks; it must meet the window.
            below = sum(1 for x in xs if x < v)
            upto = sum(1 for x in xs if x <= v)
            slack = 0.01 * n + 1
            assert below <= q * n + slack and upto >= q * n - slack


def trigrams(t):
    return {t} if len(t) < 3 else {t[i : i + 3] for i in range(len(t) - 2)}
