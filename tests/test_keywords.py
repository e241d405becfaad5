"""Keyword reports against plain-Python brute force over the same postings."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pyspark.sql import functions as F

from postingflow.functions.segment import Dictionary, segment
from postingflow.plans import batch
from postingflow.plans.sql import reference_sql
from tests.compare import duckdb_rows

WORD = re.compile("[A-Za-z0-9一-龥]")


@pytest.fixture(scope="module")
def truth(sf001):
    """Postings and their tokens, computed without Spark."""
    lex = duckdb_rows(sf001, reference_sql("effective_lexicon"), ["word", "freq"])
    words = {w: f for w, f in lex}
    d = Dictionary.build(words, sum(words.values()), min(words.values()))
    posts = duckdb_rows(sf001, reference_sql("land_parsed_postings"), ["msg_id", "job_name", "job_type", "area", "ts"])
    toks = {m: segment(j + t, d) for m, j, t, _, _ in posts}
    return {"posts": posts, "tokens": toks, "words": set(words)}


def test_explode_keywords(spark, sf001, truth):
    got = defaultdict(dict)
    for r in batch.explode_keywords(spark, sf001).collect():
        got[r["msg_id"]][r["pos"]] = r["token"]
    want = {m: dict(enumerate(t)) for m, t in truth["tokens"].items() if t}
    assert dict(got) == want


def test_keyword_count(spark, sf001, truth):
    want = Counter(t for ts in truth["tokens"].values() for t in ts)
    got = {r["token"]: r["n"] for r in batch.keyword_count(spark, sf001).collect()}
    assert got == dict(want)


def test_pair_cooccurrence(spark, sf001, truth):
    want = Counter()
    for ts in truth["tokens"].values():
        s = sorted({t for t in ts if WORD.search(t)})
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                want[(s[i], s[j])] += 1
    got = {(r["token_a"], r["token_b"]): r["n"] for r in batch.keyword_pair_cooccurrence(spark, sf001).collect()}
    assert got == dict(want)


def test_unknown_tokens(spark, sf001, truth):
    n, posts = Counter(), defaultdict(set)
    for m, ts in truth["tokens"].items():
        for t in ts:
            if WORD.search(t) and t not in truth["words"]:
                n[t] += 1
                posts[t].add(m)
    got = {r["token"]: (r["n"], r["postings"]) for r in batch.unknown_token_report(spark, sf001).collect()}
    assert got == {t: (n[t], len(posts[t])) for t in n}


def test_tfidf_top10(spark, sf001, truth):
    area_of = {m: a for m, _, _, a, _ in truth["posts"]}
    per = defaultdict(Counter)
    for m, ts in truth["tokens"].items():
        for t in ts:
            if WORD.search(t):
                per[area_of[m]][t] += 1
    docs = len(per)
    df = Counter(t for c in per.values() for t in c)
    want = {}
    for a, c in per.items():
        total = sum(c.values())
        scored = sorted(((-(n / total) * math.log(docs / df[t]), t) for t, n in c.items()))[:10]
        for r, (s, t) in enumerate(scored, start=1):
            want[(a, r)] = (t, -s)
    got = {(r["area"], r["rank"]): (r["token"], r["score"]) for r in batch.tfidf_keywords_by_area(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], rel_tol=1e-9, abs_tol=1e-12)


def test_heavy_hitters(spark, sf001, truth):
    counts = Counter(t for ts in truth["tokens"].values() for t in ts)
    total = sum(counts.values())
    got = {r["token"]: r["n_est"] for r in batch.heavy_hitter_keywords(spark, sf001).collect()}
    for t, c in counts.items():
        if c >= 0.001 * total:
            assert t in got
        if c < 0.0009 * total:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.0001 * total


def test_textrank_matches_power_iteration(spark, sf001, truth):
    kept = {m: [t for t in ts if len(t) >= 2 and WORD.search(t)] for m, ts in truth["tokens"].items()}
    nodes = sorted({t for ts in kept.values() for t in ts})
    idx = {t: i for i, t in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for ts in kept.values():
        for i in range(len(ts)):
            for j in range(i + 1, min(i + 5, len(ts))):
                if ts[i] != ts[j]:
                    a, b = idx[ts[i]], idx[ts[j]]
                    w[a, b] += 1
                    w[b, a] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    s = np.ones(len(nodes))
    for _ in range(2000):
        s = 0.15 + 0.85 * (p.T @ s)
    s = s / s.max()
    order = sorted(range(len(nodes)), key=lambda i: (-s[i], nodes[i]))[:50]
    got = batch.textrank_title_keywords(spark, sf001).orderBy("rank").collect()
    assert len(got) == 50
    for r in got:
        assert abs(r["score"] - s[idx[r["token"]]]) <= 1e-6
    assert [r["token"] for r in got][:10] == [nodes[i] for i in order][:10]


def test_textrank_stores_the_graph_and_no_row_per_posting(spark):
    """A title repeated many times (made up) adds weight, not stored rows."""
    from pathlib import Path

    from postingflow.operators.textrank import textrank
    from postingflow.session import shared_dir

    def stored() -> int:
        return sum(p.stat().st_size for p in Path(shared_dir(spark).removeprefix("file:")).rglob("part-*"))

    sizes, results = [], []
    for postings in (10, 50_000):
        title = spark.range(postings).select(F.array(*map(F.lit, ["aa", "bb", "-", "cc", "aa"])).alias("tokens"))
        alone = spark.range(1).select(F.array(F.lit("dd")).alias("tokens"))
        before = stored()
        results.append([(r["token"], round(r["score"], 6)) for r in textrank(title.unionByName(alone)).orderBy("rank").collect()])
        sizes.append(stored() - before)
    assert results[0] == results[1] and {token for token, _ in results[0]} == {"aa", "bb", "cc", "dd"}
    assert sizes[1] < 2 * sizes[0]


def test_shipped_dictionary_cuts_like_one_in_memory(spark):
    """Words of different lengths, out of order, and texts without any of them (made up)."""
    from postingflow.operators import keywords

    words = [("开发工程师", 3), ("数据", 50), ("开发", 40), ("python", 9), ("工程师", 30), ("龥", 2), ("一", 4)]
    texts = ["数据开发工程师", "一龥", "python 3", "", None, "未知", "高级数据一开发"]
    rows = spark.createDataFrame([(t,) for t in texts], "job_name string")
    for lexicon in (words, words[3:4], []):
        effective = spark.createDataFrame(lexicon, "word string, freq long")
        known = Dictionary.build(dict(lexicon), sum(f for _, f in lexicon) or 1, min((f for _, f in lexicon), default=1))
        got = keywords.with_tokens(rows, effective, text=F.col("job_name")).collect()
        assert {r["job_name"]: r["tokens"] for r in got} == {t: segment(t, known) for t in texts}


def test_each_posting_is_segmented_once(spark, sf001):
    for report in (batch.keyword_count, batch.keyword_daily_trend, batch.explode_keywords):
        plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("ArrowEvalPython") == 1


def _day(ts):
    import datetime as dt

    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc)
    return ts.date()


def _window(ts):
    import datetime as dt

    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    epoch = dt.datetime(1970, 1, 1)
    us = (ts - epoch) // dt.timedelta(microseconds=1)
    return epoch + dt.timedelta(microseconds=us - us % 5_000_000)


def _ranked(counter_by_group, k):
    out = {}
    for g, c in counter_by_group.items():
        for rank, (t, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:k], start=1):
            out[(g, rank)] = (t, n)
    return out


def test_top_keywords_per_day_and_window(spark, sf001, truth):
    ts_of = {m: ts for m, _, _, _, ts in truth["posts"]}
    per_day, per_window = defaultdict(Counter), defaultdict(Counter)
    for m, toks in truth["tokens"].items():
        for t in toks:
            if WORD.search(t):
                per_day[_day(ts_of[m])][t] += 1
                per_window[_window(ts_of[m])][t] += 1
    got = {(r["day"], r["rank"]): (r["token"], r["n"]) for r in batch.top_keywords_per_day(spark, sf001).collect()}
    assert got == _ranked(per_day, 20)
    got = {(r["window_start"], r["rank"]): (r["token"], r["n"]) for r in batch.window_top_keywords(spark, sf001).collect()}
    assert got == _ranked(per_window, 10)


def test_keyword_daily_trend(spark, sf001, truth):
    import datetime as dt

    ts_of = {m: ts for m, _, _, _, ts in truth["posts"]}
    daily = Counter()
    for m, toks in truth["tokens"].items():
        for t in toks:
            if WORD.search(t):
                daily[(_day(ts_of[m]), t)] += 1
    want = {(d, t): (n, daily.get((d - dt.timedelta(days=1), t), 0)) for (d, t), n in daily.items()}
    got = {(r["day"], r["token"]): (r["n"], r["prev_n"]) for r in batch.keyword_daily_trend(spark, sf001).collect()}
    assert got == want
    assert all(r["change"] == r["n"] - r["prev_n"] for r in batch.keyword_daily_trend(spark, sf001).collect())


def test_salary_by_title_keyword(spark, sf001):
    lex = duckdb_rows(sf001, reference_sql("effective_lexicon"), ["word", "freq"])
    words = {w: f for w, f in lex}
    d = Dictionary.build(words, sum(words.values()), min(words.values()))
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    rows = duckdb_rows(
        sf001,
        "WITH " + reference_sql("normalize_salary").removeprefix("WITH ").split("\nSELECT msg_id, area")[0]
        + "\nSELECT job_name, salary_min, salary_max, rejected FROM salaried",
        ["job_name", "salary_min", "salary_max", "rejected"],
    )
    for name, lo, hi, rejected in rows:
        if rejected:
            continue
        for t in {t for t in segment(name, d) if WORD.search(t)}:
            s = sums[t]
            s[0] += 1
            s[1] += lo
            s[2] += hi
    got = {r["token"]: (r["postings"], r["avg_min"], r["avg_max"]) for r in batch.salary_by_title_keyword(spark, sf001).collect()}
    assert got.keys() == sums.keys()
    for t, (n, lo, hi) in sums.items():
        assert got[t][0] == n
        assert math.isclose(got[t][1], lo / n, rel_tol=1e-9) and math.isclose(got[t][2], hi / n, rel_tol=1e-9)
