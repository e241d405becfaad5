"""Typed postings: pay terms, dates, size bands, districts and new words. All values are made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postingflow.functions.dates import posting_date
from postingflow.functions.pay import pay_terms
from postingflow.operators import clean
from postingflow.operators.postings import parse_postings
from postingflow.plans import batch
from tests.helpers import line, messages


@pytest.mark.parametrize("text, terms", [
    ("1-2万", (10000, 20000, "month", None)),
    ("8千-1.4万", (8000, 14000, "month", None)),
    ("150-200元/天", (150, 200, "day", None)),
    ("约 15 - 25K·14薪", (15000, 25000, "month", 14)),
    ("20万-30/年-", (200000, 300000, "year", None)),
    ("2万-1万", (20000, 10000, "month", None)),
    ("1万-2万-3万", None), ("面议", None), ("", None), ("10-20", None), ("1万-2万·100薪", None), ("1.万-2万", None), (None, None),
])
def test_pay_terms(spark, text, terms):
    found = spark.createDataFrame([(text,)], "salary string").select(pay_terms(F.col("salary"))).first()[0]
    assert found == terms if terms is None else tuple(found) == terms


@pytest.mark.parametrize("text, crawled, date", [
    ("2026-03-05", "2026-03-09", "2026-03-05"), (" 昨天 ", "2026-03-01", "2026-02-28"), ("刚刚", "2026-03-01", "2026-03-01"),
    ("120天前", "2026-03-01", "2025-11-01"), ("12月31日", "2026-01-02", "2025-12-31"), ("发布于01-02", "2025-12-30", "2026-01-02"),
    # 1 July lies 184 days after 29 December and 181 before it; 366-day years can tie.
    ("07月01日", "2025-12-29", "2025-07-01"), ("07月02日", "2024-01-01", "2023-07-02"), ("02月29日", "2025-03-01", "2024-02-29"),
    ("02月29日", "2026-03-01", None), ("2026-02-30", "2026-03-01", None), ("02月30日", "2026-03-01", None),
    ("3月5日", "2026-03-09", None), ("1000天前", "2026-03-09", None), ("", "2026-03-09", None), (None, "2026-03-09", None),
])
def test_posting_date(spark, text, crawled, date):
    row = spark.createDataFrame([(text, dt.date.fromisoformat(crawled))], "time string, day date")
    found = row.select(posting_date(F.col("time"), F.col("day"))).first()[0]
    assert found == (date and dt.date.fromisoformat(date))


def test_the_earlier_of_two_equally_near_dates(spark):
    # From 1 January 2024 the days 2 July 2023 and 2 July 2024 lie 183 days away.
    row = spark.createDataFrame([("07月02日", dt.date(2024, 1, 1))], "time string, day date")
    assert row.select(posting_date(F.col("time"), F.col("day"))).first()[0] == dt.date(2023, 7, 2)


def test_readable_pay_agrees_with_accepted_salaries(spark, sf001):
    terms = batch.salary_terms(spark, sf001)
    both = terms.where("pay_min is not null").join(batch.normalize_salary_report(spark, sf001).where("not rejected"), "msg_id")
    assert both.count() > 1000 and both.where("pay_min != salary_min or pay_max != salary_max").count() == 0


def test_size_bands_add_up(spark, sf001):
    rows = batch.company_size_normalized(spark, sf001).collect()
    assert sum(r.postings for r in rows) == batch.normalize_salary_report(spark, sf001).count()
    labels = {"２０－９９人": "20-99", " 100 - 299 人": "100-299", "10000人以上": "10000+", "本科": "unknown", "": "unknown"}
    found = spark.createDataFrame([(k,) for k in labels], "label string").select("label", clean.size_band(F.col("label"))).collect()
    assert dict(map(tuple, found)) == labels


def test_clean_postings_keep_the_latest_crawl(spark):
    url = "https://jobs.example.net/p/1.html"
    rows = messages(spark, [
        line(url=url + "?ka=1", area="海淀区"), line(url=url, area=" 朝阳 区", salary="面议", exp=" 1年 ", time="昨天"),
        line(url="ftp://x"), line(url=url + "2", area="", company_size="9", salary="1-2万·13薪")])
    found = {r.url_key: r for r in clean.clean_postings(parse_postings(rows).rows).collect()}
    assert set(found) == {url, url + "2"}
    first, second = found[url], found[url + "2"]
    assert (first.district, first.pay_min, first.exp, first.post_date) == ("朝阳", None, "1年", dt.date(2026, 3, 1))
    assert (second.district, second.size_band, second.pay_max, second.payments) == ("", "unknown", 20000, 13)


def test_clean_table_has_one_row_per_url(spark, odd):
    table = batch.clean_postings_table(spark, odd)
    assert table.count() == table.select("url_key").distinct().count() == batch.latest_posting_per_url(spark, odd).select(
        "url_key").union(table.select("url_key")).distinct().count()
    assert table.where("title is null or district is null or size_band is null").count() == 0


def test_new_words_match_direct_counting(spark, sf001):
    known = {r.word for r in batch.effective_lexicon(spark, sf001).collect()}
    titles = {r.msg_id: r.job_name for r in batch.parse_postings(spark, sf001).collect()}
    tokens = {}
    for r in batch.explode_keywords(spark, sf001).collect():
        tokens.setdefault(r.msg_id, []).append((r.pos, r.token))
    pairs = Counter()
    chinese = lambda t: all("一" <= c <= "龥" for c in t)
    for msg, found in tokens.items():
        end, inside = 0, []
        for _, token in sorted(found):
            end += len(token)
            if end <= len(titles[msg]):
                inside.append(token)
        pairs.update((a, b) for a, b in zip(inside, inside[1:]) if chinese(a) and chinese(b))
    left, right = Counter(), Counter()
    for (a, b), n in pairs.items():
        left[a] += n
        right[b] += n
    want = {(a, b, a + b): (n, n * pairs.total() / (left[a] * right[b])) for (a, b), n in pairs.items() if a + b not in known}
    found = {(r.left_token, r.right_token, r.word): (r.n, r.lift) for r in batch.new_word_candidates(spark, sf001).collect()}
    assert want.keys() == found.keys() and want
    assert all(n == found[k][0] and abs(x - found[k][1]) < 1e-9 * x for k, (n, x) in want.items())
