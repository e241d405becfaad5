"""Splitting lines into postings (all lines here are made up for the test)."""

from postingflow.operators.postings import parse_postings
from tests.helpers import messages


def parse(spark, values):
    parsed = parse_postings(messages(spark, values))
    rows = {r["msg_id"]: r for r in parsed.rows.collect()}
    bad = {r["msg_id"]: r for r in parsed.quarantine.collect()}
    return rows, bad


def test_line_cases(spark):
    values = [
        "a,b,c,d,e,f,g,h,i,j",
        "a,b,c,d,,f,g,h,i,j",
        "a,b,c,d, e ,f,g,h,i,j",
        "a,b,c,d,e,f,g,h,i,j,k",
        "a,b,c,d,e,f,g,h,i,,k",
        '"a,x",b,c,d,e,f,g,h,i,j',
        "a,b,c,d,e,f,g,h,i,",
        "",
        "job_name,company_name,degree,company_size,area,job_type,salary,exp,time,url",
        "a,b,c,d,e,f,g,h,i,j\r",
        None,
    ]
    rows, bad = parse(spark, values)
    assert rows[1]["area"] == "e" and rows[1]["url"] == "j"
    assert rows[2]["area"] == ""
    assert rows[3]["area"] == " e "
    assert rows[4]["url"] == "j"
    assert rows[5]["url"] == ""
    assert rows[6]["degree"] == "b" and rows[6]["area"] == "d"
    assert 7 in bad and bad[7]["reason"] == "short"
    assert 8 in bad and bad[8]["line"] == ""
    assert rows[9]["job_name"] == "job_name"
    assert rows[10]["url"] == "j\r"
    assert 11 not in rows and 11 not in bad
    assert len(rows) + len(bad) == 10


def test_invalid_utf8_is_replaced(spark):
    cut = "a,b,c,d,e,f,g,h,i,北".encode("utf-8")[:-1]
    rows, _ = parse(spark, [cut])
    assert rows[1]["url"] == "�"


def test_counts_sum_to_rows(spark):
    from postingflow.operators.counts import count_by

    values = [f"t{i},c,d{i % 3},s,a{i % 4},j,1万-2万,e,t,u" for i in range(50)] + ["short,line"]
    parsed = parse_postings(messages(spark, values))
    total = sum(r["n"] for r in count_by(parsed.rows, "degree").collect())
    assert total == 50


def test_urls_are_judged_as_their_keys_would_be(spark):
    from postingflow.functions.text import url_key
    from postingflow.operators.crawls import with_url_key

    # Made up for the test, with white space and line ends that Java's expressions treat differently.
    urls = ["https://a", " \t\r\nhttp://b \r\n", "http://c?x=1", "http://", "http:// ", "http://d \u2028", "https://e\n?f",
            "\u2028http://g", "\u00a0http://h", "x http://i", "x\nhttp://j", "?http://k", "ht?tp://l", "HTTP://m", "http:/n", "ftp://o", " ", "", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    found = with_url_key(rows)
    want = [(r.url, r.url_key) for r in rows.select("url", url_key(rows.url).alias("url_key")).collect() if r.url_key is not None]
    assert len(want) == 7 and [(r.url, r.url_key) for r in found.collect()] == want
    filters = [x for x in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in x]
    assert filters and not [x for x in filters if "regexp_replace" in x]
