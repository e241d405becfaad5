"""Market reports, the commit log and the four reports of a folder. All postings are made up for the test."""

import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postingflow.operators import archive, lexicon, market
from postingflow.operators.crawls import CURRENT_COLUMNS
from postingflow.operators.postings import parse_postings
from postingflow.plans import batch, end_to_end
from postingflow.sources.topic import TopicTarget
from tests.helpers import BASE_TS, line, messages


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_percentiles_match_direct_comparison(spark, sf001):
    groups = defaultdict(list)
    rows = batch.pay_percentile_among_peers(spark, sf001).collect()
    for r in rows:
        groups[r.district, r.degree, r.exp].append(r.yearly_pay)
    for r in rows:
        others = groups[r.district, r.degree, r.exp]
        assert r.peers == len(others) - 1
        if r.peers:
            lower, equal = sum(p < r.yearly_pay for p in others), sum(p == r.yearly_pay for p in others) - 1
            assert r.percentile == pytest.approx((lower + equal / 2) / r.peers)
        else:
            assert r.percentile is None


def test_district_report_matches_the_clean_table(spark, sf001):
    clean = defaultdict(list)
    for r in batch.clean_postings_table(spark, sf001).collect():
        clean[r.district].append(r)
    report = {r.district: r for r in batch.district_market_report(spark, sf001).collect()}
    assert report.keys() == clean.keys()
    for district, rows in clean.items():
        found, degrees = report[district], Counter(r.degree for r in rows)
        assert (found.postings, found.companies) == (len(rows), len({r.company_name for r in rows}))
        assert found.top_degree == min(degrees, key=lambda d: (-degrees[d], d))
        assert len(found.top_keywords) == len(set(found.top_keywords)) <= 10


def test_commits_let_the_next_run_go_on(spark):
    root, topic = scratch(), f"{scratch()}/topic"
    none = spark.createDataFrame([], "commit_id long, group_id string, topic string, kafka_partition int, committed_offset long, commit_ts timestamp")
    archived = lambda: sorted(r.value for r in spark.read.text(f"{root}/lines").collect())

    def run(rows):
        commits = spark.read.parquet(f"{root}/commits") if os.path.exists(f"{root}/commits") else none
        return [tuple(r)[2:] for r in archive.archive_and_commit(rows, commits, "g", "test", f"{root}/lines", f"{root}/commits").collect()]

    rows = messages(spark, ["a", None, "b", None])
    assert run(rows) == [(0, 0, 2, 4)] and run(rows) == [(0, 4, 0, 4)]
    assert run(messages(spark, ["a", None, "b", None, "c"])) == [(0, 4, 1, 5)] and archived() == ["a", "b", "c"]


def test_a_failed_run_commits_nothing_and_is_written_over(spark, monkeypatch):
    root = scratch()
    commits = spark.createDataFrame([(7, "g", "test", 0, 1)], "commit_id long, group_id string, topic string, kafka_partition int, committed_offset long").withColumn(
        "commit_ts", F.timestamp_seconds(F.lit(4_000_000_000)))
    rows, paths = messages(spark, ["a", "b"]), (f"{root}/lines", f"{root}/commits")
    with monkeypatch.context() as failing:
        failing.setattr(archive.F, "row_number", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            archive.archive_and_commit(rows, commits, "g", "test", *paths)
    assert not os.path.exists(paths[1])
    assert archive.archive_and_commit(rows, commits, "g", "test", *paths).first().archived == 1
    assert [r.value for r in spark.read.text(paths[0]).collect()] == ["b"]
    again = archive.archive_and_commit(rows, commits.unionByName(spark.read.parquet(paths[1])), "g", "test", *paths)
    assert (again.first().archived, again.first().committed_offset) == (0, 2)


def test_four_reports_from_one_folder(spark, sf001):
    root = scratch()
    os.makedirs(f"{root}/incoming")
    rows = [line(area="海淀", degree="本科"), line(area="海淀", degree="硕士", salary="面议"), line(area="", salary="约1万-2万"), "short,line"]
    with open(f"{root}/incoming/a.csv", "w", encoding="utf-8") as f:
        f.write("\n".join(rows))
    effective = lexicon.effective_lexicon(spark.read.parquet(f"{sf001}/lexicon.parquet"))
    found = end_to_end.folder_to_all_reports(spark, f"{root}/incoming", effective, f"{root}/work").collect()
    lines = {name: sorted(r.line for r in found if r.report == name) for name in ("salary", "degree", "area", "keyword")}
    assert lines["salary"] == ["(海淀,4999.5,9999.5)"]
    assert lines["degree"] == ["(本科,2)", "(硕士,1)"] and lines["area"] == ["(,1)", "(海淀,2)"] and lines["keyword"]
    for name, want in lines.items():
        assert sorted(r.value for r in spark.read.text(f"{root}/work/archive/{name}").collect()) == want
    assert sorted(r.reason for r in spark.read.parquet(f"{root}/work/quarantine").collect()) == ["bad_salary", "short"]


def test_only_missed_postings_are_backfilled(spark):
    url = "https://jobs.example.net/p/{}.html".format
    target = TopicTarget("test", folder=f"{scratch()}/topic")
    present = messages(spark, [line(url=url(1) + "?ka=2")])
    files = spark.createDataFrame([("a", 1, line(url=url(1))), ("a", 2, line(url=url(2))), ("b", 1, line(url=url(2))), ("b", 2, "short"),
                                   ("b", 3, line(url="none"))], "file_name string, line_no int, value string")
    first = end_to_end.backfill_missed_files(files, present, target, "one").collect()
    assert {(r.file_name, r.line_no) for r in first} == {("a", 2), ("b", 1)} and sorted(r.kafka_offset for r in first) == [0, 1]
    now = present.unionByName(target.read(spark).select(*present.columns))
    assert end_to_end.backfill_missed_files(files, now, target, "two").count() == 0
    assert target.read(spark).count() == 2


def history(spark, values, seconds, known=()):
    """Versions of made-up crawls, and of ``known`` rows of url, salary and seconds since the start."""
    root = scratch()
    messages(spark, values, seconds=seconds).write.parquet(f"{root}/feed")
    current = spark.createDataFrame(list(known), "url string, salary string, seconds long").withColumn(
        "first_seen", F.lit(BASE_TS) + F.make_dt_interval(secs=F.col("seconds")))
    given = {c: F.lit("") for c in CURRENT_COLUMNS if c not in current.columns}
    current.withColumns(given).select(*CURRENT_COLUMNS).write.parquet(f"{root}/current")
    return market.posting_versions(parse_postings(spark.read.parquet(f"{root}/feed")).rows, spark.read.parquet(f"{root}/current"))


def test_history_folds_repeats_within_and_across_days(spark):
    day = 86_400
    crawls = [("1", 0), ("1", 5), ("2", 10), ("2", day), ("1", day), ("1", 2 * day), ("1", 4 * day), ("", 4 * day + 1)]
    found = history(spark, [line(salary=salary) for salary, _ in crawls], [at for _, at in crawls]).orderBy("version").collect()
    since = lambda at: at and (at - BASE_TS).total_seconds()
    assert [(r.version, r.salary, since(r.valid_from), since(r.valid_to), r.crawls) for r in found] == [
        (1, "1", 0, 10, 2), (2, "2", 10, day, 2), (3, "1", day, 4 * day + 1, 3), (4, "", 4 * day + 1, None, 1)]


def test_history_starts_from_known_postings(spark):
    known = [("https://a", None, 0), ("https://a", None, 0), ("https://a", "", 1), (None, "1", 0), ("https://b", "1", None)]
    found = history(spark, [line(url="none"), None, "short"], [0, 1, 2], known).orderBy("version").collect()
    assert [(r.url_key, r.version, r.salary, r.crawls) for r in found] == [("https://a", 1, None, 2), ("https://a", 2, "", 1)]


def test_history_reads_and_parses_each_table_once(spark):
    plan = history(spark, [line()], [0])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2 and plan.count("Generate ") == 1
