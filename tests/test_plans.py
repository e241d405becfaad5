"""Plan shape: salary and count reports stay in the JVM, filters and column
pruning reach the scan, and nothing funnels through a single partition."""

import io
import re
from contextlib import redirect_stdout

import pytest

from postingflow.operators.market import posting_versions
from postingflow.plans import batch


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JVM_ONLY = [
    "count_by_degree", "count_by_area", "avg_salary_by_area", "valid_salary_by_area", "window_count_by_area",
    "salary_quantiles_by_area", "latest_posting_per_url", "drop_redelivered_lines", "late_message_report",
    "salary_change_log", "daily_postings_by_area", "company_salary_ranking",
]


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_and_no_single_partition(spark, sf001, name):
    text = plan_text(getattr(batch, name)(spark, sf001))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "SinglePartition" not in text


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(batch.avg_salary_by_area(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,test), IsNotNull(value)]" in text
    assert "ReadSchema: struct<topic:string,value:binary>" in text


def test_partial_aggregation_before_shuffle(spark, sf001):
    text = plan_text(batch.count_by_area(spark, sf001))
    assert "partial_count" in text


def test_posting_versions_are_not_shuffled_once_more_for_their_numbers(spark, sf001):
    current = spark.read.parquet(f"{sf001}/posting_current.parquet")
    text = plan_text(posting_versions(batch._postings(spark, sf001), current))
    assert not re.search(r"hashpartitioning\(url_key#\d+, version#\d+", text)
