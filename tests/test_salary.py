"""The salary rule on the documented cases (salary texts made up for the test)."""

import pytest

from postingflow.operators.postings import normalize_salary, parse_postings
from tests.helpers import line, messages

CASES = [
    ("5千-8千", 5000.0, 8000.0, False),
    ("8千-1.4万", 8000.0, 14000.0, False),
    ("2万-1万", 20000.0, 10000.0, False),
    ("1万-2万-", 10000.0, 20000.0, False),
    (" 1万- 2万", 10000.0, 20000.0, False),
    ("1.13万-2万", 11299.999999999998, 20000.0, False),
    ("面议", -1.0, -1.0, True),
    ("1万", -1.0, -1.0, True),
    ("", -1.0, -1.0, True),
    ("-1万-2万", -1.0, -1.0, True),
    ("1万-2万-3万", -1.0, -1.0, True),
    ("1-2万", -1.0, -1.0, True),
    ("1万 -2万", -1.0, -1.0, True),
    ("10k-20k", -1.0, -1.0, True),
    ("1万-2万·13薪", -1.0, -1.0, True),
    ("150-200元/天", -1.0, -1.0, True),
]


@pytest.fixture(scope="module")
def normalized(spark):
    values = [line(salary=s) for s, *_ in CASES] + [line(salary="千-万"), line(salary="约1万-2万")]
    return normalize_salary(parse_postings(messages(spark, values)).rows)


def test_bounds(normalized):
    got = {r["msg_id"]: r for r in normalized.rows.collect()}
    for i, (_, lo, hi, rejected) in enumerate(CASES, start=1):
        assert (got[i]["salary_min"], got[i]["salary_max"], got[i]["rejected"]) == (lo, hi, rejected)


def test_unreadable_numbers_are_quarantined(normalized):
    bad = {r["msg_id"]: r["reason"] for r in normalized.quarantine.collect()}
    n = len(CASES)
    assert bad == {n + 1: "bad_salary", n + 2: "bad_salary"}
