"""Quarantine reasons and their precedence (messages made up for the test)."""

import datetime as dt

from postingflow.operators.feed import quarantine_reasons
from tests.helpers import BASE_TS, line, messages


def test_each_reason_once_in_order(spark):
    cut_utf8 = line(url="北京").encode("utf-8")[:-1]
    values = [
        None,                              # tombstone
        "a,b,c",                           # short
        line(salary="约1万-2万"),           # bad_salary
        cut_utf8,                          # invalid_utf8 (parses fine)
        b"a,b\xff",                        # short beats invalid_utf8
        line(),                            # good
    ]
    got = {(r["reason"], r["n"]) for r in quarantine_reasons(messages(spark, values)).collect()}
    assert got == {("tombstone", 1), ("short", 2), ("bad_salary", 1), ("invalid_utf8", 1)}
    days = {r["day"] for r in quarantine_reasons(messages(spark, values)).collect()}
    assert days == {(BASE_TS + dt.timedelta(seconds=0)).date()}
