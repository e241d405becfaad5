"""Block-wise and partition-wise paths that small inputs do not reach."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from postingflow.operators.counts import running_count
from postingflow.operators.feed import late_messages
from postingflow.operators.ranking import competition_rank
from postingflow.plans.sql import reference_sql
from tests.compare import assert_same


def test_late_messages_across_many_offset_blocks(spark, sf001):
    messages = spark.read.parquet(f"{sf001}/feed_messages.parquet")
    assert_same(late_messages(messages, block=64), sf001, reference_sql("late_message_report"))


@settings(max_examples=15, deadline=None)
@given(scores=st.lists(st.integers(0, 12), min_size=1, max_size=60))
def test_competition_rank_with_ties(spark, scores):
    df = spark.createDataFrame([(i, float(s)) for i, s in enumerate(scores)], "id int, score double")
    got = {r["id"]: r["rank"] for r in competition_rank(df, "score", partitions=5).collect()}
    want = {i: 1 + sum(1 for t in scores if t > s) for i, s in enumerate(scores)}
    assert got == want


def test_running_count_with_a_hot_key(spark):
    rng = random.Random(5)
    # made-up postings: one key holds most rows
    rows = [(i, "hot" if rng.random() < 0.7 else f"k{rng.randrange(5)}", i % 97, i % 4, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "msg_id long, degree string, ts long, kafka_partition int, kafka_offset long")
    got = sorted((r["degree"], r["n"]) for r in running_count(df, "degree", ["ts", "kafka_partition", "kafka_offset"], 16).collect())
    sizes = {}
    for _, k, *_ in rows:
        sizes[k] = sizes.get(k, 0) + 1
    assert got == sorted((k, n) for k, c in sizes.items() for n in range(1, c + 1))
