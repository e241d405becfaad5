"""Text counts, fences and the rule ensemble."""

import re
from collections import Counter

from pyspark.sql import functions as F

from postingflow.llm import adaptive_rules, rule_ensemble


def plain_counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(odd_docs):
    rows = odd_docs.select("text", adaptive_rules.text_counts(F.col("text")).alias("c")).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        assert tuple(row.c) == plain_counts(row.text), (row.text or "")[:80]


def test_outliers_of_their_own_group_go(spark):
    # Made-up texts: source a uses short words, source b long ones, and one text of each is in the other's style.
    short, long = "ab cd ef gh ij kl mn op qr st ", "abcdefghij klmnopqrst uvwxyzabcd efghijklmn opqrstuvwx yzabcdefgh a b ijklmnopqr stuvwxyzab cdefghijkl "
    rows = [(i, (long if i % 2 else short) + str(i), "en", "b" if i % 2 else "a") for i in range(600)]
    rows += [(1000, long + "x", "en", "a"), (1001, short + "x", "en", "b")]
    verdicts = {r.doc_id: r.kept for r in adaptive_rules.judged(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert [d for d, kept in verdicts.items() if not kept] == [1000, 1001] or {
        d for d, kept in verdicts.items() if not kept} == {1000, 1001}


def test_rules_keep_columns_and_odd_rows(odd_docs, no_docs):
    kept = adaptive_rules.keep_good(odd_docs)
    assert kept.columns == odd_docs.columns
    assert 55 <= kept.count() < odd_docs.count()
    assert adaptive_rules.keep_good(no_docs).count() == 0
    assert adaptive_rules.judged(no_docs).count() == 0


def test_ensemble_learns_and_scores_every_text(spark, odd_docs):
    # Made-up labels: shouted texts are bad.
    rows = [(i, ("LOUD WORDS HERE " if i % 3 == 0 else "calm words here ") * (3 + i % 7), int(i % 3 > 0)) for i in range(300)]
    data = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    model = rule_ensemble.fit_rules(data.select("doc_id", "text"), data.select("doc_id", "label"))
    assert model.rules
    scored = data.select("label", model.score(F.col("text")).alias("s")).collect()
    assert all((r.s >= 0.5) == (r.label == 1) for r in scored)
    odd = [r.s for r in odd_docs.select(model.score(F.col("text")).alias("s")).collect()]
    assert all(0 <= s <= 1 for s in odd)


def test_ensemble_without_labels_is_undecided(odd_docs, spark):
    model = rule_ensemble.fit_rules(odd_docs, spark.createDataFrame([], "doc_id bigint, label int"))
    assert {round(r[0], 6) for r in odd_docs.select(model.score(F.col("text"))).collect()} == {0.5}
