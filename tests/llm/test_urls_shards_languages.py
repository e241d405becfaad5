"""URL trust, sharding, language identification and the language model."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from postingflow.llm import language_id, language_model, sharding, url_trust


def test_rules_and_link_graph(spark):
    # Made-up pages: bad.org links to a blocked host, good.org to an allowed one.
    link = lambda host: f'<a href="https://{host}/x">x</a>'
    pages = [(1, "http://Spam.net/a?b", ""), (2, "http://bad.org/", link("spam.net")), (3, "http://good.org", link("www.fine.com")),
             (4, "https://www.fine.com/a#b", None), (5, None, link("spam.net")), (6, "no scheme", None), (7, "http://fine.com/bad/1", "")]
    pages += pages[3:4]
    rules = [url_trust.Rule("block", "net/"), url_trust.Rule("allow", "com/"), url_trust.Rule("block", "fine.com/bad/")]
    frame = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in url_trust.judged_urls(frame, rules).collect()}
    assert found == {
        1: ("spam.net", "/a", "net/", "block"), 2: ("bad.org", "/", None, "block"), 3: ("good.org", "", None, "allow"),
        4: ("www.fine.com", "/a", "com/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("fine.com", "/bad/1", "fine.com/bad/", "block")}
    assert url_trust.judged_urls(frame.limit(0), rules).count() == 0


def test_distrust_flows_against_links(spark):
    seeds = spark.createDataFrame([("good", 1.0, 0.0), ("spam", 0.0, 1.0)], "host string, trust double, distrust double")
    links = spark.createDataFrame([("good", "a", 2), ("a", "b", 1), ("farm", "spam", 5)], "source string, target string, n bigint")
    scores = {r.host: (r.trust, r.distrust) for r in url_trust.spread_scores(seeds, links).collect()}
    assert scores["a"][0] > 0 and scores["b"][0] > 0 and scores["farm"][0] == 0
    assert scores["farm"][1] > 0 and scores["a"][1] == 0


def test_small_seeds_spread_as_far_as_large_ones(spark):
    links = spark.createDataFrame([(f"h{i}", f"h{i + 1}", 1) for i in range(12)], "source string, target string, n bigint")
    for seed in (1.0, 1e-9):
        seeds = spark.createDataFrame([("h0", seed, 0.0)], "host string, trust double, distrust double")
        found = {r.host: r.trust / seed for r in url_trust.spread_scores(seeds, links).collect()}
        want = {f"h{i}": 0.15 * 0.85 ** i for i in range(12)} | {"h12": 0.85 ** 12}
        assert all(math.isclose(found[h], want[h], rel_tol=1e-3) for h in want)


def test_cuts_are_minimax():
    sizes = [5, 1, 9, 2, 2, 7, 3, 3, 3, 1]
    best = min(max(sum(sizes[:i]), sum(sizes[i:j]), sum(sizes[j:])) for i in range(11) for j in range(i, 11))
    a, b, end = sharding.minimax_cuts(sizes, 3)
    assert end == len(sizes) and max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) == best
    assert sharding.minimax_cuts([], 3) == [0, 0, 0]


def test_largest_shard_is_minimax_over_single_groups(spark, monkeypatch):
    # Made-up sizes, some large and some repeated; a few leading bits make runs of many groups.
    monkeypatch.setattr(sharding, "RUN_BITS", 4)
    monkeypatch.setattr(sharding, "SPLIT_BITS", 3)
    pick = random.Random(5)
    for shards in (1, 2, 7, 16):
        texts = [f"{i} " + "x" * int(pick.paretovariate(0.8) * 9 % 5000) for i in range(700)]
        texts += [texts[3]] * 40
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
        groups = docs.groupBy(F.xxhash64("text").alias("h")).agg(F.sum(F.octet_length("text") + 1).alias("n")).orderBy("h").collect()
        sizes = [g.n for g in groups]
        cuts = [0, *sharding.minimax_cuts(sizes, shards)]
        best = max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:]))
        found = [r[0] for r in sharding.balanced_shards(docs, shards).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
        assert max(found) == best and sum(found) == sum(sizes)


def test_one_large_group_does_not_split_all_runs(spark, monkeypatch):
    # Made-up sizes: one group holds a fifth of all bytes and shares its run with others.
    monkeypatch.setattr(sharding, "RUN_BITS", 10)
    monkeypatch.setattr(sharding, "LARGE_PART", 256)
    groups = [(i << 49, 100) for i in range(1 << 14)] + [(5 << 54 | 77, 400_000)]
    rows = spark.createDataFrame(groups, "hash bigint, size bigint")
    runs = sharding.group_runs(rows, 16)
    sizes = [size for _, size in sorted(groups)]
    assert sharding._least_capacity([r["size"] for r in runs], 16) == sharding._least_capacity(sizes, 16)
    assert len(runs) < len(groups) / 4


def test_shards_hold_whole_groups(odd_docs, no_docs):
    rows = sharding.balanced_shards(odd_docs, 4).toPandas()
    assert len(rows) == odd_docs.count()
    assert rows.groupby("text_crc32")["shard"].nunique().max() == 1
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    assert sharding.balanced_shards(no_docs, 4).count() == 0


def test_languages_within_a_family(spark, odd_docs, no_docs):
    # Made-up languages of a family differ in a few letter groups only.
    style = {"es": "los que cion ", "fr": "les que tion ", "de": "die und heit "}
    docs = spark.createDataFrame([(i, style[k] * (3 + i % 5), k) for i in range(40) for k in style], "doc_id bigint, text string, lang string")
    model = language_id.fit_languages(docs)
    assert model.members == {"germanic": ["de"], "romance": ["es", "fr"]}
    assert all(model.predict(text)[0] == lang for lang, text in style.items())
    found = {r.doc_id: r for r in language_id.predict_languages(odd_docs, model).collect()}
    assert found[63].lang_pred == found[68 - 4].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())
    assert language_id.predict_languages(docs, language_id.fit_languages(no_docs)).first().lang_pred == "und"


def test_word_count_scores_and_normalised_classes(odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)
    training = odd_docs.where("doc_id % 5 != 1")
    counts = Counter(w for r in training.collect() for w in language_model.tokens(r.text))
    total, size = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for row in language_model.score_texts(odd_docs, training).where("doc_id is not null").collect():
        seen = language_model.tokens(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(seen), sum(w in counts for w in seen), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[w] + 0.5) / size) for w in seen), rel_tol=1e-9)
        assert row.score < 0
    assert language_model.score_texts(odd_docs, no_docs).count() == odd_docs.count()
    assert language_model.score_texts(no_docs, training).count() == 0
