"""Near duplicates against all pairs, and leaks against direct containment."""

import random

from postingflow.llm import leaks, simhash
from postingflow.llm.components import component_roots


def groups_of(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    ids = {x for link in links for x in link}
    assert found == groups_of(ids, links)


def test_links_join_all_close_fingerprints(spark, monkeypatch):
    pick = random.Random(5)
    seeds = [pick.getrandbits(64) for _ in range(12)]
    prints = {s ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for s in seeds for _ in range(25)} | {0, (1 << 64) - 1, 3}
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    table = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint")
    for most in (1, 2):
        close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= most]
        want = groups_of(prints, close)
        for paired in (500, 3):
            monkeypatch.setattr(simhash, "PAIRED_NODES", paired)
            got = [(r[0] % (1 << 64), r[1] % (1 << 64)) for r in simhash.similar_links(table, most).collect()]
            assert all((a ^ b).bit_count() <= most for a, b in got)
            assert groups_of(prints, got) == want


def test_one_of_each_group_stays(odd_docs, no_docs):
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    prints = {r.doc_id: r.fingerprint for r in simhash.with_fingerprints(odd_docs).collect()}
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and None not in ids
    assert 60 not in ids and 61 not in ids and {63, 64, 65} & set(ids) == {63}
    assert prints[63] == prints[64] == 0
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_leaks_equal_direct_containment(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    inside = " ".join(texts[69].split()[2000:2040])
    partly = " ".join(texts[3].split()[:12]) + " " + " ".join(f"new{i}" for i in range(8))
    items = [(1, inside), (2, partly), (3, "two words"), (4, None), (5, ""), (6, inside.upper() + "!"), (None, inside)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    want = set()
    for item, text in items:
        width = min(5, len((text or "").split()))
        own = leaks.shingles(text, [width]) if width and item is not None else set()
        for doc, whole in texts.items():
            if own and len(own & leaks.shingles(whole, [width])) >= 0.8 * len(own):
                want.add((doc, item))
    found = leaks.leaks(odd_docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want
    assert {r.item_id for r in found if r.short_item} == {3}
    assert {(69, 1), (69, 6), (67, 3)} <= want
    clean = leaks.without_leaks(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count() - len({d for d, item in want if item != 3})
    assert leaks.leaks(no_docs, benchmark).count() == 0
    assert leaks.leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_a_shared_phrase_makes_no_candidates(spark):
    pick = random.Random(8)
    phrase = "this phrase stands in every item and in every document"
    own = lambda: " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(40))
    items = spark.createDataFrame([(i, f"{own()} {phrase}") for i in range(60)], "item_id bigint, text string")
    rows = leaks.item_shingles(items)
    common = set.union(*[leaks.shingles(phrase, [5])])
    assert rows.where("in_sketch").where(rows["shingle"].isin(*common)).count() == 0
    docs = [(i, f"{own()} {phrase} {own()}") for i in range(60)] + [(99, items.first().text)]
    assert [(r.doc_id, r.item_id) for r in leaks.leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), items).collect()] == [(99, 0)]


def test_large_ids_beside_nulls_stay_exact(spark):
    big = 1 << 60 | 1
    docs = spark.createDataFrame([(big, "some words of a text"), (None, "some words of a text")], "doc_id bigint, text string")
    assert {r.doc_id for r in simhash.with_fingerprints(docs).collect()} == {big, None}
    assert {r.component_id for r in simhash.near_duplicate_groups(docs).collect()} == {big}
    items = docs.selectExpr("1 as item_id", "text").limit(1)
    assert {r.doc_id for r in leaks.leaks(docs, items).collect()} == {big, None}
