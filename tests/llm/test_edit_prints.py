import random

from postingflow.llm import edit_prints


def words(pick, n):
    return " ".join("".join(pick.choices("etaoinshrdlu", k=pick.randint(2, 8))) for _ in range(n))


def edited(pick, text, edits):
    """``text`` with characters taken out or put in at random places."""
    letters = list(text)
    for _ in range(edits):
        at = pick.randrange(len(letters))
        letters[at:at + pick.randint(0, 1)] = pick.choices("xyz", k=pick.randint(0, 1))
    return "".join(letters)


def like(a, b):
    return edit_prints.likeness(edit_prints.fingerprint(a), edit_prints.fingerprint(b))


def test_likeness_follows_the_shared_part():
    pick = random.Random(4)
    for n in (60, 600, 6000):
        text, other = words(pick, n), words(pick, n)
        for share in (0, 0.25, 0.5, 0.75, 1):
            cut = int(len(text) * share)
            assert abs(like(text, text[:cut] + other[cut:len(text)]) - share) < 0.17


def test_few_edits_keep_texts_alike():
    pick = random.Random(5)
    texts = [words(pick, 300) for _ in range(40)]
    near = [like(t, edited(pick, t, 3)) for t in texts]
    far = [like(a, b) for a, b in zip(texts, texts[1:])]
    assert sorted(near)[10] > 0.6 and max(far) < 0.4


def test_odd_texts():
    assert like("", None) == 1 and like("a", "a") == 1
    assert like("", "some words") < 0.3 and like("short", "long " * 5000) == 0
    assert like("你好 ß\x00🙂" * 9, "你好 ß\x00🙂" * 9) == 1


def test_every_row_is_compared(odd_docs):
    from pyspark.sql import functions as F

    pairs = odd_docs.select("doc_id", "text", F.upper("text").alias("other"), "hash")
    found = edit_prints.compared(pairs, "text", ["other"]).collect()
    rows = odd_docs.collect()
    assert len(found) == len(rows)
    prints = {(r.doc_id, edit_prints.fingerprint(r.text)) for r in rows}
    assert {(r.doc_id, bytes(r.fingerprint)) for r in found} == prints
    assert all(r.near_other == edit_prints.likeness(bytes(r.fingerprint), bytes(r.other_fingerprint)) for r in found)


def test_groups_hold_near_copies_and_nothing_else(spark, odd_docs, no_docs):
    pick = random.Random(6)
    originals = [words(pick, 200) for _ in range(60)]
    rows = [(100 * i + j, t if j == 0 else t[:-4 * j] + "!" * j) for i, t in enumerate(originals) for j in range(6)]
    groups = {r.doc_id: r.group_id for r in
              edit_prints.near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert groups == {doc: doc // 100 * 100 for doc, _ in rows}
    assert edit_prints.near_duplicate_groups(odd_docs).count() == odd_docs.count()
    assert edit_prints.near_duplicate_groups(no_docs).count() == 0
