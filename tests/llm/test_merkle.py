import hashlib

import pytest

from postingflow.llm import merkle

VALUES = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row):
    values = [row[v] for v in VALUES]
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top of a tree and each node's siblings, one level after the other."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        pairs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for i in pair:
                for leaf in below[i]:
                    paths[leaf].append("".join(nodes[j] for j in pair if j != i))
        below = [[leaf for i in pair for leaf in below[i]] for pair in pairs]
        nodes = [sha(*(nodes[i] for i in pair)) for pair in pairs]
    return nodes[0], paths


def by_hand(rows):
    """Sorted ``(leaf, proof digest, subroot, root)`` of every row."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf_of(r))):
        groups.setdefault(row["lang"], []).append(leaf_of(row))
    langs = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    tops = [climb(groups[g]) for g in langs]
    root, upper = climb([top for top, _ in tops])
    return sorted((leaf, sha(*path, *over), top, root)
                  for g, (top, paths), over in zip(langs, tops, upper) for leaf, path in zip(groups[g], paths))


def proofs_of(docs):
    return merkle.manifest(docs, VALUES, by="lang", key="doc_id", keep=["doc_id", "n_chars"])


def test_proofs_match_a_tree_built_by_hand(odd_docs):
    found = proofs_of(odd_docs).select(
        "leaf", merkle.proof_digest(merkle.F.col("path")), "subroot", "root").collect()
    assert sorted(map(tuple, found)) == by_hand([r.asDict() for r in odd_docs.collect()])


@pytest.mark.parametrize("n", [1, 2, 3, 257, 1100])
def test_groups_of_any_size(spark, n):
    docs = spark.range(n).selectExpr("id as doc_id", "'a' as source", "if(id % 5 = 0, 'x', 'y') as lang", "id as n_chars", "'t' as text")
    found = proofs_of(docs).select("leaf", merkle.proof_digest(merkle.F.col("path")), "subroot", "root").collect()
    assert sorted(map(tuple, found)) == by_hand([r.asDict() for r in docs.collect()])


def test_a_changed_row_leads_to_another_root(odd_docs):
    changed = merkle.leaf_digest(*[merkle.F.col(v) for v in VALUES[:-1]], merkle.F.lit("another text"))
    rows = merkle.manifest(odd_docs.withColumn("changed", changed), VALUES, by="lang", key="doc_id", keep=["changed"])
    folded = rows.select("root", merkle.folded_root(merkle.F.col("leaf"), merkle.F.col("path")).alias("own"),
                         merkle.folded_root(merkle.F.col("row.changed"), merkle.F.col("path")).alias("other")).collect()
    assert all(r.own == r.root != r.other for r in folded)


def test_no_rows(no_docs):
    assert proofs_of(no_docs).count() == 0
