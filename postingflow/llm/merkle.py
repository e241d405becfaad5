"""A Merkle tree over a dataset, with a proof for every row.

Each row is a leaf: the SHA-256 digest of its values. Per group (a language,
say) the leaves are ordered, and every ``2`` consecutive nodes become their
digest until one is left. The groups' digests, ordered by group, likewise become the root.

Rows are numbered within their group, and the digits of that number are columns.
Inside blocks of ``BLOCK`` rows the digits are grouped away one after the
other, last digit first: each grouping nests the structs of the children in
their parent's. The rows of a block lie in one partition, so one shuffle serves all
its levels. Transforming the nested struct from the top down then gives every leaf
its proof, and ``explode`` emits it. Blocks are the leaves of the next tier, which is
built the same way; what it finds is added once per block, never per row.
No task holds more than one block at a time, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postingflow.llm.tables import stored

#: Binary digits of a row's number that are grouped away within a block.
DIGITS = 8
BLOCK = 1 << DIGITS
# ``monotonically_increasing_id`` keeps the task above this bit and the row in it below.
_TASK_SHIFT = 33
_PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*[p.cast("string").cast("binary") for p in parts]), 256)


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and text; null as ``-``."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return digest(*[written(v) for v in values])


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: its siblings, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to; another than the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``at`` (gapless from 0 in each ``of``) and ``last``, the greatest ``at`` there.

    Rows are ordered by ``key``, then digest. Only counts per task and group
    are added up; equal rows may be told apart by chance, which changes no result.
    """
    ordered = stored(
        leaves.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange("of", "key", "digest", "tie").sortWithinPartitions("of", "key", "digest", "tie")
        .drop("tie").withColumn("place", F.monotonically_increasing_id()), "ordered-leaves")
    task = F.shiftright("place", _TASK_SHIFT)
    before = Window.partitionBy("of").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("of", task.alias("task")).agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "of", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        (F.sum("n").over(Window.partitionBy("of")) - 1).alias("last"))
    return ordered.withColumn("task", task).join(stored(runs, "leaf-runs"), ["of", "task"]).select(
        "of", "last", (F.col("place") + F.col("shift")).alias("at"), "digest", "row")


def _nested(nodes: DataFrame) -> DataFrame:
    """``of, last, block, tree``: each block of nodes as one nested struct."""
    digits = [f"digit_{i}" for i in range(DIGITS)]
    level = nodes.select(
        "of", "last", F.shiftright("at", DIGITS).alias("block"),
        *[F.shiftright("at", i).bitwiseAND(F.lit(1)).alias(d) for i, d in enumerate(digits)],
        F.struct("digest", "row").alias("tree")).repartition("of", "last", "block")
    for i, digit in enumerate(digits):
        children = F.col("children")["tree"]
        # Above the only node that is left of a group nothing is hashed.
        node = F.when(F.shiftright("last", i) > 0, digest(F.array_join(children["digest"], ""))).otherwise(
            children[0]["digest"])
        level = level.groupBy("of", "last", "block", *digits[i + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "tree"))).alias("children")).select(
            "of", "last", "block", *digits[i + 1:], F.struct(node.alias("digest"), children.alias("children")).alias("tree"))
    return level


def _leaves_with_paths(tree: Column, last: Column, above: Column) -> Column:
    """The leaves of a nested block, each with its siblings from the leaf up to the root."""
    def one_level_down(digit: int):
        def children_of(parent: Column) -> Column:
            children = parent["node"]["children"]
            digests = children["digest"]

            def child(node: Column, at: Column) -> Column:
                step = F.struct(F.array_join(F.slice(digests, 1, at), "").alias("before"),
                                F.array_join(F.slice(digests, at + 2, 2), "").alias("after"))
                own = F.when(F.shiftright(last, digit) > 0, F.array(step)).otherwise(F.array().cast(_PATH))
                return F.struct(node.alias("node"), F.concat(own, parent["path"]).alias("path"))

            return F.transform(children, child)

        return children_of

    nodes = F.array(F.struct(tree.alias("node"), above.alias("path")))
    for digit in reversed(range(DIGITS)):
        nodes = F.flatten(F.transform(nodes, one_level_down(digit)))
    return nodes


def _with_paths(nodes: DataFrame) -> DataFrame:
    """``of, row, leaf, path, subroot, root`` for nodes with ``of, last, at, digest, row``."""
    blocks = stored(_nested(nodes), "merkle-blocks")
    top, no_path = F.col("tree.digest"), F.array().cast(_PATH)
    if not blocks.where(F.col("last") >= BLOCK).isEmpty():
        above = _with_paths(blocks.select(
            "of", F.shiftright("last", DIGITS).alias("last"), F.col("block").alias("at"), top.alias("digest"),
            F.col("block").alias("row")))
        blocks = blocks.join(above.select("of", F.col("row").alias("block"), "path", "subroot", "root"), ["of", "block"])
    elif blocks.where("of != ''").isEmpty():
        blocks = blocks.select("*", no_path.alias("path"), top.alias("subroot"), top.alias("root"))
    else:
        groups = _with_paths(_numbered(blocks.select(
            F.lit("").alias("of"), F.col("of").alias("key"), top.alias("digest"), F.col("of").alias("row"))))
        blocks = blocks.withColumn("subroot", top).join(groups.select(F.col("row").alias("of"), "path", "root"), "of")
    leaf = F.explode(_leaves_with_paths(F.col("tree"), F.col("last"), F.col("path"))).alias("leaf")
    return blocks.select("of", "subroot", "root", leaf).select(
        "of", "leaf.node.row", F.col("leaf.node.digest").alias("leaf"), "leaf.path", "subroot", "root")


def manifest(docs: DataFrame, values: list[str], by: str, key: str, keep: list[str]) -> DataFrame:
    """``row, leaf, path, subroot, root`` for every row of ``docs``.

    A leaf is the digest of the columns ``values``. Leaves are grouped by ``by``
    (null is a group, and the first) and ordered by ``key``, nulls first and
    ties by digest. ``row`` holds the columns ``keep``; other columns are ignored. ``path``
    lists the siblings of each level as texts ``before`` and ``after`` the node:
    ``folded_root`` checks a row with it. No rows give no rows.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(by).cast("string")), F.lit("-")).alias("of"), F.col(key).alias("key"),
        leaf_digest(*[F.col(v) for v in values]).alias("digest"), F.struct(*keep).alias("row"))
    return _with_paths(_numbered(stored(leaves, "leaves"))).drop("of")
