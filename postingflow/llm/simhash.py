"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

Two fingerprints link when they differ in at most ``MAX_BITS`` bits. The 64
bits form a ring of equal segments. By the pigeonring principle, a linked pair
has a starting segment from which every chain of consecutive segments stays
within its share of the allowed bits. The first segments of that chain have a
share below one bit, so they must be equal: they are the join key. The rest of
the chain is checked next, and the whole distance last.

Equal fingerprints are one node, however many documents share them. A key with
more than ``PAIRED_NODES`` fingerprints is not paired off: its members meet at
common one-bit neighbours instead, which links the same groups with a fixed
number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postingflow.llm.components import component_roots
from postingflow.llm.tables import from_texts, numbered, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 8
SEGMENT_BITS = 64 // SEGMENTS
HASH_SEED = 42
PAIRED_NODES = 500
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash: a bit is set where over half the shingle hashes set it.

    A-Z are lower-cased. A text shorter than a shingle is one shingle; a text
    without words has fingerprint zero.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    n = max(1, len(tokens) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(shingle_words)))) if n > 1 else [b" ".join(tokens)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, n, _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each row."""
    def work(texts: list[str | None]) -> Iterator[tuple[range, list[pa.Array]]]:
        prints = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        yield range(len(texts)), [pa.array(prints.view(np.int64))]

    return from_texts(docs, "doc_id", "fingerprint bigint", work)


def _from_segment(bits: Column, start: int) -> Column:
    """The ring of bits turned so that segment ``start`` comes first."""
    turn = start * SEGMENT_BITS
    return bits if turn == 0 else F.shiftleft(bits, turn).bitwiseOR(F.shiftrightunsigned(bits, 64 - turn))


def _allowed(segments: int, max_bits: int) -> int:
    return segments * max_bits // SEGMENTS


def similar_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links between distinct fingerprints that join all groups within ``max_bits``.

    Takes one column, ``fingerprint``. Each link differs in at most
    ``max_bits`` (two at most) bits, and every pair within that distance is connected by links.
    """
    if not 0 < max_bits <= 2:
        raise ValueError("one or two differing bits are supported")
    equal = max(n for n in range(1, SEGMENTS) if _allowed(n, max_bits) == 0)
    key_bits = equal * SEGMENT_BITS
    turned = prints.select(F.posexplode(F.array(
        *[_from_segment(F.col("fingerprint"), i) for i in range(SEGMENTS)])).alias("start", "bits"))
    keyed = stored(turned.withColumn("key", F.shiftrightunsigned("bits", 64 - key_bits)), "ring-keys")
    crowded = stored(keyed.groupBy("start", "key").count().where(F.col("count") > PAIRED_NODES)
                     .select("start", "key"), "crowded-keys")

    calm = keyed.join(crowded, ["start", "key"], "left_anti")
    differing = F.col("a.bits").bitwiseXOR(F.col("b.bits"))
    chain = F.lit(True)
    for n in range(equal + 1, SEGMENTS):
        chain &= F.bit_count(F.shiftrightunsigned(differing, 64 - n * SEGMENT_BITS)) <= _allowed(n, max_bits)
    pairs = calm.alias("a").join(
        calm.alias("b"),
        (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
        & (F.col("a.bits") < F.col("b.bits")) & chain & (F.bit_count(differing) <= max_bits),
    ).select(F.col("a.start").alias("start"), F.col("a.bits").alias("one"), F.col("b.bits").alias("other"))

    flips = [F.lit(0).cast("long")] + [F.lit(1 << i).cast("long") for i in range(64 - key_bits)]
    met = keyed.join(crowded, ["start", "key"]).withColumn("flip", F.explode(F.array(*flips)))
    met = met.withColumn("meeting", F.col("bits").bitwiseXOR(F.col("flip")))
    centre = F.min("bits") if max_bits == 2 else F.min(F.when(F.col("flip") == 0, F.col("bits")))
    centres = met.groupBy("start", "meeting").agg(centre.alias("one"), F.count("*").alias("n")).where(
        "n > 1 and one is not null")
    through = met.join(centres, ["start", "meeting"]).where(F.col("one") != F.col("bits")).select("start", "one", "bits")

    def back(bits: str) -> Column:
        out = F.col(bits)
        for i in range(1, SEGMENTS):
            out = F.when(F.col("start") == i, _from_segment(F.col(bits), SEGMENTS - i)).otherwise(out)
        return out

    return pairs.union(through).select(back("one").alias("one"), back("other").alias("other")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that links reach, the row's own
    included; it is null where no row of the group has an id. Texts without
    words share fingerprint zero and group like any other.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = component_roots(similar_links(nodes.select("fingerprint"), max_bits))
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(placed.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near duplicates: the smallest id of each group stays.

    Among rows with the same id, or where no row has one, one of them stays.
    """
    rows = numbered(docs, "documents")
    grouped = near_duplicate_groups(
        rows.select(F.struct(F.col("row.doc_id").isNull().alias("missing"), F.col("row.doc_id").alias("id"),
                             F.col("row_id").alias("at")).alias("doc_id"), F.col("row.text").alias("text")),
        shingle_words, max_bits)
    others = stored(grouped.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id.at").alias("row_id")), "near-duplicates")
    return rows.join(others, "row_id", "left_anti").select("row.*")
