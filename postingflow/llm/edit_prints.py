"""Document fingerprints that keep edit distance: a randomised edit embedding.

A random walk goes over the characters of a text. At every step the embedded text repeats
the character under the walk, and a random bit, which depends on the step
and the character only, says whether the walk moves on. All texts share these bits, so the
walks of two texts meet again soon after an insertion or deletion and stay
together: few edits make few differing steps.

A fingerprint holds ``BITS`` bits sampled from the embedded text, in order, at
steps spread evenly over the texts of its length class; classes double. It holds a second
sample for the next longer class, so texts of similar length always share one.
The share of equal bits then gives the likeness of two texts.

Near duplicates are searched by bands: in each of ``BANDS`` random choices of ``BAND_BITS``
sampled bits, texts that agree in all of them meet, and every text is verified
against the first text of its band by their whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postingflow.llm.components import component_roots
from postingflow.llm.tables import stored
from postingflow.session import ship_package

BITS = 512
BANDS = 24
BAND_BITS = 24
MIN_LIKENESS = 0.8
#: The random bits repeat after so many steps, which fit a byte; characters with equal lower bits share them.
PERIOD = 256
KINDS = 64
_BYTES = BITS // 8
_ROWS = 256


@lru_cache(maxsize=1)
def _walk() -> list[list]:
    """A list for each step, whose entry for a kind of character is the list of the step on which
    the walk leaves such a character. The last entry is the number of the list's own step."""
    moves = np.random.default_rng(1).integers(0, 2, (PERIOD, KINDS), dtype=np.int8)
    ahead = np.lib.stride_tricks.sliding_window_view(np.vstack([moves, moves]), PERIOD, axis=0)[:PERIOD]
    after = (np.arange(PERIOD)[:, None] + np.argmax(ahead, axis=2) + 1) % PERIOD
    states: list[list] = [[] for _ in range(PERIOD)]
    for step, state in enumerate(states):
        state.extend(states[i] for i in after[step])
        state.append(step)
    return states


def _last_steps(codes: np.ndarray) -> np.ndarray:
    """For each character, the number of steps after which the walk has moved on from it."""
    at = _walk()[0]
    left = np.frombuffer(bytes([(at := at[kind])[KINDS] for kind in (codes % KINDS).astype(np.uint8).tobytes()]), np.uint8)
    # Differences of bytes wrap around like the steps do.
    return np.cumsum(np.diff(left, prepend=np.uint8(0)), dtype=np.int64)


@lru_cache(maxsize=1)
def _samples() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sampled places in [0, 1), rising, and the numbers that turn a character into a bit at each."""
    random = np.random.default_rng(2)
    return ((np.arange(BITS) + random.random(BITS)) / BITS,
            random.integers(0, 1 << 63, BITS, dtype=np.uint64) * np.uint64(2) + np.uint64(1),
            random.integers(0, 1 << 63, BITS, dtype=np.uint64))


def length_class(steps: int) -> int:
    """Embedded texts of more than ``2 ** (c - 1)`` and up to ``2 ** c`` steps are class ``c``."""
    return max(steps - 1, 0).bit_length()


def fingerprint(text: str | None) -> bytes:
    """Number of steps (8 bytes, big-endian), then the samples for its class and the next."""
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
    places, factors, offsets = _samples()
    ends = _last_steps(codes)
    steps = int(ends[-1]) if len(ends) else 0
    sampled = np.append(places, 2 * places) * (1 << length_class(steps))
    at = np.searchsorted(ends, sampled.astype(np.int64), side="right")
    symbols = np.append(codes + np.uint32(1), np.uint32(0))[at].reshape(2, BITS) * factors + offsets
    return steps.to_bytes(8, "big") + np.packbits(symbols >> np.uint64(63) == 1).tobytes()


def likeness(one: bytes, other: bytes) -> float:
    """0 for texts with nothing in common or of very different length, 1 for equal ones.

    Unlike characters still agree in every second bit, so half of the bits count as nothing.
    """
    if one == other:
        return 1.0
    small, large = sorted((one, other))
    lengths = [int.from_bytes(p[:8], "big") for p in (small, large)]
    sizes = [length_class(n) for n in lengths]
    if sizes[1] - sizes[0] > 1:
        return 0.0
    ours = small[8:8 + _BYTES] if sizes[0] == sizes[1] else small[8 + _BYTES:]
    # Samples behind the end of the longer text say nothing.
    telling = min(BITS, -(-BITS * lengths[1] // (1 << sizes[1])))
    differing = int.from_bytes(ours, "big") ^ int.from_bytes(large[8:8 + _BYTES], "big")
    return max(0.0, 1 - 2 * (differing >> (BITS - telling)).bit_count() / telling)


def compared(texts: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Replaces text columns by fingerprints: ``fingerprint`` for ``text``, and for each of
    ``others`` its ``<name>_fingerprint`` and ``near_<name>``, the likeness to ``text``.

    Null counts as the empty text. Repeated rows are rows like any others.
    """
    kept = [f for f in texts.schema if f.name not in (text, *others)]
    added = ["fingerprint", *[f"{o}_fingerprint" for o in others], *[f"near_{o}" for o in others]]

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in parts:
            for at in range(0, len(whole), _ROWS):
                part, known = whole.slice(at, _ROWS), {}
                prints = []
                for name in (text, *others):
                    column = part.column(name).to_pylist()
                    known.update((t, fingerprint(t)) for t in set(column) if t not in known)
                    prints.append([known[t] for t in column])
                near = [pa.array(map(likeness, prints[0], p), pa.float64()) for p in prints[1:]]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in kept], *[pa.array(p, pa.binary()) for p in prints], *near],
                    [*[f.name for f in kept], *added])

    ship_package(texts.sparkSession)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
    kinds += [f"`{name}` {'double' if name.startswith('near_') else 'binary'}" for name in added]
    return texts.mapInArrow(batches, ", ".join(kinds))


def _bands(prints: DataFrame) -> DataFrame:
    """``band`` (its number, length class and bits) and ``fingerprint``, for both samples."""
    chosen = np.stack([np.random.default_rng(i).permutation(BITS)[:BAND_BITS] for i in range(BANDS)])

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = part.column("fingerprint").to_pylist()
            octets = np.frombuffer(b"".join(found), np.uint8).reshape(len(found), -1)
            sizes = np.array([length_class(int.from_bytes(p[:8], "big")) for p in found], np.int64)
            for longer in range(2):
                bits = np.unpackbits(octets[:, 8 + longer * _BYTES:8 + (longer + 1) * _BYTES], axis=1)
                for band in range(BANDS):
                    key = bits[:, chosen[band]].astype(np.int64) @ (1 << np.arange(BAND_BITS))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key << 16 | (sizes + longer) << 8 | band), part.column("fingerprint")], ["band", "fingerprint"])

    return prints.mapInArrow(batches, "band bigint, fingerprint binary")


def near_duplicate_groups(docs: DataFrame, min_likeness: float = MIN_LIKENESS) -> DataFrame:
    """``doc_id, fingerprint, group_id`` for every row of ``docs`` (``doc_id, text``).

    Two texts link when they share a band of which one is the first, by
    fingerprint, and their likeness is ``min_likeness`` or more. The
    work grows with the texts, not with pairs, however many copies a text has.
    ``group_id`` is the smallest id that links reach; null ids take part but give no group its name.
    """
    def verified(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            near = map(likeness, part.column("fingerprint").to_pylist(), part.column("first").to_pylist())
            yield part.filter(pa.array([n >= min_likeness for n in near], pa.bool_()))

    prints = stored(compared(docs.select("doc_id", "text"), "text", []), "edit-prints")
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    bands = stored(_bands(nodes.select("fingerprint")), "print-bands")
    firsts = bands.groupBy("band").agg(F.min("fingerprint").alias("first"), F.count("*").alias("n")).where("n > 1")
    links = bands.join(firsts, "band").where("fingerprint != first").select("fingerprint", "first").distinct().mapInArrow(
        verified, "fingerprint binary, first binary")
    roots = component_roots(links)
    placed = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    named = placed.groupBy("root").agg(F.min("least").alias("group_id"))
    return prints.join(placed.join(named, "root").select("fingerprint", "group_id"), "fingerprint").select(
        "doc_id", "fingerprint", "group_id")
