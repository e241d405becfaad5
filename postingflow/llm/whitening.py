"""Whitening of embeddings by their leading principal components.

Executors add up sums and centred products of the vectors, so the driver sees one
covariance matrix of the dimensions whatever the number of rows. There it is
reduced to tridiagonal form by Householder reflections, the leading
eigenvalues are found by bisection on Sturm counts, and their vectors by inverse
iteration, vectors of close eigenvalues being made orthogonal to each other. The
few components travel back to the executors, which project every vector.

Vectors that are null or hold a null or non-finite entry are left out, and so
are those whose length is not the most frequent one. Components without
variance are not returned: nothing can be scaled to one along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postingflow.session import ship_package

#: Eigenvalues closer than this share of the greatest have their vectors made orthogonal.
CLOSE = 1e-3
_TINY = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and reflections ``q`` with ``matrix = q @ tridiagonal @ q.T``."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror /= length
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def values_below(diagonal: np.ndarray, off: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sturm count: how many eigenvalues lie below each bound."""
    floor = _TINY * max(1e-300, np.abs(off).max(initial=0))
    pivot, count = np.ones_like(bounds), np.zeros(len(bounds), dtype=int)
    for d, e in zip(diagonal, np.append(0, off)):
        pivot = d - bounds - e * e / pivot
        pivot = np.where(np.abs(pivot) < floor, -floor, pivot)
        count += pivot < 0
    return count


def leading_values(diagonal: np.ndarray, off: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` greatest eigenvalues, falling, halved down to neighbouring doubles."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    below = np.arange(len(diagonal) - 1, len(diagonal) - 1 - n, -1)
    low, high = np.full(n, (diagonal - reach).min()), np.full(n, (diagonal + reach).max())
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        over = values_below(diagonal, off, middle) > below
        low, high = np.where(over, low, middle), np.where(over, middle, high)


def vectors_of(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, one row for each of ``values``, by inverse iteration."""
    n, scale = len(diagonal), max(np.abs(values).max(initial=0), 1e-300)
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    found: list[np.ndarray] = []
    for i, value in enumerate(values):
        close = [v for v, other in zip(found, values) if abs(other - value) <= CLOSE * scale]
        # A shift of a few units in the last place keeps the system solvable.
        shifted = whole - (value + (4 + i) * _TINY * scale) * np.eye(n)
        vector = np.random.default_rng(i).standard_normal(n)
        for _ in range(5):
            vector = np.linalg.solve(shifted, vector / np.linalg.norm(vector))
            for _ in range(2):
                for other in close:
                    vector -= (vector @ other) * other
        found.append(vector / np.linalg.norm(vector))
    return np.array(found).reshape(-1, n)


def leading_components(covariance: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``n`` greatest eigenvalues above zero, and their unit vectors as rows."""
    if not len(covariance):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, off, q = tridiagonal(covariance)
    values = leading_values(diagonal, off, min(n, len(diagonal)))
    values = values[values > len(diagonal) * _TINY * max(np.trace(covariance), 0)]
    return values, vectors_of(diagonal, off, values) @ q.T


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    """The ``vector`` column as a matrix; all its vectors are whole and of one length."""
    numbers = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(batch), len(numbers) // len(batch))


def usable_vectors(rows: DataFrame) -> DataFrame:
    """The rows whose ``vector`` is complete, finite and as long as most of them."""
    whole = rows.where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    lengths = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return whole.where(F.size("vector") == (lengths["n"] if lengths else 0))


def _added(vectors: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the matrices that ``work`` makes of the vectors, batch by batch.

    Each task sends one row for each line of its own sum; Spark adds them up.
    """
    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            if len(part):
                some = work(_vectors(part))
                total = some if total is None else total + some
        if total is not None:
            numbers = pa.array(list(total), pa.list_(pa.from_numpy_dtype(total.dtype)))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), numbers], ["line", "numbers"])

    cells = vectors.mapInArrow(batches, f"line int, numbers array<{kind}>").select(
        "line", F.posexplode("numbers").alias("at", "number")).groupBy("line", "at").agg(
        F.sum("number").alias("number")).orderBy("line", "at").collect()
    return np.array([c["number"] for c in cells]).reshape(1 + cells[-1]["line"], -1) if cells else np.zeros((0, 0))


def centred_covariance(rows: DataFrame, column: str = "vector") -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums per dimension, and the covariance with divisor n.

    Two passes: the sums, which are exact for whole numbers, then the products of the
    deviations from the mean.
    """
    vectors = rows.select(F.col(column).alias("vector"))
    whole = vectors.schema["vector"].dataType.elementType == T.LongType()
    number = np.int64 if whole else float
    sums = _added(vectors, lambda x: np.vstack([x.sum(axis=0, dtype=number), np.full(x.shape[1], len(x), number)]),
                  "bigint" if whole else "double")
    if not len(sums):
        return 0, np.zeros(0), np.zeros((0, 0))
    n = int(sums[1, 0])
    mean = sums[0] / n

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    return n, sums[0], _added(vectors, products, "double") / n


@dataclass
class Whitener:
    """Projects vectors on the leading components, each scaled to variance one."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float

    @property
    def explained(self) -> list[float]:
        """Share of the whole variance along each component."""
        return (self.values / self.trace).tolist()

    def project(self, rows: DataFrame) -> DataFrame:
        """Adds ``whitened``, one number per component, to rows with a ``vector``."""
        def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean, scaled = shared.value
            for part in parts:
                if len(part):
                    projected = (_vectors(part) - mean) @ scaled
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(list(projected), pa.list_(pa.float64()))], [*part.schema.names, "whitened"])

        ship_package(rows.sparkSession)
        shared = rows.sparkSession.sparkContext.broadcast(
            (self.sums / max(self.n, 1), (self.components / np.sqrt(self.values)[:, None]).T))
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        return rows.mapInArrow(batches, f"{kinds}, whitened array<double>")


def fit_whitener(rows: DataFrame, components: int = 8) -> Whitener:
    """Learns from all ``vector`` values of ``rows``, which ``usable_vectors`` has sifted."""
    ship_package(rows.sparkSession)
    n, sums, covariance = centred_covariance(rows)
    values, found = leading_components(covariance, components)
    return Whitener(n, sums, found, values, float(np.trace(covariance)))


def identity_error(projected: DataFrame) -> float:
    """Greatest distance of the ``whitened`` vectors' covariance from the identity; 0 without rows."""
    _, _, covariance = centred_covariance(projected, "whitened")
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
