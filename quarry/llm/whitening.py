"""Whiten embeddings: project them on their leading components, each scaled to a variance of one.

Spark adds up the covariance; a matrix of its size is all that reaches the driver.  There the
spectrum is sliced: the signs of the pivots of LDL^T of the shifted covariance tell how many
eigenvalues lie above the shift.  Such counts isolate each leading eigenvalue, Rayleigh
quotient iteration then finds it in a few steps, and counts on both sides of the value prove
its number.  They are taken on a tridiagonal matrix with the same eigenvalues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import stored

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
#: Larger entries can't become whole numbers of 64 bits; they count as not finite.
MOST_ENTRY = 1e15
ROUNDING = np.finfo(float).eps
ITERATIONS = 12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a, side = matrix.copy(), np.zeros(len(matrix) - 1)
    for k in range(len(a) - 1):
        v = a[k + 1 :, k].copy()
        side[k] = -np.copysign(np.linalg.norm(v), v[0])
        v[0] -= side[k]
        if length := np.linalg.norm(v):
            v /= length
            rest = a[k + 1 :, k + 1 :]
            p = rest @ v
            p -= (v @ p) * v
            rest -= 2 * (np.outer(v, p) + np.outer(p, v))
    return a.diagonal().copy(), side


def count_above(diagonal: list[float], squares: list[float], shift: float) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of LDL^T of the shifted tridiagonal matrix.

    ``squares`` holds a zero and the squares of the side diagonal.
    """
    above, pivot = 0, 1.0
    for a, b in zip(diagonal, squares, strict=True):
        pivot = a - shift - b / pivot
        if abs(pivot) < 1e-280:
            pivot = -1e-280
        above += pivot > 0
    return above


def _iterate(matrix: np.ndarray, shift: float, found: list[np.ndarray], slack: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, which is orthogonal to those found before."""
    others = np.array(found).reshape(-1, len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(ITERATIONS):
        for _ in range(2):  # the second time removes what rounding left
            vector = vector - others.T @ (others @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        value = float(vector @ image)
        if step > 1:
            if np.linalg.norm(image - value * vector) < slack:
                break
            shift = value
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + slack) * np.eye(len(matrix)), vector)
    return value, vector


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues that exceed rounding, falling, and their unit vectors as columns."""
    if not len(covariance):
        return np.zeros(0), np.zeros((0, 0))
    diagonal, side = tridiagonal(covariance)
    squares = [0.0, *(side**2).tolist()]
    diagonal = diagonal.tolist()
    top = float(np.abs(covariance).sum(axis=0).max())
    slack = 8 * len(covariance) * ROUNDING * top
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(most, count_above(diagonal, squares, slack)) + 1):
        low, high = slack, top + slack
        while True:
            middle = (low + high) / 2
            if high - low > slack:
                isolated = count_above(diagonal, squares, low) == number and count_above(diagonal, squares, high) == number - 1
            else:
                isolated = True  # equal eigenvalues can't be told apart
            if isolated:
                value, vector = _iterate(covariance, middle, vectors, slack / 8)
                certain = count_above(diagonal, squares, value - slack) >= number > count_above(diagonal, squares, value + slack)
                if certain or high - low <= slack:
                    break
            if count_above(diagonal, squares, middle) >= number:
                low = middle
            else:
                high = middle
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(-1, len(covariance)).T


def _usable(entry: Column) -> Column:
    return F.coalesce(F.abs(entry.cast("double")) < MOST_ENTRY, F.lit(False))


def _whole(entry: Column) -> Column:
    return F.floor(entry.cast("double") * STEPS_PER_UNIT) + OFFSET


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all vectors, entry by entry; each task adds up its own first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                more = part(_matrix(batch.column(0))).ravel()
                total = more if total is None else total + more
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    sums = vectors.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("place")["value"].to_numpy()


def _deviations(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """The exact sum of (n * x - total)^2 of each row; null if it has more than 63 bits."""
    about = ((n * (x - total / n)) ** 2).sum(axis=1)
    exact = ((n * x - total) ** 2).sum(axis=1).view(np.uint64)  # right modulo 2^64
    too_large = (about > 1.5 * 2**63) | (exact >= 2**63)
    return pa.array(exact.view(np.int64), mask=too_large)


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per vector and leading component: its coordinate there, scaled to a variance of one.

    Entries are first rounded down to whole 64ths.  Components are learned from the distinct
    vectors, so copies have no weight, and numbered from 1 by falling variance; those without
    variance are left out.  Vectors that are null, hold null or non-finite entries, or have
    another length than most are dropped (the longer length on ties); all others are returned,
    repeated ones each time.  ``embeddings`` needs vec_id and embedding; other columns are not
    read.  An empty table gives an empty table.

    Returns vec_id, component, n (distinct vectors), deviation (of the vector from the mean:
    the sum over its dimensions of (n * x - sum of x)^2; null if it has more than 63 bits),
    whitened, explained (the component's share of all variance) and identity_error (how far
    the covariance of the whitened vectors is from the identity).
    """
    usable = embeddings.select("vec_id", "embedding").filter(F.forall("embedding", _usable) & (F.size("embedding") > 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = sizes["size"] if sizes else 0
    rows = usable.filter(F.size("embedding") == size).select("vec_id", F.transform("embedding", _whole).alias("x"))
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")

    n = distinct.count()
    total = _total(distinct, lambda x: x.sum(axis=0), "long")
    mean = total / n if n else np.zeros(0)
    covariance = _total(distinct, lambda x: (x - mean).T @ (x - mean), "double").reshape(len(mean), len(mean)) / max(n, 1)
    values, vectors = leading_components((covariance + covariance.T) / 2, components)
    scaled = vectors / np.sqrt(values)
    count = len(values)
    unit = _total(distinct, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), "double") / max(n, 1)
    error = float(np.abs(unit - np.eye(count).ravel()).max()) if count else 0.0
    explained = values / np.trace(covariance) if count else values

    schema = T.StructType(
        [
            embeddings.schema["vec_id"],
            *(T.StructField(name, kind) for name, kind in [("component", T.IntegerType()), ("n", T.LongType()), ("deviation", T.LongType())]),
            *(T.StructField(name, T.DoubleType()) for name in ("whitened", "explained", "identity_error")),
        ]
    )

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch.column(1))
            row = pa.array(np.repeat(np.arange(len(x)), count))
            columns = [
                batch.column(0).take(row),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(row), n)),
                _deviations(x, n, total).take(row),
                pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(row), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(project, schema)
