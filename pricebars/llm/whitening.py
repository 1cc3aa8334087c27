"""Whitening embeddings: centred, uncorrelated coordinates of unit variance, the strongest directions first.

The scatter of the centred vectors is summed on the executors. A pivoted Cholesky factorisation turns
it into a triangular factor, whose columns are then rotated until they are orthogonal (one-sided Jacobi).
The squared length of each rotated column is an eigenvalue of the covariance, its direction the component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm.components import saved
from pricebars.sources.tables import read_table

COMPONENTS = 16
#: Steps and origin of the whole numbers that stand for embedding entries.
STEPS = 64
ORIGIN = 1_000_000
#: Entries count as at most this far from zero, so that their sums stay exact.
FARTHEST = 1e9


@dataclass(frozen=True)
class Whitening:
    """How vectors become whitened ones.

    ``sums`` over the ``n`` vectors learned from, ``variances`` and unit ``directions`` (as columns) of the
    components kept, and the ``total`` variance of all directions.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean, its whole part first: a small spread far from zero keeps all its digits."""
        whole = np.rint(self.sums / self.n)
        return (vectors - whole) - (self.sums - self.n * whole) / self.n

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.directions / np.sqrt(self.variances))


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """A factor F with F F' = ``matrix`` (symmetric, no negative eigenvalue), by Cholesky with pivots.

    Each step takes the largest diagonal entry left, so the rows in order of their pivots are lower
    triangular. It stops when what is left is rounding error: F has as many columns as the matrix has rank.
    """
    left = np.diag(matrix).astype(float)
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0)
    factor = np.zeros((len(matrix), 0))
    while factor.shape[1] < len(matrix) and left.max() > least:
        pivot = left.argmax()
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0
        left -= column**2
        left[pivot] = -np.inf
        factor = np.column_stack([factor, column])
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to double precision, the longest first.

    A sweep meets every pair once, in rounds of pairs without a common column that turn together.
    """
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    width = columns.shape[1]
    seats = np.arange(width)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(width - 1):
            one, two = seats[: width // 2], seats[: width // 2 - 1 : -1]
            a, b = columns[:, one], columns[:, two]
            aa, bb, ab = (a * a).sum(0), (b * b).sum(0), (a * b).sum(0)
            scale = np.sqrt(aa * bb)
            worst = max(worst, np.max(np.abs(ab) / np.where(scale > 0, scale, 1)))
            slope = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            turn = np.where(ab == 0, 0, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)))
            cos = 1 / np.hypot(1, turn)
            columns[:, one], columns[:, two] = cos * (a - turn * b), cos * (turn * a + b)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 4 * np.finfo(float).eps:
            break
    return columns[:, np.argsort(-(columns**2).sum(0), kind="stable")][:, : factor.shape[1]]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum the matrices that ``part`` makes of each batch of vectors.

    Every task sends one matrix, row by row; each row's sum is then taken in one task, so that a single
    matrix reaches the driver, however many tasks there were.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(_matrix(batch.column(0))) for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["row", "entries"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True):
                rows[row] = rows.get(row, 0) + entries
        if rows:
            yield pa.record_batch([pa.array(rows, pa.int32()), pa.array(list(rows.values()))], ["row", "entries"])

    kind = "row int, entries array<double>"
    rows = vectors.mapInArrow(sums, kind).repartition("row").mapInArrow(merged, kind).collect()
    return np.array([row.entries for row in sorted(rows)])


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from a stored frame with one column of vectors, all of one length and without nulls.

    Reads it twice: for the mean, then for the scatter around it. Directions in which the vectors don't
    differ are left out. None if there are no vectors.
    """
    n = vectors.count()
    if not n:
        return None
    sums = _summed(vectors, lambda batch: batch.sum(0, keepdims=True))[0]
    mean = Whitening(n, sums, np.ones(0), np.ones((len(sums), 0)), 0.0)

    def scatter(batch: np.ndarray) -> np.ndarray:
        centred = mean.centred(batch)
        return centred.T @ centred

    covariance = _summed(vectors, scatter) / n
    rotated = orthogonal_columns(triangular_factor(covariance))[:, :components]
    variances = (rotated**2).sum(0)
    return Whitening(n, sums, variances, rotated / np.sqrt(variances), float(np.trace(covariance)))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""

    def moments(batch: np.ndarray) -> np.ndarray:
        white = model(batch)
        return np.vstack([white.T @ white, white.sum(0)])

    *products, sums = _summed(vectors, moments) / model.n
    return float(np.abs(np.array(products) - np.outer(sums, sums) - np.eye(len(sums))).max())


def whitened(frame: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """Add the whitened coordinates of the vectors in ``column``, strongest first, as an array called ``name``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = pa.array(list(model(_matrix(batch.column(batch.schema.get_field_index(column))))))
                yield pa.RecordBatch.from_arrays([*batch.columns, white], names=[*batch.schema.names, name])

    return frame.mapInArrow(add, frame.withColumn(name, F.array(F.lit(0.0))).schema)


def whole_steps(vector: Column) -> Column:
    """Each entry as a whole number of steps of 1/STEPS, counted from -ORIGIN."""
    held = lambda entry: F.greatest(F.least(entry.cast("double") * STEPS, F.lit(FARTHEST)), F.lit(-FARTHEST))
    return F.transform(vector, lambda entry: F.floor(held(entry)) + ORIGIN)


def usable_vectors(frame: DataFrame, column: str) -> DataFrame:
    """Rows whose vector has only finite entries, and the commonest length (the longer one on ties)."""
    finite = lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) < float("inf"))
    good = frame.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, finite))
    lengths = good.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good.where(F.size(column) == (lengths.length if lengths else 0))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every usable vector of the table ``embeddings``, one row per vector and component.

    Entries count in whole steps, and equal vectors count once in the covariance. ``deviation`` is n^2 times the
    squared distance from the mean, exactly (null beyond 64 bits); ``explained`` is the component's
    share of all variance and ``identity_error`` tells how white the result is. Components without
    variance have no rows.
    """
    rows = usable_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding")
    rows = rows.select("vec_id", whole_steps(F.col("embedding")).alias("steps"))
    distinct = saved(rows.select("steps").distinct(), "vectors")
    model = fit_whitening(distinct)
    kept = len(model.variances) if model else 0
    n = F.lit(model.n if model else 0).cast("long")
    sums = F.array(*[F.lit(int(x)).cast("long") for x in model.sums]) if model else F.array().cast("array<bigint>")
    apart = F.zip_with("steps", sums, lambda step, total: n * step - total)
    squares = F.transform(apart, lambda x: F.try_multiply(x, x))
    deviation = F.aggregate(squares, F.lit(0).cast("long"), lambda total, x: F.try_add(total, x))
    rows = rows.withColumn("deviation", deviation)
    white = whitened(rows, "steps", model) if kept else rows.limit(0).withColumn("whitened", F.array(F.lit(0.0)))
    shares = F.array(*[F.lit(float(x / model.total)) for x in model.variances]) if kept else F.array(F.lit(0.0))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(shares, "place").alias("explained"),
        F.lit(identity_error(distinct, model) if kept else 0.0).alias("identity_error"),
    )
