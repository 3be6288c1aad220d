"""Whitening of embeddings: their leading principal components, scaled to unit variance.

Vectors are first put on a grid: each entry becomes the whole number at or below GRID times its value. The fit uses
each distinct grid vector once, so that copies carry no weight.

1. Spark sums the distinct vectors, and then the products of their deviations from the mean, one matrix per task.
2. The covariance matrix, one number per pair of dimensions, is split into components by spectrum slicing. The signs in
   a factorization LDLᵀ of the matrix less a shift count the eigenvalues above that shift. Halving intervals by these
   counts isolates each leading eigenvalue. Rayleigh quotient iteration then converges to it cubically, and the
   interval's counts certify its number.
3. Every vector is projected in parallel, and a last pass over the distinct vectors measures how far the covariance of
   the projections is from the identity.

Rows whose vector is null or empty, or holds a null or an entry that is not finite, are left out. So are vectors whose
length isn't the most frequent one, as they are no points of the same space. A component without any variance has
null as its whitened value. Repeated rows each get a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm.tables import read_table
from candela.plans.tables import run_folder

GRID = 256
COMPONENTS = 4
_ROWS = 4096


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    Eliminating rows one by one, or two where no diagonal entry is large enough, leaves the diagonal
    blocks of a factorization LDLᵀ. They have as many positive eigenvalues as the shifted matrix.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        pivot = [int(np.argmax(np.diag(sizes)))]
        if sizes[pivot[0], pivot[0]] < 0.64 * sizes.max():
            pivot = list(np.unravel_index(np.argmax(sizes), sizes.shape))  # its block has one eigenvalue of each sign
            above += 1
        elif rest[pivot[0], pivot[0]] == 0:
            break
        else:
            above += rest[pivot[0], pivot[0]] > 0
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return int(above)


def _nearest_eigenvector(matrix: np.ndarray, shift: float, found: np.ndarray, tiny: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the eigenvectors ``found``."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + tiny) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        if step > 1:  # the first steps keep the shift, to settle on the eigenvalue closest to it
            if np.linalg.norm(matrix @ vector - quotient * vector) <= tiny:
                break
            shift = quotient
    return float(quotient), vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors as rows.

    The entry of a vector that is greatest in size is positive.
    """
    bound = float(np.abs(matrix).sum(axis=1).max())
    if bound == 0:
        return np.zeros(count), np.eye(len(matrix))[:count]
    tiny = 4 * len(matrix) * np.finfo(float).eps * bound
    values, vectors = np.zeros(0), np.zeros((0, len(matrix)))
    for number in range(1, count + 1):
        low, high = -tiny, bound + tiny  # at least `number` eigenvalues above low, fewer above high
        above_low, above_high = len(matrix), 0
        while True:
            if (above_low, above_high) == (number, number - 1) or high - low <= 2 * tiny:
                value, vector = _nearest_eigenvector(matrix, (low + high) / 2, vectors, tiny)
                if low - tiny <= value <= high + tiny or high - low <= 2 * tiny:
                    break
            middle = (low + high) / 2
            above = eigenvalues_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values = np.append(values, max(value, 0.0) if value > tiny else 0.0)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return values, vectors


@dataclass
class Whitening:
    """The fitted transformation: n distinct vectors with the given sums, and their leading components."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    total_variance: float

    def project(self, grid: np.ndarray) -> np.ndarray:
        """Whitened coordinates of grid vectors, one column per component; NaN where it has no variance."""
        scale = np.sqrt(np.where(self.values > 0, self.values, np.nan))
        return (grid - self.sums / self.n) @ self.vectors.T / scale

    def deviations(self, grid: np.ndarray) -> list[int | None]:
        """Exact squared lengths of n times each vector less the sums; None if one needs over 64 bits."""
        reach = self.n * float(np.abs(grid).max(initial=0)) + float(np.abs(self.sums).max(initial=0))
        exact = grid if len(self.sums) * reach**2 < 2**62 else grid.astype(object)
        lengths = ((self.n * exact - self.sums) ** 2).sum(axis=1).tolist()
        return [length if length < 2**63 else None for length in lengths]


def on_grid(vectors: DataFrame, column: str) -> DataFrame:
    """The rows with a usable vector, and a column ``grid`` with its whole numbers."""
    finite = F.forall(column, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.coalesce(finite, F.lit(False)) & (F.size(column) > 0))
    lengths = usable.groupBy(F.size(column).alias("length")).count().orderBy(F.col("count").desc(), "length").first()
    grid = F.transform(column, lambda v: F.floor(v.cast("double") * GRID))
    return usable.where(F.size(column) == (lengths["length"] if lengths else 0)).withColumn("grid", grid)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(grid: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows of the numbers that ``measure`` gives for a matrix of rows; each task sends one sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = measure(_matrix(batch.column("grid").slice(start, _ROWS)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["place", "total"])

    rows = grid.select("grid").mapInArrow(run, f"place long, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([row["total"] for row in rows.orderBy("place").collect()])


def _covariance(grid: DataFrame, n: int, size: int, transform: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of the transformed vectors, which must have a mean of zero."""

    def products(matrix: np.ndarray) -> np.ndarray:
        centred = transform(matrix)
        return (centred.T @ centred).reshape(-1)

    return _summed(grid, products, "double").reshape(size, size) / n


def fit(grid: DataFrame, components: int = COMPONENTS) -> tuple[Whitening, float] | None:
    """The whitening of distinct vectors, and its identity error; None without any vector."""
    counted = _summed(grid, lambda m: np.append(m.sum(axis=0), len(m)), "long")
    if not len(counted):
        return None
    sums, n = counted[:-1], int(counted[-1])
    mean = sums / n
    covariance = _covariance(grid, n, len(sums), lambda m: m - mean)
    values, vectors = leading_eigenvectors((covariance + covariance.T) / 2, min(components, len(sums)))
    model = Whitening(n, sums, values, vectors, float(np.trace(covariance)))
    used = values > 0
    if not used.any():
        return model, 0.0
    whitened = _covariance(grid, n, int(used.sum()), lambda m: model.project(m)[:, used])
    return model, float(np.abs(whitened - np.eye(len(whitened))).max())


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) per usable vector and component.

    ``deviation`` is the exact squared length of n times the grid vector less the sum of the n fitted ones, or null if
    that exceeds 64 bits. ``explained`` is the component's share of all variance.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    schema = (
        f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    rows = on_grid(vectors.select("vec_id", column), column)
    distinct = f"{run_folder(vectors.sparkSession, 'whitening')}/distinct"
    rows.select("grid").distinct().write.parquet(distinct)
    fitted = fit(vectors.sparkSession.read.schema("grid array<long>").parquet(distinct), components)
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], schema)
    model, error = fitted
    count = len(model.values)
    explained = model.values / model.total_variance if model.total_variance else np.zeros(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _matrix(batch.column("grid"))
            row, size = np.repeat(np.arange(len(grid)), count), len(grid) * count
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id").take(pa.array(row)),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(grid))),
                    pa.array(np.full(size, model.n)),
                    pa.array(model.deviations(grid), pa.int64()).take(pa.array(row)),
                    pa.array(model.project(grid).reshape(-1), from_pandas=True),
                    pa.array(np.tile(explained, len(grid))),
                    pa.array(np.full(size, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.select("vec_id", "grid").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened coordinates of every embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
