"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are orthogonalised without ever being brought together. A pass over the
table sums the Gram matrix of its rows; its Cholesky factor R turns the rows into more nearly
orthogonal ones by a triangular solve, and the next pass starts from these. The first pass adds
a small shift to the diagonal, so that it succeeds on nearly dependent dimensions too. The
factors multiply to the R of the whole table, whose singular vectors are the components. Only
matrices of the vectors' dimensions reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import read_table, written
from eventide.llm.vectors import matrix, whole_vectors

PASSES = 3
EPS = np.finfo(float).eps
LONG = 2 ** 63


@dataclass
class Whitening:
    """``n`` different vectors with their ``sums``, and the components learned from them.

    A centred vector times ``projection`` has one whitened value per component. ``explained`` is
    each component's share of the variance, ``identity_error`` the largest difference between the
    whitened values' covariance and the identity.
    """

    n: int
    sums: list[int]
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact squared distances from the mean, times the square of ``n``; null beyond 64 bits."""
        largest = self.n * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if len(self.sums) * largest ** 2 < LONG else object
        away = self.n * x.astype(kind) - np.array(self.sums, kind)
        return [d if d < LONG else None for d in (away * away).sum(1).tolist()]


def sums_of(vectors: DataFrame, dimensions: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, np.zeros(dimensions, object)
        for batch in batches:
            x = matrix(batch.column(0), dimensions)
            rows += len(x)
            small = len(x) * int(np.abs(x).max(initial=0)) < LONG
            total = total + (x if small else x.astype(object)).sum(0).astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(-1, dimensions), pa.int32()), pa.array(map(Decimal, [rows, *total]), pa.decimal128(38, 0))], ["at", "total"])

    found = {r["at"]: int(r["total"]) for r in vectors.select("x").mapInArrow(add, "at int, total decimal(38,0)")
             .groupBy("at").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    return found.get(-1, 0), [found.get(i, 0) for i in range(dimensions)]


def gram(vectors: DataFrame, size: int, rows_of) -> np.ndarray:
    """The Gram matrix of the rows that ``rows_of`` makes from each batch of vectors.

    Each task adds up its own rows; the tasks' sums are added by cell.
    """
    upper = np.triu_indices(size)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = rows_of(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "total"])

    cells = vectors.select("x").mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    out = np.zeros((size, size))
    at = cells["cell"].to_numpy()
    out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = cells["total"].to_numpy()
    return out


def factor(g: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor, of the matrix with a shift where asked for or needed."""
    size = len(g)
    if not shifted:
        try:
            return np.linalg.cholesky(g).T
        except np.linalg.LinAlgError:
            pass
    return np.linalg.cholesky(g + np.eye(size) * 11 * size * (size + 1) * EPS * np.trace(g)).T


def learn(vectors: DataFrame, dimensions: int, most: int) -> Whitening:
    """The first ``most`` components of the different vectors in column ``x``.

    Components without variance are left out, so there may be fewer, or none.
    """
    different = written(vectors.select("x").distinct(), "different-vectors")
    n, sums = sums_of(different, dimensions)
    model = Whitening(n, sums, np.zeros((dimensions, 0)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(x: pa.ListArray) -> np.ndarray:
        rows = model.centred(matrix(x, dimensions))
        for r in factors:
            rows = np.linalg.solve(r.T, rows.T).T
        return rows

    whole = np.eye(dimensions)
    for number in range(PASSES if n else 0):
        g = gram(different, dimensions, orthogonalised)
        if not np.trace(g):
            return model
        factors.append(factor(g, shifted=number == 0))
        whole = factors[-1] @ whole
    _, sizes, axes = np.linalg.svd(whole)
    variances = sizes ** 2 / max(n, 1)
    some = min(most, int((sizes > sizes.max(initial=0) * 1e-9).sum())) if n else 0
    model.projection = axes[:some].T / np.sqrt(variances[:some])
    model.explained = variances[:some] / variances.sum() if some else np.zeros(0)
    if some:
        covariance = gram(different, some, lambda x: model.centred(matrix(x, dimensions)) @ model.projection) / n
        model.identity_error = float(np.abs(covariance - np.eye(some)).max())
    return model


def whiten(embeddings: DataFrame, most: int = 4, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: its whitened value, with what describes the fit.

    Components are unit eigenvectors of the covariance of the different whole-number vectors,
    by falling variance; where two variances are equal, their order and direction are arbitrary.
    Vectors that are null or hold null or non-finite components are left out, repeated ones are
    learned from once and each give rows, and shorter ones are filled up with zeros. Where all
    vectors are equal, or none is usable, there is no component and so no row. ``deviation`` is
    null where it exceeds 64 bits.
    """
    rows = whole_vectors(embeddings.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")), "vector").drop("vector")
    dimensions = rows.agg(F.max(F.size("x"))).first()[0] or 0
    model = learn(rows, dimensions, most) if dimensions else Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.explained)
        for batch in batches if k else ():
            x = matrix(batch.column(1), dimensions)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                 pa.array(np.full(len(each), model.n)), pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                 pa.array((model.centred(x) @ model.projection).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(each), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def run_whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their first four whitened components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
