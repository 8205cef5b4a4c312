"""Whitening of vectors by a shifted CholeskyQR factorisation.

The centred vectors are the rows of a tall matrix that stays on the executors. Each pass
sums its Gram matrix there, and its Cholesky factor brings the rows closer to orthogonal
columns in the next pass, by a triangular solve. A small shift keeps the first factors
computable however ill-conditioned the data are. The product R of all factors is as small as
one vector squared; its singular values and vectors are those of the whole matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embudo.llm.batches import whole_rows
from embudo.llm.stored import stored

# Orthogonal to double precision after three passes.
PASSES = 3
EPSILON = float(np.finfo(float).eps)
# Share of the largest variance below which a component is rounding noise.
NOISE = 1e-24


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def solve_right(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix."""
    out = np.empty_like(rows)
    for j in range(len(upper)):
        out[:, j] = (rows[:, j] - out[:, :j] @ upper[:j, j]) / upper[j, j]
    return out


@dataclass
class Whitening:
    """Fitted on ``count`` vectors with the given ``sums``; ``components`` are columns, by falling ``variances``."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.sums / self.count

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """One column for each component with variance."""
        some = self.variances > self.variances.max(initial=0) * NOISE
        return self.centred(vectors) @ self.components[:, some] / np.sqrt(self.variances[some])

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times the squared count, exact; null where a long cannot hold it."""
        away = vectors * self.count - self.sums
        fits = (away.astype(float) ** 2).sum(1) < 2.0**63
        return [int(d) if ok else None for d, ok in zip((away**2).sum(1), fits)]


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors, added up on the executors; one number for each place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(_matrix(batch.column(0))).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = vectors.mapInArrow(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(found, key=lambda r: r["place"])])


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int | None = None) -> Whitening:
    """Fits the components on the distinct vectors of ``vector``, an array<long> column.

    All vectors have the same length and no nulls, and a component times the number of vectors
    stays below 2^63. Equal vectors count once. ``components`` limits how many are kept.
    Directions without variance come last, with variance 0. An empty table gives a count of 0.
    """
    distinct = stored(vectors.select(F.col(f"`{vector}`").alias("vector")).distinct(), "whitening")
    count, sums = distinct.count(), _summed(distinct, lambda rows: rows.sum(0), "long")
    size = len(sums)
    if not count:
        return Whitening(0, sums, np.zeros((0, 0)), np.zeros(0))
    factors: list[np.ndarray] = []

    def gram(rows: np.ndarray) -> np.ndarray:
        rows = rows - sums / count
        for factor in factors:
            rows = solve_right(rows, factor)
        return rows.T @ rows

    for turn in range(PASSES):
        summed = _summed(distinct, gram).reshape(size, size)
        scale = 11 * (count * size + size * (size + 1)) if not turn else size
        shift = max(float(np.trace(summed)) * EPSILON * scale, float(np.finfo(float).tiny))
        factors.append(np.linalg.cholesky(summed + shift * np.eye(size)).T)
    product = np.eye(size)
    for factor in factors:
        product = factor @ product
    _, lengths, axes = np.linalg.svd(product)
    variances = lengths**2 / count
    variances[variances <= max(variances[0] * NOISE, 1e-200)] = 0.0
    fitted = Whitening(count, sums, axes[:components].T, variances[:components])
    fitted.identity_error = _identity_error(distinct, fitted)
    return fitted


def _identity_error(distinct: DataFrame, fitted: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""

    def moments(rows: np.ndarray) -> np.ndarray:
        made = np.column_stack([np.ones(len(rows)), fitted.whitened(rows)])
        return made.T @ made

    found = _summed(distinct, moments)
    size = int(round(len(found) ** 0.5))
    found = found.reshape(size, size) / fitted.count
    covariance = found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:])
    return float(np.abs(covariance - np.eye(size - 1)).max(initial=0))


def whiten(rows: DataFrame, fitted: Whitening, vector: str = "vector") -> DataFrame:
    """``(doc, deviation, whitened)``: the vector's coordinates along the components, each with variance 1 over the fitted vectors.

    ``doc`` holds the row's other columns. ``deviation`` is the squared distance from the mean, times the squared count.
    """
    sent = rows.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                body = _matrix(batch.column(1))
                columns = [pa.array(sent.value.deviations(body), pa.int64()), pa.array(list(sent.value.whitened(body)), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc", "deviation", "whitened"])

    inner = whole_rows(rows.drop(vector)).schema["doc"].dataType.simpleString()
    others = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != vector]).alias("doc")
    return rows.select(others, F.col(f"`{vector}`").alias("vector")).mapInArrow(run, f"doc {inner}, deviation long, whitened array<double>")
