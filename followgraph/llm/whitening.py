"""Whitening of integer vectors by shifted CholeskyQR.

The centred fit vectors form a tall matrix ``A``. Each pass over them adds up the
Gram matrix of ``A`` times the inverse of the triangular factor found so far; its
Cholesky factor is multiplied into that factor. The first pass adds a small shift
to the diagonal, so that nearly dependent dimensions don't break it, and the next
ones remove what the shift left. Once the rows are orthonormal, ``A = QR``, and
the singular values and right vectors of the small ``R`` are those of ``A``. The
covariance itself, whose condition is that of ``A`` squared, is never decomposed.

Only sums, ``R`` and other tables of the size of one vector squared reach the
driver. Every distinct vector counts once in the fit, however often it occurs.
Sums are exact, and rows are centred before anything is multiplied.

Null vectors are left out. So are vectors of another length than most of the
distinct ones have (the longer on a tie): they lie in another space. Directions
without variance get no component; without any variance, or without vectors,
there are no components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followgraph.llm.storage import stored

ROUNDING = np.finfo(np.float64).eps
#: The rows are orthonormal from this deviation on; one more factor makes them so to rounding.
ORTHONORMAL = 1e-8
#: Directions without variance never become orthonormal, so passes are limited.
MAX_PASSES = 6


@dataclass(frozen=True)
class Whitening:
    """What the fit vectors tell: ``components`` are unit columns by falling variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``x`` minus the mean; the whole part of the mean is subtracted exactly."""
        whole, rest = self.mean_parts()
        return (x - whole) - rest / self.n

    def mean_parts(self) -> tuple[np.ndarray, np.ndarray]:
        parts = [divmod(s, self.n) for s in self.sums]
        return np.array([p[0] for p in parts], np.int64), np.array([p[1] for p in parts], np.int64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)

    def deviation(self, x: np.ndarray) -> list[int]:
        """For each row, the exact sum of ``(n * x - sums) ** 2``, free of fractions."""
        whole, rest = self.mean_parts()
        off = x - whole
        largest = int(np.abs(off).max(initial=0) + 1) * self.n
        if largest**2 * x.shape[1] >= 1 << 63:
            off, rest = off.astype(object), rest.astype(object)
        return ((off * self.n - rest) ** 2).sum(axis=1).tolist()


def matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long integer lists as one row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def added_up(vectors: DataFrame, table: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``table(rows)`` over all vectors, added up per task and then per cell."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = table(matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            cells = [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(cells, ["cell", "value"])

    sum_type = "decimal(38,0)" if kind == "bigint" else kind
    cells = vectors.select("x").mapInArrow(run, f"cell int, value {kind}")
    rows = cells.groupBy("cell").agg(F.sum(F.col("value").cast(sum_type)).alias("value")).collect()
    return np.array([r.value for r in sorted(rows, key=lambda r: r.cell)])


def gram(rows: np.ndarray) -> np.ndarray:
    return rows.T @ rows


def cholesky(g: np.ndarray, shift: float) -> np.ndarray:
    """The upper factor of ``g``, with a growing shift where rounding makes it indefinite."""
    least = ROUNDING * np.trace(g)
    while True:
        try:
            return np.linalg.cholesky(g + shift * np.eye(len(g))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def triangular_factor(vectors: DataFrame, centred: Callable[[np.ndarray], np.ndarray], dims: int) -> np.ndarray:
    """``R`` of the QR decomposition of all centred vectors."""
    r = np.eye(dims)
    for turn in range(MAX_PASSES):
        def orthogonalised(x: np.ndarray, r: np.ndarray = r) -> np.ndarray:
            return gram(np.linalg.solve(r.T, centred(x).T).T)

        g = added_up(vectors, orthogonalised, "double").reshape(dims, dims)
        if not g.any():
            return np.zeros((dims, dims))
        shift = 11 * dims * (dims + 1) * ROUNDING * np.trace(g) if turn == 0 else 0.0
        r = cholesky(g, shift) @ r
        if np.abs(g - np.eye(dims)).max() <= ORTHONORMAL:
            break
    return r


def common_length(vectors: DataFrame) -> int:
    sizes = vectors.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).limit(1)
    found = sizes.collect()
    return found[0].dims if found else 0


def fit(vectors: DataFrame, column: str = "x", components: int = 16) -> Whitening:
    """Find up to ``components`` whitening components of the distinct vectors in ``column``."""
    distinct = stored(vectors.select(F.col(column).alias("x")).where("x is not null").distinct(), "distinct-vectors")
    dims = common_length(distinct)
    if dims == 0:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0), None)
    fitted = distinct.where(F.size("x") == dims)
    n = fitted.count()
    sums = [int(s) for s in added_up(fitted, lambda x: x.sum(axis=0), "bigint")]
    start = Whitening(n, sums, np.eye(dims), np.ones(dims), np.ones(dims), None)
    _, spread, right = np.linalg.svd(triangular_factor(fitted, start.centred, dims))
    kept = int((spread[:components] > 10 * dims * ROUNDING * spread[0]).sum())
    variances = spread**2 / n
    found = Whitening(
        n, sums, right[:kept].T, variances[:kept], variances[:kept] / variances.sum() if kept else variances[:0], None
    )
    if kept == 0:
        return found
    return Whitening(*list(vars(found).values())[:-1], identity_error(fitted, found))


def identity_error(fitted: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened fit vectors is from the identity, measured on all of them."""

    def moments(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return np.vstack([white.sum(axis=0), gram(white)])

    kept = len(model.variances)
    table = added_up(fitted, moments, "double").reshape(kept + 1, kept) / model.n
    mean, second = table[0], table[1:]
    return float(np.abs(second - np.outer(mean, mean) - np.eye(kept)).max())


def apply(vectors: DataFrame, model: Whitening, id_column: str, column: str = "x") -> DataFrame:
    """``(id_column, deviation, whitened)`` for every vector of the fitted length, copies included.

    ``deviation`` is the exact sum over dimensions of ``(n * x - sums) ** 2``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = matrix(batch["x"])
                white = pa.array(list(model.whiten(x)), pa.list_(pa.float64()))
                exact = pa.array([Decimal(d) for d in model.deviation(x)], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch[id_column], exact, white], [id_column, "deviation", "whitened"])

    rows = vectors.select(F.col(id_column), F.col(column).alias("x")).where(F.size("x") == len(model.sums))
    id_type = vectors.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {id_type}, deviation decimal(38,0), whitened array<double>"
    if len(model.variances) == 0:
        return rows.limit(0).select(id_column, F.lit(None).cast("decimal(38,0)").alias("deviation"),
                                    F.lit(None).cast("array<double>").alias("whitened"))
    return rows.mapInArrow(run, schema)


#: Quantised entries stay within 52 bits, which doubles hold exactly.
LARGEST = float(1 << 52)


def quantised(vector: str | Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """The vector in whole steps of ``1/steps``, moved by ``offset``; null if an entry is null or not finite.

    Entries beyond 52 bits count as the largest that fit.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform(
        vector,
        lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * steps))) + offset,
    )
    return F.when(finite, whole)
