"""Whitening of embeddings from exact integer statistics.

Vectors are rounded to integers, and every distinct one counts once. The sums of products of
all pairs of dimensions come from bit slices: each dimension is shifted to start at zero, bit
``a`` of all its values is packed into machine words, and the number of ones that two such
slices share, times 2**(a + b), is their part of the sum of products. Sums therefore are exact
for any number of rows in any order, and are centred as integers before they become the
covariance matrix whose eigenvectors span the whitened space.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.storage import written

STEPS = 256  # integer steps between 0 and 1
COMPONENTS = 4
LIMB_BITS = 62  # exact sums travel in pieces of this size
LARGEST_DECIMAL = 10 ** 38


def _rounded(vector: Column, steps: int) -> Column:
    return F.transform(vector, lambda v: F.floor(v.cast("double") * steps))


def _usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    value = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & value


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def bit_sliced_sums(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact column sums of an integer matrix, and its exact sums of products of column pairs.

    Both are arrays of Python integers, which never overflow.
    """
    rows, dimensions = x.shape
    low = x.min(axis=0)
    shifted = x.astype(np.uint64) - low.astype(np.uint64)  # wraps around to the right difference
    slices = []
    for bit in range(int(shifted.max()).bit_length()):
        packed = np.packbits((shifted >> np.uint64(bit) & np.uint64(1)).astype(bool).T, axis=1)
        slices.append(np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64))
    low = low.astype(object)
    sums = np.zeros(dimensions, object)
    products = np.zeros((dimensions, dimensions), object)
    for a, b in combinations_with_replacement(range(len(slices)), 2):
        shared = np.stack([np.bitwise_count(slices[b] & row).sum(axis=1) for row in slices[a]]).astype(object)
        if a == b:
            sums = sums + (np.diagonal(shared) << a)
        products = products + ((shared if a == b else shared + shared.T) << a + b)
    shift = np.outer(low, sums)
    return sums + rows * low, products + shift + shift.T + rows * np.outer(low, low)


def _limbs(value: int) -> list[int]:
    """Three integers that fit 64 bits and, each shifted by its place, add up to ``value``."""
    mask = (1 << LIMB_BITS) - 1
    return [value & mask, value >> LIMB_BITS & mask, value >> 2 * LIMB_BITS]


def exact_scatter(vectors: DataFrame, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products over all rows of ``vectors`` (column ``x``), as Python integers.

    Every task sends one number per pair of dimensions, and Spark adds them up.
    """
    def run(batches):
        sums, products = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
        for batch in batches:
            if len(batch):
                more = bit_sliced_sums(_matrix(batch["x"], dimensions))
                sums, products = sums + more[0], products + more[1]
        cells = [(i, -1, v) for i, v in enumerate(sums)]
        cells += [(i, j, products[i, j]) for i in range(dimensions) for j in range(i, dimensions)]
        rows = [(i, j, limb, part) for i, j, v in cells for limb, part in enumerate(_limbs(int(v))) if part]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 4, (pa.int32(), pa.int32(), pa.int32(), pa.int64()))], ["i", "j", "limb", "part"])

    parts = vectors.select("x").mapInArrow(run, "i int, j int, limb int, part long")
    sums, products = np.zeros(dimensions, object), np.zeros((dimensions, dimensions), object)
    for i, j, limb, total in parts.groupBy("i", "j", "limb").agg(F.sum(F.col("part").cast("decimal(28,0)"))).collect():
        value = int(total) << limb * LIMB_BITS
        if j < 0:
            sums[i] += value
        else:
            products[i, j] += value
            if i != j:
                products[j, i] += value
    return sums, products


@dataclass
class Whitening:
    """The leading directions of a set of integer vectors, with what is needed to project on them."""

    n: int
    sums: np.ndarray
    directions: np.ndarray  # one row per component, scaled to unit variance; NaN without variance
    explained: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        centre = np.array([s / self.n for s in self.sums])
        return (x - centre) @ self.directions.T

    def deviations(self, x: np.ndarray) -> list[Decimal | None]:
        """Exact sum over the dimensions of (n x - S)**2; None if it takes over 38 digits."""
        largest = max(abs(int(x.min())), abs(int(x.max())))
        if x.shape[1] * largest * max(largest, *map(abs, self.sums)) >= 1 << 63:
            x = x.astype(object)
        squares, along = (x * x).sum(axis=1), x @ self.sums.astype(x.dtype)
        n, own = self.n, int((self.sums * self.sums).sum())
        exact = [n * n * q - 2 * n * p + own for q, p in zip(squares.tolist(), along.tolist())]
        return [Decimal(v) if v < LARGEST_DECIMAL else None for v in exact]


def fit_whitening(n: int, sums: np.ndarray, products: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Directions of the largest variance from exact sums over ``n`` vectors.

    The largest entry of each direction is positive, so that reruns agree in sign.
    """
    covariance = ((n * products - np.outer(sums, sums)) / (n * n)).astype(float)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components].T
    vectors = vectors * np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[:, None]
    total = float(np.trace(covariance))
    values = np.where(values > total * len(sums) * np.finfo(float).eps, values, 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        scaled = np.where(values[:, None] > 0, vectors / np.sqrt(values)[:, None], np.nan)
        return Whitening(n, sums, scaled, values / total if total else np.full(len(values), np.nan))


def _identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """Largest difference between the whitened vectors' covariance and the identity matrix, as measured."""
    live = [k for k in range(len(fitted.directions)) if not np.isnan(fitted.directions[k, 0])]
    if not live:
        return None

    def run(batches):
        for batch in batches:
            if len(batch):
                placed = fitted.project(_matrix(batch["x"], len(fitted.sums)))[:, live]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in placed.T], [f"c{k}" for k in live])

    placed = vectors.select("x").mapInArrow(run, ", ".join(f"c{k} double" for k in live))
    pairs = list(combinations_with_replacement(live, 2))
    found = placed.agg(*[F.covar_pop(f"c{a}", f"c{b}") for a, b in pairs]).first()
    return max(abs(v - (a == b)) for v, (a, b) in zip(found, pairs))


def whiten(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
           components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Coordinates of every vector on the leading components, each with unit variance.

    Vectors that are null or empty or hold a null or non-finite entry are left out; the others
    are rounded down to ``1 / steps``. Copies count once when the components are fitted, but
    each row gets its coordinates. Returns ``id_col``, ``component`` (from 1), ``n`` (distinct
    vectors), ``deviation`` (exact sum of (n x - S)**2 over the dimensions, null beyond 38
    digits), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the whitened vectors' covariance is from the identity). Along a
    component without variance ``whitened`` is null. An empty table gives an empty result;
    vectors of different lengths raise an error.
    """
    kind = embeddings.schema[id_col].dataType.simpleString()
    rows = (embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .where(_usable(F.col("vector"))).select("id", _rounded(F.col("vector"), steps).alias("x")))
    distinct = written(rows.select("x").distinct(), "vectors")
    n, shortest, longest = distinct.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != longest:
        raise ValueError(f"the vectors have between {shortest} and {longest} entries")
    if n:
        fitted = fit_whitening(n, *exact_scatter(distinct, longest), min(components, longest))
        error = _identity_error(distinct, fitted)
    else:
        fitted, error = None, None

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch["x"], len(fitted.sums))
            placed, k = fitted.project(x), len(fitted.directions)
            each = np.repeat(np.arange(len(x)), k)
            deviations = pa.array(fitted.deviations(x), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                deviations.take(pa.array(each)), pa.array(placed.ravel(), from_pandas=True),
                pa.array(np.tile(fitted.explained, len(x)), from_pandas=True)],
                ["id", "component", "deviation", "whitened", "explained"])

    placed = rows.mapInArrow(run, f"id {kind}, component int, deviation decimal(38,0), whitened double, explained double")
    return placed.select(F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                         "explained", F.lit(error).cast("double").alias("identity_error"))
