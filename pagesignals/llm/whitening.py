"""Whitening of embeddings from an exact integer covariance.

Each entry c becomes the integer ``floor(64 c) + 1000000``. Tasks sum the products of all
pairs of dimensions bit by bit: within a block of rows every dimension is shifted to begin at 0,
each of its bits is packed across the rows into words, and the number of ones that two
such bit planes share, weighted by their place values, adds up to the exact product. The
totals are centred as integers too; only the finished covariance becomes floating-point.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCALE, OFFSET = 64, 1_000_000
#: Rows whose bit planes are packed together.
BLOCK = 1 << 15
#: Entries beyond this are taken as this, so that integers fit in 64 bits.
LARGEST = 2.0**50
#: Eigenvalues below this share of the largest are rounding errors of constant directions.
NEGLIGIBLE = 1e-12


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Planes (bit, dimension, word) of non-negative integers (row, dimension), packed across rows."""
    bits = max(1, int(values.max()).bit_length())
    columns = np.ascontiguousarray(values.T)
    packed = np.stack([np.packbits((columns >> np.uint64(b)).astype(np.uint8) & 1, axis=1) for b in range(bits)])
    return np.pad(packed, [(0, 0), (0, 0), (0, -packed.shape[2] % 8)]).view(np.uint64)


def cross_products(values: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of non-negative integers."""
    planes = bit_planes(values)
    bits, size, words = planes.shape
    flat, total = planes.reshape(bits * size, words), np.zeros((size, size), dtype=object)
    for a in range(bits):
        for b in range(a, bits):
            shared = np.stack([np.bitwise_count(plane & planes[b]).sum(axis=1, dtype=np.int64) for plane in flat[a * size : (a + 1) * size]])
            total += (shared if a == b else shared + shared.T).astype(object) << (a + b)
    return total


def _vectors(batch: pa.RecordBatch, column: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, their integer vectors), one pair for each length in the batch."""
    lists = batch.column(column)
    flat, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    sizes = np.diff(ends, prepend=0)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[(ends[rows] - size)[:, None] + np.arange(size)]


def _scatter(vectors: DataFrame) -> DataFrame:
    """For each vector length, the sums at each position: 0 for rows, then dimensions, then pairs of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, all_rows in _vectors(batch, 0):
                size = all_rows.shape[1]
                for k in range(0, len(all_rows), BLOCK):
                    x = all_rows[k : k + BLOCK]
                    low, n = x.min(axis=0), len(x)
                    rest = (x - low).astype(np.uint64)
                    low, sums = low.astype(object), rest.astype(object).sum(axis=0)
                    products = cross_products(rest) + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)
                    found = np.concatenate([[n], sums + n * low, products[np.triu_indices(size)]])
                    totals[size] = totals[size] + found if size in totals else found
        for size, values in totals.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(values), size, np.int32)), pa.array(np.arange(len(values), dtype=np.int32)),
                pa.array([str(v) for v in values])], names=["size", "position", "value"])

    parts = vectors.mapInArrow(add, "size int, position int, value string")
    return parts.groupBy("size", "position").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value"))


class Whitening(NamedTuple):
    """What turns vectors of ``len(sums)`` integers into uncorrelated ones of variance 1."""

    n: int
    sums: np.ndarray  # exact, per dimension
    directions: np.ndarray  # (dimension, component), each divided by its deviation
    explained: np.ndarray
    error: float | None  # largest entry by which the whitened covariance differs from the identity


def whitening(n: int, sums: np.ndarray, products: np.ndarray, top: int) -> Whitening:
    """From the number of vectors, their sums and their products (Python integers)."""
    covariance = (n * products - np.outer(sums, sums)).astype(float) / (float(n) * n)
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values, kind="stable")[:top]
    order = order[values[order] > NEGLIGIBLE * max(values.max(), 0)]
    directions = vectors[:, order] / np.sqrt(values[order])
    if not len(order):
        return Whitening(n, sums, directions, values[order], None)
    error = np.abs(directions.T @ covariance @ directions - np.eye(len(order))).max()
    return Whitening(n, sums, directions, values[order] / np.trace(covariance), float(error))


def fit(vectors: DataFrame, top: int) -> Whitening | None:
    """The whitening of integer vectors ``x``, or None if there are none.

    The driver gets one number for each pair of dimensions, however many rows there are.
    """
    scatter = _scatter(vectors).persist()
    most = scatter.where("position = 0").orderBy(F.desc("value"), F.desc("size")).first()
    if most is None:
        return None
    size = most["size"]
    values = [int(r["value"]) for r in scatter.where(F.col("size") == size).orderBy("position").collect()]
    scatter.unpersist()
    products = np.zeros((size, size), dtype=object)
    products[np.triu_indices(size)] = values[size + 1 :]
    products = products + np.triu(products, 1).T
    return whitening(values[0], np.array(values[1 : size + 1], dtype=object), products, top)


def _apply(model: Whitening, x: np.ndarray) -> tuple[list[int | None], np.ndarray]:
    """For each vector, the sum of (n x - sums)^2 and its whitened components."""
    near = max(abs(int(s) - model.n * int(v)) for s, column in zip(model.sums, x.T, strict=True) for v in (column.min(), column.max()))
    kind = np.int64 if near * near * len(model.sums) < 1 << 63 else object
    away = model.n * x.astype(kind) - model.sums.astype(kind)
    deviation = [int(d) if d < 1 << 63 else None for d in (away * away).sum(axis=1)]
    return deviation, (away.astype(float) / model.n) @ model.directions


def whiten(rows: DataFrame, vector_col: str, top: int = 32) -> DataFrame:
    """The rows that have a usable vector as column ``row``, with their whitened vector.

    Columns: ``n`` (vectors that the covariance is from), ``deviation`` (sum over dimensions of
    (n x - sum)^2, exact; null beyond 64 bits), ``whitened`` (the ``top`` components by falling
    variance; their sign is the same in all rows), ``explained`` (their shares of the whole
    variance) and ``identity_error``. Directions without variance have no component.

    Left out are null and empty vectors and those with null or non-finite entries. If vectors
    differ in length, those of the most frequent length stay (the longest of several). Repeated
    rows count as often as they occur. An empty table gives an empty result.
    """
    entry = lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + OFFSET
    vector = F.col(f"`{vector_col}`")
    usable = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    named = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), F.when(usable, F.transform(vector, entry)).alias("x")).where("x is not null")
    model = fit(named.select("x"), top)
    schema = (T.StructType().add("row", rows.schema).add("n", "long").add("deviation", "long").add("whitened", T.ArrayType(T.DoubleType()))
              .add("explained", T.ArrayType(T.DoubleType())).add("identity_error", "double"))
    if model is None:
        return rows.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, x in _vectors(batch, 1):
                if x.shape[1] != len(model.sums):
                    continue
                deviation, whitened = _apply(model, x)
                n = len(places)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(places)), pa.array(np.full(n, model.n)), pa.array(deviation, pa.int64()),
                    pa.array(list(whitened), pa.list_(pa.float64())), pa.array([model.explained] * n, pa.list_(pa.float64())),
                    pa.array([model.error] * n, pa.float64())], names=schema.names)

    return named.mapInArrow(project, schema)
