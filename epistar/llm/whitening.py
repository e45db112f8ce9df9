"""Whiten embeddings: project them on their main directions, each scaled to variance one.

The covariance is exact. Entries are whole numbers; each dimension is shifted to begin at zero and cut
into bit planes, packed across rows into 64-bit words. The product of two dimensions, summed over all
rows, is then the number of bits that two planes share, weighted by their powers of two. Tasks count
words, Spark adds the counts, and only one number for each pair of dimensions reaches the driver, where
sums are centred as integers before the eigenvectors are computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from epistar.llm.vectors import matrix, whole_vectors
from epistar.workspace import materialize, read_table

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
#: Weights of up to this many bits are added up in one 64-bit number.
LIMB_BITS = 24


@dataclass(frozen=True)
class Whitening:
    """What whitening learned from ``n`` distinct vectors, in coordinates that begin at ``low``.

    A direction without variance has the scale 0; nothing can be projected on it.
    """

    n: int
    low: np.ndarray
    sums: list[int]
    axes: np.ndarray
    scales: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, shifted: np.ndarray) -> np.ndarray:
        """Whitened coordinates; NaN along directions without variance."""
        centred = shifted - np.array([s / self.n for s in self.sums])
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(self.scales > 0, centred @ self.axes / self.scales, np.nan)

    def deviation(self, shifted: np.ndarray) -> list[int]:
        """For each row, the exact sum over dimensions of (n * x - sum of x) squared."""
        top, widest = int(shifted.max(initial=0)), max(self.sums, default=0)
        exact = np.int64 if len(self.sums) * max(top, 1) * max(top, widest, 1) < 1 << 62 else object
        rows, sums = shifted.astype(exact), np.array(self.sums, exact)
        squares, products = (rows * rows).sum(axis=1).astype(object), (rows * sums).sum(axis=1).astype(object)
        return (self.n**2 * squares - 2 * self.n * products + sum(s * s for s in self.sums)).tolist()


def _bounds(rows: DataFrame, vector: str) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest entry of each dimension."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low = high = None
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column(0), None if low is None else len(low))
                low = x.min(axis=0) if low is None else np.minimum(low, x.min(axis=0))
                high = x.max(axis=0) if high is None else np.maximum(high, x.max(axis=0))
        if low is not None:
            yield pa.record_batch([np.arange(len(low)), low, high], ["dimension", "low", "high"])

    found = rows.select(vector).mapInArrow(scan, "dimension long, low long, high long")
    found = found.groupBy("dimension").agg(F.min("low").alias("low"), F.max("high").alias("high")).orderBy("dimension").collect()
    return np.array([r["low"] for r in found], np.int64), np.array([r["high"] for r in found], np.int64)


def _distinct(rows: DataFrame, vector: str, low: np.ndarray, entry: np.dtype) -> DataFrame:
    """Each distinct vector once, shifted by ``low`` and stored in as few bytes as its entries need."""

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = (matrix(batch.column(0), len(low)) - low).astype(entry)
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * len(low) * entry.itemsize
            yield pa.record_batch([pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(packed.tobytes())])], ["vector"])

    return materialize(rows.select(vector).mapInArrow(shift, "vector binary").distinct(), "distinct-vectors")


def _unpacked(batch: pa.RecordBatch, width: int, entry: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(0).to_pylist()), entry).reshape(-1, width)


def _bit_planes(x: np.ndarray, bits: int) -> np.ndarray:
    """Bit b of dimension d over all rows, as words at [d, b]; rows are padded with zeros."""
    x = np.ascontiguousarray(np.pad(x, [(0, -len(x) % 64), (0, 0)]).T)
    return np.stack([np.packbits((x >> x.dtype.type(b)) & x.dtype.type(1) != 0, axis=1).view(np.uint64) for b in range(bits)], axis=1)


def _cross_products(distinct: DataFrame, width: int, bits: int, entry: np.dtype) -> list[list[int]]:
    """Exact sums over rows of all products of two dimensions. The last dimension is the constant one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2 * bits // LIMB_BITS + 1, width + 1, width + 1), np.int64)
        for batch in batches:
            x = _unpacked(batch, width, entry)
            planes = _bit_planes(np.hstack([x, np.ones((len(x), 1), entry)]), bits)
            for i in range(width + 1):
                for a in range(bits if i < width else 1):
                    shared = np.bitwise_count(planes[i, a] & planes[i:]).sum(axis=2, dtype=np.int64)
                    for b in range(bits):
                        limb, weight = divmod(a + b, LIMB_BITS)
                        totals[limb, i, i:] += shared[:, b] << weight
        limb, i, j = np.nonzero(totals)
        yield pa.record_batch([limb, i, j, totals[limb, i, j]], ["limb", "i", "j", "total"])

    parts = distinct.mapInArrow(count, "limb long, i long, j long, total long")
    products = [[0] * (width + 1) for _ in range(width + 1)]
    for row in parts.groupBy("limb", "i", "j").agg(F.sum(F.col("total").cast("decimal(28,0)")).alias("total")).collect():
        part = int(row["total"]) << (LIMB_BITS * row["limb"])
        products[row["i"]][row["j"]] += part
        if row["i"] != row["j"]:
            products[row["j"]][row["i"]] += part
    return products


def _identity_error(distinct: DataFrame, fitted: Whitening, entry: np.dtype) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, over directions with variance."""
    used = np.flatnonzero(fitted.scales > 0)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used) + 1, len(used) + 1))
        for batch in batches:
            z = fitted.project(_unpacked(batch, len(fitted.low), entry))[:, used]
            z = np.hstack([z, np.ones((len(z), 1))])
            total += z.T @ z
        i, j = np.indices(total.shape)
        yield pa.record_batch([i.ravel(), j.ravel(), total.ravel()], ["i", "j", "total"])

    covariance = np.zeros((len(used) + 1, len(used) + 1))
    for row in distinct.mapInArrow(multiply, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        covariance[row["i"], row["j"]] = row["total"] / fitted.n
    means = covariance[-1, :-1]
    return float(np.abs(covariance[:-1, :-1] - np.outer(means, means) - np.eye(len(used))).max(initial=0))


def fit_whitening(rows: DataFrame, vector: str, components: int = COMPONENTS) -> Whitening:
    """Learn from each distinct vector of whole numbers once; repeated rows weigh nothing.

    All vectors must have one length. Components are numbered by falling variance; there are at most
    as many as dimensions. Without rows, the result has none.
    """
    low, high = _bounds(rows, vector)
    if not len(low):
        return Whitening(0, low, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    bits = max(1, max(int(h) - int(l) for l, h in zip(low, high, strict=True)).bit_length())
    entry = np.dtype(f"u{next(size for size in (1, 2, 4, 8) if 8 * size >= bits)}")
    width = len(low)
    distinct = _distinct(rows, vector, low, entry)
    products = _cross_products(distinct, width, bits, entry)
    n, sums = products[width][width], products[width][:width]
    covariance = np.array([[(n * products[i][j] - sums[i] * sums[j]) / n**2 for j in range(width)] for i in range(width)])
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])] < 0, -1, 1)
    values = np.where(values > width * np.finfo(float).eps * max(values[0], 0), values, 0)
    total = np.trace(covariance)
    fitted = Whitening(n, low, sums, axes, np.sqrt(values), values / total if total else values)
    return Whitening(**{**vars(fitted), "identity_error": _identity_error(distinct, fitted, entry)})


def whiten(rows: DataFrame, vector: str, fitted: Whitening) -> DataFrame:
    """Add ``whitened`` (one number for each component) and ``deviation`` to every row.

    Columns of these two names are replaced; all others stay. Along a direction without variance,
    whitened is null. Deviation is the exact sum over dimensions of (n * x - sum of x) squared.
    """
    kept = rows.select(*(c for c in rows.columns if c not in ("whitened", "deviation")))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shifted = matrix(batch.column(vector), len(fitted.low)) - fitted.low
            z = fitted.project(shifted)
            ends = np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(z.ravel(), from_pandas=True))
            yield pa.record_batch([*batch.columns, whitened, pa.array(fitted.deviation(shifted), pa.decimal128(38))], [*batch.schema.names, "whitened", "deviation"])

    schema = StructType([*kept.schema.fields, StructField("whitened", ArrayType(DoubleType())), StructField("deviation", DecimalType(38, 0))])
    return kept.mapInArrow(add, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened coordinates of every embedding, one row for each.

    A deviation beyond 64 bits is null.
    """
    rows = whole_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), "embedding", SCALE, SHIFT)
    fitted = fit_whitening(rows, "embedding")
    one = whiten(rows, "embedding", fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.array(*map(F.lit, fitted.explained.tolist())) if fitted.n else F.array().cast("array<double>")
    return one.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )
