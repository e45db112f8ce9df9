"""Embeddings as vectors of whole numbers, so that sums and products over them are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def whole_vectors(rows: DataFrame, vector: str, scale: int, shift: int = 0) -> DataFrame:
    """Replace each entry c of ``vector`` by floor(scale * c) + shift, an array of 64-bit integers.

    Rows whose vector is null, empty, or holds a null, NaN or infinite entry are dropped.
    """

    def unusable(c: Column) -> Column:
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))

    usable = rows.where((F.size(vector) > 0) & ~F.exists(vector, unusable))
    return usable.withColumn(vector, F.transform(vector, lambda c: F.floor(F.lit(scale) * c.cast("double")) + F.lit(shift)))


def matrix(column: pa.Array | pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """A column of equally long integer vectors as a matrix. Vectors of another length are an error."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    entries = column.flatten().to_numpy()
    width = width or (len(entries) // len(column) if len(column) else 1)
    if len(entries) != width * len(column):
        raise ValueError("the vectors differ in length")
    return entries.reshape(len(column), width)
