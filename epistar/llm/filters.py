"""Hash filters of a fixed size, to keep rows that cannot match out of a shuffle.

A filter only saves work. Its size does not grow with the data; when it fills up it lets more rows
through, and the join that follows decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 26
CHUNK_SLOTS = 1 << 20


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A filter of the column's 64-bit hashes, 8 MB in size. Tasks fill it in pieces."""

    def fill(group: pa.Table) -> pa.Table:
        bits = np.zeros(CHUNK_SLOTS, bool)
        bits[group.column("slot").to_numpy()] = True
        return pa.table({"chunk": group.column("chunk")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    slot = F.call_function("shiftrightunsigned", F.col(column), F.lit(64 - SLOT_BITS)).cast("int")
    slots = rows.select((slot / CHUNK_SLOTS).cast("int").alias("chunk"), (slot % CHUNK_SLOTS).alias("slot")).distinct()
    out = np.zeros(1 << (SLOT_BITS - 3), np.uint8)
    for row in slots.groupBy("chunk").applyInArrow(fill, "chunk int, bits binary").collect():
        out[row["chunk"] * (CHUNK_SLOTS // 8) :][: CHUNK_SLOTS // 8] = np.frombuffer(row["bits"], np.uint8)
    return out


def passes(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be among those of the filter."""
    slots = _slots(hashes)
    return (packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).astype(bool)
