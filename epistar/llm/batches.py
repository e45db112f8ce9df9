"""Helpers for Arrow batches of texts: bounded slices, ASCII words and word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Text bytes handled at once inside a task; a longer text still comes whole.
SLICE_BYTES = 8 << 20


def sliced(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds at most ``limit`` bytes of ``column``, or a single row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def unused(columns: Iterable[str], *names: str) -> list[str]:
    """Names like ``names`` that none of the columns has, whatever their case."""
    taken = {c.lower() for c in columns}
    found = []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        found.append(name)
    return found


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes; null reads as empty."""
    return pc.fill_null(batch.column(column).cast(pa.binary()), b"").to_pylist()


def record_batches(rows: Iterable[tuple], fields: dict[str, pa.DataType], text: int | None = None, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Collect rows into batches of at most 10,000 rows or ``limit`` characters of field ``text``."""
    schema, held, size = pa.schema(fields.items()), [], 0
    for row in rows:
        held.append(row)
        size += len(row[text]) if text is not None else 0
        if len(held) == 10_000 or size >= limit:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


class WordHashes(dict):
    """Maps a word (bytes) to its 64-bit hash and remembers frequent ones up to a fixed number."""

    def __init__(self, remembered: int = 300_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and products of hashes spread evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive items; empty if there are fewer items."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mix(out)
