"""Remove long passages that occur more than once in a corpus, byte for byte.

A passage of 400 bytes is repeated if the same 400 bytes start at another place. Every place with
400 bytes ahead is a suffix. Suffixes are dealt out by an anchor: the 100 bytes with the smallest
hash within the 400. Equal passages have equal anchors, so they meet in one task, and suffixes whose
anchor is unique are left out before any text moves.

Each task keeps a logarithmic family of suffix arrays. A new batch gets its array, is merge-scanned
against the arrays of all levels for long matches, and arrays of like size are merged into the next
level. Arrays are ordered by a fingerprint of a suffix's first 400 bytes: that brings long matches
together like alphabetical order, and arrays merge without their texts. Blocks of suffixes that are
equal as a whole enter the arrays once; copies of a text thus cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.batches import mix, record_batches, sliced, utf8
from epistar.llm.filters import hash_filter, passes
from epistar.workspace import materialize, read_table

MATCH_BYTES = 400
ANCHOR_BYTES = 100
#: Bytes of text whose suffixes are handled at once. Their hashes take about 75 times as much memory.
TEXT_SLICE = 1 << 19
#: Suffixes in an array of the lowest level.
LEVEL_SUFFIXES = 1 << 16

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


class TextHashes:
    """Hashes of any runs of a text's bytes, from sums that are computed once."""

    def __init__(self, text: bytes):
        n = len(text)
        powers, self.back = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = self.back[0] = 1
        self.back = np.multiply.accumulate(self.back)
        terms = _BYTES[np.frombuffer(text, np.uint8)] * np.multiply.accumulate(powers)[:n]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def at(self, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return mix((self.sums[first + sizes] - self.sums[first]) * self.back[first] + sizes.astype(np.uint64))

    def all(self, size: int) -> np.ndarray:
        """The hash of every run of ``size`` bytes."""
        n = max(0, len(self.sums) - size)
        return mix((self.sums[size:] - self.sums[:n]) * self.back[:n])


def _smallest(keys: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every window of ``size`` keys, from running minima of blocks."""
    n = len(keys) - size + 1
    padded = np.concatenate([keys, np.full(-len(keys) % size, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, size)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[size - 1 : size - 1 + n])


def anchored_blocks(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the suffixes of texts by anchor.

    Returns the joined texts and, for each block of neighbouring suffixes with one anchor: the text's
    number, the first suffix in the joined texts, the number of suffixes, and the hashes of the anchor
    and of the block's bytes, which reach to the end of its last suffix's 400.
    """
    joined, none = b"".join(texts), (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    if len(joined) < MATCH_BYTES:
        return joined, *none
    text = TextHashes(joined)
    hashes = text.all(ANCHOR_BYTES)
    place = np.uint64((1 << 28) - 1)
    keys = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_smallest(keys, MATCH_BYTES - ANCHOR_BYTES + 1) & place).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    owner = np.searchsorted(ends, np.arange(len(anchors)), side="right")
    inside = np.flatnonzero(np.arange(len(anchors)) + MATCH_BYTES <= ends[owner])
    if not len(inside):
        return joined, *none
    same = (anchors[inside[1:]] == anchors[inside[:-1]]) & (owner[inside[1:]] == owner[inside[:-1]])
    first = np.flatnonzero(np.concatenate([[True], ~same]))
    start, n = inside[first], np.diff(np.append(first, len(inside)))
    return joined, owner[start], start, n, hashes[anchors[start]], text.at(start, n + MATCH_BYTES - 1)


class SuffixArrays:
    """A family of sorted arrays of suffixes; their numbers of suffixes grow in powers of two."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.repeated = np.zeros(0, bool)

    def add(self, prints: np.ndarray) -> None:
        """Insert a batch of suffixes, given by fingerprints; marks those that match, on both sides."""
        start = len(self.repeated)
        self.repeated = np.concatenate([self.repeated, np.zeros(len(prints), bool)])
        order = np.argsort(prints, kind="stable")
        keys, places = prints[order], start + order
        self._mark(keys, places)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level[0], keys), len(level[0]) - 1)
            hit = level[0][at] == keys
            self.repeated[places[hit]] = True
            self.repeated[level[1][at[hit]]] = True  # equal neighbours in a level are marked already
        while self.levels and len(self.levels[-1][0]) < 2 * len(keys):
            other = self.levels.pop()
            keys, places = np.concatenate([other[0], keys]), np.concatenate([other[1], places])
            order = np.argsort(keys, kind="stable")  # merges the two sorted runs
            keys, places = keys[order], places[order]
        self.levels.append((keys, places))

    def _mark(self, keys: np.ndarray, places: np.ndarray) -> None:
        equal = np.flatnonzero(keys[1:] == keys[:-1])
        self.repeated[places[equal]] = self.repeated[places[equal + 1]] = True


def _row_key(doc: int | None, text: bytes) -> int:
    return xxhash.xxh3_64_intdigest(text, seed=hash(doc) & 0xFFFFFFFF) - (1 << 63)


def _anchors(docs: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, limit=TEXT_SLICE):
            anchor, block = anchored_blocks(utf8(batch))[4:]
            yield pa.record_batch([pa.array(anchor.view(np.int64)), pa.array(block.view(np.int64))], ["anchor", "block"])

    return docs.select("text").mapInArrow(scan, "anchor long, block long")


def _located_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """For each slice of documents, the joined texts and, for each block of suffixes: the key of its row,
    its places in the joined texts and in its own, the number of suffixes, and the hashes of anchor and block."""
    for batch in sliced(batches, limit=TEXT_SLICE):
        texts = utf8(batch)
        keys = np.array([_row_key(d, t) for d, t in zip(batch.column("doc_id").to_pylist(), texts, strict=True)], np.int64)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        joined, owner, first, n, anchor, block = anchored_blocks(texts)
        yield joined, keys[owner], first, first - starts[owner], n, anchor, block


def _blocks(docs: DataFrame, repeated: np.ndarray, varied: np.ndarray) -> DataFrame:
    """Blocks of suffixes with a repeated anchor, and whether that anchor has different blocks."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row, _, place, n, anchor, block in _located_blocks(batches):
            kept = passes(repeated, anchor)
            columns = (row, place, n, block.view(np.int64), passes(varied, anchor))
            yield pa.record_batch([pa.array(c[kept]) for c in columns], ["row", "place", "n", "block", "varied"])

    return docs.select("doc_id", "text").mapInArrow(scan, "row long, place long, n long, block long, varied boolean")


def _block_bytes(docs: DataFrame, varied: np.ndarray, senders: np.ndarray) -> DataFrame:
    """The bytes of each different block whose anchor has several, from the row chosen to send them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sent: set[int] = set()
        for joined, row, first, _, n, anchor, block in _located_blocks(batches):
            chosen = np.flatnonzero(passes(varied, anchor) & passes(senders, block ^ row.view(np.uint64)))
            columns = (first, n, anchor.view(np.int64), block.view(np.int64))
            for at, size, own, name in zip(*(c[chosen].tolist() for c in columns), strict=True):
                if name not in sent:
                    sent.add(name)
                    yield own, name, joined[at : at + size - 1 + MATCH_BYTES]

    fields = {"anchor": pa.int64(), "block": pa.int64(), "bytes": pa.binary()}
    return docs.select("doc_id", "text").mapInArrow(lambda batches: record_batches(rows(batches), fields, text=2), "anchor long, block long, bytes binary")


def _matches(blocks: DataFrame) -> DataFrame:
    """Per block, the runs of suffixes that match one of another block, or of the same one."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        arrays, names, sizes, waiting, held = SuffixArrays(), {}, [], [], 0
        for batch in batches:
            for name, block in zip(batch.column("block").to_pylist(), batch.column("bytes").to_pylist(), strict=True):
                if name not in names:
                    names[name] = None
                    sizes.append(len(block) - MATCH_BYTES + 1)
                    waiting.append(TextHashes(block).all(MATCH_BYTES))
                    held += sizes[-1]
                    if held >= LEVEL_SUFFIXES:
                        arrays.add(np.concatenate(waiting))
                        waiting, held = [], 0
        if waiting:
            arrays.add(np.concatenate(waiting))
        ends = np.cumsum(sizes)
        edges = np.diff(np.concatenate([[False], arrays.repeated, [False]]).astype(np.int8))
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        for i, (name, last, size) in enumerate(zip(names, ends.tolist(), sizes, strict=True)):
            a, b = np.searchsorted(end, last - size, side="right"), np.searchsorted(begin, last)
            if b > a:
                runs = np.clip(np.stack([begin[a:b], end[a:b]]), last - size, last) - (last - size)
                yield name, runs[0].tolist(), runs[1].tolist()

    whole = pa.list_(pa.int64())
    fields = {"block": pa.int64(), "first": whole, "last": whole}
    return blocks.mapInArrow(lambda batches: record_batches(search(batches), fields), "block long, first array<long>, last array<long>")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return every document without the bytes that lie in a repeated passage of 400 bytes.

    Columns: doc_id, n_bytes, removed (first and last byte of each maximal run, the last exclusive)
    and kept (the remaining bytes, which may end within a character). Overlapping occurrences and
    those within one document count; passages never cross documents. Null texts are empty; texts
    under 400 bytes stay whole. Repeated rows count as separate documents, so a repeated long text is
    removed everywhere. Other columns are ignored.
    """
    anchors = _anchors(docs).groupBy("anchor").agg(F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"))
    anchors = materialize(anchors.where("n > 1").select("anchor", (F.col("low") != F.col("high")).alias("varied")), "anchors")
    varied = hash_filter(anchors.where("varied"), "anchor")
    blocks = materialize(_blocks(docs, hash_filter(anchors, "anchor"), varied), "blocks")
    senders = blocks.where("varied").groupBy("block").agg(F.min("row").alias("row"))
    senders = hash_filter(senders.select(F.col("block").bitwiseXOR(F.col("row")).alias("sender")), "sender")
    found = _matches(_block_bytes(docs, varied, senders).repartition("anchor").select("block", "bytes"))
    found = found.groupBy("block").agg(F.first(F.arrays_zip("first", "last")).alias("runs"))
    copied = blocks.groupBy("block").agg(F.count("*").alias("copies"), F.max("n").alias("n")).where("copies > 1")
    copied = copied.select("block", F.expr("array(named_struct('first', 0L, 'last', n))").alias("whole"))
    runs = materialize(found.join(copied, "block", "full").select("block", F.coalesce("whole", "runs").alias("runs")), "runs")
    spans = blocks.select("row", "place", "block").join(runs, "block").select("row", "place", F.explode("runs").alias("run"))
    spans = spans.select("row", (F.col("place") + F.col("run.first")).alias("first"), (F.col("place") + F.col("run.last") + MATCH_BYTES - 1).alias("last"))
    spans = materialize(spans.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans")), "spans")
    touched = hash_filter(spans, "row")

    def with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = utf8(batch)
            keys = np.array([_row_key(d, t) for d, t in zip(batch.column("doc_id").to_pylist(), texts, strict=True)], np.int64)
            keys = pa.array(keys, mask=~passes(touched, keys.view(np.uint64)))
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.binary()), keys], ["doc_id", "bytes", "row"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in sliced(batches, "bytes"):
            for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "bytes", "spans")), strict=True):
                removed: list[dict] = []
                for span in spans or []:
                    if removed and span["first"] <= removed[-1]["last"]:
                        removed[-1]["last"] = max(removed[-1]["last"], span["last"])
                    else:
                        removed.append(span)
                edges = [0, *(x for r in removed for x in (r["first"], r["last"])), len(text)]
                yield doc, len(text), removed, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))

    kind = docs.schema["doc_id"].dataType.simpleString()
    keyed = docs.select("doc_id", "text").mapInArrow(with_keys, f"doc_id {kind}, bytes binary, row long")
    # Whole texts need no cutting; a second Python process for each task would only hold memory.
    whole = (F.octet_length("bytes").cast("long").alias("n_bytes"), F.array().cast("array<struct<first:long,last:long>>").alias("removed"), F.col("bytes").alias("kept"))
    sure = keyed.where("row IS NULL").select("doc_id", *whole)
    asked = keyed.where("row IS NOT NULL").join(spans, "row", "left").select("doc_id", "bytes", "spans")
    span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    fields = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "removed": pa.list_(span), "kept": pa.binary()}
    shortened = asked.mapInArrow(lambda batches: record_batches(cut(batches), fields, text=3), f"doc_id {kind}, n_bytes long, removed array<struct<first:long,last:long>>, kept binary")
    return sure.unionByName(shortened)


def deduplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from each document, and a digest of what is left."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return cleaned.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
