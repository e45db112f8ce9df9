"""Find documents that quote benchmark items, changed words included.

Fixed masks over four to seven words ignore some positions, so a quotation with replaced words still
shares a hash with its item. Hashes of documents and items are joined; every hit is then checked
by comparing the words around it, place by place.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.batches import WordHashes, mix, sliced, utf8
from epistar.workspace import materialize, read_table

#: Positions with 1 are compared. However the replaced words lie, a run with ten equal words and at
#: most a third replaced fits one of these masks somewhere.
MASKS = ("1111", "10111", "11011", "1100101")
SPAN = max(map(len, MASKS))
#: Items with fewer words than this fit no mask and are looked up whole.
LEAST = min(map(len, MASKS))
#: Words compared on either side of a hit.
REACH = 40
#: The filter's size: documents send only hashes whose two bits are set.
FILTER_BITS = 24


class ComparedWords(WordHashes):
    """Hashes words without case and outer punctuation."""

    def __missing__(self, word: bytes) -> int:
        plain = word.decode().lower().strip(string.punctuation).encode() or word
        value = super().__missing__(plain)
        self[word] = value
        return value


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """The hashes of one mask at every position where it fits."""
    n = max(0, len(words) - len(mask) + 1)
    out = np.full(n, int(mask, 2), np.uint64)
    for i in (i for i, bit in enumerate(mask) if bit == "1"):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(out)


def _slots(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.uint64((1 << FILTER_BITS) - 1)
    return (seeds & low).astype(np.int64), ((seeds >> np.uint64(32)) & low).astype(np.int64)


def _whole(n_words: int) -> str:
    """The mask of an item that is too short for the others."""
    return "1" * n_words


def _item_seeds(items: DataFrame) -> DataFrame:
    """Per item: its word hashes and all its seeds with their positions."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = ComparedWords()
        for batch in sliced(batches):
            rows = []
            for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch), strict=True):
                words = hashes.of(text.split())
                seeds = [_seeds(words, mask) for mask in (MASKS if len(words) >= LEAST or not len(words) else [_whole(len(words))])]
                places = np.concatenate([np.arange(len(s)) for s in seeds])
                rows.append((item, words.view(np.int64), np.concatenate(seeds).view(np.int64), places))
            arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())], strict=True)]
            yield pa.record_batch(arrays, ["item_id", "item_words", "seeds", "places"])

    return items.select(F.col("item_id").cast("long"), "text").mapInArrow(scan, "item_id long, item_words array<long>, seeds array<long>, places array<int>")


def _filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter of all item seeds; its size is fixed by FILTER_BITS, not by the items.

    Tasks fill it in pieces, and only packed bits reach the driver.
    """
    low, piece = (1 << FILTER_BITS) - 1, 1 << (FILTER_BITS - 6)

    def fill(group: pa.Table) -> pa.Table:
        bits = np.zeros(piece, bool)
        bits[group.column("slot").to_numpy() % piece] = True
        return pa.table({"piece": group.column("piece")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    seeds = items.select(F.explode("seeds").alias("seed"))
    slots = seeds.select(F.explode(F.expr(f"array(int(seed & {low}L), int(shiftright(seed, 32) & {low}L))")).alias("slot")).distinct()
    packed = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in slots.withColumn("piece", (F.col("slot") / piece).cast("int")).groupBy("piece").applyInArrow(fill, "piece int, bits binary").collect():
        packed[row["piece"] * (piece // 8) :][: piece // 8] = np.frombuffer(row["bits"], np.uint8)
    return packed


def _regions(docs: DataFrame, packed: np.ndarray, short: list[int]) -> DataFrame:
    """Per stretch of text with likely hits: the words around them and the seeds with positions.

    ``short`` has the lengths of the items that are looked up whole; their first place in a text is enough.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, bits = ComparedWords(), np.unpackbits(packed).view(bool)
        regions = count(TaskContext.get().partitionId() << 40)
        for batch in sliced(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True):
                words = hashes.of(text.split())
                hits = []
                for mask in (*MASKS, *map(_whole, short)):
                    seeds = _seeds(words, mask)
                    first, second = _slots(seeds)
                    at = np.flatnonzero(bits[first])
                    at = at[bits[second[at]]]
                    if len(mask) < LEAST:
                        at = at[np.unique(seeds[at], return_index=True)[1]]
                    hits.append((at, seeds[at]))
                places = np.concatenate([h[0] for h in hits])
                if len(places):
                    order = np.argsort(places, kind="stable")
                    places, seeds = places[order], np.concatenate([h[1] for h in hits])[order]
                    cuts = np.flatnonzero(np.diff(places) > SPAN + 2 * REACH) + 1
                    for at, own in zip(np.split(places, cuts), np.split(seeds, cuts), strict=True):
                        start = max(0, int(at[0]) - REACH)
                        rows.append((next(regions), doc, start, words[start : at[-1] + SPAN + REACH].view(np.int64), own.view(np.int64), at))
            if rows:
                types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64())]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["region", "doc_id", "start", "words", "seeds", "places"])

    return docs.select("doc_id", "text").mapInArrow(scan, "region long, doc_id long, start long, words array<long>, seeds array<long>, places array<long>")


def quoted_run(words: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The common run with the most equal words when the item begins ``shift`` words into ``words``.

    A match counts 1 and a replaced word -2; a run whose sum is not negative keeps at least two
    thirds of its words. Returns the run's first word, its length and its matches.
    """
    begin, end = max(0, shift), min(len(words), shift + len(item))
    same = words[begin:end] == item[begin - shift : end - shift]
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
    equal = np.concatenate([[0], np.cumsum(same)])
    # For every end, the earliest start that leaves the sum at zero or more.
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums)
    last = int(np.argmax(equal - equal[starts]))
    matches = int(equal[last] - equal[starts[last]])
    # Replaced words before the first match are not part of the run.
    first = min(last, int(np.searchsorted(equal, equal[starts[last]], side="right")) - 1)
    return begin + first, last - first, matches


def find_quotations(docs: DataFrame, items: DataFrame, min_words: int = 10) -> DataFrame:
    """Return each document and item that share a run of at least ``min_words`` equal words.

    Columns: doc_id, item_id, and the longest run's first word, length and equal words. Up to a third
    of a run's words may be replaced. An item with fewer than ``min_words`` words is found where it
    stands whole and unchanged, be it a single word. Words are compared without case and outer
    punctuation. Null and empty texts on either side have no quotations. Repeated documents and items
    give one row. Runs are judged within 40 words of the hits.
    """
    items = materialize(_item_seeds(items), "items")
    n_words = F.size("item_words")
    short = [n for (n,) in items.where(n_words.between(1, LEAST - 1)).select(n_words).distinct().collect()]
    regions = materialize(_regions(docs, _filter(items), short), "regions")
    seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select("item_id", "s.seeds", F.col("s.places").alias("in_item")).distinct()
    hits = regions.select("region", F.explode(F.arrays_zip("seeds", "places")).alias("s"), "start").select("region", "s.seeds", (F.col("s.places") - F.col("start")).alias("at"))
    aligned = hits.join(seeds, "seeds").select("region", "item_id", (F.col("at") - F.col("in_item")).alias("shift")).distinct()
    pairs = aligned.join(items.select("item_id", "item_words").dropDuplicates(["item_id", "item_words"]), "item_id").join(regions.select("region", "doc_id", "start", "words"), "region")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                first, length, equal = quoted_run(np.array(r["words"], np.int64), np.array(r["item_words"], np.int64), r["shift"])
                if equal >= min(min_words, len(r["item_words"])):
                    rows.append((r["doc_id"], r["item_id"], r["start"] + first, length, equal))
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["doc_id", "item_id", "first_word", "n_words", "n_equal"])

    found = pairs.mapInArrow(compare, "doc_id long, item_id long, first_word long, n_words long, n_equal long")
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("before"), "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_equal")


def remove_contaminated(docs: DataFrame, items: DataFrame, min_words: int = 10) -> DataFrame:
    """Drop the documents that quote ``min_words`` equal words of a benchmark item or more.

    All others stay as they are. Each row is judged by its text, whatever its doc_id. Items with fewer
    words are ignored: a document may well name a city that is the answer to a question.
    """
    text = F.xxhash64("text")
    quoting = find_quotations(docs.select(text.alias("doc_id"), "text"), items, min_words).where(F.col("n_equal") >= min_words)
    quoting = quoting.select(F.col("doc_id").alias("quoting")).distinct()
    return docs.join(quoting, text == F.col("quoting"), "left_anti")


def find_benchmark_quotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotations of benchmark items in all documents."""
    return find_quotations(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
