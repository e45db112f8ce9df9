"""Pack tokenized documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths, not from the pieces: best fit, longest
first, places whole counts of equal lengths at once. Each piece then finds its place by its rank
among the pieces of its length. Only the histogram and the plan, both bounded by the sequence
length, pass through the driver.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epistar.llm.batches import sliced, utf8
from epistar.workspace import materialize, read_table

SEQUENCE_TOKENS = 4096
END_ID = 1


#: Punctuation after a word; split off, so that a word is learned once with and without it.
TAIL = re.compile(rb"(?<=[a-z])([!-/:-@\[-`{-~]+)(?=[\x20\t-\r]|\Z)")


class WordTokens:
    """Token ids of words, each word encoded once; texts are joined from them.

    This is exact for vocabularies that ignore case and drop white space, whose tokens hold either
    letters or punctuation, and that mark the last token of a word: no token then spans two words,
    or a word and the punctuation after it.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core; each more thread holds memory
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # text that looks like a special token is text
        self.is_last = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.is_last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.remembered = remembered
        self._forget()

    def _forget(self) -> None:
        self.words: dict[bytes, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        texts = b" ".join(words).decode().split(" ")
        simple = np.array([text.isalpha() or not text.strip(string.punctuation) for text in texts])
        one, many = [w for w, s in zip(texts, simple, strict=True) if s], [w for w, s in zip(texts, simple, strict=True) if not s]
        ids = np.fromiter(chain.from_iterable(self._encode([" ".join(one[i : i + 1000]) for i in range(0, len(one), 1000)])), np.uint32)
        ends = np.flatnonzero(self.is_last[ids]) + 1
        if len(ends) != len(one):  # a letter unknown to the vocabulary's rules: take each by itself
            many, ids, ends = texts, ids[:0], ends[:0]
            simple[:] = False
        coded = self._encode(many)
        ends = np.concatenate([ends, len(ids) + np.cumsum([len(c) for c in coded], dtype=np.int64)])
        ids = np.concatenate([ids, np.fromiter(chain.from_iterable(coded), np.uint32)])
        order = np.argsort(~simple, kind="stable").tolist()
        self.words.update(zip((words[i] for i in order), range(len(self.words), len(self.words) + len(words)), strict=True))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after another, and the number of ids up to each text's end."""
        split = [TAIL.sub(rb" \1", text.lower()).split() for text in texts]
        if len(self.words) > self.remembered:
            self._forget()
        if new := list(set().union(*split).difference(self.words)):
            self._learn(new)
        counts = np.array([len(words) for words in split])
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
        starts = self.ends[words]
        sizes = self.ends[words + 1] - starts
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(total[-1]) + np.repeat(starts - total[:-1], sizes)]
        return ids, total[np.concatenate([[0], np.cumsum(counts)])[1:]]


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One for each Python worker, so that later tasks find the words of earlier ones."""
    return WordTokens(path)


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, sequence_tokens: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """Encode each text, add the end id, and cut what is longer than a sequence.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, the task (``part``) that
    made it, its number among that task's pieces of the same length (``nth``), and the ids unless
    ``keep_ids`` is false. Null and empty texts are one piece holding the end id alone; repeated
    rows are packed like any other row.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"] + ["ids"] * keep_ids

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = word_tokens(tokenizer_file), np.zeros(sequence_tokens + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in sliced(batches, limit=1 << 20):
            ids, ends = vocabulary.encode(utf8(batch))
            ids = np.insert(ids, ends, END_ID).astype("<u4")
            rows, begin = [], 0
            for doc, end in zip(batch.column("doc_id").to_pylist(), (ends + np.arange(1, len(ends) + 1)).tolist(), strict=True):
                for piece, start in enumerate(range(begin, end, sequence_tokens)):
                    own = ids[start : min(end, start + sequence_tokens)]
                    rows.append((doc, piece, start - begin, len(own), zlib.crc32(own), part, int(seen[len(own)])))
                    seen[len(own)] += 1
                begin = end
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int32()] + [pa.int64()] * 5, strict=True)]
            if keep_ids:
                offsets = np.concatenate([[0], np.cumsum([r[3] for r in rows])])
                columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.record_batch(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long" + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(tokenize, schema)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows of length, first rank, number, per sequence, first sequence, offset.

    Sequences with equal room are kept as ranges. Filling a range with pieces of one length leaves
    less than half its room, and each length adds at most three ranges, so the plan has fewer than
    3 * capacity * log2(capacity) rows, however many pieces there are.
    """
    plan, room, rooms, opened = [], {}, [], 0

    def add(left: int, first: int, number: int) -> None:
        if number and left:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, rest = 0, counts[length]
        while rest:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, number = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left, first, number = capacity, opened, -(-rest // (capacity // length))
                opened += number
            each = left // length
            placed = min(rest, number * each)
            plan.append((length, rank, placed, each, first, capacity - left))
            full, over = divmod(placed, each)
            add(left - each * length, first, full)
            add(left - over * length, first + full, 1 if over else 0)
            add(left, first + full + bool(over), number - full - bool(over))
            rank, rest = rank + placed, rest - placed
    return plan


def pack(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each row of ``tokenize_pieces`` a ``sequence_id`` and its ``offset`` there.

    Every sequence is filled from 0 without gaps. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces, "pieces")
    counted = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    totals = {r["length"]: r["n"] for r in counted.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_slots(totals, sequence_tokens), "length long, first_rank long, n_slots long, each long, first_sequence long, first_offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counted.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    slot = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where((slot >= 0) & (slot < F.col("n_slots")))
        .withColumn("sequence_id", F.col("first_sequence") + F.expr("(rank - first_rank) div each"))
        .withColumn("offset", F.col("first_offset") + slot % F.col("each") * F.col("length"))
        .select(*[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset")
    )


def word_tokenizer(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 4096 tokens; the ids are given by their checksum."""
    pieces = tokenize_pieces(read_table(spark, data_dir, "documents"), word_tokenizer(), keep_ids=False)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
