"""An interpolated modified Kneser-Ney bigram model, counted by Spark and read by memory mapping.

Counts are gathered as sorted arrays: tasks sum up their own texts first, then one array for each
hash range is merged and written to the shared folder. Workers map these files into memory to
score texts, so they hold only the pages they touch, and no array passes through Spark's driver.

A text is its words in lower case, then an end mark, which is also the context of the first word.
"""

from __future__ import annotations

import io
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.batches import WordHashes, record_batches, sliced, utf8
from epistar.workspace import checkpoint_dir, materialize, read_table

#: No word contains white space.
END = b"\n"
BLOCKS = "shard int, keys binary, counts binary"
BLOCK_FIELDS = {"shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
CONTEXT = np.dtype([("total", "<i8"), ("once", "<i4"), ("twice", "<i4"), ("more", "<i4")])


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def save_array(path: str, values: np.ndarray) -> None:
    """Write an array under a name of its own first, so that a repeated task cannot leave half a file."""
    files, path = _file_system(path)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    content = io.BytesIO()
    np.save(content, values)
    part = f"{path}.{uuid.uuid4().hex}"
    with files.open_output_stream(part) as out:
        out.write(content.getbuffer())
    files.move(part, path)


def map_array(path: str) -> np.ndarray:
    """Memory-map an array; from a store without local paths it is fetched to an unnamed local file."""
    files, path = _file_system(path)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with tempfile.NamedTemporaryFile() as copy, files.open_input_stream(path) as source:
        while block := source.read(1 << 22):
            copy.write(block)
        copy.flush()
        return np.load(copy.name, mmap_mode="r")  # stays readable after the name is gone


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _blocks(keys: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> Iterator[tuple]:
    """Cut sorted keys into shards whose ends are given."""
    cuts = np.concatenate([[0], np.searchsorted(keys, ends)]).tolist()
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if b > a:
            yield shard, keys[a:b].tobytes(), counts[a:b].tobytes()


def _joined(group: pa.Table, kind: str) -> tuple[np.ndarray, np.ndarray]:
    keys = np.concatenate([np.frombuffer(k, kind) for k in group.column("keys").to_pylist()])
    return _summed(keys, np.concatenate([np.frombuffer(c, "<i8") for c in group.column("counts").to_pylist()]))


@dataclass(frozen=True)
class Discounts:
    """The three discounts of modified Kneser-Ney smoothing, for counts of 1, 2, and 3 or more."""

    one: float
    two: float
    more: float

    @classmethod
    def of(cls, n1: int, n2: int, n3: int, n4: int) -> Discounts:
        if not (n1 and n2 and n3):  # too little text to tell
            return cls(0.5, 0.75, 0.9)
        y = n1 / (n1 + 2 * n2)
        return cls(1 - 2 * y * n2 / n1, min(max(2 - 3 * y * n3 / n2, 0.1), 1.9), min(max(3 - 4 * y * n4 / n3, 0.1), 2.9))

    def taken(self, counts: np.ndarray) -> np.ndarray:
        return np.choose(np.minimum(counts, 3).astype(np.int64), [0.0, self.one, self.two, self.more])


class Words:
    """Finds words in the shards of the sorted vocabulary; a word's id is its place there."""

    def __init__(self, folder: str, sizes: tuple[int, ...]):
        self.hashes, self.folder = WordHashes(), folder
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.ends = shard_ends(len(sizes))
        self.shards = [map_array(f"{folder}/words-{i}.npy") if n else np.empty(0, np.uint64) for i, n in enumerate(sizes)]

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all tokens, -1 for unknown words, and the number of tokens up to each text's end."""
        split = [[*text.lower().split(), END] for text in texts]
        hashes, place = np.unique(self.hashes.of([word for words in split for word in words]), return_inverse=True)
        return _found(hashes, self.shards, self.ends, self.starts)[place], np.cumsum([len(words) for words in split])


def _found(keys: np.ndarray, shards: list[np.ndarray], ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Places of sorted keys in sorted shards, counted through all shards; -1 if absent."""
    out = np.full(len(keys), -1, np.int64)
    cuts = np.concatenate([[0], np.searchsorted(keys, ends)]).tolist()
    for shard, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if b > a and len(own := shards[shard]):
            at = np.minimum(np.searchsorted(own, keys[a:b]), len(own) - 1)
            out[a:b] = np.where(own[at] == keys[a:b], at + starts[shard], -1)
    return out


def shard_ends(n: int) -> np.ndarray:
    """The first hashes after each of ``n`` equal ranges; the last range has all that is left."""
    return np.array([(i << 64) // n for i in range(1, n)] + [(1 << 64) - 1], np.uint64)


@dataclass(frozen=True)
class BigramModel:
    """Where a trained model lies, and the totals that its probabilities need."""

    folder: str
    sizes: tuple[int, ...]
    pair_sizes: tuple[int, ...]
    tokens: int
    pairs: int
    pair_discounts: Discounts
    word_discounts: Discounts
    word_rest: float


def _gather(docs: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]) -> DataFrame:
    return docs.select("text").mapInArrow(lambda batches: record_batches(count(batches), BLOCK_FIELDS, text=1), BLOCKS)


def train_bigram_model(docs: DataFrame, shards: int | None = None) -> BigramModel:
    """Count a corpus and write the model under the session's shared folder.

    ``shards`` is the number of files per array, by default Spark's number of shuffle partitions;
    choose more for a larger corpus. Null and empty texts are an end mark alone. An empty corpus
    gives a model that scores everything as unknown.
    """
    spark = docs.sparkSession
    n = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = f"{checkpoint_dir(spark)}/bigrams-{uuid.uuid4().hex}"
    hash_ends = shard_ends(n)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        hashes, held = WordHashes(), (np.empty(0, np.uint64), np.empty(0, np.int64))
        for batch in sliced(batches):
            own = hashes.of([word for text in utf8(batch) for word in (*text.lower().split(), END)])
            held = _summed(np.concatenate([held[0], own]), np.concatenate([held[1], np.ones(len(own), np.int64)]))
        yield from _blocks(*held, hash_ends)

    def write_words(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        words, counts = _joined(group, "<u8")
        save_array(f"{folder}/words-{shard}.npy", words)
        save_array(f"{folder}/counts-{shard}.npy", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(words)], "tokens": [int(counts.sum())]})

    written = _gather(docs, count_words).groupBy("shard").applyInArrow(write_words, "shard int, words long, tokens long").collect()
    sizes = tuple({r["shard"]: r["words"] for r in written}.get(i, 0) for i in range(n))
    starts = np.concatenate([[0], np.cumsum(sizes)])

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        words, held, size = Words(folder, sizes), [], 0
        end = words.ids([b""])[0][0]
        ends = starts[1:].astype(np.uint64) << np.uint64(32)
        for batch in sliced(batches):
            ids = words.ids(utf8(batch))[0]
            pairs = np.concatenate([[end], ids[:-1]]).astype(np.uint64) << np.uint64(32) | ids.astype(np.uint64)
            held.append(np.unique(pairs, return_counts=True))
            size += len(held[-1][0])
            if size > 4_000_000:
                yield from _blocks(*_summed(*map(np.concatenate, zip(*held, strict=True))), ends)
                held, size = [], 0
        if held:
            yield from _blocks(*_summed(*map(np.concatenate, zip(*held, strict=True))), ends)

    def write_pairs(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        pairs, counts = _joined(group, "<u8")
        save_array(f"{folder}/pairs-{shard}.npy", pairs)
        save_array(f"{folder}/pair-counts-{shard}.npy", counts.astype("<u4") if counts.max() < 1 << 32 else counts)
        first, contexts = (pairs >> np.uint64(32)).astype(np.int64) - starts[shard], np.zeros(sizes[shard], CONTEXT)
        np.add.at(contexts["total"], first, counts)
        for name, chosen in (("once", counts == 1), ("twice", counts == 2), ("more", counts > 2)):
            contexts[name] = np.bincount(first[chosen], minlength=len(contexts))
        save_array(f"{folder}/contexts-{shard}.npy", contexts)
        after, n_before = np.unique(pairs & np.uint64(0xFFFFFFFF), return_counts=True)
        rows = list(_blocks(after, n_before.astype("<i8"), starts[1:].astype(np.uint64)))
        rows.append((-1, np.array([shard, len(pairs)], "<i8").tobytes(), np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype("<i8").tobytes()))
        return next(pa.Table.from_batches([b]) for b in record_batches(rows, BLOCK_FIELDS))

    counted = materialize(_gather(docs, count_pairs).groupBy("shard").applyInArrow(write_pairs, BLOCKS), "pairs")

    def write_continuations(group: pa.Table) -> pa.Table:
        shard = group.column("shard")[0].as_py()
        words, n_before = _joined(group, "<u8")
        continuations = np.zeros(sizes[shard], "<i8")
        continuations[words.astype(np.int64) - starts[shard]] = n_before
        save_array(f"{folder}/continuations-{shard}.npy", continuations)
        return pa.table({f"n{i}": [int((n_before == i if i < 5 else n_before > 2).sum())] for i in range(1, 6)})

    words_by_count = counted.where("shard >= 0").groupBy("shard").applyInArrow(write_continuations, "n1 long, n2 long, n3 long, n4 long, n5 long")
    w = [int(x or 0) for x in words_by_count.agg(*(F.sum(f"n{i}") for i in range(1, 6))).first()]
    told = [(np.frombuffer(r["keys"], "<i8"), np.frombuffer(r["counts"], "<i8")) for r in counted.where("shard < 0").collect()]  # a few numbers a shard
    pair_sizes = tuple({int(k[0]): int(k[1]) for k, _ in told}.get(i, 0) for i in range(n))
    by_count = sum((c for _, c in told), np.zeros(4, np.int64))
    discounts = Discounts.of(*w[:4])
    rest = (discounts.one * w[0] + discounts.two * w[1] + discounts.more * w[4]) / max(1, sum(pair_sizes))
    return BigramModel(folder, sizes, pair_sizes, sum(r["tokens"] for r in written), sum(pair_sizes), Discounts.of(*by_count.tolist()), discounts, rest if w[0] + w[1] + w[4] else 1.0)


class Scorer:
    """Looks up tokens in a model's mapped arrays."""

    def __init__(self, model: BigramModel):
        self.model, self.words = model, Words(model.folder, model.sizes)
        mapped = lambda name, sizes: [map_array(f"{model.folder}/{name}-{i}.npy") if n else None for i, n in enumerate(sizes)]
        self.counts, self.continuations = mapped("counts", model.sizes), mapped("continuations", model.sizes)
        self.contexts = mapped("contexts", model.pair_sizes)
        self.pairs = [np.empty(0, np.uint64) if p is None else p for p in mapped("pairs", model.pair_sizes)]
        self.pair_counts = mapped("pair-counts", model.pair_sizes)

    def _at(self, shards: list, starts: np.ndarray, places: np.ndarray, empty: np.ndarray) -> np.ndarray:
        """Values at sorted places; ``empty`` where a place is -1 or its shard is missing."""
        out = np.repeat(empty, len(places))
        cuts = np.searchsorted(places, starts).tolist()
        for shard, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            if b > a and shards[shard] is not None:
                out[a:b] = shards[shard][places[a:b] - starts[shard]]
        return out

    def score(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its count in training and its log10 probability; then the texts' ends."""
        model, starts = self.model, self.words.starts
        ids, ends = self.words.ids(texts)
        words, place = np.unique(ids, return_inverse=True)
        count = self._at(self.counts, starts, words, np.zeros(1, np.int64))
        before = self._at(self.continuations, starts, words, np.zeros(1, np.int64))
        context = self._at(self.contexts, starts, words, np.zeros(1, CONTEXT))
        single = (before - model.word_discounts.taken(before)) / max(1, model.pairs) + model.word_rest / (sum(model.sizes) + 1)
        d, total = model.pair_discounts, np.maximum(context["total"], 1)
        rest = np.where(context["total"] > 0, (d.one * context["once"] + d.two * context["twice"] + d.more * context["more"]) / total, 1.0)

        previous = np.concatenate([[np.searchsorted(words, self.words.ids([b""])[0][0])], place[:-1]])
        known = (ids >= 0) & (words[previous] >= 0)
        pairs, pair = np.unique(words[previous[known]].astype(np.uint64) << np.uint64(32) | ids[known].astype(np.uint64), return_inverse=True)
        pair_starts = np.concatenate([[0], np.cumsum(model.pair_sizes)]).astype(np.int64)
        found = _found(pairs, self.pairs, starts[1:].astype(np.uint64) << np.uint64(32), pair_starts)
        order = np.argsort(found, kind="stable")
        times = np.zeros(len(pairs), np.int64)
        times[order] = self._at(self.pair_counts, pair_starts, found[order], np.zeros(1, np.int64))
        direct = np.zeros(len(ids))
        direct[known] = (times - d.taken(times))[pair]
        return count[place], np.log10(direct / total[previous] + rest[previous] * single[place]), ends


def score_texts(docs: DataFrame, model: BigramModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known, base_score and score (log10 probabilities) of every row.

    ``base_score`` is that of single words with add-one smoothing, to compare with. Perplexity is
    10 ** (-score / n_tokens). Null and empty texts are an end mark alone.
    """
    smoothed = model.tokens + sum(model.sizes) + 1

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in sliced(batches):
            counts, scores, ends = scorer.score(utf8(batch))
            first = np.concatenate([[0], ends[:-1]])
            columns = [np.diff(ends, prepend=0), np.add.reduceat((counts > 0).astype(np.int64), first), np.add.reduceat(np.log10((counts + 1) / smoothed), first), np.add.reduceat(scores, first)]
            yield pa.record_batch([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that has not seen one in seven of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_bigram_model(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
