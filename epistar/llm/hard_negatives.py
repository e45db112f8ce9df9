"""Mine hard negatives: for an anchor and a similar row of its label, similar rows of other labels.

Vectors are rotated and stored as one bit for each dimension, with the part of the vector that lies along
its code and the length of the rest. The bits that an anchor's quantised vector shares with a code give an
estimate of their inner product. By the Cauchy-Schwarz inequality, the two rests cannot change it by more
than the product of their lengths, so each pair has an interval that certainly holds its score. Pairs
whose interval cannot matter are dropped; all others are scored in whole numbers, so results are exact.

Anchors meet all rows in blocks: each task takes one block of rows and one of anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epistar.llm.vectors import matrix, whole_vectors
from epistar.workspace import materialize, read_table

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A hard negative scores at least and at most so many hundredths of the positive's score.
LEAST, MOST = 30, 90

ROWS, ANCHORS = 8192, 16384
#: Anchors compared with a block of rows at once.
STEP = 32
QUERY_BITS = 8

CODED = "id long, label long, vector array<long>, code binary, along double, rest double"


def _rotation(width: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))[0]


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as 64-bit words."""
    return np.packbits(np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1).view(np.uint64)


def _coded(rows: DataFrame) -> DataFrame:
    """Add each vector's code, its length along the code and the length of the rest."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = matrix(batch.column("vector")).astype(float)
            turned = turned @ _rotation(turned.shape[1])
            along = np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])
            rest = np.sqrt(np.maximum((turned**2).sum(axis=1) - along**2, 0))
            codes = [code.tobytes() for code in _words(turned > 0)]
            yield pa.record_batch([*batch.columns, pa.array(codes, pa.binary()), along, rest], [*batch.schema.names, "code", "along", "rest"])

    return materialize(rows.mapInArrow(encode, CODED), "coded-vectors")


class _Block:
    """One block's rows as arrays, in order of their ids. Of rows that share an id, one is used."""

    def __init__(self, table: pa.Table):
        ids, labels, along = (table.column(c).to_numpy() for c in ("id", "label", "along"))
        order = np.lexsort((along, labels, ids))
        order = order[np.append(True, ids[order][1:] != ids[order][:-1])[: len(order)]]
        self.ids, self.labels, self.along = ids[order], labels[order], along[order]
        self.rest = table.column("rest").to_numpy()[order]
        self.vectors = matrix(table.column("vector"))[order]
        self.codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint64).reshape(len(ids), -1)[order]
        self.table, self.order = table, order

    def __len__(self) -> int:
        return len(self.ids)

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds that certainly hold the inner product of each anchor (rows) with each row (columns)."""
        width = anchors.shape[1]
        turned = anchors.astype(float) @ _rotation(width)
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**QUERY_BITS - 1), np.finfo(float).tiny)
        levels = np.rint((turned - low) / step).astype(np.int64)
        rough = low + step * levels
        shared = np.zeros((len(anchors), len(self)), np.int64)
        for bit in range(QUERY_BITS):
            planes = _words(levels >> bit & 1 != 0)
            for word in range(planes.shape[1]):
                shared += np.bitwise_count(planes[:, word, None] & self.codes[None, :, word]).astype(np.int64) << bit
        ones = np.bitwise_count(self.codes).sum(axis=1, dtype=np.int64)
        along = (2 * (low * ones + step * shared) - rough.sum(axis=1, keepdims=True)) / np.sqrt(width)
        rest = np.sqrt(np.maximum((rough**2).sum(axis=1, keepdims=True) - along**2, 0))
        length = np.hypot(self.along, self.rest)
        lost = np.linalg.norm(turned - rough, axis=1, keepdims=True) + 1e-9 * np.linalg.norm(turned, axis=1, keepdims=True)
        middle, reach = self.along * along, rest * self.rest + lost * length + 1e-6
        return middle - reach, middle + reach


def _first(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores; of equal ones, those that come first."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above = np.flatnonzero(scores > least)
        places = np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _reach(low: np.ndarray, k: int) -> float:
    """A score that at least ``k`` rows certainly reach."""
    return np.partition(low, -k)[-k] if len(low) >= k else -np.inf


def _in_blocks(anchors: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Let ``compare`` see each block of anchors with each block of rows."""
    row_blocks, anchor_blocks = ceil(n_rows / ROWS), ceil(n_anchors / ANCHORS)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        numbers = F.sequence(F.lit(0), F.lit(others - 1))
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(other, F.explode(numbers))

    left = dealt(anchors, "part", anchor_blocks, "block", row_blocks).groupBy("block", "part")
    return left.cogroup(dealt(rows, "block", row_blocks, "part", anchor_blocks).groupBy("block", "part")).applyInArrow(compare, schema)


def _leading(found: DataFrame, keys: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(row))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _nearest_of_label(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """In one block: each anchor's best rows of its own label."""
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if anchors.num_rows and rows.num_rows:
        queries, labels = _Block(anchors), rows.column("label").to_numpy()
        for label in np.unique(queries.labels):
            own = _Block(rows.filter(pa.array(labels == label))) if (labels == label).any() else ()
            places = np.flatnonzero(queries.labels == label) if len(own) else np.empty(0, int)
            for start in range(0, len(places), STEP):
                some = places[start : start + STEP]
                for place, low, high in zip(some, *own.intervals(queries.vectors[some]), strict=True):
                    other = own.ids != queries.ids[place]
                    left = np.flatnonzero(other & (high >= _reach(low[other], POSITIVES)))
                    scores = own.vectors[left] @ queries.vectors[place]
                    best = _first(scores, POSITIVES)
                    found.append((np.full(len(best), queries.ids[place]), own.ids[left[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])


def _below_positives(anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """In one block: each anchor's best rows of other labels within the limits of each positive."""
    found: list[tuple[np.ndarray, ...]] = []
    if anchors.num_rows and rows.num_rows:
        queries, block = _Block(anchors), _Block(rows)
        positives = anchors.column("positives").take(queries.order).to_pylist()
        for start in range(0, len(queries), STEP):
            some = slice(start, start + STEP)
            for place, low, high in zip(range(start, len(queries)), *block.intervals(queries.vectors[some]), strict=False):
                other = block.labels != queries.labels[place]
                limits = [(-(-LEAST * p["positive_score"] // 100), MOST * p["positive_score"] // 100) for p in positives[place]]
                left = np.zeros(len(block), bool)
                for least, most in limits:
                    sure = low[other & (low >= least) & (high <= most)]
                    left |= other & (low <= most) & (high >= max(least, _reach(sure, NEGATIVES)))
                rest = np.flatnonzero(left)
                scores = block.vectors[rest] @ queries.vectors[place]
                for positive, (least, most) in zip(positives[place], limits, strict=True):
                    within = np.flatnonzero((scores >= least) & (scores <= most))
                    best = within[_first(scores[within], NEGATIVES)]
                    one = (queries.ids[place], positive["positive_id"], positive["positive_score"])
                    found.append((*(np.full(len(best), x) for x in one), block.ids[rest[best]], scores[best]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 5
    return pa.table(columns, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def mine_hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """The first hard negatives of every anchor and each of its positives.

    ``rows`` has id, label and vector (whole numbers, all of one length; scores must fit 64 bits); rows
    without an id or label take no part, nor do further columns. Anchors are the rows where ``is_anchor``, a
    condition on id and label, holds. A row's score is its inner product with the anchor; higher ones come first, ties by smaller
    id. An anchor's positives are its first 5 other rows of the same label; hard negatives are the first
    10 rows of other labels whose score is 30 to 90 hundredths of the positive's. Of rows that share an
    id, one is used. Anchors without positives or hard negatives have no rows.
    """
    known = rows.where("id IS NOT NULL AND label IS NOT NULL")
    coded = _coded(known.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector"))
    anchors = coded.where(is_anchor)
    n_rows, n_anchors = coded.count(), anchors.count()
    if not n_anchors:
        n_rows = n_anchors = 1
    positives = _in_blocks(anchors, coded, n_rows, n_anchors, _nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    positives = _leading(positives, ["anchor_id"], "positive_score", "positive_id", POSITIVES)
    listed = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = materialize(anchors.join(listed, "id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    negatives = _in_blocks(paired, coded, n_rows, n_anchors, _below_positives, schema)
    negatives = _leading(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", NEGATIVES)
    return negatives.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embedding_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh label is moved by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return mine_hard_negatives(whole_vectors(rows, "vector", SCALE), F.col("id") % 100 == 0)
