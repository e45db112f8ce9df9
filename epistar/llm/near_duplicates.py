"""Find near duplicates: all documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Two sets can only be that similar if they share T shingles, with T following from their sizes. This
T-occurrence search splits each set's inverted lists as DivideSkip does: T - 1 long lists cannot
reach T by themselves, so a partner must appear in one of the other, short lists. Spark merges the
short lists; the long ones are never read, but probed by binary search in the partner's sorted set.

Lengths of lists come from a table of counts of fixed size. Any order of the lists gives right
results; counts only make the short lists short.

Equal sets are one row from the start. In a long list, a group of near copies would cost all its pairs.
There, every set is compared with one pivot only, which joins most of them. Two sets that are similar,
but not both to the pivot, must differ from it in the same shingles: they both add or both lack them. So
the search goes on in the lists of these differences, with bounds that follow exactly: with a pivot, T
becomes -(a + b) / 18, where a and b are each set's size minus nine times its differences. Without one, all
shingles are added. Most copies add shingles of their own, which no other set can share, and that alone
shows that they have no partners left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.functions.text import row_fingerprint
from epistar.llm.batches import WordHashes, mix, sliced, unused, utf8, windows
from epistar.llm.filters import hash_filter, passes
from epistar.operators.graph import connected_components
from epistar.workspace import materialize, read_table

SHINGLE_WORDS = 5
#: Similarity as a fraction, so that all bounds are exact in whole numbers.
SHARE, WHOLE = 4, 5
COUNTER_BITS = 20
COUNTERS = 1 << COUNTER_BITS
CHUNK = 1 << 14
#: In lists up to this long, sets are compared in pairs.
SMALL_LIST = 64
#: How often long lists are compared with a pivot, before all remaining pairs.
PIVOT_ROUNDS = 3


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; a shorter text is one shingle, none if it has no words."""
    words = hashes.of(text.lower().split())
    return np.unique(windows(words, min(SHINGLE_WORDS, len(words)))) if len(words) else np.empty(0, np.uint64)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles) - (1 << 63)


def _slot(hashes: np.ndarray) -> np.ndarray:
    """The counter of each shingle, from the first bits of its hash."""
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _packed(hashes: np.ndarray) -> bytes:
    """The first 48 bits of each hash: enough to tell the shingles of two sets apart, however long."""
    return (hashes >> np.uint64(32)).astype("<u4").tobytes() + (hashes >> np.uint64(16)).astype("<u2").tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    n = len(packed) // 6
    high, low = np.frombuffer(packed, "<u4", n), np.frombuffer(packed, "<u2", n, 4 * n)
    return high.astype(np.uint64) << np.uint64(32) | low.astype(np.uint64) << np.uint64(16)


def _sets(docs: DataFrame, row: Column | None = None) -> DataFrame:
    """Per document: size and id of its set, and ``row``. Besides, rows without a document that count shingles by slot."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = WordHashes(), np.zeros(COUNTERS, np.uint32)
        names = ["doc_id", "row", "n_shingles", "set_id", "chunk", "counts"]
        for batch in sliced(batches):
            sets = [shingle_set(text, hashes) for text in utf8(batch)]
            np.add(counts, np.bincount(_slot(np.concatenate(sets)), minlength=COUNTERS).astype(np.uint32), out=counts)
            none = pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())
            yield pa.record_batch([batch.column("doc_id"), batch.column("row"), pa.array([len(s) for s in sets], pa.int64()), pa.array([_set_id(s) for s in sets], pa.int64()), *none], names)
        chunks = [(c, counts[c * CHUNK : (c + 1) * CHUNK]) for c in range(COUNTERS // CHUNK)]
        chunks = [(c, x.tobytes()) for c, x in chunks if x.any()]
        none = [pa.nulls(len(chunks), kind) for kind in (pa.int64(), pa.string(), pa.int64(), pa.int64())]
        yield pa.record_batch([*none, pa.array([c for c, _ in chunks], pa.int32()), pa.array([x for _, x in chunks], pa.binary())], names)

    row = F.lit(None).cast("string") if row is None else row
    return docs.select(F.col("doc_id").cast("long"), "text", row.alias("row")).mapInArrow(scan, "doc_id long, row string, n_shingles long, set_id long, chunk int, counts binary")


def _list_lengths(sets: DataFrame) -> np.ndarray:
    """Logarithms of the summed counts: one byte for each of a fixed number of slots."""

    def total(group: pa.Table) -> pa.Table:
        counts = sum((np.frombuffer(c, np.uint32).astype(np.int64) for c in group.column("counts").to_pylist()), np.zeros(CHUNK, np.int64))
        return pa.table({"chunk": group.column("chunk")[:1], "counts": pa.array([(4 * np.log2(1 + counts)).astype(np.uint8).tobytes()], pa.binary())})

    lengths = np.zeros(COUNTERS, np.uint8)
    for row in sets.where("chunk IS NOT NULL").select("chunk", "counts").groupBy("chunk").applyInArrow(total, "chunk int, counts binary").collect():
        lengths[row["chunk"] * CHUNK :][:CHUNK] = np.frombuffer(row["counts"], np.uint8)
    return lengths


def _short_lists(docs: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Each set's entries in its n - T + 1 shortest lists, with their rank; T is for the smallest partner."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, done = WordHashes(), set()
        for batch in sliced(batches):
            entries = []
            for text in utf8(batch):
                shingles = shingle_set(text, hashes)
                n, own = len(shingles), _set_id(shingles)
                if n and own not in done:
                    done.add(own)
                    short = np.argsort(lengths[_slot(shingles)], kind="stable")[: n + (-SHARE * n // WHOLE) + 1]
                    entries.append((shingles[short], own, n, len(short)))
            if entries:
                sizes = [e[3] for e in entries]
                columns = [np.concatenate([e[0] for e in entries]).view(np.int64), np.repeat([e[1] for e in entries], sizes), np.repeat([e[2] for e in entries], sizes), np.concatenate([np.arange(k) for k in sizes])]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32()], strict=True)], ["list", "set_id", "n", "rank"])

    return docs.select("text").mapInArrow(scan, "list long, set_id long, n int, rank int")


def _measures(entries: DataFrame, name: str) -> dict[str, Column]:
    """An entry's measures relative to its pivot. Entries of whole sets need not carry theirs: all is added."""
    if "room" in entries.columns:
        return {c: F.col(f"{name}.{c}") for c in ("room", "differences", "added", "missing", "far")}
    n = F.col(f"{name}.n")
    return {"room": -2 * SHARE * n, "differences": n, "added": n, "missing": F.lit(0), "far": F.lit(True)}


def _pairs(entries: DataFrame) -> DataFrame:
    """Distinct pairs (src, dst) that meet in a list, may share T differences, and are not joined by their pivot."""
    a, b = _measures(entries, "a"), _measures(entries, "b")
    needed = F.greatest(F.lit(1), F.ceil(-(a["room"] + b["room"]) / (2 * (SHARE + WHOLE))))
    left = F.least(a["differences"] - F.col("a.rank"), b["differences"] - F.col("b.rank"))
    possible = F.least(a["added"], b["added"]) + F.least(a["missing"], b["missing"])
    return (
        entries.alias("a").join(entries.alias("b"), (F.col("a.list") == F.col("b.list")) & (F.col("a.set_id") < F.col("b.set_id")))
        .where((a["far"] | b["far"]) & (F.least(left, possible) >= needed))
        .where(WHOLE * F.least("a.n", "b.n") >= SHARE * F.greatest("a.n", "b.n"))
        .select(F.col("a.set_id").alias("src"), F.col("b.set_id").alias("dst")).distinct()
    )


def _met_entries(entries: DataFrame) -> DataFrame:
    """The entries of lists with two different sets or more, once for each set, and the lists' number of sets ``k``."""
    met = hash_filter(entries.groupBy("list").agg(F.count("*").alias("k")).where("k > 1"), "list")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(met, batch.column("list").to_numpy().view(np.uint64))))

    entries = materialize(entries.mapInArrow(keep, entries.schema).dropDuplicates(["list", "set_id"]), "entries")
    return materialize(entries.join(entries.groupBy("list").agg(F.count("*").alias("k")).where("k > 1"), "list"), "entries")


def _whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """set_id and shingles of the wanted sets; a filter of fixed size spares the shuffle most others."""
    marked = hash_filter(wanted, "set_id")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, done = WordHashes(), set()
        for batch in sliced(batches):
            sets = [shingle_set(text, hashes) for text in utf8(batch)]
            ids = np.array([_set_id(s) for s in sets], np.int64)
            rows = []
            for i in np.flatnonzero(passes(marked, ids.view(np.uint64))).tolist():
                if ids[i] not in done:
                    done.add(ids[i])
                    rows.append((ids[i], _packed(sets[i])))
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64(), pa.binary()], strict=True)], ["set_id", "shingles"])

    found = docs.select("text").mapInArrow(scan, "set_id long, shingles binary")
    return found.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.first("shingles").alias("shingles"))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the shingles of both sets to pairs (src, dst), as ``one`` and ``other``."""
    pairs = materialize(pairs, "pairs")
    sets = sets.join(pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).distinct(), "set_id", "left_semi")
    one = sets.select(F.col("set_id").alias("src"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set_id").alias("dst"), F.col("shingles").alias("other"))
    return pairs.join(one, "src").join(other, "dst").select("src", "dst", "one", "other")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (src, dst) that are similar enough, found by probing the larger set for the smaller one's shingles."""

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "one"):
            similar = []
            for one, other in zip(batch.column("one").to_pylist(), batch.column("other").to_pylist(), strict=True):
                small, large = sorted((_unpacked(one), _unpacked(other)), key=len)
                shared = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                similar.append(WHOLE * shared >= SHARE * (len(small) + len(large) - shared))
            yield batch.select(["src", "dst"]).filter(pa.array(similar, pa.bool_()))

    return materialize(_with_sets(pairs, sets).mapInArrow(probe, "src long, dst long"), "links")


def _with_pivots(entries: DataFrame) -> DataFrame:
    """(src, dst): the pivot of each list with every other set of the list.

    The pivot is the set with the fewest shingles of its own. It is close to what its near copies have in
    common, and the pivot of most of their lists.
    """
    shared = entries.groupBy("set_id").agg((F.count("*") / F.max("differences" if "differences" in entries.columns else "n")).alias("shared"))
    first = F.max(F.struct("shared", "set_id")).alias("first")
    pivots = entries.join(shared, "set_id").groupBy("list").agg(first).select("list", F.col("first.set_id").alias("src"))
    return entries.join(pivots, "list").select("src", F.col("set_id").alias("dst")).where("src <> dst").distinct()


def _differences(pairs: DataFrame, sets: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Compare sets (dst) with their pivots (src) and list in what they differ.

    Added shingles come first, each kind ordered by the length of its lists. ``asked`` marks as many as the
    bounds ask for; sets near the pivot also have all others that they add, to see who shares them.
    ``far`` is false for sets similar to the pivot; they have one more row, without a list.
    """
    weight = SHARE + WHOLE

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "one"):
            columns: list[list] = [[] for _ in range(13)]
            for pivot, own, one, other in zip(*(batch.column(c).to_pylist() for c in ("src", "dst", "one", "other")), strict=True):
                centre, shingles = _unpacked(one), _unpacked(other)
                found = [np.setdiff1d(shingles, centre, True), np.setdiff1d(centre, shingles, True)]
                found = [x[np.argsort(lengths[_slot(x)], kind="stable")] for x in found]
                n, added, missing = len(shingles), len(found[0]), len(found[1])
                room, most = (WHOLE - SHARE) * n - weight * (added + missing), (WHOLE - SHARE) * len(centre)
                far = room + most < 0
                # No partner has more room than the pivot, and each shared difference costs a partner some.
                # Sets similar to the pivot only need partners that are not.
                needed = max(1, -((room + most) // (2 * WHOLE)) if far else -((room - most - 1) // (2 * weight)))
                asked = max(added + missing - needed + 1, 0)
                spare = n + -SHARE * n // WHOLE  # a partner may lack so many of the set's shingles
                if added > spare:  # then partners share some of those that the pivot lacks
                    asked = min(asked, spare + 1)
                # Partners of a set differ from the pivot in a quarter of its size more, at most.
                near, counted = added + missing <= len(centre), 4 * (added + missing) + n <= 4 * len(centre)
                lists = np.concatenate(found)[: max(asked, added if near else 0)]
                ranks, extra = np.arange(len(lists) + (not far)), not far
                keys = pa.array(mix(lists + np.uint64(pivot % (1 << 64))).view(np.int64))
                same = [(pivot, pa.int64()), (own, pa.int64()), (n, pa.int32()), (room, pa.int64()), (added + missing, pa.int32()), (added, pa.int32()), (missing, pa.int32()), (far, pa.bool_()), (counted, pa.bool_())]
                values = [pa.repeat(pa.scalar(v, t), len(ranks)) for v, t in same]
                values += [pa.array(ranks, pa.int32()), pa.array(ranks < asked), pa.array(ranks < added), pa.concat_arrays([keys, pa.nulls(extra, pa.int64())])]
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            yield pa.record_batch([pa.concat_arrays(c) for c in columns], [f.split()[0] for f in schema.split(", ")])

    schema = "pivot long, set_id long, n int, room long, differences int, added int, missing int, far boolean, counted boolean, rank int, asked boolean, adds boolean, list long"
    return materialize(_with_sets(pairs, sets).mapInArrow(compare, schema), "differences")


def _open_differences(found: DataFrame) -> DataFrame:
    """The entries asked for around pivots with sets that are not similar to them.

    Where all possible partners are known, ``added`` becomes the number of added shingles that others add too.
    """
    scattered = found.where("far").select("pivot").distinct()
    found = found.where("list IS NOT NULL").join(scattered, "pivot", "left_semi")
    sizes = found.where("adds").groupBy("list").agg(F.count("*").alias("k")).where("k > 1").select("list")
    shared = found.where("adds AND counted").join(sizes, "list").groupBy("pivot", "set_id").agg(F.count("*").cast("int").alias("shared"))
    asked = found.where("asked").drop("asked")
    lists = asked.groupBy("list").agg(F.count("*").alias("k"), F.max("far").alias("open")).where("k > 1 AND open").select("list", "k")
    added = F.when(F.col("counted"), F.coalesce("shared", F.lit(0))).otherwise(F.col("added"))
    entries = asked.join(lists, "list").join(shared, ["pivot", "set_id"], "left").withColumn("added", added)
    return materialize(entries.drop("pivot", "shared", "counted"), "entries")


def _groups(docs: DataFrame, scanned: DataFrame) -> DataFrame:
    """set_id and cluster of all sets that are linked with another."""
    lengths, is_long = _list_lengths(scanned), F.col("k") > SMALL_LIST
    entries = _met_entries(materialize(_short_lists(docs, lengths), "entries"))
    pairs = materialize(_pairs(entries.where(~is_long)), "pairs")
    wanted = pairs.select(F.explode(F.array("src", "dst")).alias("set_id")).union(entries.where(is_long).select("set_id")).distinct()
    sets = materialize(_whole_sets(docs, materialize(wanted, "wanted")), "whole-sets")
    links, entries = _linked(pairs, sets), entries.where(is_long)
    for _ in range(PIVOT_ROUNDS):
        if entries.isEmpty():
            break
        found = _differences(_with_pivots(entries), sets, lengths)
        links = links.union(found.where("list IS NULL").select("pivot", "set_id"))
        entries = _open_differences(found)
        # Missing shingles of near copies cannot join them to a better pivot.
        links = links.union(_linked(_pairs(entries.where(~(is_long & F.col("adds")))), sets))
        entries = entries.where(is_long & F.col("adds"))
    else:
        links = links.union(_linked(_pairs(entries), sets))
    return connected_components(links).select(F.col("node").alias("set_id"), "cluster")


def _first_of_sets(members: DataFrame, groups: DataFrame, first: Column) -> DataFrame:
    """Per set with words: its cluster and the least ``first`` among its documents."""
    named = members.where("n_shingles > 0").groupBy("set_id").agg(F.min(first).alias("first"))
    return named.join(groups, "set_id", "left").withColumn("cluster", F.coalesce("cluster", "set_id"))


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id: the smallest doc_id that links lead to.

    Words are compared without the case of A-Z. Texts of one to four words are one shingle. Null and
    empty texts have none and are linked with nothing. Every row of a repeated doc_id is returned;
    equal texts are always linked. An empty table gives an empty one.
    """
    scanned = materialize(_sets(docs), "sets")
    members = scanned.where("set_id IS NOT NULL").select("doc_id", "n_shingles", "set_id")
    named = _first_of_sets(members, _groups(docs, scanned), F.col("doc_id"))
    smallest = named.groupBy("cluster").agg(F.min("first").alias("component"))
    named = named.join(smallest, "cluster").select("set_id", "component")
    own = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return members.join(named, "set_id", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Keep one row of every group of near duplicates: the one with the smallest doc_id.

    A row without a doc_id stays if no other row of its group has one. Among rows that share the
    smallest doc_id, a digest of the whole row decides. Rows without words stay; of rows that are
    equal in every column, one stays.
    """
    digest = row_fingerprint(docs.columns)
    scanned = materialize(_sets(docs, digest), "sets")
    members = scanned.where("set_id IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = _first_of_sets(members, _groups(docs, scanned), order).groupBy("cluster").agg(F.min("first").alias("first"))
    (own,) = unused(docs.columns, "row")
    kept = first.select(F.col("first.row").alias(own)).union(members.where("n_shingles = 0").select("row"))

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Equal rows leave a task once, so that many of them do not meet in one."""
        seen: set[str] = set()
        for batch in batches:
            new = []
            for row in batch.column(own).to_pylist():
                new.append(row not in seen)
                seen.add(row)
            yield batch.filter(pa.array(new, pa.bool_()))

    rows = docs.withColumn(own, digest)
    return rows.mapInArrow(once, rows.schema).join(kept, own, "left_semi").dropDuplicates([own]).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near duplicates among all documents."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))
