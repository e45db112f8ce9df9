"""Split rows into shards of bounded size by extendible hashing.

A directory maps prefixes of a hash to shards. It starts with the empty prefix; only a bucket
over the byte limit is split on another bit, so shards adapt to uneven sizes and one bucket's
growth never moves the others. Everything is done by Spark expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.workspace import materialize, read_table

SHARD_BYTES = 64 << 20
#: Bits that come from the key; the others tell rows of one key apart.
KEY_BITS = 40
#: Bits looked at in one pass over the rows.
PASS_BITS = 12


def _prefix(bits: Column, have: Column | int, want: Column) -> Column:
    """The first ``want`` of the first ``have`` bits of a hash."""
    shift = (F.lit(have) - want).cast("int")
    return F.when(want == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", bits, shift))


def shard_rows(rows: DataFrame, key: str, size: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add ``shard``: the hash bits that name the row's shard (empty if one shard holds all).

    ``size`` is a column of bytes; null counts as 0. Shards hold at most ``shard_bytes``, but for a
    single row that is larger. Rows with equal keys, nulls too, share a shard until their bucket
    alone exceeds the limit; then they split by row. Existing columns are kept; one named
    ``shard`` is replaced.
    """
    kept = [c for c in rows.columns if c != "shard"]
    own = F.xxhash64(F.monotonically_increasing_id())
    hashed = F.expr(f"shiftleft(shiftrightunsigned(_own_key, {64 - KEY_BITS}), {64 - KEY_BITS})")
    given = [f"given{i}" for i in range(len(kept))]  # so that no name can clash
    rest = (
        rows.select(*(F.col(f"`{c}`").alias(g) for c, g in zip(kept, given, strict=True)), F.col(key).alias("_key"), F.col(size).alias("_bytes"))
        .withColumns({"_own_key": F.xxhash64("_key"), "_size": F.coalesce(F.col("_bytes"), F.lit(0)).cast("long")})
        .withColumn("_hash", hashed.bitwiseOR(F.call_function("shiftrightunsigned", own, F.lit(KEY_BITS))))
        .drop("_own_key", "_key", "_bytes")
    )
    rest = materialize(rest, "hashed")  # row numbers must not change when a lost task runs again
    placed, depth = None, 0
    while True:
        deeper = min(64, depth + PASS_BITS)
        rest = rest.withColumn("_cell", _prefix(F.col("_hash"), 64, F.lit(deeper)))
        cells = rest.groupBy("_cell").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n"))
        at = cells.withColumn("_depth", F.explode(F.sequence(F.lit(depth), F.lit(deeper))))
        at = at.withColumn("_bucket", _prefix(F.col("_cell"), deeper, F.col("_depth")))
        buckets = at.groupBy("_depth", "_bucket").agg(F.sum("bytes").alias("bytes"), F.sum("n").alias("n"))
        fits = buckets.where((F.col("bytes") <= shard_bytes) | (F.col("n") == 1) | (F.col("_depth") == 64)).select("_depth", "_bucket")
        leaves = at.join(fits, ["_depth", "_bucket"]).groupBy("_cell").agg(F.min("_depth").alias("_depth"))
        directory = materialize(cells.select("_cell").join(leaves, "_cell", "left"), "directory")
        found = rest.join(directory, "_cell")
        bucket = _prefix(F.col("_cell"), deeper, F.col("_depth"))
        name = F.when(F.col("_depth") == 0, "").otherwise(F.expr("lpad(bin(_name), _depth, '0')"))
        done = found.where("_depth IS NOT NULL").withColumn("_name", bucket).withColumn("shard", name).select(*(F.col(g).alias(c) for c, g in zip(kept, given, strict=True)), "shard")
        placed = done if placed is None else placed.unionByName(done)
        if directory.where("_depth IS NULL").isEmpty():
            return placed
        rest, depth = found.where("_depth IS NULL").drop("_depth", "_cell"), deeper


def write_shards(docs: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write documents as Parquet with one folder for each shard."""
    sized = docs.withColumn("_bytes", F.octet_length("text"))
    shards = shard_rows(sized, "doc_id", "_bytes", shard_bytes).drop("_bytes")
    shards.repartition("shard").write.partitionBy("shard").parquet(path)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, with at most 64 MB of text in each."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return shard_rows(docs, "doc_id", "n_bytes")
