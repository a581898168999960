"""Shuffling a corpus into shards in two passes.

The first pass scatters rows by seeded hashes: to a shard, and within it to a
bucket that fits in memory; rows of a key that would fill a bucket alone are
spread over many. The second shuffles each bucket and writes it. A
row's shard follows from its key and the number of shards alone, and with one
shard more, rows move into the new one only (rendezvous hashing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.store import any_text, staged

BUCKET_BYTES = 8_000_000


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is highest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 23,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with shard (from 0), slot (its place there, gapless from 0) and grown_shard.

    ``grown_shard`` is the row's shard if there were one more. Rows without a
    doc_id are placed by their text. The shuffled buckets are written before they
    are numbered, so a repeated task can't give a slot twice. Own columns named like
    the new ones are replaced. An empty table gives an empty result.
    """
    made = ("shard", "slot", "grown_shard")
    own = [c for c in docs.columns if c not in made]
    key = F.coalesce("doc_id", F.xxhash64("text"))
    bytes_in_all = docs.agg(F.sum(F.octet_length(any_text()) + 1)).first()[0] or 0
    buckets = max(1, -(-bytes_in_all // (shards * bucket_bytes)))
    rows = docs.select(key.alias("key"), F.lit(0).cast("bigint").alias("salt"), F.struct(*own).alias("row"))
    hot = staged(docs.groupBy(key.alias("key")).agg(F.sum(F.octet_length(any_text()) + 1).alias("bytes"))
                 .where(F.col("bytes") > bucket_bytes).select("key"), "hot-keys")
    if not hot.isEmpty():
        # The salt is written before rows are dealt by it, so a repeated task can't deal a row elsewhere.
        salted = staged(rows.join(hot, "key", "left_semi").withColumn("salt", F.monotonically_increasing_id()), "salted")
        rows = rows.join(hot, "key", "left_anti").unionByName(salted)
    scattered = rows.select(shard_of(F.col("key"), shards, seed).alias("shard"),
                            F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), "key", "salt"), F.lit(buckets)).alias("bucket"),
                            F.struct("row.*", shard_of(F.col("key"), shards + 1, seed).alias("grown_shard")).alias("row"))
    gathered = scattered.groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows"))
    written = staged(gathered.select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row")), "shards")

    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = staged(written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
                    .select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "starts")
    return written.join(starts, ["shard", "bucket"]).select(
        *[F.col("row")[c].alias(c) for c in own], "shard", (F.col("start") + F.col("place")).alias("slot"), "row.grown_shard")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder, its files in the order of slots."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
