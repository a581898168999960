"""Exact deduplication of texts through a keyed streaming state.

Texts are equal when they are identical after each run of white space is made
one space. A Structured Streaming aggregation keeps, for every digest it has
ever seen, the smallest document id and the file that holds its text. The state
lives on the executors' disks (RocksDB) and never expires. Where a digest is met
again, the whole texts are compared, so two texts that share a digest stay apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.store import SPACE, any_text, staged
from fundlens.session import work_dir

STATE = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Many small stores would otherwise each reserve megabytes of disk.
    f"{STATE}.rocksdb.allowFAllocate": "false",
}


def normalised(column: str = "text") -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(any_text(column), SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def first_copies(digests: DataFrame) -> DataFrame:
    """digest, keep_id, keep_file and group_size of each digest.

    ``digests`` (doc_id, digest, file) is a stored table, read as a stream. Each micro-batch
    writes the states it changed to its own folder, which a repeated batch
    replaces, and the last state of a digest is its largest count.
    """
    spark = digests.sparkSession
    work = work_dir(spark, "copies")

    def store(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{work}/states/batch={batch}")

    folder = digests.inputFiles()[0].rpartition("/")[0]
    keep = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "file"))
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    try:
        for name, value in STATE_SETTINGS.items():
            spark.conf.set(name, value)
        query = (spark.readStream.schema(digests.schema).parquet(folder)
                 .groupBy("digest")
                 .agg(F.min(keep).alias("keep"), F.count("*").alias("group_size"))
                 .writeStream.outputMode("update").foreachBatch(store)
                 .option("checkpointLocation", f"{work}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    state = "digest string, keep struct<doc_id: bigint, file: string>, group_size bigint"
    changes = spark.read.schema(state).parquet(f"{work}/states")
    last = changes.groupBy("digest").agg(F.min("keep").alias("keep"), F.max("group_size").alias("group_size"))
    return last.select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.file").alias("keep_file"),
                       "group_size")


def exact_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, digest, keep_file.

    ``keep_id`` is the smallest doc_id among equal texts. Rows that repeat a
    doc_id are one document and share its verdict, while each counts in
    group_size. A row without doc_id counts in its group and is always kept. An
    empty table gives an empty result; other columns are not used.
    """
    rows = staged(docs.select("doc_id", digest(normalised()).cast("string").alias("digest"),
                              F.input_file_name().alias("file")), "texts")
    # Both sides are stored tables, so Spark can split the join of a digest with very many rows.
    members = staged(rows.drop("file").join(staged(first_copies(rows), "first-copies"), "digest"), "members")

    # A repeated digest is a hit: all its whole texts must be the same.
    hits = members.where("group_size > 1 and doc_id is not null").select("doc_id", "digest").distinct()
    # A repeated doc_id may have several texts, each with a digest of its own.
    texts = docs.select("doc_id", normalised().alias("whole")).join(hits, "doc_id") \
        .where(digest(F.col("whole")).cast("string") == F.col("digest"))
    apart = staged(texts.groupBy("digest").agg(F.min("whole").alias("low"), F.max("whole").alias("high"))
                   .where("low != high").select("digest"), "apart")
    verdict = members
    if not apart.isEmpty():
        mixed = texts.join(apart, "digest")
        by_text = mixed.groupBy("digest", "whole").agg(F.min("doc_id").alias("own_keep"),
                                                       F.count("*").alias("own_size"))
        own = mixed.join(by_text, ["digest", "whole"]).select("digest", "doc_id", "own_keep", "own_size").distinct()
        verdict = members.join(own, ["digest", "doc_id"], "left").select(
            "digest", "doc_id", F.coalesce("own_keep", "keep_id").alias("keep_id"),
            F.when(F.col("own_keep").isNull() | (F.col("own_keep") == F.col("keep_id")), F.col("keep_file"))
            .alias("keep_file"), F.coalesce("own_size", "group_size").alias("group_size"))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True))
    return verdict.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest", "keep_file")


def one_row_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, of the smallest doc_id or without one if none has any."""
    digest = sha256(normalised())
    repeated = staged(docs.groupBy(digest.alias("repeated")).count().where("count > 1").select("repeated"), "repeated")
    if repeated.isEmpty():
        return docs
    again = digest == repeated["repeated"]
    # Partial minima leave one row of a text in each task before the shuffle.
    chosen = docs.join(repeated, again, "left_semi").groupBy(normalised().alias("whole")).agg(
        F.min_by(F.struct(*docs.columns), F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row"))
    return staged(docs.join(repeated, again, "left_anti").unionByName(chosen.select("row.*")), "single")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, that of the smallest doc_id.

    This holds also for rows that share their doc_id or have none. Of rows that
    share a doc_id but not their text, only those with a dropped text go.
    """
    dropped = exact_groups(docs).where("not kept").select(F.col("doc_id").alias("gone"), "digest").distinct()
    same = (docs["doc_id"] == dropped["gone"]) & (sha256(normalised()) == dropped["digest"])
    return one_row_each(docs.join(dropped, same, "left_anti"))
