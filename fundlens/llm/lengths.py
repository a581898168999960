"""Token counts of a corpus for every context length at once.

Documents are counted by their encoded length. Sums over that histogram from
each length on answer how many documents and tokens a context limit cuts, what
is left after cutting, and where a quantile lies, without reading texts again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.store import staged
from fundlens.llm.tokens import word_ids

BLOCK = 1024  # lengths that are summed together first


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and length in tokens of each whole text; null and empty texts have 0."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_ids(tokenizer)
        for batch in batches:
            counts = [len(words.text(text)) // 4 for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "length": counts}, columns=["doc_id", "length"])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(measure, "doc_id bigint, length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with what a context limit of that length does.

    documents and tokens have that length; documents_from and tokens_from that
    length or more; truncated_tokens is what stays of the corpus if every text is
    cut to it; share_upto is the share of documents that are no longer. Lengths are
    summed in blocks of 1024 first, so very long texts don't gather in one task.
    """
    counts = staged(lengths.groupBy("length").agg(F.count("*").alias("documents"))
                    .withColumn("tokens", F.col("length") * F.col("documents"))
                    .withColumn("block", F.expr(f"length div {BLOCK}")), "lengths")
    onward = Window.orderBy(F.desc("block"))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", (F.sum("d").over(onward) - F.col("d")).alias("later_documents"),
        (F.sum("t").over(onward) - F.col("t")).alias("later_tokens"),
        F.sum("d").over(Window.partitionBy()).alias("all_documents"),
        F.sum("t").over(Window.partitionBy()).alias("all_tokens"))
    within = Window.partitionBy("block").orderBy(F.desc("length"))
    from_here = counts.join(blocks, "block").select(
        "length", "documents", "tokens", "all_documents", "all_tokens",
        (F.sum("documents").over(within) + F.col("later_documents")).alias("documents_from"),
        (F.sum("tokens").over(within) + F.col("later_tokens")).alias("tokens_from"))
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from")
    upto = 1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents")
    return from_here.select("length", "documents", "tokens", "documents_from", "tokens_from",
                            cut.alias("truncated_tokens"), upto.alias("share_upto"))


def truncated_total(histogram: DataFrame, limit: int) -> int:
    """Tokens that stay if every text is cut to ``limit``, for any limit."""
    row = histogram.agg(F.sum(F.least("length", F.lit(limit)) * F.col("documents"))).first()
    return row[0] or 0


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that at least ``share`` of the documents don't exceed."""
    return histogram.where(F.col("share_upto") >= share - 1e-12).agg(F.min("length")).first()[0]
