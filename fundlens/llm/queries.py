"""The operators applied to the text tables of a folder, each row and text whole.

Every function takes (spark, folder of tables) and returns one row per document
or per piece, query match or source as its operator defines them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import exact, lengths, mixing, near, packing, phrases, quality, scoring, secrets, shards, topk
from fundlens.llm.store import any_text, read_texts
from fundlens.llm.tokens import tokenizer_path


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: how many of each kind, and where."""
    found = secrets.secret_spans(read_texts(spark, data_dir))
    count = {f"n_{kind}": f"cast(size(filter(found, x -> x.kind = '{kind}')) as bigint)" for kind in secrets.KINDS}
    base = "filter(found, x -> x.kind in ('assign', 'access', 'hex'))"
    joined = "array_join(transform({}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    return found.select("doc_id", *[F.expr(count[f"n_{k}"]).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.expr(f"sha2({joined.format(base)}, 256)").alias("base_sha256"),
                        F.expr(joined.format("found")).alias("spans"),
                        *[F.expr(count[f"n_{k}"]).alias(f"n_{k}") for k in ("github", "npm")])


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4096."""
    return packing.pack_documents(read_texts(spark, data_dir), tokenizer_path())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by encoded length, with the totals for every context limit."""
    return lengths.length_histogram(lengths.token_lengths(read_texts(spark, data_dir), tokenizer_path()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score from a model learned on the labelled ones."""
    docs = read_texts(spark, data_dir)
    weights = quality.train(docs, read_texts(spark, data_dir, "labels"))
    scored = quality.score(docs, weights)
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix with weights 1, 2, 3 takes."""
    mixed = mixing.mix(read_texts(spark, data_dir))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"),
                        F.col("mix_shards").alias("shards"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in sixteen shuffled shards."""
    placed = shards.shuffle_into_shards(read_texts(spark, data_dir))
    return placed.select("doc_id", (F.octet_length(any_text()) + 1).cast("bigint").alias("size"),
                         F.crc32(any_text().cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"), "grown_shard")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact.exact_groups(read_texts(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file")


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language-model score under the rest of the corpus."""
    return scoring.backoff_scores(read_texts(spark, data_dir))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten closest vectors of every hundredth one, by inner product of whole numbers."""
    vectors = read_texts(spark, data_dir, "embeddings").select("vec_id", topk.whole_numbers().alias("vector"))
    return topk.nearest(vectors.where("vec_id % 100 = 0"), vectors)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its near-duplicate group, by four-word shingles."""
    return near.near_groups(read_texts(spark, data_dir), width=4, percent=80)


def word_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_texts(spark, data_dir))
