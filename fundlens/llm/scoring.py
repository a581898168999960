"""Stupid-backoff language-model scores of whole texts, by joins with n-gram counts.

The count table of words and word pairs is partitioned by the hash of the
n-gram. A text's pairs look up their own count; a pair that no other text has
backs off to its word with a factor of 0.4. A text's own occurrences are left
out of all counts, or else every pair would be known.

Few pairs repeat, so a row for each would be many times the text. N-grams travel
packed instead: those that a block of texts has in one part of the count table
are one row, each n-gram once. A frequent one thus costs a place per block, not
one per text, and the table answers with bare counts in the same order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.store import staged

BACKOFF = 0.4
BLOCK_WORDS = 1_000_000  # of texts that are counted and scored together
PART_WORDS = 2_000_000  # of the corpus for each part of the count table
START = bytes(8)  # stands before a text's first word
MIX = np.uint64(0x9E3779B97F4A7C15)


def packed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; bytes of the same rank lie side by side."""
    return zlib.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    ranks = np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(ranks.T).view("<u8").ravel()


def text_blocks(docs: DataFrame) -> DataFrame:
    """Neighbouring texts as blocks: their ids and lengths, distinct word hashes, and words as places in those.

    Words are lower-cased. The start mark counts in a text's length.
    """
    def block(ids: list, lengths: list[int], hashes: list[bytes]) -> pd.DataFrame:
        vocabulary, words = np.unique(np.frombuffer(b"".join(hashes), "<u8"), return_inverse=True)
        return pd.DataFrame({"doc_ids": [ids], "lengths": [lengths], "vocabulary": [packed(vocabulary)],
                             "words": [packed(words)], "size": [len(words)]})

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, lengths, hashes = [], [], []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                words = (text or "").lower().encode("utf-8", "replace").split()
                ids.append(doc_id)
                lengths.append(len(words) + 1)
                hashes.append(START + b"".join(map(xxhash.xxh3_64_digest, words)))
                size += len(words) + 1
                if size >= BLOCK_WORDS:
                    yield block(ids, lengths, hashes)
                    ids, lengths, hashes = [], [], []
                    size = 0
        if ids:
            yield block(ids, lengths, hashes)

    # Ids pass as strings: pandas would turn whole numbers beside nulls into floats.
    texts = docs.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    return texts.mapInPandas(gather, "doc_ids array<string>, lengths array<bigint>, vocabulary binary, words binary, "
                                     "size bigint").withColumn("block", F.monotonically_increasing_id())


def ngrams(vocabulary: bytes, words: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, start marks included, then of its pairs; and where each pair's second word is."""
    single = unpacked(vocabulary)[unpacked(words).astype(np.int64)]
    inside = np.ones(len(single), bool)
    inside[np.cumsum(lengths) - lengths] = False
    second = np.flatnonzero(inside)
    pairs = (single[second - 1] + MIX) * MIX
    pairs = ((pairs ^ (pairs >> np.uint64(31))) + single[second]) * MIX
    return np.concatenate([single, pairs ^ (pairs >> np.uint64(29))]), second


def block_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """block, part of the count table, and the n-grams of that part, in order, with their times in the block."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                found, times = np.unique(ngrams(row.vocabulary, row.words, row.lengths)[0], return_counts=True)
                part = ((found >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
                cuts = np.flatnonzero(np.diff(part)) + 1
                yield pd.DataFrame({"block": row.block, "part": part[np.append(0, cuts)].astype(np.int64),
                                    "ngrams": [packed(x) for x in np.split(found, cuts)],
                                    "times": [packed(x) for x in np.split(times, cuts)]})

    return blocks.select("block", "vocabulary", "words", "lengths").mapInPandas(
        count, "block bigint, part bigint, ngrams binary, times binary")


def corpus_counts(rows: pd.DataFrame) -> pd.DataFrame:
    """One part of the count table, as each block's n-grams see it: their times in the corpus."""
    asked = [unpacked(x) for x in rows["ngrams"]]
    place = np.unique(np.concatenate(asked), return_inverse=True)[1]
    times = np.bincount(place, weights=np.concatenate([unpacked(x) for x in rows["times"]]))[place]
    answers = np.split(times, np.cumsum([len(x) for x in asked])[:-1])
    return rows[["block", "part"]].assign(times=[packed(x) for x in answers])


def block_scores(total: int):
    """Scores the texts of a block from its n-grams' times in a corpus of ``total`` words."""
    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        row = block.iloc[0]
        known = np.concatenate([unpacked(x) for x in counts.sort_values("part")["times"]]).astype(np.int64)
        found, second = ngrams(row["vocabulary"], row["words"], row["lengths"])
        place = np.unique(found, return_inverse=True)[1]
        text = np.repeat(np.arange(len(row["lengths"])), row["lengths"])
        own = np.concatenate([text, text[second]]) * len(known) + place
        _, back, times = np.unique(own, return_inverse=True, return_counts=True)
        others = known[place] - times[back]
        single, pairs = others[:len(text)], others[len(text):]
        words = row["lengths"] - 1
        follow = pairs / np.maximum(single[second - 1], 1)
        alone = BACKOFF * np.maximum(single[second], 0.5) / np.maximum(total - words, 1)[text[second]]
        logs = np.log(np.where(pairs > 0, follow, alone))
        return pd.DataFrame({"doc_id": row["doc_ids"], "words": words,
                             "log_score": np.bincount(text[second], weights=logs, minlength=len(words))})

    return score


def backoff_scores(docs: DataFrame) -> DataFrame:
    """doc_id, words, log_score (sum of the natural logs) and per_word of each row's text.

    Null and empty texts have no words, a log_score of 0 and a null per_word.
    Every row is a text of its own, also where a doc_id is null or repeats. An
    empty table gives an empty result; other columns are not used.
    """
    blocks = staged(text_blocks(docs), "blocks")
    total = blocks.agg(F.sum(F.col("size") - F.size("lengths"))).first()[0] or 0
    counts = block_counts(blocks, 1 + total // PART_WORDS).groupBy("part").applyInPandas(
        corpus_counts, "block bigint, part bigint, times binary")
    scored = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(
        block_scores(total), "doc_id string, words bigint, log_score double")
    return scored.select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "words", "log_score",
                         F.when(F.col("words") > 0, F.col("log_score") / F.col("words")).alias("per_word"))
