"""Text quality by a hashed word n-gram logistic regression.

A text's features are its words, their shapes (case, digits and punctuation),
pairs and triples of neighbouring words and of neighbouring shapes, and repeats
of a word, each hashed to one of 2^18 places. The weights are learned in one pass after another with
follow-the-regularised-leader updates, which keep rare features at zero. A score
is the sum of the weights that a text's features pick out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.store import staged

PLACES = 2**18
TRAINING_ROWS = 12_000
PASSES = 4
KEEP_FROM = 0.3
CACHED_WORDS = 200_000
RUNS = ((re.compile(r"[^\W\d_]*[A-ZÀ-ÖØ-Þ]{2}[^\W\d_]*"), "AA"), (re.compile(r"[A-ZÀ-ÖØ-Þ][^\W\d_A]*"), "Aa"),
        (re.compile(r"[^\W\d_A]+"), "a"), (re.compile(r"\d+"), "0"))


class WordPlaces(dict):
    """Word -> the hashes of the word in lower case and of its shape, as bytes."""

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        shape = text = word.decode("utf-8", "replace")
        for run, sign in RUNS:
            shape = run.sub(sign, shape)
        found = self[word] = xxhash.xxh32_digest(text.lower()) + xxhash.xxh32_digest(shape[:12])
        return found


@lru_cache(maxsize=1)
def word_places() -> WordPlaces:
    return WordPlaces()


def features(text: str | None) -> np.ndarray:
    """Distinct hashed features of the whole text; a text without words has only the first place."""
    words = (text or "").encode("utf-8", "replace").split()
    if not words:
        return np.zeros(1, np.int64)
    both = np.frombuffer(b"".join(map(word_places().__getitem__, words)), "<u4").reshape(-1, 2).astype(np.uint64)
    word, shape = both[:, 0], both[:, 1]
    runs = []
    for unit, sign in ((shape, 0), (word, 0x27D4EB2F165667C5)):
        pair = unit[:-1] * np.uint64(0x9E3779B1) + unit[1:]
        runs += [pair + np.uint64(sign), pair[:-1] * np.uint64(0x85EBCA77) + unit[2:] + np.uint64(sign)]
    again = shape[1:][word[1:] == word[:-1]] * np.uint64(0xC2B2AE3D)
    mixed = np.concatenate([word, shape * np.uint64(31), *runs, again]) * np.uint64(0x9E3779B97F4A7C15)
    seen = np.zeros(PLACES, bool)
    seen[mixed >> np.uint64(64 - 18)] = True
    seen[0] = True
    return np.flatnonzero(seen)


def probability(weights: np.ndarray, found: np.ndarray) -> float:
    """Chance of a good text: the sparse dot product with a unit-length feature vector."""
    z = weights[0] + weights[found].sum() / np.sqrt(len(found))
    return float(1 / (1 + np.exp(-np.clip(z, -35, 35))))


def learn(rows: list[np.ndarray], labels: np.ndarray, passes: int = PASSES, alpha: float = 2.0,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> np.ndarray:
    """Weights after ``passes`` over the rows with follow-the-regularised-leader updates."""
    z, n = np.zeros(PLACES), np.zeros(PLACES)

    def weight(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(5)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w, x = weight(at), np.full(len(at), 1 / np.sqrt(len(at)))
            x[0] += 1.0  # place 0 is in every text: the intercept
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weight(np.arange(PLACES)).astype(np.float32)


def held_out() -> Column:
    """Whether a document is kept from training: a fifth of all ids, by checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from about ``rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has doc_id and quality (1 good, 0 poor; null rows are left out).
    Held-out documents are never used. The chosen ids are broadcast: they are few
    by that bound. One task then makes the updates, which follow each other.
    Without labelled documents all weights are 0 and every text scores 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").where(~held_out()) \
        .groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, rows / max(1, labels.count()))
    sample = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(1_000_000 * share))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text).astype("<i4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "found": found})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    chosen = texts.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text") \
        .mapInPandas(encode, "doc_id bigint, quality int, found binary")

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "found"])
        weights = learn([np.frombuffer(x, "<i4") for x in rows["found"]], rows["quality"].to_numpy())
        return pd.DataFrame({"weights": [weights.tobytes()]})

    model = staged(chosen.groupBy(F.lit("all")).applyInPandas(fit, "weights binary"), "quality-model").first()
    return np.frombuffer(model["weights"], np.float32) if model else np.zeros(PLACES, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1, higher for better texts) of each row; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = [probability(shared.value, features(text)) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": scores}, columns=["doc_id", "score"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(rate, "doc_id bigint, score double")


def keep_good(docs: DataFrame, weights: np.ndarray, keep_from: float = KEEP_FROM) -> DataFrame:
    """``docs`` whose text scores ``keep_from`` or more, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([probability(shared.value, features(text)) >= keep_from for text in texts], dtype=bool)

    return docs.where(good(F.col("text").cast("string")))
