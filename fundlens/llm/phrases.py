"""Phrases whose words keep company more than chance has it, from counts of all phrases.

The counts come from suffix trees, cut off below three words and built apart
from each other (vertical partitioning as in ERA). Prefixes are counted first;
one with more suffixes than a tree may hold is split by its next word.
Prefixes are then grouped so that a group's suffixes fit in a task's memory,
all suffixes travel to their group, and a phrase's count is the total of the
leaves below it.

Suffixes travel packed, many of a group in one row. A prefix with a third of all
suffixes spreads over many groups; repeats are summed before they travel.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.store import staged
from fundlens.llm.streams import in_batches, records

DEPTH = 3  # words of the longest phrase
TREE = 500_000  # suffixes that one task holds as a tree
GATHERED = 400_000  # different phrases that a task sums up before it sends them on
PARTS = 64  # of a language's phrases that are ranked apart at first
# A to Z in lower case; what ends a piece of text becomes a line break.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)

COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("f", pa.int64())])
PACKED = pa.schema([("lang", pa.string()), ("tree", pa.int64()), ("suffixes", pa.binary()), ("counts", pa.binary())])

Split = dict[str, set[bytes]]  # per language, the prefixes that are split by their next word


def gathered(batches: Iterable[pa.RecordBatch], phrases_of) -> Iterator[tuple[str, Counter]]:
    """Phrases of the texts (lang, text) and how often they occur, in parts of bounded size."""
    counts: dict[str, Counter] = defaultdict(Counter)
    for lang, text in records(batches):
        found = counts[lang]
        for phrases in phrases_of(lang, text.encode("utf-8", "replace").translate(PLAIN)):
            found.update(phrases)
            if len(found) > GATHERED:
                yield lang, found
                found = counts[lang] = Counter()
        if sum(map(len, counts.values())) > GATHERED:
            yield from counts.items()
            counts.clear()
    yield from counts.items()


def count_prefixes(texts: DataFrame, split: Split | None) -> DataFrame:
    """lang, phrase and f of all words or, given the words to split, of the pairs that these begin."""
    def words(lang: str, text: bytes) -> Iterator[list[bytes]]:
        yield text.split()

    def pairs(lang: str, text: bytes) -> Iterator[list[bytes]]:
        firsts = split.get(lang, ())
        for piece in text.split(b"\n"):
            found = piece.split()
            yield [first + b" " + then for first, then in zip(found, found[1:]) if first in firsts]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches(((lang, phrase, f) for lang, found in gathered(batches, pairs if split else words)
                           for phrase, f in found.items()), COUNTS)

    return texts.mapInArrow(count, "lang string, phrase binary, f bigint").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def too_large(counts: DataFrame) -> Split:
    """The prefixes with more suffixes than a tree holds. There are fewer of them than trees."""
    split: Split = defaultdict(set)
    for lang, phrase in counts.where(F.col("f") > TREE).select("lang", "phrase").collect():
        split[lang].add(bytes(phrase))
    return dict(split)


def prefix_of(suffix: bytes, split: set[bytes]) -> bytes:
    """The shortest prefix of a suffix that is not split."""
    for space in re.finditer(b" ", suffix):
        if suffix[:space.start()] not in split:
            return suffix[:space.start()]
    return suffix


def packed_suffixes(texts: DataFrame, split: Split, trees: int) -> DataFrame:
    """All suffixes of two to DEPTH words, packed by the tree that they belong to."""
    def suffixes(lang: str, text: bytes) -> Iterator[list[bytes]]:
        for piece in text.split(b"\n"):
            words = piece.split()
            if len(words) > 1:
                yield [*map(b" ".join, zip(*(words[i:] for i in range(DEPTH)))),
                       *(b" ".join(words[-n:]) for n in range(2, min(DEPTH - 1, len(words)) + 1))]

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for lang, found in gathered(batches, suffixes):
                large, groups = split.get(lang, set()), defaultdict(list)
                for suffix in found:
                    groups[crc32(prefix_of(suffix, large)) % trees].append(suffix)
                for tree, members in groups.items():
                    yield lang, tree, b"\n".join(members), np.array([found[s] for s in members], "<u4").tobytes()

        return in_batches(rows(), PACKED)

    return texts.mapInArrow(pack, "lang string, tree bigint, suffixes binary, counts binary")


def count_phrases(split: Split, least: int):
    """Builds a tree of its suffixes and reads off the phrases that occur ``least`` times or more."""
    def build(key: tuple, packed: pa.Table) -> pa.Table:
        lang = key[0].as_py()
        leaves: Counter = Counter()
        for suffixes, counts in zip(packed["suffixes"], packed["counts"], strict=True):
            for suffix, f in zip(suffixes.as_py().split(b"\n"), np.frombuffer(counts.as_py(), "<u4").tolist(), strict=True):
                leaves[suffix] += f
        nodes = {suffix: f for suffix, f in leaves.items() if f >= least}
        level, large = leaves, split.get(lang, ())
        for words in range(DEPTH - 1, 1, -1):  # a node's count is that of the leaves below it
            above: Counter = Counter()
            for phrase, f in level.items():
                above[phrase.rpartition(b" ")[0] if phrase.count(b" ") == words else phrase] += f
            nodes |= {phrase: f for phrase, f in above.items() if f >= least}
            level = above
        # A split prefix has leaves in other trees too and was counted before.
        found = [(phrase, f) for phrase, f in nodes.items() if phrase not in large]
        return pa.table([pa.array([lang] * len(found), pa.string()), pa.array([p for p, _ in found], pa.binary()),
                         pa.array([f for _, f in found], pa.int64())], schema=COUNTS)

    return build


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """How often each phrase (lang, phrase, f) of one to DEPTH words occurs, from ``least`` times on, and n words per lang."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text is not null")
    words = staged(count_prefixes(texts, None), "words")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    suffixes = words.agg(F.sum("f")).first()[0] or 0
    counts, split = words.where(F.col("f") >= least), too_large(words)
    if split:
        pairs = staged(count_prefixes(texts, split).where(F.col("f") > TREE), "pairs")
        counts = counts.unionByName(pairs.where(F.col("f") >= least))
        for lang, found in too_large(pairs).items():
            split[lang] |= found
    trees = 1 + 2 * suffixes // TREE
    packed = packed_suffixes(texts, split, trees)
    nodes = packed.groupBy("lang", "tree").applyInArrow(count_phrases(split, least), "lang string, phrase binary, f bigint")
    return staged(counts.unionByName(nodes).withColumn("phrase", F.col("phrase").cast("string")), "phrases"), totals


def collocations(docs: DataFrame, least: int = 10, top: int = 2000, within: int = 50) -> DataFrame:
    """The ``top`` phrases of each language in ``docs`` (lang, text) whose words belong together most.

    Words are what white space separates, in lower case for A to Z; phrases of two
    and three words don't reach over punctuation or line breaks. A phrase that
    occurs a >= ``least`` times is cut in two after each word; with l and r the
    counts of its parts, it scores 1000000 * a * a / (l * r), rounded down, at its
    weakest cut (the first of equal ones). A phrase that ``within`` percent or more
    of its occurrences could owe to one longer phrase is left out.

    Returns lang, rank (from 1; ties by a, then by phrase), phrase, a, l, r, n (words
    of the language) and score. Texts without a language belong to "und". Null and
    empty texts have no phrases, repeated rows count each time. An empty table gives
    an empty result; other columns are not used.
    """
    counts, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    candidates = counts.where(F.size(words) > 1).withColumnRenamed("f", "a")
    cut = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1))).select(
        "lang", "phrase", "a", "k", F.expr("substring_index(phrase, ' ', k)").alias("first"),
        F.expr("substring_index(phrase, ' ', k - size(split(phrase, ' ')))").alias("rest"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r"))
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    scored = (cut.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .withColumns({"above": F.lit(1_000_000) * (a * a), "below": l * r})
              .withColumn("cut", F.struct(F.expr("above div below").alias("score"), "k", "l", "r"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("cut").alias("cut")))
    inner = candidates.where(F.size(words) > 2).select("lang", F.col("a").alias("longer"), F.explode(F.array(
        F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < within * F.col("a"))))
    # The best of each part first, so that a language's phrases are never sorted in one task.
    best = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                            "n", "cut.score")
