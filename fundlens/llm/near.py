"""Near-duplicate groups of texts through an LSH forest.

A text is the set of its word shingles. Its signature holds minima of 128
random orders of that set, and two signatures agree in a place as often as the
sets overlap. The forest is the same signatures sorted in several orders of
their places: similar texts share a long prefix in some order and so lie side
by side. Texts that share a prefix form a region; where a region is crowded,
longer prefixes are asked for. Candidates are confirmed on the full sets, and
confirmed links are closed to groups.

That first search tries one link for each text and group, which is quick but
leaves pairs out. A second one therefore compares every two texts of a region
that are not yet in one group, however many they are: a large region is cut into
blocks, and each pair of blocks is a task's work. The texts travel along, so
likely pairs are confirmed there and then, and only links that join two groups
leave the task.

Texts with the same words are one point throughout, so thousands of copies cost
no more than one, and a region of mutual near copies gives each member a few
links, not all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.llm.components import components
from fundlens.llm.exact import one_row_each
from fundlens.llm.store import staged

PLACES = 128  # of a signature
ORDERS = 10  # of the places, each begins with other ones
SORTED = 8  # places of an order that texts are sorted by
PREFIX = 2  # places that neighbours share at least
CROWDED = 512  # texts of a region to compare with at first, before longer prefixes are asked for
BLOCK = 512  # texts of a region that are compared with another block at a time
LIKELY = 0.65  # agreement from which a pair is confirmed on the full sets
STRONG = 0.76  # agreement from which a text counts to a group within its region
SURE = 0.97  # agreement from which a text needs no place of its own in the region
FACTORS = np.random.default_rng(7).integers(1, 2**63, PLACES, dtype=np.uint64) * 2 + 1
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, width: int) -> tuple[np.ndarray, bytes]:
    """Distinct 64-bit hashes of the text's word shingles, and its words joined.

    Words are lower-cased in a to z only. A text of fewer words than ``width`` is
    one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64), b""
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<u8")
    count = max(1, len(words) - width + 1)
    mixed = np.full(count, len(words) if len(words) < width else width, np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ hashes[i:i + count]) * MIX
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed), b" ".join(words)


def signature(found: np.ndarray) -> np.ndarray:
    """PLACES 16-bit minima of a non-empty set."""
    lowest = np.full(PLACES, 2**64 - 1, np.uint64)
    for at in range(0, len(found), 2048):
        lowest = np.minimum(lowest, (found[at:at + 2048, None] * FACTORS).min(axis=0))
    return ((lowest * MIX) >> np.uint64(48)).astype(np.uint16)


def fingerprints(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, n_shingles, words (digest of the word sequence) and signature of each row."""
    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found, words = shingles(text, width)
                rows.append((doc_id, len(found), hashlib.blake2b(words, digest_size=16).digest(),
                             signature(found).tobytes()) if len(found) else (doc_id, 0, None, None))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "words", "signature"]).astype({"doc_id": "Int64"})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(measure, "doc_id bigint, n_shingles bigint, words binary, signature binary")


def orders() -> np.ndarray:
    """The places that each order sorts by; no two orders share one."""
    return np.random.default_rng(11).permutation(PLACES)[:ORDERS * SORTED].reshape(ORDERS, SORTED)


def forest(points: DataFrame) -> DataFrame:
    """Each point once for every order: its sort key there, and a byte of each place."""
    def rearrange(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = np.frombuffer(b"".join(batch["signature"]), "<u2").reshape(-1, PLACES)
            marks = [row.tobytes() for row in places.astype(np.uint8)]
            for number, order in enumerate(orders()):
                keys = [row.tobytes() for row in places[:, order].astype(">u2")]
                yield pd.DataFrame({"tree": number, "key": keys, "doc_id": batch["doc_id"],
                                    "n_shingles": batch["n_shingles"], "marks": marks})

    return points.mapInPandas(rearrange, "tree int, key binary, doc_id bigint, n_shingles bigint, marks binary")


class Region:
    """The texts met so far that share a prefix with the one at hand, and their local groups."""

    def __init__(self) -> None:
        self.size = self.groups = 0
        self.columns = self.keys, self.marks, self.counts, self.ids, self.group = (
            np.empty((CROWDED, SORTED), np.uint16), np.empty((CROWDED, PLACES), np.uint8),
            np.empty(CROWDED, np.int64), np.empty(CROWDED, np.int64), np.empty(CROWDED, np.int64))

    def thin(self, key: np.ndarray) -> None:
        """Ask for a longer prefix: keep the half that shares most with ``key``, the latest of equals."""
        shared = np.cumprod(self.keys == key, axis=1).sum(axis=1)
        keep = np.sort(np.lexsort([np.arange(CROWDED), shared])[CROWDED // 2:])
        for column in self.columns:
            column[:len(keep)] = column[keep]
        self.size = len(keep)

    def add(self, key: np.ndarray, marks: np.ndarray, count: int, doc_id: int, percent: int) -> list[tuple[int, int]]:
        """Candidate links of a text: the closest member of each local group that it joins."""
        links, group, here = [], -1, slice(self.size)
        alike = (self.marks[here] == marks).mean(axis=1)
        # Sets whose sizes differ more than the overlap allows can't be linked.
        alike[100 * np.minimum(self.counts[here], count) < percent * np.maximum(self.counts[here], count)] = 0
        near = np.flatnonzero(alike >= STRONG)
        for number in dict.fromkeys(self.group[near]):
            members = near[self.group[near] == number]
            links.append((doc_id, int(self.ids[members[np.argmax(alike[members])]])))
            if group >= 0:
                self.group[here][self.group[here] == number] = group
            else:
                group = number
        if group < 0:
            group = self.groups = self.groups + 1
        if not (alike >= SURE).any():
            if self.size == CROWDED:
                self.thin(key)
            for column, value in zip(self.columns, (key, marks, count, doc_id, group), strict=True):
                column[self.size] = value
            self.size += 1
        return links


def neighbours(percent: int):
    """Finds candidate links (a, b) between texts that lie in one region of an order."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, region = None, Region()
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["key"]), ">u2").reshape(-1, SORTED).astype(np.uint16)
            marks = np.frombuffer(b"".join(batch["marks"]), np.uint8).reshape(-1, PLACES)
            ids, counts, trees = (batch[c].to_numpy() for c in ("doc_id", "n_shingles", "tree"))
            heads = np.column_stack([trees, keys[:, :PREFIX]]).astype(np.int64)
            before = np.vstack([heads[:1] - 1 if last is None else last, heads[:-1]])
            joined, last = (heads == before).all(axis=1), heads[-1:]
            followed = np.append(joined[1:], True)
            links: list[tuple[int, int]] = []
            for i in np.flatnonzero(joined | followed):
                if not joined[i]:
                    region = Region()
                links += region.add(keys[i], marks[i], int(counts[i]), int(ids[i]), percent)
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return scan


def region_pairs(points: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of each pair of blocks to compare: cell, tree, doc_id and component.

    A group with more than a block of texts in a region has blocks of its own, which
    are not compared with each other. The other texts of the region share blocks.
    """
    heads = F.array(*[F.concat(*[F.substring("signature", 2 * int(place) + 1, 2) for place in order[:PREFIX]])
                      for order in orders()])
    placed = points.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("component"), F.posexplode(heads).alias("tree", "head"))
    sizes = placed.groupBy("tree", "head", "component").agg(F.count("*").alias("texts"))
    regions = sizes.groupBy("tree", "head").agg(
        F.count("*").alias("groups"), F.sum(F.when(F.col("texts") <= BLOCK, F.col("texts")).otherwise(0)).alias("others"),
        F.collect_list(F.when(F.col("texts") > BLOCK, F.struct("component", "texts"))).alias("large")).where("groups > 1")
    blocks = F.expr(f"""concat(
        transform(sequence(0L, others div {BLOCK}), i -> struct(cast(null as bigint) as owner, i as part)),
        flatten(transform(large, x -> transform(sequence(0L, x.texts div {BLOCK}), i -> struct(x.component as owner, i as part)))))""")
    own = F.expr("filter(blocks, x -> x.owner = component)")
    own = F.when(F.size(own) > 0, own).otherwise(F.expr("filter(blocks, x -> x.owner is null)"))
    met = F.expr("filter(blocks, x -> x.owner is null or own.owner is null or x.owner != own.owner)")
    return (placed.join(regions.select("tree", "head", blocks.alias("blocks")), ["tree", "head"])
            .withColumn("own", F.get(own, F.pmod(F.xxhash64("doc_id"), F.size(own)).cast("int")))
            .withColumn("other", F.explode(met))
            .select("doc_id", "component", "tree",
                    F.xxhash64("tree", "head", F.least("own", "other"), F.greatest("own", "other")).alias("cell")))


def linked(first: np.ndarray, second: np.ndarray, percent: int) -> bool:
    """Whether two sets overlap by ``percent`` of their union at least."""
    both = len(np.intersect1d(first, second, assume_unique=True))
    return 100 * both >= percent * (len(first) + len(second) - both)


def met_before(one: np.ndarray, others: np.ndarray, tree: int) -> np.ndarray:
    """Which signatures share a region with ``one`` in an order before ``tree``, where they were compared already."""
    heads = orders()[:tree, :PREFIX]
    return (others[:, heads] == one[heads]).all(axis=2).any(axis=1)


def join_groups(cell: pd.DataFrame, width: int, percent: int) -> list[tuple[int, int]]:
    """Links (a, b) that join different groups among the texts of a cell."""
    places = np.frombuffer(b"".join(cell["signature"]), "<u2").reshape(-1, PLACES)
    ids, group, counts, texts = (cell[c].to_numpy() for c in ("doc_id", "component", "n_shingles", "text"))
    group, tree, found = group.copy(), int(cell["tree"].iloc[0]), []
    known = lru_cache(maxsize=2 * BLOCK)(lambda i: shingles(texts[i], width)[0])
    for i in range(len(ids) - 1):
        later = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & (
            100 * np.minimum(counts[i + 1:], counts[i]) >= percent * np.maximum(counts[i + 1:], counts[i])))
        alike = (places[later] == places[i]).mean(axis=1)
        likely = alike >= LIKELY
        later, alike = later[likely], alike[likely]
        later = later[np.argsort(-alike, kind="stable")]
        for other in later[~met_before(places[i], places[later], tree)]:
            if group[other] != group[i] and linked(known(i), known(other), percent):
                found.append((int(ids[i]), int(ids[other])))
                group[group == group[other]] = group[i]
    return found


def compare_all(width: int, percent: int):
    """Finds the links between groups in all cells; a cell's rows lie next to each other."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            # The last cell may go on in the next batch.
            whole = int(np.searchsorted(rows["cell"].to_numpy(), rows["cell"].iloc[-1]))
            yield compare(rows.iloc[:whole])
            rest = rows.iloc[whole:]
        if rest is not None:
            yield compare(rest)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        cuts = [0, *(np.flatnonzero(np.diff(rows["cell"].to_numpy())) + 1), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            if end - start > 1:
                found += join_groups(rows.iloc[start:end], width, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return scan


def overlap(width: int, percent: int):
    """Keeps the pairs whose full sets overlap by ``percent`` of their union at least."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Pairs come sorted by one of their texts, which is then looked up again and again.
        known = lru_cache(maxsize=64)(lambda text: shingles(text, width)[0])
        for batch in batches:
            same = []
            for one, other in zip(batch["text_a"], batch["text_b"], strict=True):
                same.append(linked(known(one), known(other), percent))
            yield batch.loc[same, ["a", "b"]]

    return confirm


def distinct_pairs(found: DataFrame) -> DataFrame:
    """Each pair once, the smaller id as ``a``."""
    return staged(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "pairs")


def confirmed(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The links among candidate ``pairs`` (a, b), by their full sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the corpus, so they are never broadcast.
    texts = staged(docs.select("doc_id", F.col("text").cast("string").alias("text"))
                   .join(wanted.hint("merge"), "doc_id"), "wanted")
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").mapInPandas(overlap(width, percent), "a bigint, b bigint")


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """For every row of ``docs``: doc_id, n_shingles, component_id and kept.

    Two texts are linked when their sets of ``width``-word shingles overlap by
    ``percent`` of their union at least; component_id is the smallest doc_id
    reachable over links. Texts without words are linked with nothing. Rows that
    repeat a doc_id get one verdict each by their text, rows without one are kept
    and linked with nothing. An empty table gives an empty result; other columns
    are not used.
    """
    marks = staged(fingerprints(docs, width), "fingerprints")
    named = marks.where("words is not null and doc_id is not null")
    points = staged(named.groupBy("words").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
                    .select("words", "first.*"), "points")
    tree = forest(points).repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    pairs = distinct_pairs(tree.mapInPandas(neighbours(percent), "a bigint, b bigint"))
    first = staged(components(confirmed(docs, pairs, width, percent)), "components")

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    cells = (region_pairs(points, first).join(points.select("doc_id", "n_shingles", "signature"), "doc_id")
             .hint("merge").join(texts, "doc_id").repartition("cell").sortWithinPartitions("cell"))
    links = cells.select("cell", "tree", "doc_id", "component", "n_shingles", "signature", "text").mapInPandas(
        compare_all(width, percent), "a bigint, b bigint")
    groups = staged(components(first.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links)),
                    "components")
    classes = points.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "words", F.coalesce("component", "doc_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    return (marks.drop("signature").join(classes, "words", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", kept))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Of equal texts one row stays, also where rows share their doc_id or have none.
    Other rows that share a doc_id go only if none of them is to stay.
    """
    docs = one_row_each(docs)
    dropped = near_groups(docs, width, percent).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
