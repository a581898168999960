"""Mixing sources to target weights.

Each source's documents are dealt by a seeded hash into blocks of about 65,000
words, or into 65,536 larger ones where the source is very large, so the plan of
the mix stays small whatever the corpus. How many blocks the mix draws from a source follows from its target, in
whole passes over the source and a last partial one. A splitting tree then
deals these quotas to the output shards: at every node the blocks of all
sources are split between two halves as a random draw without replacement, so
each shard gets its share and the shares add up exactly. A source's blocks go to
the shards in their permuted order, each copy to one shard, and every shard is
shuffled on its own.

Sums per block and per source are all that is gathered: no source is held in one
task, however large. All choices hang on the seed and on the documents, so a
rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.store import SPACE, any_text, staged

BLOCK_WORDS = 65_536
BLOCKS = 65_536  # of a source at most
MAX_PASSES = 3
SHARDS = 16


def word_count(column: str = "text") -> Column:
    """Words of the whole text, split at white space; null has none."""
    return F.regexp_count(any_text(column), F.lit(SPACE.replace("[", "[^"))).cast("bigint")


def targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = MAX_PASSES) -> DataFrame:
    """Adds each source's target to its row (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    the sum of all sizes by them. No target passes ``most`` times its source's
    size; what is left over is shared by weight among the others. One row per
    source is sorted here, never documents.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    cap = most * F.col("source_size")
    weighed = sizes.withColumn("weight", weight).withColumn("full_at", cap / F.col("weight"))
    # Sources fill up in order of cap to weight. The common rate per weight is what the
    # full ones leave, at the first source that it doesn't fill.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rate = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0)))
            / F.sum("weight").over(onward))
    rated = weighed.withColumn("rate", rate)
    first = F.min(F.when(F.col("rate") <= F.col("full_at"), F.struct("full_at", "source", "rate"))).over(everything)
    target = F.least(cap.cast("double"), F.col("weight") * first["rate"])
    return rated.select("source", "source_size", target.alias("target"))


def split_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """shard, left: the blocks of each source (array in the order of ``quotas``) for every shard.

    ``quotas`` holds one row with an array. A node covers a range of shards;
    its blocks are dealt one by one, each to the left half with the chance that
    the left half's open places have among all open places.
    """
    nodes = quotas.select(F.lit(0).alias("low"), F.lit(shards).alias("high"), F.col("quotas"))
    depth = max(0, (shards - 1).bit_length())
    for level in range(depth):
        nodes = nodes.withColumn("middle", F.expr("(low + high) div 2"))
        total = "aggregate(quotas, 0L, (x, y) -> x + y)"
        deal = f"""
            aggregate(quotas,
                named_struct('places', ({total} * (middle - low)) div greatest(high - low, 1),
                             'waiting', {total}, 'left', cast(array() as array<bigint>)),
                (node, quota) -> aggregate(
                    if(quota > 0, sequence(1L, quota), cast(array() as array<bigint>)),
                    named_struct('places', node.places, 'waiting', node.waiting, 'taken', 0L, 'left', node.left),
                    (s, i) -> if(
                        pmod(xxhash64({seed}L, {level}, low, s.waiting), 1000000007L) / 1000000007D
                            < s.places / s.waiting,
                        named_struct('places', s.places - 1, 'waiting', s.waiting - 1,
                                     'taken', s.taken + 1, 'left', s.left),
                        named_struct('places', s.places, 'waiting', s.waiting - 1,
                                     'taken', s.taken, 'left', s.left)),
                    s -> named_struct('places', s.places, 'waiting', s.waiting,
                                      'left', concat(s.left, array(s.taken)))),
                node -> node.left)"""
        nodes = nodes.withColumn("taken", F.expr(deal))
        halves = F.expr("""array(
            named_struct('low', low, 'high', middle, 'quotas', taken),
            named_struct('low', middle, 'high', high, 'quotas', zip_with(quotas, taken, (x, y) -> x - y)))""")
        nodes = nodes.select(F.inline(halves)).where("low < high")
    return nodes.select(F.col("low").alias("shard"), "quotas")


def plan_mix(docs: DataFrame, weights: Sequence[float], shards: int, seed: int) -> DataFrame:
    """One row per source: its size, target, blocks, and where its draw ends.

    ``passes`` whole passes are drawn, then the blocks before ``last_block``, and
    of that block the documents whose key is in ``last_keys``. ``bounds`` says which of the drawn blocks go to which shard.
    """
    sized = docs.select("source", word_count().alias("size"), document_key(seed).alias("key"))
    sized = staged(sized, "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    planned = targets(sources, weights)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    planned = staged(planned.withColumn("passes", F.floor(share + 1e-12).cast("int"))
                     .withColumn("rest", F.greatest(F.lit(0.0), F.col("target") - F.col("passes") * F.col("source_size")))
                     .withColumn("blocks", F.least(F.lit(BLOCKS), F.ceil(F.greatest(F.col("source_size"), F.lit(1)) / BLOCK_WORDS))), "targets")

    same = F.col("sized.source").eqNullSafe(F.col("plan.source"))
    dealt = sized.alias("sized").join(planned.alias("plan"), same).select(
        "plan.source", "size", "key", "rest", block_of("key", "blocks").alias("block"))
    blocks = dealt.groupBy("source", "block").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    in_order = Window.partitionBy("source").orderBy("block")
    reached = blocks.withColumn("before", F.sum("size").over(in_order) - F.col("size"))
    cut = staged(reached.where("before <= rest and rest < before + size")
                 .select("source", F.col("block").alias("last_block"), F.col("before")), "cuts")
    # Within the block where the draw ends, each document by key is taken if it fits what is still missing.
    edge = dealt.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source"))
                                 & (F.col("d.block") == F.col("c.last_block")))
    texts = edge.groupBy("d.source", "key").agg(F.sum("size").alias("own"), F.first(F.col("rest") - F.col("before")).alias("open"))
    filled = texts.where("own > 0").groupBy("source").agg(
        F.sort_array(F.collect_list(F.struct("key", "own"))).alias("texts"), F.first("open").alias("open"))
    fill = F.expr("""aggregate(texts, struct(open as missing, cast(array() as array<bigint>) as keys), (s, x) -> if(
        x.own <= s.missing, struct(s.missing - x.own as missing, concat(s.keys, array(x.key)) as keys), s))""")
    # Of the documents left, the one whose size is closest to what is missing tops it up.
    extra = F.expr("""array_min(transform(filter(texts, x -> x.own < 2 * fill.missing and not array_contains(fill.keys, x.key)),
        x -> struct(abs(fill.missing - x.own) as off, x.key as key))).key""")
    inside = filled.withColumn("fill", fill).withColumn("extra", extra).select(
        "source", F.expr("if(extra is null, fill.keys, concat(fill.keys, array(extra)))").alias("last_keys"))
    ended = planned.alias("p").join(cut.alias("c"), F.col("p.source").eqNullSafe(F.col("c.source")), "left") \
        .join(inside.alias("i"), F.col("p.source").eqNullSafe(F.col("i.source")), "left") \
        .select("p.source", "source_size", "target", "passes", "blocks",
                F.coalesce("last_block", F.lit(0)).alias("last_block"), "last_keys")
    drawn = F.col("passes") * F.col("blocks") + F.col("last_block") + F.coalesce(F.size("last_keys") > 0, F.lit(False)).cast("int")
    ended = staged(ended.withColumn("drawn", drawn.cast("bigint")), "ends")

    listed = ended.agg(F.sort_array(F.collect_list(F.struct("source", "drawn"))).alias("all"))
    split = split_quotas(listed.select(F.expr("transform(all, x -> x.drawn)").alias("quotas")), shards, seed)
    by_shard = split.agg(F.sort_array(F.collect_list(F.struct("shard", "quotas"))).alias("shards"))
    bounds = listed.crossJoin(by_shard).select(F.expr("""inline(transform(all, (x, i) -> named_struct(
        'source', x.source,
        'quotas', transform(shards, s -> s.quotas[i]))))"""))
    upto = F.expr("transform(quotas, (q, i) -> aggregate(slice(quotas, 1, i + 1), 0L, (x, y) -> x + y))")
    return staged(ended.alias("e").join(bounds.alias("b"), F.col("e.source").eqNullSafe(F.col("b.source")))
                  .select("e.*", upto.alias("bounds")), "mix")


def document_key(seed: int) -> Column:
    """A document's place in the permutation of its source."""
    return F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))


def block_of(key: str, blocks: str) -> Column:
    return F.pmod(F.xxhash64(key), F.col(blocks))


def drawn(docs: DataFrame, weights: Sequence[float], shards: int, seed: int) -> DataFrame:
    """Each row of ``docs`` as the struct ``row``, with its size, its source's plan, copies and shards."""
    rows = docs.select(F.struct("*").alias("row"), F.col("source").alias("own_source"), word_count().alias("size"),
                       document_key(seed).alias("key"))
    planned = rows.join(plan_mix(docs, weights, shards, seed), F.col("own_source").eqNullSafe(F.col("source")))
    planned = planned.withColumn("block", block_of("key", "blocks"))
    once_more = F.coalesce((F.col("block") < F.col("last_block")) | (
        (F.col("block") == F.col("last_block")) & F.array_contains("last_keys", F.col("key"))), F.lit(False))
    shard = F.expr("""transform(if(copies > 0, sequence(0, copies - 1), cast(array() as array<int>)),
        pass -> size(filter(bounds, upto -> upto <= pass * blocks + block)))""")
    return planned.withColumn("copies", F.col("passes") + once_more.cast("int")).withColumn("shards", shard)


def mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """``docs`` with what the mix does to each: its size, source_size, target, copies and shards.

    The new columns begin with ``mix_`` and replace own columns of their names.
    ``mix_copies`` is how often a document is taken, from 0 to 3; ``mix_shards`` has
    one shard for each copy. Documents without a source are a source of their own,
    and sizes count words. Empty texts come along in whole passes and add no words.
    An empty table gives an empty result.
    """
    made = ["size", "source_size", "target", "copies", "shards"]
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in {f"mix_{m}" for m in made}]
    return drawn(docs, weights, shards, seed).select(*own, *[F.col(m).alias(f"mix_{m}") for m in made])


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), shards: int = SHARDS,
                    seed: int = 17) -> DataFrame:
    """The mix itself: each document as often as it is taken, by shard, shuffled within it."""
    copies = drawn(docs, weights, shards, seed).select("row", F.posexplode("shards").alias("pass", "shard"))
    # A shard may be far larger than a task, so tasks take ranges of its random order.
    place = F.xxhash64(F.lit(seed), F.lit("place"), "row.doc_id", "pass")
    return (copies.withColumn("place", place)
            .repartitionByRange("shard", "place").sortWithinPartitions("shard", "place")
            .select("row.*"))
