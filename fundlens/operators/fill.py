"""Ordered gap filling over a whole report without one global partition.

The daily reports fill each empty cell with the nearest non-null value
above it in (day, group, row) order, and cells with nothing above take the
nearest value below. Done naively that is a window over the whole table in a
single task. Here it is done in levels:

* within a (day, group) block, by a window partitioned by the block;
* across the blocks of a day, from per-block first/last non-null values;
* across days, from per-day first/last non-null values.

Block and day summaries are aggregations (partial, map-side combined), and
the per-day table has one row per day of the report range, so its single
window and its broadcast are bounded by the range, not by the data. Spark sorts
rows to find the first or last text, so the outer rows of each block are picked
by their numbers before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _outer_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The first and last row of all that share ``keys``, texts and empty cells.

    Among them are the first and last non-null value of every column. As texts are
    grouped by and only numbers compared, Spark hashes the rows and need not sort them.
    """
    texts = [f.name for f in df.schema if f.name in cols and f.dataType.typeName() == "string"]
    shared = list(dict.fromkeys([*keys, *order[1:], *texts]))
    numbers = [c for c in dict.fromkeys([order[0], *cols]) if c not in shared]
    # Rows without a place come first; they form groups of their own.
    place = F.coalesce(F.col(order[0]), F.lit(0))
    ends = df.groupBy(*shared, *[F.col(c).isNull().alias(f"__no_{c}") for c in numbers]).agg(
        F.struct(*[F.min_by(c, place).alias(c) for c in numbers]).alias("__first"),
        F.struct(*[F.max_by(c, place).alias(c) for c in numbers]).alias("__last"))
    return ends.select(*shared, F.inline(F.array("__first", "__last")))


def _edges(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str], prefix: str):
    """Per group of ``keys``: first and last non-null value of each column in ``order``."""
    aggs = []
    for c in cols:
        pos = F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order]))
        aggs.append(F.min_by(F.col(c), pos).alias(f"{prefix}first_{c}"))
        aggs.append(F.max_by(F.col(c), pos).alias(f"{prefix}last_{c}"))
    return df.groupBy(*keys).agg(*aggs)


def _carry(df: DataFrame, partition: Sequence[str], order: Sequence[str], cols: Sequence[str], src: str, dst: str):
    """Nearest non-null edge value in earlier (``prev``) and later (``next``) groups."""
    spec = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    after = spec.rowsBetween(1, Window.unboundedFollowing)
    for c in cols:
        df = df.withColumn(f"{dst}prev_{c}", F.last(f"{src}last_{c}", ignorenulls=True).over(before))
        df = df.withColumn(f"{dst}next_{c}", F.first(f"{src}first_{c}", ignorenulls=True).over(after))
    return df


def fill_gaps(df: DataFrame, day: str, group: str, row_order: Sequence[str], cols: Sequence[str],
              within_block: bool = True, cached: list[DataFrame] | None = None) -> DataFrame:
    """Forward- then backward-fill ``cols`` in (day, group, *row_order) order.
    The first column of ``row_order`` is a number.

    ``within_block=False`` skips the in-block window; that is exact when every
    filled column is constant inside a (day, group) block or is null only in
    blocks holding a single row, as in the daily reports.

    The block summary is used twice. With ``cached`` it is worked out once, right
    away, and persisted; the caller releases what is added to that list.
    """
    row_order, cols = list(row_order), list(cols)
    blocks = _edges(_outer_rows(df, [day, group], row_order, cols), [day, group], row_order, cols, "b_")
    if cached is not None:
        cached.append(blocks.persist())
        blocks.count()  # both uses start at the same time, and each would work out what isn't stored yet

    # Day edges: the first and last non-null block value in group order.
    day_aggs = []
    for c in cols:
        day_aggs.append(F.min_by(F.col(f"b_first_{c}"),
                                 F.when(F.col(f"b_first_{c}").isNotNull(), F.col(group))).alias(f"d_first_{c}"))
        day_aggs.append(F.max_by(F.col(f"b_last_{c}"),
                                 F.when(F.col(f"b_last_{c}").isNotNull(), F.col(group))).alias(f"d_last_{c}"))
    days = _carry(blocks.groupBy(day).agg(*day_aggs), [], [day], cols, "d_", "d_")
    blocks = _carry(blocks, [day], [F.col(group).asc_nulls_first()], cols, "b_", "b_")
    carried = [f"{lvl}_{d}_{c}" for lvl in ("b", "d") for d in ("prev", "next") for c in cols]
    blocks = blocks.join(F.broadcast(days.select(day, *[x for x in carried if x.startswith("d_")])), day, "left")
    blocks = blocks.select(F.col(day).alias("__day"), F.col(group).alias("__group"), *carried)

    complete = None
    if not within_block:
        # Without the in-block window a row with no empty cell comes out as it
        # went in, so only rows with a gap meet the block table: the join
        # touches the placeholders, not the whole report.
        gap = F.lit(False)
        for c in cols:
            gap = gap | F.col(c).isNull()
        complete, df = df.filter(~gap), df.filter(gap)
    out = df.join(blocks, df[day].eqNullSafe(blocks["__day"]) & df[group].eqNullSafe(blocks["__group"]), "left")
    out = out.drop("__day", "__group")
    if within_block:
        spec = Window.partitionBy(day, group).orderBy(*row_order)
        before = spec.rowsBetween(Window.unboundedPreceding, -1)
        after = spec.rowsBetween(1, Window.unboundedFollowing)
        for c in cols:
            out = out.withColumn(f"r_prev_{c}", F.last(c, ignorenulls=True).over(before))
            out = out.withColumn(f"r_next_{c}", F.first(c, ignorenulls=True).over(after))
    filled = {}
    for c in cols:
        above = ([F.col(f"r_prev_{c}")] if within_block else []) + [F.col(f"b_prev_{c}"), F.col(f"d_prev_{c}")]
        below = ([F.col(f"r_next_{c}")] if within_block else []) + [F.col(f"b_next_{c}"), F.col(f"d_next_{c}")]
        filled[c] = F.coalesce(F.col(c), *above, *below)
    out = out.withColumns(filled)
    helpers = carried + ([f"r_{d}_{c}" for d in ("prev", "next") for c in cols] if within_block else [])
    out = out.drop(*helpers)
    return out if complete is None else complete.unionByName(out)
