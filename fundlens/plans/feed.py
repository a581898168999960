"""The trade change feed: folding updates into the ledger.

Each ledger field is kept as a last-writer-wins register: its value plus the
(recorded_at, update_id) version of the update that set it, the snapshot
value having no version. Merging two states keeps, per field, the value with
the higher version. That merge is associative, commutative and idempotent,
so the same result comes from one batch merge, from any split of the feed
into micro-batches in any arrival order, and from replays after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELDS = ["state", "fund_id", "fund_price_on", "type", "fund_units", "amount_pennies", "employee_id"]
LEDGER_COLUMNS = ["id"] + FIELDS


def _version():
    return F.struct(F.col("recorded_at").alias("at"), F.col("update_id").alias("seq"))


def snapshot_state(investments: DataFrame) -> DataFrame:
    """The starting ledger as register state: one row per id, no versions."""
    base = investments.select(*LEDGER_COLUMNS).distinct()
    # Rows equal in id are copies, so any one of them stands for the trade.
    base = base.dropDuplicates(["id"])
    none = F.lit(None).cast("struct<at:timestamp,seq:bigint>")
    return base.select("id", *[F.col(f) for f in FIELDS], *[none.alias(f"{f}__v") for f in FIELDS])


def fold_updates(updates: DataFrame) -> DataFrame:
    """Per trade id and field, the value of the latest non-null update by
    (recorded_at, update_id), with that version. Replays share an
    update_id and version, so they fold to the same value."""
    u = updates.withColumn("__ver", _version())
    aggs = []
    for f in FIELDS:
        at = F.when(F.col(f).isNotNull(), F.col("__ver"))
        aggs.append(F.max_by(F.col(f), at).alias(f))
        aggs.append(F.max(at).alias(f"{f}__v"))
    return u.groupBy(F.col("investment_id").alias("id")).agg(*aggs)


def fold_states(changes: DataFrame) -> DataFrame:
    """One row per id from the folded updates of several batches, the newest version of each field."""
    newest = [[F.max_by(f, f"{f}__v").alias(f), F.max(f"{f}__v").alias(f"{f}__v")] for f in FIELDS]
    return changes.groupBy("id").agg(*[column for pair in newest for column in pair])


def merge_states(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Full outer merge of two register states by id, newest version per field."""
    a, b = current.alias("a"), changes.alias("b")
    j = a.join(b, F.col("a.id") == F.col("b.id"), "full")
    cols = [F.coalesce(F.col("a.id"), F.col("b.id")).alias("id")]
    for f in FIELDS:
        av, bv = F.col(f"a.{f}__v"), F.col(f"b.{f}__v")
        b_wins = F.col("a.id").isNull() | (F.col("b.id").isNotNull() & bv.isNotNull() & (av.isNull() | (bv > av)))
        cols.append(F.when(b_wins, F.col(f"b.{f}")).otherwise(F.col(f"a.{f}")).alias(f))
        cols.append(F.when(b_wins, bv).otherwise(av).alias(f"{f}__v"))
    return j.select(*cols)


def ledger_view(state: DataFrame) -> DataFrame:
    """Register state reduced to ledger columns."""
    return state.select(*LEDGER_COLUMNS)


def trade_updates_merge(investments: DataFrame, trade_updates: DataFrame) -> DataFrame:
    """Each trade's current values after applying the whole change feed."""
    return ledger_view(merge_states(snapshot_state(investments), fold_updates(trade_updates)))


def ledger_as_of(investments: DataFrame, trade_updates: DataFrame, as_of) -> DataFrame:
    """Each trade as it stood at ``as_of``: only updates recorded at or before it apply."""
    applied = trade_updates.filter(F.col("recorded_at") <= F.lit(as_of))
    return trade_updates_merge(investments, applied)
