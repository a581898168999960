"""Keep the ledger, daily fund flows and trade-state counts current while
the trade change feed streams in.

Nothing is rewritten in place. Each micro-batch (``foreachBatch``) folds its
updates per trade id and appends them to a folder of its own, then writes what
it changes in the flow and state-count totals (new contribution minus old). The
ledger is merged on read: the newest snapshot with the changes since. Every so
many batches the merged ledger is written as a new snapshot.

Changes are numbered in the order in which they come, whether a batch of the
stream brings them or a merge by hand, and a folder's name also says which. A
folder counts only once its write is complete, and a repeated batch finds its
number and writes the missing folders from the same earlier state. So a stop at
any point followed by a restart from the checkpoint applies every update exactly
once. Totals are the sum of all deltas; keys whose trade count sums to zero
disappear. One writer works on a ledger at a time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import parse_iso
from fundlens.functions.trades import BUY_TYPES, SELL_TYPES
from fundlens.plans.feed import fold_states, fold_updates, ledger_view, merge_states, snapshot_state
from fundlens.sources import fs
from fundlens.sources.tables import TRADE_UPDATES

START = "000000000-start"  # stands for the change before the first


class FeedLedger:
    """A ledger table kept current from the change feed, plus its delta tables.

    ``root`` holds ``snapshots/`` (the whole ledger up to a change), ``changes/``,
    ``flows/`` and ``states/`` (one folder per change) and ``checkpoint/`` for the
    streaming query. Snapshots but the newest, and the changes that it includes,
    are no longer read and may be archived.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 50):
        self.spark, self.root, self.compact_every = spark, root.rstrip("/"), compact_every
        self.checkpoint_path = f"{self.root}/checkpoint"

    def _changes(self, table: str) -> list[str]:
        """Changes whose folder in ``table`` is complete, in order."""
        names = fs.list_dirs(self.spark, f"{self.root}/{table}")
        return sorted(n for n in names if fs.committed(self.spark, f"{self.root}/{table}/{n}"))

    def _name(self, source: str) -> str:
        """The change that ``source`` made, or a new one after all that were ever begun."""
        for name in self._changes("changes"):
            if name.partition("-")[2] == source:
                return name
        begun = fs.list_dirs(self.spark, f"{self.root}/changes")
        return f"{max((int(n.partition('-')[0]) for n in begun), default=0) + 1:09d}-{source}"

    def _write(self, df: DataFrame, table: str, change: str) -> None:
        if change not in self._changes(table):
            df.write.mode("overwrite").parquet(f"{self.root}/{table}/{change}")

    def _read(self, table: str, changes: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{table}/{c}" for c in changes])

    # Writing --------------------------------------------------------------------

    def initialise(self, investments: DataFrame, totals: bool = True) -> None:
        """Write the starting ledger and, unless only the ledger is wanted, its totals, once."""
        self._write(snapshot_state(investments), "snapshots", START)
        if totals:
            self._write_totals(None, self._read("snapshots", [START]), START)

    def merge(self, updates: DataFrame) -> None:
        """Add updates by hand, also between batches of the stream. Updates that the ledger already has change nothing."""
        self._apply(updates, f"merge-{uuid.uuid4().hex[:12]}")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add one batch of the feed's stream; repeating it changes nothing."""
        self._apply(batch, f"stream-{batch_id}")

    def _apply(self, updates: DataFrame, source: str) -> None:
        change = self._name(source)
        self._write(fold_updates(updates), "changes", change)
        if START in self._changes("flows"):
            changes = self._read("changes", [change])
            before = self.state(change, changes.select("id")).persist()
            try:
                before.count()  # two steps read these trades at the same time; if not stored by then, each scans the ledger
                self._write_totals(before, merge_states(before, changes), change)
            finally:
                before.unpersist()
        newest = self._changes("snapshots")[-1]
        if len([c for c in self._changes("changes") if c > newest]) >= self.compact_every:
            self._write(self.state(), "snapshots", self._changes("changes")[-1])

    def _write_totals(self, before: DataFrame | None, after: DataFrame, change: str) -> None:
        """Both totals come from one pass over the trades, summed up to a row per fund and day and per other state."""
        trades = contributions(after, 1)
        if before is not None:
            trades = trades.unionByName(contributions(before, -1))
        sums = trades.groupBy("state", "fund_id", "trade_date").agg(
            F.sum("net_units").alias("net_units"), F.sum("trades").alias("trades")).persist()
        try:
            self._write(flow_contributions(sums), "flows", change)
            self._write(state_contributions(sums), "states", change)
        finally:
            sums.unpersist()

    # Reading --------------------------------------------------------------------

    def state(self, before: str | None = None, ids: DataFrame | None = None) -> DataFrame:
        """The ledger with field versions, on request as it was before a change and of some trades only."""
        def earlier(table: str) -> list[str]:
            return [c for c in self._changes(table) if before is None or c < before]

        def wanted(rows: DataFrame) -> DataFrame:
            # Before they are merged, so that a small batch doesn't move the whole ledger.
            return rows if ids is None else rows.join(ids, "id", "left_semi")

        newest = earlier("snapshots")[-1]
        ledger, since = wanted(self._read("snapshots", [newest])), [c for c in earlier("changes") if c > newest]
        return merge_states(ledger, fold_states(wanted(self._read("changes", since)))) if since else ledger

    def ledger(self) -> DataFrame:
        return ledger_view(self.state())

    def fund_flows(self) -> DataFrame:
        d = self._read("flows", self._changes("flows"))
        out = d.groupBy("fund_id", "trade_date").agg(F.sum("net_units").alias("net_units"),
                                                     F.sum("trades").alias("trades"))
        return out.filter(F.col("trades") != 0).select(
            "fund_id", "trade_date", F.col("net_units").cast("double").alias("net_units"), "trades")

    def state_counts(self) -> DataFrame:
        d = self._read("states", self._changes("states"))
        out = d.groupBy("state").agg(F.sum("trades").alias("trades"))
        return out.filter(F.col("trades") != 0)

    # Streaming ------------------------------------------------------------------

    def run(self, updates: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the streaming query over a streaming DataFrame of updates.
        With ``available_now`` it consumes what is there and stops."""
        w = (updates.writeStream.foreachBatch(self.apply_batch)
             .option("checkpointLocation", self.checkpoint_path))
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 minute")
        return w.start()


def contributions(state: DataFrame, sign: int) -> DataFrame:
    """Each trade's state and count, with its fund, date and signed units if it counts in the flows; the others have no date."""
    day = parse_iso("fund_price_on")
    flows = (F.col("state") == "completed") & day.isNotNull() & F.col("type").isin(*BUY_TYPES, *SELL_TYPES)
    units = F.coalesce(F.col("fund_units"), F.lit(0.0)).cast("decimal(28,10)")
    signed = F.when(F.col("type").isin(*BUY_TYPES), units).otherwise(-units)
    return state.select("state", F.when(flows, F.col("fund_id")).alias("fund_id"), F.when(flows, day).alias("trade_date"),
                        F.when(flows, (signed * sign).cast("decimal(28,10)")).alias("net_units"),
                        F.lit(sign).cast("bigint").alias("trades"))


def flow_contributions(sums: DataFrame) -> DataFrame:
    """Signed units and trade counts per (fund, trade date); all of these trades are in one state."""
    return sums.where(F.col("trade_date").isNotNull()).select("fund_id", "trade_date", "net_units", "trades")


def state_contributions(sums: DataFrame) -> DataFrame:
    return sums.groupBy("state").agg(F.sum("trades").alias("trades"))


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The change feed at ``path`` (a folder of Parquet files, or one file) as
    a stream. New files dropped into the folder arrive as new batches."""
    reader = spark.readStream.schema(TRADE_UPDATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    parent, name = os.path.split(path.rstrip("/"))
    # A single file: match it by a one-file glob under its folder.
    return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")


def run_feed(spark: SparkSession, investments: DataFrame, feed_path: str, root: str,
             max_files_per_trigger: int | None = None) -> FeedLedger:
    """Initialise the ledger at ``root`` and consume the feed until it is drained."""
    ledger = FeedLedger(spark, root)
    ledger.initialise(investments)
    q = ledger.run(feed_stream(spark, feed_path, max_files_per_trigger))
    q.awaitTermination()
    return ledger
