"""Alerts for trades that stay undecided too long, kept while the change feed streams in.

Each batch of updates leaves what it adds to the trades it names: when they opened
and when they were decided. These additions merge in any order and any number of
times, so late and replayed updates need no special care. Whether a trade is stalled
is worked out on reading, against the feed's time at that moment: an alert
appears without another update of its trade, and a late decision withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OPEN_STATES = ("created", "in_progress")
DECIDED_STATES = ("completed", "rejected")
PARTS = "investment_id bigint, opened_at timestamp, decisions array<timestamp>, latest timestamp"


class TradeAlerts:
    """Alerts stored under ``root``; a stopped stream goes on there where it ended."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def add(self, updates: DataFrame, batch: int) -> None:
        """Store what a batch says; the same batch again replaces its earlier result."""
        at = F.col("recorded_at")
        updates.groupBy("investment_id").agg(
            F.min(F.when(F.col("state").isin(*OPEN_STATES), at)).alias("opened_at"),
            F.collect_set(F.when(F.col("state").isin(*DECIDED_STATES), at)).alias("decisions"),
            F.max(at).alias("latest")).write.mode("overwrite").parquet(f"{self.root}/parts/batch={batch}")

    def run(self, updates: DataFrame, available_now: bool = True):
        """Start reading the streamed ``updates``; with ``available_now`` it stops when the feed is drained."""
        writer = updates.writeStream.foreachBatch(self.add).option("checkpointLocation", f"{self.root}/progress")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def stalled(self, hours: int = 120) -> DataFrame:
        """investment_id, opened_at and decided_at (null: still undecided) of trades undecided for over ``hours``."""
        parts = self.spark.read.schema(PARTS).parquet(f"{self.root}/parts")
        feed_time = parts.agg(F.max("latest")).scalar()
        trades = parts.groupBy("investment_id").agg(
            F.min("opened_at").alias("opened_at"), F.flatten(F.collect_list("decisions")).alias("decisions"))
        decided = F.array_min(F.filter("decisions", lambda d: d >= F.col("opened_at")))
        waited_until = F.coalesce("decided_at", feed_time)
        return (trades.withColumn("decided_at", decided)
                .where(waited_until > F.col("opened_at") + F.make_dt_interval(hours=F.lit(hours)))
                .select("investment_id", "opened_at", "decided_at"))
