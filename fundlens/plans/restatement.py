"""The daily fund report over two versions of the ledger, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.trades import TRADE_TYPES
from fundlens.plans.holdings import daily_fund_aum
from fundlens.sources.versions import new_version, publish


def restate(published: DataFrame, restated: DataFrame, prices: DataFrame, funds: DataFrame, start, end,
            out_dir: str) -> DataFrame:
    """Publish the report of both ledgers in ``out_dir`` (``published`` and
    ``restated``) and return by how much each figure changes.

    One row per day and fund that either report has; a fund without counted trades
    in a ledger holds 0 units there. Trades without a fund or of an unknown type are
    left out of both. ``aum_change`` is null where the fund has no price yet.
    """
    spark = published.sparkSession
    version, reports = new_version(spark, out_dir), {}
    for name, ledger in (("published", published), ("restated", restated)):
        counted = ledger.where(F.col("fund_id").isNotNull() & F.col("type").isin(*TRADE_TYPES))
        report = daily_fund_aum(counted, prices, funds, start, end)
        report.write.parquet(f"{version}/{name}")
        reports[name] = spark.read.schema(report.schema).parquet(f"{version}/{name}").select(
            "fund_id", "holding_date", F.col("units_held").alias(f"units_{name}"), F.col("unit_price").alias(f"price_{name}"))
    publish(spark, version)
    units = {c: F.coalesce(c, F.lit(0.0)) for c in ("units_published", "units_restated")}
    both = reports["published"].join(reports["restated"], ["fund_id", "holding_date"], "full").withColumns(units)
    both = both.withColumn("unit_price", F.coalesce("price_published", "price_restated"))
    change = (F.col("units_restated") - F.col("units_published")) * F.col("unit_price")
    return both.select("fund_id", "holding_date", *units, "unit_price", F.round(change, 2).alias("aum_change"))
