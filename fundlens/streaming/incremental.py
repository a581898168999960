"""The daily fund AUM report, run one day at a time.

Each run computes one day's rows from all trades and prices dated on or
before it and writes them as that day's partition of the stored report.
Dynamic partition overwrite replaces a re-run day instead of appending a
second copy, and a day's rows are committed together, so a stopped run
leaves the day either whole or absent; the next run resumes at the first
missing day.

The ledger is summed once per fund and trade date; runs that follow one another
share these sums, as they do not grow with the number of trades. A trade booked
late or a fund new to the ledger counts from the next summing on. Days stored
before it keep what they said until they are run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import as_date
from fundlens.plans.holdings import daily_aum_of_flows, fund_flows
from fundlens.sources import fs


def run_days(flows: DataFrame, prices: DataFrame, funds: DataFrame, first_day, last_day, store: str,
             report_end) -> None:
    """Compute and store the days ``first_day`` to ``last_day`` (inclusive)
    of the report ending before ``report_end``, each as its own replaced
    partition. ``flows`` are the ledger's ``fund_flows``."""
    first_day, last_day = as_date(first_day), as_date(last_day)
    rows = daily_aum_of_flows(flows, prices, funds, first_day, last_day + dt.timedelta(days=1), report_end)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("holding_date").parquet(store))


def run_day(investments: DataFrame, prices: DataFrame, funds: DataFrame, day, store: str, report_end) -> None:
    run_days(fund_flows(investments), prices, funds, day, day, store, report_end)


def stored_days(spark: SparkSession, store: str) -> set[dt.date]:
    """Days with a committed partition in the store."""
    out = set()
    for name in fs.list_dirs(spark, store):
        if name.startswith("holding_date="):
            out.add(dt.date.fromisoformat(name.split("=", 1)[1]))
    return out


def first_missing_day(spark: SparkSession, store: str, start, end) -> dt.date | None:
    start, end = as_date(start), as_date(end)
    have = stored_days(spark, store) if fs.committed(spark, store) or fs.exists(spark, store) else set()
    day = start
    while day < end:
        if day not in have:
            return day
        day += dt.timedelta(days=1)
    return None


def resume(spark: SparkSession, investments: DataFrame, prices: DataFrame, funds: DataFrame, start, end,
           store: str, days_per_run: int = 1, max_runs: int | None = None) -> int:
    """Run from the first missing day to the end of ``[start, end)``,
    ``days_per_run`` days per run. Returns the number of runs made."""
    flows, prices = fund_flows(investments).persist(), prices.persist()
    try:
        return resume_with(spark, flows, prices, funds, start, end, store, days_per_run, max_runs)
    finally:
        flows.unpersist()
        prices.unpersist()


def resume_with(spark: SparkSession, flows: DataFrame, prices: DataFrame, funds: DataFrame, start, end,
                store: str, days_per_run: int = 1, max_runs: int | None = None) -> int:
    """``resume`` from the ledger's ``fund_flows``."""
    end = as_date(end)
    runs = 0
    while max_runs is None or runs < max_runs:
        day = first_missing_day(spark, store, start, end)
        if day is None:
            break
        last = min(day + dt.timedelta(days=days_per_run - 1), end - dt.timedelta(days=1))
        run_days(flows, prices, funds, day, last, store, end)
        runs += 1
    return runs


def read_store(spark: SparkSession, store: str) -> DataFrame:
    d = spark.read.parquet(store)
    return d.select("fund_id", F.col("holding_date").cast("date").alias("holding_date"), "fund_name",
                    "units_held", "unit_price", "aum")
