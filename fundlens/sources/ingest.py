"""Ingestion: raw tables in, checked and de-duplicated tables out, with
rejected rows kept in quarantine tables together with the reason."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import parse_day_first, parse_iso
from fundlens.functions.trades import STATES, TRADE_TYPES
from fundlens.plans.filings import latest_filings
from fundlens.plans.prices import clean_prices
from fundlens.plans.workforce import clean_employees
from fundlens.sources.csv import read_csv_by_name
from fundlens.sources.tables import INVESTMENTS, PAY_GAP_RETURNS

TRADE_COLS = [f.name for f in INVESTMENTS.fields]


def check_trades(investments: DataFrame, funds: DataFrame, employees: DataFrame) -> DataFrame:
    """One row per distinct trade id with its first failing rule (or null),
    its status and its parsed trade date, plus the trade's columns."""
    # Joined before repeats are removed, so that Spark can split an account with very many trades.
    f = funds.select(F.col("id").alias("fund_id"), F.lit(True).alias("__fund"))
    e = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("__emp"))
    known = investments.select(*TRADE_COLS).join(f, "fund_id", "left").join(e, "employee_id", "left")
    columns = [*[c for c in TRADE_COLS if c != "id"], "__fund", "__emp"]
    per_id = known.select("id", *columns).distinct().groupBy("id").agg(
        F.count("*").alias("__versions"), F.min(F.struct(*columns)).alias("__row"))
    t = per_id.select("id", "__versions", "__row.*").withColumn("trade_date", parse_iso("fund_price_on"))
    reason = (F.when(F.col("__versions") > 1, "duplicate_id")
              .when(~F.coalesce(F.col("state").isin(*STATES), F.lit(False)), "bad_state")
              .when(~F.coalesce(F.col("type").isin(*TRADE_TYPES), F.lit(False)), "bad_type")
              .when(F.col("fund_units").isNull() | (F.col("fund_units") < 0), "bad_units")
              .when(F.col("__fund").isNull(), "unknown_fund")
              .when(F.col("__emp").isNull(), "unknown_employee")
              .when((F.col("state") == "completed") & F.col("trade_date").isNull(), "bad_date"))
    t = t.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantined"))
    return t.select("id", "status", "reason", "trade_date", *[c for c in TRADE_COLS if c != "id"])


def ingest_investments(investments: DataFrame, funds: DataFrame, employees: DataFrame, out_dir: str) -> DataFrame:
    """Write ``clean/`` (passing trades with parsed dates) and ``quarantine/``
    (failing trades with their reason); return the per-id verdicts."""
    checked = check_trades(investments, funds, employees)
    checked.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/checked")
    stored = checked.sparkSession.read.parquet(f"{out_dir}/checked")
    (stored.filter(F.col("status") == "clean").drop("status", "reason")
     .write.mode("overwrite").parquet(f"{out_dir}/clean"))
    (stored.filter(F.col("status") == "quarantined").drop("status")
     .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    return stored.select("id", "status", "reason", "trade_date")


def ingest_fund_prices(fund_prices: DataFrame, out_dir: str) -> DataFrame:
    """Write ``clean/`` (one price per fund and date), ``quarantine/`` (rows
    with unparsable dates or null prices) and ``overridden/`` (usable rows
    that a higher-id correction replaced); return the clean table."""
    raw = fund_prices.select("id", "amount_on", "fund_id", "unit_value_pounds").distinct() \
        .withColumn("price_date", parse_day_first("amount_on"))
    bad = raw.filter(F.col("price_date").isNull() | F.col("unit_value_pounds").isNull()).withColumn(
        "reason", F.when(F.col("price_date").isNull(), "bad_date").otherwise("null_price"))
    bad.drop("price_date").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = clean_prices(fund_prices)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean")
    stored = fund_prices.sparkSession.read.parquet(f"{out_dir}/clean")
    usable = raw.filter(F.col("price_date").isNotNull() & F.col("unit_value_pounds").isNotNull())
    lost = usable.join(stored.select("fund_id", "price_date", "price_id"), ["fund_id", "price_date"]) \
        .filter(F.col("id") != F.col("price_id"))
    lost.write.mode("overwrite").parquet(f"{out_dir}/overridden")
    return stored.select("fund_id", "price_date", "unit_price", "price_id")


def ingest_employees(employees: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean employee table (one row per id, gender normalised)."""
    clean_employees(employees).write.mode("overwrite").parquet(f"{out_dir}/clean")
    return employees.sparkSession.read.parquet(f"{out_dir}/clean")


def ingest_pay_gap_returns(pay_gap_returns: DataFrame, out_dir: str) -> DataFrame:
    """Write each employer's latest filing per due date, all columns kept."""
    latest_filings(pay_gap_returns).write.mode("overwrite").parquet(f"{out_dir}/latest")
    return pay_gap_returns.sparkSession.read.parquet(f"{out_dir}/latest")


# Header names of the published pay-gap files that differ from the table's.
FILING_HEADERS = {"DiffMeanHourlyPercent": "diff_mean_hourly_percent", "EmployerSize": "employer_size",
                  "CompanyLinkToGPGInfo": "company_link_to_gpg_info", "ResponsiblePerson": "responsible_person"}


def load_filing_files(spark: SparkSession, files: Mapping[int, str], table: str) -> DataFrame:
    """Load yearly pay-gap files (year -> path) into the table at ``table`` and return the whole table.

    Columns are found by their header. All files are checked before anything is
    written. A year's rows replace those that an earlier load of the year wrote;
    other years stay. Repeated rows are kept, empty fields are null.
    """
    years = [read_csv_by_name(spark, path, PAY_GAP_RETURNS, FILING_HEADERS).withColumn("file_year", F.lit(year))
             for year, path in sorted(files.items())]
    (reduce(DataFrame.unionByName, years).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_year").parquet(table))
    return spark.read.parquet(table).select("file_year", *PAY_GAP_RETURNS.names)
