"""Declared schemas of the four ledger tables, the change feed and the
pay-gap filings, and a reader that applies them.

Reading with a declared schema keeps types stable across files and lets the
Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EMPLOYEES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("salary", T.LongType()),
    T.StructField("dob", T.IntegerType()),
    T.StructField("industries", T.StringType()),
])

FUND_PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("amount_on", T.StringType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("unit_value_pounds", T.DoubleType()),
])

FUNDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("fund_name", T.StringType()),
])

INVESTMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("fund_price_on", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("fund_units", T.DoubleType()),
    T.StructField("amount_pennies", T.LongType()),
    T.StructField("employee_id", T.LongType()),
])

TRADE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("investment_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("fund_price_on", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("fund_units", T.DoubleType()),
    T.StructField("amount_pennies", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
])

PAY_GAP_RETURNS = T.StructType([
    T.StructField("employer_name", T.StringType()),
    T.StructField("employer_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("post_code", T.StringType()),
    T.StructField("company_number", T.StringType()),
    T.StructField("sic_codes", T.StringType()),
    T.StructField("diff_mean_hourly_percent", T.DoubleType()),
    T.StructField("diff_median_hourly_percent", T.DoubleType()),
    T.StructField("diff_mean_bonus_percent", T.DoubleType()),
    T.StructField("diff_median_bonus_percent", T.DoubleType()),
    T.StructField("male_bonus_percent", T.DoubleType()),
    T.StructField("female_bonus_percent", T.DoubleType()),
    T.StructField("male_lower_quartile", T.DoubleType()),
    T.StructField("female_lower_quartile", T.DoubleType()),
    T.StructField("male_lower_middle_quartile", T.DoubleType()),
    T.StructField("female_lower_middle_quartile", T.DoubleType()),
    T.StructField("male_upper_middle_quartile", T.DoubleType()),
    T.StructField("female_upper_middle_quartile", T.DoubleType()),
    T.StructField("male_top_quartile", T.DoubleType()),
    T.StructField("female_top_quartile", T.DoubleType()),
    T.StructField("company_link_to_gpg_info", T.StringType()),
    T.StructField("responsible_person", T.StringType()),
    T.StructField("employer_size", T.StringType()),
    T.StructField("current_name", T.StringType()),
    T.StructField("submitted_after_the_deadline", T.BooleanType()),
    T.StructField("due_date", T.TimestampType()),
    T.StructField("date_submitted", T.TimestampType()),
])

SCHEMAS = {
    "employees": EMPLOYEES,
    "fund_prices": FUND_PRICES,
    "funds": FUNDS,
    "investments": INVESTMENTS,
    "trade_updates": TRADE_UPDATES,
    "pay_gap_returns": PAY_GAP_RETURNS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table: ``<data_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_actual(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema stored in its files (for column checks)."""
    return spark.read.parquet(table_path(data_dir, name))
