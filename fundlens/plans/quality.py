"""Data checks before and after a report run. Each check returns a
DataFrame of violations and is empty when the data passes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import calendar, parse_day_first, weekdays

# Expected input columns, in order, per table.
EXPECTED_COLUMNS = {
    "employees": ["id", "gender", "region", "salary", "dob", "industries"],
    "fund_prices": ["id", "amount_on", "fund_id", "unit_value_pounds"],
    "funds": ["id", "fund_name"],
    "investments": ["id", "state", "fund_id", "fund_price_on", "type", "fund_units", "amount_pennies", "employee_id"],
}

VIOLATION_SCHEMA = "table_name string, check_name string, detail string"


def column_violations(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table whose column names differ from the expected ones.
    Reads schemas only; no data is scanned."""
    rows = [(name, "columns", ",".join(df.columns)) for name, df in tables.items()
            if df.columns != EXPECTED_COLUMNS.get(name, df.columns)]
    return spark.createDataFrame(rows, VIOLATION_SCHEMA)


def missing_weekdays(spark: SparkSession, fund_prices: DataFrame, start, end) -> DataFrame:
    """Weekdays of ``[start, end)`` with no price row (any fund) whose date parses."""
    priced = fund_prices.select(parse_day_first("amount_on").alias("date")).distinct()
    gaps = weekdays(spark, start, end).join(priced, "date", "left_anti")
    return gaps.select(F.lit("fund_prices").alias("table_name"), F.lit("missing_weekday").alias("check_name"),
                       F.date_format("date", "yyyy-MM-dd").alias("detail"))


def input_data_checks(spark: SparkSession, tables: dict[str, DataFrame], start, end) -> DataFrame:
    """Both input checks. Prices without a date column are a column violation; their days can't be checked."""
    found, prices = column_violations(spark, tables), tables["fund_prices"]
    return found.unionByName(missing_weekdays(spark, prices, start, end)) if "amount_on" in prices.columns else found


def missing_report_days(spark: SparkSession, report: DataFrame, name: str, start, end,
                        date_col: str = "date") -> DataFrame:
    days = report.select(F.col(date_col).alias("date")).distinct()
    gaps = calendar(spark, start, end).join(days, "date", "left_anti")
    return gaps.select(F.lit(name).alias("report"), F.lit("missing_day").alias("check_name"),
                       F.date_format("date", "yyyy-MM-dd").alias("detail"))


def negative_units(report: DataFrame, name: str, units_col: str = "number_of_units_held",
                   date_col: str = "date") -> DataFrame:
    bad = report.filter(F.col(units_col) < 0)
    return bad.select(F.lit(name).alias("report"), F.lit("negative_units").alias("check_name"),
                      F.date_format(date_col, "yyyy-MM-dd").alias("detail"))


def output_report_checks(spark: SparkSession, units: DataFrame, prices: DataFrame, aum: DataFrame,
                         start, end) -> DataFrame:
    """Every calendar day present in each daily report; no negative units."""
    out = missing_report_days(spark, units, "units_per_fund_per_employee", start, end)
    out = out.unionByName(missing_report_days(spark, prices, "unit_price_per_fund_per_day", start, end))
    out = out.unionByName(missing_report_days(spark, aum, "aum_per_fund_per_day", start, end))
    return out.unionByName(negative_units(units, "units_per_fund_per_employee"))
