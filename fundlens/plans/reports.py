"""The daily reports and the report run.

Units and AUM reports keep one row per netted position on its day, add one
placeholder row for each day with none, and fill empty cells from the
neighbouring rows in (date, fund id, employee id) order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import as_date, calendar, calendar_with_working_day
from fundlens.operators.fill import fill_gaps

# Column labels of the written reports, in order.
UNITS_LABELS = ["Date", "Fund Name", "Number of Units Held", "Employee id"]
PRICE_LABELS = ["Date", "Price of Unit", "Fund Id"]
AUM_LABELS = ["Date", "Fund Id", "Fund Name", "AUM(value of fund units)"]
SALARY_LABELS = ["Employee Gender", "no of employee", "average employee salary", "salary difference"]
INDUSTRY_LABELS = ["Employee Gender", "Industry worked at", "no of employee"]


def _with_placeholders(active: DataFrame, spark: SparkSession, start, end, cached: list[DataFrame] | None = None) -> DataFrame:
    """Add one all-null row (apart from the date) for each day without rows. With
    ``cached`` these days are persisted, so that they are looked for once."""
    quiet = calendar(spark, start, end).join(active.select("date").distinct(), "date", "left_anti")
    if cached is not None:
        cached.append(quiet.persist())
    return active.unionByName(quiet, allowMissingColumns=True)


def units_per_fund_per_employee(net: DataFrame, spark: SparkSession, start, end,
                                cached: list[DataFrame] | None = None) -> DataFrame:
    """Absolute netted units per fund and employee on their own trade date
    (weekends included), quiet days filled from the neighbouring row.

    Filled columns are either constant within a (date, fund) block (the fund
    name) or null only in single-row placeholder blocks, so the fill needs no
    row-level window. Small tables that it persists are added to ``cached``, if given.
    """
    start, end = as_date(start), as_date(end)
    active = (net.filter((F.col("trade_date") >= F.lit(start)) & (F.col("trade_date") < F.lit(end)))
              .select(F.col("trade_date").alias("date"), "fund_id", "employee_id", "fund_name",
                      F.abs("net_units").alias("number_of_units_held")))
    rows = _with_placeholders(active, spark, start, end, cached)
    filled = fill_gaps(rows, "date", "fund_id", ["employee_id"],
                       ["fund_name", "number_of_units_held", "employee_id"], within_block=False, cached=cached)
    return filled.select("date", "fund_name", "number_of_units_held", "employee_id")


def aum_per_fund_per_day(net: DataFrame, prices: DataFrame, spark: SparkSession, start, end,
                         cached: list[DataFrame] | None = None) -> DataFrame:
    """Signed netted units times the trade-day price, one row per employee
    position, on every calendar day whose working day is the trade date:
    weekends repeat Friday's rows, weekend-dated trades never appear, and
    quiet days are filled from the neighbouring row. Rows are never summed
    per fund. Small tables that it persists are added to ``cached``, if given."""
    valued = (net.join(prices.select("fund_id", F.col("price_date").alias("trade_date"), "unit_price"),
                       ["fund_id", "trade_date"])
              .withColumn("aum", F.col("net_units") * F.col("unit_price")))
    cal = F.broadcast(calendar_with_working_day(spark, start, end))
    active = (valued.join(cal, valued["trade_date"] == cal["working_day"])
              .select("date", "fund_id", "employee_id", "fund_name", "aum"))
    rows = _with_placeholders(active, spark, start, end, cached)
    filled = fill_gaps(rows, "date", "fund_id", ["employee_id"], ["fund_id", "fund_name", "aum"],
                       within_block=False, cached=cached)
    return filled.select("date", "fund_id", "fund_name", "aum")


def label(df: DataFrame, labels: list[str]) -> DataFrame:
    """Rename a report's columns, in order, to its written labels."""
    return df.toDF(*labels)
