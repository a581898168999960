"""Laws between the reports, and plan checks, on the small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.plans import holdings, ledger, prices
from fundlens.sources.tables import read_table

START, END = dt.date(2021, 1, 4), dt.date(2021, 4, 1)


@pytest.fixture(scope="module")
def inv(spark, small_dir):
    return read_table(spark, small_dir, "investments")


def test_day_to_day_change_equals_that_days_flows(spark, inv):
    h = holdings.daily_fund_holdings(inv, START, END)
    prev = h.select("fund_id", F.date_add("holding_date", 1).alias("holding_date"),
                    F.col("units_held").alias("before"))
    change = h.join(prev, ["fund_id", "holding_date"]).select(
        "fund_id", "holding_date", (F.col("units_held") - F.col("before")).alias("change"))
    flows = (ledger.signed_flows(inv).groupBy("fund_id", F.col("trade_date").alias("holding_date"))
             .agg(F.sum("net_units").alias("flow")))
    j = change.join(flows, ["fund_id", "holding_date"], "left").withColumn("flow", F.coalesce("flow", F.lit(0.0)))
    assert j.filter(F.abs(F.col("change") - F.col("flow")) > 1e-6).count() == 0
    assert j.count() > 0


def test_employee_periods_sum_to_fund_holdings(spark, inv):
    days = [dt.date(2021, 1, 4), dt.date(2021, 2, 13), dt.date(2021, 3, 31)]
    periods = holdings.holding_periods(inv, START, END)
    fund = holdings.daily_fund_holdings(inv, START, END)
    for day in days:
        on = F.lit(day)
        summed = (periods.filter((F.col("valid_from") <= on) & (F.col("valid_to") >= on))
                  .groupBy("fund_id").agg(F.sum("units_held").alias("summed")))
        j = fund.filter(F.col("holding_date") == on).join(summed, "fund_id", "left")
        bad = j.filter(F.abs(F.col("units_held") - F.coalesce("summed", F.lit(0.0))) > 1e-6)
        assert bad.count() == 0, day


def test_latest_price_equals_price_report_on_weekdays(spark, small_dir):
    clean = prices.clean_prices(read_table(spark, small_dir, "fund_prices"))
    funds = read_table(spark, small_dir, "funds")
    report = prices.unit_price_per_fund_per_day(clean, spark, START, END)
    latest = prices.latest_price(clean, funds, spark, START, END)
    # On a weekday the report shows that day's own price, which is the latest.
    r = report.filter(F.weekday("date") < 5).select("date", "fund_id", F.col("price_of_unit").alias("reported"))
    j = r.join(latest.withColumnRenamed("price_date", "date"), ["date", "fund_id"])
    assert j.count() == r.count() > 0
    assert j.filter(F.col("reported") != F.col("unit_price")).count() == 0


PLAN_ONLY = ["net_trades", "units_per_fund_per_employee", "aum_per_fund_per_day", "unit_price_per_fund_per_day",
             "salary_by_gender", "industry_gender_headcount", "signed_flows", "daily_fund_holdings",
             "holding_periods", "latest_price", "daily_fund_aum", "daily_scheme_aum", "employee_portfolio_value", "position_cost_basis",
             "top_holders_per_fund", "fund_holder_concentration", "aum_by_gender", "monthly_employee_statements",
             "monthly_fund_flows", "fund_flows_by_holder_profile", "fund_switch_matrix", "trade_updates_merge",
             "ledger_as_of", "pay_gap_summary", "industry_pay_gap", "employer_pay_gap_return",
             "rolling_price_volatility", "max_drawdown", "stale_prices", "missing_fund_prices",
             "switch_leg_matching", "approx_trade_size_quantiles", "train_test_split"]


@pytest.mark.parametrize("name", PLAN_ONLY)
def test_plan_has_no_python_evaluation(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan, node
