"""The trade ledger: settled trades, the netting that the daily reports start
from, signed daily flows and ledger-level analytics.

Every job first removes exact repeated rows. That is a shuffle on the row's
columns; the later grouping by (fund, employee, ...) is a second shuffle that
combines map-side, so a hot employee or fund reaches the reducers already
summed and no single task holds its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import is_weekend
from fundlens.functions.text import gender_or_unknown
from fundlens.functions.trades import (BUY_TYPES, SELL_TYPES, exact_sum, settled, settled_dated,
                                       signed_units)
from fundlens.operators.asof import asof_lookup
from fundlens.operators.sampling import hash_unit

TRADE_COLUMNS = ["id", "state", "fund_id", "fund_price_on", "type", "fund_units", "amount_pennies", "employee_id"]


def unique_trades(investments: DataFrame) -> DataFrame:
    """The ledger with exact repeated rows counted once."""
    return investments.select(*TRADE_COLUMNS).distinct()


def fund_names(funds: DataFrame) -> DataFrame:
    return funds.select(F.col("id").alias("fund_id"), "fund_name").dropDuplicates(["fund_id"])


def trade_type_totals(investments: DataFrame, funds: DataFrame) -> DataFrame:
    """Units per (fund, employee, type) over all dates, the trade count, and
    the date of the group's lowest-id row with a valid date (file order, not
    the earliest date)."""
    t = settled(unique_trades(investments))
    totals = (t.groupBy("fund_id", "employee_id", "type")
              .agg(F.coalesce(exact_sum("fund_units"), F.lit(0.0)).alias("total_units"),
                   F.min_by("trade_date", F.when(F.col("trade_date").isNotNull(), F.col("id"))).alias("first_date"),
                   F.count("*").alias("trades")))
    return (totals.join(fund_names(funds), "fund_id", "left")
            .select("fund_id", "employee_id", "type", "total_units", "first_date", "trades", "fund_name"))


def net_trades(investments: DataFrame, funds: DataFrame) -> DataFrame:
    """The daily reports' netting step.

    Type totals collapse onto their first dated trade; within a (fund,
    employee, date) the types are ordered by name and the result is the last
    type's total minus the one before it, or its own total when alone. So a
    same-day buy and sell give sell minus buy, a lone sale stays positive,
    and earlier types on a date with three or more are ignored.
    """
    totals = trade_type_totals(investments, funds).filter(F.col("first_date").isNotNull())
    by_type = Window.partitionBy("fund_id", "employee_id", "first_date").orderBy("type")
    net = totals.withColumns({"net_units": F.col("total_units") - F.lag("total_units", 1, 0.0).over(by_type),
                              "is_last": F.lead("total_units").over(by_type).isNull()})
    return net.where("is_last").select("fund_id", "employee_id", F.col("first_date").alias("trade_date"), "fund_name", "net_units")


def settled_flows(investments: DataFrame) -> DataFrame:
    """Settled, dated, de-duplicated trades with their signed units; a
    settled trade of an unknown type fails the job."""
    t = settled_dated(unique_trades(investments))
    return t.withColumn("signed_units", signed_units())


def signed_flows(investments: DataFrame) -> DataFrame:
    """Daily net units per (fund, employee, trade date): buys and switch-buys
    add, sells and switch-sells subtract."""
    return (settled_flows(investments)
            .groupBy("fund_id", "employee_id", "trade_date")
            .agg(exact_sum("signed_units").alias("net_units")))


def monthly_fund_flows(investments: DataFrame) -> DataFrame:
    """Units and money in and out of each fund per calendar month."""
    t = settled_dated(unique_trades(investments))
    units = F.coalesce(F.col("fund_units"), F.lit(0.0))
    pennies = F.coalesce(F.col("amount_pennies"), F.lit(0))
    is_in, is_out = F.col("type").isin(*BUY_TYPES), F.col("type").isin(*SELL_TYPES)
    out = (t.groupBy("fund_id", F.trunc("trade_date", "month").alias("flow_month"))
           .agg(exact_sum(F.when(is_in, units).otherwise(0.0)).alias("units_in"),
                exact_sum(F.when(is_out, units).otherwise(0.0)).alias("units_out"),
                F.sum(F.when(F.col("type") == "BuyInvestment", pennies).otherwise(0)).alias("pennies_in"),
                F.sum(F.when(F.col("type") == "SellInvestment", pennies).otherwise(0)).alias("pennies_out"),
                F.count("*").alias("trades"),
                F.countDistinct("employee_id").alias("investors")))
    return out.select("fund_id", "flow_month", "units_in", "units_out",
                      (F.col("units_in") - F.col("units_out")).alias("net_units"),
                      "pennies_in", "pennies_out", "trades", "investors")


def fund_flows_by_holder_profile(investments: DataFrame, employees: DataFrame) -> DataFrame:
    """Units into and out of each fund per calendar month, split by the
    holders' gender ('Unknown' for missing or other) and industry ('Unknown'
    when missing or the employee is not on file).

    Trades are summed per (fund, month, employee) before the employee join,
    so a very active employee reaches the join as one row per fund and
    month, and each such row is one investor of its group.
    """
    t = settled_dated(unique_trades(investments))
    units = F.coalesce(F.col("fund_units"), F.lit(0.0))
    per_holder = (t.groupBy("fund_id", F.trunc("trade_date", "month").alias("flow_month"), "employee_id")
                  .agg(F.sum(F.when(F.col("type").isin(*BUY_TYPES), units).otherwise(0.0)
                             .cast("decimal(28,10)")).alias("units_in"),
                       F.sum(F.when(F.col("type").isin(*SELL_TYPES), units).otherwise(0.0)
                             .cast("decimal(28,10)")).alias("units_out"),
                       F.count("*").alias("trades")))
    e = (employees.select(F.col("id").alias("employee_id"), "gender", "industries")
         .dropDuplicates(["employee_id"]))
    j = per_holder.join(e, "employee_id", "left")
    out = (j.groupBy("fund_id", "flow_month", gender_or_unknown("gender").alias("gender"),
                     F.coalesce(F.col("industries"), F.lit("Unknown")).alias("industry"))
           .agg(F.sum("units_in").alias("units_in"), F.sum("units_out").alias("units_out"),
                F.sum("trades").alias("trades"), F.count("*").alias("investors")))
    return out.select("fund_id", "flow_month", "gender", "industry",
                      F.col("units_in").cast("double").alias("units_in"),
                      F.col("units_out").cast("double").alias("units_out"),
                      (F.col("units_in") - F.col("units_out")).cast("double").alias("net_units"),
                      "trades", "investors")


def trade_rejection_rate(investments: DataFrame) -> DataFrame:
    """Per fund, trades in each state and the rejected share of decided trades."""
    t = investments.select("id", "state", "fund_id").distinct()
    counts = {s: F.count_if(F.col("state") == s).alias(s) for s in ("completed", "rejected", "in_progress", "created")}
    out = t.groupBy("fund_id").agg(*counts.values())
    return out.withColumn("rejection_rate",
                          F.try_divide(F.col("rejected").cast("double"), F.col("completed") + F.col("rejected")))


def join_trades_employees(investments: DataFrame, employees: DataFrame) -> DataFrame:
    """Each trade with its employee's gender, industries and salary as stored,
    nulls when the employee is unknown. Repeats on either side never multiply
    a trade: they are removed before the join, while trades are two numbers wide.

    Staff are held by id in each task and trades stream past them, so an account
    with very many trades is never sorted, nor held, in one task."""
    e = employees.select(F.col("id").alias("employee_id"), "gender", "industries", "salary").dropDuplicates(["employee_id"])
    trades = investments.select("id", "employee_id").distinct()
    return trades.join(e.hint("shuffle_hash"), "employee_id", "left").select("id", "employee_id", "gender", "industries", "salary")


def orphan_trades(investments: DataFrame, funds: DataFrame, employees: DataFrame) -> DataFrame:
    """Trades naming a fund or an employee that the dimension tables lack.

    Repeated rows are removed from the few orphans, not before the joins, so
    that Spark can split an account or fund with very many trades."""
    t = investments.select("id", "fund_id", "employee_id", "state")
    f = funds.select(F.col("id").alias("fund_id"), F.lit(True).alias("__f"))
    e = employees.select(F.col("id").alias("employee_id"), F.lit(True).alias("__e"))
    j = t.join(f, "fund_id", "left").join(e, "employee_id", "left")
    no_f, no_e = F.col("__f").isNull(), F.col("__e").isNull()
    missing = F.when(no_f & no_e, "both").when(no_f, "fund").when(no_e, "employee")
    return (j.withColumn("missing", missing).filter(F.col("missing").isNotNull())
            .select("id", "fund_id", "employee_id", "state", "missing").distinct())


def weekend_dated_trades(investments: DataFrame) -> DataFrame:
    """Settled trades dated on a Saturday or Sunday."""
    t = settled_dated(unique_trades(investments)).filter(is_weekend("trade_date"))
    return t.select("id", "fund_id", "employee_id", "trade_date",
                    F.date_format("trade_date", "EEEE").alias("day_name"))


def unpriced_trades(investments: DataFrame, prices: DataFrame) -> DataFrame:
    """Settled trades whose fund has no clean price dated exactly on the
    trade date, with the fund's last price date before it.

    The as-of lookup runs on distinct (fund, date) pairs, which are bounded
    by funds times days however many trades share them.
    """
    t = settled_dated(unique_trades(investments)).select("id", "fund_id", "trade_date")
    exact = prices.select("fund_id", F.col("price_date").alias("trade_date"))
    missing = t.join(exact, ["fund_id", "trade_date"], "left_anti")
    pairs = missing.select("fund_id", "trade_date").distinct()
    last = asof_lookup(pairs, prices, ["fund_id"], "trade_date", "price_date", [], stamp_as="last_priced_on")
    return (missing.join(last, ["fund_id", "trade_date"], "left")
            .select("id", "fund_id", "trade_date", "last_priced_on",
                    is_weekend("trade_date").alias("weekend")))


def amount_units_mismatch(investments: DataFrame, prices: DataFrame, max_deviation: float = 0.25) -> DataFrame:
    """Buys and sells whose cash amount strays from units times the day's price."""
    t = (settled_dated(unique_trades(investments))
         .filter(F.col("type").isin("BuyInvestment", "SellInvestment")
                 & (F.col("fund_units") > 0) & F.col("amount_pennies").isNotNull()))
    p = prices.select("fund_id", F.col("price_date").alias("trade_date"), "unit_price")
    j = t.join(p, ["fund_id", "trade_date"])
    implied = F.col("fund_units") * F.col("unit_price") * 100
    out = j.select("id", "amount_pennies", implied.alias("implied_pennies"))
    out = out.withColumn("deviation", F.try_divide("amount_pennies", "implied_pennies") - 1)
    return out.filter(F.abs("deviation") > max_deviation)


def switch_leg_matching(investments: DataFrame, prices: DataFrame) -> DataFrame:
    """Pair switch-sell legs with switch-buy legs to show money moved between funds.

    A switch has no linking key: its legs share the employee and the date, and
    the buy is booked after the sell. A sell is paired with the employee's next
    leg of that date by id, if that is a buy, so a missing leg leaves only its own
    partner alone. Unmatched legs are kept with nulls on the other side; ``pair_no``
    counts an employee's switches of the date. Values use each leg's fund price on
    the date, null when the fund is unpriced that day.
    """
    t = settled_dated(unique_trades(investments)).filter(
        F.col("type").isin("SwitchSellInvestment", "SwitchBuyInvestment"))
    p = prices.select("fund_id", F.col("price_date").alias("trade_date"), "unit_price")
    leg = F.struct("id", "fund_id", "fund_units", (F.col("fund_units") * F.col("unit_price")).alias("value"))
    legs = t.join(p, ["fund_id", "trade_date"], "left").select(
        "employee_id", "trade_date", "id", (F.col("type") == "SwitchSellInvestment").alias("sells"), leg.alias("leg"))
    w = Window.partitionBy("employee_id", "trade_date").orderBy("id")
    bought = F.when(~F.lead("sells").over(w), F.lead("leg").over(w))
    legs = legs.withColumn("opens", F.col("sells") | ~F.coalesce(F.lag("sells").over(w), F.lit(False))) \
        .withColumn("next_buy", bought)
    legs = legs.withColumn("pair_no", F.count_if("opens").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sell = F.when(F.col("sells"), F.col("leg"))
    buy = F.when(F.col("sells"), F.col("next_buy")).otherwise(F.col("leg"))
    return legs.filter("opens").select(
        "employee_id", "trade_date", "pair_no", sell["id"].alias("sell_id"), sell["fund_id"].alias("from_fund_id"),
        sell["fund_units"].alias("units_sold"), sell["value"].alias("value_sold"), buy["id"].alias("buy_id"),
        buy["fund_id"].alias("to_fund_id"), buy["fund_units"].alias("units_bought"), buy["value"].alias("value_bought"))


def fund_switch_matrix(investments: DataFrame, prices: DataFrame) -> DataFrame:
    """Switches between each pair of funds per calendar month: the number of
    paired legs, units and money out of the source fund and into the target,
    and how many pairs lack a price on either side. Built on the leg pairing
    of ``switch_leg_matching``; unpaired legs are left out."""
    pairs = switch_leg_matching(investments, prices).filter(
        F.col("sell_id").isNotNull() & F.col("buy_id").isNotNull())
    unpriced = F.col("value_sold").isNull() | F.col("value_bought").isNull()
    return (pairs.groupBy(F.trunc("trade_date", "month").alias("switch_month"), "from_fund_id", "to_fund_id")
            .agg(F.count("*").alias("switches"),
                 exact_sum("units_sold").alias("units_sold"), exact_sum("units_bought").alias("units_bought"),
                 F.sum("value_sold").alias("value_sold"), F.sum("value_bought").alias("value_bought"),
                 F.count_if(unpriced).alias("unpriced_switches")))


def stratified_trade_sample(investments: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample of settled trades: each is kept with probability
    ``fraction``, decided by a hash of its id and the seed, so every fund is
    sampled at the same rate and reruns give the same rows."""
    t = investments.filter(F.col("state") == "completed").dropDuplicates(["id"])
    return (t.filter(hash_unit("id", seed=seed) < fraction)
            .select("id", "fund_id", "employee_id", "fund_price_on", "type", "fund_units"))


def approx_distinct_investors(investments: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct employees with a settled trade per fund."""
    t = investments.filter(F.col("state") == "completed")
    return t.groupBy("fund_id").agg(F.approx_count_distinct("employee_id", rsd).alias("investors"))


def approx_trade_size_quantiles(investments: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase units per fund."""
    t = (investments.filter((F.col("state") == "completed") & (F.col("type") == "BuyInvestment")
                            & F.col("fund_units").isNotNull())
         .select("id", "fund_id", "fund_units", "employee_id", "fund_price_on", "amount_pennies").distinct())
    q = F.percentile_approx("fund_units", [0.5, 0.9, 0.99], accuracy)
    out = t.groupBy("fund_id").agg(F.count("*").alias("buys"), q.alias("__q"))
    return out.select("fund_id", "buys", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))
