"""Units held: daily fund holdings, holding periods, positions on a
valuation date and the reports built on them.

Holdings are running sums of signed daily flows. Flows are aggregated to one
row per (key, day) before any window, so a window partition holds at most one
row per day of a key's history, however many trades the key has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import as_date
from fundlens.functions.text import gender_or_unknown
from fundlens.functions.trades import BUY_TYPES, SELL_TYPES, exact_sum
from fundlens.operators.asof import asof_lookup
from fundlens.plans.ledger import fund_names, settled_flows
from fundlens.plans.prices import price_on_or_before

# Balances closer to zero than this count as no position.
HELD_EPSILON = 0.000001


def _folded_flows(flows: DataFrame, keys: list[str], start, end, report_end=None) -> DataFrame:
    """Net signed units per (keys, day) for days before ``end``. Flows before
    ``start`` are folded onto ``start`` as the opening balance, and those from
    ``end`` up to ``report_end`` onto ``end``, where they name a key but count for no day."""
    start, end, upto = as_date(start), as_date(end), as_date(report_end or end)
    f = flows.filter(F.col("trade_date") < F.lit(upto))
    day = F.least(F.greatest(F.col("trade_date"), F.lit(start)), F.lit(end))
    return f.groupBy(*keys, day.alias("day")).agg(exact_sum("signed_units").alias("flow"))


def _balances(flows: DataFrame, keys: list[str], start, end) -> DataFrame:
    """Periods of unchanged balance per key in ``[start, end)``, from flows that
    ``_folded_flows`` folded. A key's days before its first flow are a period of 0.

    Each flow opens the period up to the next one, so neither a list of keys nor
    a second read of the ledger is needed.
    """
    start, last = as_date(start), as_date(end) - dt.timedelta(days=1)
    w = Window.partitionBy(*keys).orderBy("day")
    flow = F.coalesce(F.col("flow").cast("decimal(38,10)"), F.lit(0).cast("decimal(38,10)"))
    units = F.sum(flow).over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    own = F.struct(F.col("day").alias("valid_from"),
                   F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(last)).alias("valid_to"),
                   units.alias("units_held"))
    before = F.struct(F.lit(start).alias("valid_from"), F.date_sub("day", 1).alias("valid_to"),
                      F.lit(0.0).alias("units_held"))
    late = F.lag("day").over(w).isNull() & (F.col("day") > F.lit(start))
    periods = flows.select(*keys, F.when(late, F.array(before, own)).otherwise(F.array(own)).alias("periods"))
    return periods.select(*keys, F.inline("periods")).filter("valid_from <= valid_to")


def fund_flows(investments: DataFrame) -> DataFrame:
    """Net signed units per fund and trade date: all that the daily fund reports need of the ledger."""
    return settled_flows(investments).groupBy("fund_id", "trade_date").agg(
        F.sum(F.col("signed_units").cast("decimal(28,10)")).alias("signed_units"))


def daily_fund_holdings(investments: DataFrame, start, end, report_end=None) -> DataFrame:
    """Units held per fund on every day of ``[start, end)``, accumulating all
    earlier flows (including those before ``start``); 0 before the first.

    The funds listed are those with a flow before ``report_end`` (default
    ``end``), so a slice of a longer report lists the same funds as the
    whole report does.
    """
    return _daily_holdings(settled_flows(investments), start, end, report_end)


def _daily_holdings(flows: DataFrame, start, end, report_end=None) -> DataFrame:
    flows = _folded_flows(flows, ["fund_id"], start, end, report_end)
    days = F.sequence("valid_from", "valid_to", F.expr("interval 1 day"))
    return _balances(flows, ["fund_id"], start, end).select(
        "fund_id", F.explode(days).alias("holding_date"), "units_held")


def _every_month(monthly: DataFrame, first, last) -> DataFrame:
    """``monthly`` (fund_id, flow_month and sums) with a row for every month from
    ``first`` to ``last`` of each fund, null where the fund had none."""
    sums = [c for c in monthly.columns if c not in ("fund_id", "flow_month")]
    # A fund has one row per month at most, so its months fit in one map.
    funds = monthly.groupBy("fund_id").agg(
        F.map_from_entries(F.collect_list(F.struct("flow_month", F.struct(*sums)))).alias("of"))
    months = F.sequence(F.lit(first), F.trunc(last, "month"), F.expr("interval 1 month"))
    return (funds.select("fund_id", "of", F.explode(months).alias("flow_month"))
            .select("fund_id", "flow_month", F.try_element_at("of", F.col("flow_month")).alias("m"))
            .select("fund_id", "flow_month", "m.*"))


def fund_turnover(investments: DataFrame, start, end) -> DataFrame:
    """Units bought and sold per fund and month of ``[start, end)`` over the
    average units held in the month, null when next to nothing was held.

    ``start`` and ``end`` are the first days of months. The average counts every
    day of the month: a trade's units weigh as many days as were left when it was
    made, so no row per day is needed. Trades before ``start`` open the balance.
    """
    start, end = as_date(start), as_date(end)
    inside = F.col("trade_date") >= F.lit(start)
    day = F.greatest(F.col("trade_date"), F.lit(start))
    exact, units = F.col("signed_units").cast("decimal(28,10)"), F.coalesce("fund_units", F.lit(0.0))
    monthly = (settled_flows(investments).filter(F.col("trade_date") < F.lit(end))
               .groupBy("fund_id", F.trunc(day, "month").alias("flow_month"))
               .agg(exact_sum(F.when(inside & F.col("type").isin(*BUY_TYPES), units)).alias("bought"),
                    exact_sum(F.when(inside & F.col("type").isin(*SELL_TYPES), units)).alias("sold"),
                    F.sum(exact).alias("net"),
                    F.sum(exact * (F.datediff(F.last_day(day), day) + 1)).alias("unit_days")))
    grid = _every_month(monthly, start, F.date_sub(F.lit(end), 1))
    earlier = Window.partitionBy("fund_id").orderBy("flow_month").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("net").over(earlier).cast("double"), F.lit(0.0))
    within = F.coalesce(F.col("unit_days").cast("double"), F.lit(0.0)) / F.dayofmonth(F.last_day("flow_month"))
    out = grid.select("fund_id", "flow_month", F.coalesce("bought", F.lit(0.0)).alias("units_bought"),
                      F.coalesce("sold", F.lit(0.0)).alias("units_sold"), (opening + within).alias("average_units"))
    return out.withColumn("turnover", F.when(F.col("average_units") > HELD_EPSILON, (
        F.col("units_bought") + F.col("units_sold")) / F.col("average_units")))


def fund_aum_bridge(investments: DataFrame, prices: DataFrame, start, end) -> DataFrame:
    """Each fund's assets at the start and end of every month of ``[start, end)``,
    and what changed them: units bought and sold, at the prices of their days, and
    the market.

    ``start`` and ``end`` are the first days of months. Trades before ``start`` open
    the balance. Until its first price a fund is worth nothing. Trades meet prices as
    one row per fund and day.
    """
    start, end = as_date(start), as_date(end)
    before = (start - dt.timedelta(days=1)).replace(day=1)  # this month holds what came earlier
    inside = F.col("trade_date") >= F.lit(start)
    daily = (settled_flows(investments).where(F.col("trade_date") < F.lit(end))
             .groupBy("fund_id", F.greatest("trade_date", F.lit(before)).alias("day"))
             .agg(exact_sum(F.when(inside & F.col("type").isin(*BUY_TYPES), F.col("fund_units"))).alias("bought"),
                  exact_sum(F.when(inside & F.col("type").isin(*SELL_TYPES), F.col("fund_units"))).alias("sold"),
                  F.sum(F.col("signed_units").cast("decimal(28,10)")).alias("net")))
    price = F.coalesce("unit_price", F.lit(0.0))
    monthly = (asof_lookup(daily, prices, ["fund_id"], "day", "price_date", ["unit_price"])
               .groupBy("fund_id", F.trunc("day", "month").alias("flow_month"))
               .agg(exact_sum(F.col("bought") * price).alias("inflow"), exact_sum(F.col("sold") * price).alias("outflow"),
                    F.sum("net").alias("net")))
    ends = _every_month(monthly, before, F.lit(end - dt.timedelta(days=1))).withColumn("month_end", F.last_day("flow_month"))
    months = Window.partitionBy("fund_id").orderBy("flow_month")
    units = F.coalesce(F.sum("net").over(months.rowsBetween(Window.unboundedPreceding, 0)).cast("double"), F.lit(0.0))
    closing = (asof_lookup(ends, prices, ["fund_id"], "month_end", "price_date", ["unit_price"])
               .withColumn("closing", units * price).withColumn("opening", F.lag("closing").over(months)))
    flows = {c: F.coalesce(c, F.lit(0.0)) for c in ("inflow", "outflow")}
    market = F.col("closing") - F.col("opening") - F.col("inflow") + F.col("outflow")
    figures = {"opening_aum": F.col("opening"), "inflow_value": F.col("inflow"), "outflow_value": F.col("outflow"),
               "market_change": market, "closing_aum": F.col("closing")}
    return (closing.where(F.col("flow_month") >= F.lit(start)).withColumns(flows)
            .select("fund_id", "flow_month", *[F.round(value, 2).alias(name) for name, value in figures.items()]))


def holding_periods(investments: DataFrame, start, end) -> DataFrame:
    """Units held per (fund, employee) as periods of unchanged holding.

    A period starts on the range's first day and on every later day with a
    flow; it ends the day before the next one starts, or on the range's last
    day. Flows before the range form the opening balance.
    """
    keys = ["fund_id", "employee_id"]
    return _balances(_folded_flows(settled_flows(investments), keys, start, end), keys, start, end)


def negative_holdings(investments: DataFrame) -> DataFrame:
    """Positions whose running balance falls below zero after a flow date."""
    flows = (settled_flows(investments).groupBy("fund_id", "employee_id", "trade_date")
             .agg(F.sum(F.col("signed_units").cast("decimal(28,10)")).alias("flow")))
    w = Window.partitionBy("fund_id", "employee_id").orderBy("trade_date")
    bal = flows.withColumn("balance", F.sum("flow").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double"))
    neg = F.col("balance") < -HELD_EPSILON
    out = (bal.groupBy("fund_id", "employee_id")
           .agg(F.min(F.when(neg, F.col("trade_date"))).alias("first_negative_date"),
                F.min("balance").alias("min_balance"),
                F.max_by("balance", "trade_date").alias("final_balance")))
    return out.filter(F.col("first_negative_date").isNotNull())


def balances_on(investments: DataFrame, valuation_date) -> DataFrame:
    """Each (fund, employee) balance from flows dated on or before the date."""
    f = settled_flows(investments).filter(F.col("trade_date") <= F.lit(as_date(valuation_date)))
    return f.groupBy("fund_id", "employee_id").agg(exact_sum("signed_units").alias("balance"))


def held_positions(investments: DataFrame, valuation_date) -> DataFrame:
    return balances_on(investments, valuation_date).filter(F.abs("balance") > HELD_EPSILON)


def employee_portfolio_value(investments: DataFrame, prices: DataFrame, valuation_date) -> DataFrame:
    """Each employee's held positions valued at the latest price on or before the date."""
    pos = held_positions(investments, valuation_date)
    px = price_on_or_before(prices, as_date(valuation_date))
    j = pos.join(px, "fund_id", "left")
    return (j.groupBy("employee_id")
            .agg(F.count("*").alias("funds_held"),
                 F.sum(F.col("balance") * F.col("unit_price")).alias("portfolio_value"),
                 F.count_if(F.col("unit_price").isNull()).alias("unpriced_funds")))


def position_cost_basis(investments: DataFrame, prices: DataFrame, valuation_date) -> DataFrame:
    """Held positions on the date with their average purchase price and
    unrealised gain.

    Units come in by plain buys, at the cash paid (amount in pennies), and by
    switches from other funds, which carry no cash and cost the fund's price of
    that day. Switched-in units without a price that day are left out of the
    average. The gain is units held times the latest price on or before the date
    less the average.
    """
    vd = as_date(valuation_date)
    t = settled_flows(investments).filter(F.col("trade_date") <= F.lit(vd))
    buy = ((F.col("type") == "BuyInvestment") & (F.col("fund_units") > 0) & F.col("amount_pennies").isNotNull())
    switch = (F.col("type") == "SwitchBuyInvestment") & (F.col("fund_units") > 0)
    # Summed per day first: a busy account meets the prices as one row per fund and day.
    daily = (t.groupBy("employee_id", "fund_id", "trade_date")
             .agg(exact_sum("signed_units").alias("flow"), exact_sum(F.when(buy, F.col("fund_units"))).alias("bought"),
                  F.sum(F.when(buy, F.col("amount_pennies"))).alias("cost"),
                  exact_sum(F.when(switch, F.col("fund_units"))).alias("switched")))
    day_price = prices.select("fund_id", F.col("price_date").alias("trade_date"), F.col("unit_price").alias("day_price"))
    pos = (daily.join(day_price, ["fund_id", "trade_date"], "left").groupBy("employee_id", "fund_id")
           .agg(exact_sum("flow").alias("units_held"), exact_sum("bought").alias("units_bought"),
                F.sum("cost").alias("cost_pennies"),
                exact_sum(F.when(F.col("day_price").isNotNull(), F.col("switched"))).alias("units_switched_in"),
                exact_sum(F.col("switched") * F.col("day_price")).alias("value_switched_in"))
           .filter(F.abs("units_held") > HELD_EPSILON))
    px = price_on_or_before(prices, vd).select("fund_id", "unit_price")
    none = F.lit(0.0)
    avg = F.try_divide(F.coalesce(F.col("cost_pennies") / 100, none) + F.coalesce("value_switched_in", none),
                       F.coalesce("units_bought", none) + F.coalesce("units_switched_in", none))
    j = pos.join(px, "fund_id", "left").withColumn("average_buy_price", avg)
    return j.select("employee_id", "fund_id", "units_held", "units_bought", "cost_pennies", "units_switched_in",
                    "value_switched_in", "average_buy_price",
                    "unit_price", (F.col("units_held") * F.col("unit_price")).alias("market_value"),
                    (F.col("units_held") * (F.col("unit_price") - F.col("average_buy_price"))).alias("unrealised_gain"))


def _positive(investments: DataFrame, valuation_date) -> DataFrame:
    return balances_on(investments, valuation_date).filter(F.col("balance") > HELD_EPSILON)


def top_holders_per_fund(investments: DataFrame, valuation_date, k: int = 10) -> DataFrame:
    """The ``k`` largest holders of each fund, ties to the lower employee id.

    ``row_number() <= k`` lets Spark insert a group limit before the shuffle,
    so each map task sends at most ``k`` rows per fund.
    """
    w = Window.partitionBy("fund_id").orderBy(F.col("balance").desc(), F.col("employee_id"))
    top = _positive(investments, valuation_date).withColumn("holder_rank", F.row_number().over(w))
    return top.filter(F.col("holder_rank") <= k).select(
        "fund_id", "holder_rank", "employee_id", F.col("balance").alias("units_held"))


def fund_holder_concentration(investments: DataFrame, valuation_date, k: int = 10) -> DataFrame:
    """Holder count, units held, share of the ``k`` largest and the largest holder per fund."""
    pos = _positive(investments, valuation_date)
    whole = (pos.groupBy("fund_id")
             .agg(F.count("*").alias("holders"), exact_sum("balance").alias("units_held"),
                  F.max_by("employee_id", F.struct(F.col("balance"), -F.col("employee_id"))).alias("largest_holder")))
    top = top_holders_per_fund(investments, valuation_date, k).groupBy("fund_id") \
        .agg(exact_sum("units_held").alias("__top"))
    return (whole.join(top, "fund_id")
            .select("fund_id", "holders", "units_held", (F.col("__top") / F.col("units_held")).alias("top_share"),
                    "largest_holder"))


def aum_by_gender(investments: DataFrame, prices: DataFrame, employees: DataFrame, valuation_date) -> DataFrame:
    """Held units and their value per fund and holder gender ('Unknown' for
    missing, other or unmatched genders)."""
    pos = held_positions(investments, valuation_date)
    emp = employees.select(F.col("id").alias("employee_id"), "gender").dropDuplicates(["employee_id"])
    j = pos.join(emp, "employee_id", "left").withColumn("gender", gender_or_unknown("gender"))
    g = (j.groupBy("fund_id", "gender")
         .agg(F.count("*").alias("holders"), exact_sum("balance").alias("units_held")))
    px = price_on_or_before(prices, as_date(valuation_date))
    return (g.join(px, "fund_id", "left")
            .select("fund_id", "gender", "holders", "units_held",
                    (F.col("units_held") * F.col("unit_price")).alias("aum")))


def month_end(day: dt.date) -> dt.date:
    """Last calendar day of the month holding ``day``."""
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def monthly_employee_statements(investments: DataFrame, prices: DataFrame, funds: DataFrame,
                                spark: SparkSession, first_month, last_month) -> DataFrame:
    """Month-end lines per (employee, fund): units held, price used and value.

    Flows are folded onto their statement month end (earlier ones onto the
    first) and summed up; each balance is then repeated for the months until the
    next flow.
    """
    first_end, last_end = month_end(as_date(first_month)), month_end(as_date(last_month))
    f = settled_flows(investments).filter(F.col("trade_date") <= F.lit(last_end))
    month = F.greatest(F.last_day("trade_date"), F.lit(first_end))
    flows = (f.groupBy("employee_id", "fund_id", month.alias("statement_date"))
             .agg(F.sum(F.col("signed_units").cast("decimal(28,10)")).alias("flow")))
    # Each balance holds for the months up to the next flow's.
    w = Window.partitionBy("employee_id", "fund_id").orderBy("statement_date")
    following = F.coalesce(F.lead("statement_date").over(w), F.date_add(F.lit(last_end), 1))
    units = F.sum("flow").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    month, until = F.trunc("statement_date", "month"), F.add_months(F.trunc("following", "month"), -1)
    held = (flows.withColumns({"units_held": units, "following": following})
            .filter(F.abs("units_held") > HELD_EPSILON)
            .select("employee_id", "fund_id", "units_held",
                    F.explode(F.sequence(month, until, F.expr("interval 1 month"))).alias("month"))
            .select("employee_id", "fund_id", F.last_day("month").alias("statement_date"), "units_held"))
    # Prices: an as-of lookup on the small (priced fund, month end) grid.
    months = F.sequence(F.trunc(F.lit(first_end), "month"), F.trunc(F.lit(last_end), "month"), F.expr("interval 1 month"))
    fm = (prices.select("fund_id").distinct().select("fund_id", F.explode(months).alias("month"))
          .select("fund_id", F.last_day("month").alias("statement_date")))
    px = asof_lookup(fm, prices, ["fund_id"], "statement_date", "price_date", ["unit_price"])
    return (held.join(px, ["fund_id", "statement_date"], "left")
            .join(fund_names(funds), "fund_id", "left")
            .select("employee_id", "fund_id", "statement_date", "fund_name", "units_held", "unit_price",
                    (F.col("units_held") * F.col("unit_price")).alias("position_value")))


def daily_fund_aum(investments: DataFrame, prices: DataFrame, funds: DataFrame, start, end,
                   report_end=None) -> DataFrame:
    """Per fund and day: name, units held, latest price on or before the day
    (looking back before ``start``) and assets under management. ``report_end``
    is as in ``daily_fund_holdings``."""
    return daily_aum_of_flows(settled_flows(investments), prices, funds, start, end, report_end)


def daily_aum_of_flows(flows: DataFrame, prices: DataFrame, funds: DataFrame, start, end, report_end=None) -> DataFrame:
    """``daily_fund_aum`` from ``fund_flows``, or from single settled flows."""
    h = _daily_holdings(flows, start, end, report_end)
    valued = asof_lookup(h, prices, ["fund_id"], "holding_date", "price_date", ["unit_price"])
    return (valued.join(fund_names(funds), "fund_id", "left")
            .select("fund_id", "holding_date", "fund_name", "units_held", "unit_price",
                    (F.col("units_held") * F.col("unit_price")).alias("aum")))


def daily_scheme_aum(fund_aum: DataFrame, spark: SparkSession, start, end) -> DataFrame:
    """The whole scheme's assets on every day of the range, from ``daily_fund_aum``."""
    from fundlens.functions.dates import calendar
    per_day = (fund_aum.groupBy("holding_date")
               .agg(F.sum("aum").alias("total_aum"),
                    F.count("aum").alias("funds_priced"),
                    F.sum(F.when(F.col("unit_price").isNull(), F.col("units_held"))).alias("unpriced_units")))
    cal = calendar(spark, start, end, "holding_date")
    out = cal.join(per_day, "holding_date", "left")
    return out.select("holding_date", F.coalesce("total_aum", F.lit(0.0)).alias("total_aum"),
                      F.coalesce("funds_priced", F.lit(0)).alias("funds_priced"),
                      F.coalesce("unpriced_units", F.lit(0.0)).alias("unpriced_units"))
