"""How each employee's money in the funds has done, and what it could lose.

Trades are summed per employee, fund and day before anything else, so that a
busy account is as small as any other: at most one row per fund and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fundlens.functions.dates import as_date
from fundlens.functions.trades import BUY_TYPES, exact_sum
from fundlens.plans.holdings import held_positions
from fundlens.plans.ledger import settled_flows
from fundlens.plans.prices import corrected_prices, latest_price, price_on_or_before, price_then

ACCOUNT = ["employee_id", "fund_id"]
OVERSOLD = -0.000001
LOWEST_RATE, HIGHEST_RATE = -0.99, 10.0
PAYMENTS = 5000
BLOCK = 2048  # employees whose losses are worked out together


def _days(investments: DataFrame) -> DataFrame:
    """Units bought, units sold and their difference per account, fund and day."""
    units = F.coalesce("fund_units", F.lit(0.0))
    bought = F.col("type").isin(*BUY_TYPES)
    return settled_flows(investments).groupBy(*ACCOUNT, "trade_date").agg(
        exact_sum(F.when(bought, units).otherwise(0.0)).alias("units_bought"),
        exact_sum(F.when(bought, 0.0).otherwise(units)).alias("units_sold"),
        exact_sum("signed_units").alias("flow"))


def only_rates(counts: np.ndarray, years: np.ndarray, money: np.ndarray, low: float, high: float) -> np.ndarray:
    """For many lists of payments at once, the one rate r from ``low`` to ``high`` with
    sum(money * (1 + r) ** years) = 0; NaN if there is none, or several.

    ``years`` and ``money`` hold the lists one after another, ``counts`` their lengths (1 or more).
    Money in and money out both grow with the rate, so their values at the ends of a
    range of rates bound them within it. A range is halved until these bounds show
    that it has no solution, or that the sum only rises or only falls in it.
    """
    first = np.cumsum(counts) - counts
    paid, taken = np.maximum(money, 0), np.maximum(-money, 0)
    weights = np.stack([paid, taken, paid * years, taken * years])

    def payments(who: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The payments of these lists, one list after another; where each begins, and its length."""
        size = counts[who]
        begin = np.cumsum(size) - size
        return np.arange(size.sum()) + np.repeat(first[who] - begin, size), begin, size

    who = np.flatnonzero((np.add.reduceat(paid, first) > 0) & (np.add.reduceat(taken, first) > 0))
    lowest, highest = np.full(len(counts), np.inf), np.full(len(counts), -np.inf)
    if not len(who):
        return np.full(len(counts), np.nan)
    ends = np.linspace(np.log1p(low), np.log1p(high), 33)
    # Money in, money out and how fast each grows, for every list at every end.
    grown = np.exp(np.outer(ends, years))
    values = np.stack([np.add.reduceat(w * grown, first, axis=1)[:, who] for w in weights])
    a, b = values[:, :-1].reshape(4, -1), values[:, 1:].reshape(4, -1)
    left, right, who = np.repeat(ends[:-1], len(who)), np.repeat(ends[1:], len(who)), np.tile(who, 32)
    found = []
    for _ in range(32):
        possible = (a[0] <= b[1]) & (a[1] <= b[0])
        one_way = (a[2] >= b[3]) | (a[3] >= b[2])
        crosses = (a[0] - a[1]) * (b[0] - b[1]) <= 0
        hit, unclear = possible & one_way & crosses, possible & ~one_way
        found.append((who[hit], left[hit], right[hit], (b[0] - b[1] > a[0] - a[1])[hit]))
        who, left, right, a, b = who[unclear], left[unclear], right[unclear], a[:, unclear], b[:, unclear]
        if not len(who):
            break
        middle = (left + right) / 2
        rows, begin, size = payments(who)
        between = np.add.reduceat(weights[:, rows] * np.exp(np.repeat(middle, size) * years[rows]), begin, axis=1)
        who, left, right = np.tile(who, 2), np.concatenate([left, middle]), np.concatenate([middle, right])
        a, b = np.hstack([a, between]), np.hstack([between, b])
    # What is left is too narrow to tell apart: the sum touches zero there without crossing it.
    touching = who, (left + right) / 2
    who, left, right, rising = (np.concatenate(parts) for parts in zip(*found, strict=True))
    rows, begin, size = payments(who)
    then, amount = years[rows], money[rows]
    for _ in range(60 if len(who) else 0):
        middle = (left + right) / 2
        beyond = (np.add.reduceat(amount * np.exp(np.repeat(middle, size) * then), begin) > 0) == rising
        left, right = np.where(beyond, left, middle), np.where(beyond, middle, right)
    for owners, roots in (touching, (who, (left + right) / 2)):
        np.minimum.at(lowest, owners, roots)
        np.maximum.at(highest, owners, roots)
    one = (lowest <= highest) & (highest - lowest <= 1e-7)
    return np.expm1(np.where(one, lowest, np.nan))


def only_rate(years: np.ndarray, money: np.ndarray, low: float = LOWEST_RATE, high: float = HIGHEST_RATE) -> float | None:
    """``only_rates`` for one list of payments; None if there is no such rate, or several."""
    rate = only_rates(np.array([len(years)]), years, money, low, high)[0]
    return None if np.isnan(rate) else float(rate)


@F.pandas_udf(DoubleType())
def _rates(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for years, money in batches:
        counts = years.map(len).to_numpy()
        # Some thousand payments at a time, so that the tried rates of all fit in memory.
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // PAYMENTS)) + 1
        rates = [only_rates(counts[i], np.concatenate(years.iloc[i].array).astype(float),
                            np.concatenate(money.iloc[i].array).astype(float), LOWEST_RATE, HIGHEST_RATE)
                 for i in np.split(np.arange(len(counts)), cuts) if len(i)]
        yield pd.Series(np.concatenate(rates) if rates else [], dtype="float64").replace(np.nan, None)


def annual_returns(investments: DataFrame, prices: DataFrame, valuation_date) -> DataFrame:
    """Per employee: money_in, money_out, closing_value and the money-weighted annual_return.

    Units are worth the fund's latest price on or before the day. An employee's fund
    counts only if all their trades in it have a price and they never sold more than
    they held by the end of a day. The return is null for those who began less than a
    year before the valuation, and where no rate or several rates explain the value.
    """
    day = as_date(valuation_date)
    so_far = Window.partitionBy(*ACCOUNT).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*ACCOUNT)
    days = (price_then(_days(investments).where(F.col("trade_date") <= F.lit(day)), prices)
            .withColumn("held", F.sum(F.col("flow").cast("decimal(28,10)")).over(so_far)))
    sound = days.withColumn("sound", F.min((F.col("unit_price").isNotNull() & (F.col("held") >= OVERSOLD)).cast("int")).over(whole))
    closing = price_on_or_before(prices, day).select("fund_id", F.col("unit_price").alias("closing_price"))
    valued = sound.where("sound = 1").join(closing, "fund_id")
    # All funds of a day become one payment, so an employee has at most one per day.
    paid = valued.groupBy("employee_id", "trade_date").agg(
        exact_sum(F.col("units_bought") * F.col("unit_price")).alias("money_in"),
        exact_sum(F.col("units_sold") * F.col("unit_price")).alias("money_out"),
        exact_sum(F.col("flow") * F.col("closing_price")).alias("closing_value"))
    years = F.date_diff(F.lit(day), "trade_date") / 365
    totals = paid.groupBy("employee_id").agg(
        *[exact_sum(c).alias(c) for c in ("money_in", "money_out", "closing_value")], F.min("trade_date").alias("began"),
        F.array_sort(F.collect_list(F.struct(years.alias("years"), (F.col("money_in") - F.col("money_out")).alias("money")))).alias("paid"))
    rate = _rates(F.array_append("paid.years", F.lit(0.0)), F.array_append("paid.money", -F.col("closing_value")))
    a_year_ago = dt.date(day.year - 1, day.month, min(day.day, 28) if day.month == 2 else day.day)
    return totals.withColumn("rate", rate).select(
        "employee_id", "money_in", "money_out", "closing_value",
        F.when(F.col("began") <= F.lit(a_year_ago), F.col("rate")).alias("annual_return"))


def _block_losses(worst: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The worst losses of one block of employees, from a row per fund with its daily
    changes and its holders: their places in the block, ids, portfolio and position values."""
    def losses_of(block: pd.DataFrame) -> pd.DataFrame:
        losses = np.zeros((BLOCK, len(block["changes"].iloc[0])))
        staff, totals, seen = np.empty(BLOCK, object), np.zeros(BLOCK), np.zeros(BLOCK, bool)
        for fund in block.sort_values("fund_id").itertuples():
            losses[fund.place] -= np.outer(fund.value, fund.changes)
            staff[fund.place], totals[fund.place], seen[fund.place] = fund.employee_id, fund.portfolio_value, True
        count = min(worst, losses.shape[1])
        largest = np.partition(losses[seen], -count, axis=1)[:, -count:]
        return pd.DataFrame({"employee_id": staff[seen], "portfolio_value": totals[seen],
                             "value_at_risk": largest.min(axis=1), "expected_shortfall": largest.mean(axis=1)})
    return losses_of


def value_at_risk(spark: SparkSession, investments: DataFrame, prices: DataFrame, start, valuation_date,
                  worst: int = 8) -> DataFrame:
    """Per employee with a priced position: portfolio_value, value_at_risk (the ``worst``-th
    largest loss) and expected_shortfall (the mean of those losses).

    The losses are those that the positions held on the valuation date would have made
    on every weekday after ``start``, had each fund's price changed as it did then.
    """
    day = as_date(valuation_date)
    by_day = Window.partitionBy("fund_id").orderBy("price_date")
    before = F.lag("unit_price").over(by_day)
    funds = prices.select(F.col("fund_id").alias("id"))
    weekdays = latest_price(prices, funds, spark, start, day + dt.timedelta(1)).where(F.weekday("price_date") < 5)
    change = F.when(before != 0, F.col("unit_price") / before - 1)
    changes = (weekdays.withColumn("change", F.coalesce(change, F.lit(0.0))).where(F.col("price_date") > F.lit(as_date(start)))
               .groupBy("fund_id").agg(F.array_sort(F.collect_list(F.struct("price_date", "change")))["change"].alias("changes")))
    held = (held_positions(investments, day).join(price_on_or_before(prices, day), "fund_id").where("unit_price is not null")
            .select("employee_id", "fund_id", (F.col("balance") * F.col("unit_price")).alias("value"))
            .groupBy("employee_id").agg(exact_sum("value").alias("portfolio_value"),
                                        F.collect_list(F.struct("fund_id", "value")).alias("held")))
    # A fund's long row of changes travels once per block of employees, not once per position.
    # In order of their ids, employees get the same places when a task is repeated.
    number = held.sortWithinPartitions("employee_id").withColumn("number", F.monotonically_increasing_id())
    holder = ["place", "employee_id", "portfolio_value", "value"]
    blocks = (number.select(F.floor(F.col("number") / BLOCK).alias("block"), (F.col("number") % BLOCK).alias("place"),
                            "employee_id", "portfolio_value", F.inline("held"))
              .groupBy("block", "fund_id").agg(F.collect_list(F.struct(*holder)).alias("holders")).join(changes, "fund_id"))
    return blocks.select("block", "fund_id", "changes", *[F.col("holders")[c].alias(c) for c in holder]).groupBy("block").applyInPandas(
        _block_losses(worst), "employee_id bigint, portfolio_value double, value_at_risk double, expected_shortfall double")


def pricing_error_compensation(investments: DataFrame, fund_prices: DataFrame) -> DataFrame:
    """What the scheme owes each employee whose trades were dealt at a price that was later corrected.

    One row per employee, fund and trade date. Positive amounts are owed to the
    employee; negative ones are what the employee gained. A correction also
    reaches trades of later days that still used that date's price.
    """
    wrong = corrected_prices(fund_prices)
    open_end = F.coalesce("until", F.lit(dt.date(9999, 12, 31)))
    used = (F.col("trade_date") >= F.col("priced_on")) & (F.col("trade_date") <= open_end)
    owed = (F.col("units_bought") - F.col("units_sold")) * (F.col("dealt_price") - F.col("right_price"))
    return _days(investments).join(wrong, "fund_id").where(used).select(
        *ACCOUNT, "trade_date", "priced_on", "units_bought", "units_sold", "dealt_price", "right_price", owed.alias("amount_owed"))
