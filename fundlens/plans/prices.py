"""Fund prices: one clean price per fund and date, calendar price reports,
as-of prices and price analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.functions.dates import calendar, calendar_with_working_day, parse_day_first, weekdays
from fundlens.operators.asof import asof_lookup


def usable_prices(fund_prices: DataFrame) -> DataFrame:
    """Price rows whose day-first date parses and whose price is not null,
    with the parsed ``price_date``. Exact repeats are kept here; the
    highest-id rule in ``clean_prices`` makes them harmless."""
    return (fund_prices
            .withColumn("price_date", parse_day_first("amount_on"))
            .filter(F.col("price_date").isNotNull() & F.col("unit_value_pounds").isNotNull()))


def clean_prices(fund_prices: DataFrame) -> DataFrame:
    """One price per (fund_id, price_date): among usable rows the highest id
    wins, as a later correction does. Columns fund_id, price_date,
    unit_price, price_id.

    A grouped ``max_by`` rather than a window: it combines map-side, so a
    fund with many rows never lands whole in one task.
    """
    return (usable_prices(fund_prices)
            .groupBy("fund_id", "price_date")
            .agg(F.max_by("unit_value_pounds", "id").alias("unit_price"), F.max("id").alias("price_id"))
            .select("fund_id", "price_date", "unit_price", "price_id"))


def unit_price_per_fund_per_day(prices: DataFrame, spark: SparkSession, start, end) -> DataFrame:
    """Each fund's price on every calendar day of ``[start, end)``; Saturday
    and Sunday take the Friday price. Days whose working day has no price
    have no rows (``missing_price_days`` lists them).

    ``prices`` is the output of ``clean_prices``. The calendar is broadcast:
    it has one row per day of the range.
    """
    cal = F.broadcast(calendar_with_working_day(spark, start, end))
    return (prices.join(cal, prices["price_date"] == cal["working_day"])
            .select(F.col("date"), F.col("unit_price").alias("price_of_unit"), F.col("fund_id")))


def missing_price_days(prices: DataFrame, spark: SparkSession, start, end) -> DataFrame:
    """Calendar days whose working day has no usable price for any fund."""
    cal = calendar_with_working_day(spark, start, end)
    priced = prices.select(F.col("price_date").alias("working_day")).distinct()
    return (cal.join(priced, "working_day", "left_anti")
            .select(F.col("date").alias("calendar_day"), "working_day"))


def latest_price(prices: DataFrame, funds: DataFrame, spark: SparkSession, start, end) -> DataFrame:
    """For every fund in ``funds`` and day of ``[start, end)``: the latest
    clean price dated on or before the day, with no lower limit."""
    grid = fund_day_grid(funds.select(F.col("id").alias("fund_id")).distinct(), start, end, "price_date")
    return asof_lookup(grid, prices, ["fund_id"], "price_date", "price_date", ["unit_price"], stamp_as="priced_on") \
        .select("fund_id", "price_date", "priced_on", "unit_price")


def fund_day_grid(fund_ids: DataFrame, start, end, col: str = "date") -> DataFrame:
    """Each fund id repeated for every day of ``[start, end)`` (an empty
    range gives no rows). Generated per fund row, so it is spread like the
    fund table itself."""
    from fundlens.functions.dates import as_date, day_count
    n = day_count(start, end)
    if n == 0:
        return fund_ids.withColumn(col, F.lit(None).cast("date")).limit(0)
    first, last = as_date(start), as_date(end)
    days = F.sequence(F.lit(first), F.date_sub(F.lit(last), 1), F.expr("INTERVAL 1 DAY"))
    return fund_ids.withColumn(col, F.explode(days))


def price_each_day(prices: DataFrame) -> DataFrame:
    """fund_id, price_day and the fund's latest price then, for every day from a
    fund's first price to the last price date of any fund."""
    last = prices.agg(F.max("price_date")).scalar()
    following = F.lead("price_date").over(Window.partitionBy("fund_id").orderBy("price_date"))
    until = F.coalesce(F.date_sub(following, 1), last)
    return prices.withColumn("until", until).select(
        "fund_id", "unit_price", F.explode(F.sequence("price_date", "until", F.expr("interval 1 day"))).alias("price_day"))


def price_then(days: DataFrame, prices: DataFrame) -> DataFrame:
    """Adds to rows with fund_id and trade_date the fund's latest price on or before
    that day as ``unit_price``, null where there is none."""
    last = prices.agg(F.max("price_date")).scalar()
    return (days.withColumn("price_day", F.least("trade_date", last))
            .join(price_each_day(prices), ["fund_id", "price_day"], "left"))


def price_on_or_before(prices: DataFrame, day) -> DataFrame:
    """Per fund, the latest clean price dated on or before ``day``."""
    return (prices.filter(F.col("price_date") <= F.lit(day))
            .groupBy("fund_id")
            .agg(F.max("price_date").alias("priced_on"),
                 F.max_by("unit_price", "price_date").alias("unit_price")))


def daily_price_returns(prices: DataFrame) -> DataFrame:
    """Each fund's price change from its previous price date.

    The window is partitioned by fund over one row per priced date, so a
    partition holds one fund's price history.
    """
    w = Window.partitionBy("fund_id").orderBy("price_date")
    return (prices
            .withColumn("prev_date", F.lag("price_date").over(w))
            .withColumn("prev_price", F.lag("unit_price").over(w))
            .select("fund_id", "price_date", "unit_price", "prev_date",
                    (F.try_divide("unit_price", "prev_price") - 1).alias("daily_return")))


def rolling_price_volatility(prices: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of each fund's last ``window`` non-null
    returns up to each price date; null with fewer."""
    r = daily_price_returns(prices)
    w = Window.partitionBy("fund_id").orderBy("price_date")
    # Number the non-null returns so the frame counts returns, not dates.
    r = r.withColumn("__n", F.count("daily_return").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rets = r.filter(F.col("daily_return").isNotNull())
    span = Window.partitionBy("fund_id").orderBy("__n").rowsBetween(-(window - 1), 0)
    vol = (rets.withColumn("__cnt", F.count("daily_return").over(span))
           .withColumn("__sd", F.stddev_samp("daily_return").over(span))
           .select("fund_id", "__n", F.when(F.col("__cnt") >= window, F.col("__sd")).alias("volatility_20")))
    return (r.join(vol, ["fund_id", "__n"], "left")
            .select("fund_id", "price_date", "volatility_20"))


def max_drawdown(prices: DataFrame) -> DataFrame:
    """Each fund's largest fall from a previous peak, with the peak and the
    trough dates (both null when prices never fall)."""
    w = Window.partitionBy("fund_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    dd = (prices
          .withColumn("peak_price", F.max("unit_price").over(w))
          .withColumn("drawdown", 1 - F.try_divide("unit_price", "peak_price")))
    # The earliest date reaching the largest drawdown.
    trough = (dd.groupBy("fund_id")
              .agg(F.max("drawdown").alias("max_drawdown"),
                   F.min_by("price_date", F.struct(-F.col("drawdown"), F.col("price_date"))).alias("trough_date"),
                   F.min_by("peak_price", F.struct(-F.col("drawdown"), F.col("price_date"))).alias("peak_price")))
    peaks = (dd.join(trough.select("fund_id", "trough_date", F.col("peak_price").alias("__peak")), "fund_id")
             .filter((F.col("price_date") <= F.col("trough_date")) & (F.col("unit_price") == F.col("__peak")))
             .groupBy("fund_id").agg(F.min("price_date").alias("peak_date")))
    out = trough.join(peaks, "fund_id", "left")
    fell = F.col("max_drawdown") > 0
    return out.select("fund_id", F.when(fell, F.col("max_drawdown")).otherwise(F.lit(0.0)).alias("max_drawdown"),
                      F.when(fell, F.col("peak_date")).alias("peak_date"),
                      F.when(fell, F.col("trough_date")).alias("trough_date"))


def stale_prices(prices: DataFrame, min_dates: int = 5) -> DataFrame:
    """Runs of at least ``min_dates`` consecutive price dates with exactly
    equal prices (gaps-and-islands: a new run starts where the price changes)."""
    w = Window.partitionBy("fund_id").orderBy("price_date")
    runs = (prices
            .withColumn("__new", F.when(F.lag("unit_price").over(w).eqNullSafe(F.col("unit_price")), 0).otherwise(1))
            .withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (runs.groupBy("fund_id", "__run")
            .agg(F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date"),
                 F.count("*").alias("dates"), F.first("unit_price").alias("price"))
            .filter(F.col("dates") >= min_dates)
            .select("fund_id", "first_date", "last_date", "dates", "price"))


def missing_fund_prices(prices: DataFrame, spark: SparkSession) -> DataFrame:
    """Weekdays inside each fund's priced span with no price for the fund;
    ``all_funds_missing`` marks days with no price for any fund."""
    spans = prices.groupBy("fund_id").agg(F.min("price_date").alias("lo"), F.max("price_date").alias("hi"))
    days = spans.select("fund_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("missing_date"))
    days = days.filter(F.weekday("missing_date") < 5)
    gaps = days.join(prices.select("fund_id", F.col("price_date").alias("missing_date")),
                     ["fund_id", "missing_date"], "left_anti")
    any_price = prices.select(F.col("price_date").alias("missing_date")).distinct().withColumn("__any", F.lit(True))
    return (gaps.join(any_price, "missing_date", "left")
            .select("fund_id", "missing_date", F.col("__any").isNull().alias("all_funds_missing")))


def duplicate_price_conflicts(fund_prices: DataFrame) -> DataFrame:
    """Fund and date pairs whose usable rows carry two or more different
    prices, with the winning (highest-id) row."""
    u = usable_prices(fund_prices).select("id", "fund_id", "price_date", "unit_value_pounds").distinct()
    return (u.groupBy("fund_id", "price_date")
            .agg(F.countDistinct("id").alias("versions"),
                 F.countDistinct("unit_value_pounds").alias("__prices"),
                 F.min("unit_value_pounds").alias("min_price"), F.max("unit_value_pounds").alias("max_price"),
                 F.max("id").alias("winning_id"), F.max_by("unit_value_pounds", "id").alias("winning_price"))
            .filter(F.col("__prices") >= 2).drop("__prices"))


def corrected_prices(fund_prices: DataFrame) -> DataFrame:
    """fund_id, priced_on, dealt_price, right_price and until: the prices that a later
    row of the same date corrected, and the last day that used them (null: no end).

    The lowest id of a fund's date is the price that trades were dealt at, the highest the right one.
    """
    row = F.struct("id", "unit_value_pounds")
    both = usable_prices(fund_prices).groupBy("fund_id", F.col("price_date").alias("priced_on")).agg(
        F.min(row)["unit_value_pounds"].alias("dealt_price"), F.max(row)["unit_value_pounds"].alias("right_price"))
    following = F.lead("priced_on").over(Window.partitionBy("fund_id").orderBy("priced_on"))
    return both.withColumn("until", F.date_sub(following, 1)).where("dealt_price != right_price")
