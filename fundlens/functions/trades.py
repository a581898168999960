"""Trade-level expressions: which trades are settled and which way units move."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import parse_iso

# The ledger's trade states and types, as written in the data.
STATES = ("completed", "rejected", "in_progress", "created")
BUY_TYPES = ("BuyInvestment", "SwitchBuyInvestment")
SELL_TYPES = ("SellInvestment", "SwitchSellInvestment")
TRADE_TYPES = ("BuyInvestment", "SellInvestment", "SwitchBuyInvestment", "SwitchSellInvestment")

SETTLED_STATE = "completed"


def signed_units(type_col: str = "type", units_col: str = "fund_units", strict: bool = True) -> Column:
    """Units with the direction the type gives: buys add, sells subtract.

    Null units count as 0. With ``strict`` an unknown type fails the job;
    otherwise it contributes null and callers drop it.
    """
    t, u = F.col(type_col), F.coalesce(F.col(units_col), F.lit(0.0))
    expr = F.when(t.isin(*BUY_TYPES), u).when(t.isin(*SELL_TYPES), -u)
    if strict:
        return expr.otherwise(F.raise_error(F.concat(F.lit("unknown trade type: "), F.coalesce(t, F.lit("null")))))
    return expr


def settled(trades: DataFrame) -> DataFrame:
    """Trades in state exactly 'completed', with their parsed trade date."""
    return (trades.filter(F.col("state") == SETTLED_STATE)
            .withColumn("trade_date", parse_iso("fund_price_on")))


def settled_dated(trades: DataFrame) -> DataFrame:
    """Settled trades whose trade date is a valid ISO date."""
    return settled(trades).filter(F.col("trade_date").isNotNull())


def exact_sum(c: Column | str, scale: int = 10) -> Column:
    """Sum of a double measure held to ``scale`` decimals, done in decimal so
    the result does not depend on row order or partitioning."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(f"decimal(28,{scale})")).cast("double")
