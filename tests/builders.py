"""Small hand-built tables for tests. All values are made up for the tests."""

from __future__ import annotations

from fundlens.sources.tables import EMPLOYEES, FUND_PRICES, FUNDS, INVESTMENTS, TRADE_UPDATES

_next_id = [1000]


def trade(id=None, state="completed", fund=1, date="2021-01-04", type="BuyInvestment", units=1.0, pennies=100,
          emp=10):
    if id is None:
        _next_id[0] += 1
        id = _next_id[0]
    return (id, state, fund, date, type, units, pennies, emp)


def investments(spark, rows):
    return spark.createDataFrame(rows, INVESTMENTS)


def funds(spark, rows=((1, "Alpha"), (2, "Beta"), (3, "Gamma"))):
    return spark.createDataFrame(list(rows), FUNDS)


def prices(spark, rows):
    """rows: (id, 'dd/MM/yyyy', fund_id, price)."""
    return spark.createDataFrame(rows, FUND_PRICES)


def employees(spark, rows):
    return spark.createDataFrame(rows, EMPLOYEES)


def updates(spark, rows):
    return spark.createDataFrame(rows, TRADE_UPDATES)
