"""Realised gains and the monthly bridge of fund assets. All trades and prices are made up."""

import datetime as dt
import os
import random
from collections import defaultdict, deque

import pytest

from fundlens import jobs
from fundlens.plans import holdings, prices as price_plans
from fundlens.sources.tables import read_table

from builders import investments, prices, trade

BUYS = ("BuyInvestment", "SwitchBuyInvestment")


def loop_over_trades(trades, price_rows):
    """Sells lot by lot: trades are ledger rows, prices (fund, date, price)."""
    history = defaultdict(list)
    for fund, day, price in sorted(price_rows):
        history[fund].append((day, price))
    lots, out = defaultdict(deque), defaultdict(lambda: [0.0] * 4)
    dated = []
    for id, state, fund, date, type, units, _, emp in set(trades):
        try:
            day = dt.date.fromisoformat(date or "")
        except ValueError:
            continue
        if state == "completed" and units and units > 0:
            dated.append((day, id, fund, type, units, emp))
    for day, _, fund, type, units, emp in sorted(dated):
        price = next((p for d, p in reversed(history[fund]) if d <= day), None)
        own = lots[emp, fund]
        if type in BUYS:
            own.append([units, price])
            continue
        year = out[emp, fund, day.year]
        year[0] += units
        while units > 1e-11 and own:
            taken = min(units, own[0][0])
            if own[0][1] is not None:
                year[2] += taken * price
                year[3] += taken * own[0][1]
            units -= taken
            own[0][0] -= taken
            if own[0][0] < 1e-11:
                own.popleft()
        year[1] += max(units, 0)
    return {key: (*found, found[2] - found[3]) for key, found in out.items()}


def same(df, want):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in df.collect()}
    assert set(got) == set(want)
    for key, figures in want.items():
        assert got[key] == pytest.approx(figures, abs=2e-5, rel=1e-9), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gains_of_whole_tables_equal_a_loop_over_trades(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    clean = price_plans.clean_prices(read_table(spark, data_dir, "fund_prices"))
    price_rows = [(r.fund_id, r.price_date, r.unit_price) for r in clean.collect()]
    same(jobs.realised_gains(spark, data_dir),
         loop_over_trades([tuple(r) for r in read_table(spark, data_dir, "investments").collect()], price_rows))


def test_a_month_opens_at_the_last_close_and_flat_prices_leave_no_market_change(spark):
    rows = [trade(1, date="2020-11-02", units=5.0), trade(2, date="2021-01-20", units=10.0),
            trade(3, date="2021-03-01", type="SellInvestment", units=4.0), trade(4, fund=2, date="2021-02-01", units=1.0)]
    clean = price_plans.clean_prices(prices(spark, [(1, "01/12/2020", 1, 2.0), (2, "10/03/2021", 1, 3.0)]))
    found = holdings.fund_aum_bridge(investments(spark, rows), clean, "2021-01-01", "2021-04-01")
    got = {(r.fund_id, r.flow_month.month): tuple(r)[2:] for r in found.collect()}
    # opening, inflow, outflow, market, closing
    assert got == {(1, 1): (10, 20, 0, 0, 30), (1, 2): (30, 0, 0, 0, 30), (1, 3): (30, 0, 8, 11, 33),
                   (2, 1): (0,) * 5, (2, 2): (0,) * 5, (2, 3): (0,) * 5}
