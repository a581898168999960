import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundlens.plans import ledger

from builders import employees, funds, investments, trade

D = dt.date


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_netting_keeps_last_two_types_by_name(spark):
    inv = investments(spark, [
        trade(1, type="BuyInvestment", units=10.0),
        trade(2, type="SellInvestment", units=3.0),
        trade(3, type="SwitchBuyInvestment", units=5.0),
    ])
    net = ledger.net_trades(inv, funds(spark))
    # Switch-buy total minus the sell total; the buy is ignored.
    assert rows(net, "trade_date", "net_units") == [(D(2021, 1, 4), 2.0)]
    flows = ledger.signed_flows(inv)
    assert rows(flows, "net_units") == [(12.0,)]


def test_group_date_is_lowest_id_dated_row_not_earliest(spark):
    inv = investments(spark, [
        trade(5, date="2021-02-10", units=1.0),
        trade(6, date="2021-01-05", units=2.0),
        trade(4, date=None, units=4.0),
    ])
    net = ledger.net_trades(inv, funds(spark))
    # Undated rows still add units; the date is that of id 5, the lowest dated id.
    assert rows(net, "trade_date", "net_units") == [(D(2021, 2, 10), 7.0)]


def test_same_day_buy_and_sell_give_sell_minus_buy_and_lone_sale_stays_positive(spark):
    inv = investments(spark, [
        trade(1, emp=1, type="BuyInvestment", units=243.666),
        trade(2, emp=1, type="SellInvestment", units=243.66),
        trade(3, emp=2, type="SellInvestment", units=4531.0, date="2021-01-06"),
    ])
    got = dict((r.employee_id, r.net_units) for r in ledger.net_trades(inv, funds(spark)).collect())
    assert got[1] == pytest.approx(-0.006)
    assert got[2] == 4531.0


def test_repeats_count_once_and_null_units_are_zero(spark):
    t = trade(1, units=2.5)
    inv = investments(spark, [t, t, trade(2, units=None)])
    totals = ledger.trade_type_totals(inv, funds(spark))
    assert rows(totals, "total_units", "trades") == [(2.5, 2)]


def test_unknown_fund_keeps_row_with_null_name(spark):
    inv = investments(spark, [trade(1, fund=99)])
    net = ledger.net_trades(inv, funds(spark))
    assert rows(net, "fund_id", "fund_name") == [(99, None)]


def test_signed_flows_fail_on_unknown_settled_type(spark):
    inv = investments(spark, [trade(1, type="Gift")])
    with pytest.raises(PySparkException):
        ledger.signed_flows(inv).collect()


def test_signed_flows_law_sum_is_buys_minus_sells_under_repartitioning(spark):
    data = [trade(i, emp=i % 7, fund=1 + i % 3, date=f"2021-01-{4 + i % 20:02d}",
                  type=["BuyInvestment", "SellInvestment", "SwitchBuyInvestment", "SwitchSellInvestment"][i % 4],
                  units=float(i) / 7) for i in range(1, 200)]
    inv = investments(spark, data)
    a = ledger.signed_flows(inv)
    b = ledger.signed_flows(inv.repartition(13).orderBy(F.rand(3)))
    assert rows(a, "*") == rows(b, "*")
    total = sum(u if t in ("BuyInvestment", "SwitchBuyInvestment") else -u
                for (_, _, _, _, t, u, _, _) in data)
    assert a.agg(F.sum("net_units")).first()[0] == pytest.approx(total)


def test_switch_legs_pair_by_order_within_employee_and_day(spark):
    inv = investments(spark, [
        trade(1, fund=1, type="SwitchSellInvestment", units=10.0),
        trade(2, fund=2, type="SwitchBuyInvestment", units=8.0),
        trade(3, fund=3, type="SwitchSellInvestment", units=1.0),
    ])
    from builders import prices
    px = prices(spark, [(1, "04/01/2021", 1, 2.0), (2, "04/01/2021", 2, 2.5)])
    from fundlens.plans.prices import clean_prices
    out = ledger.switch_leg_matching(inv, clean_prices(px))
    got = rows(out, "pair_no", "sell_id", "buy_id", "value_sold", "value_bought")
    assert got == [(1, 1, 2, 20.0, 20.0), (2, 3, None, None, None)]


def test_a_missing_switch_leg_leaves_other_pairs_alone(spark):
    sell, buy = "SwitchSellInvestment", "SwitchBuyInvestment"
    made = [(1, sell), (4, sell), (6, buy), (8, buy), (9, sell), (12, buy)]  # 1 and 8 lack their partner
    inv = investments(spark, [trade(i, fund=i, type=t, units=2.0) for i, t in made])
    from builders import prices
    out = ledger.switch_leg_matching(inv, prices(spark, []).selectExpr(
        "fund_id", "cast(null as date) price_date", "unit_value_pounds unit_price"))
    assert rows(out, "pair_no", "sell_id", "buy_id", "to_fund_id", "units_bought") == [
        (1, 1, None, None, None), (2, 4, 6, 6, 2.0), (3, None, 8, 8, 2.0), (4, 9, 12, 12, 2.0)]


def test_stratified_sample_is_repeatable_and_near_fraction(spark):
    inv = investments(spark, [trade(i, fund=1 + i % 4) for i in range(1, 20001)])
    a = ledger.stratified_trade_sample(inv, 0.05, 42)
    b = ledger.stratified_trade_sample(inv.repartition(7), 0.05, 42)
    ids = rows(a, "id")
    assert ids == rows(b, "id")
    for f in range(1, 5):
        n = 5000
        k = a.filter(F.col("fund_id") == f).count()
        assert abs(k - n * 0.05) <= 3 * (n * 0.05) ** 0.5 + 1


def test_a_busy_account_meets_the_staff_without_a_sort(spark):
    trades = investments(spark, [trade(id=1, emp=10), trade(id=1, emp=10), trade(id=2, emp=11)])
    staff = employees(spark, [(10, "Female", "North", 5, 1, "a"), (10, "Female", "North", 5, 1, "a")])
    found = ledger.join_trades_employees(trades, staff)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join LeftOuter") < plan.index("Aggregate")  # repeats are gone before rows get wide
    assert "ShuffledHashJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 10, "Female", "a", 5), (2, 11, None, None, None)]
