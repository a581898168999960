"""Returns, possible losses, price corrections, lapse forecast, stalled trades and the adjusted pay gap.

All trades, prices, staff and updates are made up, except where a test reads the small tables.
"""

import datetime as dt
import math
import os
import time
from collections import defaultdict

import numpy as np
import pytest

from fundlens import jobs
from fundlens.plans import adjusted_gap, performance
from fundlens.plans.prices import clean_prices
from fundlens.sources.tables import TRADE_UPDATES, read_table
from fundlens.streaming.alerts import TradeAlerts

from builders import employees, investments, prices, trade, updates

DAY = dt.date(2023, 12, 29)


@pytest.mark.parametrize("years, money, rate", [
    ([1, 0], [100, -110], 0.1),
    ([2, 1, 0], [100, 100, -210], 0.0330),
    ([2, 1, 0], [100, -250, 150], None),  # both 0 % and 50 %
    ([1, 0], [100, 0], None),  # lost everything: below -99 %
    ([1, 0], [0, 0], None),
    ([2, 1, 0], [1, -2.4, 1.44], 0.2),  # touches zero once
    ([3, 0], [50, -50], 0.0)])
def test_only_rate(years, money, rate):
    found = performance.only_rate(np.array(years, float), np.array(money, float))
    assert found == (None if rate is None else pytest.approx(rate, abs=1e-4))


def test_rates_of_many_accounts_are_found_together():
    made = np.random.default_rng(3)
    counts = made.integers(2, 40, 5000)
    years = np.concatenate([np.append(np.sort(made.random(n - 1))[::-1] * 3, 0) for n in counts])
    rates = made.uniform(-0.5, 2, len(counts))
    paid = [made.uniform(1, 100, n - 1) for n in counts]
    starts = np.cumsum(counts) - counts
    money = np.concatenate([np.append(p, -(p * (1 + r) ** years[i:i + len(p)]).sum()) for p, r, i in zip(paid, rates, starts)])
    began = time.process_time()
    found = performance.only_rates(counts, years, money, -0.99, 10.0)
    assert time.process_time() - began < 5
    assert found == pytest.approx(rates, abs=1e-6)


def test_annual_return_leaves_out_unsound_funds(spark):
    inv = investments(spark, [
        trade(date="2022-12-29", units=100.0), trade(date="2022-12-29", fund=2, units=5.0),  # fund 2 has no price then
        trade(date="2023-06-01", emp=11, units=10.0),  # less than a year
        trade(date="2022-01-03", emp=12, type="SellInvestment", units=1.0)])  # sold without holding
    px = clean_prices(prices(spark, [(1, "03/01/2022", 1, 1.0), (2, "29/12/2023", 1, 1.2), (3, "01/02/2023", 2, 1.0)]))
    found = {r.employee_id: tuple(r)[1:] for r in performance.annual_returns(inv, px, DAY).collect()}
    assert found == {10: pytest.approx((100, 0, 120, 0.2)), 11: (10, 0, 12, None)}


def test_value_at_risk_equals_replayed_days(spark, small_dir):
    inv, px = read_table(spark, small_dir, "investments"), clean_prices(read_table(spark, small_dir, "fund_prices"))
    history = defaultdict(dict)
    for r in px.collect():
        history[r.fund_id][r.price_date] = r.unit_price

    def price(fund, day):
        dates = [d for d in history[fund] if d <= day]
        return history[fund][max(dates)] if dates else None

    days = [d for i in range(1090) if (d := dt.date(2021, 1, 4) + dt.timedelta(i)).weekday() < 5 and d <= DAY]
    held = defaultdict(dict)
    for r in performance.held_positions(inv, DAY).where("employee_id % 10 = 0").collect():
        held[r.employee_id][r.fund_id] = r.balance
    series = {f: [price(f, d) for d in days] for f in history}
    found = {r.employee_id: r for r in jobs.employee_value_at_risk(spark, small_dir).collect()}
    assert len(days) == 780 and held
    for employee, units in held.items():
        values = {f: u * series[f][-1] for f, u in units.items() if f in series and series[f][-1] is not None}
        losses = sorted((-sum(v * (series[f][i] / series[f][i - 1] - 1) for f, v in values.items() if series[f][i - 1])
                         for i in range(1, 780)), reverse=True)
        assert tuple(found[employee])[1:] == pytest.approx((sum(values.values()), losses[7], sum(losses[:8]) / 8))


def test_a_funds_changes_are_not_repeated_for_each_position(spark, small_dir):
    plan = jobs.employee_value_at_risk(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    by_employee = [line for line in plan.splitlines() if "Aggregate [employee_id" in line]
    assert by_employee and not any("changes" in line for line in by_employee)


def test_corrections_reach_later_trades_at_the_same_price(spark):
    px = prices(spark, [(1, "04/01/2021", 1, 1.0), (5, "04/01/2021", 1, 1.5), (5, "04/01/2021", 1, 1.5), (3, "04/01/2021", 1, 9.0),
                        (2, "06/01/2021", 1, 2.0), (6, "06/01/2021", 2, 1.0), (7, "06/01/2021", 2, 2.0)])
    inv = investments(spark, [
        trade(date="2021-01-03"), trade(date="2021-01-04", units=10.0), trade(date="2021-01-04", type="SwitchSellInvestment", units=4.0),
        trade(date="2021-01-05", type="SellInvestment", units=2.0), trade(date="2021-01-06"), trade(date="2022-01-05", fund=2, units=None)])
    found = performance.pricing_error_compensation(inv, px).orderBy("trade_date").collect()
    assert [(r.fund_id, str(r.trade_date), str(r.priced_on), r.units_bought, r.units_sold, r.amount_owed) for r in found] == [
        (1, "2021-01-04", "2021-01-04", 10, 4, -3), (1, "2021-01-05", "2021-01-04", 0, 2, 1), (2, "2022-01-05", "2021-01-06", 0, 0, 0)]


def update(id, trade_id, state, hour):
    at = dt.datetime(2021, 1, 4) + dt.timedelta(hours=hour)
    known = {"update_id": id, "investment_id": trade_id, "state": state, "recorded_at": at}
    return tuple(known.get(name) for name in TRADE_UPDATES.names)


def test_alerts_come_and_go_in_any_order(spark, tmp_out):
    feed = [update(1, 1, "created", 0), update(2, 2, "created", 0), update(3, 3, "created", 100), update(4, 4, "rejected", 1),
            update(5, 1, "completed", 121), update(6, 2, "completed", 60), update(7, 3, "in_progress", 90)]
    first, second = TradeAlerts(spark, f"{tmp_out}/a"), TradeAlerts(spark, f"{tmp_out}/b")
    first.add(updates(spark, feed[:5]), 0)
    assert {r.investment_id for r in first.stalled().collect()} == {1, 2}  # 2 without another update of its own
    for _ in range(2):  # replayed
        first.add(updates(spark, feed[5:]), 1)
    for batch, row in enumerate(reversed(feed)):
        second.add(updates(spark, [row]), batch)
    assert [r.investment_id for r in first.stalled().collect()] == [1]  # the alert of 2 is withdrawn
    assert first.stalled().collect() == second.stalled().collect()


def test_alert_stream_goes_on_after_a_stop(spark, small_dir, tmp_out):
    once = jobs.stalled_trade_alerts(spark, small_dir, tmp_out).orderBy("investment_id").collect()
    again = jobs.stalled_trade_alerts(spark, small_dir, tmp_out).orderBy("investment_id").collect()
    assert once == again
    seen = defaultdict(list)
    for r in read_table(spark, small_dir, "trade_updates").collect():
        seen[r.investment_id].append((r.recorded_at, r.state))
    now, expected = max(at for rows in seen.values() for at, _ in rows), []
    for trade_id, rows in sorted(seen.items()):
        opened = min((at for at, state in rows if state in ("created", "in_progress")), default=None)
        if opened:
            decided = min((at for at, state in rows if state in ("completed", "rejected") and at >= opened), default=None)
            if (decided or now) - opened > dt.timedelta(hours=120):
                expected.append((trade_id, opened, decided))
    assert [tuple(r) for r in once] == expected


def plain_fit(rows, controls):
    """The same fit with a column for every industry and region."""
    y = np.log([r[3] for r in rows])
    columns = [np.ones(len(rows)), np.array([r[1].strip().lower() == "female" for r in rows], float)]
    for at in [i for i, c in ((5, "industry"), (2, "region")) if c in controls]:
        columns += [np.array([r[at] == value for r in rows], float) for value in {r[at] for r in rows}]
    if "dob" in controls:
        columns.append(np.array([r[4] for r in rows], float) / 1000)
    x = np.column_stack(columns)
    b, _, rank, _ = np.linalg.lstsq(x, y, rcond=1e-10)
    rest = ((y - x @ b) ** 2).sum() / (len(rows) - rank)
    return (1 - math.exp(b[1])) * 100, math.sqrt(rest * np.linalg.pinv(x.T @ x, rcond=1e-10)[1, 1])


def test_adjusted_gap_equals_a_fit_with_all_columns(spark):
    made = np.random.default_rng(2)
    rows = [(i, ["Female", " male"][int(made.integers(2))], [None, "North", "South"][int(made.integers(3))],
             int(made.integers(20_000, 90_000)), int(made.integers(20_000, 40_000)), [None, "a", "b, c", "d", "e"][int(made.integers(5))])
            for i in range(300)]
    odd = [(900, "Female", "North", 0, 1, "a"), (901, None, "North", 5, 1, "a"), (902, "Male", "North", 5, None, "a"), rows[0]]
    table = employees(spark, [*rows, *odd])
    found = {r.controls: r for r in adjusted_gap.adjusted_pay_gap(spark, table).collect()}
    assert list(found) == ["none", "industry", "industry, region", "industry, region, dob"]
    for controls, r in found.items():
        assert r.staff == 300 and (r.gap_percent, r.standard_error) == pytest.approx(plain_fit(rows, controls), rel=1e-6)


def test_adjusted_gap_is_null_where_staff_do_not_tell(spark):
    assert [tuple(r)[1:] for r in adjusted_gap.adjusted_pay_gap(spark, employees(spark, [])).collect()] == [(0, None, None)] * 4
    apart = employees(spark, [(1, "Female", "x", 10, 1, "a"), (2, "Male", "x", 20, 2, "b")])
    found = adjusted_gap.adjusted_pay_gap(spark, apart).collect()
    assert (found[0].gap_percent, found[0].standard_error) == (pytest.approx(50), None)
    assert all(r.gap_percent is None for r in found[1:])
