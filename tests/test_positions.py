"""Positions and balances worked out by hand, and how often a report reads the ledger."""

import datetime as dt
import os

import pytest
from builders import employees, investments, prices, trade

from fundlens import jobs
from fundlens.plans import holdings, workforce
from fundlens.plans.prices import clean_prices


def day(n):
    return dt.date(2021, 1, n)


def test_cost_basis_counts_bought_and_switched_in_units(spark):
    inv = investments(spark, [
        trade(1, units=10.0, pennies=2000),                                     # 10 units at 2.00
        trade(2, type="SwitchBuyInvestment", units=30.0, pennies=0),            # 30 units at the day's 4.00
        trade(3, type="SellInvestment", units=20.0, pennies=9000),
        trade(4, type="SwitchBuyInvestment", units=5.0, pennies=0, date="2021-01-09", emp=11),  # unpriced Saturday
    ])
    px = clean_prices(prices(spark, [(1, "04/01/2021", 1, 4.0), (2, "11/01/2021", 1, 5.0)]))
    found = {r.employee_id: r for r in holdings.position_cost_basis(inv, px, day(12)).collect()}
    assert found[10].average_buy_price == pytest.approx((20 + 120) / 40)
    assert found[10].unrealised_gain == pytest.approx(20 * (5 - 3.5))
    assert found[11].market_value == 25 and found[11].average_buy_price is None and found[11].unrealised_gain is None


def test_holdings_before_within_and_after_the_range(spark):
    inv = investments(spark, [
        trade(1, fund=1, units=3.0, date="2020-12-30"), trade(2, fund=1, type="SellInvestment", units=1.0, date="2021-01-06"),
        trade(3, fund=2, units=5.0, date="2021-01-05"), trade(4, fund=3, units=7.0, date="2021-01-08")])
    found = holdings.daily_fund_holdings(inv, day(4), day(7), day(9)).collect()
    assert sorted((r.fund_id, r.holding_date.day, r.units_held) for r in found) == [
        (1, 4, 3.0), (1, 5, 3.0), (1, 6, 2.0), (2, 4, 0.0), (2, 5, 5.0), (2, 6, 5.0), (3, 4, 0.0), (3, 5, 0.0), (3, 6, 0.0)]
    periods = holdings.holding_periods(inv, day(4), day(7)).collect()
    assert sorted((r.fund_id, r.valid_from.day, r.valid_to.day, r.units_held) for r in periods) == [
        (1, 4, 5, 3.0), (1, 6, 6, 2.0), (2, 4, 4, 0.0), (2, 5, 6, 5.0)]
    assert holdings.daily_fund_holdings(inv, day(4), day(4)).isEmpty()


@pytest.mark.parametrize("staff", [0, 3, 10])
def test_own_return_divides_staff_by_salary_and_id(spark, staff):
    # Made-up staff: all on one salary but the last, every third a woman.
    made = [(i, "Female" if i % 3 == 0 else "Male", None, 30000 if i < staff else 20000) for i in range(1, staff + 1)]
    fields = {f.name: None for f in employees(spark, []).schema}
    rows = [tuple((fields | {"id": i, "gender": g, "industries": n, "salary": s}).values()) for i, g, n, s in made]
    row = workforce.employer_pay_gap_return(employees(spark, rows)).first()
    ordered = [g == "Female" for _, g, _, _ in sorted(made, key=lambda r: (r[3], r[0]))]
    parts = [ordered[q * staff // 4:(q + 1) * staff // 4] for q in range(4)]
    assert row.staff == staff
    assert [row[c] for c in row.asDict() if c.startswith("female")] == pytest.approx(
        [100 * sum(p) / len(p) if p else None for p in parts])


@pytest.mark.parametrize("report,reads", [(jobs.daily_fund_holdings, 1), (jobs.holding_periods, 1), (jobs.daily_fund_aum, 1),
                                          (jobs.monthly_employee_statements, 1),
                                          (jobs.units_per_fund_per_employee, 0)])  # from netted trades that it wrote
def test_reports_read_the_ledger_once(spark, report, reads):
    plan = report(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))._jdf.queryExecution().executedPlan()
    assert sum("Scan" in line and "investments.parquet" in line for line in plan.toString().splitlines()) == reads
