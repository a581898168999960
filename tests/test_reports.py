import datetime as dt

from fundlens.plans import holdings, ledger, prices, reports, workforce

from builders import employees, funds, investments, prices as price_rows, trade

D = dt.date


def test_units_report_fills_quiet_days_from_last_row_and_leading_days_from_first(spark):
    inv = investments(spark, [
        trade(1, fund=1, emp=5, date="2021-01-05", units=3.0),
        trade(2, fund=2, emp=4, date="2021-01-05", units=7.0),
        trade(3, fund=9, emp=1, date="2021-01-07", units=2.0),
    ])
    net = ledger.net_trades(inv, funds(spark))
    out = reports.units_per_fund_per_employee(net, spark, D(2021, 1, 4), D(2021, 1, 9))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        # Leading quiet day copies the first row (fund 1).
        (D(2021, 1, 4), "Alpha", 3.0, 5),
        (D(2021, 1, 5), "Alpha", 3.0, 5),
        (D(2021, 1, 5), "Beta", 7.0, 4),
        # Quiet day repeats the previous active day's last row (highest fund id).
        (D(2021, 1, 6), "Beta", 7.0, 4),
        # Unknown fund 9 borrows its neighbour's name.
        (D(2021, 1, 7), "Beta", 2.0, 1),
        (D(2021, 1, 8), "Beta", 2.0, 1),
    ]


def test_no_trades_in_range_gives_one_null_row_per_day(spark):
    inv = investments(spark, [trade(1, date="2020-06-01")])
    net = ledger.net_trades(inv, funds(spark))
    out = reports.units_per_fund_per_employee(net, spark, D(2021, 1, 4), D(2021, 1, 7))
    assert sorted(tuple(r) for r in out.collect()) == [(D(2021, 1, d), None, None, None) for d in (4, 5, 6)]


def test_aum_report_repeats_friday_on_weekend_and_skips_weekend_trades(spark):
    inv = investments(spark, [
        trade(1, fund=1, emp=1, date="2021-01-08", units=2.0),
        trade(2, fund=1, emp=2, date="2021-01-08", units=3.0),
        trade(3, fund=2, emp=3, date="2021-01-09", units=5.0),
    ])
    px = prices.clean_prices(price_rows(spark, [(1, "08/01/2021", 1, 1.5), (2, "09/01/2021", 2, 2.0)]))
    net = ledger.net_trades(inv, funds(spark))
    aum = reports.aum_per_fund_per_day(net, px, spark, D(2021, 1, 8), D(2021, 1, 11))
    got = sorted(tuple(r) for r in aum.collect())
    assert got == [(D(2021, 1, d), 1, "Alpha", v) for d in (8, 9, 10) for v in (3.0, 4.5)]
    units = reports.units_per_fund_per_employee(net, spark, D(2021, 1, 8), D(2021, 1, 11))
    # The units report shows the Saturday trade on its own date.
    assert (D(2021, 1, 9), "Beta", 5.0, 3) in [tuple(r) for r in units.collect()]


def test_price_report_weekends_take_friday_and_highest_id_wins(spark):
    px = price_rows(spark, [
        (1, "08/01/2021", 1, 1.0), (5, "08/01/2021", 1, 1.25),   # later correction wins
        (2, "8/1/2021", 2, 9.0),                                  # not two-digit: unusable
        (3, "11/01/2021", 1, None),                               # null price: unusable
        (4, "2021-01-11", 1, 3.0),                                # ISO text: unusable
    ])
    out = prices.unit_price_per_fund_per_day(prices.clean_prices(px), spark, D(2021, 1, 8), D(2021, 1, 12))
    assert sorted(tuple(r) for r in out.collect()) == [(D(2021, 1, d), 1.25, 1) for d in (8, 9, 10)]
    missing = prices.missing_price_days(prices.clean_prices(px), spark, D(2021, 1, 8), D(2021, 1, 12))
    assert [tuple(r) for r in missing.collect()] == [(D(2021, 1, 11), D(2021, 1, 11))]


def test_latest_price_carries_forward_and_looks_back_before_start(spark):
    px = prices.clean_prices(price_rows(spark, [(1, "31/12/2020", 1, 2.0), (2, "06/01/2021", 1, 3.0)]))
    out = prices.latest_price(px, funds(spark, [(1, "Alpha"), (2, "Beta")]), spark, D(2021, 1, 4), D(2021, 1, 8))
    got = {(r.fund_id, r.price_date): (r.priced_on, r.unit_price) for r in out.collect()}
    assert got[(1, D(2021, 1, 4))] == (D(2020, 12, 31), 2.0)
    assert got[(1, D(2021, 1, 7))] == (D(2021, 1, 6), 3.0)
    assert got[(2, D(2021, 1, 5))] == (None, None)


def test_unknown_first_fund_takes_its_name_from_below_and_the_leading_day_copies_it(spark):
    inv = investments(spark, [
        trade(1, fund=0, emp=3, date="2021-01-05", units=1.0),
        trade(2, fund=1, emp=5, date="2021-01-05", units=3.0),
    ])
    net = ledger.net_trades(inv, funds(spark))
    out = reports.units_per_fund_per_employee(net, spark, D(2021, 1, 4), D(2021, 1, 6))
    got = sorted(tuple(r) for r in out.collect())
    assert got == [
        # Nothing above: every cell of the leading day comes from the rows below,
        # units and employee from fund 0's row, the name from fund 1's.
        (D(2021, 1, 4), "Alpha", 1.0, 3),
        (D(2021, 1, 5), "Alpha", 1.0, 3),
        (D(2021, 1, 5), "Alpha", 3.0, 5),
    ]


def test_turnover_averages_units_over_every_day_of_the_month(spark):
    inv = investments(spark, [
        trade(1, date="2020-12-10", units=10.0),  # opens the balance
        trade(2, date="2021-01-22", units=31.0), trade(2, date="2021-01-22", units=31.0),
        trade(3, date="2021-03-31", units=41.0, type="SellInvestment"),
        trade(4, fund=2, date="2021-02-15", units=14.0), trade(5, fund=2, date="2021-04-01", units=1.0)])
    got = {(r.fund_id, r.flow_month.month): tuple(r)[2:] for r in
           holdings.fund_turnover(inv, D(2021, 1, 1), D(2021, 4, 1)).collect()}
    assert got == {
        (1, 1): (31.0, 0.0, 20.0, 1.55),  # 10 held all month and 31 on 10 of its 31 days
        (1, 2): (0.0, 0.0, 41.0, 0.0),
        (1, 3): (0.0, 41.0, 41 * 30 / 31, 41 / (41 * 30 / 31)),
        (2, 1): (0.0, 0.0, 0.0, None), (2, 2): (14.0, 0.0, 7.0, 2.0), (2, 3): (0.0, 0.0, 14.0, 0.0)}


def test_savings_rate_counts_all_staff_each_year(spark):
    staff = employees(spark, [(1, " female", None, 100, None, None), (2, "Female", None, 200, None, None),
                              (2, "Female", None, 200, None, None), (3, "Male", None, 100, None, "IT"),
                              (4, "Male", None, 0, None, "IT")])
    inv = investments(spark, [
        trade(1, emp=1, date="2021-02-01", pennies=1000), trade(2, emp=1, date="2021-03-01", pennies=1000),
        trade(3, emp=4, date="2021-03-01", pennies=1000), trade(4, emp=3, date="2022-03-01", pennies=500),
        trade(5, emp=3, date="2022-03-01", pennies=500, type="SellInvestment"),
        trade(6, emp=3, date="2023-03-01", pennies=500, state="rejected")])
    assert {tuple(r) for r in workforce.savings_rate_by_gender(staff, inv).collect()} == {
        (2021, "Female", None, 2, 1, 150.0, 0.1, 0.2), (2021, "Male", "IT", 1, 0, 100.0, 0.0, None),
        (2022, "Female", None, 2, 0, 150.0, 0.0, None), (2022, "Male", "IT", 1, 1, 100.0, 0.05, 0.05)}
