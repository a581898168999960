"""Forecast of pay gaps and restated fund reports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from fundlens.plans import feed, forecast, restatement
from fundlens.plans.prices import clean_prices
from fundlens.sources.tables import read_table

from builders import funds, investments, prices, trade, updates


def test_later_filings_change_no_forecast(spark, data_root, tmp_out):
    filings = read_table(spark, os.path.join(data_root, "sf0.01"), "pay_gap_returns")
    def predicted(rows, name):
        df = forecast.forecast(spark, rows, [2023], f"{tmp_out}/{name}")
        return {r.employer_id: r.predicted_gap for r in df.collect()}

    known = filings.where("due_date < '2023-01-01'")
    changed = filings.withColumn("diff_mean_hourly_percent", F.when(F.year("due_date") < 2023, F.col("diff_mean_hourly_percent")).otherwise(99.0))
    every = predicted(filings, "all")
    assert every == pytest.approx(predicted(known, "known"), abs=1e-5)
    assert every == pytest.approx(predicted(changed, "changed"), abs=1e-5)


def test_without_pairs_to_learn_from_the_gap_stays(spark, small_dir, tmp_out):
    one_year = read_table(spark, small_dir, "pay_gap_returns").where("year(due_date) = 2022")
    rows = forecast.forecast(spark, one_year, [2023], tmp_out).collect()
    assert rows and all(r.predicted_gap == pytest.approx(r.previous_gap) and r.actual_gap is None for r in rows)


def test_a_new_sale_restates_and_an_empty_feed_does_not(spark, tmp_out):
    before = investments(spark, [trade(1, units=3.0)])
    after = investments(spark, [trade(1, units=3.0), trade(2, date="2021-01-05", type="SellInvestment", units=1.0),
                                trade(3, fund=2, date="2021-01-05", units=1.0)])
    clean = clean_prices(prices(spark, [(1, "04/01/2021", 1, 2.5)]))
    def restated(ledger, name):
        df = restatement.restate(before, ledger, clean, funds(spark), "2021-01-04", "2021-01-06", f"{tmp_out}/{name}")
        return sorted(tuple(r) for r in df.collect())

    first, second = dt.date(2021, 1, 4), dt.date(2021, 1, 5)
    assert restated(after, "a") == [(1, first, 3.0, 3.0, 2.5, 0.0), (1, second, 3.0, 2.0, 2.5, -2.5),
                                    (2, first, 0.0, 0.0, None, None), (2, second, 0.0, 1.0, None, None)]
    same = feed.trade_updates_merge(before, updates(spark, []))
    assert restated(same, "b") == [(1, first, 3.0, 3.0, 2.5, 0.0), (1, second, 3.0, 3.0, 2.5, 0.0)]

