"""Approximate queries against exact answers computed by DuckDB, within the
allowed error of each estimate."""

import math
import os

import pytest

from fundlens import jobs
from fundlens.plans import model
from fundlens.sources.tables import read_table

from compare import duck

FOLDERS = ["sf0.01", "odd"]

SETTLED_TRADES = "(SELECT DISTINCT * FROM investments WHERE state = 'completed')"


def _within_rank(value, ordered, q):
    """True when ``value`` occurs in ``ordered`` at a rank within 1% of n
    (at least one position) of the exact rank ceil(q * n)."""
    n = len(ordered)
    target = max(1, math.ceil(q * n))
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_investors_within_five_percent(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["fund_id"]: r["investors"] for r in jobs.approx_distinct_investors(spark, d).collect()}
    exact = dict(duck(d).sql(f"SELECT fund_id, COUNT(DISTINCT employee_id) FROM {SETTLED_TRADES} "
                             "GROUP BY fund_id").fetchall())
    assert set(got) == set(exact)
    for fund, n in exact.items():
        assert abs(got[fund] - n) <= (5 if n < 100 else 0.05 * n), fund


@pytest.mark.parametrize("folder", FOLDERS)
def test_trade_size_quantiles_are_actual_values_near_the_exact_rank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["fund_id"]: r for r in jobs.approx_trade_size_quantiles(spark, d).collect()}
    rows = duck(d).sql(f"SELECT fund_id, fund_units FROM {SETTLED_TRADES} WHERE type = 'BuyInvestment' "
                       "AND fund_units IS NOT NULL").fetchall()
    by_fund = {}
    for fund, units in rows:
        by_fund.setdefault(fund, []).append(units)
    assert set(got) == set(by_fund)
    for fund, values in by_fund.items():
        values.sort()
        r = got[fund]
        assert r["buys"] == len(values)
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _within_rank(r[col], values, q), (fund, col)


@pytest.mark.parametrize("folder", FOLDERS)
def test_salary_quantiles_are_actual_values_near_the_exact_rank(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    got = {r["gender"]: r for r in jobs.approx_salary_quantiles(spark, d).collect()}
    rows = duck(d).sql("""
        SELECT COALESCE(CASE lower(regexp_replace(gender, '^\\s+|\\s+$', '', 'g'))
                        WHEN 'female' THEN 'Female' WHEN 'male' THEN 'Male'
                        WHEN 'non-binary' THEN 'Non-binary' END, 'Unknown') AS g, salary
        FROM (SELECT DISTINCT * FROM employees) WHERE salary IS NOT NULL""").fetchall()
    by_gender = {}
    for g, s in rows:
        by_gender.setdefault(g, []).append(s)
    assert set(got) == set(by_gender)
    for g, values in by_gender.items():
        values.sort()
        for col, q in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            assert _within_rank(got[g][col], values, q), (g, col)


def test_train_share_is_near_eighty_percent_overall_and_per_size_code(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    split = {tuple(r[:3]): r[3] for r in jobs.train_test_split(spark, d).collect()}
    complete = model.complete_rows(read_table(spark, d, "pay_gap_returns"))
    codes = {tuple(r[:3]): r[3] for r in
             complete.select("employer_id", "due_date", "date_submitted", "employer_size").collect()}
    n = len(split)
    assert n >= 100
    share = sum(v == "train" for v in split.values()) / n
    assert abs(share - 0.8) <= 3 / math.sqrt(n)
    per_code = {}
    for key, code in codes.items():
        per_code.setdefault(code, []).append(split[key] == "train")
    for code, flags in per_code.items():
        if len(flags) >= 100:
            assert abs(sum(flags) / len(flags) - 0.8) <= 3 / math.sqrt(len(flags)), code
