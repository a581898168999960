"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (one ``<name>.parquet`` per table) and returns a DataFrame.

The defaults below are the scheme's standard run: reports over
2021-01-04 to 2024-01-01 (end excluded) and valuations on 2023-12-29.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession

from fundlens.plans import (adjusted_gap, feed, filings, forecast, gains, holdings, lapse, ledger, model, performance, prices,
                            quality, reports, restatement, run, workforce)
from fundlens.session import report_dir, work_dir
from fundlens.sources import ingest
from fundlens.sources.tables import read_actual, read_table, table_path
from fundlens.sources.versions import current_version, new_version, publish
from fundlens.streaming import alerts, incremental
from fundlens.streaming import feed as feed_stream

REPORT_START = dt.date(2021, 1, 4)
REPORT_END = dt.date(2024, 1, 1)
VALUATION_DATE = dt.date(2023, 12, 29)
TOP_K = 10


def _t(spark: SparkSession, data_dir: str, *names: str):
    return [read_table(spark, data_dir, n) for n in names]


def _clean_prices(spark, data_dir):
    return prices.clean_prices(read_table(spark, data_dir, "fund_prices"))


def _written(spark: SparkSession, found: DataFrame, name: str) -> DataFrame:
    """Rows that several steps read, written once, so that their own inputs are read only here."""
    path = work_dir(spark, name)
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def _netted(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, net_trades(spark, data_dir), "net_trades")


# Ledger ---------------------------------------------------------------------------

def trade_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, funds = _t(spark, data_dir, "investments", "funds")
    return ledger.trade_type_totals(inv, funds)


def net_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, funds = _t(spark, data_dir, "investments", "funds")
    return ledger.net_trades(inv, funds)


def signed_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.signed_flows(read_table(spark, data_dir, "investments"))


def monthly_fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.monthly_fund_flows(read_table(spark, data_dir, "investments"))


def fund_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.fund_turnover(read_table(spark, data_dir, "investments"), dt.date(2021, 1, 1), REPORT_END)


def fund_aum_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    inv = read_table(spark, data_dir, "investments")
    return holdings.fund_aum_bridge(inv, _clean_prices(spark, data_dir), dt.date(2021, 1, 1), REPORT_END)


def realised_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return gains.realised_gains(read_table(spark, data_dir, "investments"), _clean_prices(spark, data_dir))


def employee_annual_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.annual_returns(read_table(spark, data_dir, "investments"), _clean_prices(spark, data_dir), VALUATION_DATE)


def employee_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses over the weekdays of the standard run, of which the eighth-worst leaves under 1% of days worse."""
    inv = read_table(spark, data_dir, "investments")
    return performance.value_at_risk(spark, inv, _clean_prices(spark, data_dir), REPORT_START, VALUATION_DATE)


def pricing_error_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.pricing_error_compensation(*_t(spark, data_dir, "investments", "fund_prices"))


def saver_lapse_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Who will buy nothing in the last quarter of 2023; the model and its error are published."""
    return lapse.lapse_forecast(spark, read_table(spark, data_dir, "investments"), dt.date(2023, 10, 1),
                                out_dir or report_dir(spark, "saver_lapse_forecast"))


def fund_flows_by_holder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, emp = _t(spark, data_dir, "investments", "employees")
    return ledger.fund_flows_by_holder_profile(inv, emp)


def trade_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.trade_rejection_rate(read_table(spark, data_dir, "investments"))


def join_trades_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, emp = _t(spark, data_dir, "investments", "employees")
    return ledger.join_trades_employees(inv, emp)


def orphan_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, funds, emp = _t(spark, data_dir, "investments", "funds", "employees")
    return ledger.orphan_trades(inv, funds, emp)


def weekend_dated_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.weekend_dated_trades(read_table(spark, data_dir, "investments"))


def unpriced_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.unpriced_trades(read_table(spark, data_dir, "investments"), _clean_prices(spark, data_dir))


def amount_units_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.amount_units_mismatch(read_table(spark, data_dir, "investments"), _clean_prices(spark, data_dir))


def switch_leg_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.switch_leg_matching(read_table(spark, data_dir, "investments"), _clean_prices(spark, data_dir))


def fund_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.fund_switch_matrix(read_table(spark, data_dir, "investments"), _clean_prices(spark, data_dir))


def stratified_trade_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.stratified_trade_sample(read_table(spark, data_dir, "investments"), 0.01, 42)


def approx_distinct_investors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.approx_distinct_investors(read_table(spark, data_dir, "investments"))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.approx_trade_size_quantiles(read_table(spark, data_dir, "investments"))


# Prices ---------------------------------------------------------------------------

def fund_prices_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_prices(spark, data_dir).select("fund_id", "price_date", "unit_price", "price_id")


def unit_price_per_fund_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.unit_price_per_fund_per_day(_clean_prices(spark, data_dir), spark, REPORT_START, REPORT_END)


def check_price_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.missing_price_days(_clean_prices(spark, data_dir), spark, REPORT_START, REPORT_END)


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    funds = read_table(spark, data_dir, "funds")
    return prices.latest_price(_clean_prices(spark, data_dir), funds, spark, REPORT_START, REPORT_END)


def daily_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.daily_price_returns(_clean_prices(spark, data_dir))


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.rolling_price_volatility(_clean_prices(spark, data_dir), 20)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.max_drawdown(_clean_prices(spark, data_dir))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.stale_prices(_clean_prices(spark, data_dir), 5)


def missing_fund_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.missing_fund_prices(_clean_prices(spark, data_dir), spark)


def duplicate_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.duplicate_price_conflicts(read_table(spark, data_dir, "fund_prices"))


# Holdings -------------------------------------------------------------------------

def daily_fund_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.daily_fund_holdings(read_table(spark, data_dir, "investments"), REPORT_START, REPORT_END)


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.holding_periods(read_table(spark, data_dir, "investments"), REPORT_START, REPORT_END)


def negative_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.negative_holdings(read_table(spark, data_dir, "investments"))


def daily_fund_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, funds = _t(spark, data_dir, "investments", "funds")
    return holdings.daily_fund_aum(inv, _clean_prices(spark, data_dir), funds, REPORT_START, REPORT_END)


def daily_scheme_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.daily_scheme_aum(daily_fund_aum(spark, data_dir), spark, REPORT_START, REPORT_END)


def employee_portfolio_value(spark: SparkSession, data_dir: str) -> DataFrame:
    inv = read_table(spark, data_dir, "investments")
    return holdings.employee_portfolio_value(inv, _clean_prices(spark, data_dir), VALUATION_DATE)


def position_cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    inv = read_table(spark, data_dir, "investments")
    return holdings.position_cost_basis(inv, _clean_prices(spark, data_dir), VALUATION_DATE)


def top_holders_per_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.top_holders_per_fund(read_table(spark, data_dir, "investments"), VALUATION_DATE, TOP_K)


def fund_holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return holdings.fund_holder_concentration(read_table(spark, data_dir, "investments"), VALUATION_DATE, TOP_K)


def aum_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, emp = _t(spark, data_dir, "investments", "employees")
    return holdings.aum_by_gender(inv, _clean_prices(spark, data_dir), emp, VALUATION_DATE)


def monthly_employee_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, funds = _t(spark, data_dir, "investments", "funds")
    return holdings.monthly_employee_statements(inv, _clean_prices(spark, data_dir), funds, spark,
                                                dt.date(2021, 1, 1), dt.date(2023, 12, 1))


# Daily reports --------------------------------------------------------------------

def units_per_fund_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_per_fund_per_employee(_netted(spark, data_dir), spark, REPORT_START, REPORT_END)


def aum_per_fund_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aum_per_fund_per_day(_netted(spark, data_dir), _clean_prices(spark, data_dir), spark,
                                        REPORT_START, REPORT_END)


# Workforce ------------------------------------------------------------------------

def salary_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.salary_by_gender(read_table(spark, data_dir, "employees"))


def industry_gender_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.industry_gender_headcount(read_table(spark, data_dir, "employees"))


def pay_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.pay_gap_summary(read_table(spark, data_dir, "employees"))


def pay_gap_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.pay_gap_decomposition(read_table(spark, data_dir, "employees"))


def female_majority_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.female_majority_sectors(read_table(spark, data_dir, "employees"))


def industry_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.industry_pay_gap(read_table(spark, data_dir, "employees"))


def employer_pay_gap_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.employer_pay_gap_return(read_table(spark, data_dir, "employees"))


def savings_rate_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, inv = _t(spark, data_dir, "employees", "investments")
    return workforce.savings_rate_by_gender(emp, inv)


def investment_participation_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    emp, inv = _t(spark, data_dir, "employees", "investments")
    return workforce.investment_participation_by_gender(emp, inv)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.approx_salary_quantiles(read_table(spark, data_dir, "employees"))


def employees_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.clean_employees(read_table(spark, data_dir, "employees"))


# Public filings -------------------------------------------------------------------

def pay_gap_returns_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    f = filings.latest_filings(read_table(spark, data_dir, "pay_gap_returns"))
    return f.select("employer_id", "due_date", "date_submitted", "employer_name", "employer_size",
                    "diff_mean_hourly_percent", "diff_median_hourly_percent")


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjusted_gap.adjusted_pay_gap(spark, read_table(spark, data_dir, "employees"))


def pay_gap_by_employer_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.pay_gap_by_employer_size(read_table(spark, data_dir, "pay_gap_returns"))


def late_submission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.late_submission_rate(read_table(spark, data_dir, "pay_gap_returns"))


def pay_gap_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.pay_gap_year_over_year(read_table(spark, data_dir, "pay_gap_returns"))


def pay_gap_peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.pay_gap_peer_benchmark(read_table(spark, data_dir, "pay_gap_returns"))


def pay_gap_quartile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.pay_gap_quartile_profile(read_table(spark, data_dir, "pay_gap_returns"))


# Ingestion ------------------------------------------------------------------------



def investments_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, funds, emp = _t(spark, data_dir, "investments", "funds", "employees")
    return ingest.ingest_investments(inv, funds, emp, work_dir(spark, "investments_ingest"))


def fund_prices_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_fund_prices(read_table(spark, data_dir, "fund_prices"), work_dir(spark, "fund_prices_ingest"))


def employees_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_employees(read_table(spark, data_dir, "employees"), work_dir(spark, "employees_ingest"))


def pay_gap_returns_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ingest.ingest_pay_gap_returns(read_table(spark, data_dir, "pay_gap_returns"),
                                           work_dir(spark, "pay_gap_returns_ingest"))
    return latest.select("employer_id", "due_date", "date_submitted", "employer_name", "employer_size",
                         "diff_mean_hourly_percent", "diff_median_hourly_percent")


# Change feed ----------------------------------------------------------------------

LEDGER_AS_OF = dt.datetime(2022, 6, 30, 23, 59, 59, 999999, tzinfo=dt.timezone.utc)


def trade_updates_merge(spark: SparkSession, data_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Merge the feed into the ledger stored at ``ledger_dir`` and return the stored
    result. A ledger that isn't there yet starts from the folder's trades."""
    inv, upd = _t(spark, data_dir, "investments", "trade_updates")
    stored = feed_stream.FeedLedger(spark, ledger_dir or work_dir(spark, "trade_updates_merge"))
    stored.initialise(inv, totals=False)
    stored.merge(upd)
    return stored.ledger()


def ledger_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    inv, upd = _t(spark, data_dir, "investments", "trade_updates")
    return feed.ledger_as_of(inv, upd, LEDGER_AS_OF)


def _streamed_ledger(spark: SparkSession, data_dir: str, name: str) -> feed_stream.FeedLedger:
    inv = read_table(spark, data_dir, "investments")
    return feed_stream.run_feed(spark, inv, table_path(data_dir, "trade_updates"), work_dir(spark, name))


def trade_updates_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_ledger(spark, data_dir, "trade_updates_stream_merge").ledger()


def streaming_fund_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_ledger(spark, data_dir, "streaming_fund_flows").fund_flows()


def streaming_trade_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _streamed_ledger(spark, data_dir, "streaming_trade_state_counts").state_counts()


def stalled_trade_alerts(spark: SparkSession, data_dir: str, alerts_dir: str | None = None) -> DataFrame:
    """Trades undecided for over five days, after the feed is drained; ``alerts_dir`` keeps what was read for the next run."""
    found = alerts.TradeAlerts(spark, alerts_dir or work_dir(spark, "stalled_trade_alerts"))
    found.run(feed_stream.feed_stream(spark, table_path(data_dir, "trade_updates"))).awaitTermination()
    return found.stalled()


# Report run and checks ------------------------------------------------------------

INPUT_TABLES = ("investments", "fund_prices", "funds", "employees")


def aum_report_run(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END,
                   out_dir: str | None = None, file_format: str = "parquet") -> DataFrame:
    """Publish the five reports in ``out_dir``, in place of earlier ones there; by default in the session's report folder."""
    return run.run_reports(spark, run.read_inputs(spark, data_dir, file_format), start, end,
                           out_dir or report_dir(spark, "aum_report_run"))


def aum_restatement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The daily fund report before and after the change feed, published side by side and compared."""
    inv, upd, funds = _t(spark, data_dir, "investments", "trade_updates", "funds")
    return restatement.restate(inv, feed.trade_updates_merge(inv, upd), _clean_prices(spark, data_dir), funds, REPORT_START,
                               REPORT_END, out_dir or report_dir(spark, "aum_restatement"))


def report_csv_export(spark: SparkSession, data_dir: str, start=REPORT_START, end=REPORT_END,
                      out_dir: str | None = None, file_format: str = "parquet") -> DataFrame:
    """The same reports as CSV files, read back and compared."""
    return run.export_csv(spark, run.read_inputs(spark, data_dir, file_format), start, end,
                          out_dir or report_dir(spark, "report_csv_export"))


def input_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {n: read_actual(spark, data_dir, n) for n in INPUT_TABLES}
    return quality.input_data_checks(spark, tables, REPORT_START, REPORT_END)


def output_report_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    built = run.build_reports(spark, run.read_inputs(spark, data_dir), REPORT_START, REPORT_END)
    return quality.output_report_checks(spark, built["units_per_fund_per_employee"],
                                        built["unit_price_per_fund_per_day"], built["aum_per_fund_per_day"],
                                        REPORT_START, REPORT_END)


def daily_aum_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first days one at a time, rerun the first (replacing it), then
    resume at the first missing day, a month per run, to the end."""
    inv, funds = _t(spark, data_dir, "investments", "funds")
    flows = _written(spark, holdings.fund_flows(inv), "fund_flows")
    clean = _written(spark, _clean_prices(spark, data_dir), "clean_prices")
    store = work_dir(spark, "daily_aum_incremental_run")
    incremental.resume_with(spark, flows, clean, funds, REPORT_START, REPORT_END, store, days_per_run=1, max_runs=2)
    incremental.run_days(flows, clean, funds, REPORT_START, REPORT_START, store, REPORT_END)
    incremental.resume_with(spark, flows, clean, funds, REPORT_START, REPORT_END, store, days_per_run=31)
    return incremental.read_store(spark, store)


# Pay-gap model --------------------------------------------------------------------

def _filings(spark, data_dir):
    return read_table(spark, data_dir, "pay_gap_returns")


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.select_features(_filings(spark, data_dir))


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.ordinal_codes(_filings(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.drop_incomplete(_filings(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.train_test_split(_filings(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _filings(spark, data_dir)
    return model.moments(model.drop_incomplete(f), model.feature_names(f.columns))


def fit_pay_gap_model(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _filings(spark, data_dir)
    fitted = model.fit_least_absolute(model.drop_incomplete(f), model.feature_names(f.columns))
    return spark.createDataFrame(fitted.coefficients(), "term string, coefficient double")


def fit_pay_gap_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _filings(spark, data_dir)
    rows = model.drop_incomplete(f)
    fitted = model.fit_least_squares(rows, model.feature_names(f.columns))
    return model.fit_summary(rows, fitted)


def _model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the models trained on a folder's filings are published."""
    return report_dir(spark, f"pay_gap_model-{zlib.crc32(data_dir.encode()):08x}")


def pay_gap_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model, publish it for ``predict_pay_gap`` and return its error per split."""
    path = new_version(spark, _model_dir(spark, data_dir))
    errors = model.train(spark, _filings(spark, data_dir), path)
    publish(spark, path)
    return errors


def _saved_model(spark: SparkSession, data_dir: str, path: str | None):
    """The model at ``path``, by default the newest one trained on the folder; if there is none, it is trained first."""
    if not path:
        try:
            path = current_version(spark, _model_dir(spark, data_dir))
        except FileNotFoundError:
            pay_gap_model_training(spark, data_dir)
            path = current_version(spark, _model_dir(spark, data_dir))
    return model.load_model(spark, path)


def pay_gap_model_residuals(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return model.residuals_by_year_and_size(*_saved_model(spark, data_dir, model_path), _filings(spark, data_dir))


def pay_gap_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each employer's gap in 2023 and 2024 as foreseen from the year before; models and error are published."""
    return forecast.forecast(spark, _filings(spark, data_dir), (2023, 2024), out_dir or report_dir(spark, "pay_gap_forecast"))


def predict_pay_gap(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    return model.predict(*_saved_model(spark, data_dir, model_path), _filings(spark, data_dir))
