import datetime as dt
import os

from pyspark.sql import functions as F

from fundlens.plans import feed, holdings, prices
from fundlens.sources.tables import read_table
from fundlens.streaming import feed as feed_stream
from fundlens.streaming import incremental

from builders import funds, investments, trade, updates
from builders import prices as fund_prices


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _write_chunks(updates, folder, bounds, first=0):
    """Split the feed by update_id into one Parquet file per chunk in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, (lo, hi) in enumerate(bounds, start=first):
        staging = os.path.join(folder + "-staging", str(i))
        part = updates.filter((F.col("update_id") >= lo) & (F.col("update_id") < hi))
        part.coalesce(1).write.parquet(staging)
        (name,) = [n for n in os.listdir(staging) if n.endswith(".parquet")]
        os.rename(os.path.join(staging, name), os.path.join(folder, f"chunk-{i:03d}.parquet"))


def test_stream_restarts_from_checkpoint_without_loss_or_double_apply(spark, small_dir, tmp_out):
    inv = read_table(spark, small_dir, "investments")
    upd = read_table(spark, small_dir, "trade_updates")
    lo, hi = upd.agg(F.min("update_id"), F.max("update_id")).first()
    cuts = [lo + (hi - lo + 1) * k // 4 for k in range(5)]
    bounds = list(zip(cuts[:-1], cuts[1:]))
    bounds[-1] = (bounds[-1][0], hi + 1)
    src, root = os.path.join(tmp_out, "feed"), os.path.join(tmp_out, "ledger")

    _write_chunks(upd, src, bounds[:2])
    feed_stream.run_feed(spark, inv, src, root, max_files_per_trigger=1)
    # Stop, then more of the feed lands and the job restarts from its checkpoint.
    _write_chunks(upd, src, bounds[2:], first=2)
    led = feed_stream.run_feed(spark, inv, src, root, max_files_per_trigger=1)

    assert _rows(led.ledger()) == _rows(feed.trade_updates_merge(inv, upd))
    whole = feed_stream.run_feed(spark, inv, os.path.join(small_dir, "trade_updates.parquet"),
                                 os.path.join(tmp_out, "one-run"))
    assert _rows(led.fund_flows()) == _rows(whole.fund_flows())
    assert _rows(led.state_counts()) == _rows(whole.state_counts())


def test_a_stop_during_any_write_loses_and_repeats_nothing(spark, small_dir, tmp_out):
    inv = read_table(spark, small_dir, "investments")
    upd = read_table(spark, small_dir, "trade_updates")
    led = feed_stream.FeedLedger(spark, os.path.join(tmp_out, "replay"), compact_every=2)
    led.initialise(inv)
    first, second = upd.filter("update_id % 2 = 0"), upd.filter("update_id % 2 = 1")
    led.apply_batch(first, 0)
    led.apply_batch(second, 1)

    def tables():
        return _rows(led.ledger()), _rows(led.fund_flows()), _rows(led.state_counts())

    whole = tables()
    assert whole[0] == _rows(feed.trade_updates_merge(inv, upd))
    for stopped in (["snapshots"], ["snapshots", "states"], ["snapshots", "states", "flows"],
                    ["snapshots", "states", "flows", "changes"]):
        for table in stopped:
            # What a stop leaves behind: some files of the folder, without the mark of a complete write.
            folder = os.path.join(led.root, table, max(n for n in os.listdir(os.path.join(led.root, table)) if n.endswith("stream-1")))
            os.remove(os.path.join(folder, "_SUCCESS"))
            os.remove(os.path.join(folder, min(n for n in os.listdir(folder) if n.startswith("part"))))
        led.apply_batch(second, 1)
        assert tables() == whole
    led.merge(upd)
    assert tables() == whole


def test_merges_by_hand_and_batches_of_the_stream_mix_without_loss(spark, small_dir, tmp_out):
    inv = read_table(spark, small_dir, "investments")
    upd = read_table(spark, small_dir, "trade_updates")
    mixed = feed_stream.FeedLedger(spark, os.path.join(tmp_out, "mixed"), compact_every=3)
    mixed.initialise(inv)
    mixed.merge(upd.filter("update_id % 4 = 0"))
    mixed.apply_batch(upd.filter("update_id % 4 = 1"), 0)
    mixed.merge(upd.filter("update_id % 4 = 2"))
    mixed.apply_batch(upd.filter("update_id % 4 = 3"), 1)
    mixed.apply_batch(upd.filter("update_id % 4 = 3"), 1)
    once = feed_stream.FeedLedger(spark, os.path.join(tmp_out, "once"))
    once.initialise(inv)
    once.apply_batch(upd, 0)
    assert _rows(mixed.ledger()) == _rows(feed.trade_updates_merge(inv, upd))
    assert _rows(mixed.fund_flows()) == _rows(once.fund_flows())
    assert _rows(mixed.state_counts()) == _rows(once.state_counts())


def test_a_batch_looks_up_its_own_trades_before_anything_is_merged(spark, small_dir, tmp_out):
    upd = read_table(spark, small_dir, "trade_updates")
    led = feed_stream.FeedLedger(spark, tmp_out)
    led.initialise(read_table(spark, small_dir, "investments"), totals=False)
    led.merge(upd.filter("update_id % 2 = 0"))
    plan = led.state(ids=upd.select("investment_id").withColumnRenamed("investment_id", "id"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 2 and plan.index("FullOuter") < plan.index("LeftSemi")


def test_both_totals_come_from_one_read_of_the_ledger(spark, small_dir, tmp_out, monkeypatch):
    inv, upd = read_table(spark, small_dir, "investments"), read_table(spark, small_dir, "trade_updates")
    seen, read = spark.sparkContext.accumulator(0), feed_stream.FeedLedger._read

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    def counting(ledger, table, changes):
        rows = read(ledger, table, changes)
        return rows.mapInArrow(counted, rows.schema) if table == "snapshots" else rows

    monkeypatch.setattr(feed_stream.FeedLedger, "_read", counting)
    led, trades = feed_stream.FeedLedger(spark, tmp_out), inv.select("id").distinct().count()
    led.initialise(inv)
    assert seen.value == trades
    led.apply_batch(upd, 0)
    assert seen.value == 2 * trades


def test_totals_of_trades_with_empty_and_odd_fields(spark, tmp_out):
    # Made-up trades with missing and unknown values.
    day = dt.date(2021, 1, 4)
    led = feed_stream.FeedLedger(spark, tmp_out)
    led.initialise(investments(spark, [
        trade(1, units=2.0), trade(1, units=2.0), trade(2, units=None), trade(3, fund=None, type="SellInvestment"), trade(4, type="Gift"),
        trade(5, type=None), trade(6, date="2021-02-30"), trade(7, date=None), trade(8, state=None), trade(9, state="rejected")]))
    assert set(led.fund_flows().collect()) == {(1, day, 2.0, 2), (None, day, -1.0, 1)}
    assert set(led.state_counts().collect()) == {("completed", 7), (None, 1), ("rejected", 1)}
    at = dt.datetime(2021, 1, 6)
    led.apply_batch(updates(spark, [(1, 1, "rejected", None, None, None, None, None, None, at),
                                    (2, 3, None, 2, "2021-01-05", None, None, None, None, at),
                                    (3, 10, "created", None, None, None, None, None, None, at)]), 0)
    assert set(led.fund_flows().collect()) == {(1, day, 0.0, 1), (2, dt.date(2021, 1, 5), -1.0, 1)}
    assert set(led.state_counts().collect()) == {("completed", 6), (None, 1), ("rejected", 2), ("created", 1)}


def test_late_update_does_not_override_a_newer_one(spark):
    # Made-up ledger row and feed updates.
    inv = spark.createDataFrame([(1, "created", 1, "2021-01-04", "BuyInvestment", 1.0, 100, 10)],
                                "id bigint, state string, fund_id bigint, fund_price_on string, type string, "
                                "fund_units double, amount_pennies bigint, employee_id bigint")
    schema = ("update_id bigint, investment_id bigint, recorded_at timestamp, state string, fund_id bigint, "
              "fund_price_on string, type string, fund_units double, amount_pennies bigint, employee_id bigint")
    newer = (2, 1, dt.datetime(2021, 1, 6), "completed", None, None, None, 5.0, None, None)
    late = (3, 1, dt.datetime(2021, 1, 5), "rejected", None, None, None, 9.0, None, None)
    upd = spark.createDataFrame([newer, late], schema)
    got = feed.trade_updates_merge(inv, upd.select(*[c.split()[0] for c in schema.split(", ")])).first()
    assert (got["state"], got["fund_units"]) == ("completed", 5.0)


def test_incremental_run_replaces_reruns_resumes_and_equals_the_full_report(spark, small_dir, tmp_out):
    inv, funds = read_table(spark, small_dir, "investments"), read_table(spark, small_dir, "funds")
    clean = prices.clean_prices(read_table(spark, small_dir, "fund_prices"))
    start, end = dt.date(2021, 3, 1), dt.date(2021, 3, 15)
    store = os.path.join(tmp_out, "aum")
    # Days out of order, one of them twice.
    for day in (dt.date(2021, 3, 5), dt.date(2021, 3, 1), dt.date(2021, 3, 5)):
        incremental.run_day(inv, clean, funds, day, store, end)
    assert incremental.first_missing_day(spark, store, start, end) == dt.date(2021, 3, 2)
    runs = incremental.resume(spark, inv, clean, funds, start, end, store, days_per_run=1, max_runs=2)
    assert runs == 2
    assert incremental.first_missing_day(spark, store, start, end) == dt.date(2021, 3, 4)
    incremental.resume(spark, inv, clean, funds, start, end, store, days_per_run=1)
    assert incremental.first_missing_day(spark, store, start, end) is None
    full = holdings.daily_fund_aum(inv, clean, funds, start, end)
    assert _rows(incremental.read_store(spark, store)) == _rows(full)


def test_incremental_run_counts_late_trades_and_new_funds(spark, tmp_out):
    # Made-up ledger: after the first day is stored, a trade dated before it and one in a new fund arrive.
    day = dt.date(2021, 3, 2)
    columns = ("id bigint, state string, fund_id bigint, fund_price_on string, type string, fund_units double, "
               "amount_pennies bigint, employee_id bigint")
    first = [(1, "completed", 1, "2021-03-01", "BuyInvestment", 10.0, 100, 1)]
    late = [(2, "completed", 1, "2021-02-26", "BuyInvestment", 5.0, 50, 1),
            (3, "completed", 2, "2021-02-26", "BuyInvestment", 7.0, 70, 1)]
    funds = spark.createDataFrame([(1, "one"), (2, "two")], "id bigint, fund_name string")
    prices = spark.createDataFrame([(1, dt.date(2021, 2, 26), 2.0), (2, dt.date(2021, 2, 26), 3.0)],
                                   "fund_id bigint, price_date date, unit_price double")
    store, end = tmp_out + "/store", dt.date(2021, 3, 5)
    incremental.run_day(spark.createDataFrame(first, columns), prices, funds, day - dt.timedelta(days=1), store, end)
    incremental.run_day(spark.createDataFrame(first + late, columns), prices, funds, day, store, end)
    held = {r.fund_id: r.units_held for r in incremental.read_store(spark, store).where(f"holding_date = '{day}'").collect()}
    assert held == {1: 15.0, 2: 7.0}


def test_runs_that_follow_one_another_read_the_ledger_once(spark, tmp_out):
    # Made-up ledger of three trades.
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    ledger = investments(spark, [trade(date="2021-03-01"), trade(date="2021-03-02", units=2.0), trade(date="2021-03-03", fund=2)])
    px = prices.clean_prices(fund_prices(spark, [(1, "01/03/2021", 1, 1.0)]))
    runs = incremental.resume(spark, ledger.mapInPandas(counted, ledger.schema), px, funds(spark), dt.date(2021, 3, 1),
                              dt.date(2021, 3, 5), tmp_out + "/store")
    assert (runs, seen.value) == (4, 3)
    assert incremental.read_store(spark, tmp_out + "/store").where("holding_date = '2021-03-04' and fund_id = 1").first().aum == 3
