import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from fundlens import jobs
from fundlens.plans import quality, run
from fundlens.sources.csv import read_csv, write_csv
from fundlens.sources.tables import read_table

from builders import employees, funds, investments, prices, trade

D = dt.date


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trips_commas_quotes_newlines_spaces_and_nulls(spark, tmp_out):
    # Made-up awkward text values.
    data = [(1, "Plain"), (2, "Fund, with comma"), (3, 'Say "hi"'), (4, "two\nlines"), (5, "trailing "),
            (6, None), (7, ""), (8, " leading")]
    df = spark.createDataFrame(data, "id bigint, fund_name string")
    path = os.path.join(tmp_out, "names")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    # The empty string and null both write as an empty field; null is what reads back.
    want = [(i, None if v == "" else v) for i, v in data]
    assert _rows(back) == sorted(want, key=repr)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(path, "part-*"))))
    assert text.splitlines()[0] == "id,fund_name"
    assert '"Say ""hi"""' in text


def test_csv_write_replaces_earlier_files(spark, tmp_out):
    path = os.path.join(tmp_out, "again")
    write_csv(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, v string"), path)
    write_csv(spark.createDataFrame([(3, "c")], "id bigint, v string"), path)
    assert _rows(read_csv(spark, path, "id bigint, v string")) == [(3, "c")]


def test_input_checks_report_reordered_columns_and_unpriced_weekdays(spark):
    tables = {
        "investments": investments(spark, [trade(1)]),
        "fund_prices": prices(spark, [(1, "04/01/2021", 1, 1.0), (2, "06/01/2021", 1, 1.1),
                                      (3, "not a date", 1, 1.2)]),
        "funds": funds(spark).select("fund_name", "id"),
        "employees": employees(spark, [(10, "Female", "North", 30000, 1990, "Retail")]),
    }
    got = _rows(quality.input_data_checks(spark, tables, D(2021, 1, 4), D(2021, 1, 11)))
    assert got == sorted([("funds", "columns", "fund_name,id"),
                          ("fund_prices", "missing_weekday", "2021-01-05"),
                          ("fund_prices", "missing_weekday", "2021-01-07"),
                          ("fund_prices", "missing_weekday", "2021-01-08")], key=repr)


def test_output_checks_report_missing_days_and_negative_units(spark):
    units = spark.createDataFrame([(D(2021, 1, 4), -1.0), (D(2021, 1, 6), 2.0)],
                                  "date date, number_of_units_held double")
    price = spark.createDataFrame([(D(2021, 1, 4),), (D(2021, 1, 5),), (D(2021, 1, 6),)], "date date")
    got = _rows(quality.output_report_checks(spark, units, price, price, D(2021, 1, 4), D(2021, 1, 7)))
    assert got == sorted([("units_per_fund_per_employee", "missing_day", "2021-01-05"),
                          ("units_per_fund_per_employee", "negative_units", "2021-01-04")], key=repr)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return {n: read_table(spark, small_dir, n) for n in ("investments", "fund_prices", "funds", "employees")}


def test_report_run_replaces_on_rerun_and_fails_on_empty_range_or_bad_columns(spark, inputs, tmp_out):
    out = os.path.join(tmp_out, "run")
    start, end = D(2021, 3, 1), D(2021, 4, 1)
    first = _rows(run.run_reports(spark, inputs, start, end, out))
    again = _rows(run.run_reports(spark, inputs, start, end, out))
    assert first == again
    assert [r[0] for r in sorted(first)] == sorted(run.REPORT_NAMES)
    price_rows = spark.read.parquet(run.report_path(spark, out, "unit_price_per_fund_per_day"))
    assert price_rows.select("date").distinct().count() <= 31
    with pytest.raises(ValueError):
        run.run_reports(spark, inputs, end, start, out)
    bad = dict(inputs, funds=inputs["funds"].select("fund_name", "id"))
    with pytest.raises(ValueError):
        run.run_reports(spark, bad, start, end, out)


def test_csv_export_counts_rows_read_back(spark, inputs, tmp_out):
    out = os.path.join(tmp_out, "csv")
    start, end = D(2021, 3, 1), D(2021, 3, 15)
    counts = dict(tuple(r) for r in run.export_csv(spark, inputs, start, end, out).collect())
    built = run.build_reports(spark, inputs, start, end)
    assert counts == {n: built[n].count() for n in run.REPORT_NAMES}
    header = open(sorted(glob.glob(os.path.join(run.report_path(spark, out, "aum_per_fund_per_day"), "part-*")))[0]).readline()
    assert header.strip() == "Date,Fund Id,Fund Name,AUM(value of fund units)"


def test_run_reads_csv_stops_on_a_renamed_column_and_replaces_its_reports(spark, small_dir, tmp_out):
    tables = run.read_inputs(spark, small_dir)
    for name, df in tables.items():
        write_csv(df, f"{tmp_out}/csv/{name}.csv")
        (df.withColumnRenamed("fund_name", "name") if name == "funds" else df).write.parquet(f"{tmp_out}/renamed/{name}.parquet")
    start, end, out = dt.date(2021, 1, 4), dt.date(2021, 2, 1), f"{tmp_out}/reports"
    first = jobs.aum_report_run(spark, small_dir, start, end, out).collect()
    again = jobs.aum_report_run(spark, f"{tmp_out}/csv", start, end, out, file_format="csv").collect()
    assert sorted(again) == sorted(first)
    with pytest.raises(ValueError, match="funds: id,name"):
        jobs.aum_report_run(spark, f"{tmp_out}/renamed", start, end, out)


def test_a_missing_date_column_is_a_violation(spark, small_dir):
    tables = run.read_inputs(spark, small_dir)
    tables["fund_prices"] = tables["fund_prices"].drop("amount_on")
    found = quality.input_data_checks(spark, tables, "2021-01-04", "2021-02-01").collect()
    assert [tuple(r) for r in found] == [("fund_prices", "columns", "id,fund_id,unit_value_pounds")]


@pytest.fixture
def exports(spark, tmp_out):
    """Writes small made-up export files; one weekday has no price."""
    def write(folder, **changed):
        tables = {
            "Investments.csv": investments(spark, [trade(1), trade(2, date="2021-01-06", units=2.0)]),
            "Fund prices.csv": prices(spark, [(1, "04/01/2021", 1, 1.0), (2, "06/01/2021", 1, 1.5)]),
            "Funds.csv": funds(spark, [(1, "Two\nlines, one fund ")]).withColumnRenamed("fund_name", "Fund Name"),
            "Employees.csv": employees(spark, [(10, "Female", None, 30000, 1990, "Retail, food")]).withColumnRenamed("dob", "DOB")}
        for name, df in tables.items():
            write_csv(changed.get(name.split(".")[0].lower().replace(" ", "_"), lambda same: same)(df), f"{tmp_out}/{folder}/{name}")
        return f"{tmp_out}/{folder}"

    return write


def test_reports_from_export_files_find_columns_by_header(spark, exports, tmp_out):
    start, end = D(2021, 1, 4), D(2021, 1, 8)
    found = _rows(run.run_csv_reports(spark, exports("in"), f"{tmp_out}/out", start, end))
    assert found == sorted([("units_per_fund_per_employee", 4, start, D(2021, 1, 7)), ("unit_price_per_fund_per_day", 2, start, D(2021, 1, 6)),
                            ("aum_per_fund_per_day", 4, start, D(2021, 1, 7)), ("employee_gender_mean_salary", 1, None, None),
                            ("industries_employing_gender", 1, None, None)], key=repr)
    turned = exports("turned", investments=lambda df: df.select(*reversed(df.columns)).orderBy(F.desc("id")))
    assert _rows(run.run_csv_reports(spark, turned, f"{tmp_out}/out", start, end)) == found


def test_a_missing_column_or_an_unpriced_day_stops_the_run_before_it_writes(spark, exports, tmp_out):
    start, end, out = D(2021, 1, 4), D(2021, 1, 8), f"{tmp_out}/out"
    with pytest.raises(ValueError, match="lacks columns: fund_units"):
        run.run_csv_reports(spark, exports("bad", investments=lambda df: df.drop("fund_units")), out, start, end)
    with pytest.raises(ValueError, match="2021-01-05"):
        run.run_csv_reports(spark, exports("in"), out, start, end, stop_on_unpriced_day=True)
    assert not os.path.exists(out)


def test_a_run_that_stops_between_two_reports_leaves_the_earlier_five(spark, inputs, tmp_out, monkeypatch):
    start, end = D(2021, 3, 1), D(2021, 3, 8)
    run.run_reports(spark, inputs, start, end, tmp_out)
    before = {name: spark.read.parquet(run.report_path(spark, tmp_out, name)).count() for name in run.REPORT_NAMES}
    broken = F.raise_error(F.lit("stopped on purpose")).cast("string")
    build = run.build_reports
    monkeypatch.setattr(run, "build_reports", lambda *args: {
        name: df.withColumn("date", broken) if name == "aum_per_fund_per_day" else df.limit(1) for name, df in build(*args).items()})
    with pytest.raises(Exception, match="stopped on purpose"):
        run.run_reports(spark, inputs, start, end, tmp_out)
    assert before == {name: spark.read.parquet(run.report_path(spark, tmp_out, name)).count() for name in run.REPORT_NAMES}


def test_a_session_without_settings_keeps_one_work_folder(spark):
    from fundlens.session import checkpoint_root, work_dir
    assert checkpoint_root(spark) == checkpoint_root(spark)
    assert work_dir(spark, "a").startswith(checkpoint_root(spark)) and work_dir(spark, "a") != work_dir(spark, "a")


def test_rows_are_compared_with_their_repeats_in_one_pass(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    rows = spark.createDataFrame([(1, "a, b"), (1, "a, b"), (2, None)], "number bigint, name string")
    assert run.same_rows(rows.mapInPandas(counted, rows.schema), rows)
    assert seen.value == 3
    assert not run.same_rows(rows, rows.distinct()) and not run.same_rows(rows.distinct(), rows)


def test_a_csv_run_works_out_each_report_once(spark, inputs, tmp_out, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    build = run.build_reports
    monkeypatch.setattr(run, "build_reports", lambda *args: {
        name: df.mapInPandas(counted, df.schema) for name, df in build(*args).items()})
    written = run.export_csv(spark, inputs, D(2021, 3, 1), D(2021, 3, 15), tmp_out).collect()
    assert seen.value == sum(r.row_count for r in written) > 0


def test_report_files_are_read_back_once(spark, inputs, tmp_out, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    read = run.read_csv
    monkeypatch.setattr(run, "read_csv", lambda *args: read(*args).mapInPandas(counted, args[-1]))
    written = run.export_csv(spark, inputs, D(2021, 3, 1), D(2021, 3, 15), tmp_out).collect()
    assert seen.value == sum(r.row_count for r in written) > 0


def test_compared_rows_are_counted_with_repeats_nulls_and_no_rows(spark):
    rows = spark.createDataFrame([(3, None), (3, None), (None, "")], "number bigint, name string")
    found = run.same_rows(rows, rows, F.min("number").alias("least"))
    assert (found.row_count, found.least) == (3, 3)
    assert run.same_rows(rows.limit(0), rows.limit(0), F.min("number").alias("least")).row_count == 0
    assert not run.same_rows(rows, rows.limit(0))
