"""The report run: four input tables and a date range in, five reports out.

Netted trades feed two reports, so they are persisted once for the run.
The reports are published together: until all five are written, readers see
those of the run before. They are counted from what was written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.dates import as_date
from fundlens.plans import ledger, prices, quality, reports, workforce
from fundlens.sources.csv import read_csv, read_csv_by_name, write_csv
from fundlens.sources.tables import SCHEMAS
from fundlens.sources.versions import current_version, new_version, publish

# Written report names and the labels of their columns.
REPORT_NAMES = ["units_per_fund_per_employee", "unit_price_per_fund_per_day", "aum_per_fund_per_day",
                "employee_gender_mean_salary", "industries_employing_gender"]
LABELS = {
    "units_per_fund_per_employee": reports.UNITS_LABELS,
    "unit_price_per_fund_per_day": reports.PRICE_LABELS,
    "aum_per_fund_per_day": reports.AUM_LABELS,
    "employee_gender_mean_salary": reports.SALARY_LABELS,
    "industries_employing_gender": reports.INDUSTRY_LABELS,
}
# The scheme's own export files, their headers that differ from the tables', and whether fields may hold line breaks.
EXPORT_FILES = {"investments": ("Investments.csv", False), "fund_prices": ("Fund prices.csv", False),
                "funds": ("Funds.csv", True), "employees": ("Employees.csv", True)}
EXPORT_HEADERS = {"DOB": "dob", "Fund Name": "fund_name"}


def read_inputs(spark: SparkSession, folder: str, file_format: str = "parquet") -> dict[str, DataFrame]:
    """The four input tables, ``<table>.parquet`` or ``<table>.csv``, with declared
    schemas. Fails if the columns in the files differ from the expected ones."""
    if file_format not in ("parquet", "csv"):
        raise ValueError(f"unknown input format: {file_format}")
    paths = {name: f"{folder}/{name}.{file_format}" for name in quality.EXPECTED_COLUMNS}
    stop_on_other_columns(spark, {n: spark.read.format(file_format).options(header=True).load(p) for n, p in paths.items()})
    if file_format == "csv":
        return {name: read_csv(spark, path, SCHEMAS[name]) for name, path in paths.items()}
    return {name: spark.read.schema(SCHEMAS[name]).parquet(path) for name, path in paths.items()}


def read_exports(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four input tables from the scheme's export files. Fails if a file lacks a column."""
    return {name: read_csv_by_name(spark, f"{folder}/{file}", SCHEMAS[name], EXPORT_HEADERS, multi_line)
            for name, (file, multi_line) in EXPORT_FILES.items()}


def stop_on_other_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    bad = quality.column_violations(spark, tables).collect()
    if bad:
        raise ValueError("input columns differ: " + "; ".join(f"{r.table_name}: {r.detail}" for r in bad))


def build_reports(spark: SparkSession, tables: dict[str, DataFrame], start, end,
                  cached: list[DataFrame] | None = None) -> dict[str, DataFrame]:
    """The five reports as DataFrames (snake_case columns). Fails on an
    empty range or on input tables whose columns differ from the expected.
    The persisted shared inputs and steps are added to ``cached`` so the caller
    can release them once the reports are written."""
    start, end = as_date(start), as_date(end)
    if end <= start:
        raise ValueError(f"empty report range: {start} to {end}")
    stop_on_other_columns(spark, tables)
    net = ledger.net_trades(tables["investments"], tables["funds"]).persist()
    clean = prices.clean_prices(tables["fund_prices"]).persist()
    if cached is not None:
        cached.extend([net, clean])
    return {
        "units_per_fund_per_employee": reports.units_per_fund_per_employee(net, spark, start, end, cached),
        "unit_price_per_fund_per_day": prices.unit_price_per_fund_per_day(clean, spark, start, end),
        "aum_per_fund_per_day": reports.aum_per_fund_per_day(net, clean, spark, start, end, cached),
        "employee_gender_mean_salary": workforce.salary_by_gender(tables["employees"]),
        "industries_employing_gender": workforce.industry_gender_headcount(tables["employees"]),
    }


def _counts(spark: SparkSession, counted: list[tuple[str, DataFrame | int]]) -> DataFrame:
    """One row per report with its number of rows, which is counted unless it is known."""
    out = None
    for name, rows in counted:
        count = spark.range(1).select(F.lit(rows).cast("bigint").alias("row_count")) if isinstance(rows, int) \
            else rows.groupBy().agg(F.count("*").alias("row_count"))
        c = count.select(F.lit(name).alias("report"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out


def report_path(spark: SparkSession, out_dir: str, name: str) -> str:
    """Where the newest published report of that name lies."""
    return f"{current_version(spark, out_dir)}/{name}"


def run_reports(spark: SparkSession, tables: dict[str, DataFrame], start, end, out_dir: str) -> DataFrame:
    """Publish the five reports as Parquet in ``out_dir`` and return one row
    per report with its written row count."""
    cached: list[DataFrame] = []
    try:
        built = build_reports(spark, tables, start, end, cached)
        version = new_version(spark, out_dir)
        for name, df in built.items():
            df.write.parquet(f"{version}/{name}")
    finally:
        for df in cached:
            df.unpersist()
    publish(spark, version)
    return _counts(spark, [(n, spark.read.parquet(f"{version}/{n}")) for n in REPORT_NAMES])


def same_rows(one: DataFrame, other: DataFrame, *figures: Column) -> Row | None:
    """``row_count`` and other ``figures`` of the rows, or None unless both sides hold
    the same rows, each as often. Every row of either side is read and moved once."""
    both = one.withColumn("__times", F.lit(1)).unionAll(other.withColumn("__times", F.lit(-1)))
    columns = [F.col(f"`{c}`") for c in one.columns]
    rows = both.groupBy(*columns).agg(F.sum("__times").alias("__times"), F.count_if(F.col("__times") < 0).alias("__others"))
    found = rows.agg(F.count_if(F.col("__times") != 0).alias("__differ"), F.coalesce(F.sum("__others"), F.lit(0)).alias("row_count"),
                     *figures).first()
    return None if found["__differ"] else found


def _publish_csv(spark: SparkSession, tables: dict[str, DataFrame], start, end, out_dir: str) -> dict[str, Row]:
    """Publish the five reports as labelled CSV files and return the row_count, first_date
    and last_date that each has as read back. A report that reads back other rows than were
    written stops the run. Each report is persisted while it is sorted, written and compared,
    so that it is worked out once; its files are counted while they are compared."""
    cached: list[DataFrame] = []
    try:
        built = build_reports(spark, tables, start, end, cached)
        version, found = new_version(spark, out_dir), {}
        for name, df in built.items():
            labelled = reports.label(df, LABELS[name]).persist()
            cached.append(labelled)
            write_csv(labelled.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in labelled.columns]), f"{version}/{name}")
            back = read_csv(spark, f"{version}/{name}", labelled.schema)
            day = F.col("Date") if "Date" in back.columns else F.lit(None).cast("date")
            found[name] = same_rows(labelled, back, F.min(day).alias("first_date"), F.max(day).alias("last_date"))
            if not found[name]:
                raise ValueError(f"CSV round trip changed rows of {name}")
            labelled.unpersist()
    finally:
        for df in cached:
            df.unpersist()
    publish(spark, version)
    return found


def export_csv(spark: SparkSession, tables: dict[str, DataFrame], start, end, out_dir: str) -> DataFrame:
    """Publish the five reports as CSV files in ``out_dir``. Returns one row per
    report with the number of data lines read back."""
    return _counts(spark, [(name, found.row_count) for name, found in _publish_csv(spark, tables, start, end, out_dir).items()])


def run_csv_reports(spark: SparkSession, in_dir: str, out_dir: str, start, end,
                    stop_on_unpriced_day: bool = False) -> DataFrame:
    """The whole run from the scheme's export files in ``in_dir`` to report files in ``out_dir``.

    Returns report, row_count, first_date and last_date (null for reports without
    dates), as read back. A day whose working day has no price for any fund has no
    rows in the price report or, on request, stops the run before it writes.
    """
    tables = read_exports(spark, in_dir)
    if stop_on_unpriced_day:
        gap = prices.missing_price_days(prices.clean_prices(tables["fund_prices"]), spark, start, end).orderBy("calendar_day").first()
        if gap:
            raise ValueError(f"no fund has a price for {gap.calendar_day}")
    types = {"row_count": "bigint", "first_date": "date", "last_date": "date"}
    summaries = [spark.range(1).select(F.lit(name).alias("report"), *[F.lit(found[c]).cast(kind).alias(c) for c, kind in types.items()])
                 for name, found in _publish_csv(spark, tables, start, end, out_dir).items()]
    return reduce(DataFrame.unionByName, summaries)
