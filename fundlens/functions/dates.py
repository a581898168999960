"""Date parsing, calendars and working days as Spark column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text forms of dates: price dates are day first, trade dates ISO.
DAY_FIRST_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(c: Column | str) -> Column:
    """``dd/MM/yyyy`` text to a date; null unless two-digit day and month,
    four-digit year and a real calendar date."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, "dd/MM/yyyy"))


def parse_iso(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to a date; null when absent or not a real date."""
    c = _col(c)
    return F.when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def is_weekend(c: Column | str) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(_col(c)) >= 5


def working_day(c: Column | str) -> Column:
    """The day itself Monday to Friday; the Friday before on a weekend."""
    c = _col(c)
    return F.date_sub(c, F.greatest(F.weekday(c) - 4, F.lit(0)))


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def calendar(spark: SparkSession, start, end, col: str = "date") -> DataFrame:
    """Every calendar day in ``[start, end)``; empty when ``end <= start``.

    Its size is fixed by the range, not by any table, which is what lets the
    reports broadcast it.
    """
    start, end = as_date(start), as_date(end)
    n = max((end - start).days, 0)
    return spark.range(n, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(col))


def calendar_with_working_day(spark: SparkSession, start, end) -> DataFrame:
    """Calendar days with the working day whose prices they take."""
    return calendar(spark, start, end).withColumn("working_day", working_day("date"))


def weekdays(spark: SparkSession, start, end, col: str = "date") -> DataFrame:
    """Monday-to-Friday dates in ``[start, end)``; no holiday calendar."""
    return calendar(spark, start, end, col).filter(~is_weekend(col))


def day_count(start, end) -> int:
    return max((as_date(end) - as_date(start)).days, 0)
