"""Public employer pay-gap filings: the latest filing per employer and year,
and summaries by year, size band and employer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.tables import PAY_GAP_RETURNS


def latest_filings(pay_gap_returns: DataFrame) -> DataFrame:
    """Each employer's latest filing (by ``date_submitted``) per due date,
    all columns kept. Two different filings submitted at the same moment are
    resolved by comparing the rest of the row in column order, so the choice
    is repeatable. A grouped ``max`` over the row combines map-side, so a
    prolific employer never sits whole in one task."""
    cols = [f.name for f in PAY_GAP_RETURNS.fields]
    row = F.struct(F.col("date_submitted").alias("__at"), *[F.col(c) for c in cols])
    latest = (pay_gap_returns.select(*cols).distinct()
              .groupBy("employer_id", "due_date")
              .agg(F.max(row).alias("__row")))
    return latest.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def with_year(filings: DataFrame) -> DataFrame:
    return filings.withColumn("reporting_year", F.year("due_date"))


def pay_gap_by_employer_size(pay_gap_returns: DataFrame) -> DataFrame:
    """Filings, mean and median gap and the share of positive gaps per
    reporting year and size band (a null band is its own group)."""
    f = with_year(latest_filings(pay_gap_returns))
    gap = F.col("diff_mean_hourly_percent")
    return (f.groupBy("reporting_year", "employer_size")
            .agg(F.count("*").alias("filings"), F.avg(gap).alias("mean_gap"), F.median(gap).alias("median_gap"),
                 F.try_divide(F.count_if(gap > 0).cast("double"), F.count(gap)).alias("share_women_paid_less")))


def late_submission_rate(pay_gap_returns: DataFrame) -> DataFrame:
    """Late filings per reporting year by the employer's flag and by the dates."""
    f = with_year(latest_filings(pay_gap_returns))
    by_date = F.col("date_submitted") >= F.col("due_date") + F.expr("INTERVAL 1 DAY")
    flag = F.col("submitted_after_the_deadline")
    out = (f.groupBy("reporting_year")
           .agg(F.count("*").alias("filings"), F.count_if(flag).alias("flagged_late"),
                F.count_if(by_date).alias("after_due"), F.count_if(flag != by_date).alias("disagree")))
    return out.withColumn("late_share", F.col("flagged_late") / F.col("filings"))


def pay_gap_year_over_year(pay_gap_returns: DataFrame) -> DataFrame:
    """Change in each employer's mean hourly gap from the year before, matched by id."""
    f = with_year(latest_filings(pay_gap_returns)).select(
        "employer_id", "reporting_year", F.col("diff_mean_hourly_percent").alias("gap"))
    prev = f.select("employer_id", (F.col("reporting_year") + 1).alias("reporting_year"),
                    F.col("gap").alias("previous_gap"))
    return (f.join(prev, ["employer_id", "reporting_year"])
            .withColumn("gap_change", F.col("gap") - F.col("previous_gap")))


def pay_gap_quartile_profile(pay_gap_returns: DataFrame) -> DataFrame:
    """Women's mean share of each pay quartile per reporting year, one vote per employer."""
    f = with_year(latest_filings(pay_gap_returns))
    return (f.groupBy("reporting_year")
            .agg(F.count("*").alias("filings"),
                 F.avg("female_lower_quartile").alias("female_lower"),
                 F.avg("female_lower_middle_quartile").alias("female_lower_middle"),
                 F.avg("female_upper_middle_quartile").alias("female_upper_middle"),
                 F.avg("female_top_quartile").alias("female_top")))


def pay_gap_peer_benchmark(pay_gap_returns: DataFrame) -> DataFrame:
    """Where each employer's mean hourly gap stands among its sector's filings of the year.

    A sector is named by the first two digits of a five-digit business code; a
    filing counts once in each of its sectors, and one without a gap not at all.
    ``share_lower`` is the share of the sector's filings with a lower gap. Filings
    are counted per gap first, so even a very large sector is ranked as its
    different gaps, of which percentages have few.
    """
    code = r"^\s*([0-9]{5})\s*$"
    codes = F.transform(F.split("sic_codes", ","), lambda entry: F.substring(F.regexp_extract(entry, code, 1), 1, 2))
    f = with_year(latest_filings(pay_gap_returns)).where("diff_mean_hourly_percent is not null")
    members = f.select("employer_id", "reporting_year", F.explode(F.array_distinct(codes)).alias("sector"),
                       F.col("diff_mean_hourly_percent").alias("gap")).where("sector != ''")
    group = ["reporting_year", "sector"]
    counts = members.groupBy(*group, "gap").agg(F.count("*").alias("n"))
    lower = Window.partitionBy(*group).orderBy("gap").rowsBetween(Window.unboundedPreceding, -1)
    places = counts.withColumn("lower", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    sectors = counts.groupBy(*group).agg(F.sum("n").alias("filers"), F.percentile("gap", 0.5, F.col("n")).alias("sector_median"))
    return (members.join(places.join(sectors, group), [*group, "gap"])
            .select("employer_id", "reporting_year", "sector", "gap", "filers", "sector_median",
                    (F.col("lower") / F.col("filers")).alias("share_lower")))
