"""Next year's mean hourly pay gap of each employer, foreseen from its latest filing.

For each target year a linear model learns, by least absolute error, from pairs
of filings one year apart that both lie before it. Filings of the target year
and later ones are never looked at, except to say how good the forecast was.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.plans.filings import latest_filings, with_year
from fundlens.plans.model import CATEGORY, LABEL, LinearModel, fit_least_absolute, model_columns, save_parameters
from fundlens.sources.versions import new_version, publish

# The median gap is steadier than the mean gap, which a few salaries can move.
PREDICTORS = [LABEL, "diff_median_hourly_percent", "female_lower_quartile", "female_top_quartile"]


def learned(pairs: DataFrame) -> LinearModel:
    """The model of ``next_gap`` from a filing; without pairs, the gap stays as it was."""
    if pairs.isEmpty():
        return LinearModel([LABEL], np.zeros(1), np.ones(1), np.ones(1), 0.0)
    return fit_least_absolute(pairs, PREDICTORS, "next_gap")


def forecast(spark: SparkSession, pay_gap_returns: DataFrame, target_years: Iterable[int], out_dir: str) -> DataFrame:
    """One row per target year and employer with a complete filing for the year before.

    Returns employer_id, target_year, previous_gap, predicted_gap and actual_gap
    (null until it is filed). Publishes in ``out_dir`` the fitted ``models`` and the
    ``errors``: mean absolute error per target year, beside that of the previous gap.
    """
    filings = with_year(latest_filings(pay_gap_returns))
    needed = [c for c in model_columns(pay_gap_returns.columns) if c != CATEGORY]
    after = filings.select("employer_id", (F.col("reporting_year") - 1).alias("reporting_year"), F.col(LABEL).alias("next_gap"))
    pairs = filings.na.drop("any", subset=needed).join(after, ["employer_id", "reporting_year"], "left").select(
        "employer_id", "reporting_year", "next_gap", *PREDICTORS).persist()
    version, rows = new_version(spark, out_dir), []
    try:
        for year in target_years:
            model = learned(pairs.where((F.col("reporting_year") < year - 1) & F.col("next_gap").isNotNull()))
            save_parameters(spark, model, f"{version}/models/target_year={year}")
            rows.append(pairs.where(F.col("reporting_year") == year - 1).select(
                "employer_id", F.lit(year).alias("target_year"), F.col(LABEL).alias("previous_gap"),
                F.round(model.prediction(), 6).alias("predicted_gap"), F.col("next_gap").alias("actual_gap")))
        found = reduce(DataFrame.unionByName, rows)
        found.write.parquet(f"{version}/forecasts")
    finally:
        pairs.unpersist()
    found = spark.read.schema(found.schema).parquet(f"{version}/forecasts")
    errors = found.where("actual_gap is not null").groupBy("target_year").agg(
        F.count("*").alias("employers"), F.avg(F.abs(F.col("predicted_gap") - F.col("actual_gap"))).alias("mae"),
        F.avg(F.abs(F.col("previous_gap") - F.col("actual_gap"))).alias("mae_of_previous_gap"))
    errors.write.parquet(f"{version}/errors")
    publish(spark, version)
    return found
