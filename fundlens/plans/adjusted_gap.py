"""The pay gap between women and men of the same industry, region and age.

A least-squares fit needs only sums of products, so staff are summed per industry
and region first. Industries never become columns of the fit: taking each
industry's means off its staff gives the same coefficients. What reaches the driver
is one small matrix per fit, with a row per region and two more, whatever the number
of staff or industries.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.functions.text import normalise_gender
from fundlens.plans.workforce import unique_employees

CONTROLS = {"none": (), "industry": ("industries",), "industry, region": ("industries", "region"),
            "industry, region, dob": ("industries", "region", "dob")}
SAME = 1e-9  # share of a column's variation below which the other columns explain it


def _sums(employees: DataFrame) -> DataFrame:
    """Sums and sums of products of woman, dob and pay per industry and region."""
    people = (unique_employees(employees).withColumn("gender", normalise_gender("gender"))
              .where("gender in ('Female', 'Male') and salary > 0 and dob is not null")
              .select("industries", "region", (F.col("gender") == "Female").cast("double").alias("woman"),
                      F.col("dob").cast("double").alias("dob"), F.log("salary").alias("pay")))
    # Values near zero keep their digits when squared.
    middle = people.agg(F.avg("dob").alias("dob"), F.avg("pay").alias("pay")).first()
    people = people.withColumns({c: F.col(c) - F.lit(middle[c] or 0.0) for c in ("dob", "pay")})
    numbers = ["woman", "dob", "pay"]
    return people.groupBy("industries", "region").agg(
        F.count("*").alias("staff"), *[F.sum(c).alias(c) for c in numbers],
        *[F.sum(F.col(a) * F.col(b)).alias(f"{a}_{b}") for i, a in enumerate(numbers) for b in numbers[i:]])


def _products(sums: DataFrame, controls: tuple[str, ...]) -> tuple[list[str], np.ndarray, int]:
    """Column names, their products with group means taken off, and the number of groups."""
    numbers = ["woman", "pay", *(["dob"] if "dob" in controls else [])]
    region = F.coalesce(F.concat(F.lit("in "), "region"), F.lit("no region"))
    totals = [F.struct(F.lit(c).alias("name"), F.col(c).alias("total")) for c in numbers]
    raw = [(F.lit(a), F.lit(b), F.col(f"{a}_{b}" if f"{a}_{b}" in sums.columns else f"{b}_{a}")) for a in numbers for b in numbers]
    if "region" in controls:
        totals.append(F.struct(region.alias("name"), F.col("staff").cast("double").alias("total")))
        raw += [(region, region, F.col("staff").cast("double"))]
        raw += [pair for c in numbers for pair in ((region, F.lit(c), F.col(c)), (F.lit(c), region, F.col(c)))]
    group = F.col("industries") if "industries" in controls else F.lit("all")
    named = sums.select(group.alias("own"), "staff", F.explode(F.array(*totals)).alias("x")).groupBy("own", "x.name").agg(
        F.sum("x.total").alias("total"), F.sum("staff").alias("staff"))
    # "pay" is summed over all of a group, so its staff are the group's.
    groups = named.groupBy("own").agg(F.max("staff").alias("staff"), F.collect_list(F.struct("name", "total")).alias("xs"))
    means = groups.select("staff", F.explode("xs").alias("a"), "xs").select("staff", "a", F.explode("xs").alias("b")).select(
        F.col("a.name").alias("a"), F.col("b.name").alias("b"), (-F.col("a.total") * F.col("b.total") / F.col("staff")).alias("value"))
    whole = sums.select(F.explode(F.array(*[F.struct(a.alias("a"), b.alias("b"), v.alias("value")) for a, b, v in raw])).alias("x"))
    entries = whole.select("x.*").unionByName(means).groupBy("a", "b").agg(F.sum("value").alias("value")).collect()
    names = sorted({e.a for e in entries})
    matrix = np.zeros((len(names), len(names)))
    for e in entries:
        matrix[names.index(e.a), names.index(e.b)] = e.value
    return names, matrix, groups.count()


def _explained(products: np.ndarray, by: list[int]) -> tuple[np.ndarray, int]:
    """``products`` without what the columns ``by`` explain, and how many of these are independent."""
    left, used = products.copy(), 0
    open_columns = list(by)
    while open_columns:
        share = [left[c, c] / products[c, c] if products[c, c] > 0 else 0 for c in open_columns]
        column = open_columns.pop(int(np.argmax(share)))
        if max(share) <= SAME:
            break
        left = left - np.outer(left[:, column], left[column]) / left[column, column]
        used += 1
    return left, used


def adjusted_pay_gap(spark: SparkSession, employees: DataFrame) -> DataFrame:
    """controls, staff, gap_percent and standard_error: a fit of log pay for each set of controls.

    gap_percent is how much less women earn than men alike in the controls, and
    standard_error is that of the logarithm behind it. Both are null where the staff
    don't tell, such as when no industry has both women and men.
    """
    sums, rows = _sums(employees).persist(), []
    try:
        staff = int(sums.agg(F.coalesce(F.sum("staff"), F.lit(0))).first()[0])
        for name, controls in CONTROLS.items():
            gap = error = None
            names, products, groups = _products(sums, controls) if staff else ([], np.zeros((0, 0)), 0)
            if staff:
                woman, pay = names.index("woman"), names.index("pay")
                left, used = _explained(products, [i for i in range(len(names)) if i not in (woman, pay)])
                women = sums.agg(F.sum("woman")).first()[0]
                if left[woman, woman] > SAME * max(women, 1):
                    effect = left[woman, pay] / left[woman, woman]
                    gap = (1 - math.exp(effect)) * 100
                    freedom = staff - groups - used - 1
                    if freedom > 0:
                        unexplained = max(0.0, left[pay, pay] - effect * left[woman, pay])
                        error = math.sqrt(unexplained / freedom / left[woman, woman])
            rows.append((name, staff, gap, error))
    finally:
        sums.unpersist()
    return spark.createDataFrame(rows, "controls string, staff bigint, gap_percent double, standard_error double")
