"""Workforce pay reports: the salary and headcount reports, the pay-gap
summaries and the employer's own pay-gap return.

Groups here are genders and industries, so the aggregates are small; exact
medians use Spark's ``median``, whose partial buffers hold value counts and
merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.text import gender_or_unknown, normalise_gender
from fundlens.functions.trades import settled_dated
from fundlens.operators.rank import value_at


def unique_employees(employees: DataFrame) -> DataFrame:
    """Staff records with exact repeats counted once."""
    return employees.select("id", "gender", "region", "salary", "dob", "industries").distinct()


def clean_employees(employees: DataFrame) -> DataFrame:
    """One row per employee id, gender written 'Female', 'Male', 'Non-binary' or null."""
    return (employees.select("id", "gender", "region", "salary", "dob", "industries")
            .dropDuplicates(["id"])
            .withColumn("gender", normalise_gender("gender")))


def salary_by_gender(employees: DataFrame) -> DataFrame:
    """Salary total, mean and difference from the previous gender's mean, per
    exact gender text (null genders form no group).

    By the report's layout the column labelled ``no_of_employee`` holds the
    salary total, not a headcount; ``pay_gap_summary`` gives true headcounts.
    """
    e = unique_employees(employees).filter(F.col("gender").isNotNull())
    g = (e.groupBy(F.col("gender").alias("employee_gender"))
         .agg(F.coalesce(F.sum("salary"), F.lit(0)).alias("no_of_employee"),
              F.avg("salary").alias("average_employee_salary")))
    # One row per distinct gender text: an unpartitioned window over a handful of rows.
    w = Window.orderBy("employee_gender")
    return g.withColumn("salary_difference",
                        F.col("average_employee_salary") - F.lag("average_employee_salary").over(w))


def industry_gender_headcount(employees: DataFrame) -> DataFrame:
    """Employees per observed (exact gender text, exact industry text) pair."""
    e = unique_employees(employees).filter(F.col("gender").isNotNull() & F.col("industries").isNotNull())
    return (e.groupBy(F.col("gender").alias("employee_gender"), F.col("industries").alias("industry_worked_at"))
            .agg(F.count("*").alias("no_of_employee")))


def pay_gap_summary(employees: DataFrame, baseline: str = "Male") -> DataFrame:
    """Headcount, mean and median salary per normalised gender, and the gaps
    from the baseline gender in pounds and percent."""
    e = unique_employees(employees).withColumn("gender", normalise_gender("gender")) \
        .filter(F.col("gender").isNotNull())
    g = (e.groupBy("gender")
         .agg(F.count("id").alias("headcount"), F.avg("salary").alias("mean_salary"),
              F.median("salary").alias("median_salary")))
    whole = Window.partitionBy(F.lit(1))
    base_mean = F.max(F.when(F.col("gender") == baseline, F.col("mean_salary"))).over(whole)
    base_median = F.max(F.when(F.col("gender") == baseline, F.col("median_salary"))).over(whole)
    g = g.withColumn("__bm", base_mean).withColumn("__bd", base_median)
    return g.select("gender", "headcount", "mean_salary", "median_salary",
                    (F.col("__bm") - F.col("mean_salary")).alias("mean_gap"),
                    F.try_divide(F.col("__bm") - F.col("mean_salary"), F.col("__bm")).__mul__(100).alias("mean_gap_percent"),
                    (F.col("__bd") - F.col("median_salary")).alias("median_gap"),
                    F.try_divide(F.col("__bd") - F.col("median_salary"), F.col("__bd")).__mul__(100)
                    .alias("median_gap_percent"))


def pay_gap_decomposition(employees: DataFrame) -> DataFrame:
    """The gap between men's and women's mean salary, split by industry into
    ``mix_effect`` (women and men work in different industries) and ``pay_effect``
    (they are paid differently in the same one).

    Over all industries both add up to the whole gap, rounding aside. Where an
    industry lacks one sex, the other's mean stands in for it. Only women and men
    with a salary count; without any of either there are no rows.
    """
    e = unique_employees(employees).where("salary is not null").withColumn("gender", normalise_gender("gender"))
    sums = []
    for sex in ("Female", "Male"):
        own = F.when(F.col("gender") == sex, F.col("salary"))
        sums += [F.count(own).alias(f"{sex}_n"), F.sum(own).alias(f"{sex}_pay")]
    counted = e.where(F.col("gender").isin("Female", "Male"))
    per = counted.groupBy(F.col("industries").alias("industry")).agg(*sums)
    whole = counted.agg(F.struct(*sums)).scalar()
    women, men = F.col("Female_n") / F.col("whole.Female_n"), F.col("Male_n") / F.col("whole.Male_n")
    female, male = F.try_divide("Female_pay", "Female_n"), F.try_divide("Male_pay", "Male_n")
    out = per.withColumn("whole", whole).where("whole.Female_n > 0 and whole.Male_n > 0").select(
        "industry", women.alias("women_share"), men.alias("men_share"), female.alias("female_mean"), male.alias("male_mean"),
        (F.col("whole.Male_pay") / F.col("whole.Male_n")).alias("all_men"))
    male = F.coalesce("male_mean", "female_mean")
    mix = (F.col("men_share") - F.col("women_share")) * (male - F.col("all_men"))
    pay = F.col("women_share") * (male - F.coalesce("female_mean", "male_mean"))
    return out.withColumns({"mix_effect": F.round(mix, 2), "pay_effect": F.round(pay, 2)}).drop("all_men")


def female_majority_sectors(employees: DataFrame) -> DataFrame:
    """Women, men and the female share per industry, flagged where women lead."""
    e = unique_employees(employees).filter(F.col("industries").isNotNull()) \
        .withColumn("gender", normalise_gender("gender"))
    g = (e.groupBy(F.col("industries").alias("industry"))
         .agg(F.count_if(F.col("gender") == "Female").alias("women"),
              F.count_if(F.col("gender") == "Male").alias("men")))
    return g.select("industry", "women", "men",
                    F.try_divide(F.col("women").cast("double"), F.col("women") + F.col("men")).alias("female_share"),
                    (F.col("women") > F.col("men")).alias("women_lead"))


def _sex_salaries(employees: DataFrame) -> DataFrame:
    """Female and Male staff with a salary: the rows pay-gap figures count."""
    return (unique_employees(employees).withColumn("gender", normalise_gender("gender"))
            .filter(F.col("gender").isin("Female", "Male") & F.col("salary").isNotNull()))


def _gap_percent(male: str, female: str):
    return F.try_divide(F.col(male) - F.col(female), F.col(male)) * 100


def industry_pay_gap(employees: DataFrame) -> DataFrame:
    """Mean and median salary of women and men per industry and the gaps as
    a percent of men's pay."""
    e = _sex_salaries(employees).filter(F.col("industries").isNotNull())
    f, m = F.col("gender") == "Female", F.col("gender") == "Male"
    g = (e.groupBy(F.col("industries").alias("industry"))
         .agg(F.count_if(f).alias("women"), F.count_if(m).alias("men"),
              F.avg(F.when(f, F.col("salary"))).alias("female_mean"),
              F.avg(F.when(m, F.col("salary"))).alias("male_mean"),
              F.median(F.when(f, F.col("salary"))).alias("female_median"),
              F.median(F.when(m, F.col("salary"))).alias("male_median")))
    return g.select("*", _gap_percent("male_mean", "female_mean").alias("mean_gap_percent"),
                    _gap_percent("male_median", "female_median").alias("median_gap_percent"))


def employer_pay_gap_return(employees: DataFrame) -> DataFrame:
    """The employer's own figures in the form of a public pay-gap filing,
    with annual salary standing in for hourly pay.

    Staff are divided into quartiles by (salary, id). Only the last employee of
    each of the first three quartiles is looked up; everyone else's quartile
    follows by comparison.
    """
    e = _sex_salaries(employees).select("id", "salary", (F.col("gender") == "Female").alias("female")).persist()
    staff, quartile = e.count(), F.lit(1)
    for q in (1, 2, 3):
        last = q * staff // 4
        if last:
            salary, before = value_at(e, "salary", last)
            last_id, _ = value_at(e.filter(F.col("salary") == salary), "id", last - before)
            above = (F.col("salary") > salary) | ((F.col("salary") == salary) & (F.col("id") > last_id))
        else:
            above = F.lit(True)
        quartile = quartile + above.cast("int")
    e.unpersist()
    women, men = (F.when(F.col("female") == sex, F.col("salary")) for sex in (True, False))
    names = ("female_lower_quartile", "female_lower_middle_quartile", "female_upper_middle_quartile", "female_top_quartile")
    share = F.col("female").cast("double") * 100
    out = e.withColumn("quartile", quartile).agg(
        F.count("*").alias("staff"), F.avg(women).alias("fmean"), F.avg(men).alias("mmean"),
        F.median(women).alias("fmed"), F.median(men).alias("mmed"),
        *[F.avg(F.when(F.col("quartile") == i, share)).alias(name) for i, name in enumerate(names, 1)])
    return out.select("staff", _gap_percent("mmean", "fmean").alias("diff_mean_percent"),
                      _gap_percent("mmed", "fmed").alias("diff_median_percent"), *names)


def investment_participation_by_gender(employees: DataFrame, investments: DataFrame) -> DataFrame:
    """Share of each gender's staff with at least one settled trade."""
    e = employees.select("id", "gender").dropDuplicates(["id"]).withColumn("gender", gender_or_unknown("gender"))
    investors = (investments.filter(F.col("state") == "completed")
                 .select(F.col("employee_id").alias("id")).distinct().withColumn("__inv", F.lit(1)))
    j = e.join(investors, "id", "left")
    g = j.groupBy("gender").agg(F.countDistinct("id").alias("staff"),
                                F.countDistinct(F.when(F.col("__inv") == 1, F.col("id"))).alias("investors"))
    return g.withColumn("participation", F.col("investors") / F.col("staff"))


def savings_rate_by_gender(employees: DataFrame, investments: DataFrame) -> DataFrame:
    """Money invested per calendar year over salary, per gender and industry.

    Staff without a purchase in a year have a rate of 0 in it. Trades are summed
    per employee and year before the join, and staff are counted once per group,
    so no row per employee and year is made for those who save nothing.
    """
    staff = (unique_employees(employees).filter("salary > 0")
             .select("id", "salary", gender_or_unknown("gender").alias("gender"), F.col("industries").alias("industry")))
    buys = settled_dated(investments.filter("type = 'BuyInvestment'"))
    invested = (buys.select(*investments.columns, "trade_date").distinct()
                .groupBy(F.col("employee_id").alias("id"), F.year("trade_date").alias("year"))
                .agg((F.coalesce(F.sum("amount_pennies"), F.lit(0)) / 100).alias("money")))
    rates = staff.join(invested, "id").withColumn("rate", F.col("money") / F.col("salary"))
    saver = F.when(F.col("rate") > 0, F.col("rate"))
    saved = rates.groupBy("year", "gender", "industry").agg(
        F.count(saver).alias("savers"), F.sum("rate").alias("rates"), F.median(saver).alias("median_saver_rate")).alias("s")
    groups = staff.groupBy("gender", "industry").agg(F.count("*").alias("staff"), F.avg("salary").alias("mean_salary"))
    years = [r.year for r in buys.select(F.year("trade_date").alias("year")).distinct().collect()]  # calendar years
    g = groups.withColumn("year", F.explode(F.lit(years).cast("array<int>"))).alias("g")
    same = ((F.col("g.year") == F.col("s.year")) & (F.col("g.gender") == F.col("s.gender"))
            & F.col("g.industry").eqNullSafe(F.col("s.industry")))
    return g.join(saved, same, "left").select(
        "g.year", "g.gender", "g.industry", "staff", F.coalesce("savers", F.lit(0)).alias("savers"), "mean_salary",
        (F.coalesce("rates", F.lit(0.0)) / F.col("staff")).alias("mean_rate"), "median_saver_rate")


def approx_salary_quantiles(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate salary deciles and quartiles per gender ('Unknown' for the rest)."""
    e = (unique_employees(employees).withColumn("gender", gender_or_unknown("gender"))
         .filter(F.col("salary").isNotNull()))
    q = F.percentile_approx("salary", [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    g = e.groupBy("gender").agg(q.alias("__q"))
    return g.select("gender", *[F.col("__q")[i].cast("bigint").alias(n)
                                for i, n in enumerate(["p10", "p25", "p50", "p75", "p90"])])
