"""Monthly revenue forecasts from the sales history.

A few simple methods compete: the mean of the same month over the last years, for
seasonal sales, and the daily level of the last years, for even ones. Each
forecasts the last known year from the years before it, and the one with the
smallest error over all categories forecasts the next year. The history of a
category is one number per month, so all of this happens within its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.reports import monthly_sales_by_category
from kiln.plans.star import materialise

#: A method averages up to so many years before the one it forecasts.
MOST_YEARS = 4
FIRST_YEAR, LAST_YEAR = 2024, 2025


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def forecasts(series: DataFrame, start: int, year: int) -> DataFrame:
    """Revenue of each ``month`` of ``year`` by each method, from earlier years only.

    ``series`` has the ``revenue`` of all months from January of the year ``start``. A
    method is known by ``years``, how many it averages, and ``seasonal``.
    """
    known = max(1, min(MOST_YEARS, year - start))
    first_day = F.lit(dt.date(year, 1, 1))
    tried = series.withColumn("month", F.explode(F.sequence(first_day, F.lit(dt.date(year, 12, 1)), F.expr("interval 1 month")))) \
        .withColumn("years", F.explode(F.sequence(F.lit(1), F.lit(known)))) \
        .withColumn("seasonal", F.explode(F.array(F.lit(True), F.lit(False))))
    january = 12 * (year - start)  # months before the year
    at = lambda place: F.coalesce(F.try_element_at("revenue", place.cast("int")), F.lit(0.0))
    same_month = _sum(F.transform(F.sequence(F.lit(1), F.col("years")), lambda back: F.when(
        january >= 12 * back, at(january + F.month("month") - 12 * back)).otherwise(0.0))) / F.col("years")
    days = F.datediff(first_day, F.add_months(first_day, -12 * F.col("years")))
    recent = F.slice("revenue", F.greatest(F.lit(1), january + 1 - 12 * F.col("years")), F.least(F.lit(january), 12 * F.col("years")))
    level = _sum(recent) / days * F.dayofmonth(F.last_day("month"))
    return tried.select(
        "category", "month", "years", "seasonal", at(F.lit(january) + F.month("month")).alias("actual"),
        F.greatest(F.when(F.col("seasonal"), same_month).otherwise(level), F.lit(0.0)).alias("forecast"),
    )


def forecast_revenue(monthly: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """``actual`` and ``forecast`` revenue per ``category`` and ``month`` from ``first_year`` to ``last_year``.

    ``monthly`` has ``category``, ``month`` and ``revenue``. Each year is forecast from the
    years before it, and so is the choice of its method. The last year counts as
    unknown. Categories without a month before ``first_year`` are left out.
    """
    dated = materialise(monthly.where(F.col("month").isNotNull()).select("category", "month", F.col("revenue").cast("double").alias("revenue")))
    start = dated.agg(F.min(F.year("month"))).first()[0] or first_year
    months = F.sequence(F.lit(dt.date(start, 1, 1)), F.lit(dt.date(last_year, 12, 1)), F.expr("interval 1 month"))
    series = dated.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias("known")) \
        .where(F.exists(F.map_keys("known"), lambda month: F.year(month) < first_year)) \
        .select("category", F.transform(months, lambda month: F.coalesce(F.try_element_at("known", month), F.lit(0.0))).alias("revenue"))
    found = None
    for year in range(first_year, last_year + 1):
        error = F.sum(F.abs(F.col("forecast") - F.col("actual")))
        best = forecasts(series, start, year - 1).groupBy("years", "seasonal").agg(error.alias("error")).orderBy("error", "years", "seasonal").first()
        chosen = forecasts(series, start, year)
        if best is not None:
            chosen = chosen.where((F.col("years") == best.years) & (F.col("seasonal") == best.seasonal))
        actual = F.lit(None) if year == last_year else F.col("actual")
        rows = chosen.select("category", "month", actual.cast("long").alias("actual"), "forecast")
        found = rows if found is None else found.unionByName(rows)
    return found


def monthly_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecasts of 2024, beside what was sold, and of 2025, per product category."""
    return forecast_revenue(monthly_sales_by_category(spark, root), FIRST_YEAR, LAST_YEAR)
