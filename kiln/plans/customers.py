"""Customers over time: their attributes' history, and whether they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions import cleanse as C
from kiln.operators.dedupe import drop_null_keys, keep_first
from kiln.operators.history import merge_runs
from kiln.plans.silver import clean_customers, customer_ranking
from kiln.plans.star import build_star
from kiln.sources.tables import read_table

ATTRIBUTES = ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def attribute_history(registrations: DataFrame) -> DataFrame:
    """Periods (``valid_from``, ``valid_to``) of each customer's clean attributes.

    A registration counts from its creation date, or from the beginning if it has none.
    Of several on one day the one counts that deduplication would keep.
    """
    daily = keep_first(drop_null_keys(registrations, ["cst_id"]), ["cst_id", "cst_create_date"], customer_ranking())
    dated = clean_customers(daily).withColumnRenamed("cst_create_date", "valid_from")
    return merge_runs(dated, ["cst_id"], "valid_from", "valid_to", ATTRIBUTES).select("cst_id", "valid_from", "valid_to", *ATTRIBUTES)


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """History of the attributes of every CRM customer."""
    return attribute_history(read_table(spark, root, "crm_cust_info"))


def retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and month after it: customers who bought, their share, and revenue.

    ``sales`` are clean lines; those without a customer or order date aren't counted.
    Lines are first added up per customer and month, so that a customer with very many
    lines costs one row per month and task.
    """
    monthly = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()) \
        .groupBy("sls_cust_id", C.month_start("sls_order_dt").alias("month")).agg(F.sum("sls_sales").alias("revenue"))
    # Rows of a customer are at most its months, and stay where they are for the next two steps.
    history = monthly.groupBy("sls_cust_id").agg(F.min("month").alias("cohort_month"), F.collect_list(F.struct("month", "revenue")).alias("months"))
    rows = history.select("cohort_month", F.inline("months"))
    after = F.months_between("month", "cohort_month").cast("int")
    cohorts = rows.groupBy("cohort_month", after.alias("months_after")).agg(
        F.count("*").alias("active_customers"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    # Everyone buys in the first month, so its customers are the whole cohort.
    sizes = cohorts.where("months_after = 0").select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return cohorts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"), "revenue",
    )


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Retention and revenue of each first-purchase month over all sales."""
    return retention(build_star(spark, root).silver["crm_sales_details"])
