"""Silver and gold tables of a folder of raw feeds, as lazy DataFrames.

Each function builds one warehouse table (or one join step of the gold layer)
straight from the feeds, without writing anything; the layer jobs in
``kiln.plans.jobs`` build the same tables and persist them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import specs
from kiln.functions import cleanse as C
from kiln.operators.totals import with_group_totals
from kiln.plans import gold
from kiln.plans.star import DEFAULT_AS_OF, build_star, star_from_raw
from kiln.sources.tables import LazyTables, read_feeds, read_table


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers: one per id, names trimmed, codes decoded."""
    return build_star(spark, root).silver["crm_cust_info"]


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Product version history with rebuilt validity and decoded lines."""
    return build_star(spark, root).silver["crm_prd_info"]


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with parsed dates and repaired amounts and prices."""
    return build_star(spark, root).silver["crm_sales_details"]


def silver_demographics(spark: SparkSession, root: str,
                        as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics with clean ids, plausible birth dates and decoded genders."""
    return build_star(spark, root, as_of).silver["erp_cust_az12"]


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """ERP locations with clean ids and standardised countries."""
    return build_star(spark, root).silver["erp_loc_a101"]


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """ERP product categories with surrounding spaces trimmed."""
    return build_star(spark, root).silver["erp_px_cat_g1v2"]


def dim_customers(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The customer dimension."""
    return build_star(spark, root, as_of).dim_customers


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension (current versions)."""
    return build_star(spark, root).dim_products


def fact_sales(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The sales fact keyed to both dimensions."""
    return build_star(spark, root, as_of).fact_sales


def fact_with_revenue(fact: DataFrame) -> DataFrame:
    """Sales fact rows with the revenue of their whole product and of their whole customer.

    With many customers all rows are moved for that. They carry the bytes that product and customer
    keys stand for, and no order key, which follows from the order number.
    """
    columns = [c for c in fact.columns if c != "dwh_registered_at"]
    keys = ["product_key", "customer_key"]
    small = fact.select(*columns).drop("order_key").withColumns({key: F.unhex(key) for key in keys})
    summed = with_group_totals(small, {
        "product_revenue": ("product_key", "sales_amount"), "customer_revenue": ("customer_key", "sales_amount"),
    })
    texts = {key: F.lower(F.hex(key)) for key in keys}
    return summed.withColumns({**texts, "order_key": C.surrogate_key("order_number")}).select(*columns, "product_revenue", "customer_revenue")


def skewed_fact_sales(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The fact of the table ``skewed_sales_details``, with revenue per product and per customer.

    One product and one customer may each be on a third of all lines.
    """
    spec = specs.BRONZE["crm_sales_details"]
    feeds = read_feeds(spark, root)
    raw = LazyTables({name: lambda name=name: feeds[name] for name in feeds} | {
        spec.name: lambda: read_table(spark, root, "skewed_sales_details", spec.schema, spec.spread_by)
    })
    return fact_with_revenue(star_from_raw(raw, as_of).fact_sales)


def join_customer_demographics(spark: SparkSession, root: str,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Clean customers with their ERP birth date and gender."""
    star = build_star(spark, root, as_of)
    joined = gold.join_customer_demographics(
        star.silver["crm_cust_info"], star.silver["erp_cust_az12"]
    )
    return joined.select("cst_id", "cst_key", "bdate", F.col("__erp_gen").alias("gen"))


def join_customer_location(spark: SparkSession, root: str) -> DataFrame:
    """Clean customers with their standardised country."""
    star = build_star(spark, root)
    joined = gold.join_customer_location(star.silver["crm_cust_info"], star.silver["erp_loc_a101"])
    return joined.select("cst_id", "cst_key", F.col("__country").alias("country"))


def join_product_category(spark: SparkSession, root: str) -> DataFrame:
    """Current product versions with their category details."""
    from kiln.operators.history import current_rows

    star = build_star(spark, root)
    current = current_rows(star.silver["crm_prd_info"], "prd_end_dt")
    joined = gold.join_product_category(current, star.silver["erp_px_cat_g1v2"])
    return joined.select("prd_id", "cat_id", "cat", "subcat", "maintenance")


def lookup_product_key(spark: SparkSession, root: str) -> DataFrame:
    """Silver sales lines with the surrogate key of their current product."""
    star = build_star(spark, root)
    joined = gold.lookup_product_key(star.silver["crm_sales_details"], star.dim_products)
    return joined.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "product_key")


def lookup_customer_key(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver sales lines with the surrogate key of their customer."""
    star = build_star(spark, root, as_of)
    joined = gold.lookup_customer_key(star.silver["crm_sales_details"], star.dim_customers)
    return joined.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "customer_key")
