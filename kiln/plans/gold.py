"""Gold layer: the star schema of customers, products and sales.

Dimensions carry MD5 surrogate keys and business column names; the fact keys
every repaired sales line to both dimensions. Builders return the joined rows
as they are, including unmatched ones: constraint checks run separately
(``kiln.operators.quality``) so that a bad load fails loudly instead of
silently dropping rows.

The fact joins go through ``kiln.operators.joins.enrich``: a dimension of
proven small size is broadcast; otherwise hot keys (one product is on a tenth
of all sales lines) are salted. The key of a customer follows from the customer's
id, so lines are moved for it only if the dimension holds many other keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import cleanse as C
from kiln.operators.history import current_rows
from kiln.operators.joins import HotKeys, enrich, enrich_computed
from kiln.plans.silver import stamp


def join_customer_demographics(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers with ERP birth date and gender (``__erp_gen``); unmatched stay."""
    demo = demographics.select(
        F.col("cid").alias("__demo_cid"), "bdate", F.col("gen").alias("__erp_gen")
    )
    return enrich(customers, demo, ["cst_key"], ["__demo_cid"]).drop("__demo_cid")


def join_customer_location(customers: DataFrame, locations: DataFrame) -> DataFrame:
    """Customers with their standardised country; unmatched stay with NULL."""
    loc = locations.select(F.col("cid").alias("__loc_cid"), F.col("cntry").alias("__country"))
    return enrich(customers, loc, ["cst_key"], ["__loc_cid"]).drop("__loc_cid")


def join_product_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product versions with category, subcategory and maintenance flag."""
    cats = categories.select(F.col("id").alias("__cat_id"), "cat", "subcat", "maintenance")
    return enrich(products, cats, ["cat_id"], ["__cat_id"]).drop("__cat_id")


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  loaded_at: dt.datetime) -> DataFrame:
    """Customer dimension from silver customers, demographics and locations."""
    joined = join_customer_location(join_customer_demographics(customers, demographics), locations)
    out = joined.select(
        C.surrogate_key("cst_id").alias("customer_key"),
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("__country").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        C.prefer("cst_gndr", "__erp_gen").alias("gender"),
        F.col("bdate").alias("birthday"),
        F.col("cst_create_date").cast(T.TimestampNTZType()).alias("created_at"),
    )
    return stamp(out, "dwh_registered_at", loaded_at, with_zone=True)


def dim_products(products: DataFrame, categories: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Product dimension: current versions with categories and decimal cost."""
    joined = join_product_category(current_rows(products, "prd_end_dt"), categories)
    out = joined.select(
        C.surrogate_key("prd_id").alias("product_key"),
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        C.to_decimal("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return stamp(out, "dwh_registered_at", loaded_at, with_zone=True)


def lookup_product_key(sales: DataFrame, products: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Sales lines with ``product_key`` of the current version of their number."""
    keys = products.select(F.col("product_number").alias("__product_number"), "product_key")
    return enrich(sales, keys, ["sls_prd_key"], ["__product_number"], hot=hot).drop("__product_number")


def lookup_customer_key(sales: DataFrame, customers: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Sales lines with the ``customer_key`` of their customer id."""
    return enrich_computed(sales, customers, "sls_cust_id", "customer_id", "customer_key", C.surrogate_key, hot=hot)


def keyed_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales lines with the keys of both dimensions; both joins share one count of hot keys.

    Customers, the larger dimension, come first: should their join move the lines, these
    don't carry a product key yet.
    """
    hot = HotKeys(sales, ["sls_prd_key"], ["sls_cust_id"])
    return lookup_product_key(lookup_customer_key(sales, customers, hot), products, hot)


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               loaded_at: dt.datetime) -> DataFrame:
    """Sales fact: every silver line keyed to both dimensions."""
    return fact_rows(keyed_sales(sales, products, customers), loaded_at)


def fact_rows(keyed: DataFrame, loaded_at: dt.datetime, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed sales lines with the columns of the sales fact, after those to ``keep``."""
    out = keyed.select(
        *keep,
        C.surrogate_key("sls_ord_num").alias("order_key"),
        "product_key",
        "customer_key",
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        C.to_decimal("sls_price").alias("price"),
    )
    return stamp(out, "dwh_registered_at", loaded_at, with_zone=True)
