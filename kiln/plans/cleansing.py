"""Cleansing rules applied to whole raw feeds, one rule per report.

Each function takes a session and a folder of raw feeds and returns a lazy
DataFrame that shows one rule at work: the raw value beside the cleaned one.
They are the building blocks of the silver layer, exposed so each rule can be
inspected and tested over the full tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import cleanse as C
from kiln.operators.dedupe import drop_null_keys as drop_null_key_rows
from kiln.operators.history import current_rows
from kiln.operators.quality import union_all
from kiln.plans import silver
from kiln.plans.gold import join_customer_demographics
from kiln.plans.star import DEFAULT_AS_OF, build_star
from kiln.sources.tables import read_table


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows that have a customer id."""
    return drop_null_key_rows(read_table(spark, root, "crm_cust_info"), ["cst_id"])


def trim_text(spark: SparkSession, root: str) -> DataFrame:
    """Customer names and category columns with surrounding spaces trimmed."""
    customers = read_table(spark, root, "crm_cust_info").select(
        F.lit("crm_cust_info").alias("source"),
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("first_name"),
        C.trim_spaces("cst_lastname").alias("last_name"),
    )
    categories = read_table(spark, root, "erp_px_cat_g1v2").select(
        F.lit("erp_px_cat_g1v2").alias("source"),
        *[C.trim_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")],
    )
    return customers.unionByName(categories, allowMissingColumns=True).select(
        "source", "cst_id", "cst_key", "first_name", "last_name",
        "id", "cat", "subcat", "maintenance",
    )


def decode_marital_status(spark: SparkSession, root: str) -> DataFrame:
    """Raw marital status beside its decoded label."""
    return read_table(spark, root, "crm_cust_info").select(
        "cst_id", "cst_key", "cst_marital_status",
        C.decode_marital_status("cst_marital_status").alias("marital_status"),
    )


def decode_crm_gender(spark: SparkSession, root: str) -> DataFrame:
    """Raw CRM gender beside its decoded label."""
    return read_table(spark, root, "crm_cust_info").select(
        "cst_id", "cst_key", "cst_gndr", C.decode_crm_gender("cst_gndr").alias("gender"),
    )


def decode_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Raw product line code beside its decoded label."""
    return read_table(spark, root, "crm_prd_info").select(
        "prd_id", "prd_line", C.decode_product_line("prd_line").alias("product_line"),
    )


def decode_erp_gender(spark: SparkSession, root: str) -> DataFrame:
    """Raw ERP gender text beside its decoded label."""
    return read_table(spark, root, "erp_cust_az12").select(
        "cid", "gen", C.decode_erp_gender("gen").alias("gender"),
    )


def normalize_country(spark: SparkSession, root: str) -> DataFrame:
    """Raw country text beside the standardised country."""
    return read_table(spark, root, "erp_loc_a101").select(
        "cid", "cntry", C.normalize_country("cntry").alias("country"),
    )


def split_product_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw product key beside its category id and product number."""
    category, number = C.split_key("prd_key")
    return read_table(spark, root, "crm_prd_info").select(
        "prd_id", "prd_key", category.alias("cat_id"), number.alias("product_number"),
    )


def default_missing_cost(spark: SparkSession, root: str) -> DataFrame:
    """Raw product cost beside the cost with missing values set to 0."""
    return read_table(spark, root, "crm_prd_info").select(
        "prd_id", "prd_cost", C.default_to("prd_cost", 0.0).alias("cost"),
    )


def parse_int_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales dates parsed from ``yyyymmdd`` integers; an impossible date fails the job."""
    return read_table(spark, root, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key",
        C.int_to_date("sls_order_dt").alias("order_date"),
        C.int_to_date("sls_ship_dt").alias("ship_date"),
        C.int_to_date("sls_due_dt").alias("due_date"),
    )


def repair_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales values beside the repaired line amount."""
    return read_table(spark, root, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sales_amount"),
    )


def repair_unit_price(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales values beside the repaired unit price."""
    return read_table(spark, root, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key", "sls_sales", "sls_quantity", "sls_price",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("price"),
    )


def conform_types(spark: SparkSession, root: str) -> DataFrame:
    """Repaired amount and price cast to their stored types (INT, DECIMAL(10,2))."""
    return read_table(spark, root, "crm_sales_details").select(
        "sls_ord_num", "sls_prd_key",
        C.to_int_half_even(
            C.repaired_amount_exact("sls_sales", "sls_quantity", "sls_price")
        ).alias("sales_amount"),
        C.to_decimal(C.repair_price("sls_sales", "sls_quantity", "sls_price")).alias("price"),
    )


def strip_id_prefix(spark: SparkSession, root: str) -> DataFrame:
    """ERP customer id beside the id without its system prefix."""
    return read_table(spark, root, "erp_cust_az12").select(
        "cid", C.strip_prefix("cid").alias("customer_number"),
    )


def strip_id_separators(spark: SparkSession, root: str) -> DataFrame:
    """ERP location id beside the id without dashes."""
    return read_table(spark, root, "erp_loc_a101").select(
        "cid", C.remove_chars("cid", "-").alias("customer_number"),
    )


def null_implausible_birthdate(spark: SparkSession, root: str,
                               as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Raw birth date beside the date kept only when plausible on ``as_of``."""
    return read_table(spark, root, "erp_cust_az12").select(
        "cid", "bdate", C.plausible_birthdate("bdate", as_of).alias("birthday"),
    )


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate keys of every distinct customer id, product version id and order number."""
    def keys(table: str, column: str, entity: str) -> DataFrame:
        ids = read_table(spark, root, table).select(F.col(column).cast(T.StringType()).alias("source_id"))
        return ids.distinct().select(
            F.lit(entity).alias("entity"), "source_id",
            C.surrogate_key("source_id").alias("surrogate_key"),
        )

    return union_all([
        keys("crm_cust_info", "cst_id", "customer"),
        keys("crm_prd_info", "prd_id", "product"),
        keys("crm_sales_details", "sls_ord_num", "order"),
    ])


def resolve_gender(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """CRM gender unless missing or n/a, then ERP gender, then n/a."""
    star = build_star(spark, root, as_of)
    joined = join_customer_demographics(star.silver["crm_cust_info"], star.silver["erp_cust_az12"])
    return joined.select(
        "cst_id",
        F.col("cst_gndr").alias("crm_gender"),
        F.col("__erp_gen").alias("erp_gender"),
        C.prefer("cst_gndr", "__erp_gen").alias("gender"),
    )


def rebuild_validity(spark: SparkSession, root: str) -> DataFrame:
    """Product versions with end dates rebuilt from the next version's start."""
    return silver.rebuild_validity(read_table(spark, root, "crm_prd_info")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt",
    )


def current_versions(spark: SparkSession, root: str) -> DataFrame:
    """The open product versions after rebuilding validity."""
    return current_rows(rebuild_validity(spark, root), "prd_end_dt")


def dedupe_customers(spark: SparkSession, root: str) -> DataFrame:
    """One raw CRM row per customer id, by the customer ranking."""
    return silver.dedupe_customers(read_table(spark, root, "crm_cust_info"))


def stamp_load_time(spark: SparkSession, root: str,
                    loaded_at: dt.datetime = dt.datetime(2025, 1, 1, 6, 0, 0)) -> DataFrame:
    """Categories stamped with one load time for the whole load."""
    return silver.stamp(read_table(spark, root, "erp_px_cat_g1v2"), "dwh_created_at", loaded_at)
