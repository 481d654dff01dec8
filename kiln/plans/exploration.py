"""Profiling reports over the raw feeds.

These answer the questions an analyst asks before writing cleansing rules:
what is in each column, which keys repeat, which codes occur, and which rows
break obvious rules. All are lazy DataFrames over the full tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import specs
from kiln.operators import profiling as P
from kiln.operators.quality import union_all
from kiln.sources.tables import read_feeds, read_table


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Position, name, type, non-NULL count and row count of every feed column."""
    feeds = read_feeds(spark, root, split=False)
    return union_all([P.profile(df, name) for name, df in feeds.items()])


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every feed column's rows, NULLs, estimated distinct count, min and max."""
    feeds = read_feeds(spark, root)
    return union_all([P.approx_profile(df, name) for name, df in feeds.items()])


PREVIEW_ROWS = {"crm_cust_info": 100, "crm_sales_details": 20}


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """A sample of raw rows: 100 customers and 20 sales lines, unordered."""
    frames = [
        P.preview(read_table(spark, root, name, split=False), n).withColumn("source", F.lit(name))
        for name, n in PREVIEW_ROWS.items()
    ]
    columns = ["source"] + specs.BRONZE["crm_cust_info"].columns \
        + specs.BRONZE["crm_sales_details"].columns
    return frames[0].unionByName(frames[1], allowMissingColumns=True).select(*columns)


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated customer ids, customer numbers and product version ids."""
    customers = read_table(spark, root, "crm_cust_info")
    products = read_table(spark, root, "crm_prd_info")
    return union_all([
        P.duplicate_keys(customers, "crm_cust_info", "cst_id"),
        P.duplicate_keys(customers, "crm_cust_info", "cst_key"),
        P.duplicate_keys(products, "crm_prd_info", "prd_id"),
    ])


def value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Frequencies of raw gender, marital status and product line codes."""
    customers = read_table(spark, root, "crm_cust_info")
    products = read_table(spark, root, "crm_prd_info")
    return union_all([
        P.value_counts(customers, "crm_cust_info", "cst_gndr"),
        P.value_counts(customers, "crm_cust_info", "cst_marital_status"),
        P.value_counts(products, "crm_prd_info", "prd_line"),
    ])


def lines_per_order(spark: SparkSession, root: str) -> DataFrame:
    """Number of sales lines per order number."""
    return read_table(spark, root, "crm_sales_details").groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("lines")
    )


def inverted_date_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Product versions whose source end precedes the start, or with no start."""
    return P.inverted_ranges(read_table(spark, root, "crm_prd_info"), "prd_start_dt", "prd_end_dt")


def invalid_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose amount or price is negative or missing."""
    return P.negative_or_null(
        read_table(spark, root, "crm_sales_details"),
        ["sls_price", "sls_sales"],
        ["sls_ord_num", "sls_cust_id", "sls_sales", "sls_price"],
    )


def invalid_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose quantity is negative, missing or fractional."""
    return P.invalid_quantities(
        read_table(spark, root, "crm_sales_details"),
        "sls_quantity",
        ["sls_ord_num", "sls_cust_id", "sls_quantity"],
    )


def malformed_int_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with a zero or non-8-digit order or ship date."""
    sales = read_table(spark, root, "crm_sales_details")
    return sales.where(P.malformed_int_dates(sales, ["sls_order_dt", "sls_ship_dt"])).select(
        "sls_order_dt", P.lenient_date("sls_ship_dt").alias("ship_date")
    )


def suspect_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows whose id is missing or repeated."""
    return P.suspect_key_rows(read_table(spark, root, "crm_cust_info"), "cst_id")


# --------------------------------------------------------------- reference SQL
# DuckDB SQL over the raw feed tables that states what each report returns.

def _union(selects: list[str]) -> str:
    return "\nUNION ALL\n".join(selects)


PROFILE_COLUMNS_SQL = _union([
    f"SELECT '{name}' AS table_name, {i} AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
    f"count(*) AS row_count FROM {name}"
    for name, spec in specs.BRONZE.items()
    for i, f in enumerate(spec.schema.fields)
])

DUPLICATE_KEYS_SQL = _union([
    f"SELECT '{table}' AS table_name, '{key}' AS column_name, "
    f"CAST({key} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM {table} GROUP BY {key} HAVING count(*) > 1"
    for table, key in (("crm_cust_info", "cst_id"), ("crm_cust_info", "cst_key"),
                       ("crm_prd_info", "prd_id"))
])

VALUE_COUNTS_SQL = _union([
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
    f"CAST({column} AS VARCHAR) AS value, count(*) AS occurrences "
    f"FROM {table} GROUP BY {column}"
    for table, column in (("crm_cust_info", "cst_gndr"), ("crm_cust_info", "cst_marital_status"),
                          ("crm_prd_info", "prd_line"))
])

LINES_PER_ORDER_SQL = """
    SELECT sls_ord_num, count(*) AS lines FROM crm_sales_details GROUP BY sls_ord_num"""

INVERTED_DATE_RANGES_SQL = """
    SELECT prd_start_dt, prd_end_dt, CAST(prd_end_dt - prd_start_dt AS INTEGER) AS diff
    FROM crm_prd_info WHERE prd_end_dt < prd_start_dt OR prd_start_dt IS NULL"""

INVALID_AMOUNTS_SQL = """
    SELECT sls_ord_num, sls_cust_id, sls_sales, sls_price FROM crm_sales_details
    WHERE sls_price < 0 OR sls_price IS NULL OR sls_sales < 0 OR sls_sales IS NULL"""

INVALID_QUANTITIES_SQL = """
    SELECT sls_ord_num, sls_cust_id, sls_quantity FROM crm_sales_details
    WHERE sls_quantity < 0 OR sls_quantity IS NULL OR sls_quantity % 1 <> 0"""

MALFORMED_INT_DATES_SQL = """
    SELECT sls_order_dt,
           CASE WHEN sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8 THEN NULL
                ELSE CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END
             AS ship_date
    FROM crm_sales_details
    WHERE coalesce(sls_order_dt = 0 OR length(CAST(sls_order_dt AS VARCHAR)) <> 8
                   OR sls_ship_dt = 0 OR length(CAST(sls_ship_dt AS VARCHAR)) <> 8, false)"""

SUSPECT_KEY_ROWS_SQL = """
    SELECT * FROM crm_cust_info
    WHERE cst_id IS NULL
       OR cst_id IN (SELECT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL
                     GROUP BY cst_id HAVING count(*) > 1)"""
