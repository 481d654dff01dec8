"""Silver layer: clean, typed, deduplicated copies of the six raw feeds.

Each builder is a pure ``DataFrame -> DataFrame`` function of a raw table.
Only ``silver_customers`` and ``silver_products`` shuffle (one window each);
the other four are single projections that run map-side.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import cleanse as C
from kiln.operators.dedupe import drop_null_keys, keep_first
from kiln.operators.history import close_intervals
from kiln.sources.tables import LazyTables


def ntz_literal(value: dt.datetime) -> Column:
    """A timestamp without time zone, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def instant_literal(value: dt.datetime) -> Column:
    """A timestamp (instant); naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def stamp(df: DataFrame, name: str, loaded_at: dt.datetime, with_zone: bool = False) -> DataFrame:
    """Add the load-time column ``name``: one literal value for the whole load."""
    value = instant_literal(loaded_at) if with_zone else ntz_literal(loaded_at)
    return df.withColumn(name, value)


def customer_ranking() -> list[Column]:
    """Order in which one CRM row per customer id is kept.

    Upper-cased raw marital status descending with NULL first (NULL beats
    'S', which beats 'M'), then newest creation date, then the other columns
    ascending so that only identical rows can tie.
    """
    return [
        F.upper(F.col("cst_marital_status")).desc_nulls_first(),
        F.col("cst_create_date").desc_nulls_last(),
        F.col("cst_key").asc_nulls_first(),
        F.col("cst_firstname").asc_nulls_first(),
        F.col("cst_lastname").asc_nulls_first(),
        F.col("cst_gndr").asc_nulls_first(),
        F.col("cst_marital_status").asc_nulls_first(),
    ]


def dedupe_customers(raw: DataFrame) -> DataFrame:
    """One raw CRM row per non-NULL customer id (raw values unchanged)."""
    return keep_first(drop_null_keys(raw, ["cst_id"]), ["cst_id"], customer_ranking())


def silver_customers(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Clean customers: deduplicated, names trimmed, codes decoded."""
    return stamp(clean_customers(dedupe_customers(raw)), "dwh_created_at", loaded_at)


def clean_customers(raw: DataFrame) -> DataFrame:
    """CRM customer rows with trimmed names and decoded codes."""
    return raw.select(
        "cst_id",
        "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_marital_status("cst_marital_status").alias("cst_marital_status"),
        C.decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def rebuild_validity(raw: DataFrame) -> DataFrame:
    """Product versions with end dates rebuilt from the next start of the raw key."""
    return close_intervals(raw, ["prd_key"], "prd_start_dt", "prd_end_dt", tiebreak=["prd_id"])


def silver_products(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Product version history, every raw row kept.

    The validity window runs over the full raw key, before it is split into
    category id and product number.
    """
    rebuilt = rebuild_validity(raw)
    category, number = C.split_key("prd_key")
    out = rebuilt.select(
        "prd_id",
        category.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        C.default_to("prd_cost", 0.0).alias("prd_cost"),
        C.decode_product_line("prd_line").alias("prd_line"),
        "prd_start_dt",
        "prd_end_dt",
    )
    return stamp(out, "dwh_created_at", loaded_at)


def silver_sales(raw: DataFrame, loaded_at: dt.datetime, strict_dates: bool = True,
                 keep: Sequence[str] = ()) -> DataFrame:
    """Repaired sales lines, every raw line kept, in one projection.

    Both repairs read the original amount, quantity and price. Columns to ``keep``
    come first, unchanged.
    """
    out = raw.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        C.int_to_date("sls_order_dt", strict_dates).alias("sls_order_dt"),
        C.int_to_date("sls_ship_dt", strict_dates).alias("sls_ship_dt"),
        C.int_to_date("sls_due_dt", strict_dates).alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )
    return stamp(out, "dwh_created_at", loaded_at)


def silver_demographics(raw: DataFrame, as_of: dt.date, loaded_at: dt.datetime) -> DataFrame:
    """ERP demographics: id prefix stripped, implausible birth dates nulled, gender decoded."""
    out = raw.select(
        C.strip_prefix("cid").alias("cid"),
        C.plausible_birthdate("bdate", as_of).alias("bdate"),
        C.decode_erp_gender("gen").alias("gen"),
    )
    return stamp(out, "dwh_created_at", loaded_at)


def silver_locations(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """ERP locations: dashes removed from ids, country standardised."""
    out = raw.select(
        C.remove_chars("cid", "-").alias("cid"),
        C.normalize_country("cntry").alias("cntry"),
    )
    return stamp(out, "dwh_created_at", loaded_at)


def silver_categories(raw: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """ERP categories with spaces trimmed from every column."""
    out = raw.select(*[C.trim_spaces(c).alias(c) for c in ("id", "cat", "subcat", "maintenance")])
    return stamp(out, "dwh_created_at", loaded_at)


def build_silver(raw: Mapping[str, DataFrame], as_of: dt.date,
                 loaded_at: dt.datetime) -> Mapping[str, DataFrame]:
    """The six silver tables from the six raw tables, keyed by feed name and built on first use."""
    return LazyTables({
        "crm_cust_info": lambda: silver_customers(raw["crm_cust_info"], loaded_at),
        "crm_prd_info": lambda: silver_products(raw["crm_prd_info"], loaded_at),
        "crm_sales_details": lambda: silver_sales(raw["crm_sales_details"], loaded_at),
        "erp_cust_az12": lambda: silver_demographics(raw["erp_cust_az12"], as_of, loaded_at),
        "erp_loc_a101": lambda: silver_locations(raw["erp_loc_a101"], loaded_at),
        "erp_px_cat_g1v2": lambda: silver_categories(raw["erp_px_cat_g1v2"], loaded_at),
    })
