"""Erase personal values of customers who have long stopped buying.

Names and birth dates of inactive customers are set to NULL in every layer of a
warehouse: in the customer dimension, in the clean and the raw customer tables,
and in the demographics that belong to these customers alone. Keys, attributes
used by reports and all sales stay, so no report changes.

A table is rewritten without the values and published as a new version; then
every other stored version that still holds one is removed, those of failed loads
too. The sales fact isn't touched. An interrupted run leaves the tables readable,
and the next run ends its work; when nothing is left to erase, a run writes
nothing. Versions that another process wrote aren't deleted from here: they are
listed in ``Erasure.remaining`` for whoever owns the warehouse's storage. Values
that a feed still delivers come back with its next load, so run this after one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import specs
from kiln.functions import cleanse as C
from kiln.operators.joins import enrich
from kiln.plans.jobs import load_bronze, load_silver, parquet_feeds, stage_gold
from kiln.plans.star import DEFAULT_AS_OF, now
from kiln.session import new_work_dir
from kiln.sources.warehouse import Warehouse

#: Customers without an order or registration since this day are inactive in the example run.
DEFAULT_CUTOFF = dt.date(2022, 1, 1)


@dataclass(frozen=True)
class Personal:
    """Personal ``columns`` of a table, and the id or number of the customer that a row belongs to."""

    layer: str
    table: str
    columns: tuple[str, ...]
    owner: Callable[[], Column]
    by_number: bool = False


PERSONAL = (
    Personal("bronze", "crm_cust_info", ("cst_firstname", "cst_lastname"), lambda: F.col("cst_id")),
    Personal("bronze", "erp_cust_az12", ("bdate",), lambda: C.strip_prefix("cid"), by_number=True),
    Personal("silver", "crm_cust_info", ("cst_firstname", "cst_lastname"), lambda: F.col("cst_id")),
    Personal("silver", "erp_cust_az12", ("bdate",), lambda: F.col("cid"), by_number=True),
    Personal("gold", "dim_customers", ("first_name", "last_name", "birthday"), lambda: F.col("customer_id")),
)


@dataclass
class Erasure:
    """Ids of the inactive ``customers``, tables ``rewritten``, and folders that still hold erased values."""

    customers: DataFrame
    rewritten: list[tuple[str, str]] = field(default_factory=list)
    remaining: list[str] = field(default_factory=list)


def inactive_customers(customers: DataFrame, sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """``customer_id`` of customers whose registration and orders all lie before ``cutoff``.

    Missing dates are skipped; a customer without any date stays active. Last orders are
    written to the shared folder, so that sales are read once however they are joined.
    """
    last = sales.where(F.col("customer_key").isNotNull()).groupBy(F.col("customer_key").alias("__key")) \
        .agg(F.max("order_date").alias("__last_order"))
    path = new_work_dir(sales.sparkSession, "last-orders")
    last.write.parquet(path)
    last = sales.sparkSession.read.parquet(path)
    dated = enrich(customers.select("customer_key", "customer_id", "created_at"), last, ["customer_key"], ["__key"])
    latest = F.greatest(F.col("created_at").cast("date"), F.col("__last_order"))  # skips NULLs
    return dated.where(latest < F.lit(cutoff)).select("customer_id").distinct()


def numbers_of_only(customers: DataFrame, registrations: DataFrame) -> DataFrame:
    """Customer ``number``s that only the given ``customers`` are registered under.

    ``registrations`` has rows of ``customer_id`` and ``number``, which may repeat. A number that another
    customer has too isn't returned.
    """
    marked = enrich(registrations.dropna(), customers.select(F.col("customer_id").alias("__id")), ["customer_id"], ["__id"])
    return marked.groupBy("number").agg(F.every(F.col("__id").isNotNull()).alias("__all")).where("__all").select("number")


def erase(warehouse: Warehouse, cutoff: dt.date) -> Erasure:
    """Erase the personal values of inactive customers in all layers of ``warehouse``.

    A load that publishes a layer at the same time makes the erasure fail with
    ``PublishConflict``; run it again then.
    """
    spark = warehouse.spark
    work = new_work_dir(spark, "erasure")  # holds ids and numbers only
    dimension = warehouse.read("gold", "dim_customers")
    inactive_customers(dimension, warehouse.read("gold", "fact_sales"), cutoff).write.parquet(f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")
    registrations = warehouse.read("bronze", "crm_cust_info").select(F.col("cst_id").alias("customer_id"), F.col("cst_key").alias("number")) \
        .unionByName(dimension.select("customer_id", F.col("customer_number").alias("number")))
    numbers_of_only(ids, registrations).write.parquet(f"{work}/numbers")
    numbers = spark.read.parquet(f"{work}/numbers")

    def marked(personal: Personal, version: str) -> DataFrame:
        """A stored table with ``__erase``, true where a row has a value to erase."""
        table = warehouse.read_staged(personal.layer, version, personal.table).withColumn("__owner", personal.owner())
        owners = (numbers if personal.by_number else ids).toDF("__inactive")
        found = enrich(table, owners, ["__owner"], ["__inactive"])
        value = F.coalesce(*[F.col(c).cast("string") for c in personal.columns]).isNotNull()
        return found.withColumn("__erase", F.col("__inactive").isNotNull() & value).drop("__owner", "__inactive")

    outcome, stale = Erasure(ids), []
    for layer in specs.LAYERS:
        clean, after = {}, warehouse.last_commit(layer)
        for personal in (p for p in PERSONAL if p.layer == layer):
            current = warehouse.current_version(layer, personal.table)
            for version in warehouse.stored_versions(layer, personal.table):
                table = marked(personal, version)
                if table.where("__erase").isEmpty():
                    continue
                stale.append((layer, version, personal.table))
                if version == current:
                    kept = {c: F.when(~F.col("__erase"), F.col(c)) for c in personal.columns}
                    clean[personal.table] = table.withColumns(kept).drop("__erase")
        if clean:
            version = warehouse.new_version(layer)
            warehouse.write_all(clean, layer, version)
            warehouse.commit(layer, version, after)
            outcome.rewritten += [(layer, table) for table in clean]
    for layer, version, table in stale:  # only now, when every table has its new version
        if not warehouse.remove_table(layer, version, table):
            outcome.remaining.append(warehouse.table_dir(layer, version, table))
    return outcome


def erase_inactive_customers(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
                             cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """The customer dimension of the feeds under ``root`` after erasure, with ``erased`` for inactive customers.

    The dimension is taken as it is: customers whose record breaks a constraint are erased too.
    """
    warehouse = Warehouse(spark, new_work_dir(spark, "erase-customers"))
    load_bronze(spark, parquet_feeds(root), warehouse, feed_format="parquet")
    load_silver(spark, warehouse, as_of)
    warehouse.commit("gold", stage_gold(spark, warehouse, now())[0])
    outcome = erase(warehouse, cutoff)
    customers = warehouse.read("gold", "dim_customers").drop("dwh_registered_at")
    found = enrich(customers, outcome.customers.toDF("__inactive"), ["customer_id"], ["__inactive"])
    return found.withColumn("erased", F.col("__inactive").isNotNull()).drop("__inactive")
