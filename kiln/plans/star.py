"""The whole warehouse as lazy DataFrames over a folder of raw feeds.

``build_star`` composes the silver and gold builders without writing
anything, for reports and checks over the feeds. The layer jobs
(``kiln.plans.jobs``) run the same builders but materialise every layer.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kiln.plans import gold, silver
from kiln.session import shared_dir
from kiln.sources.tables import read_feeds

# Run date of the published example runs; jobs pass their own run date.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def now() -> dt.datetime:
    """The load time of a run, resolved once on the driver."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back from there."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Star:
    """Raw, silver and gold tables of one set of feeds.

    Tables are built on first access. The two dimensions are written once to
    the session's shared checkpoint folder (``DataFrame.checkpoint``) when
    first used: the fact's joins check their size and then read them, and
    without the cut both would recompute the dimension from the raw feeds.
    """

    def __init__(self, raw: dict[str, DataFrame], as_of: dt.date, loaded_at: dt.datetime):
        self.raw = raw
        self.as_of = as_of
        self.loaded_at = loaded_at
        self.silver = silver.build_silver(raw, as_of, loaded_at)

    @cached_property
    def dim_customers(self) -> DataFrame:
        clean = self.silver
        return materialise(gold.dim_customers(
            clean["crm_cust_info"], clean["erp_cust_az12"], clean["erp_loc_a101"], self.loaded_at
        ))

    @cached_property
    def dim_products(self) -> DataFrame:
        return materialise(gold.dim_products(
            self.silver["crm_prd_info"], self.silver["erp_px_cat_g1v2"], self.loaded_at
        ))

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(
            self.silver["crm_sales_details"], self.dim_products, self.dim_customers, self.loaded_at
        )


def star_from_raw(raw: dict[str, DataFrame], as_of: dt.date = DEFAULT_AS_OF,
                  loaded_at: dt.datetime | None = None) -> Star:
    """The warehouse built lazily from already loaded raw tables."""
    return Star(raw, as_of, loaded_at or now())


def build_star(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF,
               loaded_at: dt.datetime | None = None) -> Star:
    """Raw, silver and gold tables of the feeds under ``root``, unmaterialised."""
    return star_from_raw(read_feeds(spark, root), as_of, loaded_at)
