"""Products that are bought together.

Every order is a basket of different products, and all pairs within each basket
are counted. A basket of n products has n² / 2 pairs, so a huge one would keep a
single task busy. Its products are therefore dealt over blocks, and each two
blocks meet in a task of their own; ordinary baskets are one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators.joins import enrich
from kiln.session import new_work_dir
from kiln.sources.tables import read_table

#: Products in a block of a basket.
BLOCK = 200


def pair_counts(items: DataFrame, sizes: DataFrame, block: int = BLOCK) -> DataFrame:
    """``orders_together`` of each two products of ``items`` (distinct ``basket`` and ``product``).

    ``sizes`` has the number ``n`` of products of each ``basket``.
    """
    large = sizes.where(F.col("n") > block).select(F.col("basket").alias("__basket"), F.ceil(F.col("n") / block).alias("__blocks"))
    dealt = enrich(items, large, ["basket"], ["__basket"]).withColumn("blocks", F.coalesce("__blocks", F.lit(1)))
    placed = dealt.withColumn("block", F.pmod(F.xxhash64("product"), F.col("blocks")))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    members = cells.groupBy("basket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")) \
        .agg(F.sort_array(F.collect_list(F.struct("product", "block"))).alias("members"))  # about two blocks at most
    ahead = members.where(F.size("members") > 1).select("low", "high", "members", F.posexplode("members").alias("place", "one"))
    pairs = ahead.select("low", "high", "one", F.explode(F.slice("members", F.col("place") + 2, F.size("members"))).alias("two"))
    # Two products of one block meet in the cell of that block alone.
    once = (F.col("low") == F.col("high")) | (F.col("one.block") != F.col("two.block"))
    return pairs.where(once).groupBy(F.col("one.product").alias("product_a"), F.col("two.product").alias("product_b")) \
        .agg(F.count("*").alias("orders_together"))


def bought_together(sales: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per pair of products: common orders, confidence in both directions, and lift over chance.

    ``sales`` are raw lines; those without an order or product number aren't counted, and
    repeated lines count once.
    """
    spark, work = sales.sparkSession, new_work_dir(sales.sparkSession, "baskets")
    sales.select(F.col("sls_ord_num").alias("basket"), F.col("sls_prd_key").alias("product")).dropna().distinct() \
        .write.parquet(f"{work}/items")
    items = spark.read.parquet(f"{work}/items")
    items.groupBy("basket").agg(F.count("*").alias("n")).write.parquet(f"{work}/sizes")
    sizes = spark.read.parquet(f"{work}/sizes")
    baskets = F.lit(float(sizes.count()))
    pairs = pair_counts(items, sizes, block)
    for side in ("a", "b"):
        bought = items.groupBy(F.col("product").alias(f"__{side}")).agg(F.count("*").alias(f"n_{side}"))
        pairs = enrich(pairs, bought, [f"product_{side}"], [f"__{side}"], how="inner")
    together = F.col("orders_together").cast("double")
    return pairs.select(
        "product_a", "product_b", "orders_together",
        (together / F.col("n_a")).alias("confidence_ab"), (together / F.col("n_b")).alias("confidence_ba"),
        (together * baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products bought in the same order, over all raw sales."""
    return bought_together(read_table(spark, root, "crm_sales_details"))
