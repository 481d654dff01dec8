"""Reproducible shuffle of a corpus into shards by a keyed permutation.

Rows are numbered in order of id, and a Feistel network over the numbers
``0..n-1`` permutes them. Shard and slot follow from the permuted number by
division, so anyone who knows a row's number, the row count and the seed can
compute where the row lies, and the next shuffle needs only another seed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored

ROUNDS = 3
SHARDS = 40


def _domain(n: int) -> tuple[int, int]:
    """Sides of the smallest near-square grid with at least ``n`` cells."""
    left = max(1, math.isqrt(max(n - 1, 0)) + 1)
    return left, max(1, -(-n // left))


def permuted(number: Column, n: int, seed: int) -> Column:
    """One pass of the Feistel network over the grid that holds ``0..n-1``.

    The grid has fewer than ``sqrt(n) + 1`` cells to spare; a result of ``n`` or
    more is one of them and must be passed through again.
    """
    left_size, right_size = _domain(n)
    left, right = F.floor(number / right_size), number % right_size
    if n > 2**52:  # beyond it, division in doubles is inexact
        left = (number - right) / right_size
    left = left.cast("long")
    for k in range(ROUNDS):
        left = F.pmod(left + F.pmod(F.xxhash64(right, F.lit(seed), F.lit(2 * k)), F.lit(left_size)), F.lit(left_size))
        right = F.pmod(right + F.pmod(F.xxhash64(left, F.lit(seed), F.lit(2 * k + 1)), F.lit(right_size)), F.lit(right_size))
    return left * right_size + right


def _walks(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Where the cycle walk from each spare cell ends: ``spare``, ``landed``.

    The table has fewer than ``sqrt(n) + 1`` rows. A walk ends after at most as
    many steps as there are spare cells, in practice after one or two.
    """
    left_size, right_size = _domain(n)
    cells = left_size * right_size if n else 0
    walks = spark.range(n, cells).select(
        F.col("id").alias("spare"), permuted(F.col("id"), n, seed).alias("landed")
    )
    while True:
        walks = stored(walks, "cycle-walk")
        if walks.filter(F.col("landed") >= n).isEmpty():
            return walks
        walks = walks.withColumn(
            "landed", F.when(F.col("landed") >= n, permuted(F.col("landed"), n, seed)).otherwise(F.col("landed"))
        )


def numbered(rows: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """``rows`` with ``row_number`` from 0 in the given order, and their count.

    Rows are range-partitioned and written once; a partition's first number is
    the size of all partitions before it, so no task sees all rows.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(
        ranged.select(
            "*",
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"),
        ),
        "numbered-rows",
    )
    sizes = sorted(map(tuple, ranged.groupBy("part").count().collect()))
    firsts, total = [], 0
    for part, size in sizes:
        firsts.append((part, total))
        total += size
    offsets = rows.sparkSession.createDataFrame(firsts, "part int, first long")
    out = ranged.join(F.broadcast(offsets), "part").withColumn("row_number", F.col("first") + F.col("place"))
    return out.drop("part", "place", "first"), total


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Shard and slot of every document, in a reproducible random order.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``row_number``, ``shard`` and ``slot``. Shard sizes differ by
    one row at most and slots have no gaps. A null text has no bytes and the
    checksum 0, as an empty one. Null ids come first; rows that repeat an id are
    ordered by checksum and size, and equal rows take one place each. An empty
    table gives no rows. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    narrow = stored(
        docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")),
        "document-sizes",
    )
    rows, n = numbered(narrow, ["doc_id", "text_crc32", "size"])
    walks = _walks(docs.sparkSession, n, seed)
    position = F.coalesce(F.col("landed"), F.col("cell"))
    # Written, so that the planner doesn't copy the whole network into each use of the cell.
    cells = stored(rows.withColumn("cell", permuted(F.col("row_number"), n, seed)), "shard-cells")
    return (
        cells.join(walks, F.col("cell") == F.col("spare"), "left")
        .select(
            "doc_id", "size", "text_crc32", "row_number",
            (position % shards).cast("int").alias("shard"),
            F.floor(position / shards).cast("long").alias("slot"),
        )
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents spread over 40 shards whose row counts differ by one at most."""
    placed = shuffle_into_shards(read_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )
