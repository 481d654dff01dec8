"""Validity history of versioned records.

A versioned record (a product) has one row per version. Its validity period
is rebuilt from the start dates alone: each version ends when the next version
of the same key starts, and the last version stays open (NULL end). Periods
are half-open, ``[start, end)``.

``close_intervals`` is a ``lead`` over a window per key. A key holding a large
share of all rows would put all of them in one task, so keys with at least
``kiln.window.hotKeyRows`` rows take another route: their rows are range-
partitioned by (key, start, tiebreak) so one key spans many tasks, ``lead``
runs within each range partition, and each partition's last row takes the
start of the key's first row in the next partition, from a small table of
partition heads. The partitioned rows are written once and then read for both,
since partitioning them a second time may draw other borders. Rows without a
key count as one key, as in a window, and take the same route when many.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.joins import checked_broadcast, fits
from kiln.session import new_work_dir

HOT_KEY_ROWS = 1_000_000


def _setting(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def close_intervals(df: DataFrame, keys: Sequence[str], start: str, end: str,
                    tiebreak: Sequence[str] = (), hot_key_rows: int | None = None) -> DataFrame:
    """Set ``end`` to the next version's ``start`` within each key.

    Versions are ordered by ``start`` ascending with NULL last, then by the
    ``tiebreak`` columns; equal starts give a zero-length period. Whatever
    ``end`` held before is discarded.
    """
    order = [F.col(start).asc_nulls_last()] + [F.col(t).asc_nulls_last() for t in tiebreak]
    threshold = _setting(df, "kiln.window.hotKeyRows", HOT_KEY_ROWS) \
        if hot_key_rows is None else hot_key_rows
    hot = df.groupBy(*keys).count().where(F.col("count") >= threshold).drop("count")
    if fits(hot, 0):
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn(end, F.lead(F.col(start)).over(window))
    names = [f"__hot_{i}" for i in range(len(keys))]
    hot = hot.toDF(*names).withColumn("__is_hot", F.lit(True))
    marked = df.join(checked_broadcast(hot) or hot, _same(keys, names), "left").drop(*names)
    cold = marked.where(F.col("__is_hot").isNull()).drop("__is_hot")
    heavy = marked.where(F.col("__is_hot")).drop("__is_hot")
    window = Window.partitionBy(*keys).orderBy(*order)
    return cold.withColumn(end, F.lead(F.col(start)).over(window)) \
        .unionByName(_ranged_lead(heavy, keys, start, end, order))


def _same(left: Sequence[str], right: Sequence[str]) -> Column:
    """True when the columns are equal in pairs, or both NULL."""
    return reduce(Column.__and__, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(left, right, strict=True)])


def _ranged_lead(df: DataFrame, keys: Sequence[str], start: str, end: str,
                 order: Sequence[Column]) -> DataFrame:
    """``lead(start)`` per key over rows range-partitioned across many tasks."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    path = new_work_dir(df.sparkSession, "key-ranges")
    df.repartitionByRange(parts, *sort).withColumn("__part", F.spark_partition_id()).write.parquet(path)
    ranged = df.sparkSession.read.parquet(path)
    within = Window.partitionBy("__part", *keys).orderBy(*order)
    led = ranged.withColumn("__lead", F.lead(F.col(start)).over(within)) \
        .withColumn("__last", F.lead(F.lit(True)).over(within).isNull())
    # The first row of a key in a partition has its smallest start (NULL last).
    heads = ranged.groupBy("__part", *keys).agg(F.min(start).alias("__head"))
    following = Window.partitionBy(*keys).orderBy("__part")
    nexts = heads.withColumn("__next", F.lead("__head").over(following)).select(
        F.col("__part").alias("__np"), *[F.col(k).alias(f"__nk_{i}") for i, k in enumerate(keys)],
        "__next",
    )
    same = _same(["__part", *keys], ["__np", *[f"__nk_{i}" for i in range(len(keys))]])
    joined = led.join(checked_broadcast(nexts) or nexts, same, "left")
    result = joined.withColumn(end, F.when(F.col("__last"), F.col("__next")).otherwise(F.col("__lead")))
    return result.select(*df.columns) if end in df.columns else result.select(*df.columns, end)


def merge_runs(df: DataFrame, keys: Sequence[str], start: str, end: str, attributes: Sequence[str]) -> DataFrame:
    """Periods of equal ``attributes`` per key, from dated records.

    Records of a key are taken in ``start`` order, NULL first. One whose attributes
    all equal those of the record before it opens no period. A period ends at the
    start of the key's next one; the last stays open. A key needs at most one record
    per ``start``, which also bounds what one task holds of it.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_first())
    state = F.struct(*attributes)
    before = F.lag(F.struct(state.alias("state"))).over(order)  # NULL for the first record only
    opened = df.withColumn("__opens", before.isNull() | ~before["state"].eqNullSafe(state)).where("__opens").drop("__opens")
    return opened.withColumn(end, F.lead(start).over(order))


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """The open versions: rows whose rebuilt end is NULL."""
    return df.where(F.col(end).isNull())


def valid_on(date: Column, start: Column, end: Column) -> Column:
    """True when ``date`` lies in the half-open period ``[start, end)``."""
    return (start <= date) & (end.isNull() | (date < end))
