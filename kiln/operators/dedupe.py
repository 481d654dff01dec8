"""Keep one row per key, chosen by an explicit ranking.

``keep_first`` is a ``row_number() == 1`` filter over a window partitioned by
the key. Spark plans it with a partial ``WindowGroupLimit`` before the shuffle:
every map task forwards at most one row per key, so a key that holds a large
share of the table never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` in ``order_by`` order.

    The ranking must be total over the rows that can differ, otherwise the
    kept row is arbitrary; callers add tie-breakers until it is.
    """
    rank = "__keep_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (
        df.withColumn(rank, F.row_number().over(window))
        .where(F.col(rank) == 1)
        .drop(rank)
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond) if cond is not None else df
