"""Equi-joins that stay fast when a side is small or a key is hot.

``enrich`` adds the columns of a lookup table to every row of a (large) table.
It picks one of three physical strategies:

1. **Broadcast**, when the lookup side is proven small: ``limit(n + 1).count()``
   shows that it has at most ``n`` rows, with work bounded by ``n``. The large
   side is then streamed with no shuffle at all.
2. **Salted shuffle join**, otherwise. A key with more rows of the large side
   than one task should hold is dealt over as many sub-partitions as it needs,
   with a deterministic hash, and its lookup rows are copied once per
   sub-partition. Rows with a NULL key match nothing and are dealt over all
   tasks. At most the ``MAX_HOT_KEYS`` most frequent keys are treated so, which
   bounds the list that is broadcast; every other key is rarer than those.

``enrich_computed`` adds a column that can be computed from the key for most rows, as
surrogate keys can. A large table then stays where it is, and only its distinct keys move.

Every strategy returns the same rows. Thresholds are read from the session
(``kiln.join.broadcastMaxRows``, ``kiln.join.hotKeyRows``) so a cluster can tune
them without code changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.session import new_work_dir

BROADCAST_MAX_ROWS = 2_000_000
HOT_KEY_ROWS = 2_000_000
MAX_HOT_KEYS = 100_000


def _setting(df: DataFrame, key: str, default: int) -> int:
    value = df.sparkSession.conf.get(key, None)
    return int(value) if value else default


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; the work is bounded by it."""
    if max_rows <= 0:
        return df.limit(1).count() == 0
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame | None:
    """``broadcast(df)`` when ``df`` is proven to hold at most ``max_rows`` rows."""
    limit = _setting(df, "kiln.join.broadcastMaxRows", BROADCAST_MAX_ROWS) \
        if max_rows is None else max_rows
    return F.broadcast(df) if fits(df, limit) else None


def _equal(left: DataFrame, right: DataFrame, left_on: Sequence[str],
           right_on: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_on, right_on, strict=True):
        c = left[lk] == right[rk]
        cond = c if cond is None else cond & c
    return cond


def enrich(
    left: DataFrame,
    right: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    *,
    max_broadcast_rows: int | None = None,
    hot_key_rows: int | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``right`` onto ``left`` on equal keys (plus an optional ``condition``).

    Column names of the two sides must not collide. ``how`` is ``left`` or
    ``inner``; every left row keeps its multiplicity times its matches. Joins
    of one table on several keys can share its counts of ``hot`` keys.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"unsupported join type: {how}")
    small = checked_broadcast(right, max_broadcast_rows)
    if small is not None:
        cond = _equal(left, small, left_on, right_on)
        return left.join(small, cond if condition is None else cond & condition, how)
    return _salted_join(left, right, left_on, right_on, how, condition,
                        hot or HotKeys(left, left_on, min_rows=hot_key_rows))


def enrich_computed(left: DataFrame, right: DataFrame, left_on: str, right_on: str, value: str,
                    computed: Callable[[Column], Column], *, max_broadcast_rows: int | None = None,
                    hot: HotKeys | None = None) -> DataFrame:
    """``enrich`` ``left`` with column ``value`` of ``right``, which ``computed`` gives for most keys.

    If ``right`` is too large to broadcast, the distinct keys of ``left`` are compared with it.
    Those with exactly one row there, holding the computed value, need no join. The others are
    joined as a broadcast; if they are too many for that, all rows go through ``enrich``.
    """
    right = right.select(F.col(right_on).alias("__key"), F.col(value).alias("__value"))
    join = lambda: enrich(left, right, [left_on], ["__key"], max_broadcast_rows=max_broadcast_rows, hot=hot) \
        .withColumnRenamed("__value", value).drop("__key")
    limit = _setting(left, "kiln.join.broadcastMaxRows", BROADCAST_MAX_ROWS) if max_broadcast_rows is None else max_broadcast_rows
    if fits(right, limit):
        return join()
    own = F.col(left_on).cast(right.schema["__key"].dataType)
    as_computed = right.groupBy("__key").agg(
        F.count(F.lit(1)).alias("rows"), F.every(F.col("__value").eqNullSafe(computed(F.col("__key")))).alias("equal")
    ).where((F.col("rows") == 1) & F.col("equal")).select("__key")
    path = new_work_dir(left.sparkSession, "other-keys")
    left.select(own.alias("__key")).dropna().distinct().join(as_computed, "__key", "left_anti").write.parquet(path)
    others = left.sparkSession.read.parquet(path)
    if not fits(others, limit):
        return join()
    rows = right.join(F.broadcast(others), "__key", "left_semi")
    if not fits(rows, limit):
        return join()
    found = others.join(F.broadcast(rows), "__key", "left").select(F.col("__key").alias("__other"), "__value")
    joined = left.join(F.broadcast(found), own == F.col("__other"), "left")
    value_of = F.when(F.col("__other").isNotNull(), F.col("__value")).when(own.isNotNull(), computed(own))
    return joined.withColumn(value, value_of).drop("__other", "__value")


class HotKeys:
    """Keys of a table with at least ``min_rows`` rows, for one or more sets of key columns.

    One pass over the table counts all sets when the first one is asked for.
    Counts are combined map-side, so a hot key costs one partial count per task,
    and the few keys found are written to the shared folder.
    """

    def __init__(self, df: DataFrame, *key_sets: Sequence[str], min_rows: int | None = None):
        self.df = df
        self.key_sets = [list(keys) for keys in key_sets]
        self.min_rows = _setting(df, "kiln.join.hotKeyRows", HOT_KEY_ROWS) if min_rows is None else min_rows

    @cached_property
    def counted(self) -> DataFrame:
        columns = list(dict.fromkeys(k for keys in self.key_sets for k in keys))
        members = [F.struct(F.lit(i).alias("key_set"), *[
            (F.col(c) if c in keys else F.lit(None).cast(self.df.schema[c].dataType)).alias(c) for c in columns
        ]) for i, keys in enumerate(self.key_sets)]
        path = new_work_dir(self.df.sparkSession, "hot-keys")
        self.df.select(F.explode(F.array(*members)).alias("key")).select("key.*") \
            .groupBy("key_set", *columns).agg(F.count(F.lit(1)).alias("rows")) \
            .where(F.col("rows") >= self.min_rows).write.parquet(path)
        return self.df.sparkSession.read.parquet(path)

    def buckets(self, keys: Sequence[str]) -> DataFrame:
        """Hot values of ``keys`` (none is NULL) and the ``buckets`` to deal their rows over."""
        found = self.counted.where(F.col("key_set") == self.key_sets.index(list(keys))).dropna(subset=list(keys))
        return found.orderBy(F.desc("rows"), *keys).limit(MAX_HOT_KEYS).select(
            *keys, F.ceil(F.col("rows") / max(self.min_rows, 1)).cast("long").alias("buckets")
        )


def _salted_join(left: DataFrame, right: DataFrame, left_on: Sequence[str],
                 right_on: Sequence[str], how: str, condition: Column | None,
                 hot: HotKeys) -> DataFrame:
    hot_names = [f"__hot_{i}" for i in range(len(left_on))]
    buckets = F.broadcast(hot.buckets(left_on).toDF(*hot_names, "__buckets"))
    left_key_null = None
    for k in left_on:
        c = F.col(k).isNull()
        left_key_null = c if left_key_null is None else left_key_null | c
    spread = F.xxhash64(*[F.col(c) for c in left.columns])
    left_salted = (
        left.join(buckets, _equal(left, buckets, left_on, hot_names), "left")
        .withColumn("__salt", F.when(left_key_null, spread)
                    .when(F.col("__buckets").isNotNull(), F.pmod(spread, F.col("__buckets")))
                    .otherwise(F.lit(0)).cast("long"))
        .drop("__buckets", *hot_names)
    )
    copies = F.sequence(F.lit(0).cast("long"), F.coalesce("__buckets", F.lit(1)) - 1)
    right_salted = (
        right.join(buckets, _equal(right, buckets, right_on, hot_names), "left")
        .withColumn("__salt_r", F.explode(copies))
        .drop("__buckets", *hot_names)
    )
    cond = _equal(left_salted, right_salted, left_on, right_on) & (
        left_salted["__salt"] == right_salted["__salt_r"]
    )
    if condition is not None:
        cond = cond & condition
    return left_salted.join(right_salted, cond, how).drop("__salt", "__salt_r")
