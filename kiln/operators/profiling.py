"""Profiling operators for raw feeds.

Each operator returns a lazy DataFrame. Column profiles compute every column's
measures in one aggregate pass and unpivot them with ``inline``; frequency
operators are ``groupBy`` counts, which Spark combines map-side before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions import cleanse as C
from kiln.operators.joins import enrich


def profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: position, name, type, non-NULL count and the table's rows."""
    fields = df.schema.fields
    aggregates = [F.count(F.lit(1)).alias("__rows")] + [
        F.count(F.col(f.name)).alias(f"__nn_{i}") for i, f in enumerate(fields)
    ]
    results = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(i).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn_{i}").cast(T.LongType()).alias("non_null"),
            F.col("__rows").cast(T.LongType()).alias("row_count"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggregates).select(F.inline(F.array(*results)))


def approx_profile(df: DataFrame, table: str, rsd: float = 0.01) -> DataFrame:
    """Per column: rows, NULLs, estimated distinct values, exact min and max.

    The distinct estimate is HyperLogLog++ with relative standard deviation
    ``rsd``; min and max are reported as the text of the typed value.
    """
    fields = df.schema.fields
    aggregates = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggregates += [
            F.count(c).alias(f"__nn_{i}"),
            F.approx_count_distinct(c, rsd).alias(f"__nd_{i}"),
            F.min(c).cast(T.StringType()).alias(f"__min_{i}"),
            F.max(c).cast(T.StringType()).alias(f"__max_{i}"),
        ]
    results = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(f.name).alias("column_name"),
            F.col("__rows").cast(T.LongType()).alias("rows"),
            (F.col("__rows") - F.col(f"__nn_{i}")).cast(T.LongType()).alias("nulls"),
            F.col(f"__nd_{i}").cast(T.LongType()).alias("distinct_estimate"),
            F.col(f"__min_{i}").alias("min_value"),
            F.col(f"__max_{i}").alias("max_value"),
        )
        for i, f in enumerate(fields)
    ]
    return df.agg(*aggregates).select(F.inline(F.array(*results)))


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, unordered (fewer if the table is smaller)."""
    return df.limit(n)


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring in more than one row, with their counts.

    NULL forms its own group.
    """
    return (
        df.groupBy(F.col(key).alias("__key")).count().where(F.col("count") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col("__key").cast(T.StringType()).alias("key_value"),
            F.col("count").cast(T.LongType()).alias("occurrences"),
        )
    )


def value_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    """Occurrences of each raw value of ``column``, NULL included."""
    return df.groupBy(F.col(column).alias("__value")).count().select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col("__value").cast(T.StringType()).alias("value"),
        F.col("count").cast(T.LongType()).alias("occurrences"),
    )


def suspect_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Whole rows whose key is NULL or occurs in two or more rows.

    Repeated keys are found by a map-side-combined count and matched back
    with the sized join (an inner join with a list of distinct keys is a
    semi-join), which salts a key holding a large share of the rows. Every
    qualifying row keeps its multiplicity.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("__key")).count() \
        .where(F.col("count") > 1).select("__key")
    with_repeats = enrich(df, repeated, [key], ["__key"], how="inner").drop("__key")
    return with_repeats.unionByName(df.where(F.col(key).isNull()))


def inverted_ranges(df: DataFrame, start: str, end: str) -> DataFrame:
    """Rows whose end precedes the start, or whose start is NULL, with the day difference."""
    s, e = F.col(start), F.col(end)
    return df.where((e < s) | s.isNull()).select(
        s.alias(start), e.alias(end), F.datediff(e, s).cast(T.IntegerType()).alias("diff")
    )


def negative_or_null(df: DataFrame, tested: Sequence[str], shown: Sequence[str]) -> DataFrame:
    """Rows where any ``tested`` column is negative or NULL; zero is not flagged."""
    cond = None
    for c in tested:
        bad = (F.col(c) < 0) | F.col(c).isNull()
        cond = bad if cond is None else cond | bad
    return df.where(cond).select(*shown)


def invalid_quantities(df: DataFrame, column: str, shown: Sequence[str]) -> DataFrame:
    """Rows whose quantity is negative, NULL or not a whole number."""
    q = F.col(column)
    return df.where((q < 0) | q.isNull() | (q % 1 != 0)).select(*shown)


def malformed_int_dates(df: DataFrame, tested: Sequence[str]) -> Column:
    """Predicate: any tested ``yyyymmdd`` integer is 0 or not 8 characters long.

    NULL values are not tested.
    """
    cond = None
    for c in tested:
        raw = F.col(c)
        bad = (raw == 0) | (F.length(raw.cast(T.StringType())) != 8)
        cond = bad if cond is None else cond | bad
    return F.coalesce(cond, F.lit(False))


def lenient_date(column: str) -> Column:
    """A ``yyyymmdd`` integer read as a date, NULL when it is not one."""
    return C.int_to_date(column, strict=False)
