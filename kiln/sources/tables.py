"""Readers for feeds delivered as Parquet tables.

A feed folder holds one Parquet table per feed, named ``<feed>.parquet``.
Columns are selected and cast to the feed's fixed schema, so a reader never
depends on how the writer typed them, and column pruning reaches the scan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import specs
from kiln.session import path_bytes

# A table stored in fewer scan partitions than the session's parallelism (one
# large file written as a single row group, say) would put every later step
# of its plan on one core. From this size on it is split by a hash of columns
# that nearly identify a row: no sort is needed, every retry gives the same
# split, and columns a query does not use are still pruned from the scan.
SPLIT_MIN_BYTES = 1024 * 1024


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(root: str, name: str) -> str:
    """Path of the Parquet table of a feed under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, size_bytes: int, by: tuple[str, ...]) -> DataFrame:
    """``df`` split across the session's cores when its scan cannot be.

    Only a table of at least ``kiln.read.splitMinBytes`` (default 1 MiB)
    whose scan yields fewer partitions than the default parallelism is
    repartitioned; a table stored as many files is returned unchanged.
    """
    spark = df.sparkSession
    setting = spark.conf.get("kiln.read.splitMinBytes", None)
    threshold = int(setting) if setting else SPLIT_MIN_BYTES
    parallelism = spark.sparkContext.defaultParallelism
    if not by or size_bytes < threshold or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, F.xxhash64(*[F.col(c) for c in by]))


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
               spread_by: tuple[str, ...] | None = None, split: bool = True) -> DataFrame:
    """Read the Parquet table ``name`` under ``root``, conformed to ``schema``.

    ``split=False`` leaves the scan as it is, for counts and previews, which cost
    less than a shuffle of the table.
    """
    path = table_path(root, name)
    df = spark.read.parquet(path)
    if name in specs.BRONZE:
        schema = schema or specs.BRONZE[name].schema
        spread_by = spread_by or specs.BRONZE[name].spread_by
    df = conform_schema(df, schema) if schema is not None else df
    return spread(df, path_bytes(spark, path), spread_by or ()) if split else df


class LazyTables(Mapping):
    """Tables by name, each built when it is first asked for."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._builders = dict(builders)
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def read_feeds(spark: SparkSession, root: str, split: bool = True) -> Mapping[str, DataFrame]:
    """The six CRM and ERP feeds under ``root``, typed by their specs and opened on first use."""
    return LazyTables({name: partial(read_table, spark, root, name, split=split) for name in specs.FEED_NAMES})


def read_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """The landing table of delivered sales CSV lines."""
    return read_table(spark, root, "sales_feed_lines", specs.SALES_FEED_LINES,
                      specs.SALES_FEED_LINES_SPREAD)
