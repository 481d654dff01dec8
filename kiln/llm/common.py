"""Small helpers that the text operators share.

Documents are tables with at least ``doc_id`` and ``text``. Ids are expected to
be unique; where rows repeat an id, a row is told apart by its id and text, so
repeated rows get equal results and no operator drops them.
"""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.session import new_work_dir

#: Characters between words for the licence and benchmark matching: all of ASCII but digits and lower-case letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BATCH_ROWS, TEXT_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1500
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read again.

    This cuts lineage: a lost executor costs one task, not the steps before it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def row_key() -> Column:
    """A digest of a document row's id and text, to join results back to rows."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Create a file with ``data``, on whatever file system ``path`` names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path, False)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()


def split_words(text: Column) -> Column:
    """The words of ``text`` in order: runs of digits, a-z and non-ASCII characters.

    A-Z count as a-z. Text that starts or ends with another character gives an
    empty string at that end, which is no word; see ``count_words``.
    """
    return F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS)


def count_words(words: Column) -> Column:
    """The number of words in a result of ``split_words``."""
    ends = F.when(F.element_at(words, 1) == "", 1).otherwise(0) + F.when(
        (F.size(words) > 1) & (F.element_at(words, -1) == ""), 1
    ).otherwise(0)
    return (F.size(words) - ends).cast("long")


def give_back_memory() -> None:
    """Return freed memory to the system: Python workers stay for later stages and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # C libraries other than glibc lack it
    if trim is not None:
        trim(0)


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that hands Python at most ``TEXT_ROWS`` rows at a time.

    Ten thousand long texts, Spark's own number, would take hundreds of MB in each Python
    process and as much beside the JVM's heap. A smaller number that was set is kept.
    """
    conf = docs.sparkSession.conf
    if int(conf.get(BATCH_ROWS)) > TEXT_ROWS:
        conf.set(BATCH_ROWS, str(TEXT_ROWS))
    return docs


def with_columns(docs: DataFrame, kind: str, compute) -> DataFrame:
    """``docs`` with columns that ``compute`` makes from each Arrow batch.

    ``kind`` is the new columns' schema. ``compute`` takes an iterator of batches and
    yields for each one the list of its new columns. New columns replace those of
    the same name.
    """
    added = T._parse_datatype_string(kind)
    kept = [c for c in docs.columns if c not in added.names]
    schema = T.StructType([*(f for f in docs.schema if f.name in kept), *added])

    def extend(batches):
        waiting = []

        def seen():
            for batch in batches:
                waiting.append(batch)
                yield batch

        for columns in compute(seen()):
            batch = waiting.pop(0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=schema.names)
        give_back_memory()

    return in_small_batches(docs).mapInArrow(extend, schema)
