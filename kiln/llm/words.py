"""Word counts over a corpus, and a bounded table of its most frequent words."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.common import give_back_memory

#: Documents whose words a task counts before it hands them on.
ROWS = 1500


def count_words(docs: DataFrame, split: Callable[[str], list[str] | list[bytes]]) -> DataFrame:
    """``word`` and ``n``, its occurrences in the ``text`` of all ``docs``. ``split`` gives text or UTF-8."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(lo, ROWS) for whole in batches for lo in range(0, len(whole), ROWS)):
            counts = Counter()
            for text in batch.column("text").to_pylist():
                counts.update(split(text or ""))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])
        give_back_memory()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def least_count(counts: DataFrame, most: int) -> int | None:
    """The smallest ``n`` that at most ``most`` words reach; None if more share the highest one, or none has any.

    Equally frequent words are all in or all out, so no sort over the vocabulary is needed.
    """
    kept, least = 0, None
    for n, words in sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True):
        if kept + words > most:
            break
        kept, least = kept + words, n
    return least


def most_frequent(counts: DataFrame, most: int) -> list[tuple]:
    """At most ``most`` words with their counts, the most frequent first."""
    least = least_count(counts, most)
    if least is None:
        return []
    found = counts.filter(F.col("n") >= least).select("word", "n").toPandas()
    return sorted(zip(found["word"], found["n"].tolist(), strict=True), key=lambda x: (-x[1], x[0]))
