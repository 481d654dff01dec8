"""How the sources of a corpus differ in their words.

Each source of a language gives every term of that language a smoothed share,
and two sources differ by the chi-square sum over all terms. To compare all
sources of a language with each other, the table of shares (sources by terms) is
cut into blocks, and a task owns one cell of a cube: a block of sources, another
block of sources, and a block of terms. It gets just the two slices of the table
that it needs, and the cells' partial sums are added along the axis of terms. No
task depends on the number of sources, of terms or of documents.

Shares are whole billionths and all sums are of whole numbers, so that the
partition of the work never shows in a result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored
from kiln.operators.joins import enrich

#: A term counts when so many documents of its language hold it; shares are counted in this unit.
LEAST_DOCUMENTS, UNIT = 3, 1_000_000_000
#: Sources and terms in a block, and the ranks of telling terms that are returned.
SOURCES, TERMS, MOST_TERMS = 64, 16_384, 200
#: Distinct terms that a task holds before it hands their counts on.
HELD_TERMS = 1_000_000
#: ASCII letters in lower case, other ASCII characters as spaces.
LETTERS = bytes(b | 0x20 if chr(b).isalpha() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))
GROUP = ["lang", "source"]


def count_terms(docs: DataFrame) -> DataFrame:
    """``n`` occurrences of each ``term`` in the documents of a ``lang`` and ``source``, and the ``docs`` that hold it.

    Every group also has a row for the empty term, without occurrences.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times, holding = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in (*GROUP, "text")), strict=True):
                terms = text.encode().translate(LETTERS).split()
                times[lang, source].update(terms)
                holding[lang, source].update(set(terms))
            if sum(map(len, times.values())) > HELD_TERMS:
                yield from map(table, times.items(), holding.values())
                times.clear()
                holding.clear()
        yield from map(table, times.items(), holding.values())

    def table(counted: tuple[tuple[str, str], Counter], holding: Counter) -> pa.RecordBatch:
        (lang, source), times = counted
        size = len(times) + 1
        columns = [[lang] * size, [source] * size, [b"", *times], [0, *times.values()], [0, *(holding[term] for term in times)]]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names=[*GROUP, "term", "n", "docs"])

    text = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in (*GROUP, "text")])
    counted = text.mapInArrow(count, "lang string, source string, term binary, n long, docs long")
    return counted.groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, in whole units from 1."""
    # Decimals hold the product for any number of occurrences.
    wide = (n.cast("decimal(20,0)") + 1) * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", wide, F.greatest(total + terms, F.lit(1)).cast("decimal(20,0)")) + 1


def excess(own: Column, other: Column) -> Column:
    """One term of the chi-square sum: the squared difference over the ``other`` share, rounded down."""
    return F.call_function("div", (own - other) * (own - other), other)


class Shares:
    """Shares of all kept terms in each source and language of ``docs``.

    ``groups`` has a row per lang and source, with its occurrences of kept terms
    (``total``), the language's ``terms`` and ``sources``, and the share ``absent`` of a term
    that the source lacks. ``present`` has a row per group and kept term that it holds,
    with its ``share`` there and in the whole language (``usual``).
    """

    def __init__(self, docs: DataFrame):
        counts = stored(count_terms(docs), "term-counts")
        # A window partition has at most one row per source.
        whole = Window.partitionBy("lang", "term")
        kept = counts.filter(F.length("term") > 0).select(
            *GROUP, "term", "n", F.sum("n").over(whole).alias("everywhere"), F.sum("docs").over(whole).alias("holding")
        )
        kept = stored(kept.filter(F.col("holding") >= LEAST_DOCUMENTS).drop("holding"), "kept-terms")
        totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
        # The occurrences of a term in its language are spread over its sources: the first source stands for the term.
        terms = kept.groupBy("lang", "term").agg(F.first("everywhere").alias("n")).groupBy("lang").agg(
            F.count("*").alias("terms"), F.sum("n").alias("in_lang")
        )
        every = counts.filter(F.length("term") == 0).select(*GROUP)
        sizes = every.groupBy("lang").agg(F.count("*").alias("sources")).join(terms, "lang", "left")
        groups = every.join(totals, GROUP, "left").join(sizes, "lang").fillna(0, ["total", "terms", "in_lang"])
        self.groups = stored(groups.withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms"))), "sources")
        of = self.groups.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "total", "terms", "in_lang", "sources")
        self.present = enrich(kept, of, GROUP, ["of_lang", "of_source"], how="inner").select(
            *GROUP, "term", "terms", "sources",
            share(F.col("n"), F.col("total"), F.col("terms")).alias("share"),
            share(F.col("everywhere"), F.col("in_lang"), F.col("terms")).alias("usual"),
        )


def compare_cell(rows: pa.Table) -> pa.Table:
    """Partial sums between the sources of a cell's two blocks over its terms, in both directions.

    ``seen`` counts the terms that were looked at: those that any source of the cell holds.
    """
    terms = rows.column("term").combine_chunks().dictionary_encode()
    code, absent = terms.indices.to_numpy(zero_copy_only=False), terms.dictionary.index(b"").as_py()
    source = rows.column("source").combine_chunks().dictionary_encode()
    at, share_of = source.indices.to_numpy(zero_copy_only=False), rows.column("share").to_numpy()
    none = code == absent
    shares = np.zeros((len(source.dictionary), len(terms.dictionary)), np.int64)
    shares[at[none]] = share_of[none][:, None]
    shares[at, code] = share_of
    shares = np.delete(shares, absent, axis=1)
    block, low, high = (rows.column(c).to_numpy() for c in ("block", "low", "high"))
    one, two = np.unique(at[none & (block == low)]), np.unique(at[none & (block == high)])
    pairs = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.int64))]  # a block may have no source
    for i in one:
        apart, size = (shares[i] - shares[two]) ** 2, len(two)
        pairs.append((np.full(size, i), two, (apart // shares[two]).sum(axis=1)))
        if low[0] != high[0]:  # a block's pairs with itself come in both orders anyway
            pairs.append((two, np.full(size, i), (apart // shares[i]).sum(axis=1)))
    own, other, value = map(np.concatenate, zip(*pairs, strict=True))
    apart = own != other
    names, size = source.dictionary, int(apart.sum())
    columns = [pa.array([rows.column("lang")[0].as_py()] * size, pa.string()), names.take(pa.array(own[apart])), names.take(pa.array(other[apart]))]
    return pa.table([*columns, pa.array(value[apart]), pa.array(np.full(size, shares.shape[1]), pa.int64())], names=["lang", "source", "item", "value", "seen"])


def compare_sources(shares: Shares, sources: int = SOURCES, terms: int = TERMS) -> DataFrame:
    """``value``, the divergence of each ``source`` of a ``lang`` from each other one (``item``)."""
    blocks = lambda column, size: F.ceil(F.greatest(F.col(column), F.lit(1)) / size).cast("long")
    place = lambda column, size, of: F.pmod(F.xxhash64(column), blocks(of, size))
    block = place("source", sources, "sources")
    # Each block of terms also gets every source's share of absent terms, under the empty term.
    slices = shares.present.select(*GROUP, "term", "share", "sources", block.alias("block"), place("term", terms, "terms").alias("slice")).unionByName(
        shares.groups.select(
            *GROUP, F.lit(b"").alias("term"), F.col("absent").alias("share"), "sources", block.alias("block"),
            F.explode(F.sequence(F.lit(0).cast("long"), blocks("terms", terms) - 1)).alias("slice"),
        )
    )
    # A slice goes to the cells of its block with every block.
    cells = slices.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks("sources", sources) - 1))).select(
        *GROUP, "term", "share", "slice", "block",
        F.least("with", "block").alias("low"), F.greatest("with", "block").alias("high"),
    )
    partial = cells.groupBy("lang", "low", "high", "slice").applyInArrow(compare_cell, "lang string, source string, item string, value long, seen long")
    summed = partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    of = lambda side: shares.groups.select(F.col("lang").alias(f"{side}_lang"), F.col("source").alias(f"{side}_source"), F.col("absent").alias(f"{side}_absent"), F.col("terms").alias(f"{side}_terms"))
    both = enrich(enrich(summed, of("own"), GROUP, ["own_lang", "own_source"], how="inner"), of("other"), ["lang", "item"], ["other_lang", "other_source"], how="inner")
    # Terms that neither source holds all add the same.
    unseen = (F.col("own_terms") - F.col("seen")) * excess(F.col("own_absent"), F.col("other_absent"))
    return both.select(*GROUP, "item", (F.col("value") + unseen).alias("value"))


def divergence(docs: DataFrame) -> DataFrame:
    """How far each source of a language is from each other one, and which terms set it apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty strings, and other
    columns aren't read. Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In the
    part ``pair`` the items are all other sources of the language, those most different
    first; in the part ``term`` they are the ``MOST_TERMS`` terms that the source uses more
    than its language does. Ties go to the smaller item. Repeated rows count each time.
    A source without terms is compared like any other, and an empty table gives no rows.
    """
    shares = Shares(docs)
    apart = shares.present.filter(F.col("share") > F.col("usual")).select(
        *GROUP, F.col("term").cast("string").alias("item"), excess(F.col("share"), F.col("usual")).alias("value")
    )
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    telling = apart.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= MOST_TERMS)
    pairs = compare_sources(shares).withColumn("rank", F.row_number().over(order))
    return pairs.withColumn("part", F.lit("pair")).unionByName(telling.withColumn("part", F.lit("term"))).select(
        *GROUP, "part", "item", "value", "rank"
    )


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of all documents."""
    return divergence(read_table(spark, folder, "documents"))
