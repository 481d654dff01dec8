"""Benchmark passages in training text, found through a positional index.

Every benchmark item is cut into windows of consecutive words. The index holds
the positions in the corpus of the rarest term of each window, and with every
position the words around it. A window is looked up under its rarest term
alone, and its other terms are matched at their offsets from that position, so
the long posting lists of common terms are never built or moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import count_words, read_table, row_key, split_words, stored
from kiln.operators.joins import checked_broadcast, enrich

WINDOW = 10


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id`` and ``phrase``: every run of ``window`` words of every item.

    An item of fewer words is one phrase; one without words or id has none.
    """
    words = F.filter(split_words(F.col("text")), lambda w: w != "")
    length = F.least(F.size("words"), F.lit(window))
    starts = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.size("words") - length + 1))
    return (
        items.filter(F.col("item_id").isNotNull())
        .select("item_id", words.alias("words"))
        .select("item_id", "words", length.alias("length"), F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), F.col("length")).alias("phrase"))
        .distinct()
    )


def rarest_terms(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase`` with the ``term`` of it that ``docs`` use least, and the term's ``offset``."""
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    known = terms.select("term").distinct()
    used = docs.select(F.explode(split_words(F.col("text"))).alias("word"))
    counts = (
        used.join(checked_broadcast(known) or known, F.col("word") == F.col("term"), "left_semi")
        .groupBy("word").count()
    )
    rarest = Window.partitionBy("phrase").orderBy(F.coalesce("count", F.lit(0)), "term", "offset")
    return (
        terms.join(counts, F.col("term") == F.col("word"), "left")
        .withColumn("place", F.row_number().over(rarest))
        .filter("place = 1")
        .select("phrase", "term", "offset")
    )


def positional_index(docs: DataFrame, terms: DataFrame, reach: int = WINDOW) -> DataFrame:
    """Every position in ``docs`` of the given terms, one row each.

    Returns ``doc`` (the row's key), ``word``, ``position`` and ``around``: the words
    from ``reach - 1`` before to ``reach - 1`` after, with the position's own place
    among them in ``middle``.
    """
    words = docs.select(row_key().alias("doc"), split_words(F.col("text")).alias("words"))
    first = F.greatest(F.col("position") - (reach - 1), F.lit(0))
    return (
        words.select("doc", "words", F.posexplode("words").alias("position", "word"))
        .join(checked_broadcast(terms) or terms, F.col("word") == F.col("term"), "left_semi")
        .select(
            "doc", "word", "position", (F.col("position") - first).alias("middle"),
            F.slice("words", first + 1, F.lit(2 * reach - 1)).alias("around"),
        )
    )


def find_phrases(docs: DataFrame, phrases: DataFrame, window: int = WINDOW) -> DataFrame:
    """Where phrases of up to ``window`` words occur: ``doc, phrase, start, exact``.

    ``exact`` is true for the phrase word by word. It is false for a proximity
    match: all its words stand near its rarest term, in any order.
    """
    anchors = stored(rarest_terms(docs, phrases), "phrase-terms")
    index = stored(positional_index(docs, anchors.select("term").distinct(), window), "positions")
    begin = F.col("middle") - F.col("offset")
    exact = (begin >= 0) & (F.slice("around", F.greatest(begin, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
    near = F.size(F.array_except("phrase", "around")) == 0
    return (
        enrich(index, anchors, ["word"], ["term"], "inner", near)
        .select("doc", "phrase", (F.col("position") - F.col("offset")).alias("start"), exact.alias("exact"))
    )


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """How much of each document's text stands in benchmark items.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit`` (words inside
    any occurrence of an item's window), ``n_items`` and ``items_sha256`` (the items
    with occurring windows: their ids as sorted text, joined by commas),
    ``contaminated`` and ``n_near`` (items all of whose words in some window stand
    close together, but nowhere as a phrase). Null and empty texts have no words.
    Repeated documents and items count as they stand, equal windows of several
    items count for each. Without items nothing is contaminated; without
    documents there are no rows. Other columns are not read.
    """
    windows = stored(item_windows(items, window), "item-windows")
    found = stored(find_phrases(docs, windows.select("phrase").distinct(), window).distinct(), "phrase-places")
    hits = (
        found.filter("exact")
        .select("doc", F.explode(F.sequence("start", F.col("start") + F.size("phrase") - 1)).alias("word"))
        .distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    )
    by_item = (
        enrich(found.select("doc", "phrase", "exact").distinct(), windows.withColumnRenamed("phrase", "of"), ["phrase"], ["of"], "inner")
        .groupBy("doc", F.col("item_id").cast("string").alias("item")).agg(F.max("exact").alias("exact"))
    )
    listed = by_item.groupBy("doc").agg(
        F.count(F.when(F.col("exact"), 1)).alias("n_items"),
        F.count(F.when(~F.col("exact"), 1)).alias("n_near"),
        F.concat_ws(",", F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item"))))).alias("ids"),
    )
    results = hits.join(listed, "doc", "full")
    none = F.lit(0).cast("long")
    return (
        docs.select("doc_id", row_key().alias("doc"), count_words(split_words(F.col("text"))).alias("n_words"))
        .join(results, "doc", "left")
        .select(
            "doc_id", "n_words",
            F.coalesce("n_hit", none).alias("n_hit"),
            F.coalesce("n_items", none).alias("n_items"),
            F.sha2(F.coalesce("ids", F.lit("")), 256).alias("items_sha256"),
            F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
            F.coalesce("n_near", none).alias("n_near"),
        )
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    return contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
