"""Groups of near-duplicate documents by the Jaccard similarity of word shingles.

Documents with equal shingle sets are one set from the start. The others are
dealt into parts by hash, so many that two similar sets must agree in a whole
part that isn't empty; sets that do form candidate groups, which hold little else than near
copies. In each group a T-occurrence search finds the links: a set's short
inverted lists are merged to find sets that can reach the overlap, and its long
lists are not read but probed for those (the DivideSkip method).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored
from kiln.llm.components import components
from kiln.operators.joins import enrich

#: Words in a shingle and the least similarity of a link, in hundredths.
SHINGLE, PERCENT = 3, 90
#: Shingles that one task compares at once; larger groups are split into pairs of parts.
PART = 8_000_000
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words of ``text``, A-Z as a-z.

    Fewer words make one shingle of them all; no words make none.
    """
    words = (text or "").encode().lower().split()  # bytes: only ASCII letters and white space count
    if not words:
        return np.zeros(0, np.int64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64).view(np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs += hashes[k : len(words) - size + 1 + k] * FACTORS[k % len(FACTORS)] * np.uint64(2 * (k // len(FACTORS)) + 1)
    runs ^= runs >> np.uint64(29)
    return np.unique(runs.view(np.int64))


def size_bands(largest: int, percent: int) -> list[int]:
    """The smallest set size of each band, up to one above ``largest``."""
    bands = [1]
    while bands[-1] <= largest:
        bands.append(max(-(-bands[-1] * 5 // 4), -(-100 * bands[-1] // percent)))
    return bands


def least_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The fewest shingles that a set of ``size`` shares with any set it links with."""
    return -(-size * percent // 100)


@cache
def dealt_parts(smallest: int, largest: int, percent: int) -> tuple[int, int]:
    """Parts to deal sets of these sizes into, and the most parts in which two linked ones differ.

    There are enough parts that a set seldom leaves so many empty that it fills no more than can differ.
    """
    differ = parts = 2 * largest * (100 - percent) // (100 + percent)
    parts += 1
    while parts < smallest and 1.5 * parts * (1 - 1 / parts) ** smallest > parts - differ - 1:
        parts += 1
    return parts, differ


def signatures(found: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of which two linked sets have at least one in common.

    Linked sets of at most ``u`` shingles differ in at most
    ``2 * u * (100 - percent) / (100 + percent)`` of them, and so in at most as many
    of the parts that shingles are dealt into by hash. A set that fills more parts has
    one in common with every set it is linked with. Empty parts say nothing and are
    not signed. Sets that fill fewer sign their smallest shingles instead: so many that two
    linked ones share one. A set signs the parts of its band of sizes, and those of
    the next band if a set there could link with it.
    """
    size, signed, sparse = len(found), [np.zeros(0, np.uint64)], False
    if not size:
        return signed[0]
    bands = size_bands(-(-100 * size // percent), percent)
    hashes = found.view(np.uint64)
    for band in range(len(bands) - 1):
        if bands[band + 1] <= size or 100 * size < percent * bands[band]:
            continue
        parts, differ = dealt_parts(least_overlap(bands[band], percent), bands[band + 1] - 1, percent)
        sums = np.arange(parts, dtype=np.uint64) * FACTORS[0] + FACTORS[1:2] * np.uint64(band + 1)
        dealt = (hashes * FACTORS[2] >> np.uint64(33)) % np.uint64(parts)
        np.add.at(sums, dealt, hashes)
        filled = np.bincount(dealt.astype(np.int64), minlength=parts) > 0
        sparse |= np.count_nonzero(filled) <= differ
        sums = sums[filled] * FACTORS[3]
        signed.append(sums ^ (sums >> np.uint64(31)))
    if sparse:
        signed.append(hashes[: size - least_overlap(size, percent) + 1] * FACTORS[4])
    return np.concatenate(signed)


def digest(found: np.ndarray) -> bytes | None:
    """A digest that tells shingle sets apart; None for the empty set."""
    return xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the index of one that stands for all sets it is linked with.

    Sets are taken by growing size and searched for among those before. A set
    that already belongs with the current one is not compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    group = np.arange(len(sets))
    owners = np.repeat(np.arange(len(sets)), sizes)
    tokens, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    lists = owners[np.argsort(ids, kind="stable")]  # by shingle, and within it by growing size
    ends = np.cumsum(np.bincount(ids, minlength=len(tokens)))
    starts, own_ends = np.concatenate([[0], ends[:-1]]), np.cumsum(sizes)
    for i in range(1, len(sets)):
        own = ids[own_ends[i] - sizes[i] : own_ends[i]]
        need = least_overlap(sizes[i], percent)
        first = np.searchsorted(sizes, need)
        if first >= i:
            continue
        by_length = own[np.argsort(ends[own] - starts[own], kind="stable")]
        short, long = by_length[: sizes[i] - need + 1], by_length[sizes[i] - need + 1 :]
        merged = np.concatenate([lists[starts[t] : ends[t]] for t in short])
        near, counts = np.unique(merged[(merged >= first) & (merged < i)], return_counts=True)
        fits = counts + len(long) >= need
        near = near[fits][np.argsort(-counts[fits], kind="stable")]
        counts = np.sort(counts[fits])[::-1]
        while len(near):
            other = group[near] != group[i]
            near, counts = near[other], counts[other]
            if not len(near):
                break
            j = near[0]
            theirs = ids[own_ends[j] - sizes[j] : own_ends[j]]
            at = np.minimum(np.searchsorted(theirs, long), len(theirs) - 1)
            overlap = counts[0] + np.count_nonzero(theirs[at] == long)
            if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                group[group == group[j]] = group[i]
            near, counts = near[1:], counts[1:]
    found = np.empty(len(sets), np.int64)
    found[order] = order[group]
    return found


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT, part: int = PART) -> DataFrame:
    """The group of near-duplicates that each document belongs to.

    Two documents are linked when their sets of distinct ``size``-word shingles have
    at least ``percent`` hundredths of their union in common. Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that can be
    reached by links, the own one included. Texts that are null or without words
    are linked with nothing. Rows that repeat an id are one document. A row
    without an id is linked with nothing and has no component. An empty table
    gives no rows, and columns besides ``doc_id`` and ``text`` are not read.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, size) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(len, found), pa.int64()), pa.array(map(digest, found), pa.binary())],
                names=["doc_id", "n_shingles", "digest"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = stored(texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary"), "shingle-sets")
    named = described.filter("doc_id is not null and digest is not null").select("doc_id", "digest")
    equal = named.groupBy("digest").agg(F.min("doc_id").alias("node"))
    copies = stored(named.join(equal, "digest").filter("doc_id != node"), "equal-sets")
    groups = components(_candidates(texts, copies, size, percent))
    links = _links(texts, described, groups, size, percent, part)
    roots = components(copies.select("doc_id", "node").union(links))
    return enrich(described.select("doc_id", "n_shingles"), roots, ["doc_id"], ["node"]).select(
        "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
    )


def _candidates(texts: DataFrame, copies: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``node, least`` that connect all documents with a signature in common, ``copies`` left out.

    A document has more signatures than is cheap to keep. They are made from the text where
    they are needed, and moved once: to where each one's smallest document is found.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, size) for text in batch.column("text").to_pylist()]
            signed = [signatures(f, percent).view(np.int64) for f in found]
            offsets = np.cumsum([0, *map(len, signed)])
            arrays = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *signed])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(map(digest, found), pa.binary()), arrays], names=["node", "of", "signatures"]
            )

    sets = texts.filter("doc_id is not null").mapInArrow(sign, "node long, of binary, signatures array<long>")
    known = copies.select("doc_id", "digest", F.lit(True).alias("copied"))
    signed = enrich(sets, known, ["node", "of"], ["doc_id", "digest"]).filter("copied is null").select("node", F.explode("signatures").alias("signature"))
    least = F.min("node").over(Window.partitionBy("signature"))
    return signed.withColumn("least", least).filter("least < node").select("node", "least")


def _links(texts: DataFrame, described: DataFrame, groups: DataFrame, size: int, percent: int, part: int) -> DataFrame:
    """Links that connect all similar documents of each candidate group: ``doc_id, node``."""
    members = groups.union(groups.select("root", "root").distinct()).toDF("node", "candidates")
    weights = members.join(described.groupBy("doc_id").agg(F.max("n_shingles").alias("n")), F.col("node") == F.col("doc_id"))
    parts = stored(
        weights.groupBy("candidates").agg(F.ceil(F.sum("n") / part).cast("int").alias("parts")), "candidate-groups"
    )
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    cells = members.join(parts, "candidates").select("node", "candidates", own.alias("own"), other.alias("other")).select(
        "node", "candidates", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text, size).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], names=["id", "shingles"])

    chosen = enrich(texts, members.select("node").distinct(), ["doc_id"], ["node"], "inner").select("doc_id", "text")
    with_sets = chosen.mapInArrow(sets, "id long, shingles binary").filter(F.length("shingles") > 0)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        stands = link_sets([np.frombuffer(s, np.int64) for s in group["shingles"]], percent)
        linked = stands != np.arange(len(ids))
        return pd.DataFrame({"doc_id": ids[linked], "node": ids[stands[linked]]})

    return (
        with_sets.join(cells, F.col("id") == F.col("node"))
        .select("id", "shingles", "candidates", "low", "high")
        .groupBy("candidates", "low", "high").applyInPandas(link, "doc_id long, node long")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
