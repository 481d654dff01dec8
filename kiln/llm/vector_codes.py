"""Short codes for vectors: product quantisation in whole numbers.

Every vector is cut into equal parts, and each part is replaced by the number of
the nearest entry of its place's codebook, which a few rounds of k-means learn.
All arithmetic is on integers, so any cluster gives the same codes.

Nearest entries are found in Walsh-Hadamard space. The transform adds and
subtracts only, and multiplies every squared distance by the padded length. Its
first coefficients by sequency (number of sign changes) hold most of the
difference between smooth parts, so an entry whose sum over a few of them already
exceeds the whole distance of another one is dropped without the rest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored
from kiln.operators.joins import enrich

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Coefficients added up before entries are dropped again, and rows looked at together.
BLOCK, ROWS = 4, 4096
#: Larger components count as this, so that sums over any table are exact; larger errors count as the largest long.
LARGEST, LARGEST_ERROR = 10**26, 2**63 - 1


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has ``length`` components, all of them finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce((F.size(vector) == length) & F.forall(vector, finite), F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of each component, as longs where all squares fit and as Python integers otherwise."""
    scaled = np.floor(vectors.astype(float) * SCALE)
    if not scaled.size or np.abs(scaled).max() < 2**62 / SCALE:
        return scaled.astype(np.int64)
    return np.array([max(-LARGEST, min(LARGEST, int(x))) for x in scaled.ravel()], object).reshape(scaled.shape)


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, padded with zeros to a power of two, by sequency."""
    size = 1 << max(parts.shape[1] - 1, 0).bit_length()
    out = np.concatenate([parts, np.zeros((len(parts), size - parts.shape[1]), parts.dtype)], axis=1)
    step = 1
    while step < size:
        pairs = out.reshape(len(out), -1, 2, step)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
        step *= 2
    bits = size.bit_length() - 1
    # The row with k sign changes has the Gray code of k, its bits reversed, as its number.
    places = [int(f"{k ^ (k >> 1):0{bits}b}"[::-1], 2) if bits else 0 for k in range(size)]
    return out[:, places]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each part; the lower index on a tie."""
    if object not in (parts.dtype, entries.dtype):  # the sum of squares of all differences must fit a long
        most = int(np.abs(parts).max(initial=0)) + int(np.abs(entries).max(initial=0))
        size = 1 << max(parts.shape[1] - 1, 0).bit_length()
        if most * most * size * size >= 2**63:
            parts, entries = parts.astype(object), entries.astype(object)
    own, known = transform(parts), transform(entries)
    size, rows = own.shape[1], np.arange(len(own))
    squares = lambda row, entry, lo, hi: ((own[row, lo:hi] - known[entry, lo:hi]) ** 2).sum(axis=1)
    row, entry = np.repeat(rows, len(known)), np.tile(np.arange(len(known)), len(own))
    sums = squares(row, entry, 0, BLOCK)
    # The entry that is nearest so far bounds the others by its whole distance.
    first = sums.reshape(len(own), len(known)).argmin(axis=1)
    bound = squares(rows, first, 0, size)
    for lo in range(BLOCK, size, BLOCK):
        left = np.asarray(sums <= bound[row], bool)
        row, entry, sums = row[left], entry[left], sums[left]
        sums = sums + squares(row, entry, lo, lo + BLOCK)
    least = bound.copy()
    np.minimum.at(least, row, sums)
    best = np.asarray(sums == least[row], bool)
    index = np.full(len(own), len(known))
    np.minimum.at(index, row[best], entry[best])
    return index, least // size


def _vectors(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for lo in range(0, len(batch), ROWS):
            part = batch.slice(lo, ROWS)
            yield part, whole_numbers(part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, length))


def learn_codebooks(vectors: DataFrame, length: int, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) after ``rounds`` of k-means over all ``vectors``, from the rows of ``first``."""
    width = length // PARTS
    books = np.stack([first[:, p * width : (p + 1) * width] for p in range(PARTS)])
    for _ in range(rounds):
        sent = vectors.sparkSession.sparkContext.broadcast(books)

        def add(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            books = sent.value
            sums, counts = np.zeros(books.shape, object), np.zeros(books.shape[:2], np.int64)
            for _, whole in _vectors(batches, length):
                for p in range(PARTS):
                    part = whole[:, p * width : (p + 1) * width]
                    index, _ = nearest(part, books[p])
                    for entry in np.unique(index):
                        own = part[index == entry]
                        sums[p, entry] += own.sum(axis=0)
                        counts[p, entry] += len(own)
            part, entry = np.nonzero(counts)
            totals = [[Decimal(int(x)) for x in sums[p, e]] for p, e in zip(part, entry, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]), pa.array(totals, pa.list_(pa.decimal128(38, 0)))],
                names=["part", "entry", "n", "total"],
            )

        tasks = vectors.select("vector").mapInArrow(add, "part int, entry int, n long, total array<decimal(38,0)>")
        each = tasks.select("part", "entry", "n", F.posexplode("total").alias("place", "total"))
        means = each.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").cast("string").alias("total")).collect()
        books = books.astype(object)
        for row in means:  # one per component of the codebooks
            books[row.part, row.entry, row.place] = int(row.total) // row.n
        sent.unpersist()
        if np.abs(books).max(initial=0) < 2**62:
            books = books.astype(np.int64)
    return books


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Codes of all vectors under codebooks learnt from them.

    ``vectors`` has ``vec_id`` and ``embedding``; all other columns are returned as they
    are, or replaced where results have their names. Returned are ``code`` (the part's
    entries in order, two hexadecimal digits each), ``error`` (squared distance to the
    entries) and ``codebooks_sha256``. Vectors that are null or hold null or non-finite
    components take no part, nor do those whose length differs from that of the
    smallest ``vec_id`` or can't be cut into ``PARTS``. Repeated rows each count and get
    equal codes. With fewer than ``ENTRIES`` vectors the codebooks are shorter; an
    empty table gives no rows.
    """
    finite = vectors.withColumn("embedding", F.col("embedding").cast("array<double>"))
    some = finite.filter(usable(F.col("embedding"), F.size("embedding")) & (F.size("embedding") > 0) & (F.size("embedding") % PARTS == 0))
    smallest = some.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(F.size("embedding")).first()
    length = smallest[0] if smallest else PARTS
    kept = finite.filter(usable(F.col("embedding"), length))
    start = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(ENTRIES).collect()
    first = whole_numbers(np.array([r.embedding for r in start], float).reshape(-1, length))
    books = learn_codebooks(kept.select(F.col("embedding").alias("vector")), length, first, rounds) if start else np.zeros((PARTS, 1, length // PARTS), np.int64)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    sent, width = vectors.sparkSession.sparkContext.broadcast(books), length // PARTS
    names = [c for c in vectors.columns if c not in ("code", "error", "codebooks_sha256")]
    rest = F.struct(*[vectors[c] for c in names]).alias("row")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, whole in _vectors(batches, length):
            found = [nearest(whole[:, p * width : (p + 1) * width], sent.value[p]) for p in range(PARTS)]
            codes = ["".join(f"{int(index[i]):02x}" for index, _ in found) for i in range(len(batch))]
            errors = [min(LARGEST_ERROR, sum(int(distance[i]) for _, distance in found)) for i in range(len(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(codes, pa.string()), pa.array(errors, pa.int64())], names=["row", "code", "error"])

    rows = vectors.filter(usable(F.col("embedding").cast("array<double>"), length)).select(rest, F.col("embedding").cast("array<double>").alias("vector"))
    kind = rows.schema["row"].dataType.simpleString()
    coded = rows.mapInArrow(encode, f"row {kind}, code string, error long")
    return coded.select("row.*", "code", "error", F.lit(digest).alias("codebooks_sha256"))


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with the summed error of each label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    coded = stored(compress(vectors).drop("embedding"), "vector-codes")
    # A missing label is a group of its own.
    keyed = coded.withColumn("unlabelled", F.col("label").isNull()).withColumn("group", F.coalesce("label", F.lit(0)))
    sums = keyed.groupBy(F.col("group").alias("of"), F.col("unlabelled").alias("none")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(LARGEST_ERROR)).cast("long").alias("label_error")
    )
    return enrich(keyed, sums, ["group", "unlabelled"], ["of", "none"]).select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256"
    )
