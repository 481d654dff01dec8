"""Exact top-k search by inner product, with branch and bound over dimensions.

Vectors are packed into blocks that hold one row per dimension. Every block of
queries meets every block of candidates. A score is accumulated a few dimensions
at a time; by the Cauchy-Schwarz inequality the dimensions still to come add at
most the product of both remainders' lengths, so candidates that can't reach
the query's k-th best score any more are dropped and the rest is compacted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored

SCALE = 64
QUERY_BLOCK, CANDIDATE_BLOCK = 128, 8192
#: Dimensions added between two rounds of pruning.
STEP = 16
BLOCK = "dim int, ids binary, codes binary, width int"


def _pack(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Blocks of at most ``rows`` vectors of equal dimension, one matrix row per dimension."""
    for batch in batches:
        lists = batch.column("codes")
        sizes = np.asarray(lists.value_lengths())
        ids = np.asarray(batch.column("vec_id"))
        flat, starts = np.asarray(lists.flatten()), np.cumsum(sizes) - sizes
        for dim in np.unique(sizes):
            of_dim = np.flatnonzero(sizes == dim)
            for lo in range(0, len(of_dim), rows):
                part = of_dim[lo : lo + rows]
                codes = flat[starts[part][None, :] + np.arange(dim)[:, None]]
                small = next(t for t in (np.int8, np.int16, np.int32, np.int64) if np.iinfo(t).min <= codes.min() and codes.max() <= np.iinfo(t).max)
                yield pa.RecordBatch.from_pylist([{
                    "dim": int(dim), "ids": ids[part].tobytes(), "codes": codes.astype(small).tobytes(), "width": np.dtype(small).itemsize,
                }], schema=pa.schema([("dim", pa.int32()), ("ids", pa.binary()), ("codes", pa.binary()), ("width", pa.int32())]))


def _matrix(codes: bytes, width: int, dim: int) -> np.ndarray:
    return np.frombuffer(codes, f"<i{width}").reshape(dim, -1)


def _rests(matrix: np.ndarray) -> np.ndarray:
    """For every multiple of STEP the length of each vector's remaining part, rounded up."""
    squares = np.add.reduceat(matrix**2, np.arange(0, len(matrix), STEP), axis=0)
    rests = np.sqrt(np.cumsum(squares[::-1], axis=0)[::-1]) * (1 + 1e-9)
    return np.vstack([rests, np.zeros(matrix.shape[1])])


class TopK:
    """The best ``k`` candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.k, self.queries = ids, k, queries
        self.exact = queries.astype(np.float64)
        self.rests = _rests(self.exact)
        self.scores = [np.zeros(0, np.int64) for _ in ids]
        self.found = [np.zeros(0, np.int64) for _ in ids]

    def _keep(self, i: int, found: np.ndarray, scores: np.ndarray) -> None:
        other = found != self.ids[i]
        found, scores = np.concatenate([self.found[i], found[other]]), np.concatenate([self.scores[i], scores[other]])
        if len(scores) > 8 * self.k:  # all that tie with the k-th stay for the ordering by id
            some = scores >= np.partition(scores, -self.k)[-self.k]
            found, scores = found[some], scores[some]
        best = np.lexsort((found, -scores))[: self.k]
        self.found[i], self.scores[i] = found[best], scores[best]

    def add(self, ids: np.ndarray, codes: np.ndarray) -> None:
        dim = len(codes)
        largest = float(np.abs(codes.astype(np.float64)).max(initial=0)) * float(np.abs(self.exact).max(initial=0)) * dim
        if largest >= 2**52:  # doubles would round; such scores are rare enough to do without bounds
            for i in range(len(self.ids)):
                self._keep(i, ids, self.queries[:, i].astype(np.int64) @ codes.astype(np.int64))
            return
        matrix = codes.astype(np.float64)
        rests = _rests(matrix)
        seeds = slice(0, 4 * self.k) if len(self.scores[0]) < self.k else slice(0, 0)
        first = self.exact[:, :].T @ matrix[:, seeds]
        for i in range(len(self.ids)):
            self._keep(i, ids[seeds], first[i].astype(np.int64))
        left = np.arange(seeds.stop, len(ids))
        partial = self.exact[:STEP].T @ matrix[:STEP, left]
        for i in range(len(self.ids)):
            least = self.scores[i][-1] if len(self.scores[i]) == self.k else -np.inf
            alive, score, done = left, partial[i], min(STEP, dim)
            while True:
                step = -(-done // STEP)
                reach = np.flatnonzero(score + self.rests[step, i] * rests[step, alive] >= least)
                alive, score = alive[reach], score[reach]
                if done == dim or not len(alive):
                    break
                more = slice(done, min(done + STEP, dim))
                score = score + self.exact[more, i] @ matrix[more][:, alive]
                done = more.stop
            self._keep(i, ids[alive], score.astype(np.int64))

    def rows(self) -> pa.RecordBatch:
        sizes = [len(x) for x in self.found]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.ids, sizes)), pa.array(np.concatenate(self.found)), pa.array(np.concatenate(self.scores))],
            names=["query_id", "vec_id", "score"],
        )


def _codes(scale: int) -> Column:
    """Scaled integer components, or null if a component is missing or not finite."""
    whole = F.col("embedding").isNotNull() & (F.size("embedding") > 0) & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    )
    return F.when(whole, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")))


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = SCALE) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query vector.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)``. ``queries`` is a condition on ``vec_id`` that marks the
    query vectors; every other vector of the same dimension is a candidate.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query with fewer candidates gets them all. Null ids and
    vectors that are null, empty or hold a null or non-finite component take no
    part. Where rows repeat an id, the smallest vector stands for it. Scores that
    exceed a long wrap around. An empty table gives no rows, and other columns
    are not read.
    """
    coded = (
        vectors.select("vec_id", _codes(scale).alias("codes"))
        .filter(F.col("vec_id").isNotNull() & F.col("codes").isNotNull())
        .groupBy("vec_id").agg(F.min("codes").alias("codes"))
    )
    blocks = stored(coded.mapInArrow(lambda b: _pack(b, CANDIDATE_BLOCK), BLOCK), "candidate-blocks")
    asking = stored(
        coded.filter(queries).mapInArrow(lambda b: _pack(b, QUERY_BLOCK), BLOCK)
        .select(F.monotonically_increasing_id().alias("block"), "dim", F.col("ids").alias("q_ids"), F.col("codes").alias("q_codes"), F.col("width").alias("q_width")),
        "query-blocks",
    )
    numbers = asking.groupBy("dim").agg(F.collect_list("block").alias("blocks"))  # one number per 128 queries
    pairs = blocks.join(F.broadcast(numbers), "dim").withColumn("block", F.explode("blocks")).drop("blocks", "dim").join(asking, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, best = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    if best:
                        yield best.rows()
                    block = row["block"]
                    best = TopK(np.frombuffer(row["q_ids"], "<i8"), _matrix(row["q_codes"], row["q_width"], row["dim"]), k)
                best.add(np.frombuffer(row["ids"], "<i8"), _matrix(row["codes"], row["width"], row["dim"]))
        if best:
            yield best.rows()

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best_first))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches among all embeddings for every twentieth one."""
    return top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
