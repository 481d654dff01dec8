"""Text scores from a log-bilinear language model.

The model predicts a word's class from the two words before it: the classes
are the most frequent words, the end of the text, and one class for all other
words. A context is the sum of its words' vectors, each weighted by its place,
and a class scores by the product with its own vector. Every task trains on its
own documents with noise-contrastive estimation, and the parameters are
averaged. One batched matrix product per context word then gives the exact
normaliser of every context, so the classes' probabilities add up to one. A
word of the last class shares its probability by its count in the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored
from kiln.llm.words import count_words, most_frequent

#: Stands for the end of a text; no word holds white space.
END = b"\n"
#: Frequent words with a class of their own, and words whose counts every task knows.
CLASSES, KNOWN = 1000, 1 << 18
WIDTH, NOISE, BATCH, RATE = 32, 64, 8192, 0.05


def tokens(text: str) -> list[bytes]:
    """Words of a text in UTF-8 with A-Z in lower case, and its end."""
    return [*text.encode().lower().split(), END]


def add_rows(totals: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """Add each of ``rows`` to the row of ``totals`` that ``at`` names, in order.

    The same as ``np.add.at(totals, at, rows)``, which is several times faster over one axis.
    """
    width = totals.shape[1]
    np.add.at(totals.reshape(-1), (at[:, None] * width + np.arange(width)).ravel(), rows.ravel())


def logistic(x: np.ndarray) -> np.ndarray:
    """``1 / (1 + exp(-x))``, computed in the place of ``x``."""
    np.negative(x, out=x)
    np.clip(x, -30, 30, out=x)
    np.exp(x, out=x)
    x += 1
    return np.divide(1, x, out=x)


@dataclass
class Parameters:
    """Vectors of context words and of classes, weights of both context places, class biases."""

    context: np.ndarray
    target: np.ndarray
    places: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, shares: np.ndarray) -> Parameters:
        draw = np.random.default_rng(5).normal(0, 0.1, (2, len(shares), WIDTH)).astype(np.float32)
        return cls(draw[0], draw[1], np.ones((2, WIDTH), np.float32), np.log(shares).astype(np.float32))

    def arrays(self) -> list[np.ndarray]:
        return [self.context, self.target, self.places, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([a.ravel() for a in self.arrays()])

    def filled(self, flat: np.ndarray) -> Parameters:
        ends = np.cumsum([a.size for a in self.arrays()])[:-1]
        return Parameters(*(part.reshape(a.shape).astype(np.float32) for part, a in zip(np.split(flat, ends), self.arrays(), strict=True)))

    def learn(self, before: np.ndarray, classes: np.ndarray, shares: np.ndarray, draw: np.random.Generator, seen: list[np.ndarray]) -> None:
        """One step: tell the true classes from ``NOISE`` classes drawn by their shares.

        ``seen`` sums the squared gradients so far, which scale the steps.
        """
        noise = np.searchsorted(np.cumsum(shares), draw.random(NOISE) * shares.sum()).clip(max=len(shares) - 1)
        guess = (self.context * self.places[0]).take(before[0], axis=0)
        guess += (self.context * self.places[1]).take(before[1], axis=0)
        targets = self.target.take(classes, axis=0)
        offset = np.log(NOISE * shares).astype(np.float32)
        true = (guess * targets).sum(axis=1) + self.bias[classes] - offset[classes]
        false = guess @ self.target[noise].T
        false += self.bias[noise]
        false -= offset[noise]
        up, down = logistic(-true), logistic(false)
        targets *= up[:, None]
        pull = np.subtract(targets, down @ self.target[noise], out=targets)
        context, target, places, bias = gradients = [np.zeros_like(a) for a in self.arrays()]
        add_rows(target, classes, up[:, None] * guess)
        np.subtract.at(target, noise, down.T @ guess)
        np.add.at(bias, classes, up)
        np.subtract.at(bias, noise, down.sum(axis=0))
        for k in range(2):
            add_rows(context, before[k], pull * self.places[k])
            places[k] = (pull * self.context.take(before[k], axis=0)).sum(axis=0)
        for values, gradient, squares in zip(self.arrays(), gradients, seen, strict=True):
            gradient /= len(classes)
            squares += gradient**2
            values += np.float32(RATE) * gradient / np.sqrt(squares + np.float32(1e-8))

    def normalisers(self, first: int) -> np.ndarray:
        """Log-sums over all classes for the contexts of ``first`` and any second word."""
        guess = self.context[first] * self.places[0] + self.context * self.places[1]
        scores = guess @ self.target.T + self.bias
        most = scores.max(axis=1)
        return most + np.log(np.exp(scores - most[:, None]).sum(axis=1))


@dataclass
class Vocabulary:
    """Counts of the known words, the most frequent first, and totals over all words."""

    words: list[str]
    counts: np.ndarray
    total: int
    distinct: int

    def __post_init__(self) -> None:
        self.frequent = min(CLASSES, len(self.words))
        rest = self.total - int(self.counts[: self.frequent].sum())
        #: Shares of the classes; the last is that of all other words.
        self.shares = np.append(self.counts[: self.frequent], rest) + 1.0
        self.shares /= self.shares.sum()
        self.rest = rest + self.distinct - self.frequent + 1

    def index(self, most: int | None = None) -> dict[bytes, int]:
        """Places of all known words, or of the ``most`` most frequent ones."""
        return {word.encode(): i for i, word in enumerate(self.words[:most])}


def _contexts(places: list[np.ndarray], vocabulary: Vocabulary, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Both words before each token of some texts, and its class. Before a text stands an end."""
    classes = [np.where((p < 0) | (p > vocabulary.frequent), vocabulary.frequent, p) for p in places]
    before = [np.concatenate([[end, end], c])[:-1] for c in classes]
    none = np.zeros(0, np.int64)
    return (
        np.stack([np.concatenate([none, *(b[:-1] for b in before)]), np.concatenate([none, *(b[1:] for b in before)])]),
        np.concatenate([none, *classes]),
    )


def _places(texts: list[str | None], index: dict[bytes, int]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for text in texts:
        found = tokens(text or "")
        yield found, np.fromiter(map(index.get, found, repeat(-1)), np.int64, len(found))


def train(docs: DataFrame, vocabulary: Vocabulary) -> Parameters:
    """Parameters averaged over tasks, each of which learns from all of its documents."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "weight long, parameters binary"

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, seen = sent.value, 0
        index = vocabulary.index(vocabulary.frequent)
        model, draw = Parameters.start(vocabulary.shares), np.random.default_rng(11)
        squares = [np.full_like(a, 1e-5) for a in model.arrays()]
        end = index.get(END, vocabulary.frequent)
        for batch in batches:
            before, classes = _contexts([p for _, p in _places(batch.column("text").to_pylist(), index)], vocabulary, end)
            order = draw.permutation(len(classes))
            for lo in range(0, len(order), BATCH):
                part = order[lo : lo + BATCH]
                model.learn(before[:, part], classes[part], vocabulary.shares, draw, squares)
            seen += len(classes)
        if seen:
            yield pa.RecordBatch.from_pylist([{"weight": seen, "parameters": model.flat().tobytes()}])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, total = 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                weight += row["weight"]
                total = total + row["weight"] * np.frombuffer(row["parameters"], np.float32).astype(np.float64)
        if weight:
            yield pa.RecordBatch.from_pylist([{"weight": weight, "parameters": (total / weight).astype(np.float32).tobytes()}])

    learnt = docs.select("text").mapInArrow(learn, schema)
    parts = learnt.repartition(16).mapInArrow(average, schema).collect()
    start = Parameters.start(vocabulary.shares)
    if not parts:
        return start
    weights = np.array([row.weight for row in parts], float)
    return start.filled(weights @ np.stack([np.frombuffer(row.parameters, np.float32) for row in parts]) / weights.sum())


def context_normalisers(spark: SparkSession, model: Parameters) -> np.ndarray:
    """The log-normaliser of every pair of context words, computed in parallel."""
    sent = spark.sparkContext.broadcast(model)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column("id").to_pylist():
                yield pa.RecordBatch.from_pylist([{"first": first, "sums": sent.value.normalisers(first).astype(np.float32).tobytes()}])

    rows = spark.range(len(model.bias)).mapInArrow(sums, "first long, sums binary").collect()
    return np.stack([np.frombuffer(row.sums, np.float32) for row in sorted(rows)])


def score_texts(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Log-probabilities of every document's text under models of the corpus.

    ``learn_from`` marks the documents to learn from. Returns one row per row of
    ``docs`` with ``doc_id`` and ``learnt`` (whether it was one of them), ``n_tokens`` (words
    and the end), ``n_known`` (tokens that occur in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability under word counts plus one)
    and ``score`` (log10 probability under the log-bilinear model). Null texts are
    empty and have an end only. Repeated rows count as often as they stand. If
    there is nothing to learn from, both models know no word. An empty table
    gives no rows, and other columns are not read.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", F.coalesce(learn_from, F.lit(False)).alias("learnt"))
    counts = stored(count_words(marked.filter("learnt"), tokens), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = most_frequent(counts, KNOWN)
    vocabulary = Vocabulary([w for w, _ in frequent], np.array([n for _, n in frequent], np.int64), total, distinct)
    model = train(marked.filter("learnt"), vocabulary)
    sent = spark.sparkContext.broadcast((vocabulary, model, context_normalisers(spark, model)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, model, sums = sent.value
        index = vocabulary.index()
        logs = np.log10(np.append(vocabulary.counts, 0) + 1.0)  # a word that is not known gets its own later
        end = min(index.get(END, vocabulary.frequent), vocabulary.frequent)
        pair = [(model.context * model.places[k]) @ model.target.T for k in range(2)]
        for batch in batches:
            rows = []
            for doc, learnt, (found, places) in zip(
                batch.column("doc_id").to_pylist(), batch.column("learnt").to_pylist(),
                _places(batch.column("text").to_pylist(), index), strict=True,
            ):
                (first, second), classes = _contexts([places], vocabulary, end)
                by_class = pair[0][first, classes] + pair[1][second, classes] + model.bias[classes] - sums[first, second]
                others = classes == vocabulary.frequent
                unknown = Counter(found[i] for i in np.flatnonzero(places < 0).tolist())
                rows.append({
                    "doc_id": doc, "learnt": learnt, "n_tokens": len(found), "n_known": int((places >= 0).sum()),
                    "counts_log": float(logs[places].sum()), "others_log": float(logs[places[others]].sum()), "n_others": int(others.sum()),
                    "class_log": float(by_class.sum(dtype=np.float64) / np.log(10)),
                    "unknown": [{"word": word.decode(), "times": n} for word, n in unknown.items()],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=partial)

    id_kind = pa.int64()
    partial = pa.schema([
        ("doc_id", id_kind), ("learnt", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
        ("counts_log", pa.float64()), ("others_log", pa.float64()), ("n_others", pa.int64()), ("class_log", pa.float64()),
        ("unknown", pa.list_(pa.struct([("word", pa.string()), ("times", pa.int64())]))),
    ])
    kind = (
        "doc_id long, learnt boolean, n_tokens long, n_known long, counts_log double, others_log double, n_others long, "
        "class_log double, unknown array<struct<word: string, times: long>>"
    )
    scored = marked.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(score, kind)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "partial-scores")
    seldom = (
        scored.select("row", F.explode("unknown").alias("u")).select("row", "u.*")
        .join(counts, "word")
        .groupBy("row").agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_log"))
    )
    more = F.coalesce("more_log", F.lit(0.0))
    return scored.drop("unknown").join(seldom, "row", "left").select(
        "doc_id", "learnt", "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("counts_log") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("class_log") + F.col("others_log") + more - F.col("n_others") * float(np.log10(vocabulary.rest))).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents, learnt from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    scores = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("learnt")).alias("held_out"), *scores.columns[2:])
