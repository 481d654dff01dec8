"""Toxic passages and document scores from a linear-chain random field.

Only whole documents are labelled. Words, and beginnings of words, that toxic
documents use significantly more often than others mark the tokens of the
training texts, and a conditional random field with the states clean and toxic
learns from these tokens how telling each feature is and how toxic words follow
each other. Forward-backward marginals of all words of a text then give its
toxic spans, and a logistic curve over them its score.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import give_back_memory, read_table, with_columns

WORD = re.compile(r"[^\W_]+")
#: Lengths of word beginnings that are features besides the word itself.
BEGINNINGS = (3, 4, 5, 6)
#: Words in a chain; longer texts are several chains.
CHAIN = 64
#: At most so many labelled documents of either label are learnt from.
TOXIC_SAMPLE, CLEAN_SAMPLE = 2000, 6000
TRAINING_STEPS, TRAINING_CHAINS = 80, 8000
#: Chains whose marginals are computed at once, which bounds the arrays between scores and marginals.
CHAINS_AT_ONCE = 1000
SPAN = "array<struct<start: int, stop: int, weight: double>>"


def features(word: str) -> set[str]:
    return {word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)}


@dataclass
class Field:
    """Weights of the random field and of the curve over its marginals."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    #: Log-weights of the steps clean-toxic, toxic-clean and toxic-toxic; clean-clean has 0.
    steps: np.ndarray = field(default_factory=lambda: np.zeros(3))
    #: Intercept, weight of the largest marginal, weight of the log of their sum.
    curve: np.ndarray = field(default_factory=lambda: np.array([-20.0, 0.0, 0.0]))

    def word_score(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxic probability of each word, and of each kind of step, for chains in columns."""
        found = [self._marginals(scores[:, lo : lo + CHAINS_AT_ONCE]) for lo in range(0, max(scores.shape[1], 1), CHAINS_AT_ONCE)]
        return tuple(np.concatenate(parts, axis=-1) for parts in zip(*found, strict=True))

    def _marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        length, chains = scores.shape
        seen = np.stack([np.ones_like(scores), np.exp(np.clip(scores, -30, 30))], axis=1)
        step = np.exp(np.array([[0.0, self.steps[0]], [self.steps[1], self.steps[2]]]))
        ahead, back = np.empty((length, 2, chains)), np.ones((length, 2, chains))
        state = np.stack([np.ones(chains), np.zeros(chains)])
        for t in range(length):
            state = (step.T @ state) * seen[t]
            state /= state.sum(axis=0)
            ahead[t] = state
        for t in range(length - 2, -1, -1):
            state = step @ (back[t + 1] * seen[t + 1])
            back[t] = state / state.sum(axis=0)
        both = ahead * back
        toxic = both[:, 1] / both.sum(axis=1)
        pairs = ahead[:-1, :, None] * step[None, :, :, None] * (back * seen)[1:, None]
        return toxic, pairs / pairs.sum(axis=(1, 2), keepdims=True)


def _telling(texts: list[list[str]], toxic: np.ndarray) -> dict[str, int]:
    """Features that toxic texts hold so much more often that chance can't explain it.

    Near copies would make every word of theirs telling, so of texts whose distinct
    words have the same four smallest hashes only one counts.
    """
    families = {}
    for words, label in zip(texts, toxic, strict=True):
        distinct = list(set(words))
        families.setdefault(tuple(sorted(map(xxhash.xxh3_64_intdigest, distinct))[:4]), (distinct, bool(label)))
    share = sum(label for _, label in families.values()) / max(len(families), 1)
    held = lambda words: {f for w in words for f in features(w)}
    # Hashes find the few features worth counting by name in much less memory.
    hashes = [np.fromiter(map(xxhash.xxh3_64_intdigest, held(words)), np.uint64) for words, label in families.values() if label]
    seen, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
    kept = set(seen[times >= 3].tolist())
    counts = {True: Counter(), False: Counter()}
    for words, label in families.values():
        if label:
            counts[True].update(f for f in held(words) if xxhash.xxh3_64_intdigest(f) in kept)
    often = set(counts[True])
    for words, label in families.values():
        if not label:
            counts[False].update(held(words) & often)
    found = {}
    for f in sorted(often):
        t, c = counts[True][f], counts[False][f]
        gain = t * np.log(t / (t + c) / share) + (c * np.log(c / (t + c) / (1 - share)) if c else 0)
        if t / (t + c) > max(0.8, share) and gain > np.log(len(often)):
            found[f] = len(found)
    return found


def _climb(gradient, start: np.ndarray, steps: int, rate: float = 0.3) -> np.ndarray:
    """Adaptive gradient ascent."""
    at, mean, spread = start, np.zeros_like(start), np.zeros_like(start)
    for k in range(1, steps + 1):
        g = gradient(at)
        mean, spread = 0.9 * mean + 0.1 * g, 0.99 * spread + 0.01 * g * g
        at = at + rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
    return at


def train(texts: Iterable[str | None], labels: Iterable[int]) -> Field:
    """A field from texts and their labels, 1 for toxic.

    With one label only, or none at all, every score is low.
    """
    words = [[sys.intern(word) for word in WORD.findall((text or "").lower())] for text in texts]
    del texts  # a caller that doesn't keep them either frees as much memory as the words take
    toxic = np.array(list(labels), bool)
    telling, model = _telling(words, toxic), Field()
    if not telling:
        return model
    found = ((w, tuple(sorted(telling[f] for f in features(w) if f in telling))) for w in {w for text in words for w in text})
    known = {w: own for w, own in found if own}
    places = [(n, i) for n, text in enumerate(words) for i in range(0, len(text), CHAIN)]
    places = [places[k] for k in np.random.default_rng(1).permutation(len(places))]
    places = sorted(places, key=lambda at: not any(w in known for w in words[at[0]][at[1] : at[1] + CHAIN]))[:TRAINING_CHAINS]
    chains = [([known.get(w, ()) for w in words[n][i : i + CHAIN]], toxic[n]) for n, i in places]
    cells = [(t, b, f) for b, (chain, _) in enumerate(chains) for t, found in enumerate(chain) for f in found]
    at, chain, feature = np.array(cells).T
    del cells
    truth = np.zeros((CHAIN, len(chains)))
    truth[at, chain] = np.array([label for _, label in chains])[chain]
    taken = [truth[:-1] * 0 + (1 - truth[:-1]) * truth[1:], truth[:-1] * (1 - truth[1:]), truth[:-1] * truth[1:]]
    taken = np.array([x.sum() for x in taken])

    def gradient(x: np.ndarray) -> np.ndarray:
        model.bias, model.steps, weights = x[0], x[1:4], x[4:]
        scores = np.full(truth.shape, model.bias)
        np.add.at(scores, (at, chain), weights[feature])
        expected, pairs = model.marginals(scores)
        error = truth - expected
        steps = taken - np.array([pairs[:, 0, 1].sum(), pairs[:, 1, 0].sum(), pairs[:, 1, 1].sum()])
        return np.concatenate([[error.sum()], steps, np.bincount(feature, error[at, chain], len(telling))]) - 0.1 * x

    x = _climb(gradient, np.concatenate([[-3.0], np.zeros(3 + len(telling))]), TRAINING_STEPS, 0.2)
    model.bias, model.steps = float(x[0]), x[1:4]
    model.weights = {f: float(x[4 + i]) for f, i in telling.items()}
    reader = Reader(model)
    found = (read for lo in range(0, len(words), 500) for read in reader.read(words[lo : lo + 500]))
    shape = np.array([[1.0, most, np.log1p(total)] for _, _, most, total in found])
    model.curve = _climb(lambda c: shape.T @ (toxic - 1 / (1 + np.exp(-shape @ c))) - 0.01 * c, np.zeros(3), 400, 0.1)
    return model


class Reader(dict):
    """Applies a field to texts; remembers the scores of words it has met."""

    MOST = 300_000

    def __init__(self, model: Field):
        super().__init__()
        self.model = model
        self.neutral = model.marginals(np.full((CHAIN, 1), model.bias))[0][:, 0]

    def __missing__(self, word: str) -> float:
        if len(self) >= self.MOST:
            self.clear()
        self[word] = score = self.model.word_score(word)
        return score

    def read(self, texts: list[list[str]]) -> Iterator[tuple[np.ndarray, np.ndarray, float, float]]:
        """Per text its toxic words and their marginals, the largest marginal and the sum over toxic words."""
        rows = [-(-len(words) // CHAIN) for words in texts]
        scores = np.full((sum(rows), CHAIN), self.model.bias)
        flat, first = scores.ravel(), np.cumsum([0, *rows])
        for words, row in zip(texts, first, strict=False):
            flat[row * CHAIN : row * CHAIN + len(words)] = np.fromiter(map(self.__getitem__, words), float, len(words))
        marked = np.flatnonzero((scores != self.model.bias).any(axis=1))
        toxic = np.broadcast_to(self.neutral, scores.shape).copy()
        for lo in range(0, len(marked), TRAINING_CHAINS):
            part = marked[lo : lo + TRAINING_CHAINS]
            toxic[part] = self.model.marginals(scores[part].T)[0].T
        for words, row in zip(texts, first, strict=False):
            own = toxic.ravel()[row * CHAIN : row * CHAIN + len(words)]
            bad = np.flatnonzero(own >= 0.5)
            yield bad, own[bad], float(own.max(initial=0.0)), float(own[bad].sum())


def score_documents(docs: DataFrame, model: Field, prefix: str = "") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), ``predicted`` (1 from a score of 0.5) and ``spans``.

    ``prefix`` goes before these names; columns of ``docs`` with the same are replaced.

    A span is a toxic word: its first character, the one after its last, and its
    marginal probability. Null and empty texts are scored as texts without toxic
    words. Every row is scored by its text alone; equal texts get equal scores.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        reader = Reader(sent.value)
        for batch in batches:
            scores, spans = [], []
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for lo in range(0, len(texts), 500):
                part = texts[lo : lo + 500]
                for text, (bad, weights, most, total) in zip(part, reader.read([WORD.findall(t.lower()) for t in part]), strict=True):
                    scores.append(1 / (1 + np.exp(-float(reader.model.curve @ [1.0, most, np.log1p(total)]))))
                    places = [m.span() for m in WORD.finditer(text.lower())] if len(bad) else []
                    spans.append([{"start": places[i][0], "stop": places[i][1], "weight": float(w)} for i, w in zip(bad, weights, strict=True)])
            span = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("weight", pa.float64())]))
            yield [pa.array(scores, pa.float64()), pa.array([int(s >= 0.5) for s in scores], pa.int32()), pa.array(spans, span)]

    return with_columns(docs, f"{prefix}score double, {prefix}predicted int, {prefix}spans {SPAN}", score)


def learn(docs: DataFrame, labels: DataFrame) -> Field:
    """A field from a bounded, repeatable sample of the labelled documents.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are not used. The
    sample has at most ``TOXIC_SAMPLE`` toxic and ``CLEAN_SAMPLE`` other documents.
    """
    known = labels.filter("doc_id is not null").select("doc_id", "toxic").distinct()
    pick = lambda toxic, most: known.filter(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = pick(1, TOXIC_SAMPLE).union(pick(0, CLEAN_SAMPLE))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy("doc_id", "toxic").toPandas()
    model = train(rows.pop("text"), rows["toxic"])
    del rows
    give_back_memory()
    return model


def held_out(share: int = 5):
    """Marks the documents, one in ``share``, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % share == 0, F.lit(False))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = learn(docs, read_table(spark, folder, "labels").filter(~held_out()))
    return score_documents(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")
