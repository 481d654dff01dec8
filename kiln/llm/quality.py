"""Quality of documents: simple counts, and how far a text strays from its language.

A text in a language has a typical mix of characters and of common words. The
references of a language are learnt from its own documents in the corpus, and a
document is dropped when the Jensen-Shannon distance of its histograms to them is
too large. Tables, code, shouting and word salad stand out this way, whatever the
language. Short texts have too few characters or words for a histogram to say
much, so each comparison has a least length, and the distance that chance alone
gives a text of that length is taken off.

The common words of a language are found without counting its whole vocabulary:
a word that makes up 2 of 1000 words makes up 1 of 1000 in enough tasks for the
sum over those tasks alone to reach 1 of 1000 of all. At most 1000 words can.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import read_table, stored, with_columns

SPACES, SYMBOLS, POINTS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", b".,;:?!'\"()-"
#: A document with fewer words, or with more than this percentage of its words in repeated runs of three, is dropped.
LEAST_WORDS, MOST_REPEATED = 50, 50
#: A word is common, and a language has references, when it makes up 2, or 1, of so many words.
SHARE = 1000
#: Largest distances, and the characters and words from which on they count.
CHARACTER_DISTANCE, WORD_DISTANCE = 0.2, 0.22
LEAST_CHARACTERS, LEAST_COMPARED_WORDS = 200, 50
#: Documents measured at once, and distinct words that a task holds before it hands them on.
ROWS, HELD_WORDS = 500, 1_000_000
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "character_distance double, word_distance double, kept boolean"
)


def _character_class(byte: int) -> int:
    """Class of the character that starts with a byte; -1 for bytes within a character."""
    if byte >= 0x80:
        return -1 if byte < 0xC0 else 7 if byte < 0xE0 else 8
    kinds = (str.islower, str.isupper, str.isdigit)
    sets = (b" ", SPACES, POINTS)
    return next(i for i, fits in enumerate([*(k(chr(byte)) for k in kinds), *(byte in s for s in sets), True]) if fits)


#: One row per byte, one column per class; and the bytes that start a character of a word, or a symbol.
CLASSES = np.array([[_character_class(b) == k for k in range(9)] for b in range(256)], float)
IN_WORD = np.array([b not in SPACES and not 0x80 <= b < 0xC0 for b in range(256)], float)
SYMBOL = np.array([b in SYMBOLS for b in range(256)], float)
#: ASCII letters in lower case, digits and all other characters as they are, ASCII marks as spaces.
PLAIN = bytes(ord(chr(b).lower()) if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(0x80)) + bytes(range(0x80, 0x100))


@dataclass
class Reference:
    """Shares of the character classes, the common words of a language, and their shares with that of all others."""

    characters: np.ndarray
    words: list[bytes]
    shares: np.ndarray


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of ``counts`` to ``reference``, less what chance explains."""
    total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    own = counts / total
    middle = (own + reference) / 2
    bits = lambda p: np.where(p > 0, p * np.log2(np.where(p > 0, p, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=1)
    by_chance = (np.count_nonzero(reference) - 1) / (8 * np.log(2) * total[:, 0])
    return np.sqrt(np.clip((bits(own) + bits(np.broadcast_to(reference, own.shape))) / 2 - by_chance, 0, 1))


def repeated_words(words: list[bytes]) -> int:
    """Words within runs of three words that occur more than once in the text."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times, found, end = Counter(runs), 0, 0
    for start, run in enumerate(runs):
        if times[run] > 1:
            found, end = found + start + 3 - max(end, start), start + 3
    return found


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[bytes], np.ndarray, list[Counter]]]:
    """Languages, texts, byte counts and plain word counts of a few documents at a time."""
    for batch in batches:
        for lo in range(0, len(batch), ROWS):
            part = batch.slice(lo, ROWS)
            texts = [(text or "").encode() for text in part.column("text").to_pylist()]
            counts = np.stack([np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts])
            yield [lang or "" for lang in part.column("lang").to_pylist()], texts, counts, [Counter(t.translate(PLAIN).split()) for t in texts]


def _typical(counts: np.ndarray, words: Counter) -> bool:
    """Whether a text is fit to learn from: long enough, few symbols, and no word that makes up a fifth of it."""
    n = words.total()
    return n >= LEAST_WORDS and 10 * counts @ SYMBOL <= n and 5 * max(words.values()) <= n


def _sum(docs: DataFrame, summed) -> DataFrame:
    """Sums of ``n`` per ``lang`` and ``item`` over the tables that ``summed`` makes from each task's documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, counts in summed(_parts(batches)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                names=["lang", "item", "n"],
            )

    rows = docs.select("lang", "text").mapInArrow(add, "lang string, item binary, n long")
    return rows.groupBy("lang", "item").agg(F.sum("n").alias("n"))


def learn_languages(docs: DataFrame) -> dict[str, Reference]:
    """References of each language that has at least one in ``SHARE`` of the words of ``docs``."""

    def frequent(parts):
        held = defaultdict(Counter)
        for langs, _, counts, words in parts:
            for lang, found, own in zip(langs, counts, words, strict=True):
                if _typical(found, own):
                    held[lang].update(own)
            if sum(map(len, held.values())) > HELD_WORDS:
                yield from map(often, held.items())
                held.clear()
        yield from map(often, held.items())

    def often(counted: tuple[str, Counter]) -> tuple[str, dict[bytes, int]]:
        lang, words = counted
        total = words.total()
        return lang, {b"": total} | {word: n for word, n in words.items() if SHARE * n >= total}

    sums = stored(_sum(docs, frequent), "frequent-words")
    words = sums.filter(F.length("item") == 0).select("lang", F.col("n").alias("words"))
    total = words.agg(F.sum("words")).first()[0] or 0
    words = words.filter(F.col("words") * SHARE >= total)  # at most SHARE languages, with as many words each
    found = sums.join(F.broadcast(words), "lang").filter((F.length("item") > 0) & (F.col("n") * SHARE >= F.col("words")))
    candidates = {row.lang: [] for row in words.collect()}
    for row in found.select("lang", "item").collect():
        candidates[row.lang].append(bytes(row.item))
    sent = docs.sparkSession.sparkContext.broadcast(candidates)

    def exact(parts):
        held, classes = defaultdict(Counter), defaultdict(lambda: np.zeros(CLASSES.shape[1]))
        for langs, _, counts, words in parts:
            for lang, found, own in zip(langs, counts, words, strict=True):
                if lang in sent.value and _typical(found, own):
                    held[lang].update({word: own[word] for word in sent.value[lang] if word in own})
                    held[lang][b""] += own.total()
                    classes[lang] += found @ CLASSES
        for lang, words in held.items():
            yield lang, words | {b" %d" % k: int(n) for k, n in enumerate(classes[lang])}  # no word has a space

    totals = defaultdict(dict)
    for row in _sum(docs, exact).collect():
        totals[row.lang][bytes(row.item)] = row.n
    references = {}
    for lang, counts in totals.items():
        total, classes = counts.pop(b""), np.array([counts.pop(b" %d" % k) for k in range(CLASSES.shape[1])], float)
        common = sorted(word for word, n in counts.items() if n * SHARE >= 2 * total)
        shares = np.array([counts[word] for word in common], float) / total
        references[lang] = Reference(classes / classes.sum(), common, np.append(shares, 1 - shares.sum()))
    return references


def judge(docs: DataFrame, references: dict[str, Reference]) -> DataFrame:
    """``docs`` with the counts of each text, its distances to its language, and whether it is ``kept``.

    ``docs`` has ``text`` and ``lang``; columns with the names of results are replaced. A
    null or empty text has no words and is dropped like any short one. Texts too
    short for a comparison, and those in a language without references, have a null
    distance and are judged by their counts alone. Every row is judged by itself, so
    repeated rows get equal results; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(references)

    def distances(langs, counts, words) -> tuple[np.ndarray, np.ndarray]:
        characters, common = np.full(len(langs), np.nan), np.full(len(langs), np.nan)
        for lang in set(langs) & set(sent.value):
            reference, rows = sent.value[lang], np.array([i for i, own in enumerate(langs) if own == lang])
            known = np.array([[words[i][word] for word in reference.words] + [words[i].total()] for i in rows], float)
            known[:, -1] -= known[:, :-1].sum(axis=1)
            classes = counts[rows] @ CLASSES
            characters[rows] = np.where(classes.sum(axis=1) >= LEAST_CHARACTERS, divergence(classes, reference.characters), np.nan)
            common[rows] = np.where(known.sum(axis=1) >= LEAST_COMPARED_WORDS, divergence(known, reference.shares), np.nan)
        return characters, common

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            columns = [[np.zeros(0)] * 9]
            for langs, texts, counts, plain in _parts([batch]):
                words = [text.split() for text in texts]
                n, repeated = np.array(list(map(len, words))), np.array(list(map(repeated_words, words)))
                failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
                characters, common = distances(langs, counts, plain)
                kept = ~(failed | (characters > CHARACTER_DISTANCE) | (common > WORD_DISTANCE))
                columns.append([n, counts @ IN_WORD, counts @ SYMBOL, np.array(list(map(repeated_lines, texts))), repeated, failed, characters, common, kept])
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
            yield [pa.array(np.concatenate(c).astype(kind.to_pandas_dtype()), kind, from_pandas=True) for c, kind in zip(zip(*columns, strict=True), kinds, strict=True)]

    return with_columns(docs, MEASURES, measure)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, distances and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    return judge(docs, learn_languages(docs)).drop("lang", "text")
