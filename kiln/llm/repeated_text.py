"""Exact removal of long repeated byte strings by prefix-free parsing.

A rolling hash picks triggers in the text: of all places in a window of
``length`` bytes, the one whose next ``GRAM`` bytes have the smallest hash. They
depend on the window's content alone, so equal windows have equal triggers.
Triggers cut a document into overlapping phrases; each phrase is all windows
with one trigger. Repetitive text has few distinct phrases, and whatever
phrases occur twice is repeated as a whole.

Other repeats are found in the dictionary of distinct phrases that share a
trigger's hash. One suffix array orders what follows the triggers, another what
precedes them, read backwards. Two windows are equal when their phrases agree
far enough in both orders, which the arrays' common-prefix lengths tell.

Repeats can also be told by their number of words. The same triggers, over words
instead of bytes, then find the places to compare.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import read_table, row_key, stored

LENGTH = 400
#: Words of the shortest passage that counts as repeated, whatever its length in bytes.
PASSAGE = 51
#: Bytes that a trigger's hash covers.
GRAM = 50
#: Words that a trigger's hash covers in a search by words.
WORD_GRAM = 17
#: Distinct phrases that one task compares at once, as far as their triggers differ.
GROUP = 20_000
BASE = 0x9E3779B97F4A7C15
PLACE_BITS = 24
WHITE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


class RollingHash:
    """Hashes of all runs of ``gram`` values, such as the bytes of a text."""

    def __init__(self, gram: int = GRAM) -> None:
        self.gram = gram
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _extend(self, n: int) -> None:
        if len(self.powers) < n:
            steps = np.full(2 * n, BASE, np.uint64), np.full(2 * n, pow(BASE, -1, 1 << 64), np.uint64)
            for step in steps:
                step[0] = 1
            self.powers, self.inverses = (np.multiply.accumulate(step) for step in steps)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        self._extend(len(data))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.powers[: len(data)], dtype=np.uint64)])
        hashes = (sums[self.gram :] - sums[: -self.gram]) * self.inverses[: len(data) - self.gram + 1]
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        return hashes ^ (hashes >> np.uint64(32))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` values in a row."""
    count = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def phrases(data: np.ndarray, hashing: RollingHash, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Trigger, first and last window start, and trigger hash of each phrase of a text's bytes or word hashes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none
    hashes = hashing(data.astype(np.uint64))
    width, low_bits = length - hashing.gram + 1, np.uint64((1 << PLACE_BITS) - 1)
    triggers = []
    for start in range(0, len(hashes) - width + 1, 1 << (PLACE_BITS - 1)):  # places in very long texts need more bits
        part = hashes[start : start + (1 << (PLACE_BITS - 1)) + width - 1]
        least = _window_minima((part & ~low_bits) | np.arange(len(part), dtype=np.uint64), width)
        triggers.append((least & low_bits).astype(np.int64) + start)
    trigger = np.concatenate(triggers)
    first = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
    last = np.concatenate([first[1:] - 1, [len(trigger) - 1]])
    return trigger[first], first, last, hashes[trigger[first]].view(np.int64)


def _common(texts: list[bytes], order: list[int]) -> np.ndarray:
    """Bytes that each text in ``order`` shares with the one before it."""
    lengths = np.array([len(texts[i]) for i in order])
    table = np.zeros((len(order), lengths.max() + 1), np.uint8)
    for row, i in enumerate(order):
        table[row, : lengths[row]] = np.frombuffer(texts[i], np.uint8)
    differ = table[1:] != table[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1])
    return np.concatenate([[-1], np.minimum(shared, np.minimum(lengths[1:], lengths[:-1]))])


def repeated_windows(triggers: np.ndarray, befores: list[bytes], afters: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in several phrases: the phrase, and the bytes before its trigger.

    ``triggers`` are the phrases' trigger hashes, ``befores`` their bytes before the
    trigger and ``afters`` those from it on.
    """
    backwards = [text[::-1] for text in befores]
    labels = []
    for texts in (backwards, afters):
        order = sorted(range(len(texts)), key=lambda i: (triggers[i], texts[i]))
        common = _common(texts, order)
        common[1:][triggers[order[1:]] != triggers[order[:-1]]] = -1
        labels.append((np.argsort(order), common))
    (back_rank, back_common), (on_rank, on_common) = labels
    most = np.array([len(text) for text in befores])
    least = length - np.array([len(text) for text in afters])
    found, before = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for r in range(max(0, least.min()), most.max() + 1):
        there = np.flatnonzero((least <= r) & (r <= most))
        same_before = np.cumsum(back_common < r)[back_rank[there]]
        same_after = np.cumsum(on_common < length - r)[on_rank[there]]
        _, window, counts = np.unique(same_before * (len(triggers) + 1) + same_after, return_inverse=True, return_counts=True)
        repeated = there[counts[window] > 1]
        found.append(repeated)
        before.append(np.full(len(repeated), r))
    return np.concatenate(found), np.concatenate(before)


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans united where they overlap or touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > reach[:-1]])
    return starts[new], reach[np.concatenate([np.flatnonzero(new)[1:] - 1, [len(new) - 1]])]


def _with_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Texts by key with the list of their rows in ``places``, if any."""
    columns = [c for c in places.columns if c != "doc"]
    listed = places.groupBy("doc").agg(F.collect_list(F.struct(*columns)).alias("places"))
    return docs.join(listed, "doc", "left")


def repeated_spans(docs: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """Spans of text covered by strings of ``length`` bytes that start elsewhere too.

    ``docs`` has a key ``doc`` and ``text``. Returns ``doc``, ``start`` and ``stop`` in UTF-8
    bytes; spans of a document may overlap.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = RollingHash()
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
                data = text.encode()
                trigger, first, last, trigger_hash = phrases(np.frombuffer(data, np.uint8), hashing, length)
                if len(trigger):
                    whole = [xxhash.xxh3_64_intdigest(data[a : b + length], t - a) for t, a, b in zip(trigger.tolist(), first.tolist(), last.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(trigger), doc)), pa.array(trigger), pa.array(first), pa.array(last),
                        pa.array(trigger_hash), pa.array(np.array(whole, np.uint64).view(np.int64)),
                    ], names=["doc", "place", "first", "last", "trigger", "phrase"])

    parsed = stored(docs.mapInArrow(parse, "doc long, place long, first long, last long, trigger long, phrase long"), "phrases")
    dictionary = stored(
        parsed.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("doc", "place", "first", "last")).alias("at")),
        "phrase-dictionary",
    )
    repeated = dictionary.filter("n > 1").select("phrase")
    whole = parsed.join(repeated, "phrase", "left_semi").select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))

    several = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).filter("phrases > 1")
    compared = stored(
        dictionary.join(several, "trigger").select("trigger", "phrase", "n", (F.col("phrases") > group).alias("hot"), "at.*"),
        "compared-phrases",
    )
    groups = compared.count() // group + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = row["text"].encode()
                yield pa.RecordBatch.from_pylist([
                    {"doc": row["doc"], "before": data[p["first"] : p["place"]], "after": data[p["place"] : p["last"] + length], **p}
                    for p in row["places"]
                ], schema=cut_schema)

    numbers = ["doc", "trigger", "phrase", "n", "place"]
    cut_schema = pa.schema([*((c, pa.int64()) for c in numbers), ("hot", pa.bool_()), ("before", pa.binary()), ("after", pa.binary())])
    cut_kind = ", ".join(f"{c} long" for c in numbers) + ", hot boolean, before binary, after binary"
    texts = stored(_with_places(docs, compared).filter("places is not null").mapInArrow(cut, cut_kind), "phrase-texts")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["trigger", "phrase"], ignore_index=True)  # rows may repeat a document
        which, before = repeated_windows(rows["trigger"].to_numpy(), list(rows["before"]), list(rows["after"]), length)
        order = np.lexsort((before, which))
        which, before = which[order], before[order]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(which) != 0) | (np.diff(before) != 1)])) if len(which) else which
        ends = np.concatenate([new[1:] - 1, [len(which) - 1]]) if len(which) else which
        place = rows["place"].to_numpy()[which[new]]
        return pd.DataFrame({"doc": rows["doc"].to_numpy()[which[new]], "start": place - before[ends], "stop": place - before[new] + length})

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, start = row["before"] + row["after"], row["place"] - len(row["before"])
                windows = len(data) - length + 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(windows, row["doc"])), pa.array(start + np.arange(windows)),
                    pa.array([xxhash.xxh3_128_digest(data[i : i + length]) for i in range(windows)], pa.binary()),
                ], names=["doc", "start", "window"])

    # A trigger with very many phrases, as at the edge of a passage that countless documents share, would fill a task;
    # its windows are counted by digest instead, which combines equal ones before the shuffle.
    windows = texts.filter("hot").dropDuplicates(["trigger", "phrase"]).mapInArrow(digests, "doc long, start long, window binary")
    often = windows.groupBy("window").agg(F.count("*").alias("n")).filter("n > 1")
    hot = windows.join(often, "window", "left_semi").select("doc", "start", (F.col("start") + length).alias("stop"))
    partly = (
        texts.filter("not hot").withColumn("part", F.pmod(F.xxhash64("trigger"), F.lit(groups)))
        .groupBy("part").applyInPandas(compare, "doc long, start long, stop long")
    )
    return whole.union(partly).union(hot)


def hashed_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word of a text."""
    white = np.concatenate([[True], WHITE[np.frombuffer(data, np.uint8)], [True]])
    edges = np.flatnonzero(white[1:] != white[:-1])
    words = data.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)), edges[::2], edges[1::2]


def repeated_runs(docs: DataFrame, words: int) -> DataFrame:
    """Spans of ``words`` words in a row that stand elsewhere too, whatever white space parts them.

    Takes and returns the same columns as ``repeated_spans``. As there, phrases that occur
    twice are repeated as a whole, and only one of each that share a trigger is compared run by run.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashing = RollingHash(min(WORD_GRAM, words))
        for batch in batches:
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text").to_pylist(), strict=True):
                hashes, starts, ends = hashed_words(text.encode())
                place, first, last, trigger = phrases(hashes, hashing, words)
                data = hashes.tobytes()
                whole = [xxhash.xxh3_64_intdigest(data[8 * a : 8 * (b + words)], t - a) for t, a, b in zip(place.tolist(), first.tolist(), last.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(first), doc, np.int64)), *map(pa.array, (first, last, starts[first], ends[last + words - 1], trigger)),
                    pa.array(np.array(whole, np.uint64).view(np.int64)),
                ], names=["doc", "first", "last", "start", "stop", "trigger", "phrase"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, starts, ends = hashed_words(row["text"].encode())
                data = hashes.tobytes()
                runs = np.concatenate([np.arange(p["first"], p["last"] + 1) for p in row["places"]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(runs), row["doc"], np.int64)), pa.array(starts[runs]), pa.array(ends[runs + words - 1]),
                    pa.array([xxhash.xxh3_128_digest(data[i : i + 8 * words]) for i in (8 * runs).tolist()], pa.binary()),
                ], names=["doc", "start", "stop", "run"])

    parsed = stored(docs.mapInArrow(parse, "doc long, first long, last long, start long, stop long, trigger long, phrase long"), "word-phrases")
    dictionary = stored(
        parsed.groupBy("trigger", "phrase").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("at")), "word-phrase-dictionary"
    )
    whole = parsed.join(dictionary.filter("n > 1").select("phrase"), "phrase", "left_semi").select("doc", "start", "stop")
    several = dictionary.groupBy("trigger").agg(F.count("*").alias("phrases")).filter("phrases > 1")
    places = dictionary.join(several, "trigger", "left_semi").select("at.*")
    compared = _with_places(docs, places).filter("places is not null")
    runs = stored(compared.mapInArrow(digests, "doc long, start long, stop long, run binary"), "word-runs")
    often = runs.groupBy("run").agg(F.count("*").alias("n")).filter("n > 1")
    return whole.union(runs.join(often, "run", "left_semi").select("doc", "start", "stop"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None, counted: int | None = None) -> DataFrame:
    """Documents without the bytes that a repeated string of ``length`` bytes covers.

    With ``words``, repeated runs of that many words go too, however short they are.
    With ``counted``, repeated runs of that many words stay, but ``n_repeated`` counts their bytes.

    A byte goes if any string of ``length`` bytes over it also starts elsewhere, in
    another document or in the same, with overlaps; every copy goes, and strings
    are judged on the texts as given. Returns the columns of ``docs`` with what is
    left of ``text``, and ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept_sha256`` (of the remaining UTF-8 bytes joined) and ``n_repeated`` (bytes of all
    repeats found, removed or only counted). A character that a cut
    leaves in part is not in ``text``. Null texts are empty, and shorter ones than
    ``length`` stay whole. Repeated rows are copies of each other. An empty table
    gives no rows. Columns of ``docs`` with the names of results are replaced.
    """
    results = ["text", "n_bytes", "n_removed", "n_spans", "kept_sha256", "n_repeated"]
    texts = docs.select(row_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    spans = repeated_spans(texts, length)
    spans = (spans if words is None else spans.union(repeated_runs(texts, words))).withColumn("cut", F.lit(True))
    if counted is not None:
        spans = spans.union(repeated_runs(texts, counted).withColumn("cut", F.lit(False)))
    spans = stored(spans, "repeated-spans")
    others = [c for c in docs.columns if c not in results]
    rows = docs.select(row_key().alias("doc"), F.coalesce("text", F.lit("")).alias("text"), F.struct(*others).alias("row"))
    row_kind = rows.schema["row"].dataType.simpleString()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, runs, repeated = [], [], [], []
            for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
                data = text.encode()
                spans = np.array([(p["start"], p["stop"], p["cut"]) for p in places or []], np.int64).reshape(-1, 3)
                starts, stops = all_starts, all_stops = _merged(spans[:, 0], spans[:, 1])
                if not spans[:, 2].all():
                    cut = spans[spans[:, 2] == 1]
                    starts, stops = _merged(cut[:, 0], cut[:, 1])
                cuts = [0, *(x for span in zip(starts, stops, strict=True) for x in span), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
                sizes.append(len(data))
                runs.append(len(starts))
                repeated.append(int(np.sum(all_stops) - np.sum(all_starts)))
            removed = [size - len(data) for size, data in zip(sizes, kept, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"), pa.array([data.decode(errors="ignore") for data in kept], pa.string()),
                    *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                    pa.array([hashlib.sha256(data).hexdigest() for data in kept], pa.string()), pa.array(repeated, pa.int64()),
                ],
                names=["row", *results],
            )

    kind = f"row {row_kind}, text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, n_repeated long"
    done = _with_places(rows, spans).mapInArrow(remove, kind)
    return done.select(*[F.col("text") if c == "text" else F.col(f"row.{c}") for c in docs.columns if c == "text" or c in others], *results[1:])


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without repeated strings of 400 bytes.

    ``n_repeated`` also counts the bytes of passages of over 50 words that stand elsewhere too, which can be shorter.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, counted=PASSAGE).drop("text")
