"""SentencePiece encoding and decoding through a relational lattice of words.

A corpus has far fewer distinct words than words. The substrings of every
frequent word are joined to the piece table, which gives the edges of its lattice,
and a fold over the edges picks the path. How to pick it depends on the model.
For a unigram model the fold is the Viterbi search for the best sum of scores.
A byte-pair model joins neighbours in the order of its merges instead, which no
sum of scores expresses: there the edges are taken by rank, and one whose ends
are both still cut points removes the cut points inside it.

Encoded words are then put in place of the words of each text: the most
frequent ones are sent to every task as a few flat arrays, where a digest finds
them. All others, of which most occur once, take the same path through their
lattice where they stand, which costs less than moving them to a join and back.
Texts are cut at spaces first, and what lies between two spaces is cut into words
once for all texts that a task holds.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import give_back_memory, in_small_batches, read_table, stored, with_columns
from kiln.llm.words import least_count

SPACE = "▁"
#: Documents whose words a task holds at once.
ROWS = 1500
#: Encoded words that every task knows, and the longest of them.
KNOWN, LONGEST_KNOWN = 1 << 20, 48
#: Distinct words that a task counts before it hands them on.
HELD = 1_000_000
MODEL_FILE = "piece_bpe_32k.model"


class PieceTable:
    """Pieces and scores of a SentencePiece model file with byte pieces."""

    def __init__(self, model: bytes):
        table = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(table.get_piece_size())
        self.bytes = {int(table.id_to_piece(i)[3:5], 16): i for i in ids if table.is_byte(i)}
        self.plain = {
            table.id_to_piece(i): i for i in ids
            if not (table.is_byte(i) or table.is_control(i) or table.is_unknown(i) or table.is_unused(i))
        }
        self.scores = {piece: table.get_score(i) for piece, i in self.plain.items()}
        self.ranks = {piece: rank for rank, piece in enumerate(sorted(self.scores, key=lambda piece: -self.scores[piece]))}
        self.raw = [b"" for _ in ids]  # other pieces, such as the end of a text, stand for no text
        for piece, i in self.plain.items():
            self.raw[i] = piece.replace(SPACE, " ").encode()
        for byte, i in self.bytes.items():
            self.raw[i] = bytes([byte])
        self.longest = max(map(len, self.plain))
        # Beginnings of pieces, so that a search stops where no piece goes on; those that are no piece rank last.
        self.beginnings = {piece[:n]: len(self.ranks) for piece in self.ranks for n in range(1, len(piece) + 1)} | self.ranks
        self.words = self._word_pattern()

    def _word_pattern(self) -> re.Pattern:
        """Matches runs of letters and runs of marks, each with the spaces before it.

        No piece goes on after such a run. Characters that pieces join with marks
        count as marks; if those were all letters, a run would be a whole word.
        """
        pairs = {piece[i : i + 2] for piece in self.plain for i in range(len(piece) - 1)}
        pairs = {pair for pair in pairs if SPACE not in pair}
        marks, more = set(), {"_"}
        while more:
            marks |= more
            letter = lambda c: c not in marks and re.match(r"\w", c) is not None
            more = {c for a, b in pairs if letter(a) != letter(b) for c in (a, b) if letter(c)}
        own = re.escape("".join(sorted(marks)))
        return re.compile(rf"{SPACE}*[^\W{own}]+|{SPACE}*(?:[^\w{SPACE}]|[{own}])+|{SPACE}+")

    def cut(self, text: str) -> list[str]:
        """Words and marks of a text, or of what follows one space, in the model's spelling."""
        return self.words.findall(SPACE + text.replace(" ", SPACE))

    def split(self, word: str, unigram: bool = False) -> list[str]:
        """Pieces of one word, by the same path through its lattice as ``encode_words`` takes."""
        cuts = self._best_sum(word) if unigram else self._best_ranks(word)
        return [word[a:b] for a, b in pairwise(cuts)]

    def _best_ranks(self, word: str) -> list[int]:
        rank_of, none, end, edges = self.beginnings.get, len(self.ranks), len(word), []
        for a in range(end - 1):
            for b in range(a + 2, end + 1):
                rank = rank_of(word[a:b])
                if rank is None:
                    break
                if rank < none:
                    edges.append((rank, a, b))
        cut = bytearray(b"1" * (end + 1))
        for _, a, b in sorted(edges):
            if cut[a] == cut[b] == 49:
                cut[a + 1 : b] = b"0" * (b - a - 1)
        return [place for place, stays in enumerate(cut) if stays == 49]

    def _best_sum(self, word: str) -> list[int]:
        unknown, best = min(self.scores.values()) - 10.0, [(0.0, 0, 0)]
        for b in range(1, len(word) + 1):
            starts = [a for a in range(max(0, b - self.longest), b) if b - a == 1 or word[a:b] in self.scores]
            best.append(max((best[a][0] + self.scores.get(word[a:b], unknown), b - a, a) for a in starts))
        cuts = [len(word)]
        while cuts[-1]:
            cuts.append(best[cuts[-1]][2])
        return cuts[::-1]

    def ids(self, pieces: list[str]) -> list[int]:
        """Ids of pieces; a character that is no piece becomes its UTF-8 bytes."""
        return [i for p in pieces for i in ([self.plain[p]] if p in self.plain else [self.bytes[b] for b in p.encode()])]

    def text(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        return b"".join([self.raw[i] for i in ids]).decode(errors="replace")[1:]


#: An edge of a byte-pair lattice is one long, so that edges sort by rank, then from left to right.
START_BITS, SIZE_BITS = 36, 10
#: Words whose cut points fit the bits of a long.
SHORT = 62


def _by_rank(edges: Column, length: Column) -> Column:
    """Cut points left when edges are taken by rank: an edge between two cut points removes those inside it."""
    start = lambda edge: (F.shiftright(edge, SIZE_BITS).bitwiseAND(F.lit((1 << START_BITS) - 1)))
    size = lambda edge: edge.bitwiseAND(F.lit((1 << SIZE_BITS) - 1))
    one = F.lit(1).cast("long")
    bit = lambda place: F.call_function("shiftleft", one, place.cast("int"))

    def take_bits(cuts: Column, edge: Column) -> Column:
        first, last = bit(start(edge)), bit(start(edge) + size(edge))
        ends = first.bitwiseOR(last)
        return F.when(cuts.bitwiseAND(ends) == ends, cuts.bitwiseAND(F.bitwise_not(last - first)).bitwiseOR(ends)).otherwise(cuts)

    def take(cuts: Column, edge: Column) -> Column:
        first, last = start(edge), start(edge) + size(edge)
        whole = F.array_contains(cuts, first) & F.array_contains(cuts, last)
        return F.when(whole, F.filter(cuts, lambda cut: (cut <= first) | (cut >= last))).otherwise(cuts)

    ordered, places = F.sort_array(edges), F.sequence(one, (length + 1).cast("long"))
    bits = F.aggregate(ordered, bit(length + 2) - 2, take_bits)
    # The folded bits are bound once, as the only element of an array, and not folded again for each place.
    short = F.flatten(F.transform(F.array(bits), lambda b: F.filter(places, lambda place: b.bitwiseAND(bit(place)) != 0)))
    return F.when(length < SHORT, short).otherwise(F.aggregate(ordered, places, take))


def _by_sum(edges: Column, length: Column, unknown: float) -> Column:
    """Cut points of the path with the best sum of scores; on a tie the longer last piece wins."""
    node = lambda score, cuts: F.struct(score.alias("score"), cuts.alias("cuts"))
    first = F.array(node(F.lit(0.0), F.array(F.lit(1))))

    def reach(nodes: Column, stop: Column) -> Column:
        ending = F.filter(edges, lambda e: e["start"] + e["size"] == stop)
        own = F.filter(F.array(F.struct(F.lit(unknown).alias("score"), (stop - 1).alias("start"), F.lit(1).alias("size"))), lambda e: ~F.exists(ending, lambda x: x["size"] == 1))
        options = F.transform(F.concat(ending, own), lambda e: F.struct(
            (nodes[e["start"] - 1]["score"] + e["score"]).alias("score"), e["size"].alias("size"), e["start"].alias("start")))
        best = F.array_max(options)
        return F.concat(nodes, F.array(node(best["score"], F.concat(nodes[best["start"] - 1]["cuts"], F.array(stop)))))

    return F.element_at(F.aggregate(F.sequence(F.lit(2), length + 1), first, reach), -1)["cuts"]


def encode_words(words: DataFrame, table: PieceTable, unigram: bool = False) -> DataFrame:
    """``words`` (distinct, not empty) with the ``pieces`` of each ``word``."""
    spark = words.sparkSession
    # An empty piece keeps words that have no edge. The table is as large as the model's vocabulary.
    rows = [("", 0.0, 0), *((piece, float(table.scores[piece]), rank) for piece, rank in table.ranks.items())]
    pieces = F.broadcast(spark.createDataFrame(rows, "piece string, score double, rank long").withColumn("hash", F.xxhash64("piece")))
    length = F.length("word")
    least = 1 if unigram else 2
    most = F.least(length - F.col("start") + 1, F.lit(table.longest))
    sizes = F.when(F.col("start") == 0, F.array(F.lit(0))).when(most >= least, F.sequence(F.lit(least), most))
    # Hashes are far faster to look up than strings; the comparisons then see to it that the strings are equal.
    part = F.expr("substring(word, start, size)")
    same = (F.xxhash64(part) == F.col("hash")) & (part >= F.col("piece")) & (part <= F.col("piece"))
    edge = F.struct("score", "start", "size") if unigram else (
        F.col("rank") * (1 << (START_BITS + SIZE_BITS)) + F.col("start") * F.lit(1 << SIZE_BITS) + F.col("size")
    )
    lattice = (
        words.withColumn("row", F.monotonically_increasing_id())
        .select("*", F.explode(F.sequence(F.lit(0), length)).alias("start"))
        .select("*", F.explode(sizes).alias("size"))
        .join(pieces, same)
        .groupBy("row", "word").agg(  # rows come in this order, which spares sorting them
            *[F.first(c).alias(c) for c in words.columns if c != "word"],
            F.collect_list(F.when(F.col("size") > 0, edge)).alias("edges"),
        )
    )
    cuts = _by_sum(F.col("edges"), length, min(table.scores.values()) - 10.0) if unigram else _by_rank(F.col("edges"), length)
    return lattice.withColumn("cuts", cuts).select(
        *words.columns,
        F.expr("transform(sequence(1, size(cuts) - 1), i -> substring(word, int(cuts[i - 1]), int(cuts[i] - cuts[i - 1])))").alias("pieces"),
    )


def parts(texts: pa.StringArray) -> pa.ListArray:
    """What lies between the spaces of each text; a text in which spaces stand together is one part."""
    texts = pc.fill_null(texts, "")
    uneven = pc.or_(pc.match_substring_regex(texts, f"^ |  |{SPACE}"), pc.equal(texts, ""))
    if not pc.any(uneven).as_py():
        return pc.split_pattern(texts, " ")
    split = [[text] if whole else text.split(" ") for text, whole in zip(texts.to_pylist(), uneven.to_pylist(), strict=True)]
    return pa.array([own if own != [""] else [] for own in split], pa.list_(pa.string()))


def cut_parts(distinct: pa.StringArray, table: PieceTable) -> tuple[pa.StringArray, np.ndarray]:
    """The words of all ``distinct`` parts in a row, and where those of each part start and the last ones end."""
    uneven = pc.or_(pc.match_substring_regex(distinct, f" |{SPACE}"), pc.equal(distinct, ""))
    if len(distinct) and not pc.any(uneven).as_py():
        # A single search cuts all parts: a word that starts with a space starts a part.
        whole = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(distinct)], pa.int32()), distinct), " ")[0].as_py()
        words = pa.array(table.cut(whole), pa.string())
        return words, np.append(np.flatnonzero(pc.starts_with(words, SPACE).to_numpy(zero_copy_only=False)), len(words))
    words = list(map(table.cut, distinct.to_pylist()))
    return pa.array([word for own in words for word in own], pa.string()), np.cumsum([0, *map(len, words)])


def gather(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The slices ``codes[start:end]`` in a row."""
    sizes = ends - starts
    return codes[np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())]


def count_frequent(docs: DataFrame, sent_table) -> DataFrame:
    """``word`` and ``n``, its occurrences in the ``text`` of all ``docs``, for frequent words.

    Tasks don't hand on words that they met once, which are most words and none of the frequent ones.
    """

    def add(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = lambda held: held.filter(pc.greater(held.column("n"), 1)).to_batches(10_000)
        held = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
        for batch in (whole.slice(lo, ROWS) for whole in batches for lo in range(0, len(whole), ROWS)):
            times = parts(batch.column("text")).flatten().value_counts()
            words, starts = cut_parts(times.field("values"), sent_table.value)
            held = add([held, pa.table({"word": words, "n": np.repeat(times.field("counts").to_numpy(), np.diff(starts))})])
            if len(held) > HELD:
                yield from often(held)
                held = held.slice(0, 0)
        yield from often(held)
        del held
        give_back_memory()

    return in_small_batches(docs).select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def digests(words: pa.StringArray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))


class KnownWords:
    """Words and their ids, in a few arrays that a digest of the word looks up."""

    def __init__(self, words: pa.StringArray, ids: pa.BinaryArray):
        own = digests(words)
        order = np.argsort(own)
        self.digests, self.words = own[order], words.take(pa.array(order))
        packed = ids.take(pa.array(order))
        self.ends = np.cumsum([0, *(pc.binary_length(packed).to_numpy() // 4)])
        self.ids = np.frombuffer(b"".join(packed.to_pylist()), "<i4")

    def encode(self, words: pa.StringArray, other) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and where those of each of the distinct ``words`` start and end; ``other`` gives those of an unknown word."""
        at = np.searchsorted(self.digests, digests(words))
        at[at == len(self.digests)] = 0
        known = np.zeros(len(words), bool)
        if len(self.digests):
            known = pc.equal(words, self.words.take(pa.array(at))).to_numpy(zero_copy_only=False)
        own = [other(word) for word in words.filter(pa.array(~known)).to_pylist()]
        more = len(self.ids) + np.cumsum([0, *map(len, own)])
        starts, ends = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        starts[known], ends[known] = self.ends[at[known]], self.ends[at[known] + 1]
        starts[~known], ends[~known] = more[:-1], more[1:]
        return np.concatenate([self.ids, np.fromiter(chain.from_iterable(own), np.int32)]), starts, ends


def encode(docs: DataFrame, model: bytes, unigram: bool = False, known: int = KNOWN) -> DataFrame:
    """Token ids of every document under a SentencePiece model.

    ``model`` is the content of a model file with byte pieces and without text
    normalisation. Returns one row per row of ``docs`` with ``doc_id`` and ``ids``, an
    array of ints. Null and empty texts have no tokens. Every row is encoded by
    its text alone, repeated rows alike. An empty table gives no rows, and other
    columns are not read. At most ``known`` words are encoded ahead and sent to all
    tasks; the ids don't depend on it.
    """
    spark, table = docs.sparkSession, PieceTable(model)
    sent_table = spark.sparkContext.broadcast(table)

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [np.array(sent_table.value.ids(pieces), "<i4").tobytes() for pieces in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(ids, pa.binary())], names=["word", "ids"])

    counts = stored(count_frequent(docs, sent_table).filter(F.length("word") <= LONGEST_KNOWN), "frequent-words")
    least = least_count(counts, known)
    frequent = counts.filter(F.col("n") >= least if least else F.lit(False)).select("word")
    encoded = encode_words(frequent, table, unigram).mapInArrow(to_ids, "word string, ids binary").toArrow().combine_chunks()
    column = lambda name, kind: pa.concat_arrays([pa.array([], kind), *encoded.column(name).cast(kind).chunks])
    sent_words = spark.sparkContext.broadcast(KnownWords(column("word", pa.string()), column("ids", pa.binary())))
    del encoded
    give_back_memory()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, words = sent_table.value, sent_words.value
        for batch in (whole.slice(lo, ROWS) for whole in batches for lo in range(0, len(whole), ROWS)):
            found = parts(batch.column("text"))
            distinct = found.flatten().dictionary_encode()
            cut, first = cut_parts(distinct.dictionary, table)
            cut = cut.dictionary_encode()
            ids, starts, ends = words.encode(cut.dictionary, lambda word: table.ids(table.split(word, unigram)))
            # Ids of each distinct part in a row, then those of all parts in the order of the texts.
            which = cut.indices.to_numpy()
            sizes = np.concatenate([[0], np.cumsum((ends - starts)[which])])[first]
            ids, at = gather(ids, starts[which], ends[which]), distinct.indices.to_numpy()
            offsets = np.concatenate([[0], np.cumsum(np.diff(sizes)[at])])[np.concatenate([[0], np.cumsum(found.value_lengths().to_numpy())])]
            ids = gather(ids, sizes[at], sizes[at + 1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))], names=["doc_id", "ids"])
        give_back_memory()

    id_kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInArrow(look_up, f"doc_id {id_kind}, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for; null ids give an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(PieceTable(model))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for batch in batches:
            lists = batch.column("ids")
            ends = np.cumsum(np.nan_to_num(lists.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            ids = lists.flatten().to_numpy()
            yield [pa.array([sent.value.text(ids[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends, strict=True)], pa.string())]

    return with_columns(encoded, "text string", read)


def model_bytes(folder: str | None = None) -> bytes:
    """The public model file in ``folder``, which defaults to the setting TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, and the texts decoded from them."""
    model = model_bytes()
    return decode(encode(read_table(spark, folder, "documents"), model), model)
