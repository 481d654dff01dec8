"""Operators on documents against plain computations over small made-up texts."""

import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import made_up
import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from kiln.llm import pieces, toxicity
from kiln.llm.decontamination import contamination
from kiln.llm.language_model import Parameters, add_rows, logistic, score_texts
from kiln.llm.licenses import scan_licenses
from kiln.llm.near_duplicates import link_sets, near_duplicates, signatures
from kiln.llm.repeated_text import remove_repeats, repeated_spans
from kiln.llm.sharding import shuffle_into_shards


def test_shards_are_even_and_have_no_gaps(spark):
    for n in (0, 1, 7, 38):
        rows = shuffle_into_shards(made_up.table(spark, made_up.documents()[:n]), 4).collect()
        assert sorted((r.slot, r.shard) for r in rows) == [(i // 4, i % 4) for i in range(len(rows))]
    texts = dict(made_up.documents())
    assert all(r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 16 for r in rows)


def shingle_set(text):
    found = (text or "").encode().lower().split()
    return {tuple(found)} if 0 < len(found) < 3 else set(zip(found, found[1:], found[2:], strict=False))


def test_near_duplicates_match_all_pairs(spark):
    rows = made_up.documents()
    sets = {i: shingle_set(text) for i, text in rows}
    root = {i: i for i in sets}
    for _ in rows:  # spreads the smallest id along links until nothing can change
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
    docs = made_up.table(spark, [*rows, (None, "no id")])
    for part in (8_000_000, 300):  # also with groups that are split into parts
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, part=part).collect()}
        assert found.pop(None) == (1, None)
        assert found == {i: (len(sets[i]), root[i]) for i in sets}


def test_sets_are_linked_through_others():
    chain = [np.arange(k, k + 100) for k in range(0, 20, 2)]
    assert len(set(link_sets([*chain, np.arange(500, 600)]))) == 2


def test_near_duplicates_keep_far_less_than_the_texts(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(f"w{draw.randrange(5000)}" for _ in range(500))) for i in range(400)]  # made-up texts
    folder = Path(spark.conf.get("spark.checkpoint.dir"))
    size = lambda: sum(f.stat().st_size for f in folder.rglob("*.parquet"))
    before = size()
    assert near_duplicates(made_up.table(spark, rows), size=5, percent=80).filter("doc_id = component_id").count() == 400
    assert size() - before < 0.1 * sum(len(text) for _, text in rows)


def test_only_linked_sets_share_signatures():
    draw = np.random.default_rng(3)
    for size in (*range(1, 60), 400):
        one, other = (np.unique(draw.integers(-(1 << 63), (1 << 63) - 1, size)) for _ in range(2))
        assert not np.intersect1d(signatures(one, 80), signatures(other, 80)).size
        for changed in range(size // 9 + 1):  # that many of both leave a similarity of 0.8 or more
            near = np.sort(np.concatenate([one[changed:], other[:changed]]))
            assert np.intersect1d(signatures(one, 80), signatures(near, 80)).size


def without_repeats(rows, length):
    data = [(i, (text or "").encode()) for i, text in rows]
    times = Counter(d[k : k + length] for _, d in data for k in range(len(d) - length + 1))
    for i, d in data:
        gone = set()
        for k in range(len(d) - length + 1):
            if times[d[k : k + length]] > 1:
                gone.update(range(k, k + length))
        kept = bytes(b for k, b in enumerate(d) if k not in gone)
        yield i, len(d), len(gone), sum(k - 1 not in gone for k in gone), hashlib.sha256(kept).hexdigest()


def test_repeated_strings_match_all_windows(spark):
    rows = [*made_up.documents(), made_up.documents()[-1]]
    found = remove_repeats(made_up.table(spark, rows)).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == sorted(without_repeats(rows, 400))


def test_repeated_passages_of_few_bytes_are_counted(spark):
    word = lambda k: "abcdefghij"[k % 10] + str(k)  # made up for the test, as are all texts below
    passage = [word(k) for k in range(60)]
    rows = [
        (1, " ".join([*map(word, range(100, 130)), *passage, *map(word, range(200, 300))])), (2, "\n".join([*passage[:55], *map(word, range(400, 440))])),
        (3, " ".join(passage[:50])), (4, " ".join(map(word, range(500, 700)))), (5, None), (6, " ".join(passage[5:])), (6, " ".join(passage[5:])),
    ]
    windows = Counter(tuple(text.split()[k : k + 51]) for _, text in rows if text for k in range(len(text.split()) - 50))
    expected = []
    for i, text in rows:
        words, covered = [(m.start(), m.end()) for m in re.finditer(r"\S+", text or "")], set()
        for k in range(len(words) - 50):
            if windows[tuple(text.split()[k : k + 51])] > 1:
                covered.update(range(words[k][0], words[k + 50][1]))
        expected.append((i, 0, len(covered)))
    found = remove_repeats(made_up.table(spark, rows), counted=51).select("doc_id", "n_removed", "n_repeated")
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert [n > 0 for _, _, n in expected] == [True, True, False, False, False, True, True]


def test_very_frequent_triggers_give_the_same_spans(spark):
    docs = made_up.table(spark).select(F.col("doc_id").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    covered = lambda spans: {(s.doc, k) for s in spans.collect() for k in range(s.start, s.stop)}
    assert covered(repeated_spans(docs, group=1)) == covered(repeated_spans(docs))


def test_benchmark_passages_match_all_windows(spark):
    rows = made_up.documents()
    items = [(1, " ".join(made_up.words(rows[6][1])[50:75])), (2, "Two, WORDS!"), (3, None), (4, "..."), (5, rows[12][1][-60:]), (5, rows[12][1][-60:])]
    found = contamination(made_up.table(spark), spark.createDataFrame(items, "item_id long, text string")).collect()
    expected = {}
    for i, text in rows:
        own, hit, held = made_up.words(text), set(), set()
        for item, passage in items:
            asked = made_up.words(passage)
            n = min(10, len(asked))
            windows = {tuple(asked[k : k + n]) for k in range(len(asked) - n + 1)} if n else set()
            for k in range(len(own)):
                if n and tuple(own[k : k + n]) in windows:
                    hit.update(range(k, k + n))
                    held.add(str(item))
        expected[i] = (len(own), len(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit))
    assert {r.doc_id: tuple(r)[1:6] for r in found} == expected


def test_licences(spark):
    rows = [(1, "Released under the MIT License."), (2, None), (3, "licensed under cc by-nc 4.0"), (4, "the license of MIT"), (5, "Apache License, apache license")]
    found = {r.doc_id: r for r in scan_licenses(made_up.table(spark, rows)).collect()}
    assert (found[1].base_labels, found[1].first_word, found[1].n_base) == ("mit", 3, 1)
    assert (found[2].n_words, found[2].labels, found[2].first_word, found[2].score) == (0, "", None, 0.0)
    assert (found[3].base_labels, found[3].labels) == ("", "cc-by-nc")
    assert (found[4].labels, found[4].n_words) == ("", 4)
    assert (found[5].n_base, found[5].first_word, found[5].last_word) == (2, 0, 2)


def test_token_ids_are_those_of_the_library(spark):
    model = pieces.model_bytes(os.environ["TOKENIZER_DIR"])
    rows = [*made_up.documents(), (90, " two  spaces "), (91, "𝔘\t①\r\n▁x"), (92, "aaaa" * 30)]
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for known in (1 << 18, 5):  # also with most words encoded where they stand
        encoded = pieces.encode(made_up.table(spark, rows), model, known=known)
        found = {r.doc_id: r for r in pieces.decode(encoded, model).collect()}
        assert {i: r.ids for i, r in found.items()} == {i: library.encode(text or "") for i, text in rows}
    assert all(found[i].text == (text or "").replace("▁", " ") for i, text in rows)


def test_best_path_of_a_unigram_model(spark):
    table = pieces.PieceTable(pieces.model_bytes(os.environ["TOKENIZER_DIR"]))
    words = ["▁worldwide", "aaaaaa", "▁stone"]
    for row in pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table, unigram=True).collect():
        best = [0.0]
        for stop in range(1, len(row.word) + 1):
            best.append(max(best[a] + table.scores[row.word[a:stop]] for a in range(stop) if row.word[a:stop] in table.scores))
        assert "".join(row.pieces) == row.word
        assert sum(table.scores[p] for p in row.pieces) == best[-1]


@pytest.mark.parametrize("unigram", [False, True])
def test_single_words_take_the_path_of_the_joined_lattice(spark, unigram):
    table = pieces.PieceTable(pieces.model_bytes(os.environ["TOKENIZER_DIR"]))
    words = ["▁worldwide", "a", "▁", "𝔘①", "_-_-", "ab" * 40, "▁tokenisation", "ñandúes"]
    joined = pieces.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table, unigram).collect()
    assert {r.word: r.pieces for r in joined} == {w: table.split(w, unigram) for w in words}


def test_texts_are_encoded_without_moving_them(spark):
    encoded = pieces.encode(made_up.table(spark), pieces.model_bytes(os.environ["TOKENIZER_DIR"])).select("ids")
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_rows_are_added_in_order_and_logistic_is_bounded():
    draw = np.random.default_rng(3)
    at, rows = draw.integers(0, 7, 500), draw.normal(size=(500, 4)).astype(np.float32)
    totals, expected = np.ones((7, 4), np.float32), np.ones((7, 4), np.float32)
    np.add.at(expected, at, rows)
    add_rows(totals, at, rows)
    assert (totals == expected).all()
    found = logistic(np.array([-1000, -1, 0, 1, 1000], np.float64))
    assert np.allclose(found, [0, 1 / (1 + np.e), 0.5, np.e / (1 + np.e), 1])


def test_language_model_counts_and_probabilities(spark):
    rows = made_up.documents()
    learnt = {i for i, _ in rows if i % 4}
    tokens = {i: [*(text or "").encode().lower().split(), b"\n"] for i, text in rows}
    counts = Counter(t for i in learnt for t in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(made_up.table(spark), F.col("doc_id") % 4 != 0).collect():
        own = tokens[r.doc_id]
        assert (r.learnt, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in learnt, len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own))
        assert r.score < 0
    model = Parameters.start(np.full(6, 1 / 6))
    scores = (model.context[2] * model.places[0] + model.context * model.places[1]) @ model.target.T + model.bias
    assert np.exp(scores - model.normalisers(2)[:, None]).sum(axis=1) == pytest.approx(np.ones(6), rel=1e-5)


def test_toxic_words_are_found_in_unseen_texts(spark):
    # Made-up insults in otherwise random texts.
    plain = [text for seed in range(12) for _, text in made_up.documents(seed)[-20:]]
    bad = [f"{text} you grumblefoot and {text[:30]}" for text in plain[::4]]
    model = toxicity.train(plain + bad, [0] * len(plain) + [1] * len(bad))
    rows = [(1, "w5 stone grumblefoot w7"), (2, "w5 stone w7"), (3, None), (4, "")]
    found = {r.doc_id: r for r in toxicity.score_documents(made_up.table(spark, rows), model).collect()}
    assert [found[i].predicted for i in (1, 2, 3, 4)] == [1, 0, 0, 0]
    assert [(s.start, s.stop) for s in found[1].spans] == [(9, 20)]
    assert toxicity.train([], []).weights == {}


def test_marginals_match_all_paths():
    model = toxicity.Field(steps=np.array([0.3, -0.4, 0.9]))
    scores = np.array([[0.5], [-1.0], [2.0]])
    step = {(0, 0): 0.0, (0, 1): 0.3, (1, 0): -0.4, (1, 1): 0.9}
    paths = {(a, b, c): math.exp(sum(s for s, on in zip(scores[:, 0], (a, b, c), strict=True) if on) + step[0, a] + step[a, b] + step[b, c])
             for a in (0, 1) for b in (0, 1) for c in (0, 1)}
    expected = [sum(w for p, w in paths.items() if p[t]) / sum(paths.values()) for t in range(3)]
    assert model.marginals(scores)[0][:, 0] == pytest.approx(expected)


def test_marginals_of_many_chains_take_little_more_memory_than_they_fill():
    scores = np.random.default_rng(1).normal(size=(toxicity.CHAIN, toxicity.TRAINING_CHAINS))
    tracemalloc.start()
    toxic, steps = toxicity.Field().marginals(scores)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 3 * (toxic.nbytes + steps.nbytes)
    assert toxic[:, 1995:2005] == pytest.approx(toxicity.Field().marginals(scores[:, 1995:2005])[0])


def test_empty_tables(spark):
    docs = made_up.table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    model = pieces.model_bytes(os.environ["TOKENIZER_DIR"])
    for result in (near_duplicates(docs), remove_repeats(docs), contamination(docs, items), scan_licenses(docs), pieces.encode(docs, model), score_texts(docs, F.lit(True)), toxicity.score_documents(docs, toxicity.Field())):
        assert result.count() == 0
