"""Quality rules, vector codes and source divergence against plain computations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import made_up
import numpy as np

from kiln.llm.divergence import Shares, compare_sources, divergence
from kiln.llm.quality import judge, judged_documents, learn_languages
from kiln.llm.vector_codes import coded_embeddings, compress, nearest, transform

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def counted(text):
    """Word, character, symbol, repeated line and repeated word counts of a text."""
    words, lines = (text or "").encode().split(), [line for line in (text or "").encode().split(b"\n") if line.split()]
    runs = list(zip(words, words[1:], words[2:], strict=False))
    covered = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 3)}
    characters = sum(len(w.decode()) for w in words)
    return len(words), characters, sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_match_plain_ones(spark):
    rows = [(i, text) for i, text in made_up.documents() if len(text or "") < 5000]
    rows += [(90, "a b c a b c\n a\x0bb\n\n \na b c a b c"), (91, "x|y <z> #1 $ % é\n"), (91, "x|y <z> #1 $ % é\n")]
    docs = spark.createDataFrame([(i, t, None, "old") for i, t in rows], "doc_id long, text string, lang string, kept string")
    found = judge(docs, learn_languages(docs)).collect()
    assert sorted((r.doc_id, *r[3:8]) for r in found) == sorted((i, *counted(t)) for i, t in rows)
    for r in found:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_texts_unlike_their_language_are_dropped(spark):
    draw = random.Random(5)
    common = ["the", "of", "and", "to", "is"] * 6
    prose = lambda n: [draw.choice(common) if draw.random() < 0.4 else "".join(draw.choices("aeiourstln", k=draw.randint(3, 9))) for _ in range(n)]
    docs = [(i, " ".join(prose(draw.randint(60, 300))) + ".", "xx") for i in range(150)]
    odd = {200: "|".join(f" {w} " for w in prose(200)), 201: " ".join(prose(200)).upper(), 202: " ".join(w for w in prose(400) if w not in common)}
    table = spark.createDataFrame([*docs, *((i, t, "xx") for i, t in odd.items()), (300, odd[201], "rare")], "doc_id long, text string, lang string")
    references = learn_languages(table)
    kept = {r.doc_id: r.kept for r in judge(table, {"xx": references["xx"]}).collect()}
    assert {i for i, keep in kept.items() if not keep} == set(odd)
    assert kept[300]  # no reference to compare with


def plain_codes(rows, rounds=6):
    """Codes by comparing each part with every entry."""
    rows = sorted((i, e) for i, e in rows if e and all(x is not None and np.isfinite(x) for x in e))
    whole = np.floor(np.array([e for _, e in rows], np.float32).astype(float) * 4096).astype(np.int64)
    parts, found = np.split(whole, 8, axis=1), []
    for part in parts:
        book = part[:16].copy()
        for last in [False] * rounds + [True]:
            apart = ((part[:, None] - book) ** 2).sum(axis=2)
            index = apart.argmin(axis=1)
            for entry in set(index.tolist()) if not last else ():
                book[entry] = part[index == entry].sum(axis=0) // (index == entry).sum()
        found.append((index, apart.min(axis=1), book))
    digest = hashlib.sha256(",".join(str(x) for _, _, book in found for x in book.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{index[k]:02x}" for index, _, _ in found), int(sum(e[k] for _, e, _ in found)), digest) for k, (i, _) in enumerate(rows)}


def test_vector_codes_match_all_distances(spark):
    draw = np.random.default_rng(3)
    for width in (8, 40):  # parts of one component, and of five, which are padded
        rows = [(i, [float(x) for x in draw.normal(0, 0.3, width)]) for i in range(200)]
        rows[20] = (20, rows[3][1])
        odd = [(400, None), (401, []), (402, [None] * width), (403, [float("inf")] * width)]
        table = spark.createDataFrame([(i, e, "old") for i, e in [*rows, *odd]], "vec_id long, embedding array<float>, code string")
        found = {r.vec_id: (r.code, r.error, r.codebooks_sha256) for r in compress(table).collect()}
        assert found == plain_codes(rows)
    few = compress(table.filter("vec_id < 3 or vec_id > 399")).collect()
    assert [r.error for r in few] == [0, 0, 0]
    assert compress(table.limit(0)).count() == 0


def test_nearest_entries_of_huge_and_equal_parts():
    known = np.array([[5, 5], [1, 2], [1, 2], [10**24, 0]], object)
    index, apart = nearest(np.array([[1, 2], [10**24, 3], [3, 4]], object), known)
    assert (index.tolist(), apart.tolist()) == ([1, 3, 0], [0, 9, 5])
    changes = (np.diff(transform(np.eye(16, dtype=np.int64)), axis=0) != 0).sum(axis=0)
    assert changes.tolist() == list(range(16))


def plain_divergence(rows):
    """Pairs and telling terms from dense tables of shares."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = [t.translate(made_up.LOWER) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holding[lang or ""].update(set(terms))
    for (lang, source), own in counts.items():
        kept = [t for t, n in holding[lang].items() if n >= 3]
        peers = {s: c for (of, s), c in counts.items() if of == lang}
        shares = lambda c, kept=kept: [1 + 10**9 * (c[t] + 1) // (sum(c[t] for t in kept) + len(kept)) for t in kept]
        ranked = lambda found: enumerate(sorted(found, key=lambda x: (-x[1], x[0].encode())), 1)
        mine, usual = shares(own), shares(sum(peers.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for rank, (item, value) in ranked([(s, sum(map(apart, mine, shares(c)))) for s, c in peers.items() if s != source]):
            yield lang, source, "pair", item, value, rank
        for rank, (item, value) in ranked([(t, apart(p, q)) for t, p, q in zip(kept, mine, usual, strict=True) if own[t] and p > q]):
            if rank <= 200:
                yield lang, source, "term", item, value, rank


def test_divergence_matches_dense_tables(spark):
    texts = [text for _, text in made_up.documents()]
    rows = [(text, ("aa", "bb", None)[i % 3], f"s{i % 7}" if i % 5 else None) for i, text in enumerate(texts)]
    rows += [("...", "aa", "no terms"), (None, "cc", "x"), ("", "cc", "y")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int")
    expected = sorted(plain_divergence(rows))
    assert sorted(map(tuple, divergence(docs).collect())) == expected
    small = compare_sources(Shares(docs), sources=2, terms=40).collect()
    assert sorted(map(tuple, small)) == sorted((*r[:2], r[3], r[4]) for r in expected if r[2] == "pair")
    assert divergence(docs.limit(0)).count() == 0


def test_registered_results_have_a_row_per_document_or_vector(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    judged = judged_documents(spark, sample_dir)
    assert judged.columns[:8] == ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance"]
    assert judged.count() == documents
    rows = spark.read.parquet(f"{sample_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    coded = {r.vec_id: r for r in coded_embeddings(spark, sample_dir).collect()}
    assert {i: (r.code, r.error, r.codebooks_sha256) for i, r in coded.items()} == plain_codes([(r.vec_id, r.embedding) for r in rows])
    sums = Counter()
    for r in rows:
        sums[r.label] += coded[r.vec_id].error if r.vec_id in coded else 0
    assert all(coded[r.vec_id].label_error == sums[r.label] for r in rows if r.vec_id in coded)
