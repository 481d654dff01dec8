"""Small made-up documents with odd rows, and plain ways to compute what the operators return."""

import random
import re

KIND = "doc_id long, text string, source string, score string, row string"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def documents(seed=1):
    """Ids and texts: random prose, near and exact copies, shared passages, null, empty and one-word texts."""
    draw = random.Random(seed)
    words = ["the", "River", "éclair", "stone", "a", "of", "Über", "x1", "moss,", "End."] + [f"w{i}" for i in range(300)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    base, passage = prose(200), " ".join(prose(120))
    texts = [None, "", "  ", "one", "one", "two words", " ".join(base), " ".join(base)]
    texts += [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (10, 90, 150)]
    texts += [" ".join(prose(50)) + " " + passage + " " + " ".join(prose(30)) for _ in range(4)]
    texts += ["a" * 900, "\n".join(["same line of text"] * 40), " ".join(prose(3000))]
    texts += [" ".join(prose(draw.randint(3, 80))) for _ in range(20)]
    return list(enumerate(texts, 10))


def table(spark, rows=None):
    """The documents with further columns whose names also occur in results."""
    rows = documents() if rows is None else rows
    return spark.createDataFrame([(i, text, "s", "old", "r") for i, text in rows], KIND)


def words(text):
    return WORD.findall((text or "").translate(LOWER))
