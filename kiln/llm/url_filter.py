"""Allow and block rules for URLs, looked up in a memory-mapped digest array.

A rule is a host and a path prefix. Every rule becomes one string,
``host/path``, and the rule file holds the sorted 64-bit xxhash keys of these
strings followed by the strings themselves. Spark ships the file to each
executor once; the Python workers of an executor map it into memory and so
share one copy. A URL asks for every host suffix with every path length that
rules have; all questions of a batch are answered by one vectorised binary
search, and a hit counts only if the stored string is the one asked for.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.common import LOWER, UPPER, read_table, write_bytes
from kiln.session import new_work_dir

#: Verdict, host and path prefix of the site rules for crawled pages.
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
VERDICTS = ("allow", "block")
#: Layout of a rule file: number of rules, then per rule its key, verdict and string end, then the strings.
RULE = np.dtype([("key", "<u8"), ("verdict", "<u1"), ("end", "<u8")])


def rule_file(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The digest array of ``(verdict, host, path prefix)`` rules, sorted by key.

    A rule given twice keeps its first verdict.
    """
    verdicts: dict[bytes, str] = {}
    for verdict, host, path in rules:
        verdicts.setdefault((host.translate(str.maketrans(UPPER, LOWER)) + path).encode(), verdict)
    entries = sorted((xxhash.xxh64_intdigest(name), name) for name in verdicts)
    table = np.zeros(len(entries), RULE)
    table["key"] = [key for key, _ in entries]
    table["verdict"] = [VERDICTS.index(verdicts[name]) for _, name in entries]
    table["end"] = np.cumsum([len(name) for _, name in entries]) if entries else []
    return np.uint64(len(entries)).tobytes() + table.tobytes() + b"".join(name for _, name in entries)


class RuleArray:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        count = int(raw[:8].view("<u8")[0])
        table = raw[8 : 8 + count * RULE.itemsize].view(RULE)
        self.keys, self.verdicts, self.ends = np.ascontiguousarray(table["key"]), table["verdict"], table["end"]
        self.names = raw[8 + count * RULE.itemsize :]
        starts = np.concatenate([[0], self.ends[:-1]]).astype(np.int64) if count else np.zeros(0, np.int64)
        self.starts = starts
        self.path_lengths = sorted({len(self.name(i)) - self.name(i).index(b"/") for i in range(count)}, reverse=True)

    def name(self, i: int) -> bytes:
        return self.names[self.starts[i] : int(self.ends[i])].tobytes()

    def find(self, asked: list[bytes]) -> np.ndarray:
        """For each string the index of its rule, or -1."""
        if not asked or not len(self.keys):
            return np.full(len(asked), -1)
        keys = np.fromiter(map(xxhash.xxh64_intdigest, asked), np.uint64, len(asked))
        at = np.searchsorted(self.keys, keys)
        found = np.full(len(asked), -1)
        for q in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys):
            i = int(at[q])
            while i < len(self.keys) and self.keys[i] == keys[q]:  # different strings may share a key
                if self.name(i) == asked[q]:
                    found[q] = i
                    break
                i += 1
        return found


def _questions(host: str, path: str, path_lengths: list[int]) -> list[bytes]:
    """The rules that would fit a URL, the longest first."""
    raw, asked = path.encode(), []
    fitting = [n for n in path_lengths if n <= len(raw)]
    while host:
        asked += [host.encode() + raw[:n] for n in fitting]
        host = host.partition(".")[2]
    return sorted(asked, key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """The rule and verdict for the ``url`` of every row of ``pages``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. The host is
    what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in
    lower case; the path follows up to ``?``, ``#`` or the end. A rule fits its host
    and all subdomains when the path starts with the rule's path; the longest
    rule wins, and of equally long ones that with the longer host. A URL that no rule
    lists gets the ``default`` verdict and a null rule; so does one that is null or
    has no ``://``, with empty host and path. Repeated rows are judged alike, an
    empty table gives no rows, and columns besides ``page_id`` and ``url`` are not
    read. ``rules`` pass through the driver and must fit its memory.
    """
    spark = pages.sparkSession
    path = f"{new_work_dir(spark, 'url-rules')}/{uuid.uuid4().hex}.rules"
    write_bytes(spark, path, rule_file(rules))
    spark.sparkContext.addFile(path)
    name = os.path.basename(path)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = RuleArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            asked, owner = [], []
            for row, (host, url_path) in enumerate(zip(hosts, paths, strict=True)):
                if host:
                    before = len(asked)
                    asked.extend(_questions(host, url_path, array.path_lengths))
                    owner.extend([row] * (len(asked) - before))
            found = array.find(asked)
            best = np.full(len(hosts), -1)
            for q in np.flatnonzero(found >= 0)[::-1]:  # backwards: the longest is written last
                best[owner[q]] = found[q]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([array.name(i).decode() if i >= 0 else None for i in best], pa.string()),
                    pa.array([VERDICTS[array.verdicts[i]] if i >= 0 else default for i in best], pa.string()),
                ],
                names=["page_id", "host", "path", "rule", "verdict"],
            )

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)"))
    authority = F.regexp_extract(after, r"^[^/?#]*", 0)
    parts = pages.select(
        "page_id",
        F.coalesce(F.translate(authority, UPPER, LOWER), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit("")).alias("path"),
    )
    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by the site rules."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES)
