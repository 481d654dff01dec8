"""Vector search and URL rules against plain computations."""

import numpy as np
from pyspark.sql import functions as F

from kiln.llm.topk import top_k
from kiln.llm.url_filter import SITE_RULES, judge_urls


def test_top_k_matches_all_scores(spark):
    draw = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in draw.normal(0, 0.3, 40)]) for i in range(300)]
    vectors[7] = (7, vectors[8][1])  # a tie
    odd = [(400, None), (401, []), (402, [1.0, None]), (403, [float("nan")] * 40), (404, [1.0, 2.0]), (None, [1.0] * 40), (405, [1e17] * 3), (406, [-1e17] * 3)]
    found = top_k(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 4 == 0, 5)
    by_query = {}
    for r in found.orderBy("query_id", "rank").collect():
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    codes = np.floor(64 * np.array([v for _, v in vectors], np.float32).astype(float))
    for i in range(0, 300, 4):
        scores = codes @ codes[i]
        best = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:5]
        assert by_query.pop(i) == [(j, int(scores[j])) for j in best]
    assert set(by_query) <= {404}


def test_url_rules(spark):
    urls = {
        1: ("https://Example.COM/en/1", "example.com/en/", "block"), 2: ("http://www.example.com/en/?q", "www.example.com/en/", "allow"),
        3: ("http://a.b.net/es/x#y", "net/es/", "block"), 4: ("http://a.net/de/", None, "allow"), 5: (None, None, "allow"),
        6: ("example.com/en/", None, "allow"), 7: ("http://notexample.com/en/", "com/", "allow"), 8: ("http://x.com", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in urls.items()], "page_id long, url string")
    found = {r.page_id: r for r in judge_urls(pages, SITE_RULES).collect()}
    assert {i: (r.rule, r.verdict) for i, r in found.items()} == {i: (rule, verdict) for i, (_, rule, verdict) in urls.items()}
    assert (found[1].host, found[1].path, found[5].host) == ("example.com", "/en/1", "")
    assert judge_urls(pages, [], "block").filter("verdict = 'block'").count() == len(urls)
