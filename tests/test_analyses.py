"""Customer history and retention, group totals, product pairs and forecasts, on hand-worked and random rows."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kiln import specs
from kiln.operators.totals import with_group_totals
from kiln.plans import layers
from kiln.plans.baskets import bought_together
from kiln.plans.customers import attribute_history, retention
from kiln.plans.forecast import forecast_revenue


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_customer_history(spark):
    rows = [
        (1, "K", " Ann", "Lee", "S", "F", "2020-01-01"), (1, "K", "Ann", "Lee ", " s", "f", "2020-06-01"),  # the same once clean
        (1, "K", "Ann", "Lee", "M", "F", "2021-01-01"), (1, "K", "Ann", "Lee", "S", "F", "2021-01-01"),  # S is kept of one day
        (1, "K", "Ann", "Lee", "M", "F", "2022-01-01"), (1, "K", "Ann", "Lee", "S", "F", "2023-01-01"),
        (2, None, None, None, None, None, None), (2, None, None, None, None, None, "2020-01-01"),
        (2, "k", None, None, None, None, "2020-02-02"), (None, "K", "x", "y", "M", "M", "2020-01-01"),
    ]
    rows = [(*r[:6], day(r[6])) for r in rows]
    expected = {
        (1, day("2020-01-01"), day("2022-01-01"), "Single"), (1, day("2022-01-01"), day("2023-01-01"), "Married"),
        (1, day("2023-01-01"), None, "Single"), (2, None, day("2020-02-02"), "n/a"), (2, day("2020-02-02"), None, "n/a"),
    }
    for delivered in (rows, rows[::-1] * 2):
        found = attribute_history(spark.createDataFrame(delivered, specs.CRM_CUST_INFO)).collect()
        assert len(found) == len(expected)
        assert {(r.cst_id, r.valid_from, r.valid_to, r.cst_marital_status) for r in found} == expected


def test_retention(spark):
    sales = [(1, "2024-01-31", 10), (1, "2024-01-02", None), (1, "2024-03-01", 5), (2, "2024-01-15", 7), (3, "2024-03-09", None), (None, "2024-01-01", 99), (2, None, 99)]
    df = spark.createDataFrame([(c, day(d), a) for c, d, a in sales], "sls_cust_id long, sls_order_dt date, sls_sales int")
    assert sorted(map(tuple, retention(df).collect())) == [
        (day("2024-01-01"), 0, 2, 2, 1.0, 17), (day("2024-01-01"), 2, 2, 1, 0.5, 5), (day("2024-03-01"), 0, 1, 1, 1.0, 0),
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_group_totals_equal_window_sums(spark, salted):
    draw = random.Random(2)
    rows = [(draw.choice(["hot"] * 5 + ["a", "b", None]), draw.choice([1] * 4 + [2, None]), draw.choice([None, 1, 2, 3]), i) for i in range(400)]
    rows += [("empty", None, None, 400), ("empty", 7, None, 400)]
    df = spark.createDataFrame(rows, "k string, c long, v int, i int")
    settings = {"kiln.join.broadcastMaxRows": "0", "kiln.join.hotKeyRows": "50"} if salted else {}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = with_group_totals(df, {"by_k": ("k", "v"), "by_c": ("c", "v")}).collect()
    finally:
        for key in settings:
            spark.conf.unset(key)
    expected = df.select("*", F.expr("sum(v) over (partition by k)"), F.expr("sum(v) over (partition by c)")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, expected)))


def test_skewed_fact_has_the_rows_of_the_fact(spark, sample_dir):
    found = layers.skewed_fact_sales(spark, sample_dir)
    sums = found.groupBy("product_key").agg(F.sum("sales_amount").alias("total"), F.min("product_revenue").alias("low"), F.max("product_revenue").alias("high")).collect()
    assert all(r.total == r.low == r.high for r in sums)
    lines = spark.read.parquet(f"{sample_dir}/skewed_sales_details.parquet").count()
    assert found.count() >= lines
    assert found.select("order_number").distinct().count() == spark.read.parquet(f"{sample_dir}/skewed_sales_details.parquet").select("sls_ord_num").distinct().count()


def test_product_pairs_match_all_pairs(spark):
    draw = random.Random(4)
    rows = [(f"o{draw.randint(0, 60)}", f"p{draw.randint(0, 25)}") for _ in range(300)]
    rows += [("huge", f"p{i}") for i in range(90)] + [("o1", None), (None, "p1"), ("single", "é"), ("two", "é"), ("two", "Z"), ("two", "Z")]
    baskets = defaultdict(set)
    for order, product in rows:
        if order and product:
            baskets[order].add(product)
    held = Counter(p for basket in baskets.values() for p in basket)
    pairs = Counter(pair for basket in baskets.values() for pair in itertools.combinations(sorted(basket), 2))
    expected = sorted((a, b, n, n / held[a], n / held[b], n * len(baskets) / (held[a] * held[b])) for (a, b), n in pairs.items())
    for block in (200, 10):  # also with a basket that is cut into blocks
        found = bought_together(spark.createDataFrame(rows, "sls_ord_num string, sls_prd_key string"), block).collect()
        assert sorted((r.product_a, r.product_b, r.orders_together) for r in found) == [r[:3] for r in expected]
        assert all(tuple(r)[3:] == pytest.approx(e[3:]) for r, e in zip(sorted(found), expected, strict=True))


def test_seasonal_sales_are_forecast_by_season(spark):
    season = [5, 5, 10, 20, 40, 80, 90, 70, 30, 10, 5, 5]
    rows = [("sun", dt.date(y, m, 1), 100 * season[m - 1] + (y * m) % 7) for y in range(2019, 2024) for m in range(1, 13)]
    rows += [(None, dt.date(2023, 1, 1), 31), ("new", dt.date(2024, 1, 1), 5), ("sun", None, 999)]
    found = forecast_revenue(spark.createDataFrame(rows, "category string, month date, revenue long"), 2024, 2025).collect()
    assert len(found) == 2 * 24
    for r in found:
        if r.category == "sun" and r.month.year == 2024:
            assert r.forecast == pytest.approx(100 * season[r.month.month - 1], abs=7)
        assert r.forecast >= 0
        assert r.actual == (0 if r.month.year == 2024 else None)
