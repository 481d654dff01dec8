"""Whole queries give the same rows by salted joins (no broadcast, tiny hot-key threshold) as by broadcasts."""

import pytest

from kiln.plans import exploration, layers

QUERIES = [
    layers.fact_sales, layers.dim_customers,
    exploration.suspect_key_rows,
]
SALTED = {"kiln.join.broadcastMaxRows": "0", "kiln.join.hotKeyRows": "20"}


def rows(df):
    return sorted(map(repr, df.drop("dwh_created_at", "dwh_registered_at").collect()))


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_salted_joins_give_the_same_rows(spark, sample_dir, query):
    expected = rows(query(spark, sample_dir))
    for key, value in SALTED.items():
        spark.conf.set(key, value)
    try:
        assert rows(query(spark, sample_dir)) == expected
    finally:
        for key in SALTED:
            spark.conf.unset(key)


def test_salted_fact_reads_sales_once_more_for_all_hot_keys(spark, sample_dir):
    for key, value in SALTED.items():
        spark.conf.set(key, value)
    try:
        plan = layers.fact_sales(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in SALTED:
            spark.conf.unset(key)
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "sls_ord_num" in line.split("Batched")[0]]
    assert len(scans) == 1  # the other read is the count of hot keys, which is written


def test_revenue_moves_no_long_keys(spark, sample_dir):
    fact = layers.fact_sales(spark, sample_dir)
    found = layers.fact_with_revenue(fact)
    scans = [line for line in found._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan parquet" in line and "order_number" in line]
    assert scans and not any("order_key" in line for line in scans)
    assert dict(found.dtypes)["customer_key"] == "string"
    assert rows(found.drop("product_revenue", "customer_revenue")) == rows(fact)
