"""Erasing inactive customers: who is inactive, what is erased, and that no stored file keeps it."""

import datetime as dt

import pytest

from kiln.plans import erasure
from kiln.plans.star import now
from kiln.session import new_work_dir

CUTOFF = dt.date(2022, 1, 1)


def test_inactive_customers(spark):
    day = lambda text: dt.datetime.fromisoformat(text) if text else None
    customers = [("a", 1, "2020-01-01"), ("b", 2, "2020-01-01"), ("c", 3, None), ("d", 4, None), ("e", 5, "2022-01-01"), ("f", 6, "2021-12-31")]
    orders = [("a", "2021-12-31"), ("b", "2021-01-01"), ("b", "2022-01-01"), ("c", "2019-05-05"), ("d", None), ("a", None), (None, "2023-01-01")]
    dimension = spark.createDataFrame([(k, i, day(at)) for k, i, at in customers], "customer_key string, customer_id long, created_at timestamp_ntz")
    sales = spark.createDataFrame([(k, day(at) and day(at).date()) for k, at in orders], "customer_key string, order_date date")
    assert {r.customer_id for r in erasure.inactive_customers(dimension, sales, CUTOFF).collect()} == {1, 3, 6}
    path = new_work_dir(spark, "sales-test")
    sales.write.parquet(path)
    found = erasure.inactive_customers(dimension, spark.read.parquet(path), CUTOFF)
    assert {r.customer_id for r in found.collect()} == {1, 3, 6}
    assert not any(path in file for file in found.inputFiles())  # sales were read before, and only then


def test_numbers_shared_with_other_customers_are_left_out(spark):
    registrations = spark.createDataFrame([(1, "A"), (1, "B"), (2, "B"), (3, "C"), (3, "C"), (None, "A"), (1, None)], "customer_id long, number string")
    ids = spark.createDataFrame([(1,), (3,)], "customer_id long")
    found = erasure.numbers_of_only(ids, registrations)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.number for r in found.collect()} == {"A", "C"}
