"""DataFrame operators on small hand-made tables."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from kiln.operators import profiling as P
from kiln.operators import quality as Q
from kiln.operators.dedupe import keep_first
from kiln.operators.history import close_intervals, current_rows
from kiln.operators.joins import enrich, enrich_computed, fits
from kiln.plans import silver

D = dt.date
CUSTOMER_SCHEMA = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def test_dedupe_null_status_beats_newer_married(spark):
    df = customers(spark, [
        (1, "CU1", "A", "B", None, "M", D(2020, 1, 1)),
        (1, "CU1", "A", "B", "M", "M", D(2021, 1, 1)),
        (2, "CU2", "A", "B", "S", "M", D(2020, 1, 1)),
        (2, "CU2", "A", "B", "M", "M", D(2021, 1, 1)),
        (3, "CU3", "A", "B", "M", "M", D(2020, 1, 1)),
        (3, "CU3", "A", "B", "M", "M", D(2021, 1, 1)),
        (None, "TEST1", None, None, None, None, None),
        (4, "CU4", "A", "B", "S ", "F", D(2020, 1, 1)),
        (4, "CU4", "A", "B", "S", "F", D(2021, 1, 1)),
        (4, "CU4", "A", "B", " M", "F", D(2022, 1, 1)),
    ])
    kept = {r.cst_id: r for r in silver.dedupe_customers(df).collect()}
    assert set(kept) == {1, 2, 3, 4}
    assert kept[1].cst_marital_status is None
    assert kept[2].cst_marital_status == "S"
    assert kept[3].cst_create_date == D(2021, 1, 1)
    assert kept[4].cst_marital_status == "S "


def test_dedupe_keeps_one_row_whatever_the_partitioning(spark):
    rows = [(i % 7, f"CU{i % 7}", f"n{i}", "x", ["M", "S", None][i % 3], "F", D(2020, 1, 1 + i % 28))
            for i in range(300)]
    df = customers(spark, rows)
    expected = sorted(tuple(r) for r in silver.dedupe_customers(df.coalesce(1)).collect())
    for parts in (3, 17):
        got = sorted(tuple(r) for r in silver.dedupe_customers(df.repartition(parts)).collect())
        assert got == expected
        assert len(got) == 7


def test_close_intervals_half_open_and_per_full_key(spark):
    df = spark.createDataFrame([
        (1, "AA-BB-X1", D(2020, 1, 1), D(2020, 6, 1)),
        (2, "AA-BB-X1", D(2021, 1, 1), D(2019, 1, 1)),
        (3, "CC-DD-X1", D(2020, 1, 1), D(2020, 2, 1)),
        (4, "EE-FF-X2", None, None),
        (5, "EE-FF-X2", D(2020, 1, 1), None),
        (6, "EE-FF-X2", D(2020, 1, 1), None),
    ], "prd_id bigint, prd_key string, prd_start_dt date, prd_end_dt date")
    out = {r.prd_id: r.prd_end_dt for r in close_intervals(
        df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"]).collect()}
    assert out == {1: D(2021, 1, 1), 2: None, 3: None, 5: D(2020, 1, 1), 6: None, 4: None}
    rebuilt = close_intervals(df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"])
    # A version followed only by one with no start stays open as well.
    assert sorted(r.prd_id for r in current_rows(rebuilt, "prd_end_dt").collect()) == [2, 3, 4, 6]


def test_enrich_strategies_return_the_same_rows(spark):
    # One hot key on a third of the rows, NULL keys, a key with two lookup rows.
    left_rows = [(i, "hot" if i % 3 == 0 else f"k{i % 11}") for i in range(600)]
    left_rows += [(1000 + i, None) for i in range(20)]
    left = spark.createDataFrame(left_rows, "id int, key string")
    right = spark.createDataFrame(
        [(f"k{i}", i) for i in range(10)] + [("hot", 100), ("k3", 33), ("unused", 7)],
        "rkey string, value int",
    )
    def rows(df):
        return sorted(tuple(r) for r in df.select("id", "key", "value").collect())

    broadcast = rows(enrich(left, right, ["key"], ["rkey"]))
    salted = rows(enrich(left, right, ["key"], ["rkey"], max_broadcast_rows=0, hot_key_rows=50))
    plain = rows(enrich(left, right, ["key"], ["rkey"], max_broadcast_rows=0,
                        hot_key_rows=10**9))
    assert broadcast == salted == plain
    assert len(broadcast) == 620 + sum(1 for i in range(600) if i % 3 and i % 11 == 3)
    inner = enrich(left, right, ["key"], ["rkey"], how="inner", max_broadcast_rows=0,
                   hot_key_rows=50)
    assert inner.where(F.col("key").isNull()).count() == 0


def test_computed_values_equal_joined_ones_and_leave_rows_in_place(spark):
    # Ids 4 and 5 have no row or two rows, 6 has a key of its own; the rest have the computed key.
    left = spark.createDataFrame([(i, i % 7 or None) for i in range(70)], "line int, id bigint")
    right = spark.createDataFrame([(1, "k1"), (2, "k2"), (3, "k3"), (5, "k5"), (5, "k5"), (6, "own"), (9, "k9"), (None, "k")],
                                  "of bigint, key string")
    computed = lambda key: F.concat(F.lit("k"), key.cast("string"))

    def keyed(limit):
        return enrich_computed(left, right, "id", "of", "key", computed, max_broadcast_rows=limit)

    def rows(df):
        return sorted(map(str, df.select("line", "id", "key").collect()))

    expected = rows(enrich(left, right, ["id"], ["of"]))
    assert len(expected) == 80
    assert rows(keyed(100)) == rows(keyed(7)) == rows(keyed(1)) == expected  # joined, computed, too many other keys
    assert "Exchange hashpartitioning" not in keyed(7)._jdf.queryExecution().executedPlan().toString()


def test_packed_keys_stay_distinct(spark):
    keys = ["", "00", "0", "ab", "AB", "abc", "0abc", "61", "a", "é", "900150983cd24fb0d6963f7d28e17f72", None]
    df = spark.createDataFrame([(k,) for k in keys * 2], "key string")
    assert Q.distinct_keys(df, "key").first()["keys"] == len(keys) - 1
    assert df.select(F.max(F.length(Q.packed(F.col("key"))))).first()[0] == 17


def test_enrich_with_range_condition(spark):
    left = spark.createDataFrame([(1, "a", 5), (2, "a", 15), (3, "b", 1)], "id int, k string, x int")
    right = spark.createDataFrame([("a", 0, 10, "low"), ("a", 10, None, "high")],
                                  "rk string, lo int, hi int, label string")
    cond = (F.col("lo") <= F.col("x")) & (F.col("hi").isNull() | (F.col("x") < F.col("hi")))
    for limit in (None, 0):
        out = enrich(left, right, ["k"], ["rk"], condition=cond, max_broadcast_rows=limit,
                     hot_key_rows=1)
        assert sorted((r.id, r.label) for r in out.collect()) == [(1, "low"), (2, "high"), (3, None)]


def test_fits(spark):
    df = spark.range(10)
    assert fits(df, 10) and not fits(df, 9)
    assert fits(spark.range(0), 0) and not fits(df, 0)


def test_audit_table_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = {r.check_name: (r.error_count, r.severity)
           for r in Q.audit_table(df, "bronze", "t", "k").collect()}
    assert got == {"INSERT_VALUE_CHECK": (0, "PASS"), "NULL_VALUE_CHECK": (1, "WARNING"),
                   "DUPLICATE_KEY_CHECK": (2, "WARNING")}
    empty = spark.createDataFrame([], "k int")
    got = {r.check_name: (r.error_count, r.severity)
           for r in Q.audit_table(empty, "bronze", "t", "k").collect()}
    assert got == {"INSERT_VALUE_CHECK": (1, "CRITICAL"), "NULL_VALUE_CHECK": (0, "PASS"),
                   "DUPLICATE_KEY_CHECK": (0, "PASS")}


def test_audit_rules_ignore_null_predicates(spark):
    df = spark.createDataFrame([(-1,), (0,), (None,)], "x int")
    rules = [Q.Rule("NEG", "x < 0"), Q.Rule("BIG", "x > 5", "CRITICAL")]
    got = {r.check_name: (r.error_count, r.severity)
           for r in Q.audit_rules(df, "bronze", "t", rules).collect()}
    assert got == {"NEG": (1, "WARNING"), "BIG": (0, "PASS")}


def test_rule_rejects_unknown_severity():
    import pytest

    with pytest.raises(ValueError):
        Q.Rule("X", "x < 0", "FATAL")


def test_foreign_keys_are_counted_by_key_and_not_by_combination(spark):
    fact = spark.createDataFrame([("a", 1), ("z", 1), ("z", 7), (None, None), ("a", 7), (None, 8)], "name string, number int")
    names, numbers = spark.createDataFrame([("a",), ("a",), (None,)], "k string"), spark.createDataFrame([(1,), (2,)], "k int")
    found = Q.orphan_violations_all(fact, "f", {"name": (names, "k"), "number": (numbers, "k")})
    assert [tuple(r) for r in found.collect()] == [("f", "FOREIGN_KEY", "name", 2), ("f", "FOREIGN_KEY", "number", 3)]
    assert not re.search(r"keys=\[name#\d+, number#\d+\]", found._jdf.queryExecution().executedPlan().toString())


def test_constraints_fire(spark):
    dim = spark.createDataFrame([("a", "Germany"), ("a", None), ("b", "x" * 31), (None, "US")],
                                "k string, country string")
    fact = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "fk string")
    nulls = {r.column_name: r.violations for r in Q.null_violations(dim, "d", ["k", "country"]).collect()}
    assert nulls == {"k": 1, "country": 1}
    assert Q.key_violations(dim, "d", "k").first().violations == 1
    assert Q.orphan_violations(fact, "f", "fk", dim, "k").first().violations == 2
    widths = Q.length_violations(dim, "d", {"country": 30}).first()
    assert widths.violations == 1
    padded = spark.createDataFrame([("abc   ",)], "s string")
    assert Q.length_violations(padded, "p", {"s": 3}).first().violations == 0


def test_profiling_operators(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (None, ""), (None, "a")], "id bigint, s string")
    prof = {r.column_name: (r.position, r.data_type, r.non_null, r.row_count)
            for r in P.profile(df, "t").collect()}
    assert prof == {"id": (0, "bigint", 2, 4), "s": (1, "string", 3, 4)}
    dups = {(r.key_value, r.occurrences) for r in P.duplicate_keys(df, "t", "id").collect()}
    assert dups == {("1", 2), (None, 2)}
    counts = {(r.value, r.occurrences) for r in P.value_counts(df, "t", "s").collect()}
    assert counts == {("a", 2), (None, 1), ("", 1)}
    suspects = P.suspect_key_rows(df, "id")
    assert suspects.count() == 4
    single = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    assert sorted(r.id for r in P.suspect_key_rows(single, "id").collect()
                  if r.id is not None) == [2, 2]
    approx = {r.column_name: (r.rows, r.nulls, r.distinct_estimate, r.min_value, r.max_value)
              for r in P.approx_profile(df, "t").collect()}
    assert approx == {"id": (4, 2, 1, "1", "1"), "s": (4, 1, 2, "", "a")}


def test_close_intervals_spreads_hot_keys(spark):
    import random

    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "HOT" if i % 3 else f"K{i % 40}"
        start = None if rng.random() < 0.03 else D(2000, 1, 1) + dt.timedelta(days=rng.randint(0, 400))
        rows.append((i % 2500, key, start, None))
    df = spark.createDataFrame(rows, "prd_id bigint, prd_key string, prd_start_dt date, prd_end_dt date")
    plain = close_intervals(df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"],
                            hot_key_rows=10**9)
    spread = close_intervals(df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"],
                             hot_key_rows=100)
    assert "RangePartitioning" not in plain._jdf.queryExecution().executedPlan().toString()
    def rows_of(out):
        return sorted((tuple(r) for r in out.collect()), key=repr)
    assert rows_of(spread) == rows_of(plain)


@pytest.mark.parametrize("missing_keys", [False, True])
def test_hot_keys_end_like_a_plain_window_with_all_columns(spark, missing_keys):
    rows = spark.range(200_000).select(
        F.col("id").alias("prd_id"),
        F.when(F.col("id") % 3 > 0, F.lit(None if missing_keys else "CO-FR-1")).otherwise(F.concat(F.lit("K"), F.col("id") % 900)).alias("prd_key"),
        F.concat(F.lit("name "), F.col("id")).alias("prd_nm"),
        (F.col("id") % 50).cast("double").alias("prd_cost"),
        F.lit("M").alias("prd_line"),
        F.date_add(F.lit("2013-01-01").cast("date"), (F.xxhash64("id") % 2000).cast("int")).alias("prd_start_dt"),
        F.lit(None).cast("date").alias("prd_end_dt"),
    )
    close = lambda most: close_intervals(rows, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"], hot_key_rows=most)
    plain, spread = close(10_000_000), close(1_000)
    assert spread.count() == 200_000
    assert plain.exceptAll(spread).isEmpty()
