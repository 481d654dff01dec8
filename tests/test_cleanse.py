"""Cleansing rules on small hand-made rows, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kiln.functions import cleanse as C

D = dt.date


def one_column(spark, values, type_name="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def apply(spark, values, fn, type_name="string"):
    df = one_column(spark, values, type_name)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


# (amount, quantity, price) -> (repaired amount, repaired price); worked out by hand
# from the repair rules: both read the original values, integer division truncates,
# the stored amount rounds ties to even.
SALES_REPAIRS = [
    (100, 2, 50.0, 100, 50.0),
    (None, 2, 50.0, 100, 50.0),
    (0, 2, 50.0, 100, 50.0),
    (-100, 2, 50.0, 100, 50.0),
    (90, 2, 50.0, 100, 50.0),
    (100, 2, None, 100, 50.0),
    (101, 2, None, 101, 50.0),
    (100, 2, -50.0, 100, 50.0),
    (90, 2, -50.0, 100, 45.0),
    (100, 2, 0.0, 0, 50.0),
    (-100, 2, None, None, 50.0),
    (None, 2, None, None, None),
    (None, 2, -50.0, 100, None),
    (100, 0, -5.0, 0, -5.0),
    (100, None, 50.0, 100, 50.0),
    (100, -2, 50.0, 100, 50.0),
    (None, 1, 2.5, 2, 2.5),
    (None, 1, 3.5, 4, 3.5),
]


def test_sales_repairs_read_original_values(spark):
    df = spark.createDataFrame(
        [r[:3] for r in SALES_REPAIRS], "a int, q int, p double"
    ).coalesce(1)
    got = df.select(
        C.repair_amount("a", "q", "p").alias("amount"), C.repair_price("a", "q", "p").alias("price")
    ).collect()
    assert [(r.amount, r.price) for r in got] == [r[3:] for r in SALES_REPAIRS]


def test_marital_status(spark):
    assert apply(spark, [" m", "S", None, "", "X", "s "], C.decode_marital_status) == [
        "Married", "Single", "n/a", None, None, "Single"]


def test_crm_gender(spark):
    assert apply(spark, ["f", None, "Male", " M ", "U", "   "], C.decode_crm_gender) == [
        "Female", "n/a", None, "Male", None, None]


def test_product_line(spark):
    assert apply(spark, ["R ", "s", None, "Z", "", " t", "m"], C.decode_product_line) == [
        "Road", "Other Sales", "N/A", "N/A", "N/A", "Touring", "Mountain"]


def test_erp_gender(spark):
    assert apply(spark, [" female ", "M", "", None, "?", "MALE ", "Female"], C.decode_erp_gender) == [
        "Female", "Male", "n/a", "n/a", "n/a", "Male", "Female"]


def test_country_is_case_sensitive(spark):
    values = ["DE ", "de", "USA", " ", None, " France ", "US", "Österreich", "\tDE"]
    assert apply(spark, values, C.normalize_country) == [
        "Germany", "de", "United States", "n/a", "n/a", "France", "United States",
        "Österreich", "\tDE"]


def test_trim_keeps_tabs_and_inner_spaces(spark):
    assert apply(spark, ["  Ann  Lee ", "\tBo ", None, "Zoë"], C.trim_spaces) == [
        "Ann  Lee", "\tBo", None, "Zoë"]


def test_split_key(spark):
    df = one_column(spark, ["AA-BB-X-1", "AA-B", None, "CO-FR-WH-0001234-58", "ÄÖ-ÜÉ-Z"])
    cat, num = C.split_key("v")
    got = [tuple(r) for r in df.select(cat, num).collect()]
    assert got == [("AA_BB", "X-1"), ("AA_B", ""), (None, None),
                   ("CO_FR", "WH-0001234-58"), ("ÄÖ_ÜÉ", "Z")]


def test_int_to_date(spark):
    values = [20240131, 0, 12345, None, 202401311, -2024013]
    got = apply(spark, values[:5], lambda c: C.int_to_date(c), "int")
    assert got == [D(2024, 1, 31), None, None, None, None]
    assert apply(spark, [20240231, -2024013], lambda c: C.int_to_date(c, strict=False), "int") == [
        None, None]


def test_int_to_date_fails_on_impossible_date(spark):
    with pytest.raises(Exception, match="calendar date"):
        apply(spark, [20240231], lambda c: C.int_to_date(c), "int")


def test_strip_prefix_and_separators(spark):
    assert apply(spark, ["ERPCU00011000", "CU00011000", "CU000110001", None], C.strip_prefix) == [
        "CU00011000", "CU00011000", "00110001", None]
    assert apply(spark, ["CU-000-11000", None, "CU00011000"],
                 lambda c: C.remove_chars(c, "-")) == ["CU00011000", None, "CU00011000"]


def test_plausible_birthdate(spark):
    values = [D(2025, 1, 2), D(2025, 1, 1), D(1924, 1, 28), D(1924, 1, 27), None]
    got = apply(spark, values, lambda c: C.plausible_birthdate(c, D(2025, 1, 1)), "date")
    assert got == [None, D(2025, 1, 1), D(1924, 1, 28), None, None]


def test_surrogate_key(spark):
    df = spark.createDataFrame([("1",), ("SO1",), (None,)], "v string")
    got = [r[0] for r in df.select(C.surrogate_key("v")).collect()]
    assert got == ["bf9222c6fbdf6cc4909c37e5e61c6312", "0dd0a81cd9a7aa49fb5dff6717976b38", None]
    ids = spark.createDataFrame([(1,)], "v bigint")
    assert ids.select(C.surrogate_key("v")).first()[0] == got[0]


def test_prefer(spark):
    df = spark.createDataFrame(
        [("Male", "Female"), ("n/a", "Female"), (None, "Male"), ("n/a", None)], "a string, b string"
    ).coalesce(1)
    assert [r[0] for r in df.select(C.prefer("a", "b")).collect()] == [
        "Male", "Female", "Male", "n/a"]


def test_decimal_rounds_half_away_from_zero_and_fails_on_overflow(spark):
    got = apply(spark, [2.345, -2.345, 1.005, None], C.to_decimal, "double")
    assert [None if v is None else str(v) for v in got] == ["2.35", "-2.35", "1.01", None]
    with pytest.raises(Exception):
        apply(spark, [1e8], C.to_decimal, "double")


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_date("t")).first()[0] == D(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
