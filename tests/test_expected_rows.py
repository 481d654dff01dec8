"""Silver and gold tables of a few made-up feed rows, against rows worked out by hand."""

import datetime as dt

import pytest

from kiln import specs
from kiln.plans import cleansing, layers

D = dt.date
FEEDS = {
    "crm_cust_info": [
        (1, "CU00000001", " Ann", "Lee ", "M", "f", D(2020, 1, 1)),
        (1, "CU00000001", "Anne", "Lee", "S", None, D(2019, 1, 1)),
        (2, "CU00000002", "Bo", "Ray", " s", "x", D(2021, 5, 5)),
        (None, "TEST1", "No", "Id", None, None, None),
    ],
    "crm_prd_info": [
        (10, "CO-FR-A-1", "Frame", None, "m ", D(2020, 1, 1), D(2019, 1, 1)),
        (11, "CO-FR-A-1", "Frame 2", 5.0, "R", D(2021, 1, 1), None),
        (12, "ZZ-ZZ-B-2", "Bolt", -1.0, "Z", D(2020, 6, 1), None),
    ],
    "crm_sales_details": [
        ("SO1", "A-1", 1, 20210301, 20210302, 20210310, 10, 2, 5.0),
        ("SO1", "B-2", 2, 0, 20210302, 20210310, None, 3, -4.0),
        ("SO2", "A-1", 1, 20200601, 20200602, 20200610, 7, 2, None),
    ],
    "erp_cust_az12": [("ERPCU00000001", D(1980, 2, 3), "Male"), ("CU00000002", D(2090, 1, 1), " female ")],
    "erp_loc_a101": [("CU-00000001", "DE"), ("CU-0000-0002", " ")],
    "erp_px_cat_g1v2": [("CO_FR", " Components", "Frames ", "Yes")],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in FEEDS.items():
        spark.createDataFrame(rows, specs.BRONZE[name].schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_silver_customers(spark, feeds):
    found = rows(layers.silver_customers(spark, feeds), "cst_id", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")
    # "S" sorts above "M", so the older row of customer 1 stays.
    assert found == [(1, "Anne", "Lee", "Single", "n/a"), (2, "Bo", "Ray", "Single", None)]


def test_silver_products(spark, feeds):
    found = rows(layers.silver_products(spark, feeds), "prd_id", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")
    assert found == [
        (10, 0.0, "Mountain", D(2020, 1, 1), D(2021, 1, 1)),
        (11, 5.0, "Road", D(2021, 1, 1), None),
        (12, -1.0, "N/A", D(2020, 6, 1), None),
    ]


def test_silver_sales(spark, feeds):
    assert rows(layers.silver_sales(spark, feeds), "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_price") == [
        ("SO1", "A-1", D(2021, 3, 1), 10, 5.0),
        ("SO1", "B-2", None, 12, None),  # a price is repaired from the amount as delivered, which is missing
        ("SO2", "A-1", D(2020, 6, 1), 7, 3.0),
    ]


def test_silver_demographics_and_locations(spark, feeds):
    assert rows(layers.silver_demographics(spark, feeds), "cid", "bdate", "gen") == [
        ("CU00000001", D(1980, 2, 3), "Male"), ("CU00000002", None, "Female")]
    assert rows(layers.silver_locations(spark, feeds), "cid", "cntry") == [("CU00000001", "Germany"), ("CU00000002", "n/a")]


def test_dimensions_and_fact(spark, feeds):
    assert layers.dim_customers(spark, feeds).count() == 2
    products = rows(layers.dim_products(spark, feeds), "product_number", "category")
    assert products == [("A-1", "Components"), ("B-2", None)]
    fact = layers.fact_sales(spark, feeds)
    assert fact.count() == 3
    assert fact.filter("product_key is null or customer_key is null").isEmpty()


def test_current_versions(spark, feeds):
    assert rows(cleansing.current_versions(spark, feeds), "prd_id") == [(11,), (12,)]
