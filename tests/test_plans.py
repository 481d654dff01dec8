"""Physical plans: no Python evaluation, pushed-down filters, pruned columns, one scan per audit."""

import pytest

from kiln.plans import audits, cleansing, exploration, layers


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    layers.fact_sales, layers.silver_sales, layers.dim_customers, cleansing.parse_int_dates,
    cleansing.conform_types, exploration.profile_columns, audits.check_duplicate_keys,
    
    
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, sample_dir, query):
    plan = plan_of(query(spark, sample_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert python_node not in plan


def test_filters_and_columns_reach_the_scan(spark, sample_dir):
    plan = plan_of(exploration.invalid_amounts(spark, sample_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [Or(" in scan
    read_schema = scan[scan.index("ReadSchema"):]
    for unused in ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_quantity"):
        assert unused not in read_schema


def test_one_scan_per_audited_table(spark, sample_dir):
    plan = plan_of(audits.audit_rules(spark, sample_dir))
    assert plan.count("FileScan parquet") == 1
    plan = plan_of(audits.check_not_empty(spark, sample_dir))
    assert plan.count("FileScan parquet") == 6


def test_top_k_keeps_a_partial_limit_before_its_shuffle(spark, sample_dir):
    plan = plan_of(cleansing.dedupe_customers(spark, sample_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_sales_lines_meet_customers_before_they_carry_product_keys(spark, sample_dir):
    joins = [line for line in plan_of(layers.fact_sales(spark, sample_dir)).split("\n") if "Join" in line]
    at = [next(i for i, line in enumerate(joins) if f"[{key}#" in line) for key in ("sls_prd_key", "sls_cust_id")]
    assert at == sorted(at)  # the last join comes first in a plan
