"""Data-quality audits and constraint checks of every warehouse layer.

The rule sets here are those the layer jobs log: table checks on each feed's
key, business rules on silver and gold tables, and the star schema's
constraints. The report functions run them over a folder of feeds without
writing anything; the layer jobs run them over the tables they write.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln import specs
from kiln.operators import quality as Q
from kiln.operators.quality import Rule, union_all
from kiln.plans.star import DEFAULT_AS_OF, Star, build_star
from kiln.sources.tables import read_feeds, read_table

# Business rules logged by the silver layer, by table.
PRODUCT_DATE_RULE = Rule("INVALID_PRODUCT_DATE", "prd_end_dt < prd_start_dt")
SALES_CONSISTENCY_RULE = Rule("INVALID_SALES", "sls_sales != abs(sls_quantity * sls_price)")
SALES_DATES_RULE = Rule("INVALID_DATE_SALES", "sls_ship_dt < sls_order_dt")


def birthdate_rule(as_of: dt.date) -> Rule:
    """Birth dates after the run date or before 1920 are implausible."""
    return Rule(
        "INVALID_BIRTHDATE",
        f"bdate > DATE '{as_of.isoformat()}' OR bdate < DATE '1920-01-01'",
    )


def silver_rules(as_of: dt.date) -> dict[str, list[Rule]]:
    """The business rules the silver layer logs, by table."""
    return {
        "crm_prd_info": [PRODUCT_DATE_RULE],
        "crm_sales_details": [SALES_CONSISTENCY_RULE, SALES_DATES_RULE],
        "erp_cust_az12": [birthdate_rule(as_of)],
    }


# Business rules logged by the gold layer, by table.
GENDER_DOMAIN_RULE = Rule("INVALID_GENDER", "gender NOT IN ('Male', 'Female', 'n/a')")
COST_RULE = Rule("INVALID_COST", "cost < 0")
SHIPPING_DATE_RULE = Rule("INVALID_SHIPPING_DATE", "shipping_date < order_date")
SALES_AMOUNT_RULE = Rule("INVALID_SALES_AMOUNT", "sales_amount != quantity * price")

GOLD_RULES: dict[str, list[Rule]] = {
    "dim_customers": [GENDER_DOMAIN_RULE],
    "dim_products": [COST_RULE],
    "fact_sales": [SHIPPING_DATE_RULE, SALES_AMOUNT_RULE],
}


#: Counts taken while tables were written (``Q.measures``), by table.
Measured = Mapping[str, Mapping[str, int]]


def bronze_measures() -> dict[str, dict[str, Column]]:
    """What the checks of the raw layer count of each table's rows."""
    return {name: Q.measures(spec.key, widths=spec.widths) for name, spec in specs.BRONZE.items()}


def bronze_audit(tables: dict[str, DataFrame], measured: Measured | None = None) -> DataFrame:
    """The 18 table checks of the raw layer, one scan per table: of its key only, if the rest was ``measured``."""
    return union_all([
        Q.audit_table(tables[name], "bronze", name, spec.key, measured=(measured or {}).get(name))
        for name, spec in specs.BRONZE.items()
    ])


def silver_measures(as_of: dt.date) -> dict[str, dict[str, Column]]:
    """What the business rules of the silver layer count of each table's rows."""
    return {name: Q.measures(rules=rules) for name, rules in silver_rules(as_of).items()}


def silver_audit(tables: dict[str, DataFrame], as_of: dt.date, measured: Measured | None = None) -> DataFrame:
    """The 4 business-rule results of the silver layer."""
    return union_all([
        Q.audit_rules(tables[name], "silver", name, rules, (measured or {}).get(name))
        for name, rules in silver_rules(as_of).items()
    ])


def gold_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """The 13 results of the gold layer: table checks and rules, one scan per table."""
    return union_all([
        Q.audit(tables[name], "gold", name, spec.key, GOLD_RULES[name])
        for name, spec in specs.GOLD.items()
    ])


def gold_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every constraint of the star schema with its violation count."""
    frames = []
    for name, spec in specs.GOLD.items():
        df = tables[name]
        frames.append(Q.null_violations(df, name, spec.required))
        if spec.primary_key:
            frames.append(Q.key_violations(df, name, spec.primary_key))
        if spec.foreign_keys:
            frames.append(Q.orphan_violations_all(df, name, {
                column: (tables[parent], parent_column)
                for column, (parent, parent_column) in spec.foreign_keys.items()
            }))
        frames.append(Q.length_violations(df, name, spec.widths))
    return union_all(frames)


def gold_measures() -> dict[str, dict[str, Column]]:
    """What the star schema's constraints, table checks and rules count of each table's rows."""
    return {name: Q.measures(spec.key, spec.required, spec.widths, GOLD_RULES[name]) for name, spec in specs.GOLD.items()}


def gold_key_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct keys of each gold table and the fact's orphans, as rows of ``(table_name, measure, value)``."""
    frames = []
    for name, spec in specs.GOLD.items():
        df = tables[name]
        frames.append(Q.distinct_keys(df, spec.key).select(
            F.lit(name).alias("table_name"), F.lit("distinct").alias("measure"), F.col("keys").alias("value")))
        if spec.foreign_keys:
            orphans = Q.orphan_violations_all(df, name, {
                column: (tables[parent], parent_column)
                for column, (parent, parent_column) in spec.foreign_keys.items()
            })
            frames.append(orphans.select(
                "table_name", F.concat(F.lit("orphan:"), "column_name").alias("measure"),
                F.col("violations").alias("value"),
            ))
    return union_all(frames)


def gold_validation(tables: dict[str, DataFrame], measured: Measured) -> tuple[list[tuple], list[tuple]]:
    """Constraint violations and the 13 audit rows of the gold layer, in one job.

    What concerns single rows was ``measured`` (``gold_measures``) when the tables were written.
    Their keys are read again: each table's distinct ones are counted, and a primary key is
    broken when its non-NULL values outnumber its distinct values. The foreign
    keys take one more pass over the fact, pre-aggregated per key. Returns
    ``(violations, audit)``: violations as ``(table, constraint, column,
    count)`` tuples with a count above zero, audit rows as ``(layer, table,
    check, error_count, severity)``.
    """
    values = {(r.table_name, r.measure): r.value for r in gold_key_counts(tables).collect()}

    def severity(count: int, bad: str) -> str:
        return "PASS" if count == 0 else bad

    violations: list[tuple] = []
    audit: list[tuple] = []
    for name, spec in specs.GOLD.items():
        v = {**measured[name], **{m: n for (t, m), n in values.items() if t == name}}
        non_null = v[f"non_null:{spec.key}"]
        violations += [(name, "NOT_NULL", c, v[f"null:{c}"]) for c in spec.required
                       if v[f"null:{c}"]]
        violations += [(name, "MAX_LENGTH", c, v[f"long:{c}"]) for c in spec.widths
                       if v[f"long:{c}"]]
        if spec.primary_key and non_null > v["distinct"]:
            violations.append((name, "PRIMARY_KEY", spec.primary_key,
                               non_null - v["distinct"]))
        violations += [(name, "FOREIGN_KEY", c, v[f"orphan:{c}"]) for c in spec.foreign_keys
                       if v[f"orphan:{c}"]]
        empty = 1 if v["rows"] == 0 else 0
        nulls = v["rows"] - non_null
        repeats = v["rows"] - v["distinct"]
        audit += [
            ("gold", name, Q.INSERT_VALUE_CHECK, empty, severity(empty, "CRITICAL")),
            ("gold", name, Q.NULL_VALUE_CHECK, nulls, severity(nulls, "WARNING")),
            ("gold", name, Q.DUPLICATE_KEY_CHECK, repeats, severity(repeats, "WARNING")),
        ]
        audit += [("gold", name, r.name, v[Q.broken(i, r)], severity(v[Q.broken(i, r)], r.severity))
                  for i, r in enumerate(GOLD_RULES[name])]
    return violations, audit


def _gold_tables(star: Star) -> dict[str, DataFrame]:
    return {
        "dim_customers": star.dim_customers,
        "dim_products": star.dim_products,
        "fact_sales": star.fact_sales,
    }


# ------------------------------------------------------------------- reports

def _bronze_check(spark: SparkSession, root: str, check: str) -> DataFrame:
    feeds = read_feeds(spark, root, split=False)
    return union_all([
        Q.audit_table(feeds[name], "bronze", name, spec.key, [check])
        for name, spec in specs.BRONZE.items()
    ])


def check_not_empty(spark: SparkSession, root: str) -> DataFrame:
    """INSERT_VALUE_CHECK of every raw feed: an empty table is critical."""
    return _bronze_check(spark, root, Q.INSERT_VALUE_CHECK)


def check_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """NULL_VALUE_CHECK of every raw feed: rows with a NULL key."""
    return _bronze_check(spark, root, Q.NULL_VALUE_CHECK)


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """DUPLICATE_KEY_CHECK of every raw feed: rows minus distinct non-NULL keys."""
    return _bronze_check(spark, root, Q.DUPLICATE_KEY_CHECK)


def audit_table(spark: SparkSession, root: str) -> DataFrame:
    """Table checks on a silver key and two raw keys."""
    star = build_star(spark, root)
    return union_all([
        Q.audit_table(star.silver["crm_cust_info"], "silver", "crm_cust_info", "cst_id"),
        Q.audit_table(star.raw["crm_cust_info"], "bronze", "crm_cust_info", "cst_key"),
        Q.audit_table(star.raw["crm_sales_details"], "bronze", "crm_sales_details", "sls_prd_key"),
    ])


# Caller-given rules over raw sales, as an example of ad-hoc auditing.
RAW_SALES_RULES = [
    Rule("NEGATIVE_QUANTITY", "sls_quantity < 0", "WARNING"),
    Rule("MISSING_PRICE", "sls_price IS NULL", "CRITICAL"),
    Rule("ZERO_ORDER_DATE", "sls_order_dt = 0", "WARNING"),
]


def audit_rules(spark: SparkSession, root: str) -> DataFrame:
    """Caller-given rules over raw sales, all evaluated in one scan."""
    sales = read_table(spark, root, "crm_sales_details")
    return Q.audit_rules(sales, "bronze", "crm_sales_details", RAW_SALES_RULES)


def rule_product_dates(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_PRODUCT_DATE on raw and on rebuilt product history."""
    star = build_star(spark, root)
    return union_all([
        Q.audit_rules(star.raw["crm_prd_info"], "bronze", "crm_prd_info", [PRODUCT_DATE_RULE]),
        Q.audit_rules(star.silver["crm_prd_info"], "silver", "crm_prd_info", [PRODUCT_DATE_RULE]),
    ])


def rule_sales_consistency(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_SALES before and after the sales repairs."""
    star = build_star(spark, root)
    name = "crm_sales_details"
    return union_all([
        Q.audit_rules(star.raw[name], "bronze", name, [SALES_CONSISTENCY_RULE]),
        Q.audit_rules(star.silver[name], "silver", name, [SALES_CONSISTENCY_RULE]),
    ])


def rule_sales_dates(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_DATE_SALES: silver lines shipped before they were ordered."""
    star = build_star(spark, root)
    name = "crm_sales_details"
    return Q.audit_rules(star.silver[name], "silver", name, [SALES_DATES_RULE])


def rule_birthdate(spark: SparkSession, root: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """INVALID_BIRTHDATE on raw and on cleaned demographics."""
    star = build_star(spark, root, as_of)
    name = "erp_cust_az12"
    rule = birthdate_rule(as_of)
    return union_all([
        Q.audit_rules(star.raw[name], "bronze", name, [rule]),
        Q.audit_rules(star.silver[name], "silver", name, [rule]),
    ])


def rule_gender_domain(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_GENDER on the customer dimension and on decoded CRM genders."""
    star = build_star(spark, root)
    decoded = star.silver["crm_cust_info"].select(F.col("cst_gndr").alias("gender"))
    return union_all([
        Q.audit_rules(star.dim_customers, "gold", "dim_customers", [GENDER_DOMAIN_RULE]),
        Q.audit_rules(decoded, "silver", "crm_cust_info", [GENDER_DOMAIN_RULE]),
    ])


def rule_cost(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_COST: current products with a negative cost."""
    return Q.audit_rules(build_star(spark, root).dim_products, "gold", "dim_products", [COST_RULE])


def rule_shipping_date(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_SHIPPING_DATE: fact rows shipped before their order date."""
    fact = build_star(spark, root).fact_sales
    return Q.audit_rules(fact, "gold", "fact_sales", [SHIPPING_DATE_RULE])


def rule_sales_amount(spark: SparkSession, root: str) -> DataFrame:
    """INVALID_SALES_AMOUNT: fact amounts that differ from quantity times decimal price."""
    fact = build_star(spark, root).fact_sales
    return Q.audit_rules(fact, "gold", "fact_sales", [SALES_AMOUNT_RULE])


def enforce_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NOT_NULL violations of every required star-schema column."""
    tables = _gold_tables(build_star(spark, root))
    return union_all([
        Q.null_violations(tables[name], name, spec.required) for name, spec in specs.GOLD.items()
    ])


def enforce_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """PRIMARY_KEY violations of both dimensions."""
    star = build_star(spark, root)
    return union_all([
        Q.key_violations(star.dim_customers, "dim_customers", "customer_key"),
        Q.key_violations(star.dim_products, "dim_products", "product_key"),
    ])


def enforce_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """FOREIGN_KEY violations of the fact's product and customer keys."""
    tables = _gold_tables(build_star(spark, root))
    return Q.orphan_violations_all(tables["fact_sales"], "fact_sales", {
        column: (tables[parent], parent_col)
        for column, (parent, parent_col) in specs.FACT_SALES.foreign_keys.items()
    })


def enforce_max_length(spark: SparkSession, root: str) -> DataFrame:
    """MAX_LENGTH violations of raw text (50) and of the star schema's widths."""
    star = build_star(spark, root)
    frames = [
        Q.length_violations(star.raw[name], name, spec.widths) for name, spec in specs.BRONZE.items()
    ]
    tables = _gold_tables(star)
    frames += [
        Q.length_violations(tables[name], name, spec.widths) for name, spec in specs.GOLD.items()
    ]
    return union_all(frames)


# --------------------------------------------------------------- reference SQL
# DuckDB SQL that states the audit results of the raw feed tables.

def table_check_sql(layer: str, table: str, source: str, key: str, check: str) -> str:
    """One table check as a one-row DuckDB SELECT."""
    if check == Q.INSERT_VALUE_CHECK:
        count, bad = "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", "CRITICAL"
    elif check == Q.NULL_VALUE_CHECK:
        count, bad = f"count(*) FILTER (WHERE {key} IS NULL)", "WARNING"
    else:
        count, bad = f"count(*) - count(DISTINCT {key})", "WARNING"
    return (
        f"SELECT '{layer}' AS layer_name, '{table}' AS table_name, '{check}' AS check_name, "
        f"CAST({count} AS BIGINT) AS error_count, "
        f"CASE WHEN {count} = 0 THEN 'PASS' ELSE '{bad}' END AS severity FROM {source}"
    )


def rule_sql(layer: str, table: str, source: str, rule: Rule) -> str:
    """One business rule as a one-row DuckDB SELECT."""
    count = f"count(*) FILTER (WHERE {rule.violation})"
    return (
        f"SELECT '{layer}' AS layer_name, '{table}' AS table_name, '{rule.name}' AS check_name, "
        f"CAST({count} AS BIGINT) AS error_count, "
        f"CASE WHEN {count} = 0 THEN 'PASS' ELSE '{rule.severity}' END AS severity FROM {source}"
    )


def union_sql(selects: list[str]) -> str:
    """SELECT statements joined by UNION ALL."""
    return "\nUNION ALL\n".join(selects)


def bronze_audit_sql() -> list[str]:
    """One SELECT per raw-layer table check."""
    return [
        table_check_sql("bronze", name, name, spec.key, check)
        for name, spec in specs.BRONZE.items() for check in Q.ALL_TABLE_CHECKS
    ]


SILVER_SOURCES = {
    "crm_prd_info": "silver_products",
    "crm_sales_details": "silver_sales",
    "erp_cust_az12": "silver_demographics",
}
GOLD_SOURCES = {
    "dim_customers": "gold_dim_customers",
    "dim_products": "gold_dim_products",
    "fact_sales": "gold_fact_sales",
}


CHECK_NOT_EMPTY_SQL = union_sql([
    table_check_sql("bronze", n, n, s.key, Q.INSERT_VALUE_CHECK) for n, s in specs.BRONZE.items()
])
CHECK_NULL_KEYS_SQL = union_sql([
    table_check_sql("bronze", n, n, s.key, Q.NULL_VALUE_CHECK) for n, s in specs.BRONZE.items()
])
CHECK_DUPLICATE_KEYS_SQL = union_sql([
    table_check_sql("bronze", n, n, s.key, Q.DUPLICATE_KEY_CHECK) for n, s in specs.BRONZE.items()
])


AUDIT_RULES_SQL = union_sql([
    rule_sql("bronze", "crm_sales_details", "crm_sales_details", r) for r in RAW_SALES_RULES
])
