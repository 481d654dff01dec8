"""Compare a Spark query with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

# Load-time columns hold the time of the run and are never compared.
UNCOMPARED = {"dwh_created_at", "dwh_registered_at"}
TABLES = (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "sales_feed_lines",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def normalise(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def duckdb_rows(sql: str, root: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    missing = [c for c in columns if c not in names]
    if missing:
        raise AssertionError(f"reference SQL lacks columns {missing}")
    index = [names.index(c) for c in columns]
    rows = [tuple(normalise(r[i]) for i in index) for r in result.fetchall()]
    return sorted(rows, key=_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    columns = [c for c in df.columns if c not in UNCOMPARED]
    rows = [tuple(normalise(v) for v in r) for r in df.select(*columns).collect()]
    return columns, sorted(rows, key=_key)


def compare(df, sql: str, root: str) -> tuple[bool, str]:
    columns, got = spark_rows(df)
    want = duckdb_rows(sql, root, columns)
    if got == want:
        return True, f"{len(got)} rows"
    extra = [r for r in got if r not in set(want)][:3]
    missing = [r for r in want if r not in set(got)][:3]
    return False, (f"spark {len(got)} rows, reference {len(want)} rows; "
                   f"only in spark {extra}; only in reference {missing}")
