"""Estimating queries against exact answers computed by brute force."""

import math
import os

import duckdb
import pytest

from kiln.plans import exploration
from oracle import TABLES


def duck(root):
    con = duckdb.connect()
    for table in TABLES:
        path = os.path.join(root, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def close_enough(estimate, exact):
    return abs(estimate - exact) <= 2 if exact < 40 else abs(estimate - exact) <= 0.05 * exact


@pytest.fixture(params=["sample", "odd"])
def root(request, sample_dir, odd_dir):
    return sample_dir if request.param == "sample" else odd_dir


def test_column_profile_estimates(spark, root):
    got = {(r.table_name, r.column_name): r
           for r in exploration.approx_column_profile(spark, root).collect()}
    con = duck(root)
    from kiln import specs

    for name, spec in specs.BRONZE.items():
        for field in spec.schema.fields:
            c = field.name
            rows, nulls, distinct, low, high = con.execute(
                f"SELECT count(*), count(*) - count({c}), count(DISTINCT {c}), "
                f"CAST(min({c}) AS VARCHAR), CAST(max({c}) AS VARCHAR) FROM {name}").fetchone()
            row = got[(name, c)]
            assert (row.rows, row.nulls) == (rows, nulls)
            assert close_enough(row.distinct_estimate, distinct), (name, c)
            if field.dataType.simpleString() != "double":
                assert (row.min_value, row.max_value) == (low, high), (name, c)


def test_preview_rows_come_from_their_tables(spark, sample_dir):
    from kiln import specs
    from kiln.sources.tables import read_table

    rows = exploration.preview_rows(spark, sample_dir).collect()
    for table, wanted in exploration.PREVIEW_ROWS.items():
        chosen = [r for r in rows if r.source == table]
        columns = specs.BRONZE[table].columns
        source = [tuple(r) for r in read_table(spark, sample_dir, table).collect()]
        assert len(chosen) == min(wanted, len(source))
        for r in chosen:
            values = tuple(r[c] for c in columns)
            assert source.count(values) >= sum(
                1 for o in chosen if tuple(o[c] for c in columns) == values)
