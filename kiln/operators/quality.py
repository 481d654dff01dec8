"""Data-quality audits and constraint checks.

**Audits** report and never stop a load. Each returns rows of
``(layer_name, table_name, check_name, error_count, severity)``; a count of 0
is always ``PASS``. All checks of one table are aggregate columns of a single
``agg``, so a table is scanned once however many checks it has; ``inline``
turns that one row into one row per check.

**Constraints** are the rules a database would enforce on the star schema
(NOT NULL, PRIMARY KEY, FOREIGN KEY, maximum text width). Each returns rows of
``(table_name, constraint, column_name, violations)``; a layer job refuses to
publish when any count is above zero.

Counts of single rows (``measures``) can be taken while a table is written. Checks
that are given them as ``measured`` don't read the table again for them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln import specs

INSERT_VALUE_CHECK = "INSERT_VALUE_CHECK"
NULL_VALUE_CHECK = "NULL_VALUE_CHECK"
DUPLICATE_KEY_CHECK = "DUPLICATE_KEY_CHECK"


@dataclass(frozen=True)
class Rule:
    """A business rule: ``violation`` is a SQL predicate that is true for a bad row.

    Rows where the predicate is NULL are not counted. The predicate is spliced
    in as SQL, so rules are trusted configuration, never user input.
    """

    name: str
    violation: str
    severity: str = "WARNING"

    def __post_init__(self):
        if self.severity not in specs.SEVERITIES:
            raise ValueError(f"unknown severity {self.severity!r}")


def _result(layer: str, table: str, check: str, count: Column, severity_if_bad: str) -> Column:
    count = count.cast(T.LongType())
    return F.struct(
        F.lit(layer).alias("layer_name"),
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        count.alias("error_count"),
        F.when(count == 0, F.lit("PASS")).otherwise(F.lit(severity_if_bad)).alias("severity"),
    )


def measures(key: str | None = None, required: Sequence[str] = (), widths: Mapping[str, int] | None = None,
             rules: Sequence[Rule] = ()) -> dict[str, Column]:
    """What checks count of a table's single rows, as aggregates by name.

    With a ``key``, all rows and those where it isn't NULL; rows that are NULL in each ``required``
    column, that have text over its width, and that break each rule. ``count_if`` isn't used:
    Spark would add a column per condition to the rows that a write takes these counts of.
    """
    bad = lambda condition: F.count(F.when(condition, 1))
    counts = {} if key is None else {"rows": F.count(F.lit(1)), f"non_null:{key}": F.count(F.col(key))}
    counts |= {f"null:{c}": bad(F.col(c).isNull()) for c in required}
    counts |= {f"long:{c}": bad(F.length(F.rtrim(F.col(c))) > width) for c, width in (widths or {}).items()}
    return counts | {broken(i, r): bad(F.expr(r.violation)) for i, r in enumerate(rules)}


def broken(number: int, rule: Rule) -> str:
    """Name of the count of rows that break a rule; several rules of a table may have one name."""
    return f"rule {number}:{rule.name}"


def _measure(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _rows(df: DataFrame, aggregates: Mapping[str, Column], results: Sequence[Column],
          measured: Mapping[str, int] | None = None) -> DataFrame:
    """One aggregate pass over ``df``, unpivoted into one row per result.

    Values that were ``measured`` before are taken as they are; if all were, ``df`` isn't read.
    """
    known = {name: value for name, value in (measured or {}).items() if name in aggregates}
    missing = [column.alias(name) for name, column in aggregates.items() if name not in known]
    row = df.agg(*missing) if missing else df.sparkSession.range(0, 1, 1, 1)
    return row.select("*", *[F.lit(value).cast(T.LongType()).alias(name) for name, value in known.items()]) \
        .select(F.inline(F.array(*results)))


ALL_TABLE_CHECKS = (INSERT_VALUE_CHECK, NULL_VALUE_CHECK, DUPLICATE_KEY_CHECK)


def audit_table(df: DataFrame, layer: str, table: str, key: str, checks: Sequence[str] = ALL_TABLE_CHECKS,
                measured: Mapping[str, int] | None = None) -> DataFrame:
    """The table checks over one scan of ``df``.

    INSERT_VALUE_CHECK: 1 and CRITICAL when the table is empty, else 0.
    NULL_VALUE_CHECK: rows whose key is NULL (WARNING).
    DUPLICATE_KEY_CHECK: rows minus distinct non-NULL keys, exact, so every
    NULL key counts (WARNING).

    Only the requested ``checks`` are computed; the exact distinct count (a
    shuffle on the key) is skipped unless DUPLICATE_KEY_CHECK is asked for.
    """
    return audit(df, layer, table, key, checks=checks, measured=measured)


def audit_rules(df: DataFrame, layer: str, table: str, rules: Sequence[Rule],
                measured: Mapping[str, int] | None = None) -> DataFrame:
    """Count the rows violating each rule, all rules in one scan."""
    return audit(df, layer, table, rules=rules, measured=measured)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of DataFrames with the same columns, matched by name."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---------------------------------------------------------------- constraints

def _violation(table: str, constraint: str, column: str, count: Column) -> Column:
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(constraint).alias("constraint"),
        F.lit(column).alias("column_name"),
        count.cast(T.LongType()).alias("violations"),
    )


def null_violations(df: DataFrame, table: str, required: Sequence[str]) -> DataFrame:
    """NOT_NULL: rows where each required column is NULL, in one scan."""
    results = [_violation(table, "NOT_NULL", c, _measure(f"null:{c}")) for c in required]
    return _rows(df, measures(required=required), results)


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """PRIMARY_KEY: distinct non-NULL key values occurring in more than one row.

    The per-key count is combined map-side, so a hot key costs one partial
    count per task.
    """
    repeated = (
        df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    )
    return repeated.agg(F.count(F.lit(1)).alias("__n")).select(
        F.inline(F.array(_violation(table, "PRIMARY_KEY", key, F.col("__n"))))
    )


def orphan_violations(df: DataFrame, table: str, column: str, parent: DataFrame,
                      parent_column: str) -> DataFrame:
    """FOREIGN_KEY: rows whose non-NULL ``column`` has no equal key in ``parent``.

    Child keys are first counted per value (map-side combined), so only one
    row per distinct key meets the parent in the anti-join.
    """
    per_key = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("__fk")).count()
    parents = parent.select(F.col(parent_column).alias("__pk")).distinct()
    orphans = per_key.join(parents, per_key["__fk"] == parents["__pk"], "left_anti")
    return orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("__n")).select(
        F.inline(F.array(_violation(table, "FOREIGN_KEY", column, F.col("__n"))))
    )


def packed(key: Column) -> Column:
    """A key's text as bytes, in half as many if it is all hex digits, like a surrogate key.

    Different texts stay different, so packed keys can be counted and compared in their place.
    """
    text = key.cast(T.StringType())
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.unhex(F.lit("01")), digits)) \
        .otherwise(F.concat(F.unhex(F.lit("00")), text.cast(T.BinaryType())))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """The exact number of distinct non-NULL values of ``key``, as the one row of column ``keys``.

    Counted alone: in an aggregate with other measures, each key would carry theirs through the shuffle.
    """
    return df.agg(F.count_distinct(packed(F.col(key))).alias("keys"))


def orphan_violations_all(df: DataFrame, table: str,
                          foreign_keys: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """FOREIGN_KEY counts for several key columns of ``df`` from one pass over it.

    Rows are counted per value of each key (map-side combined), not per combination
    of values, of which a large table has nearly as many as rows. Only these counts
    meet the parents' keys.
    """
    def key(number: int, column: str, value: Column) -> Column:
        return F.struct(F.lit(number).alias("of"), packed(value.cast(df.schema[column].dataType)).alias("key"))

    own = F.array(*[F.when(F.col(c).isNotNull(), key(i, c, F.col(c))) for i, c in enumerate(foreign_keys)])
    counts = df.select(F.explode(own).alias("__fk")).where("__fk IS NOT NULL") \
        .groupBy(F.col("__fk.of").alias("of"), F.col("__fk.key").alias("key")).agg(F.count(F.lit(1)).alias("__rows"))
    parents = union_all([
        parent.select(key(i, column, F.col(parent_column)).alias("__pk")).select("__pk.*")
        for i, (column, (parent, parent_column)) in enumerate(foreign_keys.items())
    ])
    orphans = counts.join(parents, ["of", "key"], "left_anti")
    sums = {f"orphan:{c}": F.coalesce(F.sum(F.when(F.col("of") == i, F.col("__rows"))), F.lit(0)) for i, c in enumerate(foreign_keys)}
    return _rows(orphans, sums, [_violation(table, "FOREIGN_KEY", c, _measure(f"orphan:{c}")) for c in foreign_keys])


def audit(df: DataFrame, layer: str, table: str, key: str | None = None,
          rules: Sequence[Rule] = (), checks: Sequence[str] = ALL_TABLE_CHECKS,
          measured: Mapping[str, int] | None = None) -> DataFrame:
    """Table checks on ``key`` (if given) and business ``rules`` in one scan of ``df``."""
    aggregates, results = measures(key, rules=rules), []
    if key is not None:
        rows, non_null, distinct = _measure("rows"), _measure(f"non_null:{key}"), _measure(f"distinct:{key}")
        if DUPLICATE_KEY_CHECK in checks:
            aggregates[f"distinct:{key}"] = F.count_distinct(F.col(key))
        made = {
            INSERT_VALUE_CHECK: lambda: _result(
                layer, table, INSERT_VALUE_CHECK, F.when(rows == 0, 1).otherwise(0), "CRITICAL"),
            NULL_VALUE_CHECK: lambda: _result(
                layer, table, NULL_VALUE_CHECK, rows - non_null, "WARNING"),
            DUPLICATE_KEY_CHECK: lambda: _result(
                layer, table, DUPLICATE_KEY_CHECK, rows - distinct, "WARNING"),
        }
        results += [made[c]() for c in checks]
    results += [_result(layer, table, r.name, _measure(broken(i, r)), r.severity) for i, r in enumerate(rules)]
    return _rows(df, aggregates, results, measured)


def length_violations(df: DataFrame, table: str, widths: dict[str, int],
                      measured: Mapping[str, int] | None = None) -> DataFrame:
    """MAX_LENGTH: rows whose text, without trailing spaces, exceeds its width."""
    results = [_violation(table, "MAX_LENGTH", c, _measure(f"long:{c}")) for c in widths]
    return _rows(df, measures(widths=widths), results, measured)


class ConstraintViolation(RuntimeError):
    """Raised when a layer's tables break their constraints; nothing is published."""

    def __init__(self, violations: list[tuple]):
        self.violations = violations
        lines = ", ".join(f"{t}.{c} {k}: {n}" for t, k, c, n in violations)
        super().__init__(f"constraint violations: {lines}")
