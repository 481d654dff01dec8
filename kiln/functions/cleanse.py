"""Column-level cleansing rules of the warehouse.

Every function takes and returns ``pyspark.sql.Column`` objects built only
from built-in expressions, so Catalyst can fold, push down and code-generate
them. None of them reads the clock: dates such as ``as_of`` are parameters.

A few rules look obvious but have exact semantics that the plain Spark
spelling gets wrong; each docstring states the rule that is implemented.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

# Sentinel for ``decode(on_other=KEEP)``: keep the (trimmed) input value.
KEEP = "__keep__"

# Code tables of the silver layer, as (raw code after trim and upper-case, label).
MARITAL_STATUS_CODES = {"M": "Married", "S": "Single"}
CRM_GENDER_CODES = {"M": "Male", "F": "Female"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Country codes are matched case-sensitively on the trimmed text.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

NOT_AVAILABLE = "n/a"

# What counts as a number in a feed. Spark's cast also takes Java's type suffixes, as in 50d or 1f.
NUMBER = r"(?i)^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: ColumnOrName) -> Column:
    """The number that a text spells out; NULL for any other text."""
    return F.when(_col(c).rlike(NUMBER), _col(c).try_cast(T.DoubleType()))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and inner spaces stay."""
    return F.trim(_col(c))


def decode(
    c: ColumnOrName,
    mapping: Mapping[str, str],
    *,
    on_null: str | None = None,
    on_blank: str | None = KEEP,
    on_other: str | None = None,
    fold_case: bool = True,
) -> Column:
    """Translate a raw code through ``mapping``.

    The raw value is trimmed of spaces (and upper-cased when ``fold_case``)
    before lookup. A NULL input gives ``on_null``; a value that is empty after
    trimming gives ``on_blank`` (``KEEP`` means: treat it like any other
    unknown value); an unknown value gives ``on_other``, where ``KEEP``
    returns the trimmed input unchanged in case.
    """
    raw = _col(c)
    trimmed = F.trim(raw)
    probe = F.upper(trimmed) if fold_case else trimmed

    def value(v: str | None, default: Column | None = None) -> Column:
        if v == KEEP:
            return trimmed if default is None else default
        return F.lit(v).cast(T.StringType())

    other = value(on_other)
    expr = F.when(raw.isNull(), value(on_null))
    if on_blank != KEEP:
        expr = expr.when(trimmed == "", value(on_blank))
    for code, label in mapping.items():
        expr = expr.when(probe == code, F.lit(label))
    return expr.otherwise(other)


def decode_marital_status(c: ColumnOrName) -> Column:
    """M is Married, S is Single, NULL is n/a, anything else (blank too) NULL."""
    return decode(c, MARITAL_STATUS_CODES, on_null=NOT_AVAILABLE)


def decode_crm_gender(c: ColumnOrName) -> Column:
    """M is Male, F is Female, NULL is n/a, anything else (blank, 'Male') NULL."""
    return decode(c, CRM_GENDER_CODES, on_null=NOT_AVAILABLE)


def decode_product_line(c: ColumnOrName) -> Column:
    """M Mountain, R Road, S Other Sales, T Touring; everything else 'N/A'."""
    return decode(c, PRODUCT_LINE_CODES, on_null="N/A", on_other="N/A")


def decode_erp_gender(c: ColumnOrName) -> Column:
    """F or FEMALE is Female, M or MALE is Male; everything else n/a."""
    return decode(c, ERP_GENDER_CODES, on_null=NOT_AVAILABLE, on_other=NOT_AVAILABLE)


def normalize_country(c: ColumnOrName) -> Column:
    """DE Germany, US/USA United States, NULL or blank n/a, else trimmed text.

    Matching is case-sensitive: 'de' stays 'de'.
    """
    return decode(
        c, COUNTRY_CODES, on_null=NOT_AVAILABLE, on_blank=NOT_AVAILABLE,
        on_other=KEEP, fold_case=False,
    )


def split_key(c: ColumnOrName, width: int = 5) -> tuple[Column, Column]:
    """Split a raw product key into (category id, product number).

    The category id is the first ``width`` characters with '-' as '_'; the
    product number starts at character ``width + 2`` (empty when the key is
    shorter). Positions count characters, 1-based.
    """
    key = _col(c)
    category = F.translate(F.substring(key, 1, width), "-", "_")
    number = F.substring(key, width + 2, 2_147_483_647)
    return category, number


def default_to(c: ColumnOrName, value) -> Column:
    """Replace NULL by ``value``; every other value is kept."""
    return F.coalesce(_col(c), F.lit(value))


def eight_digits(c: ColumnOrName) -> Column:
    """True when the integer's decimal text is exactly 8 characters long."""
    raw = _col(c)
    return ((raw >= 10_000_000) & (raw <= 99_999_999)) | ((raw >= -9_999_999) & (raw <= -1_000_000))


def int_to_date(c: ColumnOrName, strict: bool = True) -> Column:
    """Read a ``yyyymmdd`` integer as a date.

    NULL, 0, or a value whose decimal text is not 8 characters long gives
    NULL. An 8-character value that is no calendar date raises an error when
    ``strict`` (failing the job, whatever the session's ANSI setting), else
    gives NULL.

    The digits are split with integer arithmetic, far cheaper per row than
    formatting and parsing text, and the rule is one flat CASE so that several
    dates in one projection still compile to compact generated code.
    """
    raw = _col(c)
    year = F.floor(raw / 10_000).cast(T.IntegerType())
    month = (F.floor(raw / 100) % 100).cast(T.IntegerType())
    day = (raw % 100).cast(T.IntegerType())
    first_of_month = F.when(
        (raw > 0) & (month >= 1) & (month <= 12), F.make_date(year, month, F.lit(1))
    )
    valid = F.coalesce((day >= 1) & (day <= F.dayofmonth(F.last_day(first_of_month))), F.lit(False))
    usable = raw.isNotNull() & eight_digits(raw)
    parsed = F.when(usable & valid, F.make_date(year, month, day))
    if strict:
        message = F.concat(F.lit("not a calendar date: "), raw.cast(T.StringType()))
        parsed = parsed.when(usable, F.raise_error(message).cast(T.DateType()))
    return parsed


def repaired_amount_exact(amount: ColumnOrName, quantity: ColumnOrName,
                          price: ColumnOrName) -> Column:
    """Repaired sales amount as an exact (double) number, before storage.

    A NULL, non-positive or inconsistent amount is replaced with
    ``abs(quantity * price)``; a NULL comparison is not an inconsistency, so
    with a NULL price a positive amount is kept.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    x = F.abs(q * p)
    return F.when(a.isNull() | (a <= 0) | (a != x), x).otherwise(a.cast(T.DoubleType()))


def to_int_half_even(c: ColumnOrName) -> Column:
    """Store a number as INT, rounding ties to even; fail when out of range."""
    rounded = F.bround(_col(c), 0)
    bad = rounded.isNotNull() & (F.abs(rounded) > 2_147_483_647)
    return F.when(bad, F.raise_error(F.lit("value out of INT range")).cast(T.IntegerType())) \
        .otherwise(rounded.cast(T.IntegerType()))


def repair_amount(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Repaired sales amount stored as INT (ties to even)."""
    return to_int_half_even(repaired_amount_exact(amount, quantity, price))


def repair_price(amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Repaired unit price.

    When quantity is neither 0 nor NULL and the price is NULL or not positive,
    the price becomes ``abs(amount div quantity)`` with integer division
    truncating toward zero (101 over 2 gives 50), read from the original
    amount. Otherwise the price is kept.
    """
    a, q, p = _col(amount), _col(quantity), _col(price)
    derived = F.abs(F.call_function("div", a, q)).cast(T.DoubleType())
    return F.when((q != 0) & (p.isNull() | (p <= 0)), derived).otherwise(p)


def to_decimal(c: ColumnOrName, precision: int = 10, scale: int = 2) -> Column:
    """Store a number as DECIMAL(precision, scale), rounding half away from zero.

    A value that does not fit fails the job, whatever the session's ANSI
    setting.
    """
    raw = _col(c)
    decimal_type = T.DecimalType(precision, scale)
    converted = raw.try_cast(decimal_type) if hasattr(raw, "try_cast") else raw.cast(decimal_type)
    return F.when(
        raw.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit("value does not fit DECIMAL: "), raw.cast("string")))
        .cast(decimal_type),
    ).otherwise(converted)


def strip_prefix(c: ColumnOrName, max_len: int = 10, n: int = 3) -> Column:
    """Cut the first ``n`` characters from values longer than ``max_len``."""
    raw = _col(c)
    return F.when(F.length(raw) > max_len, F.substring(raw, n + 1, 2_147_483_647)).otherwise(raw)


def remove_chars(c: ColumnOrName, chars: str) -> Column:
    """Remove every occurrence of each character in ``chars``."""
    return F.translate(_col(c), chars, "")


def plausible_birthdate(c: ColumnOrName, as_of: dt.date | str, max_age: int = 100) -> Column:
    """Keep a birth date unless it is after ``as_of`` or too old.

    Too old means that the whole 365-day years between the date and ``as_of``
    exceed ``max_age`` (from ``(max_age + 1) * 365`` days on).
    """
    d = _col(c)
    days = F.datediff(F.lit(as_of).cast(T.DateType()), d)
    return F.when((days >= 0) & (days < (max_age + 1) * 365), d)


def surrogate_key(c: ColumnOrName, source: str = "crm") -> Column:
    """Hashed surrogate key: lower-case hex MD5 of the id's text + ``source``.

    A NULL id gives a NULL key (``concat`` propagates NULL).
    """
    return F.md5(F.concat(_col(c).cast(T.StringType()), F.lit(source)))


def prefer(primary: ColumnOrName, fallback: ColumnOrName, unknown: str = NOT_AVAILABLE) -> Column:
    """The primary value unless NULL or ``unknown``; then the fallback; then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast(T.IntegerType()))


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(_col(d), "month")


def width_exceeded(c: ColumnOrName, width: int) -> Column:
    """True when the text, without trailing spaces, is longer than ``width``."""
    return F.length(F.rtrim(_col(c))) > width


def columns(names: Sequence[str]) -> list[Column]:
    """Column objects for a list of column names."""
    return [F.col(n) for n in names]
