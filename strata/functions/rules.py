"""Cleansing rules as Column -> Column functions.

Every rule is a composition of Spark built-ins, so it runs inside
whole-stage code generation and needs no Python at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

UNKNOWN = "N/A"

# Code tables of the cleansed layer (code after trim and upper-casing -> label).
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}
COUNTRY_UNKNOWN = "n/a"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnLike) -> Column:
    """Comparison form of text keys: upper-cased, trailing spaces removed.

    Text keys are matched, grouped and ordered on this form, so that
    ``'ab '`` and ``'AB'`` are the same key while outputs keep the original.
    """
    return F.upper(F.rtrim(_col(c)))


def decode(c: ColumnLike, codes: Mapping[str, str], default: str | None = UNKNOWN,
           passthrough: bool = False) -> Column:
    """Decode a code column: trim spaces, upper-case, look up ``codes``.

    Unknown codes and nulls give ``default``; with ``passthrough`` they give
    the trimmed value itself instead (null and blank still give ``default``).
    """
    trimmed = F.trim(_col(c))
    key = F.upper(trimmed)
    out = None
    for code, label in codes.items():
        cond = key == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if passthrough:
        blank = trimmed.isNull() | (trimmed == F.lit(""))
        out = out.when(blank, F.lit(default)).otherwise(trimmed)
    else:
        out = out.otherwise(F.lit(default))
    return out


def standardize_country(c: ColumnLike) -> Column:
    """Country codes to names; blank or null to ``n/a``; other names trimmed."""
    return decode(c, COUNTRY_CODES, default=COUNTRY_UNKNOWN, passthrough=True)


def extract_category_id(raw_key: ColumnLike) -> Column:
    """Characters 1-5 of a raw product key with ``-`` replaced by ``_``."""
    return F.replace(F.substring(_col(raw_key), 1, 5), F.lit("-"), F.lit("_"))


def extract_product_number(raw_key: ColumnLike) -> Column:
    """The raw product key from character 7 on (empty when shorter)."""
    return F.substr(_col(raw_key), F.lit(7))


def fill_default(c: ColumnLike, value) -> Column:
    """Null becomes ``value``; other values pass unchanged."""
    return F.coalesce(_col(c), F.lit(value))


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """The date of integer year, month and day parts; null when the parts do
    not name a real calendar day (month 13, February 30, ...).

    Conditions are evaluated left to right and stop at the first false, so
    ``make_date`` only ever sees valid parts.
    """
    valid = (year.between(1, 9999) & month.between(1, 12) & (day >= 1) &
             (day <= F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))))
    return F.when(valid, F.make_date(year, month, day))


def parse_int_date(c: ColumnLike) -> Column:
    """A ``yyyyMMdd`` integer to a date.

    Null, 0, anything not exactly eight characters as decimal text and
    impossible calendar days such as 20230231 give null. The parts are
    taken by integer arithmetic, so no text is formatted or parsed per value.
    """
    col = _col(c)
    year = F.floor(col / 10000).cast("int")
    month = (F.floor(col / 100) % 100).cast("int")
    day = (col % 100).cast("int")
    return F.when(col.between(10000000, 99999999), date_from_parts(year, month, day))


def parse_iso_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date; null unless it is exactly that form
    and names a real calendar day."""
    col = _col(c)
    parts = [F.substring(col, 1, 4), F.substring(col, 6, 2), F.substring(col, 9, 2)]
    year, month, day = [p.cast("int") for p in parts]
    return F.when(col.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_from_parts(year, month, day))


def repair_sales(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Line amount: quantity x |price| when the raw amount is missing,
    not positive or inconsistent; otherwise the raw amount.

    A comparison with a null product is unknown and keeps the raw amount.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def repair_price(sales: ColumnLike, quantity: ColumnLike, price: ColumnLike) -> Column:
    """Unit price: the raw price when positive, else raw amount / quantity
    truncated toward zero (null when quantity is 0 or a value is null)."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = F.call_function("div", s, F.nullif(q, F.lit(0))).cast("int")
    return F.when(p > 0, p).otherwise(derived)


def strip_prefix(c: ColumnLike, prefix: str) -> Column:
    """Remove one leading ``prefix`` (any letter case)."""
    col = _col(c)
    return F.when(F.upper(col).startswith(prefix.upper()),
                  F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def null_after(c: ColumnLike, limit: dt.date) -> Column:
    """Dates later than ``limit`` become null; the limit itself stays."""
    col = _col(c)
    return F.when(col > F.lit(limit), F.lit(None).cast("date")).otherwise(col)


def remove_separator(c: ColumnLike, sep: str = "-") -> Column:
    """Remove every ``sep`` from a text column."""
    return F.replace(_col(c), F.lit(sep), F.lit(""))


def prefer_source(primary: ColumnLike, fallback: ColumnLike, unknown: str = UNKNOWN) -> Column:
    """The primary value unless it is ``unknown``; then the fallback; then ``unknown``."""
    p = _col(primary)
    return F.when(p != F.lit(unknown), p).otherwise(F.coalesce(_col(fallback), F.lit(unknown)))


def leading_spaces(c: ColumnLike) -> Column:
    """True when text starts with a space (U+0020); null for null text.

    This is where a value differs from its trimmed form once trailing
    spaces are ignored in the comparison.
    """
    return _col(c).startswith(" ")


def audit_stamp(as_of: dt.date) -> Column:
    """The load stamp of a run: ``as_of`` at 00:00:00 UTC, as a timestamp."""
    stamp = dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(stamp.timestamp())))
