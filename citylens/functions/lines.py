"""Parsing delivered raw price lines (``city_id;product_id;price``) with Spark's own functions.

A line is valid when, after dropping one leading byte-order mark, it splits on
';' into exactly three fields which, with surrounding spaces removed, are two
integer ids (an optional '-' and 1 to 18 ASCII digits) and a price (ASCII
digits with at most one '.', at least one digit, no sign, no exponent, below
10^15).  Everything else -- empty lines, repeated headers, decimal commas, NaN,
negative prices, unit suffixes, tabs, NUL characters, junk -- is invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z anchors at the very end, so a trailing line break does not pass.
_ID = r"^ *-?[0-9]{1,18} *\z"
_PRICE = r"^ *([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
_MAX_INT_DIGITS = 15


def line_text(line: Column | str) -> Column:
    """The line with one leading U+FEFF removed."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "^\ufeff", "")


def line_fields(line: Column | str) -> Column:
    """The fields of a line split on ';', trailing empty fields kept."""
    return F.split(line_text(line), ";", -1)


def is_valid_line(line: Column | str) -> Column:
    """True when the line parses as ``city_id;product_id;price`` under the rule above."""
    f = line_fields(line)
    # get() yields NULL past the end, so short lines never raise under ANSI mode.
    a, b, c = F.get(f, 0), F.get(f, 1), F.get(f, 2)
    int_part = F.regexp_replace(F.regexp_extract(F.trim(c), r"^([0-9]*)", 1), "^0+", "")
    return (F.coalesce(
        (F.size(f) == 3)
        & a.rlike(_ID) & b.rlike(_ID) & c.rlike(_PRICE)
        & (F.length(int_part) <= _MAX_INT_DIGITS), F.lit(False)))


def parsed_columns(line: Column | str) -> list[Column]:
    """``city_id``, ``product_id`` and ``price`` of a valid line (the double nearest the decimal text)."""
    f = line_fields(line)
    return [F.trim(F.get(f, 0)).try_cast("long").alias("city_id"),
            F.trim(F.get(f, 1)).try_cast("long").alias("product_id"),
            F.trim(F.get(f, 2)).try_cast("double").alias("price")]


def text_fields(line: Column | str) -> Column:
    """The struct of text fields ``city_id``, ``product_id``, ``price`` that open a line; quotes may enclose a field."""
    return F.from_csv(line_text(line), "city_id string, product_id string, price string", {"sep": ";"})


def typed_fields(fields: str) -> list[Column]:
    """The three fields of ``text_fields`` as numbers, each NULL on its own where it is none.

    An id is digits with an optional sign, a price a decimal number with optional
    sign, fraction, exponent and surrounding spaces.
    """
    def number(name: str, pattern: str, kind: str) -> Column:
        text = F.col(f"{fields}.{name}")
        return F.when(text.rlike(pattern), F.trim(text).try_cast(kind)).alias(name)

    whole, decimal = r"^[+-]?[0-9]+\z", r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
    return [number("city_id", whole, "long"), number("product_id", whole, "long"), number("price", decimal, "double")]


def file_date(file_name: Column | str) -> Column:
    """The delivery date written as YYYYMMDD right after ``rs_price_`` in a file name, or NULL."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    digits = F.regexp_extract(c, r"rs_price_([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_timestamp(digits, F.lit("yyyyMMdd"))).cast("date")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
