"""Expressions for tab-delimited records and their numeric fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020, the set that Java's String.trim removes.
CONTROL_OR_SPACE = "".join(chr(i) for i in range(0x21))
# A plain decimal number: sign, digits, optional fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_control(text: str | Column) -> Column:
    """Trim characters U+0000-U+0020 at both ends (not just spaces)."""
    return F.btrim(_col(text), F.lit(CONTROL_OR_SPACE))


def split_tabs(line: str | Column) -> Column:
    """Split on TAB; trailing empty fields are dropped before counting."""
    return F.split(F.regexp_replace(_col(line), r"\t+\z", ""), "\t", -1)


def field(fields: Column, number: int) -> Column:
    """1-based field of a split record; NULL when the record is shorter."""
    return F.get(fields, number - 1)


def plain_decimal(text: str | Column, trimmed: bool = False) -> Column:
    """Text, trimmed unless ``trimmed``, read as a finite plain decimal, else NULL.

    Thousands separators, ``NaN``, ``Infinity``, hexadecimal and type
    suffixes are all rejected; so is a value that overflows to infinity.
    """
    t = _col(text) if trimmed else trim_control(text)
    v = F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def xml_escape(text: str | Column) -> Column:
    """Escape the five XML special characters, ampersand first."""
    c = _col(text)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"),
                        ('"', "&quot;"), ("'", "&apos;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c


def year_of_date(text: str | Column) -> Column:
    """Year of an incident date written M/D/YYYY, YYYY-MM-DD or M/D/YY.

    Two-digit years are read as 20YY.  Anything else gives NULL.
    """
    d = trim_control(text)
    long_us = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{4})\z"
    iso = r"^([0-9]{4})-[0-9]{2}-[0-9]{2}\z"
    short_us = r"^[0-9]{1,2}/[0-9]{1,2}/([0-9]{2})\z"
    return (F.when(d.rlike(long_us), F.regexp_extract(d, long_us, 1).cast("int"))
            .when(d.rlike(iso), F.regexp_extract(d, iso, 1).cast("int"))
            .when(d.rlike(short_us),
                  F.regexp_extract(d, short_us, 1).cast("int") + F.lit(2000)))


def date_of_report(text: str | Column) -> Column:
    """Calendar date of an incident date written M/D/YYYY, YYYY-MM-DD or
    M/D/YY (two-digit years are 20YY); NULL for other shapes and for
    impossible dates such as 2/30/17."""
    d = trim_control(text)
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}|[0-9]{4})\z"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    is_us, is_iso = d.rlike(us), d.rlike(iso)
    us_year = F.regexp_extract(d, us, 3)
    year = (F.when(is_us & (F.length(us_year) == 2), us_year.cast("int") + F.lit(2000))
            .when(is_us, us_year.cast("int"))
            .when(is_iso, F.regexp_extract(d, iso, 1).cast("int")))
    month = (F.when(is_us, F.regexp_extract(d, us, 1).cast("int"))
             .when(is_iso, F.regexp_extract(d, iso, 2).cast("int")))
    day = (F.when(is_us, F.regexp_extract(d, us, 2).cast("int"))
           .when(is_iso, F.regexp_extract(d, iso, 3).cast("int")))
    return F.try_to_date(F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd")


def hour_of_time(text: str | Column) -> Column:
    """Hour of an incident time written HHMM or H:MM (or HH:MM), else NULL.

    The hour must be 0-23 and the minutes 0-59.
    """
    t = trim_control(text)
    pattern = r"^([0-9]{1,2}):?([0-9]{2})\z"
    hour = F.regexp_extract(t, pattern, 1)
    minute = F.regexp_extract(t, pattern, 2)
    colon_or_four = t.contains(":") | (F.length(t) == 4)
    ok = t.rlike(pattern) & colon_or_four
    h, m = F.when(ok, hour.cast("int")), F.when(ok, minute.cast("int"))
    return F.when((h <= 23) & (m <= 59), h)
