"""Tab-delimited incident reports.

Fields: 1 X, 2 Y (State Plane feet), 3 TIME, 4 ADDRESS, 5 OFFENSE,
6 DATE, 7 TRACT, and in the geocoded feed 8 LAT, 9 LON (degrees).
Fields are counted after dropping trailing empty ones; a report needs at
least 5 (9 for the geocoded feed) and extra fields are ignored.  There is
no quoting.  Text values used for comparison are trimmed of characters
U+0000-U+0020; offenses are also lower-cased.  A header line is a line
like any other: it simply fails every offense test.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.fields import (field, plain_decimal, split_tabs,
                                        trim_control)
from fieldwork.operators.rows import project_once

# Counted fields a report needs, in the plain and the geocoded feed.
MIN_FIELDS = 5
MIN_GEOCODED_FIELDS = 9
# Names of fields 3-7, kept as raw text.
RAW_FIELDS = ("time", "street", "offense", "date", "tract")
# The normalised offense field of a header line.
HEADER_OFFENSE = "offense"


def parse_reports(lines: DataFrame, geocoded: bool = False,
                  keep: Sequence[str] = ("row_id",),
                  fields: Collection[str] | None = None) -> DataFrame:
    """Every line parsed once, whatever its number of fields.

    Columns: ``keep``, n_fields, the raw fields f1..f7 (f1..f9 for the
    geocoded feed, NULL past the end), offense (trimmed, lower-cased),
    x, y (finite plain decimals or NULL), street, date (trimmed), tract
    (trimmed, NULL when absent or empty) and, for the geocoded feed, lat,
    lon (trimmed text) and ``latlon_ok``.  The line is split once and each
    field trimmed once (see :func:`fieldwork.operators.rows.project_once`).
    That also keeps Spark from dropping columns nobody reads, so callers that
    need few of them name these in ``fields``; n_fields is always there.
    """
    width = MIN_GEOCODED_FIELDS if geocoded else len(RAW_FIELDS) + 2
    split = project_once(lines, *keep, split_tabs("line").alias("_f"))
    f = F.col("_f")
    tract = trim_control(field(f, 7))
    cols = {**{f"f{i}": field(f, i) for i in range(1, width + 1)},
            "offense": F.lower(trim_control(field(f, 5))),
            "x": plain_decimal(field(f, 1)),
            "y": plain_decimal(field(f, 2)),
            "street": trim_control(field(f, 4)),
            "date": trim_control(field(f, 6)),
            "tract": F.when(tract != "", tract)}
    if geocoded:
        cols |= {"lat": trim_control(field(f, 8)),
                 "lon": trim_control(field(f, 9)),
                 "latlon_ok": (plain_decimal(field(f, 8)).isNotNull()
                               & plain_decimal(field(f, 9)).isNotNull())}
    return project_once(split, *keep, F.size(f).alias("n_fields"),
                        *[c.alias(name) for name, c in cols.items()
                          if fields is None or name in fields])


def ingest(lines: DataFrame, geocoded: bool = False) -> DataFrame:
    """Typed reports: id, x, y, then the raw text fields.

    Rows with too few counted fields are skipped (see :func:`short_lines`).
    x and y are finite plain decimals or NULL; the other fields are raw,
    untrimmed text, NULL when the line is shorter.
    """
    need = MIN_GEOCODED_FIELDS if geocoded else MIN_FIELDS
    names = RAW_FIELDS + (("lat", "lon") if geocoded else ())
    return (parse_reports(lines, geocoded)
            .filter(F.col("n_fields") >= need)
            .select("row_id", "x", "y",
                    *[F.col(f"f{i + 3}").alias(n) for i, n in enumerate(names)]))


def short_lines(lines: DataFrame, geocoded: bool = False) -> DataFrame:
    """Lines skipped for having too few fields: (row_id, n_fields, line)."""
    need = MIN_GEOCODED_FIELDS if geocoded else MIN_FIELDS
    return (parse_reports(lines, geocoded, keep=("row_id", "line"))
            .filter(F.col("n_fields") < need)
            .select("row_id", "n_fields", "line"))


def analysis_view(lines: DataFrame, geocoded: bool = False,
                  fields: Sequence[str] | None = None) -> DataFrame:
    """Normalised reports with enough fields, for counting and proximity work.

    Columns: row_id, offense, x, y, street, date, tract and, for the
    geocoded feed, lat, lon and latlon_ok (see :func:`parse_reports`), or
    only those named in ``fields``; the others are then not parsed, and
    without row_id the lines need no id.
    """
    need = MIN_GEOCODED_FIELDS if geocoded else MIN_FIELDS
    if fields is None:
        fields = ["row_id", "offense", "x", "y", "street", "date", "tract"]
        if geocoded:
            fields += ["lat", "lon", "latlon_ok"]
    parsed = parse_reports(lines, geocoded, [c for c in fields if c == "row_id"], fields)
    return parsed.filter(F.col("n_fields") >= need).select(*fields)


def line_class(geocoded: bool = False) -> Column:
    """Class of a parsed line, the first that applies: header, short,
    bad_xy, bad_latlon (geocoded feed only) or ok."""
    need = MIN_GEOCODED_FIELDS if geocoded else MIN_FIELDS
    header = F.coalesce((F.col("f1") == "X") & (F.col("f5") == "OFFENSE"), F.lit(False))
    cls = (F.when(header, "header")
           .when(F.col("n_fields") < need, "short")
           .when(F.col("x").isNull() | F.col("y").isNull(), "bad_xy"))
    if geocoded:
        cls = cls.when(~F.col("latlon_ok"), "bad_latlon")
    return cls.otherwise("ok")


def without_headers(view: DataFrame) -> DataFrame:
    """Drop header lines, recognised by their offense field."""
    return view.filter(F.col("offense") != HEADER_OFFENSE)


def with_offense(view: DataFrame, offenses) -> DataFrame:
    """Keep rows whose normalised offense is one of ``offenses``."""
    wanted = [o.strip().lower() for o in ([offenses] if isinstance(offenses, str) else offenses)]
    return view.filter(F.col("offense").isin(*wanted))
