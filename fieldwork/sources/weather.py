"""Fixed-width hourly weather observation records.

Layout (0-based, end exclusive): 4-10 USAF station, 10-15 WBAN, 15-19
year, 19-21 month, 21-23 day, 87-92 air temperature in tenths of a degree (sign and
four digits, or five digits; +9999 means missing), 92 quality code.

A record is well-formed when the line has at least 93 characters and the
temperature field has one of the two shapes.  A well-formed reading is
*valid* when it is not the +9999 sentinel and its quality code is one of
0 1 4 5 9 (the codes 2 3 6 7 mark suspect values); -9999 is valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.rows import add_once

# Temperature value meaning "no reading"; -9999 is a valid value.
MISSING_TENTHS = 9999
# Quality codes of trustworthy readings; 2, 3, 6 and 7 mark suspect ones.
GOOD_QUALITY = ("0", "1", "4", "5", "9")
# Shortest well-formed record: through the quality code at position 92.
MIN_RECORD_LENGTH = 93
_TEMPERATURE_SHAPE = r"^([+-][0-9]{4}|[0-9]{5})\z"

READING_COLUMNS = ("record_id", "station", "year", "month", "temp_tenths",
                   "quality")


def _slice(line: Column, start: int, end: int) -> Column:
    """Characters [start, end) of the line (0-based, end exclusive)."""
    return F.substring(line, start + 1, end - start)


def rejection_reason(line: str | Column = "line") -> Column:
    """'short', 'bad_temperature' or NULL for a well-formed record."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.when(F.coalesce(F.length(c), F.lit(0)) < MIN_RECORD_LENGTH,
                   F.lit("short"))
            .when(~_slice(c, 87, 92).rlike(_TEMPERATURE_SHAPE),
                  F.lit("bad_temperature")))


def record_fields(line: str | Column = "line") -> dict[str, Column]:
    """Station, year, temperature and quality code of a line known to be well-formed."""
    c = F.col(line) if isinstance(line, str) else line
    return {"station": _slice(c, 4, 15), "year": _slice(c, 15, 19),
            "temp_tenths": _slice(c, 87, 92).cast("int"), "quality": _slice(c, 92, 93)}


def parse_records(records: DataFrame, line: str = "line") -> DataFrame:
    """Add the record fields and a ``reason`` column to every row.

    Fields are NULL on malformed rows; ``reason`` is NULL on good ones.  The
    shape of a line is tested once, however many fields are used or filtered.
    """
    c = F.col(line)
    well_formed = F.col("reason").isNull()
    month_text = _slice(c, 19, 21)
    field = {name: F.when(well_formed, value).alias(name) for name, value in record_fields(c).items()}
    return add_once(records, rejection_reason(c).alias("reason")).select(
        "*",
        field["station"],
        field["year"],
        F.when(well_formed & month_text.rlike(r"^[0-9]{2}\z"),
               month_text.cast("int")).alias("month"),
        F.when(well_formed & _slice(c, 21, 23).rlike(r"^[0-9]{2}\z"),
               _slice(c, 21, 23).cast("int")).alias("day"),
        field["temp_tenths"],
        field["quality"])


def observed_day(line: str = "line") -> Column:
    """Calendar day of a record (characters 15-23), NULL unless a real date."""
    text = _slice(F.col(line), 15, 23)
    return F.try_to_date(F.when(text.rlike(r"^[0-9]{8}\z"), text), "yyyyMMdd")


def observed_time(line: str = "line") -> Column:
    """Observation time in UTC (characters 15-27), NULL unless a real date and time."""
    c = F.col(line)
    number = lambda start, end: _slice(c, start, end).try_cast("int")
    time = F.try_make_timestamp_ntz(number(15, 19), number(19, 21), number(21, 23), number(23, 25), number(25, 27), F.lit(0))
    return F.when(_slice(c, 15, 27).rlike(r"^[0-9]{12}\z"), time)


def minute_of(time: str | Column) -> Column:
    """Minutes from 1970 to a time without zone."""
    t = F.col(time) if isinstance(time, str) else time
    return F.unix_date(t.cast("date")).cast("long") * 1440 + F.hour(t) * 60 + F.minute(t)


def is_within(latitude: float, longitude: float, degrees: float, line: str = "line") -> Column:
    """Whether a station lies at most ``degrees`` from a point in latitude and in longitude."""
    tests = []
    for start, end, centre in ((28, 34, latitude), (34, 41, longitude)):
        text = _slice(F.col(line), start, end)
        thousandths = F.when(text.rlike(r"^[+-][0-9]+\z"), text.try_cast("int"))
        tests.append(F.abs(thousandths - round(centre * 1000)) <= round(degrees * 1000))
    return F.coalesce(tests[0] & tests[1], F.lit(False))


def is_valid(temp: str = "temp_tenths", quality: str = "quality") -> Column:
    """Present reading with a good quality code."""
    return ((F.col(temp) != MISSING_TENTHS)
            & F.col(quality).isin(*GOOD_QUALITY))


def readings(records: DataFrame, on_malformed: str = "skip") -> DataFrame:
    """Well-formed records as typed readings.

    ``on_malformed``: ``"skip"`` leaves malformed records out (they are
    listed by :func:`quarantine`); ``"fail"`` stops the job at the first
    one.  The guard sits right after the scan so that no later pruning can
    remove it.  Without a ``record_id`` column, skipping still works.
    """
    parsed = parse_records(records)
    if on_malformed == "fail":
        guarded = parsed.filter(
            F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
                F.raise_error(F.concat(
                    F.lit("malformed weather record "),
                    F.col("record_id").cast("string"), F.lit(": "),
                    F.col("reason")))))
    elif on_malformed == "skip":
        guarded = parsed.filter(F.col("reason").isNull())
    else:
        raise ValueError(f"on_malformed must be 'skip' or 'fail', not {on_malformed!r}")
    return guarded.select(*[c for c in READING_COLUMNS if c in guarded.columns])


def valid_readings(records: DataFrame, with_day: bool = False) -> DataFrame:
    """Readings that are present and carry a good quality code.

    ``with_day`` adds the day of month (NULL unless two digits).
    """
    return valid_records(records).select(*READING_COLUMNS, *(["day"] if with_day else []))


def valid_records(records: DataFrame) -> DataFrame:
    """Records with valid readings: their own columns and the parsed fields."""
    return parse_records(records).filter(F.col("reason").isNull() & is_valid())


def quarantine(records: DataFrame) -> DataFrame:
    """Malformed records with the reason: (record_id, reason, line)."""
    reason = rejection_reason("line")
    return (records.filter(reason.isNotNull())
            .select("record_id", reason.alias("reason"), "line"))
