"""Weather record parsing, validity and yearly extremes on built records."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldwork.operators import weather as W
from fieldwork.sources import weather as src


def record(year: str, temp: str, quality: str, month: str = "07") -> str:
    """A record: 4 filler, station, year, month, filler up to 87, temp, quality."""
    head = "0000" + "12345699999" + year + month
    return head + "0" * (87 - len(head)) + temp + quality + "+01001"


CASES = [
    ("1901", "+0317", "1"), ("1901", "-0333", "5"), ("1901", "+9999", "9"),
    ("1901", "+0500", "2"), ("1902", "-0011", "0"), ("1902", "-9999", "4"),
    ("1903", "+9999", "1"), ("1904", "00012", "9"),
]


def records_df(spark, lines):
    return spark.createDataFrame([(i, "f", line) for i, line in enumerate(lines)],
                                 "record_id long, file_name string, line string")


def test_yearly_extremes(spark):
    valid = src.valid_readings(records_df(spark, [record(*c) for c in CASES]))
    got = {r.year: (r.max_temp_tenths, r.min_temp_tenths, r.n_valid)
           for r in W.extremes(valid).collect()}
    assert got == {"1901": (317, -333, 2), "1902": (-11, -9999, 2), "1904": (12, 12, 1)}


def test_malformed_records_are_quarantined(spark):
    good = record("1901", "+0317", "1")
    bad = ["", good[:92], good[:87] + "+0A12" + "1", good[:87] + " +12 " + "1",
           good[:87] + "+-012" + "1"]
    df = records_df(spark, [good] + bad)
    reasons = sorted((r.record_id, r.reason) for r in src.quarantine(df).collect())
    assert reasons == [(1, "short"), (2, "short"), (3, "bad_temperature"),
                       (4, "bad_temperature"), (5, "bad_temperature")]
    assert [r.record_id for r in src.readings(df).collect()] == [0]


def test_strict_mode_fails_on_first_malformed_record(spark):
    df = records_df(spark, [record("1901", "+0317", "1"), "short line"])
    with pytest.raises(PySparkException):
        src.readings(df, on_malformed="fail").agg(F.count("*")).collect()


def test_fields_and_month(spark):
    df = records_df(spark, [record("1950", "-0005", "1", month="1x"), record("1950", "+0005", "1")])
    rows = sorted(src.readings(df).collect())
    assert [(r.station, r.year, r.month, r.temp_tenths, r.quality) for r in rows] == [
        ("12345699999", "1950", None, -5, "1"), ("12345699999", "1950", 7, 5, "1")]


def test_extreme_records_keep_ties_and_both_kinds(spark):
    lines = [record("1901", "+0100", "1"), record("1901", "+0100", "1"),
             record("1901", "-0100", "1"), record("1902", "+0007", "1")]
    got = sorted((r.year, r.kind, r.record_id)
                 for r in W.extreme_records(src.valid_readings(records_df(spark, lines))).collect())
    assert got == [("1901", "max", 0), ("1901", "max", 1), ("1901", "min", 2),
                   ("1902", "max", 3), ("1902", "min", 3)]


def test_quality_profile_adds_up(spark):
    rows = W.quality_profile(src.readings(records_df(spark, [record(*c) for c in CASES]))).collect()
    for r in rows:
        assert r.n_records == r.n_missing + r.n_bad_quality + r.n_valid


def test_shape_of_a_record_is_tested_once(spark):
    valid = src.valid_readings(records_df(spark, [record(*c) for c in CASES])).select("year", "temp_tenths")
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 1


def test_missing_and_repeated_lines_are_parsed_like_any_other(spark):
    good = record("1901", "+0317", "1")
    rows = src.parse_records(records_df(spark, [None, "", good, good])).orderBy("record_id").collect()
    assert [(r.reason, r.station, r.year, r.month, r.temp_tenths, r.quality) for r in rows] == [
        ("short", None, None, None, None, None)] * 2 + [(None, "12345699999", "1901", 7, 317, "1")] * 2
    assert rows[2].line == good and rows[2].file_name == "f"
