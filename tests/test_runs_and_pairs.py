"""Runs of days, carried headings, near pairs and late records on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest

from fieldwork.operators import near_repeats, plays, weather
from fieldwork.sinks import kml


def test_frost_spells_cross_month_and_year_ends(spark):
    frost = [dt.date(1903, 12, 30) + dt.timedelta(days=k) for k in (0, 1, 2, 4, 60, 61)]  # 1904 is a leap year
    rows = [("a", d, -k) for k, d in enumerate(frost, 1)] + [("a", dt.date(1904, 1, 2), 0), ("b", frost[0], -5)]
    got = weather.frost_spells(spark.createDataFrame(rows, "station string, day date, min_temp_tenths int")).collect()
    assert sorted(map(tuple, got)) == [("a", frost[0], 3, -3), ("a", frost[3], 1, -4), ("a", frost[4], 2, -6), ("b", frost[0], 1, -5)]


def test_exactly_the_limit_is_not_late_and_copies_do_not_count(spark):
    seen = dt.datetime(2015, 3, 1, 12)
    after = lambda days, seconds=0: seen + dt.timedelta(days=days, seconds=seconds)
    rows = [("x", after(90)), ("y", after(90, 1)), ("z", after(1)), ("z", after(200)), ("early", after(0, -60))]
    table = spark.createDataFrame([(line, "s", "2015", seen, at) for line, at in rows],
                                  "line string, station string, year string, observed timestamp_ntz, loaded_at timestamp_ntz")
    assert [tuple(r) for r in weather.late_arrivals(table, 90).collect()] == [("s", "2015", 4, 1)]


@pytest.mark.parametrize("block", [3, 10_000])
def test_headings_are_carried_across_blocks_and_files_stay_apart(spark, block):
    play = ["nobody yet", "FIRST LORD.", "one two", "", "[ exit three ]", "Four", "\x1f\xc9LAN.\r", "five-six", "7 8", "a", "b", "c", "d", "FIRST LORD.", "NOT. A HEADING."]
    rows = [(f, 10 * n, n, line) for f, lines in (("p", play), ("q", ["x y"] + play[:3])) for n, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "file_name string, line_id long, line_no int, line string")
    got = {tuple(r) for r in plays.speaker_totals(table, block).collect()}
    assert got == {("p", "FIRST LORD", 2, 3, 6), ("p", "ÉLAN", 1, 5, 6), ("q", "FIRST LORD", 1, 1, 2)}


def test_near_pairs_match_all_pairs_also_at_a_busy_address(spark):
    draw = np.random.default_rng(3)
    points = [(float(x), float(y), int(d)) for x, y, d in zip(draw.uniform(-900, 900, 250), draw.uniform(-900, 900, 250), draw.integers(-40, 80, 250))]
    points += [(5.0, 5.0, 10)] * 60 + [(5.0, 5.0, 12)] * 40
    want = dict.fromkeys(range(29), 0)
    for (x, y, d), (u, v, e) in itertools.combinations(points, 2):
        if abs(d - e) <= 28 and math.sqrt((x - u) ** 2 + (y - v) ** 2) * 0.3048 < 100:
            want[abs(d - e)] += 1
    rows = [(x, y, dt.date(1970, 1, 1) + dt.timedelta(days=d)) for x, y, d in points]
    table = spark.createDataFrame(rows, "x double, y double, day date")
    assert {r.days_apart: r.n_pairs for r in near_repeats.near_repeats(table).collect()} == want
    assert {r.n_pairs for r in near_repeats.near_repeats(table.limit(0)).collect()} == {0}


def test_a_group_with_many_placemarks_is_written_by_several_tasks(spark, scratch):
    marks = spark.range(900).selectExpr("if(id < 880, 1, 2) AS site", "cast(id + 1 AS int) AS idx", "'n' AS name", "'d' AS description", "'0,0,0' AS coordinates")
    sites = spark.createDataFrame([(1,), (2,), (3,)], "site int")
    documents = []
    for name, parts in (("whole", None), ("shared", 4)):
        kml.write_kml_per_group(marks, sites, "site", f"{scratch}/{name}", parts)
        files = spark.read.text(f"{scratch}/{name}").selectExpr("site", "value", "_metadata.file_name AS file", "monotonically_increasing_id() AS at").collect()
        documents.append({s: [r.value for r in sorted((r for r in files if r.site == s), key=lambda r: (r.file[:10], r.at))] for s in (1, 2, 3)})
        assert len({r.file for r in files if r.site == 1}) == (1 if parts is None else parts)
    assert documents[0] == documents[1] and len(documents[0][1]) == 5 + 7 * 880 and len(documents[0][3]) == 5
