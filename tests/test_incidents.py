"""Incident parsing, offense tests, proximity and KML text on built lines."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import functions as F

from fieldwork.operators import proximity
from fieldwork.plans.incidents import jobs
from fieldwork.sources import incidents as src

from .conftest import data_dir

# A made-up base report: x, y, time, street, offense, date, tract, lat, lon.
BASE = ["1354326.897", "411447.7828", "2300", "1 MAIN ST", "AGGRAVATED ASSAULT",
        "1/2/90", "40500", "40.4400", "-79.9500"]


def variant(**changes):
    f = list(BASE)
    names = ["x", "y", "time", "street", "offense", "date", "tract", "lat", "lon"]
    for k, v in changes.items():
        f[names.index(k)] = v
    return f


CASES = {
    "base": ("\t".join(BASE), True, True, True),
    "robbery": ("\t".join(variant(offense="  Robbery ")), True, False, False),
    "attempted": ("\t".join(variant(offense="ATTEMPTED ROBBERY")), False, False, False),
    "edge_in": ("\t".join(variant(x="1354654.897")), True, True, True),
    "edge_out": ("\t".join(variant(x="1354655.897")), True, False, False),
    "x_na": ("\t".join(variant(x="n/a")), True, False, False),
    "four_fields": ("\t".join(BASE[:4]), False, False, False),
    "five_fields": ("\t".join(BASE[:5]), True, True, False),
    "lat_unknown": ("\t".join(variant(lat="unknown")), True, True, False),
    "lon_empty": ("\t".join(variant(lon="")), True, True, False),
    "escaped": ("\t".join(variant(street="\"A & B' <C>")), True, True, True),
    "x_nan": ("\t".join(variant(x="NaN")), True, False, False),
    "pipe": ("\t".join(variant(street="A|B")), True, True, True),
    "vt_padded": ("\t".join(variant(offense="\x0bAGGRAVATED ASSAULT\x00")), True, True, True),
    "commas": ("\t".join(variant(x="1,354,326.897")), True, False, False),
}


def lines_df(spark, names):
    rows = [(i, "feed", CASES[n][0]) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "row_id long, file_name string, line string")


def test_counted_and_exported_cases(spark):
    names = list(CASES)
    view = src.analysis_view(lines_df(spark, names))
    counted = {r.row_id for r in src.with_offense(view, ["aggravated assault", "robbery"]).collect()}
    near = {r.row_id for r in proximity.within_radius(src.with_offense(view, "aggravated assault")).collect()}
    geo = src.analysis_view(lines_df(spark, names), geocoded=True)
    exported = {r.row_id for r in proximity.within_radius(
        src.with_offense(geo, "aggravated assault").filter(F.col("latlon_ok"))).collect()}
    for i, n in enumerate(names):
        _, in_total, in_near, in_kml = CASES[n]
        assert (i in counted, i in near, i in exported) == (in_total, in_near, in_kml), n


def test_totals_have_one_row_even_when_empty(spark):
    view = src.analysis_view(lines_df(spark, ["attempted"]))
    assert tuple(jobs.offense_total(view).first()) == ("aggravatedAssaultsPlusRobberies", 0)
    assert tuple(jobs.near_total(view).first()) == ("aggravatedAssaultsWithin100m", 0)


def test_trailing_empty_fields_do_not_count(spark):
    df = spark.createDataFrame([(1, "f", "1\t2\t3\t4\t\t\t\t"), (2, "f", "1\t2\t3\t4\tX\t\t")],
                               "row_id long, file_name string, line string")
    rows = src.ingest(df).collect()
    assert [(r.row_id, r.offense, r.date, r.tract) for r in rows] == [(2, "X", None, None)]
    assert [r.row_id for r in src.short_lines(df).collect()] == [1]


def test_placemark_text_is_escaped(spark):
    view = src.analysis_view(lines_df(spark, ["escaped", "base"]), geocoded=True)
    marks = {r.row_id: r for r in jobs.kml_placemarks(view).collect()}
    assert marks[0].description == "&quot;A &amp; B&apos; &lt;C&gt; on 1/2/90"
    assert marks[1].coordinates == "-79.9500,40.4400,0"


def test_near_points_grid_join_matches_brute_force(spark):
    pts = spark.createDataFrame([(1, 1354326.897, 411447.7828), (2, 1354326.897, 411447.7828),
                                 (3, 1354600.0, 411447.7828)], "landmark_id long, x double, y double")
    rows = [(i, 1354000.0 + 37.5 * i, 411300.0 + 11.0 * i) for i in range(40)]
    df = spark.createDataFrame(rows, "row_id long, x double, y double")
    got = sorted((r.row_id, r.landmark_id) for r in proximity.near_points(df, pts).collect())
    want = sorted((i, p) for i, x, y in rows for p, px, py in pts.collect()
                  if ((x - px) ** 2 + (y - py) ** 2) ** 0.5 * 0.3048 < 100.0)
    assert got == want and want


def test_year_of_date(spark):
    from fieldwork.functions.fields import year_of_date
    dates = ["6/27/17", "06/04/2017", "2012-03-05", "", "UNKNOWN", None, " 1/2/09 ", "1/2/3"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(year_of_date("d")).collect()]
    assert got == [2017, 2017, 2012, None, None, None, 2009, None]


def test_hour_of_time(spark):
    from fieldwork.functions.fields import hour_of_time
    times = ["2300", "0305", "16:34", "7:05", "", "2460", "2400", "123", "12:345", None, " 0719 "]
    df = spark.createDataFrame([(t,) for t in times], "t string")
    got = [r[0] for r in df.select(hour_of_time("t")).collect()]
    assert got == [23, 3, 16, 7, None, None, None, None, None, None, 7]


def test_date_of_report(spark):
    import datetime
    from fieldwork.functions.fields import date_of_report
    dates = ["6/27/17", "06/04/2017", "2012-03-05", "2/30/17", "", "UNKNOWN", None, " 1/2/09 ",
             "2012-3-05", "13/1/10"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r[0] for r in df.select(date_of_report("d")).collect()]
    D = datetime.date
    assert got == [D(2017, 6, 27), D(2017, 6, 4), D(2012, 3, 5), None, None, None, None,
                   D(2009, 1, 2), None, None]


def test_distance_bands_take_far_coordinates(spark):
    df = spark.createDataFrame([(1e15, 0.0), (0.0, 0.0)], "x double, y double")
    assert {r.band: r.n for r in proximity.distance_bands(df, (0.0, 0.0)).collect()} == {None: 1, 0: 1}


def test_a_plain_count_parses_no_coordinates(spark):
    def parsed(job):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        return set(re.findall(r"(\w+)#", re.search(r"false, \[(n_fields|row_id)#.*\]", plan)[0]))

    assert parsed(jobs.assault_robbery_total) == {"n_fields", "offense"}
    assert parsed(jobs.incidents_near_point) >= {"row_id", "offense", "x", "y", "street"}


def test_reports_dated_after_their_arrival_do_not_shorten_delays(spark, scratch):
    # Reports made up for this test, received on 2015-01-11.
    rows = [(1, "feed", f"1\t2\t1200\tA ST\tROBBERY\t{date}", datetime.datetime(2015, 1, 11))
            for date in ("1/1/15", "12/2/14", "1/2/90", "UNKNOWN")]
    spark.createDataFrame(rows, "row_id long, file_name string, line string, received_at timestamp_ntz") \
        .write.parquet(f"{scratch}/incident_lines.parquet")
    assert [tuple(r) for r in jobs.incident_reporting_delay(spark, scratch).collect()] == \
        [("feed", "robbery", 2, 25.0, 40, 1, 1)]
