"""Jobs over the incident feeds (``incident_lines``, ``geo_incident_lines``).

Offenses are compared after trimming characters U+0000-U+0020 and
lower-casing; near misses ('attempted robbery', doubled inner spaces) are
different offenses.  Coordinates are State Plane feet; distances are in
metres.  The default centre is (1354326.897, 411447.7828) and the default
radius 100 m, strictly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.fields import date_of_report, hour_of_time, xml_escape, year_of_date
from fieldwork.functions.geo import DEFAULT_CENTER, DEFAULT_RADIUS_M, distance_m
from fieldwork.operators import clustering, near_repeats, places, proximity, ranking
from fieldwork.operators.numbering import number_rows
from fieldwork.sinks import kml
from fieldwork.sinks.text import write_key_value
from fieldwork.sources import incidents as src
from fieldwork.sources import weather
from fieldwork.sources.tables import read_lines_table, read_table
from fieldwork.sources.text_files import read_lines

# Normalised offense names the counts look for.
ASSAULT = "aggravated assault"
ROBBERY = "robbery"
# Labels of the two count exports and the prefix of placemark names.
TOTAL_LABEL = "aggravatedAssaultsPlusRobberies"
NEAR_LABEL = "aggravatedAssaultsWithin100m"
PLACEMARK_LABEL = "Aggravated Assault"
# Latitude and longitude of the city; weather stations up to 5 degrees away are its region.
CITY = (40.44, -79.95)
REGION_DEGREES = 5.0


def _view(spark: SparkSession, folder: str, geocoded: bool = False, fields=None) -> DataFrame:
    name = "geo_incident_lines" if geocoded else "incident_lines"
    return src.analysis_view(read_lines_table(spark, folder, name), geocoded, fields)


def offense_total(view: DataFrame, offenses=(ASSAULT, ROBBERY),
                  label: str = TOTAL_LABEL) -> DataFrame:
    """One row (label, n): reports with one of ``offenses``; 0 when none."""
    wanted = [o.lower() for o in offenses]
    return view.agg(F.count_if(F.col("offense").isin(*wanted)).cast("long").alias("n")) \
        .select(F.lit(label).alias("label"), "n")


def near_total(view: DataFrame, offense: str = ASSAULT, center=DEFAULT_CENTER,
               radius_m: float = DEFAULT_RADIUS_M, label: str = NEAR_LABEL) -> DataFrame:
    """One row (label, n): reports of ``offense`` within the radius."""
    near = proximity.within_radius(src.with_offense(view, offense), center, radius_m)
    return near.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("label"), "n")


def assault_robbery_total(spark: SparkSession, folder: str) -> DataFrame:
    """(label, n): aggravated assaults plus robberies, one combined total."""
    return offense_total(_view(spark, folder, fields=["offense"]))


def assaults_near_point_total(spark: SparkSession, folder: str, center=DEFAULT_CENTER,
                              radius_m: float = DEFAULT_RADIUS_M,
                              offense: str = ASSAULT) -> DataFrame:
    """(label, n): reports of ``offense`` strictly within the radius."""
    return near_total(_view(spark, folder, fields=["offense", "x", "y"]), offense, center, radius_m)


def kml_placemarks(view: DataFrame, keep=()) -> DataFrame:
    """(keep..., row_id, description, coordinates) of geocoded rows, escaped for KML."""
    return view.select(
        *keep, "row_id",
        xml_escape(F.concat_ws(" on ", F.col("street"), F.col("date"))).alias("description"),
        F.concat(F.col("lon"), F.lit(","), F.col("lat"), F.lit(",0")).alias("coordinates"))


def _usable_geocoded(view: DataFrame) -> DataFrame:
    return src.with_offense(view, ASSAULT).filter(F.col("latlon_ok"))


def assaults_near_point_kml(spark: SparkSession, folder: str, center=DEFAULT_CENTER,
                            radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(idx, name, description, coordinates) of the placemarks of the map.

    The rows are numbered 1..n by report id, across tasks.
    """
    near = proximity.within_radius(_usable_geocoded(_view(spark, folder, True)), center, radius_m)
    marks = number_rows(kml_placemarks(near), "row_id").withColumn("idx", F.col("idx").cast("int"))
    return marks.select(
        "idx",
        xml_escape(F.concat(F.lit(PLACEMARK_LABEL + " "), F.col("idx").cast("string"))).alias("name"),
        "description", "coordinates")


def ingest_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed incident reports; lines with fewer than 5 fields are skipped."""
    return src.ingest(read_lines_table(spark, folder, "incident_lines"))


def ingest_geocoded_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Typed geocoded reports; lines with fewer than 9 fields are skipped."""
    return src.ingest(read_lines_table(spark, folder, "geo_incident_lines"), geocoded=True)


def incident_distances(spark: SparkSession, folder: str, center=DEFAULT_CENTER) -> DataFrame:
    """(row_id, distance_m) of every report with valid coordinates."""
    return proximity.with_distance(_view(spark, folder), center).select("row_id", "distance_m")


def offense_count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """(offense, n) per normalised offense, header lines left out."""
    return src.without_headers(_view(spark, folder, fields=["offense"])).groupBy("offense") \
        .agg(F.count(F.lit(1)).alias("n"))


def offense_count_by_tract(spark: SparkSession, folder: str) -> DataFrame:
    """(tract, n) per census tract, NULL for reports without one."""
    return src.without_headers(_view(spark, folder, fields=["offense", "tract"])).groupBy("tract") \
        .agg(F.count(F.lit(1)).alias("n"))


def offense_count_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """(year, offense, n); the year comes from the report date."""
    return (src.without_headers(_view(spark, folder, fields=["offense", "date"]))
            .groupBy(year_of_date("date").alias("year"), "offense")
            .agg(F.count(F.lit(1)).alias("n")))


def offense_count_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """(hour, offense, n): reports per hour of day of the TIME field.

    Times are HHMM or H:MM; anything else (empty, out of range) gives a
    NULL hour.  Header lines are left out.
    """
    lines = read_lines_table(spark, folder, "incident_lines")
    parsed = src.parse_reports(lines, keep=(), fields=["f3", "offense"]).filter(F.col("n_fields") >= src.MIN_FIELDS)
    return (src.without_headers(parsed)
            .groupBy(hour_of_time("f3").alias("hour"), "offense")
            .agg(F.count(F.lit(1)).alias("n")))


def incident_reporting_delay(spark: SparkSession, folder: str,
                             late_days: int = 30) -> DataFrame:
    """(file_name, offense, n, mean_delay_days, max_delay_days, n_late,
    n_misdated): how long after the incident date each feed file's reports arrived.

    The delay is the number of days from the incident date to the arrival
    date; reports without a readable date and header lines are left out.
    n_late counts delays above ``late_days``.  Reports dated after their own
    arrival (mistyped dates, or 1990s years written with two digits) are
    counted in n_misdated alone.
    """
    lines = read_lines_table(spark, folder, "incident_lines")
    parsed = src.parse_reports(lines, keep=("file_name", "received_at"), fields=["offense", "date"])
    reports = src.without_headers(parsed.filter(F.col("n_fields") >= src.MIN_FIELDS))
    delay = F.datediff(F.to_date("received_at"), date_of_report("date"))
    possible = F.when(F.col("_d") >= 0, F.col("_d"))
    return (reports.select("file_name", "offense", delay.alias("_d"))
            .filter(F.col("_d").isNotNull())
            .groupBy("file_name", "offense")
            .agg(F.count(possible).alias("n"),
                 F.avg(possible).alias("mean_delay_days"),
                 F.max(possible).alias("max_delay_days"),
                 F.count_if(F.col("_d") > late_days).cast("long").alias("n_late"),
                 F.count_if(F.col("_d") < 0).cast("long").alias("n_misdated")))


def offense_mix_by_tract(spark: SparkSession, folder: str) -> DataFrame:
    """(tract, offense, n, share, city_share, lift): how over- or
    under-represented each offense is in each census tract.

    share = n / reports in the tract, city_share = the offense's reports /
    all reports with a tract, lift = share / city_share.  Reports without a
    tract and header lines are left out.  Tract and offense totals are
    small aggregates of the (tract, offense) counts, joined back to them.
    """
    reports = src.without_headers(_view(spark, folder, fields=["offense", "tract"])) \
        .filter(F.col("tract").isNotNull())
    counts = reports.groupBy("tract", "offense").agg(F.count(F.lit(1)).alias("n"))
    tracts = counts.groupBy("tract").agg(F.sum("n").alias("_tract_n"))
    total = counts.select(F.sum("n")).scalar()
    city = counts.groupBy("offense").agg((F.sum("n") / total).alias("city_share"))
    share = F.col("n") / F.col("_tract_n")
    return (counts.join(tracts, "tract").join(city.select("offense", "city_share"), "offense")
            .select("tract", "offense", "n", share.alias("share"), "city_share",
                    (share / F.col("city_share")).alias("lift")))


def landmark_offense_mix(spark: SparkSession, folder: str,
                         radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(landmark_id, offense, n, share, city_share, lift): each landmark's
    mix of offenses within the radius against the city-wide mix of all
    reports (header lines left out), to compare sites by offense profile.
    """
    landmarks = read_table(spark, folder, "landmarks").select("landmark_id", "x", "y")
    reports = src.without_headers(_view(spark, folder))
    pairs = proximity.near_points(reports.select("row_id", "x", "y", "offense"), landmarks,
                                  radius_m=radius_m)
    counts = pairs.groupBy("landmark_id", "offense").agg(F.count(F.lit(1)).alias("n"))
    sites = counts.groupBy("landmark_id").agg(F.sum("n").alias("_site_n"))
    total = reports.select(F.count(F.lit(1))).scalar()
    city = reports.groupBy("offense").agg((F.count(F.lit(1)) / total).alias("city_share"))
    share = F.col("n") / F.col("_site_n")
    return (counts.join(sites, "landmark_id").join(city.select("offense", "city_share"), "offense")
            .select("landmark_id", "offense", "n", share.alias("share"), "city_share",
                    (share / F.col("city_share")).alias("lift")))


def assaults_near_landmarks(spark: SparkSession, folder: str,
                            radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(landmark_id, name, n): aggravated assaults near each landmark, 0 included."""
    landmarks = read_table(spark, folder, "landmarks")
    assaults = src.with_offense(_view(spark, folder), ASSAULT).select("row_id", "x", "y")
    pairs = proximity.near_points(assaults, landmarks.select("landmark_id", "x", "y"),
                                  radius_m=radius_m)
    counts = pairs.groupBy("landmark_id").agg(F.count(F.lit(1)).alias("_n"))
    return (landmarks.join(counts, "landmark_id", "left")
            .select("landmark_id", "name", F.coalesce("_n", F.lit(0)).cast("long").alias("n")))


def distance_band_counts(spark: SparkSession, folder: str, center=DEFAULT_CENTER,
                         width_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(band, n): aggravated assaults per 100-metre ring around the centre."""
    return proximity.distance_bands(src.with_offense(_view(spark, folder), ASSAULT),
                                    center, width_m)


def incidents_near_point(spark: SparkSession, folder: str, center=DEFAULT_CENTER,
                         radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(row_id, offense, street, date, distance_m) of all reports near the centre."""
    near = proximity.within_radius(src.without_headers(_view(spark, folder)), center, radius_m)
    return near.select("row_id", "offense", "street", "date", "distance_m")


def kml_by_landmark(spark: SparkSession, folder: str,
                    radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(landmark_id, idx, description, coordinates): one map's rows per landmark.

    Rows are numbered per landmark by report id, across tasks, so a busy
    landmark does not fall to one of them.
    """
    landmarks = read_table(spark, folder, "landmarks").select("landmark_id", "x", "y")
    usable = _usable_geocoded(_view(spark, folder, True))
    pairs = proximity.near_points(usable, landmarks, radius_m=radius_m)
    marks = kml_placemarks(pairs, keep=["landmark_id"])
    numbered = number_rows(marks, "row_id", within=["landmark_id"]).withColumn("idx", F.col("idx").cast("int"))
    return numbered.select("landmark_id", "idx", "description", "coordinates")


def _quality_counts(lines: DataFrame, source: str, geocoded: bool) -> DataFrame:
    classes = src.parse_reports(lines, geocoded).select(src.line_class(geocoded).alias("cls"))
    return classes.agg(
        F.lit(source).alias("source"),
        F.count(F.lit(1)).alias("n_lines"),
        *[F.count_if(F.col("cls") == k).cast("long").alias(f"n_{k}")
          for k in ("header", "short", "bad_xy", "bad_latlon", "ok")])


def incident_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed: n_lines and the count of each line class
    (header, short, bad_xy, bad_latlon, ok; first class that applies)."""
    return (_quality_counts(read_lines_table(spark, folder, "incident_lines"), "incident_lines", False)
            .unionByName(_quality_counts(read_lines_table(spark, folder, "geo_incident_lines"),
                                         "geo_incident_lines", True)))


def top_streets_near_point(spark: SparkSession, folder: str, k: int = 10,
                           center=DEFAULT_CENTER,
                           radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(street, n, rank): streets with the most reports near the centre; ties kept."""
    near = proximity.within_radius(src.without_headers(_view(spark, folder)), center, radius_m)
    per_street = near.filter(F.col("street") != "").groupBy("street") \
        .agg(F.count(F.lit(1)).alias("n"))
    return ranking.with_rank(per_street, k=k).select("street", "n", "rank")


def top_streets_near_landmarks(spark: SparkSession, folder: str, k: int = 3,
                               radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(landmark_id, street, n, rank): for every landmark, the streets with
    the most reports of any offense within the radius, ranked k or better
    with ties kept (header lines and empty streets left out).

    Reports meet landmarks through the grid-cell join; the ranking window
    runs per landmark over its already aggregated street counts.
    """
    landmarks = read_table(spark, folder, "landmarks").select("landmark_id", "x", "y")
    reports = src.without_headers(_view(spark, folder)).filter(F.col("street") != "")
    pairs = proximity.near_points(reports.select("row_id", "x", "y", "street"), landmarks,
                                  radius_m=radius_m)
    counts = pairs.groupBy("landmark_id", "street").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn(
        "rank", F.rank().over(Window.partitionBy("landmark_id").orderBy(F.desc("n"))).cast("int"))
    return ranked.filter(F.col("rank") <= k)


def repeat_incident_addresses(spark: SparkSession, folder: str, center=None,
                              radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(street, n_dates, n_reports): streets with reports on two or more
    distinct dates, to find recurring trouble spots.

    City-wide by default; with ``center`` only reports within ``radius_m``
    count.  Header lines, empty streets and empty dates are left out.  The
    (street, date) pairs are aggregated first, so a street with very many
    reports is combined in the scan stage.
    """
    place = [] if center is None else ["x", "y"]
    reports = src.without_headers(_view(spark, folder, fields=["offense", "street", "date", *place]))
    if center is not None:
        reports = proximity.within_radius(reports, center, radius_m)
    per_street = (reports.filter((F.col("street") != "") & (F.col("date") != ""))
                  .groupBy("street", "date").agg(F.count(F.lit(1)).alias("_n"))
                  .groupBy("street").agg(F.count(F.lit(1)).alias("n_dates"),
                                         F.sum("_n").cast("long").alias("n_reports")))
    return per_street.filter(F.col("n_dates") >= 2)


def offense_count_near_point_by_type(spark: SparkSession, folder: str, center=DEFAULT_CENTER,
                                     radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(offense, n) of reports near the centre."""
    near = proximity.within_radius(src.without_headers(_view(spark, folder)), center, radius_m)
    return near.groupBy("offense").agg(F.count(F.lit(1)).alias("n"))


def assaults_near_point_by_year(spark: SparkSession, folder: str, center=DEFAULT_CENTER,
                                radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(year, n): aggravated assaults near the centre per incident year."""
    near = proximity.within_radius(src.with_offense(_view(spark, folder), ASSAULT),
                                   center, radius_m)
    return near.groupBy(year_of_date("date").alias("year")).agg(F.count(F.lit(1)).alias("n"))


def incident_hotspot_clusters(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """(cluster, center_x, center_y, n, mean_distance_m, max_distance_m):
    k-means hot spots of report locations (header lines left out)."""
    points = src.without_headers(_view(spark, folder)).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    return clustering.hotspots(points, k=k)


def _dated_assaults(spark: SparkSession, folder: str, fields=()) -> DataFrame:
    """Aggravated assaults with a readable date as ``day``; a report sent again counts once."""
    lines = read_lines_table(spark, folder, "incident_lines")
    parsed = src.with_offense(src.parse_reports(lines, keep=["line"], fields=["offense", "date", *fields]), ASSAULT)
    dated = parsed.select("line", *fields, date_of_report("date").alias("day")).filter(F.col("day").isNotNull())
    return dated.dropDuplicates(["line"]).drop("line")


def near_repeat_assaults(spark: SparkSession, folder: str) -> DataFrame:
    """(days_apart, n_pairs): pairs of aggravated assaults within 100 metres
    and four weeks, to show whether one is followed by others close by.
    Reports at 0, 0 have no known place."""
    placed = _dated_assaults(spark, folder, ["x", "y"]).filter(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~((F.col("x") == 0) & (F.col("y") == 0)))
    return near_repeats.near_repeats(placed)


def locate_unplaced_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """(row_id, address, n_placed, x_est, y_est): reports without usable
    coordinates, with the place of other reports from the same address."""
    reports = src.without_headers(_view(spark, folder, fields=["row_id", "offense", "x", "y", "street"]))
    return places.located_by_address(reports.withColumn("address", F.lower("street")))


def assault_watch_sites(spark: SparkSession, folder: str, most: int = 10,
                        radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(site_rank, sx, sy, n_new, n_all): sites from which a watch over the
    radius would have covered the most aggravated assaults.

    Coordinates from 0 down or from 10,000,000 feet up are taken for mistakes.
    """
    assaults = src.with_offense(_view(spark, folder, fields=["offense", "x", "y"]), ASSAULT)
    in_range = [(F.col(c) > 0) & (F.col(c) < 10_000_000) for c in ("x", "y")]
    return places.watch_sites(assaults.filter(in_range[0] & in_range[1]), most, radius_m)


def assaults_by_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """(band_c, n_days, n_assaults, assaults_per_day): aggravated assaults on
    cold and hot days, in bands of 5 degrees Celsius.

    A day's temperature is the highest valid reading of the region's
    stations.  Days without assaults count, from the first to the last day
    with one.
    """
    assaults = _dated_assaults(spark, folder).groupBy("day").agg(F.count(F.lit(1)).alias("n"))
    records = weather.valid_records(read_lines_table(spark, folder, "weather_feed_lines")).filter(weather.is_within(*CITY, REGION_DEGREES))
    days = records.groupBy(weather.observed_day().alias("day")).agg(F.max("temp_tenths").alias("high"))
    first, last = assaults.select(F.min("day")).scalar(), assaults.select(F.max("day")).scalar()
    return (days.filter(F.col("day").between(first, last)).join(assaults, "day", "left")
            .groupBy((F.floor(F.col("high") / 50) * 5).cast("int").alias("band_c"))
            .agg(F.count(F.lit(1)).alias("n_days"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_assaults"))
            .withColumn("assaults_per_day", F.col("n_assaults") / F.col("n_days")))


# --- exports taking input and output paths ---------------------------------


def write_offense_total(spark: SparkSession, lines_path: str, output_path: str,
                        text: bool = False) -> None:
    """Write 'label TAB n' for assaults plus robberies.

    Here and below, ``text`` says that the lines are a folder of text files.
    """
    view = src.analysis_view(read_lines(spark, lines_path, text), fields=["offense"])
    write_key_value(offense_total(view), output_path, "label", "n", single_file=True)


def write_near_total(spark: SparkSession, lines_path: str, output_path: str,
                     center=DEFAULT_CENTER, radius_m: float = DEFAULT_RADIUS_M,
                     offense: str = ASSAULT, text: bool = False) -> None:
    """Write 'label TAB n' for reports of ``offense`` near the centre."""
    view = src.analysis_view(read_lines(spark, lines_path, text), fields=["offense", "x", "y"])
    write_key_value(near_total(view, offense, center, radius_m), output_path, "label", "n",
                    single_file=True)


def write_incident_totals(spark: SparkSession, text_folder: str, output_path: str, quarantine_path: str,
                          center=DEFAULT_CENTER, radius_m: float = DEFAULT_RADIUS_M) -> None:
    """Write both totals of a folder of report files as 'label TAB n' lines.

    One pass counts assaults plus robberies and the assaults near the centre.
    Lines with too few fields are stored at ``quarantine_path`` with their
    file, line number and number of fields.
    """
    view = src.analysis_view(read_lines(spark, text_folder, text=True), fields=["offense", "x", "y"])
    near = (F.col("offense") == ASSAULT) & (distance_m("x", "y", *center) < radius_m)
    counts = {TOTAL_LABEL: F.count_if(F.col("offense").isin(ASSAULT, ROBBERY)), NEAR_LABEL: F.count_if(near)}
    totals = view.agg(F.array(*[F.struct(F.lit(label).alias("label"), n.alias("n")) for label, n in counts.items()]).alias("rows"))
    write_key_value(totals.select(F.inline("rows")), output_path, "label", "n", order_by=["label"], single_file=True)
    short = src.short_lines(read_lines(spark, text_folder, text=True, row_id="row_id"))
    short.select("row_id.*", "n_fields", "line").write.mode("errorifexists").parquet(quarantine_path)


def write_near_kml(spark: SparkSession, geo_lines_path: str, output_path: str,
                   center=DEFAULT_CENTER, radius_m: float = DEFAULT_RADIUS_M,
                   parts: int | None = None, text: bool = False) -> None:
    """Write the KML document of aggravated assaults near the centre.

    With ``parts`` the document is written as that many ordered part files
    (see :func:`fieldwork.sinks.kml.write_kml`).
    """
    view = src.analysis_view(read_lines(spark, geo_lines_path, text, "row_id"), geocoded=True)
    near = proximity.within_radius(_usable_geocoded(view), center, radius_m)
    marks = number_rows(kml_placemarks(near), "row_id", parts).withColumn("idx", F.col("idx").cast("int"))
    marks = marks.withColumn("name", xml_escape(
        F.concat(F.lit(PLACEMARK_LABEL + " "), F.col("idx").cast("string"))))
    kml.write_kml(marks, output_path, parts)


def write_kml_by_landmark(spark: SparkSession, geo_lines_path: str, landmarks_path: str,
                          output_path: str, radius_m: float = DEFAULT_RADIUS_M, parts: int | None = None) -> None:
    """Write one KML document per landmark under ``output_path``, each as one
    file unless ``parts`` tasks share the work (see :func:`fieldwork.sinks.kml.write_kml_per_group`)."""
    landmarks = spark.read.parquet(landmarks_path).select("landmark_id", "x", "y")
    view = src.analysis_view(spark.read.parquet(geo_lines_path), geocoded=True)
    pairs = proximity.near_points(_usable_geocoded(view), landmarks, radius_m=radius_m)
    marks = number_rows(kml_placemarks(pairs, keep=["landmark_id"]), "row_id", within=["landmark_id"]) \
        .withColumn("idx", F.col("idx").cast("int"))
    marks = marks.withColumn("name", xml_escape(
        F.concat(F.lit(PLACEMARK_LABEL + " "), F.col("idx").cast("string"))))
    kml.write_kml_per_group(marks, landmarks.select("landmark_id"), "landmark_id", output_path, parts)


def write_incidents(spark: SparkSession, lines_path: str, output_path: str,
                    quarantine_path: str, geocoded: bool = False) -> None:
    """Store the typed incidents table and the quarantine of short lines."""
    lines = spark.read.parquet(lines_path)
    src.ingest(lines, geocoded).write.mode("errorifexists").parquet(output_path)
    src.short_lines(lines, geocoded).write.mode("errorifexists").parquet(quarantine_path)
