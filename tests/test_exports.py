"""The file exports, run end to end on the smallest stored tables."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

import pytest

from fieldwork.plans.cli import main

from .conftest import data_dir


def lines_of(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f, encoding="utf-8") as h:
            out += h.read().split("\n")[:-1]
    return out


def test_word_count_export_sorted_and_merged(spark, scratch):
    src = os.path.join(data_dir("sf0.001"), "corpus_lines.parquet")
    out, merged = os.path.join(scratch, "wc"), os.path.join(scratch, "wc-merged")
    main(["word-count", src, out, "--merged", merged])
    rows = lines_of(out)
    tokens = [r.split("\t")[0] for r in rows]
    assert tokens == sorted(tokens, key=lambda t: t.encode("utf-8"))
    assert len(glob.glob(os.path.join(merged, "part-*"))) == 1 and lines_of(merged) == rows


def test_letter_report_most_frequent_first(spark, scratch):
    src = os.path.join(data_dir("sf0.001"), "corpus_lines.parquet")
    out = os.path.join(scratch, "letters")
    main(["letter-report", src, out])
    pairs = [(r.split("\t")[0], int(r.split("\t")[1])) for r in lines_of(out)]
    assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0])) and len(pairs) <= 52


def test_temperature_export_ordered_by_year(spark, scratch):
    src = os.path.join(data_dir("sf0.001"), "weather_lines.parquet")
    out, q = os.path.join(scratch, "max"), os.path.join(scratch, "quarantine")
    main(["max-temperature", src, out, "--quarantine", q])
    years = [r.split("\t")[0] for r in lines_of(out)]
    assert years == sorted(years) and years
    assert spark.read.parquet(q).columns == ["record_id", "reason", "line"]


def test_kml_exports_are_well_formed(spark, scratch):
    folder = data_dir("sf0.01")
    geo = os.path.join(folder, "geo_incident_lines.parquet")
    out = os.path.join(scratch, "map")
    main(["near-kml", geo, out])
    doc = lines_of(out)
    root = ET.fromstring("\n".join(doc[1:]))
    marks = root.findall(".//{http://www.opengis.net/kml/2.2}Placemark")
    assert len(doc) == 5 + 7 * len(marks)
    names = [m.find("{http://www.opengis.net/kml/2.2}name").text for m in marks]
    assert names == [f"Aggravated Assault {i}" for i in range(1, len(marks) + 1)]
    per = os.path.join(scratch, "maps")
    main(["kml-by-landmark", geo, per, "--landmarks", os.path.join(folder, "landmarks.parquet")])
    docs = glob.glob(os.path.join(per, "landmark_id=*"))
    assert len(docs) == 16
    for d in docs:
        ET.fromstring("\n".join(lines_of(d)[1:]))


def test_count_exports(spark, scratch):
    src = os.path.join(data_dir("sf0.001"), "incident_lines.parquet")
    main(["offense-total", src, os.path.join(scratch, "t")])
    main(["near-total", src, os.path.join(scratch, "n")])
    (total,) = lines_of(os.path.join(scratch, "t"))
    (near,) = lines_of(os.path.join(scratch, "n"))
    assert total.startswith("aggravatedAssaultsPlusRobberies\t")
    assert near.startswith("aggravatedAssaultsWithin100m\t")


def test_table_loads_merges_and_streams_from_the_shell(spark, scratch):
    folder = data_dir("sf0.001")
    weather_path = os.path.join(folder, "weather_lines.parquet")
    main(["readings-table", weather_path, os.path.join(scratch, "readings"),
          "--quarantine", os.path.join(scratch, "bad")])
    n = spark.read.parquet(os.path.join(scratch, "readings")).count()
    bad = spark.read.parquet(os.path.join(scratch, "bad")).count()
    assert n + bad == spark.read.parquet(weather_path).count()
    table = os.path.join(scratch, "dedup")
    main(["merge-weather", weather_path, table, "--batch-id", "all"])
    main(["merge-weather", weather_path, table, "--batch-id", "all"])
    from fieldwork.streaming import merge
    copies = merge.weather_table(merge.open_table(spark, table)).agg({"copies": "sum"}).first()[0]
    assert copies == n
    corpus = os.path.join(folder, "corpus_lines.parquet")
    src, out, ck = (os.path.join(scratch, p) for p in ("arrivals", "counts", "ck"))
    spark.read.parquet(corpus).write.parquet(src)
    main(["stream-word-count", src, out, "--checkpoint", ck, "--once"])
    from fieldwork.streaming import jobs
    from fieldwork.plans.text import jobs as text
    assert sorted(jobs.word_count_table(spark, out).collect()) == \
        sorted(text.word_count(spark, folder).collect())


def test_strict_temperature_export_fails_on_malformed_record(spark, scratch):
    import pytest
    from pyspark.errors import PySparkException

    from fieldwork.sources import weather
    src = os.path.join(data_dir("sf0.001"), "weather_lines.parquet")
    assert weather.quarantine(spark.read.parquet(src)).count() > 0
    with pytest.raises(PySparkException, match="malformed weather record"):
        main(["max-temperature", src, os.path.join(scratch, "strict"), "--strict"])


def test_kml_in_parts_equals_single_file(spark, scratch):
    geo = os.path.join(data_dir("sf0.01"), "geo_incident_lines.parquet")
    main(["near-kml", geo, os.path.join(scratch, "one")])
    main(["near-kml", geo, os.path.join(scratch, "parts"), "--parts", "4"])
    assert lines_of(os.path.join(scratch, "parts")) == lines_of(os.path.join(scratch, "one"))


def test_compaction_from_the_shell(spark, scratch):
    from fieldwork.streaming import merge
    src = os.path.join(data_dir("sf0.001"), "incident_lines.parquet")
    table, new = os.path.join(scratch, "t"), os.path.join(scratch, "t2")
    main(["merge-incidents", src, table, "--batch-id", "a"])
    main(["compact-incidents", table, new])
    assert sorted(merge.incident_table(merge.open_table(spark, new)).collect()) == \
        sorted(merge.incident_table(merge.open_table(spark, table)).collect())


def test_cli_rejects_unknown_jobs_and_missing_options(spark, scratch):
    import pytest
    with pytest.raises(SystemExit):
        main(["no-such-job", "in", os.path.join(scratch, "out")])
    with pytest.raises(SystemExit):
        main(["merge-incidents", "in", os.path.join(scratch, "t")])
    with pytest.raises(SystemExit):
        main(["stream-word-count", "in", os.path.join(scratch, "t")])


def as_text_files(spark, table, id_column, folder):
    """The stored lines as text files, in id order: one file for each partition."""
    lines = spark.read.parquet(table)
    lines.repartitionByRange(3, id_column).sortWithinPartitions(id_column).select("line").write.text(folder)


def test_weather_and_incident_jobs_read_text_files(spark, scratch):
    folder = data_dir("sf0.001")
    at = lambda name: os.path.join(scratch, name)
    for table, id_column, jobs in (
            ("weather_lines", "record_id", ("max-temperature", "min-temperature")),
            ("incident_lines", "row_id", ("offense-total", "near-total")),
            ("geo_incident_lines", "row_id", ("near-kml",))):
        stored = os.path.join(folder, f"{table}.parquet")
        as_text_files(spark, stored, id_column, at(table))
        for job in jobs:
            extra = lambda kind: ["--quarantine", at(f"{job}-{kind}-bad")] if "temperature" in job else \
                ["--radius", "5000"] if "near" in job else []
            main([job, stored, at(f"{job}-parquet"), *extra("parquet")])
            main([job, at(table), at(f"{job}-text"), "--text", *extra("text")])
            assert lines_of(at(f"{job}-text")) == lines_of(at(f"{job}-parquet"))
            assert lines_of(at(f"{job}-text"))
    bad = [sorted(r.line for r in spark.read.parquet(at(f"max-temperature-{kind}-bad")).collect())
           for kind in ("parquet", "text")]
    assert bad[0] == bad[1] and bad[0]


def test_near_total_takes_center_radius_and_offense(spark, scratch):
    path, table = os.path.join(scratch, "lines"), "line string"
    # Reports made up for this test: two robberies and an assault near (1000, 2000) feet.
    rows = [f"{x}\t2000\t1200\tA ST\t{offense}\t1/2/15" for x, offense in
            ((1000, "ROBBERY"), (1300, "ROBBERY"), (1000, "AGGRAVATED ASSAULT"), (9000, "ROBBERY"))]
    spark.createDataFrame([(r,) for r in rows], table).write.parquet(path)
    for radius, n in ((50, 1), (100, 2), (5000, 3)):
        out = os.path.join(scratch, f"near-{radius}")
        main(["near-total", path, out, "--center", "1000", "2000", "--radius", str(radius), "--offense", "Robbery"])
        assert lines_of(out)[0].split("\t")[1] == str(n)


def test_required_options_are_checked_first(scratch):
    for job in ("readings-table", "incidents-table", "kml-by-landmark", "max-temperature",
                "stream-incident-ingest", "stream-temperature-extremes"):
        with pytest.raises(SystemExit):
            main([job, "missing", os.path.join(scratch, "out"), *(["--checkpoint", "ck"] if "stream" in job else [])])
        assert not os.path.exists(os.path.join(scratch, "out"))
