"""Round trips of the text and KML writers."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fieldwork.sinks import kml
from fieldwork.sinks.text import write_key_value

BASE_KML = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2">
  <Document>
    <Placemark>
      <name>Aggravated Assault 1</name>
      <description>1 MAIN ST on 1/2/90</description>
      <Point>
        <coordinates>-79.9500,40.4400,0</coordinates>
      </Point>
    </Placemark>
  </Document>
</kml>
"""


def part_files(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def read_lines(path):
    out = []
    for f in part_files(path):
        with open(f, encoding="utf-8") as h:
            out += h.read().splitlines()
    return out


def test_key_value_export_is_sorted_by_bytes(spark, scratch):
    df = spark.createDataFrame([("b", 2), ("B", 5), ("a", 1), ("É", 3), ("Z", 9)], "token string, n long")
    out = os.path.join(scratch, "kv")
    write_key_value(df.repartition(3), out, "token", "n", order_by=["token"])
    assert read_lines(out) == ["B\t5", "Z\t9", "a\t1", "b\t2", "É\t3"]
    merged = os.path.join(scratch, "merged")
    write_key_value(df.repartition(3), merged, "token", "n", order_by=["token"], single_file=True)
    assert len(part_files(merged)) == 1 and read_lines(merged) == read_lines(out)


def test_export_fails_when_folder_exists(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "token string, n long")
    write_key_value(df, os.path.join(scratch, "kv"), "token", "n")
    with pytest.raises(PySparkException):
        write_key_value(df, os.path.join(scratch, "kv"), "token", "n")


def test_one_placemark_document_matches_byte_for_byte(spark, scratch):
    marks = spark.createDataFrame([(1, "Aggravated Assault 1", "1 MAIN ST on 1/2/90", "-79.9500,40.4400,0")],
                                  "idx int, name string, description string, coordinates string")
    out = os.path.join(scratch, "map")
    kml.write_kml(marks, out)
    (only,) = part_files(out)
    with open(only, encoding="utf-8") as h:
        assert h.read() == BASE_KML


def test_documents_per_group_parse_and_have_5_plus_7n_lines(spark, scratch):
    marks = spark.range(23).select(
        (F.col("id") % 3).alias("landmark_id"), (F.col("id") + 1).cast("int").alias("idx"),
        F.concat(F.lit("Aggravated Assault "), F.col("id").cast("string")).alias("name"),
        F.lit("&amp; on 1/1/10").alias("description"), F.lit("-79.9,40.4,0").alias("coordinates"))
    groups = spark.range(5).select(F.col("id").alias("landmark_id"))
    out = os.path.join(scratch, "maps")
    kml.write_kml_per_group(marks, groups, "landmark_id", out)
    sizes = {0: 8, 1: 8, 2: 7, 3: 0, 4: 0}
    for lm, n in sizes.items():
        lines = read_lines(os.path.join(out, f"landmark_id={lm}"))
        assert len(lines) == 5 + 7 * n
        root = ET.fromstring("\n".join(lines[1:]))
        assert len(root.findall(".//{http://www.opengis.net/kml/2.2}Placemark")) == n


def test_number_rows_matches_sorted_order(spark):
    from fieldwork.operators.numbering import number_rows
    df = spark.range(0, 5000, 7).select((F.col("id") * 13 % 5000).alias("key"), F.col("id"))
    got = [(r.idx, r.key) for r in number_rows(df.repartition(5), "key", partitions=6).collect()]
    keys = sorted(r.key for r in df.collect())
    assert sorted(got) == [(i + 1, k) for i, k in enumerate(keys)]


def test_document_written_in_parts_concatenates_to_the_same_document(spark, scratch):
    marks = spark.range(40).select(
        (F.col("id") + 1).cast("int").alias("idx"),
        F.concat(F.lit("Aggravated Assault "), (F.col("id") + 1).cast("string")).alias("name"),
        F.lit("X on 1/1/10").alias("description"), F.lit("-79.9,40.4,0").alias("coordinates"))
    one, many = os.path.join(scratch, "one"), os.path.join(scratch, "many")
    kml.write_kml(marks, one)
    kml.write_kml(marks.repartition(7), many, parts=5)
    assert len(part_files(many)) > 1
    assert read_lines(many) == read_lines(one) and len(read_lines(one)) == 5 + 7 * 40


def test_number_rows_within_groups(spark):
    from fieldwork.operators.numbering import number_rows
    rows = [(g, k) for g, n in (("a", 400), ("b", 3), ("c", 1)) for k in range(n)]
    df = spark.createDataFrame(rows, "g string, key int").repartition(5)
    got = sorted((r.g, r.key, r.idx) for r in number_rows(df, "key", partitions=6, within=["g"]).collect())
    assert got == [(g, k, k + 1) for g, k in rows]
