"""KML 2.2 map documents.

A document is a fixed header (XML declaration, ``kml`` element, opening
``Document``), seven lines per placemark, and two closing lines, so a
document with n placemarks has 5 + 7n lines.  Placemark text is escaped
with :func:`fieldwork.functions.fields.xml_escape`; coordinates are
``lon,lat,0`` as spelled in the input.

Lines are produced as rows (section, idx, part, text) and written in that
order.  One document is one file, so its lines end in one task; the scan,
filters and distance tests before that stay parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Opening and closing lines of a KML 2.2 document.
HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<kml xmlns="http://www.opengis.net/kml/2.2">',
    "  <Document>",
)
FOOTER = ("  </Document>", "</kml>")


def placemark_lines(placemarks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., section=1, idx, part, text): seven lines per placemark.

    ``placemarks`` needs idx, name, description, coordinates, the last
    three already escaped.
    """
    body = F.array(
        F.lit("    <Placemark>"),
        F.concat(F.lit("      <name>"), F.col("name"), F.lit("</name>")),
        F.concat(F.lit("      <description>"), F.col("description"), F.lit("</description>")),
        F.lit("      <Point>"),
        F.concat(F.lit("        <coordinates>"), F.col("coordinates"), F.lit("</coordinates>")),
        F.lit("      </Point>"),
        F.lit("    </Placemark>"))
    return placemarks.select(*by, F.lit(1).alias("section"), "idx",
                             F.posexplode(body).alias("part", "text"))


def _frame_lines(groups: DataFrame | None, by: Sequence[str]) -> DataFrame:
    rows = ([F.struct(F.lit(0).alias("section"), F.lit(i).alias("part"), F.lit(t).alias("text"))
             for i, t in enumerate(HEADER)]
            + [F.struct(F.lit(2).alias("section"), F.lit(i).alias("part"), F.lit(t).alias("text"))
               for i, t in enumerate(FOOTER)])
    return (groups.select(*by, F.explode(F.array(*rows)).alias("_r"))
            .select(*by, "_r.section", F.lit(0).alias("idx"), "_r.part", "_r.text"))


def document_lines(placemarks: DataFrame, groups: DataFrame | None = None,
                   by: Sequence[str] = ()) -> DataFrame:
    """All lines of one document, or of one document per group.

    ``groups`` lists the groups that get a document (one row per group),
    so a group without placemarks still gets a valid empty document.
    """
    if groups is None:
        groups = placemarks.sparkSession.range(1).select()
    frame = _frame_lines(groups.select(*by), by)
    return frame.unionByName(placemark_lines(placemarks, by))


def write_kml(placemarks: DataFrame, path: str, parts: int | None = None) -> None:
    """Write one KML document with all placemarks into the new folder ``path``.

    By default the document is a single file written by one task.  With
    ``parts`` the lines are range-partitioned in document order and written
    by that many tasks as ordered part files: concatenated in file-name
    order they are the document, for placemark sets too large for one task.
    """
    lines = document_lines(placemarks)
    order = ["section", "idx", "part"]
    if parts:
        laid_out = lines.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    else:
        laid_out = lines.repartition(1).sortWithinPartitions(*order)
    laid_out.select("text").write.mode("errorifexists").text(path)


def write_kml_per_group(placemarks: DataFrame, groups: DataFrame, group: str,
                        path: str, parts: int | None = None) -> None:
    """Write one document per group under ``path/<group>=<value>/``.

    By default a document is a single file.  With ``parts`` that many tasks
    share all lines in document order, so a group with very many placemarks
    becomes several ordered part files, as in :func:`write_kml`.
    """
    lines = document_lines(placemarks, groups, [group])
    order = [group, "section", "idx", "part"]
    laid_out = lines.repartitionByRange(parts, *order) if parts else lines.repartition(group)
    (laid_out.sortWithinPartitions(*order).select(group, "text")
     .write.mode("errorifexists").partitionBy(group).text(path))
