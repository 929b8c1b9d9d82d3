"""Reading folders of text files back with file names and line numbers."""

from __future__ import annotations

import os

import pytest

from fieldwork.sources import weather
from fieldwork.sources.text_files import read_lines, read_text_folder


def write(root, name, content: bytes):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as h:
        h.write(content)


def test_round_trip_keeps_blank_lines_positions_and_strips_one_cr(spark, scratch):
    # Made-up file contents, including CR LF endings and blank lines.
    files = {
        "shelf000/a.txt": ["first", "", "  indented", "　", "last"],
        "shelf001/b.txt": ["x\r", "", "y\r\r", "z"],
        "c.txt": ["only"],
    }
    for name, lines in files.items():
        write(scratch, name, "".join(line + "\n" for line in lines).encode("utf-8"))
    got = sorted((r.file_name, r.line_no, r.line) for r in read_text_folder(spark, scratch).collect())
    want = sorted((name, i + 1, line[:-1] if line.endswith("\r") else line)
                  for name, lines in files.items() for i, line in enumerate(lines))
    assert got == want


def test_line_numbers_survive_split_files(spark, scratch):
    lines = [f"line {i} " + "w" * (i % 37) for i in range(5000)]
    write(scratch, "big/one.txt", "".join(line + "\n" for line in lines).encode("utf-8"))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_text_folder(spark, scratch)
        assert df.rdd.getNumPartitions() > 5
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def test_folder_and_file_names_with_spaces_and_plus(spark, scratch):
    root = os.path.join(scratch, "my texts+1")
    write(root, "a b/c+d %e.txt", b"one\ntwo\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_text_folder(spark, root).collect())
    assert got == [("a b/c+d %e.txt", 1, "one"), ("a b/c+d %e.txt", 2, "two")]


def test_last_line_without_newline_and_empty_files(spark, scratch):
    write(scratch, "no_end.txt", "a\n\nb".encode("utf-8"))
    write(scratch, "empty.txt", b"")
    write(scratch, "blank.txt", b"\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_text_folder(spark, scratch).collect())
    assert got == [("blank.txt", 1, ""), ("no_end.txt", 1, "a"), ("no_end.txt", 2, ""),
                   ("no_end.txt", 3, "b")]


@pytest.mark.parametrize("row_id", [None, "record_id"])
def test_line_ends_are_removed_once_however_often_a_line_is_used(spark, scratch, row_id):
    write(scratch, "a.txt", b"too short\n")
    used_often = weather.readings(read_lines(spark, scratch, text=True, row_id=row_id)).filter(weather.is_valid())
    assert used_often._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1


def test_both_readers_give_the_same_lines_for_odd_bytes(spark, scratch):
    # Made-up file with blank lines, two carriage returns and a byte that isn't UTF-8.
    write(scratch, "odd.txt", b"\r\na\r\r\n\nb\xe9cd\r\n\rx")
    want = ["", "a\r", "", "b\ufffdcd", "\rx"]
    assert sorted(r.line for r in read_lines(spark, scratch, text=True).collect()) == sorted(want)
    numbered = read_text_folder(spark, scratch)
    assert [r.line for r in sorted(numbered.collect(), key=lambda r: r.line_no)] == want
    assert [r.line_no for r in numbered.filter("length(line) = 4").collect()] == [4]
