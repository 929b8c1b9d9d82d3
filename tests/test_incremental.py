"""Merged tables and streaming jobs: restarts and repeats change nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from fieldwork.operators import text as T
from fieldwork.plans import cli
from fieldwork.sources.tables import corpus_text
from fieldwork.streaming import jobs, merge
from fieldwork.streaming.storage import BatchTable

CORPUS = "line_id long, file_name string, line_no int, line string, loaded_at timestamp_ntz"


def corpus(spark, rows):
    return spark.createDataFrame(rows, CORPUS)


def made_up_lines(n_files=6, per_file=20):
    import datetime
    base = datetime.datetime(2026, 1, 1)
    rows, i = [], 0
    for f in range(n_files):
        for j in range(per_file):
            rows.append((i, f"shelf/f{f}.txt", j + 1,
                         None if j == 7 else f"The w{j % 5} x{f} w{j % 3}\r" if j % 4 == 0 else f"w{j % 5} y",
                         base + datetime.timedelta(days=f)))
            i += 1
    return rows


def exact_counts(df):
    return sorted(tuple(r) for r in T.token_counts(corpus_text(df)).collect())


def test_token_count_merge_is_idempotent_per_batch_and_file(spark, scratch):
    rows = made_up_lines()
    df = corpus(spark, rows)
    table = merge.open_table(spark, os.path.join(scratch, "counts"))
    files = sorted({r[1] for r in rows})
    batches = [files[:2], files[2:4], files[4:]]
    for b, names in enumerate(batches):
        merge.merge_token_counts(table, df.filter(F.col("file_name").isin(names)), b)
    first = sorted(tuple(r) for r in merge.token_count_table(table).collect())
    merge.merge_token_counts(table, df.filter(F.col("file_name").isin(batches[0])), 0)
    merge.merge_token_counts(table, df.filter(F.col("file_name").isin(batches[1])), "again")
    again = sorted(tuple(r) for r in merge.token_count_table(table).collect())
    assert first == again
    assert [(t, n) for t, n, _ in first] == exact_counts(df)
    files_per_token = dict((t, f) for t, _, f in first)
    assert files_per_token["y"] == 6 and files_per_token["x0"] == 1


def test_incident_dedup_merge_keeps_first_copy(spark, scratch):
    import datetime
    t0 = datetime.datetime(2020, 1, 1)
    rows = [(5, "a", t0 + datetime.timedelta(days=2)), (3, "a", t0 + datetime.timedelta(days=2)),
            (9, "a", t0 + datetime.timedelta(days=5)), (1, "b", t0)]
    df = spark.createDataFrame(rows, "row_id long, line string, received_at timestamp_ntz")
    table = merge.open_table(spark, os.path.join(scratch, "dedup"))
    merge.merge_incident_lines(table, df.filter("row_id != 9"), 1)
    merge.merge_incident_lines(table, df.filter("row_id = 9"), 2)
    merge.merge_incident_lines(table, df.filter("row_id = 9"), 2)
    got = sorted((r.row_id, r.line, r.copies) for r in merge.incident_table(table).collect())
    assert got == [(1, "b", 1), (3, "a", 3)]


def test_streaming_word_count_resumes_without_loss_or_double_counting(spark, scratch):
    rows = made_up_lines()
    src, table, ckpt = (os.path.join(scratch, p) for p in ("in", "table", "ckpt"))
    df = corpus(spark, rows)
    files = sorted({r[1] for r in rows})
    for names in (files[:3], files[3:], []):
        if names:
            df.filter(F.col("file_name").isin(names)).write.mode("append").parquet(src)
        jobs.start_word_count(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in jobs.word_count_table(spark, table).collect())
    assert got == exact_counts(df)


def test_streaming_line_alerts_once_each(spark, scratch):
    rows = made_up_lines()
    src, out, ckpt = (os.path.join(scratch, p) for p in ("in", "alerts", "ckpt"))
    df = corpus(spark, rows)
    df.filter("line_id < 50").write.mode("append").parquet(src)
    jobs.start_line_alerts(spark, src, out, ckpt).awaitTermination()
    df.filter("line_id >= 50").write.mode("append").parquet(src)
    jobs.start_line_alerts(spark, src, out, ckpt).awaitTermination()
    jobs.start_line_alerts(spark, src, out, ckpt).awaitTermination()
    got = sorted(r.line_id for r in spark.read.parquet(out).collect())
    want = sorted(r[0] for r in rows if r[3] is not None and "The" in r[3])
    assert got == want


def test_changelog_latest_rows(spark, scratch):
    t = BatchTable(spark, os.path.join(scratch, "log"))
    t.write(spark.createDataFrame([("a", 1), ("b", 1)], "token string, n long"), 0)
    t.write(spark.createDataFrame([("a", 3)], "token string, n long"), 1)
    t.write(spark.createDataFrame([("a", 3)], "token string, n long"), 1)
    got = sorted(tuple(r) for r in jobs.latest_rows(t, ["token"]).collect())
    assert got == [("a", 3), ("b", 1)]


def test_stream_stopped_mid_run_then_restarted_counts_each_line_once(spark, scratch):
    import time
    rows = made_up_lines(n_files=8)
    src, table, ckpt = (os.path.join(scratch, p) for p in ("in", "table", "ckpt"))
    df = corpus(spark, rows)
    for name in sorted({r[1] for r in rows}):
        df.filter(F.col("file_name") == name).coalesce(1).write.mode("append").parquet(src)
    query = jobs.start_word_count(spark, src, table, ckpt, available_now=False, files_per_batch=1)
    deadline = time.time() + 120
    while not query.recentProgress and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    jobs.start_word_count(spark, src, table, ckpt, files_per_batch=3).awaitTermination()
    got = sorted(tuple(r) for r in jobs.word_count_table(spark, table).collect())
    assert got == exact_counts(df)


def test_compacted_tables_keep_results_and_refuse_folded_batches(spark, scratch):
    rows = made_up_lines(n_files=6)
    df = corpus(spark, rows)
    files = sorted({r[1] for r in rows})
    table = merge.open_table(spark, os.path.join(scratch, "counts"))
    for b, names in enumerate([files[:2], files[2:4]]):
        merge.merge_token_counts(table, df.filter(F.col("file_name").isin(names)), b)
    before = sorted(tuple(r) for r in merge.token_count_table(table).collect())
    compacted = merge.compact_token_counts(table, os.path.join(scratch, "counts-compacted"))
    assert sorted(tuple(r) for r in merge.token_count_table(compacted).collect()) == before
    assert compacted.read().select("batch").distinct().count() == 1
    # A folded batch and a known file under a new id both change nothing.
    merge.merge_token_counts(compacted, df.filter(F.col("file_name").isin(files[:2])), 0)
    merge.merge_token_counts(compacted, df.filter(F.col("file_name") == files[0]), "late")
    assert sorted(tuple(r) for r in merge.token_count_table(compacted).collect()) == before
    merge.merge_token_counts(compacted, df.filter(F.col("file_name").isin(files[4:])), 2)
    got = sorted((t, n) for t, n, _ in merge.token_count_table(compacted).collect())
    assert got == exact_counts(df)


def test_compacted_dedup_table(spark, scratch):
    import datetime
    t0 = datetime.datetime(2020, 1, 1)
    rows = [(5, "a", t0 + datetime.timedelta(days=2)), (3, "a", t0 + datetime.timedelta(days=2)),
            (9, "a", t0 + datetime.timedelta(days=5)), (1, "b", t0), (4, "c", t0)]
    df = spark.createDataFrame(rows, "row_id long, line string, received_at timestamp_ntz")
    table = merge.open_table(spark, os.path.join(scratch, "dedup"))
    merge.merge_incident_lines(table, df.filter("row_id in (3, 5, 1)"), 1)
    merge.merge_incident_lines(table, df.filter("row_id = 9"), 2)
    compacted = merge.compact_incident_lines(table, os.path.join(scratch, "dedup-compacted"))
    merge.merge_incident_lines(compacted, df.filter("row_id = 9"), 2)
    merge.merge_incident_lines(compacted, df.filter("row_id = 4"), 3)
    got = sorted((r.row_id, r.line, r.copies) for r in merge.incident_table(compacted).collect())
    assert got == [(1, "b", 1), (3, "a", 3), (4, "c", 1)]


def test_compacted_weather_table(spark, scratch):
    import datetime

    from .test_weather import record
    t0 = datetime.datetime(1950, 1, 1)
    a, b = record("1901", "+0100", "1"), record("1902", "-0020", "5")
    rows = [(7, "f", a, t0), (2, "f", a, t0 + datetime.timedelta(days=3)), (4, "f", b, t0),
            (1, "f", "too short", t0)]
    df = spark.createDataFrame(rows, "record_id long, file_name string, line string, loaded_at timestamp_ntz")
    table = merge.open_table(spark, os.path.join(scratch, "w"))
    merge.merge_weather_records(table, df.filter("record_id in (7, 1)"), "x")
    merge.merge_weather_records(table, df.filter("record_id in (2, 4)"), "y")
    compacted = merge.compact_weather_records(table, os.path.join(scratch, "w-compacted"))
    merge.merge_weather_records(compacted, df.filter("record_id in (2, 4)"), "y")
    got = sorted(tuple(r) for r in merge.weather_table(compacted).collect())
    assert got == [(4, "12345699999", "1902", -20, "5", 1), (7, "12345699999", "1901", 100, "1", 2)]


def test_weather_fields_are_read_from_the_text_of_the_first_copy(spark, scratch):
    import datetime

    from .test_weather import record
    day = lambda n: datetime.datetime(1950, 1, n)
    a, b = record("1901", "+0100", "1"), record("1902", "-9999", "7", month="xx")
    rows = [(7, a, day(2)), (7, a, day(2)), (5, a, day(3)), (None, a, day(4)), (3, b, None), (2, b, day(1)), (1, None, day(1)), (4, "", day(1))]
    df = spark.createDataFrame(rows, "record_id long, line string, loaded_at timestamp_ntz")
    table = merge.open_table(spark, os.path.join(scratch, "w"))
    for batch, part in (("x", df), ("y", df.filter("record_id = 5")), ("x", df)):
        merge.merge_weather_records(table, part, batch)
    result = merge.weather_table(table)
    assert sorted(tuple(r) for r in result.collect()) == [
        (3, "12345699999", "1902", -9999, "7", 2), (7, "12345699999", "1901", 100, "1", 5)]
    assert table.read().columns == ["line", "loaded_at", "record_id", "station", "year", "temp_tenths", "quality", "copies", "batch"]
    # Only what tells copies apart is read and shuffled.
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "line:string" in plan and "station:string" not in plan


def test_changelog_snapshot_then_newer_batches(spark, scratch):
    t = BatchTable(spark, os.path.join(scratch, "log"))
    schema = "token string, n long"
    t.write(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    t.write(spark.createDataFrame([("a", 3)], schema), 1)
    snap = jobs.snapshot_changelog(t, ["token"], os.path.join(scratch, "snap"))
    t.write(spark.createDataFrame([("b", 4), ("c", 1)], schema), 2)
    got = sorted(tuple(r) for r in jobs.latest_rows(t, ["token"], snap).collect())
    assert got == sorted(tuple(r) for r in jobs.latest_rows(t, ["token"]).collect())
    assert got == [("a", 3), ("b", 4), ("c", 1)]


def test_tables_without_any_batch_are_empty(spark, scratch):
    new = lambda name: os.path.join(scratch, name)
    lines = spark.createDataFrame([], "line_id long, file_name string, line_no int, line string, loaded_at timestamp_ntz")
    table = merge.open_table(spark, new("counts"))
    assert merge.token_count_table(table).count() == 0
    merge.merge_token_counts(table, lines, 0)
    assert merge.token_count_table(table).count() == 0
    assert merge.incident_table(merge.open_table(spark, new("a"))).count() == 0
    assert merge.weather_table(merge.open_table(spark, new("b"))).count() == 0
    assert jobs.word_count_table(spark, new("c")).count() == 0
    assert jobs.temperature_extremes_table(spark, new("d")).count() == 0
    assert [r.n for r in jobs.offense_totals_table(spark, new("e")).collect()] == [0, 0]
    assert jobs.incident_table(spark, new("f")).count() == 0


def test_counts_and_file_names_are_stored_in_one_write(spark, scratch, monkeypatch):
    writes = []
    monkeypatch.setattr(BatchTable, "write", lambda self, rows, batch_id: writes.append(rows.collect()))
    lines = spark.createDataFrame([("f", "a b a")], "file_name string, line string")
    merge.merge_token_counts(merge.open_table(spark, os.path.join(scratch, "t")), lines, 0)
    assert sorted(map(tuple, *writes), key=str) == [("a", 2, 1, None), ("b", 1, 1, None), (None, None, None, "f")]


def test_names_of_merged_files_lie_apart_from_counts(spark, scratch):
    path = os.path.join(scratch, "t")
    table = merge.open_table(spark, path)
    merge.merge_token_counts(table, corpus(spark, made_up_lines()), 0)
    kinds = (table.read().groupBy(F.input_file_name().alias("file"))
             .agg(F.count("token").alias("counts"), F.count("file_name").alias("names")).collect())
    assert all(r.counts == 0 or r.names == 0 for r in kinds) and sum(r.names for r in kinds) == 6
    plan = merge._merged_files(table.read())._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNull(token)]" in plan


def test_snapshot_from_the_command_line(spark, scratch):
    new = lambda name: os.path.join(scratch, name)
    log = BatchTable(spark, new("log"))
    for batch, rows in enumerate([[("a", 1), ("b", 1)], [("a", 3)]]):
        log.write(spark.createDataFrame(rows, "token string, n long"), batch)
    cli.main(["snapshot-changelog", new("log"), new("snapshot"), "--keys", "token"])
    assert sorted(tuple(r) for r in jobs.word_count_table(spark, new("log"), new("snapshot")).collect()) == [("a", 3), ("b", 1)]


def test_streams_go_on_after_a_restart(spark, scratch):
    import datetime
    new = lambda name: os.path.join(scratch, name)
    year = lambda y, tenths: "0" * 4 + "123456" + "99999" + y + "0" * 68 + f"{tenths:+05d}" + "1" + "0" * 10
    arrivals = [[(1, year("1901", 100)), (2, year("1901", -30))], [(3, year("1901", 250)), (4, year("1902", 5))]]
    for number, rows in enumerate(arrivals):
        stamped = [(i, "f", line, datetime.datetime(2026, 1, 1 + number)) for i, line in rows]
        spark.createDataFrame(stamped, "record_id long, file_name string, line string, loaded_at timestamp_ntz").write.mode("append").parquet(new("in"))
        for _ in range(2):  # the second run finds nothing new
            jobs.start_temperature_extremes(spark, new("in"), new("table"), new("checkpoint")).awaitTermination()
    got = {r.year: tuple(r) for r in jobs.temperature_extremes_table(spark, new("table")).collect()}
    assert set(got) == {"1901", "1902"} and {-30, 250} <= set(got["1901"]) and 5 in got["1902"]
