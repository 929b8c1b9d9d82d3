"""Incident streams over reports made up for the test, stopped and started again between deliveries."""

from __future__ import annotations

import datetime as dt

import numpy as np

from fieldwork.operators.recent import with_recent_count
from fieldwork.sources import incidents
from fieldwork.streaming import jobs

START = dt.datetime(2020, 2, 1)


def made_up_reports(n: int = 160) -> list[tuple]:
    """Reports in order of arrival: several share a minute, some lines come again, some are short."""
    draw = np.random.default_rng(4)
    rows = []
    for k, minute in enumerate(sorted(draw.integers(0, 90, n) * 1440)):
        offense = draw.choice(["AGGRAVATED ASSAULT", " Aggravated Assault ", "ROBBERY"])
        line = f"1354326.9\t411447.8\t0900\t{k} Elm St\t{offense}\t1/2/20\t{draw.choice(['', '001', '002'])}"
        if k % 7 == 6:
            line = rows[int(draw.integers(0, k))][2]
        rows.append((n - k, "feed", "too\tshort" if k % 31 == 30 else line, START + dt.timedelta(minutes=int(minute))))
    return rows


def in_deliveries(spark, folder, rows, start):
    """Deliver the rows in three parts cut between times; drain after each and once more at the end."""
    times = [START + dt.timedelta(days=d) for d in (-1, 30, 31, 200)]
    for low, high in [*zip(times, times[1:]), (times[-1], times[-1])]:
        part = [r for r in rows if low <= r[3] < high]
        if part:
            spark.createDataFrame(part, jobs.INCIDENT_SCHEMA).write.mode("append").parquet(f"{folder}/arrivals")
        start(f"{folder}/arrivals").awaitTermination()


def test_each_assault_is_counted_with_those_of_the_last_four_weeks(spark, scratch):
    rows = made_up_reports()
    in_deliveries(spark, scratch, rows, lambda arrivals: jobs.start_assault_surges(
        spark, arrivals, f"{scratch}/table", f"{scratch}/reports", f"{scratch}/checkpoint"))
    first = {}
    for row_id, _, line, at in sorted(rows, key=lambda r: (r[3], r[0])):
        fields = line.split("\t")
        if len(fields) == 7 and fields[4].strip().lower() == "aggravated assault" and fields[6]:
            first.setdefault(line, (at, row_id, fields[6]))
    want = {(row_id, tract, at, sum(t == tract and at - dt.timedelta(days=28) <= a and (a, r) <= (at, row_id) for a, r, t in first.values()))
            for at, row_id, tract in first.values()}
    got = [tuple(r) for r in jobs.assault_surges_table(spark, f"{scratch}/table").collect()]
    assert set(got) == want and len(got) == len(want) > 30 and max(r[3] for r in got) > 5


def test_lines_sent_again_need_no_state_for_each_line(spark, scratch):
    rows, queries = made_up_reports(60), []
    again = [(1000 + r[0], r[1], r[2], START + dt.timedelta(days=40)) for r in rows]  # all lines once more, later

    def start(arrivals):
        queries.append(jobs.start_assault_surges(spark, arrivals, f"{scratch}/table", f"{scratch}/reports", f"{scratch}/checkpoint"))
        return queries[-1]

    in_deliveries(spark, scratch, [r for r in rows if r[3] < START + dt.timedelta(days=30)], start)
    before = sorted(jobs.assault_surges_table(spark, f"{scratch}/table").collect())
    in_deliveries(spark, scratch, [r for r in again if r[2] in {x[2] for x in rows if x[3] < START + dt.timedelta(days=30)}], start)
    assert before and sorted(jobs.assault_surges_table(spark, f"{scratch}/table").collect()) == before
    assert not any(p["stateOperators"] for q in queries for p in q.recentProgress)


def test_recent_rows_of_a_busy_group(spark):
    times = [START + dt.timedelta(hours=6 * (k // 3)) for k in range(300)]
    table = spark.createDataFrame([(k, "g", t) for k, t in enumerate(times)], "id long, g string, t timestamp_ntz")
    want = {k: sum(t - dt.timedelta(days=2) <= u for u in times[:k + 1]) for k, t in enumerate(times)}
    assert {r.id: r.n_recent for r in with_recent_count(table, "g", "t", "id", 2).collect()} == want
    assert with_recent_count(table.limit(0), "g", "t", "id", 2).count() == 0


def test_totals_and_the_incident_table_survive_restarts(spark, scratch):
    rows = made_up_reports(60)
    table = spark.createDataFrame(rows, jobs.INCIDENT_SCHEMA)
    in_deliveries(spark, f"{scratch}/totals", rows, lambda arrivals: jobs.start_offense_totals(
        spark, arrivals, f"{scratch}/totals/table", f"{scratch}/totals/checkpoint"))
    offenses = [r.offense for r in incidents.analysis_view(table).collect()]
    totals = [r.n for r in jobs.offense_totals_table(spark, f"{scratch}/totals/table").collect()]
    assert totals == [len(offenses), offenses.count("aggravated assault")]
    in_deliveries(spark, f"{scratch}/ingest", rows, lambda arrivals: jobs.start_incident_ingest(
        spark, arrivals, f"{scratch}/ingest/table", f"{scratch}/ingest/short", f"{scratch}/ingest/checkpoint"))
    key = lambda r: r.row_id
    assert sorted(jobs.incident_table(spark, f"{scratch}/ingest/table").collect(), key=key) == sorted(incidents.ingest(table).collect(), key=key)
