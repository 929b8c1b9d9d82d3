"""Run the file exports, table loads, merges and streams from a shell.

Exports and loads (output folders must not exist):

    python -m fieldwork.plans.cli word-count CORPUS OUTPUT [--merged MERGED] [--text]
    python -m fieldwork.plans.cli letter-report CORPUS OUTPUT [--text]
    python -m fieldwork.plans.cli token-search CORPUS OUTPUT [--needle fun] [--text]
    python -m fieldwork.plans.cli line-search CORPUS_PARQUET OUTPUT [--needle The]
    python -m fieldwork.plans.cli token-table CORPUS_PARQUET OUTPUT
    python -m fieldwork.plans.cli lines-table TEXT_FOLDER OUTPUT
    python -m fieldwork.plans.cli max-temperature RECORDS OUTPUT (--quarantine Q | --strict) [--text]
    python -m fieldwork.plans.cli min-temperature RECORDS OUTPUT (--quarantine Q | --strict) [--text]
    python -m fieldwork.plans.cli temperature-report TEXT_FOLDER OUTPUT --quarantine Q
    python -m fieldwork.plans.cli readings-table RECORDS_PARQUET OUTPUT --quarantine Q
    python -m fieldwork.plans.cli incidents-table LINES_PARQUET OUTPUT --quarantine Q [--geocoded]
    python -m fieldwork.plans.cli offense-total INCIDENTS OUTPUT [--text]
    python -m fieldwork.plans.cli incident-totals TEXT_FOLDER OUTPUT --quarantine Q [--center X Y] [--radius METRES]
    python -m fieldwork.plans.cli near-total INCIDENTS OUTPUT [--center X Y] [--radius METRES] [--offense NAME] [--text]
    python -m fieldwork.plans.cli near-kml GEO_INCIDENTS OUTPUT [--center X Y] [--radius METRES] [--parts N] [--text]
    python -m fieldwork.plans.cli kml-by-landmark GEO_INCIDENTS_PARQUET OUTPUT --landmarks LANDMARKS [--parts N]

The input is a Parquet table, or with ``--text`` a folder of text files.

Merging one arrived batch into a stored table (re-running a batch id
changes nothing):

    python -m fieldwork.plans.cli merge-token-counts BATCH_PARQUET TABLE --batch-id ID
    python -m fieldwork.plans.cli merge-weather BATCH_PARQUET TABLE --batch-id ID
    python -m fieldwork.plans.cli merge-incidents BATCH_PARQUET TABLE --batch-id ID

Folding a merge table that has collected many batches into a new table
(the old table is left for you to drop):

    python -m fieldwork.plans.cli compact-token-counts TABLE NEW_TABLE
    python -m fieldwork.plans.cli compact-weather TABLE NEW_TABLE
    python -m fieldwork.plans.cli compact-incidents TABLE NEW_TABLE

Storing the latest row per key of a stream's table, so that readers need
only the changes since (``--keys`` names the key columns, such as ``token``):

    python -m fieldwork.plans.cli snapshot-changelog TABLE NEW_TABLE --keys COLUMN...

Streams over a folder of arriving Parquet files (``--checkpoint`` keeps
progress; ``--once`` drains what has arrived and stops):

    python -m fieldwork.plans.cli stream-word-count SOURCE TABLE --checkpoint CK [--once]
    python -m fieldwork.plans.cli stream-line-alerts SOURCE OUTPUT --checkpoint CK [--needle The] [--once]
    python -m fieldwork.plans.cli stream-temperature-extremes SOURCE TABLE --checkpoint CK --quarantine Q [--once]
    python -m fieldwork.plans.cli stream-offense-totals SOURCE TABLE --checkpoint CK [--once]
    python -m fieldwork.plans.cli stream-incident-ingest SOURCE TABLE --checkpoint CK --quarantine Q [--once]
    python -m fieldwork.plans.cli stream-assault-surges SOURCE TABLE --checkpoint CK --reports R [--once]

The session comes from ``SparkSession.builder.getOrCreate()``, so
``spark-submit`` settings apply.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fieldwork.functions.geo import DEFAULT_CENTER, DEFAULT_RADIUS_M
from fieldwork.plans.incidents import jobs as incidents
from fieldwork.plans.text import jobs as text
from fieldwork.plans.weather import jobs as weather
from fieldwork.streaming import jobs as streams
from fieldwork.streaming import merge

#: Options that jobs cannot do without; checked before anything is read or written.
REQUIRED = {
    "readings-table": ["quarantine"],
    "incidents-table": ["quarantine"],
    "incident-totals": ["quarantine"],
    "temperature-report": ["quarantine"],
    "kml-by-landmark": ["landmarks"],
    "snapshot-changelog": ["keys"],
    "merge-token-counts": ["batch_id"],
    "merge-weather": ["batch_id"],
    "merge-incidents": ["batch_id"],
    "stream-word-count": ["checkpoint"],
    "stream-line-alerts": ["checkpoint"],
    "stream-temperature-extremes": ["checkpoint", "quarantine"],
    "stream-offense-totals": ["checkpoint"],
    "stream-incident-ingest": ["checkpoint", "quarantine"],
    "stream-assault-surges": ["checkpoint", "reports"],
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldwork")
    parser.add_argument("job")
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--merged")
    parser.add_argument("--needle")
    parser.add_argument("--quarantine")
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--geocoded", action="store_true")
    parser.add_argument("--landmarks")
    parser.add_argument("--batch-id")
    parser.add_argument("--keys", nargs="+")
    parser.add_argument("--checkpoint")
    parser.add_argument("--reports")
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--parts", type=int)
    parser.add_argument("--text", action="store_true")
    parser.add_argument("--center", type=float, nargs=2, default=DEFAULT_CENTER)
    parser.add_argument("--radius", type=float, default=DEFAULT_RADIUS_M)
    parser.add_argument("--offense", default=incidents.ASSAULT)
    a = parser.parse_args(argv)
    for option in REQUIRED.get(a.job, []):
        if getattr(a, option) is None:
            parser.error(f"{a.job} needs --{option.replace('_', '-')}")
    if a.job in ("max-temperature", "min-temperature") and not (a.quarantine or a.strict):
        parser.error(f"{a.job} needs --quarantine for malformed records, or --strict")
    spark = SparkSession.builder.appName(f"fieldwork-{a.job}").getOrCreate()
    needle = {} if a.needle is None else {"needle": a.needle}

    def batch():
        return spark.read.parquet(a.input)

    def stream(*queries):
        for query in queries:
            query.awaitTermination()

    runs = {
        "word-count": lambda: text.write_word_count(spark, a.input, a.output, a.merged, a.text),
        "letter-report": lambda: text.write_letter_report(spark, a.input, a.output, a.text),
        "token-search": lambda: text.write_token_search(spark, a.input, a.output, text=a.text, **needle),
        "line-search": lambda: text.write_line_search(spark, a.input, a.output, **needle),
        "token-table": lambda: text.write_token_table(spark, a.input, a.output),
        "lines-table": lambda: text.write_lines_table(spark, a.input, a.output),
        "max-temperature": lambda: weather.write_max_temperature(
            spark, a.input, a.output, a.quarantine, a.strict, a.text),
        "min-temperature": lambda: weather.write_min_temperature(
            spark, a.input, a.output, a.quarantine, a.strict, a.text),
        "temperature-report": lambda: weather.write_temperature_report(spark, a.input, a.output, a.quarantine),
        "readings-table": lambda: weather.write_readings(spark, a.input, a.output, a.quarantine),
        "incidents-table": lambda: incidents.write_incidents(
            spark, a.input, a.output, a.quarantine, a.geocoded),
        "offense-total": lambda: incidents.write_offense_total(spark, a.input, a.output, a.text),
        "incident-totals": lambda: incidents.write_incident_totals(
            spark, a.input, a.output, a.quarantine, a.center, a.radius),
        "near-total": lambda: incidents.write_near_total(
            spark, a.input, a.output, a.center, a.radius, a.offense, a.text),
        "near-kml": lambda: incidents.write_near_kml(
            spark, a.input, a.output, a.center, a.radius, a.parts, a.text),
        "kml-by-landmark": lambda: incidents.write_kml_by_landmark(
            spark, a.input, a.landmarks, a.output, parts=a.parts),
        "merge-token-counts": lambda: merge.merge_token_counts(
            merge.open_table(spark, a.output), batch(), a.batch_id),
        "merge-weather": lambda: merge.merge_weather_records(
            merge.open_table(spark, a.output), batch(), a.batch_id),
        "merge-incidents": lambda: merge.merge_incident_lines(
            merge.open_table(spark, a.output), batch(), a.batch_id),
        "compact-token-counts": lambda: merge.compact_token_counts(
            merge.open_table(spark, a.input), a.output),
        "compact-weather": lambda: merge.compact_weather_records(
            merge.open_table(spark, a.input), a.output),
        "compact-incidents": lambda: merge.compact_incident_lines(
            merge.open_table(spark, a.input), a.output),
        "snapshot-changelog": lambda: streams.snapshot_changelog(
            merge.open_table(spark, a.input), a.keys, a.output),
        "stream-word-count": lambda: stream(streams.start_word_count(
            spark, a.input, a.output, a.checkpoint, available_now=a.once)),
        "stream-line-alerts": lambda: stream(streams.start_line_alerts(
            spark, a.input, a.output, a.checkpoint, available_now=a.once, **needle)),
        "stream-temperature-extremes": lambda: stream(
            streams.start_temperature_extremes(
                spark, a.input, a.output, f"{a.checkpoint}/extremes", available_now=a.once),
            streams.start_weather_quarantine(
                spark, a.input, a.quarantine, f"{a.checkpoint}/quarantine", available_now=a.once)),
        "stream-offense-totals": lambda: stream(streams.start_offense_totals(
            spark, a.input, a.output, a.checkpoint, available_now=a.once)),
        "stream-incident-ingest": lambda: stream(streams.start_incident_ingest(
            spark, a.input, a.output, a.quarantine, a.checkpoint, available_now=a.once)),
        "stream-assault-surges": lambda: stream(streams.start_assault_surges(
            spark, a.input, a.output, a.reports, a.checkpoint, available_now=a.once)),
    }
    if a.job not in runs:
        parser.error(f"unknown job {a.job!r}; one of {', '.join(runs)}")
    runs[a.job]()


if __name__ == "__main__":
    main()
