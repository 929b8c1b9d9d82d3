"""Incremental jobs: Structured Streaming queries and batch-merged tables.

Streams read arriving Parquet files, keep their progress (and, for
aggregations, their state) in a checkpoint folder, and publish through
sinks that are idempotent per micro-batch, so a job stopped at any point
resumes without losing or repeating input.
"""
