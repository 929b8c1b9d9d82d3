"""fieldwork: Spark jobs for line-oriented records.

Three families of raw line data are covered:

* text corpora (word, letter and symbol frequencies, corpus statistics,
  literal substring search, sketches, incremental and streaming counts);
* fixed-width hourly weather observations (parsing with a quarantine,
  per-year and per-station temperature extremes, quality profiles);
* tab-delimited incident reports (parsing, offense counts, planar
  proximity to points and landmarks, KML export, spatial hot spots).

Everything is expressed with the DataFrame API so Catalyst plans the
work; Python only builds plans.  Sub-packages:

``functions``  column expressions shared by all jobs
``sources``    readers and parsers that turn raw lines into typed tables
``operators``  DataFrame -> DataFrame building blocks
``sinks``      text, key/value and KML writers
``plans``      the named jobs, one function per job
``streaming``  Structured Streaming jobs and incrementally merged tables
"""

__version__ = "0.1.0"
