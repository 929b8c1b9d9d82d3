"""Evaluating per-row expressions exactly once.

Catalyst pushes filters below projections by substituting each column's
expression into the filter, so a column used three times in a filter is
computed three times, and expressions built on it multiply.  For parsing
raw lines (split, trim, number tests) that is wasteful.  Wrapping the
projection in a one-element ``inline`` generator evaluates it once per row
and keeps later filters above it, while staying inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_once(df: DataFrame, *cols: Column | str) -> DataFrame:
    """``df.select(*cols)``, with every expression evaluated once per row."""
    named = [F.col(c) if isinstance(c, str) else c for c in cols]
    return df.select(F.inline(F.array(F.struct(*named))))


def add_once(df: DataFrame, *cols: Column) -> DataFrame:
    """``df`` with ``cols`` added, each evaluated once per row; unused columns of ``df`` are still pruned."""
    return df.select("*", F.inline(F.array(F.struct(*cols))))
