"""Plain-text exports.

Rows become ``key TAB value`` lines (or the key alone) with no quoting or
escaping; the CSV writer would quote values holding quotes.  Output
folders must not exist yet.  A global sort range-partitions the rows, so
part files written in parallel are already in order; the merged export
reads those sorted partitions in order into a single file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_value_lines(df: DataFrame, key: str, value: str | None = None) -> Column:
    parts = [F.col(key).cast("string")]
    if value is not None:
        parts.append(F.coalesce(F.col(value).cast("string"), F.lit("")))
    return F.concat_ws("\t", *parts)


def write_key_value(df: DataFrame, path: str, key: str, value: str | None = None,
                    order_by: Sequence[Column | str] | None = None,
                    single_file: bool = False) -> None:
    """Write one line per row to the new folder ``path``.

    ``order_by`` sorts the lines globally; ``single_file`` merges the
    sorted result into one part file.
    """
    out = df.select(key_value_lines(df, key, value).alias("value"),
                    *[F.col(c) if isinstance(c, str) else c for c in (order_by or [])])
    if single_file:  # one task writes the file, so it sorts too: merging sorted parts may reorder them
        out = out.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by) if single_file else out.orderBy(*order_by)
    out.select("value").write.mode("errorifexists").text(path)
