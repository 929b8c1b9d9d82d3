"""Weighted rendezvous hashing: a record's key alone decides its shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a shard are numbered in this many hashed groups, each in a task of its own.
NUMBERING_GROUPS = 1024


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for ``key``.

    Each shard draws ``-weight / ln(u)`` with ``u`` in (0, 1) hashed from key
    and shard; the largest draw wins, so shards get rows in proportion to
    their weights.  A further shard takes over only the rows for which it now
    wins, and without one only its own rows move.  A null key is a key like
    any other.  A shard of weight 0 gets no rows.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), F.col(key) if isinstance(key, str) else key), 11)
            u = (bits.cast("double") + 0.5) / float(1 << 53)
            draws.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("draw"), F.lit(shard).alias("shard")))
    if not draws:
        raise ValueError("at least one shard needs a positive weight")
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str,
                  groups: int = NUMBERING_GROUPS) -> DataFrame:
    """Add ``name``: gapless numbers from 0 among the rows of each ``group`` value.

    Each group is dealt into hashed parts by ``order``; the counts of the parts
    (a row for each) say where each part's numbers begin.  So no task holds a
    whole group.  ``order`` must tell rows apart; rows that it does not tell
    apart are interchangeable.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int")
    dealt = df.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = (dealt.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                      F.coalesce(F.sum("_rows").over(before.partitionBy(group)), F.lit(0)).alias("_begin")))
    within = Window.partitionBy(group, "_part").orderBy(*order)
    return (dealt.withColumn("_at", F.row_number().over(within) - 1)
            .join(begins, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, (F.col("_begin") + F.col("_at")).cast("long"))
            .drop("_part", "_at", "_group", "_of", "_begin"))


def shard_documents(docs: DataFrame, weights: Sequence[float], grown_weight: float = 1.0,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """A shard and a place in it for every document.

    Returns ``key``, ``size`` (UTF-8 bytes plus one, 1 for a null),
    ``text_crc32``, ``shard``, ``slot`` (gapless from 0 in each shard) and
    ``grown_shard``, the shard if one of ``grown_weight`` were added.  Rows
    that repeat a key share its shard and get slots of their own.  An empty
    table gives no rows.  Further columns of ``docs`` are not read.
    """
    whole = F.coalesce(docs[text], F.lit(""))
    placed = docs.select(
        docs[key].alias("_key"), (F.octet_length(whole) + 1).cast("long").alias("size"),
        F.crc32(whole.cast("binary")).alias("text_crc32"),
        rendezvous_shard(docs[key], weights).cast("int").alias("shard"),
        rendezvous_shard(docs[key], [*weights, grown_weight]).cast("int").alias("grown_shard"))
    return (number_within(placed, "shard", ["_key", "text_crc32", "size"], "slot")
            .select(F.col("_key").alias(key), "size", "text_crc32", "shard", "slot", "grown_shard"))
