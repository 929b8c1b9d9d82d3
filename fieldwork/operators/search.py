"""Matching many literal search terms at once.

A text that contains a term also contains the term's first three
characters (or the whole of a shorter term).  So texts and terms meet in an
equi-join on these short substrings, and a literal test of the pairs that
met removes the false ones.  Only a hash of the text travels with its
substrings; the text itself is fetched once a term is in sight.  The plan is
the same for one term and for millions: Spark sends a small table of terms to
the tasks that read the texts, and shuffles a large one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a term that texts are looked up by.
KEY_LENGTH = 3


def _substrings(text: Column, length: int) -> Column:
    """The distinct substrings of ``text`` with ``length`` characters, found in one pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def join_containing(texts: DataFrame, text_col: str, terms: DataFrame,
                    needle_col: str, ignore_case: bool = False) -> DataFrame:
    """Pairs (text row, term row) where the text contains the needle.

    NULL texts and needles never match; the empty needle matches every other
    text.  With ``ignore_case`` both sides are compared in Unicode lower case.
    Repeated rows of either side are matched each.
    """
    fold = F.lower if ignore_case else (lambda c: c)
    texts = (texts.filter(F.col(text_col).isNotNull()).withColumn("_t", fold(F.col(text_col)))
             .withColumn("_h", F.xxhash64("_t")))
    terms = terms.filter(F.col(needle_col).isNotNull()).withColumn("_n", fold(F.col(needle_col)))
    needles = (terms.select("_n").filter(F.col("_n") != "").distinct()
               .withColumn("_key", F.substring("_n", 1, KEY_LENGTH)))
    # At most four numbers: the lengths of keys that any term has, 0 for empty terms.
    lengths = {r[0] for r in terms.select(F.least(F.length("_n"), F.lit(KEY_LENGTH))).distinct().collect()}
    keys = texts.select("_h", "_t").dropDuplicates(["_h", "_t"]).select("_h", F.explode(F.concat(
        F.array().cast("array<string>"), *[_substrings(F.col("_t"), k) for k in sorted(lengths - {0})])).alias("_key"))
    near = keys.join(needles, "_key").select("_h", "_n").distinct()
    found = texts.join(near, "_h").filter(F.col("_t").contains(F.col("_n")))
    if 0 in lengths:
        found = found.unionByName(texts.withColumn("_n", F.lit("")))
    return found.join(terms, "_n").drop("_n", "_t", "_h")
