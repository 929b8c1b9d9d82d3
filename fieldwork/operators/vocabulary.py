"""Set phrases and probable misprints, found from counts of words and word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldwork.operators.rows import project_once

# A whole word (group 1) with only spaces between it and the next word (group 2).
NEIGHBOURS = r"(?<![A-Za-z])([A-Za-z]++)(?= ++([A-Za-z]++))"
# Score that chance alone exceeds once in a thousand pairs (chi-squared, one degree of freedom).
CHANCE_SCORE = 10.83
# Texts of this many letters or more are compared by their digest, which has this length.
DIGEST_LENGTH = 32


def word_pairs(lines: DataFrame) -> DataFrame:
    """(first_word, second_word) for every two successive words with only spaces between them."""
    first, second = (F.regexp_extract_all("line", F.lit(NEIGHBOURS), F.lit(group)) for group in (1, 2))
    return lines.select(F.inline(F.arrays_zip(first.alias("first_word"), second.alias("second_word")))
                        .alias("first_word", "second_word"))


def collocations(pairs: DataFrame, least: int = 5, above: float = CHANCE_SCORE) -> DataFrame:
    """(first_word, second_word, n, n_first, n_second, score): pairs more frequent than chance explains.

    The score is the log-likelihood ratio of the two-by-two table of first
    and second words.  All totals follow from the counts of distinct pairs,
    so occurrences are combined before they are shuffled, once.
    """
    # The joins below would put this filter before some of the counts alone, which then could not share one shuffle.
    whole = pairs.filter(F.col("first_word").isNotNull() & F.col("second_word").isNotNull())
    counts = whole.groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n").cast("double")).scalar()
    firsts = counts.groupBy("first_word").agg(F.sum("n").alias("n_first"))
    seconds = counts.groupBy("second_word").agg(F.sum("n").alias("n_second"))
    joined = counts.filter(F.col("n") >= least).join(firsts, "first_word").join(seconds, "second_word")
    table = (project_once(joined, "first_word", "second_word", "n", "n_first", "n_second", total.alias("_total"))
             .withColumn("_excess", F.col("n") - F.col("n_first") * (F.col("n_second") / F.col("_total"))))
    n, first, second, every, excess = (F.col(c) for c in ("n", "n_first", "n_second", "_total", "_excess"))
    score = 2 * (_cell(n, first, second, every, excess) + _cell(first - n, first, every - second, every, -excess)
                 + _cell(second - n, every - first, second, every, -excess)
                 + _cell(every - first - second + n, every - first, every - second, every, excess))
    return (table.filter(excess > 0).withColumn("score", score).filter(F.col("score") > above)
            .select("first_word", "second_word", "n", "n_first", "n_second", "score"))


def _cell(observed: Column, row: Column, column: Column, total: Column, excess: Column) -> Column:
    """observed * ln(observed / expected), exact also where both are large and nearly equal."""
    expected = row * (column / total)
    near = F.abs(excess) < expected / 2
    logarithm = F.when(near, F.log1p(excess / expected)).otherwise(F.ln(observed / expected))
    return F.when(observed > 0, observed * logarithm).otherwise(0.0)


def likely_misprints(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """(word, n, correction, n_correction): words one letter away from one ``ratio`` times as frequent.

    ``counts`` has each ``word`` once with its occurrences ``n``; ``ratio``
    is above 1.  The correction is the most frequent such neighbour, ties
    going to the first in byte order.

    Words of one length are neighbours when they agree without the letter at
    one place; other neighbours arise by removing a letter of the longer one.
    So corrections are stored under what such a removal leaves, each entry
    keeping its most frequent word alone, and every word looks its own
    entries up: rows grow with the letters of the vocabulary, and no pairs of
    rare words are formed.  Words with no correction of about their length
    are left out first.
    """
    frequent = counts.filter(F.col("n") >= ratio)
    around = F.explode(F.array(*[F.length("word") + k for k in (-1, 0, 1)]))
    words = (counts.withColumn("_length", F.length("word"))
             .join(frequent.select(around.alias("_length")).distinct(), "_length", "left_semi"))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("word").alias("correction"))).alias("best")
    entries = frequent.select("word", "n", _entries(whole=0, removed=-1)).groupBy("entry").agg(best)
    found = (words.select("word", "n", _entries(whole=-1, removed=0)).join(entries, "entry")
             .filter(-F.col("best.less") >= F.col("n") * ratio))
    return (found.groupBy("word", "n").agg(F.min("best").alias("best"))
            .select("word", "n", F.col("best.correction").alias("correction"), (-F.col("best.less")).alias("n_correction")))


def _entries(whole: int, removed: int) -> Column:
    """One row per entry of a word: what is left without the letter at each place, marked
    with that place and again with ``removed``, and the word itself, marked ``whole``."""
    word = F.col("word")
    without = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.struct(
        i.alias("place"), _short(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))).alias("rest")))
    shorter = F.transform(without, lambda e: F.struct(F.lit(removed).alias("place"), e["rest"].alias("rest")))
    itself = F.array(F.struct(F.lit(whole).alias("place"), _short(word).alias("rest")))
    return F.explode(F.array_distinct(F.concat(without, shorter, itself))).alias("entry")


def _short(text: Column) -> Column:
    return F.when(F.length(text) >= DIGEST_LENGTH, F.md5(text)).otherwise(text)
