"""Frequencies, profiles and searches over cleaned text lines.

All operators take a DataFrame with a ``line`` column (already cleaned by
:func:`fieldwork.sources.tables.corpus_text`) and return a DataFrame.
Counting happens where the rows are produced: exploded tokens or
characters feed a partial hash aggregate in the same stage, so only one
row per distinct key and task is shuffled, however skewed the
frequencies are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldwork.functions.text import (contains_literal, symbol_array,
                                      symbol_total, token_array, word_array,
                                      word_total)


def _explode(lines: DataFrame, array, name: str, keep: Sequence[str] = (),
             with_pos: bool = False) -> DataFrame:
    if with_pos:
        return (lines.select(*keep, F.posexplode(array).alias("pos", name))
                .withColumn("pos", (F.col("pos") + 1).cast("int")))
    return lines.select(*keep, F.explode(array).alias(name))


def tokens(lines: DataFrame, keep: Sequence[str] = (), with_pos: bool = False,
           line: str = "line") -> DataFrame:
    """One row per token occurrence, optionally with its 1-based position."""
    return _explode(lines, token_array(line), "token", keep, with_pos)


def words(lines: DataFrame, keep: Sequence[str] = (), with_pos: bool = False,
          line: str = "line") -> DataFrame:
    """One row per ASCII-letter word occurrence."""
    return _explode(lines, word_array(line), "word", keep, with_pos)


def letters(lines: DataFrame, keep: Sequence[str] = (),
            line: str = "line") -> DataFrame:
    """One row per ASCII letter.

    The line is split into code points and a range test keeps the letters,
    which is cheaper than extracting them with a regular expression.
    """
    c = F.col("letter")
    return (lines.select(*keep, F.explode(F.split(F.col(line), "")).alias("letter"))
            .filter(((c >= "A") & (c <= "Z")) | ((c >= "a") & (c <= "z"))))


def symbols(lines: DataFrame, keep: Sequence[str] = (),
            line: str = "line") -> DataFrame:
    """One row per code point; an empty line gives one empty symbol."""
    return _explode(lines, symbol_array(line), "symbol", keep)


def _counts(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    return items.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def token_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., token, n): occurrences of each token."""
    return _counts(tokens(lines, keep=by), [*by, "token"])


def word_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., word, n): occurrences of each ASCII-letter word."""
    return _counts(words(lines, keep=by), [*by, "word"])


def letter_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., letter, n): occurrences of each ASCII letter."""
    return _counts(letters(lines, keep=by), [*by, "letter"])


def symbol_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., symbol, n): occurrences of each code point."""
    return _counts(symbols(lines, keep=by), [*by, "symbol"])


def profile(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The six corpus counts, overall or per group.

    * n_lines, n_words (a regex count) and n_symbols (the length, at least
      one) are sums of per-line values: nothing is exploded for them.
    * The distinct counts come from one exploded stream: each line yields a
      'w' row with its distinct words and an 's' row with its distinct
      symbols; after a distinct on (kind, item), conditional counts give
      the distinct words, the distinct symbols and the ASCII letters among
      those symbols.

    Both results are unioned and combined by one aggregate per group, so
    no join is needed and an empty corpus still gives one row of zeros.
    """
    by = list(by)
    zero = F.lit(None).cast("long")
    totals = lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(word_total("line")).cast("long").alias("n_words"),
        F.sum(symbol_total("line")).cast("long").alias("n_symbols"),
        zero.alias("n_distinct_words"), zero.alias("n_distinct_symbols"),
        zero.alias("n_distinct_letters"))
    kind = F.col("kind")
    items = (lines.select(*by, "line", F.explode(F.array(F.lit("w"), F.lit("s"))).alias("kind"))
             .select(*by, "kind", F.explode(
                 F.when(kind == "w", F.array_distinct(word_array("line")))
                 .otherwise(F.array_distinct(symbol_array("line")))).alias("item"))
             .distinct())
    distinct = items.groupBy(*by).agg(
        zero.alias("n_lines"), zero.alias("n_words"), zero.alias("n_symbols"),
        F.count_if(kind == "w").cast("long").alias("n_distinct_words"),
        F.count_if(kind == "s").cast("long").alias("n_distinct_symbols"),
        F.count_if((kind == "s") & F.col("item").rlike("^[A-Za-z]$")).cast("long")
        .alias("n_distinct_letters"))
    names = ["n_lines", "n_words", "n_distinct_words", "n_symbols", "n_distinct_symbols",
             "n_distinct_letters"]
    merged = totals.unionByName(distinct)
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names]
    if by:
        # Groups come from the totals: every group with a line has a symbol.
        return merged.groupBy(*by).agg(*sums)
    return merged.agg(*sums)


def lines_containing(lines: DataFrame, needle: str,
                     ignore_case: bool = False) -> DataFrame:
    """Rows whose line contains ``needle`` literally (case-sensitive by default)."""
    return lines.filter(contains_literal("line", needle, ignore_case))


def count_lines_containing(lines: DataFrame, needle: str) -> DataFrame:
    """One row: n_matches, the number of lines containing ``needle``."""
    return lines.agg(
        F.count_if(contains_literal("line", needle)).cast("long").alias("n_matches"))


def tokens_containing(lines: DataFrame, needle: str,
                      ignore_case: bool = True) -> DataFrame:
    """Distinct tokens containing ``needle``, spelled as in the text.

    The filter runs before the distinct, so only matching tokens shuffle.
    """
    return (tokens(lines)
            .filter(contains_literal("token", needle, ignore_case))
            .distinct())


def word_index(lines: DataFrame) -> DataFrame:
    """(word, file_name, n, line_nos, weight): which lines of which files hold each word.

    ``line_nos`` lists each line once, in order; ``weight`` is n times the
    logarithm of the number of files with words over those with this one, so
    a word of every file weighs nothing.  Very common words are spread over as
    many rows as there are files.
    """
    found = (words(lines, keep=["file_name", "line_no"]).groupBy("word", "file_name")
             .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("line_no")).alias("line_nos")))
    files = words(lines, keep=["file_name"]).select(F.count_distinct("file_name")).scalar()
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    return found.join(holders, "word").select(
        "word", "file_name", "n", "line_nos", (F.col("n") * F.log(files / F.col("_files"))).alias("weight"))
