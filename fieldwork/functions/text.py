"""Expressions over lines of text.

The corpus rules are fixed by the jobs that use them:

* a line loses exactly one trailing carriage return;
* a *token* is a maximal run of characters other than space, tab, line
  feed, carriage return and form feed (vertical tab and NBSP stay inside
  tokens);
* a *word* is a maximal run of ASCII letters;
* a *letter* is one ASCII letter;
* a *symbol* is one code point, and an empty line is one empty symbol.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return, form feed.
TOKEN_SEPARATORS = r"[ \t\n\r\f]+"
# Anything that is not an ASCII letter separates words.
WORD_SEPARATORS = r"[^A-Za-z]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(line: str | Column) -> Column:
    """Remove one carriage return at the very end of the line, if any."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def token_array(line: str | Column) -> Column:
    """Tokens of a line, in order; no empty strings."""
    return F.array_remove(F.split(_col(line), TOKEN_SEPARATORS), "")


def word_array(line: str | Column) -> Column:
    """ASCII-letter words of a line, in order, case kept."""
    return F.array_remove(F.split(_col(line), WORD_SEPARATORS), "")


def symbol_array(line: str | Column) -> Column:
    """Code points of a line; an empty line gives one empty string."""
    c = _col(line)
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(c, ""))


def word_total(line: str | Column) -> Column:
    """Number of words in a line, without building the array."""
    return F.regexp_count(_col(line), F.lit("[A-Za-z]+"))


def symbol_total(line: str | Column) -> Column:
    """Number of symbols in a line: its code points, at least one."""
    return F.greatest(F.length(_col(line)), F.lit(1)).cast("long")


def contains_literal(text: str | Column, needle: str | Column,
                     ignore_case: bool = False) -> Column:
    """Literal substring test; the needle is never a pattern.

    The empty needle matches everything.  With ``ignore_case`` both sides
    are lower-cased with Unicode rules first.
    """
    t = _col(text)
    n = needle if isinstance(needle, Column) else F.lit(needle)
    if ignore_case:
        t, n = F.lower(t), F.lower(n)
    return t.contains(n)
