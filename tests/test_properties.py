"""Generated lines against plain-Python definitions of tokens, words and symbols."""

from __future__ import annotations

import collections
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldwork.functions.fields import plain_decimal, trim_control
from fieldwork.operators import text as T
from fieldwork.sources.tables import corpus_text

# Characters that exercise every rule: separators, CR, vertical tab, NBSP,
# ideographic space, accents, a character above U+FFFF and punctuation.
ALPHABET = st.sampled_from(list("aZé \t\r\x0b\x0c\xa0　'-.İ") + ["\U0001F600", "fun", "Fun"])
LINES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def cleaned(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def frame(spark, lines):
    rows = [(i, "f", i + 1, line) for i, line in enumerate(lines)]
    return corpus_text(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"))


@SETTINGS
@given(lines=LINES)
def test_tokens_words_and_symbols(spark, lines):
    df = frame(spark, lines)
    texts = [cleaned(line) for line in lines]
    tokens = collections.Counter(t for s in texts for t in re.findall(r"[^ \t\n\r\f]+", s))
    words = collections.Counter(w for s in texts for w in re.findall(r"[A-Za-z]+", s))
    symbols = collections.Counter(c for s in texts for c in (list(s) or [""]))
    assert dict(T.token_counts(df).collect()) == dict(tokens)
    assert dict(T.word_counts(df).collect()) == dict(words)
    assert dict(T.symbol_counts(df).collect()) == dict(symbols)
    letters = {c for c in symbols if re.fullmatch("[A-Za-z]", c)}
    assert tuple(T.profile(df).first()) == (
        len(texts), sum(words.values()), len(words), sum(symbols.values()), len(symbols), len(letters))


@SETTINGS
@given(lines=LINES, needle=st.sampled_from(["fun", "", " ", "é", ".", "\U0001F600"]))
def test_literal_search(spark, lines, needle):
    df = frame(spark, lines)
    texts = [cleaned(line) for line in lines]
    assert T.count_lines_containing(df, needle).first().n_matches == sum(needle in s for s in texts)
    found = {r.token for r in T.tokens_containing(df, needle).collect()}
    tokens = {t for s in texts for t in re.findall(r"[^ \t\n\r\f]+", s)}
    assert found == {t for t in tokens if needle.lower() in t.lower()}


NUMBERS = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["", "n/a", "NaN", "Infinity", "1,354,326.9", "1e400", "-.5", "5.", "+7",
                     "0x10", "1.5d", " 12 ", "\x0b3\x00", "1e-3", "--1", "1.2.3"]))


def plain(text: str):
    t = text.strip("".join(chr(i) for i in range(0x21)))
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if abs(v) != float("inf") else None


@SETTINGS
@given(texts=st.lists(NUMBERS, min_size=1, max_size=30))
def test_plain_decimal_and_trim(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(plain_decimal("t"), trim_control("t")).collect()]
    assert got == [(plain(t), t.strip("".join(chr(i) for i in range(0x21)))) for t in texts]
