"""Text operators on small inputs built here, including odd lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from fieldwork.operators import text as T
from fieldwork.sources.tables import corpus_text

# The nine-line sample with one empty line; its six counts are known.
SAMPLE = ["ABCD", "EFGH", "IJK LMN OP;/", "QRST U", "V WXYZ", "WXYZ", "abcd", "", "cool beans"]


def lines_df(spark, lines):
    rows = [(i + 1, "f.txt", i + 1, line) for i, line in enumerate(lines)]
    return corpus_text(spark.createDataFrame(
        rows, "line_id long, file_name string, line_no int, line string"))


def test_sample_profile(spark):
    row = T.profile(lines_df(spark, SAMPLE)).first()
    assert tuple(row) == (9, 13, 12, 51, 39, 35)


def test_empty_corpus_profile_is_all_zero(spark):
    row = T.profile(lines_df(spark, [])).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0)


def test_sample_token_counts(spark):
    counts = dict(T.token_counts(lines_df(spark, SAMPLE)).collect())
    assert len(counts) == 12 and counts["WXYZ"] == 2 and counts["OP;/"] == 1


def test_tokenizer_keeps_vertical_tab_and_nbsp_in_tokens(spark):
    lines = lines_df(spark, ["a\x0bb c d\te\ff  g", "   ", "x\r"])
    toks = [r.token for r in T.tokens(lines).collect()]
    assert sorted(toks) == sorted(["a\x0bb", "c d", "e", "f", "g", "x"])


def test_null_lines_are_skipped_and_one_cr_removed(spark):
    rows = [(1, "f", 1, None), (2, "f", 2, "ab\r\r"), (3, "f", 3, "")]
    df = corpus_text(spark.createDataFrame(rows, "line_id long, file_name string, line_no int, line string"))
    got = sorted((r.line_id, r.line) for r in df.collect())
    assert got == [(2, "ab\r"), (3, "")]


def test_words_cut_at_non_ascii_letters(spark):
    lines = lines_df(spark, ["it's café Ἀθήνα", "x1y"])
    assert sorted(r.word for r in T.words(lines).collect()) == ["caf", "it", "s", "x", "y"]


def test_symbols_count_code_points_and_empty_line(spark):
    lines = lines_df(spark, ["a\U0001F600b", ""])
    syms = sorted(r.symbol for r in T.symbols(lines).collect())
    assert syms == ["", "a", "b", "\U0001F600"]
    assert T.profile(lines).first().n_symbols == 4


def test_token_positions(spark):
    rows = T.tokens(lines_df(spark, ["  one two  three"]), keep=["line_id"], with_pos=True).collect()
    assert [(r.pos, r.token) for r in rows] == [(1, "one"), (2, "two"), (3, "three")]


def test_fun_search_examples_and_byte_order(spark):
    lines = lines_df(spark, ["defunct Fungia afunction fan defunct antifundamentalist Infundibulata"])
    found = [r.token for r in T.tokens_containing(lines, "fun").orderBy("token").collect()]
    assert found == ["Fungia", "Infundibulata", "afunction", "antifundamentalist", "defunct"]


def test_line_search_is_literal_and_case_sensitive(spark):
    lines = lines_df(spark, ["Attend his love.", "cloven", "Love", "a.b", "axb"])
    assert [r.line for r in T.lines_containing(lines, "love").collect()] == ["Attend his love.", "cloven"]
    assert [r.line for r in T.lines_containing(lines, ".").collect()] == ["Attend his love.", "a.b"]
    assert T.lines_containing(lines, "").count() == 5
    assert T.count_lines_containing(lines, "zzz").first().n_matches == 0


def test_letter_counts_only_ascii(spark):
    counts = dict(T.letter_counts(lines_df(spark, ["aAé b", "Ωa"])).collect())
    assert counts == {"a": 2, "A": 1, "b": 1}


def test_counts_do_not_depend_on_partitioning(spark):
    lines = lines_df(spark, SAMPLE * 7)
    one = sorted(T.token_counts(lines.repartition(1)).collect())
    many = sorted(T.token_counts(lines.repartition(7, F.col("line_id"))).collect())
    assert one == many
