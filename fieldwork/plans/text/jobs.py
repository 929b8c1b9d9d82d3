"""Jobs over the text corpus (``corpus_lines``).

Lines are cleaned once by :func:`fieldwork.sources.tables.corpus_text`:
NULL rows are dropped and one trailing carriage return is removed.
Repeated lines count every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldwork.functions.fields import trim_control
from fieldwork.operators import plays, ranking, search, sketches, vocabulary
from fieldwork.operators import text as T
from fieldwork.sinks.text import write_key_value
from fieldwork.sources.tables import corpus_text, read_corpus, read_table
from fieldwork.sources.text_files import read_lines, read_text_folder

DEFAULT_TOKEN_NEEDLE = "fun"
DEFAULT_LINE_NEEDLE = "The"


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """(token, n): occurrences of every whitespace-delimited token."""
    return T.token_counts(read_corpus(spark, folder))


def letter_count_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(letter, n, rank): ASCII letter counts ranked by decreasing count.

    There are at most 52 letters, so the ranking window runs over at most
    52 rows.
    """
    counts = T.letter_counts(read_corpus(spark, folder))
    return counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n"))).cast("int"))


def fun_token_search(spark: SparkSession, folder: str,
                     needle: str = DEFAULT_TOKEN_NEEDLE) -> DataFrame:
    """(token): distinct tokens containing ``needle`` in any case."""
    return T.tokens_containing(read_corpus(spark, folder), needle)


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row with the six corpus counts."""
    return T.profile(read_corpus(spark, folder))


def corpus_profile_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The six corpus counts for every source file."""
    return T.profile(read_corpus(spark, folder), by=["file_name"])


def line_search(spark: SparkSession, folder: str,
                needle: str = DEFAULT_LINE_NEEDLE) -> DataFrame:
    """(line_id, file_name, line_no, line) of matching lines, in file order."""
    return (T.lines_containing(read_corpus(spark, folder), needle)
            .select("line_id", "file_name", "line_no", "line")
            .orderBy("file_name", "line_no"))


def matching_line_total(spark: SparkSession, folder: str,
                        needle: str = DEFAULT_LINE_NEEDLE) -> DataFrame:
    """One row: n_matches, lines containing ``needle`` case-sensitively."""
    return T.count_lines_containing(read_corpus(spark, folder), needle)


def ingest_text_folder(spark: SparkSession, text_folder: str) -> DataFrame:
    """(file_name, line_no, line) for every line of every file in a folder."""
    return read_text_folder(spark, text_folder)


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, token): one row per token occurrence."""
    return T.tokens(read_corpus(spark, folder), keep=["line_id"], with_pos=True) \
        .select("line_id", "pos", "token")


def word_table(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pos, word): one row per ASCII-letter word occurrence."""
    return T.words(read_corpus(spark, folder), keep=["line_id"], with_pos=True) \
        .select("line_id", "pos", "word")


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, token, n): token occurrences per source file."""
    return T.token_counts(read_corpus(spark, folder), by=["file_name"])


def top_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """(token, n, rank) for tokens ranked k or better; ties kept."""
    return ranking.with_rank(word_count(spark, folder), k=k) \
        .select("token", "n", "rank")


def word_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(word, n): occurrences of every ASCII-letter word, case-sensitive."""
    return T.word_counts(read_corpus(spark, folder))


def symbol_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """(symbol, n): occurrences of every code point; empty lines count ''."""
    return T.symbol_counts(read_corpus(spark, folder))


def letter_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, letter, n): ASCII letter counts per source file."""
    return T.letter_counts(read_corpus(spark, folder), by=["file_name"])


def pattern_search_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """(term_id, token): distinct tokens containing each stored term, any case.

    Tokens are made distinct first, so each distinct token is tested
    against the terms once.
    """
    vocabulary = T.tokens(read_corpus(spark, folder)).distinct()
    terms = read_table(spark, folder, "search_terms")
    return (search.join_containing(vocabulary, "token", terms, "needle", ignore_case=True)
            .select("term_id", "token"))


def line_match_counts_by_term(spark: SparkSession, folder: str) -> DataFrame:
    """(term_id, needle, n_lines): lines containing each stored term."""
    lines = read_corpus(spark, folder).select("line")
    terms = read_table(spark, folder, "search_terms").filter(F.col("needle").isNotNull())
    hits = (search.join_containing(lines, "line", terms.select("term_id", "needle"),
                                   "needle")
            .groupBy("term_id").agg(F.count(F.lit(1)).alias("_n")))
    return (terms.join(hits, "term_id", "left")
            .select("term_id", "needle",
                    F.coalesce("_n", F.lit(0)).cast("long").alias("n_lines")))


def line_stats_by_file(spark: SparkSession, folder: str, long_line: int = 1000) -> DataFrame:
    """(file_name, n_lines, n_empty, n_blank, n_long, max_length, mean_length):
    per source file, how many lines are empty, blank (only characters
    U+0000-U+0020) or longer than ``long_line`` code points, and the
    longest and mean line length, to spot damaged or unusual files.

    One partial aggregate per file; the mean is an exact integer sum
    divided once.
    """
    lines = read_corpus(spark, folder)
    length = F.length("line")
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("line") == "").cast("long").alias("n_empty"),
        F.count_if(trim_control("line") == "").cast("long").alias("n_blank"),
        F.count_if(length > long_line).cast("long").alias("n_long"),
        F.max(length).alias("max_length"),
        (F.sum(length) / F.count(F.lit(1))).alias("mean_length"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """One row: n_distinct_words_est, a HyperLogLog estimate (about 1 % error)."""
    return sketches.approx_distinct(T.words(read_corpus(spark, folder)), "word",
                                    alias="n_distinct_words_est")


def approx_top_tokens(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """(token, n_est): the k most frequent tokens from a bounded summary."""
    return sketches.frequent_items(T.tokens(read_corpus(spark, folder)), "token", k)


def approx_distinct_tokens_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, n_distinct_est) from HyperLogLog sketches per file."""
    return sketches.approx_distinct(T.tokens(read_corpus(spark, folder), keep=["file_name"]),
                                    "token", by=("file_name",))


def corpus_word_index(spark: SparkSession, folder: str) -> DataFrame:
    """(word, file_name, n, line_nos, weight): a search index of the corpus,
    weighted by how characteristic a word is of a file."""
    return T.word_index(read_corpus(spark, folder))


def speaker_word_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(file_name, speaker, n_speeches, n_lines, n_words): how much each
    character of each play speaks."""
    return plays.speaker_totals(read_corpus(spark, folder))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """(first_word, second_word, n, n_first, n_second, score): the set phrases
    of the corpus, neighbouring words that meet far more often than by chance."""
    return vocabulary.collocations(vocabulary.word_pairs(read_corpus(spark, folder)))


def likely_misprints(spark: SparkSession, folder: str, ratio: int = 100) -> DataFrame:
    """(word, n, correction, n_correction): rare words one letter away from a
    word at least ``ratio`` times as frequent, whatever their case."""
    words = T.words(read_corpus(spark, folder)).select(F.lower("word").alias("word"))
    return vocabulary.likely_misprints(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), ratio)


# --- exports taking input and output paths ---------------------------------


def _corpus_at(spark: SparkSession, corpus_path: str, text: bool = False) -> DataFrame:
    """Cleaned lines of a stored table or, with ``text``, of a folder of text files."""
    return corpus_text(read_lines(spark, corpus_path, text))


def write_word_count(spark: SparkSession, corpus_path: str, output_path: str,
                     merged_path: str | None = None, text: bool = False) -> None:
    """Write 'token TAB n' lines ordered by token bytes.

    ``output_path`` receives sorted part files written in parallel;
    ``merged_path``, if given, receives the same lines as one file.  Here and
    in the next two, ``text`` says that the lines are a folder of text files.
    """
    counts = T.token_counts(_corpus_at(spark, corpus_path, text))
    write_key_value(counts, output_path, "token", "n", order_by=["token"])
    if merged_path:
        write_key_value(counts, merged_path, "token", "n", order_by=["token"],
                        single_file=True)


def write_letter_report(spark: SparkSession, corpus_path: str, output_path: str, text: bool = False) -> None:
    """Write 'letter TAB n' lines, most frequent first, ties by letter."""
    counts = T.letter_counts(_corpus_at(spark, corpus_path, text))
    write_key_value(counts, output_path, "letter", "n",
                    order_by=[F.desc("n"), F.col("letter")], single_file=True)


def write_token_search(spark: SparkSession, corpus_path: str, output_path: str,
                       needle: str = DEFAULT_TOKEN_NEEDLE, text: bool = False) -> None:
    """Write matching distinct tokens, one per line, in byte order, as one file."""
    found = T.tokens_containing(_corpus_at(spark, corpus_path, text), needle)
    write_key_value(found, output_path, "token", order_by=["token"], single_file=True)


def write_line_search(spark: SparkSession, corpus_path: str, output_path: str,
                      needle: str = DEFAULT_LINE_NEEDLE) -> None:
    """Write matching lines in file order (file name, then line number)."""
    found = T.lines_containing(_corpus_at(spark, corpus_path), needle)
    write_key_value(found, output_path, "line", order_by=["file_name", "line_no"])


def write_token_table(spark: SparkSession, corpus_path: str, output_path: str) -> None:
    """Store the token table (line_id, pos, token) as Parquet."""
    (T.tokens(_corpus_at(spark, corpus_path), keep=["line_id"], with_pos=True)
     .select("line_id", "pos", "token").write.mode("errorifexists").parquet(output_path))


def write_lines_table(spark: SparkSession, text_folder: str, output_path: str) -> None:
    """Store the lines of a folder of text files as a Parquet lines table."""
    read_text_folder(spark, text_folder).write.mode("errorifexists").parquet(output_path)
