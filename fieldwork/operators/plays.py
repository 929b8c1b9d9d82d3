"""Who speaks in plays: every line belongs to the last heading before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldwork.functions.fields import trim_control
from fieldwork.functions.text import word_total

# Words in capitals with single spaces between them, and a full stop.
HEADING = r"^\p{Lu}+( \p{Lu}+)*\.\z"
STAGE_DIRECTION = "["
#: Line numbers that a task looks through at once for the last heading.
BLOCK = 10_000


def carried_forward(lines: DataFrame, value: str, block: int = BLOCK) -> DataFrame:
    """``lines`` with ``value`` taken from the last line of the file, up to this one, that has it.

    Files are cut into blocks of line numbers.  Each block's last value is
    carried to the blocks after it, one row a block, and then from line to
    line inside each block; so one task never holds a whole file.
    """
    order = ["line_no", "line_id"]
    cut = lines.withColumn("_block", F.floor(F.col("line_no") / block))
    ends = cut.filter(F.col(value).isNotNull()).groupBy("file_name", "_block").agg(F.max_by(value, F.struct(*order)).alias("_end"))
    blocks = cut.select("file_name", "_block").distinct().join(ends, ["file_name", "_block"], "left")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select("file_name", "_block", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    inside = Window.partitionBy("file_name", "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (cut.withColumn(value, F.last(value, ignorenulls=True).over(inside)).join(before, ["file_name", "_block"])
            .withColumn(value, F.coalesce(value, "_before")).drop("_block", "_before"))


def speaker_totals(lines: DataFrame, block: int = BLOCK) -> DataFrame:
    """(file_name, speaker, n_speeches, n_lines, n_words) from headings and the speeches after them.

    Stage directions (lines that begin with a bracket) are not spoken, lines
    without a word do not count, and lines before a file's first heading
    belong to nobody.
    """
    text = trim_control("line")
    is_heading = text.rlike(HEADING)
    spoken = F.when(is_heading | text.startswith(STAGE_DIRECTION), 0).otherwise(word_total(text))
    marked = lines.select("file_name", "line_no", "line_id", is_heading.alias("heading"), spoken.alias("words"),
                          F.when(is_heading, F.rtrim(text, F.lit("."))).alias("speaker"))
    return (carried_forward(marked, "speaker", block).filter(F.col("speaker").isNotNull())
            .groupBy("file_name", "speaker")
            .agg(F.count_if("heading").alias("n_speeches"), F.count_if(F.col("words") > 0).alias("n_lines"),
                 F.sum("words").cast("long").alias("n_words")))
