"""Word splitting of text lines, as the word-count job does it.

Lines are a text split at ``\\n``, ``\\r\\n`` or ``\\r``.  A word is a maximal
run of ASCII letters and apostrophes: case is kept, digits and every other
character (accented letters included) separate words.  A line is blank when
it is empty or holds only characters up to U+0020.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_BREAK = r"\r\n|\r|\n"
WORD = r"[a-zA-Z']+"
BLANK_LINE = r"^[\x00-\x20]*$"


def split_lines(text: Column) -> Column:
    """Lines of a text; null text gives no line."""
    return F.split(text, LINE_BREAK, -1)


def text_lines(df: DataFrame, column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per line of ``column``, named ``line``."""
    return df.select(*keep, F.explode(split_lines(F.col(column))).alias("line"))


def words_of(line: Column) -> Column:
    """Words of one line, in order."""
    return F.regexp_extract_all(line, F.lit(f"({WORD})"), 1)


def extract_words(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence."""
    return lines.select(*keep, F.explode(words_of(F.col(column))).alias("word"))


def extract_text_words(df: DataFrame, column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Words of every line of a text column (the lines need not be materialised)."""
    words = F.flatten(F.transform(split_lines(F.col(column)), words_of))
    return df.select(*keep, F.explode(words).alias("word"))


def is_blank(line: Column) -> Column:
    """True for an empty line or one of characters up to U+0020 only."""
    return line.rlike(BLANK_LINE)


def count_words(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences per word, case-sensitive."""
    return extract_words(lines, column).groupBy("word").count()


def count_blank_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """One row, ``blank_lines``."""
    return lines.agg(F.count_if(is_blank(F.col(column))).cast("bigint").alias("blank_lines"))


def blank_lines_in_text(text: Column) -> Column:
    """Number of blank lines of one text (0 for null, whatever the session's ``size(null)`` rule)."""
    return F.when(text.isNotNull(), F.size(F.filter(split_lines(text), is_blank))).otherwise(F.lit(0))
