"""String helpers shared by the operators, all built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates the words of a question.
_WORD_GAP = "[ \\t\\n\\r]"
_LAST_WORD = f"([^ \\t\\n\\r]+){_WORD_GAP}*$"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def contains_count_sql(column: str, words: list[str]) -> str:
    """SQL for how many of ``words`` occur in the lower-cased column (NULL read as "").

    Built as one expression string: Spark parses it once, which plans far
    faster than chaining a Column call per keyword.
    """
    text = f"lower(coalesce({sql_column(column)}, ''))"
    terms = " + ".join(f"int(contains({text}, {sql_string(w)}))" for w in words) or "0"
    return f"CAST({terms} AS INT)"


def mention_flag_sql(column: str, name: str) -> str:
    """SQL for 1 when the lower-cased column contains the lower-cased name, else 0."""
    return f"CAST(coalesce(contains(lower({sql_column(column)}), {sql_string(name.lower())}), false) AS INT)"


def slug_of(col: Column) -> Column:
    """Lower case with every space turned into '_', untrimmed."""
    return F.replace(F.lower(col), F.lit(" "), F.lit("_"))


def last_word(col: Column) -> Column:
    """Last token when split on runs of white space; NULL when there is none."""
    word = F.regexp_extract(col, _LAST_WORD, 1)
    return F.when(word != "", word)


def code_points(col: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(col)


def score_text(score: Column) -> Column:
    """Shortest decimal form with at least one fractional digit, never ``-0.0``."""
    return (score + F.lit(0.0)).cast("string")


def left(col: Column, n: int) -> Column:
    """First ``n`` code points."""
    return F.substring(col, 1, n)
