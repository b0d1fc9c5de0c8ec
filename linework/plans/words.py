"""Word frequency jobs over text lines.

Two tokenisers exist: single spaces only (``word_count``) and any single
whitespace character (the others). Both follow the line-splitting rules of
``linework.functions.tokens_of``. Counting is a grouped count with a partial
count in every map task, so a very frequent word costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import SPACE, WHITESPACE, tokens_of
from linework.operators.ranking import top_n
from linework.operators.sketches import approx_distinct
from linework.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def words_of(lines: DataFrame, separator: str, keep_empty: bool = True) -> DataFrame:
    """One row per token occurrence, with the file it came from."""
    words = lines.select(F.explode(tokens_of(F.col("line"), separator)).alias("word"), "file_name")
    return words if keep_empty else words.filter(F.col("word") != "")


def count_words(lines: DataFrame, separator: str = SPACE, keep_empty: bool = True) -> DataFrame:
    """Occurrences of every token, split with ``separator``; ``keep_empty=False`` drops the empty token."""
    return words_of(lines, separator, keep_empty).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token split on single spaces, case and punctuation kept."""
    return count_words(_lines(spark, data_dir), SPACE)


def word_count_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token split on any single whitespace character."""
    return count_words(_lines(spark, data_dir), WHITESPACE)


def top_words_of(lines: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most frequent non-empty whitespace tokens, ties by word."""
    counts = count_words(lines, WHITESPACE, keep_empty=False)
    ranked = top_n(counts, [F.col("n").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", "n")


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words."""
    return top_words_of(_lines(spark, data_dir))


def document_frequency(lines: DataFrame) -> DataFrame:
    """Per non-empty whitespace token: occurrences and distinct files."""
    words = words_of(lines, WHITESPACE, keep_empty=False)
    per_file = words.groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("word").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("files"))


def word_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: total occurrences and the number of distinct files containing it."""
    return document_frequency(_lines(spark, data_dir))


def heavy_hitters(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences, with their counts.

    Counts come from the partial-then-final grouped count; the total is a
    scalar subquery over the counted rows, so no row leaves the executors.
    The counts are exact, which is within any error bound a heavy-hitter
    report allows.
    """
    counts = count_words(lines, WHITESPACE, keep_empty=False)
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select("word", F.col("n").alias("est_n"))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words holding at least 0.1 % of all occurrences, with their counts."""
    return heavy_hitters(_lines(spark, data_dir))


def vocabulary_size(lines: DataFrame) -> DataFrame:
    """Exact token total and an estimate of distinct non-empty tokens."""
    words = words_of(lines, WHITESPACE, keep_empty=False)
    return words.agg(F.count(F.lit(1)).alias("tokens"), approx_distinct("word", 0.02).alias("distinct_est"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token total and an estimate of the number of distinct words."""
    return vocabulary_size(_lines(spark, data_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL


def _tokens_sql(sep: str, keep_empty: bool) -> str:
    stripped = f"regexp_replace(line, '({sep})+$', '')"
    tokens = (
        f"CASE WHEN line = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] "
        f"ELSE regexp_split_to_array({stripped}, '{sep}') END"
    )
    where = "" if keep_empty else "WHERE word <> ''"
    return f"t AS (SELECT unnest({tokens}) AS word, file_name FROM text_lines), w AS (SELECT * FROM t {where})"


_SPACE_SQL = " "
_WHITESPACE_SQL = "[ \\t\\n\\r\\v\\f]"

WORD_COUNT_SQL = f"WITH {_tokens_sql(_SPACE_SQL, True)} SELECT word, count(*) AS n FROM w GROUP BY 1"
WORD_COUNT_SMALL_FILES_SQL = f"WITH {_tokens_sql(_WHITESPACE_SQL, True)} SELECT word, count(*) AS n FROM w GROUP BY 1"
TOP_WORDS_SQL = f"""
WITH {_tokens_sql(_WHITESPACE_SQL, False)}, c AS (SELECT word, count(*) AS n FROM w GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM c ORDER BY n DESC, word LIMIT 100
"""
WORD_DOCUMENT_FREQUENCY_SQL = f"""
WITH {_tokens_sql(_WHITESPACE_SQL, False)}
SELECT word, count(*) AS n, count(DISTINCT file_name) AS files FROM w GROUP BY 1
"""

SQL_CASES = [
    (word_count, WORD_COUNT_SQL),
    (word_count_small_files, WORD_COUNT_SMALL_FILES_SQL),
    (top_words, TOP_WORDS_SQL),
    (word_document_frequency, WORD_DOCUMENT_FREQUENCY_SQL),
]
