"""A search index over text files: for each word, the files and lines that hold it.

The index is a table in folders by a hash of the word, sorted by word inside
each file. A lookup opens one folder, and within it only the parts whose range
of words includes the one asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import WHITESPACE
from linework.session import scratch_path
from linework.sources.tables import read_table

#: Folders of a stored index. A larger index wants more; readers find the number in its path.
BUCKETS = 64


def index_of(lines: DataFrame) -> DataFrame:
    """One row per word and file: occurrences ``n``, the ``lines`` that hold the word, and a relevance ``weight``.

    The weight is ``n * ln(F / f)`` for a word in ``f`` of ``F`` files. Words
    are counted per line first, so a frequent word is spread over as many tasks
    as it has files, and no window gathers all files of a word.
    """
    words = lines.select("file_name", "line_no", F.explode(F.split("line", WHITESPACE, -1)).alias("word")).where("word != ''")
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    postings = per_line.groupBy("word", "file_name").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.col("line_no").cast("int"))).alias("lines"))
    files = words.select("word", "file_name").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    total = lines.select(F.count_distinct("file_name")).scalar()
    return postings.join(files, "word").select("word", "file_name", "n", "lines", (F.col("n") * F.ln(total / F.col("files"))).alias("weight"))


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_index(index: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    """Store an index below the new folder ``path``, in ranges of words and files, so a frequent word may fill several files."""
    placed = index.withColumn("bucket", _bucket(F.col("word"), buckets))
    ordered = placed.repartitionByRange("bucket", "word", "file_name").sortWithinPartitions("bucket", "word", "file_name")
    ordered.write.mode("errorifexists").partitionBy("bucket").parquet(f"{path}/buckets={buckets}")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """The whole stored index, with the columns ``buckets`` and ``bucket`` of its folders."""
    return spark.read.parquet(path)


def look_up(spark: SparkSession, path: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """Files and lines that hold ``word``, the most relevant first, read from its folder alone."""
    rows = spark.read.parquet(f"{path}/buckets={buckets}").where((F.col("bucket") == _bucket(F.lit(word), buckets)) & (F.col("word") == word))
    return rows.drop("bucket").orderBy(F.desc("weight"), "file_name")


def text_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index over the text files, store it, and return what was stored."""
    path = scratch_path(spark, "text-search-index")
    write_index(index_of(read_table(spark, data_dir, "text_lines")), path)
    return read_index(spark, path).select("word", "file_name", "n", "lines", "weight")


# ---------------------------------------------------------------- the same result as DuckDB SQL

TEXT_SEARCH_INDEX_SQL = r"""
WITH words AS (
  SELECT file_name, line_no, unnest(string_split_regex(line, '[ \t\n\r\x0B\f]')) AS word FROM text_lines),
postings AS (
  SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM words WHERE word <> '' GROUP BY ALL),
files AS (SELECT word, count(*) AS f FROM postings GROUP BY 1)
SELECT word, file_name, n, lines, n * ln((SELECT count(DISTINCT file_name) FROM text_lines) / f) AS weight
FROM postings JOIN files USING (word)
"""

SQL_CASES = [(text_search_index, TEXT_SEARCH_INDEX_SQL)]
