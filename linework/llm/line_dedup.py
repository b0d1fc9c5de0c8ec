"""Removal of runs of lines that repeat across, or within, documents, found by winnowing.

A line goes if it lies in a run of whole lines with at least ``run_words``
words that also stands at an earlier place. Such runs may be long, so they are
found by windows: from every line on, the fewest lines with ``run_words``
words, and likewise up to every line. Within a repeated run each line lies in
the window that starts there or, near the end of the run, in the one that ends
with the run, and all these windows are repeated too.

The smallest line hash of a window is its fingerprint. Equal windows have equal
fingerprints, so only windows whose fingerprint stands at several places can be
repeated; most texts have none and go no further. The places of a fingerprint
are joined and extended both ways, as far as their windows reach, which shows
exactly what they share. Windows that overlap or touch make up the whole run.

The first place of each window stays. Every later place is joined to it, so a
run with thousands of copies costs one row per copy, not one per pair. The
first copy of every line has no earlier place, so it always stays.

All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.llm.quality_rules import SPACE_CHARACTERS, WORD
from linework.session import scratch_path
from linework.sources.tables import read_table

RUN_WORDS = 50


def _document(doc_id: str, text: str) -> Column:
    """A key that is never null; rows with equal id and text are one document."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text"))


def line_table(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Lines that hold a word: ``doc``, ``seq`` (their number), ``pos`` (among all lines), ``hash``, ``words``, ``at`` (words before).

    White space around a line doesn't count.
    """
    lines = F.transform(F.split(text, "\n", -1), lambda x, i: F.struct(
        i.alias("pos"), F.xxhash64(F.btrim(x, F.lit(SPACE_CHARACTERS))).alias("hash"), F.regexp_count(x, F.lit(WORD)).cast("long").alias("words")))
    rows = docs.where(F.col(text).isNotNull()).select(_document(doc_id, text).alias("doc"), F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("seq", "line"))
    inside = Window.partitionBy("doc").orderBy("seq")
    # Lines of repeated rows lie side by side here, so dropping them takes no shuffle of its own.
    once = rows.select("doc", "seq", "line.*").withColumn("_last", F.lag("seq").over(inside)).where("_last is null or _last != seq").drop("_last")
    return once.withColumn("at", F.coalesce(F.sum("words").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))


def shortest_runs(lines: DataFrame, run_words: int) -> DataFrame:
    """The fewest lines with ``run_words`` words from each line on and up to each line.

    ``doc``, ``run`` (a hash), ``first`` and ``last`` position, and the window's fingerprint: ``mark`` (a line's hash) and its ``place``.
    """
    ahead = Window.partitionBy("doc").orderBy("at").rangeBetween(0, run_words - 1)
    behind = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - run_words, 0)

    def run(window: Window) -> Column:
        return F.struct(F.xxhash64(F.collect_list("hash").over(window)).alias("run"), F.min("pos").over(window).alias("first"),
                        F.max("pos").over(window).alias("last"), F.sum("words").over(window).alias("words"),
                        F.min(F.struct("hash", "pos")).over(window).alias("least"))

    both = lines.withColumn("end", F.col("at") + F.col("words")).select("doc", "words", run(ahead).alias("ahead"), run(behind).alias("behind"))
    # A run up to a line that is also the shortest from its first line on is there already.
    found = F.array(F.when(F.col("ahead.words") >= run_words, F.col("ahead")),
                    F.when(F.col("behind.words") - F.col("words") >= run_words, F.col("behind")))
    windows = both.select("doc", F.inline(F.array_compact(found)))
    return windows.select("doc", "run", "first", "last", F.col("least.hash").alias("mark"), F.col("least.pos").alias("place"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS) -> DataFrame:
    """Per document with deletions: ``doc`` and ``ranges``, the first and last positions of its repeated runs, in order and apart."""
    # Read several times below, so texts are cut into lines and windows once, after a single shuffle by document.
    folder = scratch_path(docs.sparkSession, "lines")
    shortest_runs(line_table(docs, doc_id, text), run_words).write.parquet(folder)
    runs = docs.sparkSession.read.parquet(folder)
    place = F.xxhash64("doc", "place")
    marks = runs.groupBy("mark").agg(F.min(place).alias("lo"), F.max(place).alias("hi")).where("lo != hi").select("mark")
    runs = runs.join(marks, "mark", "left_semi").select("doc", "run", "first", "last")
    sources = runs.groupBy("run").agg(F.min(F.struct("doc", "first")).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = runs.join(sources, "run").where(F.struct("doc", "first") != F.col("source")).select("doc", "first", "last")
    order = Window.partitionBy("doc").orderBy("first", "last")
    apart = F.col("first") > F.coalesce(F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-2)) + 1
    joined = later.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = joined.groupBy("doc", "part").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return ranges.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("ranges"))


def _cut(lines: Column, ranges: Column) -> Column:
    """The ``lines`` that stay and those that go: lines in ``ranges`` that hold a word. Each line is looked at once."""

    def before(r: Column, i: Column) -> Column:
        begin = F.when(i == 0, 0).otherwise(F.get(ranges, i - 1)["last"] + 1)
        return F.slice(lines, begin + 1, r["first"] - begin)

    def inside(r: Column) -> Column:
        return F.slice(lines, r["first"] + 1, r["last"] - r["first"] + 1)

    rest = F.slice(lines, F.element_at(ranges, -1)["last"] + 2, F.size(lines))
    stay = F.flatten(F.transform(ranges, lambda r, i: F.concat(before(r, i), F.filter(inside(r), lambda x: ~x.rlike(WORD)))))
    gone = F.flatten(F.transform(ranges, lambda r: F.filter(inside(r), lambda x: x.rlike(WORD))))
    return F.struct(F.concat(stay, rest).alias("stay"), gone.alias("gone"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", run_words: int = RUN_WORDS,
                        lines_col: str = "deleted_lines", words_col: str = "deleted_words") -> DataFrame:
    """``docs`` with later copies of repeated runs taken out of ``text``, and how many lines and words went.

    Documents are taken in order of ``doc_id``, null first. No row is dropped:
    a text that repeats an earlier one as a whole becomes empty, or keeps only
    lines without words. Null texts stay null and empty ones empty. Rows with
    equal id and text are one document and get the same text. Runs shorter than
    ``run_words`` stay. An empty table gives an empty one. Other columns stay as
    they are; those named like the two counts are replaced.
    """
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    plain = docs.toDF(*names.values())
    doc, body = names[doc_id], names[text]
    joined = plain.withColumn("doc", _document(doc, body)).join(repeated_lines(plain, doc, body, run_words), "doc", "left")
    # As a variable of the lambda, the text is split once.
    cut = F.transform(F.array(F.split(body, "\n", -1)), lambda lines: _cut(lines, F.col("ranges")))[0]
    edited = joined.withColumn("cut", F.when(F.col("ranges").isNotNull(), cut))
    gone = F.col("cut.gone")
    texts = F.when(gone.isNotNull(), F.array_join("cut.stay", "\n")).otherwise(F.col(body))
    words = F.aggregate(gone, F.lit(0).cast("long"), lambda n, x: n + F.regexp_count(x, F.lit(WORD)))
    return edited.select(
        *[(texts if c == text else F.col(n)).alias(c) for c, n in names.items() if c not in (lines_col, words_col)],
        F.when(gone.isNotNull(), F.size(gone)).otherwise(0).alias(lines_col), F.coalesce(words, F.lit(0).cast("long")).alias(words_col))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document, or an earlier part of it, already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "deleted_lines", "deleted_words", "text")
