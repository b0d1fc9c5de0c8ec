"""From raw documents to token ids: five stages, each written before the next one reads it.

Run it with ``run(spark, data_dir)``. Stages are functions of (spark, docs,
data_dir); all but the last return the columns they were given. Intermediate
tables lie below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.decontamination import drop_contaminated
from linework.llm.language_id import UNDETERMINED, fit_language_model, identify_language
from linework.llm.line_dedup import drop_repeated_lines
from linework.llm.ngram_join import keep_one_per_group
from linework.llm.piece_codec import MODEL_FILE, tokenizer_folder, with_pieces
from linework.session import scratch_path
from linework.sources.tables import read_table

#: Texts that take more bits per byte under every language are none of them; random bytes take 8.
MAX_BITS_PER_BYTE = 6.0


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones are written in; null and letterless texts go."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    found = identify_language(docs.toDF(*names), fit_language_model(docs), names[docs.columns.index("text")], tuple(names))
    kept = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= MAX_BITS_PER_BYTE))
    return kept.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those with no word left go."""
    lines, words = (f"{name}{'_' * max(map(len, docs.columns))}" for name in ("lines", "words"))
    edited = drop_repeated_lines(docs, lines_col=lines, words_col=words)
    kept = edited.where((F.col(lines) == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark table."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text decoded from them."""
    return with_pieces(docs, f"{tokenizer_folder()}/{MODEL_FILE}")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near copies", one_of_near_copies),
    ("benchmark items", without_benchmark_items),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the encoded ones."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
