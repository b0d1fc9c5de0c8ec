"""Loading raw on-time text files with an account of every delivered line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import INTEGER_TEXT, date_from_parts, integer_of
from linework.session import cut_lineage, scratch_path
from linework.sources.flights import FLIGHT_FIELDS, HEADER_YEAR
from linework.sources.tables import read_table

_COUNTS = ("headers", "rejected", "repeats", "loaded")


def _plain_field(text):
    """A field as it is compared: no spaces or tabs around it, ``NA`` if empty, integers without sign and leading zeros they don't need."""
    bare = F.regexp_replace(text, r"^[ \t]+|[ \t]+\z", "")
    digits = F.regexp_replace(F.regexp_replace(bare, r"^[+-]", ""), r"^0+(?=[0-9])", "")
    sign = F.when(bare.startswith("-") & (digits != "0"), "-").otherwise("")
    return F.when(bare == "", "NA").when(bare.rlike(INTEGER_TEXT), F.concat(sign, digits)).otherwise(bare)


def _judged(fields):
    """The fields with their date, and why they are no record, if they aren't."""

    def judge(parts):
        return date_from_parts(parts["y"], parts["m"], parts["d"])

    parts = F.struct(*[integer_of(F.get(fields, F.lit(i))).alias(name) for i, name in enumerate("ymd")])
    date = F.transform(F.array(parts), judge)[0]
    reason = F.when(F.size(fields) != len(FLIGHT_FIELDS), "number of fields").when(date.isNull(), "no such date")
    return F.struct(fields.alias("fields"), date.alias("flight_date"), reason.alias("rejected"))


def judged_lines(lines: DataFrame) -> DataFrame:
    """Every line with its plain ``fields``, its ``flight_date`` and why it was ``rejected``, if it was; headers have none of these.

    Lambdas over one-element arrays keep the cut line as a variable. As columns,
    Spark would copy the whole expression into every place that uses it.
    """
    header = F.startswith("line", F.lit(HEADER_YEAR))
    fields = F.transform(F.split("line", ",", -1), _plain_field)
    return lines.select("source_file", "line", F.when(~header, F.transform(F.array(fields), _judged)[0]).alias("record")).select("source_file", "line", "record.*")


def load_flight_files(lines: DataFrame, output_path: str, quarantine_path: str) -> DataFrame:
    """Store each record of raw on-time ``lines`` once, quarantine what is no record, and account for all lines per file.

    Records go to ``output_path`` by year and month, from the first file in
    order that has them; rejected lines go to ``quarantine_path`` with file and
    reason. Both must be new. The counts of loaded and rejected lines are taken
    from the written tables, those of lines, headers and repeats from the input,
    and any difference between them is an error.
    """
    spark = lines.sparkSession
    # Kept once: cutting and judging a line costs far more than reading the outcome, which is needed four times.
    placed = cut_lineage(judged_lines(lines))
    placed.where("rejected is not null").select("source_file", "line", F.col("rejected").alias("reason")).write.parquet(quarantine_path)
    records = placed.where("fields is not null and rejected is null")
    first = records.groupBy("fields", "flight_date").agg(F.min("source_file").alias("source_file"))
    named = [F.col("fields")[i].alias(f) for i, f in enumerate(FLIGHT_FIELDS) if f not in ("year", "month")]
    typed = first.select(*named, "flight_date", "source_file", F.year("flight_date").alias("year"), F.month("flight_date").alias("month"))
    typed.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(output_path)

    stored = spark.read.parquet(output_path)
    file_year, file_month = (F.regexp_extract("source_file", r"lines_([0-9]+)_([0-9]+)", i).try_cast("int") for i in (1, 2))
    earlier = (F.col("year") < file_year) | ((F.col("year") == file_year) & (F.col("month") < file_month))
    loaded = stored.groupBy("source_file").agg(F.count(F.lit(1)).alias("loaded"), F.count_if(earlier).alias("late"))
    rejected = spark.read.parquet(quarantine_path).groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected"))
    delivered = placed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("fields").isNull()).alias("headers"),
        F.count_if(F.col("fields").isNotNull() & F.col("rejected").isNull()).alias("records"))
    account = delivered.join(loaded, "source_file", "left").join(rejected, "source_file", "left").na.fill(0).withColumn("repeats", F.col("records") - F.col("loaded"))
    total = account.agg(F.sum("lines"), F.sum(sum((F.col(c) for c in _COUNTS), F.lit(0))), F.min("repeats"), F.sum("loaded")).first()
    different = records.select("fields").distinct().count()
    if total[0] is not None and (total[0] != total[1] or total[2] < 0 or total[3] != different):
        raise RuntimeError(f"the written tables don't account for all delivered lines: {total}, {different} different records")
    return account.select("source_file", "lines", *_COUNTS, "late")


def load_flight_text_files(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str, account_path: str) -> None:
    """Load a folder of raw on-time text files and write the account of their lines as a table."""
    lines = spark.read.text(input_path).select(F.regexp_extract(F.input_file_name(), r"([^/]*)\z", 1).alias("source_file"), F.col("value").alias("line"))
    load_flight_files(lines, output_path, quarantine_path).write.parquet(account_path)


def flight_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all raw on-time lines, each record once, and account for every line per file."""
    folder = scratch_path(spark, "flight-files")
    return load_flight_files(read_table(spark, data_dir, "flight_lines"), f"{folder}/records", f"{folder}/quarantine")


# ---------------------------------------------------------------- the same result as DuckDB SQL

FLIGHT_FILE_RECONCILIATION_SQL = r"""
WITH cut AS (
  SELECT row_number() OVER () AS id, source_file, starts_with(line, 'Year') AS header,
         [CASE WHEN regexp_full_match(trim(f, e' \t'), '[+-]?[0-9]+') THEN CAST(CAST(trim(f, e' \t') AS HUGEINT) AS VARCHAR)
               WHEN trim(f, e' \t') = '' THEN 'NA' ELSE trim(f, e' \t') END FOR f IN string_split(line, ',')] AS f
  FROM flight_lines),
dated AS (
  SELECT *, CASE WHEN len(f) = 29 AND TRY_CAST(f[1] AS INTEGER) BETWEEN 1 AND 9999
                 THEN TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(f[1] AS INTEGER), TRY_CAST(f[2] AS INTEGER), TRY_CAST(f[3] AS INTEGER)) AS DATE) END AS day
  FROM cut),
ranked AS (
  SELECT *, CASE WHEN NOT header AND day IS NOT NULL THEN row_number() OVER (PARTITION BY header, day IS NULL, f ORDER BY source_file, id) END AS place FROM dated)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE header) AS headers, count(*) FILTER (WHERE NOT header AND day IS NULL) AS rejected,
       count(*) FILTER (WHERE place > 1) AS repeats, count(*) FILTER (WHERE place = 1) AS loaded,
       count(*) FILTER (WHERE place = 1 AND year(day) * 12 + month(day) <
         TRY_CAST(regexp_extract(source_file, 'lines_([0-9]+)_([0-9]+)', 1) AS INTEGER) * 12
         + TRY_CAST(regexp_extract(source_file, 'lines_([0-9]+)_([0-9]+)', 2) AS INTEGER)) AS late
FROM ranked GROUP BY 1
"""

SQL_CASES = [(flight_file_reconciliation, FLIGHT_FILE_RECONCILIATION_SQL)]
