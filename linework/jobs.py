"""File-to-file programs: read delivered input, run one analysis, write its output.

Every program takes its input and output paths. Inputs are the delivered
tables in Parquet (the default) or, for line-based data, raw text files
(``fmt="text"``). Unless a program says it replaces its output, it fails when
the output path already exists.

Run from the command line with ``python -m linework <program> ...``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import WHITESPACE
from linework.plans import flights as fl
from linework.plans import numbers, payroll, stations, traffic, weather, words
from linework.plans.deliveries import merge_into_table
from linework.operators.ranking import tie_spreader
from linework.operators.runs import adjacent_runs
from linework.sinks import (
    write_in_range_order,
    write_line_column,
    write_lines,
    write_lines_by_partition,
    write_sorted_buckets,
    write_table,
)
from linework.sources.feeds import (
    classify_feed,
    parse_requests,
    parse_triples,
    scan_small_files,
    unparsable_requests,
)
from linework.sources.flights import flight_records, flight_text_lines, misshapen_lines, read_flights
from linework.sources.payroll import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, read_payroll
from linework.sources.weather import parse_observations, unparsable_observations


def read_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """(line, source_file) from a Parquet table or from text files."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    df = spark.read.text(path).withColumnRenamed("value", "line")
    return df.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]*)\z", 1))


def _records(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    return flight_records(read_flights(spark, path, fmt))


# ---------------------------------------------------------------- flights


def export_flight_summary(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """The 11-field summary of every record, as comma-separated lines."""
    write_line_column(fl.flight_summary_of(_records(spark, input_path, fmt)), output_path)


def _with_misshapen(rejected: DataFrame, path: str, fmt: str) -> DataFrame:
    """Rejected records, and for raw text the lines that are no records, with their text in ``line``."""
    if fmt != "text":
        return rejected
    return rejected.unionByName(misshapen_lines(rejected.sparkSession, path), allowMissingColumns=True)


def export_delayed_flights(spark: SparkSession, input_path: str, output_path: str, min_delay: int = 1,
                           fmt: str = "parquet", as_written: bool = False) -> None:
    """Summary lines of delayed flights with their tag; ``as_written`` tests the original columns."""
    records = _records(spark, input_path, fmt)
    rows = (fl.delayed_flights_as_written_of if as_written else fl.delayed_flights_of)(records, min_delay)
    write_line_column(rows, output_path)


def export_punctuality_report(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """``month<TAB>report`` lines."""
    report = fl.punctuality_report_of(fl.punctuality_shares(fl.punctuality_counts(_records(spark, input_path, fmt))))
    write_lines(report, output_path, key="month")


def split_by_month(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                   fmt: str = "parquet") -> None:
    """Original lines in folders ``month=<m>``; records or raw lines without a valid month go to the quarantine."""
    if fmt == "text":
        lines = fl.lines_by_month(flight_text_lines(spark, input_path))
        write_lines_by_partition(lines.filter("month IS NOT NULL"), output_path, "month")
        lines.filter("month IS NULL").write.mode("errorifexists").parquet(quarantine_path)
        return
    records = _records(spark, input_path, fmt)
    write_lines_by_partition(fl.flights_by_month_of(records), output_path, "month")
    fl.flights_with_bad_month(records).write.mode("errorifexists").parquet(quarantine_path)


def sort_month_weekday(spark: SparkSession, input_path: str, output_path: str, key_range: int = 84,
                       buckets: int = 1, fmt: str = "parquet") -> None:
    """One sorted file per range bucket, fields joined by comma and space."""
    rows = fl.month_weekday_sorted_of(_records(spark, input_path, fmt), key_range, buckets)
    cols = ["year", "month", "day_of_month", "day_of_week", "arr_delay", "dep_delay", "origin", "dest", "unique_carrier"]
    line = F.concat_ws(", ", *[F.coalesce(F.col(c).cast("string"), F.lit("NA")) for c in cols])
    write_sorted_buckets(rows, output_path, "bucket", [F.col("month").asc(), F.col("day_of_week").desc()], line)


def export_top_delays(spark: SparkSession, input_path: str, output_path: str, n: int = 10,
                      fmt: str = "parquet", as_written: bool = False) -> None:
    """``<month>,<tail><TAB><line>`` for the top flights of each month and aircraft."""
    score = fl.integer_or_zero("arr_delay", "bigint") if as_written else fl.total_delay_score()
    top = fl.top_delays_of(_records(spark, input_path, fmt), score, n)
    label = F.concat_ws(",", F.col("month").cast("string"), F.coalesce("tail_num", F.lit("NA")))
    write_line_column(top.select(F.concat_ws("\t", label, "line").alias("line")), output_path)


def load_flights(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                 fmt: str = "parquet") -> None:
    """Typed flights partitioned by year and month; undated records, with their raw fields, to the quarantine."""
    records = _records(spark, input_path, fmt)
    write_table(fl.typed_flights(records), output_path, partition_by=("year", "month"))
    _with_misshapen(fl.undated_flights(records), input_path, fmt).write.mode("errorifexists").parquet(quarantine_path)


def upsert_deliveries(spark: SparkSession, input_path: str, table_path: str, fmt: str = "parquet") -> int:
    """Merge a batch of delivered files into the table of distinct records at ``table_path``; returns the new version."""
    return merge_into_table(read_flights(spark, input_path, fmt), table_path)


# ---------------------------------------------------------------- weather, feed, traffic


def export_daily_maxima(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """``date<TAB>maximum`` lines; replaces an existing output."""
    write_lines(weather.daily_maxima(read_lines(spark, input_path, fmt)), output_path, key="obs_date", overwrite=True)


def load_weather(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                 fmt: str = "parquet") -> None:
    """Typed observations partitioned by observation year; short or undated lines to the quarantine."""
    lines = read_lines(spark, input_path, fmt)
    typed = parse_observations(lines).withColumn("obs_year", F.year("obs_time"))
    write_table(typed, output_path, partition_by=("obs_year",))
    unparsable_observations(lines).write.mode("errorifexists").parquet(quarantine_path)


def join_station_readings(spark: SparkSession, input_path: str, output_path: str, rejected_path: str | None = None,
                          fmt: str = "parquet") -> None:
    """``station,name,ts,temperature`` lines from one pass over the mixed feed."""
    classified = classify_feed(read_lines(spark, input_path, fmt))
    write_line_column(stations.readings_with_station(classified), output_path)
    if rejected_path:
        classified.filter(F.col("kind") == "rejected").select("line", "source_file").write.parquet(rejected_path)


def split_station_feed(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Stations, readings and rejected lines from one pass, in folders ``kind=<kind>``."""
    classified = classify_feed(read_lines(spark, input_path, fmt))
    write_table(classified, output_path, partition_by=("kind",))


def export_phone_totals(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """``phone<TAB>up<TAB>down<TAB>total`` lines; replaces an existing output."""
    write_lines(traffic.phone_totals(read_lines(spark, input_path, fmt)), output_path, sep="\t", overwrite=True)


def load_phone_log(spark: SparkSession, input_path: str, output_path: str, quarantine_path: str,
                   fmt: str = "parquet") -> None:
    """Typed requests of the traffic log; lines that do not fit the layout go to the quarantine."""
    lines = read_lines(spark, input_path, fmt)
    write_table(parse_requests(lines), output_path)
    unparsable_requests(lines).write.mode("errorifexists").parquet(quarantine_path)


# ---------------------------------------------------------------- payroll, words, numbers


def export_top_earners(spark: SparkSession, dept_path: str, emp_path: str, output_path: str,
                       fmt: str = "parquet") -> None:
    """``dname,ename,sal`` lines, one per department with a paid employee.

    With ``fmt="text"`` both inputs are headerless comma-separated files.
    """
    kind = "csv" if fmt == "text" else fmt
    emp = read_payroll(spark, emp_path, EMPLOYEE_SCHEMA, kind).dropDuplicates()
    best = payroll.top_earners(emp, read_payroll(spark, dept_path, DEPARTMENT_SCHEMA, kind))
    write_lines(best, output_path, columns=["dname", "ename", "sal"])


def quarantine_employees(spark: SparkSession, emp_path: str, dept_path: str, output_path: str) -> None:
    """Flagged employee records with all their fields and the list of issues."""
    emp = spark.read.parquet(emp_path).dropDuplicates()
    write_table(payroll.employee_issues(emp, spark.read.parquet(dept_path)), output_path)


def export_word_count(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """``word<TAB>count`` lines, tokens split on single spaces."""
    lines = spark.read.parquet(input_path) if fmt == "parquet" else words_from_text(spark, input_path)
    write_lines(words.count_words(lines), output_path, key="word")


def export_small_files_word_count(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Word count over many small text files packed into tasks of about 4 MiB; replaces the output."""
    lines = scan_small_files(spark, input_path)
    write_lines(words.count_words(lines, WHITESPACE), output_path, key="word", overwrite=True)


def words_from_text(spark: SparkSession, path: str) -> DataFrame:
    """(line, file_name) rows of text files."""
    return spark.read.text(path).select(F.col("value").alias("line"), F.input_file_name().alias("file_name"))


def export_sorted_numbers(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """One number per line, files in range order."""
    if fmt == "parquet":
        lines = spark.read.parquet(input_path)
    else:
        lines = spark.read.text(input_path).select(F.col("value"), F.input_file_name().alias("file_name"))
    values = numbers.counted_numbers(lines)
    write_in_range_order(values, output_path, [F.col("value"), tie_spreader()], F.col("value").cast("string"))


def write_sort_input(spark: SparkSession, output_path: str, files: int = 16, rows_per_file: int = 5_000_000,
                     seed: int = 0) -> None:
    """Random numbers for the sort, one file per generating task."""
    data = numbers.generate_sort_input(spark, files, rows_per_file, seed)
    data.select(F.col("value").cast("string")).write.mode("errorifexists").text(output_path)


def export_secondary_sort(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Runs in order: a header line ``> a b c`` with the run's first triple, then its ``a b c`` lines."""
    if fmt == "parquet":
        lines = spark.read.parquet(input_path)
    else:
        lines = spark.read.text(input_path).withColumnRenamed("value", "line")
    listing = numbers.secondary_sorted(adjacent_runs(parse_triples(lines)))
    text = F.concat_ws(" ", *[F.col(c).cast("string") for c in "abc"])
    line = F.when(F.col("is_header"), F.concat(F.lit("> "), text)).otherwise(text)
    write_line_column(listing.select(line.alias("line")), output_path)
