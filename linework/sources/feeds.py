"""Line formats of the station feed, the traffic log, number files and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import digits_of, integer_of, trimmed_fields

# --- station feed: `id,name` station lines mixed with `id,ts,temperature` readings


def classify_feed(feed: DataFrame) -> DataFrame:
    """Split each feed line on commas, keeping empty fields, and tag its kind.

    Two fields make a station, three a reading, anything else is rejected.
    Both kinds come out of one pass over the input.
    """
    # The split is its own projection so it runs once per line, not once per use.
    feed = feed.select("line", "source_file", F.split(F.col("line"), ",", -1).alias("_parts"))
    parts = F.col("_parts")
    n = F.size(parts)
    kind = F.when(n == 2, "station").when(n == 3, "reading").otherwise("rejected")
    return feed.select(
        kind.alias("kind"),
        F.when(n.isin(2, 3), parts.getItem(0)).alias("station_id"),
        F.when(n == 2, parts.getItem(1)).alias("station_name"),
        F.when(n == 3, parts.getItem(1)).alias("ts"),
        F.when(n == 3, parts.getItem(2)).alias("temperature"),
        "line",
        "source_file",
    )


def feed_stations(classified: DataFrame) -> DataFrame:
    """(station_id, station_name) of the station lines."""
    return classified.filter(F.col("kind") == "station").select("station_id", "station_name")


def feed_readings(classified: DataFrame) -> DataFrame:
    """(station_id, ts, temperature, source_file) of the reading lines."""
    return classified.filter(F.col("kind") == "reading").select("station_id", "ts", "temperature", "source_file")


# --- traffic log: seq, phone, ip, [site], up, down, status, separated by whitespace runs


def _has_volumes(fields):
    """Whether a field array has at least 3 fields with integer up and down counts."""
    return (
        (F.size(fields) >= 3)
        & integer_of(F.element_at(fields, -3), "bigint").isNotNull()
        & integer_of(F.element_at(fields, -2), "bigint").isNotNull()
    )


def traffic_volumes(log: DataFrame) -> DataFrame:
    """(phone, up, down) of each line that carries both byte counts.

    The phone is the second field; up and down are counted from the end of
    the line (third and second from last), so an optional middle field does
    not move them. Lines with fewer than 3 fields or non-integer counts drop.
    The split is its own projection and the check a lambda over the split
    fields, so each line is split once for the check and once for the values.
    """
    fields = F.col("_fields")
    split = log.select(trimmed_fields(F.col("line")).alias("_fields"))
    kept = split.filter(F.exists(F.array(fields), _has_volumes))
    return kept.select(
        fields.getItem(1).alias("phone"),
        integer_of(F.element_at(fields, -3), "bigint").alias("up"),
        integer_of(F.element_at(fields, -2), "bigint").alias("down"),
    )


def _request_columns(log: DataFrame) -> DataFrame:
    fields = F.col("_fields")
    n = F.size(fields)
    seven = n == 7
    status = F.element_at(fields, -1)
    log = log.select("line", "source_file", trimmed_fields(F.col("line")).alias("_fields"))
    return log.select(
        "line",
        "source_file",
        n.alias("_n"),
        digits_of(fields.getItem(0), "bigint").alias("seq"),
        fields.getItem(1).alias("phone"),
        fields.getItem(2).alias("ip"),
        F.when(seven, fields.getItem(3)).alias("site"),
        digits_of(F.element_at(fields, -3), "bigint").alias("up"),
        digits_of(F.element_at(fields, -2), "bigint").alias("down"),
        F.when(status.rlike(r"^[0-9]{3}\z"), status.cast("int")).alias("status"),
    )


def _fields_fit(fields):
    """Whether a field array has the request layout: 6 or 7 fields, numeric seq, up, down, 3-digit status."""
    n = F.size(fields)
    return (
        n.isin(6, 7)
        & digits_of(fields.getItem(0)).isNotNull()
        & digits_of(F.element_at(fields, -3)).isNotNull()
        & digits_of(F.element_at(fields, -2)).isNotNull()
        & F.element_at(fields, -1).rlike(r"^[0-9]{3}\z")
    )


def _fits():
    # The check runs inside a lambda that receives the field array once. A
    # filter on the parsed columns would be pushed below the projection with
    # the split inlined into every condition, splitting each line many times.
    return F.exists(F.array(F.col("_fields")), _fields_fit)


def parse_requests(log: DataFrame) -> DataFrame:
    """Typed requests: lines of 6 fields (no site) or 7 (with site) with numeric values."""
    df = _request_columns(log)
    return df.filter(_fits()).select("seq", "phone", "ip", "site", "up", "down", "status", "source_file")


def unparsable_requests(log: DataFrame) -> DataFrame:
    """Quarantine: log lines that do not fit the request layout."""
    df = _request_columns(log)
    return df.filter(~F.coalesce(_fits(), F.lit(False))).select("line", "source_file")


# --- number files: one signed 64-bit integer per line, junk allowed


def number_value(value_col: str = "value"):
    """The value of a line whose whole text is an optional sign and digits within 64 bits."""
    return integer_of(F.col(value_col), "bigint")


def counted_numbers(lines: DataFrame) -> DataFrame:
    """(value, file_name) of lines whose whole text is a 64-bit integer."""
    v = number_value()
    return lines.select(v.alias("value"), "file_name").filter(F.col("value").isNotNull())


# --- integer triples: `a b c`


def parse_triples(lines: DataFrame) -> DataFrame:
    """Lines of three 32-bit integers separated by single spaces; other lines drop."""
    ok = F.col("line").rlike(r"^-?[0-9]+ -?[0-9]+ -?[0-9]+\z")
    parts = F.split(F.col("line"), " ")
    df = lines.filter(ok).select(*(parts.getItem(i).try_cast("int").alias(n) for i, n in enumerate("abc")))
    return df.dropna()


# --- plain text files


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder; compressed files are read transparently."""
    return spark.read.text(path).withColumnRenamed("value", "line").withColumn("file_name", F.input_file_name())


def scan_small_files(spark: SparkSession, path: str, max_bytes: int = 4 * 1024 * 1024) -> DataFrame:
    """Lines of many small files, packed into tasks of about ``max_bytes`` each.

    The packing settings are read when the scan is planned, so the scan runs
    in its own session. A low per-file open cost stops each small file from
    counting as a 4 MiB split of its own, and a minimum of one partition stops
    Spark from spreading a small total over every core: tasks then hold about
    ``max_bytes`` each.
    """
    packed = spark.newSession()
    packed.conf.set("spark.sql.files.maxPartitionBytes", str(max_bytes))
    packed.conf.set("spark.sql.files.openCostInBytes", "4096")
    packed.conf.set("spark.sql.files.minPartitionNum", "1")
    return scan_text_lines(packed, path)
