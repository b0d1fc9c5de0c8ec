"""Flight punctuality, delay and export jobs over on-time records.

All jobs start from ``flight_records``: header lines are dropped wherever they
occur and every other row counts, repeats included. Fields are text; a number
is trusted only when its text is an optional sign and digits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.functions import (
    date_from_parts,
    flag_of,
    integer_of,
    integer_or_zero,
    is_flag_set,
    is_positive_text,
    pad_left,
    text_or_missing,
)
from linework.operators.ranking import tie_spreader, top_n, top_n_per_group
from linework.operators.sketches import approx_distinct, approx_quantiles
from linework.sources.flights import FLIGHT_FIELDS, HEADER_YEAR, flight_line, flight_records
from linework.sources.tables import read_table

# Tail numbers that do not identify an aircraft.
PLACEHOLDER_TAILS = ("", "NA", "0", "000000", "UNKNOW")


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_records(read_table(spark, data_dir, "flights"))


def _share(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double"), whole.cast("double"))


# ---------------------------------------------------------------- punctuality


def punctuality_counts(records: DataFrame) -> DataFrame:
    """Per two-digit month text (years pooled): rows, late arrivals and departures, cancellations, diversions.

    A delay is late when its text is a positive integer; ``NA`` and junk count
    as not late. These counts are additive, so batch and streaming jobs share them.
    """
    return records.groupBy(pad_left(F.col("month"), 2).alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_positive_text("arr_delay")).alias("arr_late_n"),
        F.count_if(is_positive_text("dep_delay")).alias("dep_late_n"),
        F.count_if(is_flag_set("cancelled")).alias("cancelled_n"),
        F.count_if(is_flag_set("diverted")).alias("diverted_n"),
    )


def punctuality_shares(counts: DataFrame) -> DataFrame:
    """Turn monthly counts into the six shares; on time is one minus late."""
    n = F.col("flights").cast("double")
    arr_late = F.col("arr_late_n") / n
    dep_late = F.col("dep_late_n") / n
    return counts.select(
        "month",
        F.col("flights").cast("bigint").alias("flights"),
        (F.lit(1.0) - arr_late).alias("arr_on_time"),
        arr_late.alias("arr_late"),
        (F.lit(1.0) - dep_late).alias("dep_on_time"),
        dep_late.alias("dep_late"),
        (F.col("cancelled_n") / n).alias("cancelled"),
        (F.col("diverted_n") / n).alias("diverted"),
    )


def punctuality_by_month(flights: DataFrame) -> DataFrame:
    """Monthly punctuality shares of raw flight rows (header lines dropped here)."""
    return punctuality_shares(punctuality_counts(flight_records(flights)))


def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight count and the six punctuality shares per calendar month, years pooled."""
    return punctuality_by_month(read_table(spark, data_dir, "flights"))


def _percent_text(share: Column) -> Column:
    """A share as the first five characters of its percentage's printed double, then ``%``."""
    return F.concat(F.substring((share * 100).cast("string"), 1, 5), F.lit("%"))


def punctuality_report_of(punctuality: DataFrame) -> DataFrame:
    """The published text form: count printed as a double, then six truncated percentages.

    Spark prints doubles in the shortest form that reads back exactly, with
    exponent notation below 0.001 and from 10^7, which is the report's format.
    """
    n = F.col("flights").cast("double")
    arr_late = F.col("arr_late")
    dep_late = F.col("dep_late")
    report = F.concat_ws(
        ",",
        n.cast("string"),
        _percent_text(F.lit(1.0) - arr_late),
        _percent_text(arr_late),
        _percent_text(F.lit(1.0) - dep_late),
        _percent_text(dep_late),
        _percent_text(F.col("cancelled")),
        _percent_text(F.col("diverted")),
    )
    return punctuality.select("month", report.alias("report"))


def monthly_punctuality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly punctuality shares as the project's text report."""
    return punctuality_report_of(monthly_punctuality(spark, data_dir))


def carrier_monthly_punctuality_of(records: DataFrame) -> DataFrame:
    """Per carrier, year and month with integer text: flights, cancellations, diversions, late arrivals, mean delay."""
    year = integer_of("year")
    month = integer_of("month")
    arr = integer_of("arr_delay", "bigint")
    rows = records.filter(year.isNotNull() & month.between(1, 12))
    return rows.groupBy("unique_carrier", year.alias("year"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_flag_set("cancelled")).alias("cancelled"),
        F.count_if(is_flag_set("diverted")).alias("diverted"),
        F.count_if(arr > 0).alias("arr_late"),
        F.avg(arr).alias("mean_arr_delay"),
    )


def carrier_monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, year and month: flights, cancellations, diversions, late arrivals, mean arrival delay."""
    return carrier_monthly_punctuality_of(_flights(spark, data_dir))


def carrier_yearly_ranking_of(records: DataFrame) -> DataFrame:
    """Per year and carrier: on-time share of rows with integer arrival delay, and its competition rank."""
    year = integer_of("year")
    arr = integer_of("arr_delay", "bigint")
    per = (
        records.filter(year.isNotNull() & arr.isNotNull())
        .groupBy(year.alias("year"), "unique_carrier")
        .agg(F.count(F.lit(1)).alias("flights"), F.count_if(arr <= 0).alias("_on_time"))
        .withColumn("on_time_share", F.col("_on_time") / F.col("flights"))
    )
    # The window sorts one aggregated row per carrier and year, not flights.
    w = Window.partitionBy("year").orderBy(F.col("on_time_share").desc())
    return per.select("year", "unique_carrier", "flights", "on_time_share", F.rank().over(w).cast("int").alias("rank"))


def carrier_yearly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carriers ranked within each year by their share of on-time arrivals (ties share a rank)."""
    return carrier_yearly_ranking_of(_flights(spark, data_dir))


# ---------------------------------------------------------------- delay statistics


def route_delay_stats_of(records: DataFrame) -> DataFrame:
    """Per (origin, dest): flights, cancellations, mean delays, worst arrival delay and share 15+ minutes late."""
    dep = integer_of("dep_delay", "bigint")
    arr = integer_of("arr_delay", "bigint")
    return records.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_flag_set("cancelled")).alias("cancelled"),
        F.avg(dep).alias("mean_dep_delay"),
        F.avg(arr).alias("mean_arr_delay"),
        F.max(integer_of("arr_delay", "int")).alias("max_arr_delay"),
        _share(F.count_if(arr >= 15), F.count(arr)).alias("late_share"),
    )


def route_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per directed route: flights, cancellations, mean delays, worst arrival delay, late share."""
    return route_delay_stats_of(_flights(spark, data_dir))


def origin_delay_stats_of(records: DataFrame) -> DataFrame:
    """Per origin: flown departures, their mean delay, share delayed 15+ minutes and mean taxi-out."""
    flown = ~F.col("cancelled").eqNullSafe("1")
    dep = F.when(flown, integer_of("dep_delay", "bigint"))
    taxi = F.when(flown, integer_of("taxi_out", "bigint"))
    return records.groupBy("origin").agg(
        F.count_if(flown).alias("departures"),
        F.avg(dep).alias("mean_dep_delay"),
        _share(F.count_if(dep >= 15), F.count(dep)).alias("delayed_share"),
        F.avg(taxi).alias("mean_taxi_out"),
    )


def origin_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per origin airport: departures, mean departure delay, share delayed 15+ minutes, mean taxi-out."""
    return origin_delay_stats_of(_flights(spark, data_dir))


def busiest_routes_of(records: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` routes with the most rows, ties by origin then dest."""
    counts = records.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights"))
    order = [F.col("flights").desc(), F.col("origin").asc_nulls_last(), F.col("dest").asc_nulls_last()]
    return top_n(counts, order, n).select(F.col("rank").cast("int"), "origin", "dest", "flights")


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 directed routes with the most flights."""
    return busiest_routes_of(_flights(spark, data_dir))


CAUSE_FIELDS = ("carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay")


def delay_cause_totals_of(records: DataFrame) -> DataFrame:
    """Per carrier and year: rows with all five cause fields as integers, and minutes per cause."""
    year = integer_of("year")
    causes = [integer_of(c, "bigint") for c in CAUSE_FIELDS]
    has_causes = year.isNotNull()
    for c in causes:
        has_causes = has_causes & c.isNotNull()
    names = ("carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min")
    return records.filter(has_causes).groupBy("unique_carrier", year.alias("year")).agg(
        F.count(F.lit(1)).alias("delayed"), *[F.sum(c).alias(n) for c, n in zip(causes, names)]
    )


def delay_cause_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: delayed arrivals with a cause breakdown, and minutes per cause."""
    return delay_cause_totals_of(_flights(spark, data_dir))


def cancellation_reasons_of(records: DataFrame) -> DataFrame:
    """Per carrier, year and trimmed cancellation code: cancelled rows and their share of the carrier-year."""
    year = integer_of("year")
    code = F.trim(F.col("cancellation_code"))
    code = F.when((code == "") | (code == "NA"), None).otherwise(code)
    per = (
        records.filter(is_flag_set("cancelled") & year.isNotNull())
        .groupBy("unique_carrier", year.alias("year"), code.alias("code"))
        .agg(F.count(F.lit(1)).alias("cancelled"))
    )
    w = Window.partitionBy("unique_carrier", "year")
    return per.withColumn("share", F.col("cancelled") / F.sum("cancelled").over(w))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: cancelled flights by cancellation code, with each code's share."""
    return cancellation_reasons_of(_flights(spark, data_dir))


def departure_delay_by_hour_of(records: DataFrame) -> DataFrame:
    """Rows per scheduled departure hour and departure-delay bucket."""
    crs = integer_of("crs_dep_time")
    dep = integer_of("dep_delay", "bigint")
    rows = records.filter(crs.between(0, 2400) & dep.isNotNull())
    hour = F.expr("crs_hhmm div 100")
    bucket = (
        F.when(F.col("_dep") < 0, "early")
        .when(F.col("_dep") < 15, "0-14")
        .when(F.col("_dep") < 60, "15-59")
        .when(F.col("_dep") < 180, "60-179")
        .otherwise("180+")
    )
    return (
        rows.select(crs.alias("crs_hhmm"), dep.alias("_dep"))
        .select((hour % 24).cast("int").alias("hour"), bucket.alias("bucket"))
        .groupBy("hour", "bucket")
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def departure_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of departure delays by scheduled departure hour."""
    return departure_delay_by_hour_of(_flights(spark, data_dir))


def approx_departure_delay_percentiles_of(records: DataFrame) -> DataFrame:
    """Per origin: count of integer departure delays and their approximate 50th, 90th and 99th percentiles."""
    dep = integer_of("dep_delay", "int")
    q = approx_quantiles(dep, [0.5, 0.9, 0.99], rank_error=0.0001)
    per = records.filter(dep.isNotNull()).groupBy("origin").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("origin", "n", *[F.col("_q").getItem(i).alias(p) for i, p in enumerate(("p50", "p90", "p99"))])


def approx_departure_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of departure delay per origin."""
    return approx_departure_delay_percentiles_of(_flights(spark, data_dir))


def aircraft_id() -> Column:
    """Trimmed tail number, null for placeholders that name no aircraft."""
    t = F.trim(F.col("tail_num"))
    return F.when(~t.isin(*PLACEHOLDER_TAILS), t)


def approx_distinct_aircraft_per_carrier_of(records: DataFrame) -> DataFrame:
    """Per carrier: rows with a real tail number and an estimate of distinct tail numbers."""
    rows = records.withColumn("_tail", aircraft_id()).filter(F.col("_tail").isNotNull())
    return rows.groupBy("unique_carrier").agg(
        F.count(F.lit(1)).alias("flights"), approx_distinct("_tail", 0.05).alias("aircraft_est")
    )


def approx_distinct_aircraft_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct aircraft flown by each carrier."""
    return approx_distinct_aircraft_per_carrier_of(_flights(spark, data_dir))


def arrival_delay_fit_of(records: DataFrame) -> DataFrame:
    """Per carrier: least-squares fit of arrival delay on departure delay, null when it is undefined."""
    dep = integer_of("dep_delay", "bigint").cast("double")
    arr = integer_of("arr_delay", "bigint").cast("double")
    rows = records.select("unique_carrier", dep.alias("x"), arr.alias("y")).dropna(subset=["x", "y"])
    per = rows.groupBy("unique_carrier").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("_vx"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.regr_r2("y", "x").alias("_r2"),
    )
    fits = (F.col("n") >= 2) & (F.col("_vx") > 0)
    return per.select(
        "unique_carrier",
        "n",
        F.when(fits, F.col("_slope")).alias("slope"),
        F.when(fits, F.col("_intercept")).alias("intercept"),
        F.when(fits, F.col("_r2")).alias("r2"),
    )


def arrival_delay_fit_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier, the least-squares line of arrival delay on departure delay, with r squared."""
    return arrival_delay_fit_of(_flights(spark, data_dir))


def route_delay_percentiles_of(records: DataFrame) -> DataFrame:
    """Per directed route: arrival delays counted, and approximate median and 90th percentile.

    Each percentile is a delay of that route whose rank is within 0.1 % of the
    target rank; the sketch is merged across tasks, so a hub route costs one
    sketch per task.
    """
    arr = integer_of("arr_delay", "int")
    q = approx_quantiles(arr, [0.5, 0.9], rank_error=0.001)
    per = records.filter(arr.isNotNull()).groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("origin", "dest", "n", F.col("_q").getItem(0).alias("p50"), F.col("_q").getItem(1).alias("p90"))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile arrival delay per directed route."""
    return route_delay_percentiles_of(_flights(spark, data_dir))


# ---------------------------------------------------------------- cleaning and export


def fill_missing_delays_of(records: DataFrame) -> DataFrame:
    """Each record's line with its delays cleaned to integers, 0 for anything else."""
    return records.select(
        flight_line().alias("line"),
        integer_or_zero("dep_delay").alias("dep_delay"),
        integer_or_zero("arr_delay").alias("arr_delay"),
    )


def fill_missing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record with its delays cleaned by default value: non-integer delays become 0."""
    return fill_missing_delays_of(_flights(spark, data_dir))


SUMMARY_FIELDS = (
    "flight_date", "day_of_week", "dep_time", "arr_time", "origin", "dest", "distance",
    "actual_elapsed_time", "crs_elapsed_time", "dep_delay", "arr_delay",
)


def flight_summary_of(records: DataFrame) -> DataFrame:
    """The 11-field summary, all text; nulls are written ``NA`` and padding never truncates."""
    t = text_or_missing
    date = F.concat_ws("/", t("year"), pad_left(t("month"), 2), pad_left(t("day_of_month"), 2))
    cols = [
        date.alias("flight_date"),
        t("day_of_week").alias("day_of_week"),
        pad_left(t("dep_time"), 4).alias("dep_time"),
        pad_left(t("arr_time"), 4).alias("arr_time"),
        *[t(c).alias(c) for c in SUMMARY_FIELDS[4:]],
    ]
    # Raw delay text is carried along for the delay filters that build on the summary.
    summary = records.select(*cols, F.col("crs_elapsed_time").alias("_crs_raw"),
                             F.col("dep_delay").alias("_dep_raw"), F.col("arr_delay").alias("_arr_raw"))
    return summary.withColumn("line", F.concat_ws(",", *SUMMARY_FIELDS))


def flight_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record projected to the 11-field summary, with its comma-separated line."""
    return flight_summary_of(_flights(spark, data_dir)).select(*SUMMARY_FIELDS, "line")


def delayed_rows(summary: DataFrame, dep_role: str, arr_role: str, min_delay: int = 1) -> DataFrame:
    """Keep summary rows where either tested value reaches ``min_delay`` and tag which did.

    ``B`` both, ``O`` only the value in the departure role, ``D`` only the one
    in the arrival role. Non-integer text counts as 0; the output keeps the
    original text.
    """
    dep = integer_or_zero(dep_role, "bigint") >= min_delay
    arr = integer_or_zero(arr_role, "bigint") >= min_delay
    tag = F.when(dep & arr, "B").when(dep, "O").otherwise("D")
    kept = summary.filter(dep | arr).withColumn("delay_tag", tag)
    return kept.select(*SUMMARY_FIELDS, "delay_tag", F.concat_ws(",", *SUMMARY_FIELDS, "delay_tag").alias("line"))


def delayed_flights_of(records: DataFrame, min_delay: int = 1) -> DataFrame:
    """Summary rows whose departure or arrival delay reaches ``min_delay``."""
    return delayed_rows(flight_summary_of(records), "_dep_raw", "_arr_raw", min_delay)


def delayed_flights_as_written_of(records: DataFrame, min_delay: int = 1) -> DataFrame:
    """The filter as the original job reads it: scheduled elapsed time tested as the
    departure delay and the departure delay tested as the arrival delay."""
    return delayed_rows(flight_summary_of(records), "_crs_raw", "_dep_raw", min_delay)


def delayed_flights_export(spark: SparkSession, data_dir: str, min_delay: int = 1) -> DataFrame:
    """Summary rows whose departure or arrival delay reaches ``min_delay``, tagged B, O or D."""
    return delayed_flights_of(_flights(spark, data_dir), min_delay)


def delayed_flights_as_written(spark: SparkSession, data_dir: str, min_delay: int = 1) -> DataFrame:
    """The delay filter as originally written, testing the wrong two columns."""
    return delayed_flights_as_written_of(_flights(spark, data_dir), min_delay)


def flights_by_month_of(records: DataFrame) -> DataFrame:
    """(month, line) for records whose month is integer text in 1..12; years are pooled."""
    month = integer_of("month")
    return records.filter(month.between(1, 12)).select(month.alias("month"), flight_line().alias("line"))


def flights_with_bad_month(records: DataFrame) -> DataFrame:
    """Quarantine of the month split: records whose month is not 1..12."""
    ok = F.coalesce(integer_of("month").between(1, 12), F.lit(False))
    return records.filter(~ok).select(flight_line().alias("line"), "source_file")


def split_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's line with the month folder it is written to."""
    return flights_by_month_of(_flights(spark, data_dir))


def complete_delay_records(records: DataFrame) -> DataFrame:
    """Drop-cleaning: keep records whose date fields and both delays are integers."""
    ints = {c: integer_of(c) for c in ("year", "month", "day_of_month", "day_of_week", "arr_delay", "dep_delay")}
    ok = ints["month"].between(1, 12) & ints["day_of_week"].between(1, 7)
    for v in ints.values():
        ok = ok & v.isNotNull()
    return records.filter(ok).select(*[v.alias(c) for c, v in ints.items()], "origin", "dest", "unique_carrier")


def month_weekday_order() -> list[Column]:
    """Sort order of the month and weekday job: bucket, month up, weekday down."""
    return [F.col("bucket").asc(), F.col("month").asc(), F.col("day_of_week").desc()]


def month_weekday_sorted_of(records: DataFrame, key_range: int = 84, buckets: int = 1) -> DataFrame:
    """Complete delay records with their range bucket, sorted by bucket, month up, weekday down.

    bucket = min(((month - 1) * 7 + day_of_week - 1) div key_range, buckets - 1).
    """
    delays = complete_delay_records(records)
    key = (F.col("month") - 1) * 7 + F.col("day_of_week") - 1
    bucket = F.least(F.floor(key / F.lit(key_range)).cast("int"), F.lit(buckets - 1))
    # Only 84 (month, weekday) keys exist; the open order inside a key lets
    # the random last key spread a busy key over several sort tasks.
    return delays.withColumn("bucket", bucket).orderBy(*month_weekday_order(), tie_spreader())


def month_weekday_sorted_delays(spark: SparkSession, data_dir: str, key_range: int = 84, buckets: int = 1) -> DataFrame:
    """Complete delay records sorted by month ascending and weekday descending inside range buckets."""
    return month_weekday_sorted_of(_flights(spark, data_dir), key_range, buckets)


# ---------------------------------------------------------------- per-aircraft top delays


def top_delays_of(records: DataFrame, score: Column, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring records per (month, tail number), ranked without gaps.

    ``NA`` and empty tail numbers form one null group. Ties go to the smaller
    line in byte order. The per-group limit is applied inside every map task
    before the shuffle, so a hot group sends at most ``n`` rows per task.
    """
    month = integer_of("month")
    tail = F.col("tail_num")
    rows = records.filter(month.isNotNull()).select(
        month.alias("month"),
        F.when(tail.isNull() | tail.isin("NA", ""), None).otherwise(tail).alias("tail_num"),
        score.try_cast("int").alias("score"),
        flight_line().alias("line"),
    )
    ranked = top_n_per_group(rows, ["month", "tail_num"], [F.col("score").desc(), F.col("line").asc()], n)
    return ranked.select("month", "tail_num", F.col("rank").cast("int"), "score", "line")


def total_delay_score() -> Column:
    """Arrival plus departure delay, each 0 unless integer text."""
    return integer_or_zero("arr_delay", "bigint") + integer_or_zero("dep_delay", "bigint")


def top_delays_per_aircraft(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per month and aircraft, the ``n`` flights with the largest arrival plus departure delay."""
    return top_delays_of(_flights(spark, data_dir), total_delay_score(), n)


def top_delays_per_aircraft_as_written(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The same top list ranked by arrival delay alone, as the original job computes it."""
    return top_delays_of(_flights(spark, data_dir), integer_or_zero("arr_delay", "bigint"), n)


# ---------------------------------------------------------------- typed load and dedup

NUMERIC_FIELDS = tuple(
    c for c in FLIGHT_FIELDS
    if c not in ("unique_carrier", "tail_num", "origin", "dest", "cancelled", "cancellation_code", "diverted")
)


def record_date() -> Column:
    """The record's calendar date from its year, month and day fields, or null."""
    return date_from_parts(integer_of("year"), integer_of("month"), integer_of("day_of_month"))


def typed_flights(records: DataFrame) -> DataFrame:
    """The typed flights table: records with a real calendar date, numbers as integers."""
    cols = []
    for c in FLIGHT_FIELDS:
        if c in ("cancelled", "diverted"):
            cols.append(flag_of(c).alias(c))
        elif c == "tail_num":
            t = F.col(c)
            cols.append(F.when(t.isNull() | t.isin("NA", ""), None).otherwise(t).alias(c))
        elif c == "cancellation_code":
            t = F.col(c)
            cols.append(F.when(t.isin("", "NA"), None).otherwise(t).alias(c))
        elif c in NUMERIC_FIELDS:
            cols.append(integer_of(c).alias(c))
        else:
            cols.append(F.col(c))
    return records.withColumn("_date", record_date()).filter(F.col("_date").isNotNull()).select(
        F.col("_date").alias("flight_date"), *cols, "source_file"
    )


def undated_flights(records: DataFrame) -> DataFrame:
    """Quarantine of the typed load: raw records whose date fields are not a real date."""
    return records.filter(record_date().isNull())


def flight_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed flights table parsed from delivered on-time files."""
    return typed_flights(_flights(spark, data_dir))


def delivery_groups(records: DataFrame) -> DataFrame:
    """One row per distinct record (29 fields): deliveries and the first delivering file.

    ``deliveries`` and ``first_file`` are a sum and a minimum, so results from
    separate batches of files merge with the same aggregate.
    """
    return records.groupBy(*FLIGHT_FIELDS).agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("source_file").alias("first_file")
    )


def with_lateness(groups: DataFrame) -> DataFrame:
    """Mark a record late when its first file's year and month come after its own."""
    fy = F.regexp_extract("first_file", r"ontime_([0-9]+)_([0-9]+)", 1).try_cast("int")
    fm = F.regexp_extract("first_file", r"ontime_([0-9]+)_([0-9]+)", 2).try_cast("int")
    y, m = integer_of("year"), integer_of("month")
    late = (fy > y) | ((fy == y) & (fm > m))
    return groups.withColumn("late", F.coalesce(late & y.isNotNull() & m.isNotNull(), F.lit(False)))


def flight_delivery_dedup_of(records: DataFrame) -> DataFrame:
    """Distinct records with delivery counts, first file and lateness."""
    return with_lateness(delivery_groups(records))


def flight_delivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct flight record once, with its delivery count and first delivering file."""
    return flight_delivery_dedup_of(_flights(spark, data_dir))


def lines_by_month(lines: DataFrame) -> DataFrame:
    """Raw on-time lines, unchanged, with the calendar month their second field names; null if it names none.

    Lines that start with ``Year`` are headers and left out. Only the month
    decides: lines with missing or surplus fields are kept like all others.
    """
    month = integer_of(F.get(F.split("line", ",", -1), F.lit(1)))
    records = lines.filter(~F.coalesce(F.startswith("line", F.lit(HEADER_YEAR)), F.lit(False)))
    return records.select(F.when(month.between(1, 12), month).cast("int").alias("month"), "source_file", "line")


def flight_lines_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered line of the raw on-time files with its month."""
    return lines_by_month(read_table(spark, data_dir, "flight_lines"))


def merge_deliveries(existing: DataFrame, applied_files: DataFrame, new_rows: DataFrame,
                     dealt_by: dict[str, Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch of delivered rows into a dedup table.

    ``existing`` is the current table (29 fields, deliveries, first_file),
    ``applied_files`` lists the ``source_file`` values already merged. Rows of
    files already applied are skipped, so re-applying a file changes nothing.
    ``dealt_by`` names columns computed from the 29 fields; the new table has
    them too and comes partitioned by them. Old and new rows move once.
    Returns the new table and the new list of applied files.
    """
    fresh = flight_records(new_rows).join(applied_files.select("source_file"), "source_file", "left_anti")
    rows = existing.select(*FLIGHT_FIELDS, "deliveries", "first_file").unionByName(
        fresh.select(*FLIGHT_FIELDS, F.lit(1).cast("long").alias("deliveries"), F.col("source_file").alias("first_file")))
    if dealt_by:
        rows = rows.withColumns(dealt_by).repartition(*dealt_by)
    merged = rows.groupBy(*(dealt_by or ()), *FLIGHT_FIELDS).agg(F.sum("deliveries").alias("deliveries"), F.min("first_file").alias("first_file"))
    files = applied_files.select("source_file").unionByName(fresh.select("source_file")).distinct()
    return with_lateness(merged), files


# ---------------------------------------------------------------- aircraft rotations


def _minutes(hhmm: Column) -> Column:
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def _valid_hhmm(t: Column) -> Column:
    return t.between(0, 2400) & (t % 100 < 60)


def flight_legs(records: DataFrame) -> DataFrame:
    """Flown legs with a real date, valid hhmm times and an aircraft id; identical records once."""
    dep = F.when(F.col("dep_time").rlike(r"^[0-9]+\z"), F.col("dep_time").try_cast("int"))
    arr = F.when(F.col("arr_time").rlike(r"^[0-9]+\z"), F.col("arr_time").try_cast("int"))
    legs = records.dropDuplicates(list(FLIGHT_FIELDS)).select(
        aircraft_id().alias("tail_num"),
        record_date().alias("flight_date"),
        dep.alias("dep_hhmm"),
        arr.alias("arr_hhmm"),
        "origin",
        "dest",
        flight_line().alias("line"),
        "cancelled",
        "diverted",
        "arr_delay",
        "late_aircraft_delay",
    )
    ok = (
        F.col("tail_num").isNotNull()
        & F.col("flight_date").isNotNull()
        & _valid_hhmm(F.col("dep_hhmm"))
        & _valid_hhmm(F.col("arr_hhmm"))
        & ~is_flag_set("cancelled")
        & ~is_flag_set("diverted")
    )
    return legs.filter(ok)


def aircraft_turnarounds_of(records: DataFrame) -> DataFrame:
    """Each aircraft's legs in time order with ground time to the next leg.

    Arrival is on the next day when its time is earlier than departure. The
    plan has two levels so that no task holds all legs of one aircraft:

    * legs are ordered inside (aircraft, day) windows, which gives each leg's
      place in its day and the next leg of the same day;
    * one summary row per (aircraft, day) - its leg count and first leg - is
      ordered per aircraft, which gives the legs flown on earlier days and
      the first leg of the next flying day. That window holds at most one row
      per calendar day.
    """
    legs = flight_legs(records)
    day = Window.partitionBy("tail_num", "flight_date").orderBy("dep_hhmm", "line")
    in_day = legs.select(
        "tail_num", "flight_date", "origin", "dest", "dep_hhmm", "arr_hhmm",
        F.row_number().over(day).alias("_pos"),
        F.lead("origin").over(day).alias("_same_day_origin"),
        F.lead("dep_hhmm").over(day).alias("_same_day_dep"),
    )
    days = legs.groupBy("tail_num", "flight_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct("dep_hhmm", "line", "origin")).alias("_first")
    )
    dates = Window.partitionBy("tail_num").orderBy("flight_date")
    earlier = dates.rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        "tail_num", "flight_date", "_n",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.lead("flight_date").over(dates).alias("_next_day"),
        F.lead("_first.origin").over(dates).alias("_next_day_origin"),
        F.lead("_first.dep_hhmm").over(dates).alias("_next_day_dep"),
    )
    joined = in_day.join(days, ["tail_num", "flight_date"])
    last_of_day = F.col("_pos") == F.col("_n")
    next_origin = F.when(last_of_day, F.col("_next_day_origin")).otherwise(F.col("_same_day_origin"))
    next_date = F.when(last_of_day, F.col("_next_day")).otherwise(F.col("flight_date"))
    next_dep = F.when(last_of_day, F.col("_next_day_dep")).otherwise(F.col("_same_day_dep"))
    arr_min = _minutes(F.col("arr_hhmm")) + F.when(F.col("arr_hhmm") < F.col("dep_hhmm"), 1440).otherwise(0)
    ground = F.datediff(next_date, F.col("flight_date")) * 1440 + _minutes(next_dep) - arr_min
    has_next = next_date.isNotNull()
    return joined.select(
        "tail_num",
        (F.col("_before") + F.col("_pos")).cast("int").alias("leg_no"),
        "flight_date",
        "origin",
        "dest",
        next_origin.alias("next_origin"),
        F.when(has_next, ground).cast("int").alias("ground_minutes"),
        F.when(has_next, next_origin.eqNullSafe(F.col("dest"))).alias("connected"),
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft, its legs in order with ground time before the next leg and whether it connects."""
    return aircraft_turnarounds_of(_flights(spark, data_dir))


def late_aircraft_delay_chains_of(records: DataFrame) -> DataFrame:
    """How an aircraft's arrival delay carries into its next legs on the same day.

    Legs of one aircraft and day are ordered by departure. For each leg:
    ``prev_arr_delay`` is the previous leg's arrival delay; ``carried`` is the
    part of this leg's late-aircraft delay explained by it (the smaller of the
    two when the previous leg was late); ``chain_id`` numbers, per aircraft
    and day, stretches of consecutive legs linked by carried delay, and
    ``chain_pos`` is the leg's place in its stretch.
    """
    legs = flight_legs(records).select(
        "tail_num", "flight_date", "dep_hhmm", "line", "origin", "dest",
        integer_of("arr_delay").alias("arr_delay"),
        integer_of("late_aircraft_delay").alias("late_aircraft_delay"),
    )
    day = Window.partitionBy("tail_num", "flight_date").orderBy("dep_hhmm", "line")
    prev = F.lag("arr_delay").over(day)
    with_prev = legs.select(
        "*",
        F.row_number().over(day).cast("int").alias("leg_no"),
        prev.alias("prev_arr_delay"),
    )
    carried = F.when(
        (F.col("prev_arr_delay") > 0) & (F.col("late_aircraft_delay") > 0),
        F.least(F.col("prev_arr_delay"), F.col("late_aircraft_delay")),
    ).otherwise(F.lit(0))
    linked = with_prev.withColumn("carried", carried.cast("int"))
    starts = F.when(F.col("carried") > 0, 0).otherwise(1)
    running = Window.partitionBy("tail_num", "flight_date").orderBy("leg_no").rowsBetween(Window.unboundedPreceding, 0)
    chained = linked.withColumn("chain_id", F.sum(starts).over(running).cast("int"))
    pos = Window.partitionBy("tail_num", "flight_date", "chain_id").orderBy("leg_no")
    return chained.select(
        "tail_num", "flight_date", "leg_no", "origin", "dest", "arr_delay", "late_aircraft_delay",
        "prev_arr_delay", "carried", "chain_id", F.row_number().over(pos).cast("int").alias("chain_pos"),
    )


def late_aircraft_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and day, how arrival delay carries into the next legs' late-aircraft delay."""
    return late_aircraft_delay_chains_of(_flights(spark, data_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL
# Independent statements of what the jobs above return, over the raw tables
# registered as views under their names. Tests compare the jobs with them.

_INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _int_sql(c: str, t: str = "INTEGER") -> str:
    return _INT.format(c=c, t=t)


_RECORDS = "records AS (SELECT * FROM flights WHERE year IS DISTINCT FROM 'Year')"
_LINE_SQL = "concat_ws(',', " + ", ".join(f"coalesce({c}, 'NA')" for c in FLIGHT_FIELDS) + ")"
_POSITIVE = "coalesce(regexp_full_match({c}, '\\+?0*[1-9][0-9]*'), false)"
_PAD2 = "CASE WHEN length({c}) >= 2 THEN {c} ELSE lpad({c}, 2, '0') END"

MONTHLY_PUNCTUALITY_SQL = f"""
WITH {_RECORDS},
c AS (
  SELECT {_PAD2.format(c='month')} AS month, count(*) AS n,
         count(*) FILTER (WHERE {_POSITIVE.format(c='arr_delay')}) AS arr_late,
         count(*) FILTER (WHERE {_POSITIVE.format(c='dep_delay')}) AS dep_late,
         count(*) FILTER (WHERE cancelled = '1') AS cancelled,
         count(*) FILTER (WHERE diverted = '1') AS diverted
  FROM records GROUP BY 1)
SELECT month, CAST(n AS BIGINT) AS flights,
       1 - arr_late / n AS arr_on_time, arr_late / n AS arr_late,
       1 - dep_late / n AS dep_on_time, dep_late / n AS dep_late,
       cancelled / n AS cancelled, diverted / n AS diverted
FROM c
"""

FILL_MISSING_DELAYS_SQL = f"""
WITH {_RECORDS}
SELECT {_LINE_SQL} AS line,
       coalesce({_int_sql('dep_delay')}, 0) AS dep_delay,
       coalesce({_int_sql('arr_delay')}, 0) AS arr_delay
FROM records
"""

CARRIER_MONTHLY_PUNCTUALITY_SQL = f"""
WITH {_RECORDS},
r AS (SELECT unique_carrier, {_int_sql('year')} AS y, {_int_sql('month')} AS m,
             {_int_sql('arr_delay', 'BIGINT')} AS arr, cancelled, diverted FROM records)
SELECT unique_carrier, y AS year, m AS month, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = '1') AS cancelled,
       count(*) FILTER (WHERE diverted = '1') AS diverted,
       count(*) FILTER (WHERE arr > 0) AS arr_late, avg(arr) AS mean_arr_delay
FROM r WHERE y IS NOT NULL AND m BETWEEN 1 AND 12
GROUP BY 1, 2, 3
"""

CARRIER_YEARLY_RANKING_SQL = f"""
WITH {_RECORDS},
r AS (SELECT {_int_sql('year')} AS y, unique_carrier, {_int_sql('arr_delay', 'BIGINT')} AS arr FROM records),
p AS (SELECT y AS year, unique_carrier, count(*) AS flights,
             count(*) FILTER (WHERE arr <= 0) / count(*) AS on_time_share
      FROM r WHERE y IS NOT NULL AND arr IS NOT NULL GROUP BY 1, 2)
SELECT year, unique_carrier, flights, on_time_share,
       CAST(rank() OVER (PARTITION BY year ORDER BY on_time_share DESC) AS INTEGER) AS rank
FROM p
"""

ROUTE_DELAY_STATS_SQL = f"""
WITH {_RECORDS},
r AS (SELECT origin, dest, cancelled, {_int_sql('dep_delay', 'BIGINT')} AS dep,
             {_int_sql('arr_delay', 'BIGINT')} AS arr FROM records)
SELECT origin, dest, count(*) AS flights, count(*) FILTER (WHERE cancelled = '1') AS cancelled,
       avg(dep) AS mean_dep_delay, avg(arr) AS mean_arr_delay, CAST(max(arr) AS INTEGER) AS max_arr_delay,
       CASE WHEN count(arr) > 0 THEN count(*) FILTER (WHERE arr >= 15) / count(arr) END AS late_share
FROM r GROUP BY 1, 2
"""

ORIGIN_DELAY_STATS_SQL = f"""
WITH {_RECORDS},
r AS (SELECT origin, cancelled IS DISTINCT FROM '1' AS flown,
             {_int_sql('dep_delay', 'BIGINT')} AS dep, {_int_sql('taxi_out', 'BIGINT')} AS taxi FROM records)
SELECT origin, count(*) FILTER (WHERE flown) AS departures,
       avg(dep) FILTER (WHERE flown) AS mean_dep_delay,
       CASE WHEN count(dep) FILTER (WHERE flown) > 0
            THEN count(*) FILTER (WHERE flown AND dep >= 15) / count(dep) FILTER (WHERE flown) END AS delayed_share,
       avg(taxi) FILTER (WHERE flown) AS mean_taxi_out
FROM r GROUP BY 1
"""

BUSIEST_ROUTES_SQL = f"""
WITH {_RECORDS},
c AS (SELECT origin, dest, count(*) AS flights FROM records GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin ASC NULLS LAST, dest ASC NULLS LAST) AS INTEGER) AS rank,
       origin, dest, flights
FROM c ORDER BY flights DESC, origin ASC NULLS LAST, dest ASC NULLS LAST LIMIT 50
"""

DELAY_CAUSE_TOTALS_SQL = f"""
WITH {_RECORDS},
r AS (SELECT unique_carrier, {_int_sql('year')} AS y,
             {_int_sql('carrier_delay', 'BIGINT')} AS c1, {_int_sql('weather_delay', 'BIGINT')} AS c2,
             {_int_sql('nas_delay', 'BIGINT')} AS c3, {_int_sql('security_delay', 'BIGINT')} AS c4,
             {_int_sql('late_aircraft_delay', 'BIGINT')} AS c5 FROM records)
SELECT unique_carrier, y AS year, count(*) AS delayed,
       CAST(sum(c1) AS BIGINT) AS carrier_min, CAST(sum(c2) AS BIGINT) AS weather_min,
       CAST(sum(c3) AS BIGINT) AS nas_min, CAST(sum(c4) AS BIGINT) AS security_min,
       CAST(sum(c5) AS BIGINT) AS late_aircraft_min
FROM r WHERE y IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL
         AND c4 IS NOT NULL AND c5 IS NOT NULL
GROUP BY 1, 2
"""

CANCELLATION_REASONS_SQL = f"""
WITH {_RECORDS},
r AS (SELECT unique_carrier, {_int_sql('year')} AS y,
             CASE WHEN trim(cancellation_code) IN ('', 'NA') THEN NULL ELSE trim(cancellation_code) END AS code
      FROM records WHERE cancelled = '1'),
c AS (SELECT unique_carrier, y AS year, code, count(*) AS cancelled FROM r WHERE y IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, cancelled / sum(cancelled) OVER (PARTITION BY unique_carrier, year) AS share FROM c
"""

DEPARTURE_DELAY_BY_HOUR_SQL = f"""
WITH {_RECORDS},
r AS (SELECT {_int_sql('crs_dep_time')} AS crs, {_int_sql('dep_delay', 'BIGINT')} AS dep FROM records)
SELECT CAST((crs // 100) % 24 AS INTEGER) AS hour,
       CASE WHEN dep < 0 THEN 'early' WHEN dep < 15 THEN '0-14' WHEN dep < 60 THEN '15-59'
            WHEN dep < 180 THEN '60-179' ELSE '180+' END AS bucket,
       count(*) AS flights
FROM r WHERE crs BETWEEN 0 AND 2400 AND dep IS NOT NULL GROUP BY 1, 2
"""

_SUMMARY_SQL = f"""
summary AS (
  SELECT concat_ws('/', coalesce(year, 'NA'), {_PAD2.format(c="coalesce(month, 'NA')")},
                   {_PAD2.format(c="coalesce(day_of_month, 'NA')")}) AS flight_date,
         coalesce(day_of_week, 'NA') AS day_of_week,
         CASE WHEN length(coalesce(dep_time, 'NA')) >= 4 THEN coalesce(dep_time, 'NA')
              ELSE lpad(coalesce(dep_time, 'NA'), 4, '0') END AS dep_time,
         CASE WHEN length(coalesce(arr_time, 'NA')) >= 4 THEN coalesce(arr_time, 'NA')
              ELSE lpad(coalesce(arr_time, 'NA'), 4, '0') END AS arr_time,
         coalesce(origin, 'NA') AS origin, coalesce(dest, 'NA') AS dest, coalesce(distance, 'NA') AS distance,
         coalesce(actual_elapsed_time, 'NA') AS actual_elapsed_time,
         coalesce(crs_elapsed_time, 'NA') AS crs_elapsed_time,
         coalesce(dep_delay, 'NA') AS dep_delay, coalesce(arr_delay, 'NA') AS arr_delay,
         coalesce({_int_sql('crs_elapsed_time', 'BIGINT')}, 0) AS crs_v,
         coalesce({_int_sql('dep_delay', 'BIGINT')}, 0) AS dep_v,
         coalesce({_int_sql('arr_delay', 'BIGINT')}, 0) AS arr_v
  FROM records)
"""
_SUMMARY_COLS = ", ".join(SUMMARY_FIELDS)

FLIGHT_SUMMARY_EXPORT_SQL = f"""
WITH {_RECORDS}, {_SUMMARY_SQL}
SELECT {_SUMMARY_COLS}, concat_ws(',', {_SUMMARY_COLS}) AS line FROM summary
"""


def _delayed_sql(dep_role: str, arr_role: str) -> str:
    return f"""
WITH {_RECORDS}, {_SUMMARY_SQL},
tagged AS (
  SELECT *, CASE WHEN {dep_role} >= 1 AND {arr_role} >= 1 THEN 'B' WHEN {dep_role} >= 1 THEN 'O' ELSE 'D' END AS delay_tag
  FROM summary WHERE {dep_role} >= 1 OR {arr_role} >= 1)
SELECT {_SUMMARY_COLS}, delay_tag, concat_ws(',', {_SUMMARY_COLS}, delay_tag) AS line FROM tagged
"""


DELAYED_FLIGHTS_EXPORT_SQL = _delayed_sql("dep_v", "arr_v")
DELAYED_FLIGHTS_AS_WRITTEN_SQL = _delayed_sql("crs_v", "dep_v")

SPLIT_FLIGHTS_BY_MONTH_SQL = f"""
WITH {_RECORDS}
SELECT {_int_sql('month')} AS month, {_LINE_SQL} AS line
FROM records WHERE {_int_sql('month')} BETWEEN 1 AND 12
"""

MONTH_WEEKDAY_SORTED_DELAYS_SQL = f"""
WITH {_RECORDS},
r AS (SELECT {_int_sql('year')} AS year, {_int_sql('month')} AS month, {_int_sql('day_of_month')} AS day_of_month,
             {_int_sql('day_of_week')} AS day_of_week, {_int_sql('arr_delay')} AS arr_delay,
             {_int_sql('dep_delay')} AS dep_delay, origin, dest, unique_carrier FROM records)
SELECT *, CAST(least(((month - 1) * 7 + day_of_week - 1) // 84, 0) AS INTEGER) AS bucket
FROM r
WHERE year IS NOT NULL AND day_of_month IS NOT NULL AND arr_delay IS NOT NULL AND dep_delay IS NOT NULL
  AND month BETWEEN 1 AND 12 AND day_of_week BETWEEN 1 AND 7
"""


def _top_delays_sql(score: str) -> str:
    return f"""
WITH {_RECORDS},
r AS (SELECT {_int_sql('month')} AS month,
             CASE WHEN tail_num IS NULL OR tail_num IN ('NA', '') THEN NULL ELSE tail_num END AS tail_num,
             CAST({score} AS INTEGER) AS score, {_LINE_SQL} AS line
      FROM records WHERE {_int_sql('month')} IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY month, tail_num ORDER BY score DESC, line ASC) AS rk FROM r)
SELECT month, tail_num, CAST(rk AS INTEGER) AS rank, score, line FROM k WHERE rk <= 10
"""


TOP_DELAYS_PER_AIRCRAFT_SQL = _top_delays_sql(
    f"coalesce({_int_sql('arr_delay', 'BIGINT')}, 0) + coalesce({_int_sql('dep_delay', 'BIGINT')}, 0)"
)
TOP_DELAYS_PER_AIRCRAFT_AS_WRITTEN_SQL = _top_delays_sql(f"coalesce({_int_sql('arr_delay', 'BIGINT')}, 0)")

_FIELD_LIST = ", ".join(FLIGHT_FIELDS)

FLIGHT_DELIVERY_DEDUP_SQL = f"""
WITH {_RECORDS},
g AS (SELECT {_FIELD_LIST}, count(*) AS deliveries, min(source_file) AS first_file
      FROM records GROUP BY ALL)
SELECT *, {_int_sql('year')} IS NOT NULL AND {_int_sql('month')} IS NOT NULL AND coalesce(
    TRY_CAST(regexp_extract(first_file, 'ontime_([0-9]+)_([0-9]+)', 1) AS INTEGER) > {_int_sql('year')}
    OR (TRY_CAST(regexp_extract(first_file, 'ontime_([0-9]+)_([0-9]+)', 1) AS INTEGER) = {_int_sql('year')}
        AND TRY_CAST(regexp_extract(first_file, 'ontime_([0-9]+)_([0-9]+)', 2) AS INTEGER) > {_int_sql('month')}),
    false) AS late
FROM g
"""

FLIGHT_LINES_BY_MONTH_SQL = """
WITH m AS (SELECT source_file, line, string_split(line, ',')[2] AS m FROM flight_lines WHERE line IS NULL OR NOT starts_with(line, 'Year'))
SELECT CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') AND TRY_CAST(m AS BIGINT) BETWEEN 1 AND 12 THEN CAST(m AS INTEGER) END AS month,
       source_file, line
FROM m
"""

ARRIVAL_DELAY_FIT_PER_CARRIER_SQL = f"""
WITH {_RECORDS},
r AS (SELECT unique_carrier, CAST({_int_sql('dep_delay', 'BIGINT')} AS DOUBLE) AS x,
             CAST({_int_sql('arr_delay', 'BIGINT')} AS DOUBLE) AS y FROM records),
a AS (SELECT unique_carrier, count(*) AS n, var_pop(x) AS vx, regr_slope(y, x) AS s,
             regr_intercept(y, x) AS i, regr_r2(y, x) AS r2
      FROM r WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1)
SELECT unique_carrier, n,
       CASE WHEN n >= 2 AND vx > 0 THEN s END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN i END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN r2 END AS r2
FROM a
"""

AIRCRAFT_TURNAROUNDS_SQL = f"""
WITH {_RECORDS},
d AS (SELECT DISTINCT {_FIELD_LIST} FROM records),
l AS (
  SELECT trim(tail_num) AS tail_num,
         TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {_int_sql('year')}, {_int_sql('month')}, {_int_sql('day_of_month')}) AS DATE) AS flight_date,
         CASE WHEN regexp_full_match(dep_time, '[0-9]+') THEN TRY_CAST(dep_time AS INTEGER) END AS dep,
         CASE WHEN regexp_full_match(arr_time, '[0-9]+') THEN TRY_CAST(arr_time AS INTEGER) END AS arr,
         origin, dest, {_LINE_SQL} AS line, cancelled, diverted
  FROM d),
legs AS (
  SELECT * FROM l
  WHERE tail_num IS NOT NULL AND tail_num NOT IN ('', 'NA', '0', '000000', 'UNKNOW')
    AND flight_date IS NOT NULL AND year(flight_date) >= 1
    AND dep BETWEEN 0 AND 2400 AND dep % 100 < 60 AND arr BETWEEN 0 AND 2400 AND arr % 100 < 60
    AND cancelled IS DISTINCT FROM '1' AND diverted IS DISTINCT FROM '1'),
o AS (
  SELECT *, row_number() OVER w AS leg_no, lead(origin) OVER w AS next_origin,
         lead(flight_date) OVER w AS next_date, lead(dep) OVER w AS next_dep
  FROM legs WINDOW w AS (PARTITION BY tail_num ORDER BY flight_date, dep, line))
SELECT tail_num, CAST(leg_no AS INTEGER) AS leg_no, flight_date, origin, dest, next_origin,
       CAST(CASE WHEN next_date IS NOT NULL THEN
         (next_date - flight_date) * 1440 + (next_dep // 100) * 60 + next_dep % 100
         - ((arr // 100) * 60 + arr % 100 + CASE WHEN arr < dep THEN 1440 ELSE 0 END) END AS INTEGER) AS ground_minutes,
       CASE WHEN next_date IS NOT NULL THEN next_origin IS NOT DISTINCT FROM dest END AS connected
FROM o
"""

_TYPED_COLS = ",\n       ".join(
    f"CASE WHEN {c} IN ('1') THEN true WHEN {c} IN ('0') THEN false END AS {c}" if c in ("cancelled", "diverted")
    else f"CASE WHEN {c} IN ('NA', '') THEN NULL ELSE {c} END AS {c}" if c in ("tail_num", "cancellation_code")
    else f"{_int_sql(c)} AS {c}" if c in NUMERIC_FIELDS
    else c
    for c in FLIGHT_FIELDS
)

FLIGHT_LOAD_SQL = f"""
WITH {_RECORDS},
d AS (SELECT *, CASE WHEN {_int_sql('year')} BETWEEN 1 AND 9999 THEN
          TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {_int_sql('year')}, {_int_sql('month')}, {_int_sql('day_of_month')}) AS DATE)
        END AS flight_date FROM records)
SELECT flight_date,
       {_TYPED_COLS},
       source_file
FROM d WHERE flight_date IS NOT NULL
"""
