"""Weather over time at each station: frost spells, and readings that are missing between others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.sources.tables import read_table
from linework.sources.weather import MISSING_TENTHS, chars, with_observation_fields

ERRONEOUS = "3"


def usable_tenths(line: Column) -> Column:
    """The air temperature of a line in tenths of a degree; null if missing, erroneous or not a sign and four digits."""
    text = chars(line, 88, 92)
    value = F.when(text.rlike(r"^[+-][0-9]{4}\z"), text.try_cast("int"))
    return F.when((F.abs(value) != MISSING_TENTHS) & (chars(line, 93, 93) != ERRONEOUS), value)


def frost_spells_of(weather: DataFrame) -> DataFrame:
    """Unbroken runs of days on which a station's lowest reading is below zero.

    Readings shrink to one row per station and day before days are put in
    order. In a run, the date and its place among the frost days of the station
    grow together, so their difference names the run.
    """
    readings = with_observation_fields(weather).select("station", F.to_date("obs_time").alias("day"), usable_tenths(F.col("line")).alias("tenths"))
    days = readings.groupBy("station", "day").agg(F.min("tenths").alias("lowest")).where("lowest < 0")
    run = F.expr("date_sub(day, cast(row_number() over (partition by station order by day) as int))")
    return days.withColumn("run", run).groupBy("station", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        (F.min("lowest") / 10).alias("min_c")).drop("run")


def frost_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weather station, its unbroken spells of frost days with length and lowest temperature."""
    return frost_spells_of(read_table(spark, data_dir, "weather_obs"))


def temperature_gap_fill_of(weather: DataFrame) -> DataFrame:
    """Minutes of a station without a usable reading, with the nearest ones before and after and the value between them.

    Both neighbours come from windows that hold one year of a station. Years
    without a reading on one side take the nearest from a table with one row
    per station and year. Later neighbours are found in descending order: a
    frame that grows takes each row once, one that shrinks starts again at
    every row.
    """
    observed = with_observation_fields(weather.select("line").distinct()).select("station", "obs_time", usable_tenths(F.col("line")).alias("tenths"))
    minutes = observed.groupBy("station", "obs_time").agg(F.avg("tenths").alias("value")).withColumn("year", F.year("obs_time"))
    minutes = minutes.withColumn("known", F.expr("if(value is null, null, struct(obs_time, value))"))
    years = minutes.groupBy("station", "year").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    years = years.select(
        F.col("station").alias("place"), F.col("year").alias("in_year"),
        F.expr("max(last) over (partition by station order by year rows between unbounded preceding and 1 preceding)").alias("before"),
        F.expr("min(first) over (partition by station order by year desc rows between unbounded preceding and 1 preceding)").alias("after"))
    placed = minutes.select(
        "station", "year", "obs_time", "value",
        F.expr("last(known, true) over (partition by station, year order by obs_time rows between unbounded preceding and 1 preceding)").alias("prev"),
        F.expr("last(known, true) over (partition by station, year order by obs_time desc rows between unbounded preceding and 1 preceding)").alias("next"))
    # A plain equality would add null checks to one side only, and the lines would be parsed and shuffled once for each side.
    gaps = placed.where("value is null").join(years, F.expr("station <=> place and year <=> in_year")).withColumns({"prev": F.coalesce("prev", "before"), "next": F.coalesce("next", "after")})
    seconds = [F.unix_seconds(F.col(c).cast("timestamp")) for c in ("obs_time", "prev.obs_time", "next.obs_time")]
    part = (seconds[0] - seconds[1]) / (seconds[2] - seconds[1])
    estimate = F.col("prev.value") + (F.col("next.value") - F.col("prev.value")) * part
    return gaps.select("station", "obs_time", F.col("prev.obs_time").alias("prev_obs"), F.col("next.obs_time").alias("next_obs"), (estimate / 10).alias("estimate_c"))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for missing or erroneous air temperatures, from the station's readings before and after."""
    return temperature_gap_fill_of(read_table(spark, data_dir, "weather_obs"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

OBSERVED_SQL = """
observed AS (
  SELECT line, line[5:10] || '-' || line[11:15] AS station,
         CASE WHEN regexp_full_match(line[16:27], '[0-9]{12}') AND line[16:19] >= '0001'
              THEN try_strptime(line[16:27], '%Y%m%d%H%M') END AS obs_time,
         CASE WHEN regexp_full_match(line[88:92], '[+-][0-9]{4}') AND line[89:92] <> '9999' AND line[93] <> '3'
              THEN CAST(line[88:92] AS INTEGER) END AS tenths
  FROM weather_obs WHERE length(line) >= 105)"""

FROST_SPELLS_SQL = f"""
WITH {OBSERVED_SQL},
days AS (
  SELECT station, CAST(obs_time AS DATE) AS day, min(tenths) AS lowest FROM observed
  WHERE obs_time IS NOT NULL GROUP BY ALL HAVING min(tenths) < 0),
begun AS (
  SELECT *, CASE WHEN day - lag(day) OVER w = 1 THEN 0 ELSE 1 END AS begins FROM days WINDOW w AS (PARTITION BY station ORDER BY day)),
runs AS (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY day) AS run FROM begun)
SELECT station, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, min(lowest) / 10 AS min_c
FROM runs GROUP BY station, run
"""

TEMPERATURE_GAP_FILL_SQL = f"""
WITH {OBSERVED_SQL},
minutes AS (
  SELECT station, obs_time, avg(tenths) AS value FROM (SELECT DISTINCT * FROM observed) WHERE obs_time IS NOT NULL GROUP BY ALL),
known AS (SELECT * FROM minutes WHERE value IS NOT NULL),
gaps AS (SELECT station, obs_time FROM minutes WHERE value IS NULL),
near AS (
  SELECT g.station, g.obs_time, max(k.obs_time) FILTER (WHERE k.obs_time < g.obs_time) AS prev_obs,
         min(k.obs_time) FILTER (WHERE k.obs_time > g.obs_time) AS next_obs
  FROM gaps g LEFT JOIN known k USING (station) GROUP BY ALL)
SELECT n.station, n.obs_time, prev_obs, next_obs,
       (p.value + (q.value - p.value) * (epoch(n.obs_time) - epoch(prev_obs)) / (epoch(next_obs) - epoch(prev_obs))) / 10 AS estimate_c
FROM near n LEFT JOIN known p ON p.station = n.station AND p.obs_time = prev_obs
LEFT JOIN known q ON q.station = n.station AND q.obs_time = next_obs
"""

SQL_CASES = [
    (frost_spells, FROST_SPELLS_SQL),
    (temperature_gap_fill, TEMPERATURE_GAP_FILL_SQL),
]
