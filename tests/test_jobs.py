"""File-to-file programs: written output read back with the real scans, order and overwrite rules."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from linework import jobs
from linework.plans import flights as fl
from linework.plans import deliveries, weather


def _parts(folder):
    return sorted(p for p in os.listdir(folder) if p.startswith("part-"))


def test_summary_export_round_trip_and_refuses_to_overwrite(spark, data_root, tmp_dir):
    src = str(data_root / "sf0.001" / "flights.parquet")
    out = os.path.join(tmp_dir, "summary")
    jobs.export_flight_summary(spark, src, out)
    written = sorted(r.value for r in spark.read.text(out).collect())
    expected = sorted(r.line for r in fl.flight_summary_of(fl.flight_records(spark.read.parquet(src))).collect())
    assert written == expected
    with pytest.raises(AnalysisException):
        jobs.export_flight_summary(spark, src, out)


def test_raw_csv_input_gives_the_same_summary(spark, data_root, tmp_dir):
    src = spark.read.parquet(str(data_root / "sf0.001" / "flights.parquet"))
    csv_dir = os.path.join(tmp_dir, "csv")
    src.select(fl.flight_line().alias("value")).write.text(csv_dir)
    out = os.path.join(tmp_dir, "summary")
    jobs.export_flight_summary(spark, csv_dir, out, fmt="text")
    from_csv = sorted(r.value for r in spark.read.text(out).collect())
    from_table = sorted(r.line for r in fl.flight_summary_of(fl.flight_records(src)).collect())
    assert from_csv == from_table


def test_month_folders_are_disjoint_and_complete(spark, data_root, tmp_dir):
    src = str(data_root / "sf0.001" / "flights.parquet")
    out, quarantine = os.path.join(tmp_dir, "months"), os.path.join(tmp_dir, "bad")
    jobs.split_by_month(spark, src, out, quarantine)
    back = spark.read.text(out)
    assert {r.month for r in back.select("month").distinct().collect()} <= set(range(1, 13))
    records = fl.flight_records(spark.read.parquet(src)).count()
    assert back.count() + spark.read.parquet(quarantine).count() == records
    january = spark.read.text(out).filter(F.col("month") == 1).count()
    assert january == fl.flights_by_month_of(fl.flight_records(spark.read.parquet(src))).filter("month = 1").count()
    assert os.path.isdir(os.path.join(out, "month=1"))


def test_month_weekday_buckets_each_hold_one_sorted_file(spark, data_root, tmp_dir):
    src = str(data_root / "sf0.001" / "flights.parquet")
    out = os.path.join(tmp_dir, "buckets")
    jobs.sort_month_weekday(spark, src, out, key_range=28, buckets=3)
    buckets = sorted(d for d in os.listdir(out) if d.startswith("bucket="))
    assert buckets == ["bucket=0", "bucket=1", "bucket=2"]
    for b in buckets:
        files = _parts(os.path.join(out, b))
        assert len(files) == 1
        with open(os.path.join(out, b, files[0])) as fh:
            keys = [(int(x.split(", ")[1]), -int(x.split(", ")[3])) for x in fh.read().splitlines()]
        assert keys == sorted(keys)


def test_daily_max_replaces_existing_output(spark, data_root, tmp_dir):
    src = str(data_root / "sf0.001" / "weather_obs.parquet")
    out = os.path.join(tmp_dir, "daily")
    jobs.export_daily_maxima(spark, src, out)
    jobs.export_daily_maxima(spark, src, out)
    lines = spark.read.text(out).collect()
    expected = {(r.obs_date, r.max_temp_tenths) for r in weather.daily_maxima(spark.read.parquet(src)).collect()}
    assert {(x.value.split("\t")[0], int(x.value.split("\t")[1])) for x in lines} == expected


def test_upsert_deliveries_is_idempotent_per_file(spark, data_root, tmp_dir):
    src = spark.read.parquet(str(data_root / "sf0.001" / "flights.parquet"))
    files = sorted(r.source_file for r in src.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    first_dir, all_dir = os.path.join(tmp_dir, "first"), os.path.join(tmp_dir, "all")
    src.filter(F.col("source_file").isin(half)).write.parquet(first_dir)
    src.write.parquet(all_dir)
    table = os.path.join(tmp_dir, "table")
    assert jobs.upsert_deliveries(spark, first_dir, table) == 0
    assert jobs.upsert_deliveries(spark, all_dir, table) == 1
    assert jobs.upsert_deliveries(spark, first_dir, table) == 2
    got = deliveries.read_deliveries(spark, table)
    want = fl.flight_delivery_dedup_of(fl.flight_records(src))
    cols = want.columns
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_loads_write_typed_tables_and_quarantines(spark, data_root, tmp_dir):
    sf = data_root / "sf0.01"
    w_out, w_bad = os.path.join(tmp_dir, "w"), os.path.join(tmp_dir, "wbad")
    jobs.load_weather(spark, str(sf / "weather_obs.parquet"), w_out, w_bad)
    typed = spark.read.parquet(w_out)
    assert "obs_year" in typed.columns
    assert {r.obs_year for r in typed.select("obs_year").distinct().collect()} == {
        r.y for r in typed.select(F.year("obs_time").alias("y")).distinct().collect()}
    assert typed.count() + spark.read.parquet(w_bad).count() == spark.read.parquet(str(sf / "weather_obs.parquet")).count()

    p_out, p_bad = os.path.join(tmp_dir, "p"), os.path.join(tmp_dir, "pbad")
    jobs.load_phone_log(spark, str(sf / "phone_log.parquet"), p_out, p_bad)
    assert spark.read.parquet(p_out).count() + spark.read.parquet(p_bad).count() == \
        spark.read.parquet(str(sf / "phone_log.parquet")).count()

    f_out, f_bad = os.path.join(tmp_dir, "f"), os.path.join(tmp_dir, "fbad")
    jobs.load_flights(spark, str(sf / "flights.parquet"), f_out, f_bad)
    flights_typed = spark.read.parquet(f_out)
    assert {"year", "month"} <= set(flights_typed.columns)
    records = fl.flight_records(spark.read.parquet(str(sf / "flights.parquet"))).count()
    assert flights_typed.count() + spark.read.parquet(f_bad).count() == records

    e_out = os.path.join(tmp_dir, "e")
    jobs.quarantine_employees(spark, str(sf / "employees.parquet"), str(sf / "departments.parquet"), e_out)
    flagged = spark.read.parquet(e_out)
    assert {"empno", "ename", "sal", "issues"} <= set(flagged.columns) and flagged.count() > 0


def test_feed_split_writes_each_kind_once(spark, data_root, tmp_dir):
    src = str(data_root / "sf0.01" / "station_feed.parquet")
    out = os.path.join(tmp_dir, "feed")
    jobs.split_station_feed(spark, src, out)
    kinds = sorted(d for d in os.listdir(out) if d.startswith("kind="))
    assert kinds == ["kind=reading", "kind=rejected", "kind=station"]
    assert spark.read.parquet(out).count() == spark.read.parquet(src).count()


@pytest.mark.parametrize("table,job,key", [
    ("weather_obs", jobs.export_daily_maxima, "weather"),
    ("phone_log", jobs.export_phone_totals, "phone"),
    ("station_feed", jobs.join_station_readings, "feed"),
])
def test_text_inputs_give_the_same_output_as_tables(spark, data_root, tmp_dir, table, job, key):
    src = str(data_root / "sf0.001" / f"{table}.parquet")
    text_dir = os.path.join(tmp_dir, "text")
    spark.read.parquet(src).select(F.col("line").alias("value")).write.text(text_dir)
    from_table, from_text = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "b")
    job(spark, src, from_table)
    job(spark, text_dir, from_text, fmt="text")
    a = sorted(r.value for r in spark.read.text(from_table).collect())
    b = sorted(r.value for r in spark.read.text(from_text).collect())
    assert a == b and len(a) > 0
