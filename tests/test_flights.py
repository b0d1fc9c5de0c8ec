"""Flight jobs on small made-up records, including stray headers, NA fields and nulls."""

from __future__ import annotations

from pyspark.sql import Row

from linework.plans import flights as fl
from linework.sources.flights import FLIGHT_FIELDS

HEADER = dict(zip(FLIGHT_FIELDS, ["Year", "Month", "DayofMonth", "DayOfWeek"] + ["x"] * 25))


def record(**kw):
    base = dict.fromkeys(FLIGHT_FIELDS, "NA")
    base.update(year="2005", month="1", day_of_month="3", day_of_week="1", dep_time="905", arr_time="1110",
                unique_carrier="ZZ", tail_num="N1", origin="AAA", dest="BBB", distance="700",
                actual_elapsed_time="125", crs_elapsed_time="120", arr_delay="10", dep_delay="5",
                cancelled="0", diverted="0", cancellation_code="")
    base.update(kw)
    base["source_file"] = kw.get("source_file", "ontime_2005_01_000.csv")
    return base


def frame(spark, rows):
    cols = list(FLIGHT_FIELDS) + ["source_file"]
    return spark.createDataFrame([Row(**{c: r.get(c) for c in cols}) for r in rows])


def five_flights(spark):
    rows = [
        record(flight_num="1"),
        record(day_of_month="4", day_of_week="2", dep_time="45", arr_time="302", flight_num="2",
               actual_elapsed_time="137", arr_delay="12", dep_delay="-5", origin="BBB", dest="AAA"),
        dict(HEADER, source_file="ontime_2005_01_000.csv"),
        record(year="2006", day_of_month="8", day_of_week="7", dep_time="1430", arr_time="1558", flight_num="3",
               actual_elapsed_time="88", arr_delay="-2", dep_delay="30"),
        record(month="2", day_of_month="1", day_of_week="2", dep_time="NA", arr_time="NA", unique_carrier="YY",
               flight_num="4", tail_num="N2", actual_elapsed_time="NA", crs_elapsed_time="90", arr_delay="NA",
               dep_delay="NA", cancelled="1", cancellation_code="A", origin="CCC", dest="AAA", distance="400"),
        record(month="2", day_of_month="2", day_of_week="3", dep_time="800", arr_time="NA", unique_carrier="YY",
               flight_num="5", tail_num="N2", actual_elapsed_time="NA", crs_elapsed_time="90", arr_delay="NA",
               dep_delay="0", diverted="1", origin="CCC", dest="AAA", distance="400"),
    ]
    return frame(spark, rows)


def test_summary_pads_without_truncating_and_writes_na(spark):
    out = fl.flight_summary_of(fl.flight_records(five_flights(spark))).select("line").collect()
    lines = [r.line for r in out]
    assert "2005/01/03,1,0905,1110,AAA,BBB,700,125,120,5,10" in lines
    assert "2005/02/01,2,00NA,00NA,CCC,AAA,400,NA,90,NA,NA" in lines
    assert len(lines) == 5


def test_delay_filter_tags_and_as_written_variant(spark):
    recs = fl.flight_records(five_flights(spark))
    by_flight = {r.line.split(",")[0] + r.line.split(",")[2]: r.delay_tag for r in fl.delayed_flights_of(recs).collect()}
    assert sorted(by_flight.values()) == ["B", "D", "O"]
    written = fl.delayed_flights_as_written_of(recs).collect()
    assert sorted(r.delay_tag for r in written) == ["B", "B", "O", "O", "O"]


def test_monthly_report_text(spark):
    rows = {r.month: r.report for r in fl.punctuality_report_of(fl.punctuality_by_month(five_flights(spark))).collect()}
    assert rows["01"] == "3.0,33.33%,66.66%,33.33%,66.66%,0.0%,0.0%"
    assert rows["02"] == "2.0,100.0%,0.0%,100.0%,0.0%,50.0%,50.0%"


def test_report_prints_tiny_shares_in_exponent_form(spark):
    counts = spark.createDataFrame([("03", 20000, 1, 0, 0, 0)],
                                   "month string, flights long, arr_late_n long, dep_late_n long, cancelled_n long, diverted_n long")
    report = fl.punctuality_report_of(fl.punctuality_shares(counts)).first().report
    assert report.split(",")[2] == "0.005%"
    big = spark.createDataFrame([("04", 13_000_000, 0, 0, 0, 0)], counts.schema)
    assert fl.punctuality_report_of(fl.punctuality_shares(big)).first().report.startswith("1.3E7,")


def test_top_delays_ties_and_null_tail_group(spark):
    rows = [
        record(flight_num="1", arr_delay="10", dep_delay="5"),
        record(flight_num="2", arr_delay="12", dep_delay="-5"),
        record(flight_num="3", arr_delay="-2", dep_delay="30"),
        record(flight_num="4", tail_num="NA", arr_delay="1"),
        record(flight_num="5", tail_num="", arr_delay="2"),
        record(flight_num="6", tail_num=None, arr_delay="3"),
        record(flight_num="7", month="x", arr_delay="99"),
    ]
    recs = fl.flight_records(frame(spark, rows))
    top = fl.top_delays_of(recs, fl.total_delay_score(), n=2).collect()
    n1 = sorted((r.rank, r.line.split(",")[9]) for r in top if r.tail_num == "N1")
    assert n1 == [(1, "3"), (2, "1")]
    nulls = [r for r in top if r.tail_num is None]
    assert len(nulls) == 2 and [r.score for r in sorted(nulls, key=lambda r: r.rank)] == [8, 7]
    as_written = fl.top_delays_of(recs, fl.integer_or_zero("arr_delay", "bigint"), n=2).collect()
    assert sorted((r.rank, r.line.split(",")[9]) for r in as_written if r.tail_num == "N1") == [(1, "2"), (2, "1")]


def test_month_weekday_sort_and_buckets(spark):
    recs = fl.flight_records(five_flights(spark))
    out = fl.month_weekday_sorted_of(recs).collect()
    assert [r.day_of_week for r in out] == [7, 2, 1]
    assert {r.bucket for r in out} == {0}
    spread = fl.month_weekday_sorted_of(recs, key_range=3, buckets=4).collect()
    assert [r.bucket for r in spread] == [0, 0, 2]


def test_split_by_month_is_disjoint_and_complete(spark):
    rows = [record(month=m) for m in ("1", "01", "12", "13", "NA", "", "+2")] + [dict(HEADER, source_file="f")]
    recs = fl.flight_records(frame(spark, rows))
    kept = fl.flights_by_month_of(recs).collect()
    bad = fl.flights_with_bad_month(recs).collect()
    assert sorted(r.month for r in kept) == [1, 1, 2, 12]
    assert len(kept) + len(bad) == 7


def test_typed_load_rejects_impossible_dates(spark):
    rows = [record(), record(month="2", day_of_month="30"), record(year="0"), record(day_of_month="NA"),
            record(year="2004", month="2", day_of_month="29", cancelled="1", diverted="x")]
    recs = fl.flight_records(frame(spark, rows))
    typed = fl.typed_flights(recs).collect()
    assert len(typed) == 2 and len(fl.undated_flights(recs).collect()) == 3
    leap = [r for r in typed if r.month == 2][0]
    assert leap.cancelled is True and leap.diverted is None and leap.cancellation_code is None


def test_delivery_dedup_counts_copies_and_late_files(spark):
    rows = [record(source_file="ontime_2005_01_000.csv"), record(source_file="ontime_2005_03_000.csv"),
            record(flight_num="9", source_file="ontime_2005_02_001.csv")]
    out = {r.flight_num: r for r in fl.flight_delivery_dedup_of(fl.flight_records(frame(spark, rows))).collect()}
    assert out["NA"].deliveries == 2 and out["NA"].first_file == "ontime_2005_01_000.csv" and not out["NA"].late
    assert out["9"].late


def test_merge_deliveries_ignores_files_already_applied(spark):
    first = frame(spark, [record(source_file="ontime_2005_01_000.csv")])
    empty_table = fl.delivery_groups(first.limit(0))
    files = first.select("source_file").limit(0)
    table, files = fl.merge_deliveries(empty_table, files, first)
    again, files2 = fl.merge_deliveries(table, files, first)
    later = frame(spark, [record(source_file="ontime_2005_02_000.csv")])
    merged, _ = fl.merge_deliveries(again, files2, later)
    row = merged.first()
    assert again.first().deliveries == 1
    assert row.deliveries == 2 and row.first_file == "ontime_2005_01_000.csv"


def test_turnarounds_ground_time_over_midnight(spark):
    rows = [
        record(dep_time="2300", arr_time="130", origin="AAA", dest="BBB", flight_num="1"),
        record(day_of_month="4", dep_time="600", arr_time="700", origin="BBB", dest="CCC", flight_num="2"),
        record(day_of_month="4", dep_time="900", arr_time="1000", origin="DDD", dest="AAA", flight_num="3"),
        record(day_of_month="4", dep_time="900", arr_time="1000", origin="DDD", dest="AAA", flight_num="3"),
        record(day_of_month="5", dep_time="961", arr_time="1000", flight_num="4"),
        record(tail_num="UNKNOW", flight_num="5"),
    ]
    out = sorted(fl.aircraft_turnarounds_of(fl.flight_records(frame(spark, rows))).collect(), key=lambda r: r.leg_no)
    assert [r.leg_no for r in out] == [1, 2, 3]
    assert out[0].ground_minutes == 270 and out[0].connected is True
    assert out[1].ground_minutes == 120 and out[1].connected is False
    assert out[2].next_origin is None and out[2].ground_minutes is None and out[2].connected is None


def test_late_aircraft_chains_follow_one_day(spark):
    rows = [
        record(flight_num="1", dep_time="600", arr_time="700", arr_delay="30", late_aircraft_delay="NA"),
        record(flight_num="2", dep_time="800", arr_time="900", arr_delay="25", late_aircraft_delay="20"),
        record(flight_num="3", dep_time="1000", arr_time="1100", arr_delay="-5", late_aircraft_delay="25"),
        record(flight_num="4", dep_time="1200", arr_time="1300", arr_delay="40", late_aircraft_delay="0"),
        record(flight_num="5", dep_time="1400", arr_time="1500", arr_delay="0", late_aircraft_delay="35"),
        record(flight_num="6", day_of_month="4", dep_time="600", arr_time="700", late_aircraft_delay="10"),
    ]
    out = sorted(fl.late_aircraft_delay_chains_of(fl.flight_records(frame(spark, rows))).collect(),
                 key=lambda r: (r.flight_date, r.leg_no))
    got = [(r.leg_no, r.prev_arr_delay, r.carried, r.chain_id, r.chain_pos) for r in out]
    assert got == [
        (1, None, 0, 1, 1),
        (2, 30, 20, 1, 2),
        (3, 25, 25, 1, 3),
        (4, -5, 0, 2, 1),
        (5, 40, 35, 2, 2),
        (1, None, 0, 1, 1),
    ]
