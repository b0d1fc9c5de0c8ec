"""Connections, affinity, index, merges, silences and periods on small made-up rows, against plain Python."""

from __future__ import annotations

import datetime
import glob
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.operators.cooccurrence import pair_counts
from linework.plans import deliveries, reconciliation, search_index, weather_gaps
from linework.plans.flights import delivery_groups, flight_delivery_dedup_of, merge_deliveries
from linework.sources.flights import FLIGHT_FIELDS, flight_records, record_digest
from linework.streaming import silences


def flight_rows(spark, rows):
    """On-time rows from dictionaries; other fields are ``0``."""
    fields = [*FLIGHT_FIELDS, "source_file"]
    filled = [tuple({"year": "2004", "month": "1", "day_of_month": "1", **row}.get(f, "0") for f in fields) for row in rows]
    return spark.createDataFrame(filled, ", ".join(f"{f} string" for f in fields))


def test_pairs_of_a_group_with_very_many_items(spark):
    r = random.Random(2)
    groups = {"crawler": [f"s{i}" for i in range(120)], **{f"p{i}": r.choices([f"s{i}" for i in range(30)], k=r.randint(1, 8)) for i in range(60)}}
    rows = [(g, item) for g, items in groups.items() for item in [*items, items[0]]]
    got = pair_counts(spark.createDataFrame(rows, "phone string, site string"), "phone", "site", block_items=10)
    want = Counter(pair for items in groups.values() for pair in itertools.combinations(sorted(set(items)), 2))
    assert {(g["item_a"], g["item_b"]): g["groups"] for g in got.collect()} == want


def _files_read(df) -> int:
    df.collect()
    return df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics().apply("numFiles").value()


def test_index_lookup_reads_one_folder(spark, tmp_dir):
    lines = [(f"f{i % 7}", i, f"the word{i} word{i % 50}\tthe") for i in range(400)]
    index = search_index.index_of(spark.createDataFrame(lines, "file_name string, line_no int, line string"))
    path = os.path.join(tmp_dir, "index")
    search_index.write_index(index, path, buckets=16)
    found = search_index.look_up(spark, path, "word7", buckets=16).collect()
    # Line 7 holds the word twice, lines 57, 107, ... once.
    holding = [i for i in range(400) if i % 50 == 7]
    assert {(f["file_name"], tuple(f["lines"])) for f in found} == {
        (f"f{k}", tuple(i for i in holding if i % 7 == k)) for k in {i % 7 for i in holding}}
    assert sum(f["n"] for f in found) == len(holding) + 1
    assert {f["weight"] for f in search_index.look_up(spark, path, "the", buckets=16).collect()} == {0.0}
    written = glob.glob(f"{path}/**/*.parquet", recursive=True)
    rows = spark.read.parquet(f"{path}/buckets=16").where((F.col("bucket") == search_index._bucket(F.lit("word7"), 16)) & (F.col("word") == "word7"))
    assert 0 < _files_read(rows) < len(written) / 4
    assert search_index.look_up(spark, path, "absent", buckets=16).count() == 0


def test_merge_rewrites_only_touched_months_and_resumes(spark, tmp_dir):
    rows = [{"month": str(m), "flight_num": str(n), "origin": "A", "source_file": f"ontime_2004_{m}_{n % 2}.csv"} for m in (1, 2, 3) for n in range(6)]
    rows.append({"month": "x", "source_file": "ontime_2004_1_0.csv"})
    table = os.path.join(tmp_dir, "table")
    everything = flight_rows(spark, rows)
    assert deliveries.merge_into_table(everything.where("source_file not like '%_3_1%'"), table) == 0
    before = {m: run for m, run in deliveries._month_runs(spark, table, 0).items()}
    assert set(before) == {"2004-01", "2004-02", "2004-03", "other"}
    # What a stopped merge leaves behind: records and files without a commit.
    spark.createDataFrame([("ontime_2004_3_1.csv",)], "source_file string").write.parquet(f"{table}/files/run=rstopped")
    assert deliveries.merge_into_table(everything, table) == 1
    after = deliveries._month_runs(spark, table, 1)
    assert {m for m in after if after[m] != before[m]} == {"2004-03"}
    assert deliveries.merge_into_table(everything, table) == 2
    assert deliveries._month_runs(spark, table, 2) == after
    want = flight_delivery_dedup_of(flight_records(everything))
    got = deliveries.read_deliveries(spark, table).select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("options", [{}, {"dealt_by": {"origin_given": "origin is not null"}}])
def test_merge_moves_records_once(spark, options):
    options = {k: {name: F.expr(c) for name, c in v.items()} for k, v in options.items()}
    first = flight_rows(spark, [{"month": "1", "source_file": "ontime_2004_1_0.csv"}])
    groups = delivery_groups(first)
    stored = spark.createDataFrame(groups.collect(), groups.schema)
    new = flight_rows(spark, [{"month": m, "source_file": "ontime_2004_2_0.csv"} for m in ("1", "2", "2")])
    merged, _ = merge_deliveries(stored, first.select("source_file"), new, **options)
    # Rows may also move once by file, to leave out files merged before.
    assert len(re.findall(r"Exchange hashpartitioning\((?!source_file)", merged._jdf.queryExecution().executedPlan().toString())) == 1
    assert {(r.month, r.deliveries, r.first_file) for r in merged.collect()} == {("1", 2, "ontime_2004_1_0.csv"), ("2", 2, "ontime_2004_2_0.csv")}


def weather_line(station: str, time: datetime.datetime) -> str:
    return f"0000{station:>6}99999{time:%Y%m%d%H%M}".ljust(110, "0")


def test_gaps_of_a_station_with_very_many_readings(spark):
    """Made-up readings every minute for months: work per reading must not grow with their number."""
    start, minutes = datetime.datetime(2004, 1, 1), 200_000
    line = F.concat(F.lit("0000" + "1" * 6 + "9" * 5), F.date_format(F.timestamp_seconds(F.unix_timestamp(F.lit(start)) + F.col("id") * 60), "yyyyMMddHHmm"),
                    F.lit("0" * 60), F.when(F.col("id") % 1000 == 1, "+9999").otherwise(F.format_string("+%04d", F.col("id") % 7)), F.lit("1" * 13))
    gaps = weather_gaps.temperature_gap_fill_of(spark.range(minutes).select(line.alias("line")))
    assert "unboundedfollowing" not in gaps._jdf.queryExecution().toString().lower()
    minute = datetime.timedelta(minutes=1)
    found = gaps.collect()
    assert {r.obs_time for r in found} == {start + minute * i for i in range(1, minutes, 1000)}
    for r in found:
        at = (r.obs_time - start) // minute
        assert (r.prev_obs, r.next_obs) == (r.obs_time - minute, r.obs_time + minute)
        assert r.estimate_c == pytest.approx(((at - 1) % 7 + (at + 1) % 7) / 20)


def plain_silences(seen):
    latest = max(t for _, t in seen)
    for station in {s for s, _ in seen}:
        times = sorted({t for s, t in seen if s == station})
        for a, b in zip(times, [*times[1:], None]):
            if ((b or latest) - a).total_seconds() > 72 * 3600:
                yield f"{station:>6}-99999", a, b, ((b or latest) - a).total_seconds() / 3600


def test_silences_are_corrected_by_late_lines_and_survive_a_restart(spark, tmp_dir):
    r = random.Random(3)
    start = datetime.datetime(2004, 12, 20)
    seen = [(r.choice("ABCD"), start + datetime.timedelta(minutes=r.randrange(0, 60_000))) for _ in range(60)]
    seen.append(("E", start))
    source, table, state = (os.path.join(tmp_dir, n) for n in ("source", "table", "state"))
    schema = "line string, source_file string"
    # Lines arrive in no order, some repeatedly; the stream stops after each delivery and goes on from its checkpoint.
    for batch, part in enumerate([seen[40:], seen[20:45], seen[:20]]):
        spark.createDataFrame([(weather_line(s, t), "x") for s, t in part], schema).coalesce(1).write.mode("append").parquet(source)
        silences.silence_stream(spark.readStream.schema(schema).parquet(source), table, state)
        arrived = [seen[40:], seen[20:], seen][batch]
        got = silences.reported_silences(spark, table).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain_silences(arrived)))


def test_flight_text_files_are_accounted_for(spark, tmp_dir):
    record = ["2004", "1", "5", *["1"] * 26]
    texts = {
        "lines_2004_01.csv": ["Year,Month", ",".join(record), ",".join(["2004", "01", " +5", *["\t1"] * 26]), "2004,2,30" + ",1" * 26, "a,b"],
        "lines_2004_02.csv": [",".join(record), ",".join([*record[:-1], ""]), ",".join([*record[:-1], "NA"])],
    }
    source = os.path.join(tmp_dir, "files")
    os.makedirs(source)
    for name, lines in texts.items():
        with open(os.path.join(source, name), "w") as file:
            file.write("\n".join(lines) + "\n")
    paths = [os.path.join(tmp_dir, n) for n in ("records", "quarantine", "account")]
    reconciliation.load_flight_text_files(spark, source, *paths)
    account = {tuple(r) for r in spark.read.parquet(paths[2]).collect()}
    assert account == {("lines_2004_01.csv", 5, 1, 2, 1, 1, 0), ("lines_2004_02.csv", 3, 0, 0, 2, 1, 1)}
    assert spark.read.parquet(paths[0]).count() == 2
    assert {r["reason"] for r in spark.read.parquet(paths[1]).collect()} == {"no such date", "number of fields"}


def test_records_that_differ_only_in_where_text_stands_are_different(spark):
    base = {"origin": "A", "dest": "B", "crs_dep_time": "800", "crs_arr_time": "900"}
    rows = [base | {"cancellation_code": c, "carrier_delay": d} for c, d in (("x", ""), ("", "x"), (None, "x"), ("x", None), ("x", ""))]
    digests = [bytes(r[0]) for r in flight_rows(spark, rows).select(record_digest()).collect()]
    assert len(set(digests)) == 4 and {len(d) for d in digests} == {16}
