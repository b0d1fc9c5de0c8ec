"""Streaming totals across batches and restarts; graph operators against plain Python."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F
from linework.streaming import jobs
from linework.streaming.keyed_totals import current_totals


def _write_batches(spark, folder, lines_per_file):
    """Write each list of (made-up) log lines as its own Parquet file in ``folder``."""
    for i, lines in enumerate(lines_per_file):
        df = spark.createDataFrame([(x, f"p{i}.log") for x in lines], "line string, source_file string")
        df.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))


def test_phone_totals_stream_resumes_without_loss_or_double_counting(spark, tmp_dir):
    source = os.path.join(tmp_dir, "in")
    table, checkpoint = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ck")
    first = [["1 a 1.1.1.1 5 7 200", "2 b 1.1.1.1 1 1 200"], ["3 a 1.1.1.1 5 7 200"]]
    _write_batches(spark, source, first)
    schema = "line string, source_file string"

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source + "/*")
        jobs.phone_totals_stream(stream, table, checkpoint)

    run()
    after_first = {r.phone: r.total for r in jobs.phone_totals_table(spark, table).collect()}
    assert after_first == {"a": 24, "b": 2}
    # A later delivery, including a repeat of an old line, after a stop and restart.
    spark.createDataFrame([("1 a 1.1.1.1 5 7 200", "p2.log"), ("4 c 1.1.1.1 x 7 200", "p2.log")], schema) \
        .coalesce(1).write.parquet(os.path.join(source, "part2"))
    run()
    run()
    out = {r.phone: (r.up, r.down, r.total) for r in jobs.phone_totals_table(spark, table).collect()}
    assert out == {"a": (15, 21, 36), "b": (1, 1, 2)}
    batches = {r.batch_id for r in spark.read.parquet(table).select("batch_id").distinct().collect()}
    assert len(batches) == 3


def test_word_count_stream_matches_batch_count(spark, tmp_dir):
    source = os.path.join(tmp_dir, "in")
    lines = [["a b", "", "b  "], ["A a", "  "], ["b"]]
    for i, chunk in enumerate(lines):
        spark.createDataFrame([(f"f{i}", j, x) for j, x in enumerate(chunk)], "file_name string, line_no int, line string") \
            .coalesce(1).write.parquet(os.path.join(source, f"part{i}"))
    stream = spark.readStream.schema("file_name string, line_no int, line string") \
        .option("maxFilesPerTrigger", 1).parquet(source + "/*")
    table = os.path.join(tmp_dir, "table")
    jobs.word_count_stream(stream, table, os.path.join(tmp_dir, "ck"))
    got = {r.word: r.n for r in current_totals(spark, table, ["word"]).collect()}
    assert got == {"a": 2, "b": 3, "": 1, "A": 1}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_stream_of_flights_counts_every_row_once(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    streamed = jobs.streaming_monthly_punctuality(spark, data_dir)
    from linework.plans.flights import monthly_punctuality

    batch = monthly_punctuality(spark, data_dir)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))
    assert streamed.agg(F.sum("flights")).first()[0] == batch.agg(F.sum("flights")).first()[0]


def test_command_line_stream_once_over_a_landing_folder(spark, tmp_dir):
    from linework.__main__ import main

    source = os.path.join(tmp_dir, "landing")
    # Made-up observation-like lines: only characters 16-23 and 88-93 matter here.
    line = "x" * 15 + "20200101" + "y" * 64 + "+01231" + "z" * 20
    spark.createDataFrame([(line, "f")], "line string, source_file string").write.parquet(source)
    table, ck = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "ck")
    main(["stream", "weather_obs", source, table, ck, "--once", "--master", "local[2]"])
    got = jobs.read_stream_table(spark, "weather_obs", table).collect()
    assert [(r.obs_date, r.max_temp_tenths) for r in got] == [("20200101", 123)]


def test_snapshots_leave_the_current_totals_unchanged(spark, tmp_dir):
    from linework.streaming.keyed_totals import snapshot_totals

    source = os.path.join(tmp_dir, "in")
    table, checkpoint = os.path.join(tmp_dir, "table"), os.path.join(tmp_dir, "ck")
    schema = "line string, source_file string"
    # Made-up log lines, one file per batch.
    _write_batches(spark, source, [["1 a 1.1.1.1 5 7 200"], ["2 b 1.1.1.1 1 1 200", "3 a 1.1.1.1 1 1 200"]])

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source + "/*")
        jobs.phone_totals_stream(stream, table, checkpoint)

    run()
    before = sorted(map(tuple, jobs.phone_totals_table(spark, table).collect()))
    assert snapshot_totals(spark, table, ["phone"]) == 1
    assert sorted(map(tuple, jobs.phone_totals_table(spark, table).collect())) == before
    spark.createDataFrame([("4 b 1.1.1.1 10 10 200", "p9.log"), ("5 c 1.1.1.1 2 2 200", "p9.log")], schema) \
        .coalesce(1).write.parquet(os.path.join(source, "part9"))
    run()
    after = {r.phone: r.total for r in jobs.phone_totals_table(spark, table).collect()}
    assert after == {"a": 14, "b": 22, "c": 4}
    assert snapshot_totals(spark, table, ["phone"]) == 2
    assert {r.phone: r.total for r in jobs.phone_totals_table(spark, table).collect()} == after


def test_streaming_takes_snapshots_as_it_goes(spark, tmp_dir):
    from linework.plans.traffic import phone_totals
    from linework.sources.feeds import traffic_volumes
    from linework.streaming.keyed_totals import SNAPSHOTS, run_keyed_totals

    source = os.path.join(tmp_dir, "in")
    # Made-up log lines, one file per batch.
    batches = [[f"{i} p{i % 3} 1.1.1.1 {i} 1 200", f"{i} p{(i + 1) % 3} 1.1.1.1 2 {i} 200"] for i in range(5)]
    _write_batches(spark, source, batches)
    table, ck = os.path.join(tmp_dir, "t"), os.path.join(tmp_dir, "ck")
    stream = spark.readStream.schema("line string, source_file string").option("maxFilesPerTrigger", 1) \
        .parquet(source + "/*")
    run_keyed_totals(traffic_volumes(stream), [F.col("phone")], [F.sum("up").alias("up"), F.sum("down").alias("down")],
                     table, ck, snapshot_every=2)
    snaps = sorted(os.listdir(os.path.join(table, SNAPSHOTS)))
    assert [s for s in snaps if s.startswith("upto=")] == ["upto=1", "upto=3"]
    got = sorted(map(tuple, jobs.phone_totals_table(spark, table).collect()))
    want = sorted(map(tuple, phone_totals(spark.read.parquet(source + "/*")).collect()))
    assert got == want
