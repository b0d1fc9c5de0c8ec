"""Plan shape (pruned scans, partial steps before shuffles, no Python) and partition-count invariance."""

from __future__ import annotations

import random

import pytest

from linework.operators.ranking import top_n_per_group
from linework.operators.runs import adjacent_runs, prefix_sum
from linework.plans import flights, traffic, weather, words

from pyspark.sql import functions as F


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def sf(data_root):
    return str(data_root / "sf0.001")


def test_projections_and_filters_stay_in_one_stage(spark, sf):
    for job in (flights.flight_summary_export, flights.delayed_flights_export, flights.fill_missing_delays,
                flights.split_flights_by_month, weather.weather_load, traffic.phone_log_load):
        plan = _plan(job(spark, sf))
        assert "Exchange" not in plan, job.__name__
        assert "WholeStageCodegen" in plan or "*(" in plan, job.__name__


def test_scan_reads_only_the_fields_a_job_uses(spark, sf):
    plan = _plan(flights.monthly_punctuality(spark, sf))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert schema == "struct<year:string,month:string,arr_delay:string,dep_delay:string,cancelled:string,diverted:string>"


def test_aggregates_and_top_n_reduce_before_the_shuffle(spark, sf):
    agg = _plan(flights.monthly_punctuality(spark, sf))
    assert agg.index("Exchange") < agg.rindex("partial_count")
    top = _plan(flights.top_delays_per_aircraft(spark, sf))
    assert "WindowGroupLimit" in top and "Partial" in top and "Final" in top
    assert top.index("Exchange") < top.rindex("WindowGroupLimit")


def _with_partitions(spark, n, fn):
    """Run ``fn`` with ``n`` shuffle partitions that adaptive execution may not merge,
    so range-partitioned steps really split into ``n`` blocks."""
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set(keys[0], str(n))
    spark.conf.set(keys[1], "false")
    try:
        return fn()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_runs_do_not_depend_on_the_partition_count_even_with_a_hot_key(spark):
    rnd = random.Random(11)
    rows = [(7, rnd.choice([0, 0, 0, 3]), rnd.randint(0, 50)) for _ in range(3000)]
    rows += [(rnd.randint(0, 300), rnd.choice([0, 1, 2]), rnd.randint(0, 50)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    results = [
        sorted(map(tuple, _with_partitions(spark, n, lambda: adjacent_runs(df).collect())))
        for n in (1, 3, 8)
    ]
    assert results[0] == results[1] == results[2]


def test_prefix_sum_is_exclusive_and_ordered(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(200)], "k int, v int").repartition(5)
    out = {r.k: r.s for r in _with_partitions(spark, 6, lambda: prefix_sum(df, "k", "v", "s").collect())}
    running = 0
    for k in range(200):
        assert out[k] == running
        running += k % 4


def test_top_n_with_one_group_holding_most_rows(spark):
    rows = [("hot", i % 97, i) for i in range(5000)] + [("cold", i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, score int, id int").repartition(7)
    order = [F.col("score").desc(), F.col("id").asc()]
    got = _with_partitions(spark, 4, lambda: top_n_per_group(df, ["g"], order, 3).collect())
    hot = sorted((r["rank"], r.score, r.id) for r in got if r.g == "hot")
    assert hot == [(1, 96, 96), (2, 96, 193), (3, 96, 290)]
    assert len([r for r in got if r.g == "cold"]) == 3


def test_word_counts_do_not_depend_on_partitions(spark, sf):
    a = _with_partitions(spark, 2, lambda: sorted(map(tuple, words.word_count(spark, sf).collect())))
    b = _with_partitions(spark, 9, lambda: sorted(map(tuple, words.word_count(spark, sf).collect())))
    assert a == b


def test_on_time_and_late_shares_sum_to_one(spark, sf):
    for r in flights.monthly_punctuality(spark, sf).collect():
        assert abs(r.arr_on_time + r.arr_late - 1) < 1e-12 and abs(r.dep_on_time + r.dep_late - 1) < 1e-12


def test_a_station_with_most_readings_is_split_by_the_skew_join(spark):
    from linework.plans import stations
    from linework.sources.feeds import classify_feed

    # Made-up feed: one station holds most readings and is defined twice.
    lines = [f"HOT,2020-01-01T{i % 24:02d},{i % 30}" for i in range(20000)]
    lines += [f"S{i},2020-01-02T00,1" for i in range(400)] + [f"S{i},name{i}" for i in range(400)]
    lines += ["HOT,Central", "HOT,Central"]
    feed = spark.createDataFrame([(x, "feed.csv") for x in lines], "line string, source_file string").repartition(8)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.shuffle.partitions": "8",
    }
    old = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        joined = stations.readings_with_station(classify_feed(feed))
        rows = joined.collect()
        assert len(rows) == 2 * 20000 + 400
        assert sum(r.station_name == "Central" for r in rows) == 40000
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "isFinalPlan=true" in plan
        assert "isSkew=true" in plan or "skew=true" in plan.lower()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_grouped_prefix_sum_and_ranks_in_a_hot_group(spark):
    from linework.operators.ranking import competition_rank

    rnd = random.Random(5)
    rows = [("hot", float(rnd.randint(0, 3000))) for _ in range(6000)] + [("cold", float(i % 7)) for i in range(40)]
    df = spark.createDataFrame([(g, v, i) for i, (g, v) in enumerate(rows)], "g string, v double, id int")
    got = _with_partitions(spark, 5, lambda: {r.id: r.rank for r in competition_rank(df, ["g"], "v").collect()})
    for i, (g, v) in enumerate(rows):
        assert got[i] == 1 + sum(1 for g2, v2 in rows if g2 == g and v2 > v)

    sums = spark.createDataFrame([(k, i, i) for k in ("x", "y") for i in range(300)], "k string, o int, v int")
    out = _with_partitions(spark, 4, lambda: {(r.k, r.o): r.s for r in prefix_sum(sums, "o", "v", "s", keys=["k"]).collect()})
    assert all(out[(k, i)] == i * (i - 1) // 2 for k in ("x", "y") for i in range(300))
