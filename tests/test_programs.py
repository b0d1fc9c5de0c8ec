"""Output of the file-to-file programs, raw flight lines with odd fields, and edge cases with answers written by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException

from linework import jobs, session
from linework.plans import flights as fl
from linework.plans import network, words
from linework.sources.flights import FLIGHT_FIELDS, flight_line, misshapen_lines, read_flights


def _lines(spark, path):
    return sorted(r.value for r in spark.read.text(path).select("value").collect())


def _flights(spark, *rows):
    """Made-up records: given fields, all others ``NA``."""
    schema = ", ".join(f"{c} string" for c in (*FLIGHT_FIELDS, "source_file"))
    return spark.createDataFrame([tuple(r.get(c, "NA") for c in (*FLIGHT_FIELDS, "source_file")) for r in rows], schema)


def _write_lines(tmp_dir, lines):
    folder = os.path.join(tmp_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "ontime_2005_01_a.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_raw_lines_are_split_by_month_unchanged(spark, tmp_dir):
    full = ["2005", "1", *["x"] * 27]
    good = [",".join(full), ",".join([*full[:20], *[""] * 9]), ",".join([*full, "surplus", ""]), '2005,07,"N1",  ']
    bad = ["2005", "2005,13,a", "junk", "2005,,"]
    raw = _write_lines(tmp_dir, ["Year,Month,DayofMonth", *good, *bad])
    out, quarantine = os.path.join(tmp_dir, "months"), os.path.join(tmp_dir, "bad")
    jobs.split_by_month(spark, raw, out, quarantine, fmt="text")
    assert _lines(spark, out) == sorted(good)
    assert sorted(os.listdir(out))[-2:] == ["month=1", "month=7"]
    assert sorted(r.line for r in spark.read.parquet(quarantine).collect()) == sorted(bad)
    records = read_flights(spark, raw, "text")
    assert sorted(r.line for r in records.select(flight_line().alias("line")).collect()) == sorted(good[:2])
    assert misshapen_lines(spark, raw).count() == 7


def test_lateness_needs_a_year_and_a_month(spark):
    rows = [{"year": "2004", "month": m, "source_file": "ontime_2005_03_a.csv"} for m in ("12", None, "junk")]
    rows += [{"year": "NA", "month": "1", "source_file": "ontime_2005_03_a.csv"}]
    got = {r.month: r.late for r in fl.flight_delivery_dedup_of(_flights(spark, *rows)).collect()}
    assert got == {"12": True, None: False, "junk": False, "1": False}


def test_airports_beside_a_missing_partner_are_nodes(spark):
    records = _flights(spark, {"origin": "AAA", "dest": "BBB"}, {"origin": "CCC", "dest": None}, {"origin": None, "dest": "DDD"})
    got = {(r.airport, r.component, r["size"]) for r in network.route_components(records).collect()}
    assert got == {("AAA", "AAA", 2), ("BBB", "AAA", 2), ("CCC", "CCC", 1), ("DDD", "DDD", 1)}
    ranks = {r.airport: r["rank"] for r in network.airport_ranks(records).collect()}
    assert set(ranks) == {"AAA", "BBB", "CCC", "DDD"} and sum(ranks.values()) == pytest.approx(1)


def test_a_cluster_needs_a_shared_checkpoint_folder():
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "spark://made-up:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(RuntimeError):
        session.checkpoint_root(Session())


def test_flight_exports(spark, data_root, tmp_dir):
    src = str(data_root / "sf0.001" / "flights.parquet")
    records = fl.flight_records(spark.read.parquet(src))
    want = {
        "delayed": sorted(r.line for r in fl.delayed_flights_of(records, 15).collect()),
        "report": sorted("\t".join(map(str, r)) for r in fl.punctuality_report_of(fl.punctuality_shares(fl.punctuality_counts(records))).collect()),
        "top": sorted(f"{r.month},{r.tail_num or 'NA'}\t{r.line}" for r in fl.top_delays_of(records, fl.total_delay_score(), 10).collect()),
    }
    programs = {
        "delayed": lambda out: jobs.export_delayed_flights(spark, src, out, min_delay=15),
        "report": lambda out: jobs.export_punctuality_report(spark, src, out),
        "top": lambda out: jobs.export_top_delays(spark, src, out),
    }
    for name, program in programs.items():
        out = os.path.join(tmp_dir, name)
        program(out)
        assert _lines(spark, out) == want[name] and want[name], name
        with pytest.raises(AnalysisException):
            program(out)


def test_word_count_exports(spark, tmp_dir):
    raw = _write_lines(tmp_dir, ["a b a", "b\tc  a"])
    out = os.path.join(tmp_dir, "words")
    jobs.export_word_count(spark, raw, out, fmt="text")
    want = sorted(f"{r.word}\t{r[1]}" for r in words.count_words(spark.createDataFrame([("a b a", "x"), ("b\tc  a", "x")], "line string, file_name string")).collect())
    assert _lines(spark, out) == want
    with pytest.raises(AnalysisException):
        jobs.export_word_count(spark, raw, out, fmt="text")
    small = os.path.join(tmp_dir, "small")
    for _ in range(2):
        jobs.export_small_files_word_count(spark, raw, small)
        assert {"a\t3", "b\t2", "c\t1"} <= set(_lines(spark, small))


def test_sort_input_is_repeatable(spark, tmp_dir):
    outs = [os.path.join(tmp_dir, n) for n in ("x", "y", "z")]
    for out, seed in zip(outs, (1, 1, 2)):
        jobs.write_sort_input(spark, out, files=3, rows_per_file=500, seed=seed)
    x, y, z = (_lines(spark, out) for out in outs)
    assert x == y != z and len(x) == 1500 and all(0 <= int(v) < 1 << 63 for v in x)
