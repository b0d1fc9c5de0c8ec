"""Weather, station feed, traffic, payroll, word and number jobs on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import Row

from linework.functions import SPACE, WHITESPACE, tokens_of
from linework.plans import payroll, stations, traffic, weather, words
from linework.sources.feeds import classify_feed, counted_numbers
from linework.operators.runs import adjacent_runs


def weather_line(date: str, reading: str, time: str = "1200", extra: str = "ADDMD1") -> str:
    """A made-up fixed-width observation: 4 length chars, station, date, time, filler, reading."""
    head = "0025" + "999101" + "99999" + date + time + "4" + "-49847" + "+160225" + "FM-12" + "+1334"
    body = head.ljust(87, "9")
    return body + reading + "-00251" + "10202" + "1" + extra


def test_tokens_follow_line_splitting_rules(spark):
    lines = ["a  b ", "", "  ", " A", "a\tb"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    space = [r.t for r in df.select(tokens_of("line", SPACE).alias("t")).collect()]
    assert space == [["a", "", "b"], [""], [], ["", "A"], ["a\tb"]]
    ws = [r.t for r in df.select(tokens_of("line", WHITESPACE).alias("t")).collect()]
    assert ws == [["a", "", "b"], [""], [], ["", "A"], ["a", "b"]]


def test_word_counts_and_top_words(spark):
    rows = [("f1", 1, "a  b "), ("f1", 2, ""), ("f2", 1, "  "), ("f2", 2, " A"), ("f2", 3, "a\tb"),
            ("f3", 1, "b b\u00a0b")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    one = {r.word: r.n for r in words.count_words(lines, SPACE).collect()}
    assert one == {"": 3, "a": 1, "b": 2, "A": 1, "a\tb": 1, "b\u00a0b": 1}
    top = words.top_words_of(lines, n=2).collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(1, "b", 3), (2, "a", 2)]
    freq = {r.word: (r.n, r.files) for r in words.document_frequency(lines).collect()}
    # A no-break space is not a separator, so "b\u00a0b" stays one word.
    assert freq["b"] == (3, 3) and freq["b\u00a0b"] == (1, 1) and "" not in freq


def test_daily_maximum_reads_sign_four_digits_and_quality(spark):
    rows = [weather_line("20200101", "-00571"), weather_line("20200101", "-01209"),
            weather_line("20200102", "+02151"), weather_line("20200102", "+99999"),
            weather_line("20200103", "-99999"), weather_line("20200104", "+0215")[:92], "short"]
    df = spark.createDataFrame([(x, "999101-99999-2020") for x in rows], "line string, source_file string")
    out = {r.obs_date: r.max_temp_tenths for r in weather.daily_maxima(df).collect()}
    assert out == {"20200101": -57, "20200102": 215}


def test_typed_observations_and_quarantine(spark):
    good = weather_line("20200229", "+01131")
    bad_date = weather_line("20190229", "+01131")
    df = spark.createDataFrame([(good, "999101-99999-2020"), (bad_date, "x"), (good[:60], "x")],
                               "line string, source_file string")
    from linework.sources.weather import parse_observations, unparsable_observations

    rows = parse_observations(df).collect()
    assert len(rows) == 1 and unparsable_observations(df).count() == 2
    r = rows[0]
    assert r.station == "999101-99999" and r.temp_tenths == 113 and r.temp_quality == "1"
    assert r.latitude == -49.847 and r.longitude == 160.225 and r.elevation_m == 1334
    assert r.dew_point_tenths == -25 and r.pressure_tenths == 10202 and r.extra == "ADDMD1"


def test_record_high_prefers_earliest_time_then_lowest_quality(spark):
    lines = [weather_line("20200101", "+01001", "1200"), weather_line("20200101", "+01000", "1200"),
             weather_line("20200102", "+01005", "0000"), weather_line("20210101", "+99999")]
    df = spark.createDataFrame([(x, "f") for x in lines], "line string, source_file string")
    out = weather.yearly_record_highs(df).collect()
    assert len(out) == 1 and out[0].temp_tenths == 100 and out[0].quality == "0"


def test_feed_split_and_station_join(spark):
    # Made-up feed lines: stations, readings, an empty temperature, an orphan and a four-field line.
    lines = ["s1,t1,12", "s1,Harbour", "s2,Ridge", "s1,t2,-3", "s9,t1,40", "s2,t3,", "s1,t4,5,x", "s1,Harbour"]
    feed = spark.createDataFrame([(x, "feed_0.csv") for x in lines], "line string, source_file string")
    classified = classify_feed(feed)
    kinds = [r.kind for r in classified.collect()]
    assert kinds.count("station") == 3 and kinds.count("reading") == 4 and kinds.count("rejected") == 1
    joined = sorted(r.line for r in stations.readings_with_station(classified).collect())
    assert joined == ["s1,Harbour,t1,12", "s1,Harbour,t1,12", "s1,Harbour,t2,-3", "s1,Harbour,t2,-3", "s2,Ridge,t3,"]
    orphans = stations.orphan_readings(classified).collect()
    assert [(r.station_id, r.ts) for r in orphans] == [("s9", "t1")]
    summary = {r.station_id: r for r in stations.reading_summary(classified).collect()}
    assert summary["s2"].readings == 1 and summary["s2"].numeric_readings == 0 and summary["s2"].min_temp is None
    assert summary["s1"].min_temp == -3 and summary["s1"].max_temp == 12


def test_phone_totals_count_fields_from_both_ends(spark):
    # Made-up traffic log lines: with and without site, leading blanks, junk counts, a short line.
    lines = ["1 05550001 192.0.2.1 example.com 2000000000 10 200", "2 05550001   192.0.2.1 2000000000 5 404",
             "3 05550002 192.0.2.2 7 8 200", "  4\t05550002 192.0.2.2 - 8 200", "5 x y"]
    log = spark.createDataFrame([(x, "p.log") for x in lines], "line string, source_file string")
    out = {r.phone: (r.up, r.down, r.total) for r in traffic.phone_totals(log).collect()}
    assert out["05550001"] == (4000000000, 15, 4000000015)
    assert out["05550002"] == (7, 8, 15)
    top = traffic.top_phones(log, n=1).collect()
    assert [(r.rank, r.phone) for r in top] == [(1, "05550001")]
    from linework.sources.feeds import parse_requests, unparsable_requests

    assert parse_requests(log).count() == 3 and unparsable_requests(log).count() == 2
    sites = traffic.site_totals(log).collect()
    assert [(r.site, r.requests, r.phones) for r in sites] == [("example.com", 1, 1)]


def payroll_frames(spark):
    emp = spark.createDataFrame(
        [
            Row(empno=1, ename="ASH", job="LEAD", mgr=None, hiredate="2019-3-4", sal=1000.0, comm=None, deptno=1),
            Row(empno=2, ename="BAY", job="STAFF", mgr=1, hiredate="2020-11-2", sal=900.0, comm=50.0, deptno=1),
            Row(empno=4, ename="DALE", job="STAFF", mgr=1, hiredate="2021-6-7", sal=700.0, comm=None, deptno=2),
            Row(empno=3, ename="COVE", job="STAFF", mgr=1, hiredate="2021-1-9", sal=700.0, comm=None, deptno=2),
            Row(empno=3, ename="COVE", job="STAFF", mgr=1, hiredate="2021-1-9", sal=700.0, comm=None, deptno=2),
            Row(empno=5, ename="  ", job="STAFF", mgr=99, hiredate="2005-13-40", sal=9000.0, comm=None, deptno=9),
            Row(empno=6, ename="FIR", job="STAFF", mgr=6, hiredate=None, sal=-5.0, comm=None, deptno=None),
            Row(empno=7, ename="GUM", job="STAFF", mgr=8, hiredate="2000-1-1", sal=None, comm=None, deptno=2),
            Row(empno=8, ename="HAZ", job="STAFF", mgr=7, hiredate="2000-1-1", sal=100.0, comm=None, deptno=2),
        ]
    ).dropDuplicates()
    dept = spark.createDataFrame([(1, "DESIGN", 100), (2, "SUPPORT", 200), (3, "VACANT", 100)],
                                 "deptno long, dname string, loc int")
    return emp, dept


def test_top_earner_tie_empty_and_orphan_departments(spark):
    emp, dept = payroll_frames(spark)
    out = sorted((r.dname, r.ename, r.sal) for r in payroll.top_earners(emp, dept).collect())
    assert out == [("DESIGN", "ASH", 1000.0), ("SUPPORT", "COVE", 700.0)]
    top = payroll.top_n_earners(emp, dept, n=2).collect()
    assert sorted((r.deptno, r.rank, r.empno) for r in top if r.deptno == 2) == [(2, 1, 3), (2, 2, 4)]
    assert [r.dname for r in top if r.deptno == 9] == [None]


def test_salary_ranks_share_ties(spark):
    emp, _ = payroll_frames(spark)
    out = {r.empno: (r.sal_rank, r.dept_size) for r in payroll.salary_ranks(emp).collect()}
    assert out[3] == (1, 3) and out[4] == (1, 3) and out[8] == (3, 3)


def test_salary_stats_keep_empty_and_unknown_departments(spark):
    emp, dept = payroll_frames(spark)
    out = {r.deptno: r for r in payroll.salary_stats(emp, dept).collect()}
    assert out[3].headcount == 0 and out[3].total_sal is None
    assert out[9].dname is None and out[None].headcount == 1
    assert out[2].headcount == 4 and out[2].paid == 3


def test_employee_issues_in_report_order(spark):
    emp, dept = payroll_frames(spark)
    out = {r.empno: r.issues for r in payroll.employee_issues(emp, dept).collect()}
    assert out[5] == ["bad_hiredate", "unknown_dept", "dangling_manager", "missing_name"]
    assert out[6] == ["bad_hiredate", "unknown_dept", "negative_salary", "self_manager"]
    assert out[7] == ["missing_salary"]
    assert 1 not in out


def test_chain_depths_roots_dangling_and_cycles(spark):
    emp, _ = payroll_frames(spark)
    out = {r.empno: (r.status, r.depth, r.top_empno) for r in payroll.chain_depths(emp).collect()}
    assert out[1] == ("root", 0, 1) and out[2] == ("root", 1, 1)
    assert out[5] == ("dangling", 0, 5)
    assert out[6] == ("cycle", None, None) and out[7] == ("cycle", None, None)


def test_report_counts_follow_cycles_once(spark):
    emp, _ = payroll_frames(spark)
    out = {r.empno: (r.direct_reports, r.total_reports) for r in payroll.report_counts(emp).collect()}
    assert out[1] == (3, 3) and out[7] == (1, 1) and out[8] == (1, 1)
    assert 6 not in out


def test_hierarchy_against_brute_force_on_random_forest(spark):
    rnd = random.Random(7)
    rows = []
    for e in range(1, 120):
        choice = rnd.random()
        mgr = None if choice < 0.05 else (rnd.randint(1, 140) if choice < 0.1 else rnd.randint(1, max(1, e - 1)))
        if e in (50, 51):
            mgr = 51 if e == 50 else 50
        rows.append((e, mgr))
    df = spark.createDataFrame(rows, "empno long, mgr long")
    got = {r.empno: (r.status, r.depth, r.top_empno) for r in payroll.chain_depths(df).collect()}
    parent = dict(rows)
    for e in parent:
        seen, cur, depth = {e}, e, 0
        while True:
            m = parent[cur]
            if m is None or m not in parent:
                want = ("root" if m is None else "dangling", depth, cur)
                break
            if m in seen:
                want = ("cycle", None, None)
                break
            seen.add(m)
            cur, depth = m, depth + 1
        assert got[e] == want, e


def test_runs_match_a_single_ordered_pass_on_random_rows(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 60), rnd.choice([0, 0, 0, 1, 2]), rnd.randint(0, 9)) for _ in range(2000)]
    df = spark.createDataFrame(rows, "a int, b int, c int")
    got = sorted((r.a, r.b, r.c, r.run_id) for r in adjacent_runs(df).collect())
    want, run, prev = [], 0, None
    for a, b, c in sorted(rows):
        if b != prev:
            run += 1
        prev = b
        want.append((a, b, c, run))
    assert got == sorted(want)


def test_descendant_counts_against_brute_force_with_deep_chains_and_cycles(spark):
    from linework.operators.hierarchy import descendant_counts

    rnd = random.Random(21)
    parent = {}
    for e in range(1, 40):
        parent[e] = e - 1 if e > 1 else None
    for e in range(40, 160):
        r = rnd.random()
        parent[e] = None if r < 0.03 else (500 + e if r < 0.06 else rnd.randint(1, e - 1))
    parent.update({200: 201, 201: 202, 202: 200, 203: 200, 204: 203, 205: 205, 206: 205})
    df = spark.createDataFrame(list(parent.items()), "node long, parent long")
    got = {r.node: r.descendants for r in descendant_counts(df).collect()}
    below = {}
    for e in parent:
        seen, cur = set(), parent[e]
        while cur is not None and cur in parent and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
        for a in seen - {e}:
            below[a] = below.get(a, 0) + 1
    assert got == below
