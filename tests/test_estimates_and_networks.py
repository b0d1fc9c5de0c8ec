"""Estimating queries within their error bounds; network queries against plain-Python algorithms.

Exact answers come from DuckDB over the same sf0.01 tables.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

from linework.plans import flights, network, traffic, words
from tests.compare import duckdb_rows

INT = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS {t}) END"


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact or (exact < 100 and est == exact)


def test_distinct_aircraft_within_five_percent(spark, data_root):
    d = data_root / "sf0.01"
    got = {r.unique_carrier: (r.flights, r.aircraft_est) for r in flights.approx_distinct_aircraft_per_carrier(spark, str(d)).collect()}
    _, rows = duckdb_rows(d, """
        SELECT unique_carrier, count(*), count(DISTINCT trim(tail_num)) FROM flights
        WHERE year IS DISTINCT FROM 'Year' AND trim(tail_num) NOT IN ('', 'NA', '0', '000000', 'UNKNOW')
        GROUP BY 1""")
    assert len(got) == len(rows)
    for carrier, n, exact in rows:
        assert got[carrier][0] == n
        assert _within(got[carrier][1], exact, 0.05)


def test_distinct_phones_per_site_within_bound(spark, data_root):
    d = str(data_root / "sf0.01")
    est = {r.site: (r.requests, r.phones_est) for r in traffic.approx_distinct_phones_per_site(spark, d).collect()}
    exact = {r.site: (r.requests, r.phones) for r in traffic.site_traffic_totals(spark, d).collect()}
    assert est.keys() == exact.keys()
    for site, (n, phones) in exact.items():
        assert est[site][0] == n and _within(est[site][1], phones, 0.05)


def test_delay_percentiles_have_ranks_near_the_target(spark, data_root):
    d = data_root / "sf0.01"
    got = {r.origin: r for r in flights.approx_departure_delay_percentiles(spark, str(d)).collect()}
    _, rows = duckdb_rows(d, f"""
        SELECT origin, list(v ORDER BY v) FROM (
          SELECT origin, {INT.format(c='dep_delay', t='INTEGER')} AS v FROM flights WHERE year IS DISTINCT FROM 'Year')
        WHERE v IS NOT NULL GROUP BY 1""")
    assert len(got) == len(rows)
    for origin, values in rows:
        n = len(values)
        r = got[origin]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_and_vocabulary(spark, data_root):
    d = str(data_root / "sf0.01")
    counts = {r.word: r.n for r in words.word_document_frequency(spark, d).collect()}
    total = sum(counts.values())
    hitters = {r.word: r.est_n for r in words.approx_top_words(spark, d).collect()}
    for w, n in counts.items():
        if n >= 0.001 * total:
            assert w in hitters
        if n < 0.0005 * total:
            assert w not in hitters
    for w, est in hitters.items():
        assert abs(est - counts[w]) <= 0.0005 * total
    vocab = words.approx_distinct_words(spark, d).first()
    assert vocab.tokens == total and _within(vocab.distinct_est, len(counts), 0.02)


def _edges(d):
    _, rows = duckdb_rows(d, "SELECT origin, dest, cancelled FROM flights WHERE year IS DISTINCT FROM 'Year'")
    return rows


def test_reachability_matches_python_bfs(spark, data_root):
    d = data_root / "sf0.01"
    rows = _edges(d)
    counts = defaultdict(int)
    for o, _, _ in rows:
        if o is not None:
            counts[o] += 1
    start = min(counts, key=lambda a: (-counts[a], a.encode()))
    adj = defaultdict(set)
    for o, t, c in rows:
        if o is not None and t is not None and c != "1":
            adj[o].add(t)
    want, queue = {start: 0}, deque([start])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r.airport: r.legs for r in network.airport_reachability(spark, str(d)).collect()}
    assert got == want


def test_components_and_rank_match_python(spark, data_root):
    d = data_root / "sf0.01"
    rows = [(o, t) for o, t, _ in _edges(d) if o is not None and t is not None]
    nodes = sorted({x for p in rows for x in p})
    parent = {x: x for x in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, t in rows:
        a, b = find(o), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in nodes:
        groups[find(x)].append(x)
    comp = {r.airport: (r.component, r.size) for r in network.route_network_components(spark, str(d)).collect()}
    for members in groups.values():
        for x in members:
            assert comp[x] == (min(members), len(members))

    weight = defaultdict(int)
    out = defaultdict(int)
    for o, t in rows:
        weight[(o, t)] += 1
        out[o] += 1
    n = len(nodes)
    r = {x: 1 / n for x in nodes}
    for _ in range(300):
        dangling = sum(r[x] for x in nodes if out[x] == 0)
        new = {x: 0.15 / n + 0.85 * dangling / n for x in nodes}
        for (o, t), w in weight.items():
            new[t] += 0.85 * r[o] * w / out[o]
        r = new
    got = {row.airport: row.rank for row in network.airport_rank(spark, str(d)).collect()}
    assert got.keys() == r.keys()
    assert math.isclose(sum(got.values()), 1.0, abs_tol=1e-9)
    for x in nodes:
        assert math.isclose(got[x], r[x], rel_tol=1e-6, abs_tol=1e-12)


def _java_double(x: float) -> str:
    """Java-style text of a double: shortest round trip, exponent form below 1e-3 and from 1e7."""
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        s = repr(x)
        return s if "." in s or "e" in s else s + ".0"
    exp = f"{x:.17e}".split("e")[1]
    m_text = ""
    for k in range(0, 18):
        cand = f"{x:.{k}e}"
        if float(cand) == x:
            m_text, exp = cand.split("e")
            break
    if "." not in m_text:
        m_text += ".0"
    return f"{m_text}E{int(exp)}"


def test_report_text_matches_an_independent_formatter(spark, data_root):
    d = str(data_root / "sf0.01")
    counts = flights.punctuality_counts(flights.flight_records(flights.read_table(spark, d, "flights"))).collect()
    report = {r.month: r.report for r in flights.monthly_punctuality_report(spark, d).collect()}
    for c in counts:
        n = c.flights
        shares = [1 - c.arr_late_n / n, c.arr_late_n / n, 1 - c.dep_late_n / n, c.dep_late_n / n,
                  c.cancelled_n / n, c.diverted_n / n]
        want = ",".join([_java_double(float(n))] + [_java_double(s * 100)[:5] + "%" for s in shares])
        assert report[c.month] == want
    assert _java_double(13_000_000.0) == "1.3E7" and _java_double(0.0005) == "5.0E-4"


def test_route_percentiles_have_ranks_near_the_target(spark, data_root):
    d = data_root / "sf0.01"
    got = {(r.origin, r.dest): r for r in flights.route_delay_percentiles(spark, str(d)).collect()}
    _, rows = duckdb_rows(d, f"""
        SELECT origin, dest, list(v ORDER BY v) FROM (
          SELECT origin, dest, {INT.format(c='arr_delay', t='INTEGER')} AS v FROM flights WHERE year IS DISTINCT FROM 'Year')
        WHERE v IS NOT NULL GROUP BY 1, 2""")
    assert len(got) == len(rows)
    for origin, dest, values in rows:
        n = len(values)
        r = got[(origin, dest)]
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.001 * n + 1


def test_delay_chains_match_a_plain_python_pass(spark, data_root):
    from linework.sources.flights import FLIGHT_FIELDS

    d = data_root / "sf0.01"
    line = "concat_ws(',', " + ", ".join(f"coalesce({c}, 'NA')" for c in FLIGHT_FIELDS) + ")"
    _, rows = duckdb_rows(d, f"""
        WITH r AS (SELECT DISTINCT {", ".join(FLIGHT_FIELDS)} FROM flights WHERE year IS DISTINCT FROM 'Year'),
        l AS (SELECT trim(tail_num) AS tail,
                     TRY_CAST(format('{{:04d}}-{{:02d}}-{{:02d}}', {INT.format(c='year', t='INTEGER')},
                                     {INT.format(c='month', t='INTEGER')}, {INT.format(c='day_of_month', t='INTEGER')}) AS DATE) AS day,
                     CASE WHEN regexp_full_match(dep_time, '[0-9]+') THEN TRY_CAST(dep_time AS INTEGER) END AS dep,
                     CASE WHEN regexp_full_match(arr_time, '[0-9]+') THEN TRY_CAST(arr_time AS INTEGER) END AS arr,
                     {INT.format(c='arr_delay', t='INTEGER')} AS arr_delay,
                     {INT.format(c='late_aircraft_delay', t='INTEGER')} AS late,
                     {line} AS line, cancelled, diverted FROM r)
        SELECT tail, day, dep, line, arr_delay, late FROM l
        WHERE tail NOT IN ('', 'NA', '0', '000000', 'UNKNOW') AND day IS NOT NULL AND year(day) >= 1
          AND dep BETWEEN 0 AND 2400 AND dep % 100 < 60 AND arr BETWEEN 0 AND 2400 AND arr % 100 < 60
          AND cancelled IS DISTINCT FROM '1' AND diverted IS DISTINCT FROM '1'""")
    groups = defaultdict(list)
    for tail, day, dep, text, arr_delay, late in rows:
        groups[(tail, day)].append((dep, text.encode(), arr_delay, late))
    want = {}
    for (tail, day), legs in groups.items():
        legs.sort(key=lambda x: (x[0], x[1]))
        chain, pos, prev = 0, 0, None
        for i, (_, _, arr_delay, late) in enumerate(legs, start=1):
            carried = min(prev, late) if prev is not None and late is not None and prev > 0 and late > 0 else 0
            if carried == 0:
                chain, pos = chain + 1, 0
            pos += 1
            want[(tail, day, i)] = (prev, carried, chain, pos)
            prev = arr_delay
    got = {(r.tail_num, r.flight_date, r.leg_no): (r.prev_arr_delay, r.carried, r.chain_id, r.chain_pos)
           for r in flights.late_aircraft_delay_chains(spark, str(d)).collect()}
    assert got == want
