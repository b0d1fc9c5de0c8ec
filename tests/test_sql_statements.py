"""Each job against its independent DuckDB statement, over the sf0.01 tables and over the small
copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from linework.plans import (
    deliveries, flights, reconciliation, stations, traffic, weather, words,
)
from linework.streaming import jobs as streaming
from linework.streaming import silences
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (flights.monthly_punctuality, flights.MONTHLY_PUNCTUALITY_SQL),
    (streaming.streaming_monthly_punctuality, flights.MONTHLY_PUNCTUALITY_SQL),
    (flights.fill_missing_delays, flights.FILL_MISSING_DELAYS_SQL),
    (flights.carrier_monthly_punctuality, flights.CARRIER_MONTHLY_PUNCTUALITY_SQL),
    (flights.carrier_yearly_ranking, flights.CARRIER_YEARLY_RANKING_SQL),
    (flights.route_delay_stats, flights.ROUTE_DELAY_STATS_SQL),
    (flights.origin_delay_stats, flights.ORIGIN_DELAY_STATS_SQL),
    (flights.busiest_routes, flights.BUSIEST_ROUTES_SQL),
    (flights.delay_cause_totals, flights.DELAY_CAUSE_TOTALS_SQL),
    (flights.cancellation_reasons, flights.CANCELLATION_REASONS_SQL),
    (flights.departure_delay_by_hour, flights.DEPARTURE_DELAY_BY_HOUR_SQL),
    (flights.flight_summary_export, flights.FLIGHT_SUMMARY_EXPORT_SQL),
    (flights.delayed_flights_export, flights.DELAYED_FLIGHTS_EXPORT_SQL),
    (flights.delayed_flights_as_written, flights.DELAYED_FLIGHTS_AS_WRITTEN_SQL),
    (flights.split_flights_by_month, flights.SPLIT_FLIGHTS_BY_MONTH_SQL),
    (flights.month_weekday_sorted_delays, flights.MONTH_WEEKDAY_SORTED_DELAYS_SQL),
    (flights.top_delays_per_aircraft, flights.TOP_DELAYS_PER_AIRCRAFT_SQL),
    (flights.top_delays_per_aircraft_as_written, flights.TOP_DELAYS_PER_AIRCRAFT_AS_WRITTEN_SQL),
    (flights.flight_delivery_dedup, flights.FLIGHT_DELIVERY_DEDUP_SQL),
    (flights.arrival_delay_fit_per_carrier, flights.ARRIVAL_DELAY_FIT_PER_CARRIER_SQL),
    (flights.aircraft_turnarounds, flights.AIRCRAFT_TURNAROUNDS_SQL),
    (flights.flight_load, flights.FLIGHT_LOAD_SQL),
]
CASES += weather.SQL_CASES + stations.SQL_CASES + traffic.SQL_CASES
CASES += reconciliation.SQL_CASES + silences.SQL_CASES
CASES += [
    (deliveries.flight_delivery_upsert, flights.FLIGHT_DELIVERY_DEDUP_SQL),
    (streaming.streaming_phone_traffic_totals, traffic.PHONE_TRAFFIC_TOTALS_SQL),
    (streaming.streaming_word_count, words.WORD_COUNT_SQL),
    (streaming.streaming_max_daily_temperature, weather.MAX_DAILY_TEMPERATURE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_its_sql_statement(spark, data_root, fn, sql, folder):
    data_dir = data_root / folder
    if not data_dir.exists():
        pytest.skip(f"{folder} is not in TEST_DATA_DIR")
    result = fn(spark, str(data_dir))
    cols, expected = duckdb_rows(data_dir, sql)
    assert cols == result.columns
    assert_same_rows([tuple(r) for r in result.collect()], expected)
