"""Command line: ``python -m linework <program> [options] <paths...>``.

Programs and their paths:

  flight-summary IN OUT             delayed-flights IN OUT [--min-delay N] [--as-written]
  punctuality-report IN OUT         split-by-month IN OUT QUARANTINE
  month-weekday-sort IN OUT [--key-range N] [--buckets N]
  top-delays IN OUT [--as-written]  load-flights IN OUT QUARANTINE
  upsert-deliveries IN TABLE        daily-max IN OUT
  load-weather IN OUT QUARANTINE    station-join IN OUT
  split-feed IN OUT
  phone-totals IN OUT               load-phone-log IN OUT QUARANTINE
  top-earners DEPT EMP OUT          employee-quarantine EMP DEPT OUT
  word-count IN OUT                 small-files-word-count IN OUT
  sort-numbers IN OUT               sort-input OUT [--files N] [--rows N] [--seed N]
  secondary-sort IN OUT
  stream KIND SOURCE_DIR TABLE CHECKPOINT [--once]
      KIND is flights, phone_log, text_lines or weather_obs; keeps the totals
      table current as Parquet files land in SOURCE_DIR
  snapshot KIND TABLE               freeze a streaming totals table so reads skip old batches

``--format text`` reads raw text files instead of Parquet tables where the
program reads lines. ``--master`` sets the Spark master for local runs.
"""

from __future__ import annotations

import argparse

from linework import jobs
from linework.session import build_session

PROGRAMS = {
    "flight-summary": (jobs.export_flight_summary, 2),
    "delayed-flights": (jobs.export_delayed_flights, 2),
    "punctuality-report": (jobs.export_punctuality_report, 2),
    "split-by-month": (jobs.split_by_month, 3),
    "month-weekday-sort": (jobs.sort_month_weekday, 2),
    "top-delays": (jobs.export_top_delays, 2),
    "load-flights": (jobs.load_flights, 3),
    "upsert-deliveries": (jobs.upsert_deliveries, 2),
    "daily-max": (jobs.export_daily_maxima, 2),
    "load-weather": (jobs.load_weather, 3),
    "station-join": (jobs.join_station_readings, 2),
    "split-feed": (jobs.split_station_feed, 2),
    "phone-totals": (jobs.export_phone_totals, 2),
    "load-phone-log": (jobs.load_phone_log, 3),
    "top-earners": (jobs.export_top_earners, 3),
    "employee-quarantine": (jobs.quarantine_employees, 3),
    "word-count": (jobs.export_word_count, 2),
    "small-files-word-count": (jobs.export_small_files_word_count, 2),
    "sort-numbers": (jobs.export_sorted_numbers, 2),
    "sort-input": (jobs.write_sort_input, 1),
    "secondary-sort": (jobs.export_secondary_sort, 2),
}

TEXT_CAPABLE = {
    "flight-summary", "delayed-flights", "punctuality-report", "split-by-month", "month-weekday-sort",
    "top-delays", "load-flights", "upsert-deliveries", "daily-max", "load-weather", "station-join",
    "phone-totals", "load-phone-log", "word-count", "sort-numbers", "secondary-sort", "top-earners",
    "split-feed",
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one program."""
    parser = argparse.ArgumentParser(prog="linework", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("program", choices=sorted([*PROGRAMS, "stream", "snapshot"]))
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--master", default=None)
    parser.add_argument("--min-delay", type=int, default=1)
    parser.add_argument("--as-written", action="store_true")
    parser.add_argument("--key-range", type=int, default=84)
    parser.add_argument("--buckets", type=int, default=1)
    parser.add_argument("--files", type=int, default=16)
    parser.add_argument("--rows", type=int, default=5_000_000)
    parser.add_argument("--seed", type=int, default=0)
    parser.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    if args.program == "snapshot":
        from linework.streaming.jobs import STREAMS
        from linework.streaming.keyed_totals import snapshot_totals

        if len(args.paths) != 2:
            parser.error("snapshot takes KIND TABLE")
        spark = build_session(args.master, app_name="linework-snapshot")
        print(snapshot_totals(spark, args.paths[1], STREAMS[args.paths[0]][2]))
        return
    if args.program == "stream":
        from linework.streaming.jobs import run_stream

        if len(args.paths) != 4:
            parser.error("stream takes KIND SOURCE_DIR TABLE CHECKPOINT")
        spark = build_session(args.master, app_name="linework-stream")
        run_stream(spark, *args.paths, once=args.once)
        if not args.once:
            spark.streams.awaitAnyTermination()
        return

    fn, n_paths = PROGRAMS[args.program]
    if len(args.paths) != n_paths:
        parser.error(f"{args.program} takes {n_paths} paths")
    kwargs = {}
    if args.program in TEXT_CAPABLE:
        kwargs["fmt"] = args.format
    if args.program == "delayed-flights":
        kwargs.update(min_delay=args.min_delay, as_written=args.as_written)
    if args.program == "top-delays":
        kwargs.update(as_written=args.as_written)
    if args.program == "month-weekday-sort":
        kwargs.update(key_range=args.key_range, buckets=args.buckets)
    if args.program == "sort-input":
        kwargs = dict(files=args.files, rows_per_file=args.rows, seed=args.seed)
    spark = build_session(args.master, app_name=f"linework-{args.program}")
    fn(spark, *args.paths, **kwargs)


if __name__ == "__main__":
    main()
