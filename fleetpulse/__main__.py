"""Command line entry points, for ``spark-submit`` or ``python -m fleetpulse``.

    python -m fleetpulse reports    TRIPS OUT [REPORT ...]   batch reports (ALL by default)
    python -m fleetpulse statistics TRIPS OUT                traffic statistics files
    python -m fleetpulse realtime   TRIPS OUT                trailing leaders every 20 s of 2013-01-02
    python -m fleetpulse count      TRIPS                    number of raw rows

TRIPS is a headerless CSV file, folder or glob on any Hadoop file system
(``--parquet`` for Parquet input); OUT must not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans.batch_reports import run_batch_reports
from .plans.realtime import realtime_leader_board
from .plans.traffic_statistics import traffic_statistics
from .sources.trip_files import read_trips


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetpulse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--parquet", action="store_true", help="read Parquet instead of headerless CSV")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("reports")
    p.add_argument("trips")
    p.add_argument("out")
    p.add_argument("reports", nargs="*", default=["ALL"])
    for name in ("statistics", "realtime"):
        q = sub.add_parser(name)
        q.add_argument("trips")
        q.add_argument("out")
    c = sub.add_parser("count")
    c.add_argument("trips")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fleetpulse-{args.command}").getOrCreate()
    raw = read_trips(spark, args.trips, "parquet" if args.parquet else "csv")
    if args.command == "reports":
        run_batch_reports(spark, raw, args.out, args.reports).show(truncate=False)
    elif args.command == "statistics":
        traffic_statistics(spark, raw, args.out)
    elif args.command == "realtime":
        realtime_leader_board(spark, raw).write.mode("errorifexists").parquet(args.out)
    else:
        print(raw.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
