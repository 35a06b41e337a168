"""Run one job over a landing folder from the command line.

    python -m tripmart.jobs refresh_marts /data/landing
    python -m tripmart.jobs revenue_by_borough /data/landing --output /data/reports/revenue

Without --output the result is printed (first rows); with it, the result is
written as Parquet to that path (which must not exist yet).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tripmart.jobs import landing, profiles, publishing, quality, reports, sketches, streams, trips

MODULES = (trips, landing, profiles, publishing, quality, reports, sketches, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tripmart.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, for example refresh_marts or weekly_trip_volume")
    parser.add_argument("folder", help="landing folder with the trip files, zone lookup and notices")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    if job is None:
        parser.error(f"unknown job: {args.job}")
    spark = SparkSession.builder.appName(f"tripmart {args.job}").getOrCreate()
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
