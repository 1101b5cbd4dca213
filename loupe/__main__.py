"""Run one job from the command line, e.g. under spark-submit.

    python -m loupe list
    python -m loupe run top_words_by_rating /data/tables --out /data/out/top_words --format parquet
    spark-submit --py-files loupe.zip loupe/__main__.py run median_rider_age /data/tables --show 20

``run`` reads the named tables from the data folder, runs ``run_<job>`` and
either writes the result (Parquet, CSV or JSON; the folder must not exist) or
shows its first rows.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loupe.plans import books, business, corpus, household, learning, points, restaurants, reviews, search, stations, trips, vectors
from loupe.session import tune_for_scale
from loupe.streaming import feed, scoring, trends

MODULES = (reviews, business, restaurants, books, corpus, search, learning, trips, stations, household, points, vectors, feed, trends, scoring)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every ``run_<job>`` entry point, keyed by job name."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job."""
    parser = argparse.ArgumentParser(prog="loupe", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result to this new folder")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--tune", action="store_true", help="apply the large-input SQL settings first")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m loupe list'")
    spark = SparkSession.builder.appName(f"loupe-{args.job}").getOrCreate()
    if args.tune:
        tune_for_scale(spark)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
