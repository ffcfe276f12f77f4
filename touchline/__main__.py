"""Run one job over a folder of tables: `python -m touchline JOB FOLDER [--out PATH] [--show N]`.

Works under spark-submit, which supplies the master and settings. Without
--out the first rows are shown; with --out the result is written there as
Parquet (or --format csv/json), and an existing path is an error, never
overwritten.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from touchline.plans import live, maintenance, models, reports, topic

MODULES = (reports, topic, maintenance, models, live)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m touchline", description=__doc__)
    parser.add_argument("job", help="job name, e.g. team_stats or stream_archive_events")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"touchline {args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.folder)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
