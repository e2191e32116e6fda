"""Run one job from the command line.

    spark-submit --py-files fieldwork.zip fieldwork/__main__.py text_report /data/tables --term tion
    python -m fieldwork radius_count /data/tables --output /shared/out/radius
    python -m fieldwork raw_incident_report /data/incidents.txt --output /shared/out/report

``text_report`` prints the corpus profile and the lines containing the term. Any other job name from
:mod:`fieldwork.plans` runs that job; its result is shown, or written as Parquet with ``--save``.
Jobs that write files of their own (key-value text, KML) write them to ``--output``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fieldwork.plans import analytics, incidents, incremental, maps, raw_files, text, weather

MODULES = (text, incidents, weather, maps, incremental, analytics, raw_files)


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldwork", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir", help="folder holding <table>.parquet inputs; for raw_* jobs a text file or folder")
    parser.add_argument("--term", help="search term (line searches)")
    parser.add_argument("--needle", help="token needle (token search)")
    parser.add_argument("--output", help="folder for the files the job writes")
    parser.add_argument("--save", help="write the result rows as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"fieldwork-{args.job}").getOrCreate()
    if args.job == "text_report":
        profile, hits = text.text_report(spark, args.data_dir, args.term or text.DEFAULT_TERM)
        profile.show(truncate=False)
        hits.show(args.rows, truncate=False)
        return
    job = find_job(args.job)
    params = inspect.signature(job).parameters
    kwargs = {}
    for flag in ("term", "needle", "output"):
        if getattr(args, flag) is not None and flag in params:
            kwargs[flag] = getattr(args, flag)
    result = job(spark, args.data_dir, **kwargs)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
