"""Command line: the report job, the synthetic record job, and any named job.

    python -m wastelens.cli report INPUT OUTPUT [--year Y [--month M]] [--overwrite] [--extract-folders]
    python -m wastelens.cli mock-records N OUTPUT [--seed S]
    python -m wastelens.cli job NAME TABLES_DIR OUTPUT [--overwrite] [--param NAME=VALUE ...]
    python -m wastelens.cli jobs

`report` reads every headerless CSV file under INPUT and writes the five
report tables as `<name>.csv` in OUTPUT. `mock-records` writes N synthetic
records as OUTPUT/mockdata.csv and refuses an existing OUTPUT. `job` runs one
job of `wastelens.jobs` over the tables in TABLES_DIR and writes its result
as Parquet part files in OUTPUT, in parallel; `jobs` lists the job names. All
use the active Spark configuration (`spark-submit` settings or defaults).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wastelens", description="Food-waste reports on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="write the waste report for all time, a year or a month")
    r.add_argument("input", help="folder (or file) of headerless waste CSV files")
    r.add_argument("output", help="folder to write the five report files into")
    r.add_argument("--year", type=int)
    r.add_argument("--month", type=int)
    r.add_argument("--breakdown-scope", choices=("all", "pre_consumer"))
    r.add_argument("--overwrite", action="store_true", help="replace existing report files")
    r.add_argument(
        "--extract-folders",
        action="store_true",
        help="write the two record extracts as folders of part files written in parallel, not single files",
    )
    m = sub.add_parser("mock-records", help="write synthetic records as one mockdata.csv")
    m.add_argument("n", type=int, help="number of records")
    m.add_argument("output", help="folder to create; must not exist")
    m.add_argument("--seed", type=int, default=0)
    j = sub.add_parser("job", help="run one named job over a tables folder and write its result as Parquet")
    j.add_argument("name", help="job name, as listed by the jobs command")
    j.add_argument("tables", help="folder holding waste_records, waste_feed and report_requests")
    j.add_argument("output", help="folder to write the result into")
    j.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    j.add_argument(
        "--param",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job parameter such as year=2020, month=3, k=5 or n=10 (repeatable)",
    )
    sub.add_parser("jobs", help="list the job names")
    return p


def job_names() -> list[str]:
    """Names of the jobs in wastelens.jobs: public functions of (spark, tables_dir)."""
    import inspect

    from wastelens import jobs

    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def job_params(job, pairs: list[str]) -> dict:
    """`NAME=VALUE` pairs as keyword arguments of `job`; whole numbers become integers."""
    import inspect

    accepted = list(inspect.signature(job).parameters)[2:]
    params = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or name not in accepted:
            raise SystemExit(f"{job.__name__} takes {accepted or 'no parameters'}, got {pair!r}")
        params[name] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName(f"wastelens-{args.command}").getOrCreate()
    try:
        if args.command == "report":
            from wastelens.plans.report import build_report, write_report_csv
            from wastelens.sources.csv import read_waste_csv

            report = build_report(read_waste_csv(spark, args.input), args.year, args.month, args.breakdown_scope)
            mode = "overwrite" if args.overwrite else "errorifexists"
            written = write_report_csv(report, args.output, mode, single_file_extracts=not args.extract_folders)
            for name, path in written.items():
                print(f"{name}: {path}")
        elif args.command == "mock-records":
            from wastelens.jobs import run_mock_records_job

            print(run_mock_records_job(spark, args.n, args.output, args.seed))
        elif args.command == "jobs":
            print("\n".join(job_names()))
        else:
            from wastelens import jobs

            if args.name not in job_names():
                raise SystemExit(f"unknown job {args.name!r}; see the jobs command")
            job = getattr(jobs, args.name)
            result = job(spark, args.tables, **job_params(job, args.param))
            result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)
            print(args.output)
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
