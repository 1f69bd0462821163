"""Run one named job from the command line.

    python -m citylens JOB TABLES_DIR [--out FOLDER] [--as-of DATE] [--format parquet|csv]

``JOB`` is any function of ``citylens.plans.jobs`` taking ``(spark, base_dir)``
(for example ``all_reports_single_run``); ``TABLES_DIR`` holds the tables as
``<name>.parquet``.  A job that delivers files (the reports) writes all of them to
``--out``, and a staged run started again with the same folder resumes there.  The
result of any other job is written to ``--out``; without it a few rows are shown.  The session comes from the usual Spark configuration
(``spark-submit`` options or ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from citylens.plans import jobs


def available_jobs() -> list[str]:
    """Names of the jobs that take ``(spark, base_dir)``."""
    names = []
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or show its result."""
    parser = argparse.ArgumentParser(prog="python -m citylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=available_jobs())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--as-of", help="date (YYYY-MM-DD) at which ages are taken, for jobs that use one")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"citylens-{args.job}").getOrCreate()
    job = getattr(jobs, args.job)
    known = inspect.signature(job).parameters
    if args.as_of and "as_of" not in known:
        parser.error(f"{args.job} takes no date")
    given = {"out_dir": args.out, "as_of": args.as_of}
    result = job(spark, args.tables_dir, **{k: v for k, v in given.items() if v and k in known})
    if args.out and "out_dir" not in known:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", "true").option("sep", ";").csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
