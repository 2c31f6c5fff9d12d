"""Run one job over a folder of tables: ``python -m flowsight JOB FOLDER``.

Shows the first rows of the result, or writes the whole result as Parquet with
``--out PATH``. ``--list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from flowsight.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m flowsight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. source_profile")
    parser.add_argument("folder", nargs="?", help="folder holding flow_log.parquet and the other tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()[0]
            print(f"{name}: {doc}")
        return
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from --list and a folder")
    spark = SparkSession.builder.appName(f"flowsight {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
