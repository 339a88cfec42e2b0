"""Run one job over a folder of feed tables.

    python -m fleetflow JOB FOLDER [--out PATH] [--show N]

Writes the job's result as Parquet to ``--out`` when given, else prints its
first ``--show`` rows.  ``python -m fleetflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from fleetflow.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``plans.jobs`` taking (spark, folder)."""
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "folder"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetflow", description=__doc__.splitlines()[1])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.folder:
        parser.error(f"unknown job {args.job!r} or missing folder; see --list")
    spark = SparkSession.builder.appName(f"fleetflow-{args.job}").getOrCreate()
    result = found[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
