"""Run one job from the command line and write its result.

    python -m roadlens JOB ROOT [--out PATH] [--format parquet|csv|json] [--show N]

``JOB`` is the name of a job in ``roadlens.plans`` (for example
``avg_speed_by_direction`` or ``journey_tracks``); ``ROOT`` is the folder of
feed tables. ``--list`` prints the available jobs. Under ``spark-submit`` the
session comes from the submit settings; ``spark.checkpoint.dir`` must name
shared storage for jobs that write tables or run streams.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadlens.plans import incidents, journeys, messages, models, quality, reports, streams

_MODULES = [reports, messages, quality, incidents, journeys, models, streams]


def available_jobs() -> dict:
    """Every ``job(spark, root)`` function of the plan modules, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="roadlens", description="Run a road-telemetry job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--out", help="write the result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=0, help="print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    from roadlens.session import build_session

    spark = build_session(app_name=f"roadlens-{args.job}")
    result = jobs[args.job](spark, args.root)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
