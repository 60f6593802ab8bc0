"""Command line: list the jobs, or run one against a folder of tables.

    python -m dugout list
    python -m dugout run team_history_intervals /data/snapshots
    python -m dugout run curate_all_tables /data/snapshots --out /data/out/summary

A job's result is shown, or landed write-once at ``--out``.  Jobs that land
tables of their own write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dugout.plans import orders
from dugout.plans.baseball import audits, curate, divisions, landing, models, profiles, publish, seasons, teams
from dugout.session import build_session
from dugout.sources.landing import write_once
from dugout.streaming import responses as streaming

JOB_MODULES = (orders, landing, curate, audits, seasons, divisions, teams, models, profiles, publish, streaming)

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every documented public function of the job modules whose required arguments are (spark, folder)."""
    found: dict[str, Job] = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "folder"] and inspect.getdoc(fn):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dugout")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="land the result here (write-once) instead of showing it")
    run.add_argument("--master", default=None, help="Spark master when not submitted to a cluster")
    run.add_argument("--rows", type=int, default=20, help="rows to show")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            summary = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'dugout list'")
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.out:
        written = write_once(result, args.out)
        print(f"{args.job}: {'written to' if written else 'already complete at'} {args.out}")
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
