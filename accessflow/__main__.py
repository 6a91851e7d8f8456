"""Run one job from the command line.

    python -m accessflow <job> <tables-folder> <output-folder> [--master local[8]] [--conf key=value ...]

The job's result is written as Parquet to ``output-folder`` (which must not
exist yet); jobs that write staging snapshots and audit entries also put them
below ``spark.checkpoint.dir``. ``python -m accessflow --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import sys

from accessflow.plans import adoption, correlation, daily_run, delivery, inventory, lifecycle, mapping_sync, replay, review
from accessflow.session import build_session
from accessflow.streaming import provisioning, requests_stream

_MODULES = (adoption, correlation, daily_run, delivery, inventory, lifecycle, mapping_sync, replay, review, provisioning,
            requests_stream)


def jobs() -> dict:
    """Every function of (spark, folder) returning a DataFrame, by name. The
    ``*_job`` functions return plan, audit and staging together and are meant
    for code, not this runner."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and not name.endswith("_job")
                    and getattr(fn, "__module__", "") == module.__name__):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    found[name] = fn
    found["dedupe_requests"] = requests_stream.dedupe_requests_job
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="accessflow", description="Run one accessflow job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("output", nargs="?", help="new folder for the job's result")
    parser.add_argument("--master", default=None)
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("job, tables and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; use --list")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"accessflow-{args.job}", args.master, conf)
    available[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
