"""Run one job from the command line and write its result as Parquet.

    python -m stayflow JOB TABLES_FOLDER OUTPUT_FOLDER
    python -m stayflow --list
    spark-submit --py-files stayflow.zip stayflow/__main__.py JOB TABLES_FOLDER OUTPUT_FOLDER

Every public function of the ``stayflow.plans`` modules that takes a session
and a tables folder is a job. The result is written with overwrite, so a
rerun after a failure replaces a partial output.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from stayflow.plans import activity_jobs, audit_jobs, change_jobs, cohort_jobs, derived_jobs, stay_jobs, summary_jobs

MODULES = [stay_jobs, cohort_jobs, activity_jobs, summary_jobs, audit_jobs, derived_jobs, change_jobs]


def jobs() -> dict[str, Callable]:
    """Job name to function, for every ``(spark, base_dir, ...)`` function of the plans."""
    found: dict[str, Callable] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stayflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables")
    parser.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.tables and args.output):
        parser.error("JOB, TABLES and OUTPUT are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from stayflow.session import get_session

    spark = get_session(app_name=f"stayflow-{args.job}")
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
