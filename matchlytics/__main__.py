"""Run one job from the command line.

    python -m matchlytics JOB BASE [--output PATH] [--format parquet] [--show N]

``JOB`` is any function of :mod:`matchlytics.jobs` (``--list`` prints them);
``BASE`` is the URI holding the source tables.  With ``--output`` the result
replaces the folder at PATH; otherwise the first ``--show`` rows are printed.
The same module runs under ``spark-submit``, which supplies the session.
"""

from __future__ import annotations

import argparse
import inspect

from matchlytics import jobs
from matchlytics.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="matchlytics", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("base", nargs="?", help="URI of the folder holding the source tables")
    parser.add_argument("--output", help="write the result here, replacing earlier contents")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; --list shows the jobs")
    if not args.base:
        parser.error("BASE is required")
    spark = build_session(f"matchlytics-{args.job}")
    result = getattr(jobs, args.job)(spark, args.base)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
