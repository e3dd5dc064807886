"""Run one job from the command line.

    python -m ordermart JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

JOB is the name of a ``build_*`` function in ``ordermart.plans.jobs`` without
the prefix (for example ``monthly_revenue`` or ``quality_report``);
``--list`` prints the names.  With ``--out`` the result is written there as
Parquet, replacing what was there; otherwise the first rows are shown.
Under spark-submit the session comes from the submit settings.
"""

from __future__ import annotations

import argparse
import sys

from ordermart.plans import jobs
from ordermart.session import build_session

PREFIX = "build_"


def job_names() -> list[str]:
    return sorted(n.removeprefix(PREFIX) for n in dir(jobs) if n.startswith(PREFIX))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ordermart", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. monthly_revenue")
    parser.add_argument("tables_dir", nargs="?", help="folder of the four raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not args.job or not args.tables_dir:
        parser.error("JOB and TABLES_DIR are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    result = getattr(jobs, PREFIX + args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
