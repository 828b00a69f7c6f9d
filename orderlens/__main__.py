"""Run named jobs over a folder of marketplace tables.

    python -m orderlens DATA_DIR JOB [JOB ...] [--out FOLDER] [--show N]

Each job's result is written as Parquet under ``--out/JOB`` when ``--out`` is
given, else its first ``--show`` rows are printed. ``python -m orderlens
--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from orderlens.catalog import JOBS
from orderlens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens")
    parser.add_argument("data_dir", nargs="?", help="folder holding TABLE.parquet for each table")
    parser.add_argument("jobs", nargs="*", help="job names; see --list")
    parser.add_argument("--out", help="write each result as Parquet under OUT/JOB")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="print the job names and stop")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    unknown = [j for j in args.jobs if j not in JOBS]
    if not args.data_dir or not args.jobs or unknown:
        parser.error(f"give a data folder and known job names; unknown: {unknown}")
    # A single-machine run needs no web page for its progress.
    local = {"spark.ui.enabled": "false"} if (args.master or "").startswith("local") else {}
    spark = build_session("orderlens", master=args.master, conf=local)
    for job in args.jobs:
        result = JOBS[job](spark, args.data_dir)
        if args.out:
            result.write.mode("overwrite").parquet(f"{args.out.rstrip('/')}/{job}")
        else:
            print(f"== {job}")
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
