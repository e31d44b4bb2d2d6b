"""Run one job from the command line.

    python -m starhouse list
    python -m starhouse run warehouse_etl_run /data/folder [--show 20] [--out /path/result]

``--out`` writes the result as Parquet; otherwise the first rows are shown.  The
session is taken from the environment (``spark-submit`` settings), or is a local one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starhouse.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starhouse")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    spark = SparkSession.getActiveSession() or SparkSession.builder.appName(f"starhouse {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
