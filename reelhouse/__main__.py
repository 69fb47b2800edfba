"""Run one named job from the command line and write its result.

    python -m reelhouse --list
    python -m reelhouse recommend_titles /data/catalog /out/recommend_titles [--format csv]

``base_dir`` holds the catalog tables (``title_records.parquet`` and the others); the
result is written to ``out`` as Parquet (default) or CSV with a header.  Spark settings,
``spark.checkpoint.dir`` among them, come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelhouse.plans import available_jobs
from reelhouse.sources.csv_files import write_csv


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run a catalog job and write its result.")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("base_dir", nargs="?", help="folder holding the catalog tables")
    parser.add_argument("out", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:38s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.base_dir and args.out):
        parser.error("JOB, base_dir and out are required")
    spark = SparkSession.builder.appName(f"reelhouse-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.base_dir)
    if args.format == "csv":
        write_csv(result, args.out)
    else:
        result.write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
