"""Command line: run one job over a folder of stored exports.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/reviewlens --py-files reviewlens.zip \\
        reviewlens/__main__.py rank_category /data/exports --category restaurants --out /data/out/top

Without ``--out`` the first rows are printed.  ``--list`` names every job.
"""

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import delivery, ingest, insights, market, modeling, reports, streams

MODULES = (reports, insights, market, modeling, ingest, delivery, streams)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation is DataFrame:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlens", description="Run one review-analytics job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--category", help="category pattern or name, for jobs that take one")
    parser.add_argument("--literal", action="store_true", default=None, help="take the category as plain text, not as a pattern")
    parser.add_argument("--reuse", action="store_true", default=None, help="reuse the cleaned tables of an earlier run")
    parser.add_argument("--raw-format", choices=("parquet", "jsonl"), help="format of the raw exports, for the training run")
    parser.add_argument("--source", help="export whose lines to read: business, review, user, checkin or tip")
    parser.add_argument("--out", help="write the result here as Parquet (the path must not exist yet)")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    fn = known[args.job]
    options = ("category", "literal", "reuse", "raw_format", "source")
    kwargs = {name: value for name in options if (value := getattr(args, name)) is not None}
    surplus = [name for name in kwargs if name not in inspect.signature(fn).parameters]
    if surplus:
        parser.error(f"{args.job} does not take {', '.join(surplus)}")
    spark = SparkSession.builder.appName(f"reviewlens-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
