"""Run one job from the command line.

    python -m tessera.run JOB TABLES_DIR [--out PATH] [--show N] [--master URL]

``JOB`` is the name of a job function in one of the plan modules (for example
``spam_classify_job`` or ``recommend_unseen_titled``). The result is written as Parquet to
``--out`` when given, otherwise its first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

PLAN_MODULES = ("profiles", "digits", "spam", "ratings", "recommend", "training", "tree", "maintenance")


def find_job(name: str):
    for mod_name in PLAN_MODULES:
        mod = importlib.import_module(f"tessera.plans.{mod_name}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one tessera job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession
    if args.master:
        from tessera.session import local_session
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]") or "*")
    else:
        spark = SparkSession.builder.getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
