"""Run one job over a folder of tables and write its result.

    spark-submit -m portflow JOB TABLES_DIR OUTPUT [--format parquet|csv|noop]
    python -m portflow --list

JOB is any ``(spark, tables_dir)`` function of ``portflow.plans`` (for example
``berthing_fact``, ``monthly_port_throughput``, ``archives_to_warehouse``).
The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are whatever spark-submit or the cluster
defaults provide.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from portflow.plans import acquisition, analytics, archives, catalog, current, pipeline, star, steps, subjects

_MODULES = (acquisition, analytics, catalog, archives, pipeline, steps, subjects, current, star)


def jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` job of the plans modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found.setdefault(name, fn)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="portflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "noop"])
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI (off by default)")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"portflow-{args.job}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    df = available[args.job](spark, args.tables_dir)
    if args.format == "noop":
        df.write.format("noop").mode("overwrite").save()
    elif args.format == "csv":
        from portflow.sinks.delimited import write_delimited

        write_delimited(df, args.output)
    else:
        df.write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
