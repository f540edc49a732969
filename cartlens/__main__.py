"""Run one job over a folder of tables and write its result.

Usage (locally, or as the main file of ``spark-submit``)::

    python -m cartlens JOB TABLES_DIR OUTPUT [--format parquet|csv|orc] [--master local[*]]
    python -m cartlens reports_from_files PURCHASES BLOCKS_CSV LOCATIONS_CSV TARGETS [--master local[*]]

``JOB`` is the name of a function in ``cartlens.jobs`` (for example
``top_categories`` or ``top_spending_countries``).  Under ``spark-submit``
the session comes from the submit settings; ``--master`` overrides them.
``reports_from_files`` reads landed purchase files and the two dimension CSV
files and overwrites one Parquet folder per report below ``TARGETS``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cartlens.jobs import buyers, geo, logs, pipeline, reports, streams
from cartlens.session import DEFAULT_CONF, work_root

_MODULES = (reports, geo, buyers, logs, streams, pipeline)


def available_jobs() -> dict[str, object]:
    """Every public ``(spark, tables_dir)`` job by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="cartlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*jobs, "reports_from_files"]))
    parser.add_argument("paths", nargs="+", help="the job's input folders, then its output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if len(args.paths) != (4 if args.job == "reports_from_files" else 2):
        parser.error(f"wrong number of paths for {args.job}")

    builder = SparkSession.builder.appName(f"cartlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    work_root(spark)
    if args.job == "reports_from_files":
        pipeline.reports_from_files(spark, *args.paths)
        return
    tables_dir, output = args.paths
    result = jobs[args.job](spark, tables_dir)
    writer = result.write.mode("overwrite").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(output)


if __name__ == "__main__":
    main()
