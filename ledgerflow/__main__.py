"""Run a job over a folder of tables: ``python -m ledgerflow JOB FOLDER [--show N] [--out PATH]``.

JOB is ``module.function`` within :mod:`ledgerflow.jobs`, for example
``models.fact_sales``, ``loads.bronze_load_all`` or ``checks.quality_report``.
Without ``--out`` the first rows are printed; with it the result is written
as Parquet to PATH.  A job that reports a failing check exits with 1 after its
result is shown or written, unless ``--report-only`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from ledgerflow.session import build_session

# Columns that make a result a check report.
REPORT_COLUMNS = {"column_name", "failures", "status"}
JOB_MODULES = ("models", "loads", "repairs", "changes", "checks", "diagnostics", "reports", "refresh", "streams")


def resolve(job: str):
    module_name, _, function_name = job.partition(".")
    if module_name not in JOB_MODULES or not function_name:
        raise SystemExit(f"unknown job {job!r}; use one of {', '.join(m + '.<name>' for m in JOB_MODULES)}")
    module = importlib.import_module(f"ledgerflow.jobs.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or function_name.startswith("_"):
        raise SystemExit(f"no job {function_name!r} in ledgerflow.jobs.{module_name}")
    return function


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--report-only", action="store_true", help="exit with 0 even if a check fails")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master)
    result = job(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        result = spark.read.parquet(args.out)
    elif REPORT_COLUMNS <= set(result.columns):
        result = spark.createDataFrame(result.collect(), result.schema)  # one row per check, computed once
        result.show(args.show, truncate=False)
    else:
        result.show(args.show, truncate=False)
    failed = REPORT_COLUMNS <= set(result.columns) and not result.where("status = 'fail'").isEmpty()
    return int(failed and not args.report_only)


if __name__ == "__main__":
    sys.exit(main())
