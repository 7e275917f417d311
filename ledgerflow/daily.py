"""The daily run on a lasting warehouse: ``python -m ledgerflow.daily ROOT (--folder F | --jdbc FILE)``.

Loads what changed since the last run, publishes silver and gold, then runs all
checks.  Exits with 1 if a load or, unless ``--report-only``, a check fails.
"""

from __future__ import annotations

import argparse
import json
import sys
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import refresh
from ledgerflow.bronze import BronzeLoader, ChangeReader, LoadFailed
from ledgerflow.control import CheckLog
from ledgerflow.operators.quality import ChecksFailed
from ledgerflow.parts import restore_parted
from ledgerflow.sales import SALES_LOADS
from ledgerflow.session import build_session
from ledgerflow.sources.files import TableFolder
from ledgerflow.sources.jdbc import JdbcTable
from ledgerflow.warehouse import Warehouse


def run_daily(
    spark: SparkSession,
    root: str,
    sources: dict[str, DataFrame | ChangeReader],
    report_only: bool = False,
    schema_prefix: str = "",
) -> refresh.RefreshResult:
    """Refresh the warehouse under ``root``, which is created on the first run."""
    warehouse = Warehouse(spark, root, schema_prefix)
    restore_parted(warehouse)
    warehouse.restore()
    loader, log = BronzeLoader(warehouse), CheckLog(warehouse)
    return refresh.daily_refresh(warehouse, loader, list(SALES_LOADS), sources, report_only, check_log=log)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow.daily", description=__doc__.splitlines()[0])
    parser.add_argument("root", help="warehouse folder on shared storage")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--folder", help="folder with one Parquet dataset per source table")
    source.add_argument("--jdbc", help="JSON file with the database's url, user, password and other reader options")
    parser.add_argument("--report-only", action="store_true", help="report failing checks without failing the run")
    parser.add_argument("--schema-prefix", default="")
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    context = spark.sparkContext
    if not context.getCheckpointDir() and not context.getConf().get("spark.checkpoint.dir", None):
        context.setCheckpointDir(f"{args.root.rstrip('/')}/checkpoints")
    if args.folder:
        tables = TableFolder(spark, args.folder)
        sources = {spec.source_name: tables.read(spec.source_table) for spec in SALES_LOADS}
    else:
        options = json.loads(Path(args.jdbc).read_text())
        url = options.pop("url")
        sources = {spec.source_name: JdbcTable(spark, url, spec.source_name, spec.cursor, options) for spec in SALES_LOADS}
    try:
        result = run_daily(spark, args.root, sources, args.report_only, args.schema_prefix)
    except (LoadFailed, ChecksFailed) as failure:
        print(failure, file=sys.stderr)
        return 1
    for load in result.loads:
        print(f"{load.target}: {load.rows_loaded} rows loaded, cursor {load.cursor_after}")
    for row in result.report:
        print(f"{row['status']}: {row['model']}.{row['column_name']} {row['check_name']}, {row['failures']} failures")
    return 0


if __name__ == "__main__":
    sys.exit(main())
