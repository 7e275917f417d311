"""Daily runs on a warehouse that outlives the session's catalog."""

import uuid

from pyspark.sql import functions as F

from conftest import folder
from ledgerflow.daily import main, run_daily
from ledgerflow.session import new_work_dir
from ledgerflow.sources.scans import incremental_scan, window_scan
from ledgerflow.warehouse import Warehouse
from test_incremental_gold import clean_sources


def new_catalog():
    """A prefix under which the catalog knows no table, as in a new session."""
    return f"d{uuid.uuid4().hex[:8]}_"


class BoundedReader:
    """Stands in for a database table."""

    def __init__(self, rows):
        self.rows = rows

    def highest_cursor(self, after):
        return incremental_scan(self.rows, "last_updated", after).agg(F.max("last_updated")).first()[0]

    def changes(self, after, upto):
        return window_scan(self.rows, "last_updated", after, upto)


def test_next_run_resumes_where_the_last_one_ended(spark):
    sources, root = clean_sources(spark), new_work_dir(spark, "daily")
    middle = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    early = {name: rows.where(F.col("last_updated") <= middle) for name, rows in sources.items()}
    first = run_daily(spark, root, early, report_only=True, schema_prefix=new_catalog())

    prefix = new_catalog()
    second = run_daily(spark, root, {name: BoundedReader(rows) for name, rows in sources.items()}, True, prefix)
    assert [load.cursor_before for load in second.loads] == [load.cursor_after for load in first.loads]
    assert [load.audit_id for load in first.loads + second.loads] == [1, 2, 3, 4, 5, 6]
    warehouse = Warehouse(spark, root, prefix)
    for load in second.loads:
        assert warehouse.read("bronze", load.target).count() == sources[load.source_name].count()
        assert 0 < load.rows_loaded < sources[load.source_name].count()
    assert len(second.report) == 29


def test_failed_load_gives_an_exit_code(spark, capsys):
    """The given invoice lines repeat ids, which the key gate rejects."""
    root = new_work_dir(spark, "daily")
    assert main([root, "--folder", folder("sf0.001"), "--schema-prefix", new_catalog()]) == 1
    assert "invoice2" in capsys.readouterr().err
